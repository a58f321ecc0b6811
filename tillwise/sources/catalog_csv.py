"""Catalog CSV format: seven fields, quotes doubled inside quoted fields, empty fields as null, no backslash escapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    initcap,
    isnull,
    regexp_replace,
    when,
)

from tillwise.functions.evaluation import prevent_inlining
from tillwise.schemas import PRODUCTS
from tillwise.sources.exports import FileFormat

HEADER = ",".join(PRODUCTS.names)
RAW_CSV_SCHEMA = ", ".join(f"{name} string" for name in PRODUCTS.names)

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

# A fixed line separator keeps Spark from normalizing line breaks inside values.
CSV_FORMAT = FileFormat(
    "csv",
    {
        **DIALECT,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "encoding": "UTF-8",
    },
)

# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_PRODUCT_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(PRODUCTS) - 1}}}\z"
)

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_TYPED_FIELD_PATTERNS = {
    "regular_price": _PLAIN_DECIMAL_PATTERN,
    "avg_rating": _PLAIN_DECIMAL_PATTERN,
    "review_count": r"\A[+-]?\d++\z",
    "in_stock": r"(?i)\A(?:true|false)\z",
}


def decode_products(lines: DataFrame, text: str) -> DataFrame:
    """Parse the CSV column named by ``text``, adding the product columns and ``reject_reason``. Headers are dropped.

    The reason is null for a valid product. Otherwise it is ``empty_line``, ``bad_quoting``, ``wrong_field_count``,
    ``missing_product_id``, or ``bad_<field>`` for the first field that fails type validation.
    """
    line = col(text)
    fields = when(
        line.rlike(_PRODUCT_RECORD_PATTERN), from_csv(line, RAW_CSV_SCHEMA, DIALECT)
    )
    records = lines.where(line != HEADER).withColumn(
        "_fields", prevent_inlining(fields)
    )

    raw_values = {name: expr(f"nullif(_fields.{name}, '')") for name in PRODUCTS.names}
    typed_values = {
        field.name: raw_values[field.name].try_cast(field.dataType)
        for field in PRODUCTS
    }
    reject_reason = (
        when(line == "", "empty_line")
        .when(
            isnull("_fields"),
            when(line.rlike(_RECORD_PATTERN), "wrong_field_count").otherwise(
                "bad_quoting"
            ),
        )
        .when(raw_values["product_id"].isNull(), "missing_product_id")
    )
    for name, pattern in _TYPED_FIELD_PATTERNS.items():
        is_valid = raw_values[name].rlike(pattern) & typed_values[name].isNotNull()
        reject_reason = reject_reason.when(
            raw_values[name].isNotNull() & ~is_valid, f"bad_{name}"
        )
    return records.withColumns({**typed_values, "reject_reason": reject_reason}).drop(
        "_fields"
    )


def _format_plain_decimal(col_name: str) -> Column:
    """Format a double without scientific notation, unless doing so would change its value."""
    value = col(col_name)
    default_text = value.cast("string")
    plain_text = regexp_replace(
        value.try_cast("decimal(38, 18)").try_cast("string"), r"(?<!\.)0+$", ""
    )
    return when(
        default_text.contains("E") & (plain_text.try_cast("double") == value),
        plain_text,
    ).otherwise(default_text)


def to_csv_fields(products: DataFrame) -> DataFrame:
    """Format the product columns for CSV export."""
    return products.select(*PRODUCTS.names).withColumns(
        {
            "regular_price": _format_plain_decimal("regular_price"),
            "avg_rating": _format_plain_decimal("avg_rating"),
            "in_stock": initcap(col("in_stock").cast("string")),
        }
    )


def from_csv_fields(raw_products: DataFrame) -> DataFrame:
    """Cast CSV fields to the product schema. This is the inverse of :func:`to_csv_fields`."""
    return raw_products.select(
        *[col(field.name).cast(field.dataType) for field in PRODUCTS]
    )
