"""Event wire format: one flat JSON object per event, with null fields omitted.

Spark's JSON parser is more lenient than this format: it coerces any value into a string column and ignores trailing
content after the object. Each line is therefore parsed once for its values, and only the few that fail fast validation
are reparsed strictly, at several times the cost, to determine whether and why they are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.evaluation import prevent_inlining
from tillwise.schemas import WIRE_EVENT
from tillwise.sources.exports import FileFormat

JSON_LINES = FileFormat("text", {})

_REQUIRED_FIELDS = ("event_id", "event_type", "event_timestamp")

# The JSON type of each column. Timestamps are serialized as strings.
_JSON_TYPES = {field.name: field.dataType.simpleString() for field in WIRE_EVENT} | {
    "event_timestamp": "string"
}
# For each type, a regex matching the schema_of_variant type names it accepts.
_ACCEPTED_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}

_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_UTC_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = r"(T\d\d:\d\d)(?!:)"
# Matches strings that the lenient parser may have coerced from an object, array, number or boolean.
_STRINGIFIED_JSON_PATTERN = r'\A(?:[\[{"]|(?:-?\d[\d.eE+-]*+|true|false)\z)'


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset. Return null for other formats and invalid dates."""
    with_seconds = regexp_replace(text, _MISSING_SECONDS_PATTERN, "$1:00")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")),
    )


def _parse_leniently(text: Column) -> Column:
    """Parse into a struct of JSON-typed event fields plus ``_unreadable``, which is null unless parsing failed."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**_JSON_TYPES, "_unreadable": "string"}.items()
    )
    return from_json(
        text,
        schema,
        {**_STANDARD_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unreadable"},
    )


def _passes_fast_validation(text: Column) -> Column:
    """Check whether the lenient parse is enough to confirm that the text is a valid event."""
    ends_at_first_brace = (
        octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1
    )
    is_valid = text.startswith("{") & ends_at_first_brace & isnull("_unreadable")
    for name in _REQUIRED_FIELDS:
        is_valid &= isnotnull(name)
    for name in [
        field.name for field in WIRE_EVENT if field.dataType.simpleString() == "string"
    ]:
        is_valid &= isnull(name) | ~col(name).rlike(_STRINGIFIED_JSON_PATTERN)
    return is_valid


def _parse_strictly(text: Column) -> Column:
    """Parse into a struct of variants, preserving JSON types. Return null unless the text is exactly one object.

    The text is wrapped in an array with a trailing sentinel. It is a single complete value only if the sentinel is
    parsed as the second and last element. The sentinel contains the text's hash, so the input cannot forge it.
    """
    text_hash = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"_seal":'), text_hash.cast("string"), lit("}]")
    )
    fields = ", ".join(f"{name}: variant" for name in [*WIRE_EVENT.names, "_seal"])

    def unwrap_event(array: Column) -> Column:
        return when(
            (size(array) == 2)
            & (get(array, 1)["_seal"].try_cast("bigint") == text_hash),
            get(array, 0),
        )

    return transform(
        F.array(
            from_json(wrapped_json, f"array<struct<{fields}>>", _STANDARD_JSON_OPTIONS)
        ),
        unwrap_event,
    )[0]


def _get_reject_reason(strict_col: str) -> Column:
    """Return the reject reason for the strictly parsed event in ``strict_col``, or null if it is valid."""
    null_checks = [
        f"{strict_col}.{name} is null or is_variant_null({strict_col}.{name})"
        for name in _REQUIRED_FIELDS
    ]
    type_mismatch_checks = [
        f"schema_of_variant({strict_col}.{name}) not rlike '^(VOID|{_ACCEPTED_VARIANT_TYPES[data_type]})'"
        for name, data_type in _JSON_TYPES.items()
    ]
    return (
        when(isnull(strict_col), "not_json_object")
        .when(expr(" or ".join(null_checks)), "missing_field")
        .when(expr(" or ".join(type_mismatch_checks)), "wrong_type")
        .when(isnull("event_timestamp"), "bad_timestamp")
    )


def decode_events(records: DataFrame, text: str) -> DataFrame:
    """Parse the JSON column named by ``text``, adding the event columns and ``reject_reason``.

    The reason is null for a valid event. Otherwise it is the first match among ``not_json_object``, ``missing_field``
    (no id, type or timestamp), ``wrong_type`` (values are never coerced) and ``bad_timestamp``, and the event column
    values are undefined. Missing keys become null, unknown keys are ignored and values are not range-checked.
    """
    line = col(text)
    return (
        records.withColumn("_lenient", prevent_inlining(_parse_leniently(line)))
        .select(*records.columns, "_lenient.*")
        .withColumn("event_timestamp", _parse_iso_timestamp(col("event_timestamp")))
        .withColumn("_is_doubtful", ~_passes_fast_validation(line))
        .withColumn("_strict", when(col("_is_doubtful"), _parse_strictly(line)))
        .withColumn(
            "reject_reason",
            prevent_inlining(when(col("_is_doubtful"), _get_reject_reason("_strict"))),
        )
        .drop("_unreadable", "_is_doubtful", "_strict")
    )


def encode_event() -> Column:
    """Serialize the event columns as one line of JSON that round-trips through :func:`decode_events`."""
    return to_json(
        struct(*WIRE_EVENT.names),
        {"ignoreNullFields": "true", **_UTC_TIMESTAMP_OPTIONS},
    )
