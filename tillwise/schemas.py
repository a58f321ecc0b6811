"""Input table schemas and event type constants. Schemas are always declared, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Valid event_type values. Matching is exact and case-sensitive, so 'Purchase' is an unknown type.
VIEW = "product_view"
CART_ADD = "add_to_cart"
FAILED_ADD = "add_to_cart_failure"
PURCHASE = "purchase"
REVIEW = "submit_review"
RETURN = "return_item"
EVENT_TYPES = (VIEW, CART_ADD, FAILED_ADD, PURCHASE, REVIEW, RETURN)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = _build_schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    regular_price=DoubleType(),
    avg_rating=DoubleType(),
    review_count=LongType(),
    in_stock=BooleanType(),
)

# Schema of an event as serialized in a message or history file.
WIRE_EVENT = _build_schema(
    event_id=StringType(),
    event_timestamp=TimestampType(),
    event_type=StringType(),
    user_id=StringType(),
    session_id=StringType(),
    product_id=StringType(),
    on_sale=BooleanType(),
    sale_price=DoubleType(),
    quantity=LongType(),
    rating=LongType(),
    source=StringType(),
)

EVENTS = StructType([*WIRE_EVENT.fields, StructField("received_at", TimestampType())])

EVENT_MESSAGES = _build_schema(
    message_id=LongType(), publish_time=TimestampType(), payload=StringType()
)

BACKFILL_LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)

CATALOG_LINES = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    exported_on=DateType(),
    line=StringType(),
)

DISCOUNT_PERIODS = _build_schema(
    period_id=LongType(),
    period_name=StringType(),
    category=StringType(),
    start_date=DateType(),
    end_date=DateType(),
)

LIST_PRICES = _build_schema(
    price_id=LongType(),
    product_id=StringType(),
    valid_from=DateType(),
    valid_to=DateType(),
    list_price=DoubleType(),
)
