"""DuckDB reference queries for the ingest jobs, used in tests to verify the Spark results."""

from tillwise.plans.sql.common import AMOUNT, DAY
from tillwise.plans.sql.refresh import MODELS_FULL_REFRESH

_PRODUCT_COLUMNS = "product_id, product_name, category, regular_price, avg_rating, review_count, in_stock"
_CSV_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 7) + "$"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"

_VALID_PRODUCTS = f"""(
    select line_id, exported_on, f[1] as product_id, f[2] as product_name, f[3] as category,
        try_cast(f[4] as double) as regular_price, try_cast(f[5] as double) as avg_rating,
        try_cast(f[6] as bigint) as review_count, lower(f[7]) = 'true' as in_stock
    from (
        select *, [
            nullif(if(field like '"%', replace(field[2:-2], '""', '"'), field), '')
            for field in [{", ".join(f"regexp_extract(line, '{_CSV_RECORD_PATTERN}', {group})" for group in range(1, 8))}]
        ] as f
        from catalog_lines
    )
    where f[1] is not null
        and regexp_full_match(coalesce(f[4], '0'), '{_DECIMAL_PATTERN}')
        and regexp_full_match(coalesce(f[5], '0'), '{_DECIMAL_PATTERN}')
        and regexp_full_match(coalesce(f[6], '0'), '[+-]?[0-9]+') and lower(coalesce(f[7], 'true')) in ('true', 'false')
)"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d([.]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
)
_EVENT_STRING_FIELDS = [
    "event_id",
    "event_timestamp",
    "event_type",
    "user_id",
    "session_id",
    "product_id",
    "source",
]


def _build_json_type_sql(key: str) -> str:
    return f"coalesce(json_type(body, '$.{key}'), 'NULL')"


def _build_validation_sql(table: str, text_col: str) -> str:
    return f"""(
        select *, case
            when json_type(body) is distinct from 'OBJECT' then 'not_json_object'
            when 'NULL' in ({", ".join(map(_build_json_type_sql, _EVENT_STRING_FIELDS[:3]))}) then 'missing_field'
            when {" or ".join(f"{_build_json_type_sql(key)} not in ('NULL', 'VARCHAR')" for key in _EVENT_STRING_FIELDS)}
                or {_build_json_type_sql("on_sale")} not in ('NULL', 'BOOLEAN')
                or {_build_json_type_sql("sale_price")} not in ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                or {_build_json_type_sql("quantity")} not in ('NULL', 'BIGINT', 'UBIGINT')
                or {_build_json_type_sql("rating")} not in ('NULL', 'BIGINT', 'UBIGINT') then 'wrong_type'
            when not regexp_full_match(body ->> 'event_timestamp', '{_TIMESTAMP_PATTERN}')
                or try_cast(body ->> 'event_timestamp' as timestamptz) is null then 'bad_timestamp'
            else 'valid' end as outcome
        from (select *, if(json_valid({text_col}), {text_col}, null) as body from {table})
    )"""


def _build_valid_events_sql(table: str, text_col: str, extra_cols: str) -> str:
    return f"""(
        select body ->> 'event_id' as event_id, try_cast(body ->> 'event_timestamp' as timestamptz) as event_timestamp,
            body ->> 'event_type' as event_type, body ->> 'user_id' as user_id, body ->> 'session_id' as session_id,
            body ->> 'product_id' as product_id, try_cast(body ->> 'on_sale' as boolean) as on_sale,
            try_cast(body ->> 'sale_price' as double) as sale_price,
            try_cast(body ->> 'quantity' as bigint) as quantity,
            try_cast(body ->> 'rating' as bigint) as rating, body ->> 'source' as source, {extra_cols}
        from {_build_validation_sql(table, text_col)} where outcome = 'valid'
    )"""


_VALID_HISTORY = _build_valid_events_sql("backfill_lines", "line", "line_id")
VALID_MESSAGES = _build_valid_events_sql(
    "event_messages", "payload", "publish_time as received_at"
)

CATALOG_CSV_LOAD = f"select {_PRODUCT_COLUMNS} from {_VALID_PRODUCTS}"

CATALOG_CSV_EXPORT = """
select nullif(product_id, '') as product_id, nullif(product_name, '') as product_name, nullif(category, '') as category,
    regular_price, avg_rating, review_count, in_stock
from products
"""

CATALOG_UPSERT = f"""
with newest as (
    select {_PRODUCT_COLUMNS} from {_VALID_PRODUCTS}
    qualify row_number() over (partition by product_id order by exported_on desc, line_id desc) = 1
)
select *, if(product_id in (select product_id from products), 'updated', 'inserted') as action from newest
union all
select *, 'kept' from products anti join newest using (product_id)
"""

CATALOG_HISTORY = f"""
with sightings as (
    select *, ({_PRODUCT_COLUMNS}) as state from {_VALID_PRODUCTS}
    qualify line_id = max(line_id) over (partition by product_id, exported_on)
), changes as (
    select * from sightings
    qualify state is distinct from lag(state) over (partition by product_id order by exported_on)
)
select product_id, (row_number() over later)::int as version, * exclude (product_id, line_id, exported_on, state),
    exported_on as valid_from, lead(exported_on) over later - 1 as valid_to
from changes window later as (partition by product_id order by exported_on)
"""

EVENT_BACKFILL_LOAD = f"select * exclude (line_id) from {_VALID_HISTORY}"

BACKFILL_MERGE_NEW_EVENTS = f"""
with merged as (
    select * exclude (received_at), false as is_new from live_events
    union all
    select * exclude (line_id), true from {_VALID_HISTORY} anti join live_events using (event_id)
    qualify line_id = min(line_id) over (partition by event_id)
)
select {DAY} as event_date, count(*) filter (not is_new) as stored_rows, count(*) filter (is_new) as inserted_rows,
    coalesce(sum({AMOUNT}) filter (event_type = 'purchase'), 0)::double as total_revenue
from merged group by 1
"""

EVENT_DEDUP_COMPACTION = f"""
select {DAY} as event_date, count(*) as rows_in, count(*) filter (delivery = 1) as rows_out,
    count(*) filter (delivery = 2) as repeated_events,
    coalesce(sum({AMOUNT}) filter (delivery > 1 and event_type = 'purchase'), 0)::double as removed_revenue
from (select *, row_number() over (partition by event_id) as delivery from live_events) group by 1
"""

FEED_REJECT_REPORT = f"""
select feed, outcome, count(*) as row_count, count(*) / sum(count(*)) over (partition by feed) as share
from (
    select 'backfill' as feed, outcome from {_build_validation_sql("backfill_lines", "line")}
    union all
    select 'stream', outcome from {_build_validation_sql("event_messages", "payload")}
) group by 1, 2
"""

EVENTS_OF_BOTH_FEEDS = f"({EVENT_BACKFILL_LOAD} union all select * exclude (received_at) from {VALID_MESSAGES})"

BACKFILL_DURING_INGEST = f"""
select {DAY} as event_date, event_type, count(*) as row_count, count(distinct event_id) as distinct_events,
    coalesce(sum({AMOUNT}), 0)::double as total_value
from {EVENTS_OF_BOTH_FEEDS} group by 1, 2
"""

RAW_FILES_TO_REPORTS = f"""
with products as materialized ({CATALOG_CSV_LOAD}),
live_events as materialized {EVENTS_OF_BOTH_FEEDS}
select 'products' as table_name, count(*) as row_count, coalesce(sum(regular_price), 0) as total from products
union all
select 'live_events', count(*), coalesce(sum(sale_price), 0) from live_events
union all
{MODELS_FULL_REFRESH}
"""
