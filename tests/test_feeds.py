"""Tests for the JSON and CSV formats and their load and export jobs. All malformed input here is synthetic."""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    event,
    create_input_df,
    product,
    rows,
    run_sql,
    write_data_folder,
)
from tillwise.functions.utc import utc_date
from tillwise.ingest import sql
from tillwise.ingest.bootstrap import raw_files_to_reports
from tillwise.ingest.catalog import (
    catalog_csv_export,
    catalog_csv_load,
    catalog_upsert,
    load_catalog,
)
from tillwise.ingest.events import (
    backfill_merge_new_events,
    compact_events,
    event_backfill_load,
    event_dedup_compaction,
    event_json_export,
    load_history,
)
from tillwise.ingest.loads import Feed
from tillwise.schemas import PRODUCTS, WIRE_EVENT
from tillwise.sources.catalog_csv import HEADER, decode_products
from tillwise.sources.event_json import decode_events, encode_event
from tillwise.sources.feeds import (
    from_kafka_records,
    read_csv_exports,
    read_history_files,
    to_kafka_records,
)
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.inputs import event_table, product_table, read_events
from tillwise.streaming.events import extract_valid_events

REQUIRED_JSON_FIELDS = (
    '"event_id": "e", "event_type": "t", "event_timestamp": "2025-06-01T10:00:00Z"'
)


def _build_event_json(extra_fields: str) -> str:
    return f"{{{REQUIRED_JSON_FIELDS}, {extra_fields}}}"


JSON_CASES = {
    None: [
        f" {{{REQUIRED_JSON_FIELDS}}}\r",
        _build_event_json(
            '"sale_price": 5, "quantity": -9223372036854775808, "rating": null, "source": ""'
        ),
        _build_event_json('"sale_price": 1.5e2, "Quantity": "two", "_seal": "x"'),
        _build_event_json('"client": {"quantity": "n/a", "a": 1, "a": [2]}'),
        _build_event_json(
            '"user_id": "7", "session_id": "true", "product_id": "[1]", "source": "{}"'
        ),
    ],
    "not_json_object": [
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{{{REQUIRED_JSON_FIELDS}}}]",
        f"{{{REQUIRED_JSON_FIELDS}",
        f"{{{REQUIRED_JSON_FIELDS},}}",
        f"{{{REQUIRED_JSON_FIELDS}}} trailing",
        f"{{{REQUIRED_JSON_FIELDS}}}{{{REQUIRED_JSON_FIELDS}}}",
        f'{{{REQUIRED_JSON_FIELDS}}},{{"_seal": 0}}]',
        f"{{{REQUIRED_JSON_FIELDS}}}".replace('"', "'"),
        _build_event_json('"sale_price": NaN'),
        _build_event_json('"quantity": 01'),
        _build_event_json('"note": "bad \\x escape"'),
    ],
    "missing_field": [
        "{}",
        '{"event_id": null, "event_type": "t", "event_timestamp": 5}',
        f"{{{REQUIRED_JSON_FIELDS.upper()}}}",
    ],
    "wrong_type": [
        _build_event_json('"quantity": "2"'),
        _build_event_json('"quantity": 1.5'),
        _build_event_json('"quantity": 9223372036854775808'),
        _build_event_json('"rating": true'),
        _build_event_json('"sale_price": "9.99"'),
        _build_event_json('"sale_price": ""'),
        _build_event_json('"on_sale": 1'),
        _build_event_json('"user_id": 7'),
        _build_event_json('"user_id": -1.5e-30'),
        _build_event_json('"user_id": 1e999'),
        _build_event_json('"session_id": false'),
        _build_event_json('"sale_price": "NaN"'),
        _build_event_json('"source": ["a"]'),
        _build_event_json('"source": {"a": 1}'),
        '{"event_id": "e", "event_type": "t", "event_timestamp": 1748772000}',
    ],
}

TIMESTAMP_CASES = {
    "2025-06-01T10:00:00.000001Z": at("2025-06-01 10:00:00.000001"),
    "2025-06-01T10:00:00.5+05:30": at("2025-06-01 04:30:00.5"),
    "2025-05-31T22:00:00.123456789-0700": at("2025-06-01 05:00:00.123456"),
    "2024-02-29T10:15+01": at("2024-02-29 09:15"),
    "2025-02-29T10:00:00Z": None,
    "2025-06-01T25:00:00Z": None,
    "2025-06-01T10:00:00": None,
    "2025-06-01T10:00:00Z\n": None,
    "2025-06-01": None,
    "now": None,
    "": None,
}

CSV_CASES = {
    'A,"27"" screen, black",in\\out,-1.5,.5,+3,tRUE': (
        "A",
        '27" screen, black',
        "in\\out",
        -1.5,
        0.5,
        3,
        True,
    ),
    '#A , ,"",,,"7",': ("#A ", " ", None, None, None, 7, None),
    f'A,"{"x," * 50_000}",,,,,': ("A", "x," * 50_000, None, None, None, None, None),
    "": "empty_line",
    'A,"open,c,1,1,1,True': "bad_quoting",
    'A,"a"b,c,1,1,1,True': "bad_quoting",
    "A,b,c,1,1,1": "wrong_field_count",
    "A,b,c,1,1,1,True,": "wrong_field_count",
    '"",b,c,1,1,1,True': "missing_product_id",
    "A,b,c,1e2,1,1,True": "bad_regular_price",
    "A,b,c,NaN,1,1,True": "bad_regular_price",
    "A,b,c,1, 4,1,True": "bad_avg_rating",
    'A,b,c,1,1,"1,204",True': "bad_review_count",
    "A,b,c,1,1,99999999999999999999,True": "bad_review_count",
    "A,b,c,1,1,1,yes": "bad_in_stock",
}


def _create_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("shop"), **generate_edge_case_tables(seed=4)
    )


def test_invalid_json_gets_first_matching_reject_reason(spark):
    expected = {line: reason for reason, lines in JSON_CASES.items() for line in lines}
    assert (
        dict(
            rows(
                decode_events(_create_lines_df(spark, expected), "line").select(
                    "line", "reject_reason"
                )
            )
        )
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_accepts_only_valid_timestamps_with_timezone(spark):
    lines = [
        json.dumps({"event_id": text, "event_type": "t", "event_timestamp": text})
        for text in TIMESTAMP_CASES
    ]
    decoded = rows(
        decode_events(_create_lines_df(spark, lines), "line").select(
            "event_id", "event_timestamp", "reject_reason"
        )
    )
    assert set(decoded) == {
        (text, ts, None if ts else "bad_timestamp")
        for text, ts in TIMESTAMP_CASES.items()
    }


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "source": st.none() | st.text(),
                "sale_price": st.none()
                | st.floats(allow_nan=False, allow_infinity=False),
                "quantity": st.none() | st.integers(-(2**63), 2**63 - 1),
            }
        ),
        min_size=30,
        max_size=30,
    )
)
def test_events_round_trip_through_wire_format(spark, values):
    events_df = create_input_df(
        spark,
        "live_events",
        [event("purchase", "2025-06-01 10:00:00.000123", **value) for value in values],
    )
    decoded_df = decode_events(
        events_df.select(encode_event().alias("line")), "line"
    ).where("reject_reason is null")
    assert rows(decoded_df.select(*WIRE_EVENT.names)) == rows(
        events_df.select(*WIRE_EVENT.names)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_json_export_contains_exactly_the_non_null_fields(spark, shop, warehouse):
    exported = rows(event_json_export(spark, shop, warehouse.path))
    originals = sorted(
        generate_edge_case_tables(seed=4)["live_events"],
        key=lambda row: row["event_id"],
    )
    for (event_id, payload, field_count), original in zip(
        exported, originals, strict=True
    ):
        body = json.loads(payload)
        body["event_timestamp"] = datetime.fromisoformat(body["event_timestamp"])
        assert body == {
            name: original[name]
            for name in WIRE_EVENT.names
            if original[name] is not None
        }
        assert (event_id, field_count) == (body["event_id"], len(body))


def test_json_export_is_scanned_and_parsed_once(spark, shop, warehouse, capsys):
    event_json_export(spark, shop, warehouse.path).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"json\w*\(", plan)) == 1


def test_json_export_counts_fields_with_edge_case_values(spark, tmp_path, warehouse):
    json_fragment = '","rating":1}\\\n\U0001f600'
    falsy_event = {
        "event_id": "",
        "on_sale": False,
        "quantity": 0,
        "sale_price": float("nan"),
        "source": "null",
    }
    oversized_event = {
        "event_id": json_fragment,
        "sale_price": float("-inf"),
        "source": "x" * 21_000_000,
    }
    events = [{}, {"source": json_fragment}, falsy_event, falsy_event, oversized_event]
    exported_df = event_json_export(
        spark, write_data_folder(tmp_path / "data", live_events=events), warehouse.path
    )
    assert rows(exported_df.drop("payload")) == [
        (None, 0),
        (None, 1),
        ("", 5),
        ("", 5),
        (json_fragment, 3),
    ]


def test_csv_lines_are_parsed_or_rejected_with_reason(spark):
    decoded = rows(
        decode_products(_create_lines_df(spark, [HEADER, *CSV_CASES]), "line")
    )
    assert {
        line: reason or tuple(values) for line, *values, reason in decoded
    } == CSV_CASES


def test_catalog_export_writes_standard_csv_and_overwrites_previous_export(
    spark, tmp_path, warehouse
):
    names = ["a\rb", "a\r\nb", '\\"', "#first", " x ", "null", "﻿z"]
    products = [
        product(name, regular_price=12345678.9, avg_rating=0.0001, in_stock=False)
        for name in names
    ]
    data_dir = write_data_folder(tmp_path / "data", products=products)
    catalog_csv_export(spark, data_dir, warehouse.path)
    assert_same_rows(
        catalog_csv_export(spark, data_dir, warehouse.path),
        create_input_df(spark, "products", products),
    )

    (csv_path,) = Path(warehouse.path, "exports", "catalog").rglob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == PRODUCTS.names
    assert records == [
        [name, f"Item {name}", "Toys", "12345678.9", "0.0001", "", "False"]
        for name in names
    ]


def test_exports_round_trip_through_loaders(spark, shop, warehouse):
    exported_df = catalog_csv_export(spark, shop, warehouse.path)
    load_catalog(Feed(f"{warehouse.path}/exports/catalog", read_csv_exports), warehouse)
    assert_same_rows(
        product_table(warehouse).read(), exported_df.where("product_id is not null")
    )

    for _ in range(2):
        event_json_export(spark, shop, warehouse.path)
    load_history(
        Feed(f"{warehouse.path}/exports/events", read_history_files), warehouse
    )
    assert_same_rows(
        event_table(warehouse).read().drop("received_at"),
        read_events(spark, shop).drop("received_at"),
    )


def test_malformed_csv_records_are_quarantined(spark, tmp_path, warehouse):
    records = [
        HEADER,
        'A,"two\nlines",c,1,1,1,True',
        "B,b,c,1,1,1",
        "C,b,c,1,1,1,True,x",
        "D,b,c,$5,1,1,True",
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(records).encode())
    load_catalog(Feed(str(tmp_path / "export.csv"), read_csv_exports), warehouse)
    assert rows(product_table(warehouse).read()) == [
        ("A", "two\nlines", "c", 1.0, 1.0, 1, True)
    ]
    assert rows(
        warehouse.table("rejected_catalog_lines")
        .read()
        .select("line", "file_name", "reject_reason")
    ) == [
        (records[2], "export.csv", "wrong_field_count"),
        (records[3], "export.csv", "wrong_field_count"),
        (records[4], "export.csv", "bad_regular_price"),
    ]


def test_events_round_trip_through_kafka_records(spark, shop):
    events_df = read_events(spark, shop)
    # Simulate the metadata columns that the broker and Spark's Kafka source add to published records.
    kafka_df = to_kafka_records(events_df).selectExpr(
        "binary(value) as value",
        "3 as partition",
        "41L as offset",
        "timestamp'2025-07-01 00:00:00Z' as timestamp",
    )
    assert_same_rows(
        extract_valid_events(from_kafka_records(kafka_df)).drop("received_at"),
        events_df.drop("received_at"),
    )


@pytest.mark.parametrize(
    ("load", "source", "rejects", "headers"),
    [
        (catalog_csv_load, "catalog_lines", "rejected_catalog_lines", 1),
        (event_backfill_load, "backfill_lines", "rejected_event_lines", 0),
    ],
)
def test_row_counts_reconcile_after_repeated_load(
    spark, shop, warehouse, load, source, rejects, headers
):
    load(spark, shop, warehouse.path)
    loaded_df = load(spark, shop, warehouse.path)
    rejected_df = warehouse.table(rejects).read()
    assert loaded_df.count() + rejected_df.dropna().count() + headers == len(
        generate_edge_case_tables(seed=4)[source]
    )


def test_backfill_merge_is_idempotent(spark, shop, warehouse):
    first_run = rows(backfill_merge_new_events(spark, shop, warehouse.path))
    second_run = rows(backfill_merge_new_events(spark, shop, warehouse.path))
    assert second_run == [
        (day, existing + inserted, 0, revenue)
        for day, existing, inserted, revenue in first_run
    ]


def test_catalog_upsert_is_idempotent(spark, shop, warehouse):
    first_run_df = catalog_upsert(spark, shop, warehouse.path).drop("action")
    assert_same_rows(
        catalog_upsert(spark, shop, warehouse.path).drop("action"), first_run_df
    )


def test_repeated_compaction_overwrites_date_partitions(spark, shop, warehouse):
    first_run_df = event_dedup_compaction(spark, shop, warehouse.path)
    assert_same_rows(event_dedup_compaction(spark, shop, warehouse.path), first_run_df)
    table = warehouse.table("compacted_events", partition_by=utc_date())
    assert table.read().count() == sum(row.rows_out for row in first_run_df.collect())
    assert rows(compact_events(table.read(), table)) == [
        (row[0], row[2], row[2], 0, 0.0) for row in rows(first_run_df)
    ]


def test_bootstrap_resumes_after_failure_without_duplicate_loads(
    spark, shop, warehouse, monkeypatch
):
    original_publish = FileSystem.publish
    failed_paths = set()

    def fail_once_per_source_commit(fs, text, path):
        if path not in failed_paths and (
            "/products/" in path or "/live_events/" in path
        ):
            failed_paths.add(path)
            raise ConnectionError("stopped by the test")
        original_publish(fs, text, path)

    monkeypatch.setattr(FileSystem, "publish", fail_once_per_source_commit)
    for _ in (
        "event table",
        "product table",
        "catalogue's files",
        "catalogue",
        "history's files",
        "history",
        "stream",
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            raw_files_to_reports(spark, shop, warehouse.path)
    assert_same_rows(
        raw_files_to_reports(spark, shop, warehouse.path),
        run_sql(shop, sql.RAW_FILES_TO_REPORTS),
    )
