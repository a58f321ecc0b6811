"""Load, upsert and export the CSV product catalogue, and maintain its version history."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from tillwise.ingest.loads import Feed, pending_loads, table_feed
from tillwise.ingest.quarantine import append_rejects, quarantine_invalid_records
from tillwise.operators.grouping import aggregate_by, window_by
from tillwise.operators.joins import lookup_join
from tillwise.schemas import CATALOG_LINES, PRODUCTS
from tillwise.sources.catalog_csv import (
    CSV_FORMAT,
    RAW_CSV_SCHEMA,
    decode_products,
    from_csv_fields,
    to_csv_fields,
)
from tillwise.sources.exports import export
from tillwise.sources.inputs import product_table, read_products
from tillwise.sources.merges import merge_aggregates, upsert
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def catalog_feed(data_dir: str) -> Feed:
    """Return the feed of catalogue exports in a data directory."""
    return table_feed(data_dir, "catalog_lines", CATALOG_LINES)


def _rejects_table(warehouse: Warehouse) -> Table:
    return warehouse.table("rejected_catalog_lines")


def _intraday_sort_key(lines: DataFrame) -> Column:
    """Return the sort key for lines within a day: source file order, when available, then line id."""
    file_order = col("_export") if "_export" in lines.columns else lit(None)
    return struct(
        file_order.cast("struct<at: timestamp, name: string>").alias("file"), "line_id"
    ).alias("order")


def load_catalog(feed: Feed, warehouse: Warehouse) -> int:
    """Append the valid lines of the files that are new to the product table, and return their number."""
    table, loaded_count = product_table(warehouse), 0
    table.create(PRODUCTS)
    for lines, step in pending_loads(feed, table):
        with scratch_scope(warehouse.spark):
            valid = quarantine_invalid_records(
                lines, "line", decode_products, _rejects_table(warehouse), step
            )
            loaded_count += table.append(valid.select(*PRODUCTS.names), step).rows
    log.info("loaded %d products into %s", loaded_count, table.path)
    return loaded_count


def catalog_csv_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the catalogue's CSV lines as typed product rows.

    Returns the product table, including duplicates. Invalid lines are quarantined in ``rejected_catalog_lines`` so that
    the supplier can correct them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_catalog(catalog_feed(data_dir), warehouse)
    return product_table(warehouse).read()


def refresh_catalog(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Put each id's newest valid line in place of its rows in the product table.

    All of the feed's files are merged, so an old export that comes late cannot undo a newer one, but only the bad lines
    of new files are quarantined. Returns the merged table, with ``action`` saying whether a row was ``updated``,
    ``inserted`` or ``kept``.
    """
    table = product_table(warehouse)
    rejects = _rejects_table(warehouse)
    for lines, step in pending_loads(feed, rejects):
        append_rejects(decode_products(lines, "line"), lines, rejects, step)

    valid = decode_products(feed.lines(warehouse.spark), "line").where(
        "reject_reason is null"
    )
    latest_line = max_by(
        struct(*PRODUCTS.names), struct("exported_on", _intraday_sort_key(valid))
    ).alias("newest")
    latest = materialize(
        aggregate_by(valid, ["product_id"], latest_line).select("newest.*")
    )

    existing = table.read()
    existing_ids = existing.selectExpr("product_id", "'updated' as action").distinct()
    upserts = latest.join(existing_ids, "product_id", "left").fillna(
        {"action": "inserted"}
    )
    unchanged = lookup_join(
        existing, latest.select("product_id"), ["product_id"], "left_anti"
    ).withColumn("action", lit("kept"))
    merged = materialize(unchanged.unionByName(upserts))
    table.replace(merged.drop("action"))
    return merged


def catalog_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert CSV exports into the catalogue, using the latest line for each product id.

    A missing product table is initialized from the data directory. Returns the table with each row's ``action``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not product_table(warehouse).exists():
        product_table(warehouse).replace(read_products(spark, data_dir))
    return refresh_catalog(catalog_feed(data_dir), warehouse)


def _assign_versions(snapshots: DataFrame) -> DataFrame:
    """Version each snapshot that differs from the previous one. The input has one row per product and export day."""
    product_window = window_by("product_id").orderBy("exported_on")
    changes = snapshots.withColumn(
        "earlier", lag("line.values").over(product_window)
    ).where("not line.values <=> earlier")
    return changes.select(
        "product_id",
        row_number().over(product_window).alias("version"),
        "line.values.*",
        col("exported_on").alias("valid_from"),
        date_sub(lead("exported_on").over(product_window), 1).alias("valid_to"),
    )


def update_product_versions(feed: Feed, warehouse: Warehouse) -> Table:
    """Merge new and late-arriving exports into ``product_versions``, recomputing only the affected products.

    A late-arriving export can turn a previously unchanged snapshot into a new version, so each product's last line
    of every day is retained in ``product_sightings``.
    """
    versions = warehouse.table("product_versions")
    snapshots = warehouse.table("product_sightings", partition_by=col("exported_on"))
    keys = ["product_id", "exported_on"]
    last_line = F.max("line").alias("line")
    values = struct(*PRODUCTS.names[1:]).alias("values")
    for lines, step in pending_loads(feed, versions):
        with scratch_scope(warehouse.spark):
            valid = quarantine_invalid_records(
                lines, "line", decode_products, _rejects_table(warehouse), step
            )
            incoming = valid.withColumn(
                "line", struct(_intraday_sort_key(valid), values)
            )
            merge_aggregates(
                snapshots,
                aggregate_by(incoming, keys, last_line),
                keys,
                [last_line],
                step,
            )
            affected = lookup_join(
                snapshots.read(),
                valid.select("product_id").distinct(),
                ["product_id"],
                "left_semi",
            )
            upsert(versions, _assign_versions(affected), ["product_id"], step)
    return versions


def catalog_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each product from the catalogue exports.

    A version is valid through the day before the next change, so the current version has a null ``valid_to``.
    """
    return update_product_versions(
        catalog_feed(data_dir), Warehouse(spark, warehouse_dir)
    ).read()


def catalog_csv_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as lossless CSV files for downstream systems.

    Overwrites the previous export in ``exports/catalog``. Returns the rows read back from the export, with empty
    strings read as null.
    """
    path = Warehouse(spark, warehouse_dir).export_path("catalog")
    exported_count = export(
        {path: to_csv_fields(read_products(spark, data_dir))}, CSV_FORMAT
    )
    log.info("exported %d products to %s", exported_count, path)
    return from_csv_fields(CSV_FORMAT.read(spark, path, RAW_CSV_SCHEMA))
