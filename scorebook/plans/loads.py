"""Loads of delivered CSV lines, the quarantine of rejected lines, and upserts.

A load replaces a raw table with the typed rows of every valid delivered line
of its source. The quarantine lists every rejected line with its reason, so
each non-blank data line lands in exactly one of the two.

An upsert keeps, per id, the latest valid delivered line (by received_at, then
file_path, then line_no), or a base row when no line carries the id. It is a
single aggregation: ``max`` over a struct ordered by (priority, received_at,
file_path, line_no, values). Partial aggregation collapses each id inside a
task before the shuffle, so an id delivered many times moves once per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from scorebook.plans.common import report_store, write_report
from scorebook.session import checkpoint_root
from scorebook.sources.drops import LINE_KEYS, rejected_lines, valid_rows
from scorebook.sources.schemas import (
    INCIDENT_SCHEMA, MATCH_SCHEMA, PLAYER_STAT_SCHEMA, SCHEMA_BY_TABLE, RawSchema,
)
from scorebook.sources.storage import ReportStore
from scorebook.sources.tables import CSV_DROPS, RAW_TABLES, read_table


def load_drops(drops: DataFrame, schema: RawSchema) -> DataFrame:
    """Typed rows of the valid lines of ``schema``'s source, repeats kept."""
    return valid_rows(drops, schema)


def versions(base: DataFrame | None, lines: DataFrame | None, schema: RawSchema) -> DataFrame:
    """(_id, version) candidates: base rows with priority 0, delivered lines with priority 1.

    ``version`` orders by (priority, received_at, file_path, line_no, values),
    so its maximum per id is the latest delivered line, or else the greatest
    base row. Rows with a NULL id are left out.
    """
    key = schema.names[0]
    values = F.struct(*[F.col(c) for c in schema.names])
    frames = []
    if lines is not None:
        frames.append(lines.where(F.col(key).isNotNull()).select(
            F.col(key).alias("_id"),
            F.struct(F.lit(1).alias("priority"), "received_at", "file_path", "line_no",
                     values.alias("row")).alias("version")))
    if base is not None:
        frames.append(base.where(F.col(key).isNotNull()).select(
            F.col(key).alias("_id"),
            F.struct(F.lit(0).alias("priority"), F.lit(None).cast("timestamp").alias("received_at"),
                     F.lit(None).cast("string").alias("file_path"),
                     F.lit(None).cast("int").alias("line_no"), values.alias("row")).alias("version")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def newest_versions(candidates: DataFrame) -> DataFrame:
    """(_id, version) with the greatest version per id; one aggregation, combined map-side."""
    return candidates.groupBy("_id").agg(F.max("version").alias("version"))


def latest_by_id(base: DataFrame, lines: DataFrame, schema: RawSchema) -> DataFrame:
    """Upsert: per non-NULL id, its latest delivered line, else one of its base rows.

    ``lines`` carries the typed columns plus received_at, file_path and line_no.
    Among base rows of one id, the greatest by value is kept, so the result is
    the same on every run.
    """
    return newest_versions(versions(base, lines, schema)).select("version.row.*")


def _loaded(spark: SparkSession, root: str, schema: RawSchema) -> DataFrame:
    drops = read_table(spark, root, CSV_DROPS)
    store = report_store(spark)
    loaded = write_report(spark, load_drops(drops, schema), schema.table, [F.asc(c) for c in LINE_KEYS], store)
    store.publish(schema.table)
    return loaded


QUARANTINE_TABLE = "quarantine"


def replace_raw_tables(drops: DataFrame, store: ReportStore, names: Iterable[str] = RAW_TABLES) -> None:
    """Replace the named raw tables in ``store`` by the valid delivered lines.

    They get the declared columns only. Rejected lines go to the quarantine table. Views
    of the tables move on to the new rows.
    """
    for name in names:
        schema = SCHEMA_BY_TABLE[name]
        store.write(load_drops(drops, schema).select(*schema.names), name)
        store.publish(name)
    store.write(rejected_lines(drops), QUARANTINE_TABLE)


def load_incident_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, INCIDENT_SCHEMA)


def load_match_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, MATCH_SCHEMA)


def load_player_stat_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, PLAYER_STAT_SCHEMA)


def quarantine_bad_lines_job(spark: SparkSession, root: str) -> DataFrame:
    bad = rejected_lines(read_table(spark, root, CSV_DROPS))
    return write_report(spark, bad, QUARANTINE_TABLE, [F.asc(c) for c in LINE_KEYS])


def _merged(spark: SparkSession, root: str, schema: RawSchema) -> DataFrame:
    base = read_table(spark, root, schema.table)
    lines = valid_rows(read_table(spark, root, CSV_DROPS), schema)
    merged = latest_by_id(base, lines, schema)
    store = ReportStore(spark, f"{checkpoint_root(spark)}/scorebook/merged")
    return write_report(spark, merged, schema.table, [F.asc(schema.names[0])], store)


def merge_incident_updates_job(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root, INCIDENT_SCHEMA)


def merge_match_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root, MATCH_SCHEMA)


def merge_player_stat_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root, PLAYER_STAT_SCHEMA)


def incident_version_history(incidents: DataFrame, drops: DataFrame) -> DataFrame:
    """Every version of each incident with the time from which and until which it was current.

    Stored incidents are the oldest versions and have no ``valid_from``. A delivered
    line starts a version if its values differ from the line before it; of lines that
    arrived at one time the last counts. Lines are reduced to one per id and arrival
    first, so a window holds at most as many rows as there were deliveries.
    """
    key, names = INCIDENT_SCHEMA.names[0], INCIDENT_SCHEMA.names
    by_arrival = Window.partitionBy(key).orderBy("received_at")
    counted = (valid_rows(drops, INCIDENT_SCHEMA).where(F.col(key).isNotNull())
               .groupBy(key, "received_at")
               .agg(F.max(F.struct("file_path", "line_no", F.struct(*names).alias("row"))).alias("last"))
               .select(key, "received_at", "last.row"))
    started = counted.withColumn("before", F.lag("row").over(by_arrival)).where("NOT row <=> before")
    delivered = started.select(F.col("row.*"), F.col("received_at").alias("valid_from"),
                               F.lead("received_at").over(by_arrival).alias("valid_to"))
    first = counted.groupBy(key).agg(F.min("received_at").alias("valid_to"))
    stored = (incidents.select(*names).distinct().join(first, key, "left")
              .selectExpr(*names, "CAST(NULL AS TIMESTAMP) AS valid_from", "valid_to"))
    return stored.unionByName(delivered)


def incident_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_version_history(read_table(spark, root, INCIDENT_SCHEMA.table), read_table(spark, root, CSV_DROPS))
