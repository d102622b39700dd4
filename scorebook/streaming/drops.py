"""Streaming jobs that follow the landing feed of delivered CSV lines.

The stream reads ``csv_drops`` with the file source, so new files in the
landing folder become new micro-batches and the checkpoint remembers which
files were processed. Each micro-batch is parsed with the same expressions as
the batch loads (:mod:`scorebook.sources.drops`) and written by
``foreachBatch`` into an epoch-keyed folder of a change log. A replayed epoch
overwrites its own folder, so a restart after a failure neither loses nor
doubles lines. A data line may land before the header of its delivery: it then
waits in a log of its own and is parsed in the epoch that brings the header.
The current tables are folds of those logs:

    ingested lines  earliest delivery per (file_path, line_no)
    alerts          the same, limited to severity exactly 'Critical'
    incident table  latest line per incident id over the base table (upsert)
    delivery counts per (source, hour): deliveries, data lines, rejected lines
    rejected counts per (source, reason, hour), lines still without a header included
    weekly teams    weekly team report over the latest line per match id

Folding on read keeps every micro-batch an append; the fold is one
aggregation with map-side combining. ``compact_upserts`` and
``compact_match_lines`` fold a latest-version log into a snapshot, after which
reads combine the snapshot with newer epochs only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.functions import utc_hour_sql
from scorebook.plans.football import weekly_team_performance
from scorebook.plans.incidents import is_critical
from scorebook.plans.loads import QUARANTINE_TABLE, newest_versions, versions
from scorebook.session import fresh_workspace
from scorebook.sources.drops import (
    DELIVERY, SOURCE_DELIVERY, data_lines, delivery_headers, invalid_lines, judged_lines, valid_lines,
)
from scorebook.sources.schemas import INCIDENT_SCHEMA, MATCH_SCHEMA
from scorebook.sources.storage import ReportStore
from scorebook.sources.tables import CSV_DROPS, INCIDENTS, read_table, table_path

DROPS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
HEADER_DDL = "source string, file_path string, received_at timestamp, header string"
WAITING_DDL = "file_path string, source string, line_no int, received_at timestamp, line string, text string"


def drops_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame of the delivered lines stored as ``csv_drops`` under ``root``.

    The table may be a folder of files (each new file is new input) or a
    single file, which is then picked out of ``root`` by name.
    """
    reader = spark.readStream.schema(DROPS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, CSV_DROPS))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", path.getName()).parquet(root)


class ChangeLog:
    """Append-only log of micro-batch outputs, one folder per epoch."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str):
        self.spark, self.folder, self.ddl = spark, folder.rstrip("/"), ddl

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/epoch={epoch}")

    def _scan(self) -> DataFrame:
        try:
            return (self.spark.read.schema(f"{self.ddl}, epoch BIGINT")
                    .option("basePath", self.folder).parquet(self.folder))
        except Exception as error:  # no epoch written yet
            if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
                return self.spark.createDataFrame([], f"{self.ddl}, epoch BIGINT")
            raise

    def read(self, after: int | None = None, before: int | None = None) -> DataFrame:
        """Logged rows, only of epochs after ``after`` and before ``before`` when given (the others are pruned)."""
        rows = self._scan()
        if after is not None:
            rows = rows.where(F.col("epoch") > F.lit(after))
        if before is not None:
            rows = rows.where(F.col("epoch") < F.lit(before))
        return rows.drop("epoch")

    def newest_epoch(self) -> int | None:
        """The highest logged epoch (answered from folder names, without reading files)."""
        newest = self._scan().agg(F.max("epoch")).first()[0]
        return None if newest is None else int(newest)


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _lines_ddl(raw_schema) -> str:
    return _ddl(raw_schema.struct) + ", file_path string, line_no int, received_at timestamp"


class DropsStreamJob:
    """Runs the drops stream into change logs under ``workspace``."""

    def __init__(self, spark: SparkSession, inputs: str, workspace: str,
                 files_per_batch: int | None = None):
        self.spark, self.inputs, self.workspace = spark, inputs, workspace.rstrip("/")
        self.files_per_batch = files_per_batch

    def log(self, name: str, ddl: str) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.workspace}/logs/{name}", ddl)

    def _headers(self, name: str) -> ChangeLog:
        return self.log(f"{name}_headers", HEADER_DDL)

    def _waiting(self, name: str) -> ChangeLog:
        return self.log(f"{name}_waiting", WAITING_DDL)

    def run(self, name: str, handle: Callable[[DataFrame, DataFrame, int], None], source: str | None = None) -> None:
        """Process every available input, then stop; progress survives restarts.

        ``handle`` gets, once per micro-batch, the data lines whose header is known
        by then, the rows as they landed, and the epoch. Every line with a header is
        handed over in exactly one epoch. With a ``source``, lines of other sources
        are left out from the start.
        """
        headers, waiting = self._headers(name), self._waiting(name)

        def batch(landed: DataFrame, epoch: int) -> None:
            landed = landed.persist()
            # The logs are read only where deliveries of this batch can be.
            low, high = landed.selectExpr("min(unix_micros(received_at))", "max(unix_micros(received_at))").first()
            if low is None:
                low, high = 0, -1
            nearby = f"received_at BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
            known = headers.read(before=epoch).where(nearby)
            arrived = delivery_headers(landed).join(known, SOURCE_DELIVERY, "left_anti").persist()
            released = waiting.read(before=epoch).where(nearby).join(arrived, SOURCE_DELIVERY, "left_semi")
            # Judged before they are kept: a later filter on the reason would split each line anew for every field.
            lines = judged_lines(data_lines(landed).unionByName(released)
                                 .join(known.unionByName(arrived), SOURCE_DELIVERY, "left")).persist()
            handle(lines.where("header IS NOT NULL"), landed, epoch)
            waiting.write(lines.where("header IS NULL").drop("header", "reason"), epoch)
            headers.write(arrived, epoch)
            for rows in (lines, arrived, landed):
                rows.unpersist()
        rows = drops_stream(self.spark, self.inputs, self.files_per_batch)
        if source is not None:
            rows = rows.where(F.col("source") == source)
        query = (rows.writeStream.foreachBatch(batch)
                 .option("checkpointLocation", f"{self.workspace}/progress/{name}")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    def headless(self, name: str) -> DataFrame:
        """Lines of the stream ``name`` whose header has not landed, which counts as rejected."""
        return self._waiting(name).read().join(self._headers(name).read(), SOURCE_DELIVERY, "left_anti")


# -- folds of the logs --

def earliest_delivery(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (file_path, line_no): the values of its earliest delivery."""
    version = F.struct("received_at", *[F.col(c) for c in columns])
    return (lines.groupBy("file_path", "line_no")
            .agg(F.min(version).alias("v"))
            .select(*[F.col(f"v.{c}").alias(c) for c in columns],
                    "file_path", "line_no", F.col("v.received_at").alias("received_at")))


ALERT_COLUMNS = ["incident_id", "incident_date", "incident_type", "impact_score", "region"]


INGEST_LOG = "incident_lines"
ALERT_LOG = "alerts"


def earliest_candidates(job: DropsStreamJob, log_name: str, ddl: str) -> DataFrame:
    """Logged lines of an earliest-delivery table: a compacted snapshot plus newer epochs."""
    log, store = job.log(log_name, ddl), _state_store(job)
    marker = f"{log_name}.epoch"
    if store.exists(log_name) and store.marked(marker):
        folded = int(store.read_mark(marker))
        return store.read(log_name).unionByName(log.read(after=folded), allowMissingColumns=True)
    return log.read()


def compact_earliest(job: DropsStreamJob, log_name: str, ddl: str, columns: list[str]) -> int | None:
    """Fold an earliest-delivery log up to its newest epoch into a snapshot; returns that epoch."""
    newest = job.log(log_name, ddl).newest_epoch()
    if newest is None:
        return None
    store = _state_store(job)
    store.write(earliest_delivery(earliest_candidates(job, log_name, ddl), columns), log_name)
    store.mark(f"{log_name}.epoch", str(newest))
    return newest


def ingest_incidents(job: DropsStreamJob) -> DataFrame:
    """The valid incident lines that have landed, each once; the others become the quarantine table."""
    ddl = _lines_ddl(INCIDENT_SCHEMA)
    lines = job.log(INGEST_LOG, ddl)
    quarantine = job.log("quarantine", "source string, file_path string, received_at timestamp, "
                                       "line_no int, reason string, line string")

    def handle(headed, landed, epoch):
        lines.write(valid_lines(headed, INCIDENT_SCHEMA), epoch)
        quarantine.write(invalid_lines(headed.where(F.col("source") == INCIDENT_SCHEMA.source)), epoch)
    job.run("incident_ingest", handle, INCIDENT_SCHEMA.source)
    headless = job.headless("incident_ingest").where(F.col("source") == INCIDENT_SCHEMA.source)
    _state_store(job).write(quarantine.read().unionByName(
        invalid_lines(headless.selectExpr("*", "CAST(NULL AS STRING) AS header"))), QUARANTINE_TABLE)
    return earliest_delivery(earliest_candidates(job, INGEST_LOG, ddl), INCIDENT_SCHEMA.names)


def ingest_quarantine(job: DropsStreamJob) -> DataFrame:
    """Incident lines that the last ingest could not take, those without a header included."""
    return _state_store(job).read(QUARANTINE_TABLE)


def compact_ingested(job: DropsStreamJob) -> int | None:
    """Fold the ingested incident lines into a snapshot of earliest deliveries."""
    return compact_earliest(job, INGEST_LOG, _lines_ddl(INCIDENT_SCHEMA), INCIDENT_SCHEMA.names)


def critical_alerts(job: DropsStreamJob) -> DataFrame:
    ddl = _lines_ddl(INCIDENT_SCHEMA)
    alerts = job.log(ALERT_LOG, ddl)

    def handle(headed, landed, epoch):
        alerts.write(valid_lines(headed, INCIDENT_SCHEMA).where(is_critical()), epoch)
    job.run("critical_alerts", handle, INCIDENT_SCHEMA.source)
    return earliest_delivery(earliest_candidates(job, ALERT_LOG, ddl), ALERT_COLUMNS)


def compact_alerts(job: DropsStreamJob) -> int | None:
    """Fold the alert log into a snapshot of earliest deliveries."""
    return compact_earliest(job, ALERT_LOG, _lines_ddl(INCIDENT_SCHEMA), ALERT_COLUMNS)


UPSERT_LOG = "incident_updates"
MATCH_LOG = "match_lines"


def _state_store(job: DropsStreamJob) -> ReportStore:
    return ReportStore(job.spark, f"{job.workspace}/state")


def latest_candidates(job: DropsStreamJob, log_name: str, schema, base: DataFrame | None) -> DataFrame:
    """(_id, version) candidates of a latest-version table fed by the log ``log_name``.

    With a compacted snapshot: the snapshot plus lines of later epochs; else the
    base table (if any) plus every logged line. Snapshot versions keep their
    ordering key, so a late file with older lines still cannot override them.
    """
    log, store = job.log(log_name, _lines_ddl(schema)), _state_store(job)
    marker = f"{log_name}.epoch"
    if store.exists(log_name) and store.marked(marker):
        folded = int(store.read_mark(marker))
        return store.read(log_name).unionByName(versions(None, log.read(after=folded), schema))
    return versions(base, log.read(), schema)


def compact_latest(job: DropsStreamJob, log_name: str, schema, base: DataFrame | None) -> int | None:
    """Fold a latest-version log up to its newest epoch into a snapshot; returns that epoch.

    The snapshot is written before the marker naming its epoch, so a stop in
    between leaves a marker that is older than the snapshot, and re-reading the
    epochs after it changes nothing (taking the newest version is idempotent).
    """
    newest = job.log(log_name, _lines_ddl(schema)).newest_epoch()
    if newest is None:
        return None
    store = _state_store(job)
    store.write(newest_versions(latest_candidates(job, log_name, schema, base)), log_name)
    store.mark(f"{log_name}.epoch", str(newest))
    return newest


def current_incidents(job: DropsStreamJob, base: DataFrame) -> DataFrame:
    """The incident table as of every logged update."""
    return newest_versions(latest_candidates(job, UPSERT_LOG, INCIDENT_SCHEMA, base)).select(
        "version.row.*")


def compact_upserts(job: DropsStreamJob, base: DataFrame) -> int | None:
    """Fold the incident update log into a snapshot."""
    return compact_latest(job, UPSERT_LOG, INCIDENT_SCHEMA, base)


def compact_match_lines(job: DropsStreamJob) -> int | None:
    """Fold the delivered match line log into a snapshot of the current match set."""
    return compact_latest(job, MATCH_LOG, MATCH_SCHEMA, None)


def upsert_incidents(job: DropsStreamJob, base: DataFrame) -> DataFrame:
    lines = job.log(UPSERT_LOG, _lines_ddl(INCIDENT_SCHEMA))

    def handle(headed, landed, epoch):
        lines.write(valid_lines(headed, INCIDENT_SCHEMA), epoch)
    job.run("incident_upsert", handle, INCIDENT_SCHEMA.source)
    return current_incidents(job, base)


_HOUR = f"{utc_hour_sql('received_at')} AS hour_start"


def delivery_counts(job: DropsStreamJob) -> DataFrame:
    """Deliveries, data lines and rejected lines per source and hour of arrival."""
    partials = job.log("delivery_counts", "source string, hour_start timestamp, file_path string, "
                                          "received_at timestamp, data_lines bigint, rejected_lines bigint")

    def counted(rows: DataFrame, data: str, rejected: str) -> DataFrame:
        return rows.groupBy("source", *DELIVERY).agg(
            F.expr(f"{data} AS data_lines"), F.expr(f"{rejected} AS rejected_lines")).selectExpr(
            "source", _HOUR, *DELIVERY, "data_lines", "rejected_lines")

    def handle(headed, landed, epoch):
        is_data = "line_no > 1 AND line NOT IN ('', '\\r')"
        partials.write(counted(landed, f"count_if({is_data})", "0L").unionByName(
            counted(invalid_lines(headed), "0L", "count(1)")), epoch)
    job.run("delivery_counts", handle)
    headless = counted(job.headless("delivery_counts"), "0L", "count(1)")
    return (partials.read().unionByName(headless).groupBy("source", "hour_start")
            .agg(F.count_distinct(*DELIVERY).alias("deliveries"),
                 F.sum("data_lines").alias("data_lines"),
                 F.sum("rejected_lines").alias("rejected_lines")))


def quarantine_counts(job: DropsStreamJob) -> DataFrame:
    """Rejected lines per source, reason and hour of arrival."""
    partials = job.log("quarantine_counts", "source string, reason string, hour_start timestamp, "
                                            "rejected_lines bigint")
    keys = ["source", "reason", "hour_start"]

    def counted(rows: DataFrame) -> DataFrame:
        return rows.selectExpr("source", "reason", _HOUR).groupBy(*keys).agg(F.expr("count(1) AS rejected_lines"))

    job.run("quarantine_counts", lambda headed, landed, epoch: partials.write(counted(invalid_lines(headed)), epoch))
    headless = counted(invalid_lines(job.headless("quarantine_counts").selectExpr("*", "CAST(NULL AS STRING) AS header")))
    return partials.read().unionByName(headless).groupBy(*keys).agg(F.sum("rejected_lines").alias("rejected_lines"))


def weekly_team_table(job: DropsStreamJob) -> DataFrame:
    lines = job.log(MATCH_LOG, _lines_ddl(MATCH_SCHEMA))

    def handle(headed, landed, epoch):
        lines.write(valid_lines(headed, MATCH_SCHEMA), epoch)
    job.run("weekly_team_table", handle, MATCH_SCHEMA.source)
    current = newest_versions(latest_candidates(job, MATCH_LOG, MATCH_SCHEMA, None))
    return weekly_team_performance(current.select("version.row.*"))


def _new_stream(spark: SparkSession, root: str, label: str) -> DropsStreamJob:
    return DropsStreamJob(spark, root, fresh_workspace(spark, label))


def stream_incident_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_incidents(_new_stream(spark, root, "stream-ingest"))


def stream_critical_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return critical_alerts(_new_stream(spark, root, "stream-alerts"))


def stream_incident_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_incidents(_new_stream(spark, root, "stream-upsert"), read_table(spark, root, INCIDENTS))


def stream_delivery_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_counts(_new_stream(spark, root, "stream-counts"))


def stream_quarantine_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_counts(_new_stream(spark, root, "stream-quarantine"))


def stream_weekly_team_table_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_team_table(_new_stream(spark, root, "stream-weekly"))
