"""Refresh jobs: rebuild staging relations and reports, run the declared
checks, and report per dataset.

Layers are built in dependency order: raw tables are read, staging relations
are published as session views, reports are written as versioned tables (see
:mod:`scorebook.sources.storage`), and the quality report is written last.
Checks on reports read the written tables, so a report is computed once.

A run is a list of named steps. Each finished step leaves a marker under the
run's folder; a run started again with the same ``run_id`` skips finished
writes and performs every unfinished one, so a stopped run ends in the same
state as an uninterrupted one. A failing step is retried up to
``max_retries`` times. Report writes never expose partial files, because a
version becomes current only after its job commit.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.plans import football
from scorebook.plans.common import descending, report_store
from scorebook.plans.datasets import PLAYER_REPORTS, REPORTS, STAGING_BUILDERS, STAGING_NAMES, Datasets
from scorebook.plans.loads import replace_raw_tables
from scorebook.plans.quality import load_rules, quality_report, rule_failures
from scorebook.plans.staging import STAGING, publish_staged
from scorebook.session import fresh_workspace
from scorebook.sources.storage import ReportStore
from scorebook.sources.tables import (
    CHECK_RULES, CSV_DROPS, DATASET_TAGS, MATCHES, RAW_TABLES, read_table, table_path,
)

RESULT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("failed_rules", T.LongType()),
])
GATED_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("refreshed", T.BooleanType()),
    T.StructField("blocking_rules", T.ArrayType(T.LongType())),
])
QUALITY_TABLE = "quality_report"
PLAYER_WEEKS_TABLE = "_player_weeks"  # exists only while the reports on players are written
PARALLEL_WRITES = 4  # independent report writes submitted as concurrent Spark jobs


class StepFailed(RuntimeError):
    """A refresh step failed on every attempt."""


@dataclass
class DatasetTag:
    dataset: str
    layer: str
    tags: tuple[str, ...]
    upstream: tuple[str, ...]


def read_tags(dataset_tags: DataFrame) -> list[DatasetTag]:
    """The dataset declarations (a small fixed table)."""
    return [DatasetTag(r["dataset"], r["layer"], tuple(r["tags"]), tuple(r["upstream"]))
            for r in dataset_tags.orderBy("dataset").collect()]


@dataclass
class Refresh:
    """One refresh run over the raw tables under ``inputs`` into ``store``."""

    spark: SparkSession
    inputs: str
    store: ReportStore
    loaded_at: dt.datetime | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    max_retries: int = 2
    before_step: Callable[[str, int], None] | None = None
    loaded: ReportStore | None = None  # its raw tables are read in place of those under ``inputs``

    def __post_init__(self):
        stored = [n for n in RAW_TABLES if self.loaded is not None and self.loaded.exists(n)]
        self.data = Datasets(self.spark, self.inputs, self.loaded_at, {n: self.loaded.read(n) for n in stored})
        self.sources = {n: self.loaded.publish(n) if n in stored else f"parquet.`{table_path(self.inputs, n)}`"
                        for n in RAW_TABLES}
        self.check_rules = read_table(self.spark, self.inputs, CHECK_RULES)
        self.tags = read_tags(read_table(self.spark, self.inputs, DATASET_TAGS))

    # -- steps --
    def _marker(self, step: str) -> str:
        return f"_runs/{self.run_id}/{step}.done"

    def step(self, name: str, action: Callable[[], None], journal: bool = True) -> None:
        """Run ``action`` unless a previous attempt of this run finished it."""
        if journal and self.store.marked(self._marker(name)):
            return
        last_error = None
        for attempt in range(self.max_retries + 1):
            try:
                if self.before_step is not None:
                    self.before_step(name, attempt)
                action()
                break
            except Exception as error:  # retried, then raised as StepFailed
                last_error = error
        else:
            raise StepFailed(f"step {name!r} failed {self.max_retries + 1} times") from last_error
        if journal:
            self.store.mark(self._marker(name))

    def publish_staging(self, names: Iterable[str] = STAGING_NAMES) -> None:
        for name in names:
            self.step(f"view-{name}", lambda n=name: publish_staged(
                self.spark, n, self.sources[STAGING[n][0]], self.loaded_at), journal=False)

    def write_report(self, name: str, data: Datasets | None = None) -> None:
        self.step(f"write-{name}", lambda: self.store.write((data or self.data)[name], name))

    def write_player_reports(self, names: list[str]) -> None:
        """Write several reports on players from one stored table of their weekly sums."""
        weeks: list[str] = []
        self.step("sum-player-weeks", lambda: weeks.append(
            self.store.write(self.data.player_weeks, PLAYER_WEEKS_TABLE)), journal=False)
        try:
            stored = Datasets(self.spark, player_weeks=self.spark.read.parquet(*weeks))
            self._at_once([(self.write_report, name, stored) for name in names])
        finally:
            self.store.discard(*weeks)

    def write_reports(self, names: list[str]) -> None:
        """Write independent reports as concurrent Spark jobs; raise the first failure.

        Every write finishes (or fails) before this returns, so the journal
        records each finished step even when another one failed.
        """
        players = [n for n in names if n in PLAYER_REPORTS and not self.store.marked(self._marker(f"write-{n}"))]
        if len(players) < 2:
            players = []
        self._at_once([(self.write_player_reports, players)] * bool(players)
                      + [(self.write_report, name) for name in names if name not in players])

    @staticmethod
    def _at_once(calls: list[tuple]) -> None:
        """Run calls, each a function and its arguments, in threads; raise the first failure when all have ended."""
        if not calls:
            return
        with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(calls))) as pool:
            futures = [pool.submit(*call) for call in calls]
        errors = [f.exception() for f in futures if f.exception() is not None]
        if errors:
            raise errors[0]

    def use_written(self, names: Iterable[str]) -> None:
        """Later reads of these reports use their stored tables."""
        for name in names:
            if self.store.exists(name):
                self.data._built[name] = self.store.read(name)

    def write_quality(self, relations=None) -> DataFrame:
        self.step(f"write-{QUALITY_TABLE}", lambda: self.store.write(
            quality_report(self.data, self.check_rules, relations), QUALITY_TABLE))
        return self.store.read(QUALITY_TABLE)

    # -- results --
    def row_counts(self, names: list[str]) -> dict[str, int]:
        """Row counts of datasets, from one job. A staging relation has its raw table's rows."""
        sources = {n: STAGING_BUILDERS[n][0] if n in STAGING_BUILDERS else n for n in names}
        frames = [self.data[s].agg(F.expr(f"'{s}' AS dataset"), F.expr("count(1) AS n"))
                  for s in sorted(set(sources.values()))]
        counted = {r["dataset"]: int(r["n"]) for r in reduce(DataFrame.unionByName, frames).collect()}
        return {n: counted[sources[n]] for n in names}

    def summary(self, selected: list[DatasetTag], quality: DataFrame) -> DataFrame:
        failed = {r["relation"]: r["n"] for r in quality.where("failures > 0")
                  .groupBy("relation").agg(F.expr("count(1) AS n")).collect()}
        counts = self.row_counts([t.dataset for t in selected])
        rows = [(t.dataset, t.layer, counts[t.dataset],
                 int(failed.get(t.dataset, 0)) if t.layer != "raw" else 0) for t in selected]
        return self.spark.createDataFrame(rows, RESULT_SCHEMA)

    def run_all(self) -> DataFrame:
        """Stage, write every report, write the quality report, then summarise."""
        self.publish_staging()
        reports = [t.dataset for t in self.tags if t.layer == "analytics"]
        self.write_reports(reports)
        self.use_written(reports)
        quality = self.write_quality()
        return self.summary(self.tags, quality)

    def run_selected(self, required: Iterable[str], excluded: Iterable[str] = ()) -> DataFrame:
        """Refresh only datasets whose tags hold every required tag and no excluded one."""
        required, excluded = set(required), set(excluded)
        if not required:
            raise ValueError("at least one required tag is needed")
        selected = [t for t in self.tags
                    if required <= set(t.tags) and not (excluded & set(t.tags))]
        if not selected:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return self._run(selected)

    def run_named(self, wanted: Iterable[str]) -> DataFrame:
        """Refresh the named datasets and all that they are built from; other reports stay as stored."""
        declared = {t.dataset: t for t in self.tags}
        unknown = set(wanted) - declared.keys()
        if unknown:
            raise ValueError(f"no such datasets: {', '.join(sorted(unknown))}")
        selected, open_names = set(), list(wanted)
        while open_names:
            name = open_names.pop()
            if name in declared and name not in selected:
                selected.add(name)
                open_names += declared[name].upstream
        return self._run([t for t in self.tags if t.dataset in selected])

    def _run(self, selected: list[DatasetTag]) -> DataFrame:
        """Stage, write and check the selected datasets only."""
        names = [t.dataset for t in selected]
        self.publish_staging([n for n in names if n in STAGING_NAMES])
        reports = [n for n in names if n in REPORTS]
        self.write_reports(reports)
        self.use_written(reports)
        checked = [n for n in names if n in STAGING_NAMES or n in REPORTS]
        quality = (self.write_quality(checked) if checked
                   else self.spark.createDataFrame([], "relation string, failures bigint"))
        return self.summary(selected, quality)

    def run_gated(self) -> DataFrame:
        """Write a report only when no relation it reads fails a declared check."""
        self.publish_staging()
        staging_rules = load_rules(self.check_rules, STAGING_NAMES)
        failing: dict[str, list[int]] = {}
        for row in rule_failures(self.data, staging_rules).where(F.col("failures") > 0).collect():
            rule = next(r for r in staging_rules if r.rule_id == row["rule_id"])
            failing.setdefault(rule.relation, []).append(rule.rule_id)
        results = []
        for tag in (t for t in self.tags if t.layer == "analytics"):
            blocking = sorted(i for rel in tag.upstream for i in failing.get(rel, []))
            results.append((tag.dataset, not blocking, blocking))
        self.write_reports([name for name, refreshed, _ in results if refreshed])
        return self.spark.createDataFrame(results, GATED_SCHEMA)


def _store(spark: SparkSession, label: str) -> ReportStore:
    return ReportStore(spark, fresh_workspace(spark, label))


def refresh_all_job(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, report_store(spark)).run_all()


def refresh_from_drops_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered lines into the raw tables, then stage, report and check those."""
    store = report_store(spark)
    replace_raw_tables(read_table(spark, root, CSV_DROPS), store)
    return Refresh(spark, root, store, loaded=store).run_all()


# -- history of runs --

HISTORY_TABLE = "_history"


def record_refresh(refresh: Refresh) -> DataFrame:
    """Run ``refresh``, append its outcome to the history in its store and return the whole history.

    Each run has a folder of its own in the history, so earlier rows never change.
    ``report_version`` grows from one write of a report to the next.
    """
    store = refresh.store
    result = refresh.run_all()
    written = [(t.dataset, store.version_number(t.dataset)) for t in refresh.tags if t.layer == "analytics"]
    versions = refresh.spark.createDataFrame(written, "dataset STRING, report_version BIGINT")
    rows = result.join(versions, "dataset", "left").select("dataset", "rows", "failed_rules", "report_version")
    folder = store.table_folder(HISTORY_TABLE)
    rows.write.parquet(f"{folder}/run={len(store.children(folder)) + 1}")
    return refresh.spark.read.option("basePath", folder).parquet(folder).select("run", *rows.columns)


def refresh_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history after two runs over the same inputs into a new store."""
    store = _store(spark, "refresh-history")
    record_refresh(Refresh(spark, root, store))
    return record_refresh(Refresh(spark, root, store))


# Tags used by the registered selective refresh: the football reports and raw tables.
SELECTED_TAGS = ("premier_league",)
EXCLUDED_TAGS = ("staging",)


def refresh_by_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, report_store(spark)).run_selected(
        SELECTED_TAGS, EXCLUDED_TAGS)


def refresh_gated_job(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, report_store(spark)).run_gated()


class _StopOnce:
    """Fails the first attempt of one step, to exercise retries and resumption."""

    def __init__(self, step: str):
        self.step, self.fired = step, False

    def __call__(self, name: str, attempt: int) -> None:
        if name == self.step and not self.fired:
            self.fired = True
            raise RuntimeError(f"stopped during {name}")


def refresh_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped midway and resumed; ends equal to one uninterrupted run.

    The first run stops during the write of a report with no retries left;
    the second run with the same run id resumes, retrying a failing step.
    """
    store = report_store(spark)
    first = Refresh(spark, root, store, max_retries=0,
                    before_step=_StopOnce("write-weekly_team_performance"))
    try:
        first.run_all()
    except StepFailed:
        pass
    resumed = Refresh(spark, root, store, run_id=first.run_id, max_retries=2,
                      before_step=_StopOnce(f"write-{QUALITY_TABLE}"))
    return resumed.run_all()


# Dataset refreshed by name when none is given.
DEFAULT_NAMES = ("critical_incidents",)


def refresh_by_name_job(spark: SparkSession, root: str, names: Iterable[str] = DEFAULT_NAMES) -> DataFrame:
    """Refresh the named datasets with everything they are built from."""
    return Refresh(spark, root, report_store(spark)).run_named(names)


# -- incremental weekly team report --

WEEKLY_TABLE = "weekly_team_performance"


def write_weekly_team_table(matches: DataFrame, store: ReportStore) -> None:
    """Full build of the weekly team report."""
    store.write(football.weekly_team_performance(matches), WEEKLY_TABLE, partition_by=["week"])


def incremental_weekly_refresh(store: ReportStore, matches: DataFrame, from_week: int) -> DataFrame:
    """Replace the stored weeks from ``from_week`` on with a recomputation from all matches.

    Earlier weeks and the NULL week are carried over as stored. Both parts become
    one new version of the table, so a week that has no matches any more is gone.
    """
    stored = store.read(WEEKLY_TABLE)
    fresh = football.weekly_team_performance(matches).where(F.col("week") >= from_week)
    kept = stored.where(F.col("week").isNull() | (F.col("week") < from_week)).select(*fresh.columns)
    store.write(kept.unionByName(fresh), WEEKLY_TABLE, partition_by=["week"])
    return store.read(WEEKLY_TABLE).select(*fresh.columns)


# Week from which the registered incremental refresh recomputes.
INCREMENTAL_FROM_WEEK = 20


def incremental_weekly_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "weekly-team")
    matches = read_table(spark, root, MATCHES)
    write_weekly_team_table(matches, store)
    return incremental_weekly_refresh(store, matches, INCREMENTAL_FROM_WEEK).orderBy(
        *descending(football.TEAM_ORDER))
