"""Refreshes of only those datasets that changed, and of all that is built from them.

After each run the store keeps a digest of every dataset's definition and of the
rows of every raw table. The next run compares them: what differs is affected, and
so is every dataset that reads an affected one. Digests are stored last, so a run
that stops midway is made up for by the next one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans.datasets import REPORTS, Datasets
from scorebook.plans.quality import load_rules, quality_report
from scorebook.plans.refresh import QUALITY_TABLE, DatasetTag, Refresh
from scorebook.sources.schemas import RAW_SCHEMAS
from scorebook.sources.tables import CHECK_RULES, RAW_TABLES

STATE_TABLE = "_refresh_state"
PLAN_FIELDS = "spark.sql.debug.maxToStringFields"


def definitions(spark: SparkSession, tags: Iterable[DatasetTag]) -> dict[str, str]:
    """A digest of each dataset's analysed plan over empty raw tables, and of what it reads."""
    data = Datasets(spark, overrides={s.table: spark.createDataFrame([], s.struct) for s in RAW_SCHEMAS})
    shown = spark.conf.get(PLAN_FIELDS)
    spark.conf.set(PLAN_FIELDS, "1000")
    try:
        plans = {t.dataset: data[t.dataset]._jdf.queryExecution().analyzed().toString() for t in tags}
    finally:
        spark.conf.set(PLAN_FIELDS, shown)
    # Numbers behind # tell apart columns of one session and differ between runs.
    return {t.dataset: sha256(f"{re.sub('#[0-9]+L?', '', plans[t.dataset])}{sorted(t.upstream)}".encode()).hexdigest()
            for t in tags}


def contents(tables: dict[str, DataFrame]) -> dict[str, str]:
    """A digest of each table's rows that counts repeats and ignores their order, from one job."""
    def digest(name: str, rows: DataFrame) -> DataFrame:
        # Hashing skips NULLs, so each value comes with a note whether there is one.
        values = ", ".join(f"`{c}` IS NULL, `{c}`" for c in rows.columns)
        return rows.selectExpr(f"CAST(xxhash64({values}) AS DECIMAL(38, 0)) AS h").selectExpr(
            f"'{name}' AS name", "concat(count(1), ':', coalesce(sum(h), 0)) AS digest")

    found = reduce(DataFrame.unionByName, [digest(*table) for table in tables.items()])
    return {r["name"]: r["digest"] for r in found.collect()}


def _state(refresh: Refresh) -> dict[str, str]:
    """What tells whether a dataset, or the table of declared checks, is the same as in another run."""
    rows = contents({CHECK_RULES: refresh.check_rules, **{n: refresh.data[n] for n in RAW_TABLES}})
    defined = definitions(refresh.spark, refresh.tags)
    return {name: defined.get(name, "") + rows.get(name, "") for name in {*defined, *rows}}


def remember(refresh: Refresh, state: dict[str, str] | None = None) -> None:
    """Keep the state of definitions and inputs behind the reports that ``refresh`` has written."""
    rows = sorted((state or _state(refresh)).items())
    refresh.store.write(refresh.spark.createDataFrame(rows, "dataset STRING, state STRING").coalesce(1), STATE_TABLE)


def affected_datasets(refresh: Refresh, state: dict[str, str]) -> set[str]:
    """Datasets that differ from the remembered state or were never written, and all that read them."""
    store = refresh.store
    before = dict(map(tuple, store.read(STATE_TABLE).collect())) if store.exists(STATE_TABLE) else {}
    affected = {t.dataset for t in refresh.tags if before.get(t.dataset) != state[t.dataset]
                or (t.dataset in REPORTS and not store.exists(t.dataset))}
    if before.get(CHECK_RULES) != state[CHECK_RULES] or not store.exists(QUALITY_TABLE):
        affected.add(CHECK_RULES)
    while more := {t.dataset for t in refresh.tags if affected.intersection(t.upstream)} - affected:
        affected |= more
    return affected


def _recheck(refresh: Refresh, affected: set[str]) -> DataFrame:
    """The quality report, with only those rules evaluated again that read an affected dataset."""
    store = refresh.store
    due = [r.rule_id for r in load_rules(refresh.check_rules)
           if CHECK_RULES in affected or affected.intersection((r.relation, r.parent_relation))]
    if due:
        is_due = F.col("rule_id").isin(due)
        report = quality_report(refresh.data, refresh.check_rules.where(is_due))
        if CHECK_RULES not in affected:
            report = report.unionByName(store.read(QUALITY_TABLE).where(~is_due))
        refresh.step(f"write-{QUALITY_TABLE}", lambda: store.write(report.orderBy("rule_id"), QUALITY_TABLE))
    return store.read(QUALITY_TABLE)


def refresh_changed(refresh: Refresh) -> DataFrame:
    """Rebuild the affected datasets only; one row per dataset with ``affected``, rows and failed rules.

    Ends with the same tables as a full refresh. Reports that are not affected are not
    written again. Without a remembered state everything is affected.
    """
    state = _state(refresh)
    affected = affected_datasets(refresh, state)
    refresh.publish_staging()
    reports = [t.dataset for t in refresh.tags if t.dataset in REPORTS]
    refresh.write_reports([name for name in reports if name in affected])
    refresh.use_written(reports)
    result = refresh.summary(refresh.tags, _recheck(refresh, affected))
    remember(refresh, state)
    return result.select("dataset", "layer", F.col("dataset").isin(sorted(affected)).alias("affected"),
                         "rows", "failed_rules")
