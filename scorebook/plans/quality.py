"""Declared checks on staging relations and reports, and the pass/fail report.

Rules come from the ``check_rules`` declaration table. Relations are named as
datasets (``stage_incidents``, ``weekly_player_form``, ``match_results`` ...)
and built by :class:`scorebook.plans.datasets.Datasets`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.checks import (
    Rule, accepted_value_violations, not_null_violations, relationship_violations,
    row_rule_failures, rules_from_rows, unique_violations,
)
from scorebook.plans.common import report_store, write_report
from scorebook.plans.datasets import STAGING_NAMES, Datasets
from scorebook.plans.loads import replace_raw_tables
from scorebook.session import fresh_workspace
from scorebook.sources.storage import ReportStore
from scorebook.sources.tables import CHECK_RULES, CSV_DROPS, RAW_TABLES, read_table

QUALITY_COLUMNS = ["rule_id", "relation", "column_name", "check_name", "failures", "passed"]


def load_rules(check_rules: DataFrame, relations=None, check_name: str | None = None) -> list[Rule]:
    """Declared rules, optionally limited to some relations and one kind of check."""
    rules = rules_from_rows(check_rules.orderBy("rule_id").collect())
    return [r for r in rules
            if (relations is None or r.relation in relations)
            and (check_name is None or r.check_name == check_name)]


def _by_relation(rules: list[Rule]) -> dict[str, list[Rule]]:
    grouped: dict[str, list[Rule]] = {}
    for r in rules:
        grouped.setdefault(r.relation, []).append(r)
    return grouped


def _union(frames: list[DataFrame | None]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def not_null_report(data: Datasets, rules: list[Rule]) -> DataFrame:
    """One row per (rule_id, record_id): records whose rule column is NULL."""
    frames = []
    for relation, rs in _by_relation([r for r in rules if r.check_name == "not_null"]).items():
        df = data[relation]
        frames.append(not_null_violations(df, rs, df.columns[0]))
    return _union(frames) or _empty(
        data.spark, "rule_id bigint, relation string, column_name string, record_id string, violations bigint")


def unique_report(data: Datasets, rules: list[Rule]) -> DataFrame:
    """One row per (rule_id, value) held by more than one row."""
    frames = [unique_violations(data[r.relation], r) for r in rules if r.check_name == "unique"]
    return _union(frames) or _empty(data.spark, _VALUE_DDL)


def accepted_values_report(data: Datasets, rules: list[Rule]) -> DataFrame:
    """One row per (rule_id, value) outside the rule's accepted list."""
    frames = [accepted_value_violations(data[relation], rs) for relation, rs in
              _by_relation([r for r in rules if r.check_name == "accepted_values"]).items()]
    return _union(frames) or _empty(data.spark, _VALUE_DDL)


def relationship_report(data: Datasets, rules: list[Rule]) -> DataFrame:
    """One row per (rule_id, value): child keys with no row in the parent relation."""
    frames = [relationship_violations(data[r.relation], data[r.parent_relation], r)
              for r in rules if r.check_name == "relationship"]
    return _union(frames) or _empty(data.spark, _VALUE_DDL)


_VALUE_DDL = "rule_id bigint, relation string, column_name string, value string, occurrences bigint"


def rule_failures(data: Datasets, rules: list[Rule]) -> DataFrame:
    """(rule_id, failures) for every rule, one row per rule.

    not_null: rows with NULL; unique: distinct repeated values; accepted_values:
    distinct values outside the list; relationship: child rows with no parent.
    Row-level rules of a relation share one aggregate over it.
    """
    frames = [row_rule_failures(data[relation], rs)
              for relation, rs in _by_relation(rules).items()]
    for r in rules:
        if r.check_name == "unique":
            found = unique_violations(data[r.relation], r)
            frames.append(found.agg(F.expr(f"CAST({r.rule_id} AS BIGINT) AS rule_id"),
                                    F.expr("count(1) AS failures")))
        elif r.check_name == "relationship":
            found = relationship_violations(data[r.relation], data[r.parent_relation], r)
            frames.append(found.agg(F.expr(f"CAST({r.rule_id} AS BIGINT) AS rule_id"),
                                    F.expr("CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS failures")))
    return _union(frames)


def quality_report(data: Datasets, check_rules: DataFrame, relations=None) -> DataFrame:
    """One pass/fail line per declared rule (limited to ``relations`` when given)."""
    rules = load_rules(check_rules, relations)
    failures = rule_failures(data, rules)
    ids = [r.rule_id for r in rules]
    declared = (check_rules.where(F.col("rule_id").isin(ids))
                .select("rule_id", "relation", "column_name", "check_name"))
    return (failures.join(declared, "rule_id", "right")
            .selectExpr("rule_id", "relation", "column_name", "check_name",
                        "CAST(coalesce(failures, 0) AS BIGINT) AS failures",
                        "coalesce(failures, 0) = 0 AS passed")
            .orderBy("rule_id"))


def _staging_check(spark: SparkSession, root: str, check_name: str, report) -> DataFrame:
    data = Datasets(spark, root)
    rules = load_rules(read_table(spark, root, CHECK_RULES), STAGING_NAMES, check_name)
    return report(data, rules)


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return _staging_check(spark, root, "not_null", not_null_report)


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return _staging_check(spark, root, "unique", unique_report)


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    return _staging_check(spark, root, "accepted_values", accepted_values_report)


def check_relationship_job(spark: SparkSession, root: str) -> DataFrame:
    return _staging_check(spark, root, "relationship", relationship_report)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    report = quality_report(Datasets(spark, root), read_table(spark, root, CHECK_RULES))
    return write_report(spark, report, "quality_report", [F.asc("rule_id")])


def check_notifications(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rules that newly fail, still fail or have recovered between two quality reports."""
    before = previous.selectExpr("rule_id", "failures AS previous_failures")
    return (current.select("rule_id", "relation", "column_name", "check_name", "failures").join(before, "rule_id")
            .where("failures > 0 OR previous_failures > 0")
            .selectExpr("rule_id", "relation", "column_name", "check_name",
                        """CASE WHEN previous_failures = 0 THEN 'new' WHEN failures = 0 THEN 'recovered'
                                ELSE 'ongoing' END AS state""", "previous_failures", "failures"))


def check_notifications_job(spark: SparkSession, root: str) -> DataFrame:
    """Notifications for a load of the delivered lines over the stored raw tables."""
    rules = read_table(spark, root, CHECK_RULES)
    loaded = ReportStore(spark, fresh_workspace(spark, "loaded"))
    replace_raw_tables(read_table(spark, root, CSV_DROPS), loaded)
    previous = quality_report(Datasets(spark, root), rules)
    current = quality_report(Datasets(spark, overrides={name: loaded.read(name) for name in RAW_TABLES}), rules)
    # Kept for comparison with the next load.
    current = write_report(spark, current, "last_check_results", [F.asc("rule_id")], report_store(spark))
    return check_notifications(previous, current)
