"""Declarative data-quality checks as DataFrames of violations.

A check passes when its violation frame is empty. Rules of one relation that
look at single rows (not-null, accepted values) are evaluated in one scan of
that relation: each row emits the ids of the rules it breaks, which are then
counted with map-side combining, so a hot value costs no more than a cold one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: int
    relation: str
    column_name: str
    check_name: str
    accepted_values: tuple[str, ...] | None = None
    parent_relation: str | None = None
    parent_column: str | None = None


def rules_from_rows(rows) -> list[Rule]:
    """Rules from ``check_rules`` rows (a small declaration table)."""
    return [Rule(int(r["rule_id"]), r["relation"], r["column_name"], r["check_name"],
                 tuple(r["accepted_values"]) if r["accepted_values"] is not None else None,
                 r["parent_relation"], r["parent_column"]) for r in rows]


def _tag_sql(rule: Rule) -> list[str]:
    return [f"CAST({rule.rule_id} AS BIGINT) AS rule_id", f"'{rule.relation}' AS relation",
            f"'{rule.column_name}' AS column_name"]


def quoted(values) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def broken_sql(rule: Rule) -> str:
    """SQL condition true when a row breaks a row-level rule."""
    c = f"`{rule.column_name}`"
    if rule.check_name == "not_null":
        return f"{c} IS NULL"
    if rule.check_name == "accepted_values":
        listed = quoted(rule.accepted_values or ())
        return f"{c} IS NOT NULL AND NOT ({c} IN ({listed}))" if listed else f"{c} IS NOT NULL"
    raise ValueError(rule.check_name)


def _explode_broken(df: DataFrame, rules: list[Rule], payload) -> DataFrame:
    """Rows (rule_id, payload) for every rule a row breaks, in one pass over ``df``."""
    hits = ", ".join(f"CASE WHEN {broken_sql(r)} THEN named_struct('rule_id', CAST({r.rule_id} AS BIGINT), "
                     f"'payload', CAST({payload(r)} AS STRING)) END" for r in rules)
    return df.selectExpr(f"explode(filter(array({hits}), x -> x IS NOT NULL)) AS hit").selectExpr(
        "hit.rule_id", "hit.payload")


def _attach_rules(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add relation and column name to per-rule rows (rule metadata is a literal map)."""
    relation = ", ".join(f"{r.rule_id}, '{r.relation}'" for r in rules)
    column = ", ".join(f"{r.rule_id}, '{r.column_name}'" for r in rules)
    return counts.selectExpr("*", f"map({relation})[rule_id] AS relation",
                             f"map({column})[rule_id] AS column_name")


def not_null_violations(df: DataFrame, rules: list[Rule], record_column: str) -> DataFrame:
    """(rule_id, relation, column_name, record_id, violations) for NULLs in rule columns."""
    if not rules:
        return None
    hits = _explode_broken(df, rules, lambda r: f"`{record_column}`")
    counts = hits.groupBy("rule_id", F.col("payload").alias("record_id")).agg(
        F.expr("count(1) AS violations"))
    return _attach_rules(counts, rules).select(
        "rule_id", "relation", "column_name", "record_id", "violations")


def accepted_value_violations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(rule_id, relation, column_name, value, occurrences) for values outside their lists."""
    if not rules:
        return None
    hits = _explode_broken(df, rules, lambda r: f"`{r.column_name}`")
    counts = hits.groupBy("rule_id", F.col("payload").alias("value")).agg(
        F.expr("count(1) AS occurrences"))
    return _attach_rules(counts, rules).select(
        "rule_id", "relation", "column_name", "value", "occurrences")


def unique_violations(df: DataFrame, rule: Rule) -> DataFrame:
    """(rule_id, relation, column_name, value, occurrences) for values held by several rows."""
    c = f"`{rule.column_name}`"
    return (df.where(f"{c} IS NOT NULL")
            .groupBy(F.expr(f"CAST({c} AS STRING) AS value"))
            .agg(F.expr("count(1) AS occurrences"))
            .where("occurrences > 1")
            .selectExpr(*_tag_sql(rule), "value", "occurrences"))


def relationship_violations(child: DataFrame, parent: DataFrame, rule: Rule) -> DataFrame:
    """(rule_id, relation, column_name, value, occurrences) for child keys with no parent.

    Child keys are counted first, so the anti join moves one row per distinct
    key instead of one per child row.
    """
    child_keys = (child.where(f"`{rule.column_name}` IS NOT NULL")
                  .groupBy(F.expr(f"`{rule.column_name}` AS value"))
                  .agg(F.expr("count(1) AS occurrences")))
    parent_keys = parent.selectExpr(f"`{rule.parent_column}` AS value").where(
        "value IS NOT NULL").distinct()
    return (child_keys.join(parent_keys, "value", "left_anti")
            .selectExpr(*_tag_sql(rule), "CAST(value AS STRING) AS value", "occurrences"))


def row_rule_failures(df: DataFrame, rules: list[Rule]) -> DataFrame | None:
    """(rule_id, failures) of a relation's not-null and accepted-value rules in one aggregate.

    not_null counts rows holding NULL; accepted_values counts distinct non-NULL
    values outside the list. One scan of ``df`` serves every such rule.
    """
    measures: dict[int, str] = {}
    for r in rules:
        if r.check_name == "not_null":
            measures[r.rule_id] = f"count_if({broken_sql(r)})"
        elif r.check_name == "accepted_values":
            measures[r.rule_id] = f"count(DISTINCT CASE WHEN {broken_sql(r)} THEN `{r.column_name}` END)"
    if not measures:
        return None
    stacked = "inline(array(" + ", ".join(
        f"named_struct('rule_id', CAST({i} AS BIGINT), 'failures', CAST(r{i} AS BIGINT))"
        for i in measures) + "))"
    return df.agg(*[F.expr(f"{m} AS r{i}") for i, m in measures.items()]).selectExpr(stacked)
