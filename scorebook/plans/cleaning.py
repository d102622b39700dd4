"""Standardising incident labels to their declared values.

Labels that differ from a declared value only in case or in spaces around them
get that value. Rows that still break a declared rule are set aside unchanged.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.checks import Rule, broken_sql, quoted
from scorebook.plans.common import report_store
from scorebook.plans.quality import load_rules
from scorebook.sources.schemas import INCIDENT_SCHEMA
from scorebook.sources.tables import CHECK_RULES, INCIDENTS, read_table

CLEAN_TABLE = "clean_incidents"
SET_ASIDE_TABLE = "incidents_set_aside"


def _folded(value: str) -> str:
    """SQL for ``value`` without spaces around it and with A to Z in lower case."""
    return f"translate(trim(BOTH ' ' FROM {value}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _standard(column: str, rules: list[Rule]) -> str:
    accepted = [v for r in rules if r.check_name == "accepted_values" and r.column_name == column
                for v in r.accepted_values or ()]
    if not accepted:
        return f"`{column}`"
    cases = " ".join(f"WHEN {_folded(f'`{column}`')} = {_folded(quoted([v]))} THEN {quoted([v])}" for v in accepted)
    return f"CASE WHEN `{column}` IN ({quoted(accepted)}) THEN `{column}` {cases} ELSE `{column}` END AS `{column}`"


def clean_incidents(incidents: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """The standardised rows that keep all ``rules``, and the original ones of all others."""
    names = INCIDENT_SCHEMA.names
    own = [r for r in rules if r.column_name in names and r.check_name in ("not_null", "accepted_values")]
    broken = " OR ".join(f"({broken_sql(r)})" for r in own) or "false"
    rows = (incidents.selectExpr("struct(*) AS original", *[_standard(n, own) for n in names])
            .selectExpr("*", f"{broken} AS broken"))
    return rows.where("NOT broken").select(*names), rows.where("broken").select("original.*")


def clean_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    rules = load_rules(read_table(spark, root, CHECK_RULES), ("stage_incidents",))
    clean, set_aside = clean_incidents(read_table(spark, root, INCIDENTS), rules)
    store = report_store(spark)
    store.write(set_aside, SET_ASIDE_TABLE)
    store.write(clean, CLEAN_TABLE)
    return store.read(CLEAN_TABLE)
