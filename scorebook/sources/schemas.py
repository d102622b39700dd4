"""Declared schemas of the three raw inputs.

Each column has a Spark type and, for strings, a width in characters. The
delivered CSV files must carry exactly these headers, in this order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    kind: str           # string, date, int, double, boolean
    width: int | None = None


@dataclass(frozen=True)
class RawSchema:
    table: str
    source: str         # value of csv_drops.source for this table's files
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def header(self) -> str:
        return ",".join(self.names)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.kind]) for c in self.columns])

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}


_SPARK_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}

# Incident reports: declared column order, types and string widths.
INCIDENT_SCHEMA = RawSchema("incident_reports", "incidents", (
    Column("incident_id", "string", 50),
    Column("incident_date", "date"),
    Column("incident_type", "string", 100),
    Column("severity", "string", 20),
    Column("affected_systems", "string", 200),
    Column("source_ip", "string", 50),
    Column("destination_ip", "string", 50),
    Column("attack_vector", "string", 100),
    Column("impact_score", "double"),
    Column("resolved", "boolean"),
    Column("resolution_time_hours", "double"),
    Column("detected_by", "string", 100),
    Column("region", "string", 50),
    Column("industry", "string", 50),
))

# Match results: declared column order, types and string widths.
MATCH_SCHEMA = RawSchema("match_results", "matches", (
    Column("match_id", "string", 50),
    Column("match_date", "date"),
    Column("season", "string", 20),
    Column("week", "int"),
    Column("home_team", "string", 100),
    Column("away_team", "string", 100),
    Column("home_score", "int"),
    Column("away_score", "int"),
    Column("stadium", "string", 200),
    Column("attendance", "int"),
    Column("referee", "string", 100),
))

# Player match lines: declared column order, types and string widths.
PLAYER_STAT_SCHEMA = RawSchema("player_match_stats", "player_stats", (
    Column("player_stat_id", "string", 50),
    Column("match_id", "string", 50),
    Column("player_name", "string", 100),
    Column("team", "string", 100),
    Column("position", "string", 50),
    Column("minutes_played", "int"),
    Column("goals", "int"),
    Column("assists", "int"),
    Column("shots", "int"),
    Column("shots_on_target", "int"),
    Column("passes_completed", "int"),
    Column("pass_accuracy", "double"),
    Column("tackles", "int"),
    Column("yellow_cards", "int"),
    Column("red_cards", "int"),
))

RAW_SCHEMAS = (INCIDENT_SCHEMA, MATCH_SCHEMA, PLAYER_STAT_SCHEMA)
SCHEMA_BY_SOURCE = {s.source: s for s in RAW_SCHEMAS}
SCHEMA_BY_TABLE = {s.table: s for s in RAW_SCHEMAS}
