"""Small builders for invented test rows."""

from __future__ import annotations

import datetime as dt

from scorebook.sources.schemas import INCIDENT_SCHEMA, MATCH_SCHEMA, PLAYER_STAT_SCHEMA

_DEFAULTS = {
    "string": "x", "date": dt.date(2025, 3, 1), "int": 1, "double": 1.0, "boolean": True,
}


def frame(spark, schema, rows: list[dict]):
    """A DataFrame with ``schema``'s columns; omitted columns get one valid constant."""
    data = []
    for row in rows:
        data.append(tuple(row[c.name] if c.name in row else _DEFAULTS[c.kind]
                          for c in schema.columns))
    return spark.createDataFrame(data, schema.struct)


def incidents(spark, rows):
    return frame(spark, INCIDENT_SCHEMA, rows)


def matches(spark, rows):
    return frame(spark, MATCH_SCHEMA, rows)


def player_stats(spark, rows):
    return frame(spark, PLAYER_STAT_SCHEMA, rows)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
