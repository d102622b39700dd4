"""The twelve datasets of one refresh, built lazily from the raw tables.

Raw tables are read as they are; staging relations and reports are derived
from them exactly as their own modules define. Nothing is computed until a
dataset is used, and each dataset is built at most once per ``Datasets``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import football, incidents, staging
from scorebook.sources.tables import INCIDENTS, MATCHES, PLAYER_STATS, read_table

STAGING_NAMES = ("stage_incidents", "stage_matches", "stage_player_stats")
REPORT_NAMES = ("critical_incidents", "incident_summary_by_type", "regional_analysis",
                "weekly_team_performance", "weekly_top_scorers", "weekly_player_form")

# Report name -> (builder, sort keys descending NULLs first).
REPORTS = {
    "critical_incidents": (lambda d: incidents.critical_incidents(d["stage_incidents"]),
                           incidents.CRITICAL_INCIDENTS_ORDER),
    "incident_summary_by_type": (lambda d: incidents.incident_summary_by_type(d["stage_incidents"]),
                                 incidents.SUMMARY_ORDER),
    "regional_analysis": (lambda d: incidents.regional_analysis(d["stage_incidents"]),
                          incidents.REGIONAL_ORDER),
    "weekly_team_performance": (lambda d: football.weekly_team_performance(d["stage_matches"]),
                                football.TEAM_ORDER),
    "weekly_top_scorers": (lambda d: football.weekly_top_scorers(d.player_weeks),
                           football.SCORER_ORDER),
    "weekly_player_form": (lambda d: football.weekly_player_form(d.player_weeks),
                           football.FORM_ORDER),
}

# Reports built from the weekly sums of players, the costliest step of a refresh.
PLAYER_REPORTS = ("weekly_top_scorers", "weekly_player_form")

STAGING_BUILDERS = {
    "stage_incidents": (INCIDENTS, staging.stage_incidents),
    "stage_matches": (MATCHES, staging.stage_matches),
    "stage_player_stats": (PLAYER_STATS, staging.stage_player_stats),
}


class Datasets:
    """Lazily built raw, staging and report relations of one input folder.

    ``overrides`` replaces any dataset by a given DataFrame (for example a
    report table read back from storage, or raw rows from another source), and
    ``player_weeks`` the weekly sums of players.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 loaded_at: dt.datetime | None = None,
                 overrides: dict[str, DataFrame] | None = None,
                 player_weeks: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.loaded_at = loaded_at
        self._built: dict[str, DataFrame] = dict(overrides or {})
        self._player_weeks = player_weeks

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        if name in (INCIDENTS, MATCHES, PLAYER_STATS):
            return read_table(self.spark, self.root, name)
        if name in STAGING_BUILDERS:
            raw_name, build = STAGING_BUILDERS[name]
            return build(self[raw_name], self.loaded_at)
        if name in REPORTS:
            return REPORTS[name][0](self)
        raise KeyError(f"unknown dataset {name!r}")

    @property
    def player_weeks(self) -> DataFrame:
        if self._player_weeks is None:
            self._player_weeks = football.player_weeks(self["stage_player_stats"],
                                                       self["stage_matches"])
        return self._player_weeks
