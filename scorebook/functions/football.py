"""Match arithmetic shared by the football reports (Spark SQL expression text)."""

from __future__ import annotations


def match_outcome_sql(home: str, away: str, if_home: str, if_away: str,
                      otherwise: str = "'Draw'") -> str:
    """``if_home`` when home outscored away, ``if_away`` when away did, else ``otherwise``.

    Arguments are SQL expressions (quote literals). A NULL score compares as
    unknown, so it falls through to ``otherwise``.
    """
    return (f"CASE WHEN {home} > {away} THEN {if_home} WHEN {away} > {home} THEN {if_away} "
            f"ELSE {otherwise} END")


def points_sql(own: str, other: str) -> str:
    """League points from one side's view: 3 win, 1 draw, 0 loss; NULL if a score is NULL."""
    return f"CASE WHEN {own} > {other} THEN 3 WHEN {own} = {other} THEN 1 WHEN {own} < {other} THEN 0 END"
