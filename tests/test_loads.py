"""Typed parsing of delivered lines, quarantine reasons and latest-version upserts."""

import datetime as dt

import pytest

from scorebook.plans.loads import latest_by_id
from scorebook.sources.drops import rejected_lines, valid_rows
from scorebook.sources.schemas import MATCH_SCHEMA

HEADER = MATCH_SCHEMA.header
T0 = dt.datetime(2024, 3, 5, 10, 0, 0)
T1 = dt.datetime(2024, 3, 6, 10, 0, 0)


@pytest.fixture(scope="module")
def drops(spark):
    # Invented delivered match lines: a clean file with CR line ends and a blank line,
    # a redelivery with a correction, a file whose header has an extra column, and
    # lines with bad dates, numbers, field counts and widths.
    rows = [
        ("m/2024/03/05/a.csv", "matches", 1, T0, "﻿" + HEADER + "\r"),
        ("m/2024/03/05/a.csv", "matches", 2, T0, "G1,2024-03-02,2023-24,1,Ash,Birch,2,0,Park,100,Ref\r"),
        ("m/2024/03/05/a.csv", "matches", 3, T0, "G2,2024/03/02,2023-24,1,Ash,Birch,2,0,Park,100,Ref"),
        ("m/2024/03/05/a.csv", "matches", 4, T0, "G3,2024-02-30,2023-24,1,Ash,Birch,2,0,Park,100,Ref"),
        ("m/2024/03/05/a.csv", "matches", 5, T0, "G4,2024-03-02,2023-24,n/a,Ash,Birch,2,0,Park,100,Ref"),
        ("m/2024/03/05/a.csv", "matches", 6, T0, "G5,2024-03-02,2023-24,1,Ash,Birch,2,0,Park,100"),
        ("m/2024/03/05/a.csv", "matches", 7, T0, "G6,2024-03-02," + "S" * 21 + ",1,Ash,Birch,2,0,Park,100,Ref"),
        ("m/2024/03/05/a.csv", "matches", 8, T0, "G7,NULL,,1, Ash,Birch,NULL,,Park,,Ref"),
        ("m/2024/03/05/a.csv", "matches", 11, T0, "G10,2024-03-02,2023-24,1,Ash,Birch,2,0,Park, 5,Ref"),
        ("m/2024/03/05/a.csv", "matches", 9, T0, ""),
        ("m/2024/03/05/a.csv", "matches", 10, T0, "G8,2024-03-02,2023-24,99999999999,Ash,Birch,2,0,Park,100,Ref"),
        ("m/2024/03/05/a.csv", "matches", 2, T1, "G1,2024-03-02,2023-24,1,Ash,Birch,3,0,Park,100,Ref"),
        ("m/2024/03/05/a.csv", "matches", 1, T1, HEADER),
        ("m/2024/03/06/b.csv", "matches", 1, T0, HEADER + ",analyst_notes"),
        ("m/2024/03/06/b.csv", "matches", 2, T0, "G9,2024-03-02,2023-24,1,Ash,Birch,2,0,Park,100,Ref,x"),
    ]
    return spark.createDataFrame(rows, "file_path string, source string, line_no int, "
                                       "received_at timestamp, line string")


def test_valid_and_rejected_lines_partition_the_data_lines(drops):
    valid = {(r.file_path, r.received_at, r.line_no): r for r in valid_rows(drops, MATCH_SCHEMA).collect()}
    bad = {(r.file_path, r.received_at, r.line_no): r.reason for r in rejected_lines(drops).collect()}
    a = "m/2024/03/05/a.csv"
    assert set(valid) == {(a, T0, 2), (a, T0, 8), (a, T1, 2)}
    assert bad == {(a, T0, 3): "type", (a, T0, 4): "type", (a, T0, 5): "type", (a, T0, 6): "field_count",
                   (a, T0, 7): "width", (a, T0, 10): "type", (a, T0, 11): "type", ("m/2024/03/06/b.csv", T0, 2): "header"}
    g7 = valid[(a, T0, 8)]
    assert (g7.match_date, g7.season, g7.home_team, g7.home_score, g7.away_score) == (None, None, " Ash", None, None)
    assert g7.attendance is None and valid[(a, T0, 2)].referee == "Ref"


def test_latest_version_wins_and_base_rows_fill_in(spark, drops):
    # Invented base rows: G1 will be corrected by the later delivery, Z1 has no lines.
    base = spark.createDataFrame(
        [("G1", dt.date(2024, 3, 2), "2023-24", 1, "Ash", "Birch", 0, 0, "Park", 1, "Ref"),
         ("Z1", dt.date(2024, 3, 1), "2023-24", 1, "Ash", "Cedar", 1, 1, "Park", 1, "Ref"),
         (None, dt.date(2024, 3, 1), "2023-24", 1, "Ash", "Cedar", 1, 1, "Park", 1, "Ref")],
        MATCH_SCHEMA.struct)
    merged = {r.match_id: r for r in latest_by_id(base, valid_rows(drops, MATCH_SCHEMA), MATCH_SCHEMA).collect()}
    assert set(merged) == {"G1", "G7", "Z1"}
    assert merged["G1"].home_score == 3 and merged["Z1"].home_score == 1
    again = latest_by_id(latest_by_id(base, valid_rows(drops, MATCH_SCHEMA), MATCH_SCHEMA),
                         valid_rows(drops, MATCH_SCHEMA), MATCH_SCHEMA)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.values()))
