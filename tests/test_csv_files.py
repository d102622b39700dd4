"""Typed CSV loads: exact round trip, failing bad input, replacement without doubling."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from scorebook.sources.csv_files import load_raw_table, read_typed_csv, write_csv
from scorebook.sources.schemas import MATCH_SCHEMA
from scorebook.sources.storage import ReportStore
from scorebook.sources.tables import read_table
from tests.compare import normalized

HEADER = MATCH_SCHEMA.header


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_round_trip_of_the_match_table_is_exact(spark, sf0001, tmp_path):
    matches = read_table(spark, sf0001, "match_results")
    write_csv(matches, str(tmp_path / "csv"))
    store = ReportStore(spark, str(tmp_path / "raw"))
    loaded = load_raw_table(spark, str(tmp_path / "csv"), MATCH_SCHEMA, store)
    assert loaded.schema == MATCH_SCHEMA.struct
    assert normalized(loaded.collect()) == normalized(matches.collect())
    again = load_raw_table(spark, str(tmp_path / "csv"), MATCH_SCHEMA, store)
    assert again.count() == matches.count()


def test_seed_conventions(spark, tmp_path):
    # invented rows: NULL markers, an apostrophe in a stadium name
    path = _write(tmp_path / "m.csv", [
        HEADER,
        "G1,2024-01-06,2023-24,20,Ash,Birch,2,0,St Mary's,40000,Ref",
        "G2,2024-01-07,2023-24,NULL,Ash,Birch,NULL,1,Park,NULL,NULL",
    ])
    rows = {r.match_id: r for r in read_typed_csv(spark, path, MATCH_SCHEMA).collect()}
    assert rows["G1"].stadium == "St Mary's" and rows["G1"].week == 20
    assert rows["G2"].week is None and rows["G2"].home_score is None and rows["G2"].referee is None


@pytest.mark.parametrize("bad", [
    "G1,2024-01-06,2023-24,twenty,Ash,Birch,2,0,Park,1,Ref",
    "G1,2024-01-06," + "S" * 21 + ",20,Ash,Birch,2,0,Park,1,Ref",
])
def test_bad_input_fails_the_load(spark, tmp_path, bad):
    path = _write(tmp_path / "bad.csv", [HEADER, bad])
    store = ReportStore(spark, str(tmp_path / "raw"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_raw_table(spark, path, MATCH_SCHEMA, store)
    assert not store.exists(MATCH_SCHEMA.table)
