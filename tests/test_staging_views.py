"""Staging views follow the raw table's files."""

import datetime as dt

from scorebook.plans.loads import replace_raw_tables
from scorebook.plans.refresh import Refresh
from scorebook.plans.staging import staged
from scorebook.sources.schemas import MATCH_SCHEMA
from scorebook.sources.storage import ReportStore
from tests.helpers import matches
from tests.test_refresh import _clean_inputs


def test_view_sees_appended_and_replaced_rows(spark, tmp_path):
    path = str(tmp_path / "match_results.parquet")
    matches(spark, [{"match_id": "A"}]).write.parquet(path)
    staged(spark, str(tmp_path), "stage_matches")
    ids = lambda: sorted(r.match_id for r in spark.sql("SELECT match_id FROM stage_matches").collect())
    assert ids() == ["A"]
    matches(spark, [{"match_id": "B"}, {"match_id": "C"}]).write.mode("append").parquet(path)
    assert ids() == ["A", "B", "C"]
    matches(spark, [{"match_id": "D"}]).write.mode("overwrite").parquet(path)
    assert ids() == ["D"]


def _ids(spark):
    return sorted(r.match_id for r in spark.sql("SELECT match_id FROM stage_matches").collect())


def test_views_stay_fresh_after_a_full_refresh(spark, sf0001, tmp_path):
    inputs = _clean_inputs(spark, str(tmp_path / "in"), sf0001)
    Refresh(spark, inputs, ReportStore(spark, str(tmp_path / "reports"))).run_all()
    path = f"{inputs}/match_results.parquet"
    assert len(_ids(spark)) == 10
    matches(spark, [{"match_id": "X"}]).write.mode("append").parquet(path)
    assert len(_ids(spark)) == 11
    matches(spark, [{"match_id": "Y"}]).write.mode("overwrite").parquet(path)
    assert _ids(spark) == ["Y"]


def test_views_follow_the_next_load(spark, sf0001, tmp_path):
    inputs = _clean_inputs(spark, str(tmp_path / "in"), sf0001)
    store = ReportStore(spark, str(tmp_path / "loaded"))
    # Invented deliveries of one match each.
    at = dt.datetime(2024, 3, 5)
    for match in ("A", "B"):
        lines = [MATCH_SCHEMA.header, f"{match},2024-03-02,2023-24,3,Ash,Birch,1,0,Park,100,Ref"]
        drops = spark.createDataFrame([(f"{match}.csv", "matches", n, at, line) for n, line in enumerate(lines, 1)],
                                      "file_path string, source string, line_no int, received_at timestamp, line string")
        replace_raw_tables(drops, store)
        if match == "A":
            Refresh(spark, inputs, store, loaded=store).run_all()
        assert _ids(spark) == [match]
