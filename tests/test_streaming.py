"""Streaming jobs: files landing in two phases, with a restart in between."""

import datetime as dt
import os

from pyspark.sql import functions as F

from scorebook.sources.drops import invalid_lines, rejected_lines, valid_lines, valid_rows
from scorebook.sources.schemas import INCIDENT_SCHEMA, MATCH_SCHEMA
from scorebook.sources.tables import read_table
from scorebook.streaming import drops as drop_streams
from scorebook.streaming.drops import (
    DROPS_SCHEMA, DropsStreamJob, compact_ingested, earliest_delivery, ingest_incidents, ingest_quarantine,
    quarantine_counts,
)
from tests.compare import normalized


def _rows(df):
    return normalized(df.collect())


def test_ingest_resumes_without_loss_or_repeats(spark, sf0001, tmp_path):
    drops = read_table(spark, sf0001, "csv_drops")
    cut = drops.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    inputs = str(tmp_path / "landing")
    target = os.path.join(inputs, "csv_drops.parquet")
    drops.where(F.col("received_at") <= cut).write.parquet(target)
    workspace = str(tmp_path / "work")

    first = _rows(ingest_incidents(DropsStreamJob(spark, inputs, workspace)))
    compact_ingested(DropsStreamJob(spark, inputs, workspace))
    assert _rows(ingest_incidents(DropsStreamJob(spark, inputs, workspace))) == first
    drops.where(F.col("received_at") > cut).write.mode("append").parquet(target)
    final = _rows(ingest_incidents(DropsStreamJob(spark, inputs, workspace)))
    again = _rows(ingest_incidents(DropsStreamJob(spark, inputs, workspace)))

    expected = _rows(earliest_delivery(valid_rows(drops, INCIDENT_SCHEMA), INCIDENT_SCHEMA.names))
    assert 0 < len(first) <= len(final)
    assert final == expected
    assert again == final


def test_upsert_and_weekly_table_streams_equal_their_batch_forms(spark, sf0001, tmp_path):
    from scorebook.plans.football import weekly_team_performance
    from scorebook.plans.loads import latest_by_id
    from scorebook.streaming.drops import upsert_incidents, weekly_team_table

    drops = read_table(spark, sf0001, "csv_drops")
    base = read_table(spark, sf0001, "incident_reports")
    cut = drops.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    inputs = str(tmp_path / "landing")
    target = os.path.join(inputs, "csv_drops.parquet")
    drops.where(F.col("received_at") <= cut).write.parquet(target)
    workspace = str(tmp_path / "work")
    upsert_incidents(DropsStreamJob(spark, inputs, workspace), base).count()
    weekly_team_table(DropsStreamJob(spark, inputs, workspace)).count()
    drops.where(F.col("received_at") > cut).write.mode("append").parquet(target)

    upserted = _rows(upsert_incidents(DropsStreamJob(spark, inputs, workspace), base))
    assert upserted == _rows(latest_by_id(base, valid_rows(drops, INCIDENT_SCHEMA), INCIDENT_SCHEMA))
    weekly = _rows(weekly_team_table(DropsStreamJob(spark, inputs, workspace)))
    empty = spark.createDataFrame([], MATCH_SCHEMA.struct)
    current = latest_by_id(empty, valid_rows(drops, MATCH_SCHEMA), MATCH_SCHEMA)
    assert weekly == _rows(weekly_team_performance(current))


def test_compacted_upserts_equal_the_uncompacted_fold(spark, sf0001, tmp_path):
    from scorebook.plans.loads import latest_by_id
    from scorebook.streaming.drops import compact_upserts, upsert_incidents

    drops = read_table(spark, sf0001, "csv_drops")
    base = read_table(spark, sf0001, "incident_reports")
    cut = drops.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    inputs = str(tmp_path / "landing")
    target = os.path.join(inputs, "csv_drops.parquet")
    drops.where(F.col("received_at") <= cut).write.parquet(target)
    workspace = str(tmp_path / "work")
    before = _rows(upsert_incidents(DropsStreamJob(spark, inputs, workspace), base))
    assert compact_upserts(DropsStreamJob(spark, inputs, workspace), base) is not None
    assert _rows(upsert_incidents(DropsStreamJob(spark, inputs, workspace), base)) == before

    drops.where(F.col("received_at") > cut).write.mode("append").parquet(target)
    after = _rows(upsert_incidents(DropsStreamJob(spark, inputs, workspace), base))
    assert after == _rows(latest_by_id(base, valid_rows(drops, INCIDENT_SCHEMA), INCIDENT_SCHEMA))
    compact_upserts(DropsStreamJob(spark, inputs, workspace), base)
    compact_upserts(DropsStreamJob(spark, inputs, workspace), base)
    assert _rows(upsert_incidents(DropsStreamJob(spark, inputs, workspace), base)) == after


def test_compacted_match_lines_give_the_same_weekly_table(spark, sf0001, tmp_path):
    from scorebook.streaming.drops import compact_match_lines, weekly_team_table

    drops = read_table(spark, sf0001, "csv_drops")
    cut = drops.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    inputs = str(tmp_path / "landing")
    target = os.path.join(inputs, "csv_drops.parquet")
    drops.where(F.col("received_at") <= cut).write.parquet(target)
    workspace = str(tmp_path / "work")
    weekly_team_table(DropsStreamJob(spark, inputs, workspace)).count()
    compact_match_lines(DropsStreamJob(spark, inputs, workspace))
    drops.where(F.col("received_at") > cut).write.mode("append").parquet(target)
    compacted = _rows(weekly_team_table(DropsStreamJob(spark, inputs, workspace)))
    fresh = _rows(weekly_team_table(DropsStreamJob(spark, str(tmp_path / "landing"), str(tmp_path / "other"))))
    assert compacted == fresh


def test_lines_that_land_before_their_header_are_not_lost(spark, tmp_path):
    from scorebook.streaming.drops import critical_alerts, delivery_counts

    # Invented deliveries: a.csv's lines land one file before its header, b.csv never gets one.
    at = dt.datetime(2024, 3, 5, 10, 30)
    good = "I1,2024-03-02,Phishing,Critical,mail,1.1.1.1,2.2.2.2,link,5.5,TRUE,NULL,SIEM,EU,Retail"
    lines = [("a.csv", "incidents", 2, at, good), ("a.csv", "incidents", 3, at, "I2,2024-03-02"),
             ("b.csv", "incidents", 2, at, good)]
    header = [("a.csv", "incidents", 1, at, INCIDENT_SCHEMA.header)]
    inputs = str(tmp_path / "landing")
    jobs = {f: DropsStreamJob(spark, inputs, str(tmp_path / "work"))
            for f in (ingest_incidents, critical_alerts, delivery_counts, quarantine_counts)}
    for rows in (lines, header, header):  # the header is delivered twice
        frame = spark.createDataFrame(rows, DROPS_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(os.path.join(inputs, "csv_drops.parquet"))
        found = {f.__name__: sorted(map(tuple, f(job).collect())) for f, job in jobs.items()}
    drops = spark.createDataFrame(lines + header, DROPS_SCHEMA)
    assert [r[0] for r in found["ingest_incidents"]] == ["I1"] == [r[0] for r in found["critical_alerts"]]
    hour = at.replace(minute=0)
    assert found["delivery_counts"] == [("incidents", hour, 2, 3, 2)]
    assert found["quarantine_counts"] == [("incidents", "field_count", hour, 1), ("incidents", "header", hour, 1)]
    rejected = rejected_lines(drops)
    assert sorted(r.reason for r in rejected.collect()) == ["field_count", "header"]
    quarantined = ingest_quarantine(jobs[ingest_incidents]).select(*rejected.columns)
    assert sorted(map(tuple, quarantined.collect())) == sorted(map(tuple, rejected.collect()))


def _odd_drops(spark):
    """Invented deliveries: lines of three sources with missing fields, blank and missing texts, and repeats."""
    at, later = dt.datetime(2024, 3, 5, 10, 30), dt.datetime(2024, 3, 6, 8)
    good = "I1,2024-03-02,Phishing,Critical,mail,1.1.1.1,2.2.2.2,link,5.5,TRUE,NULL,SIEM,EU,Retail"
    rows = [("a.csv", "incidents", 1, at, INCIDENT_SCHEMA.header), ("a.csv", "incidents", 2, at, good),
            ("a.csv", "incidents", 2, at, good), ("a.csv", "incidents", 3, at, "," * 13), ("a.csv", "incidents", 4, at, None),
            ("a.csv", "incidents", 5, at, "\r"), ("a.csv", "incidents", 6, at, good.replace("5.5", "high")),
            ("a.csv", "incidents", 7, at, "I2,2024-03-02"), ("a.csv", "incidents", 7, at, "I2,2024-03-02"),
            ("a.csv", "incidents", 1, later, INCIDENT_SCHEMA.header), ("a.csv", "incidents", 2, later, good + "\r"),
            ("a.csv", "matches", 2, at, "M1"), ("b.csv", "matches", 1, at, MATCH_SCHEMA.header), ("b.csv", "matches", 2, at, "M1"),
            ("c.csv", "weather", 1, at, "day,rain"), ("c.csv", "weather", 2, at, "2024-03-05,4"),
            ("d.csv", None, 1, at, INCIDENT_SCHEMA.header), ("d.csv", None, 2, at, good), (None, "incidents", 2, at, good)]
    return spark.createDataFrame(rows, DROPS_SCHEMA)


def test_a_stream_of_one_source_handles_only_its_lines(spark, tmp_path, monkeypatch):
    drops, seen = _odd_drops(spark), set()
    drops.write.parquet(str(tmp_path / "landing" / "csv_drops.parquet"))

    def noted(lines, schema):
        seen.update(r.source for r in lines.select("source").collect())
        return valid_lines(lines, schema)

    monkeypatch.setattr(drop_streams, "valid_lines", noted)
    job = DropsStreamJob(spark, str(tmp_path / "landing"), str(tmp_path / "work"))
    found = _rows(ingest_incidents(job))
    assert seen == {"incidents"}
    assert found == _rows(earliest_delivery(valid_rows(drops, INCIDENT_SCHEMA), INCIDENT_SCHEMA.names))
    rejected = rejected_lines(drops.where("source = 'incidents'"))
    assert _rows(ingest_quarantine(job).select(*rejected.columns)) == _rows(rejected)


def test_streamed_lines_are_parsed_once(spark, tmp_path, monkeypatch):
    drops, plans = _odd_drops(spark), []
    drops.write.parquet(str(tmp_path / "landing" / "csv_drops.parquet"))

    def noted(lines):
        rejected = invalid_lines(lines)
        plans.append(rejected._jdf.queryExecution().optimizedPlan().toString())
        return rejected

    monkeypatch.setattr(drop_streams, "invalid_lines", noted)
    found = _rows(quarantine_counts(DropsStreamJob(spark, str(tmp_path / "landing"), str(tmp_path / "work"))))
    above_the_kept_rows, kept, _ = plans[0].partition("InMemoryRelation")
    assert kept and "split(" not in above_the_kept_rows
    hour = F.date_trunc("hour", "received_at").alias("hour_start")
    assert found == _rows(rejected_lines(drops).groupBy("source", "reason", hour).agg(F.count("*").alias("rejected_lines")))
