"""Approximate answers stay within their stated bounds of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from scorebook.plans import approximate
from scorebook.sources.tables import read_table


def test_distinct_sources_within_five_percent(spark, sf001):
    incidents = read_table(spark, sf001, "incident_reports")
    exact = {r.region: r.n for r in incidents.groupBy("region").agg(
        F.count_distinct("source_ip").alias("n")).collect()}
    for row in approximate.approx_distinct_sources_by_region(incidents).collect():
        n = exact[row.region]
        if n < 100:
            assert row.distinct_sources == n
        else:
            assert abs(row.distinct_sources - n) <= 0.05 * n


def test_heavy_sources_bounds(spark, sf001):
    incidents = read_table(spark, sf001, "incident_reports").where("source_ip IS NOT NULL")
    total = incidents.count()
    exact = {r.source_ip: r.n for r in incidents.groupBy("source_ip").agg(F.count("*").alias("n")).collect()}
    got = {r.source_ip: r.est_incidents for r in approximate.approx_heavy_source_ips(incidents).collect()}
    for ip, n in exact.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.009 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - exact[ip]) <= 0.001 * total


def test_heavy_sources_on_a_skewed_spread(spark):
    # invented addresses: one holds a third of the rows, a few hover near one percent
    rows = [("10.0.0.1",)] * 3000 + [(f"10.0.1.{i}",) for i in range(5) for _ in range(95)]
    rows += [(f"10.9.{i // 250}.{i % 250}",) for i in range(5525)]
    df = spark.createDataFrame(rows, "source_ip string").repartition(7)
    got = {r.source_ip: r.est_incidents for r in approximate.approx_heavy_source_ips(df).collect()}
    assert set(got) == {"10.0.0.1", *[f"10.0.1.{i}" for i in range(5)]}
    assert abs(got["10.0.0.1"] - 3000) <= 9


def test_quantiles_rank_within_one_percent(spark, sf001):
    incidents = read_table(spark, sf001, "incident_reports")
    resolved = incidents.where("resolved AND resolution_time_hours IS NOT NULL")
    values = {}
    for r in resolved.select("incident_type", "resolution_time_hours").collect():
        values.setdefault(r.incident_type, []).append(r.resolution_time_hours)
    for row in approximate.approx_resolution_quantiles(incidents).collect():
        xs = sorted(values[row.incident_type])
        n = len(xs)
        assert row.resolved_incidents == n
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
