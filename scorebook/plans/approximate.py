"""Approximate answers with stated error, for inputs too large to count exactly.

Distinct sources use a theta sketch (exact while a region has fewer distinct
addresses than the sketch's nominal size, about 0.8% relative error beyond);
quantiles use Spark's Greenwald-Khanna summary; heavy sources use a
Misra-Gries summary per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.sketches import heavy_hitters
from scorebook.sources.tables import INCIDENTS, read_table

THETA_LG_ENTRIES = 14          # 16384 entries: exact below that many distinct values
QUANTILE_ACCURACY = 10000      # rank error at most n / 10000
HEAVY_SHARE = 0.01             # report sources behind at least 1% of incidents
HEAVY_COUNTERS = 2000          # estimates within total / 2001 of the truth


def approx_distinct_sources_by_region(incidents: DataFrame) -> DataFrame:
    """Per region: exact incident count and estimated distinct source addresses."""
    # Sketches skip empty strings, so every address gets a letter in front.
    sketch = F.theta_sketch_agg(F.expr("concat('a', source_ip)"), THETA_LG_ENTRIES)
    return (incidents.groupBy("region")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.theta_sketch_estimate(sketch).cast("double").alias("distinct_sources")))


def approx_resolution_quantiles(incidents: DataFrame) -> DataFrame:
    """Per incident type: resolved count and approximate 50th, 90th, 99th percentile hours."""
    hours = F.col("resolution_time_hours")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (incidents.where((F.col("resolved") == F.lit(True)) & hours.isNotNull())
            .groupBy("incident_type")
            .agg(F.count(F.lit(1)).alias("resolved_incidents"), q.alias("q"))
            .select("incident_type", "resolved_incidents",
                    F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"),
                    F.col("q")[2].alias("p99_hours")))


def approx_heavy_source_ips(incidents: DataFrame, share: float = HEAVY_SHARE,
                            counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Source addresses behind at least ``share`` of incidents, with estimated counts.

    Estimates are at most total / (counters + 1) below the true count, so every
    address at ``share`` has an estimate of at least (share - 1/(counters + 1))
    of the total; that is the cut. With 2000 counters an address below 0.9% of
    the total never reaches it, and every estimate is within 0.05% of the total.
    """
    sources = incidents.where("source_ip IS NOT NULL").select("source_ip")
    estimates, _ = heavy_hitters(sources, "source_ip", counters)
    t = sources.count()  # counted in the JVM, so the summary pass runs once
    floor = (share - 1.0 / (counters + 1)) * t
    return (estimates.where(F.col("estimate") >= F.lit(floor))
            .select(F.col("value").alias("source_ip"),
                    F.col("estimate").cast("double").alias("est_incidents")))


def approx_distinct_sources_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_sources_by_region(read_table(spark, root, INCIDENTS))


def approx_resolution_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_resolution_quantiles(read_table(spark, root, INCIDENTS))


def approx_heavy_source_ips_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_source_ips(read_table(spark, root, INCIDENTS))
