"""What attacking addresses have in common: the order of their attacks and their ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import is_ipv4_sql
from scorebook.sources.tables import INCIDENTS, read_table

LEAST_SHARE = "0.01"
PREFIX_LENGTHS = (32, 24, 16, 8)


def attack_sequences(incidents: DataFrame, least_share: str = LEAST_SHARE) -> DataFrame:
    """Two or three incident types that follow each other, on later dates, at many addresses.

    ``least_share`` (a decimal number as text) is the share of addresses with incidents on
    two or more dates that must show a sequence. Longer sequences are only looked for
    where their beginning is frequent, as no sequence is shown more often than its parts.
    """
    by_type = (incidents.where(f"incident_date IS NOT NULL AND incident_type IS NOT NULL AND {is_ipv4_sql('source_ip')}")
               .groupBy("source_ip", "incident_type")
               .agg(F.array_sort(F.collect_set("incident_date")).alias("dates")))
    addresses = (by_type.groupBy("source_ip")
                 .agg(F.collect_list(F.struct("incident_type", "dates")).alias("types"))
                 .where("array_min(transform(types, t -> t.dates[0])) < array_max(transform(types, t -> element_at(t.dates, -1)))"))
    total = addresses.count()
    frequent = f"addresses >= {least_share}BD * {total}BD"

    kinds = (addresses.selectExpr("explode(types.incident_type) AS incident_type")
             .groupBy("incident_type").agg(F.expr("count(1) AS addresses")).where(frequent))
    known = (by_type.join(kinds, "incident_type", "left_semi").groupBy("source_ip")
             .agg(F.collect_list(F.struct("incident_type", "dates")).alias("types")))
    # ``reached`` is the earliest date by which an address has shown the pair.
    pairs = (known.selectExpr("types", "explode(types) AS a").selectExpr("types", "a", "explode(types) AS b")
             .selectExpr("types", "a.incident_type AS first_type", "b.incident_type AS second_type",
                         "array_min(filter(b.dates, d -> d > a.dates[0])) AS reached").where("reached IS NOT NULL"))
    steps = ["first_type", "second_type"]
    counted = pairs.groupBy(*steps).agg(F.expr("count(1) AS addresses")).where(frequent)
    longer = (pairs.join(counted, steps, "left_semi")
              .selectExpr(*steps, "explode(filter(types, t -> element_at(t.dates, -1) > reached).incident_type) AS third_type")
              .groupBy(*steps, "third_type").agg(F.expr("count(1) AS addresses")).where(frequent))
    return counted.selectExpr(*steps, "CAST(NULL AS STRING) AS third_type", "addresses").unionByName(longer).selectExpr(
        "*", f"addresses / {max(total, 1)} AS share")


def address_range_hotspots(incidents: DataFrame, least_share: str = LEAST_SHARE) -> DataFrame:
    """Ranges with at least ``least_share`` of all incidents, less those of hotspots inside them.

    Counts are summed from single addresses up to ever wider ranges. As every hotspot
    holds a share of its own, the lists of those found on the way up stay short.
    """
    sources = incidents.where(is_ipv4_sql("source_ip")).selectExpr(
        "aggregate(split(source_ip, '[.]'), 0L, (n, part) -> n * 256 + CAST(part AS INT)) AS address")
    level = sources.groupBy("address").agg(F.expr("count(1) AS incidents"))
    total = level.agg(F.sum("incidents")).first()[0] or 0
    level = level.selectExpr("*", "incidents AS own", """CAST(array() AS ARRAY<STRUCT<
        address: BIGINT, prefix_length: INT, incidents: BIGINT, own_incidents: BIGINT>>) AS found""")
    for length in PREFIX_LENGTHS:
        if length < PREFIX_LENGTHS[0]:
            size = 2 ** (32 - length)
            level = level.groupBy(F.expr(f"address DIV {size} * {size} AS address")).agg(
                F.sum("incidents").alias("incidents"), F.sum("own").alias("own"),
                F.flatten(F.collect_list("found")).alias("found"))
        level = level.selectExpr("*", f"own >= {least_share}BD * {total}BD AS hot").selectExpr(
            "address", "incidents", "IF(hot, 0L, own) AS own",
            f"IF(hot, array_append(found, named_struct('address', address, 'prefix_length', {length}, "
            "'incidents', incidents, 'own_incidents', own)), found) AS found")
    numbers = ", ".join(f"shiftright(address, {shift}) & 255" for shift in (24, 16, 8, 0))
    return level.selectExpr("inline(found)").selectExpr(
        f"concat(concat_ws('.', {numbers}), '/', prefix_length) AS address_range",
        "prefix_length", "incidents", "own_incidents")


def attack_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return attack_sequences(read_table(spark, root, INCIDENTS))


def address_range_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    return address_range_hotspots(read_table(spark, root, INCIDENTS))
