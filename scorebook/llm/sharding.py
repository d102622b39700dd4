"""Training shards that all hold the same mixture of sources.

Rows are put in a seeded random order within each source. A row's place there,
divided by the size of its source, is its fractional rank; sorted by it, every
stretch of the corpus holds the sources in their overall proportions. Equal cuts
of that order are the shards.

No source is ranked in one task. Rows are dealt into ranges of the random order
(later: of the fractional rank), each range is sorted by itself, and running
totals of the range sizes turn places within a range into places overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.common import read, stored, without

SHARDS = 40
LEAST_RANGES = 4096
ROWS_PER_RANGE = 100_000


def interleave(rows: DataFrame, key: str = "doc_id", source: str = "source",
               shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most. Rows without a source are a source of
    their own; repeated rows each get a place; an empty table gives an empty one.
    Existing columns named ``shard`` or ``slot`` are replaced. Pass narrow rows:
    they are shuffled twice.
    """
    rows = without(rows, "shard", "slot")
    names = rows.columns
    dealt = stored(rows.selectExpr(
        "struct(*) AS row", f"coalesce(concat('=', {source}), '') AS stratum",
        f"xxhash64({key}, {seed}L) AS mix"), "shard-rows")
    total = dealt.count()
    ranges = max(LEAST_RANGES, -(-total // ROWS_PER_RANGE))

    dealt = dealt.selectExpr("*", f"(mix & 2147483647L) * {ranges}L DIV 2147483648L AS part")
    sizes = dealt.groupBy("stratum", "part").count().selectExpr(
        "stratum", "part",
        "sum(count) OVER (PARTITION BY stratum ORDER BY part) - count AS before",
        "sum(count) OVER (PARTITION BY stratum) AS size")
    ranked = dealt.join(sizes, ["stratum", "part"]).selectExpr(
        "row", "stratum", "mix",
        """(before + row_number() OVER (PARTITION BY stratum, part
                                        ORDER BY mix & 2147483647L, mix, row) - 0.5D) / size AS rank""")

    ranked = stored(ranked.selectExpr("*", f"CAST(floor(rank * {ranges}) AS BIGINT) AS part"), "shard-ranks")
    starts = ranked.groupBy("part").count().selectExpr(
        "part", "sum(count) OVER (ORDER BY part) - count AS before")
    placed = ranked.join(starts, "part").selectExpr(
        "row", """before + row_number() OVER (PARTITION BY part
                                              ORDER BY rank, xxhash64(stratum), mix, row) - 1 AS place""")
    return (placed.selectExpr("row", "place", f"CAST(place * {shards} DIV {max(total, 1)} AS INT) AS shard")
            .selectExpr(*[f"row.`{n}`" for n in names], "shard",
                        f"place - (CAST(shard AS BIGINT) * {total} + {shards - 1}) DIV {shards} AS slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with its stored size and text checksum."""
    rows = read(spark, folder, "documents").selectExpr(
        "doc_id", "source", "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32")
    return interleave(rows).selectExpr(
        "doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot",
        "CAST(NULL AS INT) AS grown_shard", "source")
