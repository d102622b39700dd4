from collections import Counter

from scorebook.llm.sharding import interleave


def test_shards_hold_the_mixture_and_differ_by_one_row(spark):
    rows = [(i, "big" if i % 3 == 0 else None if i % 30 == 1 else f"s{i % 5}") for i in range(1003)]
    placed = interleave(spark.createDataFrame(rows, "doc_id long, source string"), shards=7).collect()
    assert sorted(r.doc_id for r in placed) == list(range(1003))
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(7):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sizes[shard]))
    whole = Counter(s for _, s in rows)
    for (shard, source), n in Counter((r.shard, r.source) for r in placed).items():
        assert abs(n - whole[source] / 7) <= 2


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", 9), (1, "a", 9), (None, None, 9)], "doc_id long, source string, Slot int")
    placed = interleave(rows, shards=2)
    assert placed.columns == ["doc_id", "source", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in placed.collect()) in ([(0, 0), (0, 1), (1, 0)], [(0, 0), (1, 0), (1, 1)])
    assert interleave(rows.limit(0)).count() == 0
