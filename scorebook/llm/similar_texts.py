"""Joining texts that share most of their five-word shingles.

Candidates come from a MinHash LSH forest. Each text has a signature for every
tree, and two texts meet in a tree where they share a prefix of it. Prefixes start
at full length and are shortened until the pairs that met say that the target
recall is reached: a pair's similarity tells how likely it was to meet, and so how
many pairs like it have not.

Texts that merely share a template meet too. Where texts meet, their sketches, two
bits of every signature value, are compared, and only those that may be similar are
joined to a candidate group. All pairs within a group are then compared on their
whole shingle sets, in blocks of bounded size, and counted where they are compared:
no table of pairs is made, so thousands of near copies cost rows in proportion to
their number. Equal texts are represented by one of them from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.common import add_text_columns, read, stored, without
from scorebook.operators.components import component_labels

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 32
FULL_PREFIX = 8
TARGET_RECALL = 0.999
# Standard deviations by which the sketches of similar texts may fall short of the expected agreement.
SLACK = 3.5
# Texts of a candidate group that are compared at one place, in each of two blocks.
BLOCK = 1000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def meeting_chance(similarity: np.ndarray | float, length: int) -> np.ndarray | float:
    """How likely texts of that similarity share a prefix of that length in some tree."""
    return 1 - (1 - similarity ** length) ** TREES


def prefix_length(similarity: float, recall: float = TARGET_RECALL) -> int:
    """Longest shared prefix at which pairs of that similarity still meet with the target recall."""
    length = FULL_PREFIX
    while length > 1 and meeting_chance(similarity, length) < recall:
        length -= 1
    return length


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(_MIX)
    return values ^ (values >> np.uint64(32))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the shingles of all texts in order, and how many each text has.

    A text of one to four words is a single shingle; one without words has none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    gap = _SPACE[data]
    before = np.concatenate([[True], gap[:-1]])
    starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(~before & gap)
    # A word's hash is the sum of its bytes times powers of an odd number, taken
    # from running sums and brought back to the word's start by the inverse powers.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[starts])

    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    end_of_text = np.repeat(first[1:], counts)
    place = np.arange(len(words))
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    joined = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        joined = joined * np.uint64(_BASE) + np.where(place + k < end_of_text, padded[k:k + len(words)], np.uint64(0))
    kept = (place + SHINGLE_WORDS <= end_of_text) | (place == np.repeat(first[:-1], counts))
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    return _mixed(joined[kept]), sizes


def _signatures(texts: list[bytes]) -> list[list[bytes | None]]:
    """One byte of each of the least shingle hashes under many orders, and two bits of each; None without words."""
    hashes, sizes = shingles(texts)
    full = np.flatnonzero(sizes)
    signatures: list[bytes | None] = [None] * len(texts)
    sketches = list(signatures)
    if len(full):
        random = np.random.default_rng(3)
        starts = np.concatenate([[0], sizes[full].cumsum()[:-1]])
        narrow = hashes.astype(np.uint32)
        found = np.empty((len(full), TREES * FULL_PREFIX), np.uint8)
        for k in range(found.shape[1]):
            factor, shift = random.integers(0, 1 << 32, 2, dtype=np.uint32)
            found[:, k] = np.minimum.reduceat(narrow * (factor | np.uint32(1)) + shift, starts) & np.uint32(255)
        bits = np.packbits(np.stack([found & 1, found >> 1 & 1], 2).reshape(len(full), -1), axis=1)
        for at, row, sketch in zip(full, found, bits):
            signatures[at], sketches[at] = row.tobytes(), sketch.tobytes()
    return [signatures, sketches]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in batch.columns]
        for at in range(0, batch.num_rows, BLOCK):
            yield from zip(*(c.slice(at, BLOCK).to_pylist() for c in columns))


def sketch_links(sketches: list[bytes], similarity: float) -> Iterator[tuple[int, int, float]]:
    """Links (place, place, estimated similarity) that connect all sketches which may be that similar.

    A sketch is dropped from further comparisons as soon as it is connected, so
    that copies take one pass and not one for each pair.
    """
    values = TREES * FULL_PREFIX
    words = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    even = np.uint64(0x5555555555555555)
    agreeing = similarity + (1 - similarity) / 4  # two bits agree by chance in a quarter of cases
    floor = agreeing - SLACK * (agreeing * (1 - agreeing) / values) ** 0.5
    left = np.arange(len(sketches))
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            place = reached.pop()
            apart = words[left] ^ words[place]
            same = 1 - np.bitwise_count((apart | apart >> np.uint64(1)) & even).sum(1) / values
            near = same >= floor
            for other, share in zip(left[near].tolist(), same[near].tolist()):
                reached.append(other)
                yield place, other, (share - 0.25) / 0.75
            left = left[~near]


def _meetings(texts: DataFrame, length: int, similarity: float) -> DataFrame:
    """(src, dst, likeness) connecting the texts that share a prefix of that length and may be similar.

    Where more than a block of texts share one prefix, all are linked to the least
    of them, without an estimate, and left to the exact comparison.
    """
    places = texts.where("signature IS NOT NULL").selectExpr(
        "node", f"""explode(transform(sequence(0, {TREES - 1}), t ->
                    xxhash64(t, substring(signature, t * {FULL_PREFIX} + 1, {length})))) AS prefix""")
    met = places.groupBy("prefix").agg(F.min("node").alias("least"), F.count("node").alias("n")).where("n > 1")
    members = stored(places.join(met, "prefix"), "shared-prefixes")
    crowded = members.where(f"n > {BLOCK}").selectExpr("node AS src", "least AS dst", "CAST(NULL AS DOUBLE) AS likeness")
    sketched = (members.where(f"n <= {BLOCK}").join(texts.select("node", "sketch"), "node")
                .select("prefix", "node", "sketch").repartition("prefix").sortWithinPartitions("prefix"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], float] = {}
        for _, group in groupby(_rows(batches), lambda r: r[0]):
            _, nodes, sketches = zip(*group)
            for one, other, likeness in sketch_links(sketches, similarity):
                found[min(nodes[one], nodes[other]), max(nodes[one], nodes[other])] = likeness
            if len(found) > 100 * BLOCK:
                yield _link_batch(found)
                found = {}
        yield _link_batch(found)

    links = sketched.mapInArrow(run, "src LONG, dst LONG, likeness DOUBLE")
    return stored(links.unionByName(crowded).distinct(), "meetings")


def _link_batch(found: dict[tuple[int, int], float]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.int64()),
         pa.array(found.values(), pa.float64())], names=["src", "dst", "likeness"])


def _candidate_groups(texts: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the texts that may be similar to another one.

    Prefixes are shortened until the pairs found make up the target share of those
    expected from them, or until any pair of the wanted similarity meets that surely.
    """
    shortest = prefix_length(similarity)
    for length in range(FULL_PREFIX, shortest - 1, -1):
        links = _meetings(texts, length, similarity)
        if length > shortest:
            chance = f"1 - pow(1 - pow(least(likeness, 1), {length}), {TREES})"
            found, expected = links.where(f"likeness >= {similarity}").selectExpr("count(*)", f"sum(1 / ({chance}))").first()
            if found and found >= TARGET_RECALL * expected:
                break
    return component_labels(links)


def _compare(members: list[tuple[int, int, bytes]], alone: bool, similarity: float) -> Iterator[tuple[int, int, int]]:
    """(node, least linked node here, links) of the similar texts among ``members``.

    ``members`` are (block, node, text) of one or two blocks. Pairs within a block
    are compared only where it is ``alone``.
    """
    blocks = np.array([b for b, _, _ in members])
    nodes = np.array([n for _, n, _ in members])
    hashes, sizes = shingles([t for _, _, t in members])
    owner = np.repeat(np.arange(len(members)), sizes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, numbers = owner[fresh], np.unique(hashes[fresh], return_inverse=True)[1]
    sizes = np.bincount(owner, minlength=len(members))
    starts = np.concatenate([[0], sizes.cumsum()])

    links, root = np.zeros(len(members), np.int64), np.arange(len(members))
    mark = np.zeros(numbers.max(initial=0) + 1, np.int32)
    for x in range(len(members) - 1):
        mark[numbers[starts[x]:starts[x + 1]]] = 1
        shared = np.add.reduceat(mark[numbers[starts[x + 1]:]], starts[x + 1:-1] - starts[x + 1])
        mark[numbers[starts[x]:starts[x + 1]]] = 0
        near = shared / (sizes[x] + sizes[x + 1:] - shared) >= similarity
        if not alone:
            near &= blocks[x + 1:] != blocks[x]
        found = np.flatnonzero(near) + x + 1
        if len(found):
            links[x] += len(found)
            links[found] += 1
            joined = np.unique(root[[x, *found]])
            root[np.isin(root, joined)] = joined[0]
    for x in np.flatnonzero(links):
        yield int(nodes[x]), int(nodes[root[x]]), int(links[x])


def _verified(texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """(node, linked, links) from comparing all pairs of each candidate group."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("node") / BLOCK).cast("int").alias("blocks"))
    placed = (groups.join(sizes, "component").join(texts, "node")
              .selectExpr("node", "component", "text", "blocks", "CAST(pmod(xxhash64(node), blocks) AS INT) AS block")
              .selectExpr("node", "component", "text", "block", "explode(sequence(0, blocks - 1)) AS other")
              .selectExpr("component", "least(block, other) AS low", "greatest(block, other) AS high",
                          "block", "node", "text"))
    unit = ["component", "low", "high"]
    placed = placed.repartition(*unit).sortWithinPartitions(*unit, "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), members in groupby(_rows(batches), lambda r: r[:3]):
            found = list(_compare([m[3:] for m in members], low == high, similarity))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 names=["node", "linked", "links"])

    return placed.mapInArrow(run, "node LONG, linked LONG, links LONG")


def similar_texts(rows: DataFrame, key: str = "doc_id", text: str = "text",
                  similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``rows``: ``key``, text_md5, class_id, n_copies, n_links, first_of_class.

    Two texts are linked if their sets of five-word shingles have at least that
    Jaccard similarity. A class holds all texts connected by links and their exact
    copies; ``class_id`` is its least key, and the row of that key is its first.
    ``n_copies`` counts the other rows with an equal text, ``n_links`` the different
    texts linked to this one. A text without words, or NULL, is a class of its own
    each time. Repeated rows are copies and all first if one is; other columns are ignored.
    """
    signed = stored(
        add_text_columns(rows.selectExpr(f"{key} AS key", f"{text} AS text"), "text", "signature BINARY, sketch BINARY", lambda: _signatures)
        .selectExpr("key", "unhex(md5(text)) AS md5", "signature", "sketch"), "text-signatures")
    signed = stored(signed.selectExpr("*", "monotonically_increasing_id() AS row_id"), "text-rows").selectExpr(
        "key", "md5", "signature", "sketch", "row_id",
        "IF(signature IS NULL, CAST(CAST(row_id AS STRING) AS BINARY), md5) AS same")
    texts = stored(signed.groupBy("same").agg(
        F.min("row_id").alias("node"), F.count("same").alias("copies"),
        F.expr("min(struct(key, md5)) AS first"), F.first("signature").alias("signature"),
        F.first("sketch").alias("sketch")), "distinct-texts")

    groups = stored(_candidate_groups(texts, similarity), "candidate-groups")
    whole = rows.selectExpr(f"unhex(md5({text})) AS same", f"{text} AS text").groupBy("same").agg(F.first("text").alias("text"))
    members = groups.join(texts.select("node", "same"), "node").select("same", "node")
    found = stored(_verified(whole.join(members, "same").select("node", "text"), groups, similarity), "text-links")

    classes = component_labels(found.selectExpr("node AS src", "linked AS dst"))
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    placed = (texts.join(classes, "node", "left").join(links, "node", "left")
              .selectExpr("same", "copies", "first", "coalesce(component, node) AS class", "coalesce(n_links, 0L) AS n_links"))
    firsts = placed.groupBy("class").agg(F.expr("min(first) AS first"))
    by_text = placed.drop("first").join(firsts, "class")
    return signed.join(by_text, "same").selectExpr(
        f"key AS `{key}`", "md5 AS text_md5", "first.key AS class_id", "copies - 1 AS n_copies", "n_links",
        "key <=> first.key AND md5 <=> first.md5 AS first_of_class")


def keep_first(rows: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``rows`` with one row left of each class of similar texts: the one with the least key.

    Rows without words all stay, but for exact repeats of key and text.
    """
    rows = without(rows, "row_md5")
    names = rows.columns
    row_md5 = "md5(concat_ws(' ', coalesce(CAST({} AS STRING), ''), {})) AS row_md5"
    first = similar_texts(rows, key, text, similarity).where("first_of_class").selectExpr(
        row_md5.format(f"`{key}`", "hex(text_md5)"))
    # One column names a row, so that its text is shuffled once for both steps.
    once = rows.selectExpr("*", row_md5.format(key, f"upper(md5({text}))")).dropDuplicates(["row_md5"])
    return once.join(first, "row_md5", "left_semi").select(*names)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of similar texts, with its numbers of copies and links."""
    return similar_texts(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "class_id", "n_copies", "n_links")
