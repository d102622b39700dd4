"""Text quality learnt from labelled documents.

Word vectors come from random indexing: every word has a fixed sparse vector of
random signs, and a word's vector sums those of the words near it in the whole
corpus. A document is described by its words' vectors: their mean, their spread
and how much they change from word to word. A small two-layer network turns that
into a probability, whose temperature is set on labelled rows kept out of the fit.

Every word has its own vector, in a table that grows with the corpus. The vector of
a word that only one text has follows from that text, so it is not looked up. Of the
words of several texts, tasks hold the vectors of the most frequent ones; the others
are joined to their texts, and a bitmap over hashes tells which words these may be.
Tables name words by 64-bit hashes. A word seen up to three times in a task is
handed on as the list of its neighbours, which is shorter than their sum.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from scorebook.llm.common import SLICE, add_text_columns, read, stored, without
from scorebook.llm.frequent import frequency_floor

# Words whose vectors each task holds in memory, mostly in 40 bytes each.
HELD_WORDS = 2_000_000
# Distinct words, and words in all, that a summing task gathers before it hands them on.
GATHERED_WORDS = 600_000
GATHERED_PLACES = 6_000_000
# Words and places whose neighbours are summed at once, which bounds the memory for it.
SUMMED_WORDS = 50_000
SUMMED_PLACES = 500_000
# Bits of the bitmap for each word in it, and log2 of its bits at most.
BITS = 16
MOST_BITS = 28
# A word's neighbours are listed, not summed, up to this count in a task.
LISTED = 3
WIDTH = 32
SIGNS = 2
REACH = 2  # words on either side that shape a word's vector
# Labelled documents that the network is fitted on, at most.
FITTED_ROWS = 20_000
HIDDEN = 32
EPOCHS = 60

NEAR = [d for d in range(-REACH, REACH + 1) if d]
BLANK = 4 * WIDTH ** SIGNS  # code of the blank around a text
KINDS = (np.int8, np.int16, np.int64)
SUMS = "word LONG, n LONG, texts LONG, sums BINARY"
PARTS = "n_words LONG, parts ARRAY<FLOAT>, rare ARRAY<LONG>, pairs ARRAY<INT>, own ARRAY<FLOAT>"


def _signs() -> list[tuple[np.ndarray, np.ndarray]]:
    """For each random sign, its place and value by code; a word's hash picks the code."""
    codes = np.arange(BLANK)
    return [(np.append(codes // WIDTH ** k % WIDTH, 0), np.append(1 - 2 * (codes // WIDTH ** SIGNS >> k & 1), 0))
            for k in range(SIGNS)]


def _index_vectors() -> np.ndarray:
    """The vectors of all codes, with zeros for the blank."""
    vectors = np.zeros((BLANK + 1, WIDTH), np.int16)
    for places, values in _signs():
        vectors[np.arange(BLANK + 1), places] += values.astype(np.int16)
    return vectors


def _numbering() -> defaultdict:
    """Numbers words from 0 in the order in which they are first looked up.

    It holds no reference to itself, so its memory is free as soon as it is dropped.
    """
    return defaultdict(count().__next__)


def _hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _codes(words: Collection[bytes]) -> np.ndarray:
    """Codes of numbered words, with that of the blank at the end, where -1 finds it."""
    return np.append(np.fromiter(map(crc32, words), np.int64, len(words)) % BLANK, BLANK).astype(np.uint16)


def _context_sums(near: np.ndarray, at: np.ndarray, words: np.ndarray, n_words: int) -> np.ndarray:
    """Sums of the neighbours' vectors of ``n_words`` words; ``words`` are their numbers at the places ``at``."""
    sums, signs = np.zeros(n_words * WIDTH, np.int32), _signs()
    for start in range(0, len(at), SUMMED_PLACES):
        part = at[start:start + SUMMED_PLACES]
        cells = words[start:start + SUMMED_PLACES] * WIDTH
        for d in NEAR:
            code = near[part + d]
            for axes, values in signs:
                np.add(sums, np.bincount(cells + axes[code], values[code], len(sums)), out=sums, casting="unsafe")
    return sums.reshape(-1, WIDTH)


def _binary(values: bytes, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values)])


def _rows(words: np.ndarray, n: np.ndarray, texts: np.ndarray, sums: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n, pa.int64()), pa.array(texts, pa.int64()), sums],
                                      names=["word", "n", "texts", "sums"])


def _packed(words: np.ndarray, n: np.ndarray, texts: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of words with their sums in the fewest bytes that hold them."""
    most = np.maximum(sums.max(1, initial=0), -sums.min(1, initial=0))
    least = -1
    for kind in KINDS:
        rows = (most > least) & (most <= np.iinfo(kind).max)
        least = np.iinfo(kind).max
        if rows.any():
            data = sums[rows].astype(kind)
            yield _rows(words[rows], n[rows], texts[rows], _binary(data.tobytes(), np.full(len(data), WIDTH * data.itemsize)))


def _by_kind(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which rows hold sums of each kind, and these sums; then which rows list neighbours, and their codes."""
    if not len(packed):
        return
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1]
    data = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    lengths = np.diff(offsets)
    for kind in KINDS:
        rows = lengths == WIDTH * np.dtype(kind).itemsize
        yield rows, data[np.repeat(rows, lengths)].view(kind).reshape(-1, WIDTH)
    rows = lengths < WIDTH
    yield rows, data[np.repeat(rows, lengths)].view(np.uint16).reshape(-1, len(NEAR))


def _gathered(words: Collection[bytes], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of numbered words, given the numbers at all places, -1 for a blank."""
    near, hashes, at = _codes(words)[places], _hashes(words), np.flatnonzero(places >= 0).astype(np.int32)
    at = at[np.argsort(places[at], kind="stable")]
    n = np.bincount(places[at], minlength=len(words))
    ends = np.cumsum(n)
    text = np.cumsum(places < 0, dtype=np.int32)
    texts = 1 + (text[at[ends - n]] != text[at[ends - 1]])
    few = n <= LISTED
    listed = at[np.repeat(few, n)]
    around = np.stack([near[listed + d] for d in NEAR], 1)
    yield _rows(hashes[few], n[few], texts[few], _binary(around.tobytes(), n[few] * 2 * len(NEAR)))

    at, n, texts, hashes = at[np.repeat(~few, n)], n[~few], texts[~few], hashes[~few]
    del text, listed, around
    ends = np.append(0, np.cumsum(n))
    for start in range(0, len(n), SUMMED_WORDS):
        part = slice(start, start + SUMMED_WORDS)
        numbers = np.repeat(np.arange(len(n[part]), dtype=np.int32), n[part])
        sums = _context_sums(near, at[ends[start]:ends[start] + len(numbers)], numbers, len(n[part]))
        yield from _packed(hashes[part], n[part], texts[part], sums)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blanks = [-1] * REACH
    numbers, places = _numbering(), array("i", blanks)
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            for text in batch.slice(at, SLICE).column(0).cast(pa.binary()).to_pylist():
                places.extend(map(numbers.__getitem__, (text or b"").lower().split()))
                places.extend(blanks)
                if len(numbers) > GATHERED_WORDS or len(places) > GATHERED_PLACES:
                    yield from _gathered(numbers, np.frombuffer(places, np.int32))
                    numbers, places = _numbering(), array("i", blanks)
    if numbers:
        yield from _gathered(numbers, np.frombuffer(places, np.int32))


def _sum_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word of the sorted rows."""
    signs = _index_vectors()
    words, n, texts, sums = *(np.zeros(0, np.int64) for _ in range(3)), np.zeros((0, WIDTH), np.int64)
    for batch in batches:
        if batch.num_rows:
            fresh, counts = np.zeros((batch.num_rows, WIDTH), np.int64), batch.column("n").to_numpy()
            *summed, (listed, around) = _by_kind(batch.column("sums").cast(pa.binary()))
            for rows, values in summed:
                fresh[rows] = values
            if listed.any():
                starts = np.cumsum(counts[listed]) - counts[listed]
                fresh[listed] = np.add.reduceat(signs[around].sum(1), starts, axis=0)
            words = np.concatenate([words, batch.column("word").to_numpy()])
            n, sums = np.concatenate([n, counts]), np.concatenate([sums, fresh])
            texts = np.concatenate([texts, batch.column("texts").to_numpy()])
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            words, n, texts, sums = words[starts], *(np.add.reduceat(v, starts, axis=0) for v in (n, texts, sums))
            yield from _packed(words[:-1], n[:-1], texts[:-1], sums[:-1])
            words, n, texts, sums = words[-1:], n[-1:], texts[-1:], sums[-1:]  # the next batch may go on with this word
    yield from _packed(words, n, texts, sums)


def word_sums(texts: DataFrame) -> DataFrame:
    """(word, n, texts, sums): how often each word occurs in the one-column table, and its packed vector.

    ``texts`` is 1 for a word that only one text has, and greater for others.
    """
    return stored(texts.mapInArrow(_sum_contexts, SUMS).repartition("word").sortWithinPartitions("word")
                  .mapInArrow(_sum_words, SUMS), "word-vectors", compression="zstd")


def _unit(sums: np.ndarray) -> np.ndarray:
    sums = sums.astype(np.float32)
    return sums / np.maximum(np.sqrt((sums ** 2).sum(1, keepdims=True)), 1)


def unit_vectors(packed: list[bytes]) -> np.ndarray:
    vectors = np.zeros((len(packed), WIDTH), np.float32)
    for rows, sums in list(_by_kind(pa.array(packed, pa.binary())))[:-1]:
        vectors[rows] = _unit(sums)
    return vectors


def hash_bitmap(words: DataFrame) -> np.ndarray:
    """Bytes of a bitmap in which the last bits of each hash in the column ``word`` are set."""
    size = min(max(int(BITS * words.count()).bit_length(), 15), MOST_BITS)
    blocks = (words.selectExpr(f"word & {2 ** size - 1} AS bit").groupBy(F.expr("bit >> 15 AS block"))
              .agg(F.expr("bitmap_construct_agg(bit & 32767) AS bits")).toArrow())
    bitmap = np.zeros((2 ** size >> 15, 4096), np.uint8)
    for block, bits in zip(blocks["block"].to_pylist(), blocks["bits"]):
        bitmap[block] = np.frombuffer(bits.as_buffer(), np.uint8)
    return bitmap.ravel()


class HeldVectors:
    """Vectors of many words, found by their hashes. The row after the last is the blank behind a text.

    ``others`` is the bitmap of the words of several texts that are not held.
    """

    def __init__(self, words: np.ndarray, packed: pa.Array, others: np.ndarray):
        self.parts, self.others = [], others
        for rows, sums in list(_by_kind(packed))[:-1]:
            order = np.argsort(words[rows])
            self.parts.append((words[rows][order], sums[order]))
        self.blank = len(words)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Row of each word, -1 for words that are not held."""
        found, start = np.full(len(words), -1, np.int32), 0
        for held, _ in self.parts:
            if len(held):
                at = np.minimum(np.searchsorted(held, words), len(held) - 1)
                found = np.where(held[at] == words, start + at, found)
            start += len(held)
        return found.astype(np.int32)

    def elsewhere(self, words: np.ndarray) -> np.ndarray:
        """Whether words that are not held may be in several texts; False is certain."""
        bits = words & (8 * len(self.others) - 1)
        return (self.others[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)

    def vectors(self, found: np.ndarray) -> np.ndarray:
        """Unit vectors of rows, zeros for the blank and for words that are not held."""
        vectors, start = np.zeros((len(found), WIDTH), np.float32), 0
        for held, sums in self.parts:
            rows = np.flatnonzero((found >= start) & (found < start + len(held)))
            vectors[rows] = _unit(sums[found[rows] - start])
            start += len(held)
        return vectors


def pool_held(texts: list[bytes], held: HeldVectors) -> list[list]:
    """Word count of each text, its sums over known words, its other words, and the pairs these are in.

    Known are the held words and those that no other text has. A pair is a word and
    the next one, each given by its row in ``held``, by -1, -2, ... for the first,
    second, ... of the text's other words, or by a number above the blank's for the
    first, second, ... of the vectors that come last, which are those of its own words.
    """
    numbers, blanks = _numbering(), np.full(REACH, -1, np.int32)
    split = [np.array([numbers[w] for w in text.lower().split()], np.int32) for text in texts]
    hashes = _hashes(numbers)
    rows = held.find(hashes)
    vectors = held.vectors(rows)
    alone = (rows < 0) & ~held.elsewhere(hashes)
    if alone.any():
        everywhere = np.concatenate([blanks, *(part for places in split for part in (places, blanks))])
        at = np.flatnonzero(np.append(alone, False)[everywhere])
        order = (np.cumsum(alone) - 1).astype(np.int32)
        vectors[alone] = _unit(_context_sums(_codes(numbers)[everywhere], at, order[everywhere[at]], alone.sum()))
        rows[alone] = held.blank + 1
    out: list[list] = [[], [], [], [], []]
    for places in split:
        here, left = vectors[places], rows[places]
        known = left >= 0
        rare, order = np.unique(places[~known], return_inverse=True)
        left[~known] = -1 - order
        right = np.append(left[1:], np.int32(held.blank))[:len(left)]
        change = np.abs(here[:-1] - here[1:])[known[:-1] & known[1:]]
        open_pairs = (left < 0) | (right < 0)
        pairs = np.stack([left[open_pairs], right[open_pairs]], 1).ravel()
        paired = np.stack([places[open_pairs], np.append(places[1:], -1)[:len(left)][open_pairs]], 1).ravel()
        own = pairs > held.blank
        pairs[own] += np.arange(own.sum(), dtype=np.int32)
        for values, value in zip(out, (
                len(places), np.concatenate([here.sum(0), (here ** 2).sum(0), change.sum(0)]),
                hashes[rare], pairs, vectors[paired[own]].ravel())):
            values.append(value)
    return out


def pool_rest(n_words: int, parts: np.ndarray, pairs: np.ndarray, own: np.ndarray, rare: np.ndarray,
              held: HeldVectors) -> np.ndarray:
    """Mean, spread and mean change of a text's word vectors, given those of its other words; zeros without words."""
    if len(pairs):
        both = held.vectors(pairs)
        both[pairs < 0] = rare[-1 - pairs[pairs < 0]]
        both[pairs > held.blank] = own.reshape(-1, WIDTH)
        left, right = both[::2], both[1::2]
        other = left[pairs[::2] < 0]
        change = np.abs(left - right)[pairs[1::2] != held.blank]
        parts = parts + np.concatenate([other.sum(0), (other ** 2).sum(0), change.sum(0)])
    mean, square, change = (parts / max(n_words, 1)).reshape(3, WIDTH)
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean ** 2, 0)), change]).astype(np.float32)


def begin_pooling(rows: DataFrame, text: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """A table of ``row_id``, ``row`` (all but the text) and what known words say, and a function that completes it.

    The function takes any rows of that table and returns the columns of ``row``
    with ``pooled``, what the vectors of all words of the text say about it.
    """
    names = [c for c in rows.columns if c.lower() != text.lower()]
    sums = word_sums(rows.select(text))
    common = sums.where("texts > 1")
    floor = frequency_floor(common, HELD_WORDS)
    frequent = common.where(F.col("n") >= floor).select("word", "sums").toArrow().combine_chunks()
    packed = pa.concat_arrays([pa.array([], pa.binary()), *(c.cast(pa.binary()) for c in frequent["sums"].chunks)])
    others = hash_bitmap(common.where(F.col("n") < floor))
    held = rows.sparkSession.sparkContext.broadcast(HeldVectors(frequent["word"].to_numpy(), packed, others))

    def start():
        vectors = held.value
        return lambda texts: pool_held(texts, vectors)

    begun = stored(add_text_columns(rows.select(F.struct(*names).alias("row"), text), text, PARTS, start).drop(text)
                   .selectExpr("monotonically_increasing_id() AS row_id", "*"), "begun-texts", compression="zstd")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = held.value
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                pooled = [pool_rest(n.as_py(), *(a.values.to_numpy() for a in arrays), unit_vectors(f.as_py() or []), vectors)
                          for n, *arrays, f in zip(*(part.column(c) for c in ("n_words", "parts", "pairs", "own", "found")))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(pooled, pa.list_(pa.float32()))], names=["row", "pooled"])

    def complete(some: DataFrame) -> DataFrame:
        open_texts = some.where("size(rare) > 0")
        rest = (open_texts.selectExpr("row_id", "posexplode(rare) AS (place, word)")
                .join(sums.where(f"n < {floor} OR texts = 1").select("word", "sums"), "word")
                .groupBy("row_id").agg(F.expr("sort_array(collect_list(struct(place, sums))).sums AS found")))
        columns = ["row", "n_words", "parts", "pairs", "own", "found"]
        joined = (some.where("size(rare) = 0").withColumn("found", F.lit(None).cast("array<binary>")).select(columns)
                  .union(open_texts.drop("rare").join(rest, "row_id").select(columns)))
        schema = joined.select("row").schema.add("pooled", T.ArrayType(T.FloatType()))
        return joined.mapInArrow(finish, schema).select("row.*", "pooled")

    return begun, complete


def pool_texts(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``pooled``, what their words' vectors say about them, instead of the text."""
    begun, complete = begin_pooling(rows, text)
    return complete(begun)


class Network:
    """Two layers over standardised inputs, with a calibrated probability."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray):
        self.centre = inputs.mean(0) if len(inputs) else np.zeros(3 * WIDTH)
        self.scale = inputs.std(0) + 1e-6 if len(inputs) else np.ones(3 * WIDTH)
        self.temperature = 1.0
        random = np.random.default_rng(1)
        size = len(self.centre)
        self.weights = [random.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN),
                        random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        if len(set(labels.tolist())) < 2:  # one kind of label, or none: its share is all there is to say
            self.weights[2] *= 0
            self.weights[3] += 0 if not len(labels) else 2 * labels[0] - 1
            return
        held = random.random(len(labels)) < 0.2
        self._fit(inputs[~held], labels[~held], random)
        self._calibrate(self.margin(inputs[held]), labels[held])

    def margin(self, inputs: np.ndarray) -> np.ndarray:
        first, shift, second, bias = self.weights
        return np.maximum((inputs - self.centre) / self.scale @ first + shift, 0) @ second + bias

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(inputs) / self.temperature, -50, 50)))

    def _fit(self, inputs: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> None:
        inputs = (inputs - self.centre) / self.scale
        slopes, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for _ in range(EPOCHS):
            for rows in np.array_split(random.permutation(len(inputs)), len(inputs) // 256 + 1):
                first, shift, second, bias = self.weights
                hidden = np.maximum(inputs[rows] @ first + shift, 0)
                error = (1 / (1 + np.exp(-np.clip(hidden @ second + bias, -50, 50))) - labels[rows]) / max(len(rows), 1)
                back = np.outer(error, second) * (hidden > 0)
                step += 1
                for k, slope in enumerate((inputs[rows].T @ back + 1e-4 * first, back.sum(0),
                                           hidden.T @ error + 1e-4 * second, error.sum(keepdims=True))):
                    slopes[k] = 0.9 * slopes[k] + 0.1 * slope
                    squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
                    self.weights[k] = self.weights[k] - 0.005 * (slopes[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)

    def _calibrate(self, margins: np.ndarray, labels: np.ndarray) -> None:
        """Temperature that makes the held-out labels likeliest."""
        if len(labels):
            choices = np.geomspace(0.25, 20, 60)
            loss = [np.logaddexp(0, -(2 * labels - 1) * margins / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])


def score_quality(rows: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """``rows`` without the text, with ``score``: the probability that its label is 1.

    ``labels`` holds ``key`` and ``label`` (0 or 1) of the documents to learn from,
    of which at most 20,000, in a fixed random order, fit the network. Of several
    labels for a key the lowest counts; NULL labels and keys are left out. NULL
    and empty texts have no words and get a score too. Only the text is looked at.
    Columns named ``score`` or ``pooled`` are replaced.
    """
    rows = without(rows, "score", "pooled")
    begun, complete = begin_pooling(rows, text)
    known = labels.where(f"{label} IS NOT NULL").groupBy(key).agg(F.min(label).alias("label"))
    chosen = (begun.select("row_id", F.col(f"row.{key}").alias(key)).join(known, key)
              .select("row_id", "label", F.xxhash64(key).alias("turn")).orderBy("turn", "row_id").limit(FITTED_ROWS))
    labelled = begun.drop("row").join(F.broadcast(chosen), "row_id").withColumn("row", F.struct("label", "turn", "row_id"))
    fitted = complete(labelled).toArrow().sort_by([("turn", "ascending"), ("row_id", "ascending")])
    inputs = np.array(fitted["pooled"].to_pylist(), np.float32).reshape(-1, 3 * WIDTH)
    network = Network(inputs, fitted["label"].to_numpy().astype(np.float64))

    pooled = complete(begun)
    names = [c for c in pooled.columns if c != "pooled"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch.column("pooled").flatten().to_numpy().reshape(-1, 3 * WIDTH)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(network.probability(inputs))], names=[*names, "score"])

    schema = pooled.select(*names).schema.add("score", "double")
    return pooled.mapInArrow(score, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from two thirds of the labels."""
    held_out = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
    labels = read(spark, folder, "labels").where(f"NOT ({held_out})")
    scored = score_quality(read(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.selectExpr("doc_id", f"{held_out} AS held_out", "score", "CAST(score >= 0.5 AS INT) AS predicted")
