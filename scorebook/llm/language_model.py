"""Scoring texts by how well the rest of the corpus predicts them.

Two models learn from the same pass over the training texts. A word model gives
every word its add-one share of the training words. A byte model predicts by
partial matching: a trie of contexts of up to three bytes holds what followed
them. A byte not seen after the longest context escapes to the next shorter one,
where the bytes already ruled out are excluded. The score of a text is the log10
probability of its bytes and its end.

Word and context counts grow with the corpus and stay in a table. Tasks hold the
most frequent words and three-byte contexts only; all others are looked up with a
join, so the scores do not depend on what is held.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.common import SLICE, add_text_columns, read, stored, without
from scorebook.llm.frequent import frequency_floor

# Words whose counts each task holds in memory.
HELD_WORDS = 200_000
# Entries of three-byte contexts that each task holds in memory, a context with all of its entries or none.
HELD_GRAMS = 300_000
# Contexts whose 256 probabilities a task works out at one time.
CONTEXTS_AT_ONCE = 1000
# Distinct words that a counting task gathers before it hands them on.
GATHERED_WORDS = 400_000

# Never part of a UTF-8 text: stands before and behind it.
EDGE = 0xFF
_EDGES = bytes([EDGE] * 3)

GATHERED = "kind STRING, key BINARY, n LONG"
FIELDS = ("n_tokens LONG, held_known LONG, held_score DOUBLE, rare ARRAY<BINARY>, score DOUBLE, "
          "rare_grams ARRAY<LONG>")


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte behind its three predecessors as one number, and where each text begins."""
    joined = np.frombuffer(_EDGES + b"".join([t + _EDGES for t in texts]), np.uint8).astype(np.uint32)
    grams = joined[:-3] << 24 | joined[1:-2] << 16 | joined[2:-1] << 8 | joined[3:]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 3
    return grams, np.concatenate([[0], sizes.cumsum()[:-1]])


def _in_text(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which grams predict a byte of a text or its end, and not the padding behind it."""
    inside = np.ones(len(grams), bool)
    ends = np.concatenate([starts[1:], [len(grams)]])
    inside[ends - 1] = inside[ends - 2] = False
    return inside


def _keys(grams: np.ndarray) -> list[bytes]:
    raw = grams.astype(">u4").tobytes()
    return [raw[at:at + 4] for at in range(0, len(raw), 4)]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(kind: str, keys: list[bytes], counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * len(keys), pa.string()), pa.array(keys, pa.binary()), pa.array(counts, pa.int64())],
            names=["kind", "key", "n"])

    words: Counter = Counter()
    grams, totals, texts_seen = np.empty(0, np.uint32), np.empty(0, np.int64), 0
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            texts = [t or b"" for t in batch.slice(at, SLICE).column(0).cast(pa.binary()).to_pylist()]
            for text in texts:
                words.update(text.lower().split())
            texts_seen += len(texts)
            found, starts = _grams(texts)
            found, counts = np.unique(found[_in_text(found, starts)], return_counts=True)
            grams, places = np.unique(np.concatenate([grams, found]), return_inverse=True)
            totals = np.bincount(places, np.concatenate([totals, counts])).astype(np.int64)
            if len(words) > GATHERED_WORDS:
                yield table("word", list(words), list(words.values()))
                words.clear()
            if len(grams) > GATHERED_WORDS:
                yield table("gram", _keys(grams), totals)
                grams, totals = grams[:0], totals[:0]
    yield table("word", list(words), list(words.values()))
    yield table("gram", _keys(grams), totals)
    yield table("end", [b""], [texts_seen])


class ByteTrie:
    """Next-byte log10 probabilities after each context of three bytes or fewer.

    ``grams`` are numbers of two to four bytes whose last byte is the predicted
    one, given per context length (3, 2) with their counts. Those of length 2 sum
    up the three-byte contexts that are not held; ``corrections`` has what these
    add to the scores.
    """

    def __init__(self, longest: tuple[np.ndarray, np.ndarray], shorter: tuple[np.ndarray, np.ndarray]):
        grams = {3: longest, 2: self._sum(np.concatenate([longest[0] & 0xFFFFFF, shorter[0]]),
                                          np.concatenate([longest[1], shorter[1]]))}
        for size in (1, 0):
            codes, counts = grams[size + 1]
            grams[size] = self._sum(codes & (256 ** (size + 1) - 1), counts)
        below, rows = np.full((1, 256), 1 / 256), []
        place = np.zeros(1, np.int64)  # of each context's row among those of its length
        for size in range(4):
            contexts, owner = np.unique(grams[size][0] >> 8, return_inverse=True)
            if size == 0:
                contexts = np.zeros(1, np.int64)  # the empty context is there even if nothing was learnt
            counts = np.zeros((len(contexts), 256), np.float32)
            counts[owner, grams[size][0] & 255] = grams[size][1]
            shorter_row = np.zeros(len(contexts), np.int64) if size < 2 else np.searchsorted(
                place, contexts & (256 ** (size - 1) - 1))
            below = self._level(counts, below, shorter_row).astype(np.float32)
            place = contexts
            rows.append((contexts, below))
        self.contexts = [c.astype(np.uint32) for c, _ in rows]
        self.rows = np.log10(np.concatenate([r for _, r in rows]))
        self.complete = len(shorter[0]) == 0
        self._index = None

    @staticmethod
    def _sum(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, places = np.unique(codes.astype(np.int64), return_inverse=True)
        return codes, np.bincount(places, counts, len(codes))

    @staticmethod
    def _level(counts: np.ndarray, below: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities after each context from its counts and those after its shorter one.

        A context escapes as often as it has seen new bytes. The bytes seen after
        it are excluded from the shorter context, whose others share what is left.
        """
        seen = counts > 0
        kinds, total = seen.sum(1, keepdims=True), counts.sum(1, keepdims=True)
        others = np.where(seen, 0, below[shorter])
        left = others.sum(1, keepdims=True)
        escape = np.where(left > 0, np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1), 0)
        return np.where(seen, counts / np.maximum(total, 1) * (1 - escape),
                        others / np.maximum(left, 1e-30) * escape)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_index": None}

    def index(self) -> np.ndarray:
        """Row of the longest known context for every three bytes."""
        if self._index is None:
            first = np.cumsum([0, *map(len, self.contexts)])
            rows = np.zeros(1, np.int32)
            for size in (1, 2, 3):
                rows = np.tile(rows, 256)
                rows[self.contexts[size]] = np.arange(first[size], first[size + 1])
            self._index = rows
        return self._index

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of each text with its end."""
        grams, starts = _grams(texts)
        each = self.rows[self.index()[grams >> 8], grams & 255].astype(np.float64)
        each[~_in_text(grams, starts)] = 0
        return np.add.reduceat(each, starts)

    def not_held(self, texts: list[bytes]) -> list[np.ndarray]:
        """Grams of each text that ``score`` predicted from a shorter context, as theirs is not held."""
        if self.complete:
            return [np.empty(0, np.int64)] * len(texts)
        grams, starts = _grams(texts)
        held = sum(map(len, self.contexts[:3]))
        short = (self.index()[grams >> 8] < held) & _in_text(grams, starts)
        return np.split(grams[short].astype(np.int64), np.searchsorted(np.flatnonzero(short), starts[1:]))

    def corrections(self, contexts: np.ndarray, owner: np.ndarray, following: np.ndarray,
                    n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What three-byte contexts that are not held add to the log10 probability of a byte.

        The byte ``following[i]`` came ``n[i]`` times after ``contexts[owner[i]]``.
        Returns the addition for each of these, and for all other bytes of each context.
        """
        counts = np.zeros((len(contexts), 256))
        counts[owner, following] = n
        first = len(self.contexts[0]) + len(self.contexts[1])
        shorter = self.rows[first + np.searchsorted(self.contexts[2], contexts & 0xFFFF)].astype(np.float64)
        added = np.log10(np.maximum(self._level(counts, 10 ** shorter, np.arange(len(contexts))), 1e-300)) - shorter
        return added[owner, following], added[np.arange(len(contexts)), counts.argmin(1)]


def _contexts(counts: DataFrame) -> tuple[DataFrame, int]:
    """(context, n, following) of all three-byte contexts, and the least n of those that tasks hold."""
    grams = counts.where("kind = 'gram'").selectExpr("CAST(conv(hex(key), 16, 10) AS BIGINT) AS code", "n")
    contexts = stored(grams.groupBy(F.expr("code DIV 256 AS context")).agg(
        F.sum("n").alias("n"), F.expr("collect_list(struct(code % 256 AS byte, n)) AS following")), "byte-contexts")
    return contexts, frequency_floor(contexts.selectExpr("n", "explode(following)"), HELD_GRAMS)


def _trie(contexts: DataFrame, floor: int) -> ByteTrie:
    grams = contexts.selectExpr("context", "n AS total", "inline(following)").selectExpr(
        "total", "context * 256 + byte AS code", "n")
    longest = grams.where(F.col("total") >= floor).select("code", "n")
    shorter = (grams.where(F.col("total") < floor).groupBy((F.col("code") % (1 << 24)).alias("code"))
               .agg(F.sum("n").alias("n")))
    arrays = [rows.toArrow() for rows in (longest, shorter)]
    return ByteTrie(*[(a["code"].to_numpy(), a["n"].to_numpy()) for a in arrays])


def _corrections(contexts: DataFrame, trie: Callable[[], ByteTrie]) -> DataFrame:
    """(context, seen, other): what each context adds for the bytes seen after it and for any other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CONTEXTS_AT_ONCE):
                part = batch.slice(at, CONTEXTS_AT_ONCE)
                following = part.column("following")
                sizes = following.value_lengths().to_numpy()
                byte, n = (c.to_numpy() for c in following.flatten().flatten())
                seen, other = trie().corrections(
                    part.column("context").to_numpy(), np.repeat(np.arange(len(sizes)), sizes), byte, n)
                ends = pa.array(np.concatenate([[0], sizes.cumsum()]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("context"), pa.MapArray.from_arrays(ends, pa.array(byte), pa.array(seen)), pa.array(other)],
                    names=["context", "seen", "other"])

    return contexts.select("context", "following").mapInArrow(run, "context LONG, seen MAP<LONG, DOUBLE>, other DOUBLE")


def score_texts(rows: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words of a text, A to Z in lower case, and one end. ``base_score``
    sums the log10 of each token's add-one share of the tokens of ``training``;
    ``score`` is the log10 probability of the text's bytes. Both models take the
    column ``text``; a NULL or empty text is an end alone. Columns of these names
    are replaced; without training texts every byte is as likely as any other.
    """
    rows = without(rows, "n_tokens", "n_known", "train_tokens", "base_score", "score", "held_known", "held_score", "rare",
                   "rare_grams")
    names = rows.columns
    spark = rows.sparkSession
    counts = stored(training.select(text).mapInArrow(_gather, GATHERED)
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    vocabulary = counts.where("kind = 'word'")
    total, kinds, ends = counts.where("kind != 'gram'").selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)", "coalesce(sum(n) FILTER (WHERE kind = 'end'), 0)").first()
    whole = total + kinds + 1

    floor = frequency_floor(vocabulary, HELD_WORDS)
    held = vocabulary.where(F.col("n") >= floor).select("key", "n").toArrow()
    shares = np.log10((held["n"].to_numpy() + 1) / whole)
    contexts, context_floor = _contexts(counts)
    trie = _trie(contexts, context_floor)
    model = spark.sparkContext.broadcast((held["key"].to_pylist(), shares, trie))
    end_share = float(np.log10((ends + 1) / whole))

    def start():
        keys, values, trie = model.value
        share = dict(zip(keys, values.tolist()))

        def compute(texts: list[bytes]) -> list[list]:
            tokens, known, scores, rare = [], [], [], []
            for value in texts:
                words = value.lower().split()
                found = [s for s in map(share.get, words) if s is not None]
                tokens.append(len(words) + 1)
                known.append(len(found) + (ends > 0))
                scores.append(sum(found) + end_share)
                rare.append([w for w in words if w not in share] if len(found) < len(words) else [])
            return [tokens, known, scores, rare, trie.score(texts), trie.not_held(texts)]

        return compute

    scored = stored(add_text_columns(rows, text, FIELDS, start)
                    .selectExpr("monotonically_increasing_id() AS row_id", "*"), "text-scores")
    rest = (scored.selectExpr("row_id", "explode(rare) AS key").groupBy("row_id", "key").agg(F.count("key").alias("times"))
            .join(vocabulary.where(F.col("n") < floor), "key", "left")
            .selectExpr("row_id", "IF(n > 0, times, 0L) AS known",
                        f"times * log10((coalesce(n, 0) + 1) / {whole}D) AS word_score", "0D AS byte_score"))
    if not trie.complete:
        added = _corrections(contexts.where(F.col("n") < context_floor), lambda: model.value[2])
        rest = rest.unionByName(
            scored.selectExpr("row_id", "explode(rare_grams) AS code").groupBy("row_id", "code")
            .agg(F.count("code").alias("times")).withColumn("context", F.expr("code DIV 256")).join(added, "context")
            .selectExpr("row_id", "0L AS known", "0D AS word_score",
                        "times * coalesce(try_element_at(seen, code % 256), other) AS byte_score"))
    rest = rest.groupBy("row_id").agg(F.sum("known").alias("rare_known"), F.sum("word_score").alias("rare_score"),
                                      F.sum("byte_score").alias("byte_score"))
    return scored.join(rest, "row_id", "left").selectExpr(
        *[f"`{n}`" for n in names], "n_tokens", "held_known + coalesce(rare_known, 0) AS n_known",
        f"{total}L AS train_tokens", "held_score + coalesce(rare_score, 0) AS base_score",
        "score + coalesce(byte_score, 0) AS score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under models of six in seven of them."""
    documents = read(spark, folder, "documents").selectExpr(
        "doc_id", "text", "crc32(CAST(doc_id AS STRING)) % 7 = 2 AS held_out")
    return score_texts(documents, documents.where("NOT held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
