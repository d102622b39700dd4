"""Drawing the documents that look most like a target collection.

Texts are described by hashed words and word pairs. How much more frequent each
bucket is in the target than in the corpus makes the weight of a document; with
seeded noise added, the highest scores are a weighted draw without replacement.

Bucket numbers are CRC-32 sums. Distinct features of equal length form a matrix of
bytes, and the sums of all its rows are brought forward column by column.
"""

from __future__ import annotations

from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.common import SLICE, add_text_columns, read, stored, without

BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
DRAWN_PERCENT = 25
# Features of more bytes are too rare to fill a matrix; zlib sums them one by one.
MATRIX_BYTES = 256

# ASCII digits and letters, the latter in lower case, and all other characters but ASCII ones make up words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_all(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of each of ``features``."""
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(sizes, kind="stable")
    sums = np.empty(len(features), np.uint32)
    for own in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else ():
        size = sizes[own[0]]
        if size > MATRIX_BYTES:
            sums[own] = [crc32(features[i]) for i in own]
            continue
        rows = np.frombuffer(b"".join([features[i] for i in own]), np.uint8).reshape(len(own), size)
        crc = np.full(len(own), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(rows.T):
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        sums[own] = ~crc
    return sums


def feature_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features in order of their texts, and the words and features of each text."""
    split = [t.translate(_WORD_BYTES).split() for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    words = list(chain.from_iterable(split))
    names = list(dict.fromkeys(words))
    number = dict(zip(names, range(len(names))))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))

    owner = np.repeat(np.arange(len(texts)), n_words)
    paired = np.flatnonzero(owner[1:] == owner[:-1])
    pairs, which = np.unique(ids[paired] * len(names) + ids[paired + 1], return_inverse=True)
    pair_names = [b"%b %b" % (names[a], names[b]) for a, b in zip(*(p.tolist() for p in divmod(pairs, max(len(names), 1))))]

    found = (crc32_all(names + pair_names) % buckets).astype(np.int64)
    features = np.concatenate([found[ids], found[len(names) + which]])
    order = np.argsort(np.concatenate([owner, owner[paired]]), kind="stable")
    return features[order], n_words, n_words + np.maximum(n_words - 1, 0)


def bucket_counts(rows: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket.

    Every task adds up its own texts, so at most ``buckets`` rows leave it.
    """
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for at in range(0, len(texts), SLICE):
                found, _, _ = feature_buckets([t or b"" for t in texts.slice(at, SLICE).to_pylist()], buckets)
                counts += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in rows.select(text).mapInArrow(run, "bucket LONG, n LONG").groupBy("bucket").sum("n").collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural log of how much more frequent each bucket is in ``target``."""
    corpus, target = corpus.astype(np.float64), target.astype(np.float64)
    size = len(corpus)
    ratio = (target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def add_weights(rows: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``rows`` with ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features.

    NULL and empty texts have no features and the weight 0.
    """
    def start():
        def compute(texts: list[bytes]) -> list:
            found, n_words, n_features = feature_buckets(texts, len(gains))
            sums = np.diff(np.concatenate([[0], np.cumsum(gains[found])])[
                np.concatenate([[0], np.cumsum(n_features)])])
            return [n_words, n_features, sums // np.maximum(n_features, 1)]
        return compute

    return add_text_columns(rows, text, "n_words LONG, n_features LONG, weight LONG", start)


def draw_like(rows: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
              percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``rows`` without ``text``, with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` has the wanted texts in a column of the same name. Of the rows with at
    least ``least_words`` words, ``percent`` of a hundred with the highest scores are drawn
    and get a rank from 1; ties go to the lesser ``key``. All others have none. NULL and
    empty texts are never drawn unless ``least_words`` is 0; repeated rows count each. An
    empty target makes rare features weigh more. Columns of these names are replaced.
    """
    rows = without(rows, "n_words", "n_features", "weight", "score", "rank")
    gains = bucket_gains(bucket_counts(rows, text), bucket_counts(target, text))
    noise = f"(CAST(conv(left(sha2(concat('{seed}:', {key}), 256), 8), 16, 10) AS DOUBLE) + 0.5D) / 4294967296D"
    scored = stored(add_weights(rows, gains, text).drop(text).selectExpr(
        "*", f"weight + CAST(floor(-1000D * ln(-ln({noise}))) AS BIGINT) AS score"), "sampling-scores")

    # Scores are whole thousandths of a logarithm, so the table of distinct ones stays small.
    candidates = f"n_words >= {least_words}"
    at_score = scored.where(candidates).groupBy("score").count()
    above = at_score.selectExpr(
        "score AS drawn_score", "sum(count) OVER (ORDER BY score DESC) - count AS above",
        f"{percent} * sum(count) OVER () DIV 100 AS drawn").where("above < drawn")
    ranked = scored.where(candidates).join(above, scored["score"] == above["drawn_score"]).selectExpr(
        *[f"`{n}`" for n in scored.columns], "drawn",
        f"above + row_number() OVER (PARTITION BY score ORDER BY {key}) AS place")
    rest = scored.join(above, scored["score"] == above["drawn_score"], "left").where(
        f"drawn_score IS NULL OR NOT {candidates}").selectExpr(
        *[f"`{n}`" for n in scored.columns], "CAST(NULL AS BIGINT) AS rank")
    return ranked.selectExpr(*[f"`{n}`" for n in scored.columns], "IF(place <= drawn, place, NULL) AS rank").union(rest)


def sample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return draw_like(documents, read(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
