import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from scorebook.llm.importance_sampling import crc32_all, draw_like

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOPICS = ("The cat sat on the mat, and the dog saw it. ", "Où est l'été? Ñandú 字 3.5 ", "PRICE list: buy now! ")
TEXTS = [None, "", " .,!", "one", "x" * 700 + " " + "y" * 300 + " end"] + [
    (TOPICS[i % 3] * (i % 7) + TOPICS[i * i % 3] + str(i % 11)) for i in range(200)]
TARGET = [None, "", "The dog sat on the mat. " * 4, "the cat saw the dog"]


def _features(text):
    words = WORD.findall(bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()))
    return len(words), [crc32(f) % 10_000 for f in words + [b" ".join(p) for p in zip(words, words[1:])]]


def _expected(rows, target, percent=25, least_words=20, seed=7):
    corpus = Counter(b for _, t in rows for b in _features(t)[1])
    wanted = Counter(b for t in target for b in _features(t)[1])
    S, T = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((n + 1) * (T + 10_000))))
            for b, n in corpus.items()}
    found = {}
    for key, text in rows:
        n_words, own = _features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        found[key] = n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
    able = sorted((k for k, v in found.items() if v[0] >= least_words), key=lambda k: (-found[k][3], k))
    rank = {k: i for i, k in enumerate(able[:percent * len(able) // 100], 1)}
    return {(k, *v, rank.get(k)) for k, v in found.items()}


def test_checksums_of_all_lengths():
    features = [b"ab" * n for n in range(200)] + [b"\xff\x00", b"ab", b"q"]
    assert crc32_all(features).tolist() == [crc32(f) for f in features]
    assert crc32_all([]).tolist() == []


def test_draw_equals_a_plain_loop(spark, documents):
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = list(enumerate(TEXTS))
    for least_words, percent in ((20, 25), (0, 90)):
        drawn = draw_like(documents(rows).selectExpr("doc_id", "text", "1 AS Rank"), target,
                          percent=percent, least_words=least_words)
        assert drawn.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
        assert {tuple(r) for r in drawn.collect()} == _expected(rows, TARGET, percent, least_words)


def test_empty_tables(spark, documents):
    target = spark.createDataFrame([], "text string")
    assert draw_like(documents([(1, "x")]).limit(0), target).count() == 0
    rows = [(i, "some words " * 20) for i in range(8)]
    drawn = draw_like(documents(rows).select("doc_id", "text"), target).collect()
    assert {tuple(r) for r in drawn} == _expected(rows, [])
