import gc
import math
import os
import weakref
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from scorebook.llm import quality_classifier
from scorebook.llm.quality_classifier import Network, document_quality, score_quality


def test_held_out_documents_are_ranked_by_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([s for s, q in held if q == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    loss = -np.mean([math.log(max(1e-9, s if q else 1 - s)) for s, q in held])
    share = len(good) / len(held)
    assert loss < 0.5 * -(share * math.log(share) + (1 - share) * math.log(1 - share))


@pytest.mark.parametrize("full_bitmap", [False, True])
@pytest.mark.parametrize("held", [200_000, 2, 0])
def test_pooling_equals_a_loop_over_words_with_a_vector_each(documents, monkeypatch, held, full_bitmap):
    monkeypatch.setattr(quality_classifier, "HELD_WORDS", held)
    if full_bitmap:
        monkeypatch.setattr(quality_classifier, "hash_bitmap", lambda words: np.full(4096, 255, np.uint8))
    texts = ["A b a c", "", "one", "x x x", None, "b c d e a b", "a b a a", "f f g a f f h f f f b i"]
    signs, sums = quality_classifier._index_vectors(), defaultdict(lambda: np.zeros(32))
    split = [(t or "").lower().encode().split() for t in texts]
    for words in split:
        for i, word in enumerate(words):
            for near in [*words[max(i - 2, 0):i], *words[i + 1:i + 3]]:
                sums[word] += signs[crc32(near) % 4096]
    found = {r.doc_id: r.pooled for r in quality_classifier.pool_texts(documents(list(enumerate(texts))), "text").collect()}
    for k, words in enumerate(split):
        vectors = np.array([sums[w] / max(np.linalg.norm(sums[w]), 1) for w in words]).reshape(-1, 32)
        n = max(len(words), 1)
        expected = [vectors.sum(0) / n, vectors.std(0) if len(words) else np.zeros(32),
                    np.abs(np.diff(vectors, axis=0)).sum(0) / n]
        assert np.allclose(found[k], np.hstack(expected), atol=1e-3)


def test_only_words_of_several_texts_are_looked_up(documents, monkeypatch):
    monkeypatch.setattr(quality_classifier, "HELD_WORDS", 1)
    texts = documents([(1, "a b only here here here here"), (2, "a a b"), (3, "and only in this a")])
    rows = quality_classifier.begin_pooling(texts, "text")[0].collect()
    assert {r.row.doc_id: len(r.rare) for r in rows} == {1: 2, 2: 1, 3: 1}


def test_numbers_of_words_are_freed_without_a_garbage_collection():
    numbers = quality_classifier._numbering()
    assert [numbers[w] for w in (b"a", b"b", b"a")] == [0, 1, 0]
    word = type("Word", (), {})()
    numbers[word], dropped = 2, weakref.ref(word)
    gc.disable()
    try:
        del numbers, word
        assert dropped() is None
    finally:
        gc.enable()


def test_labels_that_cannot_be_learnt_from(spark, documents):
    rows = documents([(1, "good text"), (2, None), (2, None), (3, "")])
    for labels in ([], [(1, 1), (1, 1)], [(None, 0), (2, None)], [(1, 1), (2, 0)]):
        found = score_quality(rows, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert score_quality(rows.limit(0), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_temperature_tames_overconfident_margins():
    network = Network(np.empty((0, 96)), np.empty(0))
    network._calibrate(np.array([9.0, 9.0, 9.0, -9.0]), np.array([1, 1, 0, 0]))
    assert network.temperature > 5
