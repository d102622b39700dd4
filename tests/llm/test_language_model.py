import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from scorebook.llm import language_model
from scorebook.llm.language_model import ByteTrie, score_texts

TEXTS = ["The cat sat.", "the CAT ran", None, "", "Ünder the\tcat\x0bsat", "cat cat cat", "the cat\x1csat", "a b c the end of it"]


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("held", [200_000, 2])
def test_word_scores_equal_direct_counts(documents, monkeypatch, held):
    monkeypatch.setattr(language_model, "HELD_WORDS", held)
    rows = documents(list(enumerate(TEXTS * 3)))
    counts = Counter(t for i, text in enumerate(TEXTS * 3) if i % 4 for t in _tokens(text))
    whole = sum(counts.values()) + len(counts) + 1
    for r in score_texts(rows, rows.where("doc_id % 4 != 0")).collect():
        tokens = _tokens(r.text)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert r.train_tokens == sum(counts.values())
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / whole) for t in tokens))
        assert r.score < 0


def _grams(text):
    data = b"\xff" * 3 + text + b"\xff"
    return Counter(int.from_bytes(data[i:i + 4]) for i in range(len(data) - 3))


def test_every_context_has_a_proper_distribution_and_escapes_exclude_seen_bytes():
    counts = _grams(b"abracadabra abracadabra")
    none = np.empty(0, np.int64)
    trie = ByteTrie((np.array([*counts]), np.array([*counts.values()])), (none, none))
    assert np.allclose((10.0 ** trie.rows).sum(1), 1, atol=1e-4)
    # Three bytes followed "bra" and "ra ": after "abr" came only an a, four times.
    row = 10.0 ** trie.rows[trie.index()[int.from_bytes(b"abr")]]
    assert math.isclose(row[ord("a")], 4 / 5, rel_tol=1e-4)
    assert math.isclose(trie.score([b"ab", b""])[1], trie.rows[trie.index()[0xFFFFFF], 0xFF], rel_tol=1e-6)


@pytest.mark.parametrize("held", [0, 12])
def test_scores_do_not_depend_on_the_contexts_that_tasks_hold(documents, monkeypatch, held):
    rows = documents(list(enumerate(TEXTS * 3 + ["the new cat", "\u4e2d\u6587 cat"])))
    training = rows.where("doc_id % 4 != 0 AND doc_id < 24")
    expected = {r.doc_id: r.score for r in score_texts(rows, training).collect()}
    monkeypatch.setattr(language_model, "HELD_GRAMS", held)
    found = {r.doc_id: r.score for r in score_texts(rows, training).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[i], expected[i], rel_tol=1e-5) for i in expected)


def test_real_word_order_scores_above_shuffled_letters(documents):
    rng = random.Random(8)
    words = ["other", "house", "river", "stone", "garden"]
    rows = [(i, " ".join(rng.choices(words, k=30))) for i in range(60)]
    mixed = [(100 + i, "".join(rng.sample(t, len(t)))) for i, t in rows[:20]]
    scored = score_texts(documents(rows[:20] + mixed), documents(rows[20:])).collect()
    assert min(r.score for r in scored if r.doc_id < 100) > max(r.score for r in scored if r.doc_id >= 100)


def test_nothing_to_learn_from(documents):
    rows = documents([(1, "a b"), (2, None)])
    found = {r.doc_id: r for r in score_texts(rows, rows.limit(0)).collect()}
    assert found[1].n_known == 0 and math.isclose(found[2].score, math.log10(1 / 256), rel_tol=1e-5)
    assert score_texts(rows.limit(0), rows).count() == 0
