import random
import re

import numpy as np
import pytest

from scorebook.llm import similar_texts as module
from scorebook.llm.similar_texts import keep_first, prefix_length, shingles, similar_texts


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _brute_force(rows):
    """class id and number of links by comparing all pairs."""
    texts = {t: _sets(t) for _, t in rows if _sets(t)}
    near = {a: {b for b in texts if b != a and len(texts[a] & texts[b]) >= 0.8 * len(texts[a] | texts[b])} for a in texts}
    expected = {}
    for key, text in rows:
        if text not in near:
            expected[key] = key, 0
            continue
        reached, new = {text}, [text]
        while new:
            new = [b for a in new for b in near[a] if b not in reached and not reached.add(b)]
        expected[key] = min(k for k, t in rows if t in reached), len(near[text])
    return expected


def _rows():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, ""), (1004, "one two"), (1005, "one  two"), (1006, "one two three")]
    for group in range(12):
        text = [word() for _ in range(60)]
        rows.append((len(rows), " ".join(text)))
        for _ in range(rng.choice([0, 1, 9])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 12])):
                copy[rng.randrange(60)] = word()
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("block", [1000, 4])
def test_links_and_classes_equal_those_of_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = _rows()
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(documents(rows)).collect()}
    assert found == _brute_force(rows)


def test_one_document_of_each_class_stays(documents):
    rows = _rows()
    rows += rows[-3:]
    kept = keep_first(documents(rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    classes = {c for c, _ in _brute_force(rows).values()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(classes)
    assert keep_first(documents(rows).limit(0)).count() == 0


def test_shingle_hashes_agree_with_word_tuples():
    texts = ["a b c d e f", "a b c d e", " a\tb c d  e ", "b c d e f", "", "x", "a b c d"]
    hashes, sizes = shingles([t.encode() for t in texts])
    assert list(sizes) == [len(_sets(t)) for t in texts]
    known = {}
    for text, own in zip(texts, np.split(hashes, sizes.cumsum()[:-1])):
        for shingle in _sets(text):
            known.setdefault(shingle, set())
        assert len(set(own.tolist())) == len(_sets(text))
    first, second, third, fourth = np.split(hashes, sizes.cumsum()[:-1])[:4]
    assert second == third == first[0] and fourth == first[1]


def test_prefixes_are_long_enough_for_the_target_recall():
    for similarity in (0.95, 0.8, 0.5):
        length = prefix_length(similarity)
        assert length == 1 or 1 - (1 - similarity ** length) ** 32 >= 0.999


def test_texts_of_one_template_are_not_compared_with_each_other(documents, monkeypatch):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeé", k=6))
    template = [word() for _ in range(100)]
    rows = [(k, " ".join(template + [word() for _ in range(50)])) for k in range(1500)]
    rows += [(2000, rows[7][1] + " more"), (2001, rows[7][1] + " words")]
    groups = []
    found = module._candidate_groups
    monkeypatch.setattr(module, "_candidate_groups", lambda *args: groups.append(found(*args)) or groups[0])
    linked = {r.doc_id: r.n_links for r in similar_texts(documents(rows)).collect() if r.n_links}
    assert linked == {7: 2, 2000: 2, 2001: 2}
    assert groups[0].count() < 30


def test_recall_at_the_wanted_similarity(documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=6))
    rows = []
    for pair in range(600):  # 90 of 110 shingles are shared: a similarity of 0.82
        text = [word() for _ in range(104)]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(text[:94] + [word() for _ in range(10)]))]
    linked = sum(r.n_links for r in similar_texts(documents(rows)).collect())
    assert linked >= 0.99 * len(rows)
