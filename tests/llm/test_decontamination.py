import random
import re

from scorebook.llm import decontamination
from scorebook.llm.decontamination import find_passages


def _words(text):
    return [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w)
            for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _brute_force(text, items):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(str(name))
    return len(words), sorted(hit), sorted(names)


def test_hits_equal_a_search_of_every_window(spark, documents, monkeypatch):
    rng = random.Random(4)
    made = lambda n: " ".join(rng.choices(["Ab", "ab", "c-d", "É9", "x,"], k=n))
    items = [(1, made(20)), (2, made(14)), (2, "Short one"), (3, None), (4, ""), (None, made(13))]
    texts = [made(10) + "... " + (rng.choice(items)[1] or "").upper().replace("É", "É") + "\n" + made(30) for _ in range(30)]
    texts += [None, "", "short  ONE", "shorts one", "a short\none."]
    rows = documents(list(enumerate(texts)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    named = [("null" if i is None else i, t) for i, t in items]
    for block in (10 ** 6, 50):  # one automaton, then one for each few items
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        for r in find_passages(rows, benchmark).collect():
            n, hit, names = _brute_force(r.text, named)
            assert (r.n_words, sorted(h.word for h in r.hits), sorted(r["items"])) == (n, hit, names)
            assert r.contaminated == (bool(hit) and 20 * len(hit) >= n)
            spelled = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")
            assert all(r.text[h.start:h.end] == spelled[h.word] for h in r.hits)


def test_empty_benchmark(spark, documents):
    found = find_passages(documents([(1, "a b")]), spark.createDataFrame([], "item_id int, text string")).first()
    assert (found.n_words, found.hits, found.contaminated) == (2, [], False)


def test_hits_of_a_long_text_are_united_in_linear_time(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1)
    words = [f"w{i}" for i in range(26)]
    items = spark.createDataFrame([("a", " ".join(words[:13])), ("b", " ".join(words[7:]))], "item_id string, text string")
    found = find_passages(documents([(1, " ".join(words * 2) + " . " + " ".join(words * 4000))]), items).first()
    assert [h.word for h in found["hits"]] == list(range(26 * 4002)) and found["items"] == ["a", "b"]
