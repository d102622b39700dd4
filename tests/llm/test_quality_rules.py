import random
import re

from scorebook.llm.quality_rules import STATISTICS, add_statistics, judge


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


def test_statistics_equal_direct_counts(documents):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", " ", " ", "\n", "é#", "\t", "|", "\x1c"], k=rng.randint(1, 150))) for _ in range(150)]
    texts += [None, "", " \n \n", "a b c d e " * 300, "x" * 5000, "same\nsame\r\nsame\n\n"]
    rows = documents(list(enumerate(texts))).withColumnRenamed("n_chars", "N_Words")
    counted = add_statistics(rows)
    assert "N_Words" not in counted.columns
    for r in counted.collect():
        assert [r[s] for s in STATISTICS] == _expected(r.text), repr(r.text)


def test_a_minority_of_junk_is_rejected_and_does_not_shift_its_peers(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeiouslt", k=rng.randint(2, 9)))
    rows = []
    for i in range(300):
        language, source = ("en", "a") if i % 2 else (None, "b")
        junk = i % 5 == 0
        text = " ".join(word() + ("$$$" if junk else "") for _ in range(rng.randint(40, 400)))
        rows.append((i, text, language, source, junk))
    rows += [(900, "too short", "en", "a", True), (901, None, None, None, True), (902, "one of a kind " + rows[1][1], "xx", "a", False)]
    judged = judge(add_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")))
    found = judged.collect()
    assert len(found) == len(rows)
    assert all(r.kept == (not r.junk) for r in found)
    assert judge(add_statistics(judged.select("doc_id", "text", "lang", "source").limit(0))).count() == 0
