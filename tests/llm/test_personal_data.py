"""All personal data here is made up for the test."""

import hashlib
import random
import re

from scorebook.llm.personal_data import document_personal_data, find_personal_data, mask_personal_data


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [label for *_, label in sorted(
        (m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, check) in enumerate(rules)
        for m in re.finditer(pattern, text or "") if check(m))]


def test_spans_equal_direct_matching(spark, documents, tmp_path):
    rng = random.Random(12)
    parts = ["a.b@c-d.org", "_x", "@", ".", "-", " ", "+", "1", "255", "0256", "7.8.9.10", "4111 1111 1111 1111", "00", "(0)", "é", "\n", "+49 30 1234567"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    texts += [None, "", "1" * 50000, "a" * 50000, "1." * 20000, "a@b.c_d@e.f", "1 " * 20000]
    documents(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = _expected(texts[r.doc_id])
        assert [s for s in r.spans.split(",") if s and s.split(":")[0] not in ("iban", "local_phone")] == expected, texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(e.startswith(k) for e in expected) for k in ("email", "ip", "card", "phone")]


def test_checksums_and_context_words_decide(documents):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "DE88370400440532013000", "GB29NWBK60161331926819",
             "call 030 1234567 now", "item 030 1234567 now"]
    found = {r.doc_id: [s.kind for s in r.personal_data] for r in find_personal_data(documents(list(enumerate(texts)))).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["iban"], 3: ["local_phone"], 4: []}


def test_masking_keeps_all_else(documents):
    texts = ["Écrire à x@y.org, ou +49 30 1234567!", None, "", "none here", "+4111 1111 1111 1111 end"]
    rows = documents(list(enumerate(texts)))
    masked = mask_personal_data(rows.selectExpr("*", "5 AS personal_data"))
    assert masked.columns == [*rows.columns, "personal_data"]
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [
        "Écrire à <EMAIL>, ou <PHONE>!", None, "", "none here", _masked_overlap(texts[4])]


def _masked_overlap(text):
    first = _expected(text)
    start = min(int(s.split(":")[1]) for s in first)
    kind = next(s.split(":")[0] for s in first if int(s.split(":")[1]) == start)
    return text[:start] + f"<{kind.upper()}>" + text[max(int(s.split(":")[2]) for s in first):]


def test_very_many_spans_take_linear_time(documents):
    text = "Wrîte to a.b@c.org now. " * 50_000
    rows = documents([(1, text)])
    spans = find_personal_data(rows).first().personal_data
    assert [s.start for s in spans] == list(range(9, len(text), 24))
    assert mask_personal_data(rows).first().text == text.replace("a.b@c.org", "<EMAIL>")
