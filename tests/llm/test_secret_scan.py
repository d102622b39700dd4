"""All secrets here are made up for the test."""

import hashlib
import random
import re

import pytest

from scorebook.llm.secret_scan import LEDGER, RULES, Rule, document_secrets, findings_by_path, scan_unseen

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""".replace(
    "(password|passwd|secret|token|api_?key)", "((?i:password|passwd|secret|token|api_?key))"), re.A)


def _expected(text):
    text = text or ""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [label for *_, label in sorted(found)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    parts = ["Password", "token", "API_KEY", "=", ": ", "'", '"', " ", "abcdef012345", "AKIA", "ABCD1234EFGH567", "é😀", "\n", "x.y/z+Q==",
             "-----BEGIN RSA PRIVATE KEY-----"]
    made = ["".join(rng.choices(parts, k=40)) for _ in range(150)]
    return [*made, None, "", "token: secret = abcdefghijkl123", "a" * 40000, made[0]]


def test_findings_equal_direct_matching(spark, documents, texts, tmp_path):
    documents(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = _expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(e.startswith(k) for e in expected) for k in ("assign", "access", "hex")]
        assert [s for s in r.spans.split(",") if s and not s.startswith("pem")] == expected
        assert r.spans.count("pem:") == (texts[r.doc_id] or "").count("-----BEGIN")


def test_only_new_content_and_changed_rules_are_scanned(spark):
    versions = lambda *rows: spark.createDataFrame(rows, "path string, text string")
    first = versions(("a", "AKIA" + "X" * 14), ("b", "AKIA" + "X" * 14), ("c", None))
    ledger = scan_unseen(first, spark.createDataFrame([], LEDGER))
    assert ledger.count() == 2 * len(RULES)
    both = first.union(versions(("a", "0" * 16)))
    newer = scan_unseen(both, ledger)
    assert newer.count() == len(RULES) and newer.select("blob").distinct().count() == 1
    changed = (Rule("access", 2, "AKIA[A-Z]+"), *(r for r in RULES if r.name != "access"))
    again = scan_unseen(both, ledger.union(newer), rules=changed)
    assert {(r.rule, r.version) for r in again.collect()} == {("access", 2)} and again.count() == 3
    found = findings_by_path(both, ledger.union(newer)).collect()
    assert sorted((r.path, [s.kind for s in r.secrets]) for r in found) == [
        ("a", ["access"]), ("a", ["hex"]), ("b", ["access"]), ("c", [])]
    assert findings_by_path(both.limit(0), ledger).count() == 0
