"""Scanning every version of every file for secrets, each content once.

Versions are addressed by the hash of their content. A ledger records which rule
versions have seen which content and what they found. A scan takes only content
and rule versions that the ledger lacks; findings then go back to all paths that
hold the content. When one rule changes, only that rule runs again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.common import read, stored, without
from scorebook.llm.spans import count_kind, find_spans, span_list

LEDGER = "blob STRING, rule STRING, version INT, spans ARRAY<STRUCT<start: INT, end: INT>>"

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Rule:
    """A pattern and, where the pattern is not enough, a condition on the match ``s.hit``."""

    name: str
    version: int
    pattern: str
    condition: str = "true"


RULES = (
    # A value of 12 or more characters given to a telling name.
    Rule("assign", 1, _ASSIGNED + "[A-Za-z0-9+/_.=-]+",
         "length(regexp_replace(s.hit, r'^%s', '')) >= 12" % _ASSIGNED.replace("'", r"\x27")),
    # Cloud access key ids of 18 or more characters.
    Rule("access", 1, "AKIA[A-Z0-9]{14,}"),
    # Hexadecimal keys and digests of 16 or more characters.
    Rule("hex", 1, "[0-9a-f]{16,}"),
    # First line of a private key file.
    Rule("pem", 1, "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)


def _blob(text: str) -> str:
    return f"sha2(coalesce({text}, ''), 256)"


def scan_unseen(versions: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: every content in ``versions`` with each rule version that has not seen it.

    A NULL text is an empty one. Content without secrets gets rows with no spans, so
    that it is not scanned again. Repeated versions are scanned once.
    """
    current = ", ".join(f"'{r.name}@{r.version}'" for r in rules)
    seen = (ledger.selectExpr("blob", "concat(rule, '@', version) AS pair").where(f"pair IN ({current})")
            .groupBy("blob").agg(F.collect_set("pair").alias("seen")))
    blobs = (versions.selectExpr(f"{_blob(text)} AS blob", f"coalesce({text}, '') AS content")
             .groupBy("blob").agg(F.first("content").alias("content")))
    unseen = (blobs.join(seen, "blob", "left")
              .selectExpr("blob", "content", f"array_except(array({current}), coalesce(seen, array())) AS due")
              .where("size(due) > 0"))
    found = find_spans(unseen, "content", {r.name: r.pattern for r in rules})
    entries = ", ".join(f"""named_struct(
        'rule', '{r.name}', 'version', {r.version}, 'due', array_contains(due, '{r.name}@{r.version}'),
        'spans', transform(filter({r.name}, s -> {r.condition}), s -> named_struct('start', s.start, 'end', s.end)))""" for r in rules)
    return (found.selectExpr("blob", f"explode(array({entries})) AS entry").where("entry.due")
            .selectExpr("blob", "entry.rule", "entry.version", "entry.spans"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text",
                     rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` without the text, with ``secrets``: kind, start and end of all findings in it.

    Only the given rule versions count. A column named ``secrets`` is replaced.
    """
    current = ", ".join(f"'{r.name}@{r.version}'" for r in rules)
    found = (ledger.where(f"concat(rule, '@', version) IN ({current}) AND size(spans) > 0").distinct()
             .groupBy("blob").agg(F.flatten(F.collect_list(F.expr(
                 "transform(spans, s -> named_struct('kind', rule, 'start', s.start, 'end', s.end))"))).alias("secrets")))
    # Written out, so that the join can split content that very many paths hold.
    found = stored(found, "secrets-by-content")
    versions = without(versions, "secrets", "blob")
    names = [n for n in versions.columns if n != text]
    return (versions.selectExpr(*[f"`{n}`" for n in names], f"{_blob(text)} AS blob").join(found, "blob", "left")
            .selectExpr(*[f"`{n}`" for n in names],
                        "coalesce(secrets, CAST(array() AS ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>)) AS secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a first scan with an empty ledger."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    ledger = stored(scan_unseen(documents, spark.createDataFrame([], LEDGER)), "secret-ledger")
    base = ["assign", "access", "hex"]
    return findings_by_path(documents, ledger).selectExpr(
        "doc_id", *(f"{count_kind('secrets', k)} AS n_{k}" for k in base),
        f"sha2({span_list('secrets', base)}, 256) AS base_sha256",
        f"{span_list('secrets', [r.name for r in RULES])} AS spans")
