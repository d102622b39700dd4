"""Finding benchmark passages in a corpus.

Benchmark questions and answers are cut into windows of 13 words, normalised and
put into one Aho-Corasick automaton. Each document is scanned once; word numbers
of the matches lead back to places in the original text.

Normalising keeps digits, letters and everything beyond ASCII, lower-cases A to
Z and makes all else a word break.
"""

from __future__ import annotations

import re
from itertools import accumulate

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.common import add_text_columns, read, without

WINDOW_WORDS = 13
# A document is contaminated if at least one in so many of its words is hit.
CLEAN_SHARE = 20
# Benchmark text that one automaton holds, which bounds what a task keeps in memory.
BLOCK_BYTES = 4_000_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if _WORD.fullmatch(bytes([b])) else 32 for b in range(256))

HITS = "ARRAY<STRUCT<word: INT, start: INT, end: INT>>"
FIELDS = f"n_words LONG, hits {HITS}, items ARRAY<STRING>"


def _padded(words: list[bytes]) -> str:
    """Words with a space around each, one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _automaton(items: list[tuple[str, str]]) -> ahocorasick.Automaton:
    windows: dict[str, tuple[int, set[str]]] = {}
    for name, text in items:
        words = text.encode().translate(_NORMAL).split()
        for at in range(max(len(words) - WINDOW_WORDS, 0) + 1 if words else 0):
            window = words[at:at + WINDOW_WORDS]
            windows.setdefault(_padded(window), (len(window), set()))[1].add(name)
    found = ahocorasick.Automaton()
    for window, value in windows.items():
        found.add_word(window, value)
    found.make_automaton()
    return found


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[dict], list[str]]:
    words = text.translate(_NORMAL).split()
    if not words or not len(automaton):
        return len(words), [], []
    matches = list(automaton.iter(_padded(words)))
    if not matches:
        return len(words), [], []
    # A match ends at the space behind its last word.
    ends = np.fromiter(accumulate(len(w) + 1 for w in words), np.int64, len(words))
    last = np.searchsorted(ends, [end for end, _ in matches])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last + 1 - [size for _, (size, _) in matches], 1)
    np.add.at(change, last + 1, -1)
    hit = change.cumsum()[:-1] > 0
    hits, seen, characters = [], 0, 0
    for number, word in enumerate(_WORD.finditer(text)):
        if hit[number]:
            characters += len(text[seen:word.start()].decode())
            end = characters + len(word[0].decode())
            hits.append({"word": number, "start": characters, "end": end})
            seen, characters = word.end(), end
    return len(words), hits, sorted(set().union(*(names for _, (_, names) in matches)))


def find_passages(rows: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``rows`` with ``n_words``, ``hits``, ``items`` and ``contaminated``.

    ``hits`` has each word that lies in a benchmark window, with its number and its
    place in the original text (characters, end exclusive). ``items`` names the
    benchmark items found. An item of fewer than 13 words is one window; NULL and
    empty texts have no words, and an item without a name is called ``null``.
    Columns of these names are replaced. A large benchmark is searched in blocks.
    """
    rows = without(rows, "n_words", "hits", "items", "contaminated")
    names = rows.columns
    found = rows.selectExpr("*", "0L AS n_words", f"CAST(array() AS {HITS}) AS hits",
                            "CAST(array() AS ARRAY<STRING>) AS items")
    items = benchmark.selectExpr(f"coalesce(CAST({item} AS STRING), 'null')", item_text).where(
        f"{item_text} IS NOT NULL").toLocalIterator()

    def searched(found: DataFrame, block: list[tuple[str, str]]) -> DataFrame:
        def start():
            automaton = _automaton(block)
            return lambda texts: list(zip(*(_scan(t, automaton) for t in texts)))

        before = found.selectExpr(*[f"`{n}`" for n in names], "hits AS hits_before", "items AS items_before")
        return add_text_columns(before, text, FIELDS, start).selectExpr(
            *[f"`{n}`" for n in names], "n_words", f"{united} AS hits",
            "array_union(items_before, items) AS items")

    # Sorted by word number, so that equal hits lie side by side.
    united = """transform(array(array_sort(concat(hits_before, hits))), all_hits ->
                filter(all_hits, (h, i) -> i = 0 OR all_hits[i - 1].word != h.word))[0]"""
    block, size, searched_any = [], 0, False
    for name, value in items:
        block.append((name, value))
        size += len(value.encode())
        if size >= BLOCK_BYTES:
            found, block, size, searched_any = searched(found, block), [], 0, True
    if block or not searched_any:
        found = searched(found, block)
    return found.selectExpr("*", f"size(hits) > 0 AND {CLEAN_SHARE} * size(hits) >= n_words AS contaminated")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: words, words in benchmark passages, the items found and the verdict."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return find_passages(documents, read(spark, folder, "benchmark")).selectExpr(
        "doc_id", "n_words", "CAST(size(hits) AS BIGINT) AS n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(array_sort(items), ','), 256) AS items_sha256", "contaminated")
