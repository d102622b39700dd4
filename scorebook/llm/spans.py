"""Places of pattern matches in texts, as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH = "STRUCT<start: INT, end: INT, hit: STRING, before: STRING>"
# Items gone through with one list: every step copies what it has listed so far.
BLOCK = 64


def fold_in_blocks(items: str, kind: str, total: str, combine: str, step: str, part: str = "''") -> str:
    """SQL that goes through the array ``items`` and lists values of type ``kind``, in near-linear time.

    The array is cut into blocks ``own``. ``total`` sums up a block in one number ``t``, and
    ``combine`` makes the start of the next block from the last start ``s[i]`` and ``t``.
    In its block, ``step`` makes the next state ``a`` (number ``at``, list ``out``) from the
    last one and the item ``x``. ``part`` is worked out once for each block.
    """
    start = "element_at(s, -1)"
    return f"""transform(array({items}), every -> transform(
        array(transform(sequence(0, (size(every) - 1) DIV {BLOCK}), i -> slice(every, i * {BLOCK} + 1, {BLOCK}))), blocks ->
            transform(array(aggregate(transform(blocks, own -> {total}), array(0), (s, t) ->
                array_append(s, {combine.replace("s[i]", start)}))), s ->
                    flatten(transform(blocks, (own, i) -> transform(array({part}), part -> aggregate(
                        own, named_struct('at', s[i], 'out', CAST(array() AS ARRAY<{kind}>)), (a, x) -> {step},
                        a -> a.out))[0])))[0])[0])[0]"""


def find_spans(rows: DataFrame, text: str, patterns: dict[str, str], context: int = 0) -> DataFrame:
    """``rows`` with one column per pattern: the leftmost non-overlapping matches in ``text``.

    A match has its start and end in characters (end exclusive), its text, and up to
    ``context`` characters before it. The pieces between matches give the places, so they
    are right for any characters. ``text`` must not be NULL. A match may not be empty.
    """
    names = rows.columns
    hits = rows.select("*", *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"hits_{k}") for k, p in patterns.items()))
    pieces = hits.select("*", *(F.when(F.size(f"hits_{k}") > 0, F.split(text, p, -1)).alias(f"gaps_{k}")
                                for k, p in patterns.items()))

    def matches(k: str) -> str:
        gap, hit = "x.`0`", f"x.hits_{k}"
        length, begin = f"length({gap}) + length({hit})", f"a.at + length({gap})"
        total = f"aggregate(own, 0, (n, x) -> n + {length})"
        # Cut out of the text of the block, as a cut takes the longer the further back it is.
        part = f"substring({text}, greatest(s[i] - {context}, 0) + 1, {total} + {context})" if context else "''"
        before = f"""substring(part, greatest({begin} - {context}, 0) - greatest(s[i] - {context}, 0) + 1,
                               least({begin}, {context}))""" if context else "''"
        return fold_in_blocks(
            f"arrays_zip(slice(gaps_{k}, 1, size(hits_{k})), hits_{k})", MATCH, total, "s[i] + t",
            f"""named_struct('at', a.at + {length}, 'out', concat(a.out, array(named_struct(
                'start', {begin}, 'end', a.at + {length}, 'hit', {hit}, 'before', {before}))))""", part)

    return pieces.selectExpr(*[f"`{n}`" for n in names], *(
        f"IF(size(hits_{k}) = 0, CAST(array() AS ARRAY<{MATCH}>), {matches(k)}) AS {k}" for k in patterns))


def span_list(spans: str, kinds: list[str]) -> str:
    """SQL for ``kind:start:end`` of the given kinds by start and order of ``kinds``, comma-joined."""
    order = ", ".join(f"'{k}'" for k in kinds)
    return f"""array_join(transform(array_sort(transform(
        filter({spans}, s -> array_contains(array({order}), s.kind)),
        s -> named_struct('start', s.start, 'place', array_position(array({order}), s.kind), 'end', s.end, 'kind', s.kind))),
        s -> concat_ws(':', s.kind, s.start, s.end)), ',')"""


def count_kind(spans: str, kind: str) -> str:
    """SQL for the number of spans of one kind."""
    return f"CAST(size(filter({spans}, s -> s.kind = '{kind}')) AS BIGINT)"
