"""Conversations brought into the order of roles that chat training expects.

A sound conversation is empty, or opens with an optional system turn followed by
pairs of a user turn and an assistant turn. Broken ones are mended by the
cheapest edits: keep a turn, delete it, give it another role, or insert an empty
turn. States of such a conversation after each turn form a lattice, whose
shortest path the auction algorithm finds: a path grows from its origin while
node prices allow it and shrinks while they rise. The final prices show every
arc that a shortest path can use, and the first of these paths by edit letters
is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, DELETE, REROLE, INSERT = "KDRI"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
SOUND_PAIRS = {"su", "ua", "au"}

# What the conversation holds so far: nothing, or its last turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Columns of the lattice between those whose nodes get their final prices in turn.
STRIDE = 8
# Rows handed on at a time.
ROWS_OUT = 2048

REPORT = ("gaps LONG, blank LONG, duplicate LONG, truncated LONG, illegal LONG, cost LONG, "
          "audit STRING, repaired_sha256 STRING")
TURNS = "place LONG, role STRING, text STRING, edit STRING"

SPACES = r"\\x20\\x09-\\x0D"


def _next_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _arcs(turns: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edits possible at ``node``, as letter, cost and next node; the last node is the goal."""
    at, state = divmod(node, STATES)
    role = _next_role(state)
    yield INSERT, INSERT_COST, at * STATES + role
    if at == len(turns):
        if state in (EMPTY, ASSISTANT):
            yield "", 0, (at + 1) * STATES
        return
    turn, after = turns[at], (at + 1) * STATES
    yield DELETE, DELETE_COST, after + state
    if turn == "x":
        return
    extra = TRUNCATED_COST if turn.isupper() else 0
    yield REROLE, REROLE_COST + extra, after + role
    initial = turn.lower()
    if initial == ROLES[role][0]:
        yield KEEP, extra, after + role
    elif initial == "s" and state == EMPTY:
        yield KEEP, extra, after + SYSTEM


def _prices(turns: str) -> list[int]:
    """Node prices at which no arc is profitable and every shortest path from the start is tight."""
    goal = (len(turns) + 1) * STATES
    price = [0] * (goal + 1)
    settled = goal
    # Later origins first: their prices are final, so a path never has to grow beyond them.
    for column in [*range(len(turns) - len(turns) % STRIDE, 0, -STRIDE), 0]:
        first = column * STATES
        # Every way on leads through the settled column, so no distance is below its least price.
        price[first:settled] = [min(price[settled:settled + STATES])] * (settled - first)
        arcs = {node: [(cost, to) for _, cost, to in _arcs(turns, node)] for node in range(first, settled)}
        for origin in range(first, first + STATES if column else 1):
            path = [origin]
            while path[-1] < settled:
                node = path[-1]
                best, following = min([(cost + price[to], to) for cost, to in arcs[node]])
                if price[node] < best:
                    price[node] = best
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(following)
        settled = first
    return price


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least total cost of mending ``turns`` and its edits, the first by letters among equals.

    Each turn is a letter: ``s``, ``u`` and ``a`` for its role, another one for other
    roles, in upper case if its text is cut off, and ``x`` if it has to go.
    """
    price = _prices(turns)
    goal = len(price) - 1

    def tight(node: int) -> list[tuple[str, int]]:
        return [(edit, to) for edit, cost, to in _arcs(turns, node) if price[node] == cost + price[to]]

    # Tight arcs may also end at nodes whose prices never had to rise to the full distance.
    arrives = bytearray(goal) + b"\1"
    for column in range(len(turns), -1, -1):
        for state in (USER, ASSISTANT, USER, SYSTEM, EMPTY):
            node = column * STATES + state
            arrives[node] = any(arrives[to] for _, to in tight(node))

    node, edits = 0, []
    while node != goal:
        edit, node = min((edit, to) for edit, to in tight(node) if arrives[to])
        edits.append(edit)
    return price[0], "".join(edits)


_remembered_edits = lru_cache(100_000)(cheapest_edits)


def _diagnose(turns: Iterator[tuple]) -> tuple:
    """Counts of faults, cost and edits of one conversation from its turns without texts."""
    faults, illegal, letters = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, bytearray()
    numbers, first, last, before = 0, None, None, None
    for _, _, turn, initial, fault, _, _ in turns:
        if turn is not None and turn != last:
            numbers, first, last = numbers + 1, turn if first is None else first, turn
        if before is not None and before + initial not in SOUND_PAIRS:
            illegal += 1
        before = initial
        letter = initial if initial in ("s", "u", "a") else "o"
        if fault:
            faults[fault] += 1
            letter = letter.upper() if fault == "truncated" else "x"
        letters += letter.encode()
    gaps = 0 if first is None else last - first + 1 - numbers
    solve = _remembered_edits if len(letters) <= 64 else cheapest_edits
    return gaps, *faults.values(), illegal, *solve(letters.decode())


def _mend(edits: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn of the mended conversation."""
    state = EMPTY
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)[-2:]
        if edit == DELETE:
            continue
        state = SYSTEM if edit == KEEP and role[:1] == "s" else _next_role(state)
        yield role if edit == KEEP else ROLES[state], text, edit


def _report(key, diagnosis: tuple, turns: Iterator[tuple]) -> Iterator[tuple]:
    digest = sha256()
    for place, (role, text, _) in enumerate(_mend(diagnosis[-1], turns)):
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    yield key, *diagnosis, digest.hexdigest()


def _turns(key, diagnosis: tuple, turns: Iterator[tuple]) -> Iterator[tuple]:
    for place, turn in enumerate(_mend(diagnosis[-1], turns)):
        yield key, place, *turn


def _for_each_conversation(rows: DataFrame, conversation: str, fields: str,
                           result: Callable[..., Iterator[tuple]]) -> DataFrame:
    """``result`` of every conversation, read as a stream of its turns in order.

    The turns come twice, first without their texts, so a task holds one letter and a
    few prices for each turn of one conversation but never the texts of all.
    """
    turns = rows.selectExpr(
        f"`{conversation}` AS key", "CAST(turn AS BIGINT) AS turn", "coalesce(role, ' ') AS role",
        "coalesce(text, ' ') AS text").selectExpr("*", "sha2(text, 256) AS digest")
    judged = turns.selectExpr(
        "key", "turn", "role", "digest", f"NOT text RLIKE '[^{SPACES}]' AS blank",
        f"NOT text RLIKE '[.!?][{SPACES}]*\\\\z' AS truncated",
        "row_number() OVER (PARTITION BY key, role, digest ORDER BY turn) AS copy")
    faults = judged.selectExpr(
        "key", "0 AS pass", "turn", "left(role, 1) AS initial",
        "CASE WHEN blank THEN 'blank' WHEN copy > 1 THEN 'duplicate' WHEN truncated THEN 'truncated' END AS fault",
        "role", "CAST(NULL AS STRING) AS text", "digest", "copy")
    texts = turns.selectExpr(
        "key", "1 AS pass", "turn", "NULL AS initial", "NULL AS fault", "role", "text", "digest", "1 AS copy")
    ordered = faults.unionByName(texts).repartition("key").sortWithinPartitions(
        "key", "pass", "turn", "role", "digest", "copy").drop("digest", "copy")

    schema = T.StructType([T.StructField(conversation, ordered.schema["key"].dataType),
                           *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for at in range(0, batch.num_rows, ROWS_OUT)
                  for row in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_OUT).columns)))
        ready = []
        for key, own in groupby(stream, itemgetter(0)):
            passes = groupby(own, itemgetter(1))
            diagnosis = _diagnose(next(passes)[1])
            for row in result(key, diagnosis, next(passes)[1]):
                ready.append(row)
                if len(ready) == ROWS_OUT:
                    yield _batch(ready, arrow)
                    ready = []
        if ready:
            yield _batch(ready, arrow)

    return ordered.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind.type) for values, kind in zip(zip(*rows), schema)], schema=schema)


def repair_conversations(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The mended turns: conversation, ``place`` (from 0), ``role``, ``text`` and the ``edit`` made.

    ``rows`` hold one turn each, with the columns ``turn``, ``role`` and ``text``; further
    columns are left out. Turns go by number, those without one first; turns of one number
    go by role and then in a fixed order of their texts. A missing role or text counts as
    one space. Blank turns and repeats of an earlier role and text are deleted. An empty
    table, or a conversation of which nothing is left, gives no rows.
    """
    return _for_each_conversation(rows, conversation, TURNS, _turns)


def report_conversations(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the mended turns.

    ``gaps`` counts turn numbers that are missing between the least and the greatest.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal``
    counts neighbours whose roles must not follow each other. ``cost`` and ``audit`` are
    the total cost and the letters of the edits (K keep, D delete, R other role, I insert).
    ``repaired_sha256`` is that of the lines ``role:text``. Rows are read as by
    ``repair_conversations``.
    """
    return _for_each_conversation(rows, conversation, REPORT, _report)
