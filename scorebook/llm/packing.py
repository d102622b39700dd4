"""Packing documents into training sequences of a fixed length.

Documents arrive one by one. Whole windows of a long document stand alone; what
is left of it goes to the open window whose fill level makes the sum of squared
counts of windows per level least. That spreads open windows over the levels, so
a fitting one is nearly always there. An array holds the count of every level.

When the stream ends, or many windows are open, the fullest of them are filled
up from the emptiest by cutting pieces, so the padding of a task is less than one
window. Each task packs the rows of its own partition: nothing is shuffled, and a
lost task gives the same sequences again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook.llm.common import SLICE, read
from scorebook.llm.word_tokens import word_tokens

WINDOW = 2048
OPEN_WINDOWS = 1000
END = (1).to_bytes(4, "little")


class LevelPacker:
    """Online sum-of-squares packing of byte strings of 4-byte ids.

    A piece is (tag, start, ids); full windows come out as lists of pieces.
    """

    def __init__(self, window: int = WINDOW, most_open: int = OPEN_WINDOWS):
        self.window, self.most_open = window, most_open
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def _best_level(self, size: int) -> int:
        """Fill level (0: a new window) whose use makes the sum of squares least."""
        now, after = self.levels[:self.window - size + 1], self.levels[size:]
        change = 2 * (after - now) + 2
        change[-1] = 1 - 2 * now[-1]  # a full window leaves the sum
        change[now == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[size] + 1
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, tag, ids: bytes) -> Iterator[list]:
        """Take a document's ids; yields the windows that it fills."""
        whole = len(ids) // 4 // self.window * self.window
        for start in range(0, whole, self.window):
            yield [(tag, start, ids[4 * start:4 * (start + self.window)])]
        if rest := ids[4 * whole:]:
            size = len(rest) // 4
            level = self._best_level(size)
            pieces = []
            if level:
                pieces = self.open[level].pop()
                self.levels[level] -= 1
            pieces.append((tag, whole, rest))
            if level + size == self.window:
                yield pieces
            else:
                self.levels[level + size] += 1
                self.open.setdefault(level + size, []).append(pieces)
                if self.levels.sum() > self.most_open:
                    yield from self.close()

    def close(self) -> Iterator[list]:
        """Fill the fullest open windows from the emptiest; less than a window stays free."""
        held = [(level, pieces) for level in sorted(self.open, reverse=True) for pieces in self.open[level]]
        self.levels[:] = 0
        self.open = {}
        needed = -(-sum(level for level, _ in held) // self.window)
        spare = [piece for _, pieces in held[needed:] for piece in pieces]
        for level, pieces in held[:needed]:
            while level < self.window and spare:
                tag, start, ids = spare.pop()
                room = self.window - level
                pieces.append((tag, start, ids[:4 * room]))
                level += len(ids[:4 * room]) // 4
                if ids[4 * room:]:
                    spare.append((tag, start + room, ids[4 * room:]))
            yield pieces


def pack(rows: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         window: int = WINDOW) -> DataFrame:
    """Pieces of tokenized documents with their place in a sequence.

    Columns: ``key``, start, length, ids (binary, 4 little-endian bytes each),
    doc_tokens, sequence_id, offset. ``tokenizer`` is the path of a word-level BPE
    file on every executor. Each document ends with id 1, so a NULL or empty text
    is that one id. Repeated rows are packed one by one; columns other than ``key``
    and ``text`` are ignored; an empty table gives an empty one.
    """
    rows = rows.select(key, text)
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(
        "start LONG, length LONG, ids BINARY, doc_tokens LONG, sequence_id LONG, offset LONG").fields])
    arrow = to_arrow_schema(schema)

    def placed(sequence: int, pieces: list) -> Iterator[tuple]:
        offset = 0
        for (name, tokens), start, ids in pieces:
            yield name, start, len(ids) // 4, ids, tokens, sequence, offset
            offset += len(ids) // 4

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[] for _ in arrow]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokens(tokenizer), LevelPacker(window)
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                found = []
                names, texts = (c.to_pylist() for c in batch.slice(at, SLICE).columns)
                for name, value in zip(names, texts):
                    ids = words.ids(value or "") + END
                    for pieces in packer.add((name, len(ids) // 4), ids):
                        found += placed(sequence, pieces)
                        sequence += 1
                yield table(found)
        for pieces in packer.close():
            yield table(list(placed(sequence, pieces)))
            sequence += 1

    return rows.mapInArrow(run, schema)


def word_tokenizer() -> str:
    """Path of the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack(read(spark, folder, "documents"), word_tokenizer()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset")
