"""Token ids of texts under a SentencePiece BPE vocabulary, and texts from ids.

New words of many texts are encoded together. Their characters lie in one flat
array; in each round every word merges all its neighbours of the best rank at
once, leftmost first where they overlap, and the array is closed up again until
no pair of the vocabulary is left.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from scorebook.llm.common import SLICE, add_text_columns, read, without

SPACE = "▁"
# Characters of words whose ids a Python worker remembers; it starts anew beyond them.
REMEMBERED = 5_000_000
CODE_POINTS = 0x110000
NEVER = np.iinfo(np.int32).max


def _one_byte_at_a_time(error: UnicodeError) -> tuple[str, int]:
    return "\N{REPLACEMENT CHARACTER}", error.start + 1


codecs.register_error("piece-bytes", _one_byte_at_a_time)


class Merges:
    """Which neighbours a BPE vocabulary joins, and in what order.

    Symbols are piece ids, or the number of pieces plus the code point for characters
    that are no piece. Ranks grow as scores fall; equal scores share a rank.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], size: int):
        self.offset = size
        self.symbols = np.arange(size, size + CODE_POINTS, dtype=np.int64)
        for piece, (number, _) in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = number
        ranks = {score: rank for rank, score in enumerate(sorted({-s for _, s in pieces.values()}))}

        def symbol(part: str) -> int | None:
            return pieces[part][0] if part in pieces else size + ord(part) if len(part) == 1 else None

        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for piece, (number, score) in pieces.items():
            for cut in range(1, len(piece)):
                pair = symbol(piece[:cut]), symbol(piece[cut:])
                if None not in pair:
                    self.pairs[pair] = ranks[-score], number
        ordered = sorted(self.pairs)
        self.keys = np.array([self._key(*pair) for pair in ordered] or [0], np.int64)
        self.ranks = np.array([self.pairs[pair][0] for pair in ordered] or [NEVER], np.int64)
        self.merged = np.array([self.pairs[pair][1] for pair in ordered] or [0], np.int64)
        # Pieces that may at once go on to a merge no worse than their own.
        self.eager = np.zeros(size + CODE_POINTS, bool)
        rank_of = {number: ranks[-score] for number, score in pieces.values()}
        for pair, (rank, _) in self.pairs.items():
            for part in pair:
                if rank <= rank_of.get(part, -1):
                    self.eager[part] = True
        touching = {(ord(a), ord(b)) for piece in pieces for a, b in zip(piece, piece[1:])}
        self.touching = np.array(sorted(a * CODE_POINTS + b for a, b in touching) or [0], np.int64)

    def _key(self, left, right):
        return left * (self.offset + CODE_POINTS) + right

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; rank NEVER where the vocabulary has none."""
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), self.merged[at]

    def in_turn(self, symbols: list[int], places: list[int], rank: int) -> tuple[list[int], list[int]]:
        """One word after all merges up to ``rank``, made strictly one after the other."""
        done, kept, at = [], [], 0
        none = NEVER, 0
        while at < len(symbols):
            done.append(symbols[at])
            kept.append(places[at])
            at += 1
            grows = len(done) > 1 and self.pairs.get((done[-2], done[-1]), none)[0] <= rank
            while grows:
                left = self.pairs.get((done[-2], done[-1]), none) if len(done) > 1 else none
                right = self.pairs.get((done[-1], symbols[at]), none) if at < len(symbols) else none
                grows = min(left, right)[0] <= rank
                if grows and left[0] <= right[0]:
                    done[-2:] = [left[1]]
                    kept.pop()
                elif grows:
                    done[-1] = right[1]
                    at += 1
        return done, kept

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of ``words`` in a row after all merges, and where each word ends."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        symbols, places = self.symbols[codes], np.arange(len(codes))
        # No merge crosses characters that touch in no piece, so words are cut there too.
        keys = codes[:-1] * CODE_POINTS + codes[1:]
        at = np.minimum(np.searchsorted(self.touching, keys), len(self.touching) - 1)
        first = np.concatenate([[True], self.touching[at] != keys])
        first[ends[:-1]] = True

        ranks, merged = np.empty((2, len(symbols)), np.int64)
        changed = np.ones(len(symbols), bool)
        finished = []
        while len(symbols):
            # Only pairs with a merged symbol on either side have another rank than before.
            at = np.flatnonzero(changed | np.append(changed[1:], False))
            ranks[at], merged[at] = self.find(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
            ranks[np.append(first[1:], True)] = NEVER
            changed[:] = False
            heads = np.flatnonzero(first)
            least = np.minimum.reduceat(ranks, heads)
            sizes = np.diff(np.append(heads, len(symbols)))
            active = np.repeat(least < NEVER, sizes)
            finished.append((places[~active], symbols[~active]))
            hit = np.flatnonzero((ranks == np.repeat(least, sizes)) & active)

            word = np.cumsum(first)[hit] - 1
            hits = np.bincount(word, minlength=len(heads))
            eager = np.bincount(word, self.eager[merged[hit]], len(heads)) > 0
            by_turns = (hits > 1) & eager
            remaining = active.copy()
            for number in np.flatnonzero(by_turns):
                start, size = heads[number], sizes[number]
                own = slice(start, start + size)
                done, kept = self.in_turn(symbols[own].tolist(), places[own].tolist(), least[number])
                symbols[start:start + len(done)] = done
                places[start:start + len(done)] = kept
                remaining[start + len(done):start + size] = False
                changed[own] = True
            hit = hit[~by_turns[word]]
            if len(hit):
                # Of hits in a row, every other one is free to merge.
                row_start = np.concatenate([[True], np.diff(hit) != 1])
                in_row = np.arange(len(hit)) - np.maximum.accumulate(np.where(row_start, np.arange(len(hit)), 0))
                hit = hit[in_row % 2 == 0]
                symbols[hit] = merged[hit]
                remaining[hit + 1] = False
                changed[hit] = True
            symbols, places, first, ranks, merged, changed = (
                column[remaining] for column in (symbols, places, first, ranks, merged, changed))

        places, symbols = (np.concatenate(part) for part in zip(*finished))
        order = np.argsort(places)
        return symbols[order], np.searchsorted(places[order], ends)


class PieceTokens(dict):
    """Maps a stretch of text, its spaces written as ``▁``, to its ids as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces, self.bytes, self.texts = {}, np.zeros(256, np.int64), []
        for number in range(size):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                value = int(piece[3:5], 16)
                self.bytes[value] = number
                self.texts.append(bytes([value]))
            elif model.is_control(number):
                self.texts.append(b"")
            elif model.is_unknown(number):
                self.texts.append(" \N{DOUBLE QUESTION MARK} ".encode())
            else:
                pieces[piece] = number, model.get_score(number)
                self.texts.append(piece.replace(SPACE, " ").encode())
        self.pieces = pieces
        self.opening = {number for piece, (number, _) in pieces.items() if piece[0] == SPACE}
        self.silent = {number for number in range(size) if model.is_control(number)}
        self.held = 0
        # Where no piece has a space behind another character, words can be encoded by themselves.
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+" if not any(
            SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces) else "(?s).+")

    @cached_property
    def merges(self) -> Merges:
        return Merges(self.pieces, len(self.texts))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        symbols, ends = self.merges.encode(words)
        foreign = symbols - self.merges.offset
        sizes = 1 + sum((foreign >= start).astype(np.int64) for start in (0x80, 0x800, 0x10000))
        ids = np.repeat(symbols, sizes)
        characters = foreign[foreign >= 0].astype("<u4").tobytes().decode("utf-32-le")
        ids[ids >= self.merges.offset] = self.bytes[np.frombuffer(characters.encode(), np.uint8)]
        row = ids.astype("<u4").tobytes()
        bounds = [0, *(4 * np.cumsum(sizes)[ends - 1]).tolist()]
        return [row[start:end] for start, end in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        found = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        new = list(set().union(*found).difference(self))
        if new:
            self.update(zip(new, self._encode_words(new)))
            self.held += sum(map(len, new))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4") for words in found]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        # Bytes on both sides of a control piece form no character together.
        stretches = [ids] if self.silent.isdisjoint(ids) else [
            list(own) for silent, own in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join([b"".join(map(self.texts.__getitem__, own)).decode(errors="piece-bytes") for own in stretches])
        return text[1:] if text and stretches[0][0] in self.opening else text


@cache
def piece_tokens(path: str) -> PieceTokens:
    """The words of ``path``, remembered from task to task of a Python worker."""
    return PieceTokens(path)


def encode_texts(rows: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``rows`` with ``ids``, the token ids of the column ``text``.

    ``vocabulary`` is the path of a BPE vocabulary with byte pieces on every executor.
    NULL and empty texts have no ids. A column named ``ids`` is replaced.
    """
    def start():
        tokens = piece_tokens(vocabulary)
        return lambda texts: [tokens.encode([t.decode() for t in texts])]

    return add_text_columns(rows, text, "ids ARRAY<INT>", start)


def decode_ids(rows: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the text of the column ``ids``.

    Byte pieces that form no character become replacement characters. NULL and empty
    arrays give an empty text. A column named ``decoded`` is replaced.
    """
    rows = without(rows, "decoded")
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())])
    kind = to_arrow_schema(schema).field("decoded").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode: Callable = piece_tokens(vocabulary).decode
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = [decode(own or []) for own in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, kind)], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return decode_ids(encoded.select("doc_id", "ids"), vocabulary).selectExpr(
        "doc_id", "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256")
