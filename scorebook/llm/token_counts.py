"""Token counts of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character. Going through the text once, the best score up to each character is
kept together with its number of pieces, so no path has to be walked back.
"""

from __future__ import annotations

import os
import re
from functools import cache, cached_property

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from scorebook.llm.common import add_text_columns, read

SPACE = "▁"
# Words kept in a Python worker's memory; it starts anew when that many are held.
REMEMBERED = 1_000_000
# How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0


class PieceCounts(dict):
    """Maps a word behind a space, or a line break and a stretch of text, to its number of tokens.

    Ties go as in the tokenizers that define such vocabularies: a path replaces
    another only if it scores higher, and longer last pieces are tried first. A
    character outside the vocabulary counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        # Where no piece crosses from other text into a space, or holds a line
        # break, the best path of a text is made of those of its stretches.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.by_line = not any("\n" in p for p in pieces)

    def __missing__(self, word: str) -> int:
        count = self.best_path(word[1:] if word[:1] == "\n" else SPACE + word)[1]
        if len(word) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def best_path(self, text: str) -> tuple[float, int]:
        """Score of the best path through ``text`` and its number of tokens."""
        best: list = [(0.0, 0)] + [None] * len(text)
        at = 0

        def finish(to: int) -> None:
            """Close the characters before ``to``: unknown ones have no piece of their own."""
            nonlocal at
            while at < to:
                if not single[at]:
                    score, count = best[at]
                    if best[at + 1] is None or score + self.unknown > best[at + 1][0]:
                        best[at + 1] = score + self.unknown, count + len(text[at].encode())
                at += 1

        single = bytearray(len(text))
        for last, (size, piece_score) in self.automaton.iter(text):
            finish(last)
            score, count = best[last + 1 - size]
            if best[last + 1] is None or score + piece_score > best[last + 1][0]:
                best[last + 1] = score + piece_score, count + 1
            if size == 1:
                single[last] = 1
        finish(len(text))
        return best[len(text)]

    @cached_property
    def _line_break(self) -> int:
        return self.best_path("\n")[1]

    def count(self, text: str) -> int:
        """Number of tokens of ``text``, which gets a space in front as in training."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not (self.by_word and self.by_line):
            return self.best_path(text)[1]
        lines = text.split("\n")
        total = (len(lines) - 1) * self._line_break
        for line in lines:
            if SPACE * 2 in line:
                found = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", line)
                total += sum(self[s[1:] if s[0] == SPACE else "\n" + s] for s in found)
            elif line:
                first, *rest = line.split(SPACE)
                total += sum(map(self.__getitem__, rest), self["\n" + first] if first else 0)
        return total


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a vocabulary file, without control, unknown and byte entries."""
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


@cache
def piece_counts(path: str) -> PieceCounts:
    """The counts of ``path``, remembered from task to task of a Python worker."""
    return PieceCounts(read_pieces(path))


def count_tokens(rows: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``rows`` with ``n_tokens``, the number of tokens of the column ``text``.

    ``vocabulary`` is the path of the vocabulary file on every executor. NULL and
    empty texts have no tokens. A column named ``n_tokens`` is replaced.
    """
    def start():
        counts = piece_counts(vocabulary)
        return lambda texts: [[counts.count(t.decode()) for t in texts]]

    return add_text_columns(rows, text, "n_tokens LONG", start)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, vocabulary).select("doc_id", "n_tokens")
