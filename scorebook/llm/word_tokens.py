"""Token ids of whole texts from a word-level BPE file, remembering words seen before."""

from __future__ import annotations

from array import array
from functools import cache
from unicodedata import normalize

from tokenizers import Tokenizer

# Words kept in a Python worker's memory; it starts anew when that many are held.
REMEMBERED = 1_000_000

# Letters below this code point have one lower-case form and no other spelling.
_SIMPLE = "İ"
# Marks that are tokens of their own behind a word.
_STOPS = (".", ",")


def _byte_letters() -> list[str]:
    """The visible letter by which byte-level vocabularies write each byte."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def _stays_letter(letter: str) -> bool:
    """Whether the text clean-up leaves no mark behind ``letter``, which would join a stop after it."""
    return normalize("NFC", letter).lower().isalpha()


class WordTokens(dict):
    """Maps a stretch of text without spaces to its ids as little-endian 32-bit bytes.

    The vocabulary ends every word at white space, so the ids of a text are those
    of its space-separated stretches in order. Plain words skip the tokenizer's
    text clean-up, which leaves them as they are but for the case.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._stops = {stop: self._encode(stop) for stop in _STOPS}

    def __missing__(self, stretch: str) -> bytes:
        end = stretch[-1:]
        if end in _STOPS and stretch[:-1].isalpha() and _stays_letter(stretch[-2]):
            ids = self[stretch[:-1]] + self._stops[end]
        elif stretch.isalpha() and (stretch.isascii() or max(stretch) < _SIMPLE):
            word = stretch.lower()
            if not word.isascii():
                word = "".join([self._letters[b] for b in word.encode()])
            ids = array("I", [t.id for t in self._model.tokenize(word)]).tobytes()
        else:
            ids = self._encode(stretch)
        if len(stretch) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of ``text``, four little-endian bytes each."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_tokens(path: str) -> WordTokens:
    """The words of ``path``, remembered from task to task of a Python worker."""
    return WordTokens(path)
