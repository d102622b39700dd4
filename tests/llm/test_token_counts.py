import os
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from scorebook.llm.token_counts import PieceCounts, count_tokens, read_pieces

PIECES = {"▁": -2.0, "▁a": -3.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁ab": -4.0, "aab": -3.0, "ba": -2.5, "é": -4.0}


def _reference(pieces):
    bytes_ = [(f"<0x{b:02X}>", min(pieces.values())) for b in range(256)]
    return Tokenizer(Unigram([("<unk>", min(pieces.values())), *pieces.items(), *bytes_], unk_id=0, byte_fallback=True))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_and_ties_equal_the_tokenizer_library(vocabulary):
    rng = random.Random(2)
    for pieces, letters in ((PIECES, "aab éx\n"), (read_pieces(vocabulary), "thean ié.,ñ\n字☃ ")):
        counts, reference = PieceCounts(pieces), _reference(pieces)
        for _ in range(300):
            text = "".join(rng.choices(letters, k=rng.randint(1, 60)))
            assert counts.count(text) == len(reference.encode("▁" + text.replace(" ", "▁")).ids), repr(text)


def test_null_empty_and_clashing_columns(documents, vocabulary):
    rows = documents([(1, None), (2, ""), (3, "the end"), (3, "the end")]).selectExpr("doc_id", "text", "7 AS N_TOKENS")
    counted = count_tokens(rows, vocabulary)
    assert counted.columns == ["doc_id", "text", "n_tokens"]
    both = len(_reference(read_pieces(vocabulary)).encode("▁the▁end").ids)
    assert sorted((r.doc_id, r.n_tokens) for r in counted.collect()) == [(1, 0), (2, 0), (3, both), (3, both)]
