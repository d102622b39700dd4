import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from scorebook.llm.piece_tokens import PieceTokens, decode_ids, encode_texts

TEXTS = ["", " ", "  a  ", "Hello,  World's end.\nLine two\n\n", "▁a ▁▁", "\x00\t\r\n", "Où est l'été? 12,5 €", "🤖 x字☃",
         "<s> </s> <unk> <0x0A>", "*" * 3000, " " * 5000 + "the", "aaab" * 2000, "x" + " " * 40 + "-" * 77,
         "\N{REPLACEMENT CHARACTER} é", "a　b"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def made():
    rng = random.Random(5)
    letters = ("thean ié.,ñ\n字☃ ", "ab  ", "*-=#/ ()\"'<>;", "01 ▁\r\n\t_", "etaoin shrdlu THE")
    return TEXTS + ["".join(rng.choices(rng.choice(letters), k=rng.randint(1, 300))) for _ in range(3000)]


def test_ids_and_texts_equal_the_library(vocabulary, made):
    library, own = SentencePieceProcessor(model_file=vocabulary), PieceTokens(vocabulary)
    for text, ids in zip(made, own.encode(made)):
        assert ids.tolist() == library.encode(text), repr(text[:200])
        assert own.decode(ids.tolist()) == library.decode(ids.tolist())


def test_any_ids_decode_as_in_the_library(vocabulary):
    library, own = SentencePieceProcessor(model_file=vocabulary), PieceTokens(vocabulary)
    rng = random.Random(6)
    for _ in range(3000):
        ids = [rng.choice((rng.randrange(3), rng.randrange(3, 259), rng.randrange(259, library.get_piece_size())))
               for _ in range(rng.randint(0, 8))]
        assert own.decode(ids) == library.decode(ids), ids


def test_null_empty_repeated_rows_and_clashing_columns(documents, vocabulary):
    rows = documents([(1, None), (2, ""), (3, "the end"), (3, "the end")]).selectExpr("doc_id", "text", "7 AS IDS")
    encoded = encode_texts(rows, vocabulary)
    assert encoded.columns == ["doc_id", "text", "ids"]
    decoded = decode_ids(encoded.selectExpr("*", "1 AS Decoded"), vocabulary)
    assert decoded.columns == ["doc_id", "text", "ids", "decoded"]
    ids = SentencePieceProcessor(model_file=vocabulary).encode("the end")
    assert sorted((r.doc_id, r.ids, r.decoded) for r in decoded.collect()) == [
        (1, [], ""), (2, [], ""), (3, ids, "the end"), (3, ids, "the end")]


def test_empty_table(documents, vocabulary):
    assert decode_ids(encode_texts(documents([(1, "x")]).limit(0), vocabulary), vocabulary).count() == 0
