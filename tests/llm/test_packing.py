import random
from array import array
from collections import defaultdict

from tokenizers import Tokenizer

from scorebook.llm.packing import LevelPacker, pack, word_tokenizer
from scorebook.llm.word_tokens import WordTokens

TEXTS = ["Hello,  World's end.\nLine two", "", None, "Où est l'été? 12,5 €", "a" * 5000, "\x1c x\x85y z ́e",
         "ǅ İstanbul STRASSE ΣΑΣ ª µm it's", "<|endoftext|> <|startoftext|>", "a<|endoftext|>b. <|endoftext|>\n<|EndOfText|>", "İ, क़.", " lead and trail ", "naïve, café. Ñandú."]


def test_ids_equal_those_of_the_whole_text():
    plain = Tokenizer.from_file(word_tokenizer())
    words = WordTokens(word_tokenizer())
    rng = random.Random(3)
    made = ["".join(rng.choices("abcXYZ éÜß.,'-09 \n", k=200)) for _ in range(50)]
    for text in [t or "" for t in TEXTS] + made:
        assert list(array("I", words.ids(text))) == plain.encode(text, add_special_tokens=False).ids


def test_every_id_is_packed_once_without_gaps(documents):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(60)]
    pieces = pack(documents(rows).repartition(2), word_tokenizer(), window=64).collect()
    words = WordTokens(word_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids) > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in rows:
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == words.ids(text or "") + b"\x01\0\0\0"
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        padding += 64 - sum(p.length for p in own)
    assert padding < 2 * 64  # less than a window for each of two tasks


def test_level_choice_matches_trying_every_level():
    rng = random.Random(1)
    packer = LevelPacker(window=20, most_open=10 ** 6)
    for n in range(400):
        size = rng.randint(1, 19)
        costs = {}
        for level in range(0, 21 - size):
            if level and not packer.levels[level]:
                continue
            after = packer.levels.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            costs[level] = int((after[1:20] ** 2).sum())
        assert packer._best_level(size) == max(k for k, c in costs.items() if c == min(costs.values()))
        list(packer.add(n, bytes(4 * size)))


def test_empty_table(documents):
    assert pack(documents([(1, "x")]).limit(0), word_tokenizer()).count() == 0
