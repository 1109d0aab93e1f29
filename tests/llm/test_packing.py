"""Packed sequences hold every id once, in sequences that need no padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.encoding import Encoder
from tidemark.llm.packing import OpenWindows, Piece, packed, sequences, training_rows

# Made-up texts with every kind of white space, special tokens and letters beyond the plain ones.
ODD_TEXTS = [
    None, "", " ", "\n", " a", "a ", "a\n b", "a  b\n\nc", "don't WE'LL x's", "It's, a.b. 3.14 Straße İ ΣΑΣ ½²ª", "a\x1cb \x85c  d",
    "J̌ É. 你好 \U0001f600x", "<|endoftext|> a <|ENDOFTEXT|>", "b" * 500 + " c", "word " * 5000,
]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_remembered_pieces_give_the_ids_of_whole_texts(name):
    rng = np.random.default_rng(1)
    signs = list(" \n\t.,'sSaAéÉ1²_-́ 　<|İßǅ\x1c\x85")
    drawn = ["".join(rng.choice(signs, rng.integers(1, 25))) for _ in range(3000)]
    encode, whole = Encoder(_file(name)), Tokenizer.from_file(_file(name))
    for text in [*filter(None, ODD_TEXTS), *drawn]:
        assert np.frombuffer(encode.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_plain_words_are_encoded_without_being_split(name):
    encode, split = Encoder(_file(name)), []
    by_rule = encode.split
    encode.split = lambda text: split.append(text) or by_rule(text)
    encode.ids("a stone, stones. Été")
    assert split == ["a"]  # only the first word, which has no space before it


def test_an_unknown_tokenizer_encodes_whole_texts(tmp_path):
    from tokenizers import Tokenizer, models

    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(str(tmp_path / "own.json"))
    assert np.frombuffer(Encoder(str(tmp_path / "own.json")).ids("a a"), "<u4").tolist() == [2, 0]


def test_placement_minimises_the_sum_of_squares():
    rng, windows, count = np.random.default_rng(2), OpenWindows(16), defaultdict(int)
    for number in range(400):
        length = int(rng.integers(1, 16))
        outcomes = []
        for level in [0, *(level for level in count if count[level])]:
            if level + length <= 16:
                after = dict(count)
                after[level] = after.get(level, 0) - 1
                after[level + length] = after.get(level + length, 0) + 1
                outcomes.append((sum(n * n for at, n in after.items() if 0 < at < 16), -level))
        level = -min(outcomes)[1]
        windows.place(Piece(number, length, 0, np.zeros(length, "<u4")))
        count[level] -= 1
        count[level + length] += 1
        assert [int(n) for n in windows.count[1:16]] == [count[at] for at in range(1, 16)]


@pytest.mark.parametrize("n", [0, 1, 2, 300])
def test_every_id_lies_in_one_piece(n):
    rng = np.random.default_rng(n)
    texts = [np.arange(size, dtype="<u4") for size in rng.integers(1, 100, n)]
    found = defaultdict(list)
    for sequence in sequences(enumerate(texts), 32):
        length = sum(piece.ids.size for piece in sequence)
        assert length <= 32 and length.bit_count() == 1
        for piece in sequence:
            found[piece.document].append((piece.start, piece.ids))
    for number, ids in enumerate(texts):
        assert (np.concatenate([part for _, part in sorted(found[number], key=lambda piece: piece[0])]) == ids).all()


def test_packed_documents_are_read_back(spark):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "again"), (None, "nameless")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("ids", F.lit("own"))
    pieces = packed(docs, _file("byte_bpe_50k"), 1)
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k"))
    whole = sorted(zlib.crc32(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for _, text in rows if text != "again" and text != "\n")
    found, by_sequence = defaultdict(dict), defaultdict(list)
    for row in pieces.collect():
        found[row["id"]][row["start"]] = bytes(row["ids"])
        by_sequence[row["sequence"]].append((row["offset"], len(row["ids"]) // 4))
    joined = sorted(zlib.crc32(b"".join(parts[start] for start in sorted(parts))) for name, parts in found.items() if name != 3)
    assert joined == whole
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048 and end.bit_count() == 1
    assert training_rows(pieces, 0).count() == len(by_sequence)
    assert packed(docs.where("false"), _file("byte_bpe_50k"), 1).count() == 0
