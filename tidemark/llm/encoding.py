"""Texts to token ids inside tasks, encoding each distinct piece of text once.

A tokenizer works in stages: it normalizes a text, splits it into pieces, and encodes each
piece on its own.  Pieces recur, so their ids are remembered.  Splitting costs more than
looking up, so whole chunks between spaces are remembered, too.

Cutting a text before a space is only right if no piece reaches across one.  That is so for
the two splitting rules below; with any other tokenizer each text is one chunk.

Most chunks are a word, or a word and a punctuation mark.  Both rules take such a word as one
piece, so it is encoded without being split, and remembered once for all marks that follow it.
"""

from __future__ import annotations

import json
import os
import re
import sys
import types
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: The rule of byte-level tokenizers: words, numbers and other characters, each with a space before it.
BYTE_LEVEL_RULE = CONTRACTIONS + r"| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The rule of tokenizers that drop white space: words, single digits and other characters.
WORD_RULE = CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters before the first combining mark: they have one normal form and known classes.
PLAIN_END = 0x250
SPACES = r"\t-\r \x85\xa0"
#: Chunks and pieces that a worker remembers before it starts afresh, and their longest length.
REMEMBERED_CHUNKS, REMEMBERED_PIECES, REMEMBERED_LENGTH = 1_000_000, 200_000, 60
#: Marks that are a piece of their own after a word.
MARKS = frozenset(".,;:!?")


def plain_splitter(rule: str) -> Callable[[str], list[str]]:
    """Splits plain texts by a rule, with the Unicode classes spelt out for the standard library."""
    category = lambda initial: "".join(re.escape(chr(c)) for c in range(PLAIN_END) if unicodedata.category(chr(c)).startswith(initial))
    for written, members in ((r"[^\s", f"[^{SPACES}"), (r"\s", f"[{SPACES}]"), (r"\S", f"[^{SPACES}]"), (r"\p{L}", category("L")), (r"\p{N}", category("N"))):
        rule = rule.replace(written, members)
    return re.compile(rule).findall


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level tokenizers write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


def splitting_rule(config: dict) -> tuple[str | None, bool]:
    """The known rule that a tokenizer file declares, and whether it lower-cases; None for any other."""
    normalizer, splitter = config.get("normalizer"), config.get("pre_tokenizer") or {}
    if normalizer is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space"):
        return BYTE_LEVEL_RULE, False
    steps = [step["type"] for step in (normalizer or {}).get("normalizers", [])]
    stages = splitter.get("pretokenizers", [])
    patterns = [stage["pattern"].get("Regex") for stage in stages if stage["type"] == "Split" and stage["behavior"] == "Removed" and stage["invert"]]
    if steps == ["NFC", "Replace", "Lowercase"] and patterns == [WORD_RULE] and [stage["type"] for stage in stages] == ["Split", "ByteLevel"]:
        return WORD_RULE, True
    return None, False


class Pieces(dict):
    """Ids of each piece of text, as little-endian bytes, encoded when first asked for."""

    def __init__(self, tokenizer) -> None:
        self.tokenize, self.written = tokenizer.model.tokenize, byte_characters()
        self.as_bytes = [number.to_bytes(4, "little") for number in range(max(tokenizer.get_vocab().values(), default=0) + 1)]

    def encoded(self, piece: str, before: str = "") -> bytes:
        """The ids of a piece, without remembering them; what stands ``before`` it is given as written."""
        written = piece if piece.isalpha() and piece.isascii() else piece.encode().decode("latin-1").translate(self.written)
        return b"".join([self.as_bytes[token.id] for token in self.tokenize(before + written)])

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoded(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


_NOT_PLAIN = re.compile(f"[{chr(PLAIN_END)}-{chr(sys.maxunicode)}]")


def _is_plain(text: str) -> bool:
    return text.isascii() or not _NOT_PLAIN.search(text)


class WideSpace(Exception):
    """More than one character of white space in a row: the text can't be cut there."""


class Encoder(dict):
    """Encodes texts as ``tokenizers`` does without added special tokens.

    As a dictionary it holds the ids of chunks that follow a space, or start with a line break.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        config = json.loads(self.tokenizer.to_str())
        self.special = [token["content"] for token in config["added_tokens"]]
        rule, self.lowers = splitting_rule(config)
        self.split = plain_splitter(rule) if rule else None
        self.pieces = Pieces(self.tokenizer)
        if rule:  # what a word's piece has before the word: the space, or nothing
            self.before = self.split(" a")[0][:-1].translate(self.pieces.written)

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.lower() if self.lowers else chunk
        if word.isalpha() and _is_plain(chunk):
            ids = self.pieces.encoded(word, self.before)
        elif word[-1:] in MARKS and word[:-1].isalpha() and _is_plain(chunk):
            ids = self[chunk[:-1]] + self.pieces[chunk[-1]]
        else:
            body = chunk.removeprefix("\n")
            if not body or body[0].isspace() or body[-1].isspace():
                raise WideSpace
            ids = self._by_pieces(chunk if chunk[0] == "\n" else " " + chunk)
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def _by_pieces(self, text: str) -> bytes:
        if not _is_plain(text):
            return self._whole(text)
        return b"".join(map(self.pieces.__getitem__, self.split(text.lower() if self.lowers else text)))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian 32-bit integers."""
        if not self.split or any(token in text for token in self.special):
            return self._whole(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        if first[-1:].isspace():
            return self._by_pieces(text)
        try:
            return self._by_pieces(first) + b"".join(map(self.__getitem__, rest))
        except WideSpace:
            return self._by_pieces(text)


def encoder(tokenizer_file: str) -> Encoder:
    """This worker's encoder: workers run many tasks, and functions arrive anew with each."""
    kept = vars(sys.modules.setdefault("_token_encoders", types.ModuleType("_token_encoders")))
    if tokenizer_file not in kept:
        kept[tokenizer_file] = Encoder(tokenizer_file)
    return kept[tokenizer_file]


def encoded_texts(tokenizer_file: str, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text, followed by ``end_id``; null counts as empty."""
    encode, end = encoder(tokenizer_file), end_id.to_bytes(4, "little")
    for text in texts:
        yield np.frombuffer(encode.ids(text.as_py() or "") + end, "<u4")
