"""Byte-level BPE: texts to token ids and back, with the vocabulary file of a public tokenizer."""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from gridcast.llm.texts import annotate, share

# Texts are cut into words, numbers, marks and white space before merging; English endings stand alone.
WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LIBRARY_WORDS = pre_tokenizers.ByteLevel(add_prefix_space=False)
CACHED_WORDS = 400_000
CACHED_LENGTH = 40


def byte_letters() -> str:
    """The letter that stands for each byte in a vocabulary: itself if it is printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


def words_of(text: str) -> list[str]:
    """The words that merging never crosses.

    Characters that are newer than Python's tables are classed by the tokenizer library.
    """
    if not text.isascii() and any(c > "\u0377" and unicodedata.category(c) == "Cn" for c in set(text)):
        return [text[start:end] for _, (start, end) in LIBRARY_WORDS.pre_tokenize_str(text)]
    return WORDS.findall(text)


class BytePairs(dict):
    """A vocabulary that maps words to their packed ids and remembers recent ones.

    Ids are packed as little-endian unsigned 32-bit integers. `special` tokens are found in texts as
    they stand; with `plain` they are ordinary text.
    """

    def __init__(self, vocabulary: dict, plain: bool = False) -> None:
        super().__init__()
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        ids = vocabulary["model"]["vocab"]
        added = {t["content"]: t["id"] for t in vocabulary.get("added_tokens", [])}
        self.special = {} if plain else added
        self.tokens = [b""] * (1 + max([*ids.values(), *added.values()]))
        for token, i in ids.items():
            self.tokens[i] = token.encode() if token in added else bytes(letters[c] for c in token)
        for token, i in added.items():
            self.tokens[i] = token.encode()
        self.bytes = [ids[letter] for letter in byte_letters()]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in vocabulary["model"]["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(self.merges)}

    def __reduce__(self):
        """Travel to the tasks without the remembered words."""
        return _restore, (self.__dict__,)

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: neighbours merge by rank, the leftmost first among equals.

        Symbols form a doubly linked list, and a queue holds the mergeable pairs. A pair whose symbols
        have since merged with others is stale and passed over.
        """
        rank_of, merges = self.ranks.get, self.merges
        symbols = [self.bytes[b] for b in word]
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # A pair waits as one number: its rank, then its place.
        queue = [rank << 32 | i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        heapq.heapify(queue)
        while queue:
            first = heapq.heappop(queue)
            i = first & 0xFFFFFFFF
            left, right, merged = merges[first >> 32]
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                rank = rank_of((merged, symbols[k]))
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | i)
            k = before[i]
            if k >= 0:
                rank = rank_of((symbols[k], merged))
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | k)
        return [s for s in symbols if s >= 0]

    def __missing__(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        if not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, words_of(text)))
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return b"".join(struct.pack("<I", self.special[p]) if i % 2 else b"".join(map(self.__getitem__, words_of(p))) for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: their vocabulary strings end to end."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(errors="replace")


def _restore(state: dict) -> BytePairs:
    pairs = BytePairs.__new__(BytePairs)
    pairs.__dict__.update(state)
    return pairs


def load_pairs(path: str | None = None, plain: bool = False) -> BytePairs:
    """The vocabulary in a tokenizer's JSON file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return BytePairs(json.load(file), plain)


def encode_texts(docs: DataFrame, pairs: BytePairs, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Columns `keep` (default: all but the text) of every row, with `ids`, the packed ids of its whole text.

    Null and empty texts have empty ids. A column of `docs` called `ids` gives way to the new one.
    """
    shared = share(docs.sparkSession, pairs)

    def work(piece):
        return {"ids": [shared.value.encode(piece.text(i).decode(errors="replace")) for i in range(len(piece))]}

    return annotate(docs, work, "ids binary", text=text, keep=keep)


def decode_ids(rows: DataFrame, pairs: BytePairs, keep: list[str] | None = None, ids: str = "ids") -> DataFrame:
    """Columns `keep` (default: all but the ids) of every row, with `text`, the text of its packed ids; null ids give an empty one."""
    shared = share(rows.sparkSession, pairs)

    def work(piece):
        return {"text": [shared.value.decode(piece.text(i)) for i in range(len(piece))]}

    return annotate(rows, work, "text string", text=ids, keep=keep)
