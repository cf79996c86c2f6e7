"""Byte-level BPE encoding by backtracking over longest matches, and decoding by offsets.

Merging pairs in rank order costs time for every merge. Here an Aho-Corasick automaton gives
the longest vocabulary token at each place of a piece, and a token is taken only if it may
follow the one before it: if merging the two tokens' parts would not have joined them
otherwise. When no token fits, the last one is taken back and its next shorter prefix tried.
Each place is left at most once, so the time is linear, and the result is that of merging.
Decoding gathers token bytes from one array of the whole vocabulary.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into pieces that are encoded on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A word of letters, with the signs after it if any: the letters are one piece, the signs another.
_PLAIN_WORD = regex.compile(r"(\p{L}+)([^\s\p{L}\p{N}]*)")
_TWO_BLANKS = re.compile(r"\s\s")
_LONGEST_KEPT = 64
_PAIRS_KEPT = 500_000
_IDS_AT_ONCE = 1 << 18
_ROWS_AT_ONCE = 500


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class Remembered(dict):
    """Results by string, made on first use; of those not used lately, some are forgotten."""

    def __init__(self, make, most: int = 120_000):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, text: str):
        made = self.older.get(text)
        if made is None:
            made = self.make(text)
        if len(text) <= _LONGEST_KEPT:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[text] = made
        return made

    def forget(self) -> None:
        self.clear()
        self.older = {}


class TokenTable:
    """Decoder for a byte-level BPE vocabulary in the tokenizers library's JSON."""

    def __init__(self, spec: dict):
        letters = {c: b for b, c in byte_letters().items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        special = set(self.special.values())
        table = {n: bytes(letters[c] for c in token) for token, n in spec["model"]["vocab"].items() if n not in special}
        table |= {n: token.encode() for token, n in self.special.items()}
        tokens = [table.get(n, b"") for n in range(max(table) + 1)]
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; ids outside the vocabulary add nothing, broken UTF-8 is replaced."""
        ids = ids[(ids >= 0) & (ids < len(self.ends) - 1)]
        parts = []
        for k in range(0, len(ids), _IDS_AT_ONCE):
            some = ids[k : k + _IDS_AT_ONCE]
            sizes = self.ends[some + 1] - self.ends[some]
            filled = np.cumsum(sizes)
            parts.append(self.bytes[np.repeat(self.ends[some] - filled + sizes, sizes) + np.arange(filled[-1])].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


class BytePairCodec(TokenTable):
    """Encoder and decoder for the same vocabularies."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        letters = {c: b for b, c in byte_letters().items()}
        as_bytes = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"]}
        vocab = {as_bytes[token]: number for token, number in spec["model"]["vocab"].items()}
        vocab = {token: n for token, n in vocab.items() if n not in self.special.values()}
        self.length = {n: len(token) for token, n in vocab.items()}
        self.rank, self.merged, self.split = {}, {}, {}
        for token, n in vocab.items():
            if len(token) == 1:
                self.rank[n], self.split[n] = -1, (n, n)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b = as_bytes[a], as_bytes[b]
            n = vocab[a + b]
            self.merged[vocab[a], vocab[b]] = rank
            if n not in self.rank:
                self.rank[n], self.split[n] = rank, (vocab[a], vocab[b])
        self.shorter = {}
        self.longest = ahocorasick.Automaton()
        for token, n in vocab.items():
            self.longest.add_word(token.decode("latin-1"), (len(token), n))
            self.shorter[n] = next((vocab[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in vocab), None)
        self.longest.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces = Remembered(self.encode_piece, 40_000)
        self.spaced = Remembered(self.encode_word)
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` then ``b`` leaves exactly these two tokens.

        Walks back through the merges that made the two, latest first: if the parts that touch
        at the border could have merged before the later of them was made, they would have.
        """
        rank, merged, split = self.rank, self.merged, self.split
        before = len(merged)
        while True:
            if merged.get((a, b), before) < before:
                return False
            if rank[a] < 0 and rank[b] < 0:
                return True
            if rank[a] > rank[b]:
                before, a = rank[a], split[a][1]
            else:
                before, b = rank[b] + 1, split[b][0]

    def forget(self) -> None:
        """Drop remembered words, which an idle worker would hold on to."""
        self.pieces.forget()
        self.spaced.forget()
        self.compatible.clear()

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece, as bytes of int32."""
        text = piece.encode().decode("latin-1")
        size = len(text)
        length, shorter, compatible = self.length, self.shorter, self.compatible
        if len(compatible) > _PAIRS_KEPT:
            compatible.clear()
        longest = [0] * size
        for end, (width, number) in self.longest.iter(text):
            longest[end - width + 1] = number
        out: list[int] = []
        dead = set()
        at, last, token = 0, None, longest[0]
        while True:
            end = at + length[token]
            if end not in dead:
                fits = last is None or compatible.get((last, token))
                if fits is None:
                    fits = compatible[last, token] = self.may_follow(last, token)
                if fits:
                    if end == size:
                        out.append(token)
                        return array("i", out).tobytes()
                    out.append(token)
                    at, last, token = end, token, longest[end]
                    continue
            token = shorter[token]
            while token is None:
                dead.add(at)
                taken = out.pop()
                at -= length[taken]
                last, token = out[-1] if out else None, shorter[taken]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens' strings in it become these tokens."""
        if self._special and any(s in text for s in self.special):
            parts = self._special.split(text)
            ids = [np.array([self.special[p]], np.int32) if k % 2 else self.encode_plain(p) for k, p in enumerate(parts)]
            return np.concatenate(ids)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> np.ndarray:
        """Token ids of text without special tokens.

        A space before a word always starts a piece, so between single spaces whole words with
        their punctuation are looked up. Other text is cut into pieces by the pattern.
        """
        if text[-1:].isspace() or _TWO_BLANKS.search(text):
            return np.frombuffer(self.encode_pieces(text), np.int32)
        first, *words = text.split(" ")
        return np.frombuffer(self.encode_pieces(first) + b"".join(map(self.spaced.__getitem__, words)), np.int32)

    def encode_word(self, word: str) -> bytes:
        """Token ids of a word and the space before it."""
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            return self.encode_pieces(" " + word)
        letters, signs = plain.groups()
        return self.spaced[letters] + self.pieces[signs] if signs else self.encode_piece(" " + word)

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """The codec of a vocabulary, made once per Python worker."""
    return BytePairCodec(json.loads(spec))


@lru_cache(maxsize=2)
def token_table(spec: str) -> TokenTable:
    """The decoder alone, for workers that do not encode."""
    return TokenTable(json.loads(spec))


def _portions(batches):
    """Arrow batches in slices of a few rows, so that few results are held at a time."""
    for batch in batches:
        for row in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(row, _ROWS_AT_ONCE)


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row's whole text.

    ``spec`` is the content of a tokenizer's JSON file. A null text is encoded as empty, to no
    ids. Repeated rows are encoded alike; other columns are ignored.
    """
    def run(batches):
        made = codec(spec)
        for batch in _portions(batches):
            ids = [made.encode(t.as_py() or "") for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([*ids, np.zeros(0, np.int32)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["doc_id", "ids"])
        made.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """Add the decoded ``text`` to rows of ``doc_id`` and ``ids``; null ids decode to empty text."""
    def run(batches):
        made = token_table(spec)
        for batch in _portions(batches):
            ids = batch.column(1)
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            text = [made.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(text, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the ``text`` decoded from them, in one pass over the documents.

    The same rows as :func:`decode_documents` of :func:`encode_documents`, with one Python worker a task.
    """
    def run(batches):
        made = codec(spec)
        for batch in _portions(batches):
            ids = [made.encode(t.as_py() or "") for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([*ids, np.zeros(0, np.int32)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(map(made.decode, ids), pa.string())],
                ["doc_id", "ids", "text"])
        made.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, text string")
