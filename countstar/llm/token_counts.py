"""Token counts of documents for a lower-casing BPE tokenizer whose pieces never cross words.

Such a tokenizer cuts text into pre-tokens and splits each on its own, so the number of pieces
is a property of the pre-token. It is counted once per distinct pre-token of the corpus and
joined to each document's pre-token frequencies; no token ids are made. The most frequent
short pre-tokens, a table of bounded size, travel to every task and are summed there; only the rest are
joined by a shuffle.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countstar.llm.bpe import Remembered, byte_letters
from countstar.session import materialize

#: Entries of the table of frequent pre-tokens, most bytes of one, and distinct words a task gathers before it sends them.
FREQUENT = 1 << 17
FREQUENT_BYTES = 64
GATHERED = 300_000
_TAIL = 1 << 40


class PreTokenizer:
    """Cuts text as the tokenizer's normalizer and pre-tokenizer do, and counts a part's pieces."""

    def __init__(self, spec: str):
        self.model = Tokenizer.from_str(spec).model
        spec = json.loads(spec)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["pre_tokenizer"]["pretokenizers"][0]["type"] != "Split":
            raise ValueError(f"counting needs a lower-casing tokenizer that splits by a pattern, not {steps}")
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.letters = byte_letters()

    def plain(self, text: str) -> tuple[str, int]:
        """The text with special tokens' strings replaced by spaces, and how many there were."""
        return self.special.subn(" ", text) if self.special and "<" in text else (text, 0)

    def cut(self, text: str) -> list[str]:
        """Pre-tokens of text. Capital sigma is lowered first, as a word's end doesn't change it here."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.parts.findall(text.lower())

    def pieces(self, part: str) -> int:
        return len(self.model.tokenize(part.encode().decode("latin-1").translate(self.letters)))


@lru_cache(maxsize=2)
def pre_tokenizer(spec: str) -> PreTokenizer:
    """The pre-tokenizer of a specification, made once per Python worker."""
    return PreTokenizer(spec)


def pre_token_pieces(docs: DataFrame, spec: str) -> DataFrame:
    """Every distinct pre-token of the corpus with its frequency and number of pieces."""
    def gather(batches):
        tool, words = pre_tokenizer(spec), Counter()

        def sent():
            found: Counter = Counter()
            for word, times in words.items():
                for part in tool.cut(word):
                    found[part] += times
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["part", "times"])

        for batch in batches:
            for text in batch.column(0):
                words.update(tool.plain(text.as_py() or "")[0].split(" "))
                if len(words) > GATHERED:
                    yield sent()
        yield sent()

    def count(batches):
        tool = pre_tokenizer(spec)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([tool.pieces(p.as_py()) for p in batch.column(0)], pa.int32())], ["part", "times", "pieces"])

    found = docs.select("text").mapInArrow(gather, "part string, times long").groupBy("part").agg(F.sum("times").alias("times"))
    return found.mapInArrow(count, "part string, times long, pieces int")


def count_tokens(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``spec`` is the content of the tokenizer's JSON file. A null text counts as empty, with no
    tokens; special tokens' strings in a text count as one token each. Repeated rows and ids
    each keep their row; other columns are ignored. ``docs`` should be read from files or a
    written table, so that a task that runs again sees its rows in the same order.
    """
    parts = materialize(pre_token_pieces(docs, spec), "pre-tokens")
    frequent = parts.where(F.octet_length("part") <= FREQUENT_BYTES).orderBy(F.desc("times"), "part").limit(FREQUENT).select("part", "pieces").toArrow()
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent["part"].to_pylist(), frequent["pieces"].to_pylist())))

    def frequencies(batches):
        tool, known = pre_tokenizer(spec), table.value
        rare = Remembered(lambda word: [p for p in tool.cut(word) if p not in known], 100_000)
        value = Remembered(lambda word: sum(known.get(p, _TAIL) for p in tool.cut(word)))
        for batch in batches:
            rows, ids, sizes, totals, names, times = [], [], [], [], [], []
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py() or ""
                plain, special = tool.plain(text)
                words = plain.split(" ")
                total = sum(map(value.__getitem__, words))
                others = Counter(p for w in words if value[w] >= _TAIL for p in rare[w]) if total >= _TAIL else {}
                rows += [row] * (1 + len(others))
                ids += [doc_id] + [None] * len(others)
                sizes += [len(text.encode())] + [0] * len(others)
                totals += [total % _TAIL + special] + [0] * len(others)
                names += [f"#{row}", *others]
                times += [0, *others.values()]
                if len(rows) > GATHERED:
                    yield made(rows, ids, sizes, totals, names, times)
                    rows, ids, sizes, totals, names, times = [], [], [], [], [], []
            yield made(rows, ids, sizes, totals, names, times)

    def made(rows, ids, sizes, totals, names, times):
        numbers = [pa.array(np.array(c, np.int64)) for c in (rows, sizes, totals, times)]
        return pa.RecordBatch.from_arrays([numbers[0], pa.array(ids, pa.int64()), *numbers[1:3], pa.array(names, pa.string()), numbers[3]], ["row", "doc_id", "n_bytes", "known", "part", "times"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    # a document's own row carries a part that no text has, so these rows spread over the join
    used = numbered.mapInArrow(frequencies, "row long, doc_id long, n_bytes long, known long, part string, times long")
    joined = used.join(parts.select("part", "pieces"), "part", "left")
    return (
        joined.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum(F.col("known") + F.coalesce(F.col("pieces") * F.col("times"), F.lit(0))).alias("n_tokens"))
        .drop("row")
    )
