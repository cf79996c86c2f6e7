"""Document quality: plain text rules, then a log-likelihood ratio against trusted text.

Words and punctuation runs, and pairs of neighbours, are hashed into a fixed number of buckets.
Two multinomials over the buckets are counted, one over trusted documents and one over the
whole corpus. A document's score is the mean log ratio of its n-grams, so long and short texts
compare; text unlike the trusted documents scores below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countstar.llm.sieve import key_bitmap, may_match
from countstar.llm.words import TOKENS, blocks, mix, per_text, shingles

BUCKETS = 10_000
#: Lowest mean log ratio of a kept document. Clean text lies around zero within a few
#: hundredths, text made of tokens that trusted documents lack near minus one.
LEAST_RATIO = -0.1
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"


def _buckets(tokens: np.ndarray) -> np.ndarray:
    """Buckets of a text's tokens and of its pairs of neighbouring tokens."""
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])
    return (np.concatenate([tokens, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def _sifted(rows: DataFrame, sieve: np.ndarray) -> DataFrame:
    """The rows whose column ``key`` may be in the sieve."""
    known = rows.sparkSession.sparkContext.broadcast(sieve)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_match(known.value, batch.column(0).to_numpy())))

    return rows.mapInArrow(run, rows.schema)


def _count_buckets(texts: DataFrame, sieve: np.ndarray) -> DataFrame:
    """N-grams per bucket in the column ``text``, of all rows and of those whose ``key`` is in the sieve.

    Each task sends one row per bucket.
    """
    known = texts.sparkSession.sparkContext.broadcast(sieve)

    def run(batches):
        total, chosen = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            trusted = may_match(known.value, batch.column(0).to_numpy())
            for block in blocks(batch.column(1), TOKENS):
                tokens = block.hashes(lower=True)
                for row, (a, b) in enumerate(zip(block.first[:-1], block.first[1:]), block.row):
                    counts = np.bincount(_buckets(tokens[a:b]), minlength=BUCKETS)
                    total += counts
                    if trusted[row]:
                        chosen += counts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total), pa.array(chosen)], ["bucket", "corpus", "trusted"])

    return texts.select("key", "text").mapInArrow(run, "bucket int, corpus long, trusted long")


def bucket_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """N-grams per bucket in the whole corpus and in documents whose id ``trusted`` lists.

    Texts are counted where they lie, and a sieve of the trusted ids tells which are trusted. It
    also lets a few other ids pass. Only texts that share a place in the sieve with one of those
    go to the join that decides by the id itself.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("known")).where("known is not null")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(F.xxhash64("doc_id").alias("key"), "doc_id", "text")
    same_id = F.col("doc_id") == F.col("known")
    listed = key_bitmap(ids.select(F.xxhash64("known").alias("key")))
    unsure = key_bitmap(_sifted(keyed.select("key", "doc_id"), listed).join(ids, same_id, "left_anti"))
    decided = _sifted(keyed, unsure).join(ids, same_id, "left_semi")
    both = _count_buckets(keyed, listed & ~unsure)
    both = both.union(_count_buckets(decided, unsure).select("bucket", F.lit(0).cast("long"), "trusted"))
    return both.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """The log ratio of trusted to corpus frequency per bucket: ``BUCKETS`` numbers.

    Trusted frequencies are smoothed towards the corpus by one n-gram per bucket on average, so
    without trusted documents every ratio is zero.
    """
    corpus, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts.collect():
        corpus[row["bucket"]], trusted[row["bucket"]] = row["corpus"], row["trusted"]
    share = (corpus + 1e-3) / (corpus + 1e-3).sum()
    return np.log((trusted + BUCKETS * share) / (trusted.sum() + BUCKETS)) - np.log(share)


def _repeated_words(words: np.ndarray) -> int:
    """Words in windows of ``WINDOW`` words that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    windows = shingles(words, WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.flatnonzero(np.isin(windows, twice))
    change = np.zeros(len(words) + 1, np.int64)
    change[found] += 1
    np.add.at(change, found + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def judge_documents(docs: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Apply the plain rules and the log ratio to every document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words or too much repetition),
    ``log_ratio`` and ``kept``. A null or blank text has no words, so it fails the plain rules.
    Other columns are ignored; repeated rows are judged alike.
    """
    def run(batches):
        for batch in batches:
            parts: list[list] = [[] for _ in range(6)]
            for block in blocks(batch.column(1)):
                words = block.hashes()
                solid = (block.data & 0xC0) != 0x80
                solid[np.isin(block.data, np.frombuffer(_BLANKS, np.uint8))] = False
                parts[0].append(block.counts())
                parts[1].append(per_text(solid, block.offsets))
                parts[2].append(per_text(_SYMBOL[block.data], block.offsets))
                raw = block.data.tobytes()
                parts[3].append([_repeated_lines(raw[a:b]) for a, b in zip(block.offsets[:-1], block.offsets[1:])])
                parts[4].append([_repeated_words(words[a:b]) for a, b in zip(block.first[:-1], block.first[1:])])
            for block in blocks(batch.column(1), TOKENS):
                tokens = block.hashes(lower=True)
                parts[5].append([ratios[_buckets(tokens[a:b])].mean() if b > a else 0.0 for a, b in zip(block.first[:-1], block.first[1:])])
            columns = [pa.array(np.concatenate([*p, np.zeros(0)]).astype(np.float64 if n == 5 else np.int64)) for n, p in enumerate(parts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio"])

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return (
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio))
    )
