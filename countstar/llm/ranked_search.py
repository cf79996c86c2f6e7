"""Ranked lexical search of many items at once, sharing the work that they have in common.

Items repeat each other's terms, so their scores are made of the same sums. Sets of terms that
several items hold are mined first; every set becomes a node that adds two smaller nodes, and an
item adds the few nodes that are left. For each slice of documents a node's scores are computed
once and reused by all items above it. Scores are integers, so the order of adding changes nothing.

Items are taken in blocks of a bounded number of terms: that much is mined on the driver and sent
to the tasks, however many items there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countstar.llm.words import blocks
from countstar.session import materialize

#: A term is a longest run of ASCII letters, digits and characters beyond ASCII.
TERMS = np.zeros(256, np.uint8)
TERMS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
#: Terms of a block of items, repeats included; one longer item is a block of its own.
TERMS_AT_ONCE = 50_000
_GROUP = 64
_CELLS = 4_000_000
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Items:
    """A block of items: their ids and, for each, the places of its terms in ``vocabulary``."""

    ids: list[int | None]
    terms: list[np.ndarray]
    vocabulary: np.ndarray


def item_blocks(items: DataFrame, most: int = TERMS_AT_ONCE) -> Iterator[Items]:
    """The distinct items with a term, in blocks of about ``most`` terms."""
    ids, hashes, size = [], [], 0

    def block() -> Items:
        vocabulary = np.unique(np.concatenate(hashes))
        return Items(ids, [np.searchsorted(vocabulary, h) for h in hashes], vocabulary)

    for row in items.select("item_id", "text").distinct().toLocalIterator():
        for found in blocks(pa.array([row.text], pa.string()), TERMS):
            if len(found.starts):
                if ids and size + len(found.starts) > most:
                    yield block()
                    ids, hashes, size = [], [], 0
                ids.append(row.item_id)
                hashes.append(found.hashes(lower=True))
                size += len(found.starts)
    if ids:
        yield block()


@dataclass
class SharedSums:
    """A graph of sums: nodes below ``len(leaves)`` are terms, each later one adds two earlier ones."""

    leaves: np.ndarray  # the term of each leaf; a term that an item repeats has a leaf for each time
    pairs: list[tuple[int, int]]
    items: list[np.ndarray]  # the nodes that each item adds

    def scores(self, by_term: np.ndarray) -> np.ndarray:
        """Item by document scores from term by document scores."""
        n = len(self.leaves)
        sums = np.empty((n + len(self.pairs), by_term.shape[1]), np.int64)
        sums[:n] = by_term[self.leaves]
        for k, (a, b) in enumerate(self.pairs, n):
            np.add(sums[a], sums[b], out=sums[k])
        return np.stack([sums[nodes].sum(axis=0) for nodes in self.items])


def share_sums(terms: list[np.ndarray]) -> SharedSums:
    """Mine the term sets that items share, the most common pair of nodes first.

    A pair that at least two items hold becomes a node, which takes the pair's place in them and
    can pair again. Pairs are sought among terms of similar frequency, 64 at a time, so that an
    item costs its length and not its square.
    """
    repeated = [[(int(t), k) for t, n in Counter(ts.tolist()).items() for k in range(n)] for ts in terms]
    holders = Counter(leaf for leaves in repeated for leaf in leaves)
    order = [leaf for leaf, _ in sorted(holders.items(), key=lambda x: (-x[1], x[0]))]
    number = {leaf: k for k, leaf in enumerate(order)}
    left = [{number[leaf] for leaf in leaves} for leaves in repeated]
    group = [k // _GROUP for k in range(len(order))]
    pairs: list[tuple[int, int]] = []

    holding: dict[tuple[int, int], set[int]] = {}
    for item, nodes in enumerate(left):
        by_group: dict[int, list[int]] = {}
        for node in sorted(nodes):
            if holders[order[node]] > 1:
                by_group.setdefault(group[node], []).append(node)
        for members in by_group.values():
            for pair in combinations(members, 2):
                holding.setdefault(pair, set()).add(item)
    waiting: dict[int, set[tuple[int, int]]] = {}
    for pair, found in holding.items():
        waiting.setdefault(len(found), set()).add(pair)
    for count in range(max(waiting, default=0), 1, -1):  # a node's pairs are never more common than it
        while waiting.get(count):
            a, b = pair = min(waiting[count])
            waiting[count].discard(pair)
            both = {i for i in holding.pop(pair) if a in left[i] and b in left[i]}
            if len(both) < count:  # some items have put one of the two into another pair since
                if len(both) > 1:
                    holding[pair] = both
                    waiting.setdefault(len(both), set()).add(pair)
                continue
            made = len(group)
            group.append(group[a])
            pairs.append(pair)
            beside: dict[int, set[int]] = {}
            for item in both:
                left[item] -= {a, b}
                for node in left[item]:
                    if group[node] == group[a]:
                        beside.setdefault(node, set()).add(item)
                left[item].add(made)
            for node, found in beside.items():
                if len(found) > 1:
                    holding[node, made] = found
                    waiting.setdefault(len(found), set()).add((node, made))
    return SharedSums(np.array([t for t, _ in order]), pairs, [np.array(sorted(nodes)) for nodes in left])


def term_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which of ``vocabulary`` it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        vocabulary = known.value
        for batch in batches:
            for block in blocks(batch.column(1), TERMS):
                hashes = block.hashes(lower=True)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                doc = np.repeat(np.arange(len(block)), block.counts())
                cells, times = np.unique(doc[hit] * len(vocabulary) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(block) + 1) * len(vocabulary)).astype(np.int32))
                terms, times = (pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (cells % len(vocabulary), times))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(block)), pa.array(block.counts()), terms, times], ["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, size long, terms array<int>, times array<int>")


class Best:
    """The best documents of each item so far, as flat arrays."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(n_items, np.int64)  # what a score must reach to matter

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        item, score, doc = (np.concatenate(both) for both in ((self.item, item), (self.score, scores[item, at]), (self.doc, docs[at])))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.score, self.doc = (v[rank < self.k] for v in (item, score, doc))
        full = rank == self.k - 1
        self.least[item[full]] = score[full]


def _ranked(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The best ``k`` documents for each item of one block."""
    index = materialize(term_index(docs, items.vocabulary), "term-index")
    n_docs, n_terms = index.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(items.vocabulary), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        holders[term] = count
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((share_sums(items.terms), weights, items.ids))

    def run(batches):
        shared, weights, ids = sent.value
        best = Best(len(ids), k)
        step = max(16, _CELLS // (len(weights) + len(shared.leaves) + len(shared.pairs) + len(ids)))
        for whole in batches:
            for row in range(0, whole.num_rows, step):
                batch = whole.slice(row, step)
                ends = batch.column(2).offsets.to_numpy()
                term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                norm = 75 + 25 * batch.column(1).to_numpy() * n_docs // max(1, n_terms)
                doc = np.repeat(np.arange(batch.num_rows), np.diff(ends))
                by_term = np.zeros((len(weights), batch.num_rows), np.int64)
                by_term[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
                best.add(shared.scores(by_term), batch.column(0).fill_null(_NO_ID).to_numpy())
        named = pa.array(ids, pa.int64()).take(pa.array(best.item))
        doc = pa.array(best.doc, mask=best.doc == _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), named, doc, pa.array(best.score)], ["item", "item_id", "doc_id", "score"])

    found = index.where("size(terms) > 0").mapInArrow(run, "item long, item_id long, doc_id long, score long")
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):  # in two steps, so that no task ranks all tasks' rows
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        found = found.withColumn("rank", place).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns are
    ignored. Terms are lower-cased for A to Z. A document scores the sum over the item's terms,
    repeats included, of the term's weight times its saturated frequency (BM25 with k1 = 1.2 and
    b = 0.25), in integers. Weights come from all documents with a term.

    Only scores above 0 are ranked; equal ones go by ascending id, null ids last. Repeated rows of
    ``docs`` each count and are ranked each; repeated items are answered once. Null and blank
    texts match nothing. Without documents or items the result is empty.
    """
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(items):
        ranked = ranked.union(_ranked(docs, block, k))
    return ranked
