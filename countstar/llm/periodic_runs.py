"""Stretches of text that repeat the same words over and over, and the text without the repeats.

Broken pages and generated text loop: a menu, a sentence or a whole paragraph follows itself many
times. Such a run is a stretch of words in which every word equals the one a period before it.

All runs are found in linear time. A suffix tree of the words, built by Ukkonen's algorithm, tells
how far the text agrees with itself from any two places on; a tree of the reversed words tells how
far before them. Every run holds its period as a Lyndon word, the longest one that begins there for
one of the two orders of the alphabet, so extending these few candidates both ways finds all runs.

Trees cost far more than reading. They are built only for stretches in which every five words
occur again, and near enough for a run: text outside of them can't be part of one.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countstar.llm.words import Block, blocks, mix, shingles

#: A run repeats its period at least so often and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
_WINDOW = LEAST_WORDS - 1  # a run of any period holds two equal windows one period apart

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Ukkonen's suffix tree of a sequence whose last symbol stands nowhere else.

    Node 0 is the root. Returns each node's children by first symbol (leaves have none), where its
    edge begins in the sequence, and where it ends. Leaves end at the end of the sequence and are
    made in the order of the suffixes that they stand for.
    """
    size = len(symbols)
    children: list[dict[int, int]] = [{}]
    begin, end, link = [0], [0], [0]
    node, edge, along, left = 0, 0, 0, 0
    for at, symbol in enumerate(symbols):
        left += 1
        unlinked = 0
        while left:
            if not along:
                edge = at
            first = symbols[edge]
            child = children[node].get(first)
            if child is None:
                children[node][first] = len(begin)
                children.append({})
                begin.append(at)
                end.append(size)
                link.append(0)
                if unlinked:
                    link[unlinked], unlinked = node, 0
            else:
                length = end[child] - begin[child]
                if along >= length:
                    edge += length
                    along -= length
                    node = child
                    continue
                middle = begin[child] + along
                if symbols[middle] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    along += 1
                    break
                made = len(begin)
                children[node][first] = made
                children.append({symbols[middle]: child, symbol: made + 1})
                children.append({})
                begin += [begin[child], at]
                end += [middle, size]
                link += [0, 0]
                begin[child] = middle
                if unlinked:
                    link[unlinked] = made
                unlinked = made
            left -= 1
            if node:
                node = link[node]
            elif along:
                along -= 1
                edge = at - left + 1
    return children, begin, end


class CommonExtensions:
    """How long two suffixes of a sequence agree, in constant time after linear work.

    The answer is the depth of the lowest common ancestor of their leaves. The tour around the tree
    is kept as the leaves in their order and, between neighbours, the depth at which the tour turns;
    the lowest turn between two leaves is their common ancestor.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols) + 1
        children, begin, end = suffix_tree([*(symbols + 1).tolist(), 0])
        suffix = np.cumsum([not c for c in children]).tolist()  # leaves are made in order, from 1 on
        leaves, turns, turn = [], [], 0
        todo = [(0, 0, 0)]
        while todo:
            node, above, turn_before = todo.pop()
            turn = above if turn_before else turn
            below = children[node]
            if not below:
                leaves.append(suffix[node] - 1)
                turns.append(turn)
                continue
            depth = above + end[node] - begin[node]
            first, *others = sorted(below)
            todo += [(below[symbol], depth, 1) for symbol in reversed(others)]
            todo.append((below[first], depth, 0))
        self.rank = np.empty(size, np.int64)
        self.rank[leaves] = np.arange(size)
        self.lowest = [np.array(turns, np.int32)]
        while 2 << (len(self.lowest) - 1) <= size:
            last, half = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes from ``a`` and from ``b`` on; the two must differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return out


def next_below(values: list[int]) -> np.ndarray:
    """For each value the place of the next smaller one, or the length if there is none."""
    out, waiting = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = at
        waiting.append(at)
    return np.array(out)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """All runs of a sequence of small numbers, as rows of start, length and period, sorted.

    A run's period is its smallest, and no neighbouring element continues it.
    """
    size = len(symbols)
    ahead, behind = CommonExtensions(symbols), CommonExtensions(symbols[::-1])
    start = np.arange(size)
    found = []
    for rank in (ahead.rank, -ahead.rank):
        root_end = next_below(rank.tolist())[:size]  # of the longest Lyndon word from each place on
        at = start[(root_end <= size) & ((root_end - start) * LEAST_REPEATS <= size)]
        period = root_end[at] - at
        before = behind(size - at, size - at - period)
        length = before + period + ahead(at, at + period)
        some = (length >= LEAST_REPEATS * period) & (length >= LEAST_WORDS)
        found.append(np.stack([at - before, length, period], axis=1)[some])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def looping_stretches(block: Block, hashes: np.ndarray) -> np.ndarray:
    """Stretches of a block's words that may hold runs, as rows of first and last word (exclusive).

    Every run lies within one stretch, together with whatever decides where the run ends.
    """
    n = len(hashes) - _WINDOW + 1
    if n < 2:
        return np.zeros((0, 2), np.int64)
    text = np.repeat(np.arange(len(block)), block.counts())
    windows = shingles(hashes, _WINDOW) + mix(text[:n].astype(np.uint64))
    whole = np.flatnonzero(text[:n] == text[_WINDOW - 1 :])
    order = whole[np.argsort(windows[whole], kind="stable")]
    same = windows[order[1:]] == windows[order[:-1]]
    earlier, later = order[:-1][same], order[1:][same]
    nearest = np.full(n + 1, len(hashes))
    nearest[earlier] = later - earlier
    nearest[later] = np.minimum(nearest[later], later - earlier)
    again = np.concatenate([[False], nearest < len(hashes)])
    first, last = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
    if not len(first):
        return np.zeros((0, 2), np.int64)
    shortest = np.minimum.reduceat(nearest, np.stack([first, last], axis=1).ravel())[::2]
    stretches = np.stack([first, last + _WINDOW - 1], axis=1)
    length = stretches[:, 1] - stretches[:, 0]
    return stretches[(length >= LEAST_WORDS) & (length >= LEAST_REPEATS * shortest)]


def collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text joined by single spaces, without those that only repeat a run's first period."""
    words = text.split()  # bytes split at the same six characters as the words here
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(edges) == 0).tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row's runs of repeated words, and its text with each run cut to its first period.

    Returns one row per input row, repeated ones too: ``doc_id``; ``n_words``; ``runs``, an array of
    start (word number from 0), length and period, ordered by start, then period; and ``text``, the
    words that stay, joined by single spaces. Words are cut at spaces and U+0009 to U+000D and
    compared exactly. A null, empty or blank text has no words, no runs and an empty text. Other
    columns are ignored, and an empty table gives an empty result. A looping stretch takes about
    500 bytes of memory a word while it is examined.
    """
    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes = block.hashes()
                found: dict[int, list[np.ndarray]] = {}
                for first, last in looping_stretches(block, hashes):
                    row = int(np.searchsorted(block.first, first, "right")) - 1
                    runs = find_runs(np.unique(hashes[first:last], return_inverse=True)[1])
                    found.setdefault(row, []).append(runs + [first - block.first[row], 0, 0])
                none = np.zeros((0, 3), np.int64)
                runs = [np.concatenate(found[row]) if row in found else none for row in range(len(block))]
                texts = [collapse(block.data[a:b].tobytes(), r) for a, b, r in zip(block.offsets[:-1], block.offsets[1:], runs)]
                flat = np.concatenate([none, *runs])
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                parts = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(block)), pa.array(block.counts()), pa.ListArray.from_arrays(pa.array(ends), parts),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("text", T.StringType())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def most_repeated(runs: str) -> Column:
    """The run that repeats its period most often, compared exactly; the first of equal ones."""
    def better(best: Column, run: Column) -> Column:
        more = best["period"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUNS.elementType), better)
