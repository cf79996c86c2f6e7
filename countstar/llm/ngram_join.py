"""Similarity join of documents on their word n-grams (Jaccard), with classes of linked texts.

The join treats light and heavy sets apart. Two sets at or above the threshold share all but a
few members, so a light set lists every subset that drops as many members as a partner may
lack, and partners meet on an equal subset. For larger sets the subsets become too many, and
inverted lists of single n-grams are scanned. ``light_limit`` puts the boundary where listing
subsets stops being the cheaper way.

A heavy set stands only on the lists of its rarest members: of n, a partner may lack so few that
the first member that both have, in any fixed order, is among the first n - ceil(t n) + 1 of each.
Common phrases come last in the order, so their long lists are hardly ever needed. Long texts
stand on a few lists more and must then meet on several, which chance alone doesn't bring about.

Nothing is capped: each set is first compared with one hub of its lists, the set that stands on the
longest ones, and only sets that still belong to different classes are compared further: once if they
have the same hub, however many lists they share, and else within their lists.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countstar.llm.components import connected
from countstar.llm.sieve import key_bitmap, may_match
from countstar.llm.words import blocks, mix, shingles
from countstar.session import materialize

#: The table of common n-grams has so many places as a power of two, one byte each.
_COMMON_BITS = 22
_COMMON = 8
_SIGNATURE = "doc_id long, digest long, n_shingles long, set_id long, sketch array<long>, fine array<long>"


def droppable(size: int, percent: int) -> int:
    """Members of a set that a partner at the threshold may lack."""
    return size * (100 - percent) // 100


def subsets(size: int, percent: int) -> int:
    """How many subsets a light set of this size lists."""
    return sum(comb(size, k) for k in range(droppable(size, percent) + 1))


def meetings(size: int | Column) -> int | Column:
    """On how many lists a heavy set of this size must meet a partner that is no smaller."""
    return (size - size % 64) / 64 + 1


def rarest(size: int, percent: int) -> int:
    """On how many lists a heavy set of this size stands."""
    return size + (-size * percent) // 100 + int(meetings(size))


@lru_cache
def light_limit(percent: int) -> int:
    """The largest size up to which listing subsets is the cheaper way.

    What an inverted list finds must be compared member by member, so it costs about the set's size
    besides the lists; equal subsets leave almost nothing to compare.
    """
    size = 1
    while subsets(size + 1, percent) <= size + 1 + rarest(size + 1, percent):
        size += 1
    return size


def subset_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys on which a light set (distinct hashes) meets every light partner; none for heavy sets."""
    n = len(members)
    if n > light_limit(percent) or n * 100 < percent * (n + 1):  # the smallest only agree with equal sets
        return np.zeros(0, np.uint64)
    values, keys = mix(members), []
    total = values.sum(dtype=np.uint64)
    for k in range(droppable(n, percent) + 1):
        keys += [(int(total) - sum(c)) % 2**64 for c in combinations(values.tolist(), k)]
    return mix(np.array(keys, np.uint64))


def list_keys(members: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The lists of a set's rarest members; none for sets that only light ones resemble."""
    n = len(members)
    if n * 100 < percent * (light_limit(percent) + 1):
        return np.zeros(0, np.uint64)
    level = common[members >> np.uint64(64 - _COMMON_BITS)].astype(np.uint64)
    ordered = level << np.uint64(58) | members >> np.uint64(6)
    k = rarest(n, percent)
    return np.partition(ordered, k - 1)[:k]


def _sets(column: pa.Array, size: int):
    """For each block of texts: its first row, and every text's sorted distinct n-gram hashes."""
    for block in blocks(column):
        hashes = block.hashes(lower=True)
        yield block.row, [np.unique(shingles(hashes[a:b], size)) for a, b in zip(block.first[:-1], block.first[1:])]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    sums = [mix(members + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(members)) for members in sets]
    return mix(np.array(sums, np.uint64)).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Each document's set size, set id and two parity sketches.

    A sketch has one bit for each of 256 classes of members, the fine one of 1024: the parity of their
    number. Two sketches differ in no more bits than the sets in members.
    """
    def run(batches):
        for batch in batches:
            for row, sets in _sets(batch.column(2), words):
                sketches, fine = [], []
                for members in sets:
                    counts = np.bincount((members & np.uint64(1023)).astype(np.int64), minlength=1024)
                    sketches.append(np.packbits((counts.reshape(4, 256).sum(0) & 1).astype(bool)).view(np.uint64))
                    fine.append(np.packbits((counts & 1).astype(bool)).view(np.uint64))
                own = batch.slice(row, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array([len(m) for m in sets], pa.int64()), pa.array(_set_ids(sets)), _lists(sketches), _lists(fine)],
                    ["doc_id", "digest", "n_shingles", "set_id", "sketch", "fine"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text").mapInArrow(run, _SIGNATURE)


def row_key(doc_id: str | Column, digest: str | Column) -> Column:
    """A hash that tells rows of different id or text apart."""
    return F.xxhash64(doc_id, digest)


def members_of(docs: DataFrame, words: int, wanted: DataFrame) -> DataFrame:
    """Set id and n-gram hashes, once per set, of the rows whose key ``wanted`` has, and some others."""
    known = docs.sparkSession.sparkContext.broadcast(key_bitmap(wanted))

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(may_match(known.value, batch.column(0).to_numpy())))
            for _, sets in _sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(sets)), _lists(sets)], ["set_id", "members"])

    keyed = docs.select(row_key(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"), "text")
    return keyed.mapInArrow(run, "set_id long, members array<long>").dropDuplicates(["set_id"])


def common_members(docs: DataFrame, words: int) -> np.ndarray:
    """How common n-grams are: by the first bits of their hash, the power of two that their sets reach.

    Every task counts the n-grams that several sets of an Arrow batch share; the rest are rare enough.
    The counts only order members, so neither what they miss nor a shared place changes a result.
    """
    def run(batches):
        for batch in batches:
            found = {}
            for _, sets in _sets(batch.column(0), words):
                found.update(zip(_set_ids(sets).tolist(), sets))
            members, n_sets = np.unique(np.concatenate([np.zeros(0, np.uint64), *found.values()]), return_counts=True)
            some = n_sets > 1
            yield pa.RecordBatch.from_arrays([pa.array(members[some].view(np.int64)), pa.array(n_sets[some])], ["member", "n_sets"])

    counts = docs.select("text").mapInArrow(run, "member long, n_sets long").groupBy("member").agg(F.sum("n_sets").alias("n_sets"))
    place = F.shiftrightunsigned("member", 64 - _COMMON_BITS).alias("place")
    levels = counts.where(F.col("n_sets") >= _COMMON).groupBy(place).agg(F.floor(F.log2(F.max("n_sets"))).alias("level")).toArrow()
    table = np.zeros(1 << _COMMON_BITS, np.uint8)
    table[levels["place"].to_numpy()] = levels["level"].to_numpy()
    return table


def meeting_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set id and key for every list that a document's set is on."""
    sent = docs.sparkSession.sparkContext.broadcast(common_members(docs, words))

    def run(batches):
        for batch in batches:
            for _, sets in _sets(batch.column(0), words):
                lists = [np.concatenate([subset_keys(m, percent), list_keys(m, percent, sent.value)]) for m in sets]
                ids = np.repeat(_set_ids(sets), [len(keys) for keys in lists])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(lists).view(np.int64))], ["set_id", "key"])

    return docs.select("text").mapInArrow(run, "set_id long, key long")


def _shared(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows of the lists that hold several sets."""
    lists = materialize(meeting_keys(docs, words, percent), "lists")
    several = lists.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("key")
    return lists.join(several, "key").distinct()


def _hubs(shared: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """For each set ``b`` the weightiest hub ``a`` of its lists that may reach the threshold with it.

    A set weighs as much as the lists that it is on are long. In a group of near copies that is the
    text which the others were changed from.
    """
    sizes = shared.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    weights = shared.join(sizes, "key").groupBy("set_id").agg(F.sum("size").alias("weight"))
    weighed = shared.join(weights, "set_id")
    top = weighed.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("hub"))
    met = shared.join(top, "key").where(F.col("set_id") != F.col("hub.set_id")).groupBy("hub", F.col("set_id").alias("b")).agg(F.count(F.lit(1)).alias("met"))
    a, b = (sketches.select("set_id", "n", "sketch").toDF(side, f"n{side}", f"s{side}") for side in "ab")
    possible = met.withColumn("a", F.col("hub.set_id")).join(a, "a").join(b, "b").where(_close(percent) & _often())
    return possible.groupBy("b").agg(F.max("hub").alias("hub")).select(F.col("hub.set_id").alias("a"), "b")


def _linked(pairs: DataFrame, docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose similarity reaches the threshold.

    Members are read again from one text of each set that is in a pair.
    """
    pairs = materialize(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    one_each = signed.join(wanted, "set_id").groupBy("set_id").agg(F.min(row_key("doc_id", "digest")).alias("key"))
    members = materialize(members_of(docs, words, one_each), "members")
    left = members.select(F.col("set_id").alias("a"), F.col("members").alias("x"))
    right = members.select(F.col("set_id").alias("b"), F.col("members").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", both.alias("both"), (F.size("x") + F.size("y") - both).alias("either"))
        .where(F.col("both") * 100 >= F.col("either") * percent).select("a", "b")
    )


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by n-gram Jaccard similarity of at least ``percent``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are lower-cased for
    A to Z. A text with fewer words than ``words`` has its whole sequence as its one n-gram. A
    null or blank text has none and is linked with nothing. Returns one row per input row, also
    for repeated rows and ids: ``doc_id``, ``digest`` (hash of the text), ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` reachable by links, and ``class_id``, a number of
    the class that is null for texts without n-grams. An empty table gives an empty result; a
    null id is never the smallest while the class has another.
    """
    signed = materialize(signatures(docs, words), "signatures")
    shared = materialize(_shared(docs, words, percent), "shared")
    sketches = materialize(signed.groupBy("set_id").agg(F.min("n_shingles").alias("n"), F.min("sketch").alias("sketch"), F.min("fine").alias("fine")), "sketches")

    # one hub for each set joins a group of near copies with as many pairs as members
    hubs = materialize(_hubs(shared, sketches, percent), "hubs")
    links = materialize(_linked(hubs, docs, signed, words, percent), "links")

    across = _across(shared, connected(links), hubs, sketches, percent)
    classes = connected(links.union(_linked(across, docs, signed, words, percent)))
    named = signed.where("n_shingles > 0").select("doc_id", "digest", "n_shingles", "set_id").join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        named.join(first, "component").select("doc_id", "digest", "n_shingles", "component_id", F.col("component").alias("class_id"))
        .union(signed.where("n_shingles = 0").select("doc_id", "digest", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(None).cast("long").alias("class_id")))
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each class of similar texts, the one with the smallest id.

    Columns are kept. Texts without n-grams all stay, repeated ones once.
    """
    found = materialize(similar_documents(docs, words, percent), "classes")
    found = found.withColumn("key", row_key("doc_id", "digest"))
    classed = found.where("class_id is not null")
    first = classed.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("row")).select("class_id", "row.key")
    leaving = classed.join(first.select("key"), "key", "left_anti").select("key").distinct()
    repeated = found.groupBy("key").count().where("count > 1").select("key")
    known = docs.sparkSession.sparkContext.broadcast(key_bitmap(leaving.union(repeated)))

    def sifted(doubtful: bool):
        """Rows that may leave or repeat, or all others, which stay as they are."""
        def run(batches):
            for batch in batches:
                yield batch.filter(pa.array(may_match(known.value, batch.column(batch.num_columns - 1).to_numpy()) == doubtful))

        keyed = docs.select(F.struct(*docs.columns).alias("doc"), row_key(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"))
        return keyed.mapInArrow(run, keyed.schema)

    some = sifted(True).join(leaving, "key", "left_anti").dropDuplicates(["key"])
    return sifted(False).select("doc.*").union(some.select("doc.*"))


def _close(percent: int, longs: int = 4) -> Column:
    """Whether sizes (``na``, ``nb``) and sketches (``sa``, ``sb``) allow a pair to reach the threshold."""
    differ = sum((F.bit_count(F.col("sa")[k].bitwiseXOR(F.col("sb")[k])) for k in range(longs)), F.lit(0))
    return (F.col("na") * 100 >= F.col("nb") * percent) & (F.col("nb") * 100 >= F.col("na") * percent) & (differ * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent))


def _often() -> Column:
    """Whether a pair ``met`` on as many lists as sets of its sizes (``na``, ``nb``) must."""
    return F.col("met") >= meetings(F.least("na", "nb"))


def _across(shared: DataFrame, classes: DataFrame, hubs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Possible pairs that meet on a list and that the links to ``hubs`` left in different classes.

    Sets around one hub share many lists, so they are paired by their hub, one row a set and with
    fine sketches. The lists pair the others. A set and its own hub have been compared before.
    """
    classes = classes.withColumnRenamed("node", "set_id")
    placed = shared.join(classes, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    open_lists = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    around = hubs.select(F.col("b").alias("set_id"), F.col("a").alias("hub"))
    rest = placed.join(open_lists, "key").join(sketches, "set_id").join(around, "set_id", "left")
    rest = materialize(rest.select("key", "set_id", "component", F.coalesce("hub", "set_id").alias("hub"), "n", "sketch"), "rest")

    def sides(rows: DataFrame, by: str, *others: str) -> list[DataFrame]:
        names = {"set_id": "", "component": "c", "n": "n", "sketch": "s", **dict.fromkeys(others, "h")}
        return [rows.select(by, *(F.col(name).alias(short + side) for name, short in names.items())) for side in "ab"]

    grouped = rest.where("hub <> set_id").select("set_id", "component", "hub").distinct().join(sketches.select("set_id", "n", F.col("fine").alias("sketch")), "set_id")
    a, b = sides(grouped, "hub")
    same_hub = a.join(b, (a["hub"] == b["hub"]) & (F.col("ca") < F.col("cb")) & _close(percent, 16)).select("a", "b")

    a, b = sides(rest, "key", "hub")
    apart = (F.col("ha") != F.col("hb")) & (F.col("ha") != F.col("b")) & (F.col("hb") != F.col("a"))
    met = a.join(b, (a["key"] == b["key"]) & (F.col("ca") < F.col("cb")) & apart & _close(percent)).groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("met"))
    return met.where(_often()).select("a", "b").union(same_hub)
