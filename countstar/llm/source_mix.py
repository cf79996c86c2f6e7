"""Mixing sources to target weights by pivotal rounding.

Each source gets a target number of words, and each of its documents the same expected number
of copies. The fraction of a copy is settled by pairing documents: words move at random from
one to the other until one has a whole number of copies, which keeps both expectations and the
source's words. Small groups of documents settle in parallel, each leaving at most one
fraction; the left-over documents of many groups meet in the next level of a tree until one per
source remains, so a source ends within one document of its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countstar.llm.words import blocks
from countstar.operators.ordering import with_position
from countstar.session import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Documents settled together at the leaves, and groups that meet in the next level.
LEAF_ROWS, FAN_IN = 4000, 1000
_KEY = ["source", "doc_id", "digest"]
_PLAN = "source string, doc_id long, digest long, size long, rows long, whole long, part double, leaf long"


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of every document, with a hash of its text; repeated rows become one with a count."""
    def run(batches):
        for batch in batches:
            counts = [block.counts() for block in blocks(batch.column(3))]
            size = np.concatenate([*counts, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(size, pa.int64())], [*_KEY, "size"])

    rows = docs.select(F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), "text")
    return rows.mapInArrow(run, "source string, doc_id long, digest long, size long").groupBy(*_KEY, "size").agg(F.count("*").alias("rows"))


def source_targets(sized: DataFrame, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words per source: ``share`` of all words by weight, at most ``most`` times its own.

    What a source can't take is shared again among the others by weight until all fit. Only
    sums come to the driver, however many sources there are.
    """
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("entries"))
    place = with_position(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    sources = materialize(place.withColumn("weight", weight), "weights")
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * level > F.col("source_size") * most if full >= 0 else F.lit(False)
        got = sources.agg(
            F.sum("source_size").alias("all"), F.count(F.when(capped, 1)).alias("full"),
            F.sum(F.when(capped, F.col("source_size"))).alias("taken"), F.sum(F.when(~capped, F.col("weight"))).alias("open"),
        ).first()
        if not got["all"] or got["full"] == full or not got["open"]:
            break
        full, level = got["full"], (got["all"] * share - (got["taken"] or 0) * most) / got["open"]
    return sources.select("source", "source_size", "entries", F.least(F.col("source_size") * most, F.col("weight") * F.lit(float(level))).alias("target"))


def settle(group: pd.DataFrame, last: bool, seed: int) -> pd.DataFrame:
    """Pair the group's fractions until at most one is left; the last level rounds that one."""
    group = group.sort_values(["doc_id", "digest"], na_position="last", kind="stable").reset_index(drop=True)
    draw = np.random.default_rng([seed, int(group["digest"].iloc[0]) & 0xFFFFFFFF, len(group), int(last)])
    part, whole = group["part"].to_numpy(copy=True), group["whole"].to_numpy(copy=True)
    words = (group["size"] * group["rows"]).to_numpy(np.float64)
    luck = draw.random(len(group))
    open_one = -1
    for k in range(len(group)):
        if not 0 < part[k] < 1:
            continue
        if words[k] == 0:
            part[k] = float(luck[k] < part[k])
            continue
        if open_one < 0:
            open_one = k
            continue
        i, j = open_one, k
        up = min((1 - part[i]) * words[i], part[j] * words[j])
        down = min(part[i] * words[i], (1 - part[j]) * words[j])
        moved = up if luck[k] * (up + down) < down else -down
        for n, change in ((i, moved), (j, -moved)):
            part[n] += change / words[n]
            if abs(part[n] - round(part[n])) < 1e-9:
                part[n] = round(part[n])
        open_one = next((n for n in (i, j) if 0 < part[n] < 1), -1)
    if last and open_one >= 0:
        part[open_one] = float(luck[open_one] < part[open_one])
    done = part >= 1
    group["whole"], group["part"] = whole + done, np.where(done, 0.0, part)
    return group


def _settling(last: bool, seed: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        return settle(group, last, seed)

    return run


def plan_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Copies of every document that mix the sources near their target words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Sources are weighed by ``WEIGHTS`` in
    code-point order, a null source last. Returns one row per distinct ``source``, ``doc_id``
    and text (``digest``), with ``size`` (words), ``rows`` (how often the row is repeated; its
    repeats get equal copies), ``copies``, ``source_size`` and ``target``. No document gets more
    than ``most`` copies, rounded up. Texts without words are drawn one by one. The same rows
    give the same mix, whatever the files or tasks. An empty table gives an empty plan.
    """
    sized = materialize(word_counts(docs), "sizes")
    targets = materialize(source_targets(sized, share, most), "targets")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(share))
    leaf = F.pmod(F.xxhash64("doc_id", "digest"), F.ceil(F.col("entries") / LEAF_ROWS))
    named = targets.withColumnRenamed("source", "name")
    work = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        *_KEY, "size", "rows", F.floor(each).alias("whole"), (each - F.floor(each)).alias("part"), leaf.cast("long").alias("leaf"))
    groups = targets.agg(F.max("entries")).first()[0] or 0
    groups, settled = -(-groups // LEAF_ROWS), []
    while True:
        last = groups <= 1
        level = materialize(work.groupBy("source", "leaf").applyInPandas(_settling(last, seed), _PLAN), "mix")
        settled.append(level.where("part = 0"))
        if last:
            break
        groups = -(-groups // FAN_IN)
        work = level.where("part > 0").withColumn("leaf", F.floor(F.col("leaf") / FAN_IN))
    plan = settled[0]
    for more in settled[1:]:
        plan = plan.union(more)
    return plan.join(named, F.col("source").eqNullSafe(F.col("name"))).select(*_KEY, "size", "rows", F.col("whole").alias("copies"), "source_size", "target")


def repeated(column: Column) -> Column:
    """Generates as many rows as ``column`` says."""
    return F.explode(F.array_repeat(F.lit(1), column.cast("int")))


def mix_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as many times as the plan takes it, columns kept."""
    plan = plan_mix(docs, share, most, seed).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").cast("string").alias("of"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = rows["of"].eqNullSafe(plan["source"]) & rows["id"].eqNullSafe(plan["doc_id"]) & (rows["hash"] == plan["digest"])
    return rows.join(plan, same).select("doc", repeated(F.col("copies")).alias("copy")).select("doc.*")
