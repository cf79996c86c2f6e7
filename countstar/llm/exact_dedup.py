"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A to Z. Every text has a 64-bit key. A
directory over the leading key bits doubles until no bucket, a range of keys, holds too much text,
and each row goes to the task that owns its bucket. There equal keys form a chain whose texts are
compared whole, so different texts that share a key stay apart. A bucket that doubling can't
split, because one text fills it, is dealt over several tasks, whose chains are then joined by
digest. The entries are written as one folder of files for each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countstar.session import new_run_dir

#: Most bytes of text in a bucket before it is split, and the deepest directory (2**DEEPEST places).
BUCKET_BYTES = 128 << 20
DEEPEST = 16
#: Buckets of a corpus that is too large for ones of BUCKET_BYTES, about.
MOST_BUCKETS = 1 << 15
#: What a row weighs beside its text.
ROW_BYTES = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain(text: Column) -> Column:
    """The text with A to Z lower-cased and everything else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def keyed(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, plain text and key."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain(F.col("text")).alias("text")).withColumn("key", F.xxhash64("text"))


def _place(depth: int) -> Column:
    """The directory place of a key: its leading ``depth`` bits."""
    return F.shiftrightunsigned("key", 64 - depth).cast("int") if depth else F.lit(0)


def directory(sizes: dict[int, int], bucket_bytes: int, deepest: int = DEEPEST) -> list[tuple[int, int, int]]:
    """The buckets as (depth, place, bytes), found by doubling the directory while one is overfull.

    ``sizes`` has the bytes at each place of the deepest directory.
    """
    levels = [sizes]
    for _ in range(deepest):
        halves, merged = levels[-1], {}
        for place, size in halves.items():
            merged[place >> 1] = merged.get(place >> 1, 0) + size
        levels.append(merged)
    buckets, depth, overfull = [], 0, [0]
    while overfull:
        held = levels[deepest - depth]
        split = [p for p in overfull if held.get(p, 0) > bucket_bytes] if depth < deepest else []
        buckets += [(depth, p, held.get(p, 0)) for p in sorted(set(overfull) - set(split))]
        depth, overfull = depth + 1, [2 * p + half for p in split for half in (0, 1)]
    return buckets


def _looked_up(numbers: list[int], depth: int) -> Column:
    """The number at a key's place of the directory, which travels as one short constant."""
    return F.element_at(F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<int>"), _place(depth) + 1)


def write_index(docs: DataFrame, path: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Build the index of ``docs`` under ``path``, one folder per bucket, and read it back.

    It has an entry for each distinct text: ``key``, ``text_sha256``, the largest ``doc_id`` as
    ``keep_id`` and the number of rows as ``group_size``.
    """
    rows = keyed(docs)
    held = rows.groupBy(_place(DEEPEST).alias("place")).agg(F.sum(F.octet_length("text") + ROW_BYTES).alias("size"))
    sizes = {r["place"]: r["size"] for r in held.collect()}
    bucket_bytes = max(bucket_bytes, sum(sizes.values()) // MOST_BUCKETS)
    buckets = directory(sizes, bucket_bytes)
    depth = max(d for d, _, _ in buckets)
    owner, tasks = [0] * 2**depth, [1] * 2**depth
    for number, (own, place, size) in enumerate(buckets):
        width = 2 ** (depth - own)
        owner[place * width : (place + 1) * width] = [number] * width
        tasks[place * width : (place + 1) * width] = [-(-size // bucket_bytes) or 1] * width
    share = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), _looked_up(tasks, depth)).cast("int")
    count = sum(-(-size // bucket_bytes) or 1 for _, _, size in buckets)
    owned = rows.select(_looked_up(owner, depth).alias("bucket"), share.alias("share"), "key", "text", "doc_id").repartition(count, "bucket", "share")
    chains = owned.groupBy("bucket", "share", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = chains.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    if count > 1:
        entries = entries.repartition(len(buckets), "bucket")
    entries = entries.groupBy("bucket", "key", "text_sha256").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    entries.write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema("key long, text_sha256 string, keep_id long, group_size long, bucket int").parquet(path)


def match_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Say for every row of ``docs`` which row of equal text stays: the largest ``doc_id``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the lower-cased text). A null text counts as empty. Of rows repeated with
    the same id and text one is kept. A null id stays only where no row of that text has an id.
    Other columns are ignored; an empty table gives an empty result.
    """
    index = write_index(docs, new_run_dir(docs.sparkSession, "text-index"), bucket_bytes)
    text = plain(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    rows = rows.groupBy("doc_id", "key", "text_sha256").agg(F.count("*").alias("times"))
    return (
        rows.join(index, ["key", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", "text_sha256", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )


def _row(digest: Column, doc_id: Column) -> Column:
    """Text and id of a row as one key, so that one shuffle serves the join and the last check."""
    return F.concat(digest, F.lit(":"), F.coalesce(doc_id.cast("string"), F.lit(""))).alias("row")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one with the largest ``doc_id``; columns kept."""
    index = write_index(docs, new_run_dir(docs.sparkSession, "text-index"))
    text = plain(F.col("text"))
    keyed = docs.select(_row(F.sha2(text, 256), F.col("doc_id").cast("long")), F.struct(*docs.columns).alias("doc"))
    kept = keyed.join(index.select(_row(F.col("text_sha256"), F.col("keep_id"))), "row")
    return kept.dropDuplicates(["row"]).select("doc.*")
