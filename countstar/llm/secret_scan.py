"""Credentials in texts, and whether a value belongs to one owner or is copied everywhere.

A pattern alone can't tell a live credential from the example key of a manual. What can is who
holds it: an example stands in the repositories of many owners, a live credential in those of
one. So every candidate's hash is counted over the whole corpus by distinct owners and
repositories, and each finding carries the verdict.

Everything is built-in functions: Spark gives a pattern's matches but not their places, so
places are summed from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countstar.session import materialize

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_OPAQUE = "[A-Za-z0-9+/_-]{24,}"

#: Kinds of findings in the order in which they are listed: a pattern, the group that holds the
#: value, and what the value must match to count. ``opaque`` values have no telling name or form,
#: so they are reported only when one owner holds them; the first alternative of its pattern keeps
#: it from reporting an assigned value again.
KINDS = {
    "assign": (_ASSIGN, 2, ".{12}"),
    "access": ("AKIA[A-Z0-9]{14,}", 0, "."),
    "hex": ("[0-9a-f]{16,}", 0, "."),
    "opaque": (f"{_ASSIGN}|({_OPAQUE})", 3, "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9].*[0-9])"),
}
PLAIN_KINDS = ("assign", "access", "hex")
_CHUNK = 256


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_total(lengths: Column) -> Column:
    """For each element of an array of numbers, the sum of those up to and including it.

    Sums grow within chunks first, since appending to one long array would copy it every time.
    """
    def sums(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda seen, v: F.concat(seen, F.array(F.element_at(seen, -1) + v)))

    zero = F.lit(0).cast("long")
    firsts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(_CHUNK))
    return once(F.transform(firsts, lambda at: F.slice(lengths, at, _CHUNK)), lambda chunks: once(
        sums(F.transform(chunks, lambda c: F.aggregate(c, zero, lambda a, b: a + b)), zero),
        lambda starts: F.flatten(F.zip_with(chunks, F.slice(starts, 1, F.size(chunks)), lambda c, at: F.slice(sums(c, at), 2, F.size(c))))))


def matches(text: Column, kind: str) -> Column:
    """A kind's findings: structs of start, rank, end (code points, end exclusive), kind and value hash."""
    pattern, group, valid = KINDS[kind]
    rank = F.lit(list(KINDS).index(kind))

    def place(match: Column, gap: Column) -> Column:
        return F.struct(match.alias("text"), F.length(match).cast("long").alias("size"), (F.length(gap) + F.length(match)).cast("long").alias("step"))

    def span(match: Column, end: Column) -> Column:
        return F.struct((end - match["size"]).alias("start"), rank.alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.regexp_extract(match["text"], pattern, group).alias("value"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)  # one more than there are matches
    spans = once(once(found, lambda m: F.zip_with(m, F.slice(gaps, 1, F.size(m)), place)), lambda placed: once(
        placed["step"], lambda steps: F.zip_with(placed, running_total(steps), span)))
    kept = F.filter(spans, lambda s: s["value"].rlike(valid))
    hashed = F.transform(kept, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"], F.xxhash64(s["value"]).alias("value")))
    # most texts match nothing, which one search tells
    return F.when(text.rlike(_OPAQUE if kind == "opaque" else pattern), hashed)


def ownership(uses: DataFrame) -> DataFrame:
    """How many owners and repositories hold each ``value``, from rows of value, owner and repository.

    Repeats are combined before each shuffle, so a value in very many texts costs one row a task.
    """
    each = uses.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n_uses"))
    owned = each.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n_repositories"), F.sum("n_uses").alias("n_uses"))
    return owned.groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n_repositories").alias("n_repositories"), F.sum("n_uses").alias("n_uses"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "lang", most_owners: int = 2) -> DataFrame:
    """Credentials in every row's whole text, each with the number of owners that hold its value.

    ``owner`` and ``repository`` name the columns that tell whose a text is and which of the
    owner's repositories it belongs to; a null is an owner of its own. Up to ``most_owners``
    owners hold a live credential, since texts are mirrored; a value with more is an example.

    Returns one row per input row, repeated ones too: ``doc_id`` and ``secrets``, an array of
    structs ordered by start and kind with ``kind``, ``start``, ``end``, ``n_owners``,
    ``n_repositories`` and ``live``. Findings of ``PLAIN_KINDS`` are all reported, ``opaque`` ones
    only when live. A null or empty text has none, an empty table gives an empty result, and
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    nothing = F.lit(None).cast("array<struct<start: bigint, rank: int, end: bigint, kind: string, value: bigint>>")
    every = F.flatten(F.array_compact(F.array(*[matches(F.col("_text"), kind) for kind in KINDS])))
    found = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), text.alias("_text")).select(
        "doc_id", "owner", "repository", F.coalesce(F.array_sort(every), nothing).alias("spans"))
    found = materialize(found, "secrets").withColumn("key", F.xxhash64("doc_id", "spans"))
    holding = found.where("size(spans) > 0")

    # rows of one key have the same findings, so one verdict serves them all
    uses = holding.select("key", "owner", "repository", F.explode(F.array_distinct("spans.value")).alias("value"))
    counts = materialize(ownership(uses), "ownership")
    verdicts = uses.select("key", "value").distinct().join(counts, "value").groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", F.struct("n_owners", "n_repositories")))).alias("held"))

    judged = F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.col("held")[s["value"]]["n_owners"].alias("n_owners"), F.col("held")[s["value"]]["n_repositories"].alias("n_repositories"),
        (F.col("held")[s["value"]]["n_owners"] <= most_owners).alias("live")))
    reported = F.filter(judged, lambda s: s["live"] | (s["kind"] != "opaque"))
    with_secrets = holding.join(verdicts, "key").select("doc_id", reported.alias("secrets"))
    return with_secrets.union(found.where("size(spans) = 0").select("doc_id", F.array().cast(with_secrets.schema["secrets"].dataType)))


def of_kinds(secrets: str, *kinds: str) -> Column:
    """The findings of some kinds."""
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def listed(secrets: str, kinds=tuple(KINDS)) -> Column:
    """Findings of some kinds as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(of_kinds(secrets, *kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
