"""Source mixing, quality rules and the quality classifier."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countstar.llm import graded_quality, quality_rules, sieve, source_mix
from countstar.llm.words import TOKENS, blocks

from .conftest import tuples


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes, share=1.5, most=2):
    """Share by weight, and share again what exceeds a source's limit until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    fixed = {}
    while True:
        left, free = share * sum(sizes.values()) - sum(fixed.values()), [s for s in names if s not in fixed]
        part = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: most * sizes[s] for s in free if part[s] > most * sizes[s]}
        if not over:
            return fixed | part
        fixed |= over


def test_mix_meets_targets_within_a_document(documents, odd_docs, no_docs):
    for docs in (documents, odd_docs):
        rows = docs.select("source", "text").collect()
        sizes = defaultdict(int)
        for source, text in rows:
            sizes[source] += count_words(text)
        targets = expected_targets(sizes)
        plan = source_mix.plan_mix(docs).collect()
        assert sum(r["rows"] for r in plan) == len(rows)
        taken = Counter()
        for r in plan:
            assert 0 <= r["copies"] <= 2 and r["source_size"] == sizes[r["source"]]
            assert r["target"] == pytest.approx(targets[r["source"]])
            taken[r["source"]] += r["size"] * r["copies"] * r["rows"]
        for source, target in targets.items():
            largest = max(r["size"] * r["rows"] for r in plan if r["source"] == source)
            assert abs(taken[source] - target) <= largest + 1e-3
    assert source_mix.plan_mix(no_docs).count() == 0


def test_mix_does_not_depend_on_partitions_or_levels(monkeypatch, documents):
    columns = ["source", "doc_id", "copies"]
    assert tuples(source_mix.plan_mix(documents), *columns) == tuples(source_mix.plan_mix(documents.repartition(7)), *columns)
    monkeypatch.setattr(source_mix, "LEAF_ROWS", 3)
    monkeypatch.setattr(source_mix, "FAN_IN", 2)
    plan = source_mix.plan_mix(documents).collect()
    for source in {r["source"] for r in plan}:
        own = [r for r in plan if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) + 1e-3


def test_mixed_documents_are_repeated_whole(odd_docs):
    plan = {(r["source"], r["doc_id"], r["digest"]): r["copies"] * r["rows"] for r in source_mix.plan_mix(odd_docs).collect()}
    mixed = source_mix.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(plan.values())


def brute_rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts, marked = Counter(windows), set()
    for k, w in enumerate(windows):
        if counts[w] > 1:
            marked |= set(range(k, k + 8))
    failed = len(words) < 20 or 100 * len(marked) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked), failed


def test_plain_rules_match_brute_force(documents, odd_docs, no_docs):
    ratios = np.zeros(quality_rules.BUCKETS)
    for docs in (documents, odd_docs):
        got = quality_rules.judge_documents(docs, ratios)
        want = sorted(((r[0], *brute_rules(r[1])) for r in docs.select("doc_id", "text").collect()), key=str)
        assert tuples(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
        assert got.where("kept = base_failed").count() == 0
    assert quality_rules.judge_documents(no_docs, ratios).count() == 0


def labelled(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return docs, labels.selectExpr("doc_id", "quality * (2 - toxic) as grade")


def test_log_ratio_rejects_junk_and_keeps_held_out_good_text(spark, medium, no_docs):
    docs, grades = labelled(spark, medium)
    trusted = grades.where("grade = 2 and doc_id % 2 = 1")
    ratios = quality_rules.log_ratios(quality_rules.bucket_counts(docs, trusted))
    judged = quality_rules.judge_documents(docs, ratios).where("not base_failed").join(grades, "doc_id").where("doc_id % 2 = 0")
    kept = {r["grade"]: r["k"] for r in judged.groupBy("grade").agg({"kept": "count"}).selectExpr("grade", "`count(kept)` as k").collect()}
    stays = {r["grade"]: r["count"] for r in judged.where("kept").groupBy("grade").count().collect()}
    assert stays[2] >= 0.98 * kept[2]
    assert stays.get(0, 0) <= 0.3 * kept[0]
    assert not quality_rules.log_ratios(quality_rules.bucket_counts(no_docs, grades)).any()


def counted_apart(docs, ids):
    """The bucket counts of all texts and of those with one of ``ids``, one text at a time."""
    totals = np.zeros((2, quality_rules.BUCKETS), np.int64)
    for row in docs.select("doc_id", "text").collect():
        for block in blocks(pa.array([row["text"]]), TOKENS):
            counts = np.bincount(quality_rules._buckets(block.hashes(lower=True)), minlength=quality_rules.BUCKETS)
            totals += np.array([[1], [row["doc_id"] in ids]]) * counts
    return totals.tolist()


def by_bucket(counts):
    rows = sorted(counts.collect(), key=lambda r: r["bucket"])
    return [[r["corpus"] for r in rows], [r["trusted"] for r in rows]]


def test_trusted_texts_are_counted_where_they_lie(spark, small, monkeypatch):
    docs, grades = labelled(spark, small)
    trusted = grades.where("grade = 2")
    joined, join = [], type(docs).join

    def counted(self, *args, **kwargs):
        joined.append(self.count() if "text" in self.columns else 0)
        return join(self, *args, **kwargs)

    monkeypatch.setattr(type(docs), "join", counted)
    counts = by_bucket(quality_rules.bucket_counts(docs, trusted))
    ids = {r["doc_id"] for r in trusted.collect()}
    assert counts == counted_apart(docs, ids)
    assert sum(joined) < len(ids) / 10


def test_trusted_texts_are_told_from_those_that_share_their_place_in_the_sieve(spark, odd_docs):
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - sieve.BITS)
    pairs = spark.range(100_000).groupBy(place).agg(F.sort_array(F.collect_list("id")).alias("ids")).where("size(ids) = 2")
    (listed, other), (third, fourth) = (r["ids"] for r in pairs.orderBy("ids").limit(2).collect())
    texts = [(listed, "a trusted text"), (listed, "the same id again"), (other, "not trusted"), (third, "trusted too"), (None, "no id")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    trusted = spark.createDataFrame([(k,) for k in (listed, listed, third, fourth, 1, 4, 8, None)], "doc_id long")
    assert by_bucket(quality_rules.bucket_counts(docs, trusted)) == counted_apart(docs, {listed, third, fourth, 1, 4, 8})


def test_classifier_grades_held_out_documents(spark, data_root, odd_docs, no_docs):
    docs, grades = labelled(spark, data_root / "sf0.1")
    model = graded_quality.fit_grades(docs, grades.where("doc_id % 2 = 1"), top=2)
    assert model.thresholds[0] < model.thresholds[1]
    judged = graded_quality.grade_documents(docs, model).join(grades, "doc_id").where("doc_id % 2 = 0")
    share = {r["grade"]: r["s"] for r in judged.groupBy("grade").agg({"p_best": "avg"}).selectExpr("grade", "`avg(p_best)` as s").collect()}
    right = judged.where("kept = (grade = 2)").count() / judged.count()
    assert right > 0.93 and share[2] > 0.9 and share[1] < 0.6 and share[0] < 0.1
    assert graded_quality.grade_documents(odd_docs, model).count() == odd_docs.count()
    assert graded_quality.keep_graded(odd_docs, model, 0.0).columns == odd_docs.columns
    assert graded_quality.grade_documents(no_docs, model).count() == 0
    unrated = graded_quality.fit_grades(odd_docs, grades.where("false"), top=2)
    assert not unrated.weights.any()
