"""Exact and similar texts against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from countstar.llm import exact_dedup, ngram_join
from countstar.llm.components import connected
from countstar.session import materialize

from .conftest import tuples


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def classes_by_pairs(rows, size, percent):
    """Compare every pair of rows, then follow the links."""
    sets = [shingle_set(text, size) for _, text in rows]
    label = list(range(len(rows)))

    def find(k):
        while label[k] != k:
            k = label[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[max(find(i), find(j))] = min(find(i), find(j))
    ids = defaultdict(list)
    for k, (doc_id, _) in enumerate(rows):
        ids[find(k)].append(doc_id)
    return sorted(((r[0], len(sets[k]), min((i for i in ids[find(k)] if i is not None), default=None)) for k, r in enumerate(rows)), key=str)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_classes_match_all_pairs(spark, odd_docs, size, percent):
    base = [f"w{k}" for k in range(40)]
    made = [(100 + k, " ".join(base[: 8 + k])) for k in range(30)]
    made += [(200 + k, " ".join(base[:k] + ["changed"] + base[k + 1 :])) for k in range(0, 40, 3)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    rows = [tuple(r) for r in docs.collect()]
    assert tuples(ngram_join.similar_documents(docs, size, percent), "doc_id", "n_shingles", "component_id") == classes_by_pairs(rows, size, percent)


def test_members_of_a_list_that_miss_its_hub_still_meet(spark):
    """A chain of texts in which each is close to its neighbours only."""
    words = [f"w{k}" for k in range(400)]
    docs = spark.createDataFrame([(k, " ".join(words[k * 12 : k * 12 + 200])) for k in range(16)], "doc_id long, text string")
    got = tuples(ngram_join.similar_documents(docs, 3, 85), "doc_id", "n_shingles", "component_id")
    assert got == classes_by_pairs([tuple(r) for r in docs.collect()], 3, 85)
    assert {r[2] for r in got} == {0}


def test_one_of_each_similar_group_stays(odd_docs, no_docs):
    kept = ngram_join.keep_one_of_each(odd_docs, 3, 70)
    assert kept.columns == odd_docs.columns
    assert tuples(kept, "doc_id") == sorted([(1,), (4,), (5,), (6,), (7,), (8,), (9,), (10,), (None,)], key=str)
    assert ngram_join.keep_one_of_each(no_docs).count() == 0
    assert ngram_join.similar_documents(no_docs).count() == 0


def test_light_sets_list_subsets_up_to_the_cost_boundary():
    assert ngram_join.light_limit(90) == 19
    assert ngram_join.subsets(19, 90) == 20


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected(links).collect()} == {0}
    assert connected(links.where("false")).count() == 0


def expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    out, seen = [], set()
    for doc_id, text in rows:
        ids = [i for i in groups[lowered(text)] if i is not None]
        keep = max(ids) if ids else None
        first = (doc_id, lowered(text)) not in seen
        seen.add((doc_id, lowered(text)))
        out.append((doc_id, keep, len(groups[lowered(text)]), doc_id == keep and first, hashlib.sha256(lowered(text).encode()).hexdigest()))
    return sorted(out, key=str)


def test_exact_copies_match_grouping(odd_docs, documents, no_docs):
    for docs, capacity in ((odd_docs, 100), (odd_docs, 1 << 30), (documents, 20_000)):
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        assert tuples(exact_dedup.match_copies(docs, capacity)) == expected_copies(rows)
    assert exact_dedup.match_copies(no_docs).count() == 0


def test_directory_splits_only_overfull_buckets():
    assert exact_dedup.directory({}, 2, 3) == [(0, 0, 0)]
    assert exact_dedup.directory({0: 2, 2: 2, 4: 1, 6: 1}, 2, 3) == [(1, 1, 2), (2, 0, 2), (2, 1, 2)]
    # one place that no doubling splits
    assert exact_dedup.directory({5: 9}, 2, 3) == [(1, 0, 0), (2, 3, 0), (3, 4, 0), (3, 5, 9)]


def test_a_text_that_fills_its_bucket_is_shared_out(spark):
    rows = [(k, "The same text" if k % 3 else f"text {k}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert tuples(exact_dedup.match_copies(docs, 500)) == expected_copies(rows)


def test_dropping_copies_keeps_columns_and_one_row_per_text(odd_docs, no_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert tuples(kept, "doc_id") == sorted([(2,), (3,), (5,), (6,), (8,), (8,), (9,), (10,), (None,)], key=str)
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_different_texts_with_one_common_passage(spark):
    """Hundreds of texts share a passage but not enough of it; a few are near copies."""
    passage = " ".join(f"p{k}" for k in range(30))
    rows = [(k, " ".join([*(f"a{k}x{j}" for j in range(12)), passage, *(f"b{k}x{j}" for j in range(12))])) for k in range(300)]
    rows += [(1000 + k, rows[7][1] + f" tail{k}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = tuples(ngram_join.similar_documents(docs, 3, 80), "doc_id", "component_id")
    assert got == sorted([(k, k) for k in range(300)] + [(1000 + k, 7) for k in range(40)], key=str)


def test_texts_near_a_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    """Some texts resemble the original of a group of near copies, but not enough; two are close to each other."""
    source = np.random.default_rng(8)

    def changed(words, times):
        places = set(source.choice(len(words), times, replace=False).tolist())
        return [f"x{source.integers(1 << 40)}" if k in places else word for k, word in enumerate(words)]

    original = [f"w{k}" for k in range(400)]
    texts = [original, *(changed(original, 5) for _ in range(40)), *(changed(original, 24) for _ in range(20))]
    texts.append(changed(texts[-1], 3))
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    compared = []

    def counted(df, label):
        table = materialize(df, label)
        if label == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(ngram_join, "materialize", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert tuples(ngram_join.similar_documents(docs, 3, 80), "doc_id", "n_shingles", "component_id") == classes_by_pairs(rows, 3, 80)
    assert sum(compared) < 2 * len(rows)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_partners_meet_on_their_rarest_members(percent):
    """Every pair at the threshold shares a key, whatever the order of members."""
    source = np.random.default_rng(4)
    common = source.integers(0, 9, 1 << 22).astype(np.uint8)
    for _ in range(300):
        size = int(source.integers(1, 400))
        members = np.unique(source.integers(0, 2**64, size, dtype=np.uint64))
        other = np.unique(np.concatenate([members[source.random(len(members)) > source.random() * 0.3], source.integers(0, 2**64, int(source.integers(0, 6)), dtype=np.uint64)]))
        both = len(np.intersect1d(members, other))
        if len(other) and both * 100 >= percent * (len(members) + len(other) - both) and both < max(len(members), len(other)):
            keys = [{*ngram_join.subset_keys(m, percent), *ngram_join.list_keys(m, percent, common)} for m in (members, other)]
            assert len(keys[0] & keys[1]) >= ngram_join.meetings(min(len(members), len(other)))
