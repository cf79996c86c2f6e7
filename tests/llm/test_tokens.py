"""Token counts, encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from countstar.llm import bpe, token_counts
from countstar.llm.queries import tokenizer_spec
from countstar.session import BATCH_BYTES, BATCH_SETTING

from .conftest import ROWS, tuples


@pytest.fixture(scope="module")
def byte_spec():
    return tokenizer_spec("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def word_spec():
    return tokenizer_spec("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


def made_texts():
    """Random strings of common letters, blanks, digits, signs and other scripts."""
    draw = random.Random(5)
    letters = "abcdehinorst" * 3 + "  \n\t'.,019ABÉüßΣς日本😀-_/=​٠́\x1c\xa0İ"
    return ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(3000)]


def test_encoding_equals_merging(byte_spec):
    ours, library = bpe.codec(byte_spec), Tokenizer.from_str(byte_spec)
    for text in made_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids, text
        assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_documents_survive_the_round_trip(odd_docs, no_docs, byte_spec):
    library = Tokenizer.from_str(byte_spec)
    both = bpe.decode_documents(bpe.encode_documents(odd_docs, byte_spec), byte_spec)
    assert tuples(both) == sorted(((r[0], library.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "") for r in ROWS), key=str)
    assert tuples(bpe.encode_and_decode(odd_docs, byte_spec)) == tuples(both)
    assert bpe.encode_documents(no_docs, byte_spec).count() == bpe.encode_and_decode(no_docs, byte_spec).count() == 0


def test_counts_equal_the_library(spark, odd_docs, documents, no_docs, word_spec):
    library = Tokenizer.from_str(word_spec)
    random_docs = spark.createDataFrame(list(enumerate(made_texts())), "doc_id long, text string")
    for docs in (odd_docs, documents, random_docs):
        rows = docs.select("doc_id", "text").collect()
        want = [(r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
        assert tuples(token_counts.count_tokens(docs, word_spec)) == sorted(want, key=str)
    assert token_counts.count_tokens(no_docs, word_spec).count() == 0


def test_rare_words_are_counted_through_the_join(monkeypatch, documents, word_spec):
    whole = tuples(token_counts.count_tokens(documents, word_spec))
    monkeypatch.setattr(token_counts, "FREQUENT", 50)
    assert tuples(token_counts.count_tokens(documents, word_spec)) == whole


def test_long_words_stay_out_of_the_collected_table(spark, word_spec):
    library = Tokenizer.from_str(word_spec)
    texts = [" ".join(["word", "x" * (100 + k % 7), "y" * 90, "end"] * (k % 3)) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [(k, len(t), len(library.encode(t, add_special_tokens=False).ids)) for k, t in enumerate(texts)]
    assert tuples(token_counts.count_tokens(docs, word_spec)) == sorted(want, key=str)


def test_long_texts_go_to_python_a_few_megabytes_at_a_time(spark):
    spark.conf.unset(BATCH_SETTING)
    docs = spark.range(0, 100, 1, 1).selectExpr("id AS doc_id", "repeat('ab ', 50000) AS text")
    encoded = corpus_pipeline.encode(spark, docs, "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [row.size for row in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 100 * 150_000 and max(found) < BATCH_BYTES + 200_000
    assert encoded.count() == 100
