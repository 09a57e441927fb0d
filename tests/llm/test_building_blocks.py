"""Tests for tokenization, shingling, the Bloom filter and document filtering."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if

from firmlake.llm import bloom
from firmlake.llm.arrays import HashSet
from firmlake.llm.documents import (
    identity_columns,
    only,
    select_texts,
    exclude_documents,
)
from firmlake.llm.shingles import (
    distinct,
    tokenize_alphanumeric,
    shingles,
    tokenize_whitespace,
)
from firmlake.llm.tasks import slice_text_batches
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    shingle_set,
    whitespace_tokens,
)

TEXT_STRATEGY = st.text("aAbé \n\x0b\x00\u00a0", max_size=40) | st.text(
    "ab", max_size=40
)


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=2, max_size=6), st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlap(samples, width):
    hashed = distinct(
        shingles(tokenize_whitespace(pa.array(["cut off", *samples])[1:]), width)
    )
    expected = [shingle_set(whitespace_tokens(text), width) for text in samples]
    assert hashed.lengths.tolist() == list(map(len, expected))
    assert len(np.intersect1d(hashed[0], hashed[1])) == len(expected[0] & expected[1])


def test_long_token_hash_depends_on_every_byte():
    words = ["x" * index + "y" + "x" * (40 - index) for index in range(41)]
    assert len(set(tokenize_whitespace(pa.array([" ".join(words)])).values)) == 41


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    first, second = tokenize_alphanumeric(
        pa.array(["«ÉCOLE», l’été—2 fois!", "école l été 2 fois"])
    )
    assert len(first) == 5 and first.tolist() == second.tolist()


def test_hash_set_find_returns_query_and_member_indices():
    members = np.array([9, 2**63, 9, 4], np.uint64)
    queries = np.array([2**63, 5, 4], np.uint64)
    assert [indices.tolist() for indices in HashSet(members).find(queries)] == [
        [0, 2],
        [2, 0],
    ]
    assert not len(HashSet(members[:0]).find(queries)[0])


def test_batch_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["", "abc", "d" * 50, "", "ef", "ghi"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_text_batches([batch, batch[:0]], size=5)
    ]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert all(len("".join(chunk[:-1])) <= 5 for chunk in chunks)


def test_invalid_utf8_is_replaced(spark):
    # The bytes are deliberately corrupted for the test.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS string) AS text")
    assert select_texts(malformed_df).first()["text"] == "a\ufffdb"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup = bloom.BloomFilterLookup(spark.range(20_000).toDF("key"))
    candidates = lookup.probe(spark.range(120_000).toDF("key")).filter("possible")
    true_positives, positives = candidates.agg(
        count_if(col("key") < 20_000), count("*")
    ).first()
    assert true_positives == 20_000 and 0 < positives - true_positives < 1000


def test_saturated_bloom_filter_respects_size_limit_and_joins_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 2)
    lookup = bloom.BloomFilterLookup(spark.range(500).toDF("key"))
    probe_df = spark.range(490, 600)
    assert lookup.blocks == 2
    assert_same_rows(lookup.join(probe_df.toDF("key"), "semi"), spark.range(490, 500))
    assert_same_rows(lookup.join(probe_df.toDF("key"), "anti"), spark.range(500, 600))


def test_document_filters_keep_or_exclude_only_matching_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    selected_rows = [EDGE_CASE_ROWS[n] for n in (0, 4, 5, 6, 7)]
    selected_keys = documents(spark, selected_rows).select(*identity_columns())
    assert_same_rows(
        only(docs, selected_keys),
        [(*row, *CONFLICTING_COLUMNS) for row in selected_rows],
    )
    remaining_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if row not in selected_rows
    ]
    assert_same_rows(exclude_documents(docs, selected_keys), remaining_rows)
    assert len(collect_tuples(exclude_documents(docs, selected_keys.limit(0)))) == len(
        EDGE_CASE_ROWS
    )
