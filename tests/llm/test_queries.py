"""Tests for the predefined queries and the corpus pipeline on sample and edge-case tables."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from firmlake.llm import queries
from firmlake.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.helpers import assert_same_rows, read_stored_rows, collect_tuples
from tests.llm import test_decontamination, test_near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, documents

# Queries that return one row per input row, mapped to their input table and first columns after the ID.
PER_ROW_QUERIES = {
    queries.document_token_counts: (
        "documents",
        "n_bytes bigint, n_tokens bigint, over_limit boolean",
    ),
    queries.stored_token_ids: (
        "documents",
        "start bigint, n_tokens bigint, ids_crc32 bigint",
    ),
    queries.archived_pages: ("pages", "payload_bytes bigint, payload_digest string"),
    queries.document_shards: (
        "documents",
        "size bigint, text_crc32 bigint, law string, shard int",
    ),
    queries.near_duplicate_components: (
        "documents",
        "n_shingles bigint, component_id bigint",
    ),
    queries.source_mix: ("documents", "source string, size bigint"),
    queries.benchmark_contamination: ("documents", "contaminated boolean"),
}


@pytest.mark.parametrize("query", PER_ROW_QUERIES)
def test_returns_one_row_per_input_row(spark, data_dir, query):
    table, expected_columns = PER_ROW_QUERIES[query]
    result = query(spark, data_dir)
    assert ", ".join(map(" ".join, result.dtypes[1:])).startswith(expected_columns)
    assert sorted(row[0] for row in collect_tuples(result)) == sorted(
        r[0] for r in read_stored_rows(data_dir, table)
    )


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(NEAREST_EMBEDDINGS).to_arrow_table()
    actual = queries.nearest_embeddings(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_toxicity_classifier_beats_majority_baseline_on_held_out_rows(spark, data_dir):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_stored_rows(data_dir, "labels")
    }
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted, _ in collect_tuples(
        queries.toxicity_scores(spark, data_dir)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        confusion_matrix[labels.get(doc_id), predicted] += held_out
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]


def apply_stages(spark, docs, data_dir, folder) -> list[list[tuple]]:
    """Run the pipeline stages and return the input rows followed by each stage's output rows."""
    results = [collect_tuples(docs)]
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        results.append(collect_tuples(docs))
    return results


def test_each_stage_removes_expected_rows_from_its_input(spark, data_dir, tmp_path):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    results = apply_stages(spark, docs, data_dir, tmp_path)
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        {row[0] for row in r} for r in results
    )

    labels = {
        doc_id: toxic for doc_id, _, toxic in read_stored_rows(data_dir, "labels")
    }
    removed_by_label = Counter(labels.get(doc_id) for doc_id in raw - non_toxic)
    assert removed_by_label[1] > sum(labels.values()) / 2 and removed_by_label[
        0
    ] <= 0.01 * len(labels)
    assert deduplicated == {
        n
        for n, *_, is_kept in test_near_duplicates.brute_force_clusters(results[1], 5)
        if is_kept
    }
    leaks = test_decontamination.brute_force_contamination(
        results[2], read_stored_rows(data_dir, "benchmark")
    )
    assert deduplicated - decontaminated == {doc_id for doc_id, *_ in leaks} != set()
    assert mixed < decontaminated and len(mixed) > 0.7 * len(decontaminated)
    assert sharded == mixed and {row[:-2] for row in results[5]} <= set(results[0])
    assert_same_rows(corpus_pipeline.run(spark, data_dir), results[5])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, tmp_path, rows):
    results = apply_stages(
        spark, documents(spark, rows, clashing=True), data_dir, tmp_path
    )
    assert_same_rows(results[1], results[0])
    assert_same_rows(results[3], set(results[0]))
    assert set(results[4]) <= set(results[3])
    assert len(results[5]) == len(results[4]) >= len(rows) // 2
