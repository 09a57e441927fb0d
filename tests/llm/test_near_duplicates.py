"""Tests that near-duplicate clusters match a brute-force pairwise comparison of documents."""

from itertools import combinations

import numpy as np
import pytest

from firmlake.graph import components
from firmlake.llm import near_duplicates
from firmlake.llm.arrays import Ragged, generate_seeds
from firmlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from firmlake.llm.sketches import Banding, sketch
from firmlake.session import session_settings
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    random_text,
    shingle_set,
    whitespace_tokens,
)


def brute_force_clusters(rows, width):
    shingles = {
        doc_id: shingle_set(whitespace_tokens(text), width) for doc_id, text, *_ in rows
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        sizes = len(shingles[a]), len(shingles[b])
        if clusters[a] is not clusters[b] and 5 * min(sizes) >= 4 * max(sizes) > 0:
            if 9 * len(shingles[a] & shingles[b]) >= 4 * sum(sizes):
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in shingles
    ]


@pytest.mark.parametrize("size", [5, 60, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    estimates = []
    for seed in range(40):
        union = generate_seeds(size, seed)
        signatures = sketch(
            Ragged.of(np.append(union, union[size // 5 :]), [size, size * 4 // 5]), 240
        )
        assert (signatures >> 32 < 480).all()
        estimates.append((signatures[0] == signatures[1]).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert np.std(estimates) < 1.3 * (0.8 * 0.2 / 240) ** 0.5


def test_sketch_is_independent_of_other_sets_in_batch():
    sets = Ragged.of(generate_seeds(3004), [1, 0, 3000, 3])
    unbatched = [sketch(sets.between(row, row + 1), 64)[0] for row in range(4)]
    assert (sketch(sets, 64) == unbatched).all() and (unbatched[0] >> 32 < 128).all()


def test_lower_thresholds_use_fewer_rows_per_band():
    assert Banding.finding(0.8) == Banding(bands=40, rows=6)
    assert Banding.finding(0.5).rows < 6 < Banding.finding(0.95).rows


def test_matches_brute_force_on_sample_corpus(spark, data_dir):
    actual = find_near_duplicate_groups(
        spark.read.parquet(f"{data_dir}/documents.parquet"), width=2
    )
    assert_same_rows(
        actual.drop("text_hash"),
        brute_force_clusters(read_stored_rows(data_dir, "documents"), 2),
    )


def test_handles_large_clusters_chains_and_borderline_pairs_across_stripes(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "STRIPE_NODES", 8)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 500)
    original = random_text(1, 200)
    shared_prefix = random_text(2, 100)
    chain = [random_text(3, 150)]
    for seed in range(30):
        chain.append(replace_words(chain[-1], 6, seed))
    samples = [
        *(replace_words(original, 3 + seed % 11, seed) for seed in range(130)),
        *(f"{shared_prefix} {random_text(seed, 8 + seed % 20)}" for seed in range(60)),
        *chain,
        *[random_text(4, 30), random_text(4, 30).upper().replace(" ", "\n\t")] * 50,
        *["a b c d e f", "a b c d e", "p q r s t", "p q r s"],
    ]
    rows = [(n * 7919 % 1009, text, None) for n, text in enumerate(samples)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        actual = find_near_duplicate_groups(documents(spark, rows), width=2)
    assert_same_rows(actual.drop("text_hash"), brute_force_clusters(rows, 2))


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (None, "same"),
        (9, "SAME"),
        (9, "SAME"),
        (None, "x"),
    ]
    rows += [
        (11, long_text),
        (10, replace_words(long_text, 500, 1)),
        (12, "É"),
        (13, "é"),
    ]
    actual = find_near_duplicate_groups(
        documents(spark, [(*row, None) for row in rows], clashing=True)
    )
    expected = [(n, n, True) for n in (1, 2, 3, 9, 9, None, 10, 12, 13)]
    expected += [(None, 9, False), (11, 10, False)]
    assert_same_rows(actual.select("doc_id", "component_id", "kept"), expected)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [*EDGE_CASE_ROWS, (8, "A row  that comes twice", "books")]
    deduplicated = drop_near_duplicates(documents(spark, rows, clashing=True))
    assert_same_rows(
        deduplicated, [(*row, *CONFLICTING_COLUMNS) for row in set(EDGE_CASE_ROWS)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
