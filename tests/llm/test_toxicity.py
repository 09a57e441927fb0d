"""Tests for exact k-NN search and accurate, calibrated toxicity scores. The insults are made up."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firmlake.llm.arrays import Ragged
from firmlake.llm.block_max import BlockMaxIndex
from firmlake.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, alphanumeric_tokens, random_text

INSULTS = ["blorf", "snagglewit", "grumpus", "zounder", "flibber", "quonk"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 5 == 0 else []
    return "! ".join([random_text(doc_id, 60), *map(str.capitalize, insults)])


ROWS = [(n, make_text(n), "web") for n in range(100, 1100)]
TRAINING_LABELS = [(n, int(n % 5 == 0)) for n in range(100, 800)]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [*TRAINING_LABELS, *TRAINING_LABELS[:9], (None, 1), (801, None), (9999, 1)],
    )
    return fit_toxicity(
        documents(spark, ROWS, clashing=True), labels.selectExpr("*", "1 size")
    )


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_index_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (3000, 40)) * (
        rng.random((3000, 40)) < 0.5 / np.arange(1, 41)
    )
    rows, terms = np.nonzero(dense)
    vectors = Ragged.of(terms, np.count_nonzero(dense, axis=1))
    index = BlockMaxIndex(vectors, dense[rows, terms].astype(float), 40)
    for query in dense[:60]:
        scores = dense @ query
        top_k = np.argsort(-scores, kind="stable")[: min(k, np.count_nonzero(scores))]
        hits, hit_scores = index.search(np.flatnonzero(query), query[query > 0], k)
        assert (
            hits.tolist() == top_k.tolist()
            and hit_scores.tolist() == scores[top_k].tolist()
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        Ragged.of(np.zeros(9000, int), [1] * 9000), np.arange(1.0, 9001), 1
    )
    scored_blocks, score_fn = [], index._score
    monkeypatch.setattr(
        index, "_score", lambda *args: scored_blocks.extend(args[0]) or score_fn(*args)
    )
    assert index.search(np.array([0]), np.ones(1), 2)[0].tolist() == [8999, 8998]
    assert len(scored_blocks) == 2


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    scored = collect_tuples(
        score_toxicity(documents(spark, ROWS[700:]), model).select("doc_id", "score")
    )
    assert len(scored) == 300
    assert all(score > 0.8 if n % 5 == 0 else score < 0.05 for n, score in scored)
    assert np.mean([score for _, score in scored]) == pytest.approx(0.2, abs=0.02)


def test_evidence_matches_reference_tf_idf_nearest_neighbours(spark, model):
    counts = {
        n: Counter(w for w in alphanumeric_tokens(text) if w in INSULTS)
        for n, text, _ in ROWS
    }
    doc_freq = Counter(word for words in counts.values() for word in words)

    def compute_tf_idf(n: int) -> np.ndarray:
        idf = [1 + math.log((1 + len(ROWS)) / (1 + doc_freq[word])) for word in INSULTS]
        weights = np.multiply(
            idf, [counts[n][w] and 1 + math.log(counts[n][w]) for w in INSULTS]
        )
        return weights / np.linalg.norm(weights)

    for doc_id, _, _, evidence in collect_tuples(
        score_toxicity(documents(spark, ROWS[700:750:5]), model)
    ):
        cosines = {
            n: compute_tf_idf(doc_id) @ compute_tf_idf(n)
            for n, toxic in TRAINING_LABELS
            if toxic
        }
        actual = [example["cosine"] for example in evidence]
        assert actual == pytest.approx(sorted(cosines.values(), reverse=True)[:3])
        assert actual == pytest.approx(
            [cosines[example["example_id"]] for example in evidence]
        )


def test_edge_case_rows_get_base_rate_and_long_text_is_not_truncated(spark, model):
    rows = [*EDGE_CASE_ROWS, (6, random_text(1, 200_000) + " blorf quonk", None)]
    scored = collect_tuples(
        score_toxicity(documents(spark, rows, clashing=True), model).sort("score")
    )
    assert len(scored) == len(rows)
    assert len({(score, len(evidence)) for *_, score, evidence in scored[:-1]}) == 1
    assert 0 < scored[0][2] < 0.05 and scored[-1][0] == 6 and scored[-1][2] > 0.8


def test_calibration_neighbours_exclude_self_match(model):
    examples, _ = model.nearest(pa.array([make_text(100)]), own_ids=np.array([100]))
    assert (
        len(examples[0]) == model.neighbours
        and 100 not in model.example_ids[examples[0]]
    )


@pytest.mark.parametrize(
    "bound", [{"max_examples": 300}, {"max_example_bytes": 85_000}]
)
def test_training_sample_size_is_bounded(spark, model, bound):
    bounded_model = fit_toxicity(
        documents(spark, ROWS), make_df(spark, LABEL_SCHEMA, TRAINING_LABELS), **bound
    )
    assert 0 < len(bounded_model.example_ids) < 0.6 * len(model.example_ids)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_are_zero_without_toxic_examples(spark, rows):
    docs = documents(spark, rows)
    scores = score_toxicity(
        docs, fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, [(4, 0)]))
    )
    assert collect_tuples(scores.select("score")) == [(0.0,)] * len(rows)


def test_scores_equal_smoothed_base_rate_without_discriminative_terms(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = make_df(spark, LABEL_SCHEMA, [(1, 1), (2, 0), (3, 0), (4, 0)])
    scores = score_toxicity(docs, fit_toxicity(docs, labels)).select("score").distinct()
    assert collect_tuples(scores) == [(pytest.approx((2 / 3 + 3 / 5) / 4),)]
