"""Tests that source mixing is earliest-deadline-first and deviates from its weights by under a block."""

from collections import Counter
from fractions import Fraction

import pytest

from firmlake.llm.mixing import compute_balanced_weights, mix_sources
from firmlake.session import session_settings
from tests.helpers import get_final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def make_corpus(spark, **counts: int):
    """Create the given number of documents per source, each filling one 10-byte block."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(n, "123456789", source) for n, source in enumerate(sources)]
    )


def reference_schedule(
    weights: dict[str, int], block_counts: dict[str, int]
) -> list[tuple[str, int]]:
    total_weight = sum(weights.values())
    emitted = Counter()
    schedule = []
    while True:
        eligible = [
            s
            for s, weight in weights.items()
            if emitted[s] * total_weight // weight <= len(schedule)
        ]
        source = min(
            eligible,
            key=lambda s: (-(-(emitted[s] + 1) * total_weight // weights[s]), s),
        )
        if emitted[source] == block_counts[source]:
            return schedule
        schedule.append((source, emitted[source]))
        emitted[source] += 1


def test_skewed_weights_match_reference_order_with_bounded_deviation(spark, capsys):
    weights = {"web": 19, "books": 7, "code": 3, **{f"small{n}": 1 for n in range(8)}}
    counts = dict.fromkeys(weights, 9) | {"web": 400, "books": 45, "code": 30}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        schedule = mix_sources(make_corpus(spark, **counts), weights, block_bytes=10)
    mixed = schedule.filter("selected").sort("slot", "offset").collect()
    assert [(row.source, row.block) for row in mixed] == reference_schedule(
        weights, counts
    )
    emitted = Counter()
    for slot, row in enumerate(mixed):
        emitted[row.source] += 1
        assert row.release <= row.slot == slot < row.deadline
        assert all(
            abs(emitted[s] - Fraction(w * (slot + 1), 37)) < 1
            for s, w in weights.items()
        )
    assert schedule.count() == sum(counts.values())
    assert "Python" not in get_final_plan(schedule, capsys)


def test_small_source_is_repeated_and_reshuffled_each_epoch(spark):
    docs = make_corpus(spark, rare=10, web=100)
    mixed = (
        mix_sources(docs, {"rare": 1, "web": 2}, 10, epochs=3)
        .filter("selected")
        .sort("slot")
    )
    rare_ids = [row.doc_id for row in mixed.filter("source = 'rare'").collect()]
    assert (
        sorted(rare_ids[:10]) == sorted(rare_ids[20:]) == list(range(10))
        and rare_ids[:10] != rare_ids[20:]
    )
    assert mixed.filter("source = 'web' AND epoch = 0").count() == 61


def test_handles_edge_case_rows_long_texts_and_unweighted_or_missing_sources(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    rows = (
        mix_sources(docs, {"web": 1, "books": 1, "absent": 5}, 16)
        .sort("offset")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.slot, row.selected) for row in rows if row.source is None} == {
        (None, False)
    }
    assert all(row.selected for row in rows if row.source == "books")
    offset = 0
    for row in (row for row in rows if row.source == "web"):
        assert (row.offset, row.block, row.slot) == (
            offset,
            offset // 16,
            offset // 16 * 2 + 1,
        )
        offset += row.size


def test_balanced_weights_downsample_largest_source_and_keep_smallest(spark):
    docs = make_corpus(spark, web=60, books=24, code=10, x=3, y=3)
    weights = compute_balanced_weights(docs, budget=0.8)
    assert dict(weights.collect()) == {
        "x": 30,
        "y": 30,
        "code": 100,
        "books": 240,
        "web": 400,
    }
    assert (
        mix_sources(docs, weights, 10)
        .filter("selected AND source IN ('x', 'y')")
        .count()
        == 6
    )


def test_unlisted_sources_share_weight_of_none_key(spark):
    docs = make_corpus(spark, web=60, books=24, code=10, x=3, y=3)
    weights = {None: 1, "code": 2, "books": 6, "web": 10}
    pooled = mix_sources(docs, weights, 10).filter("selected AND source IN ('x', 'y')")
    assert pooled.count() == 4


def test_rare_source_gets_its_own_weight(spark):
    docs = make_corpus(spark, web=60, books=24, code=14, rare=2)
    weights = compute_balanced_weights(docs, budget=0.8)
    mixed = mix_sources(docs, weights, 10).filter("selected").collect()
    assert Counter(row.source for row in mixed) == {
        "web": 41,
        "books": 24,
        "code": 14,
        "rare": 2,
    }
    assert dict(weights.collect()) == {
        "rare": 20,
        "code": 140,
        "books": 240,
        "web": 400,
    }


def test_downsamples_hot_source_and_fully_retains_many_small_sources(spark):
    small_sources = {f"small{n}": 2 for n in range(3000)}
    counts = small_sources | {"hot": 3000}
    weights = small_sources | {"hot": 1200}
    docs = make_corpus(spark, **counts)
    mixed = (
        mix_sources(docs, compute_balanced_weights(docs), 10)
        .filter("selected")
        .sort("slot")
        .collect()
    )
    mixed_counts = Counter(row.source for row in mixed)
    # The hot source also fills the first slot of the next cycle, before an exhausted source ends the mix.
    assert (mixed_counts.pop("hot"), mixed_counts.total()) == (
        1201,
        6000,
    ) and mixed_counts == small_sources
    for slot, row in enumerate(mixed):
        period = Fraction(7200, weights[row.source])
        assert (row.release, row.deadline) == (
            row.block * period,
            (row.block + 1) * period,
        )
        assert row.release <= row.slot == slot < row.deadline
    assert [(row.source, row.block) for row in mixed] == reference_schedule(
        weights, counts
    )


def test_multi_span_cycle_matches_reference_order(spark, monkeypatch):
    monkeypatch.setattr("firmlake.llm.mixing.SPAN", 7)
    weights = {f"source{n}": 1 + 300 // (1 + n * 7 % 60) for n in range(60)}
    counts = {source: 2 * weight for source, weight in weights.items()}
    mixed = (
        mix_sources(make_corpus(spark, **counts), weights, 10)
        .filter("selected")
        .sort("slot")
    )
    assert [(row.source, row.block) for row in mixed.collect()] == reference_schedule(
        weights, counts
    )


def test_null_and_empty_string_sources_smaller_than_a_block_stay_distinct(spark):
    rows = [(n, "x" * 8191, "web") for n in range(20)] + [
        (20, "a", None),
        (21, "b", ""),
    ]
    docs = documents(spark, rows)
    small_docs = (
        mix_sources(docs, compute_balanced_weights(docs))
        .filter("doc_id >= 20")
        .sort("slot")
        .collect()
    )
    assert [(r.source, r.offset, r.selected) for r in small_docs] == [
        (None, 0, True),
        ("", 0, True),
    ]


@pytest.mark.parametrize("setting", [{"epochs": 0}, {"block_bytes": 0}])
def test_rejects_zero_epochs_or_block_size(spark, setting):
    with pytest.raises(ValueError):
        mix_sources(make_corpus(spark, web=1), {"web": 1}, **setting)


@pytest.mark.parametrize("setting", [{"budget": 0}, {"budget": 1.5}])
def test_balanced_weights_reject_out_of_range_budget(spark, setting):
    with pytest.raises(ValueError):
        compute_balanced_weights(make_corpus(spark, web=1), **setting)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, compute_balanced_weights(empty_df)).collect() == []
    with pytest.raises(ValueError):
        mix_sources(empty_df, {"web": -1})
