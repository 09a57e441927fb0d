"""Tests that the MinHash search matches a brute-force comparison of all items and documents."""

import pytest

from firmlake.llm import decontamination
from firmlake.llm.decontamination import find_leaks, flag_contamination
from firmlake.llm.queries import read_corpus_table
from tests.helpers import assert_same_rows, make_df, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    alphanumeric_tokens,
    random_text,
    shingle_set,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, threshold=0.8):
    item_shingles = [
        (item_id, shingle_set(alphanumeric_tokens(text), 5)) for item_id, text in items
    ]
    for doc_id, text, *_ in rows:
        doc_shingles = shingle_set(alphanumeric_tokens(text), 5)
        scores = (
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
        )
        yield from (
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        )


def test_matches_brute_force_on_sample_corpus(spark, data_dir):
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    expected = list(
        brute_force_contamination(
            read_stored_rows(data_dir, "documents"),
            read_stored_rows(data_dir, "benchmark"),
        )
    )
    assert expected
    assert_same_rows(find_leaks(docs, items).drop("text_hash"), expected)


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_multi_pass_search_finds_edited_and_split_items_of_varying_length(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(decontamination, "PASS_BYTES", 30_000)
    items = [(n, random_text(n, 5 + int(1.13**n))) for n in range(60)]
    rows = [(0, f"{random_text(100, 150_000)} {items[3][1]}", None)]
    for n, text in items:
        words, filler = text.split(), random_text(1000 + n, 700)
        halves = " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])
        variants = [replace_words(text, n % 4, n), ", ".join(words).upper()]
        variants += [f" {filler} ".join(halves), halves[0]]
        rows += [
            (len(rows) + k, f"{filler} {variant} {filler}", None)
            for k, variant in enumerate(variants)
        ]
    leaks = find_leaks(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items), threshold=threshold
    )
    assert_same_rows(
        leaks.drop("text_hash"), brute_force_contamination(rows, items, threshold)
    )


def test_handles_edge_case_rows_and_short_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (4, "comes TWICE"),
        (3, "comes TWICE"),
        (None, "row that"),
    ]
    items += [(5, "twice comes"), (6, "A text without an id.")]
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    leaks = find_leaks(
        docs, make_df(spark, ITEM_SCHEMA, items).selectExpr("*", "1 size", "2 lot")
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(4, 3), (4, None)] * 2 + [(None, 6)]
    )
    flags = flag_contamination(docs, leaks).drop("text_hash")
    assert_same_rows(
        flags.filter("contaminated"), [(4, True, 2, 1.0)] * 2 + [(None, True, 1, 1.0)]
    )
    assert (
        flags.filter("items = 0 AND containment = 0").count() == len(EDGE_CASE_ROWS) - 3
    )


def test_empty_input_returns_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, EDGE_CASE_ROWS), make_df(spark, ITEM_SCHEMA, [])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
