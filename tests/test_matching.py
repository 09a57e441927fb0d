"""Test fuzzy name matching against brute-force pairwise comparison. All names are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from firmlake.operators import similarity
from firmlake.operators.spellings import build_spelling_edges
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_df, collect_tuples


def variants(seed: int, base_names: list[str], count: int, alphabet: str) -> list[str]:
    """Generate name variants with up to three random insertions, deletions or substitutions each."""
    rng, names = random.Random(seed), []
    for _ in range(count):
        name = rng.choice(base_names)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        names.append(name)
    return names


@pytest.mark.parametrize("count", [15, 60, 400])
def test_links_spellings_within_edit_distance_two(spark, count):
    base_names = ["A", "ABAB", "ANA MELO", "MARIA DA LUZ😀", "MARIA DA PAZ"]
    names = set(variants(count, base_names, count, "AB😀")) - {""}
    rows = [("shared", name) for name in names] + [("alone", "ANA MELO")]
    edges = collect_tuples(
        build_spelling_edges(
            make_df(spark, "documento_socio string, nome_socio string", rows)
        )
    )
    pairs = combinations(names, 2)
    expected = {frozenset(pair) for pair in pairs if plain.edit_distance(*pair) <= 2}
    assert {
        frozenset(node["nome_socio"] for node in edge) for edge in edges
    } == expected
    assert {node["documento_socio"] for edge in edges for node in edge} == {"shared"}


@pytest.mark.parametrize("names_per_signature", [0, 2])
def test_spelling_components_match_brute_force_for_oversized_blocks(
    spark, monkeypatch, names_per_signature
):
    monkeypatch.setattr(
        "firmlake.operators.spellings.NAMES_PER_SIGNATURE", names_per_signature
    )
    rng = random.Random(5)
    base_names = [
        "A",
        *("SÓCIO " + "".join(rng.choices("012345😀", k=6)) for _ in range(30)),
    ]
    names = set(variants(5, base_names, 150, "01😀")) - {""}
    rows = [("shared", name) for name in names] + [
        ("other", "A"),
        ("other", base_names[1]),
    ]
    edges = collect_tuples(
        build_spelling_edges(
            make_df(spark, "documento_socio string, nome_socio string", rows)
        )
    )
    assert {node["documento_socio"] for edge in edges for node in edge} == {"shared"}
    components = plain.connected_components(
        names, [[node["nome_socio"] for node in edge] for edge in edges]
    )
    similar_pairs = [
        pair for pair in combinations(names, 2) if plain.edit_distance(*pair) <= 2
    ]
    assert components == plain.connected_components(names, similar_pairs)
    assert 20 < len({frozenset(group) for group in components.values()}) < 100


@pytest.mark.parametrize(
    ("threshold", "pairs_per_entry"), [(0.8, 200), (0.8, 0), (0.5, 1)]
)
def test_similar_names_match_brute_force_regardless_of_bucket_splits(
    spark, monkeypatch, threshold, pairs_per_entry
):
    monkeypatch.setattr(similarity, "PAIRS_PER_ENTRY", pairs_per_entry)
    long_name = "".join(random.Random(3).choices("ABCDEFGH ", k=70))
    base_names = [
        "ABA",
        "ABABA",
        "ABCDEFG",
        "ALFA COMÉRCIO LTDA",
        "BETA😀 COMÉRCIO\nLTDA ME",
        long_name,
    ]
    companies = [
        (f"{n:08d}", name)
        for n, name in enumerate(variants(1, base_names, 300, "ABC😀"))
    ]
    trigrams = {
        key: {name[i : i + 3] for i in range(len(name) - 2)} for key, name in companies
    }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / max(len(trigrams[a] | trigrams[b]), 1))
        for a, b in combinations(trigrams, 2)
    ]
    companies_df = make_df(spark, "cnpj string, razao_social string", companies)
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert_same_rows(similarity.find_similar_names(companies_df, threshold), expected)


def test_pairs_for_frequent_similar_names_are_split_across_partitions(spark):
    names = ["ALFA COMERCIO DE ALIMENTOS LTDA", "ALFA COMERCIO DE ALIMENTOS LTDA."]
    companies = [(f"{n:08d}", names[n % 2]) for n in range(6000)]
    pairs_df = similarity.find_similar_names(
        make_df(spark, "cnpj string, razao_social string", companies)
    )
    fuzzy_matches_df = pairs_df.filter("similarity < 1").select(
        spark_partition_id().alias("task")
    )
    pairs_per_task = [
        count for _, count in collect_tuples(fuzzy_matches_df.groupBy("task").count())
    ]
    assert sum(pairs_per_task) == 9_000_000 and max(pairs_per_task) < 4_500_000


def test_long_name_text_is_joined_only_for_similar_pairs(spark, monkeypatch):
    rng = random.Random(11)
    lengths = [64, 66, 68, 258, 260, 262, 1050, 1056, 1062, *[700] * 30]
    base_names = [
        "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ ", k=n)) for n in lengths
    ]
    names = [*base_names, *(name[: len(name) * 82 // 100] for name in base_names[:12])]
    companies = [(f"{n:08d}", name) for n, name in enumerate(names)]
    trigrams = {
        key: {name[i : i + 3] for i in range(len(name) - 2)} for key, name in companies
    }
    pairs = combinations(trigrams, 2)
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= 0.8]
    original_skew_join = similarity.skew_join
    join_input_counts = []

    def skew_join_spy(df, lookup_df, keys, *args):
        if keys == ["id_a"]:
            join_input_counts.append(df.count())
        return original_skew_join(df, lookup_df, keys, *args)

    monkeypatch.setattr(similarity, "skew_join", skew_join_spy)
    companies_df = make_df(spark, "cnpj string, razao_social string", companies)
    assert_same_rows(similarity.find_similar_names(companies_df), expected)
    assert join_input_counts == [len(expected)] == [12]
