"""Check exact and approximate queries lacking reference SQL against brute-force Python results."""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from firmlake.queries import analytics, history, maintenance, network
from firmlake.queries import common_sql as sql
from tests import brute_force as plain
from tests.helpers import (
    assert_same_rows,
    at,
    run_sql,
    read_stored_rows,
    collect_tuples,
)


def load_ownership_edges(data_dir):
    """Return (owned, owner) edges between (month, CNPJ) nodes, including self-loops."""
    return {
        ((month, cnpj), (month, document[:8]))
        for cnpj, partner_type, _, document, _, month, *_ in read_stored_rows(
            data_dir, "socios"
        )
        if len(cnpj or "") == 8 and partner_type == "1"
        if re.fullmatch("[0-9]{14}", document or "") and document != "9" * 14
    }


def format_float32(value):
    """Format a float32 as its shortest round-trip string, with at least one decimal place."""
    return np.format_float_positional(np.float32(value), trim="0")


def test_history_initial_load(spark, any_dir):
    clean_rows = collect_tuples(run_sql(any_dir, sql.CLEAN_COMPANIES))
    first_month = min(row[0] for row in clean_rows)
    versions = collect_tuples(history.history_initial_load(spark, any_dir))
    expected = [
        (*row[1:], at(f"{first_month}-01"), None, True)
        for row in clean_rows
        if row[0] == first_month
    ]
    assert_same_rows([row[:6] + row[7:] for row in versions], expected)
    for _, name, legal_form, role, capital, size, digest, *_ in versions:
        if not capital or 0.001 <= abs(capital) < 1e7:
            capital_str = None if capital is None else format_float32(capital)
            hash_input = "||".join(
                str(v)
                for v in (name, legal_form, role, capital_str, size)
                if v is not None
            )
            assert digest == hashlib.sha256(hash_input.encode()).hexdigest()


def test_compaction_writes_all_rows_to_one_file(spark, any_dir):
    rows = collect_tuples(maintenance.table_compaction(spark, any_dir))
    assert_same_rows([row[:-1] for row in rows], read_stored_rows(any_dir, "socios"))
    assert len({row[-1] for row in rows}) == 1


def test_clustering_writes_balanced_files_with_disjoint_key_ranges(spark, any_dir):
    rows = collect_tuples(maintenance.table_cluster_by_key(spark, any_dir))
    assert_same_rows(
        [row[:-1] for row in rows], read_stored_rows(any_dir, "empresas_historico")
    )
    keys_by_file = defaultdict(list)
    for key, *_, file_name in rows:
        keys_by_file[file_name].append(key)
    assert len(keys_by_file) > 1
    assert all(keys == sorted(keys) for keys in keys_by_file.values())
    assert all(
        prev[-1] < curr[0] for prev, curr in pairwise(sorted(keys_by_file.values()))
    )
    assert max(map(len, keys_by_file.values())) <= 2 * len(rows) / len(keys_by_file)


def test_redaction(spark, any_dir):
    cpf_pattern = re.compile(
        r"(?<!\d)(\d{11}|\d{3}\.\d{3}\.\d{3}-\d\d)(?!\d)", re.ASCII
    )
    expected = [
        (cnpj, start, *cpf_pattern.subn(lambda match: f"***{match[0][-6:]}**", name))
        for cnpj, name, *_, start, _, _ in read_stored_rows(
            any_dir, "empresas_historico"
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        maintenance.company_name_document_redaction(spark, any_dir), expected
    )


def test_economic_groups(spark, any_dir):
    edges, companies_by_person = load_ownership_edges(any_dir), defaultdict(list)
    nodes = {
        (row[5], row[0])
        for row in read_stored_rows(any_dir, "socios")
        if len(row[0] or "") == 8
    }
    nodes |= {owner for _, owner in edges}
    for month, cnpj, name, document in collect_tuples(run_sql(any_dir, sql.PEOPLE)):
        companies_by_person[month, name, document].append((month, cnpj))
    edges |= {
        pair
        for companies in companies_by_person.values()
        for pair in combinations(companies, 2)
    }
    groups = plain.connected_components(nodes, edges)
    expected = [(*node, min(group)[1], len(group)) for node, group in groups.items()]
    assert_same_rows(network.economic_groups(spark, any_dir), expected)


def test_influence_rank(spark, any_dir):
    edges = {
        (owned, owner)
        for owned, owner in load_ownership_edges(any_dir)
        if owned != owner
    }
    holding_counts = Counter(owner for _, owner in edges)
    rows = collect_tuples(network.ownership_influence_rank(spark, any_dir))
    assert {row[:2]: row[3] for row in rows} == pytest.approx(
        plain.page_rank(edges), rel=0.001
    )
    assert all(row[2] == holding_counts[row[:2]] for row in rows)


def test_identity_resolution(spark, any_dir):
    companies_by_identity = defaultdict(set)
    identities_by_document = defaultdict(set)
    for _, cnpj, name, document in collect_tuples(run_sql(any_dir, sql.PEOPLE)):
        companies_by_identity[document, name].add(cnpj)
        identities_by_document[document].add((document, name))
    edges = [
        (a, b)
        for identities in identities_by_document.values()
        for a, b in combinations(identities, 2)
        if plain.edit_distance(a[1], b[1]) <= 2
    ]
    expected = [
        (
            *identity,
            min(component, key=lambda x: (-len(companies_by_identity[x]), x))[1],
            len(component),
        )
        for identity, component in plain.connected_components(
            companies_by_identity, edges
        ).items()
    ]
    assert edges
    assert_same_rows(network.partner_identity_resolution(spark, any_dir), expected)


def test_approx_distinct_counts(spark, any_dir):
    rows = collect_tuples(run_sql(any_dir, sql.TYPED_PARTNERS))
    estimates = collect_tuples(analytics.approx_distinct_partners(spark, any_dir))
    assert sorted(row[0] for row in estimates) == sorted({row[0] for row in rows})
    for month, row_count, *approx_counts in estimates:
        month_rows = [row for row in rows if row[0] == month]
        cumulative_partners = {row[3:5] for row in rows if row[0] <= month}
        exact_counts = [
            len({row[1] for row in month_rows}),
            len({row[3:5] for row in month_rows}),
            len(cumulative_partners),
        ]
        assert row_count == len(month_rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_capital_quantiles(spark, any_dir):
    capital_by_size = defaultdict(list)
    for *_, capital, size, _, _, _ in collect_tuples(
        run_sql(any_dir, sql.ACTIVE_COMPANIES)
    ):
        if capital is not None:
            capital_by_size[size].append(capital)
    rows = collect_tuples(analytics.approx_capital_quantiles(spark, any_dir))
    expected_keys = [
        (size, percentile)
        for size in capital_by_size
        for percentile in (10, 25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:2] for row in rows], expected_keys)
    for size, percentile, count, capital in rows:
        values = sorted(capital_by_size[size])
        ranks = range(
            bisect_left(values, capital) + 1, bisect_right(values, capital) + 1
        )
        assert count == len(values)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_approx_heavy_keys(spark, any_dir):
    rows = read_stored_rows(any_dir, "socios")
    exact_counts = Counter(
        key for row in rows for key in (("cnpj", row[0]), ("nome_socio", row[2]))
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(analytics.approx_heavy_keys(spark, any_dir))
    }
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.001 * len(rows)
    }
    assert heavy_hitters - estimates.keys() == {
        key for key in heavy_hitters if key[1] is None
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.0005 * len(rows) >= abs(estimate - exact_counts[key])
        )
