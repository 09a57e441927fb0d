"""Test reads, audits and repairs on a small history with known integrity violations."""

import pytest

from firmlake.operators.history_reads import (
    get_state_as_of,
    build_change_log,
    get_current_state,
)
from firmlake.operators.history_repair import find_integrity_violations, repair_history
from firmlake.operators.lookup import PointInTimeLookup
from tests.helpers import assert_same_rows, at, make_df, collect_tuples


def year(number):
    return number and at(f"{number}-01-01")


@pytest.fixture
def history(spark):
    versions = [
        ("sound", "A", 2020, 2021),
        ("sound", "B", 2021, None),
        ("gap", "A", 2020, 2021),
        ("gap", "A", 2022, None),
        ("nested", "A", 2020, None),
        ("nested", "B", 2021, 2022),
    ]
    rows = [
        (key, name, 1, None, 5.0, "03", year(start), year(end), end is None)
        for key, name, start, end in versions
    ]
    return make_df(spark, "empresas_historico", rows)


@pytest.mark.parametrize(
    ("moment", "names"),
    [
        (2019, {}),
        (2021, {"sound": "B", "nested": "B"}),
        (2022, {"sound": "B", "gap": "A", "nested": "A"}),
    ],
)
def test_validity_period_includes_start_and_excludes_end(history, moment, names):
    assert (
        dict(
            collect_tuples(
                get_state_as_of(history, year(moment)).select("cnpj", "razao_social")
            )
        )
        == names
    )


def test_lookup_distinguishes_gap_from_unknown_key(spark, history):
    requests = [
        ("gap", 2020),
        ("gap", 2021),
        ("gap", None),
        ("other", 2021),
        (None, 2021),
    ]
    rows = [
        (request_id, key, year(as_of), year(2025))
        for request_id, (key, as_of) in enumerate(requests)
    ]
    result_df = PointInTimeLookup(history).answer(make_df(spark, "consultas", rows * 2))
    expected = [
        (0, "found", year(2020)),
        (1, "no_version", None),
        (2, "found", year(2022)),
        (3, "unknown_key", None),
        (4, "unknown_key", None),
    ]
    assert_same_rows(
        result_df.select("consulta_id", "outcome", "data_inicio"), expected
    )


def test_current_state_uses_active_version_rather_than_latest(history):
    current_df = get_current_state(history).select("cnpj", "razao_social", "versions")
    assert_same_rows(
        current_df, [("sound", "B", 2), ("gap", "A", 2), ("nested", "A", 2)]
    )


def test_change_log_skips_initial_and_unchanged_versions(history):
    changes_df = build_change_log(history).select(
        "cnpj", "version_no", "changed_fields", "old_razao_social"
    )
    assert_same_rows(
        changes_df, [(key, 2, "razao_social", "A") for key in ("sound", "nested")]
    )


def test_integrity_violations_are_detected_and_repaired(history):
    violations_df = find_integrity_violations(history).select(
        "cnpj", "gap_count", "overlap_count", "repeat_count"
    )
    assert_same_rows(violations_df, [("gap", 1, 0, 1), ("nested", 0, 1, 0)])
    repaired_df = repair_history(history).filter("cnpj != 'sound'")
    expected = [
        ("gap", year(2020), None, True),
        ("nested", year(2020), year(2021), False),
        ("nested", year(2021), year(2022), False),
    ]
    assert_same_rows(
        repaired_df.select("cnpj", "data_inicio", "data_fim", "ativo"), expected
    )
