"""Tests for scalar column functions. All document numbers are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from firmlake.functions import dates, documents, filenames, numbers
from firmlake.functions.attributes import change_hash
from firmlake.session import session_settings
from tests.helpers import at, make_df, collect_tuples

CASES = {
    numbers.to_integer: {
        "2062": 2062,
        " +10 ": 10,
        "12.7": 12,
        "-12.": -12,
        "-.5": 0,
        "000000000000007": 7,
        "-2147483648": -2147483648,
        **dict.fromkeys(
            ["2147483648", "1e3", "12d", "\t1", "1\n", "1.2.3", ".", "", "١", None]
        ),
    },
    numbers.to_float: {
        "1000.50": 1000.5,
        " -1.5E3 ": -1500.0,
        "16777217": 16777216.0,
        **dict.fromkeys(["1000,50", "NaN", "Infinity", "1f", "0x10", "1e", "", None]),
    },
    numbers.to_money: {
        "16777217": Decimal("16777217.00"),
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        " 1.5e3 ": Decimal("1500.00"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "1e-999999999": Decimal("0.00"),
        **dict.fromkeys(["9999999999999999.995", "1e999999999", "R$ 10", None]),
    },
    numbers.with_decimal_point: {
        "1.250.000,00": "1250000.00",
        "1.5": "1.5",
        None: None,
    },
    documents.mask_document: {
        "12345678901": "***678901**",
        "1234": "***1234**",
        "": "*****",
        "***000012**": "***000012**",
        None: None,
    },
    documents.is_foreign: {
        "9": True,
        **dict.fromkeys(["", "999\n", "***999999**", None], False),
    },
    documents.owner_key: {
        "12345678000191": "12345678",
        "9" * 14: None,
        "1234567800019": None,
    },
    documents.repair_key: {
        "191": "00000191",
        "12.345.678/0001-91": "12345678",
        **dict.fromkeys(["123456789", "1" * 15, "N/D"]),
    },
    documents.redact_documents: {
        "A 12345678901 B123.456.789-01": "A ***678901** B***789-01**",
        "123456789012 1234567890": "123456789012 1234567890",
    },
    dates.http_date: {
        "Sun, 14 Sep 2025 23:59:11 GMT": date(2025, 9, 14),
        "Sun, 31 Sep 2025 13:05:11 GMT": None,
        "Sun, 14 Set 2025 13:05:11 GMT": None,
        **dict.fromkeys(["2025-09-14T13:05:11", "", None]),
    },
    dates.month_start: {"2025-03": at("2025-03-01")},
    filenames.entity_of: {
        "a/K.EMPRECSV": "empresas",
        "SOCIO.CSV": "socios",
        "SOCIO.EMPRE.CSV": "empresas",
        **dict.fromkeys(["X.EMPRECSV.tmp", "EMPRE/x.empre.CSV", "EMPRECSV/"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES)
def test_scalar_function_returns_expected_values(spark, function, ansi):
    df = make_df(spark, "text string", [(text,) for text in CASES[function]])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(collect_tuples(df.select("text", function(col("text")))))
            == CASES[function]
        )


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    df = make_df(
        spark, "t timestamp", [(at("2025-01-01"),), (at("1969-12-31T23:59:59.5"),)]
    )
    timestamp = col("t")
    result = df.select(
        dates.utc_date(timestamp), dates.format_month(dates.month_number(timestamp))
    )
    assert collect_tuples(result) == [
        (date(2025, 1, 1), "2025-01"),
        (date(1969, 12, 31), "1969-12"),
    ]


def test_change_hash_matches_known_digest(spark):
    company = make_df(
        spark, "empresas_historico", [("k", "A", 1, 2, 0.0, "99", None, None, True)]
    )
    digest = "137739d85c4e28ca5310a779da59dca534fd67c6a8043ace72d1cf14e899d67e"
    assert collect_tuples(company.select(change_hash())) == [(digest,)]


def test_min_rank_gives_same_foreign_flag_as_min_document(spark):
    raw_documents = [
        "999999",
        "99999999",
        "0999999",
        "990999999",
        "9999990999999",
        "9A999999",
        "***999999**",
    ]
    raw_documents += ["", "A999999", "999 "]
    df = make_df(spark, "text string", [(text,) for text in raw_documents])
    rank = documents.foreign_rank(col("text"))
    ranked_df = df.select("text", rank, documents.is_foreign_rank(rank))
    ranks_and_flags = {
        text: rank_and_flag for text, *rank_and_flag in collect_tuples(ranked_df)
    }
    for pair in combinations(raw_documents, 2):
        _, is_foreign = min(ranks_and_flags[text] for text in pair)
        assert is_foreign == (set(min(pair)) == {"9"})
