"""Check each report against hand-computed results on small inputs.

All companies, people and document numbers are synthetic.
"""

import hashlib
import json

import pytest

from firmlake.queries.catalog import all_queries
from tests.helpers import assert_same_rows, at
from tests.odd_data import write_tables

A = "0000000A"
B = "0000000B"
C = "0000000C"
D = "0000000D"
JAN, FEB, MAR = "2025-01", "2025-02", "2025-03"
NINES = "99999999999"
ANA = ("ANA", "***123456**")
RUI = ("RUI", "***654321**")

CODES = [
    ("natureza", "2062", "limited"),
    ("qualificacao", "05", "manager"),
    ("qualificacao", "49", None),
    ("porte", "03", "small"),
    ("tipo_socio", "2", "person"),
]


def company(
    key, month=JAN, name="ALFA", form="2062", role="49", capital="10", size="03"
):
    return (key, name, form, role, capital, size, month, None, at(f"{month}-10"))


def partner(key, month=JAN, name="ANA", document="11111123456", kind="2", role="49"):
    return (key, kind, name, document, role, month, None, at(f"{month}-10"))


def version(
    key,
    start="2024-01-01",
    end=None,
    name="ALFA",
    form=2062,
    role=49,
    capital=10.0,
    size="03",
):
    return (
        key,
        name,
        form,
        role,
        capital,
        size,
        at(start),
        end and at(end),
        end is None,
    )


def file(file_id, path, delivery_id=1, content=b""):
    return (file_id, delivery_id, path, at("2025-06-01T00:30"), content)


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs a query on the given tables and asserts the expected rows.

    The query is looked up by test name, so tests must be named ``test_<query_name>``.
    """

    def assert_query_result(expected, **tables):
        write_tables(tmp_path, **tables)
        query = all_queries()[request.node.name.removeprefix("test_")]
        assert_same_rows(query(spark, str(tmp_path)), expected)

    return assert_query_result


def test_history_merge_actions(check):
    check(
        [
            *[(JAN, A, "unchanged"), (JAN, B, "reopened"), (JAN, C, "new")],
            *[(FEB, A, "changed"), (FEB, B, "missing"), (FEB, C, "unchanged")],
        ],
        empresas_historico=[
            version(A),
            version(B, end="2024-06-01"),
            version(D, end="2024-06-01"),
        ],
        empresas=[
            *map(company, (A, B, C)),
            company(A, FEB, size="05"),
            company(C, FEB, " alfa"),
        ],
    )


def test_gold_wide_table(check):
    check(
        [
            (
                A,
                "ALFA",
                2062,
                5,
                10.0,
                "03",
                "limited",
                "manager",
                "small",
                3,
                0,
                1,
                1,
                True,
                True,
            ),
            (B, "ALFA", 1, 49, 10.0, "99", None, None, None, 0, 0, 0, 0, False, False),
        ],
        empresas_historico=[version(A, role=5), version(B, form=1, size="99")],
        socios=[
            *[
                partner(A, FEB),
                partner(A, FEB, "ana "),
                partner(A, FEB, "BO", NINES, "3"),
            ],
            *[partner(A, FEB, kind="x"), partner(B, JAN)],
        ],
        codigos=CODES,
    )


def test_gold_segment_totals(check):
    check(
        [
            ("both", "03", 2062, 1, 2, 1, 1, 1.0),
            ("both", "03", None, 1, 1, 0, 0, 0.0),
            ("porte", "03", None, 2, 3, 1, 1, 0.5),
            ("natureza", None, 2062, 1, 2, 1, 1, 1.0),
            ("natureza", None, None, 1, 1, 0, 0, 0.0),
            ("total", None, None, 2, 3, 1, 1, 0.5),
        ],
        empresas_historico=[version(A), version(B, form=None), version(C, size="05")],
        socios=[partner(A), partner(A, document=NINES), partner(B)],
    )


def test_column_profile(check):
    check(
        [
            ("socios", JAN, "cnpj", 3, 1, 0, 1, 8, 8),
            ("socios", JAN, "tipo_socio", 3, 0, 0, 1, 1, 1),
            ("socios", JAN, "nome_socio", 3, 0, 2, 3, 0, 2),
            ("socios", JAN, "documento_socio", 3, 0, 0, 2, 1, 1),
            ("socios", JAN, "codigo_qualificacao_socio", 3, 3, 0, 0, None, None),
        ],
        socios=[
            partner(key, JAN, name, document, role=None)
            for key, name, document in ((A, "", "é"), (A, "  ", "É"), (None, "\t", "é"))
        ],
    )


def test_cast_loss_report(check):
    check(
        [
            (JAN, "capital_social", "9,9", 2, "1000,50"),
            (JAN, "natureza_juridica", "9", 1, "2147483648"),
            (FEB, "tipo_socio", "PF 9", 1, "PF 12"),
        ],
        empresas=[
            company(A, capital="2,5", form="2147483648", role=None),
            company("bad", capital="1000,50", form="12.7"),
        ],
        socios=[partner(A, FEB, kind="PF 12")],
    )


def test_code_list_check(check):
    check(
        [
            ("cod_porte", "3", 3, 1, JAN, MAR),
            ("codigo_qualificacao_socio", "03", 1, 1, FEB, FEB),
        ],
        empresas=[
            *[
                company(A, size="3"),
                company(A, MAR, size="3"),
                company(None, FEB, size="3"),
            ],
            company(B, size=None),
        ],
        socios=[partner(A), partner(A, FEB, role="03")],
        codigos=CODES,
    )


def test_duplicate_key_conflicts(check):
    check(
        [(JAN, A, 3, 2, "natureza_juridica,cod_porte")],
        empresas=[
            *[
                company(A),
                company(A),
                company(A, form=None, size="01"),
                company(A, name=None),
            ],
            *[
                company(B),
                company(B, name=" alfa ", capital="10.0"),
                company(B, FEB, "BETA"),
            ],
        ],
    )


def test_referential_gaps(check):
    check(
        [(MAR, A, "no_partner", 2, JAN), (JAN, B, "no_company", 1, None)],
        empresas=[
            company(A),
            *[company(A, MAR)] * 2,
            company(B, name=None),
            company("1"),
        ],
        socios=[partner(A), partner(B), partner(None)],
    )


def test_mask_collision_audit(check):
    check(
        [(JAN, A, 2, "ANA", "***999999**", 2, 3, True), (JAN, B, 2, *ANA, 2, 2, False)],
        socios=[
            *(
                partner(A, document=document)
                for document in (NINES, NINES, "12345999999")
            ),
            *[partner(B), partner(B, name="ana", document="22222123456")],
            *[partner(C), partner(C, document="***123456**")],
        ],
    )


def test_change_hash_blind_spots(check):
    check(
        [(MAR, A, JAN, "natureza_juridica,qualificacao_responsavel")],
        empresas=[
            *[company(A, form="49", role=None), company(A, MAR, form=None, role="049")],
            *[company(B), company(B, FEB), company(B, MAR, form=None)],
        ],
    )


def test_snapshot_completeness(check):
    keys_by_month = {JAN: (A, B, C, "bad"), FEB: (A, A, D), MAR: (A, B, D)}
    check(
        [
            ("empresas", JAN, 3, 0, 0, 0, None),
            ("empresas", FEB, 2, 1, 2, 1, 2 / 3),
            ("empresas", MAR, 3, 1, 0, 0, 0.0),
        ],
        empresas=[
            company(key, month) for month, keys in keys_by_month.items() for key in keys
        ],
    )


def test_foreign_flag_audit(check):
    check(
        [(JAN, B, 1, 0, 0), (JAN, C, 0, 1, 0), (JAN, D, 0, 0, 1)],
        socios=[
            *[partner(A, document=NINES, kind="3"), partner(B, document=NINES)],
            *[partner(C, kind="3"), partner(D, document="***999999**")],
        ],
    )


def test_audit_sample_by_size(check):
    keys = [f"{n:08d}" for n in range(101)]
    first_key, second_key, *_ = sorted(
        keys, key=lambda key: hashlib.sha256(key.encode()).hexdigest()
    )
    check(
        [
            (first_key, "ALFA", "03", 1, 101, 50.5),
            (second_key, "ALFA", "03", 2, 101, 50.5),
            (A, "ALFA", "99", 1, 1, 1.0),
        ],
        empresas_historico=[
            *map(version, keys),
            version(A, size="99"),
            version(B, end="2024-02-01"),
        ],
    )


def test_companies_monthly_stock(check):
    check(
        [
            ("2024-01", "03", 2, 2, 15.0),
            ("2024-02", "03", 1, 0, 10.0),
            ("2024-03", "05", 1, 0, None),
        ],
        empresas_historico=[
            version(A, "2024-01-31T23:59:59.999999", "2024-03-01"),
            version(A, "2024-03-01", capital=None, size="05"),
            version(B, "2024-01-05", "2024-02-29T23:59:59.999999", capital=5.0),
        ],
    )


def test_size_transition_matrix(check):
    monthly_sizes = enumerate(["01", "03", "01", "03", "03"], start=1)
    check(
        [
            (2024, "01", "03", 2, 1, 2 / 3),
            (2024, "01", "99", 1, 1, 1 / 3),
            (2024, "03", "01", 1, 1, 1.0),
        ],
        empresas_historico=[
            *(
                version(A, f"2024-0{month}-01", size=size)
                for month, size in monthly_sizes
            ),
            *[version(B, "2023-05-01", size="01"), version(B, "2024-01-01", size="99")],
        ],
    )


def test_top_capital_increases(check):
    monthly_capital = enumerate([10.0, 15.0, None, 900.0, 20.0, 50.0], start=1)
    check(
        [
            (2024, 1, B, "ALFA", at("2024-06-01"), 20.0, 50.0, 30.0),
            (2024, 2, A, "NOVA", at("2024-09-01"), 0.0, 5.0, 5.0),
            (2024, 3, B, "ALFA", at("2024-02-01"), 10.0, 15.0, 5.0),
        ],
        empresas_historico=[
            *(
                version(B, f"2024-0{month}-01", capital=amount)
                for month, amount in monthly_capital
            ),
            version(A, "2023-01-01", capital=0.0),
            version(A, "2024-09-01", name="NOVA", capital=5.0),
        ],
    )


def test_partner_tenure_spells(check):
    check(
        [
            (A, 2, *ANA, JAN, JAN, 1, False),
            (A, 2, *ANA, MAR, "2025-07", 2, True),
            (A, 2, "NAO INFORMADO", None, FEB, MAR, 2, False),
        ],
        socios=[
            *[partner(A), partner(A, MAR), partner(A, "2025-07", role="05")],
            *[partner(A, FEB, None, None), partner(A, MAR, None, None)],
        ],
    )


def test_partner_portfolios(check):
    check(
        [(JAN, *ANA, 3, 2, 2, 10.0)],
        socios=[
            *[partner(A), partner(A), partner(B), partner(C), partner(D, FEB)],
            *[partner(C, name=None), partner(D, name=None)],
        ],
        empresas=[company(A), company(B, capital="1,5"), company(C, FEB)],
    )


def test_shared_partner_pairs(check):
    check(
        [(JAN, A, B, 2, 1.0), (JAN, A, C, 1, 1 / 3), (JAN, B, C, 1, 1 / 3)],
        socios=[
            *(partner(key, JAN, *person) for key in (A, B) for person in (ANA, RUI)),
            *[
                partner(C),
                partner(C, name="EVA"),
                partner(D, kind="1"),
                partner(D, FEB),
            ],
        ],
    )


def test_landing_file_discovery(check):
    entity_by_path = {
        "a/b/K.EMPRE_SOCIO.CSV": "empresas",
        "SOCIOCSV": "socios",
        "X.EMPRECSV.tmp": None,
        "EMPRE/x.empre.CSV": None,
    }
    check(
        [
            (path, path.split("/")[-1], entity, 3, "2025-06-01")
            for path, entity in entity_by_path.items()
        ],
        arquivos_csv=[
            file(n, path, content=b"\xe9;\n") for n, path in enumerate(entity_by_path)
        ],
    )


def test_landing_manifest_reconcile(check):
    manifest = {
        "arquivos": {"E.zip": {"csvs_extraidos": ["in/A.CSV", "B.CSV", "B.CSV", None]}}
    }
    check(
        [
            (1, "in/A.CSV", 1, "present"),
            (1, "B.CSV", None, "missing"),
            (1, None, 2, "unlisted"),
            (2, None, 3, "unlisted"),
        ],
        manifestos=[(1, json.dumps(manifest))],
        arquivos_csv=[
            file(1, "lot/in/A.CSV"),
            file(2, "lot/AB.CSV"),
            file(3, "lot/B.CSV", 2),
        ],
    )


def test_manifest_archive_listing(check):
    archives = {
        "E.zip": {
            "versao_dados": "2025-01-09",
            "tamanho_mb": 2,
            "csvs_extraidos": ["É", "É"],
        },
        "S.zip": {"erro": "timeout"},
    }
    manifest = json.dumps(
        {"data_referencia": JAN, "status": "falha", "arquivos": archives}
    )
    check(
        [
            *[(1, True, JAN, "falha", None, "E.zip", "2025-01-09", 2.0, None, "É")] * 2,
            (1, True, JAN, "falha", None, "S.zip", None, None, "timeout", None),
            (2, True, *[None] * 8),
            (3, False, *[None] * 8),
        ],
        # The third manifest is deliberately truncated to produce invalid JSON.
        manifestos=[(1, manifest), (2, "{}"), (3, manifest[:-1])],
    )
