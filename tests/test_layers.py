"""End-to-end CLI tests for the lake layers, including reruns and failure handling.

All companies, people and document numbers are synthetic.
"""

import json
import os
import re
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pytest

from firmlake.cli import main
from firmlake.plans import silver
from firmlake.schemas import COMPANIES, GOLD_TABLE, LOADED_AT, MONTH, PARTNERS
from firmlake.session import session_settings
from tests.helpers import assert_same_rows, at, make_df, collect_tuples, make_zip

ALFA = '"00000001";"Açaí Ltda";"2062";"49";"1000,50";"03"\n'
BETA = '"00000002";"Beta";"2062";"49";"5";"03"\n'
EMPTY_NAME_LINE = '"00000003";"";"2062";"49";"5";"03"\n'
ANA = '"00000001";"2";"Ana";"11111123456";"49"\n'
BO = '"00000001";"3";"Bo";"99999999999";"49"\n'
CY = '"00000002";"2";"Cy";"22222654321";"49"\n'


@pytest.fixture
def downloads(tmp_path):
    return tmp_path / "downloads"


@pytest.fixture
def deliver(downloads):
    def write_archives(month, delivery_number, companies=None, partners=None):
        (downloads / month).mkdir(parents=True, exist_ok=True)
        for dataset, file_type, content in (
            ("Empresas", "EMPRE", companies),
            ("Socios", "SOCIO", partners),
        ):
            if content is not None:
                path = downloads / month / f"{dataset}{delivery_number}.zip"
                path.write_bytes(
                    make_zip((f"in/K.{file_type}CSV", content.encode("latin-1")))
                )
                os.utime(path, (0, at(f"{month}-14T01:00").timestamp()))

    return write_archives


@pytest.fixture
def command(spark, lake, downloads):
    def run_command(name, *options):
        source_args = ["--downloads", str(downloads)] if name in ("run", "raw") else []
        return main([name, "--lake", lake.root, *source_args, *options], spark)

    return run_command


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def get_name_start_months(lake):
    versions = collect_tuples(lake.history.read().select("razao_social", "data_inicio"))
    return sorted((name, f"{start:%Y-%m}") for name, start in versions)


def test_each_layer_runs_standalone_from_upstream_output(spark, lake, deliver, command):
    deliver(
        "2025-08",
        1,
        ALFA + BETA + EMPTY_NAME_LINE + ALFA,
        ANA + BO + "1;2;Di;33333111222;49",
    )
    assert command("gold") == command("silver") == command("bronze") == 1
    source_url = "https://registry.invalid/open"
    assert (
        command(
            "raw", "--source-url", source_url, "--run-time", "2025-09-30T21:30-03:00"
        )
        == 0
    )
    assert command("bronze", "--run-time", "2025-10-01") == 0
    assert command("silver") == command("gold") == 0

    lineage_df = lake.bronze(COMPANIES).read().select(MONTH, "versao_dados", LOADED_AT)
    assert set(collect_tuples(lineage_df)) == {
        ("2025-08", "2025-08-14", "2025-10-01T00:00:00")
    }
    quarantined_df = (
        lake.quarantine(PARTNERS).read().select("documento_socio", "reasons")
    )
    assert collect_tuples(quarantined_df) == [("***111222**", "cnpj_length")]
    expected_metrics = [
        ("empresas", "2025-08", 4, 1, 1, 2, 0, 2),
        ("socios", "2025-08", 3, 1, 0, 2, None, None),
    ]
    assert_same_rows(lake.silver_runs.read(), expected_metrics)
    assert collect_tuples(lake.gold.read()) == [("00000001", 2, True, True)]
    assert spark.sql("SELECT * FROM empresas JOIN socios USING (cnpj)").count() == 2

    manifest = json.loads(
        (local(lake.landing) / "2025-08/entrega-1/metadata.json").read_text()
    )
    assert (manifest["status"], manifest["id_versao"]) == (
        "sucesso",
        "2025-08_v20250814",
    )
    assert manifest["data_execucao"] == "2025-10-01T00:30:00"
    assert manifest["arquivos"]["Socios1.zip"] == {
        "url": "https://registry.invalid/open/2025-08/Socios1.zip",
        "versao_dados": "2025-08-14",
        "data_download": "2025-08-14T01:00:00.000Z",
        "tamanho_mb": 0.0,
        "csvs_extraidos": ["in/K.SOCIOCSV"],
    }


def test_missing_download_dir_is_reported_without_writing(lake, command, caplog):
    assert command("run") == 1
    assert "no folder named YYYY-MM" in caplog.text and not local(lake.root).exists()


def test_corrupt_archive_leaves_no_partial_files_and_fails_delivery(
    lake, downloads, deliver, command
):
    deliver("2025-08", 1, ALFA)
    uncompressed_zip = make_zip(
        ("A.SOCIOCSV", b"sound"), ("B.SOCIOCSV", b"intact"), method=0
    )
    (downloads / "2025-08/Socios1.zip").write_bytes(
        uncompressed_zip.replace(b"intact", b"broken")
    )
    assert command("run") == 1
    landed_files = {
        p.name: p.read_bytes() for p in local(lake.landing).rglob("*") if p.is_file()
    }
    manifest = json.loads(landed_files.pop("metadata.json"))
    assert landed_files == {"K.EMPRECSV": ALFA.encode("latin-1")}
    assert (
        manifest["status"] == "falha"
        and "CRC" in manifest["arquivos"]["Socios1.zip"]["erro"]
    )
    assert lake.deliveries.read().first()["cause"].startswith("Socios1.zip: ")
    assert not lake.history.table.exists() and not lake.gold.exists()

    deliver("2025-08", 1, partners=ANA)
    assert command("run") == 0
    assert collect_tuples(lake.gold.read()) == [("00000001", 1, False, False)]


def test_reruns_ingest_new_months_and_late_archives(lake, deliver, command):
    def get_table_versions():
        tables = lake.archives, lake.bronze(PARTNERS), lake.history.table, lake.partners
        return [table.latest().number for table in tables]

    deliver("2025-08", 1, ALFA, ANA + BO)
    assert command("run") == 0
    deliver("2025-09", 1, BETA, ANA + CY)
    assert command("run") == 0
    versions_before = get_table_versions()
    assert command("run") == 0 and get_table_versions() == versions_before
    assert get_name_start_months(lake) == [
        ("AÇAÍ LTDA", "2025-08"),
        ("BETA", "2025-09"),
    ]
    assert collect_tuples(lake.gold.read("2025-08")) == [("00000001", 2, True, True)]

    csv_mtimes = {
        path: path.stat().st_mtime_ns for path in local(lake.landing).rglob("*CSV")
    }
    deliver("2025-08", 2, BETA, BO)
    assert command("run") == 0
    assert {path: path.stat().st_mtime_ns for path in csv_mtimes} == csv_mtimes
    assert get_name_start_months(lake) == [
        ("AÇAÍ LTDA", "2025-08"),
        ("BETA", "2025-08"),
    ]
    assert lake.bronze(COMPANIES).read().count() == 3
    expected_gold = [("00000001", 1, False, False), ("00000002", 1, False, False)]
    assert_same_rows(lake.gold.read(), expected_gold)


def test_late_archive_preserves_repairs_and_never_exposes_partial_history(
    spark, lake, tmp_path, deliver, command
):
    start_dates = {"GAMA": at("2022-01-01"), "DELTA": at("2023-01-01")}
    overlapping_rows = [
        ("00000009", name, 1, 1, 1.0, "01", start_dates[name], None, True)
        for name in start_dates
    ]
    make_df(spark, "empresas_historico", overlapping_rows).write.parquet(
        str(tmp_path / "export")
    )
    deliver("2025-08", 1, ALFA, ANA)
    deliver("2025-09", 1, BETA, ANA + CY)
    assert command("import-history", str(tmp_path / "export")) == 0
    assert command("run") == command("repair-history") == 0
    history_before = collect_tuples(lake.history.read())
    partners_before = collect_tuples(lake.partners.read())

    deliver("2025-08", 2, BETA, BO)
    assert command("raw") == command("bronze") == 0
    for _ in islice(silver.SilverLayer(lake).steps(), 2):
        assert_same_rows(lake.history.read(), history_before)
        assert_same_rows(lake.partners.read(), partners_before)
    assert command("run") == 0
    assert ("BETA", "2025-08") in get_name_start_months(lake)
    assert lake.history.read().filter("ativo AND cnpj = '00000009'").count() == 1


def test_strict_run_skips_incomplete_month_and_fails(lake, downloads, deliver, command):
    deliver("2025-08", 1, ALFA, ANA)
    deliver("2025-09", 1, BETA, CY)
    (downloads / "2025-09/Empresas2.zip").write_bytes(b"")
    assert command("raw", "--strict") == command("run", "--strict") == 1
    assert get_name_start_months(lake) == [("AÇAÍ LTDA", "2025-08")]
    assert lake.gold.current().label == "2025-08"

    assert command("run") == 0
    assert lake.gold.current().label == "2025-09"


def test_silver_is_rebuilt_when_its_rules_change(lake, deliver, command):
    deliver("2025-08", 1, ALFA, ANA)
    deliver("2025-09", 1, ALFA, ANA)
    assert command("run", "--unmasked") == 0
    unmasked_version = lake.partners.latest()
    history_version = lake.history.table.latest()

    assert command("silver") == 0
    assert lake.history.table.latest() == history_version
    version_dfs = map(lake.partners.read_version, lake.partners.versions())
    assert {df.first().documento_socio for df in version_dfs} == {"***123456**"}
    assert (
        f"{lake.partners.path}/{unmasked_version.folders[0]}"
        in lake.partners.unused_folders(99)
    )

    masked_version = lake.partners.latest()
    assert command("silver", "--decimal-comma", "--exact-capital") == 0
    assert [str(row.capital_social) for row in lake.history.read().collect()] == [
        "1000.50"
    ]
    assert lake.partners.latest() == masked_version


def test_month_is_removed_when_its_only_delivery_becomes_invalid(
    lake, downloads, deliver, command
):
    deliver("2025-08", 1, ALFA, ANA + BO)
    deliver("2025-09", 1, BETA, CY)
    assert command("run") == 0
    (downloads / "2025-09/Extra1.zip").write_bytes(b"")
    assert command("run") == 0
    assert get_name_start_months(lake) == [("AÇAÍ LTDA", "2025-08")]
    assert collect_tuples(lake.gold.read()) == [("00000001", 2, True, True)]


def test_first_month_is_removed_when_it_becomes_invalid(
    lake, downloads, deliver, command
):
    deliver("2025-08", 1, ALFA, ANA)
    deliver("2025-09", 1, BETA, CY)
    assert command("run") == 0
    (downloads / "2025-08/Extra1.zip").write_bytes(b"")
    assert command("run") == 0
    assert get_name_start_months(lake) == [("BETA", "2025-09")]


def test_cli_options_propagate_to_every_layer(lake, deliver, command):
    deliver("2025-08", 1, ALFA.replace("Açaí Ltda", 'Two ""A""\nlines'), ANA)
    options = "--standard-quoting --decimal-comma --exact-capital --unmasked"
    assert command("run", *options.split(), "--target-partners-above", "0") == 0
    company = lake.history.read().first()
    assert (company.razao_social, str(company.capital_social)) == (
        'TWO "A"\nLINES',
        "1000.50",
    )
    assert lake.partners.read().first().documento_socio == "11111123456"
    assert lake.gold.read().first().doc_alvo


def test_flat_landing_dir_requires_both_datasets(lake, tmp_path, command):
    landing_dir = tmp_path / "flat"
    landing_dir.mkdir()
    (landing_dir / "metadata.json").write_text(
        '{"data_referencia": "2025-06", "versao_dados": "v"}'
    )
    (landing_dir / "K.EMPRECSV").write_text(BETA)
    (landing_dir / "K.SOCIOCSV").write_text("\n")
    assert command("bronze", "--landing", str(landing_dir)) == 1
    assert not local(lake.root).exists()

    (landing_dir / "K.SOCIOCSV").write_text(CY)
    assert [command("bronze", "--landing", str(landing_dir)) for _ in range(2)] == [
        0,
        0,
    ]
    bronze_df = (
        lake.bronze(PARTNERS)
        .read()
        .select("nome_socio", "data_referencia", "versao_dados")
    )
    assert collect_tuples(bronze_df) == [("Cy", "2025-06", "v")]


def test_loading_older_landing_dir_does_not_truncate_history(lake, tmp_path, command):
    def load_month(month, companies):
        landing_dir = tmp_path / month
        landing_dir.mkdir()
        (landing_dir / "metadata.json").write_text(json.dumps({MONTH: month}))
        (landing_dir / "K.EMPRECSV").write_text(companies)
        (landing_dir / "K.SOCIOCSV").write_text(CY)
        assert command("bronze", "--landing", str(landing_dir)) == 0
        return command("silver")

    assert (
        load_month("2025-06", BETA)
        == load_month("2025-07", BETA.replace("Beta", "Gama"))
        == 0
    )
    assert load_month("2025-05", BETA) == 1
    assert get_name_start_months(lake) == [("BETA", "2025-06"), ("GAMA", "2025-07")]


def test_malformed_manifest_does_not_truncate_bronze(lake, tmp_path, command):
    landing_dir = tmp_path / "flat"
    landing_dir.mkdir()
    (landing_dir / "K.EMPRECSV").write_text(BETA)
    (landing_dir / "K.SOCIOCSV").write_text(CY)
    assert command("bronze", "--landing", str(landing_dir)) == 0
    # The manifest JSON is intentionally truncated.
    (landing_dir / "metadata.json").write_text('{"data_referencia": "20')
    assert command("bronze", "--landing", str(landing_dir)) == 1
    assert lake.bronze(COMPANIES).read().count() == 1


def test_large_manifest_is_written_across_arrow_batches(
    spark, lake, downloads, deliver, command
):
    deliver("2025-08", 1, ALFA, ANA)
    deliver("2025-08", 2, BETA, CY)
    extra_archives = [f"Part{letter}1.zip" for letter in "abcdefg"]
    for name in extra_archives:
        (downloads / "2025-08" / name).write_bytes(make_zip((f"{name}.txt", b"")))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert command("raw") == 0
    manifest_paths = sorted(local(lake.landing).rglob("metadata.json"))
    archive_names = [
        list(json.loads(path.read_text())["arquivos"]) for path in manifest_paths
    ]
    assert archive_names == [
        ["Empresas1.zip", *extra_archives, "Socios1.zip"],
        ["Empresas2.zip", "Socios2.zip"],
    ]


def test_history_maintenance_commands(lake, command, odd_dir):
    assert command("import-history", f"{odd_dir}/empresas_historico.parquet") == 0
    assert command("repair-history") == command("roll-back", "2023-01-01") == 0
    assert command("compact") == command("cluster") == 0
    assert {row[6].year for row in collect_tuples(lake.history.read())} == {2022}


def test_inspection_and_query_commands(spark, tmp_path, deliver, command, capsys):
    def capture_stdout(*args):
        capsys.readouterr()
        assert command(*args) == 0
        return capsys.readouterr().out

    assert command("sql", "SELECT * FROM socios") == 1
    deliver("2025-08", 1, ALFA, ANA + BO)
    assert command("run") == 0
    deliver("2025-09", 1, ALFA.replace("Açaí", "Alfa"), ANA)
    assert command("run") == 0

    assert re.search(
        r"gold/df_resultado_final +version 2 +2025-09", capture_stdout("status")
    )
    assert re.search(
        "(?s)AÇAÍ LTDA.*false.*ALFA LTDA.*true", capture_stdout("company", "00000001")
    )
    assert re.search(
        r"2025-09\|00000001\| +0\| +1\|", capture_stdout("report", "partner_turnover")
    )
    assert re.search(
        r"AÇAÍ LTDA\| +ALFA LTDA", capture_stdout("report", "history_change_log")
    )
    statement = (
        f"SELECT razao_social, qtde_socios FROM {GOLD_TABLE} JOIN empresas USING (cnpj)"
    )
    output_path = str(tmp_path / "answer")
    capture_stdout(
        "sql",
        f"{statement} WHERE ativo",
        "--gold-month",
        "2025-08",
        "--output",
        output_path,
    )
    assert collect_tuples(spark.read.parquet(output_path)) == [("ALFA LTDA", 2)]
    assert f"{GOLD_TABLE}/batch=00000001-" in capture_stdout(
        "unused", "--keep-versions", "1"
    )
    unused_at_full_retention = capture_stdout(
        "unused", "--keep-versions", "10"
    ).splitlines()
    assert not [
        file
        for folder in unused_at_full_retention
        for file in local(folder).rglob("*.parquet")
    ]
