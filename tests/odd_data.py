"""Generate a small dataset in which nearly every row is an edge case.

All names, keys and document numbers are synthetic. Some archives, files and manifests are
intentionally corrupt.
"""

import json
import random
import zipfile
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from firmlake.sources.tables import TABLES, table_path
from tests.helpers import at, make_zip

KEYS = [f"{n:08d}" for n in range(1, 25)] + [
    "ABCDEFGH",
    "1234567 ",
    "ÇÃO😀5678",
    "99999999",
]
BAD_KEYS = [
    *[None, "", "1", "7", "N/D"],
    *["00.000.003", " 00000004", "00000005/0001", "123456789", "88"],
]
MONTHS = ["2024-12", "2025-01", "2025-03", "2025-04"]

COMPANY_NAMES = [
    *[
        "Alfa Ltda",
        " ALFA LTDA ",
        "ALFA LTDA\t",
        "alfa ltda.",
        "Straße & Açaí",
        "A",
        "A||1",
    ],
    *[
        "",
        "  ",
        "ZÉ 00000000191",
        "ZÉ 000.000.001-91 E 000000001912",
        "LONGA " * 300,
        None,
    ],
]
CODES = [
    *["1", "1", "1", " 1 ", "+1", "1.9", "-3", "07", "2062"],
    *["abc", "", "99999999999", None, None],
]
SHARE_CAPITAL_VALUES = [
    *[
        "1",
        "1.0",
        "1.0",
        " 1e3 ",
        "1000",
        "1000,50",
        "1.250.000,005",
        "16777217",
        "-0.0",
        "-2.675",
    ],
    *[".5", "9e11", "1e17", "NaN", "1d", "R$ 10", "", None],
]
COMPANY_SIZE_CODES = ["03", "03", "03", "01", "05", "3", "03 ", "", None]

PERSON_NAMES = [
    *["Ana Melo", "ANA MELO ", "ANA MELLO", "ANNA MELLOS", "NAA MELO", "ÁNA MÉLÓ"],
    *["RUI", "R", "😀UI", "nao informado", " ", None],
]
DOCUMENT_NUMBERS = [
    *["11111123456", "22222123456", "***123456**", "111.111.234-56", "33333654321"],
    *["1234", "", None],
    *[
        "99999999999",
        "99999999999999",
        "00000999999",
        "9A999999",
        "***999999**",
        "999",
        "999\n",
    ],
]

CSV_LINE_TEMPLATES = [
    '"{key}";"Açaí Ltda";"2062";"49";"1000,50";"03"',
    '"{key}";"Beta";"2062";"49";"10.5";"03";"UNIÃO"',
    '"{key}";"2";"Ana Melo";"11111123456";"49"',
    '"{key}";"3";"Bo";"99999999999";"49";"2020-01-01"',
    '"{key}";"";;" 10 ";"";',
    '"{key}";"semi;colon";"1"',
    '{key};"says ""hi"" twice";1;2;3;01',
    '"{key}";"two\nlines";1;2;3;01',
    '"{key}";"two\r\nlines";1;2;3;01',
    '{key};12" disc;1;2;3;01',
    "{key};a;b;c;d;e;f;g;h",
    "cnpj;razao_social",
    ";;;;;;",
    "",
    " \t",
]


def write_edge_case_tables(folder, seed: int) -> None:
    rng = random.Random(seed)
    write_tables(
        folder,
        empresas=_companies(rng),
        socios=_generate_partners(rng),
        empresas_historico=(history := _history(rng)),
        consultas=_generate_requests(rng, history),
        codigos=[
            ("natureza", "1", "one"),
            ("natureza", "2062", None),
            ("qualificacao", "01", "first"),
            ("qualificacao", "07", "seventh"),
            ("qualificacao", "-3", "negative"),
            ("qualificacao", "20", "not 2062"),
            ("porte", "03", "small"),
            ("tipo_socio", "2", "person"),
        ],
        arquivos_csv=_generate_files(rng),
        manifestos=_generate_manifests(),
        arquivos_zip=(archives := _generate_archives(rng)),
        reenvios_zip=_generate_refetches(rng, archives),
    )


def write_tables(folder, **tables: list[tuple]) -> None:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "boolean": pa.bool_(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    for name, columns in TABLES.items():
        fields = [column.split() for column in columns.split(",")]
        schema = pa.schema(
            [(column, arrow_types.get(dtype, dtype)) for column, dtype in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )


def _generate_provenance(rng: random.Random, month: str) -> tuple:
    delay = timedelta(
        days=rng.choice([0, 0, 0, 1, 1, 2, 31, 70]),
        hours=rng.choice([0, 6]),
        microseconds=rng.choice([-1, 0, 0, 1]),
    )
    return month, rng.choice([None, f"{month}-09"]), at(f"{month}-01") + delay


def _companies(rng: random.Random) -> list[tuple]:
    choices = [COMPANY_NAMES, CODES, CODES, SHARE_CAPITAL_VALUES, COMPANY_SIZE_CODES]
    rows = []
    for key in KEYS[2:] + BAD_KEYS:
        values = [rng.choice(options) for options in choices]
        for month in MONTHS:
            for _ in range(rng.choice([0, 1, 1, 1, 3])):
                if rng.random() < 0.3:
                    field_index = rng.randrange(len(choices))
                    values[field_index] = rng.choice(choices[field_index])
                elif rng.random() < 0.4:
                    values[1], values[2] = values[2], values[1]
                rows += [
                    (key, *values, *_generate_provenance(rng, month))
                ] * rng.choice([1, 1, 2])
    unchanged_values = ("Alfa Ltda", "1", None, "1", "03")
    return rows + [
        (KEYS[0], *unchanged_values, *_generate_provenance(rng, month))
        for month in MONTHS[1:]
    ]


def _generate_partners(rng: random.Random) -> list[tuple]:
    rows = []
    for key in KEYS[:20] * 5 + KEYS[22:] * 2 + BAD_KEYS + KEYS[:1] * 60:
        if rng.random() < 0.3 and key != KEYS[0]:
            partner = (
                rng.choice(["1"] * 6 + [" 1"]),
                "HOLDING",
                f"{rng.choice(KEYS)}000191",
            )
        else:
            partner_type = rng.choice(["2"] * 6 + ["2.0", "3", "PF", None])
            partner = (
                partner_type,
                rng.choice(PERSON_NAMES),
                rng.choice(DOCUMENT_NUMBERS),
            )
        for month in [*MONTHS[1:], "2025-05"]:
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                role = rng.choice(["01", "01", "49", None])
                rows.append((key, *partner, role, *_generate_provenance(rng, month)))
    # A month with no valid rows still counts as a snapshot.
    return [
        *rows,
        ("1", "2", "RUI", "1234", "01", *_generate_provenance(rng, "2025-02")),
    ]


def _history(rng: random.Random) -> list[tuple]:
    days = [
        "2022-06-01",
        "2023-02-01",
        "2023-11-15",
        "2024-01-01",
        "2024-02-01",
        "2024-06-30",
    ]
    timestamps = [
        at(day) + timedelta(microseconds=offset)
        for day in days
        for offset in (-1, 0, 1)
    ]
    choices = [
        [name.strip(" ").upper() for name in COMPANY_NAMES if name is not None],
        [1, 2062, None],
        [1, 7, -3, 2062, None],
        [0.0, 1.0, 1000.0, 9e11, -5.5, None],
        ["03", "03", "01", "05", "99", ""],
    ]
    rows = [
        (KEYS[0], "ALFA LTDA", None, 1, 1.0, "03", timestamps[0], None, True),
        (KEYS[0], "BETA LTDA", None, 1, 1.0, "03", timestamps[1], None, True),
    ]
    for key in KEYS[1:18] + KEYS[21:]:
        values = [rng.choice(options) for options in choices]
        for start in sorted(rng.sample(timestamps, rng.choice([1, 1, 2, 4, 9]))):
            field_index = rng.randrange(len(choices))
            values[field_index] = rng.choice(choices[field_index])
            end = rng.choice([None, rng.choice(timestamps)])
            rows.append(
                (key, *values, start, end, (end is None) == (rng.random() < 0.9))
            )
    return rows


def _generate_requests(rng: random.Random, history: list[tuple]) -> list[tuple]:
    as_of_times = [None, at("1960-01-01"), *(row[6] for row in history)]
    rows = [
        (
            request_id,
            rng.choice(KEYS + BAD_KEYS[:3]),
            rng.choice(as_of_times),
            received_at,
        )
        for request_id in range(300)
        for received_at in _generate_provenance(rng, "2025-02")[2:]
    ]
    return rows + rows[::7]


def _generate_file_content(
    rng: random.Random, templates: list[str] = CSV_LINE_TEMPLATES
) -> bytes:
    line_ending = rng.choice(["\n", "\r\n"])
    lines = (rng.choice(templates).format(key=rng.choice(KEYS[:12])) for _ in range(25))
    return (line_ending.join(lines) + rng.choice(["", line_ending])).encode("latin-1")


def _generate_files(rng: random.Random) -> list[tuple]:
    files = [
        (delivery, f"raw/lote{delivery}/{name}", _generate_file_content(rng))
        for delivery in range(1, 11)
        for name in ("X.EMPRECSV", "X.SOCIOCSV")
    ]
    files += [
        (1, "raw/lote1/_more/.Y 1:[é]%41.EMPRE.CSV", _generate_file_content(rng)),
        (1, "raw/lote1/X.EMPRECSV.tmp", _generate_file_content(rng)),
        (1, "raw/lote1/EMPRE/x.empre.CSV", _generate_file_content(rng)),
        (2, "../../EMPRE_SOCIO.CSV", _generate_file_content(rng)),
        (
            2,
            "raw/lote2/deeper/X.EMPRECSV",
            _generate_file_content(
                rng, CSV_LINE_TEMPLATES[:2] + CSV_LINE_TEMPLATES[1:2] * 3
            ),
        ),
        (11, "EMPRECSV", b"00000001;a;1;2;3;01;x\n00000002;b;1;2;3;01"),
        (
            11,
            "marked/EMPRECSV",
            b"\xef\xbb\xbf00000001;a;1;2;3;01\n\x1a\n\xef\xbb\xbf\n\x0c\n",
        ),
        (11, "marked/SOCIOCSV", b"\xef\xbb\xbf\r\n00000001;2;A;1;1\r\n\x1a"),
        (12, "/raw/lote12/X.EMPRECSV", b""),
        (12, "raw/lote12/X.SOCIOCSV", b"00000001;2;A;1;1\r00000002;2;B;2;1\r\r"),
    ]
    return [
        (
            file_id,
            delivery,
            path,
            at("2025-06-01") + timedelta(hours=5 * file_id),
            content,
        )
        for file_id, (delivery, path, content) in enumerate(files)
    ]


def _generate_manifests() -> list[tuple]:
    csv_paths = [
        "X.EMPRECSV",
        "X.EMPRECSV",
        "deeper/X.EMPRECSV",
        "gone.CSV",
        "SOCIOCSV",
        None,
    ]
    valid_json = json.dumps(
        {
            "data_referencia": "2025-06",
            "versao_dados": "2025-06-14",
            "id_versao": "2025-06_v20250614",
            "status": "sucesso",
            "unknown": [1, {"a": 2}],
            "arquivos": {
                "E.zip": {
                    "versao_dados": "2025-06-13",
                    "tamanho_mb": 2,
                    "csvs_extraidos": csv_paths,
                },
                "S.zip": {"tamanho_mb": 0.25, "csvs_extraidos": []},
            },
        },
        indent=2,
    )
    error_manifest = {
        "data_referencia": "2025-07",
        "arquivos": {"É.zip": {"erro": 'após "300" s\n'}},
    }
    texts = [
        valid_json,
        f"\n {valid_json}\n",
        json.dumps(error_manifest),
        "{}",
        valid_json[:-9],
        f"{valid_json} x",
        "[{}]",
        "",
    ]
    extra_rows = [(11, '{"data_referencia": ""}'), (99, valid_json)]
    return [*enumerate([*texts, "{'status': 'sucesso'}"], start=1), *extra_rows]


def _generate_archives(rng: random.Random) -> list[tuple]:
    def zip_companies() -> bytes:
        return make_zip(
            ("X.EMPRECSV", _generate_file_content(rng)), ("LEIAME.txt", b"companies")
        )

    def zip_partners() -> bytes:
        return make_zip(
            ("a/", b""),
            ("a/X.SOCIO.CSV", _generate_file_content(rng)),
            ("LEIAME.txt", b"partners"),
        )

    uncompressed_zip = make_zip(
        ("X.SOCIOCSV", b"1;2\n"), ("Y.SOCIOCSV", b"payload"), method=zipfile.ZIP_STORED
    )
    non_csv_names = [
        "ç" * 45 + ".txt",
        "n" * 300,
        "doc",
        "doc/a.txt",
        "d/" * 3000 + "e",
    ]
    edge_case_names_zip = make_zip(
        *((name, b"x") for name in non_csv_names),
        (
            "ç" * 150 + "EMPRE" + "ã" * 150 + ".CSV",
            b"\xef\xbb\xbf00000020;Longa;1;2;3;03\n\x1a",
        ),
    )
    deliveries = {
        ("2025-07", 1): [zip_companies(), zip_partners()],
        ("2025-07", 2): [
            make_zip(("../_É.EMPRE_SOCIO.CSV", _generate_file_content(rng))),
            zip_partners(),
            make_zip(),
        ],
        ("2025-07", 3): [
            zip_companies(),
            uncompressed_zip.replace(b"payload", b"PAYLOAD"),
            zip_partners(),
        ],
        ("2025-08", 1): [zip_companies(), zip_partners(), edge_case_names_zip],
        ("2025-08", 4): [b"", zip_partners()],
        ("2025-08", 5): [zip_companies()[:-30], b"<html>not found</html>"],
        ("2025-09", 6): [zip_companies(), zip_partners()],
        ("2025-09", 7): [
            zip_companies(),
            make_zip(("X.SOCIOCSV", b" \r\n"), ("empty", b"")),
        ],
        ("2025-10", 8): [zip_companies()],
    }
    headers = ["Sun, 14 Sep 2025 23:05:11 GMT"] * 3 + [
        "Mon, 31 Feb 2025 01:00:00 GMT",
        "0",
        None,
    ]
    contents = [
        (delivery, month, name, content)
        for (month, delivery), archives in deliveries.items()
        for name, content in zip(
            ["Empresas1.zip", "Socios1.zip", "Socios1.zip"], archives
        )
    ]
    # Two late-arriving archives are downloaded after their reference month.
    arrival_months = {3: "2025-08", 9: "2025-10"}
    return [
        (archive_id, delivery, month, name, rng.choice(headers), downloaded_at, content)
        for archive_id, (delivery, month, name, content) in enumerate(contents)
        for downloaded_at in [at(f"{arrival_months.get(archive_id, month)}-20T01:00")]
    ]


def _generate_refetches(rng: random.Random, archives: list[tuple]) -> list[tuple]:
    def make_archive(entity_tag: str) -> bytes:
        return make_zip((f"N.{entity_tag}CSV", _generate_file_content(rng)))

    # Index of an archive in the target delivery, whether the attempt replaces it, day, content.
    attempts = [
        (0, True, 2, make_archive("EMPRE")),
        (0, True, 1, make_archive("EMPRE")),
        (6, True, 1, make_archive("SOCIO")),
        (6, True, 1, make_archive("SOCIO")),
        (6, True, 2, b""),
        (11, True, 1, make_archive("EMPRE")),
        (13, True, 1, b"<html>not found</html>"),
        (18, False, 1, make_archive("SOCIO")),
        (18, False, 1, make_archive("SOCIO")),
    ]
    return [
        (
            refetch_id,
            *archives[original_id][1:4],
            None,
            fetched_at,
            content,
            original_id if replaces else None,
        )
        for refetch_id, (original_id, replaces, day, content) in enumerate(
            attempts, start=100
        )
        for fetched_at in [at(f"2025-11-0{day}")]
    ]
