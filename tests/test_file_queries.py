"""Test archive and delimited-file queries against a pure-Python reference implementation."""

import hashlib
import json
from collections import defaultdict
from datetime import datetime

import pytest

from firmlake.queries import feeds, feeds_sql, gold_sql
from firmlake.queries import common_sql as sql
from tests import brute_force as plain
from tests.helpers import assert_same_rows, run_sql, read_stored_rows, collect_tuples
from tests.odd_data import write_tables

RUN_TIME = "2025-10-01T00:00:00"


def deliveries(rows):
    """Group each archive's version and entries by (month, delivery), in processing order."""
    archives_by_delivery = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row[3], row[0]))
    for _, delivery, month, _, header, downloaded_at, content in sorted_rows:
        try:
            modified_at = datetime.strptime(header or "", "%a, %d %b %Y %H:%M:%S GMT")
        except ValueError:
            modified_at = downloaded_at
        archives_by_delivery[month, delivery].append(
            (str(modified_at.date()), plain.unzip(content))
        )
    return archives_by_delivery


def parse_entity_records(archive_entries, entity):
    return [
        plain.lenient_record(line, plain.WIDTHS[entity])
        for entries in archive_entries
        for name, content in (entries or {}).items()
        if plain.entity_of(name) == entity
        for line in plain.lines(content)
    ]


def load_manifests(data_dir):
    """Map each delivery to its parsed manifest, or to None if it isn't a JSON object."""

    def parse_manifest(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    return {
        delivery: parse_manifest(text)
        for delivery, text in read_stored_rows(data_dir, "manifestos")
    }


def stopped_at(archives):
    archive_entries = [entries for _, entries in archives]
    if None in archive_entries:
        return "raw"
    return (
        None
        if all(
            parse_entity_records(archive_entries, entity) for entity in plain.PATTERNS
        )
        else "bronze"
    )


@pytest.fixture
def punctual_run(tmp_path_factory):
    """Return a function that computes the expected history, partner and gold rows from archives."""

    def compute_expected(rows):
        folder = tmp_path_factory.mktemp("unpacked")
        bronze = {"empresas": [], "socios": []}
        for (month, _), archives in deliveries(rows).items():
            for entity, entity_rows in bronze.items():
                records = (
                    []
                    if stopped_at(archives)
                    else parse_entity_records([e for _, e in archives], entity)
                )
                entity_rows += [(*record, month, None, None) for record in records]
        write_tables(folder, **bronze)
        latest_month = max((row[-3] for row in bronze["socios"]), default=None)
        queries = (
            feeds_sql.STREAM_HISTORY_MERGE,
            sql.LATEST_PARTNERS,
            gold_sql.GOLD_TIME_TRAVEL,
        )
        history, partners, gold = (
            collect_tuples(run_sql(str(folder), query)) for query in queries
        )
        return history, partners, [row[1:] for row in gold if row[0] == latest_month]

    return compute_expected


def load_archives_with_refetches(data_dir):
    valid_refetches = [
        row
        for row in read_stored_rows(data_dir, "reenvios_zip")
        if plain.unzip(row[6]) is not None
    ]
    archives_by_id = {row[0]: row for row in read_stored_rows(data_dir, "arquivos_zip")}
    for *row, replaced_id in sorted(valid_refetches, key=lambda row: (row[5], row[0])):
        archives_by_id[row[0] if replaced_id is None else replaced_id] = row
    return list(archives_by_id.values())


def test_stream_bronze_ingest_matches_reference(spark, any_dir):
    expected = []
    for file_id, _, path, modified_at, content in read_stored_rows(
        any_dir, "arquivos_csv"
    ):
        keys = [plain.lenient_record(line, 1)[0] or "" for line in plain.lines(content)]
        if keys and (entity := plain.entity_of(path)):
            valid_count = sum(len(key) == 8 for key in keys)
            expected.append(
                (file_id, entity, str(modified_at.date()), len(keys), valid_count)
            )
    assert_same_rows(feeds.stream_bronze_ingest(spark, any_dir), expected)
