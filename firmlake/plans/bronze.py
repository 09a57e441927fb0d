"""The bronze layer: store source records as strings, partitioned by month, with provenance."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from firmlake.functions.dates import format_load_time
from firmlake.functions.filenames import entity_of
from firmlake.operators.deliveries import add_provenance
from firmlake.operators.skew import skew_join
from firmlake.plans.lake import Lake
from firmlake.plans.quarantine import RECOVERED_MONTHS, with_recovered_keys
from firmlake.plans.raw import month_folder
from firmlake.schemas import ENTITIES, LOADED_AT, MONTH, Entity
from firmlake.session import run_concurrently
from firmlake.sources.delimited import MISFIT, REGISTRY_DIALECT, Dialect, parse_line
from firmlake.sources.landing import read_extracted_records, read_records
from firmlake.storage.scratch import materialize, materialize_measured
from firmlake.storage.table import Table

# Key in a table's notes: the last upstream table version it has processed.
SOURCE_VERSION = "source_version"
# Key in a bronze table's notes: deferred months that still need to be loaded.
_HELD_BACK = "held_back"


class EmptyInputError(ValueError):
    """Raised when a load finds no records for an entity, which would empty its table."""


def run_bronze(
    lake: Lake,
    run_time: datetime,
    dialect: Dialect = REGISTRY_DIALECT,
    hold_back: Collection[str] = (),
) -> None:
    """Overwrite the partitions of months that the raw layer has extracted since the last load.

    Only complete deliveries add rows; ``EmptyInputError`` is raised if there are none. Months in
    ``hold_back`` are left unchanged and deferred until a later run no longer lists them.
    """
    source_version = lake.deliveries.latest()
    complete_deliveries = lake.deliveries.read().filter(col("stopped_at").isNull())
    provenance, metrics = materialize_measured(
        lake.archives.read()
        .select(MONTH, "entrega_id", "arquivo_id")
        .join(complete_deliveries.hint("merge"), [MONTH, "entrega_id"])
        .select("arquivo_id", MONTH, "versao_dados"),
        months=collect_set(MONTH),
    )
    if not metrics["rows"]:
        raise EmptyInputError(
            f"no delivery is complete; {lake.deliveries.path} has the causes"
        )
    load_jobs = []
    for entity in ENTITIES:
        table = lake.bronze(entity)
        previous_notes = table.latest().notes
        pending = {
            *source_version.changed_since(previous_notes.get(SOURCE_VERSION, 0)),
            *previous_notes.get(_HELD_BACK, []),
        }
        months = sorted(pending.difference(hold_back))
        if not months:
            continue
        available_months = [month for month in months if month in metrics["months"]]
        df = _read_landing_records(lake, provenance, available_months, entity, dialect)
        df = df.withColumn(LOADED_AT, lit(format_load_time(run_time)))
        if recovered_months := sorted(
            set(months).intersection(previous_notes.get(RECOVERED_MONTHS, []))
        ):
            df = with_recovered_keys(lake, materialize(df), recovered_months)
        notes = {
            SOURCE_VERSION: source_version.number,
            _HELD_BACK: sorted(pending.intersection(hold_back)),
        }
        load_jobs.append(partial(table.replace_partitions, df, months, notes=notes))
    run_concurrently(lake.spark, *load_jobs)


def _read_landing_records(
    lake: Lake,
    provenance: DataFrame,
    months: Sequence[str],
    entity: Entity,
    dialect: Dialect,
) -> DataFrame:
    """Read an entity's records for ``months``, inner joined to their archive's ``provenance``."""
    if dialect.standard_quoting:
        # Multiline records require Spark's CSV reader, which discovers files by listing folders.
        folders = [f"{lake.landing}/{month}" for month in months]
        records = read_records(lake.spark, folders, entity, dialect)
        entity_records = records.filter(entity_of(col("file_name")) == entity.name)
        return skew_join(entity_records, provenance, ["arquivo_id"])
    # Join provenance before reading the archives. Spark estimates the records' size from this small
    # archive list, so a later join might broadcast all of them.
    pending_archives = (
        lake.archives.read()
        .filter(col(MONTH).isin(months))
        .select(
            "entrega_id", "arquivo_id", "entries", month_folder(lake).alias("landing")
        )
        .join(provenance.hint("merge"), "arquivo_id")
    )
    provenance_cols = [MONTH, "versao_dados"]
    records = read_extracted_records(
        pending_archives, col("landing"), entity, dialect, keep=provenance_cols
    )
    return records.select(
        "arquivo_id", "entrega_id", "file_name", *entity.fields, *provenance_cols
    )


def load_landing_folder(
    lake: Lake,
    landing_path: str,
    manifests: DataFrame,
    run_time: datetime,
    entities: Sequence[Entity] = ENTITIES,
    dialect: Dialect = REGISTRY_DIALECT,
) -> dict[str, int]:
    """Overwrite bronze tables from externally extracted files and return row counts per entity.

    ``manifests`` holds the parsed delivery manifests. If any entity has no records,
    ``EmptyInputError`` is raised and no table is changed.
    """

    def raise_for_empty_entities(empty_entities: Sequence[Entity]) -> None:
        if empty_entities:
            names = " and ".join(entity.name for entity in empty_entities)
            raise EmptyInputError(f"no records of {names} to load from {landing_path}")

    records = {
        entity: read_records(lake.spark, landing_path, entity, dialect)
        for entity in entities
    }
    raise_for_empty_entities([entity for entity, df in records.items() if df.isEmpty()])
    manifests = materialize(
        manifests.select("entrega_id", "readable", MONTH, "versao_dados")
    )
    load_jobs = [
        partial(lake.bronze(entity).stage, add_provenance(df, manifests, run_time))
        for entity, df in records.items()
    ]
    batches = dict(zip(entities, run_concurrently(lake.spark, *load_jobs)))
    # All records may have been filtered out because of unreadable manifests.
    raise_for_empty_entities(
        [entity for entity, batch in batches.items() if not batch.rows]
    )
    for entity, batch in batches.items():
        lake.bronze(entity).replace_with(batch)
    return {entity.name: batch.rows for entity, batch in batches.items()}


def reload_month(table: Table, df: DataFrame, month: str) -> int:
    """Overwrite one month's partition with that month's rows from ``df``; return the row count."""
    return table.replace_partitions(
        df.filter(col(MONTH) == month), [month]
    ).rows_written


def load_with_schema_evolution(
    table: Table, lines: DataFrame, entity: Entity, new_field: str
) -> None:
    """Append old- and new-schema files, adding ``new_field`` as a column of the table.

    A file uses the new schema if more than half of its lines match it, so an occasional extra field
    in an old file does not misclassify it. Existing rows aren't rewritten and read it as null.
    """
    record = parse_line([*entity.fields, new_field]).alias("record")
    records = materialize(
        lines.select("arquivo_id", record)
        .select("arquivo_id", "record.*")
        .withColumn("fits", col(MISFIT).isNull())
        .drop(MISFIT)
    )
    has_new_schema = (count_if("fits") * 2 > count("*")).alias("is_wide")
    new_schema_files = materialize(
        records.groupBy("arquivo_id").agg(has_new_schema).filter("is_wide")
    )
    old_schema_rows, new_schema_rows = (
        skew_join(records.drop("fits"), new_schema_files, ["arquivo_id"], how)
        for how in ("anti", "semi")
    )
    if new_field in table.latest().columns:
        table.append(old_schema_rows.withColumn(new_field, lit(None).cast("string")))
    else:
        table.append(old_schema_rows.drop(new_field))
    table.append(new_schema_rows, allow_new_columns=True)
