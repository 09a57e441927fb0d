"""Shared setup helpers for the built-in queries, and fixed parameters for reproducible results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from firmlake.plans.lake import Lake
from firmlake.schemas import ENTITIES, LOADED_AT, MONTH
from firmlake.session import is_local_mode
from firmlake.sources.tables import read_table
from firmlake.storage.relational import Database

# The ingestion timestamp recorded by loads.
RUN_TIME = datetime(2025, 10, 1, tzinfo=UTC)

# The as-of timestamp for point-in-time audit queries.
AUDIT_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

# A report's input: a data folder, or a lake built by the pipeline.
Source = str | Lake


def read_input(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read a table from a data folder, or the equivalent columns from a lake.

    A lake provides the bronze tables and the history. Lookup tables and audit requests are read
    from its root folder.
    """
    if not isinstance(source, Lake):
        return read_table(spark, source, table_name)
    if table_name == "empresas_historico":
        return source.history.read()
    for entity in ENTITIES:
        if table_name == entity.name:
            loaded_at = concat(LOADED_AT, lit("Z")).cast("timestamp").alias(LOADED_AT)
            bronze_df = source.bronze(entity).read().filter(col(MONTH).isNotNull())
            return bronze_df.select(*entity.fields, MONTH, "versao_dados", loaded_at)
    return read_table(spark, source.root, table_name)


def get_scratch_database(spark: SparkSession) -> Database | None:
    """Return the database configured in the environment, or an embedded one in local mode.

    Returns ``None`` otherwise, because tasks on remote executors can't reach an embedded database.
    """
    configured = Database.from_environment()
    return configured or (Database.embedded(spark) if is_local_mode(spark) else None)


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake seeded with the company history from ``data_dir``."""
    lake = Lake.in_scratch(spark)
    lake.history.start_from(read_table(spark, data_dir, "empresas_historico"))
    return lake
