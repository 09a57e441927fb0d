"""Streaming jobs for bronze ingestion and data quality monitoring."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, length, lit, window
from pyspark.sql.streaming import DataStreamWriter

from firmlake.functions.dates import is_late_arrival
from firmlake.operators.validation import is_rejected, rejected
from firmlake.schemas import ENTITIES, KEY, KEY_LENGTH, LOADED_AT, Entity
from firmlake.session import run_concurrently
from firmlake.sources.delimited import MISFIT, data_files, lines_of_files, parse_line
from firmlake.sources.landing import file_version
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.table import Table
from firmlake.streaming.job import StreamJob, append_batch, upsert_batch

QUALITY_WINDOW = "6 hours"


class BronzeIngest(StreamJob):
    """Ingests each incoming file into the bronze tables exactly once."""

    feeds = ("arquivos_csv",)

    def writers(self, files: DataFrame) -> list[DataStreamWriter]:
        """``files`` must have ``arquivo_id``, ``caminho``, ``modificado_em`` and ``conteudo``."""
        version = file_version().alias("versao_dados")
        input_files = data_files(
            files.select("arquivo_id", version, "caminho", "conteudo")
        )
        return [self._each_batch("bronze", input_files, self._store)]

    def table(self, entity: Entity) -> Table:
        """Return an entity's bronze table, which tracks each row's source file and data version."""
        return self.lake.table(f"bronze/{entity.name}")

    def result(self) -> DataFrame:
        """Count the total rows and the rows with a valid key length for each ingested file."""
        source_cols = ["arquivo_id", "entity", "versao_dados"]
        bronze_dfs = (
            self.table(entity).read().select(*source_cols, KEY) for entity in ENTITIES
        )
        return (
            reduce(DataFrame.union, bronze_dfs)
            .groupBy(*source_cols)
            .agg(
                count("*").alias("row_count"),
                count_if(length(KEY) == KEY_LENGTH).alias("valid_keys"),
            )
        )

    def _store(self, files: DataFrame, label: str) -> None:
        def ingest(entity: Entity) -> None:
            lines = lines_of_files(files.filter(col("entity") == entity.name))
            records = lines.withColumn("line", parse_line(entity.fields)).select(
                "line.*", "*"
            )
            append_batch(self.table(entity), records.drop("line", MISFIT), label)

        run_concurrently(
            files.sparkSession, *(partial(ingest, entity) for entity in ENTITIES)
        )


class QualityMonitor(StreamJob):
    """Quarantines rejects from both feeds and counts total, rejected and late rows per window.

    No watermark is set, because no row may be dropped and the state is a few counters per window.
    """

    feeds = ("empresas", "socios")

    def writers(
        self, companies: DataFrame, partners: DataFrame
    ) -> list[DataStreamWriter]:
        """Build the metrics and quarantine queries. Both feeds must use their bronze schema."""
        feeds = dict(zip(ENTITIES, (companies, partners)))
        flagged_dfs = (
            df.select(
                lit(entity.name).alias("entity"),
                LOADED_AT,
                is_rejected(entity).alias("rejected"),
                is_late_arrival().alias("late"),
            )
            for entity, df in feeds.items()
        )
        window_counts = (
            reduce(DataFrame.union, flagged_dfs)
            .groupBy(
                "entity",
                window(LOADED_AT, QUALITY_WINDOW)["start"].alias("window_start"),
            )
            .agg(
                count("*").alias("row_count"),
                count_if("rejected").alias("rejected_rows"),
                count_if("late").alias("late_rows"),
            )
        )
        quarantine_writers = [
            self._each_batch(
                f"quarantine_{entity.name}",
                rejected(df, entity),
                partial(append_batch, self.lake.quarantine(entity)),
            )
            for entity, df in feeds.items()
        ]
        upsert = partial(upsert_batch, self._windows())
        return [
            self._each_batch("windows", window_counts, upsert, "update"),
            *quarantine_writers,
        ]

    def result(self) -> DataFrame:
        """Return the quality metrics per entity and window."""
        return self._windows().read()

    def _windows(self) -> KeyedTable:
        return self._keyed("quality_windows", ["entity", "window_start"])
