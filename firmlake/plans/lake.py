"""The table layout of all layers under the lake's root folder."""

from pyspark.sql import SparkSession

from firmlake.plans.history import HistoryStore
from firmlake.schemas import COMPANIES, ENTITIES, GOLD_TABLE, MONTH, PARTNERS, Entity
from firmlake.storage.files import Folder
from firmlake.storage.scratch import scratch_path
from firmlake.storage.table import Table


class Lake:
    """The tables of one registry. All state is persisted, so any process can resume a run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).address()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that exists for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "lake"))

    def table(
        self, name: str, partition_by: str | None = None, sorted_by: str | None = None
    ) -> Table:
        """Return the table at the given path, relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", partition_by, sorted_by)

    @property
    def landing(self) -> str:
        """The landing folder, where the raw layer creates one subfolder per month."""
        return f"{self.root}/landing"

    @property
    def archives(self) -> Table:
        """The contents of each archive, or its read error."""
        return self.table("raw/archives", MONTH)

    @property
    def deliveries(self) -> Table:
        """Each delivery's manifest and whether it may be loaded."""
        return self.table("raw/deliveries", MONTH)

    def bronze(self, entity: Entity) -> Table:
        """Return an entity's bronze table: its records as strings, with lineage columns."""
        return self.table(f"bronze/{entity.name}", MONTH)

    def quarantine(self, entity: Entity) -> Table:
        """Return the table of bronze rows rejected by silver, with their rejection reasons."""
        return self.table(f"quarantine/{entity.name}", MONTH)

    @property
    def history(self) -> HistoryStore:
        """The silver company table: the full SCD Type 2 history."""
        return HistoryStore(self.spark, f"{self.root}/silver/{COMPANIES.name}")

    @property
    def partners(self) -> Table:
        """The silver partner table: the latest snapshot, cleaned and masked."""
        return self.table(f"silver/{PARTNERS.name}")

    @property
    def silver_runs(self) -> Table:
        """The silver run log: row counts by outcome for each processed month."""
        return self.table("silver/runs")

    @property
    def gold(self) -> Table:
        """The partner summary per company."""
        return self.table(f"gold/{GOLD_TABLE}")

    def stored_tables(self) -> list[Table]:
        """Return the tables defined above that exist in storage, ordered from raw to gold."""
        raw = [self.archives, self.deliveries]
        bronze = [*map(self.bronze, ENTITIES), *map(self.quarantine, ENTITIES)]
        silver = [self.history.table, self.partners, self.silver_runs]
        return [
            table for table in (*raw, *bronze, *silver, self.gold) if table.exists()
        ]
