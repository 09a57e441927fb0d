"""Merge-on-read tables that support upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from firmlake.storage.table import Table

_LAYER = "_layer"
_DELETED = "_deleted"


class KeyedTable:
    """A merge-on-read table in which newer rows replace all older rows with the same key.

    An upsert appends its rows as a layer, so its cost scales with the change, not the table size.
    Reads resolve each key from its latest layer. When the layer count exceeds ``max_layers``, a
    single Spark job compacts the layers into a new version containing only the current rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_layers: int = 16
    ):
        self.layers = Table(spark, path)
        self.keys = list(keys)
        self.max_layers = max_layers

    def upsert(self, df: DataFrame, label: str, deleted: str | None = None) -> None:
        """Upsert rows by key, deleting keys for which the column named by ``deleted`` is true.

        Labels must increase; a batch is skipped if its label is at or below the last committed one.
        """
        if deleted:
            changes_df = df.withColumnRenamed(deleted, _DELETED)
        else:
            changes_df = df.withColumn(_DELETED, lit(False))
        version = self.layers.append_once(
            changes_df.withColumn(_LAYER, lit(label)), label
        )
        if len(version.folders) > self.max_layers:
            self.layers.replace(self._current())

    def read(self) -> DataFrame:
        """Return the latest rows for each key, excluding deleted rows."""
        return self._current().drop(_LAYER, _DELETED)

    def _current(self) -> DataFrame:
        layer_rank = rank().over(Window.partitionBy(*self.keys).orderBy(desc(_LAYER)))
        latest_df = (
            self.layers.read().withColumn("_age", layer_rank).filter(col("_age") == 1)
        )
        return latest_df.filter(~col(_DELETED)).drop("_age")
