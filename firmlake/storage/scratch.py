"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so losing an executor
only requires retrying its running tasks.
"""

import tempfile
import uuid
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from firmlake.session import is_local_mode
from firmlake.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for data read only once or twice. Disabling dictionary encoding makes writes a
# third faster, and small row groups allow parallel reads even with few files.
SCRATCH_FORMAT = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 * 1024 * 1024,
}

# Maps each materialized DataFrame to its scratch directory.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to the temp directory in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).new_temporary("firmlake")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents last until the application exits."""
    return f"{_get_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a ``rows`` count and ``metrics`` on the next action."""
    observation = Observation()
    aggregates = (
        expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
    )
    return rows.observe(observation, *aggregates), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back to truncate its lineage.

    Unlike a checkpoint, a written table gives the optimiser accurate size statistics, so later
    joins broadcast it only if it is actually small.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.options(**SCRATCH_FORMAT).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return the observed ``rows`` count and ``metrics``."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialize(observed), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` outputs that are no longer needed, ignoring other DataFrames."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            Folder(df.sparkSession, path).remove_temporary()
