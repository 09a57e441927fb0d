"""The end-to-end pipeline: from downloaded archives through raw, bronze and silver to gold."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from firmlake.operators.cleaning import DEFAULT_RULES, CleaningRules
from firmlake.operators.deliveries import compute_month_outcomes
from firmlake.operators.history_merge import DEFAULT_MERGE, MergeRules
from firmlake.operators.snapshots import list_months
from firmlake.plans.bronze import run_bronze
from firmlake.plans.lake import Lake
from firmlake.plans.raw import run_raw
from firmlake.plans.silver import SilverLayer
from firmlake.schemas import MONTH

log = logging.getLogger(__name__)


class IncompleteMonthError(ValueError):
    """Raised in strict mode when a month has blocked deliveries."""


class LayerError(RuntimeError):
    """Raised when a layer fails. Its commits remain valid, but downstream layers don't run."""

    def __init__(self, name: str, cause: Exception):
        super().__init__(f"the {name} layer failed: {cause}")
        self.layer = name


@contextmanager
def layer(name: str) -> Iterator[None]:
    """Log a layer's start and end, and wrap any exception in a :class:`LayerError`."""
    log.info("%s layer started", name)
    try:
        yield
    except Exception as error:
        raise LayerError(name, error) from error
    log.info("%s layer finished", name)


def get_blocked_months(lake: Lake) -> dict[str, str]:
    """Map each month with a blocked delivery to the earliest blocking layer."""
    return dict(
        compute_month_outcomes(lake.deliveries.read())[MONTH, "stopped_at"]
        .dropna()
        .collect()
    )


def require_complete_months(lake: Lake, months: Sequence[str]) -> None:
    """Raise a :class:`LayerError` if any of ``months`` has a blocked delivery."""
    blocked_months = get_blocked_months(lake)
    if failed := [month for month in months if month in blocked_months]:
        message = (
            f"{', '.join(failed)} held back; {lake.deliveries.path} has the causes"
        )
        cause = IncompleteMonthError(message)
        raise LayerError(blocked_months[failed[0]], cause) from cause
