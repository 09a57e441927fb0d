"""The raw layer: extract downloaded archives and write a manifest for every delivery."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bit_xor, col, concat, count, encode, lit, xxhash64

from firmlake.operators.deliveries import compute_delivery_outcomes
from firmlake.plans.lake import Lake
from firmlake.schemas import MONTH
from firmlake.sources.archives import inspect_archives
from firmlake.sources.landing import MANIFEST_NAME, delivery_folder, writing_files
from firmlake.sources.manifests import build_manifests

log = logging.getLogger(__name__)


def run_raw(
    lake: Lake, archives: DataFrame, run_time: datetime, source_url: str | None = None
) -> list[str]:
    """Extract and record the archives of all new or changed months, and return those months.

    ``archives`` must contain all archives for each month it covers. A month is reprocessed when
    its set of archive ids changes, for example when a download arrives weeks late.
    """
    stored_fingerprints = lake.deliveries.latest().notes
    fingerprint_expr = bit_xor(xxhash64("arquivo_id"))
    pending = {
        month: fingerprint
        for month, fingerprint in archives.groupBy(MONTH)
        .agg(fingerprint_expr)
        .collect()
        if stored_fingerprints.get(month) != fingerprint
    }
    months = sorted(pending)
    if months or not lake.deliveries.exists():
        unpack_archives(lake, archives, months)
        record_deliveries(lake, pending, run_time, source_url)
    return months


def unpack_archives(lake: Lake, archives: DataFrame, months: Sequence[str]) -> None:
    """Extract the new archives of ``months`` into the landing folder and record their contents."""
    in_months = col(MONTH).isin(months)
    incoming = archives.filter(in_months)
    join_keys = [MONTH, "arquivo_id"]
    if lake.archives.latest().folders_of(months):
        existing = lake.archives.read().filter(in_months)
        inspected = inspect_archives(
            incoming.join(existing, join_keys, "anti"), month_folder(lake)
        )
        inspected = inspected.unionByName(
            existing.join(incoming.hint("merge"), join_keys, "semi")
        )
    else:
        inspected = inspect_archives(incoming, month_folder(lake))
    lake.archives.replace_partitions(inspected, months)


def record_deliveries(
    lake: Lake,
    fingerprints: Mapping[str, int],
    run_time: datetime,
    source_url: str | None,
) -> None:
    """Write manifests and outcomes for the fingerprinted months, including failed deliveries."""
    months = sorted(fingerprints)
    inspected = lake.archives.read().filter(col(MONTH).isin(months))
    written = writing_files(
        build_manifests(inspected, run_time, source_url),
        folder=delivery_folder(month_folder(lake)),
        path=lit(MANIFEST_NAME),
        content=encode("piece", "UTF-8"),
    )
    manifests = written.filter("is_last").drop("is_last", "piece")
    deliveries = manifests.join(
        compute_delivery_outcomes(inspected).hint("merge"), [MONTH, "entrega_id"]
    )
    observation = Observation()
    deliveries = deliveries.observe(observation, count("stopped_at").alias("stopped"))
    lake.deliveries.replace_partitions(deliveries, months, notes=fingerprints)
    if blocked_count := observation.get["stopped"]:
        log.warning(
            "%d deliveries are stopped; %s has the causes",
            blocked_count,
            lake.deliveries.path,
        )


def month_folder(lake: Lake) -> Column:
    """Return the landing folder path for each row's month."""
    return concat(lit(f"{lake.landing}/"), MONTH)
