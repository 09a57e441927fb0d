"""Rank companies for audit using an explainable anomaly score.

Each signal contributes ``-log10`` of the fraction of companies with an equal or higher value: one
point for the top 10%, two for the top 1%, and so on. This needs no weights or thresholds and is
robust to extreme values. A company's score is the sum over its signals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    first,
    least,
    lit,
    log10,
    sqrt,
    when,
)

from firmlake.functions.attributes import matching_condition_names
from firmlake.graph.edges import to_bidirectional_edges
from firmlake.models.features import log_capital
from firmlake.operators.cleaning import normalise_partners
from firmlake.operators.history_reads import with_previous
from firmlake.operators.memberships import compute_turnover
from firmlake.operators.ownership import (
    find_ownership_cycles,
    node_company_key,
    build_ownership_edges,
)
from firmlake.operators.ranking import with_exclusive_prefix_sum
from firmlake.operators.skew import skew_join
from firmlake.operators.snapshots import list_months
from firmlake.schemas import KEY
from firmlake.session import run_concurrently
from firmlake.storage.scratch import materialize, materialize_measured

SIGNALS = (
    # Largest change between consecutive known, positive amounts, in orders of magnitude.
    "capital_jump",
    "renamings",
    # Monthly maximum of (partners joined + departed) / sqrt(partner count).
    "partner_churn",
    # Peak monthly ownership in-degree and out-degree, and whether the company was ever in a cycle.
    "company_owners",
    "holdings",
    "circular_ownership",
)

# A signal is listed as a reason if at most 1 in N companies has an equal or higher value.
_OUTLIER_ONE_IN = 20


def score_companies(history: DataFrame, bronze_partners: DataFrame) -> DataFrame:
    """Return every company in the history with signals, ``score``, ``audit_rank`` and ``reasons``."""
    companies, metrics = materialize_measured(compute_signals(history, bronze_partners))
    values = companies.unpivot(KEY, list(SIGNALS), "signal", "value")
    value_counts = with_exclusive_prefix_sum(
        values.groupBy("signal", "value").count(),
        "above",
        [desc("value")],
        "count",
        ["signal"],
    )
    rarity = metrics["rows"] / (col("above") + col("count"))
    rarities = (
        skew_join(values, value_counts, ["signal", "value"])
        .groupBy(KEY)
        .pivot("signal", list(SIGNALS))
        .agg(first(rarity))
    )
    reasons = matching_condition_names(
        {name: col(name) >= _OUTLIER_ONE_IN for name in SIGNALS}
    )
    score = sum(log10(name) for name in SIGNALS)
    scored = materialize(
        rarities.select(KEY, score.alias("score"), reasons.alias("reasons"))
    )
    ranks = with_exclusive_prefix_sum(
        scored.groupBy("score").count(), "ahead", [desc("score")], "count"
    )
    ranked = skew_join(scored, ranks, ["score"]).withColumn(
        "audit_rank", col("ahead") + 1
    )
    return ranked.join(companies, KEY).select(
        KEY, "audit_rank", "score", "reasons", *SIGNALS
    )


def compute_signals(history: DataFrame, bronze_partners: DataFrame) -> DataFrame:
    """Compute :data:`SIGNALS` for every company in the history, filling missing values with 0."""
    months = list_months(bronze_partners)
    in_cycle = lit(1).alias("circular_ownership")
    # Cycle detection runs many small jobs, leaving capacity to run the two large ones concurrently.
    companies, *partner_signals = run_concurrently(
        history.sparkSession,
        lambda: materialize(_compute_history_signals(history)),
        lambda: materialize(_compute_partner_churn(bronze_partners, months)),
        lambda: find_ownership_cycles(bronze_partners).select(KEY, in_cycle).distinct(),
    )
    for signals in (*partner_signals, _count_ownership_links(bronze_partners)):
        companies = companies.join(signals, KEY, "left")
    return companies.fillna(0, list(SIGNALS))


def _compute_history_signals(history: DataFrame) -> DataFrame:
    old = col("previous.capital_social")
    new = col("capital_social")
    # Silver stores missing capital as 0, so ignore changes from or to 0.
    jump = when(
        (old > 0) & (new > 0), F.abs(log_capital(new) - log_capital(old)) / math.log(10)
    )
    is_renamed = col("previous.razao_social") != col("razao_social")
    return (
        with_previous(history, "razao_social", "capital_social")
        .groupBy(KEY)
        .agg(F.max(jump).alias("capital_jump"), count_if(is_renamed).alias("renamings"))
    )


def _compute_partner_churn(
    bronze_partners: DataFrame, months: Sequence[str]
) -> DataFrame:
    turnover = col("joined") + col("departed")
    # All partners appearing or disappearing at once is more often missing data than a real change.
    has_partners_in_both_months = col("stayed") + least("joined", "departed") > 0
    return (
        compute_turnover(normalise_partners(bronze_partners), months)
        .filter(has_partners_in_both_months)
        .groupBy(KEY)
        .agg(F.max(turnover / sqrt(turnover + col("stayed"))).alias("partner_churn"))
    )


def _count_ownership_links(bronze_partners: DataFrame) -> DataFrame:
    is_outgoing = col("outgoing")
    return (
        to_bidirectional_edges(build_ownership_edges(bronze_partners))
        .groupBy("node")
        .agg(
            count_if(~is_outgoing).alias("owners"), count_if(is_outgoing).alias("owned")
        )
        .groupBy(node_company_key(col("node")).alias(KEY))
        .agg(F.max("owners").alias("company_owners"), F.max("owned").alias("holdings"))
    )
