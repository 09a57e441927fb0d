"""Predict the probability that a company changes within a year, based on its change history."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    exp,
    lit,
    log1p,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from firmlake.models.codes import DECLARED_SIZES
from firmlake.models.features import log_capital
from firmlake.operators.ranking import with_exclusive_prefix_sum
from firmlake.schemas import KEY
from firmlake.storage.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

_SECONDS_PER_YEAR = 365.25 * 86_400


def predict_changes(
    history: DataFrame, cutoff: datetime
) -> tuple[DataFrame, float | None]:
    """Predict each company's probability of getting a new version within a year of ``cutoff``.

    To avoid data leakage, the model is trained on features as of one year earlier, so every label
    is known by the cutoff. Returns the companies with their predicted ``risk`` and actual
    ``changed`` label, and the area under the ROC curve.
    """
    training, metrics = materialize_measured(
        _situation(history, _add_years(cutoff, -1)), changed=count_if("changed")
    )
    if 0 < metrics["changed"] < metrics["rows"]:
        label = col("changed").cast("int").alias("label")
        examples = training.select(array_to_vector("features").alias("features"), label)
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(examples)
        weights = model.coefficients.toArray().tolist()
        terms = (col("features")[i] * weight for i, weight in enumerate(weights))
        risk = 1 / (1 + exp(-sum(terms, model.intercept)))
    else:
        risk = lit((metrics["changed"] + 1) / (metrics["rows"] + 2))
    scored = materialize(
        _situation(history, cutoff).withColumn("risk", risk).drop("features")
    )
    auc = area_under_curve(scored)
    log.info("area under the ROC curve: %s", auc)
    return scored, auc


def area_under_curve(scored: DataFrame) -> float | None:
    """Compute the ROC AUC of the ``risk`` score against the ``changed`` label.

    Tied pairs count as 0.5. Returns None if only one class is present.
    """
    positives = col("hits")
    negatives = col("misses")
    counts_by_risk = scored.groupBy("risk").agg(
        count_if("changed").alias("hits"), count_if(~col("changed")).alias("misses")
    )
    return (
        with_exclusive_prefix_sum(
            counts_by_risk, "outranked", ["risk"], weight="misses"
        )
        .withColumn("wins", positives * (col("outranked") + negatives / 2))
        .agg(try_divide(try_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)))
        .first()[0]
    )


def _situation(history: DataFrame, as_of: datetime) -> DataFrame:
    """Build point-in-time ``features`` for each company first seen before ``as_of``.

    The ``changed`` label is true if a new version starts within the following year.
    """
    valid_from = col("data_inicio")

    def starts_within(start: datetime, end: datetime) -> Column:
        return (valid_from >= lit(start)) & (valid_from < lit(end))

    is_known = valid_from < lit(as_of)
    year_ago = _add_years(as_of, -1)
    changes = col("versions_before") - 1
    recent_changes = col("recent") - (col("first_seen") >= lit(year_ago)).cast("int")
    years = (as_of.timestamp() - unix_seconds("first_seen")) / _SECONDS_PER_YEAR
    features = [
        log1p(changes / (years + 1)),
        log1p(recent_changes),
        log_capital(col("latest.capital_social")),
        *((col("latest.cod_porte") == size).cast("double") for size in DECLARED_SIZES),
    ]
    return (
        history.groupBy(KEY)
        .agg(
            count_if(is_known).alias("versions_before"),
            count_if(starts_within(year_ago, as_of)).alias("recent"),
            F.min(valid_from).alias("first_seen"),
            F.max(
                when(is_known, struct(valid_from, "cod_porte", "capital_social"))
            ).alias("latest"),
            bool_or(starts_within(as_of, _add_years(as_of, 1))).alias("changed"),
        )
        .filter(col("versions_before") > 0)
        .select(KEY, "versions_before", "changed", array(*features).alias("features"))
    )


def _add_years(timestamp: datetime, years: int) -> datetime:
    day = min(timestamp.day, 28) if timestamp.month == 2 else timestamp.day
    return timestamp.replace(year=timestamp.year + years, day=day)
