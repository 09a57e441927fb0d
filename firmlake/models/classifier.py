"""Naive Bayes classification of tokenised rows, with holdout evaluation.

The model is a table mapping each token to the classes it occurs with, and rows are scored by
joining to it. It is never collected to the driver, so it scales to any number of classes and
tokens.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from firmlake.operators.skew import skew_join, spread_by_size
from firmlake.schemas import KEY
from firmlake.storage.scratch import materialize, materialize_measured, observe_metrics

log = logging.getLogger(__name__)

HOLD_OUT_ONE_IN = 5

# Smoothing pseudocount per token, distributed across classes in proportion to their priors.
_PRIOR_ROWS = 5
# Absolute discount on each token-class count, since a single occurrence is mostly noise.
_DISCOUNT = 0.9
# The join key is salted for frequent tokens, targeting about this many lifts per salt bucket.
_LIFTS_PER_STRIPE = 50_000


def classify(
    rows: DataFrame, label: Column, tokens: Column, fallback: object = None
) -> tuple[DataFrame, float | None]:
    """Train on the ``tokens`` array column and predict ``label`` for every row.

    Training excludes rows with a null label and a 20% holdout of the rest, selected by key hash.
    Returns the rows with ``held_out``, ``predicted`` and ``confidence`` columns, and the holdout
    accuracy. Predicts ``fallback`` if the training set is empty.
    """
    in_holdout = pmod(xxhash64(KEY), lit(HOLD_OUT_ONE_IN)) == 0
    input_cols = {
        "label": label,
        "tokens": sort_array(array_distinct(array_compact(tokens))),
    }
    examples = rows.withColumns(
        {**input_cols, "held_out": label.isNotNull() & in_holdout}
    )
    # Rows with the same token set share a "case" hash, so each distinct set is scored only once.
    examples = materialize(examples.withColumn("case", unhex(md5(to_json("tokens")))))
    training = examples.filter(col("label").isNotNull() & ~col("held_out"))
    class_counts, train_metrics = materialize_measured(
        training.groupBy("label").count(), total=F.sum("count")
    )

    if train_metrics["total"]:
        priors = class_counts.select(
            "label", (col("count") / train_metrics["total"]).alias("prior")
        )
        majority_label, max_prior = priors.orderBy(desc("prior"), "label").first()
        predictions = _predict_top_label(
            _join_case_lifts(examples, _compute_token_lifts(training, priors)),
            max_prior,
        )
        examples = skew_join(examples, predictions, ["case"], "left")
        predicted = coalesce("predicted", lit(majority_label))
        confidence = coalesce("confidence", lit(max_prior))
    else:
        predicted = lit(fallback).cast(examples.schema["label"].dataType)
        confidence = lit(0.0)

    scored = examples.withColumns({"predicted": predicted, "confidence": confidence})
    correct = when(col("held_out"), (col("predicted") == col("label")).cast("double"))
    scored, holdout_metrics = materialize_measured(
        scored.select(*rows.columns, "label", "held_out", "predicted", "confidence"),
        accuracy=avg(correct),
        tested=count(correct),
    )
    log.info(
        "accuracy on %d held-out rows: %s",
        holdout_metrics["tested"],
        holdout_metrics["accuracy"],
    )
    return scored.drop("label"), holdout_metrics["accuracy"]


def _compute_token_lifts(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the ``lifts`` of each ``token``, one for every ``label`` it occurs with.

    A lift's ``weight`` is the log-likelihood ratio against labels never seen with the token.
    """
    token_labels = training.select(explode("tokens").alias("token"), "label")
    lift = log1p((col("count") - _DISCOUNT) / (_PRIOR_ROWS * col("prior")))
    counts = skew_join(
        token_labels.groupBy("token", "label").count(), priors, ["label"]
    )
    # Cast to decimal so that sums are deterministic regardless of row order.
    lift_struct = struct("label", "prior", lift.cast("decimal(8, 6)").alias("weight"))
    return materialize(
        counts.groupBy("token").agg(collect_list(lift_struct).alias("lifts"))
    )


def _join_case_lifts(examples: DataFrame, evidence: DataFrame) -> DataFrame:
    """Join each ``case`` to its tokens' lifts, returning one row per case, token and label.

    Adaptive query execution can't infer the large fan-out from the join's input, so the output
    size is computed first and used to set the partition count for the join and explode.
    """
    token = explode("tokens").alias("token")
    counts = (
        examples.select(token)
        .groupBy("token")
        .count()
        .join(evidence.hint("merge"), "token")
    )
    lift_count = col("count") * size("lifts")
    counts, observation = observe_metrics(
        counts, uses=F.sum("count"), total=F.sum(lift_count)
    )
    salt_counts = counts.select(
        "token", ceil(lift_count / _LIFTS_PER_STRIPE).alias("stripes")
    )
    skewed_tokens = materialize(salt_counts.filter(col("stripes") > 1))
    total_tokens, total_lifts = (
        observation.get[name] or 0 for name in ("uses", "total")
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = skew_join(df, skewed_tokens, ["token"], "left").withColumn(
            "stripe", salt
        )
        return spread_by_size(salted.drop("stripes"), total_lifts, "token", "stripe")

    num_salts = coalesce("stripes", lit(1))
    cases = spread_by_size(
        examples.select("case", "tokens"), total_tokens, "case"
    ).distinct()
    salted_cases = salt_and_repartition(
        cases.select("case", token), pmod(xxhash64("case"), num_salts)
    )
    replicated_lifts = salt_and_repartition(
        evidence, explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted_cases.join(
        replicated_lifts.hint("merge"), ["token", "stripe"]
    ).select("case", "lifts")
    return spread_by_size(joined, total_lifts, "case").select("case", inline("lifts"))


def _predict_top_label(lifts: DataFrame, max_prior: float) -> DataFrame:
    """Return ``predicted`` and ``confidence`` for each case with at least one known token.

    Classes that share no token with a case are scored by their prior alone. Only the most frequent
    of them can rank first, and their combined mass is one minus the priors of the matched classes.
    """
    score, max_score = col("score"), col("top")
    scored = (
        lifts.groupBy("case", "label", "prior")
        .agg((F.log("prior") + F.sum("weight")).alias("score"))
        .withColumn("top", F.max(score).over(Window.partitionBy("case")))
        .withColumn("top", greatest(max_score, F.log(lit(max_prior))))
    )
    unmatched_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-max_score)
    return scored.groupBy("case", "top").agg(
        F.min(when(score == max_score, col("label"))).alias("predicted"),
        least(1 / (F.sum(exp(score - max_score)) + unmatched_mass), lit(1.0)).alias(
            "confidence"
        ),
    )
