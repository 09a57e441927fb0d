"""Time series and rankings from the company history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from firmlake.functions.dates import month_number, format_month, utc_year
from firmlake.operators.history_reads import with_previous
from firmlake.schemas import KEY


def monthly_stock(history: DataFrame) -> DataFrame:
    """Compute company count, new companies and total capital per size class at each month end.

    To avoid exploding every version by month, versions are converted to whole-month periods and
    aggregated first. There are few distinct periods, and only their totals are exploded.
    """
    end_month = history.agg(month_number(F.max("data_inicio")) + 1).first()[0]
    # A version is valid at each month end from "since" (inclusive) to "until" (exclusive).
    since = month_number(col("data_inicio")).alias("since")
    until = least(month_number(col("data_fim")), lit(end_month)).alias("until")
    version = struct("data_inicio", "cod_porte", "capital_social")
    periods = (
        history.groupBy(KEY, since, until)
        .agg(F.max(version).alias("version"))
        .groupBy(KEY)
        .agg(
            collect_list(struct("version", "since", "until")).alias("spans"),
            F.min("since").alias("first_month"),
        )
        .select("first_month", inline(_resolve_overlaps(col("spans"))))
        .filter(col("version").isNotNull())
    )
    new_companies = when(col("month") == col("since"), col("new_companies")).otherwise(
        0
    )
    return (
        periods.groupBy("version.cod_porte", "since", "until")
        .agg(
            count("*").alias("companies"),
            count_if(col("since") == col("first_month")).alias("new_companies"),
            F.sum(col("version.capital_social").cast("double")).alias("capital_total"),
        )
        .withColumn("month", explode(sequence("since", col("until") - 1)))
        .groupBy("month", "cod_porte")
        .agg(
            F.sum("companies").alias("companies"),
            F.sum(new_companies).alias("new_companies"),
            F.sum("capital_total").alias("capital_total"),
        )
        .withColumn("month", format_month(col("month")))
    )


def _resolve_overlaps(spans: Column) -> Column:
    """Split a company's spans into disjoint intervals, each with the latest version covering it."""
    bounds = array_union(spans["since"], spans["until"])

    def build_interval(start: Column) -> Column:
        covering_spans = F.filter(
            spans, lambda span: (span["since"] <= start) & (start < span["until"])
        )
        return struct(
            array_max(covering_spans)["version"].alias("version"),
            start.alias("since"),
            array_min(F.filter(bounds, lambda bound: bound > start)).alias("until"),
        )

    return transform(bounds, build_interval)


def size_transitions(history: DataFrame) -> DataFrame:
    """Count size class transitions per year, with their share of all leaving the source class."""
    previous_size = col("previous.cod_porte")
    total_outgoing = F.sum("moves").over(Window.partitionBy("year", "from_porte"))
    return (
        with_previous(history, "cod_porte")
        .filter(previous_size != col("cod_porte"))
        .groupBy(
            utc_year(col("data_inicio")).alias("year"),
            previous_size.alias("from_porte"),
            col("cod_porte").alias("to_porte"),
        )
        .agg(count("*").alias("moves"), count_distinct(KEY).alias("companies"))
        .withColumn("share", col("moves") / total_outgoing)
    )


def largest_capital_increases(history: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each year's ``top_n`` capital increases between consecutive versions."""
    old_capital = col("previous.capital_social")
    new_capital = col("capital_social")
    increases = (
        with_previous(history, "capital_social")
        .filter(new_capital > old_capital)
        .select(
            KEY,
            "razao_social",
            col("data_inicio").alias("changed_at"),
            old_capital.alias("old_capital"),
            new_capital.alias("new_capital"),
            (new_capital.cast("double") - old_capital.cast("double")).alias("increase"),
        )
    )
    # Spark applies the rank limit within each task before shuffling by year.
    rank_window = Window.partitionBy("year").orderBy(
        desc("increase"), KEY, "changed_at"
    )
    return (
        increases.withColumn("year", utc_year(col("changed_at")))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("year", "rank_no", *increases.columns)
    )
