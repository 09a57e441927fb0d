"""Analytical reports on companies and partners over time."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import estimates, memberships, trends
from firmlake.operators.cleaning import (
    clean_companies,
    distinct_partners,
    normalise_partners,
)
from firmlake.operators.history_reads import get_active_companies
from firmlake.operators.snapshots import list_months
from firmlake.queries.common import Source, read_input
from firmlake.schemas import KEY


def companies_monthly_stock(spark: SparkSession, data: Source) -> DataFrame:
    """Return the month-end count and total capital of registered companies, by size class.

    Covers every month from the history's first change to its last, including months with no changes.
    """
    return trends.monthly_stock(read_input(spark, data, "empresas_historico"))


def size_transition_matrix(spark: SparkSession, data: Source) -> DataFrame:
    """Count company transitions between size classes per year.

    Returns one row per year and pair of classes. Shares sum to 1 for each year and source class.
    """
    return trends.size_transitions(read_input(spark, data, "empresas_historico"))


def top_capital_increases(spark: SparkSession, data: Source) -> DataFrame:
    """Return the 100 largest share capital increases per year.

    The top results include both real increases and outliers caused by misplaced decimal points.
    """
    return trends.largest_capital_increases(
        read_input(spark, data, "empresas_historico")
    )


def partner_turnover(spark: SparkSession, data: Source) -> DataFrame:
    """Count the partners who joined, left or stayed in each company between consecutive snapshots.

    Returns one row per month and company with at least one change, including role changes.
    """
    partners = read_input(spark, data, "socios")
    return memberships.compute_turnover(
        normalise_partners(partners), list_months(partners)
    )


def partner_tenure_spells(spark: SparkSession, data: Source) -> DataFrame:
    """Return the continuous tenure periods of each partner in each company.

    Silver keeps only the latest partner snapshot, so the history is derived from bronze. A gap of
    even one snapshot starts a new period.
    """
    partners = read_input(spark, data, "socios")
    return memberships.compute_tenure_periods(
        normalise_partners(partners), list_months(partners)
    )


def partner_portfolios(spark: SparkSession, data: Source) -> DataFrame:
    """Return individuals who are partners in multiple companies, with the companies' total capital.

    Returns one row per month and person, identified by name and masked document. Being the sole
    partner in many companies suggests that the person is a front.
    """
    return memberships.compute_portfolios(
        distinct_partners(read_input(spark, data, "socios")),
        clean_companies(read_input(spark, data, "empresas")),
    )


def approx_distinct_partners(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of companies and partners.

    Cheap enough to run on every load. The estimates are typically within one percent.
    """
    return estimates.estimate_distinct_partners(read_input(spark, data, "socios"))


def approx_capital_quantiles(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate the capital quantiles of active companies, by size class.

    Returns six percentiles per class, because a few extreme outliers distort the mean.
    """
    history = read_input(spark, data, "empresas_historico")
    return estimates.estimate_capital_quantiles(
        get_active_companies(history, "cod_porte", "capital_social")
    )


def approx_heavy_keys(spark: SparkSession, data: Source) -> DataFrame:
    """Find the company keys and partner names that each account for at least 0.1% of partner rows.

    These heavy hitters are the large cooperatives and placeholder names that skew joins and counts.
    """
    return estimates.find_heavy_hitters(
        read_input(spark, data, "socios"), [KEY, "nome_socio"]
    )
