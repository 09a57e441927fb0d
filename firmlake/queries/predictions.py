"""Reports based on machine learning models. Each logs its model's evaluation metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmlake.models.change_risk import predict_changes
from firmlake.models.codes import predict_legal_forms, predict_sizes
from firmlake.models.segments import segment_companies
from firmlake.models.suspicion import score_companies
from firmlake.operators.cleaning import distinct_partners
from firmlake.operators.history_reads import get_active_companies
from firmlake.operators.snapshots import get_latest_snapshot
from firmlake.queries.common import AUDIT_TIMESTAMP, Source, read_input


def size_code_imputation(spark: SparkSession, data: Source) -> DataFrame:
    """Predict the size class of each active company, including those with none declared.

    A company without a size class can never be flagged as a target. 20% of the labelled companies
    are excluded from training (``held_out``) to measure accuracy.
    """
    predictions, _ = predict_sizes(get_active_companies(_history(spark, data)))
    return predictions


def legal_nature_from_name(spark: SparkSession, data: Source) -> DataFrame:
    """Predict each active company's legal form from its name.

    A high-confidence prediction that differs from the stored code suggests one of them is wrong.
    20% of the labelled companies are excluded from training (``held_out``) to measure accuracy.
    """
    predictions, _ = predict_legal_forms(get_active_companies(_history(spark, data)))
    return predictions


def company_change_risk(
    spark: SparkSession, data: Source, cutoff: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Return each company's predicted change risk and actual outcome for the year after ``cutoff``.

    Used to prioritise companies for review. The model only uses data from before the cutoff.
    """
    predictions, _ = predict_changes(_history(spark, data), cutoff)
    return predictions


def company_segments(spark: SparkSession, data: Source) -> DataFrame:
    """Cluster the active companies into eight segments by capital, partners and change frequency.

    Uses k-means and logs the cluster sizes and centroids.
    """
    partners = distinct_partners(get_latest_snapshot(read_input(spark, data, "socios")))
    companies, _ = segment_companies(_history(spark, data), partners)
    return companies


def suspicious_company_scores(spark: SparkSession, data: Source) -> DataFrame:
    """Rank all companies for audit by anomalies in their changes, partners and owners.

    One row per company in the history, with the signals behind its score. The most anomalous
    signals are listed in ``reasons``.
    """
    return score_companies(_history(spark, data), read_input(spark, data, "socios"))


def _history(spark: SparkSession, data: Source) -> DataFrame:
    return read_input(spark, data, "empresas_historico")
