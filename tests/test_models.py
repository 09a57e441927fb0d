"""Test the trained models, including their accuracy on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from firmlake.models import classifier
from firmlake.models.change_risk import predict_changes
from firmlake.models.codes import predict_legal_forms, predict_sizes
from firmlake.models.segments import segment_companies
from firmlake.models.suspicion import score_companies
from firmlake.operators.history_repair import roll_back
from firmlake.queries import common_sql as sql
from firmlake.queries import gold_sql, history_sql, predictions
from firmlake.sources.tables import read_table
from tests.helpers import assert_same_rows, at, make_df, run_sql, collect_tuples

CUTOFF = at("2024-01-01")


def version(key, name="ALFA", form=None, capital=100.0, size="99", start="2022-01-01"):
    return (key, name, form, None, capital, size, at(start), None, True)


def letters(number: int) -> str:
    return str(number).translate(str.maketrans("0123456789", "ABCDEFGHIJ"))


@pytest.mark.parametrize(
    ("query", "label", "margin"),
    [
        (predictions.size_code_imputation, "cod_porte", 0.15),
        (predictions.legal_nature_from_name, "natureza_juridica", 0.10),
    ],
)
def test_code_predictions_beat_majority_class_baseline(
    spark, data_dir, query, label, margin
):
    result_df = query(spark, data_dir)
    active_companies = run_sql(
        data_dir, f"SELECT cnpj, {label} FROM ({sql.ACTIVE_COMPANIES})"
    )
    assert_same_rows(result_df.select("cnpj", label), active_companies)
    pdf = result_df.toPandas().set_axis(
        ["key", "label", "held", "predicted", "confidence"], axis=1
    )
    labelled = pdf[pdf.label.notna() & ~pdf.label.isin(["00", "99"])]
    holdout = pdf[pdf.held]
    assert (
        holdout.index.isin(labelled.index).all()
        and 0.15 < len(holdout) / len(labelled) < 0.25
    )
    assert pdf.predicted.isin(labelled[~labelled.held].label).all()
    assert pdf.confidence.between(0, 1).all()
    baseline_accuracy = holdout.label.value_counts(normalize=True).max()
    assert (holdout.label == holdout.predicted).mean() > baseline_accuracy + margin


@pytest.mark.parametrize(
    "query",
    [
        predictions.size_code_imputation,
        predictions.legal_nature_from_name,
        predictions.company_change_risk,
        predictions.company_segments,
    ],
)
def test_every_edge_case_company_gets_a_prediction(spark, odd_dir, query):
    rows = collect_tuples(query(spark, odd_dir))
    assert len(rows) == len({row[0] for row in rows}) > 0
    assert all(None not in row[-2:] and 0 <= row[-1] <= 7 for row in rows)


def test_code_prediction_handles_single_class_or_no_labels(spark):
    rows = [
        version(f"{n:08d}", name="" if n % 2 else f"N{n}", form=7) for n in range(12)
    ]
    companies_df = make_df(spark, "empresas_historico", rows)
    forms_df, accuracy = predict_legal_forms(companies_df)
    assert {row[3] for row in collect_tuples(forms_df)} == {7} and accuracy == 1
    sizes_df, accuracy = predict_sizes(companies_df)
    assert {row[2:] for row in collect_tuples(sizes_df)} == {
        (False, "01", 0.0)
    } and accuracy is None


def test_every_class_is_learned(spark):
    rows = [
        version(f"{n:08d}", f"CASA {letters(n % 300)}", form=n % 300)
        for n in range(9000)
    ]
    forms_df, accuracy = predict_legal_forms(make_df(spark, "empresas_historico", rows))
    assert accuracy == 1 and all(row[1] == row[3] for row in collect_tuples(forms_df))


def test_rarest_token_in_large_vocabulary_determines_prediction(spark):
    names = [" ".join(map(letters, range(start, 20_000, 50))) for start in range(50)]
    rows = [version(f"{n:08d}", names[n % 50], form=1) for n in range(1000)]
    rows += [
        version(f"RARE{n:04d}", "RARÍSSIMA", form=2 if n else None) for n in range(9)
    ]
    rows += [version(f"MORE{n:04d}", "OUTRA", form=2) for n in range(400)]
    rows.append(version("UNSEEN00", "?"))
    forms_df, _ = predict_legal_forms(make_df(spark, "empresas_historico", rows))
    predicted = {row[0]: row[3] for row in collect_tuples(forms_df)}
    assert (predicted["RARE0000"], predicted["UNSEEN00"]) == (2, 1)


def test_lift_lookup_for_hot_token_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("firmlake.operators.skew.ROWS_PER_TASK", 50_000)
    original_spread_by_size = classifier.spread_by_size
    lifts_per_task = []

    def spread_by_size_spy(df, expected_size, *keys):
        if {"case", "lifts"} <= set(df.columns):
            lift_counts_df = df.select(
                spark_partition_id().alias("task"), F.size("lifts").alias("n")
            )
            lifts_per_task.extend(
                count
                for _, count in collect_tuples(lift_counts_df.groupBy("task").sum("n"))
            )
        return original_spread_by_size(df, expected_size, *keys)

    monkeypatch.setattr(classifier, "spread_by_size", spread_by_size_spy)
    rows = [
        version(f"{n:08d}", f"{letters(n)} LTDA", form=n % 200) for n in range(5000)
    ]
    forms_df, _ = predict_legal_forms(make_df(spark, "empresas_historico", rows))
    assert forms_df.count() == 5000
    assert sum(lifts_per_task) == 200 * 5000 + forms_df.where("NOT held_out").count()
    assert max(lifts_per_task) < 300_000


def test_change_risk_meets_auc_threshold_without_data_leakage(spark, data_dir):
    history_df = read_table(spark, data_dir, "empresas_historico")
    scores_df, auc = predict_changes(history_df, CUTOFF)
    expected_sql = f"""
        SELECT cnpj, count(*) FILTER (data_inicio < {sql.AUDIT_TIMESTAMP}) AS known,
            bool_or(year(data_inicio) = 2024)
        FROM empresas_historico GROUP BY cnpj HAVING known > 0"""
    assert_same_rows(scores_df.drop("risk"), run_sql(data_dir, expected_sql))

    pdf = scores_df.toPandas()
    risk_diffs = np.subtract.outer(
        pdf.risk[pdf.changed].values, pdf.risk[~pdf.changed].values
    )
    assert auc == pytest.approx((np.sign(risk_diffs).mean() + 1) / 2) and auc >= 0.68
    assert pdf.risk.nunique() > pdf.risk.round(4).nunique()

    pre_cutoff_scores_df, _ = predict_changes(
        roll_back(history_df, at("2023-12-31T23:59:59.999999")), CUTOFF
    )
    assert_same_rows(
        pre_cutoff_scores_df.select("cnpj", "risk"), scores_df.select("cnpj", "risk")
    )


def test_segmentation_converges_with_low_inertia(spark, data_dir):
    result_df = predictions.company_segments(spark, data_dir)
    features_sql = f"""
        SELECT cnpj, c.capital_social, versions, qtde_socios
        FROM ({history_sql.HISTORY_CURRENT_STATE}) c
        JOIN ({gold_sql.GOLD_WIDE_TABLE}) USING (cnpj)"""
    assert_same_rows(result_df.drop("segment"), run_sql(data_dir, features_sql))

    pdf = result_df.toPandas()
    log_features = np.log1p(
        pdf[["capital_social", "versions", "qtde_socios"]].fillna(0).clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(pdf.segment).mean()
    sq_distances = pd.DataFrame(
        {
            n: ((scaled - centroid) ** 2).sum(axis=1)
            for n, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == list(range(8))
    assert (sq_distances.idxmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        sq_distances.values[pdf.index, pdf.segment].sum()
        <= 0.4 * (scaled**2).values.sum()
    )


def test_identical_companies_form_one_segment(spark):
    history_df = make_df(
        spark, "empresas_historico", [version(f"{n:08d}") for n in range(3)]
    )
    companies_df, segments = segment_companies(
        history_df, make_df(spark, "cnpj string", [])
    )
    assert {row[-1] for row in collect_tuples(companies_df)} == {0}
    assert [
        (segment.companies, set(segment.centre.values())) for segment in segments
    ] == [(3, {0})]


def seat(key, partner_type, name, document, month):
    return (key, partner_type, name, document, "49", month, None, at(f"{month}-10"))


def test_scores_include_past_ownership_cycles_and_distinguish_close_signals(spark):
    keys = [f"{n:08d}" for n in range(4)]
    history = [version(key) for key in keys]
    history += [
        version(keys[n], capital=1000.0 + n, start="2023-01-01") for n in (2, 3)
    ]
    partners = [
        seat(keys[n], "1", "HOLDING", f"{keys[1 - n]}000100", "2025-01") for n in (0, 1)
    ]
    partners.append(seat(keys[2], "2", "ANA", "1", "2025-02"))
    scores_df = score_companies(
        make_df(spark, "empresas_historico", history),
        make_df(spark, "socios", partners),
    )
    actual = collect_tuples(
        scores_df.sort("cnpj").select("audit_rank", "circular_ownership", "holdings")
    )
    assert actual == [(1, 1, 1), (1, 1, 1), (4, 0, 0), (3, 0, 0)]


def test_injected_anomalies_top_audit_ranking(spark):
    keys = [f"{n:08d}" for n in range(100)]
    anomalous_key, cross_owner_key = keys[:2]
    history = [version(key) for key in keys]
    history.append(version(anomalous_key, "BETA", capital=1e7, start="2023-01-01"))
    months = ("2025-01", "2025-02")
    partners = [seat(key, "2", "ANA", "1", month) for key in keys for month in months]
    for owned, owner in (
        (anomalous_key, cross_owner_key),
        (cross_owner_key, anomalous_key),
    ):
        partners += [
            seat(owned, "1", "HOLDING", f"{owner}000100", month) for month in months
        ]
    partners += [seat(anomalous_key, "2", f"NEW {n}", "2", months[1]) for n in range(4)]

    scores_df = score_companies(
        make_df(spark, "empresas_historico", history),
        make_df(spark, "socios", partners),
    )
    ranked = collect_tuples(
        scores_df.orderBy("audit_rank").select("cnpj", "audit_rank", "score", "reasons")
    )
    ownership_reasons = "company_owners,holdings,circular_ownership"
    assert [(key, rank, reasons) for key, rank, _, reasons in ranked[:2]] == [
        (anomalous_key, 1, f"capital_jump,renamings,partner_churn,{ownership_reasons}"),
        (cross_owner_key, 2, ownership_reasons),
    ]
    assert len(ranked) == 100 and {row[1:] for row in ranked[2:]} == {(3, 0.0, "")}


def test_audit_ranking_covers_every_company(spark, odd_dir):
    scores_df = predictions.suspicious_company_scores(spark, odd_dir)
    pdf = scores_df.select("cnpj", "audit_rank", "score").toPandas()
    expected_keys = run_sql(odd_dir, "SELECT DISTINCT cnpj FROM empresas_historico")
    assert_same_rows([(key,) for key in pdf.cnpj], expected_keys)
    assert (pdf.audit_rank == pdf.score.rank(method="min", ascending=False)).all()
