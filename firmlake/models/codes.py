"""Predict company codes from other attributes, to impute missing values and flag anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    lit,
    log10,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
    when,
)

from firmlake.models.classifier import classify
from firmlake.schemas import KEY

# Codes for a declared company size: micro, small and other.
DECLARED_SIZES = ("01", "03", "05")


def predict_sizes(companies: DataFrame) -> tuple[DataFrame, float | None]:
    """Return each company's predicted size code, and the holdout accuracy.

    Capital is the strongest predictor. It is binned on both a coarse and a fine log scale so that
    it outweighs legal form and name, which are highly correlated.
    """
    log10_capital = log10("capital_social")
    tokens = array(
        _feature_token("capital", floor(log10_capital * 2)),
        _feature_token("fine capital", floor(log10_capital * 5)),
        _feature_token("form", col("natureza_juridica")),
        _feature_token("role", col("qualificacao_responsavel")),
        _feature_token("last", try_element_at(_tokenize_name(), lit(-1))),
    )
    declared_size = when(col("cod_porte").isin(*DECLARED_SIZES), col("cod_porte"))
    scored, accuracy = classify(
        companies, declared_size, tokens, fallback=DECLARED_SIZES[0]
    )
    predicted = col("predicted").alias("predicted_porte")
    return (
        scored.select(KEY, "cod_porte", "held_out", predicted, "confidence"),
        accuracy,
    )


def predict_legal_forms(companies: DataFrame) -> tuple[DataFrame, float | None]:
    """Return each company's legal form predicted from its name alone, and the holdout accuracy."""
    examples = companies.select(KEY, "razao_social", "natureza_juridica")
    scored, accuracy = classify(examples, col("natureza_juridica"), _tokenize_name())
    predicted = col("predicted").alias("predicted_natureza")
    return (
        scored.select(KEY, "natureza_juridica", "held_out", predicted, "confidence"),
        accuracy,
    )


def _tokenize_name() -> Column:
    """Split the company name on whitespace, replacing every digit with 9.

    Numbers are matched by format because sole traders' names end in a document number.
    """
    normalised = regexp_replace("razao_social", "[0-9]", "9")
    return regexp_extract_all(normalised, lit(r"[^\s\h]+"), 0)


def _feature_token(prefix: str, value: Column) -> Column:
    return concat(lit(f"{prefix} "), value.cast("string"))
