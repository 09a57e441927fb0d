"""Profile the bronze tables: column statistics, cast failures and unlisted codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    length,
    lit,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from firmlake.functions.numbers import to_float, to_integer
from firmlake.operators.skew import skew_join
from firmlake.schemas import COMPANIES, ENTITIES, KEY, MONTH, PARTNERS, ROLE

# Cast function for each column that is numeric in silver.
TYPED_COLUMNS = {
    "natureza_juridica": to_integer,
    "qualificacao_responsavel": to_integer,
    "capital_social": to_float,
    "tipo_socio": to_integer,
}

# Reference code list for each coded column.
CODE_LISTS = {
    "natureza_juridica": "natureza",
    "qualificacao_responsavel": "qualificacao",
    "cod_porte": "porte",
    "tipo_socio": "tipo_socio",
    ROLE: "qualificacao",
}


def unpivot_columns(
    companies: DataFrame, partners: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Unpivot the given columns of both tables into ``column_name`` and ``value`` rows."""
    company_values, partner_values = (
        df.withColumns({"entity": lit(entity.name), "company": col(KEY)}).unpivot(
            ["entity", MONTH, "company"],
            [name for name in entity.fields if name in columns],
            "column_name",
            "value",
        )
        for entity, df in ((COMPANIES, companies), (PARTNERS, partners))
    )
    return company_values.union(partner_values)


def profile_columns(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Compute row, null, blank and distinct counts and lengths per entity, month and column."""
    columns = [[entity.name, name] for entity in ENTITIES for name in entity.fields]
    # Every distinct value is shuffled, so use a compact index instead of entity and column names.
    company_values, partner_values = (
        df.select(MONTH, posexplode(array(*entity.fields)).alias("number", "value"))
        for entity, df in zip(ENTITIES, (companies, partners))
    )
    partner_values = partner_values.withColumn(
        "number", col("number") + len(COMPANIES.fields)
    )
    column = lit(columns)[col("number")]
    value = col("value")
    row_count = col("count")
    return (
        company_values.union(partner_values)
        .groupBy("value", MONTH, "number")
        .count()
        .groupBy(column[0].alias("entity"), MONTH, column[1].alias("column_name"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", row_count).otherwise(0)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_cast_failures(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Count values that cast to null, by ``shape``: the text with each digit run replaced by 9."""
    value = col("value")
    cast_failed = coalesce(
        *(
            when(col("column_name") == name, cast_fn(value).isNull())
            for name, cast_fn in TYPED_COLUMNS.items()
        )
    )
    return (
        unpivot_columns(companies, partners, list(TYPED_COLUMNS))
        .filter(value.isNotNull() & cast_failed)
        .groupBy(
            MONTH, "column_name", regexp_replace(value, "[0-9]+", "9").alias("shape")
        )
        .agg(count("*").alias("lost_rows"), F.min(value).alias("example"))
    )


def find_unlisted_codes(
    companies: DataFrame, partners: DataFrame, codes: DataFrame
) -> DataFrame:
    """Find codes with no exact match in their code list, with usage counts and month range."""
    domain_by_column = create_map(
        *(lit(text) for pair in CODE_LISTS.items() for text in pair)
    )
    used_codes = (
        unpivot_columns(companies, partners, list(CODE_LISTS))
        .filter(col("value").isNotNull())
        .withColumns(
            {"dominio": domain_by_column[col("column_name")], "codigo": col("value")}
        )
    )
    return (
        skew_join(used_codes, codes, ["dominio", "codigo"], "anti")
        .groupBy("column_name", col("codigo").alias("code"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("company").alias("companies"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
        )
    )
