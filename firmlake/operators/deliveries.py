"""Validate delivery archives, files and manifests, and add provenance to their records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from firmlake.functions.dates import format_load_time
from firmlake.functions.filenames import entity_of, matches_entity_file
from firmlake.operators.skew import skew_join
from firmlake.schemas import COMPANIES, LOADED_AT, MONTH, PARTNERS, Entity
from firmlake.sources.delimited import file_text
from firmlake.sources.manifests import list_archives

ROW_COUNTS = {COMPANIES: "company_rows", PARTNERS: "partner_rows"}


def compute_delivery_outcomes(inspected_archives: DataFrame) -> DataFrame:
    """Return the layer at which each delivery fails (``stopped_at``) and the ``cause``, if any.

    A delivery fails at ``raw`` if an archive is unreadable, and at ``bronze`` if it lacks company
    or partner rows. Failed deliveries must not be loaded.
    """

    def count_lines(entity: Entity) -> Column:
        line_count = when(entity_of(col("entry_name")) == entity.name, col("lines"))
        return F.sum(line_count.otherwise(0))

    is_corrupt = col("damage").isNotNull()
    cause = (
        when(is_corrupt, col("damage"))
        .when(col("company_rows") == 0, "no company rows")
        .when(col("partner_rows") == 0, "no partner rows")
    )
    return (
        inspected_archives.select(
            MONTH, "entrega_id", "nome", "erro", inline_outer("entries")
        )
        .groupBy(MONTH, "entrega_id")
        .agg(
            F.min(concat("nome", lit(": "), "erro")).alias("damage"),
            *(count_lines(entity).alias(name) for entity, name in ROW_COUNTS.items()),
        )
        .select(
            MONTH,
            "entrega_id",
            when(is_corrupt, "raw")
            .when(cause.isNotNull(), "bronze")
            .alias("stopped_at"),
            cause.isNotNull().cast("int").alias("exit_code"),
            *(when(~is_corrupt, col(name)).alias(name) for name in ROW_COUNTS.values()),
            cause.alias("cause"),
        )
    )


def compute_month_outcomes(deliveries: DataFrame) -> DataFrame:
    """Return each month's delivery count, earliest failing layer and failure count at that layer."""
    raw_failures = count_if(col("stopped_at") == "raw")
    total_failures = count("stopped_at")
    return deliveries.groupBy(MONTH).agg(
        count("*").alias("deliveries"),
        when(raw_failures > 0, raw_failures)
        .otherwise(total_failures)
        .alias("deliveries_stopped"),
        when(raw_failures > 0, "raw")
        .when(total_failures > 0, "bronze")
        .alias("stopped_at"),
        F.max("data_execucao").alias("data_execucao"),
    )


def add_provenance(
    records: DataFrame, manifests: DataFrame, run_time: datetime
) -> DataFrame:
    """Add the load time and the delivery manifest's month and data version to each record.

    Without a manifest, month and version are derived from ``run_time``. Records whose manifest is
    unreadable are dropped, since their month is unknown.
    """
    loaded_at = format_load_time(run_time)
    # A struct makes the join null-safe, so files and manifests outside a delivery folder match too.
    join_key = struct("entrega_id").alias("delivery")
    metadata = manifests.select(join_key, "readable", MONTH, "versao_dados")
    no_manifest = col("readable").isNull()
    return (
        skew_join(records.select("*", join_key), metadata, ["delivery"], "left")
        .filter(no_manifest | col("readable"))
        .select(
            *records.columns,
            when(no_manifest, loaded_at[:7]).otherwise(col(MONTH)).alias(MONTH),
            when(no_manifest, loaded_at[:10])
            .otherwise(col("versao_dados"))
            .alias("versao_dados"),
            lit(loaded_at).alias(LOADED_AT),
        )
    )


def check_delivery_completeness(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return row counts and a completeness ``status`` for each delivery of extracted files.

    The status is the first of ``bad_manifest``, ``missing_file`` and ``empty_file`` that applies,
    otherwise ``ok``. A missing manifest is not an error.
    """
    is_data_file = entity_of(col("caminho")).isNotNull()
    line_count = when(is_data_file, regexp_count(file_text(), lit(r"\S[^\r\n]*")))
    lines_per_file = files.select("entrega_id", "caminho", line_count.alias("lines"))
    # The sum is null if a delivery has no file for that entity.
    row_totals = [
        F.sum(when(matches_entity_file(entity, col("caminho")), col("lines"))).alias(
            name
        )
        for entity, name in ROW_COUNTS.items()
    ]
    company_rows, partner_rows = (col(name) for name in ROW_COUNTS.values())
    status = (
        when(~col("readable"), "bad_manifest")
        .when(company_rows.isNull() | partner_rows.isNull(), "missing_file")
        .when((company_rows == 0) | (partner_rows == 0), "empty_file")
        .otherwise("ok")
    )
    return (
        lines_per_file.groupBy("entrega_id")
        .agg(*row_totals)
        .join(manifests.select("entrega_id", "readable"), "entrega_id", "full")
        .select(
            "entrega_id",
            col("readable").isNotNull().alias("has_manifest"),
            *(zeroifnull(name).alias(name) for name in ROW_COUNTS.values()),
            status.alias("status"),
        )
    )


def reconcile_files(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Reconcile files against manifests, marking each ``present``, ``missing`` or ``unlisted``.

    Manifest entries are relative to the delivery folder, so each must equal a path suffix that
    follows a slash. Exploding each path into these few suffixes allows an equi-join.
    """
    listed = list_archives(manifests).select(
        "entrega_id", col("extracted_file").alias("listed_name")
    )
    suffixes = regexp_extract_all("caminho", lit("(?s)/(?=(.*))"), 1)
    candidates = files.select(
        "entrega_id", "arquivo_id", explode(suffixes).alias("listed_name")
    )
    matched = listed.dropna().distinct().join(candidates, listed.columns, "left")
    unlisted = files.select("entrega_id", "arquivo_id").join(
        matched, "arquivo_id", "anti"
    )
    state = (
        when(col("arquivo_id").isNull(), "missing")
        .when(col("listed_name").isNull(), "unlisted")
        .otherwise("present")
    )
    return matched.unionByName(unlisted, allowMissingColumns=True).withColumn(
        "state", state
    )
