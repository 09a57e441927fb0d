"""Audit bronze-to-gold data loss caused by deduplication, masking, hash collisions and joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    get,
    lag,
    lit,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from firmlake.functions.attributes import (
    attributes_struct,
    changed_fields,
    concat_attributes,
    matching_condition_names,
)
from firmlake.functions.documents import is_masked, is_masked_all_nines
from firmlake.operators.cleaning import (
    RAW_DOCUMENT,
    normalise_companies,
    normalise_partners,
)
from firmlake.operators.skew import prune_singleton_groups
from firmlake.operators.snapshots import month_at, aggregate_by_month, list_months
from firmlake.operators.validation import filter_valid_rows
from firmlake.schemas import (
    FOREIGN_PARTNER,
    COMPANIES,
    COMPANY_ATTRIBUTES,
    KEY,
    MEMBERSHIP_KEY,
    MONTH,
    PARTNERS,
    Entity,
)


def find_conflicting_duplicates(companies: DataFrame) -> DataFrame:
    """Find companies whose normalised bronze rows conflict within a month, and in which fields."""
    # Wrap each column in a struct so that min and max don't skip nulls.
    conflict_checks = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in COMPANY_ATTRIBUTES
    }
    return (
        prune_singleton_groups(normalise_companies(companies), [KEY, MONTH])
        .groupBy(KEY, MONTH, *COMPANY_ATTRIBUTES)
        .count()
        .groupBy(KEY, MONTH)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variants"),
            matching_condition_names(conflict_checks).alias("conflicting_fields"),
        )
        .filter(col("variants") > 1)
        .select(MONTH, KEY, "row_count", "variants", "conflicting_fields")
    )


def find_mask_collisions(partners: DataFrame) -> DataFrame:
    """Find silver partners for which distinct bronze documents collide after masking.

    ``flag_conflict`` is true if only some of them are foreign. Raw documents are never returned.
    """
    is_foreign = col("is_estrangeiro")
    return (
        prune_singleton_groups(
            normalise_partners(partners), [KEY, MONTH, "documento_socio"]
        )
        .groupBy(*MEMBERSHIP_KEY, MONTH, RAW_DOCUMENT, is_foreign)
        .count()
        .groupBy(MONTH, *MEMBERSHIP_KEY)
        .agg(
            count_if(~is_masked(col(RAW_DOCUMENT))).alias("documents"),
            F.sum("count").alias("row_count"),
            (F.min(is_foreign) != F.max(is_foreign)).alias("flag_conflict"),
        )
        .filter(col("documents") > 1)
    )


def find_change_hash_collisions(snapshots: DataFrame) -> DataFrame:
    """Find changes between a company's consecutive cleaned rows that the change hash misses."""
    row = struct(
        MONTH, attributes_struct().alias("values"), concat_attributes().alias("text")
    )
    previous = col("previous")
    return (
        snapshots.withColumn(
            "previous", lag(row).over(Window.partitionBy(KEY).orderBy(MONTH))
        )
        .filter(
            (previous["values"] != attributes_struct())
            & (previous["text"] == concat_attributes())
        )
        .select(
            MONTH,
            KEY,
            previous[MONTH].alias("previous_month"),
            changed_fields(previous["values"], attributes_struct()).alias(
                "changed_fields"
            ),
        )
    )


def find_unmatched_keys(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Find valid keys present in only one bronze table per month, with their last matched month."""
    key_dfs = [
        filter_valid_rows(df, entity).select(
            KEY, MONTH, lit(entity == COMPANIES).alias("is_company")
        )
        for entity, df in ((COMPANIES, companies), (PARTNERS, partners))
    ]
    only_companies = bool_and("is_company")
    only_partners = ~bool_or("is_company")
    gap = when(only_companies, "no_partner").when(only_partners, "no_company")
    matched_month = when(col("gap").isNull(), col(MONTH))
    running_window = Window.partitionBy(KEY).orderBy(MONTH)
    return (
        key_dfs[0]
        .union(key_dfs[1])
        .groupBy(MONTH, KEY)
        .agg(gap.alias("gap"), count("*").alias("row_count"))
        .withColumn("last_matched_month", F.max(matched_month).over(running_window))
        .filter(col("gap").isNotNull())
    )


def find_inconsistent_foreign_flags(partners: DataFrame) -> DataFrame:
    """Find companies, per month, whose foreign flag disagrees with the other foreign indicators.

    The flag is derived solely from an all-nines document. The other indicators are the foreign
    partner type and an unflagged document whose visible digits are all nines, usually because it
    was masked at the source. ``partners`` must be cleaned with masking enabled.
    """
    is_flagged = col("is_estrangeiro")
    has_foreign_type = col("tipo_socio") == FOREIGN_PARTNER
    is_all_nines = is_masked_all_nines(col("documento_socio"))
    indicators = {
        "flagged_partners": is_flagged,
        "abroad_partners": has_foreign_type,
        "masked_placeholders": is_all_nines & ~is_flagged,
    }
    # All-nines covers flagged partners, and omitting the flag lets the filter precede deduplication.
    return (
        partners.filter(has_foreign_type | is_all_nines)
        .groupBy(MONTH, KEY)
        .agg(
            *(count_if(condition).alias(name) for name, condition in indicators.items())
        )
        .filter("(flagged_partners > 0) != (abroad_partners + masked_placeholders > 0)")
    )


def compute_key_coverage(df: DataFrame, entity: Entity) -> DataFrame:
    """Count a bronze table's companies per month, and those added or missing since the last one.

    ``returned_later`` counts missing companies that reappear in a later month. If most do, the
    snapshots are incomplete, and closing missing companies would corrupt the history.
    """
    months = list_months(df)
    month_index = col("position")
    in_current = col("rows") > 0
    in_previous = get("sightings", month_index - 1) > 0
    in_later = array_max(F.slice("sightings", month_index + 2, len(months))) > 0
    return (
        filter_valid_rows(df, entity)
        .groupBy(KEY)
        .agg(aggregate_by_month(count, lit(1), months).alias("sightings"))
        .select("sightings", posexplode_outer("sightings").alias("position", "rows"))
        .filter(month_index < len(months))
        .groupBy(
            lit(entity.name).alias("entity"), month_at(month_index, months).alias(MONTH)
        )
        .agg(
            count_if(in_current).alias("companies"),
            count_if(in_current & ~in_previous).alias("arrived"),
            count_if(in_previous & ~in_current).alias("missing"),
            count_if(in_previous & ~in_current & in_later).alias("returned_later"),
            try_divide(
                count_if(in_previous & ~in_current), count_if(in_previous)
            ).alias("missing_share"),
        )
    )
