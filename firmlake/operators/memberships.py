"""Company membership, turnover and tenure metrics from monthly snapshots of cleaned partners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    struct,
    zeroifnull,
)

from firmlake.operators.cleaning import PARTNER_PREFERENCE
from firmlake.operators.skew import (
    prune_singleton_groups,
    skew_join,
    generate_tiled_pairs,
)
from firmlake.operators.snapshots import month_at, aggregate_by_month
from firmlake.schemas import (
    KEY,
    MEMBERSHIP_KEY,
    MONTH,
    PERSON_PARTNER,
    ROLE,
    UNKNOWN_NAME,
)
from firmlake.storage.scratch import materialize

# Composite key that identifies a person.
PERSON_KEY = ("nome_socio", "documento_socio")


def people(partners: DataFrame) -> DataFrame:
    """Return the memberships of individuals identifiable by both a name and a document."""
    is_identifiable = (
        (col("tipo_socio") == PERSON_PARTNER)
        & col("documento_socio").isNotNull()
        & ~col("nome_socio").isin("", UNKNOWN_NAME)
    )
    return partners.filter(is_identifiable).select(MONTH, KEY, *PERSON_KEY)


def compute_turnover(partners: DataFrame, months: Sequence[str]) -> DataFrame:
    """Count partner changes since the previous snapshot, per company and month.

    ``partners`` holds normalised rows and may contain duplicates. ``months`` lists all snapshot
    months in order. Companies with no partner or role changes are omitted.
    """
    monthly_records = aggregate_by_month(F.min, struct(*PARTNER_PREFERENCE), months)
    month_index = col("position")
    current = col("seat")
    previous = get("seats", month_index - 1)
    is_retained = previous.isNotNull() & current.isNotNull()
    return (
        partners.groupBy(*MEMBERSHIP_KEY)
        .agg(monthly_records.alias("seats"))
        .select(KEY, "seats", posexplode_outer("seats").alias("position", "seat"))
        .filter(
            month_index.between(1, len(months) - 1)
            & (previous.isNotNull() | current.isNotNull())
        )
        .groupBy(month_at(month_index, months).alias(MONTH), KEY)
        .agg(
            count_if(previous.isNull()).alias("joined"),
            count_if(current.isNull()).alias("departed"),
            count_if(is_retained).alias("stayed"),
            count_if(is_retained & ~previous[ROLE].eqNullSafe(current[ROLE])).alias(
                "role_changed"
            ),
        )
        .filter("joined + departed + role_changed > 0")
    )


def compute_tenure_periods(partners: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return one row per run of consecutive snapshots in ``months`` that contain a membership.

    ``partners`` holds normalised rows; duplicates do not affect the result.
    """
    start_index = col("first")
    run_length = col("snapshots")
    # A run ends at the next month with no rows, at the latest the slot after the last snapshot.
    remaining_counts = F.slice("sightings", start_index + 1, len(months) + 1)
    return (
        partners.groupBy(*MEMBERSHIP_KEY)
        .agg(aggregate_by_month(count, lit(1), months).alias("sightings"))
        .select("*", posexplode_outer("sightings").alias("first", "rows"))
        .filter(
            (col("rows") > 0) & (zeroifnull(get("sightings", start_index - 1)) == 0)
        )
        .withColumn("snapshots", (array_position(remaining_counts, 0) - 1).cast("int"))
        .select(
            *MEMBERSHIP_KEY,
            month_at(start_index, months).alias("first_month"),
            month_at(start_index + run_length - 1, months).alias("last_month"),
            run_length,
            (start_index + run_length == len(months)).alias("ongoing"),
        )
    )


def compute_portfolios(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute monthly company counts and total capital for each person in multiple companies."""
    company_month_key = [KEY, MONTH]
    partners = materialize(partners.select(MONTH, *MEMBERSHIP_KEY))
    capital = companies.select(
        *company_month_key, "capital_social", lit(True).alias("known")
    )
    company_stats = (
        partners.groupBy(*company_month_key)
        .count()
        .join(capital, company_month_key, "left")
    )
    return (
        skew_join(
            prune_singleton_groups(people(partners), [*PERSON_KEY, MONTH]),
            company_stats,
            company_month_key,
        )
        .groupBy(MONTH, *PERSON_KEY)
        .agg(
            count("*").alias("companies"),
            count_if(col("count") == 1).alias("sole_partner_in"),
            count("known").alias("known_companies"),
            F.sum(col("capital_social").cast("double")).alias("capital_total"),
        )
        .filter(col("companies") > 1)
    )


def find_companies_sharing_people(partners: DataFrame) -> DataFrame:
    """Find company pairs that share people each month, with the shared count and Jaccard index.

    Group size is not capped, so a person in n companies generates n(n-1)/2 result rows. Pair
    generation is distributed across tiles, and the many single-company people are pruned first.
    """
    person_month_key = [*PERSON_KEY, MONTH]
    memberships = people(materialize(partners.select(MONTH, *MEMBERSHIP_KEY)))
    people_counts = memberships.groupBy(KEY, MONTH).agg(count("*").alias("people"))
    candidates = skew_join(
        prune_singleton_groups(memberships, person_month_key),
        people_counts,
        [KEY, MONTH],
    ).select(*person_month_key, "group_size", struct(KEY, "people").alias("company"))
    a = col("a")
    b = col("b")
    shared_count = count("*")
    return (
        generate_tiled_pairs(materialize(candidates), person_month_key, "company")
        .groupBy(MONTH, a[KEY].alias("cnpj_a"), b[KEY].alias("cnpj_b"))
        .agg(
            shared_count.alias("shared_people"),
            (shared_count / (F.max(a["people"] + b["people"]) - shared_count)).alias(
                "jaccard"
            ),
        )
    )
