"""Reports on the relationships between companies and people."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import ownership
from firmlake.operators.cleaning import distinct_partners, normalise_partners
from firmlake.operators.history_reads import get_active_companies
from firmlake.operators.memberships import find_companies_sharing_people
from firmlake.operators.similarity import find_similar_names
from firmlake.operators.spellings import resolve_person_identities
from firmlake.queries.common import Source, read_input


def economic_groups(spark: SparkSession, data: Source) -> DataFrame:
    """Find the connected components of companies linked by ownership or shared individual partners.

    One row per month and company. Each group is identified by its smallest company key, so exposure
    or market share can be aggregated by group.
    """
    return ownership.find_economic_groups(read_input(spark, data, "socios"))


def ultimate_owners(spark: SparkSession, data: Source) -> DataFrame:
    """Find the ultimate parent companies of each company that has a corporate owner.

    One row per month, company and ultimate owner, with the shortest path length between them. The
    owner is null for a company owned only from within an ownership cycle.
    """
    return ownership.find_ultimate_owners(read_input(spark, data, "socios"))


def indirect_foreign_ownership(spark: SparkSession, data: Source) -> DataFrame:
    """Find the companies with direct or indirect foreign ownership.

    The gold flag covers direct partners only. For each month and company, this returns the nearest
    company in its ownership chain (including itself) that has a foreign partner.
    """
    return ownership.find_foreign_held(read_input(spark, data, "socios"))


def ownership_cycles(spark: SparkSession, data: Source) -> DataFrame:
    """Find the sets of companies that own one another (strongly connected components).

    A cycle obscures who is in control, especially if it has no external owner. One row per month
    and member.
    """
    return ownership.find_ownership_cycles(read_input(spark, data, "socios"))


def ownership_influence_rank(spark: SparkSession, data: Source) -> DataFrame:
    """Score each company's influence from its direct and indirect holdings across the registry.

    One row per month and company in the ownership graph. A subsidiary carries more weight if it
    owns other companies, and less if it has multiple owners.
    """
    return ownership.rank_influence(read_input(spark, data, "socios"))


def shared_partner_pairs(spark: SparkSession, data: Source) -> DataFrame:
    """Find related parties: pairs of companies that share individual partners.

    One row per month and pair. A ``jaccard`` near 1 means that largely the same people run both.
    """
    return find_companies_sharing_people(
        distinct_partners(read_input(spark, data, "socios"))
    )


def partner_identity_resolution(spark: SparkSession, data: Source) -> DataFrame:
    """Resolve spelling variants of a person's name that share the same masked document.

    One row per document and spelling, with the person's canonical name. Join the result to the
    partners to avoid counting a typo as a different person.
    """
    return resolve_person_identities(
        normalise_partners(read_input(spark, data, "socios"))
    )


def similar_company_names(spark: SparkSession, data: Source) -> DataFrame:
    """Find possible duplicate registrations by fuzzy matching the names of active companies.

    Returns every pair with a trigram Jaccard similarity of at least 0.8, with the exact score.
    """
    history = read_input(spark, data, "empresas_historico")
    return find_similar_names(get_active_companies(history, "razao_social"))
