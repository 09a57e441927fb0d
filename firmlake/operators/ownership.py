"""Build and analyse the ownership graph from bronze partner rows.

A partner of type 1 is a company, and the first eight digits of its document are its key. Each month
is a separate graph. A node ID is the company key followed by the month, so all months are processed
together and, within a month, nodes sort in key order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    substr,
    substring,
    zeroifnull,
)

from firmlake.functions.documents import is_foreign, owner_key
from firmlake.graph.components import (
    connected_components,
    strongly_connected_components,
)
from firmlake.graph.edges import (
    to_bidirectional_edges,
    star_edges,
    with_endpoint_values,
)
from firmlake.graph.rank import page_rank
from firmlake.graph.reachability import find_all_origins, find_nearest_origins
from firmlake.operators.cleaning import normalise_partners
from firmlake.operators.memberships import PERSON_KEY, people
from firmlake.operators.skew import prune_singleton_groups, skew_join
from firmlake.operators.validation import filter_valid_rows
from firmlake.schemas import COMPANY_PARTNER, KEY, KEY_LENGTH, MONTH, PARTNERS
from firmlake.storage.scratch import materialize


def node_company_key(node: Column) -> Column:
    """Extract the company key from a node ID."""
    return substring(node, 1, KEY_LENGTH)


def build_ownership_edges(partners: DataFrame) -> DataFrame:
    """Build distinct edges from owner ``src`` to owned company ``dst``, excluding self-loops."""
    owner_node = concat(owner_key(col("documento_socio")), MONTH)
    return (
        filter_valid_rows(
            partners.filter(col("tipo_socio") == str(COMPANY_PARTNER)), PARTNERS
        )
        .select(owner_node.alias("src"), _company_node_id().alias("dst"))
        .filter("src != dst")
        .distinct()
    )


def find_economic_groups(partners: DataFrame) -> DataFrame:
    """Group companies into connected components, linked by ownership or shared people.

    ``group_id`` is the smallest company key in the group. An isolated company forms its own group.
    """
    person_month_key = [*PERSON_KEY, MONTH]
    memberships = people(normalise_partners(partners)).select(
        *person_month_key, _company_node_id().alias("node")
    )
    person_edges = star_edges(
        materialize(prune_singleton_groups(memberships, person_month_key)),
        person_month_key,
        "node",
    )
    components = connected_components(
        build_ownership_edges(partners).union(person_edges)
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )

    # The full join keeps owners that appear in edges but have no partner rows of their own.
    companies = (
        filter_valid_rows(partners, PARTNERS)
        .select(_company_node_id().alias("node"))
        .distinct()
    )
    return companies.join(
        skew_join(components, groups, ["component"]), "node", "full"
    ).select(
        *_month_and_key(),
        node_company_key(coalesce("first", "node")).alias("group_id"),
        coalesce("n", lit(1)).alias("group_size"),
    )


def find_ultimate_owners(partners: DataFrame) -> DataFrame:
    """Find each owned company's root owners (those with no incoming edges) and their distance.

    A company whose ownership chains all end in cycles gets one row with a null owner.
    """
    edges = materialize(build_ownership_edges(partners))
    nodes = (
        to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(bool_and("outgoing").alias("is_top"))
    )
    reachable = find_all_origins(
        edges, nodes.filter("is_top").withColumn("origin", col("node"))
    )
    unreachable = nodes.select("node").join(
        reachable.select("node").distinct(), "node", "anti"
    )
    owned = reachable.filter("steps > 0").unionByName(
        unreachable, allowMissingColumns=True
    )
    return owned.select(
        *_month_and_key(),
        node_company_key(col("origin")).alias("owner_cnpj"),
        col("steps").cast("int").alias("distance"),
    )


def find_foreign_held(partners: DataFrame) -> DataFrame:
    """Find companies with a foreign partner and all companies they own, directly or indirectly.

    ``source_cnpj`` is the nearest company in the ownership chain that has a foreign partner.
    """
    sources = (
        filter_valid_rows(partners, PARTNERS)
        .filter(is_foreign(col("documento_socio")))
        .select(_company_node_id().alias("node"), _company_node_id().alias("origin"))
        .distinct()
    )
    return find_nearest_origins(
        materialize(build_ownership_edges(partners)), sources
    ).select(
        *_month_and_key(),
        col("steps").cast("int").alias("distance"),
        node_company_key(col("origin")).alias("source_cnpj"),
    )


def find_ownership_cycles(partners: DataFrame) -> DataFrame:
    """Find companies in ownership cycles, grouped by strongly connected component.

    ``has_outside_owner`` flags components in which any member has an owner outside the component.
    """
    edges = materialize(build_ownership_edges(partners))
    components = materialize(strongly_connected_components(edges))
    is_external_edge = ~col("src_component").eqNullSafe(col("dst_component"))
    cycles = (
        with_endpoint_values(edges, components, "component", "left")
        .filter(col("dst_component").isNotNull())
        .groupBy(col("dst_component").alias("component"))
        .agg(
            node_company_key(F.min("dst")).alias("circle_id"),
            count_distinct("dst").alias("circle_size"),
            bool_or(is_external_edge).alias("has_outside_owner"),
        )
    )
    return skew_join(components, cycles, ["component"]).select(
        *_month_and_key(), "circle_id", "circle_size", "has_outside_owner"
    )


def rank_influence(partners: DataFrame) -> DataFrame:
    """Compute each node's direct holdings count and its PageRank over owned-to-owner edges."""
    reversed_edges = materialize(build_ownership_edges(partners).toDF("dst", "src"))
    holding_counts = reversed_edges.groupBy(col("dst").alias("node")).count()
    return (
        page_rank(reversed_edges)
        .join(holding_counts, "node", "left")
        .select(
            *_month_and_key(), zeroifnull("count").alias("direct_holdings"), "score"
        )
    )


def _company_node_id() -> Column:
    return concat(KEY, MONTH)


def _month_and_key() -> list[Column]:
    node = col("node")
    return [
        substr(node, lit(KEY_LENGTH + 1)).alias(MONTH),
        node_company_key(node).alias(KEY),
    ]
