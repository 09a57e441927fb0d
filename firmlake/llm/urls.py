"""Allow or block URLs by blocklist and by host and path rules, using only DataFrame functions.

Both the blocklist and the rules may be far too large to broadcast. They share one blocked Bloom
filter, which is probed with each URL's canonical form and every host suffix and path prefix that
could match a rule. Only candidate matches reach the exact hash join.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from firmlake.llm.bloom import BloomFilterLookup
from firmlake.operators.skew import skew_join
from firmlake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)="


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group_index)


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Scheme, credentials, ``www.``, default ports, trailing slashes, the fragment and tracking
    parameters are dropped, and the remaining parameters are sorted.
    """
    host_port = substring_index(url_host(url), "@", -1)
    host = regexp_replace(host_port, r"^www\.|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(host, rtrim(url_path(url), lit("/")))
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", base_url, query))


def apply_url_rules(
    rows: DataFrame, listed: DataFrame, rules: DataFrame, bits_per_key: float = 12
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to rows that have a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest match takes precedence, and block rules win
    ties. If no rule matches, a URL is blocked when its canonical form matches that of a ``url`` in
    the ``listed`` blocklist, where the scheme is optional.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Each input row is
    returned once, including duplicates; existing columns with the new names are replaced. Entries
    without a host or a known verdict are ignored, and a null rule path is treated as empty.
    """
    lookup = BloomFilterLookup(_build_lookup_entries(listed, rules), bits_per_key)
    is_blocked = col("verdict") == BLOCK
    best_match = F.max(struct(F.length("rule"), is_blocked, "rule", "verdict"))
    matches = (
        lookup.join(_candidate_keys(rows.select("url"), lookup.entries))
        .groupBy("url")
        .agg(best_match.alias("best"), bool_or(col("rule").isNull()).alias("listed"))
    )
    packed = rows.select("url", struct("*").alias("row"))
    new_columns = {
        "host": url_host(col("url")),
        "path": url_path(col("url")),
        "rule": col("best.rule"),
        "verdict": coalesce("best.verdict", lit(ALLOW)),
        "listed": coalesce("listed", lit(False)),
    }
    passthrough_columns = {
        name: col("row")[name] for name in rows.drop(*new_columns).columns
    }
    joined = skew_join(packed, materialize(matches), ["url"], "left")
    return joined.select(
        *(
            value.alias(name)
            for name, value in (passthrough_columns | new_columns).items()
        )
    )


def _lookup_key(host: Column, address: Column) -> Column:
    """Build a join key from a rule's host and path, or from an empty host and a canonical URL."""
    return struct(host.alias("host"), address.alias("address")).alias("key")


def _build_lookup_entries(listed: DataFrame, rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    url = when(col("url").contains("://"), col("url"))
    canonical = canonical_url(url.otherwise(concat(lit("://"), "url")))
    return (
        listed.select(_lookup_key(lit(""), canonical), lit(None), lit(BLOCK))
        .union(
            valid_rules.select(_lookup_key(host, path), concat(host, path), "verdict")
        )
        .toDF("key", "rule", "verdict")
        .filter(col("key.address").isNotNull())
        .distinct()
    )


def _candidate_keys(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Explode each ``url`` into one row per lookup ``key`` that could match it."""
    # Safe to collect: the size of both sets is bounded by the length of the longest rule.
    host_depths, path_lengths = (
        entries.filter(col("rule").isNotNull())
        .agg(
            collect_set(size(split("key.host", r"\."))),
            collect_set(F.length("key.address")),
        )
        .first()
    )
    url = col("url")
    host_suffixes = array(
        *(substring_index("host", ".", -depth) for depth in host_depths)
    )
    path_prefixes = array(*(substring("path", 1, length) for length in path_lengths))
    url_parts = urls.select(
        "url", url_host(url).alias("host"), url_path(url).alias("path")
    )
    url_parts = url_parts.filter("host != ''").select(
        "url",
        array_distinct(host_suffixes.cast("array<string>")).alias("hosts"),
        array_distinct(path_prefixes.cast("array<string>")).alias("paths"),
    )
    rule_keys = transform(
        "hosts", lambda host: transform("paths", lambda path: _lookup_key(host, path))
    )
    keys = array_append(flatten(rule_keys), _lookup_key(lit(""), canonical_url(url)))
    return url_parts.select("url", explode(keys).alias("key"))
