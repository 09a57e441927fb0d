"""Exact trigram similarity join on company names, without an all-pairs comparison.

This applies prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) recursively. Each name's
trigrams are sorted by ascending frequency. Similar names differ in only a few trigrams, so their
first shared trigram lies in a short prefix of both. Each name is assigned to one bucket per prefix
trigram. Large buckets are split in the same way on the second shared trigram, and so on. Only names
that share a bucket are compared, and every similar pair is guaranteed to share one.

The trigram vocabulary is bounded, so more names mean larger buckets and more splitting. Each bucket
is therefore shuffled once and split in memory, unless it is too large for a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_union,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from firmlake.operators.bucket_tasks import (
    BITMAP_WORDS,
    EPSILON,
    NAME_COLUMNS,
    CandidateFilter,
)
from firmlake.operators.skew import (
    TILE_SIDE,
    prune_singleton_groups,
    skew_join,
    spread_by_size,
    tiled_join,
    generate_tiled_pairs,
)
from firmlake.schemas import KEY
from firmlake.storage.scratch import materialize, materialize_measured

# Within a task, adding a name to another bucket costs about as much as pruning this many pairs.
PAIRS_PER_ENTRY = 30

# Buckets with more names than this are split by Spark before being sent to a task.
NAMES_PER_TASK = 250_000

_NAME = "razao_social"
_MAX_DEPTH = 6
# Small buckets are filtered together, in batches of about this many entries.
_ENTRIES_PER_LOT = 25_000
# Number of hash bins for trigram counts, fixed so the counts fit in a task for any input size.
_FREQUENCY_CELLS = 2**17
# The first size class that gets a ``wide`` bitmap (64+ trigrams), and its maximum width in words.
_FIRST_WIDE_CLASS, _MAX_WIDE_WORDS = 3, 512


def trigrams(text: Column) -> Column:
    """Return the distinct substrings of three code points in ``text``."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def find_similar_names(companies: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all company pairs whose name trigrams have Jaccard ``similarity`` >= ``threshold``.

    ``companies`` must have one row per key. Names shorter than three characters never match.
    """
    company_names = materialize(companies.filter(length(_NAME) >= 3).select(KEY, _NAME))
    exact_matches = generate_tiled_pairs(
        prune_singleton_groups(company_names, [_NAME]), [_NAME], KEY
    )

    fuzzy_matches = _find_similar_pairs(
        company_names.groupBy(_NAME).agg(F.min(KEY).alias("id")), threshold
    )
    for side in "ab":
        side_companies = company_names.select(
            col(KEY).alias(side), col(_NAME).alias(f"name_{side}")
        )
        fuzzy_matches = tiled_join(
            side_companies, materialize(fuzzy_matches), f"name_{side}"
        ).drop(f"name_{side}")
    return fuzzy_matches.select(
        least("a", "b").alias("cnpj_a"),
        greatest("a", "b").alias("cnpj_b"),
        "similarity",
    ).union(exact_matches.select("a", "b", lit(1.0)))


def _find_similar_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs (``name_a``, ``name_b``) among distinct names keyed by ``id``."""
    names, metrics = materialize_measured(names, characters=F.sum(length(_NAME)))
    signatures = _build_signatures(
        spread_by_size(names, metrics["characters"] or 0, "id"), threshold
    )
    a, b = col("a"), col("b")
    total_size = a["size"] + b["size"]
    min_overlap = total_size * (threshold / (1 + threshold)) - EPSILON
    # Each differing bit implies at least one trigram that occurs in only one of the names.
    hamming_distance = sum(
        bit_count(a[word].bitwiseXOR(b[word])) for word in BITMAP_WORDS
    )
    wide_bit_counts = zip_with(
        a["wide"], b["wide"], lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    wide_hamming_distance = coalesce(
        aggregate(wide_bit_counts, lit(0), lambda acc, x: acc + x), lit(0)
    )
    candidates = (
        generate_tiled_pairs(
            _assign_buckets(signatures, threshold), ["bucket"], "member"
        )
        .filter(
            (hamming_distance <= total_size - 2 * min_overlap)
            & (least(a["usable"], b["usable"]) >= min_overlap)
        )
        .filter(wide_hamming_distance <= total_size - 2 * min_overlap)
        .select(a["id"].alias("id_a"), b["id"].alias("id_b"))
        .distinct()
    )
    for side in "ab":
        name_lookup = names.select(
            col("id").alias(f"id_{side}"), col(_NAME).alias(f"name_{side}")
        )
        candidates = skew_join(candidates, name_lookup, [f"id_{side}"])
    trigram_sets = trigrams(col("name_a")), trigrams(col("name_b"))
    similarity = F.size(array_intersect(*trigram_sets)) / F.size(
        array_union(*trigram_sets)
    )
    scored = candidates.select("name_a", "name_b", similarity.alias("similarity"))
    return scored.filter(col("similarity") >= threshold)


def _assign_buckets(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return a ``member`` row for each name and each bucket in which it must be compared."""
    entries, entry_count = signatures, 0
    task_sized_parts, final_parts = [], []
    for depth in range(1, _MAX_DEPTH + 1):
        entry_count += entries.agg(F.sum(col("spare") + 1)).first()[0] or 0
        entries = _index_by_next_trigram(entries).withColumn("depth", lit(depth))
        bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("group_size"))
        oversized, metrics = materialize_measured(
            bucket_sizes.filter(col("group_size") > NAMES_PER_TASK)
        )
        if not metrics["rows"]:
            task_sized_parts.append(entries)
            break
        task_sized_parts.append(skew_join(entries, oversized, ["bucket"], "anti"))
        entries = materialize(skew_join(entries, oversized, ["bucket"]))
        # If the last split barely shrank a bucket, its names really are similar, so stop splitting.
        should_split = (col("group_size") < 0.95 * col("parent_size")) & lit(
            depth < _MAX_DEPTH
        )
        # Very short names may share no further trigram, so compare them at this depth as well.
        leaf_entries = entries.filter(~should_split | (col("overlap") <= depth))
        final_parts.append(
            leaf_entries.withColumn("usable", col("overlap") + col("spare"))
        )
        entries = entries.filter(should_split).drop("parent_size")
        entries = entries.withColumnRenamed("group_size", "parent_size")

    final_parts.append(
        _filter_candidates(
            reduce(DataFrame.unionByName, task_sized_parts), entry_count, threshold
        )
    )
    member = struct("id", "size", "usable", *BITMAP_WORDS, "wide").alias("member")
    return reduce(
        DataFrame.union, (part["bucket", "group_size", member] for part in final_parts)
    )


def _filter_candidates(entries: DataFrame, count: int, threshold: float) -> DataFrame:
    """Keep entries that may have a match in their final bucket; ``count`` bounds the input size."""
    candidate_filter = CandidateFilter(
        threshold, PAIRS_PER_ENTRY, _MAX_DEPTH, max_pairs=TILE_SIDE**2
    )
    extra_cols = lit(None).cast("int").alias("usable"), lit(None).cast("bigint").alias(
        "group_size"
    )
    schema = entries.select(*NAME_COLUMNS, "bucket", *extra_cols).schema.toNullable()
    batch_id = pmod("bucket", lit(count // _ENTRIES_PER_LOT + 1))
    batches = spread_by_size(
        entries.drop("parent_size").withColumn("lot", batch_id), count, "lot"
    )
    return materialize(
        batches.groupBy("lot").applyInArrow(
            lambda table: candidate_filter.sift(table), schema
        )
    )


def _build_signatures(names: DataFrame, threshold: float) -> DataFrame:
    """Build each name's trigram bitmap, rarest-first prefix and skip budget (``spare``).

    ``overlap`` is the minimum number of trigrams the name shares with any similar name.

    Frequencies are broadcast so that a name's trigrams are never shuffled. Hash collisions inflate
    some frequencies but cause no false negatives: any ordering works as long as all names use it.
    """
    occurrences = (
        names.select("id", explode(trigrams(col(_NAME))).alias("trigram"))
        .withColumn("code", pmod(xxhash64("trigram"), lit(2**32)))
        .withColumn("cell", col("code") % _FREQUENCY_CELLS)
    )
    frequencies = materialize(occurrences.groupBy("cell").count())
    # Tokens sort by frequency. Token collisions only produce extra candidates.
    token = least("count", lit(2**30)) * 2**32 + col("code")
    bit_index = col("token") % (64 * len(BITMAP_WORDS))
    bitmap_words = [
        bit_or(when(floor(bit_index / 64) == i, _mask(bit_index)).otherwise(0)).alias(
            word
        )
        for i, word in enumerate(BITMAP_WORDS)
    ]
    size, overlap = col("size"), col("overlap")
    # The frequency bits can be dropped once the tokens are sorted.
    prefix = F.slice("rarest", 1, col("spare") + _MAX_DEPTH)
    compact_prefix = transform(prefix, lambda token: (token % 2**31).cast("int"))
    # Compare each pair in the size class of its smaller name, to separate long and short names.
    size_classes = sequence(*(floor(log(4.0, bound)) for bound in (overlap, size)))
    signatures = materialize(
        occurrences.join(broadcast(frequencies), "cell")
        .select("id", token.alias("token"))
        .groupBy("id")
        .agg(sort_array(collect_list("token")).alias("rarest"), *bitmap_words)
        .withColumn("size", F.size("rarest"))
        .withColumn("overlap", ceil(size * threshold - EPSILON).cast("int"))
        .withColumn("spare", size - overlap)
        .withColumn("bucket", explode(size_classes))
        .withColumn("wide", _wide_bitmap(col("rarest"), col("bucket")))
        .withColumn("rarest", compact_prefix)
    )
    return signatures.withColumn("parent_size", lit(2**62))


def _wide_bitmap(tokens: Column, size_class: Column) -> Column:
    """Build a bitmap with two bits per trigram allowed by the size class; null for short names.

    Long names saturate the small bitmap. Without this filter, every pair of long names would be a
    candidate, and their full strings would have to be shuffled and compared.
    """
    num_words = least(F.pow(4.0, size_class + 1) * 2 / 64, lit(_MAX_WIDE_WORDS)).cast(
        "int"
    )

    def build_word(word_index: Column) -> Column:
        word_tokens = F.filter(
            tokens, lambda token: shiftright(token, 6) % num_words == word_index
        )
        zero = lit(0).cast("bigint")
        return aggregate(
            word_tokens, zero, lambda acc, token: acc.bitwiseOR(_mask(token))
        )

    bitmap_words = transform(sequence(lit(0), num_words - 1), build_word)
    return when(size_class >= _FIRST_WIDE_CLASS, bitmap_words)


def _mask(bit_index: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )


def _index_by_next_trigram(entries: DataFrame) -> DataFrame:
    """Emit one entry per possible next shared trigram, reducing ``spare`` by the number skipped."""
    skipped = col("skipped")
    prefix_tokens = posexplode(F.slice("rarest", 1, col("spare") + 1)).alias(
        "skipped", "token"
    )
    updated_cols = {
        "bucket": xxhash64("bucket", "token"),
        "spare": col("spare") - skipped,
        "rarest": F.slice("rarest", skipped + 2, F.size("rarest")),
    }
    return (
        entries.select("*", prefix_tokens)
        .withColumns(updated_cols)
        .drop("skipped", "token")
    )
