"""Entity resolution for people whose names appear with several spellings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    from_json,
    left,
    levenshtein,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)

from firmlake.graph.components import connected_components
from firmlake.graph.edges import star_edges, with_endpoint_values
from firmlake.operators.memberships import people
from firmlake.operators.skew import (
    prune_singleton_groups,
    find_skewed_keys,
    skew_join,
    repartition_for_fanout,
)
from firmlake.schemas import KEY
from firmlake.storage.scratch import materialize, materialize_measured

MAX_EDITS = 2

# If more names than this share a signature, they are linked without pairwise comparison.
NAMES_PER_SIGNATURE = 500

# Documents with at most this many names are blocked on name length alone.
_MAX_PAIRWISE_NAMES = 16

# Offsets that two edits can introduce in the longer of two names: (between the edits, after the
# second edit). Negative offsets are covered by swapping the two names.
_SHIFTS = ((0, 0), (1, 0), (0, 1), (1, 1), (1, 2))
_UNSHIFTED = _SHIFTS[:1]

_DOCUMENT, _NAME = "documento_socio", "nome_socio"


def resolve_person_identities(partners: DataFrame) -> DataFrame:
    """Map each masked document and name to the person's canonical name and spelling count.

    Names with the same document are one person if transitively linked by at most two edits a step.
    The canonical name is the spelling found in the most companies; ties go to the smallest string.
    """
    names = materialize(
        people(partners)
        .groupBy(_DOCUMENT, _NAME)
        .agg(count_distinct(KEY).alias("companies"))
    )
    edges = build_spelling_edges(names.drop("companies"))
    components = connected_components(
        edges.select(to_json("src").alias("src"), to_json("dst").alias("dst"))
    )
    name_components = components.withColumn(
        "node", from_json("node", edges.schema["src"].dataType)
    )
    name_components = name_components.select("node.*", "component")
    canonical_name = F.min(struct(-col("companies"), _NAME))[_NAME]
    persons = (
        names.join(name_components, [_DOCUMENT, _NAME])
        .groupBy("component")
        .agg(canonical_name.alias("usual"), count("*").alias("spellings"))
    )
    return names.join(
        skew_join(name_components, persons, ["component"]), [_DOCUMENT, _NAME], "left"
    ).select(
        _DOCUMENT,
        _NAME,
        coalesce("usual", _NAME).alias("person_name"),
        coalesce("spellings", lit(1)).alias("spellings"),
    )


def build_spelling_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect a document's names iff a chain of matches within two edits does.

    Only names that share a signature are compared. When a signature is skewed, as with numbered
    placeholder names, its names are linked through wildcard patterns instead. That costs more per
    name but avoids pairwise comparison.
    """
    names, metrics = materialize_measured(
        prune_singleton_groups(names, [_DOCUMENT]),
        may_crowd=bool_or(col("group_size") > NAMES_PER_SIGNATURE),
    )
    skewed_signatures = None
    if metrics["may_crowd"]:
        skewed_signatures = find_skewed_keys(
            _generate_signatures(names, _UNSHIFTED), ["signature"], NAMES_PER_SIGNATURE
        )
    if skewed_signatures is None:
        return _link_by_edit_distance(names, names)

    skewed_entries = skew_join(
        _generate_signatures(names, _SHIFTS), skewed_signatures, ["signature"], "semi"
    )
    wildcard_candidates = materialize(
        skewed_entries.select("spelling.*")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    skewed_names, other_names = (
        names.join(wildcard_candidates, [_DOCUMENT, _NAME], how)
        for how in ("semi", "anti")
    )
    pairwise_edges = _link_by_edit_distance(other_names, names).union(
        _link_by_edit_distance(skewed_names, other_names)
    )
    return pairwise_edges.union(_link_by_wildcards(wildcard_candidates))


def _generate_signatures(
    names: DataFrame, shifts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate ``signature`` blocking keys per ``spelling``; any match shares at least one.

    As in Pass-Join (Li, Deng, Wang and Feng, VLDB 2011), each name is split into segments. Two
    edits affect at most two segments, so a matching name contains the rest at known offsets. Each
    choice of two segments to omit yields a signature. Documents with many names use more, shorter
    segments, so that less of each name is omitted.
    """
    num_segments, first, second, shift = map(
        col, ("segments", "first", "second", "shift")
    )
    length = F.length(_NAME) - shift[1]
    zero = lit(0)

    def get_segment_offset(segment: Column) -> Column:
        return floor(segment * length / num_segments)

    def extract_segments(start: Column, end: Column, shift_by: Column) -> Column:
        return substr(
            _NAME,
            get_segment_offset(start) + shift_by + 1,
            get_segment_offset(end) - get_segment_offset(start),
        )

    signature = xxhash64(
        _DOCUMENT,
        length,
        first,
        second,
        extract_segments(zero, first, zero),
        extract_segments(first + 1, second, shift[0]),
        extract_segments(second + 1, num_segments, shift[1]),
    )
    large_group_segments = 3 + floor(log(100.0, "group_size"))
    return (
        names.withColumn(
            "segments",
            when(
                names.group_size > _MAX_PAIRWISE_NAMES, large_group_segments
            ).otherwise(2),
        )
        .withColumn("second", explode(sequence(lit(1), num_segments - 1)))
        .withColumn("first", explode(sequence(zero, second - 1)))
        .withColumn("shift", explode(lit([list(pair) for pair in shifts])))
        .select(
            signature.alias("signature"), struct(_DOCUMENT, _NAME).alias("spelling")
        )
    )


def _link_by_edit_distance(
    shorter_names: DataFrame, longer_names: DataFrame
) -> DataFrame:
    src, dst = col("src"), col("dst")
    # Force a sort-merge join: the optimiser ignores the signature fan-out and might broadcast.
    return (
        _generate_signatures(shorter_names, _UNSHIFTED)
        .toDF("signature", "src")
        .join(
            _generate_signatures(longer_names, _SHIFTS)
            .toDF("signature", "dst")
            .hint("merge"),
            "signature",
        )
        .filter((src[_DOCUMENT] == dst[_DOCUMENT]) & (src[_NAME] != dst[_NAME]))
        .filter(levenshtein(src[_NAME], dst[_NAME], MAX_EDITS) >= 0)
        .select("src", "dst")
        .distinct()
    )


def _link_by_wildcards(names: DataFrame) -> DataFrame:
    """Link names that share a pattern with two wildcards, each matching zero or one character.

    Names share a pattern iff they are within two edits, so no verification is needed. Each name has
    hundreds of patterns, so only a 128-bit pattern hash and the name's ``id`` are shuffled.
    """
    patterns = repartition_for_fanout(names, "id").withColumn("rest", col(_NAME))
    # Even positions fall between characters; odd positions fall on a character.
    position = col("spot")
    for segment_col in ("start", "middle"):
        positions = explode(sequence(lit(0), 2 * F.length("rest")))
        prefix = left("rest", floor(position / 2))
        suffix = substr("rest", ceil(position / 2) + 1)
        patterns = patterns.withColumn("spot", positions).withColumns(
            {segment_col: prefix, "rest": suffix}
        )
    hash_cols = ["high", "low"]
    hashes = [
        xxhash64(lit(c), _DOCUMENT, "start", "middle", "rest").alias(c)
        for c in hash_cols
    ]
    edges = star_edges(patterns.select("id", *hashes), hash_cols, "id")
    spellings = names.select(
        col("id").alias("node"), struct(_DOCUMENT, _NAME).alias("name")
    )
    named_edges = with_endpoint_values(edges, spellings, "name")
    return named_edges.select(
        col("src_name").alias("src"), col("dst_name").alias("dst")
    )
