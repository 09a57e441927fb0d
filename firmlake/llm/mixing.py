"""Interleave sources at target weights with Pfair scheduling, using only DataFrame functions.

Each source is shuffled and split into equal-sized blocks, and the mix has one block per slot. For a
source with normalized weight w, block j is released at slot floor(j / w) and has the deadline
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. After t
slots, the number of blocks scheduled for a source is strictly between w * t - 1 and w * t + 1
(Baruah et al., Algorithmica 1996).

With integer weights, the schedule repeats with a period equal to their sum, so only one cycle is
computed and each document's slot is derived from it arithmetically. The weights and the cycle are
distributed tables, so there is no limit on the number of sources.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from firmlake.llm.documents import IDENTITY, identity_columns, size
from firmlake.operators.ranking import with_exclusive_prefix_sum
from firmlake.operators.skew import skew_join, repartition_for_fanout
from firmlake.storage.scratch import materialize, materialize_measured, release

# Long cycles are partitioned into spans of this many turns. This doesn't affect the schedule.
SPAN = 4096

# Each pass over a cycle splits every group of blocks into this many parts.
_SPLIT_FANOUT = 16

# Either a mapping of source to blocks per cycle, where the key None covers all unlisted and null
# sources, or a table with one row per ``source`` and its ``bytes`` per cycle, rounded up to blocks.
Weights = Mapping[str | None, int] | DataFrame


def compute_balanced_weights(docs: DataFrame, budget: float = 0.8) -> DataFrame:
    """Compute max-min fair weights that use a ``budget`` fraction of all bytes without repetition.

    Returns one row per ``source``, including null, with the ``bytes`` it contributes. Small sources
    are included in full, regardless of their size or number, and the rest contribute equally.
    """
    if not 0 < budget <= 1:
        raise ValueError("the budget must lie in (0, 1]")
    sizes, metrics = materialize_measured(
        docs.groupBy(_source_column()).agg(F.sum(size()).alias("size")),
        total=F.sum("size"),
    )
    target_bytes = round(Fraction(budget) * (metrics["total"] or 0))
    cap = 0
    used_bytes = 0
    num_capped = metrics["rows"]
    # Split the shortfall evenly among the sources above the cap. Each iteration halves either the
    # shortfall or the number of those sources.
    while used_bytes < target_bytes:
        cap += -((used_bytes - target_bytes) // num_capped)
        quota = least("size", lit(cap))
        used_bytes, num_capped = sizes.agg(
            F.sum(quota), count_if(col("size") > cap)
        ).first()
    return sizes.select("source", least("size", lit(cap)).alias("bytes"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_bytes: int = 8192,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule every document once per epoch, interleaving sources by weight.

    Each row has the document's identity, ``source`` and ``size`` (UTF-8 bytes plus one), its
    ``epoch`` and byte ``offset`` within its source, and its ``block``, ``release``, ``deadline``
    and ``slot``. The mix consists of the ``selected`` rows, ordered by slot and offset. It ends at
    the first slot that a source can't fill within ``epochs`` passes.

    A document is assigned to the block in which it starts, so a very long one leaves the following
    blocks of its source empty. Sources with no weight get no slots and aren't selected, and weights
    for sources with no documents are ignored. Deadline ties are broken by source name. Duplicate
    rows and rows with nulls are scheduled normally. Other columns are ignored.
    """
    if min(block_bytes, epochs) < 1:
        raise ValueError(
            "there must be at least one byte to a block, and at least one epoch"
        )
    stream, weights_df = _compute_stream_weights(docs, weights, block_bytes)
    doc_sizes = materialize(
        docs.select(*identity_columns(), _source_column(), size().alias("size"), stream)
    )
    first_missing_block = _ceil_div(F.sum("size") * epochs, lit(block_bytes)).alias(
        "block"
    )
    streams, metrics = materialize_measured(
        doc_sizes.groupBy("stream")
        .agg(first_missing_block)
        .join(weights_df.filter("weight > 0"), "stream"),
        length=F.sum("weight"),
    )
    weights_df = streams.drop("block")
    cycle_length = metrics["length"] or 0
    cycle = _schedule_cycle(weights_df, cycle_length)
    end_slot = _with_slots(streams, cycle, cycle_length).agg(F.min("slot")).first()[0]

    epoch_docs = doc_sizes.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    epoch_docs = epoch_docs.withColumn("lot", xxhash64(lit(seed), "epoch", *IDENTITY))
    sort_cols = ["epoch", "lot", *IDENTITY, "source"]
    blocks = with_exclusive_prefix_sum(
        epoch_docs, "offset", sort_cols, weight="size", within=["stream"]
    )
    blocks = blocks.withColumn("block", _floor_div(col("offset"), lit(block_bytes)))
    return _with_slots(
        skew_join(blocks, weights_df, ["stream"], "left"), cycle, cycle_length
    ).select(
        *IDENTITY,
        *("source", "size", "epoch", "offset", "block", "release", "deadline", "slot"),
        coalesce(col("slot") < (end_slot or 0), lit(False)).alias("selected"),
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _stream_key(source: Column) -> Column:
    """Return a non-null join key that preserves the sort order of ``source``."""
    return coalesce(concat(lit("+"), source), lit("")).alias("stream")


def _compute_stream_weights(
    docs: DataFrame, weights: Weights, block_bytes: int
) -> tuple[Column, DataFrame]:
    """Return the ``stream`` column and a table of each stream's ``weight`` in blocks per cycle."""
    stream = _stream_key(_source_column())
    if isinstance(weights, DataFrame):
        return stream, weights.select(
            stream, _ceil_div(col("bytes"), lit(block_bytes)).alias("weight")
        )
    if min(weights.values(), default=0) < 0:
        raise ValueError("weights must not be negative")
    is_listed = _source_column().isin([name for name in weights if name is not None])
    weights_df = docs.sparkSession.createDataFrame(
        list(weights.items()), "source string, weight long"
    )
    return _stream_key(when(is_listed, _source_column())), weights_df.select(
        stream, "weight"
    )


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)


def _with_deadlines(blocks: DataFrame, cycle_length: int) -> DataFrame:
    """Add ``release`` and ``deadline`` to rows that have a ``block`` and a ``weight``."""
    # Use decimals because the products can overflow 64 bits in a long cycle.
    block = col("block").cast("decimal(19, 0)")
    weight = col("weight")
    return blocks.withColumns(
        {
            "release": _floor_div(block * cycle_length, weight),
            "deadline": _ceil_div((block + 1) * cycle_length, weight),
        }
    )


def _with_slots(blocks: DataFrame, cycle: DataFrame, cycle_length: int) -> DataFrame:
    """Add ``release``, ``deadline`` and ``slot``, given ``stream``, ``weight`` and ``block``."""
    block, weight = col("block"), col("weight")
    joined = skew_join(
        blocks.withColumn("nth", block % weight), cycle, ["stream", "nth"], "left"
    )
    slot = _floor_div(block, weight) * cycle_length + col("turn")
    return _with_deadlines(joined, cycle_length).withColumn("slot", slot)


def _schedule_cycle(weights_df: DataFrame, cycle_length: int) -> DataFrame:
    """Assign each ``turn`` (a slot within the cycle) to the ``nth`` block of a ``stream``.

    Blocks are ranked by deadline and stream name. Every turn starts in a ``group`` containing all
    blocks, and each pass narrows that group to one of its parts, until a single block remains.
    """
    last_block = col("weight") - 1
    starts = weights_df.withColumn(
        "start", explode(sequence(lit(0), last_block, lit(SPAN)))
    )
    block_ids = sequence("start", least(col("start") + SPAN - 1, last_block))
    blocks = repartition_for_fanout(starts, "stream", "start").withColumn(
        "block", explode(block_ids)
    )
    blocks = _with_deadlines(blocks, cycle_length).select(
        "stream", "block", "release", "deadline"
    )
    blocks = materialize(
        with_exclusive_prefix_sum(blocks, "rank", ["deadline", "stream"])
    )

    turns = weights_df.sparkSession.range(cycle_length).selectExpr(
        "id AS turn", "0L AS group"
    )
    width = 1
    while width < cycle_length:
        width *= _SPLIT_FANOUT
    while width > 1:
        refined_turns = materialize(_refine_turn_groups(turns, blocks, width))
        release(turns)
        turns = refined_turns
        width = width // _SPLIT_FANOUT
    assignments = turns.join(blocks, col("group") == col("rank"))
    cycle = materialize(assignments.select("turn", "stream", col("block").alias("nth")))
    release(turns, blocks)
    return cycle


def _refine_turn_groups(turns: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """Narrow each turn's ``group`` of ``width`` ranks to the part that contains its block.

    A turn skips the first k parts only if none of their blocks is pending. This happens when their
    running balance (cumulative releases minus the group's cumulative turns) reaches a new minimum.
    """
    rank = col("rank")
    part = col("part")
    splits = range(1, _SPLIT_FANOUT)
    releases = blocks.select(
        col("release").alias("turn"),
        _floor_div(rank, lit(width)).alias("group"),
        _floor_div(rank % width, lit(width // _SPLIT_FANOUT)).alias("part"),
    )
    events = releases.unionByName(turns, allowMissingColumns=True)
    is_turn = part.isNull()
    if width > SPAN:
        # Every source releases a block at turn 0, so aggregate identical events into counts.
        events = events.groupBy(*events.columns).count()
        events = events.withColumn("span", _floor_div(col("turn"), lit(SPAN)))
    else:
        events = events.withColumns({"count": lit(1), "span": lit(0)})

    span_window = Window.partitionBy("group", "span").orderBy(
        "turn", part.asc_nulls_last()
    )
    running, preceding = (
        span_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    deltas = {
        k: when(is_turn, -1).when(part < k, col("count")).otherwise(0) for k in splits
    }
    events = events.withColumns(
        {f"balance{k}": F.sum(deltas[k]).over(running) for k in splits}
    )
    events = events.withColumns(
        {f"low{k}": F.min(f"balance{k}").over(preceding) for k in splits}
    )
    if width > SPAN:
        events = events.join(_count_pending_blocks(events, deltas), ["group", "span"])
    else:
        events = events.withColumns({f"waiting{k}": lit(0) for k in splits})

    skip_flags = (
        col(f"balance{k}") < least(f"low{k}", -col(f"waiting{k}")) for k in splits
    )
    group = col("group") * _SPLIT_FANOUT + sum(flag.cast("int") for flag in skip_flags)
    return events.filter(is_turn).select("turn", group.alias("group"))


def _count_pending_blocks(events: DataFrame, deltas: Mapping[int, Column]) -> DataFrame:
    """Count pending blocks in the first k parts of each ``group`` at the start of each ``span``."""
    spans = events.groupBy("group", "span").agg(
        *(F.sum(delta).alias(f"change{k}") for k, delta in deltas.items()),
        *(F.min(f"balance{k}").alias(f"dip{k}") for k in deltas),
    )
    preceding = (
        Window.partitionBy("group")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumns(
        {
            f"start{k}": coalesce(F.sum(f"change{k}").over(preceding), lit(0))
            for k in deltas
        }
    )

    def count_pending(k: int) -> Column:
        min_balance = F.min(col(f"start{k}") + col(f"dip{k}")).over(preceding)
        return (col(f"start{k}") - least(min_balance, lit(0))).alias(f"waiting{k}")

    return spans.select("group", "span", *map(count_pending, deltas))
