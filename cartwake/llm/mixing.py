"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. With share ``w``, its block ``k`` (zero-based) is
released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot is assigned to
the released block with the earliest deadline. This meets every deadline (Baruah et al., 1996), so
after any number of slots each source deviates from its share by less than one block.

With integer weights, the schedule repeats with a period equal to their sum. One period is computed
from the weights, and each block's slot is derived from it by arithmetic and a join. Sources with
equal weight form a *tier*: they share release slots and deadlines and are scheduled in runs of
slots. Sequential work therefore depends on the distinct weights, not on the number of sources.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.columns import null_to_empty, int_div, with_working_columns
from cartwake.llm.shuffling import shuffle_columns, shuffle_sources
from cartwake.operators.joins import lookup_join
from cartwake.operators.spreading import replicate_rows
from cartwake.workspace import materialize, materialize_with_metrics

BLOCK_ROWS = 4
# Maximum sum of the distinct weights. A single task schedules all tiers (fewer than 200).
MAX_TURNS = 20_000
# Broadcast threshold for the weight and schedule tables, which have at most one row per slot.
MAX_BROADCAST_SLOTS = 100_000
_INFINITE_SLOT = 2**63 - 1
_TIERS_SCHEMA = """ARRAY<STRUCT<
    name: STRING, weight: BIGINT, first: BIGINT, members: BIGINT, served: BIGINT,
    runs: ARRAY<STRUCT<served: BIGINT, slot: BIGINT, length: BIGINT>>
>>"""


def compute_temperature_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    resolution: int = 1000,
    *,
    source_column: str = "source",
) -> DataFrame:
    """Return a ``weight`` per ``source``, proportional to its row count raised to ``exponent``.

    An exponent below 1 downweights the largest sources. Weights are positive integers that sum to
    approximately ``resolution``. With many sources the sum is higher, since the largest weight is
    always at least a tenth of ``resolution``.
    """
    sizes = docs.groupBy(null_to_empty(source_column).alias("source")).count()
    raw_weight = F.pow("count", exponent)
    scale = F.coalesce(F.least(F.sum(raw_weight), 10 * F.max(raw_weight)), F.lit(1.0))
    sizes, metrics = materialize_with_metrics(sizes, mass=scale)
    weight = F.greatest(
        F.round(raw_weight * resolution / metrics["mass"]).cast("long"), F.lit(1)
    )
    return sizes.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    block_rows: int = BLOCK_ROWS,
    max_dry_share: float = 0.01,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row a position in a stream mixed by ``weights`` (``source``, ``weight``).

    Adds the source's ``target_share``; the row's ``block`` with its ``release``, ``deadline`` and
    ``slot``; the row's ``block_offset``; and ``in_mix``. Order by slot, then offset, to read the
    stream. A source's last block may be partial. The number of sources is unlimited, but weights
    must be integers and the distinct weights must sum to at most :data:`MAX_TURNS`.

    An exhausted source leaves its slots empty, so the others share the stream in proportion to
    their weights. Only *major* sources can end the mix: those with at least ``max_dry_share`` of
    the rows or ``sqrt(max_dry_share)`` of the total weight. The mix ends once more than
    ``max_dry_share`` of the major sources, by weight, are exhausted. Later rows keep their
    positions but are not ``in_mix``. Without a major source the mix includes every scheduled row,
    and with ``max_dry_share=0`` it ends at the first empty slot.

    Null and empty source names are treated as one source. Multiple weights for a source are summed.
    Rows whose source has no positive weight are unscheduled and excluded from the mix. Rows with
    null ids or text are shuffled normally, and duplicate rows each get a position. Empty input
    returns an empty result.
    """
    if block_rows < 1:
        raise ValueError("a block needs at least one row")
    weights, period, num_turns = _validate_weights(weights)
    df, restore = with_working_columns(
        docs, **shuffle_columns(seed, id_column, source_column, text_column)
    )
    shuffled = shuffle_sources(df)
    schedule = materialize(_schedule_period(weights, period, num_turns))

    def left_join(facts: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
        lookup = F.broadcast(lookup) if period <= MAX_BROADCAST_SLOTS else lookup
        return lookup_join(facts, lookup, keys, "left")

    def assign_slots(blocks: DataFrame) -> DataFrame:
        with_turn = blocks.withColumn("turn", F.col("block") % F.col("weight"))
        slot = int_div(F.col("block"), F.col("weight")) * period + F.col("slot")
        return left_join(with_turn, schedule, "source", "turn").withColumn("slot", slot)

    first_missing_block = int_div(
        F.zeroifnull("source_rows") + block_rows - 1, block_rows
    )
    gaps = weights.join(shuffled.sizes, "source", "left").withColumn(
        "block", first_missing_block
    )
    end_slot = _find_end_slot(assign_slots(gaps), period, max_dry_share)

    blocks = shuffled.rows.withColumn("block", int_div(F.col("rank"), block_rows))
    block, weight = F.col("block"), F.col("weight")
    return restore(
        assign_slots(left_join(blocks, weights, "source")),
        target_share=F.zeroifnull(weight) / period,
        block=block,
        release=_release_slot(block, weight, period),
        deadline=_deadline(block, weight, period),
        slot=F.col("slot"),
        block_offset=F.col("rank") % block_rows,
        in_mix=F.coalesce(F.col("slot") < end_slot, F.lit(False)),
    )


def _validate_weights(weights: DataFrame) -> tuple[DataFrame, int, int]:
    """Validate and return the positive per-source weights, their sum, and their distinct sum."""
    summed = weights.groupBy(null_to_empty("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    positive_weights, metrics = materialize_with_metrics(
        summed.where("weight > 0"),
        period=F.coalesce(F.sum("weight"), F.lit(1)),
        turns=F.coalesce(F.sum_distinct("weight"), F.lit(1)),
        fractions=F.count_if(F.col("weight") % 1 != 0),
    )
    if metrics["fractions"] or metrics["turns"] > MAX_TURNS:
        raise ValueError(
            f"distinct weights must be whole numbers that sum to at most {MAX_TURNS}"
        )
    integer_weights = positive_weights.withColumn(
        "weight", F.col("weight").cast("long")
    )
    return integer_weights, int(metrics["period"]), int(metrics["turns"])


def _find_end_slot(gaps: DataFrame, period: int, max_dry_share: float) -> int:
    """Return the exclusive end slot of the mix, given each source's first empty ``slot``.

    Tiny sources are ignored: they are exhausted within a few periods regardless of corpus size, and
    their weights are rounded up. Otherwise, enough of them would cap the rest at a fixed row count.
    """
    size = F.zeroifnull("source_rows")
    weight = F.col("weight")
    gaps, metrics = materialize_with_metrics(gaps, size=F.zeroifnull(F.sum(size)))
    is_major = (size >= max_dry_share * metrics["size"]) | (
        weight >= max_dry_share**0.5 * period
    )
    major_sources = gaps.where(is_major)
    ((major_weight,),) = major_sources.agg(F.zeroifnull(F.sum(weight))).collect()
    exhausted = _with_running_sum(major_sources, "dry", weight, "slot")
    over_threshold = exhausted.where(F.col("dry") > max_dry_share * major_weight)
    ((end_slot,),) = over_threshold.agg(
        F.coalesce(F.min("slot"), F.lit(_INFINITE_SLOT))
    ).collect()
    return end_slot


def _with_running_sum(
    df: DataFrame, name: str, value: Column, *order_by: str
) -> DataFrame:
    """Add a running sum of ``value`` over ``order_by``. Each task sums one range partition."""
    df = materialize(
        df.repartitionByRange(*order_by).withColumn("part", F.spark_partition_id())
    )
    # One row per range partition.
    partition_sums = df.groupBy("part").agg(F.sum(value).alias("own"))
    offset = F.sum("own").over(Window.orderBy("part")) - F.col("own")
    with_offsets = df.join(
        F.broadcast(partition_sums.select("part", offset.alias(name))), "part"
    )
    local_sum = F.sum(value).over(Window.partitionBy("part").orderBy(*order_by))
    return with_offsets.withColumn(name, F.col(name) + local_sum).drop("part")


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return int_div(block * period, weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return int_div((block + 1) * period + weight - 1, weight)


def _schedule_period(weights: DataFrame, period: int, num_turns: int) -> DataFrame:
    """Assign a ``slot`` to each (``source``, ``turn``) in one period, earliest deadline first.

    Ties are broken by the name of the tier's first source, then by source name.
    """
    sources = _with_running_sum(weights, "number", F.lit(1), "weight", "source")
    tiers = sources.groupBy("weight").agg(
        F.min("source").alias("name"),
        F.min("number").alias("first"),
        F.count("*").alias("members"),
    )
    initial_tier = F.struct("name", "weight", "first", "members", F.lit(0), F.array())
    # A run ends when its tier completes a turn or another tier's turn is released.
    steps = F.sequence(F.lit(1), F.lit(min(2 * num_turns, period)))
    initial_state = F.col("tiers").cast(_TIERS_SCHEMA)
    runs = (
        tiers.agg(F.sort_array(F.collect_list(initial_tier)).alias("tiers"))
        .select(
            F.inline(
                F.aggregate(
                    steps,
                    initial_state,
                    lambda state, _: _schedule_next_run(state, period),
                )
            )
        )
        .select("first", "members", F.inline("runs"))
    )
    step = F.col("step") - 1
    tier_size = F.col("members")
    num_scheduled = F.col("served") + step
    slots = replicate_rows(runs, F.col("length"), "step").select(
        (F.col("first") + num_scheduled % tier_size).alias("number"),
        int_div(num_scheduled, tier_size).alias("turn"),
        (F.col("slot") + step).alias("slot"),
    )
    return slots.join(sources, "number").select("source", "turn", "slot")


def _schedule_next_run(tiers: Column, period: int) -> Column:
    """Schedule a run of slots for the released tier with the earliest deadline.

    The run lasts until that tier completes its turn or another tier is released.
    """

    def get_bound(
        tier: Column, bound_fn: Callable[[Column, Column, int], Column]
    ) -> Column:
        return bound_fn(
            int_div(tier["served"], tier["members"]), tier["weight"], period
        )

    def select_tier(current_slot: Column) -> Column:
        def get_priority(tier: Column, index: Column) -> Column:
            priority = F.struct(
                get_bound(tier, _deadline).alias("deadline"), index.alias("index")
            )
            return F.when(
                (get_bound(tier, _release_slot) <= current_slot)
                & (current_slot < period),
                priority,
            )

        delays = F.transform(
            tiers, lambda tier: get_bound(tier, _release_slot) - current_slot
        )
        return F.struct(
            current_slot.alias("slot"),
            F.array_min(F.transform(tiers, get_priority))["index"].alias("winner"),
            F.array_min(F.filter(delays, lambda delay: delay > 0)).alias("undisturbed"),
        )

    def allocate_run(selection: Column) -> Column:
        def update_tier(tier: Column, index: Column) -> Column:
            num_scheduled = tier["served"]
            tier_size = tier["members"]
            length = F.least(
                tier_size - num_scheduled % tier_size, selection["undisturbed"]
            ).alias("length")
            run = F.struct(
                num_scheduled.alias("served"), selection["slot"].alias("slot"), length
            )
            updated = tier.withField("runs", F.concat(tier["runs"], F.array(run)))
            updated = updated.withField("served", num_scheduled + length)
            return F.when(index == selection["winner"], updated).otherwise(tier)

        return F.transform(tiers, update_tier)

    current_slot = F.aggregate(
        tiers, F.lit(0).cast("long"), lambda acc, tier: acc + tier["served"]
    )
    # Bind each value through a single-element array so it is evaluated once, not once per tier.
    return F.transform(F.transform(F.array(current_slot), select_tier), allocate_run)[0]
