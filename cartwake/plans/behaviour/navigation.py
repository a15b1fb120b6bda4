"""Page navigation analytics: funnels, common paths, engagement and order probability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.functions.actions import is_order
from cartwake.functions.utc import MICROS_PER_SECOND, MINUTE, micros_between
from cartwake.operators.markov import (
    FAILURE,
    SUCCESS,
    AbsorbingChain,
    encode_state,
    decode_state,
)
from cartwake.operators.ranking import exact_medians, top_n
from cartwake.plans.facts import page_timeline
from cartwake.plans.reports import PURCHASE_PATH
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize


def funnel_progress(actions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Count the ``steps`` of ``path`` each session completes in order, allowing pages in between.

    Session slices are processed independently, so progress from earlier slices is unknown. For
    each step, a slice computes the minimum progress required on entry for that step to be complete
    on exit. These compact summaries are then folded in order.
    """
    timeline = page_timeline(actions.where(F.col("page_id").isin(list(path))))
    preceding_window = timeline.in_slice().rowsBetween(Window.unboundedPreceding, -1)
    timeline = timeline.with_columns(needed_0=F.lit(0))
    entry_thresholds = []
    for step, page in enumerate(path, start=1):
        match_threshold = F.when(F.col("page_id") == page, F.col(f"needed_{step - 1}"))
        entry_thresholds.append(F.least(F.lit(step), F.min(match_threshold)))
        preceding_threshold = F.least(
            F.lit(step), F.min(match_threshold).over(preceding_window)
        )
        timeline = timeline.with_columns(**{f"needed_{step}": preceding_threshold})
    completed_steps = F.aggregate(
        "slices",
        F.lit(0),
        lambda acc, thresholds: F.size(F.filter(thresholds, lambda x: x <= acc)),
    )
    return timeline.summarize_slices("slices", F.array(*entry_thresholds)).select(
        "session_id", completed_steps.alias("steps")
    )


def funnel(actions: DataFrame, path: Sequence[int] = PURCHASE_PATH) -> DataFrame:
    """Count sessions reaching each step of ``path``, with step and overall conversion rates."""
    if not path:
        raise ValueError("a funnel needs at least one page")
    step_counts = [F.count_if(F.col("steps") > index) for index in range(len(path))]
    previous_step_counts = [F.lit(None), *step_counts]
    step_rows = (
        F.struct(
            F.lit(index + 1).cast("long").alias("step_no"),
            F.lit(page).cast("long").alias("page_id"),
            step_counts[index].alias("session_count"),
            F.try_divide(step_counts[index], previous_step_counts[index]).alias(
                "step_rate"
            ),
            F.try_divide(step_counts[index], step_counts[0]).alias("overall_rate"),
        )
        for index, page in enumerate(path)
    )
    return (
        funnel_progress(actions, path)
        .agg(F.array(*step_rows).alias("rows"))
        .select(F.inline("rows"))
    )


def common_routes(actions: DataFrame, length: int = 4, n: int = 100) -> DataFrame:
    """Return the top ``n`` paths of ``length`` consecutive pages by session count.

    Page reloads are ignored.
    """
    is_page_change = ~F.col("next.page_id").eqNullSafe(F.col("page_id"))
    routes = (
        page_timeline(actions, look_ahead=["page_id"])
        .where(is_page_change)
        .with_following("onward", "page_id", length - 1)
        .frame()
        .where(F.size("onward") == length - 1)
    )
    pages = F.concat(F.array("page_id"), "onward").cast("array<string>")
    route_counts = routes.groupBy(F.array_join(pages, "->").alias("route")).agg(
        F.count_distinct("session_id").alias("session_count"),
        F.count("*").alias("occurrence_count"),
    )
    return top_n(
        route_counts, [F.desc("session_count"), F.desc("occurrence_count"), "route"], n
    )


def page_engagement(actions: DataFrame, max_dwell: int = 30 * MINUTE) -> DataFrame:
    """Compute visits, entries, exits, bounces, and exact mean and median dwell time per page.

    Dwell time is the number of seconds until the session's next row. Gaps longer than
    ``max_dwell`` are excluded from the dwell statistics.
    """
    gap_seconds = micros_between("action_time", "next.action_time") / MICROS_PER_SECOND
    is_entry = F.col("earlier_rows") == 0
    is_exit = F.col("next").isNull()
    count_exprs = {
        "visit_count": F.count("*"),
        "entry_count": F.count_if(is_entry),
        "exit_count": F.count_if(is_exit),
        "bounce_count": F.count_if(is_entry & is_exit),
    }
    counts_by_dwell = materialize(
        page_timeline(actions, look_ahead=["action_time"])
        .with_sum_before("earlier_rows", F.lit(1))
        .frame()
        .groupBy(
            "page_id", F.when(gap_seconds <= max_dwell, gap_seconds).alias("dwell")
        )
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    dwell_histogram = counts_by_dwell.select("page_id", "dwell", "visit_count").dropna()
    medians = exact_medians(dwell_histogram, ["page_id"], "dwell", "visit_count")
    visits_with_dwell = F.sum(F.when(F.col("dwell").isNotNull(), F.col("visit_count")))
    return (
        counts_by_dwell.groupBy("page_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            (F.sum(F.col("dwell") * F.col("visit_count")) / visits_with_dwell).alias(
                "mean_dwell"
            ),
        )
        .join(medians.withColumnRenamed("median", "median_dwell"), "page_id", "left")
    )


def order_probabilities(actions: DataFrame) -> DataFrame:
    """Estimate each page's order probability from a Markov chain of observed page transitions.

    Sessions are truncated at their first order. A session with no order ends in the failure state.
    """
    next_state = F.when(F.col("is_order"), SUCCESS).otherwise(
        F.coalesce(encode_state("next.page_id"), F.lit(FAILURE))
    )
    chain = AbsorbingChain(
        page_timeline(actions, is_order().alias("is_order"), look_ahead=["page_id"])
        .with_sum_before("earlier_orders", F.col("is_order").cast("int"))
        .frame()
        .where(F.col("earlier_orders") == 0)
        .select(encode_state("page_id").alias("state"), next_state.alias("next_state"))
    )
    return chain.visits.join(chain.success_chances(), "state").select(
        decode_state("state").cast("long").alias("page_id"),
        "visit_count",
        F.col("chance").alias("order_probability"),
    )


def ordered_page_funnel(
    spark: SparkSession, data_dir: str, *, path: Sequence[int] = PURCHASE_PATH
) -> DataFrame:
    """Count the sessions that complete each step of an ordered page funnel."""
    return funnel(read_table(spark, data_dir, ACTIONS), path)


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most common four-page paths as candidates for target paths."""
    return common_routes(read_table(spark, data_dir, ACTIONS))


def page_entry_exit_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits, bounces and dwell time per page to diagnose funnel drop-off."""
    return page_engagement(read_table(spark, data_dir, ACTIONS))


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page by the probability that a visitor subsequently places an order."""
    return order_probabilities(read_table(spark, data_dir, ACTIONS))
