"""Order-dependent operators over time series that may be too long for one task.

Each series is split into time blocks, and window functions run within a block. Values needed from
other blocks are propagated through a table with one row per block, so the only window that spans a
whole series scales with the time range rather than the reporting rate.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from rotorwatch.functions.instants import (
    DAY,
    MINUTE,
    floor_to_period,
    to_micros,
    micros_between,
)
from rotorwatch.operators.skew import find_hot_keys
from rotorwatch.workspace import checkpoint


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current one.

    For the following rows, reverse the sort order: Spark extends a frame that starts at the first
    row in constant time, but recomputes one that ends at the last row for every row.
    """
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_time_blocks(
    rows: DataFrame, keys: Sequence[str], time_col: str = "event_ts"
) -> DataFrame:
    """Add ``block``: the start of the row's UTC day, or its minute on skewed (``crowded``) days."""
    by_day = rows.withColumn("block", floor_to_period(time_col, DAY))
    skewed_days = find_hot_keys(by_day, [*keys, "block"])
    if skewed_days.isEmpty():
        # A literal lets the optimiser prune the plan branches that handle skewed days.
        return by_day.withColumn("crowded", lit(False))
    is_skewed = col("shares").isNotNull()
    block = when(is_skewed, floor_to_period(time_col, MINUTE)).otherwise(col("block"))
    return (
        by_day.join(skewed_days, [*keys, "block"], "left")
        .withColumns({"block": block, "crowded": is_skewed})
        .drop("shares")
    )


def with_running_extrema(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str = "event_ts",
    max_before: Mapping[str, Column] | None = None,
    min_after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the maximum over a series' preceding rows, or the minimum over its following rows.

    Each mapping is from output column name to expression. Nulls are skipped, so with the timestamp
    as the value this is ``lag`` or ``lead``, and with a struct that starts with the timestamp it is
    an as-of lookup. Keys must not be null, and timestamps must be unique within a series. ``rows``
    is scanned more than once.
    """
    block_rows = with_time_blocks(rows, keys, time_col).drop("crowded")
    block_keys = [*keys, "block"]
    specs = [
        (name, expr, F.max, greatest, asc) for name, expr in (max_before or {}).items()
    ]
    specs += [
        (name, expr, F.min, least, desc) for name, expr in (min_after or {}).items()
    ]

    block_aggs = []
    within_block_exprs = {}
    cross_block_exprs = {}
    series_exprs = {}
    for name, expr, agg_func, combine, direction in specs:
        carried_col = f"carried_{name}"
        within_block_window = preceding_rows_frame(
            Window.partitionBy(*block_keys).orderBy(direction(time_col))
        )
        cross_block_window = preceding_rows_frame(
            Window.partitionBy(*keys).orderBy(direction("block"))
        )
        block_aggs.append(agg_func(expr).alias(carried_col))
        within_block_exprs[name] = agg_func(expr).over(within_block_window)
        cross_block_exprs[carried_col] = agg_func(carried_col).over(cross_block_window)
        series_exprs[name] = combine(name, carried_col)

    # The window leaves the rows partitioned and sorted as the sort-merge join requires.
    block_extrema = (
        block_rows.groupBy(*block_keys).agg(*block_aggs).withColumns(cross_block_exprs)
    )
    return (
        block_rows.withColumns(within_block_exprs)
        .join(block_extrema.hint("merge"), block_keys)
        .withColumns(series_exprs)
        .drop("block", *cross_block_exprs)
    )


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    state: Column,
    worth_reporting: Column,
    max_step: timedelta | None = None,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same non-null ``state`` (gaps and islands).

    A null or different state ends a run, and so does a gap in ``event_ts`` above ``max_step``.
    The result has the keys, ``state``, ``run_start``, ``run_end``, ``reading_count`` and the total
    of each ``summed`` column, for the runs that satisfy ``worth_reporting``. Runs inside a block
    are resolved locally; only the partial runs at block boundaries are merged per series.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("run_start")
    single_row_runs = with_time_blocks(rows, keys).select(
        *keys,
        "block",
        state.alias("state"),
        col("event_ts").alias("run_start"),
        col("event_ts").alias("run_end"),
        *summed,
    )
    flagged = single_row_runs.withColumns(
        {
            "reading_count": lit(1),
            "opens_block": lag("run_end").over(block_window).isNull(),
            "closes_block": lead("run_start").over(block_window).isNull(),
            "continues": _continues_run(block_window, max_step),
            "is_repeated": col("state") == lead("state").over(block_window),
        }
    )
    is_boundary = col("opens_block") | col("closes_block")
    should_keep = is_boundary | worth_reporting
    # Most rows differ from both adjacent rows and are filtered out here.
    candidates = flagged.filter(col("continues") | col("is_repeated") | should_keep)
    partial_runs = checkpoint(
        _merge_partial_runs(candidates, [*keys, "block"], summed).filter(should_keep)
    )

    series_window = Window.partitionBy(*keys).orderBy("run_start")
    continues = col("opens_block") & _continues_run(series_window, max_step)
    return (
        _merge_partial_runs(
            partial_runs.filter(is_boundary).withColumn("continues", continues),
            keys,
            summed,
        )
        .unionByName(partial_runs.filter(~is_boundary).drop("block"))
        .filter(col("state").isNotNull() & worth_reporting)
        .drop("opens_block", "closes_block")
    )


def _continues_run(window: WindowSpec, max_step: timedelta | None) -> Column:
    same_state = col("state") == lag("state").over(window)
    if max_step is None:
        return same_state
    gap_micros = micros_between(lag("run_end").over(window), "run_start")
    return same_state & (gap_micros <= to_micros(max_step))


def _merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], summed: Sequence[str]
) -> DataFrame:
    """Merge each partial run flagged ``continues`` into the preceding one."""
    starts_run = ~coalesce("continues", lit(False))
    window = Window.partitionBy(*keys).orderBy("run_start")
    return (
        partial_runs.withColumn("run", count_if(starts_run).over(window))
        .groupBy(*keys, "run")
        .agg(
            *(F.min(name).alias(name) for name in ("state", "run_start")),
            *(
                F.max(name).alias(name)
                for name in ("run_end", "opens_block", "closes_block")
            ),
            *(F.sum(name).alias(name) for name in ("reading_count", *summed)),
        )
        .drop("run")
    )
