"""Skew-resistant time windows per ad or IP address.

A window partitioned by the key alone would sort all of a hot key's clicks in one task. Instead, clicks are
pre-aggregated per key and instant, which collapses duplicates into one row. Windows over instants then cover only short
time buckets (ticks), and more distant data comes from windows with one row per tick. This bounds the partition size
regardless of table size, and distributes even a burst of a few seconds across tasks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null, all_not_null
from clicksieve.functions.identifiers import salt
from clicksieve.functions.times import HOUR, MICROSECOND, SECOND, micros, period_number
from clicksieve.operators.joins import join_lookup

BURST_KEY = ("ad_id", "ip_address")
BURST_WINDOW = timedelta(minutes=5)

# Longer slices replicate fewer context rows; shorter ones split a hot key across more tasks.
WINDOWS_PER_SLICE = 12
TICKS_PER_WINDOW = 3000
GAP_SLICE_SIZES = (SECOND / 10, HOUR)


def with_instant(clicks: DataFrame) -> DataFrame:
    """Drop clicks with a null ``click_time`` and add ``instant``, the click time in epoch microseconds."""
    return clicks.filter(all_not_null("click_time")).withColumn(
        "instant", F.unix_micros("click_time")
    )


def count_clicks_per_instant(
    clicks: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key and ``instant``, with the ``clicks`` count and any additional aggregates."""
    return (
        with_instant(clicks)
        .groupBy(*keys, "instant")
        .agg(F.count("*").alias("clicks"), *aggregates)
    )


def with_overlapping_slices(
    instants: DataFrame, back: timedelta, ahead: timedelta = timedelta(0)
) -> DataFrame:
    """Assign rows to time slices, and replicate them into adjacent slices whose window frames can include them.

    ``back`` and ``ahead`` are the frame's lookback and lookahead. ``is_own`` is false on the replicated rows, which
    serve only as context.
    """
    instant = F.col("instant")
    size = WINDOWS_PER_SLICE * max(back, ahead, MICROSECOND)
    slice_ids = F.sequence(
        period_number(instant - micros(ahead), size),
        period_number(instant + micros(back), size),
    )
    return instants.withColumn("slice", F.explode(slice_ids)).withColumn(
        "is_own", F.col("slice") == period_number(instant, size)
    )


def compute_trailing_counts(
    instants: DataFrame, keys: Sequence[str], span: timedelta = BURST_WINDOW
) -> DataFrame:
    """Add ``trailing_clicks``, the key's click count from ``instant - span`` to ``instant``, inclusive.

    Expects the output of ``count_clicks_per_instant``. Ticks that are a multiple of ``span`` apart share a ``lane``.
    A row's frame starts and ends in its own lane, where instants are summed individually. The ticks in between lie
    fully inside the frame, so their pre-aggregated total is added to the lane as one extra ``carry`` row.
    """
    if span <= timedelta(0):
        raise ValueError(f"a trailing span must be positive, not {span}")
    instant = F.col("instant")
    tick_size = max(span // TICKS_PER_WINDOW, MICROSECOND)
    span_offset = F.pmod(instant, F.lit(micros(span)))
    tick_start = instant - span_offset % micros(tick_size)

    tick_counts = instants.groupBy(*keys, tick_start.alias("instant")).agg(
        F.sum("clicks").alias("clicks")
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(instant)
    carry_rows = (
        with_overlapping_slices(tick_counts, back=span)
        .withColumn(
            "between",
            sum_trailing_clicks(span - MICROSECOND, slice_window) - F.col("clicks"),
        )
        .filter(F.col("is_own") & (F.col("between") > 0))
        .select(*keys, instant, F.struct(instant, "between").alias("carry"))
    )

    lane_window = Window.partitionBy(*keys, "slice", "lane").orderBy(instant)
    last_carry = F.last("carry", ignorenulls=True).over(
        lane_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    interior_clicks = F.when(
        last_carry["instant"] == tick_start, last_carry["between"]
    ).otherwise(0)
    return (
        with_overlapping_slices(
            instants.unionByName(carry_rows, allowMissingColumns=True), back=span
        )
        .withColumn("lane", period_number(span_offset, tick_size))
        .withColumn(
            "trailing_clicks", sum_trailing_clicks(span, lane_window) + interior_clicks
        )
        .filter(F.col("is_own") & F.col("carry").isNull())
        .select(*instants.columns, "trailing_clicks")
    )


def sum_trailing_clicks(span: timedelta, window: WindowSpec) -> Column:
    """Sum ``clicks`` from ``instant - span`` to ``instant``, inclusive, over a window ordered by ``instant``."""
    # Spark recomputes a sliding frame for every row, which is quadratic in a burst. Running sums are linear.
    running_total = F.sum("clicks").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    total_before_span = F.sum("clicks").over(
        window.rangeBetween(Window.unboundedPreceding, -micros(span) - 1)
    )
    return running_total - fill_null(total_before_span, 0)


def with_trailing_count(
    clicks: DataFrame, keys: Sequence[str] = BURST_KEY, span: timedelta = BURST_WINDOW
) -> DataFrame:
    """Add ``trailing_clicks`` to every click with a timestamp. Tied clicks all count, and key matching is null-safe.

    The keys are salted so that joining the counts back spreads a large burst of duplicates across many tasks.
    """
    salted = clicks.withColumn("salt", salt("click_id"))
    salted_keys = [*keys, "salt"]
    counts = compute_trailing_counts(
        count_clicks_per_instant(salted, salted_keys), keys, span
    ).drop("clicks")
    return join_lookup(
        with_instant(salted), counts, [*salted_keys, "instant"], match_nulls=True
    ).drop("salt", "instant")


def with_gap(instants: DataFrame, *keys: str) -> DataFrame:
    """Add ``gap_micros``, the time since the key's previous instant, or null for its first instant.

    Each row first looks for its predecessor within the smallest time slice. The first row of a slice represents it at
    the next coarser level, where it takes the last instant of the preceding slice. This repeats up to the key's full
    timeline.
    """
    instant = F.col("instant")
    slice_ids = [*(period_number(instant, size) for size in GAP_SLICE_SIZES), F.lit(0)]
    df = instants.withColumns({"_previous": F.lit(None).cast("long"), "_end": instant})
    for slice_id in slice_ids:
        # Rows that already have a predecessor pass through, partitioned by their smallest slice.
        has_previous = all_not_null("_previous")
        df = df.withColumns(
            {
                "_found": has_previous,
                "_slice": F.when(has_previous, slice_ids[0]).otherwise(slice_id),
            }
        )
        window = Window.partitionBy(*keys, "_found", "_slice").orderBy(instant)
        slice_end = F.max("_end").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        df = df.withColumns(
            {
                "_previous": F.coalesce("_previous", F.lag("_end").over(window)),
                "_end": slice_end,
            }
        )
    return df.select(
        *instants.columns, (instant - F.col("_previous")).alias("gap_micros")
    )


def with_click_gaps(clicks: DataFrame, gap_columns: Mapping[str, str]) -> DataFrame:
    """For every click with a timestamp, add the seconds since the previous click with the same key.

    ``gap_columns`` maps each output column to its key column. A gap is null for a key's first click and for a null key.
    Among tied clicks the lowest ``click_id`` comes first, and the others have a gap of 0.
    """
    key_values = F.posexplode(
        F.array(*(F.col(key).cast("string") for key in gap_columns.values()))
    )
    exploded = clicks.select(
        "click_id", "click_time", key_values.alias("number", "value")
    ).filter(all_not_null("value"))
    instants = count_clicks_per_instant(
        exploded, ["number", "value"], F.min("click_id").alias("click_id")
    )
    # Distinct instants never have a gap of 0, so 0 is a safe sentinel for a key's first click.
    gap_aggs = (
        F.max(F.when(F.col("number") == i, fill_null("gap_micros", 0)))
        for i in range(len(gap_columns))
    )
    gap_lookup = (
        with_gap(instants, "number", "value")
        .groupBy("click_id")
        .agg(F.array(*gap_aggs).alias("_led"))
    )

    def to_gap_seconds(gap_micros: Column, key: str) -> Column:
        return F.when(gap_micros > 0, gap_micros / micros(SECOND)).when(
            gap_micros.isNull() & all_not_null(key), 0.0
        )

    gaps = {
        name: to_gap_seconds(F.col("_led")[i], key)
        for i, (name, key) in enumerate(gap_columns.items())
    }
    return (
        clicks.filter(all_not_null("click_time"))
        .join(gap_lookup, "click_id", "left")
        .withColumns(gaps)
        .drop("_led")
    )


def compute_gap_frequencies(clicks: DataFrame, key: str) -> DataFrame:
    """Count the occurrences (``gaps``) of each ``gap_micros`` between consecutive clicks, per non-null key.

    A key's gaps sum to its lifetime of T microseconds, so it has at most sqrt(2 T) distinct gaps: about
    two million in a month, regardless of click volume.
    """
    instants = with_gap(
        count_clicks_per_instant(clicks.filter(all_not_null(key)), [key]), key
    )
    gap_to_previous = F.struct("gap_micros", F.lit(1).cast("long").alias("gaps"))
    zero_gaps = F.struct(
        F.lit(0).cast("long").alias("gap_micros"), (F.col("clicks") - 1).alias("gaps")
    )
    return (
        instants.select(key, F.inline(F.array(gap_to_previous, zero_gaps)))
        .filter(all_not_null("gap_micros") & (F.col("gaps") > 0))
        .groupBy(key, "gap_micros")
        .agg(F.sum("gaps").alias("gaps"))
    )
