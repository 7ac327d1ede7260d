"""Episode detection (gaps and islands): find runs of consecutive rows that satisfy a condition."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, unix_micros, when

from wayside.functions.times import to_micros
from wayside.operators.running import choose_time_blocks


def find_episodes(
    df: DataFrame,
    key: str,
    time_column: str,
    condition: Column,
    max_gap: timedelta,
    measure: str,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows that satisfy `condition` and are at most `max_gap` apart.

    Returns the key, `started`, `ended`, `length` (row count) and `least` (minimum of `measure`). Timestamps
    must be unique per key. Runs are first found within time blocks sized for the hottest key. Only the first
    and last run of a block can cross its boundary, so only those are merged with runs from other blocks at
    the next coarser level.
    """
    partial_episodes = df.select(
        key,
        col(time_column).alias("started"),
        col(time_column).alias("ended"),
        lit(1).alias("length"),
        col(measure).alias("least"),
        coalesce(condition, lit(False)).alias("_meets"),
        lit(True).alias("_opens_block"),
        lit(True).alias("_closes_block"),
        lit(None).cast("timestamp").alias("_lane"),
    )
    for block in reversed(choose_time_blocks(partial_episodes, [key], "started")):
        partial_episodes = _merge_partial_episodes(
            partial_episodes.withColumn("_block", block), [key, "_block"], max_gap
        )
    return (
        _merge_partial_episodes(partial_episodes, [key], max_gap)
        .filter("_meets")
        .select(key, "started", "ended", "length", "least")
    )


def _merge_partial_episodes(
    partial_episodes: DataFrame, partition_columns: list[str], max_gap: timedelta
) -> DataFrame:
    """Merge adjacent partial episodes within each block.

    A completed episode gets its own `_lane`, which isolates it in a separate window partition. A row that fails
    the condition is kept only if it is first or last in its block, where it separates runs.
    """
    block_window = Window.partitionBy(*partition_columns, "_lane").orderBy("started")
    meets_condition = col("_meets")
    is_block_start = col("_opens_block")
    is_block_end = col("_closes_block")
    gap = unix_micros("started") - unix_micros(lag("ended").over(block_window))
    continues_run = (
        meets_condition
        & is_block_start
        & lag(meets_condition & is_block_end).over(block_window)
        & (gap <= to_micros(max_gap))
    )
    return (
        partial_episodes.withColumns(
            {
                "_starts_run": when(continues_run, 0).otherwise(1),
                "_opens_block": lag("ended").over(block_window).isNull(),
                "_closes_block": lead("started").over(block_window).isNull(),
            }
        )
        .filter(meets_condition | is_block_start | is_block_end)
        .withColumn("_run", F.sum("_starts_run").over(block_window))
        .groupBy(*partition_columns, "_lane", "_run")
        .agg(
            F.sum("length").alias("length"),
            *(F.min(name).alias(name) for name in ("started", "least")),
            *(
                F.max(name).alias(name)
                for name in ("ended", "_meets", "_opens_block", "_closes_block")
            ),
        )
        .withColumn(
            "_lane",
            coalesce("_lane", when(~is_block_start & ~is_block_end, col("started"))),
        )
    )
