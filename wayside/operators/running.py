"""Running aggregates (prefix scans) over groups that are too large for one task.

A plain window function sends a whole group to one task. Here each group is split into ordered blocks.
Each block is scanned independently, seeded with a carry-in row holding the total of all preceding blocks,
so only the block totals have to be brought together in one partition.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from wayside.functions.times import HOUR, time_bucket
from wayside.operators.joins import union_all
from wayside.sources.scratch import checkpoint

AggregateFn = Callable[[str], Column]

ID_BLOCK_BITS = 16
TIME_BLOCK_SIZES = (HOUR, timedelta(seconds=1), timedelta(milliseconds=1))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order_by: Sequence[str],
    aggregations: Mapping[str, AggregateFn],
) -> DataFrame:
    """Replace each column in `aggregations` with its running aggregate within the group, including the current row.

    Rows are ordered by `blocks`, from coarse to fine, and then by `order_by`. Each aggregate function must be
    able to merge its own partial results, as `F.sum`, `F.min` and `F.max` can. `df` is re-evaluated once per
    block level, so checkpoint it first if it is expensive to compute.
    """
    block_columns = {f"_block_{level}": block for level, block in enumerate(blocks)}
    return _scan(
        df.withColumns(block_columns),
        keys,
        list(block_columns),
        order_by,
        aggregations,
        Window.currentRow,
    ).drop(*block_columns)


def id_block(id_column: str) -> Column:
    """Return the block number of an id, where each block spans 65,536 consecutive ids."""
    return shiftright(id_column, ID_BLOCK_BITS)


def choose_id_blocks(df: DataFrame, id_column: str) -> list[Column]:
    """Choose enough block levels for the id range that no window partition exceeds 65,536 rows.

    A narrow id range needs no levels, while widely scattered ids such as hashes need three.
    """
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    range_bits = 0 if min_id is None else (max_id - min_id).bit_length()
    return [
        shiftright(id_column, bits)
        for bits in reversed(range(ID_BLOCK_BITS, range_bits, ID_BLOCK_BITS))
    ]


def choose_time_blocks(
    df: DataFrame, keys: Sequence[str], time_column: str
) -> list[Column]:
    """Choose time block levels, starting hourly and adding finer ones while any key has over 65,536 rows in a block."""
    blocks = []
    for block_size in TIME_BLOCK_SIZES:
        blocks.append(time_bucket(time_column, block_size))
        max_block_rows = (
            df.groupBy(*keys, blocks[-1]).count().agg(F.max("count")).first()[0]
        )
        if (max_block_rows or 0) <= 1 << ID_BLOCK_BITS:
            break
    return blocks


def with_row_number(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Add `output_column`, a zero-based row number within each group, ordered by a unique integer id."""
    numbered = with_running_aggregates(
        df.withColumn(output_column, lit(1)),
        keys,
        choose_id_blocks(df, id_column),
        [id_column],
        {output_column: F.sum},
    )
    return numbered.withColumn(output_column, col(output_column) - 1)


def with_prior_totals(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    time_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add to each probe row the sums of `measures` over all strictly earlier events with the same key.

    The sum over a time range is the difference between two probes. This replaces a range join and runs in
    linear time, whereas joining each range to its events would be quadratic on a hot key.
    """
    timeline = checkpoint(
        union_all(
            [
                events.withColumn("_is_event", lit(True)),
                probes.withColumn("_is_event", lit(False)),
            ]
        )
    )
    blocks = choose_time_blocks(timeline, keys, time_column)
    running_totals = with_running_aggregates(
        timeline,
        keys,
        blocks,
        [time_column, "_is_event"],
        dict.fromkeys(measures, F.sum),
    )
    return running_totals.filter(~col("_is_event")).select(
        *probes.columns, *(coalesce(name, lit(0)).alias(name) for name in measures)
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order_by: Sequence[str],
    aggregations: Mapping[str, AggregateFn],
    last_row: int,
) -> DataFrame:
    scan_input = df.withColumn("_is_own", lit(True))
    if blocks:
        block_totals = df.groupBy(*keys, *blocks).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )
        carry_in_rows = _scan(
            block_totals, keys, blocks[:-1], blocks[-1:], aggregations, last_row=-1
        )
        scan_input = union_all(
            [scan_input, carry_in_rows.withColumn("_is_own", lit(False))]
        )
    running_window = (
        Window.partitionBy(*keys, *blocks)
        .orderBy("_is_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    aggregated = scan_input.withColumns(
        {
            name: agg_fn(name).over(running_window)
            for name, agg_fn in aggregations.items()
        }
    )
    return aggregated.filter("_is_own").drop("_is_own")
