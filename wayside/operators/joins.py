"""Skew-tolerant join and partitioning helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wayside.sources.scratch import checkpoint_as_table

NUM_SALT_BUCKETS = 16

# Hot keys are the most frequent keys in a sample of the rows.
HOT_KEYS, HOT_SALTS, HOT_SAMPLE = 200, 256, 0.01


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    salts: int = NUM_SALT_BUCKETS,
    hot_among: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a much smaller lookup table, such as a dimension or a per-group aggregate.

    If `lookup_df` passes Spark's broadcast size check, it is broadcast and `df` is not shuffled. Otherwise the
    join key is salted with a hash of `spread_by`, a column that varies within a key, and `lookup_df` is replicated
    once per salt. Salting also gives each side its own shuffle, which adaptive query execution (AQE) needs in
    order to split any remaining skew; it cannot split a join that is fed directly by an aggregation.

    `hot_among` is a DataFrame that is cheap to scan and has roughly the same key distribution as `df`. If it is
    given, only its hot keys are salted, and the rest of `lookup_df` is not replicated.

    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    num_salts = (
        lit(salts)
        if hot_among is None
        else when(_is_hot_key(hot_among, join_keys), HOT_SALTS).otherwise(1)
    )
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def with_size_stats(df: DataFrame) -> DataFrame:
    """Return an aggregate with size statistics that Spark can use to plan a `lookup_join`.

    Spark estimates an aggregate to be as large as its input, and would shuffle a huge table to join it to a few
    rows. Unless the estimate is already small enough to broadcast, `df` is materialized so its actual size is used.
    """
    return df if can_broadcast(df) else checkpoint_as_table(df)


def spread(df: DataFrame, *keys: Column | str, min_partitions: int = 1) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, ahead of work that is expensive relative to their size.

    AQE sizes partitions by bytes and would coalesce these; an explicit partition count prevents that.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, min_partitions), *keys)


def repartition_small_scan(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan that would leave cores idle, by `keys` if a later step groups by them.

    Larger scans are returned unchanged. A scan with fewer files than cores counts as small even if the files are
    split, since a file may be a single row group. Rows that are grouped later get shuffled at that step, when they
    are narrower, so they are repartitioned early only if that at least doubles the parallelism.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    is_small = (
        num_partitions < num_cores
        or num_partitions == num_cores
        and 0 < len(df.inputFiles()) < num_cores
    )
    if is_small and keys:
        is_small = 2 * min(num_partitions, len(df.inputFiles())) <= num_cores
    return df.repartition(num_cores, *keys) if is_small else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def can_broadcast(df: DataFrame) -> bool:
    """Spark's own check of whether the table's size is within `spark.sql.autoBroadcastJoinThreshold`.

    That check is not public. In a session that does not offer it, no table is known to fit.
    """
    try:
        session_state = df.sparkSession._jsparkSession.sessionState()
        plan = df._jdf.queryExecution().optimizedPlan()
        return (
            session_state.planner()
            .JoinSelection()
            .canBroadcastBySize(plan, session_state.conf())
        )
    except (AttributeError, Py4JError):
        return False


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    key_counts = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(HOT_SAMPLE, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        key_counts.filter(col("count") > HOT_SALTS * HOT_SAMPLE)
        .orderBy(desc("count"))
        .limit(HOT_KEYS)
    )
    return xxhash64(*keys).isin(hot_keys.agg(collect_list("key")).first()[0])
