"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Callable, Iterable
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import ARROW_TYPES

SYLLABLES = "ka lo mi ren tu vas pel dor in sha be qu ost an ze ri".split()
TYPES = ARROW_TYPES | {"binary": pa.binary(), "array<int>": pa.list_(pa.int32())}

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "digest text_hash kept keep_id group_size content salt repeats stays row node root first paths weight block "
    "size target taken slot epoch identity passes words terms term fingerprint score label scan matches ids "
    "n_tokens page payload hash original _salt"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    fields = [
        (name, TYPES[sql_type])
        for name, sql_type in (column.split() for column in schema.split(", "))
    ]
    records = [dict(zip((name for name, _ in fields), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(fields))
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def assert_gradient_matches_numeric(
    gradients: dict, loss_fn: Callable[[dict], float], weights: dict
) -> None:
    """Check gradients against central finite differences along a random direction for each weight array."""
    rng = np.random.default_rng(0)
    for name, value in weights.items():
        step = 1e-6 * rng.standard_normal(value.shape)
        loss_delta = (
            loss_fn(weights | {name: value + step})
            - loss_fn(weights | {name: value - step})
        ) / 2
        assert np.isclose(
            loss_delta, (gradients[name] * step).sum(), rtol=1e-4, atol=1e-13
        ), name
