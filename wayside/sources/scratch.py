"""Checkpoints and scratch tables, kept on the cluster's shared storage so that they survive executor loss."""

import gc
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wayside.sources import paths

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list[str] | None] = ContextVar(
    "tables_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        if not configured_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wayside-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return paths.join_path(get_shared_folder(spark), f"wayside-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but materialize to Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join in a loop multiplies. The table is deleted
    when the enclosing `scratch_scope` exits or, if there is none, when the application exits.
    """
    return _read_back(rows, _write_scratch_table(rows))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Write or collect results before leaving it."""
    scratch_paths: list[str] = []
    token = _tables_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in scratch_paths:
            paths.remove_folder(spark, path)


def free_unused_shuffles(spark: SparkSession) -> None:
    """Force garbage collection, which Spark needs in order to clean up shuffle files of unreferenced DataFrames."""
    gc.collect()
    spark._jvm.System.gc()


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to eagerly write its result to a scratch table and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_scope(rows.sparkSession):
            result = operator(rows, *args, **kwargs)
            path = _write_scratch_table(result)
        return _read_back(result, path)

    return wrapper


def _write_scratch_table(rows: DataFrame) -> str:
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return path


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    scratch_paths = _tables_in_scope.get()
    if scratch_paths is None:
        paths.remove_folder_at_exit(rows.sparkSession, path)
    else:
        scratch_paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
