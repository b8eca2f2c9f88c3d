"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from blotter.sources import files

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if _LOCAL_MASTER.fullmatch(spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temporary_folder(spark, parent)


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or otherwise on application exit."""
    parent = _scope_folder.get() or _get_session_folder(spark, get_shared_folder(spark))
    return f"{parent}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created in this context on exit. They must not be read afterwards."""
    with files.folder_for_block(
        spark, _get_session_folder(spark, get_shared_folder(spark))
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage and tolerates executor loss. It also gives the planner accurate size
    statistics, so it only broadcasts the result when it is small.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark, label)
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics during the write to avoid a second pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get
