"""Intermediate tables written to shared storage so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from rooftally.sources.folders import Folder
from rooftally.sources.sizes import TableSize, build_size_aggregates

NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
TABLE_NAME_PATTERN = re.compile(r"/rooftally-[0-9a-f]{32}/([0-9a-f]{32})")
SIZE_METRICS_TIMEOUT_SECONDS = 10

_scratch_dirs_by_app: dict[str, str] = {}
_table_size_cache: dict[str, TableSize] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, cleaned up when the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_dirs_by_app:
        checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
        _scratch_dirs_by_app[app_id] = checkpoint_dir.make_temporary_child("rooftally")
    return f"{_scratch_dirs_by_app[app_id]}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to scratch storage and truncate its lineage so several steps can reuse it.

    The write also collects size metrics, so `get_cached_size` needs no extra Spark job.
    """
    path = new_scratch_path(df.sparkSession)
    observation = Observation()
    writer = df.observe(observation, *build_size_aggregates(df.schema)).write.options(
        **NO_SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    _cache_table_size(path, observation)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_cached_size(df: DataFrame) -> TableSize | None:
    """Return the cached size of the materialized table that `df` reads, or `None` if unknown."""
    table_names = set(map(_parse_table_name, df.inputFiles()))
    return _table_size_cache.get(table_names.pop()) if len(table_names) == 1 else None


def get_row_count_upper_bound(df: DataFrame) -> int:
    """Return an upper bound on the row count of a file-backed selection; exact for a full table."""
    size = get_cached_size(df)
    return df.count() if size is None else size.rows


def _cache_table_size(path: str, observation: Observation) -> None:
    """Cache the observed size. It stays unknown if a busy driver drops the metrics event."""

    def collect_metrics() -> None:
        if metrics := observation.get:
            _table_size_cache[_parse_table_name(path)] = TableSize(**metrics)

    metrics_thread = threading.Thread(target=collect_metrics, daemon=True)
    metrics_thread.start()
    metrics_thread.join(SIZE_METRICS_TIMEOUT_SECONDS)


def _parse_table_name(path: str) -> str | None:
    names = TABLE_NAME_PATTERN.findall(path)
    return names[-1] if names else None
