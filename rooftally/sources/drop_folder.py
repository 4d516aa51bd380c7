"""File discovery for the drop folder that receives the weekly CSV deliveries.

Headers vary between files, so the folder cannot be read with a single schema. Files are listed
first, without being opened, and `operators.deliveries` then reads them by column layout.

A listing has one row per file, with its `location` and its delivery `file_path` relative to the
drop folder. The part files of a snapshot delivered as a directory share that directory's path.
"""

import itertools

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rooftally.functions.files import normalize_part_file_path, file_kind
from rooftally.schema import PropertyKind
from rooftally.sources.folders import Folder
from rooftally.sources.tables import KEEP_OLD_FILES_OPTIONS, create_small_df

HIDDEN_PREFIX_PATTERN = "[_.]"
LISTING_SCHEMA = "location string, file_path string"
FILE_SOURCE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_drop_folder(spark: SparkSession, folder: str, kind: PropertyKind) -> DataFrame:
    """Recursively list the files for `kind` under `folder`, including those from `list_hidden_files`."""
    visible_files = _load_file_listing(spark.read, Folder(spark, folder).location, kind)
    hidden_files = list_hidden_files(spark, folder, kind)
    return visible_files.union(hidden_files) if hidden_files else visible_files


def watch_drop_folder(
    spark: SparkSession, folder: str, kind: PropertyKind, files_per_batch: int
) -> DataFrame:
    """Return a streaming listing of newly arrived files, regardless of their modification time."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **KEEP_OLD_FILES_OPTIONS
    )
    return _load_file_listing(reader, Folder(spark, folder).location, kind)


def list_hidden_files(
    spark: SparkSession, folder: str, kind: PropertyKind
) -> DataFrame | None:
    """List the hidden files for `kind` with a null `location`, or return `None` if none are found.

    Spark's readers skip every file and directory whose name starts with `_` or `.`.
    """
    root = Folder(spark, folder)
    name_pattern = f"*{kind.file_word}*"
    paths = set()
    for depth in itertools.takewhile(
        lambda n: root.last("*/" * n + "*"), itertools.count()
    ):
        for level in range(depth + 1):
            paths.update(
                root.glob(
                    "*/" * level
                    + HIDDEN_PREFIX_PATTERN
                    + "*/" * (depth - level)
                    + name_pattern
                )
            )
    if not paths:
        return None
    listing_df = create_small_df(
        spark, ((None, path) for path in paths), LISTING_SCHEMA
    )
    return listing_df.filter(file_kind("file_path") == kind.name)


def _load_file_listing(
    reader: DataFrameReader | DataStreamReader, location: str, kind: PropertyKind
) -> DataFrame:
    files_df = reader.load(
        location,
        "binaryFile",
        FILE_SOURCE_SCHEMA,
        pathGlobFilter=f"{{*{kind.file_word}*,part-*}}",
        recursiveFileLookup=True,
    )
    relative_path = F.substr("path", F.lit(len(location) + 2))
    listing_df = files_df.select(
        F.col("path").alias("location"),
        normalize_part_file_path(relative_path).alias("file_path"),
    )
    return listing_df.filter(file_kind("file_path") == kind.name)
