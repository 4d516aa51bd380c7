"""A Parquet table with atomic commits, safe against interrupted or retried jobs.

Spark's overwrite mode deletes the old data before moving the new data in, and cannot read the table
it is overwriting. Here each write goes to a new directory, and a small commit file, written last,
lists the directories that make up the current version.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.sources.folders import Folder
from rooftally.sources.tables import create_small_df

# Predicate on partition values as strings, such as {"snapshot_date": "2020-09-29"}.
PartitionFilter = Callable[[Mapping[str, str]], bool]
# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A single-writer table at `path`, partitioned by dates, numbers or simple strings.

    A write may include a `label`, such as a batch ID, which is committed atomically with the rows.
    Checking `has_applied` before writing therefore makes a job idempotent.
    Files are never deleted; `superseded_folders` lists what a retention policy can remove.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        return self._latest_commit()["version"] > 0

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return self._latest_commit()["labels"]

    def has_applied(self, label: str) -> bool:
        return label in self.labels()

    def folders(self) -> list[str]:
        """Return the data directories of the current version, for external readers."""
        return self._located(self._latest_commit()["folders"])

    def partitions(self) -> list[dict[str, str]]:
        return [
            _parse_partition_values(name) for name in self._latest_commit()["folders"]
        ]

    def superseded_folders(self) -> list[str]:
        """Return directories that were replaced, or orphaned by an interrupted write."""
        current = set(self._latest_commit()["folders"])
        return self._located(
            [name for name in self._written("write=*") if name not in current]
        )

    def read(self, partition_filter: PartitionFilter = lambda _: True) -> DataFrame:
        commit = self._latest_commit()
        if not commit["version"]:
            raise FileNotFoundError(f"nothing has been stored at {self._root.location}")
        schema = StructType.fromJson(commit["schema"])
        folders = self._located(
            [
                name
                for name in commit["folders"]
                if partition_filter(_parse_partition_values(name))
            ]
        )
        if not folders:
            return create_small_df(self._spark, [], schema.toDDL())
        reader = self._spark.read.options(basePath=self._root.location)
        columns = (f"`{name}`" for name in schema.names)
        return reader.load(folders, "parquet", schema).selectExpr(*columns)

    def read_like(
        self, df: DataFrame, partition_filter: PartitionFilter = lambda _: True
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with `df`'s schema if it does not exist."""
        return self.read(partition_filter) if self.exists() else df.limit(0)

    def partitions_of(self, df: DataFrame) -> PartitionFilter:
        """Return a filter matching the partitions present in `df`."""
        values_df = df.select(
            [F.col(name).cast("string") for name in self._partition_by]
        )
        affected = {
            tuple(row) for row in values_df.fillna(NULL_PARTITION).distinct().collect()
        }
        return lambda partition: tuple(partition.values()) in affected

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._commit(df, self._write(df), lambda _: True, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._commit(df, self._write(df), lambda _: False, label)

    def replace_partitions(
        self,
        df: DataFrame,
        label: str | None = None,
        also: PartitionFilter = lambda _: False,
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any others that match `also`."""
        new_folders = self._write(df)
        new_partitions = {
            tuple(_parse_partition_values(name).values()) for name in new_folders
        }
        self._commit(
            df,
            new_folders,
            lambda old: tuple(old.values()) in new_partitions or also(old),
            label,
        )

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite only the partitions present in `changes`, as `merge(existing rows, changes)`."""
        existing_df = (
            self.read(self.partitions_of(changes))
            if self.exists()
            else changes.limit(0)
        )
        self.replace_partitions(merge(existing_df, changes), label)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        if self._partition_by:
            # Rebalance to write small partitions as one file and split large ones across tasks.
            df = df.hint("rebalance", *self._partition_by)
        df.write.partitionBy(self._partition_by).parquet(
            f"{self._root.location}/{write_dir}"
        )
        return self._written(write_dir)

    def _written(self, write_dir: str) -> list[str]:
        return self._root.glob(
            "/".join([write_dir, *(f"{name}=*" for name in self._partition_by)])
        )

    def _commit(
        self,
        df: DataFrame,
        new_folders: list[str],
        is_replaced: PartitionFilter,
        label: str | None,
    ) -> None:
        previous = self._latest_commit()
        retained = [
            name
            for name in previous["folders"]
            if not is_replaced(_parse_partition_values(name))
        ]
        if retained and _get_column_types(
            StructType.fromJson(previous["schema"])
        ) != dict(df.dtypes):
            raise ValueError(
                f"the new rows do not have the columns of {self._root.location}"
            )
        commit = {
            "version": previous["version"] + 1,
            "schema": df.schema.jsonValue(),
            "folders": retained + new_folders,
            "labels": previous["labels"] + ([] if label is None else [label]),
        }
        self._root.publish_text(
            f"_commit-{commit['version']:010d}.json", json.dumps(commit)
        )

    def _latest_commit(self) -> dict:
        if commit_file := self._root.last("_commit-*.json"):
            return json.loads(self._root.read_text(commit_file))
        return {"version": 0, "folders": [], "labels": []}

    def _located(self, names: list[str]) -> list[str]:
        return [f"{self._root.location}/{name}" for name in names]


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = StoredTable(df.sparkSession, path, partition_by)
    table.replace(df)
    return table.read()


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions present in `df` and read back the table at `path`."""
    table = StoredTable(df.sparkSession, path, partition_by)
    table.replace_partitions(df)
    return table.read()


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in folder.split("/")[1:])


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
