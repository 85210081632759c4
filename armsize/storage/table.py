"""Restartable upserts into partitioned Parquet."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from armsize.storage.location import Location

_DEFAULT_PARTITION = "all"


class StoredTable:
    """A Parquet table with atomic commits across partitions.

    Overwriting in place loses data if the job fails midway. Instead, each change is a regular Spark
    write to a new folder, followed by a small commit file that lists the current folders. Readers
    see the previous version until that file exists. Old files are never deleted; see
    :meth:`superseded`. Concurrent writers are not supported.

    ``partition_by`` names a non-null date or integer column. For idempotent writes, pass a
    ``position`` such as a streaming batch ID. The write is skipped if the table has already
    reached that position.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def exists(self) -> bool:
        return self._latest()["number"] > 0

    def position(self) -> Any:
        """Return the most recently committed position, if any."""
        return self._latest()["position"]

    def has_reached(self, position: Any) -> bool:
        return _has_reached(self._latest(), position)

    def stamps(self) -> dict[str, str | None]:
        """Return the version stamp of each committed partition, including empty partitions."""
        commit = self._latest()
        return {
            partition: commit["stamps"].get(partition)
            for partition in commit["folders"]
        }

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            str(value) for (value,) in df.select(self.partition_by).distinct().collect()
        ]

    def partitions_from(self, start_date: Any) -> list[str]:
        """Return the stored date partitions on or after ``start_date``."""
        return [
            partition for partition in self.stamps() if partition >= str(start_date)
        ]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the latest version. If ``partitions`` is set, no others are listed or scanned."""
        commit = self._latest()
        selected = (
            commit["folders"]
            if partitions is None
            else sorted(set(map(str, partitions)))
        )
        return self._open(
            commit, [f for name in selected for f in commit["folders"].get(name, [])]
        )

    def last_change(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        commit = self._latest()
        return self._open(commit, commit["written"])

    def together_with(self, df: DataFrame, partitions: Iterable[Any]) -> DataFrame:
        """Union ``df`` with any existing rows in ``partitions``, using the columns of ``df``."""
        if not self.exists():
            return df
        return df.unionByName(self.read(partitions).select(*df.columns))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Any] | Mapping[Any, str] = (),
        position: Any = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        Pass a mapping to give each partition a version stamp for staleness checks in later runs.
        """
        stamps = (
            partitions if isinstance(partitions, Mapping) else dict.fromkeys(partitions)
        )
        self._change(df, {str(name): stamp for name, stamp in stamps.items()}, position)

    def append(
        self, df: DataFrame, position: Any = None, most_folders: int = 32
    ) -> None:
        """Append ``df``, first compacting any partition with at least ``most_folders`` folders."""
        commit = self._latest()
        if _has_reached(commit, position):
            return
        if to_compact := [
            name for name, f in commit["folders"].items() if len(f) >= most_folders
        ]:
            self.replace(self.read(to_compact), to_compact)
        self._change(df, {}, position, keep_stored=True)

    def top_up(self, df: DataFrame, stamps: Mapping[str, str]) -> None:
        """Append in place to the partitions in ``stamps`` and update their version stamps.

        This leaves no superseded folders but is not atomic: new files are visible before the
        commit. Pass only rows missing from the table, so a retry writes just the remaining rows.
        """
        commit = self._latest()
        folders = {partition: commit["folders"][partition][-1] for partition in stamps}
        for write_dir in sorted(
            {folder.partition("/")[0] for folder in folders.values()}
        ):
            partitions = [
                name for name, folder in folders.items() if folder.startswith(write_dir)
            ]
            append_df = df.where(col(self.partition_by).cast("string").isin(partitions))
            self._write(append_df, write_dir, mode="append")
        changes = {
            "written": list(folders.values()),
            "stamps": commit["stamps"] | dict(stamps),
        }
        self._publish(commit | changes | {"number": commit["number"] + 1})

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        position: Any = None,
    ) -> None:
        """Upsert by applying ``merge_fn`` to the union of ``df`` and the affected partitions."""
        if self.has_reached(position):
            return
        if self.exists():
            df = self.together_with(df, self.partitions_of(df))
        self.replace(merge_fn(df), position=position)

    def upsert(
        self, df: DataFrame, delete_keys: DataFrame | None, position: Any = None
    ) -> None:
        """Delete existing rows that match ``delete_keys`` on all its columns, and insert ``df``.

        Runs an anti-join and a union on the affected partitions only. Both inputs are evaluated
        twice, so materialize them first if they are expensive to compute.
        """
        if self.has_reached(position) or not self.exists():
            return self.replace(df, position=position)
        partitions = self.partitions_of(
            delete_keys.unionByName(df.select(*delete_keys.columns))
        )
        retained_df = self.read(partitions).join(
            delete_keys, delete_keys.columns, "left_anti"
        )
        return self.replace(df.unionByName(retained_df), partitions, position)

    def superseded(self) -> list[str]:
        """List unreferenced folders, which a retention job can delete while no writer is active."""
        current = {
            folder
            for folders in self._latest()["folders"].values()
            for folder in folders
        }
        names = Location(self.spark, self.path).names()
        write_dirs = [name for name in names if name.startswith("write-")]
        all_folders = [
            f for d in write_dirs for f in self._partition_folders(d).values() or [d]
        ]
        return sorted(
            f"{self.path}/{folder}" for folder in all_folders if folder not in current
        )

    def _change(
        self, df: DataFrame, stamps: dict, position: Any, keep_stored: bool = False
    ) -> None:
        previous_commit = self._latest()
        if _has_reached(previous_commit, position):
            return
        version = previous_commit["number"] + 1
        new_folders = self._write(df, f"write-{version:08d}-{uuid4().hex[:8]}")
        folders = previous_commit["folders"] | {partition: [] for partition in stamps}
        for partition, folder in new_folders.items():
            folders[partition] = (
                [*folders.get(partition, []), folder] if keep_stored else [folder]
            )
        stamps = previous_commit["stamps"] | dict.fromkeys(new_folders) | stamps
        commit = {
            "number": version,
            "position": previous_commit["position"] if position is None else position,
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "written": list(new_folders.values()),
            "stamps": {
                partition: stamp for partition, stamp in stamps.items() if stamp
            },
        }
        self._publish(commit)

    def _publish(self, commit: dict) -> None:
        self._commit_file(f"{commit['number']:012d}.json").publish_text(
            json.dumps(commit)
        )

    def _write(
        self, df: DataFrame, write_dir: str, mode: str = "error"
    ) -> dict[str, str]:
        if self.partition_by is None:
            df.write.parquet(f"{self.path}/{write_dir}", mode)
            return {_DEFAULT_PARTITION: write_dir}
        # Partition by a copy of the column so that the data files retain the original.
        part_col = f"by_{self.partition_by}"
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        rebalanced = df.withColumn(part_col, col(self.partition_by)).hint(
            "rebalance", part_col
        )
        rebalanced.write.partitionBy(part_col).parquet(f"{self.path}/{write_dir}", mode)
        return self._partition_folders(write_dir)

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        names = Location(self.spark, f"{self.path}/{write_dir}").names()
        return {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in names
            if "=" in name
        }

    def _open(self, commit: dict, folders: list[str]) -> DataFrame:
        if commit["number"] == 0:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _latest(self) -> dict:
        names = [
            name for name in self._commit_file("").names() if name.endswith(".json")
        ]
        if not names:
            return {
                "number": 0,
                "position": None,
                "folders": {},
                "written": [],
                "stamps": {},
            }
        return json.loads(self._commit_file(max(names)).read_text())

    def _commit_file(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{name}")


def _has_reached(commit: dict, position: Any) -> bool:
    return None not in (position, commit["position"]) and commit["position"] >= position
