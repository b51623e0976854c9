"""Upserts on plain Parquet that tolerate failed, retried and out-of-order writes.

Each load is written to its own numbered directory and becomes visible only once Spark writes its `_SUCCESS`
marker. Nothing is overwritten or deleted. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.ranking import latest_per_key
from gridcast.operators.reshape import conform_to_schema
from gridcast.operators.sizing import is_small_input, get_source_bytes
from gridcast.sources.files import exists, list_names
from gridcast.sources.literals import create_literal_df

# A snapshot holds the whole table; a rollup holds all the changes since the last snapshot.
_SNAPSHOT = "snapshot"
_ROLLUP = "rollup"
_CHANGES = "changes"
_LOAD_DIR_PATTERN = re.compile(
    rf"(?P<number>\d{{10}})-(?P<kind>{_SNAPSHOT}|{_ROLLUP}|{_CHANGES})"
)
_SNAPSHOT_THRESHOLD_RATIO = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `version` for each non-null key.

    Without a version, rows that share a key must be exact duplicates. An upsert writes only the incoming
    rows, so its cost is independent of table size. Reads merge the changes into the latest snapshot.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    version: Sequence[Column | str] = ()
    loads_per_rollup: int = 30

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return any(self._live_loads())

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from rows with unique keys. Does nothing if the table already exists."""
        if not self.exists():
            self._write(df, _SNAPSHOT)

    def upsert(self, df: DataFrame, unique_keys: bool = False) -> DataFrame:
        """Insert new keys, replace older versions, and return the load as written.

        Set `unique_keys` if the input is already deduplicated by key, which avoids a shuffle.
        """
        load_type = _CHANGES if self.exists() else _SNAPSHOT
        written_df = self._write(df if unique_keys else self._latest(df), load_type)
        self._keep_loads_few()
        return written_df

    def compact(self) -> None:
        """Write the current rows as a snapshot. Older directories are never read again and may be expired."""
        self._write(self.read(), _SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the current rows. Merging takes one shuffle, which a large snapshot with few changes avoids."""
        snapshot_paths, change_paths = self._live_loads()
        snapshot = self._scan(snapshot_paths)
        if not change_paths:
            return snapshot
        changes = self._scan(change_paths)
        if is_small_input(snapshot) or not is_small_input(changes):
            return self._latest(snapshot.unionByName(changes))
        keys = list(self.keys)
        changed_keys = F.broadcast(changes.select(*keys))
        changed_df = snapshot.join(changed_keys, keys, "left_semi").unionByName(changes)
        unchanged_df = snapshot.join(changed_keys, keys, "left_anti")
        return unchanged_df.unionByName(self._latest(changed_df)).select(
            *changes.columns
        )

    def read_part(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read current rows, applying `filter_fn` before any shuffle. It must keep all or none of a key's versions."""
        snapshot_paths, change_paths = self._live_loads()
        filtered_df = filter_fn(self._scan(snapshot_paths + change_paths))
        return self._latest(filtered_df) if change_paths else filtered_df

    def next_load_number(self) -> int:
        """Return the next load sequence number, which can serve as a clock-independent version."""
        load_dirs = self._folders()
        return int(load_dirs[-1]["number"]) + 1 if load_dirs else 0

    def _keep_loads_few(self) -> None:
        """Compact changes periodically, rewriting the snapshot only when they are large enough to justify it."""
        snapshot_paths, change_paths = self._live_loads()
        if len(change_paths) < self.loads_per_rollup:
            return
        changes = self._scan(change_paths)
        if get_source_bytes(changes) >= _SNAPSHOT_THRESHOLD_RATIO * get_source_bytes(
            self._scan(snapshot_paths)
        ):
            self.compact()
        else:
            self._write(self._latest(changes), _ROLLUP)

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.version:
            return df.dropDuplicates(list(self.keys))
        return latest_per_key(df, self.keys, self.version)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, load_type: str) -> DataFrame:
        path = f"{self.root}/{self.next_load_number():010d}-{load_type}"
        writer = conform_to_schema(df, self.schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        return self._scan([path])

    def _folders(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(_LOAD_DIR_PATTERN.fullmatch, list_names(self.spark, self.root)),
            )
        )

    def _live_loads(self) -> tuple[list[str], list[str]]:
        """Return the path of the latest committed snapshot, if any, and the paths of the changes to merge."""
        change_paths, found_rollup = [], False
        for load_dir in reversed(self._folders()):
            path = f"{self.root}/{load_dir[0]}"
            load_type = load_dir["kind"]
            if (found_rollup and load_type != _SNAPSHOT) or not exists(
                self.spark, f"{path}/_SUCCESS"
            ):
                continue
            if load_type == _SNAPSHOT:
                return [path], change_paths
            change_paths.append(path)
            found_rollup = load_type == _ROLLUP
        return [], change_paths
