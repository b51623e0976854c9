"""An append-only Parquet table that keeps directory listings small regardless of the number of appends.

Appends are stored in a three-level tree of numbered buckets: `<table>.parquet/00000/00001/00017/<append>`.
Once writers have advanced past a directory at any level, its rows are compacted into one rollup, which readers
scan instead of that subtree. A read therefore visits a small multiple of `fan_out` directories, and a row is
copied at most three times. Committed data is immutable, so writers need no lock and readers never fail.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators.reshape import conform_to_schema
from gridcast.operators.sizing import get_source_bytes
from gridcast.sources.files import is_file, list_names, move_dir
from gridcast.sources.literals import create_literal_df

FAN_OUT = 32

_TREE_DEPTH = 3
_DIR_NAME_DIGITS = 5
_TARGET_FILE_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class AppendTable:
    """An append-only table at `<stem>.parquet`, which may also be a plain Parquet file or directory."""

    spark: SparkSession
    stem: str
    schema: str
    fan_out: int = FAN_OUT

    def read(self) -> DataFrame:
        """Return the rows of all committed appends, or an empty DataFrame if the table does not exist."""
        return self._scan(self.parts())

    def parts(self) -> list[str]:
        """List the paths that a read scans."""
        stem = self._live_stem()
        return (
            [f"{stem}.parquet"]
            if is_file(self.spark, f"{stem}.parquet")
            else list(self._parts(stem, ()))
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows atomically. Concurrent writers are supported."""
        staging_dir = self._stage(rows)
        stem = self._live_stem()
        bucket = self._newest_bucket(stem)
        if (
            len(
                list_names(
                    self.spark, _get_node_path(f"{stem}.parquet", self._place(bucket))
                )
            )
            >= self.fan_out
        ):
            bucket += 1
        move_dir(
            self.spark,
            staging_dir,
            f"{_get_node_path(f'{stem}.parquet', self._place(bucket))}/{uuid4().hex}",
        )
        if self._newest_bucket(stem) > bucket + 1 or self._live_stem() != stem:
            raise RuntimeError(
                f"Other writers overtook an append to {self.stem}, which readers may not see"
            )
        # Leave a full bucket between writers and rollups, so a slow move completes before its bucket is compacted.
        for depth in range(_TREE_DEPTH, 0, -1):
            if (
                bucket >= 2
                and (bucket - 1) % self.fan_out ** (_TREE_DEPTH - depth) == 0
            ):
                self._roll_up(stem, self._place(bucket - 2)[:depth])

    def replace(self, parts: Sequence[str], rows: DataFrame) -> None:
        """Replace `parts` with `rows` in a new generation, choosing the file count from the size of `parts`.

        Raises RuntimeError and leaves the table unchanged if anything was appended since `parts` was listed.
        Earlier generations are never read again and may be expired.
        """
        generation_dir = (
            f"{self.stem}.generations/{self._generation() + 1:0{_DIR_NAME_DIGITS}d}"
        )
        staging_dir = self._stage(
            rows.repartition(_estimate_file_count(self._scan(parts))),
            "/rows.parquet/start",
        )
        if self.parts() != list(parts):
            raise RuntimeError(f"{self.stem} changed while it was being replaced")
        move_dir(self.spark, staging_dir, generation_dir)

    def _parts(self, stem: str, node: Sequence[int]) -> Iterator[str]:
        if node and (rollup_path := self._rollup(stem, node)):
            yield rollup_path
            return
        node_path = _get_node_path(f"{stem}.parquet", node)
        for name in list_names(self.spark, node_path):
            if _is_numbered_dir(name):
                yield from self._parts(stem, [*node, int(name)])
            elif not name.startswith(("_", ".")):
                yield f"{node_path}/{name}"

    def _rollup(self, stem: str, node: Sequence[int]) -> str | None:
        """Return the node's first rollup path, if any. Concurrent writers may create identical duplicates."""
        rollup_names = list_names(self.spark, _get_rollup_path(stem, node))
        return (
            f"{_get_rollup_path(stem, node)}/{rollup_names[0]}"
            if rollup_names
            else None
        )

    def _roll_up(self, stem: str, node: Sequence[int]) -> None:
        if not self._rollup(stem, node):
            rows = self._scan(list(self._parts(stem, node)))
            staging_dir = self._stage(rows.coalesce(_estimate_file_count(rows)))
            move_dir(
                self.spark, staging_dir, f"{_get_rollup_path(stem, node)}/{uuid4().hex}"
            )

    def _newest_bucket(self, stem: str) -> int:
        node, bucket = [], 0
        for _ in range(_TREE_DEPTH):
            node.append(self._greatest_number(_get_node_path(f"{stem}.parquet", node)))
            bucket = bucket * self.fan_out + node[-1]
        return bucket

    def _place(self, bucket: int) -> list[int]:
        node = [bucket]
        while len(node) < _TREE_DEPTH:
            node[:1] = divmod(node[0], self.fan_out)
        return node

    def _generation(self) -> int:
        return self._greatest_number(f"{self.stem}.generations")

    def _greatest_number(self, directory: str) -> int:
        return max(
            map(int, filter(_is_numbered_dir, list_names(self.spark, directory))),
            default=0,
        )

    def _live_stem(self) -> str:
        generation = self._generation()
        return (
            f"{self.stem}.generations/{generation:0{_DIR_NAME_DIGITS}d}/rows"
            if generation
            else self.stem
        )

    def _stage(self, rows: DataFrame, subpath: str = "") -> str:
        staging_dir = f"{self.stem}.staging/{uuid4().hex}"
        conform_to_schema(rows, self.schema).write.parquet(staging_dir + subpath)
        return staging_dir

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _get_node_path(root: str, node: Sequence[int]) -> str:
    return "/".join([root, *(f"{index:0{_DIR_NAME_DIGITS}d}" for index in node)])


def _get_rollup_path(stem: str, node: Sequence[int]) -> str:
    return f"{_get_node_path(f'{stem}.rollups', node)}/all"


def _is_numbered_dir(name: str) -> bool:
    return len(name) == _DIR_NAME_DIGITS and name.isdigit()


def _estimate_file_count(rows: DataFrame) -> int:
    return max(1, math.ceil(get_source_bytes(rows) / _TARGET_FILE_BYTES))
