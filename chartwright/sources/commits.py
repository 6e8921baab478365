"""Atomic commits across multiple Parquet tables.

Each commit writes new folders under ``data/`` and then publishes ``commits/<version>.json``, a
manifest of all active folders. Readers use the latest manifest, so partial writes are never
visible. Data files are immutable. Only one writer is supported at a time; a stale writer fails
because its version already exists.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chartwright.session import run_concurrently
from chartwright.sources.files import HadoopPath
from chartwright.sources.tables import empty_table


class CommitLog:
    """The tables under ``root`` as of the latest commit, or empty if there are no commits.

    Each table is partitioned by whichever ``partition_by`` columns it contains.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        manifest = (
            json.loads(self._marker(self.version).read_text()) if self.version else {}
        )
        self._folders: dict[str, list[dict]] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})
        self._partition_by = partition_by
        self._made_here: dict[str, HadoopPath] = {}

    def folders(self, table: str, since: int = 0) -> list[str]:
        """Return the folders of ``table`` committed after version ``since``."""
        return [
            folder.get("link") or f"{self.root}/{folder['path']}"
            for folder in self._folders.get(table, [])
            if folder["version"] > since
        ]

    def read(self, table: str, schema: str, since: int = 0) -> DataFrame:
        """Read rows committed after version ``since``. Later commits do not affect the result."""
        return self.read_folders(table, schema, self.folders(table, since))

    def read_folders(self, table: str, schema: str, folders: list[str]) -> DataFrame:
        """Read the given folders of a table. Partition columns are null for linked folders."""
        base_path = f"{self.root}/data/{table}/"
        df = empty_table(self.spark, schema)
        managed_paths = [folder for folder in folders if folder.startswith(base_path)]
        linked_paths = [
            folder for folder in folders if not folder.startswith(base_path)
        ]
        for paths, options in [
            (managed_paths, {"basePath": base_path}),
            (linked_paths, {}),
        ]:
            if paths:
                part_df = (
                    self.spark.read.schema(schema).options(**options).parquet(*paths)
                )
                df = df.union(part_df.select(df.columns))
        return df

    def commit(
        self,
        additions: dict[str, DataFrame | str] | None = None,
        replace_since: int | None = None,
        notes: dict | None = None,
        check: Callable[[dict[str, str]], None] | None = None,
    ) -> None:
        """Append ``additions`` to their tables and merge ``notes`` into the commit metadata.

        Passing a path instead of a DataFrame links an existing Parquet table without copying it.
        If ``replace_since`` is set, the new rows replace their table's data committed after that
        version. ``check`` receives each table's new folder once all writes finish, and can raise
        to abort the commit.
        """
        version = self.version + 1
        tables = dict(self._folders)
        new_paths = {}
        writes = []
        for name, source in (additions or {}).items():
            existing = tables.get(name, [])
            retained = [
                f
                for f in existing
                if replace_since is None or f["version"] <= replace_since
            ]
            folder = {
                "version": version,
                "commits": sum(map(_get_commit_count, existing[len(retained) :])) or 1,
            }
            if isinstance(source, str):
                folder["link"] = HadoopPath(self.spark, source).uri()
            else:
                folder["path"] = f"data/{name}/commit={version:08d}-{uuid4().hex[:8]}"
                new_paths[name] = f"{self.root}/{folder['path']}"
                writes.append(partial(self._write, source, new_paths[name]))
            tables[name] = [*retained, folder]
        run_concurrently(self.spark, *writes)
        if check:
            check(new_paths)
        notes = {**self.notes, **(notes or {})}
        self._marker(version).publish_text(
            json.dumps({"tables": tables, "notes": notes})
        )
        self.version, self._folders, self.notes = version, tables, notes

    def merge_piles(
        self,
        table: str,
        schema: str,
        rewrite: Callable[[DataFrame], DataFrame],
        since: int = 0,
        merge_factor: int = 8,
    ) -> None:
        """Run tiered compaction on the folders committed after version ``since``.

        The latest ``merge_factor`` folders are merged whenever the oldest of them covers no more
        commits than the newest. After n commits, a table has O(log n) folders and each row has
        been rewritten O(log n) times.
        """
        while True:
            tier = [f for f in self._folders.get(table, []) if f["version"] > since][
                -merge_factor:
            ]
            if len(tier) < merge_factor or _get_commit_count(
                tier[0]
            ) > _get_commit_count(tier[-1]):
                return
            base_version = tier[0]["version"] - 1
            self.commit(
                {table: rewrite(self.read(table, schema, base_version))},
                replace_since=base_version,
            )

    def free_unused(self) -> None:
        """Delete folders written by this instance that the latest commit does not reference."""
        for path in self._made_here.keys() - self._in_use():
            self._made_here.pop(path).remove_own_folder()

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, safe to delete once in-flight readers and writers finish."""
        data_dir = f"{self.root}/data"
        all_folders = (
            f"{data_dir}/{table_dir}/{commit_dir}"
            for table_dir in HadoopPath(self.spark, data_dir).names()
            for commit_dir in HadoopPath(self.spark, f"{data_dir}/{table_dir}").names()
        )
        return sorted(set(all_folders) - self._in_use())

    def _in_use(self) -> set[str]:
        latest_log = CommitLog(self.spark, self.root)
        return {
            folder
            for table in latest_log._folders
            for folder in latest_log.folders(table)
        }

    def _write(self, df: DataFrame, path: str) -> None:
        self._made_here[path] = HadoopPath(self.spark, path)
        self._made_here[path].create_folder()
        partition_cols = [name for name in self._partition_by if name in df.columns]
        df.write.partitionBy(*partition_cols).mode("append").parquet(path)

    def _marker(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/commits/{version:08d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        latest, step = 0, 1
        while step:
            if self._marker(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _get_commit_count(folder: dict) -> int:
    return folder.get("commits", 1)
