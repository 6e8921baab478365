"""Quarantine storage for rejected rows, so that nothing is dropped silently."""

from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from chartwright.session import run_concurrently


class Quarantine:
    """A folder with one Parquet table per category of rejected row, partitioned by ``job``."""

    def __init__(self, folder: str):
        self.folder = folder

    def path(self, category: str) -> str:
        return f"{self.folder}/{category}"

    def set_aside(self, **rejected_dfs: DataFrame) -> None:
        """Write each category's rows to a new partition whose name sorts by write time."""
        job_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        writes = [
            partial(df.write.parquet, f"{self.path(category)}/job={job_id}")
            for category, df in rejected_dfs.items()
        ]
        run_concurrently(next(iter(rejected_dfs.values())).sparkSession, *writes)
