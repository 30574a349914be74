"""Table commit log. Each numbered commit is a small JSON file with all the metadata needed to read the table."""

import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from clicksieve.sources import files


class Commit(NamedTuple):
    """Snapshot metadata: data ``folders`` (oldest first), the latest ``label`` and the count of consecutive ``appends``.

    ``last_id`` is the maximum ID in the table, if the latest write recorded it.
    """

    number: int = 0
    folders: tuple[str, ...] = ()
    label: str | None = None
    appends: int = 0
    last_id: int | None = None


def get_commit_path(table_dir: str, commit_number: int) -> str:
    """Return the path of a commit file. Commit numbers are consecutive and start at 1."""
    return f"{table_dir}/_commits/{commit_number:08d}.json"


def get_latest_commit(spark: SparkSession, table_dir: str) -> Commit:
    """Return the latest commit, or commit 0 if none exists. Uses binary search to avoid a directory listing."""
    low, high = 0, 1
    while files.exists(spark, get_commit_path(table_dir, high)):
        low, high = high, 2 * high
    while (mid := (low + high) // 2) > low:
        if files.exists(spark, get_commit_path(table_dir, mid)):
            low = mid
        else:
            high = mid
    return (
        Commit(**json.loads(files.read_text(spark, get_commit_path(table_dir, low))))
        if low
        else Commit()
    )


def publish(spark: SparkSession, table_dir: str, commit: Commit) -> None:
    """Publish a commit atomically. Fails if another writer has already used its commit number."""
    files.write_text(
        spark, get_commit_path(table_dir, commit.number), json.dumps(commit._asdict())
    )
