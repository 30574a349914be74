"""Immutable, versioned output directories.

Overwriting a directory in place makes the data unavailable while the job runs, and loses it if the job
fails. Instead, each write goes to a new numbered directory and is committed with a completion marker.
Readers see the previous version until then, so incomplete writes are never visible. Assumes a single
writer per output at a time.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clicksieve.sources import files

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"

_NUMBER_DIGITS = 8
_VERSION_PATTERN = "[0-9]" * _NUMBER_DIGITS + "*"


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """List all version names in ``folder``, oldest first, including incomplete versions."""
    return files.find(spark, folder, _VERSION_PATTERN)


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed version, without inspecting older ones."""
    for version in reversed(list_versions(spark, folder)):
        if files.exists(spark, f"{folder}/{version}/{FINISHED_MARKER}"):
            return f"{folder}/{version}"
    raise FileNotFoundError(f"nothing has been written to {folder}")


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of the next version, and write its completion marker if the block succeeds."""
    versions = list_versions(spark, folder)
    next_version = int(versions[-1][:_NUMBER_DIGITS]) + 1 if versions else 1
    path = f"{folder}/{next_version:0{_NUMBER_DIGITS}d}"
    yield path
    files.touch(spark, f"{path}/{FINISHED_MARKER}")
    log.info("wrote %s", path)
