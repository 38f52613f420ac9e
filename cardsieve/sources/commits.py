"""Atomically commit new versions of a directory's content, so jobs can be interrupted safely at any time.

Each version is written under a unique name and is committed once an empty marker file with that name exists in
``_commits``. Nothing is overwritten, so an interrupted job leaves the previous version, if any, intact. Assumes
a single writer per directory at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cardsieve.sources.filesystem import SharedPath


def list_committed_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of all committed versions, oldest first."""
    return sorted(SharedPath(spark, f"{folder}/_commits").children(), key=commit_number)


def get_latest_content_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there are no commits."""
    names = list_committed_names(spark, folder)
    return f"{folder}/{names[-1]}" if names else None


def commit_number(name: str) -> int:
    return int(name.partition("-")[0])


@contextmanager
def publishing(
    spark: SparkSession, folder: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version name and commit it if the block succeeds. ``number`` auto-increments by default."""
    number = number or SharedPath(spark, f"{folder}/_commits").child_count() + 1
    name = f"{number:012d}-{uuid.uuid4().hex}"
    yield name
    SharedPath(spark, f"{folder}/_commits/{name}").create_file()
