"""Versioned folders with atomic commits across one or more folders.

Spark's overwrite mode deletes a folder before writing the new one, so a failure in between loses the data. Here
every write goes to a new data folder, and a small commit file then records which data folders are active::

    ratings/data/<random name>/part-*.parquet
    ratings/_commits/0000000007.json

Readers use the latest commit, so they always see a consistent snapshot of either the old or the new data. Each
folder supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from itemrank.sources import files


@dataclass(frozen=True)
class VersionedFolder:
    """A storage location that is updated atomically by writing a commit file."""

    spark: SparkSession
    path: str

    def latest_number(self) -> int:
        """Return the highest commit number, or 0 if there are no commits.

        Commit numbers are contiguous, so exponential search needs few probes even with millions of commits.
        """

        def is_unused(commit_number: int) -> bool:
            return not files.exists(self.spark, self._commit_file(commit_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def latest_commit(self) -> dict | None:
        """Return the latest completed commit, or None if there is none or it marks the data as dropped."""
        for commit_number in range(self.latest_number(), 0, -1):
            commit = json.loads(
                files.read_small_file(self.spark, self._commit_file(commit_number))
            )
            if not commit.get("switch") or files.exists(
                self.spark, self.switch_file(commit["switch"])
            ):
                return None if commit.get("dropped") else commit
        return None

    def next_number(self) -> int:
        return self.latest_number() + 1

    def write_commit(self, commit: dict) -> None:
        """Write a commit file, raising ``FileExistsError`` if another writer already used ``commit["number"]``."""
        files.create_small_file(
            self.spark, self._commit_file(commit["number"]), json.dumps(commit)
        )

    def commit_files(self) -> str:
        """Return a glob matching all commit files, which a stream can use to discover new commits."""
        return f"{self.path}/_commits/*.json"

    def switch_file(self, transaction_id: str) -> str:
        return f"{self.path.rstrip('/').rpartition('/')[0]}/_switches/{transaction_id}"

    def data_folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:010d}.json"


def commit_atomically(commits: Mapping[VersionedFolder, dict | None]) -> None:
    """Commit to sibling folders in one atomic transaction. A commit of None drops that folder's data.

    The commits become visible only once their shared transaction marker (the ``switch`` file) exists, and that
    file is written last.
    """
    transaction_id = uuid.uuid4().hex
    [marker_path] = {folder.switch_file(transaction_id) for folder in commits}
    for folder, commit in commits.items():
        folder.write_commit(
            {
                **(commit or {"dropped": True}),
                "number": folder.next_number(),
                "switch": transaction_id,
            }
        )
    files.create_small_file(folder.spark, marker_path, "")


def is_same_transaction(*folders: VersionedFolder) -> bool:
    """Return whether the current data in all folders comes from the same ``commit_atomically`` call."""
    transaction_ids = {
        (folder.latest_commit() or {}).get("switch") for folder in folders
    }
    return len(transaction_ids) == 1 and None not in transaction_ids
