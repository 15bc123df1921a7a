"""Atomic, idempotent output writes. Committed results are not recomputed after a restart."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from itemrank.runtime import scratch_scope
from itemrank.sources.commits import VersionedFolder
from itemrank.sources.connectors import compute_input_fingerprint


def write_if_changed(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], object],
    inputs: Sequence[str],
    settings: object = None,
) -> str:
    """Write the output for these input files and settings if needed, and return its folder under ``path``.

    Unless the latest commit has a matching fingerprint, ``write_fn`` writes to a new folder, which is then
    committed. Earlier versions are retained, but scratch data created by ``write_fn`` is deleted.
    """
    target = VersionedFolder(spark, path)
    fingerprint = compute_input_fingerprint(spark, *inputs, settings=settings)
    if (target.latest_commit() or {}).get("mark") != fingerprint:
        folder_name = uuid.uuid4().hex
        with scratch_scope():
            write_fn(target.data_folder(folder_name))
        target.write_commit(
            {"number": target.next_number(), "files": folder_name, "mark": fingerprint}
        )
    return resolve_committed_path(spark, path)


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return the folder ``write_if_changed`` last committed under ``path``, or ``path`` if it has no commits."""
    target = VersionedFolder(spark, path)
    commit = target.latest_commit()
    return target.data_folder(commit["files"]) if commit else path
