"""End-to-end pipelines from input files to published results. Interrupted runs resume where they left off."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from itemrank.operators.als import Settings
from itemrank.plans.content import run_content
from itemrank.plans.factors import run_offline
from itemrank.plans.loading import Delivery, load
from itemrank.plans.statistics import run_statistics
from itemrank.runtime import run_concurrently
from itemrank.sources import files
from itemrank.sources.commits import VersionedFolder
from itemrank.sources.connectors import Location, compute_input_fingerprint
from itemrank.sources.tables import Warehouse


def load_then_statistics(
    delivery: Delivery, warehouse: Warehouse, *, labels: Location | None = None
) -> None:
    """Load the files unless they are already loaded, then compute statistics on the stored tables."""
    load(delivery, warehouse)
    run_statistics(
        warehouse.path("ratings"), warehouse.path("movies"), warehouse, labels=labels
    )


def full_refresh(
    delivery: Delivery,
    warehouse: Warehouse,
    *,
    labels: Location | None = None,
    settings: Settings = Settings(),
) -> Warehouse:
    """Build every table from the files as one release, and publish it with a single commit.

    Each release is a separate warehouse named by a fingerprint of its inputs and settings, so a restart finds it and
    skips completed stages. Readers using ``current_release`` never see a mix of tables from different releases.
    """
    spark = warehouse.spark
    name = compute_input_fingerprint(
        spark, *astuple(delivery), labels, settings=settings
    )
    release = _get_release_warehouse(warehouse, name)
    load(delivery, release)

    ratings = release.path("ratings")
    movies = release.path("movies")
    stages = {
        "statistics": partial(run_statistics, ratings, movies, release, labels=labels),
        "factors": partial(run_offline, ratings, release, settings),
        "content": partial(run_content, movies, release),
    }

    def run_stage(stage: str) -> None:
        stages[stage]()
        files.create_small_file(spark, release.path(f"_finished/{stage}"), "")

    completed_stages = files.list_names(spark, release.path("_finished"))
    run_concurrently(
        spark,
        *(
            partial(run_stage, stage)
            for stage in stages
            if stage not in completed_stages
        ),
    )

    pointer = _get_release_pointer(warehouse)
    pointer.write_commit({"number": pointer.next_number(), "release": name})
    return release


def current_release(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse published by the last successful ``full_refresh``."""
    commit = _get_release_pointer(warehouse).latest_commit()
    if commit is None:
        raise FileNotFoundError(f"No release has been published in {warehouse.root}")
    return _get_release_warehouse(warehouse, commit["release"])


def _get_release_warehouse(warehouse: Warehouse, name: str) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.path(f"releases/{name}"))


def _get_release_pointer(warehouse: Warehouse) -> VersionedFolder:
    return VersionedFolder(warehouse.spark, warehouse.path("releases"))
