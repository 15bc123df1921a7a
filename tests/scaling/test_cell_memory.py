"""Peak memory of cell-based search does not grow with the number of queries per tile or cells probed."""

import numpy as np
import pyarrow as pa

from itemrank.kernels import cells
from itemrank.kernels.arrays import rows_as_lists
from itemrank.kernels.dense import SearchSpec
from tests.scaling.measuring import measure_peak_bytes


def make_single_cell_table(num_rows: int) -> pa.Table:
    features = rows_as_lists(np.random.default_rng(num_rows).normal(size=(num_rows, 4)))
    return pa.table(
        {
            "id": np.arange(num_rows),
            "features": features,
            "cells": rows_as_lists(np.zeros((num_rows, 1), "i4")),
        }
    )


def test_peak_memory_does_not_grow_with_query_count():
    baseline_peak, scaled_peak = (
        measure_peak_bytes(
            cells.probe_tile(
                make_single_cell_table(num_queries),
                make_single_cell_table(30),
                SearchSpec(10),
            )
        )
        for num_queries in (35_000, 105_000)
    )

    assert scaled_peak < 1.2 * baseline_peak


def test_peak_memory_does_not_grow_with_probe_count():
    layout = cells.CellLayout(
        cells.to_unit_vectors(make_single_cell_table(400)["features"]),
        np.full(400, 10),
        4000,
    )

    baseline_peak, scaled_peak = (
        measure_peak_bytes(
            layout.route(make_single_cell_table(10_000).to_batches(), num_probes)
        )
        for num_probes in (50, 400)
    )

    assert scaled_peak < 1.2 * baseline_peak
