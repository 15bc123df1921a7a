"""Cosine search derives initial score thresholds from a few items and prefilters the rest of the first block."""

from unittest import mock

import numpy as np
import pyarrow as pa

from itemrank.kernels import selection
from itemrank.kernels.arrays import normalize_rows
from itemrank.kernels.dense import SearchSpec, search_tile


def test_few_pairs_in_first_block_are_fully_scored():
    movies = np.tile(np.random.default_rng(0).normal(size=(20_000, 32)), (2, 1))
    items = pa.table({"id": np.arange(len(movies)), "features": list(movies)})

    with mock.patch.object(
        selection, "shortlist", wraps=selection.shortlist
    ) as shortlist_spy:
        neighbours = pa.Table.from_batches(
            search_tile(items[:200], items, SearchSpec(20, cosine=True, skip_self=True))
        )

    assert (
        sum(np.prod(call.args[1]) for call in shortlist_spy.call_args_list)
        < 200 * len(movies) / 4
    )
    similarities = normalize_rows(movies[:200]) @ normalize_rows(movies).T
    np.fill_diagonal(similarities, -np.inf)
    expected = np.argsort(-np.rint(similarities * 1e6), kind="stable")[:, :20]
    assert [
        [entry["mid"] for entry in recs]
        for recs in neighbours.sort_by("id")["recs"].to_pylist()
    ] == expected.tolist()
