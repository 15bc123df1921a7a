"""Dot-product search fully scores only the items with the largest norms and prefilters or skips the rest."""

from unittest import mock

import numpy as np
import pyarrow as pa

from itemrank.kernels import selection
from itemrank.kernels.dense import SearchSpec, search_tile


def test_few_pairs_are_fully_scored():
    rng = np.random.default_rng(0)
    users = rng.normal(size=(200, 32))
    movies = rng.normal(size=(40_000, 32))
    queries, items = (
        pa.table({"id": np.arange(len(vectors)), "features": list(vectors)})
        for vectors in (users, movies)
    )

    with mock.patch.object(
        selection, "shortlist", wraps=selection.shortlist
    ) as shortlist_spy:
        result = pa.Table.from_batches(
            search_tile(queries, items, SearchSpec(10))
        ).sort_by("id")

    assert (
        sum(np.prod(call.args[1]) for call in shortlist_spy.call_args_list)
        < len(users) * len(movies) / 4
    )
    expected = np.argsort(-np.rint(users @ movies.T * 1e6), kind="stable")[:, :10]
    assert [
        [entry["mid"] for entry in recs] for recs in result["recs"].to_pylist()
    ] == expected.tolist()
