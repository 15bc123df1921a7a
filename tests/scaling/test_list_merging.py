"""Merging results across blocks re-ranks only the lists that gain an entry."""

from unittest import mock

import numpy as np

from itemrank.kernels import selection
from tests.scaling.test_dense_blocks import as_dict


def test_unchanged_lists_are_not_reranked():
    previous_recs = selection.as_recs(
        np.arange(10_000) // 2,
        mid=np.tile([7, 8], 5000),
        score=np.tile([0.9, 0.5], 5000),
    )
    new_recs = selection.as_recs(
        np.array([3]), mid=np.array([2]), score=np.array([0.5])
    )

    with mock.patch.object(
        selection, "best_per_query", wraps=selection.best_per_query
    ) as ranking_spy:
        merged = as_dict(selection.merge_recs([previous_recs, new_recs], 2))

    assert sum(len(call.args[0]) for call in ranking_spy.call_args_list) == 3
    assert merged == {
        query_id: [(7, 0.9), (2 if query_id == 3 else 8, 0.5)]
        for query_id in range(5000)
    }
