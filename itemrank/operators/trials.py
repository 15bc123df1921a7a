"""Estimate the recall of an approximate search against exact results for a sample of queries."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# All bounds are one-sided at 95% confidence.
_SIGNIFICANCE_LEVEL = 0.05
_Z_SCORE = 1.645


def trial_size(target: float) -> int:
    """Return the sample size needed to detect low-recall queries, if there are enough to miss ``target``."""
    if not 0 < target < 1:
        raise ValueError(
            f"An approximate search needs a target between 0 and 1, not {target}"
        )
    return math.ceil(math.log(_SIGNIFICANCE_LEVEL) / math.log(target))


def is_sampled(share: float) -> Column:
    """Return a deterministic filter matching about ``share`` of all ids. Larger samples include smaller ones."""
    return F.pmod(F.xxhash64("id", F.lit("trial")), F.lit(2**53)) < share * 2**53


def recall_lower_bound(retrieved: np.ndarray, relevant: np.ndarray) -> np.ndarray:
    """Return a lower bound on overall recall for each column of ``retrieved``, which has a row per sampled query."""
    recall = retrieved.sum(axis=0) / relevant.sum()
    standard_error = (
        np.sqrt(np.square(retrieved - np.outer(relevant, recall)).sum(axis=0))
        / relevant.sum()
    )
    return recall - _Z_SCORE * standard_error
