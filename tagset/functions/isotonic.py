"""Weighted isotonic regression (pool adjacent violators) as an Arrow-batched
pandas UDF over short per-row arrays.

The module depends only on NumPy, pandas and PySpark so it can be shipped to the
Python workers by value.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd


def pool_adjacent_violators(rates: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing fit of ``rates`` minimising the weighted squared error."""
    means: list[float] = []
    sizes: list[float] = []
    counts: list[int] = []
    for r, w in zip(rates, weights):
        means.append(float(r))
        sizes.append(float(w))
        counts.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            w2 = sizes[-2] + sizes[-1]
            m2 = (means[-2] * sizes[-2] + means[-1] * sizes[-1]) / w2
            c2 = counts[-2] + counts[-1]
            del means[-1], sizes[-1], counts[-1]
            means[-1], sizes[-1], counts[-1] = m2, w2, c2
    return np.repeat(np.array(means), counts)


def _fit(examples: pd.Series, positives: pd.Series) -> pd.Series:
    out = []
    for n, p in zip(examples, positives):
        n = np.asarray(n, dtype="float64")
        p = np.asarray(p, dtype="float64")
        out.append(pool_adjacent_violators(p / n, n).tolist() if len(n) else [])
    return pd.Series(out)


def isotonic_rates_udf():
    """``(array<bigint> examples, array<bigint> positives) -> array<double>``: the
    isotonic fit of positives/examples, bins in order."""
    from pyspark import cloudpickle
    from pyspark.sql.functions import pandas_udf

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pandas_udf(_fit, "array<double>")
