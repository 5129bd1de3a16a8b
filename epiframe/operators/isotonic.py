"""Least-squares monotone (isotonic) fit of a series, per group.

The fit runs on per-day aggregates: for each (group, day) the sum and the
count of the observed values.  A day's rows all receive the same fitted
value, so the weighted fit over days equals the fit over raw rows; a day
with more rows weighs more.  A group therefore holds one row per day in
its series however many raw rows it had, and the per-group work is a
pool-adjacent-violators pass over those days in pandas/numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pool_adjacent_violators(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing least-squares fit of y = sums / weights, weighted by
    ``weights``.  Adjacent blocks are merged while their means decrease."""
    block_sum, block_w, block_len = [], [], []
    for s, w in zip(sums.tolist(), weights.tolist()):
        block_sum.append(s)
        block_w.append(w)
        block_len.append(1)
        while len(block_sum) > 1 and block_sum[-2] * block_w[-1] > block_sum[-1] * block_w[-2]:
            s2, w2, n2 = block_sum.pop(), block_w.pop(), block_len.pop()
            block_sum[-1] += s2
            block_w[-1] += w2
            block_len[-1] += n2
    means = [s / w for s, w in zip(block_sum, block_w)]
    return np.repeat(np.array(means, dtype="float64"), block_len)


def monotone_fit(df: DataFrame, group: str, order: str, value: str) -> DataFrame:
    """Per ``group``, the closest non-decreasing series to ``value`` in
    least squares, one row per distinct ``order``: group, order,
    observed_mean (mean of the day's values) and fitted (the fit)."""
    daily = (df.filter(F.col(group).isNotNull() & F.col(order).isNotNull()
                       & F.col(value).isNotNull())
             .groupBy(group, order)
             .agg(F.sum(F.col(value).cast("double")).alias("s"),
                  F.count(F.lit(1)).alias("w")))
    order_type = df.schema[order].dataType.simpleString()
    group_type = df.schema[group].dataType.simpleString()
    schema = (f"{group} {group_type}, {order} {order_type}, "
              "observed_mean double, fitted double")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        s = pdf["s"].to_numpy(dtype="float64")
        w = pdf["w"].to_numpy(dtype="float64")
        return pd.DataFrame({group: pdf[group].to_numpy(), order: pdf[order].to_numpy(),
                             "observed_mean": s / w,
                             "fitted": pool_adjacent_violators(s, w)})

    return daily.groupBy(group).applyInPandas(fit, schema)
