"""The year in which the use of a word pair changed most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The earliest year within this part of the highest value counts as the break.
TOLERANCE = 1e-6
PAIRS_AT_ONCE = 2048


def _part(observed: np.ndarray, row: np.ndarray, column: np.ndarray, total: float) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(observed > 0, observed * np.log(observed * total / (row * column)), 0.0)


def best_breaks(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, log-likelihood) of each row's break; counts holds one pair per row and one year per column."""
    n, k = totals.sum(), counts.sum(axis=1, keepdims=True)
    before, used = np.cumsum(totals)[:-1], np.cumsum(counts, axis=1)[:, :-1]
    score = 2 * (_part(used, k, before, n) + _part(k - used, k, n - before, n)
                 + _part(before - used, n - k, before, n) + _part(n - before - k + used, n - k, n - before, n))
    highest = score.max(axis=1, keepdims=True)
    return (score >= highest * (1 - TOLERANCE)).argmax(axis=1) + 1, highest[:, 0]


def _breaks(years: np.ndarray, totals: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(at, PAIRS_AT_ONCE)
                used = part.column("used")
                counts = np.zeros((part.num_rows, len(years)))
                flat = pc.list_flatten(used)
                np.add.at(counts, (pc.list_parent_indices(used).to_numpy(), np.searchsorted(years, pc.struct_field(flat, "year").to_numpy())),
                          pc.struct_field(flat, "c12").to_numpy())
                place, highest = best_breaks(counts, totals)
                upto, before = np.cumsum(counts, axis=1)[np.arange(len(place)), place - 1], np.cumsum(totals)[place - 1]
                yield pa.RecordBatch.from_pydict({
                    "w1": part.column("w1"), "w2": part.column("w2"), "break_year": pa.array(years[place], pa.int32()), "log_likelihood": highest,
                    "share_before": upto / before, "share_since": (counts.sum(axis=1) - upto) / (totals.sum() - before)})
    return run


def usage_breaks(pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(w1, w2, break_year, log_likelihood, share_before, share_since) of every pair in ``chosen`` (w1, w2).

    ``pairs`` has (year, w1, w2, c12).  Each year but the first splits all
    years into those before it and the rest; the break is the split that tells
    the pair's shares on both sides apart best.  Years without any occurrences
    are left out, and with one year left there are no rows.
    """
    totals = pairs.groupBy("year").agg(F.sum("c12").alias("n")).where(F.col("n") > 0).orderBy("year").collect()     # one row per year
    schema = "w1 string, w2 string, break_year int, log_likelihood double, share_before double, share_since double"
    if len(totals) < 2:
        return pairs.sparkSession.createDataFrame([], schema)
    used = (pairs.where(F.col("c12") > 0).join(chosen.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")
            .groupBy("w1", "w2").agg(F.collect_list(F.struct("year", "c12")).alias("used")))                        # one entry per year
    return used.mapInArrow(_breaks(np.array([r["year"] for r in totals]), np.array([r["n"] for r in totals], dtype=float)), schema)
