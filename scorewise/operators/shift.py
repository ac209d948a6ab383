"""How far the values of many features differ between two populations.

The bins of a feature are cut at the exact deciles of the first population. Sorting
every feature would shuffle the table once for each. Instead all deciles of all features
are narrowed down together: a pass over the table counts the values in the parts of each range that
still holds a decile, the part with the decile becomes the next range, and a range
ends as a decile when all its values are equal. Numbers are split by the order of their
binary form, so a few passes are enough for any spread of values; a pass shuffles only counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.session import cut_lineage

#: Parts of a range that one pass tells apart.
PARTS = 128
#: The least share of a bin, so that the logarithm of an empty one is defined.
LEAST_SHARE = 0.0001
#: The range number under which missing values are counted.
MISSING = -1


def _keys(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the same order as the values."""
    bits = (values + 0.0).view(np.int64)
    return np.where(bits < 0, ~bits ^ np.int64(-2**63), bits)


def _value(key: int) -> float:
    return float(np.array([key if key >= 0 else -2**63 - key - 1], dtype=np.int64).view(np.float64)[0])


def count_ranges(table: DataFrame, features: Column, edges: list[np.ndarray]) -> dict[tuple[int, int], tuple[int, int, int]]:
    """How many values of each feature lie in each range, with the least and the greatest key.

    ``features`` is an array column. Range n of a feature holds the keys above edge n - 1, up to and
    including edge n; null and NaN have the range MISSING. The result is bounded by the edges.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list[int]] = {}
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, len(edges))
            for feature, limits in enumerate(edges):
                values = rows[:, feature]
                keys = np.sort(_keys(values[~np.isnan(values)]))
                places = np.searchsorted(limits, keys)
                firsts = np.flatnonzero(np.diff(places, prepend=-1))
                lasts = np.append(firsts[1:], len(keys))[:len(firsts)] - 1
                counted = zip(places[firsts].tolist(), (lasts - firsts + 1).tolist(), keys[firsts].tolist(), keys[lasts].tolist(), strict=True)
                missing = [(MISSING, len(values) - len(keys), 0, 0)] if len(keys) < len(values) else []
                for place, n, low, high in [*counted, *missing]:
                    total = found.setdefault((feature, place), [0, low, high])
                    found[feature, place] = [total[0] + n, min(total[1], low), max(total[2], high)]
        columns = list(zip(*((*key, *total) for key, total in found.items()), strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["feature", "place", "n", "low", "high"])

    counts = table.select(features).mapInArrow(count, "feature long, place long, n long, low long, high long")
    totals = counts.groupBy("feature", "place").agg(F.sum("n"), F.min("low"), F.max("high")).collect()
    return {(row[0], row[1]): (row[2], row[3], row[4]) for row in totals}


def exact_quantiles(table: DataFrame, features: Column, n_features: int, parts: int = 10) -> list[list[float]]:
    """Each feature's values at the ranks 1/parts, 2/parts and so on, missing values left out.

    A quantile is the least value with at least that share of the values at or below it.
    """
    counts = count_ranges(table, features, [np.zeros(0, dtype=np.int64)] * n_features)
    ranges: dict[tuple[int, int], tuple[int, int]] = {}
    ranks = {}
    for (feature, place), (n, low, high) in counts.items():
        if place != MISSING:
            for part in range(1, parts):
                ranges[feature, part], ranks[feature, part] = (low, high), -(-part * n // parts)
    while wide := {key: limits for key, limits in ranges.items() if limits[0] < limits[1]}:
        limits: list[set[int]] = [set() for _ in range(n_features)]
        for (feature, _), (low, high) in wide.items():
            limits[feature] |= {low - 1, *(low + (high - low) * step // PARTS for step in range(PARTS + 1))}
        counts = count_ranges(table, features, [np.array(sorted(one), dtype=np.int64) for one in limits])
        below = dict.fromkeys(range(n_features), 0)
        wanted = sorted((key[0], ranks[key], key) for key in wide)[::-1]
        for (feature, place), (n, low, high) in sorted(counts.items()):
            if place != MISSING:
                below[feature] += n
                while wanted and wanted[-1][0] == feature and wanted[-1][1] <= below[feature]:
                    ranges[wanted.pop()[2]] = low, high
    return [[_value(ranges[feature, part][0]) for part in range(1, parts) if (feature, part) in ranges] for feature in range(n_features)]


def population_shift(before: DataFrame, before_features: Column, after: DataFrame, after_features: Column,
                     n_features: int) -> list[float]:
    """Each feature's population stability index: the sum over bins of (s - t) ln(s / t).

    t and s are a bin's shares of all rows before and after, at least LEAST_SHARE. Bins are cut at
    the deciles before, each in the bin below it; null and NaN form one bin. Equal populations give 0.
    """
    tables = [cut_lineage(table.select(features.alias("features"))) for table, features in ((before, before_features), (after, after_features))]
    cuts = exact_quantiles(tables[0], F.col("features"), n_features)
    edges = [_keys(np.unique(np.array(values, dtype=np.float64))) for values in cuts]
    counts = [count_ranges(table, F.col("features"), edges) for table in tables]
    sizes = [max(1, sum(n for (feature, _), (n, _, _) in found.items() if feature == 0)) for found in counts]
    shifts = []
    for feature in range(n_features):
        shares = [[max(found.get((feature, place), (0,))[0] / size, LEAST_SHARE) for place in range(MISSING, len(edges[feature]) + 1)]
                  for found, size in zip(counts, sizes, strict=True)]
        shifts.append(math.fsum((s - t) * math.log(s / t) for t, s in zip(*shares, strict=True)))
    return shifts
