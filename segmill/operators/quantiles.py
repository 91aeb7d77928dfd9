"""Quantiles for a few very large groups, computed without sorting the values.

Spark's exact ``percentile`` collects all of a group's distinct values in one task. This module uses iterative
histogram refinement instead: each pass builds a histogram, and the next subdivides the cells that contain the
target ranks. Each pass is a scan with a map-side count, and returns a few rows per quantile. Two passes
resolve millions of values, three resolve billions, and no input of doubles needs more than five.

For an unbounded number of groups, see ``ranking.quantile_of_ranks``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmill.sources.scratch import create_local_relation

CELLS_PER_DOUBLING = 64
CELLS_PER_SPLIT = 2**16


@dataclass(frozen=True)
class Quantiles:
    """A group's value count and its quantiles, keyed by probability."""

    count: int
    at: dict[float, float]


@dataclass(frozen=True)
class _Cell:
    """Histogram cell of ``size`` values in ``[low, high]``; ``below`` of the group's ``total`` values are smaller."""

    group: tuple
    total: int
    below: int
    size: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.size

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the cell's bounds don't determine it."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


def exact_quantiles(
    df: DataFrame,
    groups: Mapping[str, Sequence],
    value_column: str,
    probabilities: Sequence[float],
) -> dict[tuple, Quantiles]:
    """Compute linearly interpolated quantiles of ``value_column`` per group.

    ``groups`` maps one or more key columns to the values to include, which bounds the result size. Other rows
    are ignored, as are nulls and NaN. Empty groups are omitted from the result.
    """
    keys = list(groups)
    values = _select_valid_values(df, groups, value_column)
    cells = _build_initial_cells(values, keys, probabilities)
    group_counts = {cell.group: cell.total for cell in cells}
    by_rank: dict[tuple, dict[int, float]] = {group: {} for group in group_counts}
    while cells:
        unresolved = []
        for cell in cells:
            positions = [
                _fractional_rank(probability, cell.total)
                for probability in probabilities
            ]
            ranks = {*map(math.floor, positions), *map(math.ceil, positions)}
            cell_values = {
                rank: cell.value_at(rank) for rank in ranks if cell.holds(rank)
            }
            if None in cell_values.values():
                unresolved.append(cell)
            else:
                by_rank[cell.group].update(cell_values)
        cells = (
            _split_cells(values, keys, probabilities, unresolved) if unresolved else []
        )
    return {
        group: Quantiles(
            count,
            {
                p: _interpolate(by_rank[group], _fractional_rank(p, count))
                for p in probabilities
            },
        )
        for group, count in group_counts.items()
    }


def estimated_quantiles(
    df: DataFrame,
    groups: Mapping[str, Sequence],
    value_column: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> dict[tuple, Quantiles]:
    """Approximate ``exact_quantiles`` in a single pass, with a relative rank error of at most ``rank_error``.

    The minimum and the maximum are exact.
    """
    sketches = (
        _select_valid_values(df, groups, value_column)
        .groupBy(*groups)
        .agg(
            F.count("*").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            sketched_quantiles("value", probabilities, rank_error).alias("estimates"),
        )
    )
    result = {}
    for row in sketches.collect():
        extremes = {0: row.low, 1: row.high}
        quantiles = {
            p: extremes.get(p, estimate)
            for p, estimate in zip(probabilities, row.estimates)
        }
        result[row[: len(groups)]] = Quantiles(row.total, quantiles)
    return result


def sketched_quantiles(
    column: Column | str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Aggregate to an array of approximate quantiles, targeting half of ``rank_error`` as a safety margin."""
    return F.percentile_approx(
        column, [float(p) for p in probabilities], math.ceil(2 / rank_error)
    )


def _select_valid_values(
    df: DataFrame, groups: Mapping[str, Sequence], value_column: str
) -> DataFrame:
    for key, allowed_values in groups.items():
        df = df.filter(F.col(key).isin(list(allowed_values)))
    value = F.col(value_column).cast("double")
    return df.filter(value.isNotNull() & ~F.isnan(value)).select(
        *groups, value.alias("value")
    )


def as_fraction(probability: float) -> Fraction:
    """Convert a probability to a fraction to avoid floating-point error, such as ``0.7 * 90 < 63``."""
    return Fraction(probability).limit_denominator(10**6)


def _fractional_rank(probability: float, count: int) -> Fraction:
    """Return the quantile's zero-based position in the sorted values."""
    return as_fraction(probability) * (count - 1)


def _interpolate(by_rank: dict[int, float], position: Fraction) -> float:
    low = by_rank[math.floor(position)]
    high = by_rank[math.ceil(position)]
    if low == high:
        return low
    return min(low + (high - low) * float(position % 1), math.nextafter(high, low))


def _build_initial_cells(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> list[_Cell]:
    """Build cells on a logarithmic scale, which needs no known range and is robust to outliers."""
    cell_keys = [F.signum("value"), F.rint(F.log2(F.abs("value")) * CELLS_PER_DOUBLING)]
    histogram = _build_histogram(values, keys, cell_keys).withColumns(
        {"total": F.sum("size").over(Window.partitionBy(*keys)), "offset": F.lit(0)}
    )
    return _find_quantile_cells(histogram, keys, probabilities, parent=keys)


def _split_cells(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    cells: Sequence[_Cell],
) -> list[_Cell]:
    """Split each cell into equal-width subcells. Its bounds fall in different subcells, so each has fewer values."""
    bounds_schema = StructType.fromDDL(
        "total bigint, offset bigint, low double, high double"
    )
    parents = create_local_relation(
        values.sparkSession,
        [(*cell.group, cell.total, cell.below, cell.low, cell.high) for cell in cells],
        StructType([*(values.schema[key] for key in keys), *bounds_schema]),
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values_in_range = values.join(F.broadcast(parents), list(keys)).filter(
        value.between(low, high)
    )
    subcell_index = F.floor((value - low) / (high - low) * CELLS_PER_SPLIT)
    parent = [*keys, "total", "offset"]
    return _find_quantile_cells(
        _build_histogram(values_in_range, parent, [subcell_index]),
        keys,
        probabilities,
        parent,
    )


def _build_histogram(
    values: DataFrame, parent: Sequence[str], cell_keys: Sequence[Column]
) -> DataFrame:
    return values.groupBy(*parent, *cell_keys).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_quantile_cells(
    histogram: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    parent: Sequence[str],
) -> list[_Cell]:
    """Collect the cells within one rank of a quantile. The window runs over cells, so its size is bounded."""
    window = Window.partitionBy(*parent).orderBy("low")
    below = F.col("below")
    size = F.col("size")
    max_rank = F.col("total") - 1
    targets = F.lit([float(probability) for probability in probabilities])
    cells = (
        histogram.withColumn("below", F.col("offset") + F.sum(size).over(window) - size)
        .filter(
            F.exists(
                targets,
                lambda probability: (probability * max_rank).between(
                    below - 1, below + size
                ),
            )
        )
        .select(*keys, "total", "below", "size", "low", "high")
    )
    return [_Cell(row[: len(keys)], *row[len(keys) :]) for row in cells.collect()]
