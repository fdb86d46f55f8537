"""Means and covariances of the five measures: the sufficient statistics for linear models."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row

from chartstats.functions.sql import double_literal, per_measure
from chartstats.schema import MEASURES

_COVARIANCES = [
    f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(MEASURES, 2)
]

# Aggregate expressions whose results ``Moments.from_row`` reads.
MOMENT_EXPRS = [
    "count(*) AS n",
    f"array({', '.join(per_measure('avg({m})'))}) AS means",
    f"array({', '.join(per_measure('min({m}) < max({m})'))}) AS varies",
    f"array({', '.join(_COVARIANCES)}) AS covariances",
]


@dataclass(frozen=True)
class Moments:
    """The count, means and population covariances of a set of rows."""

    n: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Moments":
        """Compute the moments of a DataFrame that contains the five measures."""
        return cls.from_row(df.selectExpr(*MOMENT_EXPRS).first())

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        """Parse a ``MOMENT_EXPRS`` result row. A constant measure gets covariances of exactly 0."""
        n_measures = len(MEASURES)
        upper_triangle = np.zeros((n_measures, n_measures))
        if not row.n:
            return cls(0, np.zeros(n_measures), upper_triangle)
        upper_triangle[np.triu_indices(n_measures)] = row.covariances
        covariance = (upper_triangle + np.triu(upper_triangle, 1).T) * np.outer(
            row.varies, row.varies
        )
        return cls(row.n, np.array(row.means), covariance)

    @property
    def scales(self) -> np.ndarray:
        """The factors that scale each measure to unit variance, or 0 for a constant measure."""
        stddevs = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 wherever a measure is constant."""
        return self.covariance * np.outer(self.scales, self.scales)


def standardise(df: DataFrame, means: np.ndarray, scales: np.ndarray) -> DataFrame:
    """Replace each measure with ``(value - mean) * scale``."""
    scaled_exprs = [
        f"({name} - {double_literal(mean)}) * {double_literal(scale)} AS {name}"
        for name, mean, scale in zip(MEASURES, means, scales)
    ]
    return df.selectExpr(f"* EXCEPT ({', '.join(MEASURES)})", *scaled_exprs)
