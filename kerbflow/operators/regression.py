"""Least-squares linear regression in a single aggregation pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are treated as linearly dependent when their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    slopes: dict[str, float]

    def predict(self) -> Column:
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, ridge: float = 0.0
) -> LinearFit | None:
    """Regress ``target`` on ``features`` with an intercept, ignoring rows with missing values.

    Return None if there are no complete rows or no unique solution. A positive ``ridge`` shrinks the
    slopes like that many pseudo-observations with zero effect, and always makes the solution unique.
    """
    columns = [*features, target]
    covariances = F.array(
        *(
            F.array(*(F.covar_pop(feature, name) for name in columns))
            for feature in features
        )
    )
    complete_rows = df.dropna(subset=columns)
    count, means, moments = complete_rows.agg(
        F.count("*"), F.array(*map(F.avg, columns)), covariances
    ).first()
    if not count:
        return None
    cov_xx = np.array(moments)[:, :-1]
    cov_xy = np.array(moments)[:, -1]
    stddev = np.sqrt(np.diag(cov_xx))
    stddev[stddev == 0] = 1
    correlation = (
        cov_xx / np.outer(stddev, stddev) + np.eye(len(features)) * ridge / count
    )
    if not np.isfinite(correlation).all() or (
        not ridge and np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(correlation, cov_xy / stddev) / stddev
    return LinearFit(
        float(means[-1] - slopes @ means[:-1]), dict(zip(features, slopes.tolist()))
    )
