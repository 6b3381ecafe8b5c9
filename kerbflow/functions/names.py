"""Helpers for selecting columns whose names are not known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_of_type(df: DataFrame, *dtypes: str) -> list[Column]:
    """Return the columns of the given data types. Names are quoted, so they may contain dots and backticks."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name, dtype in df.dtypes
        if dtype in dtypes
    ]
