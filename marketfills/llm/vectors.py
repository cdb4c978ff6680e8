"""Reading vector columns for the embedding operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` (long) and ``vector`` (array<double>) of the vectors that have a direction:
    not null or empty, every component finite, and one at least not zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(finite & F.exists("vector", lambda x: x != 0))


def dimensions_of(vectors: DataFrame) -> int:
    """The common length of all vectors; 0 for an empty table."""
    sizes = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors of {sizes[0]} and {sizes[1]} components cannot be compared")
    return sizes[0] or 0
