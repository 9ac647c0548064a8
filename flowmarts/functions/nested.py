"""Nested-data functions: envelopes of records and documents of parallel arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_length(arr) -> Column:
    """Number of elements of an array column (null array -> null)."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.when(arr.isNotNull(), F.size(arr))


def shortest_length(*arrays: Column) -> Column:
    """Length of the shortest of several arrays (null if any is null)."""
    return F.least(*[F.size(a) for a in arrays]) if len(arrays) > 1 else F.size(arrays[0])


def unnest_parallel_arrays(names: list[str], arrays: list[Column]) -> Column:
    """Zip parallel arrays by position into an array of structs named ``names``, cut to the
    shortest array (``arrays_zip`` alone pads to the longest). Explode the result with
    ``posexplode`` / ``inline`` on the executors."""
    n = shortest_length(*arrays)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    zipped = F.transform(positions, lambda i: F.struct(
        *[F.try_element_at(a, i).alias(name) for name, a in zip(names, arrays)]))
    return F.slice(zipped, 1, n)
