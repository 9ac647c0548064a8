"""Word and shingle conventions shared by the text operators."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmarts.session import shared_root, work_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: str | Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null text has none."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(col, F.lit("")), WHITE_SPACE), lambda w: w != "")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a landed tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def use_shared_folder(spark: SparkSession) -> None:
    """Make ``checkpoint()`` write to the folder the cluster names in ``spark.checkpoint.dir``."""
    shared_root(spark)


def saved(df: DataFrame, name: str, level: int = 3, page_bytes: int = 1 << 20) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Later stages read the files and not the plan, so each row is computed once and a lost
    executor costs no recomputation. A higher compression ``level`` trades time for space, and
    larger pages memory.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": level,
                        "parquet.page.size": page_bytes}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"{stem}_{uuid.uuid4().hex[:8]}"
    return name


def overlap_test(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a span (end exclusive) overlaps any of ``spans``, in logarithmic time."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    ends = [end for _, end in merged]

    def overlaps(start: int, end: int) -> bool:
        i = bisect_left(ends, start + 1)
        return i < len(merged) and merged[i][0] < end

    return overlaps
