"""Label normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc_trim_lower(labels: pd.Series) -> pd.Series:
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def with_label_key(df: DataFrame, label_col: str = "segment", key_col: str = "segment_key") -> DataFrame:
    """Add ``key_col``: the label in Unicode NFC, outer blanks removed, lower-cased, so
    case, blanks and composed/decomposed accents do not split a road. Null stays null.

    Spark has no NFC function, so only the *distinct* labels go through an Arrow-batched
    pandas UDF; the small label→key table is joined back (broadcast when small, decided
    by adaptive execution from its measured size).
    """
    keys = (df.select(F.col(label_col).alias("_lbl_src")).where(F.col("_lbl_src").isNotNull()).distinct()
              .select("_lbl_src", _nfc_trim_lower(F.col("_lbl_src")).alias(key_col)))
    return (df.join(keys, df[label_col] == keys["_lbl_src"], "left").drop("_lbl_src"))


def label_key_expr(label) -> Column:
    """Row-level variant of the key for small inputs (uses the pandas UDF on every row)."""
    label = F.col(label) if isinstance(label, str) else label
    return _nfc_trim_lower(label)
