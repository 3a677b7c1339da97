"""Text normalisation helpers."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# nfc runs in Python workers; ship it by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other whitespace stay."""
    return F.trim(c)


def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """Unicode NFC form of a string column, an Arrow batch at a time (Spark has no built-in for it)."""
    return F.pandas_udf(_nfc_batch, "string")(c)


def name_key(full_name: Column) -> Column:
    """Identity key of a person's name: Unicode NFC, trimmed of spaces, upper-cased."""
    return F.upper(F.trim(nfc(full_name)))
