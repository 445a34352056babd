"""Unicode text normalisation for names, titles and report notes.

Spark SQL has no Unicode normalisation function, so NFKC runs in an
Arrow-batched pandas UDF: each task converts a whole column batch with the
standard library and hands it back to the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions with the tasks instead of importing the
# package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfkc_value(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return None
    return unicodedata.normalize("NFKC", s)


def _canonical_value(s):
    n = _nfkc_value(s)
    if n is None:
        return None
    return " ".join(n.split())


@F.pandas_udf(StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC form of each string (nulls stay null)."""
    return values.map(_nfkc_value)


@F.pandas_udf(StringType())
def _canonical(values: pd.Series) -> pd.Series:
    return values.map(_canonical_value)


def canonical_name(c: str | Column) -> Column:
    """NFKC, trimmed, inner white-space runs collapsed to one ASCII space.

    Width variants (half-width katakana, full-width spaces) and spacing of
    one name therefore compare equal.
    """
    return _canonical(F.col(c) if isinstance(c, str) else c)


def nfkc_python(s: str) -> str:
    """NFKC of a Python string, for constants compared with normalised text."""
    return unicodedata.normalize("NFKC", s)
