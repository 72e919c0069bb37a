"""Canonical product names: one spelling for names typed differently.

Unicode normalization is not among Spark's built-in functions, so the
canonical form is computed by a vectorized (Arrow-batched) pandas UDF.  The
reports apply it to the distinct names only, never to every entry row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_text(name: str | None) -> str | None:
    """NFC form, white space trimmed and inner runs made one blank."""
    return None if name is None else " ".join(unicodedata.normalize("NFC", name).split())


def canonical_text(name: str | None) -> str | None:
    """``clean_text`` in upper case."""
    return None if name is None else clean_text(name).upper()


@F.pandas_udf(T.StringType())
def _canonical_udf(names: pd.Series) -> pd.Series:
    spelled = {name: canonical_text(name) for name in names.unique()}
    return names.map(spelled)


@F.pandas_udf(T.StringType())
def _clean_udf(names: pd.Series) -> pd.Series:
    spelled = {name: clean_text(name) or None for name in names.unique()}
    return names.map(spelled)


def _on_workers(udf, col: Column | str) -> Column:
    from pyspark.sql import SparkSession

    from fieldtally.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return udf(F.col(col) if isinstance(col, str) else col)


def canonical_name(col: Column | str) -> Column:
    """Canonical form of a name column (see ``canonical_text``)."""
    return _on_workers(_canonical_udf, col)


def clean_name(col: Column | str) -> Column:
    """Cleaned text of a column (see ``clean_text``); NULL if nothing is left."""
    return _on_workers(_clean_udf, col)
