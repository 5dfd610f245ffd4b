"""Small table steps of the export loader, usable on any DataFrame.

The register jobs fold these steps into one projection and one aggregate;
they are exposed on their own for exports in other layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.functions.labels import trim_ws


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace around column names (``'Municipios '`` -> ``'Municipios'``)."""
    return df.toDF(*[c.strip() for c in df.columns])


def drop_subtotals(df: DataFrame, code_col: str, codes: Sequence[str]) -> DataFrame:
    """Remove rows whose code is one of the subtotal ``codes``; rows with no
    code are kept (a bare ``!=`` would drop them as unknown)."""
    code = F.col(code_col)
    return df.filter(code.isNull() | ~code.isin(*codes))


def select_category(
    df: DataFrame, col: str, value: str, measure: str, alias: str, keys: Sequence[str] = (), strip: bool = False
) -> DataFrame:
    """Keep the rows of one category and project ``keys`` plus its measure
    renamed to ``alias``. The category compares exactly unless ``strip``,
    which trims surrounding whitespace first (``'Total '`` then matches)."""
    category = trim_ws(col) if strip else F.col(col)
    return df.filter(category == F.lit(value)).select(*keys, F.col(measure).alias(alias))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (NaN counts as missing, as in
    the dashboard; infinities stay)."""
    return df.na.drop(subset=list(cols))
