"""Numeric aggregates that give null, not an error, where they are undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairs where both values are present.

    Null (never an error) when fewer than two pairs exist or either side
    has no variance.
    """
    xc, yc = _col(x), _col(y)
    return F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
