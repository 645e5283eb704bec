"""Small column builders used across the library.

All of them return ``pyspark.sql.Column`` expressions made of built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-inf become NULL)."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def spend_level(running_total: str | Column, width: float = 100.0, top: int = 32) -> Column:
    """Right-closed spend bins: (0, w] is 0, (w, 2w] is 1, ... capped at ``top``.

    A total that is NULL or not positive falls in no bin and gives NULL.
    """
    c = _col(running_total)
    return F.when(c > 0, F.least(F.ceil(c / F.lit(width)) - 1, F.lit(top))).cast("int")


def order_key(date_col: str = "date", tie_col: str = "row_id") -> Column:
    """Sortable struct for 'date ascending, NULL dates last, then tie column'."""
    return F.struct(F.col(date_col).isNull().alias("_null_date"), F.col(date_col), F.col(tie_col))


def md5_rank_key(seed: int | str, *parts: str | Column) -> Column:
    """Lower-case hex MD5 of '<seed>:<part>:...' - a seeded, partitioning-free sort key."""
    pieces = [F.lit(str(seed))] + [_col(p).cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *pieces))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
