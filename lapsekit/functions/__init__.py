"""Column expressions shared by the operators (all JVM-side built-ins)."""

from lapsekit.functions.columns import (
    finite_or_null,
    md5_rank_key,
    order_key,
    safe_divide,
    spend_level,
    utc_date,
)

__all__ = [
    "finite_or_null",
    "md5_rank_key",
    "order_key",
    "safe_divide",
    "spend_level",
    "utc_date",
]
