"""Column-expression helpers shared by the operators."""

from tickwise.functions.columns import (
    nan_to_null,
    safe_divide,
    utc_date,
    rsi_zone_expr,
    unix_day,
)

__all__ = ["nan_to_null", "safe_divide", "utc_date", "rsi_zone_expr", "unix_day"]
