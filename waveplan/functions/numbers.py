"""SQL expressions for exact arithmetic, so that results do not depend on summation order."""

from __future__ import annotations


def widen_integer_sql(integer_expr: str) -> str:
    """Return SQL that widens an integer so sums cannot overflow; a hot object's byte total can exceed 64 bits."""
    return f"CAST({integer_expr} AS DECIMAL(38, 0))"


def rounded_ratio_sql(total: str, count: str, decimal_places: int) -> str:
    """Return SQL for ``total / count`` over two integer columns, rounded half away from zero.

    The result is a bigint for 0 decimal places and a double otherwise. It is null if the count is null or 0.
    """
    scale = 10**decimal_places
    scaled_ratio = f"if({total} < 0, -1, 1) * ((abs({widen_integer_sql(total)}) * {2 * scale} + {count}) DIV (2 * nullif({count}, 0)))"
    return f"{scaled_ratio} / {scale}" if decimal_places else scaled_ratio
