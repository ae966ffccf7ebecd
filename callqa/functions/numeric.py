"""Exact decimal rounding for report figures.

Report means are defined as the *exact* mean rounded half-up (2.125 -> 2.13). A
double ``avg`` followed by ``round`` can land on the wrong side of a half, and the
result then differs between engines. These helpers keep sums as scaled integers
and round with integer arithmetic, so the figure is exact at any row count and
any engine computing the same arithmetic agrees with it.

Arguments are SQL expressions (a column name is one) or Columns. The expressions
are written as one SQL string, so building a report with many figures costs one
call into the JVM per figure. All helpers assume non-negative inputs (scores,
counts, percentages).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are carried as integers of this many decimals; stored scores have at most 3.
DOUBLE_SCALE = 6


def _sql(x: str | Column) -> str | None:
    return x if isinstance(x, str) else None


def _name(c: str) -> str:
    """A bare column name quoted for SQL; other expressions are used as written."""
    return f"`{c}`" if c.replace("_", "").isalnum() else c


def _ratio_sql(num: str, den: str, dp: int) -> str:
    n2 = f"(CAST({num} AS DECIMAL(38,0)) * {2 * 10 ** dp} + CAST({den} AS DECIMAL(38,0)))"
    d2 = f"(CAST({den} AS DECIMAL(38,0)) * 2)"
    return (f"CASE WHEN {den} > 0 THEN CAST(({n2} - {n2} % {d2}) / {d2} AS DOUBLE) / "
            f"{float(10 ** dp)} END")


def half_up_ratio(numerator: str | Column, denominator: str | Column, dp: int) -> Column:
    """numerator / denominator rounded half-up to ``dp`` decimals, as DOUBLE.

    Both are non-negative integer expressions. NULL when the denominator is 0 or
    NULL.
    """
    if _sql(numerator) is not None and _sql(denominator) is not None:
        return F.expr(_ratio_sql(f"({numerator})", f"({denominator})", dp))
    num = F.expr(numerator) if isinstance(numerator, str) else numerator
    den = F.expr(denominator) if isinstance(denominator, str) else denominator
    n2 = num.cast("decimal(38,0)") * F.lit(2 * 10 ** dp) + den.cast("decimal(38,0)")
    d2 = den.cast("decimal(38,0)") * F.lit(2)
    value = ((n2 - n2 % d2) / d2).cast("double") / F.lit(float(10 ** dp))
    return F.when(den > 0, value)


def scaled_sum_sql(c: str, scale: int) -> str:
    """SQL: sum of ``c`` carried as an integer of ``scale`` decimals (exact)."""
    c = _name(c)
    if scale == 0:
        return f"sum(CAST({c} AS DECIMAL(38,0)))"
    return f"sum(CAST(round({c} * {10 ** scale}) AS DECIMAL(38,0)))"


def mean_half_up(c: str, dp: int, scale: int = 0) -> Column:
    """Aggregate: exact mean of the non-NULL values of column ``c`` rounded half-up
    to ``dp`` decimals. ``scale`` is the number of decimals the input carries (0 for
    integer scores, ``DOUBLE_SCALE`` for stored doubles). NULL without values."""
    den = f"(CAST(count({_name(c)}) AS DECIMAL(38,0)) * {10 ** scale})"
    return F.expr(_ratio_sql(f"({scaled_sum_sql(c, scale)})", den, dp))


def pct_half_up(part: str | Column, whole: str | Column, dp: int = 1) -> Column:
    """100 * part / whole rounded half-up to ``dp`` decimals; NULL for an empty whole."""
    if _sql(part) is not None and _sql(whole) is not None:
        return half_up_ratio(f"CAST({part} AS DECIMAL(38,0)) * 100", whole, dp)
    p = F.expr(part) if isinstance(part, str) else part
    return half_up_ratio(p.cast("decimal(38,0)") * F.lit(100), whole, dp)


def round_half_up_int(c: Column) -> Column:
    """A stored double rounded half-up to a whole number, as INT (2.5 -> 3)."""
    return F.round(c, 0).cast("int")
