"""Column expressions shared by every metric.

Money stays ``DECIMAL`` end to end so sums are exact to the cent; ratios are
taken once, after aggregation, as doubles and are NULL when the divisor is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)

GRAINS = ("day", "week", "month", "year")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, typed ``DECIMAL(22,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def money_sum_or_zero(col: Column | str) -> Column:
    """Like :func:`money_sum` but 0 instead of NULL when nothing is summed."""
    return F.coalesce(money_sum(col), F.lit(0).cast(MONEY_SUM))


def as_money_sum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_SUM)


def mean(col: Column | str) -> Column:
    """Mean as double, computed as an exact sum over a count.

    Summing decimals first keeps the result independent of partitioning,
    which a running double average would not be.
    """
    c = F.col(col) if isinstance(col, str) else col
    return ratio(F.sum(c), F.count(c))


def share(flag: Column) -> Column:
    """Fraction of non-NULL rows where ``flag`` is true, as double."""
    return ratio(F.sum(flag.cast("int")), F.count(flag))


def share_where(flag: Column, among: Column) -> Column:
    """Fraction of rows satisfying ``among`` that also satisfy ``flag``."""
    return ratio(
        F.sum(F.when(among, flag.cast("int"))),
        F.count(F.when(among, F.lit(1))),
    )


def mean_where(value: Column, among: Column) -> Column:
    """Mean of ``value`` over rows satisfying ``among``; NULL if none."""
    v = F.when(among, value)
    return ratio(F.sum(v), F.count(v))


def period_start(date_col: Column | str, grain: str) -> Column:
    """First day of the day, Monday-start week, month or year holding a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    if grain == "day":
        return c.cast("date")
    if grain == "week":
        return F.trunc(c, "week")
    if grain == "month":
        return F.trunc(c, "month")
    if grain == "year":
        return F.trunc(c, "year")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def period_end(start_col: Column, grain: str) -> Column:
    """Last day of the period starting at ``start_col``."""
    if grain == "day":
        return start_col
    if grain == "week":
        return F.date_add(start_col, 6)
    if grain == "month":
        return F.last_day(start_col)
    if grain == "year":
        return F.date_add(F.add_months(start_col, 12), -1)
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def previous_period_start(start_col: Column, grain: str) -> Column:
    if grain == "day":
        return F.date_add(start_col, -1)
    if grain == "week":
        return F.date_add(start_col, -7)
    if grain == "month":
        return F.add_months(start_col, -1)
    if grain == "year":
        return F.add_months(start_col, -12)
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def month_index(date_col: Column | str) -> Column:
    """Calendar months since year 0, so differences count month boundaries."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(c) * 12 + F.month(c)


def date_lit(value) -> Column:
    """A date literal from ``datetime.date`` or an ISO ``yyyy-mm-dd`` string."""
    return F.lit(str(value)).cast("date")


def round_half_up_cents(col: Column) -> Column:
    """Round a decimal expression half up to the cent, typed ``DECIMAL(12,2)``."""
    return F.round(col, 2).cast(MONEY)
