"""Column expressions for numbers: locale parsing, change, rounding, formatting.

Statistical exports write head counts in the Spanish style (``1.234.567``,
decimal comma). Every cell is parsed on its own with a regex guard before the
cast, so junk text becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_locale_number(text: Column | str, thousands: str = ".", decimal: str = ",") -> Column:
    """``1.234,5`` -> 1234.5. Thousands marks are deleted and the decimal mark
    becomes a point; the result must then be ``digits[.digits]`` or it is null
    (so ``''``, ``..`` and ``NaN`` are null)."""
    canonical = F.translate(_col(text), decimal + thousands, ".")
    return F.when(canonical.rlike(r"^[0-9]+(\.[0-9]+)?\z"), canonical.try_cast("double"))


def is_unparseable_number(text: Column | str) -> Column:
    """True when a count cell holds text that is not empty and not a number."""
    t = _col(text)
    return t.isNotNull() & (t != "") & parse_locale_number(t).isNull()


def parse_period(text: Column | str) -> Column:
    """A year written as digits only -> int; anything else -> null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def round_half_even(x: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals in double precision as ``rint(x * 10^s) / 10^s``.

    Neither ``round`` (half up) nor ``bround`` (decimal arithmetic) gives this
    result for binary doubles such as 1.015. Adding 0.0 folds -0.0 into 0.0.
    """
    factor = float(10 ** scale)
    return F.rint(_col(x) * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def percent_change(current: Column | str, previous: Column | str, scale: int = 2) -> Column:
    """``(current - previous) / previous * 100`` rounded half to even.

    A zero base gives +/-infinity by the sign of ``current`` (a value, not a
    null) and null when ``current`` is also zero; a null side gives null.
    """
    cur, prev = _col(current), _col(previous)
    ratio = (cur - prev) / prev * F.lit(100.0)
    return (
        F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.when(cur > 0, F.lit(POS_INF)).when(cur < 0, F.lit(NEG_INF)))
        .otherwise(round_half_even(ratio, scale))
    )


def is_finite(x: Column | str) -> Column:
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(POS_INF)) & (c != F.lit(NEG_INF))


def trunc_long(x: Column | str) -> Column:
    """Truncate a double toward zero into a bigint (``int()`` semantics)."""
    return _col(x).cast("long")


def format_count(x: Column | str, thousands: str = ".") -> Column:
    """Integer label with ``thousands`` between groups of three digits:
    1234567 -> ``1.234.567``; negatives keep a leading ``-``."""
    return F.translate(F.format_number(_col(x).cast("long"), 0), ",", thousands)


def format_grouped(x: Column | str) -> Column:
    """A double rounded half-even to a whole number, with ``,`` between groups
    of three digits (``1234567.0`` -> ``1,234,567``)."""
    return F.format_number(_col(x), 0)


def format_one_decimal(x: Column | str) -> Column:
    """A double with exactly one decimal and ``.`` as the decimal point."""
    return F.format_string("%.1f", _col(x))


def scale_position(value: Column | str, vmin: Column | str, vmax: Column | str) -> Column:
    """Position of ``value`` on the colour scale ``[vmin, vmax]``, saturating to
    0 below and 1 above. A flat range gives 0; a missing range gives null."""
    v, lo, hi = _col(value), _col(vmin), _col(vmax)
    return (
        F.when(lo.isNull() | hi.isNull() | v.isNull(), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.0))
        .when(v == F.lit(POS_INF), F.lit(1.0))
        .when(v == F.lit(NEG_INF), F.lit(0.0))
        .otherwise(F.least(F.greatest((v - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0)))
    )
