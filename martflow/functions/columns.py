"""Scalar column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_LENGTH = "5 minutes"
RUN_MICROS = 5 * 60 * 1_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after removing leading and trailing spaces (a tab is kept)."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def run_start(ts: Column | str) -> Column:
    """Start of the 5-minute run window holding a load timestamp (windows start at :00, :05, ...)."""
    return F.window(col_(ts), RUN_LENGTH).start


def run_end(start: Column | str) -> Column:
    """End of the run window that starts at ``start``."""
    return col_(start) + F.expr(f"INTERVAL {RUN_LENGTH}")


def run_date(start: Column | str) -> Column:
    """The calendar day a run belongs to, used as its ``as_of`` date."""
    return F.to_date(col_(start))


def money_text(c: Column | str) -> Column:
    """Decimal amount printed with exactly two decimals and no grouping."""
    return col_(c).cast("decimal(38,2)").cast("string")


def mask_initial(c: Column | str) -> Column:
    """First character followed by ``***``; NULL stays NULL, the empty string gives ``***``."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(c, 1, 1), F.lit("***")))


def normalized_type(c: Column | str) -> Column:
    """Activity type trimmed of spaces and lower-cased; NULL or blank becomes ``(blank)``."""
    c = col_(c)
    t = F.lower(F.trim(c))
    return F.when(c.isNull() | (t == ""), F.lit("(blank)")).otherwise(t)


def half_up_div(a: Column, b: Column) -> Column:
    """Exact integer quotient a / b rounded half away from zero; NULL when b is 0 or NULL.

    Both sides are whole numbers (counts, or money scaled to cents) that fit a
    bigint; the arithmetic is integer division, so no floating point is involved.
    Under ANSI mode an overflow raises instead of returning a wrong value."""
    a = a.cast("bigint")
    b = b.cast("bigint")
    magnitude = F.call_function("div", F.abs(a) * 2 + F.abs(b), F.abs(b) * 2)
    q = F.when(b == 0, F.lit(None).cast("bigint")).otherwise(magnitude)
    return F.when((a < 0) != (b < 0), -q).otherwise(q)


def pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Count ratio x 100 rounded half up to ``places``; NULL when the denominator is 0."""
    scale = 10 ** places
    return half_up_div(numerator.cast("bigint") * (100 * scale), denominator).cast("double") / scale


def money_ratio(total: Column, count: Column, precision: int = 12) -> Column:
    """Money total divided by a count, rounded half up to cents, as decimal(precision,2)."""
    cents = (total * 100).cast("bigint")
    return (half_up_div(cents, count).cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")


def pct_change(new: Column, old: Column, places: int = 2) -> Column:
    """(new - old) / old x 100 of two money values, rounded half up to ``places``."""
    scale = 10 ** places
    diff_cents = ((new - old) * 100).cast("bigint")
    old_cents = (old * 100).cast("bigint")
    return half_up_div(diff_cents * (100 * scale), old_cents).cast("double") / scale
