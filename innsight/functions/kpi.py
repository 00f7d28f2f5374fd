"""KPI column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Divisions use ``try_divide``: a zero or NULL denominator gives NULL instead
of an error under ANSI mode, and the quality rules then decide the row's fate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gross-operating-profit margin per market segment; any other segment,
# or none, uses DEFAULT_MARGIN.
SEGMENT_MARGINS: dict[str, float] = {
    "Beachfront Luxury": 0.62,
    "All-Inclusive": 0.58,
    "Wellness": 0.55,
    "Family Resort": 0.52,
    "Urban": 0.46,
}
DEFAULT_MARGIN = 0.50

# Sales channels a booking may carry; anything else is flagged.
KNOWN_CHANNELS = ["DIRECT", "BOOKING", "EXPEDIA", "HOTELBEDS", "TUI", "TRAVEL_AGENT"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def round_money(value: str | Column, places: int = 2) -> Column:
    """Round half up on the value's shortest decimal form (Spark's ``round``)."""
    return F.round(col(value), places)


def occupancy_pct(rate: str | Column) -> Column:
    """Reported occupancy rate as a percentage, unrounded."""
    return col(rate) * F.lit(100)


def revpar(revenue: str | Column, rooms: str | Column) -> Column:
    """Revenue per available room, 2 places; NULL without a positive room count."""
    return round_money(safe_ratio(revenue, rooms))


def segment_margin(segment: str | Column, margins: dict[str, float] | None = None,
                   default: float = DEFAULT_MARGIN) -> Column:
    """The margin for a market segment, as a ``CASE`` built from ``margins``."""
    margins = SEGMENT_MARGINS if margins is None else margins
    expr = None
    for name, margin in margins.items():
        cond = col(segment) == F.lit(name)
        expr = F.when(cond, F.lit(margin)) if expr is None else expr.when(cond, F.lit(margin))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def gop_proxy(revenue: str | Column, segment: str | Column,
              margins: dict[str, float] | None = None) -> Column:
    """Profit proxy: revenue times the segment margin, 2 places."""
    return round_money(col(revenue) * segment_margin(segment, margins))


def parse_iso_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL for other text or impossible dates."""
    return F.try_to_date(col(text), "yyyy-MM-dd")


def ratio_of_sums(numerator: str | Column, denominator: str | Column,
                  scale: float = 1.0) -> Column:
    """``scale * sum(numerator) / sum(denominator)``, NULL at a zero sum."""
    num = F.sum(col(numerator))
    if scale != 1.0:
        num = num * F.lit(scale)
    return safe_ratio(num, F.sum(col(denominator)))


def week_start(date: str | Column) -> Column:
    """The Monday of the week holding ``date``."""
    return F.date_trunc("week", col(date)).cast("date")


def month_start(date: str | Column) -> Column:
    return F.trunc(col(date), "month")


def quarter_start(date: str | Column) -> Column:
    return F.trunc(col(date), "quarter")


def date_path_parts(date: str | Column) -> tuple[Column, Column, Column]:
    """Year, two-digit month and two-digit day of a date, as text."""
    return (F.date_format(col(date), "yyyy"), F.date_format(col(date), "MM"),
            F.date_format(col(date), "dd"))


def payload_to_json(*cols: str | Column) -> Column:
    """Serialise columns to one JSON object, keeping NULL fields."""
    return F.to_json(F.struct(*[col(c) for c in cols]), {"ignoreNullFields": "false"})
