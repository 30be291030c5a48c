"""String formatting expressions for reports and alerts."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` with the given value, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat(*parts)


def format_percent(numerator: Column, denominator: Column, digits: int) -> Column:
    """Format a ratio of integers as a percentage like ``-7.50%``; null unless ``denominator > 0``.

    Rounds half to even. Uses integer division because a double cannot distinguish an exact tie
    from a near tie.
    """
    scaled = F.abs(numerator.cast("decimal(30,0)")) * 10 ** (digits + 2)
    divisor = F.when(denominator > 0, denominator.cast("decimal(30,0)"))
    quotient = F.call_function("div", scaled, divisor)
    rounds_up = 2 * (scaled % divisor) + quotient % 2 > divisor
    rounded = (quotient + rounds_up.cast("long")) * F.signum(numerator).cast("long")
    percent = (rounded.cast("decimal(20,0)") / 10**digits).cast(f"decimal(30,{digits})")
    return F.concat(percent.cast("string"), F.lit("%"))


def concat_ordered(item: Column, position: Column, separator: str = ", ") -> Column:
    """Return an aggregate that concatenates a small group's items by ascending ``position``."""
    sorted_items = F.array_sort(F.collect_list(F.struct(position, item.alias("item"))))
    return F.array_join(sorted_items["item"], separator)
