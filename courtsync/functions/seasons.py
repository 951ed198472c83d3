"""Season arithmetic as column expressions.

A season is identified by its integer start year. Two-year leagues label it
``2023-24`` and roll over in October; single-year leagues label it ``2024`` and roll
over in May. Start years are what the jobs compare; labels are only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_YEAR = "two_year"
SINGLE_YEAR = "single_year"
# Default collection window, by season start year.
WINDOW_FIRST_YEAR = 1995
WINDOW_LAST_YEAR = 2024

# Month in which a new season starts, by season format.
ROLLOVER_MONTH = {TWO_YEAR: 10, SINGLE_YEAR: 5}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fmt(season_format) -> Column:
    """A format given as ``'two_year'``/``'single_year'`` is a literal; anything else a column."""
    if isinstance(season_format, str) and season_format in ROLLOVER_MONTH:
        return F.lit(season_format)
    return _col(season_format)


def two_year_label(year) -> Column:
    """``1999`` -> ``'1999-00'``: start year and the last two digits of the next year."""
    y = _col(year)
    return F.format_string("%d-%02d", y, F.pmod(y + F.lit(1), F.lit(100)))


def season_label(year, season_format) -> Column:
    """Label of a start year in a league's format (``two_year`` or ``single_year``)."""
    y = _col(year)
    fmt = _fmt(season_format)
    return (F.when(y.isNull(), F.lit(None).cast("string"))
            .when(fmt == F.lit(SINGLE_YEAR), y.cast("string"))
            .otherwise(two_year_label(y)))


def season_start_year(date, season_format) -> Column:
    """Start year of the season a date falls in, for the league's rollover month."""
    d = _col(date)
    fmt = _fmt(season_format)
    month = F.when(fmt == F.lit(SINGLE_YEAR), F.lit(ROLLOVER_MONTH[SINGLE_YEAR])) \
        .otherwise(F.lit(ROLLOVER_MONTH[TWO_YEAR]))
    return F.year(d) - F.when(F.month(d) < month, F.lit(1)).otherwise(F.lit(0))


def parse_game_date(text) -> Column:
    """A ``YYYY-MM-DD`` string as a DATE, NULL when it does not parse."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def label_start_year(label) -> Column:
    """Start year of a label: the integer in its first four characters (``2017-18`` -> 2017)."""
    t = _col(label)
    return F.when(t.rlike(r"^[0-9]{4}"), F.substring(t, 1, 4).try_cast("int"))


def season_id_start_year(season_id) -> Column:
    """Start year in a season id: the digits after its first character (``22019`` -> 2019)."""
    t = _col(season_id)
    return F.when(t.rlike(r"^.[0-9]+$"), F.substring(t, 2, 1 << 20).try_cast("int"))


def season_years(first_year, last_year) -> Column:
    """Array of start years from ``first_year`` to ``last_year``; empty when reversed."""
    lo = F.lit(first_year) if isinstance(first_year, int) else _col(first_year)
    hi = F.lit(last_year) if isinstance(last_year, int) else _col(last_year)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def trailing_window(day, days: int = 30) -> tuple[Column, Column]:
    """``(date_from, date_to)`` as ``YYYY-MM-DD``: the ``days`` days ending on ``day``."""
    d = F.to_date(_col(day))
    return (F.date_format(F.date_sub(d, days), "yyyy-MM-dd"), F.date_format(d, "yyyy-MM-dd"))
