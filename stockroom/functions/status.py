"""Availability predicates over the shop's free-text status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact text the shop shows for a variant that can be put in the cart.
IN_STOCK_EXACT = "In Stock"
# Case-insensitive marker that a status means available ('Back in stock soon' has it).
IN_STOCK_MARKER = "in stock"
# The one unavailable status that does not promise a return.
OUT_OF_STOCK_EXACT = "Out of stock"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_stock(status: Column | str) -> Column:
    """True when the status contains 'in stock' in any case; null for a null status."""
    return F.lower(_col(status)).contains(IN_STOCK_MARKER)


def not_in_stock(status: Column | str) -> Column:
    """True for a known status that does not say in stock; null for a null status."""
    return ~in_stock(status)


def probe_wanted(status: Column | str) -> Column:
    """True only for the exact 'In Stock' text, the variants a cart probe is run for."""
    return _col(status) == F.lit(IN_STOCK_EXACT)


def day_state(any_in: Column, any_status: Column) -> Column:
    """'in', 'out' or null (ignored) for one key on one day.

    ``any_in`` is true when some row that day is in stock; ``any_status`` when some
    row has a non-null status.
    """
    return F.when(any_in, F.lit("in")).when(any_status, F.lit("out"))
