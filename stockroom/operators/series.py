"""The previous observation of each row in a keyed, ordered series, without a hot task.

A plain ``lag(...) OVER (PARTITION BY name, size ORDER BY ...)`` sends every row of
one series to one task.  When one series holds a large share of all rows (a name
listed many times a day), that task holds that share of the data.

So the window is for series of a bounded length, which is nearly all of them: it
moves their rows once.  Each longer series is cut into small ordered groups: the key plus the leading order
columns plus a few bucket columns that follow the remaining order (for example a
short prefix of an id that is itself the next order column).  Then:

1. each group's last values are found with a partial aggregate (``max_by``),
   which combines map-side and never gathers a group in one place;
2. a window over the series, holding one row per group rather than one per
   observation, hands each group the last values of the group before it;
3. those values enter each group as a leading carrier row, and ``lag`` over the
   group (now small) gives every row its predecessor; carriers are then dropped.

The result equals the plain window over the whole series whenever group order
followed by in-group order reproduces the full order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.ids import pack_ids, unpack_ids

_IS_ROW = "__is_row"
_PRESENT = "__present"
_LAST = "__last"

# Rows of a series that one task may sort as a whole: some 10 MB.
LONGEST_WHOLE_SERIES = 50_000


def previous_in_series(
    df: DataFrame,
    keys: list[str],
    group_order: list[str],
    buckets: dict[str, Column],
    row_order: list[str],
    values: list[str],
    prefix: str = "prev_",
    has_previous: str = "has_prev",
    longest: int = LONGEST_WHOLE_SERIES,
) -> DataFrame:
    """Add ``prev_<v>`` for each value column and ``has_prev`` to every row.

    ``keys`` name the series (nulls equal nulls).  The full order within a series
    is ``group_order``, then ``buckets`` (expressions monotone in ``row_order``),
    then ``row_order``; all ascending with nulls first.  ``has_prev`` is false for
    the first row of a series, whose ``prev_`` values are null.  Series of more than
    ``longest`` rows are cut into groups.
    """
    # Few by construction: there is at most one such series for every ``longest`` rows.
    long = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > longest)
    long = F.broadcast(long.select(*[F.col(k).alias(f"__long_{k}") for k in keys]))
    is_long = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"__long_{k}")) for k in keys))

    # Ids are moved in their short form, and put in order in their own.
    whole = unpack_ids(pack_ids(df.join(long, is_long, "left_anti")).repartition(*keys))
    in_series = Window.partitionBy(*keys).orderBy(*group_order, *row_order)
    whole = whole.withColumns(
        {
            **{prefix + v: F.lag(v).over(in_series) for v in values},
            has_previous: F.row_number().over(in_series) > 1,
        }
    )
    cut = _previous_across_groups(
        df.join(long, is_long, "left_semi"), keys, group_order, buckets, row_order, values, prefix, has_previous
    )
    return whole.unionByName(cut)


def _previous_across_groups(
    df: DataFrame,
    keys: list[str],
    group_order: list[str],
    buckets: dict[str, Column],
    row_order: list[str],
    values: list[str],
    prefix: str,
    has_previous: str,
) -> DataFrame:
    """The same for series cut into groups, none of which is gathered in one place with the others."""
    bucket_names = list(buckets)
    group_cols = keys + group_order + bucket_names
    base = df.withColumns(buckets)

    last = base.groupBy(*group_cols).agg(
        F.max_by(F.struct(*values), F.struct(*row_order)).alias(_LAST)
    )
    by_series = Window.partitionBy(*keys).orderBy(*group_order, *bucket_names)
    carried = last.select(*group_cols, F.lag(_LAST).over(by_series).alias(_LAST))
    carriers = carried.select(
        *group_cols,
        *[F.col(_LAST)[v].alias(v) for v in values],
        F.col(_LAST).isNotNull().alias(_PRESENT),
        F.lit(0).alias(_IS_ROW),
    )
    rows = base.withColumns({_PRESENT: F.lit(True), _IS_ROW: F.lit(1)})
    both = rows.unionByName(carriers, allowMissingColumns=True)

    in_group = Window.partitionBy(*group_cols).orderBy(_IS_ROW, *row_order)
    out = both.withColumns(
        {
            **{prefix + v: F.lag(v).over(in_group) for v in values},
            has_previous: F.coalesce(F.lag(_PRESENT).over(in_group), F.lit(False)),
        }
    )
    return out.filter(F.col(_IS_ROW) == 1).drop(_IS_ROW, _PRESENT, *bucket_names)


# Leading characters of an id that cut a day of one series into groups; with
# uuid-shaped (hexadecimal) ids, three characters give up to 4,096 groups.
ID_PREFIX_CHARS = 3


def history_series_previous(
    history: DataFrame, values: list[str], prefix: str = "prev_", id_prefix_chars: int = ID_PREFIX_CHARS,
    longest: int = LONGEST_WHOLE_SERIES,
) -> DataFrame:
    """Previous observation of each inventory row in its (name, size) series.

    Series order is snapshot date, listing capture time, variant id (nulls
    first), then product id and stock count so that ties resolve the same way
    every run.  Groups are cut per day, capture time and a short prefix of the
    variant id (of the product id for rows without a variant).  Ids whose
    leading characters barely vary (sequential numbers) want a longer prefix.
    """
    vid = F.col("variant_id")
    buckets = {
        "__has_variant": vid.isNotNull(),
        "__id_prefix": F.substring(F.coalesce(vid, F.col("product_id")), 1, id_prefix_chars),
    }
    return previous_in_series(
        history,
        keys=["name", "size"],
        group_order=["snapshot_date", "product_ts"],
        buckets=buckets,
        row_order=["variant_id", "product_id", "stock_count"],
        values=values,
        prefix=prefix,
        longest=longest,
    )
