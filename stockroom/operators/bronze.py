"""Bronze loads: one clean snapshot per date from the staged batches.

A staged table may hold several loads of one date (a reload, a double load or a
late correction) and exact repeated rows.  Only the rows of a date's latest
``loaded_at`` count, and exact repeats count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions import parsing
from stockroom.functions.ids import ALL, pack_ids, unpack_ids


def latest_load(staged: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Rows of each snapshot date's latest load, exact repeats removed.

    The latest load time is found by a per-date aggregate, which has one row per
    calendar date whatever the data volume.  It is broadcast, so that the staged
    rows are not shuffled by date, of which there are few.  A caller that knows the
    loads passes them as ``last`` (``_load_date``, ``_last_load``), which saves reading the rows for it.
    """
    if last is None:
        last = staged.groupBy(F.col("snapshot_date").alias("_load_date")).agg(F.max("loaded_at").alias("_last_load"))
    cond = (F.col("snapshot_date") == F.col("_load_date")) & (F.col("loaded_at") == F.col("_last_load"))
    return staged.join(F.broadcast(last), cond, "left_semi")


def distinct_rows(df: DataFrame, key: str, columns: list[str] | None = None, to_store: bool = False) -> DataFrame:
    """Rows without exact repeats, gathered by snapshot date and ``key``, so that joins on these two need no further shuffle.

    With ``columns``, only these are kept. The others count as one digest, so rows
    that differ in them alone stay apart. Rows ``to_store`` are divided into ranges of the
    two instead, as tables kept by date are written, so that writing them needs no further shuffle.
    """
    if columns is not None:
        others = [F.col(c) for c in df.columns if c not in columns]
        # the digest skips nulls, so it also takes where they are
        digest = F.xxhash64(*others, *[c.isNull() for c in others]) if others else F.lit(0)
        df = df.select(*[c for c in df.columns if c in columns], digest.alias("_others"))
    divide = df.repartitionByRange if to_store else df.repartition
    rows = divide("snapshot_date", key).distinct()
    return rows if columns is None else rows.drop("_others")


def bronze_product(
    product_snap: DataFrame, columns: list[str] | None = None, to_store: bool = False, last: DataFrame | None = None
) -> DataFrame:
    """Staged products to bronze rows: latest load per date, values unchanged; of ``columns`` only, if given."""
    cols = schemas.column_names(schemas.BRONZE_PRODUCT)
    return distinct_rows(latest_load(product_snap, last).select(*cols), "product_id", columns, to_store)


def parse_variant_measures(variant_snap: DataFrame, scale: int = 0) -> DataFrame:
    """Adds size, height, width and price parsed from the raw label and price text.

    ``scale=0`` rounds the measures half up to whole numbers as bronze stores them;
    ``scale=2`` keeps cents and tenths of an inch.
    """
    target = f"decimal(10,{scale})"
    label = F.col("size_label")
    return variant_snap.withColumns(
        {
            "size": parsing.size_name(label),
            "height": parsing.height(label, target),
            "width": parsing.width(label, target),
            "price": parsing.price("price_text", target),
        }
    )


def bronze_variant(
    variant_snap: DataFrame, columns: list[str] | None = None, to_store: bool = False, last: DataFrame | None = None
) -> DataFrame:
    """Staged variants to bronze rows with whole-number measures; raw text kept. Of ``columns`` only, if given."""
    cols = schemas.column_names(schemas.BRONZE_VARIANT)
    staged = latest_load(variant_snap, last).drop("loaded_at")
    if columns is None:
        return parse_variant_measures(distinct_rows(staged, "variant_id", to_store=to_store)).select(*cols)
    return distinct_rows(parse_variant_measures(staged).select(*cols), "variant_id", columns, to_store)


def bronze_stock(
    stock_snap: DataFrame, columns: list[str] | None = None, to_store: bool = False, last: DataFrame | None = None
) -> DataFrame:
    """Staged stock counts to bronze rows; a corrected later load of a date wins. Of ``columns`` only, if given."""
    cols = schemas.column_names(schemas.BRONZE_STOCK)
    return distinct_rows(latest_load(stock_snap, last).select(*cols), "variant_id", columns, to_store)


def rows_to_store(transform: Callable[..., DataFrame], staged: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """The bronze rows that ``transform`` makes of staged ones, moved once, with short ids, and divided by date for ``append_snapshots``.

    ``last`` holds the loads to take, if they are known (see ``latest_load``).
    """
    return unpack_ids(transform(pack_ids(staged, ALL), to_store=True, last=last))


# Oracle statements for DuckDB over the staged tables, used by the tests to check
# the bronze loads.  Each keeps a date's latest load and drops exact repeats.
# Labels split at the first ' - ' into size and measurement, the measurement at
# the first ' X '; only plain decimal numbers parse, rounded half up to whole.
BRONZE_CTES = """
WITH bronze_product AS (
  SELECT DISTINCT product_id, name, category, link, image_link, product_ts, position, snapshot_date
  FROM product_snap p
  WHERE loaded_at = (SELECT max(loaded_at) FROM product_snap q WHERE q.snapshot_date = p.snapshot_date)
), bronze_stock AS (
  SELECT DISTINCT stock_id, variant_id, stock_count, snapshot_date
  FROM stock_snap p
  WHERE loaded_at = (SELECT max(loaded_at) FROM stock_snap q WHERE q.snapshot_date = p.snapshot_date)
), variant_kept AS (
  SELECT DISTINCT variant_id, product_id, name, size_label, price_text, status, variant_ts, snapshot_date
  FROM variant_snap p
  WHERE loaded_at = (SELECT max(loaded_at) FROM variant_snap q WHERE q.snapshot_date = p.snapshot_date)
), variant_split AS (
  SELECT *,
    CASE WHEN strpos(size_label, ' - ') > 0 THEN size_label[1:strpos(size_label, ' - ') - 1] ELSE size_label END AS size,
    CASE WHEN strpos(size_label, ' - ') > 0 THEN size_label[strpos(size_label, ' - ') + 3:] END AS m,
    trim(replace(replace(price_text, '$', ''), ' USD', '')) AS p_txt
  FROM variant_kept
), variant_parts AS (
  SELECT *,
    translate(CASE WHEN strpos(m, ' X ') > 0 THEN m[1:strpos(m, ' X ') - 1] ELSE m END, 'H"', '') AS h_txt,
    translate(CASE WHEN strpos(m, ' X ') > 0 THEN m[strpos(m, ' X ') + 3:] END, 'W"', '') AS w_txt
  FROM variant_split
), bronze_variant AS (
  SELECT variant_id, product_id, name, size,
    CAST(round(CASE WHEN regexp_full_match(h_txt, '[0-9]+([.][0-9]+)?') THEN CAST(h_txt AS DECIMAL(38,18)) END, 0) AS DECIMAL(10,0)) AS height,
    CAST(round(CASE WHEN regexp_full_match(w_txt, '[0-9]+([.][0-9]+)?') THEN CAST(w_txt AS DECIMAL(38,18)) END, 0) AS DECIMAL(10,0)) AS width,
    CAST(round(CASE WHEN regexp_full_match(p_txt, '[0-9]+([.][0-9]+)?') THEN CAST(p_txt AS DECIMAL(38,18)) END, 0) AS DECIMAL(10,0)) AS price,
    status, variant_ts, size_label, price_text, snapshot_date
  FROM variant_parts
)
"""

BRONZE_PRODUCT_SQL = BRONZE_CTES + "SELECT * FROM bronze_product"
BRONZE_VARIANT_SQL = BRONZE_CTES + "SELECT * FROM bronze_variant"
BRONZE_STOCK_SQL = BRONZE_CTES + "SELECT * FROM bronze_stock"
