"""Ready-to-run jobs: each takes a session and the folder of staged tables.

Every job reads the staged batches (or stored pages) under ``root`` and returns a
DataFrame.  Jobs whose product is a table write it to the warehouse that belongs
to ``root`` (see :class:`stockroom.sources.store.Warehouse`) and return the
stored table; report jobs return a lazy DataFrame over the same inputs, so that
Catalyst can push their date filters down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.ids import pack_ids, unpack_ids
from stockroom.operators import approx, availability as av, bronze, extract, identity, kpis, listings, models, names, quality, versions
from stockroom.operators import history as hist, reports, sales as sl
from stockroom.sources.sql import query_tables
from stockroom.sources.staged import read_staged
from stockroom.streaming import listing as stream_listing, probes as stream_probes, publications as stream_publications
from stockroom.streaming import snapshots as stream_snapshots, sources as stream_sources
from stockroom.plans import daily as daily_plan, dashboard, incremental, linked_run, warehouse as warehouse_plan
from stockroom.sources.store import Warehouse, scratch_dir

# Site root used to turn relative product links into addresses.
DEFAULT_BASE_URL = "https://shop.example.com"


# ----------------------------------------------------------------------------- inputs


def staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_staged(spark, root, name)


def _on_dates(df: DataFrame, dates) -> DataFrame:
    if dates is None:
        return df
    return df.filter(F.col("snapshot_date").isin([d for d in dates if d is not None]))


def bronze_tables(
    spark: SparkSession, root: str, dates=None, columns=(None, None, None), short_ids: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lazy bronze product, variant and stock rows derived from the staged batches.

    With ``dates``, only those snapshot dates are read.  Every bronze rule
    works within one date, so this equals filtering the full result, but the
    filter applies to every staged scan, the load-time aggregates included.
    ``columns`` may name those wanted of each table; only these are moved when
    repeats are dropped. With ``short_ids``, the ids are packed (see ``pack_ids``).
    """
    of_product, of_variant, of_stock = columns

    def rows(name: str) -> DataFrame:
        found = _on_dates(staged(spark, root, name), dates)
        return pack_ids(found) if short_ids else found

    return (
        bronze.bronze_product(rows("product_snap"), of_product),
        bronze.bronze_variant(rows("variant_snap"), of_variant),
        bronze.bronze_stock(rows("stock_snap"), of_stock),
    )


def bronze_to_store(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Lazy bronze rows of one entity, divided by date for storing."""
    return bronze.rows_to_store(incremental.ENTITIES[entity][0], staged(spark, root, f"{entity}_snap"))


def history_of(spark: SparkSession, root: str, dates=None, columns=None) -> DataFrame:
    """Lazy inventory history over the bronze rows of ``root`` (of ``dates`` and ``columns`` only, if given)."""
    wanted = {*(columns or schemas.column_names(schemas.HISTORY)), *hist.HISTORY_KEYS}
    of_tables = [[c for c in known if c in wanted] for known in (hist.PRODUCT_COLUMNS, hist.VARIANT_COLUMNS, hist.STOCK_COLUMNS)]
    history = unpack_ids(hist.inventory_history(*bronze_tables(spark, root, dates, of_tables, short_ids=True), counts_first=True))
    return history if columns is None else history.select(*columns)


def staged_latest_date(spark: SparkSession, root: str, upto=None) -> dt.date | None:
    """Newest snapshot date of the staged products (on or before ``upto``): the history's newest date."""
    products = staged(spark, root, "product_snap").select("snapshot_date")
    if upto is not None:
        products = products.filter(F.col("snapshot_date") <= F.lit(upto))
    return hist.latest_date(products)


def latest_history(spark: SparkSession, root: str, extra_days_back: tuple[int, ...] = ()) -> tuple[DataFrame, dt.date]:
    """History of the newest snapshot date (and of dates ``extra_days_back`` earlier) only."""
    day = staged_latest_date(spark, root)
    dates = [day] + [day - dt.timedelta(days=k) for k in extra_days_back] if day else []
    return history_of(spark, root, dates), day


def materialized_history(spark: SparkSession, root: str) -> DataFrame:
    """The history computed once and set aside, for jobs that read it in several branches.

    It goes to the session's shared checkpoint folder as a compressed table, so the
    three-way join and the bronze clean-up run once per job, and each branch reads
    only its columns.
    """
    return _set_aside(spark, history_of(spark, root))


def series_history(spark: SparkSession, root: str) -> DataFrame:
    """The history's columns for comparing consecutive observations, set aside.

    Such comparisons read the history in several branches; this way it is joined once.
    """
    return _set_aside(spark, history_of(spark, root, columns=sl.SERIES_COLUMNS))


def _set_aside(spark: SparkSession, df: DataFrame) -> DataFrame:
    return Warehouse(spark, scratch_dir(spark, "history")).replace("rows", df)


def sales_of(spark: SparkSession, root: str) -> DataFrame:
    """Inferred sales over the whole history of ``root``."""
    return sl.inferred_sales(series_history(spark, root))


def days_before(day: dt.date | None, days: int) -> dt.date | None:
    """The date so many days earlier; none where there is no date, as with empty tables."""
    return day - dt.timedelta(days=days) if day else None


def newest_unavailable(spark: SparkSession, root: str) -> DataFrame:
    """Unavailable rows of the newest date that has any.

    Dates are tried from the newest backwards, so usually one date is read.
    """
    day = staged_latest_date(spark, root)
    while day:
        rows = av.unavailable(history_of(spark, root, [day]))
        if not rows.isEmpty():
            return rows
        day = staged_latest_date(spark, root, upto=days_before(day, 1))
    return av.unavailable(history_of(spark, root, []))


# ----------------------------------------------------------------------------- bronze


def load_bronze_product(spark: SparkSession, root: str) -> DataFrame:
    """Append the staged product batches to bronze, one snapshot per date."""
    wh = Warehouse.for_input(spark, root)
    return wh.append_snapshots("bronze_product", bronze_to_store(spark, root, "product"), sort_by=["name", "product_id"], divided=True)


def load_bronze_variant(spark: SparkSession, root: str) -> DataFrame:
    """Append the staged variant batches to bronze with parsed, rounded measures."""
    wh = Warehouse.for_input(spark, root)
    return wh.append_snapshots("bronze_variant", bronze_to_store(spark, root, "variant"), sort_by=["name", "variant_id"], divided=True)


def load_bronze_stock(spark: SparkSession, root: str) -> DataFrame:
    """Append the staged stock counts to bronze; a date's latest load wins."""
    wh = Warehouse.for_input(spark, root)
    return wh.append_snapshots("bronze_stock", bronze_to_store(spark, root, "stock"), sort_by=["variant_id", "stock_id"], divided=True)


# ----------------------------------------------------------------------------- silver


def inventory_history(spark: SparkSession, root: str) -> DataFrame:
    """Join every snapshot's products, variants and counts; replace the history table."""
    return Warehouse.for_input(spark, root).replace("history", history_of(spark, root))


def catalog_periods(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalogue's history as periods of unchanged rows; replace the table."""
    return Warehouse.for_input(spark, root).replace("catalog_periods", hist.catalog_periods(materialized_history(spark, root)))


def inferred_sales(spark: SparkSession, root: str) -> DataFrame:
    """Estimate sales from falls in stock; replace the sales table."""
    return Warehouse.for_input(spark, root).replace("sales", sales_of(spark, root))


# ----------------------------------------------------------------------------- gold


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue by category and month; replace the gold table."""
    df = sl.revenue_by_category_month(sales_of(spark, root))
    return Warehouse.for_input(spark, root).replace("revenue_by_category_month", df)


def revenue_by_category_day(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue by category and day; replace the gold table."""
    df = sl.revenue_by_category_day(sales_of(spark, root))
    return Warehouse.for_input(spark, root).replace("revenue_by_category_day", df)


def revenue_by_size_month(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue by size and month; replace the gold table."""
    df = sl.revenue_by_size_month(sales_of(spark, root))
    return Warehouse.for_input(spark, root).replace("revenue_by_size_month", df)


def revenue_by_size_day(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue by size and day; replace the gold table."""
    df = sl.revenue_by_size_day(sales_of(spark, root))
    return Warehouse.for_input(spark, root).replace("revenue_by_size_day", df)


# ----------------------------------------------------------------------------- parameters


def most_listed_name(history: DataFrame) -> str | None:
    """The name with the most rows in the newest snapshot (smallest on ties): a product worth inspecting."""
    latest = hist.latest_snapshot(history).filter(F.col("name").isNotNull())
    row = latest.groupBy("name").count().orderBy(F.desc("count"), "name").first()
    return row["name"] if row else None


def most_listed_size(history: DataFrame, name: str) -> str | None:
    rows = history.filter((F.col("name") == F.lit(name)) & F.col("size").isNotNull() & F.col("price").isNotNull())
    row = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    return row["size"] if row else None


# ----------------------------------------------------------------------------- availability


def unavailable_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every history row whose status does not say in stock; replace the unavailable table."""
    return Warehouse.for_input(spark, root).replace("unavailable", av.unavailable(history_of(spark, root)))


def compare_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot against the snapshot exactly three days earlier."""
    h, day = latest_history(spark, root, (3,))
    return av.compare_snapshots(h, day)


def restocked(spark: SparkSession, root: str) -> DataFrame:
    """Variants back in stock against three days earlier; replace the restocked table."""
    h, day = latest_history(spark, root, (3,))
    return Warehouse.for_input(spark, root).replace("restocked", av.restocked(h, day))


def sold_out(spark: SparkSession, root: str) -> DataFrame:
    """Variants that went out of stock against three days earlier; replace the table."""
    h, day = latest_history(spark, root, (3,))
    return Warehouse.for_input(spark, root).replace("sold_out", av.sold_out(h, day))


def new_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Variants in stock now with no status three days earlier; replace the table."""
    h, day = latest_history(spark, root, (3,))
    return Warehouse.for_input(spark, root).replace("new_arrivals", av.new_arrivals(h, day))


def availability_changes(spark: SparkSession, root: str) -> DataFrame:
    """Restocked, sold-out and new variants in one labelled report."""
    h, day = latest_history(spark, root, (3,))
    return av.availability_changes(h, day)


def compare_with_nearest_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot against the newest snapshot at least three days older."""
    day = staged_latest_date(spark, root)
    baseline = staged_latest_date(spark, root, upto=day - dt.timedelta(days=3)) if day else None
    return av.compare_with_nearest_baseline(history_of(spark, root, [day, baseline]), day, 3)


def stockout_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of unavailable days per product size, and whether each came back."""
    return av.stockout_episodes(history_of(spark, root))


def return_promise_delays(spark: SparkSession, root: str) -> DataFrame:
    """How often and how soon product sizes come back after each returning status."""
    return av.return_promise_delays(history_of(spark, root))


def return_time_curves(spark: SparkSession, root: str) -> DataFrame:
    """How likely a product size is still out after so many days, per category and status."""
    return listings.return_time_curves(history_of(spark, root))


def relistings(spark: SparkSession, root: str) -> DataFrame:
    """Product sizes that came back to the catalogue after missing from it."""
    return listings.relistings(materialized_history(spark, root).select("name", "size", "snapshot_date", "price", "status"))


def returning_options(spark: SparkSession, root: str) -> DataFrame:
    """Statuses promising a return among the newest unavailable rows."""
    return av.returning_options(newest_unavailable(spark, root))


def returning_variants(spark: SparkSession, root: str) -> DataFrame:
    """Newest unavailable variants with the first returning status (by code point)."""
    unavail = newest_unavailable(spark, root)
    first = av.returning_options(unavail).first()
    status = first["status"] if first else ""
    return av.returning_variants(unavail, status)


# ----------------------------------------------------------------------------- snapshots


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """History rows of the newest snapshot date."""
    return latest_history(spark, root)[0]


def snapshot_on_date(spark: SparkSession, root: str) -> DataFrame:
    """History rows of the date one week before the newest snapshot."""
    day = days_before(staged_latest_date(spark, root), 7)
    return hist.snapshot_on(history_of(spark, root, [day]), day)


def snapshot_preview(spark: SparkSession, root: str) -> DataFrame:
    """First twenty rows, in a fixed order, of the date one week before the newest snapshot."""
    day = days_before(staged_latest_date(spark, root), 7)
    return hist.snapshot_preview(history_of(spark, root, [day]), day, 20)


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The inventory as it stood twelve days before the newest snapshot."""
    day = days_before(staged_latest_date(spark, root), 12)
    snapshot = staged_latest_date(spark, root, upto=day)
    return hist.snapshot_on(history_of(spark, root, [snapshot]), snapshot)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys inserted, deleted or updated over the last week of snapshots."""
    end = staged_latest_date(spark, root)
    start = days_before(end, 7)
    return hist.snapshot_changes(history_of(spark, root, [start, end]), start, end)


# ----------------------------------------------------------------------------- reports


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot within the default price and stock ranges."""
    return reports.catalog_search(latest_history(spark, root)[0])


def search_choices(spark: SparkSession, root: str) -> DataFrame:
    """What each choice of category and status finds in the newest snapshot."""
    return reports.search_choices(latest_history(spark, root)[0])


def variant_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First listing, first stock-out, last sighting and total units of every name and size."""
    history = series_history(spark, root)
    return kpis.variant_lifecycle(history, sl.inferred_sales(history))


def price_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_bounds(latest_history(spark, root)[0])


def category_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_options(latest_history(spark, root)[0])


def status_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_options(latest_history(spark, root)[0])


def product_names(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_names(latest_history(spark, root)[0], "latest")


def misspelled_name_search(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """The newest snapshot's names closest to each search text; by default its own names with a letter missing."""
    found = latest_history(spark, root)[0].select("name").distinct().checkpoint()
    asked = names.without_fourth_character(found) if terms is None else spark.createDataFrame([(t,) for t in terms], "term string")
    return names.misspelled_name_search(found, asked)


def product_image(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_image(latest_history(spark, root)[0], "latest")


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    """Variants of the most-listed product of the newest snapshot."""
    h = latest_history(spark, root)[0]
    return reports.product_detail(h, most_listed_name(h))


def size_options(spark: SparkSession, root: str) -> DataFrame:
    """Sizes offered for the most-listed product of the newest snapshot."""
    name = most_listed_name(latest_history(spark, root)[0])
    return reports.size_options(history_of(spark, root), name)


def variant_series(spark: SparkSession, root: str) -> DataFrame:
    """Price and stock series of the most-listed product in its most-listed size."""
    name = most_listed_name(latest_history(spark, root)[0])
    h = history_of(spark, root)
    return reports.variant_series(h, name, most_listed_size(h, name) or "")


# ----------------------------------------------------------------------------- sales reports


def revenue_on_day(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue by category on the newest day with sales."""
    daily = sl.revenue_by_category_day(sales_of(spark, root)).checkpoint()
    day = daily.agg(F.max(F.make_date("year", "month", "day")).alias("d")).first()["d"]
    return sl.revenue_on_day(daily, "category", day)


def revenue_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sl.revenue_share(sales_of(spark, root), "category", None)


def revenue_share_by_size(spark: SparkSession, root: str) -> DataFrame:
    return sl.revenue_share(sales_of(spark, root), "size", None)


def revenue_rollup_all_levels(spark: SparkSession, root: str) -> DataFrame:
    return sl.revenue_rollup_all_levels(sales_of(spark, root))


def top_variants_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sl.top_variants_by_revenue(sales_of(spark, root), 10)


def sales_net_of_restocks(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product size and day, also where a restock between two runs hides the sales."""
    return sl.sales_net_of_restocks(series_history(spark, root), staged(spark, root, "stock_readings"))


def sales_by_listing(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per page link, size and day, whatever the listings are called."""
    return listings.sales_by_listing(history_of(spark, root))


def demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Product sizes whose daily sales lastingly changed their level, with the day of the change."""
    history = series_history(spark, root)
    return listings.demand_shifts(history, sl.inferred_sales(history))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue by category as first published, beside today's figure."""
    return versions.revenue_restatements(_staged_all(spark, root), lambda rows: _set_aside(spark, rows))


def restock_units_by_category_day(spark: SparkSession, root: str) -> DataFrame:
    """Units returned to stock per category and day, the supply-side mirror of inferred sales."""
    return sl.restock_units_by_category_day(series_history(spark, root))


def price_change_log(spark: SparkSession, root: str) -> DataFrame:
    return sl.price_change_log(series_history(spark, root))


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return sl.status_transition_matrix(series_history(spark, root))


# ----------------------------------------------------------------------------- indicators


def days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    h = series_history(spark, root)
    return kpis.days_of_cover(h, sl.inferred_sales(h))


def sell_through_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    h = series_history(spark, root)
    return kpis.sell_through_by_category_month(h, sl.inferred_sales(h))


def category_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    h, day = latest_history(spark, root)
    return kpis.category_stock_summary(h, day)


def daily_catalog_kpis(spark: SparkSession, root: str) -> DataFrame:
    h = series_history(spark, root)
    return kpis.daily_catalog_kpis(h, sl.inferred_sales(h))


def catalog_churn(spark: SparkSession, root: str) -> DataFrame:
    return kpis.catalog_churn(history_of(spark, root))


def delisted_variants(spark: SparkSession, root: str) -> DataFrame:
    return kpis.delisted_variants(history_of(spark, root))


# ----------------------------------------------------------------------------- quality


def _staged_all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: staged(spark, root, n) for n in ("product_snap", "variant_snap", "stock_snap")}


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_staged_all(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(*bronze_tables(spark, root, columns=quality.ORPHAN_COLUMNS))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_audit(_staged_all(spark, root))


def quarantine_bad_variants(spark: SparkSession, root: str) -> DataFrame:
    """Variant rows failing validation; write the quarantine table."""
    p, v, _ = bronze_tables(spark, root)
    ddl = "variant_id string, snapshot_date date, reason string, size_label string, price_text string, status string"
    return Warehouse.for_input(spark, root).replace("quarantine", quality.quarantine_bad_variants(p, v), ddl)


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_quality_report(*bronze_tables(spark, root, columns=quality.REPORT_COLUMNS))


def repeated_names_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_names_report(bronze_tables(spark, root)[0])


def probe_targets(spark: SparkSession, root: str) -> DataFrame:
    p, v, _ = bronze_tables(spark, root)
    return quality.probe_targets(p, v)


def product_urls(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_urls(bronze_tables(spark, root)[0], DEFAULT_BASE_URL)


def format_size_label(spark: SparkSession, root: str) -> DataFrame:
    return quality.size_labels(staged(spark, root, "variant_snap"))


# ----------------------------------------------------------------------------- collection


def collect_products(spark: SparkSession, root: str) -> DataFrame:
    """Product rows from the stored listing pages; write the staged product table."""
    df = extract.collect_products(staged(spark, root, "listing_pages"))
    ddl = (
        "page_id bigint, tile_no int, product_id string, name string, category string, link string, "
        "image_link string, product_ts timestamp_ntz, snapshot_date date"
    )
    return Warehouse.for_input(spark, root).replace("collected_product", df, ddl)


COLLECTED_VARIANT = (
    "page_id bigint, variant_id string, product_id string, name string, size string, height decimal(10,2), "
    "width decimal(10,2), price decimal(10,2), status string, variant_ts timestamp_ntz, snapshot_date date, "
    "size_label string, price_text string"
)


def collect_variants(spark: SparkSession, root: str) -> DataFrame:
    """Variant rows from the stored option pages; write the staged variant table (raw text kept)."""
    df = extract.collect_variants(staged(spark, root, "variant_pages"))
    stored = Warehouse.for_input(spark, root).replace("collected_variant", df, COLLECTED_VARIANT)
    return stored.drop("size_label", "price_text")


def collect_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stock counts resolved from recorded cart probes; write the staged stock table."""
    df = extract.collect_stock_counts(staged(spark, root, "cart_pages"))
    ddl = "variant_id string, stock_id string, stock_count int, probe_failed boolean, attempts int, snapshot_date date"
    return Warehouse.for_input(spark, root).replace("collected_stock", df, ddl)


def probe_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return extract.probe_failure_report(staged(spark, root, "cart_pages"))


# ----------------------------------------------------------------------------- summaries and models


def approx_distinct_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_keys_per_day(bronze_tables(spark, root)[1])


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_price_quantiles_by_category(history_of(spark, root))


def date_range_summaries(spark: SparkSession, root: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Store a small summary per day and category, and answer date ranges from these alone; by default every month and all."""
    stored = Warehouse.for_input(spark, root).replace("daily_summaries", approx.daily_summaries(history_of(spark, root)), approx.DAILY_SUMMARY)
    asked = approx.month_and_whole_ranges(stored) if ranges is None else spark.createDataFrame(ranges, "first_date date, last_date date")
    return approx.date_range_summaries(stored, asked)


def approx_top_selling_names(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_selling_names(sales_of(spark, root))


def stratified_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    return approx.stratified_audit_sample(bronze_tables(spark, root)[1], 0.01, 42)


def product_identity_links(spark: SparkSession, root: str) -> DataFrame:
    return identity.product_identity_links(bronze_tables(spark, root)[0])


def sellout_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return models.sellout_risk_score(series_history(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    h = series_history(spark, root)
    return models.demand_forecast(sl.inferred_sales(h), h)



# ----------------------------------------------------------------------------- whole-warehouse jobs


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load bronze, rebuild silver and gold; one row per table written with its row count."""
    return warehouse_plan.refresh_warehouse(spark, root, Warehouse.for_input(spark, root))


def rollback_warehouse(spark: SparkSession, root: str, loaded_until: dt.datetime | None = None) -> DataFrame:
    """Return the warehouse tables to their state after an earlier load; by default the last 15 days' loads are undone.

    The tables have an area of their own, so that trying a rollback leaves the warehouse in use as it is.
    """
    area = Warehouse(spark, Warehouse.for_input(spark, root).path("rollback"))
    return warehouse_plan.rollback_warehouse(_staged_all(spark, root), area, loaded_until)


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Write the data of every dashboard page with display labels, and list what was published."""
    history = materialized_history(spark, root)
    return dashboard.publish_dashboard(history, sl.inferred_sales(history).checkpoint(), Warehouse.for_input(spark, root))


def ad_hoc_sql(
    spark: SparkSession, root: str, statement: str = "SELECT * FROM history WHERE snapshot_date = DATE'2024-01-30'"
) -> DataFrame:
    """Answer a query over the stored warehouse tables, which are built first where they are missing."""
    wh = Warehouse.for_input(spark, root)
    if not all(wh.exists(name) for name in warehouse_plan.REFRESH_TABLES):
        refresh_warehouse(spark, root)
    return query_tables(spark, {name: wh.read(name) for name in warehouse_plan.REFRESH_TABLES}, statement)


def export_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the newest day's bronze rows of each entity as dated CSV folders in the warehouse."""
    p, v, s = bronze_tables(spark, root)
    out = Warehouse.for_input(spark, root).path("exports")
    return warehouse_plan.export_daily_csv(spark, {"product": p, "variant": v, "stock": s}, out)


def staging_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Replace a staging table in an embedded database with the newest variant batch; read it back.

    The embedded database lives in the session's checkpoint folder and is seen
    only by this process; a deployment points ``url`` at its shared server.
    """
    batch = warehouse_plan.latest_variant_batch(staged(spark, root, "variant_snap"))
    folder = scratch_dir(spark, "staging").removeprefix("file:")
    url = f"jdbc:derby:{folder}/staging;create=true"
    return warehouse_plan.staging_round_trip(spark, batch, url, "variant_staging", 4)



def late_snapshot_sales_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay the staged loads in arrival order, two weeks of arrivals at a time, keeping sales current."""
    tables = {e: staged(spark, root, f"{e}_snap") for e in incremental.ENTITIES}
    wh = Warehouse(spark, Warehouse.for_input(spark, root).path("incremental"))
    return incremental.replay_sales(spark, tables, wh, days=14)




def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Collect the stored pages' run, stage it after the earlier batches, and refresh the warehouse."""
    pages = {n: staged(spark, root, n) for n in ("listing_pages", "variant_pages", "cart_pages")}
    earlier = {n: staged(spark, root, n) for n in ("product_snap", "variant_snap", "stock_snap")}
    wh = Warehouse(spark, Warehouse.for_input(spark, root).path("daily_run"))
    return daily_plan.daily_run(spark, pages, earlier, wh)


def collect_linked_run(spark: SparkSession, root: str) -> DataFrame:
    """Collect the stored pages' runs, link products, sizes and counts, and infer the new days' sales."""
    read = lambda *tables: {n: staged(spark, root, n) for n in tables}
    earlier = {f"bronze_{e}": bronze_to_store(spark, root, e) for e in incremental.ENTITIES}
    area = Warehouse(spark, Warehouse.for_input(spark, root).path("linked_run"))
    return linked_run.collect_linked_run(read("listing_pages", "variant_pages", "cart_pages"), read("product_tiles", "probe_options"), earlier, area)


# ----------------------------------------------------------------------------- streams
# Each stream job keeps its tables and checkpoints in its own folder of the
# input's warehouse, so running it again resumes from where it stopped.


def _stream_area(spark: SparkSession, root: str, name: str) -> tuple[Warehouse, str]:
    area = Warehouse(spark, Warehouse.for_input(spark, root).path(name))
    return area, area.path("_checkpoints")


def _snapshot_streams(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {e: stream_sources.staged_stream(spark, root, f"{e}_snap") for e in incremental.ENTITIES}


def ingest_new_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged batches into bronze as a restartable stream; per table and date, rows and winning load."""
    area, ck = _stream_area(spark, root, "stream_ingest")
    return stream_snapshots.ingest_new_snapshots(spark, _snapshot_streams(spark, root), area, ck)


def stream_published_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each day's joined inventory, published once its three loads have arrived and again after every correction."""
    area, ck = _stream_area(spark, root, "stream_published")
    streams = {t: stream_sources.staged_stream(spark, root, t) for t in versions.TABLES}
    return stream_publications.stream_published_snapshots(spark, streams, area, ck)


def stream_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue by category kept current while snapshot batches stream in."""
    area, ck = _stream_area(spark, root, "stream_revenue")
    return stream_snapshots.stream_running_revenue(spark, _snapshot_streams(spark, root), area, ck)


def stream_availability_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Availability alerts kept current while snapshot batches stream in."""
    area, ck = _stream_area(spark, root, "stream_alerts")
    return stream_snapshots.stream_availability_alerts(spark, _snapshot_streams(spark, root), area, ck)


def stream_stock_probes(spark: SparkSession, root: str) -> DataFrame:
    """Stock counts resolved while cart probe attempts stream in."""
    area, ck = _stream_area(spark, root, "stream_probes")
    attempts = stream_sources.staged_stream(spark, root, "cart_pages")
    return stream_probes.stream_stock_probes(spark, attempts, area, ck)


def stream_listing_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Product rows extracted while listing pages are stored."""
    area, ck = _stream_area(spark, root, "stream_listing")
    pages = stream_sources.staged_stream(spark, root, "listing_pages")
    return stream_listing.stream_listing_extraction(spark, pages, area, ck)


# ----------------------------------------------------------------------------- DuckDB oracle
# Statements giving what the jobs above return with their default parameters, for
# the tests to compare against.  Each starts from the staged tables.

_LATEST = hist.HISTORY_CTES + (
    ", cur AS (SELECT max(snapshot_date) AS d FROM history),\n"
    "latest AS (SELECT * FROM history WHERE snapshot_date = (SELECT d FROM cur))\n"
)

SNAPSHOT_ON_DATE_SQL = hist.HISTORY_CTES + (
    "SELECT * FROM history WHERE snapshot_date = (SELECT max(snapshot_date) - INTERVAL 7 DAY FROM history)"
)

SNAPSHOT_PREVIEW_SQL = hist.HISTORY_CTES + """
SELECT * FROM history WHERE snapshot_date = (SELECT max(snapshot_date) - INTERVAL 7 DAY FROM history)
ORDER BY name COLLATE "C" NULLS FIRST, size COLLATE "C" NULLS FIRST, product_id COLLATE "C" NULLS FIRST,
  variant_id COLLATE "C" NULLS FIRST
LIMIT 20
"""

SNAPSHOT_AS_OF_SQL = hist.HISTORY_CTES + """
SELECT * FROM history WHERE snapshot_date = (
  SELECT max(snapshot_date) FROM history
  WHERE snapshot_date <= (SELECT max(snapshot_date) - INTERVAL 12 DAY FROM history))
"""

SNAPSHOT_CHANGES_SQL = hist.HISTORY_CTES + """, cur AS (SELECT max(snapshot_date) AS d FROM history),
a AS (SELECT name, size, count(*) AS n, any_value(price) AS price, any_value(status) AS status,
        any_value(stock_count) AS stock FROM history
      WHERE snapshot_date = (SELECT d - INTERVAL 7 DAY FROM cur) GROUP BY name, size),
b AS (SELECT name, size, count(*) AS n, any_value(price) AS price, any_value(status) AS status,
        any_value(stock_count) AS stock FROM history
      WHERE snapshot_date = (SELECT d FROM cur) GROUP BY name, size),
j AS (
  SELECT CASE WHEN a.n IS NOT NULL THEN a.name ELSE b.name END AS name,
         CASE WHEN a.n IS NOT NULL THEN a.size ELSE b.size END AS size,
         a.n AS na, b.n AS nb, a.price AS pa, b.price AS pb, a.status AS sa, b.status AS sb, a.stock AS ka, b.stock AS kb
  FROM a FULL OUTER JOIN b ON a.name IS NOT DISTINCT FROM b.name AND a.size IS NOT DISTINCT FROM b.size
)
SELECT name, size,
  CASE WHEN na IS NULL THEN 'inserted' WHEN nb IS NULL THEN 'deleted'
       WHEN na > 1 OR nb > 1 THEN 'ambiguous'
       WHEN pa IS DISTINCT FROM pb OR sa IS DISTINCT FROM sb OR ka IS DISTINCT FROM kb THEN 'updated'
       ELSE 'unchanged' END AS change_type,
  CASE WHEN coalesce(na > 1 OR nb > 1, false) THEN NULL ELSE pa END AS price_before,
  CASE WHEN coalesce(na > 1 OR nb > 1, false) THEN NULL ELSE pb END AS price_after,
  CASE WHEN coalesce(na > 1 OR nb > 1, false) THEN NULL ELSE sa END AS status_before,
  CASE WHEN coalesce(na > 1 OR nb > 1, false) THEN NULL ELSE sb END AS status_after,
  CASE WHEN coalesce(na > 1 OR nb > 1, false) THEN NULL ELSE ka END AS stock_before,
  CASE WHEN coalesce(na > 1 OR nb > 1, false) THEN NULL ELSE kb END AS stock_after
FROM j
"""

_PICK = _LATEST + """, pick AS (
  SELECT name FROM latest WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name COLLATE "C" LIMIT 1
)
"""

PRODUCT_DETAIL_SQL = _PICK + """
SELECT product_id, variant_id, size, price, coalesce(stock_count, 0) AS stock_count, status, category, height, width
FROM latest WHERE name = (SELECT name FROM pick)
"""

SIZE_OPTIONS_SQL = _PICK + """
SELECT DISTINCT upper(size[1:1]) || lower(size[2:]) AS size_option FROM history
WHERE name = (SELECT name FROM pick) AND price IS NOT NULL AND size IS NOT NULL
ORDER BY size_option COLLATE "C"
"""

VARIANT_SERIES_SQL = _PICK + """, pick_size AS (
  SELECT size FROM history WHERE name = (SELECT name FROM pick) AND size IS NOT NULL AND price IS NOT NULL
  GROUP BY size ORDER BY count(*) DESC, size COLLATE "C" LIMIT 1
)
SELECT snapshot_date, variant_id, size, price, coalesce(stock_count, 0) AS stock_count FROM history
WHERE name = (SELECT name FROM pick) AND size = upper((SELECT size FROM pick_size)) AND price IS NOT NULL
ORDER BY snapshot_date, variant_id COLLATE "C"
"""

RETURNING_VARIANTS_SQL = hist.HISTORY_CTES + """, unavail AS (
  SELECT * FROM history WHERE status IS NOT NULL AND NOT contains(lower(status), 'in stock')
), latest AS (SELECT * FROM unavail WHERE snapshot_date = (SELECT max(snapshot_date) FROM unavail)),
first_status AS (SELECT min(status COLLATE "C") AS s FROM latest WHERE status <> 'Out of stock')
SELECT variant_id, name, category, size, height, width, status FROM latest WHERE status = (SELECT s FROM first_status)
"""

REVENUE_ON_DAY_SQL = sl.SALES_CTES + """
SELECT category AS group_value, CAST(sum(units_sold) AS BIGINT) AS total_units,
  CAST(sum(revenue) AS DECIMAL(31,0)) AS total_revenue
FROM sales WHERE snapshot_date = (SELECT max(snapshot_date) FROM sales) GROUP BY category
"""


def _share_sql(by: str) -> str:
    return sl.SALES_CTES + f""", g AS (
  SELECT {by}, CAST(sum(units_sold) AS BIGINT) AS total_units, CAST(sum(revenue) AS DECIMAL(31,0)) AS total_revenue
  FROM sales GROUP BY {by}
)
SELECT {by}, total_units, total_revenue,
  CAST(total_revenue AS DOUBLE) / nullif(CAST((SELECT sum(total_revenue) FROM g) AS DOUBLE), 0) AS revenue_share,
  CAST(total_units AS DOUBLE) / nullif(CAST((SELECT sum(total_units) FROM g) AS DOUBLE), 0) AS units_share
FROM g
"""


REVENUE_SHARE_BY_CATEGORY_SQL = _share_sql("category")
REVENUE_SHARE_BY_SIZE_SQL = _share_sql("size")


def _levels_sql() -> str:
    parts = []
    for dim in sl.DIMENSIONS:
        parts.append(
            f"SELECT '{dim}' AS dimension, 'day' AS level, {dim} AS value, year(snapshot_date) AS year, "
            f"month(snapshot_date) AS month, day(snapshot_date) AS day, sum(units_sold) AS u, sum(revenue) AS r "
            f"FROM sales GROUP BY {dim}, snapshot_date"
        )
        parts.append(
            f"SELECT '{dim}', 'month', {dim}, year(snapshot_date), month(snapshot_date), NULL, sum(units_sold), "
            f"sum(revenue) FROM sales GROUP BY {dim}, year(snapshot_date), month(snapshot_date)"
        )
        parts.append(f"SELECT '{dim}', 'total', NULL, NULL, NULL, NULL, sum(units_sold), sum(revenue) FROM sales")
    body = "\nUNION ALL\n".join(parts)
    return sl.SALES_CTES + f""", levels AS (
{body}
)
SELECT dimension, level, value, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  CAST(day AS INTEGER) AS day, CAST(u AS BIGINT) AS total_units, CAST(r AS DECIMAL(31,0)) AS total_revenue
FROM levels
"""


REVENUE_ROLLUP_ALL_LEVELS_SQL = _levels_sql()

PRODUCT_URLS_SQL = bronze.BRONZE_CTES + (
    f"SELECT product_id, snapshot_date, '{DEFAULT_BASE_URL}' || link AS url FROM bronze_product"
)

EXPORT_DAILY_CSV_SQL = bronze.BRONZE_CTES + """, d AS (SELECT max(snapshot_date) AS d FROM bronze_product)
SELECT 'product' AS entity, (SELECT d FROM d) AS snapshot_date, count(*) AS rows FROM bronze_product WHERE snapshot_date = (SELECT d FROM d)
UNION ALL SELECT 'variant', (SELECT d FROM d), count(*) FROM bronze_variant WHERE snapshot_date = (SELECT d FROM d)
UNION ALL SELECT 'stock', (SELECT d FROM d), count(*) FROM bronze_stock WHERE snapshot_date = (SELECT d FROM d)
"""
