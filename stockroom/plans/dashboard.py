"""The data of every dashboard page, as tables with display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.status import OUT_OF_STOCK_EXACT
from stockroom.operators import availability as av
from stockroom.operators import reports
from stockroom.operators import sales as sl
from stockroom.operators.history import latest_snapshot
from stockroom.sources.store import Warehouse

LABELS = {
    "name": "Name", "size": "Size", "price": "Price", "category": "Category", "status": "Stock Status", "stock_count": "Stock Count",
    "height": "Height", "width": "Width", "snapshot_date": "Date", "total_revenue": "Revenue", "total_units": "Units Sold",
}


def dashboard_reports(history: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    """The eight reports of the dashboard, with columns chosen, ordered and labelled for display."""
    def shown(rows: DataFrame, *columns: str, **labels: str) -> DataFrame:
        return reports.project_columns(rows, {c: labels.get(c, LABELS[c]) for c in columns})

    in_dollars = {"price": "Price (USD)"}
    priced = history.where("name is not null and size is not null and price is not null")
    returning = latest_snapshot(av.unavailable(history)).where(F.col("status") != OUT_OF_STOCK_EXACT)
    return {
        "catalog": shown(reports.catalog_search(history), "name", "size", "price", "stock_count", "status", "category", "height", "width", **in_dollars),
        "tracker": shown(reports.fill_stock_count(priced), "name", "size", "snapshot_date", "stock_count", "price", **in_dollars),
        "returning": shown(returning, "name", "category", "size", "height", "width", "status"),
        "restocked": shown(av.restocked(history), "name", "size", "price", "category"),
        "new_in": shown(av.new_arrivals(history), "name", "size", "price", "category"),
        "sold_out": shown(av.sold_out(history), "name", "category", "size", "price"),
        "categories": shown(sl.revenue_share(sales, "category"), "category", "total_revenue", "total_units"),
        "sizes": shown(sl.revenue_share(sales, "size"), "size", "total_revenue", "total_units"),
    }


def publish_dashboard(history: DataFrame, sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace every report's table, ``dashboard_<report>``, and list its columns with their filled values."""
    listed = []
    for report, rows in dashboard_reports(history, sales).items():
        written = warehouse.replace(f"dashboard_{report}", rows)
        counts = written.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{c}`")) for c in written.columns]).first()
        listed += [(report, place, label, counts[0], counts[place]) for place, label in enumerate(written.columns, 1)]
    return history.sparkSession.createDataFrame(listed, "report string, column_no int, label string, rows bigint, filled bigint")
