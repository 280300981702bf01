"""A small hand-worked catalogue history, built directly as bronze rows.

Every name, id and number here is made up for the tests.  A number in the
layout is the stock count with status 'In Stock'; text is another status with
no count; '-' means not listed on that date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockroom import schemas

DATES = [dt.date(2023, 12, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 2)]

# name, size, category, price, per-date cells
LAYOUT = [
    ("Ash Bear", "SMALL", "Bears", "12.50", [10, 7, 20, 18]),
    ("Ash Bear", "LARGE", "Bears", "40.00", [5, 5, "Out of stock", "Out of stock"]),
    ("Bay Crab", "SMALL", "Sea", "20.00", ["More on the way", "More on the way", 999, 999]),
    ("Cove Eel", "ONE SIZE", "Sea", "30.00", ["-", "-", "-", 4]),
    ("Dune Fox", "SMALL", "Woodland", "25.00", [9, "-", 6, "Returning to stock next week"]),
    ("Elm Owl", None, "Woodland", None, ["none", "none", "none", "none"]),
    ("Fen Toad", "SMALL", "Woodland", "15.00", [8, "-", "-", "-"]),
]


def _rounded(price: str | None) -> Decimal | None:
    if price is None:
        return None
    return Decimal(price).quantize(Decimal("1"), rounding="ROUND_HALF_UP")


def bronze_frames(spark, dates=DATES):
    products, variants, stocks = [], [], []
    for i, (name, size, category, price, cells) in enumerate(LAYOUT):
        for d, cell in zip(DATES, cells):
            if d not in dates or cell == "-":
                continue
            ts = dt.datetime.combine(d, dt.time(16, 0))
            pid = f"p-{i}-{d}"
            products.append((pid, name, category, f"/p/{i}", f"/img/{i}.jpg", ts, i, d))
            if cell == "none":
                continue
            vid = f"v-{i}-{d}"
            status = "In Stock" if isinstance(cell, int) else cell
            variants.append(
                (vid, pid, name, size, Decimal(7), Decimal(4), _rounded(price), status, ts, size, f"${price} USD", d)
            )
            if isinstance(cell, int):
                stocks.append((f"s-{i}-{d}", vid, cell, d))
    return (
        spark.createDataFrame(products, schemas.BRONZE_PRODUCT),
        spark.createDataFrame(variants, schemas.BRONZE_VARIANT),
        spark.createDataFrame(stocks, schemas.BRONZE_STOCK),
    )
