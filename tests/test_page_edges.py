"""Page reading, probes and files at their edges. All pages and rows are made up for these tests."""

import datetime as dt
from stockroom.operators.components import connected_components
from stockroom.plans import daily
from stockroom.streaming import probes

CARD = '<div class="cell"><div class="card" data-item-price="1" data-item-category="Bears"><a href="/{n}"><img src="/{n}.png" alt="{name}"></a></div></div>'


def _page(spark, inside, after="", page_id=1):
    markup = f'<body><div id="grid">{inside}</div>{after}</body>'
    return spark.createDataFrame([(page_id, "2024/02/14 09:00:00", markup)], "page_id long, captured_at string, html string")


def test_eighty_attempts_count_as_eighty(spark):
    rows = [("v1", i, dt.datetime(2024, 2, 14, 15), None) for i in range(1, 81)]
    cart = spark.createDataFrame(rows + rows[:3], "variant_id string, attempt int, probed_at timestamp_ntz, html string")
    assert probes.resolve_state(probes.probe_state(cart)).first().attempts == 80


def test_positions_on_a_long_page(spark):
    pages = _page(spark, "".join(CARD.format(n=i, name=f"Toy {i}") for i in range(1001)), page_id=1)
    pages = pages.union(_page(spark, CARD.format(n=5000, name="Last Toy"), page_id=2))
    staged = daily.staged_products(pages, dt.datetime(2024, 2, 16, 9)).collect()
    assert sorted(r.position for r in staged) == list(range(1, 1003))
    assert max(staged, key=lambda r: r.position).name == "Last Toy"


def test_long_chain_in_few_rounds(spark, monkeypatch):
    rounds = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: rounds.append(1) or checkpoint(self, *a))
    edges = spark.createDataFrame([(i, i + 1) for i in range(1000)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1001)}
    assert len(rounds) <= 16
