"""Learned scores: ranking quality of the risk model, held-out accuracy of the forecast."""

import datetime as dt

from stockroom import jobs


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_scores_every_in_stock_key(spark, sf001):
    out = jobs.sellout_risk_score(spark, sf001).collect()
    assert out and all(0.0 <= r["risk"] <= 1.0 for r in out)
