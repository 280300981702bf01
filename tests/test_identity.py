"""Name-link components against a plain union-find over the same made-up rows."""

import random

from stockroom.operators.identity import product_identity_links


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    return find


def test_components(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        name = rng.choice([f"n{j}" for j in range(60)] + [None])
        link = rng.choice([f"/l{j:03d}" for j in range(80)] + [None])
        rows.append((name, link))
    rows.append(("lonely", None))
    df = spark.createDataFrame(rows, "name string, link string")
    got = {r["name"]: (r["identity"], r["links"], r["names"]) for r in product_identity_links(df).collect()}

    pairs = [(("n", n), ("l", l)) for n, l in rows if n is not None and l is not None]
    find = _union_find(pairs)
    names = {n for n, _ in rows if n is not None}
    links = {l for n, l in rows if n is not None and l is not None}
    expected = {}
    for n in names:
        root = find(("n", n))
        comp_links = sorted(l for l in links if find(("l", l)) == root)
        comp_names = [m for m in names if find(("n", m)) == root]
        expected[n] = (comp_links[0] if comp_links else None, len(comp_links), len(comp_names))
    assert got == expected
