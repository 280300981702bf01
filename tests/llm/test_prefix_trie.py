"""The prefix tree against a plain one. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from stockroom.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        path = tuple(t[2:] for t in sorted(turns))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = {n: sum(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in members}
    out = []
    for n, found in members.items():
        below = [m for m in members if m[: len(n)] == n]
        out.append((min(found), len(n), min(members[n[:-1]]) if n else None, len(found), children[n], sum(not children[m] for m in below),
                    sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                    hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_a_plain_tree(spark):
    rng = random.Random(2)
    said = ["hello", "", None, "naïve 漢字", "why?"]
    rows = []
    for c in range(60):
        for t in range(rng.choice([1, 3, 8, 9, 16, 20])):
            rows.append((c, t, ("user", "assistant")[t % 2], said[0] if t < rng.choice([2, 9, 18]) else rng.choice(said), "x"))
    rows += [(100 + c, t, "user", "hello", "x") for c in range(3) for t in range(40)]  # equal long conversations
    rows += [(7, None, None, "before all others", "x"), (None, 0, "user", "no conversation", "x"), rows[0], rows[-4]]
    made = spark.createDataFrame(rows, SCHEMA)
    nodes = prefix_trie.prefix_trie(prefix_trie.numbered_turns(made), made.select("conv_id")).collect()
    assert sorted(map(tuple, nodes), key=str) == plain(rows)


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(4,), (3,), (None,)], "conv_id long")
    none = prefix_trie.numbered_turns(spark.createDataFrame([], SCHEMA))
    root = prefix_trie.prefix_trie(none, ids).collect()
    assert [tuple(r) for r in root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    assert prefix_trie.prefix_trie(none, ids.where("false")).count() == 0
