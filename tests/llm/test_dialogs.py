import random
from hashlib import sha256

from canopy.llm import dialogs


def plain(talks):
    """Nodes by definition: talks maps each conversation's ID to its turns."""
    nodes = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    kids = {p: [q for q in nodes if len(q) == len(p) + 1 and q[:-1] == p] for p in nodes}
    out = set()
    for p, members in nodes.items():
        below = [q for q in nodes if q[: len(p)] == p]
        saved = sum((len(nodes[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        ends = ",".join(map(str, sorted(c for c in members if len(talks[c]) == len(p))))
        parent = min(nodes[p[:-1]]) if p else None
        leaves = sum(not kids[q] for q in below)
        out.add((min(members), len(p), parent, len(members), len(kids[p]), leaves, saved, sha256(ends.encode()).hexdigest()))
    return out


def test_tree_by_definition(spark, monkeypatch):
    rng = random.Random(2)
    # Made-up turns; few different ones, so that conversations share beginnings.
    turns = [(r, " ".join(rng.choices("abc", k=rng.randint(0, 4)))) for r in ("user", "assistant") for _ in range(3)]
    talks = {c: rng.choices(turns, k=rng.choice([0, 1, 2, 3, 4, 6])) for c in rng.sample(range(9000), 150)}
    talks |= {c: turns[:5] + rng.choices(turns, k=2) for c in range(9000, 9040)}
    talks |= {c: turns[:4] for c in range(9100, 9150)}
    rows = [(c, i, *t) for c, ts in talks.items() for i, t in enumerate(ts)]
    rng.shuffle(rows)
    rows = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    for most, ranges in ((5000, 4096), (7, 16), (1, 16)):
        monkeypatch.setattr(dialogs, "CONTAINER_MAX", most)
        monkeypatch.setattr(dialogs, "ID_RANGE", ranges)
        got = [tuple(r) for r in dialogs.beginnings(rows, ids).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(talks)


def test_odd_rows(spark):
    rows = [(1, None, None, "b", 0), (1, 0, "user", None, 0), (2, 5, "", "b", 1), (3, 1, "", "b", 0), (3, 1, "", "b", 0), (None, 1, "x", "y", 0)]
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    want = plain({1: [("", "b"), ("user", "")], 2: [("", "b")], 3: [("", "b"), ("", "b")]})
    assert {tuple(r) for r in dialogs.beginnings(docs).collect()} == want
    assert dialogs.beginnings(docs.limit(0)).count() == 0
