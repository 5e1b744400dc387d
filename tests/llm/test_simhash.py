import itertools
import random

import xxhash

from canopy.llm import simhash
from canopy.llm.components import components


def grouped(pairs, values):
    parent = {v: v for v in values}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {v: top(v) for v in values}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = range(300)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(120)] + [(5, i) for i in range(200, 240)]
    pairs += [(i, i + 1) for i in range(100, 160)] + [(7, 7)]
    got = components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    want = grouped(pairs, nodes)
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert sorted((r.node, r.root) for r in got) == sorted((v, want[v]) for v in linked)


def test_close_links_join_what_all_pairs_join(spark, monkeypatch):
    rng = random.Random(1)
    values = set()
    for _ in range(20):
        start = rng.getrandbits(64)
        for _ in range(30):
            bits = start
            for _ in range(rng.randint(0, 4)):
                bits ^= 1 << rng.randrange(64)
            values.add(bits)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(v),) for v in values], "bits long")
    want = grouped([p for p in itertools.combinations(values, 2) if (p[0] ^ p[1]).bit_count() <= 2], values)
    groups = {frozenset(v for v in values if want[v] == r) for r in want.values()}
    for most in (4096, 20):  # the second splits large buckets
        monkeypatch.setattr(simhash, "BUCKET_MAX", most)
        found = {}
        for r in components(simhash.close_links(rows, 2), "a", "b").collect():
            found.setdefault(r.root, set()).add(r.node % (1 << 64))
        assert {frozenset(g) for g in found.values()} == {g for g in groups if len(g) > 1}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("One two\tthree four", "a b", "É É É É x", "w " * 3000 + "z"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_groups_and_odd_rows(spark):
    rows = [(3, "a b c d e"), (1, "A b  c d e"), (2, "other words entirely here"), (5, None), (4, ""), (None, " "), (2, "other words entirely here")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, bits int")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, 4), (1, 1), (2, 2), (2, 2), (3, 1), (4, 4), (5, 4)]
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2, 2, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
