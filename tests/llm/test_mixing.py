import pytest

from canopy.llm.mixing import mix, mixed_documents, word_targets


def shares(sizes, weights):
    """Fill up by weight, again and again, whatever is above three times its source's size."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, dict(weight)
    while True:
        rate = (sum(sizes.values()) - sum(full.values())) / (sum(left.values()) or 1)
        over = [s for s in left if rate * left[s] > 3 * sizes[s]]
        if not over:
            return full | {s: rate * w for s, w in left.items()}
        for s in over:
            full[s] = 3.0 * sizes[s]
            left.pop(s)


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 10, "c": 1000, None: 4}, {"a": 0, "b": 7}, {"a": 5}, {"B": 900, "a": 900, "é": 1, "z": 2, "zz": 3, None: 0}, {"a": 0, "b": 0},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in word_targets(rows).collect()}
    assert got == pytest.approx(shares(sizes, (1, 2, 3)))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 17 + 1), ["a", "b", "c", None][i % 4 if i < 800 else 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs).collect()
    assert len(got) == len(rows)
    taken = {}
    for r in got:
        assert r.size == r.doc_id % 17 + 1 and 0 <= r.times <= 3
        taken.setdefault(r.source, [r.target, 0])[1] += r.times * r.size
    assert all(abs(target - words) <= 9 for target, words in taken.values())
    assert sorted(got, key=str) == sorted(mix(docs.repartition(7)).collect(), key=str)
    assert mixed_documents(docs).count() == sum(r.times for r in got)


def test_odd_rows(spark):
    rows = [(1, None, None, 9), (None, "a b", "x", 9), (1, "", "x", 9), (2, "a b", "x", 9), (2, "a b", "x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int")
    assert sorted(r.size for r in mix(docs).collect()) == [0, 0, 2, 2, 2]
    assert mixed_documents(docs).columns == docs.columns
    assert mix(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0
