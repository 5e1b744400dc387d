import random
import re
from collections import Counter

from canopy.llm import variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, letters=5, least=3, ratio=2):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= least and len(w) >= letters}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return out


def rows(df):
    got = [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_scan_of_a_sorted_list_finds_all_within_one_edit():
    rng = random.Random(4)
    parts = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(0, 6))) for _ in range(400)})
    shared = [0] + [next((i for i in range(min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b))) for a, b in zip(parts, parts[1:])]
    for query in ["", "a", "abca", "ccccc", "éab", *parts]:
        want = [i for i, p in enumerate(parts) if p == query or one_edit(p, query)]
        assert variants.within_one_edit(query, parts, shared) == want


def test_variants_against_all_pairs(spark, monkeypatch):
    rng = random.Random(7)
    words = ["".join(rng.choice("abEÉé") for _ in range(rng.randint(4, 8))) for _ in range(250)]
    words += ["prefixed" + "".join(rng.choice("xyz") for _ in range(rng.randint(3, 5))) for _ in range(200)]
    weights = [rng.choice([1, 2, 5, 20, 90]) for _ in words]
    texts = [rng.choice([" ", "-", "1"]).join(rng.choices(words, weights, k=60)) for _ in range(80)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    for most in (64, 4):  # the second splits groups
        monkeypatch.setattr(variants, "GROUP_MAX", most)
        assert rows(variants.spelling_variants(docs)) == plain(texts)


def test_forms_lead_to_the_last(spark):
    text = " ".join(["letter"] * 40 + ["lettar"] * 20 + ["lattar"] * 10 + ["lattor"] * 5 + ["Lettes"] * 20 + ["other"] * 3)
    got = {r.word: (r.form, r.root) for r in variants.spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got["lattor"] == ("lattar", "letter") and got["lattar"] == ("lettar", "letter")
    assert got["letter"] == (None, "letter") and got["other"] == (None, "other")


def test_odd_rows(spark):
    texts = [None, "", " \n1 2", "abcde abcde", "abcde", "x" * 100_000 + " ", "×÷×÷× " * 3, "ABCDEİabcde"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert rows(variants.spelling_variants(docs)) == plain(texts)
    assert variants.spelling_variants(docs.limit(0)).count() == 0
