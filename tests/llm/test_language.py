import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from canopy.llm import language


def plain_model(words):
    """Interpolated Kneser-Ney by its recursion, from a Counter of words."""
    order, top = language.ORDER, Counter()
    for word, n in words.items():
        word = f"<{word}>"
        for i in range(1, len(word)):
            top[word[max(0, i - order + 1) : i + 1]] += n
    before = defaultdict(set)
    for gram in top:
        for k in range(1, len(gram)):
            before[gram[k:]].add(gram[k - 1])
    counts = dict(top) | {g: len(b) for g, b in before.items()}
    discount = {}
    for k in range(1, order + 1):
        seen = Counter(n for g, n in counts.items() if len(g) == k)
        discount[k] = seen[1] / (seen[1] + 2 * seen[2]) if seen[1] and seen[2] else 0.5
    letters = sum(len(g) == 1 for g in counts)

    def p(context, c):
        after = {g: n for g, n in counts.items() if len(g) == len(context) + 1 and g[:-1] == context}
        lower = p(context[1:], c) if context else 1 / (letters + 1)
        if not after:
            return lower
        d, total = discount[len(context) + 1], sum(after.values())
        return max(after.get(context + c, 0) - d, 0) / total + d * len(after) / total * lower

    return lambda word: -sum(math.log(p(f"<{word}>"[max(0, i - order + 1) : i], f"<{word}>"[i])) for i in range(1, len(word) + 2))


def test_models_follow_the_recursion(spark):
    rng = random.Random(3)
    words = Counter("".join(rng.choice("aabcé") for _ in range(rng.randint(1, 7))) for _ in range(300))
    texts = spark.createDataFrame([("xx", " ".join(words.elements()))], "language string, text string")
    counts = language.gram_counts(texts).collect()
    assert len(counts) == len({r.gram for r in counts})
    model = language._estimate([r.gram for r in counts], np.array([r.n for r in counts]))
    asked = [*list(words)[:40], "zz", "abzab", "a", "ccccccccc"]
    want = plain_model(words)
    got = language.Identifier({"xx": model}, {}).surprises(asked)[:, 0]
    assert np.allclose(got, [want(w) for w in asked], rtol=1e-4)


def test_held_out_accuracy(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text").where("lang is not null and length(text) > 40")
    row = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score"), F.avg(F.col("usual").cast("int"))).first()
    assert row[0] > 0.98 and row[1] > 0.95 and row[2] > 0.95


def test_every_text_teaches_and_calibrates(spark):
    rng = random.Random(5)
    texts = [(language, " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(6))) for language, letters in (("xx", "abcd"), ("yy", "cdef")) for _ in range(60)]
    rows = spark.createDataFrame(texts, "language string, text string")
    identifier = language.learn(rows)
    counts = language.gram_counts(rows).groupBy("language").count().collect()
    assert {k: len(m.hashes) - 1 for k, m in identifier.models.items()} == {r.language: r["count"] for r in counts}
    half = rows.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
    rates = defaultdict(list)
    for i in (0, 1):
        other = language.Identifier(language._models(language.gram_counts(half.where(F.col("half") != i))), {})
        for r in half.where(F.col("half") == i).collect():
            nats = other.surprises(r.text.split())[:, list(other.models).index(r.language)].sum()
            rates[r.language].append((nats, len(r.text) + 1))
    for name, pairs in rates.items():
        mean = sum(n for n, _ in pairs) / sum(s for _, s in pairs)
        spread = math.sqrt(sum((n / s - mean) ** 2 * s for n, s in pairs) / len(pairs))
        assert len(pairs) == 60 and np.allclose(identifier.usual[name], (mean, spread), rtol=1e-4)


def test_words_measured_for_one_task_are_known_to_the_next(spark, monkeypatch):
    texts = spark.createDataFrame([("xx", "abba baab"), ("yy", "dede eded")] * 4, "language string, text string")
    shared = language.Identifier(language._models(language.gram_counts(texts)), {})
    asked, surprises = [], language.Identifier.surprises
    monkeypatch.setattr(language.Identifier, "surprises", lambda self, words: asked.extend(words) or surprises(self, words))
    found = [list(language._meter(shared).measured(iter(part))) for part in (["Abba dede", None, "abba"], ["", "dede abba abba"], ["1"])]
    assert sorted(asked) == ["abba", "dede"]
    cost = dict(zip(["abba", "dede"], surprises(shared, ["abba", "dede"]), strict=True))
    (both, none, one), (empty, thrice), (digit,) = found
    assert none == empty == digit == (0, None) and (both[0], one[0], thrice[0]) == (10, 5, 15)
    assert np.allclose(both[1], cost["abba"] + cost["dede"]) and np.allclose(one[1], cost["abba"]) and np.allclose(thrice[1], 2 * cost["abba"] + cost["dede"])


def test_words_are_runs_of_letters_and_marks():
    rng = random.Random(8)
    for top in (0x80, 0x600, 0x3000, 0xD7FF, 0x1F000) * 40:
        text = "".join(chr(rng.randrange(top)) for _ in range(300)).encode("utf-8", "ignore").decode()
        assert language.find_words(text) == language.WORD.findall(text.lower())


def test_odd_rows(spark):
    rows = [("en", "the cat and the dog"), ("en", "the other thing"), (None, "zzz"), ("de", None), ("de", "der Hund und die Katze"), ("de", "")]
    identifier = language.learn(spark.createDataFrame(rows * 3, "language string, text string"))
    assert list(identifier.models) == ["de", "en"]
    asked = [(1, "Thing"), (2, None), (3, " 12 ½ ²"), (3, "katze"), (None, "und" * 50_000), (5, "漢字")]
    docs = spark.createDataFrame([(*r, 0) for r in asked], "doc_id long, text string, score int")
    got = [(r.doc_id, r.language) for r in language.identify(docs, identifier, ["doc_id"]).collect()]
    assert got[:5] == [(1, "en"), (2, None), (3, None), (3, "de"), (None, "de")] and got[5][1]
    assert language.identify(docs.limit(0), identifier, ["doc_id"]).count() == 0
    nothing = language.learn(docs.select(F.lit("en").alias("language"), "text").limit(0))
    assert {r.language for r in language.identify(docs, nothing, ["doc_id"]).collect()} == {None}
