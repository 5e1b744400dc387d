import hashlib
import random
from collections import Counter

from canopy.llm.passages import remove_passages


def plain(texts, length):
    """Mark every byte of every string of this length that starts at two places."""
    texts = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        yield len(t), sum(gone), bytes([0, *gone]).count(b"\0\1"), hashlib.sha256(kept).hexdigest()


def test_against_all_strings(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [word(rng.choice([380, 399, 400, 401, 450, 900, 1500])) for _ in range(12)]
    texts = [None, "", "x" * 399, "y" * 1200, "ab" * 300, "ab" * 250]
    for _ in range(80):
        parts = [word(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            parts += [passage[rng.randrange(200) * rng.randrange(2) :], word(rng.choice([0, 0, 1, 30, 500]))]
        texts.append("".join(parts))
    texts += [texts[-1], texts[-2][:600] + "q" + texts[-2][601:]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(len(texts) - 1, texts[-1], 0)], "doc_id long, text string, doc int")
    got = {r.doc_id: tuple(r)[1:] for r in remove_passages(docs).collect()}
    assert got == dict(enumerate([*plain([*texts, texts[-1]], 400)][:-1]))
    assert remove_passages(docs).count() == len(texts) + 1
    assert remove_passages(docs.limit(0)).count() == 0
