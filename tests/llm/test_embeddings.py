import numpy as np

from canopy.llm import embeddings


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)  # so that common filters are compared in blocks
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 32))
    vectors = [c + rng.standard_normal(32) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.25, 0.3)]
    vectors += [centres[0] + rng.standard_normal(32) * 0.15 for _ in range(150)]
    vectors = np.array(vectors, np.float32)
    labels = [i % 7 % 2 for i in range(len(vectors))]
    odd = [(9001, None, 0), (9002, [0.0] * 32, 0), (9003, [float("nan")] * 32, 0), (9004, [1.0, None], 0), (9005, vectors[0].tolist(), None), (9006, [1.0], 0), (9007, [], 0), (9008, [3.0], 0)]
    rows = spark.createDataFrame([(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))] + odd, "vec_id long, embedding array<float>, label int")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == labels)
    root = np.arange(len(vectors))
    for _ in root:
        root = np.where(close, root, 10**9).min(axis=1)
    np.fill_diagonal(close, False)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(rows).collect()}
    assert {i: got.pop(i) for i, _, _ in odd} == {i: (0, i) for i, _, _ in odd} | {9006: (1, 9006), 9008: (1, 9006)}
    links = np.array([got[i][0] for i in range(len(vectors))])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.98 * close.sum()
    found = np.array([got[i][1] for i in range(len(vectors))])
    joined = found[:, None] == found
    assert joined[close].mean() > 0.99 and not joined[root[:, None] != root].any()
    assert embeddings.near_duplicates(rows.limit(0)).count() == 0


def test_every_vector_has_its_nearest_filters():
    rng = np.random.default_rng(3)
    for dims in (1, 2, 32, 64):
        first, second = embeddings._codes(dims)
        for vector in rng.standard_normal((500, dims)):
            unit, half = vector / np.linalg.norm(vector), dims - dims // 2
            sums = (first @ unit[:half])[:, None] + second[:, : dims // 2] @ unit[half:]
            found = embeddings.filters_of(vector)
            assert len(found) >= embeddings.NEAREST and sums.ravel()[found].max() == sums.max()
