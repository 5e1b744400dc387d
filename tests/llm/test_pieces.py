import os
import random

import sentencepiece

from canopy.llm import pieces
from canopy.llm.pieces import SHORT, Pieces, decode, encode, segment, segment_short

TEXTS = [None, "", " ", "a", "The greenhouse  is   warm.\n\tGreenhouses are warmer ", "▁a ▁", "é 温室 😀\x00<s>", "x" * 5000, " " * 300 + "y", "antidisestablishmentarianism " * 40]


def rows(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("aeinrst  \n'") for _ in range(rng.randrange(200))) for _ in range(100)]
    return spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, decoded int"), texts


def test_without_dropout_pieces_are_the_models_own(spark):
    docs, texts = rows(spark)
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.text: r.pieces for r in encode(docs, dropout=0).collect()}
    assert all(got[t] == (None if t is None else own.encode(t)) for t in texts if "▁" not in (t or ""))


def test_every_segmentation_decodes_to_the_text(spark):
    docs, _ = rows(spark)
    seen = []
    for dropout, seed in ((0, 1), (0.1, 1), (0.1, 1), (0.1, 2), (1, 1)):
        got = decode(encode(docs, dropout, seed)).orderBy("doc_id").collect()
        assert all(r.decoded == r.text for r in got)
        seen.append([r.pieces for r in got])
    assert seen[1] == seen[2] and seen[1] != seen[3] and seen[0] != seen[1]
    count = lambda lists: sum(len(x or []) for x in lists)
    assert count(seen[0]) < count(seen[1]) < count(seen[4])
    assert decode(encode(docs.limit(0))).count() == 0
    assert {r.decoded for r in decode(encode(docs.where("text = ''"))).collect()} == {""}


def test_words_together_or_alone():
    model, rng = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), random.Random(6)
    words = [" " * rng.randrange(3) + "".join(rng.choice("etaoin shr\n.é") for _ in range(rng.randrange(1, SHORT - 2))) for _ in range(500)] + ["a😀\U0001fae8"]
    for dropout in (0, 0.3):
        ids, sizes = segment_short(words, model, dropout, 9)
        assert sizes[-1] == -1 and min(sizes[:-1]) > 0
        assert ids.tolist() == [i for w in words[:-1] for i in segment(w, model, dropout, 9)]


def test_large_vocabularies_are_worked_out_once(monkeypatch):
    model, rng = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), random.Random(7)
    words = [" " + "".join(rng.choices("etaoinshr", k=8)) for _ in range(300_000)]
    parts, merge_all, asked = [words[i::6] for i in range(6)], pieces.merge_all, []
    monkeypatch.setattr(pieces, "merge_all", lambda words, *rest: asked.extend(words) or merge_all(words, *rest))
    first = [segment_short(part, model)[0].tolist() for part in parts]
    assert len(asked) <= len(set(words))
    asked.clear()
    assert [segment_short(part, model)[0].tolist() for part in parts] == first and not asked


def test_pieces_vary_by_place_document_and_pass(spark):
    docs = spark.createDataFrame([(i, k, " ".join(["greenhouses"] * 300)) for i in range(5) for k in (1, 2)], "doc_id long, pass int, text string")
    model = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = [r.pieces for r in encode(docs, by=["doc_id", "pass"]).collect()]
    assert len(set(map(tuple, got))) == len(got)
    for ids in got:
        starts = [i for i, x in enumerate(ids) if model.texts[x].startswith(b" ")] + [len(ids)]
        assert len(starts) == 301 and len({tuple(ids[a:b]) for a, b in zip(starts, starts[1:])}) > 4
    assert len({tuple(r.pieces) for r in encode(docs).collect()}) == 5
