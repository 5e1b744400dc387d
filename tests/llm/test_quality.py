import random
import re

from canopy.llm import quality


def plain(text):
    text = text or ""
    ws = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(ws[i : i + 3]) for i in range(len(ws) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_match_plain_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a a a", "a a a a a", "é\x0b# b\r\n\n x\n x\nx\n", "\u00a0 \u2003 😀 $"]
    texts += [rng.choice(" \n").join(rng.choice(["a", "b", "c", "#", "|x", "long"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "s", 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, kept int")
    rows = quality.judge(docs).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality.judge(docs.limit(0)).count() == 0


def test_common_lines_go_and_depleted_documents_fail(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = lambda i, n: " ".join(letters[i % 26] * 3 + letters[k % 26] + letters[k // 26] for k in range(n))
    menu = " ".join(f"menu{k}" for k in range(40))
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{own(i, 60 if i < 15 else 20)}", "hot") for i in range(20)]
    rows += [(100 + i, own(25, 70), "hot") for i in range(30)]  # exact copies count once
    rows += [(200 + i, f"{menu}\n{own(i, 20)}", None) for i in range(5)]  # too few documents to judge lines
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert [i for i, r in sorted(got.items()) if not r.kept] == [15, 16, 17, 18, 19]
    assert got[0].clean_text == rows[0][1] and got[3].clean_text == own(3, 60)


def test_common_lines_go_from_large_sources_too(spark):
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(55))
    rows = [(i, f"shared line\n{own(i)}" if i < 11 else f"rare line\n{own(i)}" if i < 21 else own(i), "large") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.clean_text for r in quality.judge(docs).collect()}
    assert got == {i: own(i) if 0 < i < 11 else text for i, text, _ in rows}
