import random

from canopy.llm.lines import without_repeated_lines


def plain(docs, least):
    seen, out = set(), {}
    for doc, text in sorted(docs.items()):
        lines = [x for x in text.split("\n") if x.strip()]
        runs = [tuple(lines[i : i + least]) for i in range(len(lines) - least + 1)]
        gone = set()
        for i, run in enumerate(runs):
            gone |= set(range(i, i + least)) if run in seen else set()
            seen.add(run)
        out[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text
    return out


def test_against_a_scan_in_order(spark):
    rng = random.Random(5)
    docs = {i: "\n".join(rng.choice("abcdefgh") * rng.choice([0, 1, 1, 1]) for _ in range(rng.randrange(12))) for i in range(60)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for least in (1, 2, 3, 5):
        assert {r.doc_id: r.text for r in without_repeated_lines(rows, least).collect()} == plain(docs, least)


def test_odd_rows(spark):
    rows = [(1, None, 0), (None, "x\ny", 0), (2, "x\ny\n\nz", 0), (3, "", 0), (4, "q\nr", 0), (4, "q\nr", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int")
    got = [(r.doc_id, r.text, r.n_removed) for r in without_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, None, 0), (None, "x\ny", 0), (2, "z", 2), (3, "", 0), (4, "q\nr", 0), (4, "q\nr", 0)], key=str)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_long_lines_count_alone(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short = line("a", 50), line("b", 49)
    docs = {1: f"{long}\nx\n{short}", 2: long, 3: f"y\n{long}\nz", 4: f"{short}\nq", 5: f"{line('c', 60)}\nr\n{line('c', 60)}"}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(rows).collect()}
    assert got == {1: (docs[1], 0), 2: ("", 1), 3: ("y\nz", 1), 4: (docs[4], 0), 5: (f"{line('c', 60)}\nr", 1)}


def test_runs_of_any_length_go_whole(spark):
    rng = random.Random(8)
    docs = {i: [rng.choice("abcdef") for _ in range(rng.randrange(20))] for i in range(40)}
    whole = [(i, at) for i in docs for at in range(len(docs[i]))]
    gone = {i: set() for i in docs}
    for n, (i, at) in enumerate(whole):
        for j, first in whole[:n]:
            size = 0
            while docs[i][at + size : at + size + 1] == docs[j][first + size : first + size + 1] != []:
                size += 1
            gone[i] |= set(range(at, at + size)) if size > 1 else set()
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in docs.items()], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_repeated_lines(rows).collect()} == {i: len(x) for i, x in gone.items()}
