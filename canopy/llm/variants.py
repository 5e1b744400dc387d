"""Groups spelling variants: words one edit apart, and the form each most likely stands for.

Two words within one edit share their first half or their last half. Spark deals
the vocabulary into groups by such shared ends; in each group the parts between
them are sorted, and every part is compared with the list in one scan. The scan
keeps one row of the edit matrix per letter of the last part it read. The next
part shares its first letters with that one, so their rows still hold, and as
soon as a row has no cell within one edit, all parts with those first letters are
skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import cut, have

# Latin letters up to U+00FF, in UTF-8, with A-Z lower-cased.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
# Words counted before they are passed on to Spark.
COUNTED_MAX = 500_000
# A group with more words than this is split by a further shared part.
GROUP_MAX = 64

# A row holds the cells of the edit matrix beside its diagonal: the distance from the
# letters read to the query's prefix that is one shorter, as long, and one longer.
# Distances over one count as 2.
FAR = (2, 2, 2)
START = (2, 0, 1)


def _next_row(row: tuple, before: bool, here: bool, after: bool) -> tuple:
    """The row after one more letter, given whether it equals the query's letters around the diagonal."""
    shorter = min(row[0] + (not before), row[1] + 1, 2)
    level = min(row[1] + (not here), row[2] + 1, shorter + 1, 2)
    return shorter, level, min(row[2] + (not after), level + 1, 2)


ROWS = {row: [_next_row(row, b, h, a) for a, h, b in product((False, True), repeat=3)] for row in product(range(3), repeat=3)}


def within_one_edit(query: str, parts: list[str], shared: list[int]) -> list[int]:
    """Places in the sorted list ``parts`` of strings at most one edit from ``query``.

    ``shared[i]`` is the number of first letters that ``parts[i]`` shares with the string before it.
    """
    letters = f"\0{query}\0\0\0"  # what letter i is compared with starts at i; no letter equals \0
    rows, found, at = [START], [], 0
    while at < len(parts):
        part = parts[at]
        del rows[shared[at] + 1 :]
        for i in range(len(rows) - 1, len(part)):
            c = part[i]
            row = ROWS[rows[i]][(c == letters[i]) + 2 * (c == letters[i + 1]) + 4 * (c == letters[i + 2])]
            if row == FAR:
                at = bisect_left(parts, part[:i] + chr(ord(c) + 1), at + 1)
                break
            rows.append(row)
        else:
            gap = len(query) - len(part)
            if -1 <= gap <= 1 and rows[-1][gap + 1] < 2:
                found.append(at)
            at += 1
    return found


def word_counts(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """``(word, n)``: how often each run of letters of that length or more occurs in all texts."""

    def table(counts: Counter) -> pa.RecordBatch:
        words = [w for w in map(bytes.decode, counts) if len(w) >= least_letters]
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([counts[w.encode()] for w in words], pa.int64())})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(LETTERS.findall((text.as_py() or "").encode().lower()))
                if len(counts) > COUNTED_MAX:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return docs.select("text").mapInArrow(scan, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _narrowed(rows: DataFrame) -> DataFrame:
    """Each word twice: once in the group that also shares the first half of the letters between the known ends, once with the last half.

    ``least`` is the length of the shorter word of a pair, so a word takes part as a
    shorter and as a longer one.
    """
    start, end = F.length("head"), F.length("tail")
    half = F.ceil((F.col("least") - start - end) / 2).cast("int")
    by_head = F.struct(F.substring("word", F.lit(1), start + half).alias("head"), "tail")
    by_tail = F.struct("head", F.expr("right(word, least - length(head) - int(ceil((least - length(head) - length(tail)) / 2)))").alias("tail"))
    return rows.select("word", "n", "least", F.explode(F.array(by_head, by_tail)).alias("ends")).select("word", "n", "least", "ends.*")


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group and word: the number of near words, and the most frequent of them."""
    for batch in batches:
        out = []
        for least, head, tail, members in zip(*(batch[c].to_pylist() for c in ("least", "head", "tail", "members")), strict=True):
            size = least - len(head) - len(tail)
            members = sorted((m["word"][len(head) : len(m["word"]) - len(tail)], -m["n"], m["word"]) for m in members)
            parts = [part for part, _, _ in members]
            shared = [0] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(parts, parts[1:])]
            near: dict[int, list[int]] = {}
            for i, part in enumerate(parts):
                if len(part) > size:
                    continue
                for j in within_one_edit(part, parts, shared):
                    # Pairs that also share the letters before the tail belong to the group of the longer head.
                    if len(parts[j]) > size and not (tail and parts[j].startswith(part)):
                        near.setdefault(i, []).append(j)
                        near.setdefault(j, []).append(i)
                    elif len(parts[j]) == size and j != i:
                        near.setdefault(i, []).append(j)
            for i, others in near.items():
                n, word = min(members[j][1:] for j in others)
                out.append((members[i][2], len(others), -n, word))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = {"word": pa.string(), "n_near": pa.int64(), "near_n": pa.int64(), "near": pa.string()}
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for each of the distinct ``words`` ``(word, n)`` with others one edit away.

    ``near`` is the most frequent of these, the smallest in code-point order among
    equals. A group too large for one scan is split by more shared letters, until at
    most one letter between its ends is open, which bounds its size by the alphabet.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("least"), F.lit("").alias("head"), F.lit("").alias("tail"))
    ends, open_letters, found = ["least", "head", "tail"], F.col("least") - F.length("head") - F.length("tail"), None
    while True:
        rows = cut(_narrowed(rows))
        large = cut(rows.groupBy(*ends).count().where((F.col("count") > GROUP_MAX) & (open_letters > 1)).select(*ends))
        groups = rows.join(large, ends, "left_anti").groupBy(*ends).agg(F.collect_list(F.struct("word", "n")).alias("members"))
        near = groups.where(F.size("members") > 1).mapInArrow(_near_in_groups, "word string, n_near long, near_n long, near string")
        found = near if found is None else found.unionByName(near)
        if large.isEmpty():
            best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
            return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))
        rows = rows.join(large, ends, "left_semi")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of each word that has a form: where its forms lead in the end. Every step doubles the way covered."""
    ways = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = ways.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved"))
        further = cut(further)
        ways = further.drop("moved")
        if further.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts of ``docs``.

    Words are runs of Latin letters with A-Z lower-cased, of ``least_letters`` or more
    and found ``least_count`` times or more. Two are near if one inserted, deleted or
    replaced letter makes them equal. A word's form is its most frequent near word, if
    that occurs at least ``ratio`` (over 1) times as often; its root is where its forms
    lead. Null and empty texts have no words, repeated rows count each time, and other
    columns are ignored.
    """
    have(docs, "text")
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could lead in a circle")
    words = cut(word_counts(docs, least_letters).where(F.col("n") >= least_count))
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    judged = cut(judged)
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
