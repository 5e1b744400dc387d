"""Find licence texts by a positional index of their rare words.

Each template posts its words that are rarest in the whole corpus, with their
places: so many that a text without any of them can't match well enough. Wherever a
file has a posted word, the template is laid over it at that offset. It counts if its
key phrases stand at their places and enough of its words match. Each template is
looked up by its own words, so other notices in the file don't matter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from canopy.llm.common import have, read

# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Standard notices: label, text, and the phrases without which the text isn't that notice.
TEMPLATES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", ["permission is hereby granted free of charge"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", ["general public license version 3"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["general public license version 2"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", ["redistribution and use in source and binary forms"]),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4 0"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license v 2 0"]),
]
# Share of a template's word weight that must match.
MATCH = 0.7

# A-Z to lower case, other ASCII but letters and digits to spaces; bytes of other characters stay.
_FOLD = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def license_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Index:
    """Templates and phrases in the form that lookups need; as large as the templates."""

    templates: list[tuple[str, list[bytes], list[tuple[int, list[bytes]]]]] = field(default_factory=list)
    words: set[bytes] = field(default_factory=set)
    phrases: dict[bytes, list[tuple[list[bytes], str]]] = field(default_factory=lambda: defaultdict(list))

    @classmethod
    def of(cls, templates: list, phrases: dict[str, str]) -> Index:
        index = cls()
        for label, text, keys in templates:
            words, at = license_words(text), []
            for key in map(license_words, keys):
                places = [i for i in range(len(words)) if words[i : i + len(key)] == key]
                if not places:
                    raise ValueError(f"the template of {label} lacks its key phrase")
                at.append((places[0], key))
            index.words.update(words)
            index.templates.append((label, words, at))
        for phrase, label in phrases.items():
            words = license_words(phrase)
            index.phrases[words[0]].append((words, label))
        return index


def weigh(words: list[bytes], idf: dict[bytes, float]) -> list[float]:
    """Weight of each word of a template; words that every document has keep a trace of one."""
    return [idf.get(w, 0.0) + 1e-9 for w in words]


def rare_postings(index: Index, idf: dict[bytes, float]) -> dict[bytes, list[tuple[int, int]]]:
    """``(template, place)`` by word: of each template the rarest words, until the others together weigh less than a match."""
    postings = defaultdict(list)
    for t, (_, words, _) in enumerate(index.templates):
        weights = weigh(words, idf)
        left = sum(weights)
        least = MATCH * left * (1 - 1e-9)  # rounding must not spare a word
        for place in sorted(range(len(words)), key=lambda i: (-weights[i], i)):
            if left < least:
                break
            postings[words[place]].append((t, place))
            left -= weights[place]
    return dict(postings)


def find_templates(words: list[bytes], starts: set[tuple[int, int]], index: Index, idf: dict[bytes, float]) -> tuple[set[str], float]:
    """Labels of the templates that stand in a text at one of ``starts``, and the largest share of a template's weight that matches there."""
    labels, best = set(), 0.0
    for t, start in starts:
        label, wanted, keys = index.templates[t]
        if any(start + at < 0 or words[start + at : start + at + len(k)] != k for at, k in keys):
            continue
        weights = weigh(wanted, idf)
        same = sum(x for i, (w, x) in enumerate(zip(wanted, weights, strict=True)) if 0 <= start + i < len(words) and words[start + i] == w)
        score = min(1.0, same / sum(weights))
        if score >= MATCH:
            labels.add(label)
            best = max(best, score)
    return labels, best


def word_frequencies(docs: DataFrame, index: Index) -> dict[bytes, float]:
    """Inverse document frequency, over all of ``docs``, of each word of the templates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                found.update(index.words & set(license_words(text.as_py())))
                total += 1
        yield pa.RecordBatch.from_pydict({"word": [b"", *found], "n": [total, *found.values()]}, pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    rows = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(r["word"]): r["n"] for r in rows.collect()}  # a row per template word
    total = counts.pop(b"", 0)
    return {w: log((1 + total) / (1 + counts.get(w, 0))) for w in index.words}


def scan_licenses(docs: DataFrame, templates: list = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` without ``text``, with the licence findings of each.

    ``n_words`` counts words. ``n_base``, ``first_word`` and ``last_word`` are the
    number of places where one of ``phrases`` stands and the first and last of
    them. ``base_labels`` has the labels of those phrases, ``labels`` also those of
    the templates found; both are sorted and joined with commas. ``score`` is the
    best template's matching share by word weight, at least 0.5 if a phrase was
    found, else 0. A null text is an empty one. Rows are scanned one by one, so
    equal ones get equal findings. Existing columns with these names are replaced.
    """
    have(docs, "text")
    new = [("n_words", LongType()), ("n_base", LongType()), ("first_word", LongType()), ("last_word", LongType()),
           ("base_labels", StringType()), ("labels", StringType()), ("score", DoubleType())]
    docs = docs.drop(*[n for n, _ in new])
    index = Index.of(templates, phrases)
    idf = word_frequencies(docs, index)
    postings = rare_postings(index, idf)
    vocabulary = set(postings) | set(index.phrases)

    def find(text: str | None) -> tuple:
        words = license_words(text)
        places = defaultdict(list)
        if not vocabulary.isdisjoint(words):
            for i, word in enumerate(words):
                if word in vocabulary:
                    places[word].append(i)
        base = [(i, label) for first, own in index.phrases.items() for i in places.get(first, ()) for phrase, label in own if words[i : i + len(phrase)] == phrase]
        starts, base_labels = [i for i, _ in base], {label for _, label in base}
        laid = {(t, i - place) for word, own in places.items() for t, place in postings.get(word, ()) for i in own}
        labels, score = find_templates(words, laid, index, idf)
        join = lambda x: ",".join(sorted(x))
        return len(words), len(base), min(starts, default=None), max(starts, default=None), join(base_labels), join(base_labels | labels), max(score, 0.5 * bool(base))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            found = list(zip(*(find(t.as_py()) for t in batch["text"]), strict=True)) or [[]] * len(new)
            kept = [(n, batch[n]) for n in batch.schema.names if n != "text"]
            columns = [c for _, c in kept] + [pa.array(x, k) for x, k in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [n for n, _ in kept] + [n for n, _ in new])

    return docs.mapInArrow(scan, StructType([*[f for f in docs.schema if f.name != "text"], *[StructField(*n) for n in new]]))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence findings in every document."""
    return scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))
