"""Language identification by character models of words.

Each language has an interpolated Kneser-Ney model of the characters in its words.
Spark counts the words of all labelled texts and their character sequences; the
model keeps each sequence as a hash in a sorted array beside its probability. A
text belongs to the language whose model needs the fewest nats per character.
Texts that even that model finds far more surprising than labelled ones of its
language are marked as unknown.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import cut, have, read

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _plain(kind: str) -> str:
    """The characters of a Unicode property up to U+FFFF, as the inside of a character class."""
    runs = regex.findall(rf"[{kind}]+", "".join(map(chr, range(0x10000))))
    return "".join(f"\\u{ord(r[0]):04x}-\\u{ord(r[-1]):04x}" for r in runs)


# The same for texts without characters beyond U+FFFF, which the standard module searches in less time.
PLAIN_WORD = re.compile(rf"[{_plain(r'\p{L}')}][{_plain(r'\p{L}\p{M}')}]*")
# Marks around a word; neither is a letter.
START, END = "<", ">"
# Characters of the longest sequence counted.
ORDER = 5
# Sequences that all models together keep at most, which bounds what each task receives to
# 16 bytes each. Beyond it, the rarest of the longest go, and shorter ones stand in for them.
MODEL_MAX = 4_000_000
# How far scores may be trusted: the factors tried on differences in nats.
TRUSTS = 2.0 ** -np.arange(12)
# Words counted at a time, and words whose scores a worker remembers.
WORDS_MAX, REMEMBERED = 300_000, 600_000
# Texts whose words are looked up together.
TEXTS_AT_ONCE = 500
# Standard deviations above a language's usual surprise at which a text counts as unknown.
UNKNOWN_FROM = 8.0


def _mixed(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 63, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


# A sequence's hash is the sum of its characters' code points times these odd numbers, from the last character on.
FACTORS = _mixed(7, ORDER)


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For lengths 1 to ``ORDER``, the hash of the sequence that ends at each of ``codes``.

    Positions with fewer characters before them hold nonsense.
    """
    out = [(codes + np.uint64(1)) * FACTORS[0]]
    for back in range(1, ORDER):
        earlier = np.zeros_like(codes)
        earlier[back:] = codes[:-back] + np.uint64(1)
        out.append(out[-1] + earlier * FACTORS[back])
    return out


def find_words(text: str) -> list[str]:
    """The lower-cased words of a text, in order."""
    text = text.lower()
    plain = text.isascii() or len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
    return (PLAIN_WORD if plain else WORD).findall(text)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


@dataclass
class Model:
    """One language: per sequence its hash, log probability after its beginning, and log weight that it leaves to shorter ones."""

    hashes: np.ndarray
    log_p: np.ndarray
    log_rest: np.ndarray
    log_unseen: float

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1. Hashes in order are found faster."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def surprise(self, hashes: list[tuple[np.ndarray, np.ndarray]], room: np.ndarray) -> np.ndarray:
        """Nats that each character costs, given those before it; ``room`` is its place in its word.

        ``hashes`` has, per length, the different hashes in order and the place of each character's among them.
        """
        log_p, before = np.full(len(room), self.log_unseen, np.float32), None
        for size, (different, which) in enumerate(hashes, 1):
            at = self.place(different)[which]
            at[room < size - 1] = -1
            if before is not None:
                # The sequence before this character leaves part of its weight to shorter ones.
                context = np.concatenate([[-1], before[:-1]])
                log_p += np.where((context >= 0) & (room >= size - 1), self.log_rest[context], 0)
            log_p = np.where(at >= 0, self.log_p[at], log_p)
            before = at
        return -log_p


def _estimate(grams: list[str], counts: np.ndarray) -> Model:
    """Interpolated Kneser-Ney probabilities of all ``grams``; each one's beginning and end must be among them."""
    # A word's start is never guessed, but others are guessed after it.
    grams, counts = [*grams, START], np.append(counts, 0).astype(float)
    size = np.array([len(g) for g in grams])
    joined, ends = _codes("".join(grams)), np.cumsum(size) - 1
    parts = _hashes(joined)
    hashes = np.choose(size - 1, [h[ends] for h in parts])
    order = np.argsort(hashes)
    model = Model(hashes[order], np.zeros(len(order), np.float32), np.zeros(len(order), np.float32), 0.0)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    for n in range(1, size.max() + 1):
        here = np.flatnonzero(size == n)
        count = counts[here]
        ones, twos = (count == 1).sum(), (count == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        context = model.place(parts[n - 2][ends[here] - 1]) if n > 1 else np.zeros(len(here), np.int64)
        total = np.bincount(context, count, len(order))
        rest = discount * np.bincount(context, count > 0, len(order)) / np.maximum(total, 1)
        if n == 1:
            model.log_unseen = float(np.log(rest[0] / len(here)))
            lower = np.exp(model.log_unseen)
        else:
            model.log_rest[total > 0] = np.log(rest[total > 0])
            lower = np.exp(model.log_p[model.place(parts[n - 2][ends[here]])]) * rest[context]
        model.log_p[place[here]] = np.log(np.maximum(count - discount, 0) / total[context] + lower)
    return model


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(language, half, word, n)`` over all of ``texts`` ``(language, half, text)``."""

    def table(counts: dict[tuple[str, int], Counter]) -> pa.RecordBatch:
        rows = [(*key, word, n) for key, words in counts.items() for word, n in words.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.string(), pa.int32(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["language", "half", "word", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], Counter] = {}
        for batch in batches:
            for *key, text in zip(batch["language"].to_pylist(), batch["half"].to_pylist(), batch["text"], strict=True):
                counts.setdefault(tuple(key), Counter()).update(find_words(text.as_py()))
                if sum(map(len, counts.values())) > WORDS_MAX:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return texts.mapInArrow(scan, "language string, half int, word string, n long").groupBy("language", "half", "word").agg(F.sum("n").alias("n"))


def gram_counts(texts: DataFrame) -> DataFrame:
    """The counts from which the models of ``texts`` ``(language, text)`` are estimated: ``(language, gram, n)``."""
    return _gram_counts(_word_counts(texts.select("language", F.lit(0).alias("half"), "text")))


def _gram_counts(words: DataFrame) -> DataFrame:
    """``(language, gram, n)`` from ``_word_counts``.

    The longest sequences, and those from a word's start on, count their occurrences; others
    count the different characters that come before them.
    """
    word = F.concat(F.lit(START), "word", F.lit(END))
    ends = F.transform(F.sequence(F.lit(2), F.length("word") + 2), lambda i: F.substring(word, F.greatest(i - ORDER + 1, F.lit(1)), F.least(i, F.lit(ORDER))))
    longest = words.select("language", "n", F.explode(ends).alias("gram"))
    longest = cut(longest.groupBy("language", "gram").agg(F.sum("n").alias("n")))
    sizes = F.transform(F.sequence(F.lit(2), F.length("gram")), lambda i: F.right("gram", i))
    preceded = longest.select("language", F.explode(sizes).alias("gram")).distinct()
    shorter = preceded.groupBy("language", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
    return longest.unionByName(shorter)


@dataclass(eq=False)
class Identifier:
    """Models by language, and what calibration found: the usual surprise of each language's texts, and how far scores can be trusted."""

    models: dict[str, Model]
    usual: dict[str, tuple[float, float]]
    trust: float = 1.0

    def surprises(self, words: list[str]) -> np.ndarray:
        """Nats per word and language."""
        joined = _codes("".join(f"{START}{w}{END}" for w in words))
        sizes = np.array([len(w) + 2 for w in words])
        starts = np.cumsum(sizes) - sizes
        room = np.arange(len(joined)) - np.repeat(starts, sizes)
        hashes = [np.unique(h, return_inverse=True) for h in _hashes(joined)]
        out = np.empty((len(words), len(self.models)))
        for i, model in enumerate(self.models.values()):
            costs = model.surprise(hashes, room)
            costs[starts] = 0  # a word's start is given
            out[:, i] = np.add.reduceat(costs, starts)
        return out

    def verdict(self, size: int, nats: np.ndarray | None) -> tuple[str | None, float, bool]:
        """Language, trust in it from 0 to 1, and whether the text is like those of that language."""
        if nats is None:
            return None, 0.0, False
        best = int(nats.argmin())
        language = list(self.models)[best]
        mean, spread = self.usual.get(language, (0.0, np.inf))
        usual = nats[best] / size <= mean + UNKNOWN_FROM * spread / np.sqrt(size)
        return language, float(1 / np.exp((nats[best] - nats) * self.trust).sum()), bool(usual)


class Meter:
    """Measures texts with an identifier's models, and remembers what words cost."""

    def __init__(self, identifier: Identifier):
        self.identifier, self.known = identifier, {}
        self.costs, self.sizes = np.empty((0, len(identifier.models))), np.empty(0, np.int64)

    def measured(self, texts: Iterator[str | None]) -> Iterator[tuple[int, np.ndarray | None]]:
        """Per text: the number of characters judged, and each language's nats for all of them."""
        texts = iter(texts)
        while part := [find_words(t or "") for t in islice(texts, TEXTS_AT_ONCE)]:
            which, different = pd.factorize(np.array([w for found in part for w in found], object))
            places, counts = self._places(different)[which], np.fromiter(map(len, part), np.int64, len(part))
            if not len(places) or not self.identifier.models:
                yield from [(0, None)] * len(part)
                continue
            starts = (np.cumsum(counts) - counts)[counts > 0]
            sizes = iter(np.add.reduceat(self.sizes[places], starts).tolist())
            nats = iter(np.stack([np.add.reduceat(own[places], starts) for own in self.costs.T], axis=1))
            for count in counts:
                yield (next(sizes), next(nats)) if count else (0, None)

    def _places(self, words: np.ndarray) -> np.ndarray:
        """Where the costs of these different words are; new ones are measured."""
        if not self.identifier.models:
            return np.zeros(len(words), np.int64)
        if len(self.known) > REMEMBERED:
            self.known, self.costs, self.sizes = {}, self.costs[:0], self.sizes[:0]
        if new := [w for w in words if w not in self.known]:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.costs = np.concatenate([self.costs, self.identifier.surprises(new)])
            self.sizes = np.append(self.sizes, np.fromiter(map(len, new), np.int64, len(new)) + 1)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@functools.lru_cache(1)
def _meter(identifier: Identifier) -> Meter:
    """The identifier's meter in this process, so that one task's words are known to the next."""
    return Meter(identifier)


def _models(counts: DataFrame) -> dict[str, Model]:
    """Each language's model from ``gram_counts``. Beyond ``MODEL_MAX`` sequences, the rarest of the longest are left out."""
    counts = cut(counts)
    # Longer sequences go before shorter ones, and among equals the rarer, by their counts' binary digits.
    size, digits = F.length("gram"), F.floor(F.log2("n"))
    rank, kept, last = size * 64 - digits, 0, None
    for row in counts.groupBy(rank.alias("rank")).count().orderBy("rank").collect():
        kept += row["count"]
        if kept > MODEL_MAX:
            break
        last = row["rank"]
    table = counts.where(rank <= F.lit(last)).toArrow()
    grams: dict[str, tuple[list, list]] = {}
    for batch in table.to_batches():
        for language, gram, n in zip(*(batch[c].to_pylist() for c in ("language", "gram", "n")), strict=True):
            grams.setdefault(language, ([], []))
            grams[language][0].append(gram)
            grams[language][1].append(n)
    return {k: _estimate(g, np.array(n)) for k, (g, n) in sorted(grams.items())}


def _sums(texts: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Per language, sums over ``texts`` from which ``_calibrate`` finds its figures; ``models`` must not know the texts."""
    shared = texts.sparkSession.sparkContext.broadcast(Identifier(models, {}))
    names = list(models)
    figures = ["texts", "size", "nats", "squares", *(f"loss{i}" for i in range(len(TRUSTS)))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter, sums = _meter(shared.value), np.zeros((len(names), len(figures)))
        for batch in batches:
            for language, (size, nats) in zip(batch["language"].to_pylist(), meter.measured(t.as_py() for t in batch["text"]), strict=True):
                if nats is not None and language in models:
                    at, over = names.index(language), nats - nats.min()
                    loss = np.log(np.exp(-np.outer(TRUSTS, over)).sum(axis=1)) + over[at] * TRUSTS
                    sums[at] += [1, size, nats[at], nats[at] ** 2 / size, *loss]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *map(pa.array, sums.T)], ["language", *figures])

    return texts.select("language", "text").mapInArrow(scan, "language string, " + ", ".join(f"{f} double" for f in figures))


def _calibrate(identifier: Identifier, sums: DataFrame) -> None:
    """Set the usual surprises, and the trust under which the true languages of all texts are likeliest."""
    figures = [c for c in sums.columns if c != "language"]
    losses = np.zeros(len(TRUSTS))
    for language, texts, size, nats, squares, *loss in sums.groupBy("language").agg(*[F.sum(c) for c in figures]).collect():
        losses += loss
        if texts > 1:
            mean = nats / size
            identifier.usual[language] = (mean, float(np.sqrt(max(squares - mean * nats, 0) / texts)))
    identifier.trust = float(TRUSTS[losses.argmin()])


def learn(texts: DataFrame) -> Identifier:
    """An identifier from the labelled ``texts`` ``(language, text)``.

    Every text counts for the models, and every text calibrates the scores: it is measured
    by models of the other half of the texts, to which it is as new as one still to come.
    Rows without a language or text teach nothing.
    """
    have(texts, "language", "text")
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    texts = texts.where("language is not null and text is not null").select("language", "text", half.alias("half"))
    words = cut(_word_counts(texts))
    identifier = Identifier(_models(_gram_counts(words)), {})
    sums = [_sums(texts.where(F.col("half") == i), _models(_gram_counts(words.where(F.col("half") != i)))) for i in (0, 1)]
    _calibrate(identifier, sums[0].unionByName(sums[1]))
    return identifier


def identify(docs: DataFrame, identifier: Identifier, keys: list[str]) -> DataFrame:
    """``keys`` of every row of ``docs``, with ``language``, ``score`` (0 to 1) and ``usual``.

    ``language`` is the likeliest one learned; ``usual`` is false if the text is unlike
    that language's labelled texts, so that it may be none of those learned. Texts that
    are null or have no letter get null, 0 and false, and so do all if nothing was learned.
    """
    have(docs, "text", *keys)
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = _meter(shared.value)
        for batch in batches:
            found = [shared.value.verdict(*m) for m in meter.measured(t.as_py() for t in batch["text"])]
            columns = list(zip(*found, strict=True)) or [[]] * 3
            kinds = [pa.string(), pa.float64(), pa.bool_()]
            out = [batch[k] for k in keys] + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(out, [*keys, "language", "score", "usual"])

    types = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select(*keys, "text").mapInArrow(scan, f"{types}, language string, score double, usual boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by the checksum of its ID."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out; ``und`` for texts without letters."""
    docs = read(spark, folder, "documents")
    identifier = learn(docs.where(~held_out(F.col("doc_id"))).select(F.col("lang").alias("language"), "text"))
    found = identify(docs, identifier, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.coalesce("language", F.lit("und")).alias("lang_pred"), "score", "usual")
