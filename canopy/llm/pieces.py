"""Encode texts as pieces of a SentencePiece BPE model, with seeded merge dropout, and decode them.

The agenda of adjacent symbols is worked off best merge first. With dropout, a
keyed hash skips some merges, anew for each place in each document, and always the
same ones for the same seed. What is remembered of a word doesn't depend on the
place: its merges in order, and those that follow once some are skipped. Any
segmentation decodes to the exact text: spaces stay in the pieces, and other
characters go by bytes.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from canopy.llm.common import have, read

# Ways to segment a word, each for some skipped merges, that a worker remembers.
REMEMBERED = 400_000
# Words up to this length are segmented many at a time, at most so many that their tables stay small.
SHORT, BLOCK = 24, 10_000
# A merge is a number: its place in the word, and in so many low bits its piece.
PIECE_BITS = 20
SPACE = "▁"
MIX = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93]


class Pieces:
    """What a model file says about its pieces, in the forms that segmentation looks up."""

    def __init__(self, path: str):
        own, self.path = sentencepiece.SentencePieceProcessor(model_file=path), path
        self.costs: dict[str, tuple[float, int]] = {}  # cost and ID of each piece
        self.texts: list[bytes] = []  # by ID
        self.byte_ids = [0] * 256
        for i in range(own.get_piece_size()):
            piece = own.id_to_piece(i)
            text = piece.replace(SPACE, " ")
            if own.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not own.is_control(i) and not own.is_unknown(i):
                if " " in text.lstrip(" "):
                    raise ValueError("pieces that go on after a word's end are not supported")
                self.costs[text] = (-own.get_score(i), i)
            self.texts.append(bytes([int(piece[1:-1], 16)]) if own.is_byte(i) else text.encode() if text in self.costs else b"")
        if not all(self.byte_ids):
            raise ValueError("the model has no byte pieces, so it can't encode every text")
        # A character's ID; -1 for one that needs several byte pieces.
        self.char_ids = np.full(0x110000, -1, np.int64)
        self.char_ids[:128] = self.byte_ids[:128]
        for text, (_, i) in self.costs.items():
            if len(text) == 1:
                self.char_ids[ord(text)] = i
        pairs = sorted(
            (self.costs[text[:k]][1] << 32 | self.costs[text[k:]][1], cost, i)
            for text, (cost, i) in self.costs.items() for k in range(1, len(text)) if text[:k] in self.costs and text[k:] in self.costs
        )
        self.pairs = np.array([p for p, _, _ in pairs] + [2**62], np.int64)
        self.pair_costs = np.array([c for _, c, _ in pairs] + [np.inf])
        self.merged = np.array([i for _, _, i in pairs] + [0])


def _default(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def scramble(key, number):
    """64-bit hash of two numbers, or of two arrays of unsigned 64-bit integers."""
    mask = 2**64 - 1
    x = (key + number * MIX[0]) & mask
    x = ((x ^ x >> 32) * MIX[1]) & mask
    x = ((x ^ x >> 29) * MIX[2]) & mask
    return x ^ x >> 32


def segment(word: str, model: Pieces, dropout: float = 0.0, seed: int = 0) -> list[int]:
    """Piece IDs of one word of any length, with the spaces before it; ``seed`` stands for its place."""
    parts: list[str] = list(word)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    agenda: list[tuple[float, int, int, int]] = []
    skip = int(dropout * 2**32)

    def offer(left: int, right: int) -> None:
        if found := model.costs.get(parts[left] + parts[right]):
            heapq.heappush(agenda, (found[0], left, right, found[1]))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    while agenda:
        _, left, right, piece = heapq.heappop(agenda)
        both = parts[left] + parts[right]
        if not parts[left] or not parts[right] or after[left] != right or model.costs.get(both, (0, -1))[1] != piece:
            continue  # one of the two has merged meanwhile
        if skip and scramble(seed, left << PIECE_BITS | piece) >> 32 < skip:
            continue
        parts[left], parts[right] = both, ""
        after[left] = end = after[right]
        if end < len(parts):
            before[end] = left
            offer(left, end)
        if before[left] >= 0:
            offer(before[left], left)
    ids = [[model.costs[p][1]] if p in model.costs else [model.byte_ids[b] for b in p.encode()] for p in parts if p]
    return [i for part in ids for i in part]


def merge_all(words: list[str], rows: np.ndarray, skipped: np.ndarray, model: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, id_counts, merges, merge_counts)`` of words of at most ``SHORT`` characters, all words in one row each.

    ``merges`` are in the order they happen; the ``skipped`` ones, each of the word in ``rows``, don't.
    The count of IDs is -1 if a character has no ID of its own, so that the word needs ``segment``.
    """
    count = np.fromiter(map(len, words), np.int64, len(words))
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    width = int(count.max(initial=1)) + 2  # an empty place at either end spares tests for it
    filled = (np.arange(width) > 0) & (np.arange(width) <= count[:, None])
    place = np.flatnonzero(filled)
    ids = np.full(filled.size, -1, np.int64)
    ids[place] = model.char_ids[code]
    odd = (filled & (ids < 0).reshape(filled.shape)).any(axis=1)
    never = np.append(np.sort(rows << 32 | skipped), 2**62)
    after, before = np.arange(1, filled.size + 1), np.arange(-1, filled.size - 1)
    costs, pieces = np.full(filled.size, np.inf, np.float32), np.zeros(filled.size, np.int64)

    def look(left: np.ndarray, right: np.ndarray, rows: np.ndarray) -> None:
        """Set cost and ID of the merges of these places; the cost is infinite where there is none or it is skipped."""
        pair = ids[left] << 32 | ids[right] & 0xFFFFFFFF
        at = np.searchsorted(model.pairs, pair)
        cost, piece = model.pair_costs[at], model.merged[at]
        cost = np.where(model.pairs[at] == pair, cost, np.inf)
        if len(never) > 1:
            on = np.flatnonzero(cost < np.inf)
            merge = rows[on] << 32 | left[on] % width - 1 << PIECE_BITS | piece[on]
            cost[on[never[np.searchsorted(never, merge)] == merge]] = np.inf
        costs[left], pieces[left] = cost, piece

    look(place, place + 1, place // width)
    live = np.flatnonzero(~odd)
    table = costs.reshape(filled.shape)
    merges, merge_counts = np.zeros(filled.shape, np.int32), np.zeros(len(words), np.int64)
    while len(live):
        best = live * width + table[live].argmin(axis=1)
        on = costs[best] < np.inf
        live, best = live[on], best[on]
        merges[live, merge_counts[live]] = best % width - 1 << PIECE_BITS | pieces[best]
        merge_counts[live] += 1
        gone = after[best]
        ids[best], ids[gone], costs[gone] = pieces[best], -1, np.inf
        end, back = after[gone], before[best]
        after[best], before[end] = end, best
        look(np.concatenate([best, back]), np.concatenate([end, best]), np.concatenate([live, live]))
    left = (ids >= 0).reshape(filled.shape) & ~odd[:, None]
    return ids[left.ravel()], np.where(odd, -1, left.sum(axis=1)), merges[np.arange(width) < merge_counts[:, None]], merge_counts


class Growing:
    """A NumPy array that takes more items at its end."""

    def __init__(self, kind: type):
        self.room, self.size = np.empty(1024, kind), 0

    def add(self, items: np.ndarray) -> None:
        end = self.size + len(items)
        if end > len(self.room):
            self.room = np.concatenate([self.room[: self.size], np.empty(end + end // 2 - self.size, self.room.dtype)])
        self.room[self.size : end] = items
        self.size = end

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.room[at]


class Ways:
    """Ways to segment words of at most ``SHORT`` characters, each worked out once as long as it is remembered.

    A word's first way skips no merge. Each merge of a way leads to the one that the word goes if it is the next to be skipped.
    """

    def __init__(self):
        self.first: dict[str, int] = {}  # by word
        self.words: list[str] = []
        # By way: its word, the merge that leads there and the way that has it (-1 for a first way), and where its IDs and merges are.
        self.word, self.by, self.parent = Growing(np.int32), Growing(np.int64), Growing(np.int32)
        self.id_start, self.id_count = Growing(np.int64), Growing(np.int32)
        self.merge_start, self.merge_count = Growing(np.int64), Growing(np.int32)
        self.ids, self.merges = Growing(np.int32), Growing(np.int32)
        self.without = Growing(np.int32)  # by merge: the way that skips it, or -1 as long as nobody asked

    def of(self, words: np.ndarray, model: Pieces) -> np.ndarray:
        """The first way of each of these different words; -1 for a long one."""
        new = [w for w in words if w not in self.first and len(w) <= SHORT]
        at = np.arange(len(self.words), len(self.words) + len(new))
        self.words += new
        none = np.full(len(new), -1)
        self.first.update(zip(new, self._add(at, none, none, model).tolist(), strict=True))
        return np.fromiter((self.first.get(w, -1) for w in words), np.int64, len(words))

    def skipping(self, merges: np.ndarray, ways: np.ndarray, model: Pieces) -> np.ndarray:
        """Where these ``merges`` of ``ways`` lead if they are skipped."""
        new = np.flatnonzero(self.without[merges] < 0)
        by, first = np.unique(merges[new], return_index=True)
        parents = ways[new[first]]
        found = self._add(self.word[parents], by, parents, model)
        self.without.room[by] = found
        return self.without[merges]

    def _add(self, word: np.ndarray, by: np.ndarray, parent: np.ndarray, model: Pieces) -> np.ndarray:
        """Work out new ways, those of words of similar length together, and number them."""
        found = np.empty(len(word), np.int64)
        texts = [self.words[i] for i in word.tolist()]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(sizes, kind="stable")
        ends = np.searchsorted(sizes[order], [6, 8, 11, 15], side="right")
        for part in np.split(order, np.unique([*ends, *range(0, len(order), BLOCK)])):
            if not len(part):
                continue
            rows, skipped, row, at, way = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.arange(len(part)), by[part], parent[part]
            while (on := at >= 0).any():
                row, at, way = row[on], at[on], way[on]
                rows.append(row)
                skipped.append(self.merges[at])
                at, way = self.by[way], self.parent[way]
            ids, id_counts, merges, merge_counts = merge_all([texts[i] for i in part.tolist()], np.concatenate(rows), np.concatenate(skipped), model)
            found[part] = np.arange(self.word.size, self.word.size + len(part))
            lengths = np.maximum(id_counts, 0)
            self.id_start.add(self.ids.size + np.cumsum(lengths) - lengths)
            self.merge_start.add(self.merges.size + np.cumsum(merge_counts) - merge_counts)
            for kept, items in (
                (self.word, word[part]), (self.by, by[part]), (self.parent, parent[part]), (self.id_count, id_counts), (self.merge_count, merge_counts),
                (self.ids, ids), (self.merges, merges), (self.without, np.full(len(merges), -1)),
            ):
                kept.add(items)
        return found


@functools.lru_cache(1)
def _remembered(path: str) -> list[Ways]:
    """What this process remembers for one model."""
    return [Ways()]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in one row, each with its start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def segment_short(words: list[str], model: Pieces, dropout: float = 0.0, seed: int | np.ndarray = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, sizes)`` of many words: what ``segment`` gives for each with its own ``seed``, or one for all.

    ``ids`` has the pieces of all words in one row. Size -1 tells that a word needs
    ``segment``: it has over ``SHORT`` characters, or one without an ID of its own.
    The first merge that a word skips leads to the way it goes on without that
    merge, and so on until it skips none.
    """
    skip, keys = int(dropout * 2**32), np.broadcast_to(np.asarray(seed, np.uint64), len(words))
    memory = _remembered(model.path)
    if memory[0].word.size > REMEMBERED:
        memory[0] = Ways()
    ways = memory[0]
    which, distinct = pd.factorize(np.array(words, object))
    way = ways.of(distinct, model)[which]
    fits = np.flatnonzero(way >= 0)
    open_ = fits if skip else fits[:0]
    while len(open_):
        now = way[open_]
        each = ways.merge_count[now]
        at = ranges(ways.merge_start[now], each)
        owner = np.repeat(np.arange(len(open_)), each)
        hit = np.flatnonzero(scramble(keys[open_][owner], ways.merges[at].astype(np.uint64)) >> 32 < skip)
        hit = hit[np.diff(owner[hit], prepend=-1) > 0]
        open_ = open_[owner[hit]]
        way[open_] = ways.skipping(at[hit], now[owner[hit]], model)
    sizes = np.full(len(words), -1)
    sizes[fits] = ways.id_count[way[fits]]
    some = np.flatnonzero(sizes > 0)
    return ways.ids[ranges(ways.id_start[way[some]], sizes[some])], sizes


def split_words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it; one space is put before the text."""
    if not text:
        return []
    if "  " in text or "\0" in text or text[0] == " " or text[-1] == " ":
        return re.findall(" *[^ ]+| +", " " + text)
    return (" " + text.replace(" ", "\0 ")).split("\0")


def encode_texts(texts: list[str], model: Pieces, dropout: float = 0.0, seeds: list[int] | None = None) -> list[np.ndarray]:
    """Piece IDs of each text, under its own seed."""
    if not texts:
        return []
    split = [split_words(t) for t in texts]
    words, counts = [w for own in split for w in own], np.array([len(own) for own in split])
    keys = np.zeros(len(words), np.uint64)
    if dropout:
        place = ranges(np.zeros(len(counts), np.int64), counts)
        keys = scramble(np.repeat(np.array(seeds or [0] * len(texts), np.uint64), counts), place.astype(np.uint64))
    flat, sizes = segment_short(words, model, dropout, keys)
    alone, known = np.flatnonzero(sizes < 0), {}
    if len(alone):
        for i in alone:
            way = words[i], int(keys[i])
            if way not in known:
                known[way] = np.array(segment(way[0], model, dropout, way[1]), np.int32)
        own = [known[words[i], int(keys[i])] for i in alone]
        sizes[alone] = [len(x) for x in own]
        apart = np.zeros(len(words), bool)
        apart[alone] = True
        apart, short = np.repeat(apart, sizes), flat
        flat = np.empty(len(apart), np.int32)
        flat[apart], flat[~apart] = np.concatenate(own), short
    return np.split(flat, np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)][:-1])


def encode(docs: DataFrame, dropout: float = 0.1, seed: int = 42, model: str | None = None, by: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``docs`` with ``pieces``, the list of piece IDs of ``text``.

    Each possible merge is skipped with probability ``dropout``; with 0 the result
    is the model's own. The choice depends on the seed, the columns ``by`` and the
    word's place in the text, so a word's pieces vary within a document too, while
    reruns agree and equal rows get equal pieces. For other pieces in each pass over
    a document, name the column that numbers the passes in ``by``. An empty text has
    no pieces; a null text has null. An existing ``pieces`` is replaced.
    """
    have(docs, "text", *by)
    docs = docs.drop("pieces")
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(_default(model)))  # bounded by the model file

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 150):
                rows = batch.slice(at, 150)
                texts = rows["text"].to_pylist()
                seeds = [xxhash.xxh64_intdigest(repr(key), seed) for key in zip(*(rows[c].to_pylist() for c in by), strict=True)]
                ids: list[np.ndarray | None] = [None] * len(texts)
                own = [i for i, t in enumerate(texts) if t is not None]
                for i, found in zip(own, encode_texts([texts[i] for i in own], shared.value, dropout, [seeds[i] for i in own]), strict=True):
                    ids[i] = found
                ends = np.cumsum([0, *(0 if x is None else len(x) for x in ids)], dtype=np.int32)
                values = pa.array(np.concatenate([np.empty(0, np.int32), *(x for x in ids if x is not None)]))
                lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([x is None for x in ids]))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "pieces"])

    return docs.mapInArrow(scan, StructType([*docs.schema, StructField("pieces", ArrayType(IntegerType()))]))


def decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the text that ``pieces`` stand for; null for null. An existing ``decoded`` is replaced."""
    have(docs, "pieces")
    docs = docs.drop("decoded")
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(_default(model)).texts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = pa.array(shared.value, pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                ids = rows["pieces"]
                ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ids), 0))
                parts = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), text_of.take(ids.flatten()), mask=ids.is_null())
                text = pc.binary_replace_slice(pc.binary_join(parts, b""), 0, 1, b"").cast(pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, text], [*rows.schema.names, "decoded"])

    return docs.mapInArrow(scan, StructType([*docs.schema, StructField("decoded", StringType())]))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece IDs, with the check that they decode to the exact text."""
    docs = decode(encode(read(spark, folder, "documents").select("doc_id", "text")))
    lossless = F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    return docs.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), lossless, "pieces")
