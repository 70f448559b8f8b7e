"""Benchmark decontamination: documents that quote test items.

Every document is read in windows about as long as the items, each with a 64-bit SimHash of its
word pairs.  The items' own windows are held in a multi-index: four tables, one per 16-bit
block, list under each block value all item windows that differ from it by at most a quarter
of the radius.  Fingerprints within the radius agree that closely on some block, so a table
lookup finds every one of them.  Candidates are then verified exactly: the item's five-word
shingles, weighted by how few items share them, must be found in the passage to 80 %.

An item is indexed at every offset, and a window is a little shorter than its item, so a quotation
that lacks the item's beginning or end still holds whole windows.  The radius makes up for changed
words.  Measured against a search of every place, radius 11 finds all quotations of items of 15 to
1000 words, radius 7 finds 98 % and radius 3 82 %.

Defined results for odd input: NULL and empty texts and items match nothing; an item with
fewer than five words is a single shingle and must occur whole; repeated items match under
each of their ids; items with a NULL id are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import materialize
from dimhistory.llm.simhash_dedup import _BYTE_COUNTS

WORD = re.compile(r"\w+")
SHINGLE = 5
LONGEST_WINDOW = 240  # a byte-wide counter holds the window's word pairs
LARGEST_STRIDE = 3
ITEMS_PER_PASS = 20_000
CHUNK = 50_000  # words handled at once
BLOCKS = 4


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pair_hashes(h: np.ndarray) -> np.ndarray:
    """A well-mixed hash for each pair of neighbouring words."""
    x = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_counts(pairs: np.ndarray) -> np.ndarray:
    """Running sums of the 64 bit counters, eight to a number; differences give window counts."""
    sums = np.zeros((len(pairs) + 1, 8), np.uint64)
    np.cumsum(_BYTE_COUNTS[pairs.view(np.uint8)].reshape(-1, 8), axis=0, out=sums[1:])
    return sums


def window_prints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` words at ``starts``."""
    pairs = max(length - 1, 1)
    counts = (sums[starts + pairs] - sums[starts]).view(np.uint8).reshape(-1, 64)
    return np.packbits(counts > pairs // 2, axis=1, bitorder="little").view(np.uint64)[:, 0]


def shingles(words: list[str]) -> Counter:
    if len(words) < SHINGLE:
        return Counter([tuple(words)])
    return Counter(zip(*(words[i:] for i in range(SHINGLE))))


def shingle_hash(shingle: tuple[str, ...]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(shingle)) - (1 << 63)


def shingle_hashes(words: list[str]) -> list[int]:
    """Hashes of the distinct shingles of an item; none for an item without words."""
    return [shingle_hash(s) for s in shingles(words)] if words else []


@dataclass
class ItemIndex:
    """Item windows by length, with one table per 16-bit block of their fingerprints."""

    items: list[tuple[int, list[str]]]
    radius: int = 11
    holders: dict[int, int] | None = None  # items that have a shingle, by its hash; by default those given here
    total: int | None = None  # all items

    def __post_init__(self):
        own = {s for _, words in self.items for s in shingles(words)}
        holders = self.holders or Counter(h for _, words in self.items for h in set(shingle_hashes(words)))
        self.weight = {s: float(np.log1p((self.total or len(self.items)) / holders[shingle_hash(s)])) for s in own}
        groups = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            groups[self.window_length(len(words))].append(k)
        near = self.radius // BLOCKS
        flips = np.array([sum(1 << b for b in c) for r in range(near + 1) for c in combinations(range(16), r)], np.uint16)
        self.groups = []
        for length, members in sorted(groups.items()):
            stride = min(LARGEST_STRIDE, *(len(self.items[k][1]) - length + 1 for k in members))
            prints, owner, offset = [], [], []
            for k in members:
                hashes = word_hashes(self.items[k][1])
                sums = running_counts(pair_hashes(hashes) if len(hashes) > 1 else hashes)
                offsets = range(len(hashes) - length + 1)
                prints.append(window_prints(sums, np.array(offsets), length))
                owner += [k] * len(offsets)
                offset += offsets
            prints = np.concatenate(prints)
            tables = []
            for block in range(BLOCKS):
                value = (prints >> np.uint64(16 * block)).astype(np.uint16)
                slot = (value[:, None] ^ flips).ravel()
                entry = np.repeat(np.arange(len(prints)), len(flips))
                order = np.argsort(slot, kind="stable")
                begins = np.searchsorted(slot[order], np.arange(65537)).astype(np.int32)
                tables.append((begins, entry[order].astype(np.int32)))
            self.groups.append((length, stride, prints, np.array(owner), np.array(offset), tables))

    @staticmethod
    def window_length(words: int) -> int:
        """Largest step of a geometric scale that leaves an item room for several offsets."""
        if words < 8:
            return words
        length = 6
        while (longer := -(-length * 4 // 3)) <= 0.85 * words and longer <= LONGEST_WINDOW:
            length = longer
        return length

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(item, word at which it would begin, first word of the window) of all windows within
        the radius of an item's."""
        found: set[tuple[int, int, int]] = set()
        pairs = running_counts(pair_hashes(hashes)) if len(hashes) > 1 else None
        for length, stride, prints, owner, offset, tables in self.groups:
            if len(hashes) < length:
                continue
            sums = pairs if length > 1 else running_counts(hashes)
            starts = np.arange(0, len(hashes) - length + 1, stride)
            seen = window_prints(sums, starts, length)
            for block, (begins, entries) in enumerate(tables):
                value = seen.view(np.uint16)[block::BLOCKS].astype(np.int32)
                first = begins[value]
                many = begins[value + 1] - first
                window = np.repeat(np.arange(len(seen), dtype=np.int32), many)
                ends = np.cumsum(many, dtype=np.int32)
                entry = entries[np.arange(len(window), dtype=np.int32) + np.repeat(first - ends + many, many)]
                close = np.flatnonzero(np.bitwise_count(seen[window] ^ prints[entry]) <= self.radius)
                for w, e in zip(window[close], entry[close]):
                    found.add((int(owner[e]), int(starts[w] - offset[e]), int(starts[w])))
        return found

    def similarity(self, item: int, words: list[str]) -> float:
        """Weighted share of the item's shingles found in ``words``."""
        wanted, there = shingles(self.items[item][1]), shingles(words)
        total = sum(self.weight[s] * n for s, n in wanted.items())
        return sum(self.weight[s] * min(n, there[s]) for s, n in wanted.items() if s in there) / total

    def best_passages(self, words: list[str], near: list[tuple[int, int]], threshold: float) -> list[tuple[int, int, float]]:
        """(item id, first word, similarity) of the candidates ``near`` that hold, once per passage."""
        best: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for k, at in sorted(set(near)):
            size = len(self.items[k][1])
            score = self.similarity(k, words[max(at, 0) : at + size]) if at + size > 0 else 0.0
            if score < threshold:
                continue
            last = best[k][-1] if best[k] else None
            if last and at - last[0] < size:  # the same passage, shifted
                if score > last[1]:
                    best[k][-1] = (at, score)
            else:
                best[k].append((at, score))
        return [(self.items[k][0], max(at, 0), score) for k, found in best.items() for at, score in found]

    def matches(self, texts: list[str | None], threshold: float) -> list[list[tuple[int, int, float]]]:
        """Quoted items of each text.  Texts are laid end to end and compared ``CHUNK`` words at a
        time; a window across two texts is checked against the words of the first alone."""
        out: list[list[tuple[int, int, float]]] = []
        held: list[list[str]] = []
        for text in texts:
            held.append(WORD.findall((text or "").lower()))
            if sum(map(len, held)) >= CHUNK:
                out += self._compare(held, threshold)
                held = []
        return out + self._compare(held, threshold)

    def _compare(self, held: list[list[str]], threshold: float) -> list[list[tuple[int, int, float]]]:
        hashes = word_hashes([w for words in held for w in words])
        bounds = np.cumsum([0, *map(len, held)])
        near: list[list[tuple[int, int]]] = [[] for _ in held]
        overlap = max((length for length, *_ in self.groups), default=0) + LARGEST_STRIDE
        for begin in range(0, len(hashes), CHUNK):
            for k, at, start in self.candidates(hashes[begin : begin + CHUNK + overlap]):
                text = int(np.searchsorted(bounds, start + begin, "right")) - 1
                near[text].append((k, at + begin - int(bounds[text])))
        return [self.best_passages(words, found, threshold) for words, found in zip(held, near)]


def _shingles_of(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(WORD.findall(t.as_py().lower())) for t in texts], pa.list_(pa.int64()))

    return hashes(text)


def _quoted(text: Column, items: list[tuple[int, str]], threshold: float, radius: int, holders: dict[int, int], total: int) -> Column:
    @F.arrow_udf("array<struct<item_id:bigint,first_word:int,similarity:double>>")
    def found(texts: pa.Array) -> pa.Array:
        index = _index(tuple(items), radius, holders, total)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("similarity", pa.float64())]))
        names = ("item_id", "first_word", "similarity")
        return pa.array([[dict(zip(names, m)) for m in found] for found in index.matches(texts.to_pylist(), threshold)], kind)

    return found(text)


_held: dict = {}


def _index(items: tuple, radius: int, holders: dict[int, int], total: int) -> ItemIndex:
    """The index of these items; each worker process builds it once."""
    if (items, radius, total) not in _held:
        _held.clear()
        _held[items, radius, total] = ItemIndex([(i, words) for i, text in items if (words := WORD.findall(text.lower()))], radius, holders, total)
    return _held[items, radius, total]


def quotations(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = 11) -> DataFrame:
    """``(doc_id, text_hash, item_id, first_word, similarity)`` for every quoted item.

    Items go to the tasks in blocks of about ``ITEMS_PER_PASS``, each compared with all documents.
    How rare a shingle is counts over all items, so the blocks do not change the result.
    """
    spark = docs.sparkSession
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    total = usable.where(F.col("text").rlike(r"\w")).count()
    blocks = -(-total // ITEMS_PER_PASS)
    hashed = materialize(spark, usable.select(F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1))).alias("block"), F.explode(_shingles_of(F.col("text"))).alias("shingle")), "shingles")
    counts = hashed.groupBy("shingle").agg(F.count("*").alias("n"))
    found = None
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block
        own = [tuple(r) for r in usable.where(mine).collect()]
        holders = {r.shingle: r.n for r in counts.join(hashed.where(F.col("block") == block).select("shingle"), "shingle", "left_semi").collect()}
        quoted = _quoted(F.col("text"), own, threshold, radius, holders, total)
        rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(quoted).alias("m"))
        rows = rows.select("doc_id", "text_hash", "m.*")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = spark.createDataFrame([], "doc_id bigint, text_hash bigint, item_id bigint, first_word int, similarity double")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = 11) -> DataFrame:
    """``docs`` without the documents that quote an item."""
    quoted = quotations(docs, benchmark, threshold, radius).select("doc_id", "text_hash").distinct()
    return docs.join(quoted, docs["doc_id"].eqNullSafe(quoted["doc_id"]) & (F.xxhash64(docs["text"]) == quoted["text_hash"]), "left_anti")
