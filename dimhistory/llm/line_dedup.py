"""Line de-duplication by pairwise alignment.

Two documents overlap when they share a rare line, one of at least ``min_words`` words, or
neighbouring short lines that together have as many; a short line alone recurs by chance.  In
scripts without spaces two characters count as a word.  Each such passage brings a document one
partner, the earliest document that holds it, so a passage shared by thousands of documents makes thousands
of pairs and not millions.  The passages of the two documents are then aligned with patience diff:
those that can be told apart by their order of occurrence anchor the alignment, and equal lines
beside them go along.  Aligned passages leave the later document, and what is left is aligned
again, so passages in another order or held several times are found too.  Every removed line
therefore stays in an earlier document.

"Earlier" means a smaller doc_id; a document whose partner serves many others is split over
tasks by the others' hash.

Defined results for odd input: NULL texts stay NULL and have no lines; a document that repeats
an earlier one in full keeps its row, with an empty text; repeats within one document stay;
rows equal in doc_id and text count as one document and are treated alike; among rows with one
doc_id and different texts the order is that of a hash; a NULL doc_id comes first.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import materialize, temp_name

MIN_WORDS = 5
PAIRS_PER_TASK = 500
# Thai, Lao, Burmese, Khmer, kana and Han; ranges, since a search by script name is slow.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def anchors(a: list, b: list, a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """Longest rising run of entries that are unique in both slices, as (place in a, place in b)."""
    place_a: dict = {}
    for i in range(a0, a1):
        place_a[a[i]] = -1 if a[i] in place_a else i
    place_b: dict = {}
    for j in range(b0, b1):
        if place_a.get(b[j], -1) >= 0:
            place_b[b[j]] = -1 if b[j] in place_b else j
    shared = sorted((j, place_a[h]) for h, j in place_b.items() if j >= 0)
    ends, tops, before = [], [], []
    for k, (_, i) in enumerate(shared):
        at = bisect_left(ends, i)
        before.append(tops[at - 1] if at else -1)
        ends[at : at + 1] = [i]
        tops[at : at + 1] = [k]
    run, k = [], tops[-1] if tops else -1
    while k >= 0:
        run.append((shared[k][1], shared[k][0]))
        k = before[k]
    return run[::-1]


def patience(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned entries of ``a`` and ``b``, in order."""
    matched, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        run = anchors(a, b, a0, a1, b0, b1)
        for i, j in run:
            todo.append((a0, i, b0, j))
            a0, b0 = i, j
        if run:
            # The last anchor begins its slice, so the slice shrinks by at least that line.
            todo.append((a0, a1, b0, b1))
    return sorted(matched)


def passages(lines: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Shortest runs of neighbouring lines that reach ``min_words``, as (begin, end): a rare line
    alone, or short lines together.  None begins with an empty line."""
    found, end, total = [], 0, 0
    for begin in range(len(lines)):
        while end < len(lines) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        if words[begin] and (end == begin + 1 or words[end - 1] < min_words):
            found.append((begin, end))
        total -= words[begin]
    return found


def numbered(runs: list[tuple]) -> list[tuple]:
    """Each run with how often it came before, which makes all of them different."""
    seen: Counter = Counter()
    found = []
    for run in runs:
        found.append((run, seen[run]))
        seen[run] += 1
    return found


def aligned_either_way(a: list, b: list) -> list[tuple[int, int]]:
    """Alignment of ``a`` and ``b``, or of ``a`` from its end where that aligns more.

    One of the two has at least the square root of the entries they share, so aligning what is left
    again and again takes few rounds in any order.
    """
    found = patience(a, b)
    if len(found) ** 2 < len(b):
        found = max(found, [(len(a) - 1 - i, j) for i, j in patience(a[::-1], b)], key=len)
    return found


def repeated_lines(earlier: list[int], later: list[int], words: list[int], min_words: int = MIN_WORDS) -> list[int]:
    """Places in ``later`` that leave it: every passage that ``earlier`` has, with its equal neighbours.

    The passages of both documents are aligned, copies in the order of their occurrence: first those
    with equal lines on both sides, then on one side, then all.  What is aligned leaves, and the rest
    is aligned again, until no passage of the earlier document is left.  ``words`` counts the words
    of the lines of ``later``.
    """
    length = dict(zip(later, words))
    held = passages(earlier, [length.get(h, min_words) for h in earlier], min_words)
    known = {tuple(earlier[i:end]) for i, end in held}
    left = [(j, end) for j, end in passages(later, words, min_words) if tuple(later[j:end]) in known]
    gone: set[int] = set()
    for before, after in ((1, 1), (0, 1), (1, 0), (0, 0)):
        around = lambda lines, found: numbered([tuple(lines[max(i - before, 0) : end + after]) for i, end in found])
        places = around(earlier, held) if left else []
        while aligned := aligned_either_way(places, around(later, left)):
            for x, y in aligned:
                (i, i_end), (j, end) = held[x], left[y]
                gone.update(range(j, end))
                while i and j and j - 1 not in gone and earlier[i - 1] == later[j - 1]:
                    i, j = i - 1, j - 1
                    gone.add(j)
                while i_end < len(earlier) and end < len(later) and end not in gone and earlier[i_end] == later[end]:
                    gone.add(end)
                    i_end, end = i_end + 1, end + 1
            left = [(j, end) for j, end in left if not gone.issuperset(range(j, end))]
    return sorted(gone)


def _word_count(line: Column) -> Column:
    spaced = F.when(F.trim(line) == "", 0).otherwise(F.size(F.split(F.trim(line), r"\s+")))
    unspaced = F.length(F.regexp_replace(line, f"[^{UNSPACED}]+", ""))
    return F.when(line.rlike(f"[{UNSPACED}]"), F.greatest(spaced, F.floor(unspaced / 2).cast("int"))).otherwise(spaced)


def _passage_hashes(lines: Column, words: Column, min_words: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def hashes(a: pa.Array, n: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, n):
            held = x.as_py()
            runs = {array("q", held[i:j]).tobytes() for i, j in passages(held, y.as_py(), min_words)}
            out.append([xxhash.xxh3_64_intdigest(run) - (1 << 63) for run in runs])
        return pa.array(out, pa.list_(pa.int64()))

    return hashes(lines, words)


def _align(earlier: Column, later: Column, words: Column, min_words: int) -> Column:
    @F.arrow_udf("array<int>")
    def aligned(a: pa.Array, b: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array([repeated_lines(x.as_py(), y.as_py(), z.as_py(), min_words) for x, y, z in zip(a, b, n)], pa.list_(pa.int32()))

    return aligned(earlier, later, words)


def _without(text: Column, places: Column) -> Column:
    @F.arrow_udf("string")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, lines in zip(texts, gone):
            if lines.is_valid and text.is_valid:
                drop = set(lines.as_py())
                out.append("\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in drop))
            else:
                out.append(text.as_py())
        return pa.array(out, pa.string())

    return cut(text, places)


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, text_hash, places)``: the line numbers (from 0) that each document loses."""
    spark = docs.sparkSession
    lines = F.split("text", "\n", -1)
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    held = materialize(
        spark,
        docs.where("text is not null").select(key.alias("key"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"), F.transform(lines, _word_count).alias("words")),
        "lines",
    )
    shared = held.select("key", F.explode(_passage_hashes(F.col("lines"), F.col("words"), min_words)).alias("passage"))
    first = shared.groupBy("passage").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last")
    pairs = shared.join(first, "passage").where("first < key").select("key", "first").distinct()
    pairs = materialize(spark, pairs, "pairs")

    # A document that is the first holder for many others is copied once per part of its pairs.
    parts = pairs.groupBy("first").agg(F.ceil(F.count("*") / PAIRS_PER_TASK).cast("int").alias("parts"))
    firsts = held.select(F.col("key").alias("first"), F.col("lines").alias("earlier")).dropDuplicates(["first"]).join(parts, "first")
    firsts = firsts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    spread = pairs.join(parts, "first").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")).select("key", "first", "part")
    both = spread.join(firsts, ["first", "part"]).join(held.dropDuplicates(["key"]), "key")
    found = both.select("key", _align(F.col("earlier"), F.col("lines"), F.col("words"), min_words).alias("places"))
    gone = found.where(F.size("places") > 0).groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    return gone.select("key.doc_id", "key.text_hash", "places")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from the later documents.

    ``removed`` names a column to add with the number of lines cut.
    """
    gone = find_repeats(docs, min_words)
    id_, hash_, places, own = (temp_name(x) for x in ("id", "hash", "places", "own"))
    gone = gone.select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_), F.col("places").alias(places))
    marked = docs.withColumn(own, F.xxhash64("text"))
    joined = marked.join(gone, (marked[own] == gone[hash_]) & marked["doc_id"].eqNullSafe(gone[id_]), "left")
    cut = joined.withColumn("text", _without(F.col("text"), F.col(places)))
    if removed:
        cut = cut.withColumn(removed, F.when(F.col(places).isNotNull(), F.size(places)).otherwise(0))
        return cut.select(*[c for c in docs.columns if c != removed], removed)
    return cut.select(*docs.columns)
