"""SimHash near-duplicates: fingerprints, pigeonhole blocks, and groups of linked documents.

Every text gets a 64-bit fingerprint of its word shingles.  The fingerprint is cut into more
pieces than bits may differ, so two close fingerprints always agree on some combination of
pieces; documents are joined on these blocks and each pair's bit distance is then verified.

Copies share a fingerprint and are grouped before the join, so a group of copies costs one
row.  A block that holds many different fingerprints would pair them all; there every
fingerprint is instead matched through the values one half of the allowed distance away,
which links the same documents with a number of rows in proportion to the block.

Defined results for odd input: a text with no words (NULL, empty, white space) has fingerprint
zero and links like any other; a text with fewer words than a shingle is one shingle; repeated
rows share a group; rows with a NULL doc_id are grouped too, and a group made only of such
rows has a NULL id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import materialize, temp_name
from dimhistory.llm.components import connected_components

SEED = 42
BITS = 64

# For each byte value, eight byte-wide counters holding its bits.
_BYTE_COUNTS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    spread = _BYTE_COUNTS[hashes.view(np.uint8)].reshape(-1, 8)
    sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)  # a counter holds up to 255
    return sums.view(np.uint8).reshape(len(sums), BITS).sum(0, dtype=np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the lower-cased text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        joined = [b" ".join(words)]
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in joined), np.uint64)
    set_bits = 2 * bit_counts(hashes) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return prints(text)


def piece_masks(max_distance: int, spare: int = 3) -> list[int]:
    """Bit masks of the blocks: every choice of ``spare`` out of ``max_distance + spare`` pieces.

    At most ``max_distance`` pieces can differ between close fingerprints, so ``spare`` agree.
    """
    pieces = max_distance + spare
    edges = [round(i * BITS / pieces) for i in range(pieces + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, spare)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _ball(value: Column, radius: int) -> Column:
    """All values within ``radius`` bits of ``value``, as an array."""
    flips = [_signed(sum(1 << b for b in chosen)) for k in range(radius + 1) for chosen in combinations(range(BITS), k)]
    return F.transform(F.array(*[F.lit(x) for x in flips]), lambda x: value.bitwiseXOR(x))


def close_links(prints: DataFrame, max_distance: int, crowded: int = 200) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints.  Blocks of up to ``crowded`` fingerprints are
    joined pair by pair; in larger ones each fingerprint is linked to the smallest one that
    meets it half-way, which connects the same fingerprints.
    """
    masks = piece_masks(max_distance)
    block = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)]))
    blocks = prints.select("fp", block.alias("block")).select("fp", "block.part", "block.bits")
    sizes = blocks.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(prints.sparkSession, blocks.join(sizes, ["part", "bits"]), "blocks")

    few = shared.where(F.col("n") <= crowded)
    left = few.select("part", "bits", F.col("fp").alias("a"))
    right = few.select("part", "bits", F.col("fp").alias("b"))
    pairs = left.join(right, ["part", "bits"]).where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).select("a", "b")

    many = shared.where(F.col("n") > crowded).select("fp").distinct()
    near, far = max_distance // 2, max_distance - max_distance // 2
    meeting = many.select("fp", F.explode(_ball(F.col("fp"), far)).alias("at"))
    within = F.bit_count(F.col("fp").bitwiseXOR(F.col("at"))) <= near
    hubs = meeting.groupBy("at").agg(F.min(F.when(within, F.col("fp"))).alias("hub"), F.count("*").alias("n")).where("n > 1 and hub is not null")
    stars = meeting.join(hubs, "at").where("fp <> hub").select(F.col("hub").alias("a"), F.col("fp").alias("b"))
    return pairs.unionByName(stars)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, text_hash, fp)`` per document, written once so that later steps never reread the texts."""
    text = F.col("text")
    prints = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), simhash(text, shingle).alias("fp"))
    return materialize(docs.sparkSession, prints, "fingerprints")


def fingerprint_groups(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Adds ``root``, the same for all fingerprints ``fp`` of one component."""
    roots = connected_components(close_links(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    return distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def group_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row ``(doc_id, fp, component_id)`` per document.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_distance``
    differing bits, the document's own included.
    """
    prints = fingerprints(docs, shingle)
    groups = fingerprint_groups(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), max_distance)
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owner = groups.select("fp", "root").join(firsts, "root").select("fp", "component_id")
    return prints.join(owner, "fp").select("doc_id", "fp", "component_id")


def fingerprint_text(fp: Column) -> Column:
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    Rows without a doc_id come last; of rows repeated with id and text, one stays.
    """
    prints = fingerprints(docs, shingle)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    groups = fingerprint_groups(prints.groupBy("fp").agg(F.min(order).alias("first")), max_distance)
    stays = groups.groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_hash")
    held, id_, hash_ = temp_name("hash"), temp_name("id"), temp_name("text")
    stays = stays.select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_))
    marked = docs.withColumn(held, F.xxhash64("text"))
    kept = marked.join(stays, (marked[held] == stays[hash_]) & marked["doc_id"].eqNullSafe(stays[id_]), "left_semi")
    return kept.dropDuplicates(["doc_id", held]).drop(held)
