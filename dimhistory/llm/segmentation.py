"""Encoding texts with SentencePiece vocabularies, with several sampled segmentations each.

All ways to write a text in pieces form a lattice.  Its paths are drawn without replacement by
Gumbel top-k: a best-first (A*) search over Gumbel-perturbed path weights, in which sets of
unexplored paths carry exact upper bounds.  The first path found has the largest perturbed
weight, the next one the second largest, and so on; the bound left in the queue at the end
gives every sample its inclusion probability.

Pieces never reach past a space or a line break, so the lattice is a chain of small ones, one
per word.  The small lattices of many documents are computed together in numpy, once per
distinct word, and a search step replaces whole runs of words at a time.

A piece's weight follows its rank in the vocabulary (Zipf's law), since merge-based
vocabularies hold ranks and no probabilities.  Characters without a piece become byte pieces,
so decoding restores every text.  Random numbers are hashes of the row key, the sample and the
place in the text: results do not depend on partitions or retries.

Defined results for odd input: NULL and empty texts give one sample without pieces; a text
with fewer segmentations than asked for gives all of them; rows with equal key and text get
equal samples; texts of any length are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import release_memory

UNIT = re.compile(r" *[^ \n]+| +|\n")
BATCH_BYTES = 1_200_000  # text encoded at once: the more, the more words repeat and share a lattice
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x100000001B3)
FILTER_BITS = 20
NEVER = -np.inf
NO_PIECES = np.zeros(0, np.int32)


@dataclass(frozen=True)
class Vocabulary:
    """Text of each piece (bytes for byte pieces), its log weight, and the 256 byte pieces."""

    pieces: tuple[bytes, ...]
    weights: tuple[float, ...]  # NEVER for pieces that do not encode text
    byte_ids: tuple[int, ...]

    @staticmethod
    def load(path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces, weights, byte_ids = [], [], [0] * 256
        for i in range(size):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(text[3:5], 16)
                byte_ids[value] = i
                pieces.append(bytes([value]))
                weights.append(NEVER)
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
                weights.append(NEVER)
            else:
                pieces.append(text.replace("▁", " ").encode())
                weights.append(-float(np.log(min(max(-model.get_score(i), 0.0), size) + 10)))
        return Vocabulary(tuple(pieces), tuple(weights), tuple(byte_ids))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from hashes."""
    return ((mixed(x) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Lattices:
    """Lattices of distinct words of similar length.

    ``chance[w, i, m]`` is the probability that a path at character ``i`` of word ``w``
    continues with the piece of ``m + 1`` characters; ``piece`` has its id, or -1 for bytes.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, table: PieceTable):
        n, length = codes.shape
        hashed, hits = np.zeros((n, length), np.uint64), []
        for m in range(min(length, table.longest)):
            hashed = hashed[:, : length - m] * BASE + (codes[:, m:] + np.uint64(1))
            inside = np.arange(m + 1, length + 1) <= sizes[:, None]
            hits.append(table.find(hashed, inside))
        reach = max((m + 1 for m, (_, _, ids) in enumerate(hits) if len(ids)), default=1)
        self.chance = np.zeros((n, length, reach), np.float32)
        self.piece = np.full((n, length, reach), -1, np.int32)
        for m, (word, at, ids) in enumerate(hits[:reach]):
            self.chance[word, at, m] = table.scaled[m][ids]
            self.piece[word, at, m] = ids
        missing = (self.piece[:, :, 0] < 0) & (np.arange(length) < sizes[:, None])
        self.chance[:, :, 0][missing] = table.scaled_byte
        # From the end: the weight of all ways to write the rest, next characters first.  Only
        # ratios matter, so the nearest one is kept at 1.
        onward = np.zeros((n, reach))
        for i in range(length - 1, -1, -1):
            onward[sizes == i + 1] = np.eye(1, reach)
            paths = self.chance[:, i] * onward
            total = paths.sum(1)
            live = total > 0
            total[~live] = 1.0
            self.chance[:, i] = paths / total[:, None]
            onward[:, 1:] = onward[:, :-1] / total[:, None]
            onward[:, 0] = live
        self.upto = np.cumsum(self.chance, axis=2, dtype=np.float32)
        self.sizes = sizes

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """One path for each of ``words``: (word's place, step, piece length, piece id) and log probabilities."""
        _, length, reach = self.chance.shape
        upto, chance, piece = self.upto.reshape(-1, reach), self.chance.ravel(), self.piece.ravel()
        logs = np.zeros(len(words))
        who, cell = np.arange(len(words)), words * length
        ends = cell + self.sizes[words]
        steps = []
        for step in range(1 << 62):
            if not len(who):
                break
            u = uniform(seeds[who] + np.uint64(step + 1) * BASE)
            rows = upto.take(cell, 0)
            # Rounded sums may end just below 1, so the number is scaled to the sum.
            m = (rows >= (u * rows[:, -1]).astype(np.float32)[:, None]).argmax(1)
            chosen = cell * reach + m
            steps.append((who, np.full(len(who), step), m + 1, piece.take(chosen)))
            logs[who] += np.log(chance.take(chosen), dtype=np.float64)
            cell = cell + m + 1
            more = cell < ends[who]
            who, cell = who[more], cell[more]
        return *(np.concatenate(x) for x in zip(*steps)), logs

    def draw_other(self, word: int, known: list[tuple[int, ...]], u: np.ndarray) -> tuple[int, ...]:
        """A path (piece lengths) of ``word`` that is not among ``known``, by its probability."""
        at, path, left = 0, [], [(k, 0) for k in known]
        chance, size = self.chance[word], int(self.sizes[word])
        while at < size:
            free = chance[at].astype(np.float64)
            for k, step in left:
                free[k[step] - 1] -= self.probability(word, k[step:], at)
            free = np.where(free > 1e-6 * chance[at], np.maximum(free, 0.0), 0.0)
            total = np.cumsum(free)
            m = int(np.searchsorted(total, u[len(path) % len(u)] * total[-1])) + 1
            left = [(k, step + 1) for k, step in left if k[step] == m]
            path.append(m)
            at += m
        return tuple(path)

    def probability(self, word: int, path: tuple[int, ...], at: int = 0) -> float:
        p = 1.0
        for m in path:
            p *= float(self.chance[word, at, m - 1])
            at += m
        return float(p)


class PieceTable:
    """Pieces by a hash of their characters."""

    def __init__(self, vocabulary: Vocabulary, sharpness: float):
        usable = [(i, p.decode()) for i, (p, w) in enumerate(zip(vocabulary.pieces, vocabulary.weights)) if w > NEVER]
        keys = np.zeros(len(usable), np.uint64)
        for k, (_, text) in enumerate(usable):
            h = 0
            for c in text:
                h = (h * int(BASE) + ord(c) + 1) % (1 << 64)
            keys[k] = h
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([i for i, _ in usable], np.int32)[order]
        self.longest = max(len(t) for _, t in usable)
        # A factor per character changes all ways to write a word alike; it keeps long products near 1.
        weights, tilt = sharpness * np.array(vocabulary.weights), 3.0 * sharpness
        self.scaled = [np.exp(weights + tilt * (m + 1)).astype(np.float32) for m in range(self.longest)]
        self.scaled_byte = np.float32(np.exp(sharpness * -2.0 * np.log(len(vocabulary.pieces)) + tilt))
        slots = self.slot(self.keys)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[slots] = True
        # Each slot names one of its pieces; the few others are looked up in their own sorted list.
        self.holder = np.zeros(1 << FILTER_BITS, np.int32)
        self.holder[slots] = np.arange(len(slots))
        self.others = np.flatnonzero(self.holder[slots] != np.arange(len(slots)))

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys * MIX) >> np.uint64(64 - FILTER_BITS)

    def find(self, hashed: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, column, piece id) of the hashes that are pieces."""
        row, column = np.nonzero(inside & self.maybe[self.slot(hashed)])
        keys = hashed[row, column]
        at = self.holder[self.slot(keys)]
        hit = self.keys[at] == keys
        if len(self.others):
            missed = np.flatnonzero(~hit)
            place = np.searchsorted(self.keys[self.others], keys[missed])
            at[missed] = self.others[np.minimum(place, len(self.others) - 1)]
            hit[missed] = self.keys[at[missed]] == keys[missed]
        return row[hit], column[hit], self.ids[at[hit]]


class Encoder:
    def __init__(self, vocabulary: Vocabulary, samples: int, sharpness: float):
        self.vocabulary, self.samples = vocabulary, samples
        self.table = PieceTable(vocabulary, sharpness)

    def encode(self, texts: list[str | None], keys: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text its samples: (piece ids, log probability, log inclusion probability)."""
        held = [(UNIT.findall(" " + text) if text else [], key) for text, key in zip(texts, keys)]
        every = [u for units, _ in held for u in units]
        if not every:
            return [[(NO_PIECES, 0.0, 0.0)] for _ in held]
        distinct = list(dict.fromkeys(every))
        number = dict(zip(distinct, range(len(distinct))))
        which = np.fromiter(map(number.__getitem__, every), np.int64, len(every))
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        # Words of similar length share arrays, so that little of these is padding.
        group = np.ceil(np.log(np.maximum(sizes, 4) / 4) / np.log(1.2) - 1e-9).astype(np.int64)
        home, lattices = np.zeros(len(distinct), np.int64), {}
        for g in np.unique(group):
            members = np.flatnonzero(group == g)
            width = int(sizes[members].max())
            codes = np.array([distinct[i] for i in members], f"<U{width}").view(np.uint32).reshape(len(members), width)
            home[members] = np.arange(len(members))
            lattices[int(g)] = Lattices(codes.astype(np.uint64), sizes[members], self.table)

        counts = np.array([len(units) for units, _ in held])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        key = np.repeat(np.array([k for _, k in held], np.int64).view(np.uint64), counts)
        place = (np.arange(len(every)) - np.repeat(bounds[:-1], counts)).astype(np.uint64)
        home, group = home[which], group.astype(np.int16)[which]
        out: list = [[(NO_PIECES, 0.0, 0.0)] for _ in held]
        # Searches run side by side.  Each asks for random paths from some word on; one draw serves all.
        asking = []
        for t in np.flatnonzero(counts).tolist():
            lo = int(bounds[t])
            search = self._search(*held[t], lambda i, lo=lo: (lattices[int(group[lo + i])], int(home[lo + i])))
            asking.append((t, search, next(search)))
        for s in range(self.samples):
            wanted = np.zeros(len(every) + 1, np.int8)
            for t, _, begin in asking:
                wanted[bounds[t] + begin] += 1
                wanted[bounds[t + 1]] -= 1
            words = np.flatnonzero(np.cumsum(wanted[:-1], dtype=np.int8))
            seeds = mixed(key[words] + np.uint64((s + 1) * int(MIX) % (1 << 64))) + place[words] * MIX
            drawn, at, still = self._draw(group[words], home[words], lattices, seeds), 0, []
            for t, search, begin in asking:
                size = int(counts[t]) - begin
                try:
                    still.append((t, search, search.send(drawn.part(at, at + size))))
                except StopIteration as end:
                    out[t] = end.value
                at += size
            asking = still
        return out

    def _draw(self, group: np.ndarray, home: np.ndarray, lattices: dict[int, Lattices], seeds: np.ndarray) -> Paths:
        """An independent path for every word, given by its lattice group and place there."""
        parts, logs = [(NO_PIECES.astype(np.int64),) * 3 + (NO_PIECES,)], np.zeros(len(group))
        for g, lattice in lattices.items():
            mine = np.flatnonzero(group == g)
            if not len(mine):
                continue
            places, *path, logs[mine] = lattice.draw(home[mine], seeds[mine])
            parts.append((mine[places], *path))
        word, step, length, piece = (np.concatenate(x) for x in zip(*parts))
        begins = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(group)))])
        at = begins[word] + step
        pieces, lengths = np.empty(len(at), np.int32), np.empty(len(at), np.int64)
        pieces[at], lengths[at] = piece, length
        return Paths(pieces, lengths, begins, logs)

    def _search(self, units: list[str], key: int, lattice_of) -> Generator[int, Paths, list[tuple[np.ndarray, float, float]]]:
        """Best-first search for the paths with the largest perturbed weights.

        Yields the word from which it needs a random path, and is sent that path.
        """
        n = len(units)
        noise = np.random.Generator(np.random.PCG64(key & (2**63 - 1)))
        found: list[tuple[Paths, float]] = []
        queues: list[np.ndarray] = []  # per found path: bound of the unexplored paths that leave it at each word
        known: list[dict[int, list[tuple[int, ...]]]] = []
        bound, begin, shut = float(noise.gumbel()), 0, []
        path = yield 0
        while True:
            # Paths that leave this one before ``begin`` belong to the path it came from.
            logs = path.logs[begin:]
            before = np.cumsum(np.concatenate([[0.0], path.logs[:-1]]))[begin:]
            with np.errstate(divide="ignore"):
                rest = np.log(np.maximum(-np.expm1(logs), 0.0))
                if shut:
                    lattice, word = lattice_of(begin)
                    taken = sum(lattice.probability(word, s) for s in shut)
                    rest[0] = np.log(1 - taken) if taken < 1 - 1e-6 else NEVER
            rest[np.abs(logs) < 1e-6] = NEVER  # the only way to write the word
            mass = before + rest
            queue = np.full(n, NEVER)
            open_ = np.flatnonzero(mass > NEVER)
            queue[begin + open_] = -np.logaddexp(-bound, np.log(noise.exponential(size=len(open_))) - mass[open_])
            found.append((path, float(path.logs.sum())))
            queues.append(queue)
            known.append({begin: shut} if shut else {})
            tops = [float(q.max()) for q in queues]
            parent = int(np.argmax(tops))
            bound = tops[parent]
            if len(found) == self.samples or bound == NEVER:
                break
            begin = int(np.argmax(queues[parent]))
            queues[parent][begin] = NEVER
            old = found[parent][0]
            shut = known[parent].get(begin) or [old.lengths_of(begin)]
            lattice, word = lattice_of(begin)
            other = lattice.draw_other(word, shut, noise.random(64))
            at = np.cumsum((0, *other))[:-1]
            pieces = lattice.piece[word, at, np.array(other) - 1]
            path = old.turn(begin, pieces, np.array(other), float(np.log(lattice.probability(word, other))), (yield begin + 1))
            shut = [*shut, other]
        out = []
        for path, log in found:
            gap = log - bound if bound > NEVER else np.inf
            # log(1 - exp(-exp(gap))), which is close to gap when gap is far below zero
            inclusion = gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 30.0)))))
            out.append((self._ids(path, units), log, inclusion))
        return out

    def _ids(self, path: Paths, units: list[str]) -> np.ndarray:
        """Piece ids of a path, with characters that have no piece as bytes."""
        bare = np.flatnonzero(path.pieces < 0)
        if not len(bare):
            return path.pieces
        text, at = "".join(units), np.cumsum(path.lengths) - path.lengths
        encoded = [text[i].encode("utf-8", "replace") for i in at[bare]]
        counts = np.ones(len(path.pieces), np.int64)
        counts[bare] = [len(b) for b in encoded]
        ids = np.repeat(path.pieces, counts)
        ids[ids < 0] = np.array(self.vocabulary.byte_ids, np.int32)[np.frombuffer(b"".join(encoded), np.uint8)]
        return ids


@dataclass
class Paths:
    """Pieces of a run of words: ids, lengths, where each word begins, and log probabilities."""

    pieces: np.ndarray
    lengths: np.ndarray
    begins: np.ndarray
    logs: np.ndarray

    def part(self, lo: int, hi: int) -> Paths:
        a, b = self.begins[lo], self.begins[hi]
        return Paths(self.pieces[a:b], self.lengths[a:b], self.begins[lo : hi + 1] - a, self.logs[lo:hi])

    def lengths_of(self, word: int) -> tuple[int, ...]:
        return tuple(self.lengths[self.begins[word] : self.begins[word + 1]].tolist())

    def turn(self, word: int, pieces: np.ndarray, lengths: np.ndarray, log: float, after: Paths) -> Paths:
        """This path up to ``word``, then the given pieces, then ``after``, a path of the words behind."""
        a = self.begins[word]
        join = lambda x, y, z: np.concatenate([x[:a], y, z])
        begins = np.concatenate([self.begins[: word + 1], after.begins + a + len(pieces)])
        logs = np.concatenate([self.logs[:word], [log], after.logs])
        return Paths(join(self.pieces, pieces, after.pieces), join(self.lengths, lengths, after.lengths), begins, logs)


def decode_ids(rows: pa.ListArray, pieces: pa.LargeBinaryArray) -> list[str | None]:
    """The text of each row of piece ids; the pieces of all rows are laid end to end at once."""
    joined = pieces.take(rows.values)
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[rows.offsets.to_numpy()].tolist()
    held = memoryview(data or b"")
    # The first byte is the space that encoding puts before every text.
    return [str(held[a + 1 : b], "utf-8", "replace") if ok else None for a, b, ok in zip(ends, ends[1:], rows.is_valid().to_pylist())]


_held: dict = {}


def _encoder(vocabulary: Vocabulary, samples: int, sharpness: float) -> Encoder:
    """The encoder of these settings; each worker process builds it once."""
    settings = (hash(vocabulary), samples, sharpness)
    if settings not in _held:
        _held.clear()
        _held[settings] = Encoder(vocabulary, samples, sharpness)
    return _held[settings]


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that piece ids stand for."""

    @F.arrow_udf("string")
    def joined(rows: pa.Array) -> pa.Array:
        return pa.array(decode_ids(rows, pa.array(vocabulary.pieces, pa.large_binary())), pa.string())

    return joined(ids)


def _portions(texts: pa.Array) -> list[tuple[int, int]]:
    """(first row, rows) of portions of about BATCH_BYTES; a longer text is whole in its portion."""
    before = np.cumsum([0, *pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)])[:-1]
    begins = np.flatnonzero(np.diff(before // BATCH_BYTES, prepend=-1)).tolist()
    return [(a, b - a) for a, b in zip(begins, [*begins[1:], len(texts)])]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, samples: int = 2, sharpness: float = 1.0) -> DataFrame:
    """``(doc_id, sample, ids, log_probability, log_inclusion, restores)``, one row per sampled segmentation.

    Each document has up to ``samples`` distinct ones, by falling perturbed weight.  Above 1,
    ``sharpness`` favours long pieces.  The doc_id seeds a document's random numbers.  Every
    sample is decoded again: ``restores`` says whether that gives the text (NULL counts as empty).
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("key"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = _encoder(vocabulary, samples, sharpness)
        pieces = pa.array(vocabulary.pieces, pa.large_binary())
        for batch in batches:
            for begin, count in _portions(batch["text"]):
                part = batch.slice(begin, count)
                texts = part["text"].to_pylist()
                found = encoder.encode(texts, part["key"].to_pylist())
                flat = [s for row in found for s in row]
                ids = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *(len(s[0]) for s in flat)]), pa.int32()), pa.array(np.concatenate([s[0] for s in flat]), pa.int32())
                )
                owner = np.repeat(np.arange(len(found)), [len(row) for row in found])
                order = pa.array([k for row in found for k in range(len(row))], pa.int32())
                logs = (pa.array([s[k] for s in flat], pa.float64()) for k in (1, 2))
                restores = pa.array([back == (texts[i] or "") for i, back in zip(owner, decode_ids(ids, pieces))])
                columns = [part["doc_id"].take(pa.array(owner)), order, ids, *logs, restores]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "ids", "log_probability", "log_inclusion", "restores"])
                del texts, found, flat, ids, owner, order, columns
            release_memory()

    return rows.mapInArrow(encoded, f"doc_id {kind}, sample int, ids array<int>, log_probability double, log_inclusion double, restores boolean")
