"""Periodic runs: stretches of a text that say the same sequence of words over and over.

A run has a smallest period ``q`` (words ``q`` apart are equal), is at least four periods and six
words long, and cannot be made longer.  Two words ``q`` apart inside a run begin equal sequences,
so runs are found by seed and extension: for lags from ``2**j`` to ``2**(j+1) - 1``, every word
sequence as long as the shortest such run is sure to repeat is indexed, each place is paired with
the next place of the same sequence, and the pair is extended both ways along its lag.  A table of
the furthest place covered at each lag keeps a run from being extended again by its other seeds.
The index leaves out sequences that occur once, so it shrinks quickly as they grow.

The sequences are longer than the lags they serve.  That makes the next place of a sequence in a
run lie exactly one smallest period away, so pairs grow with the text and never with the square
of a sequence's count, and multiples of a period are not reported.

Defined results for odd input: a NULL or empty text has no runs and collapses to an empty text;
repeated rows get equal results; texts of any length are searched whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import add_fields

PERIODS = 4
MIN_WORDS = 6
# Texts are searched together until they reach this many words; a longer text is searched alone.
WORDS_AT_ONCE = 200_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FIELDS = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])
RETURNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def pair_names(names: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose sequence and the one ``offset`` further both repeat, and a name for each pair."""
    left, right = names[:-offset], names[offset:]
    places = np.flatnonzero((left >= 0) & (right >= 0))
    return places, left[places] * (int(names.max(initial=0)) + 1) + right[places]


def renamed(n: int, places: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Small equal numbers for equal pairs at their places, and -1 where a pair occurs once."""
    names = np.full(n, -1, np.int64)
    _, numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    names[places] = np.where(counts[numbers] > 1, numbers, -1)
    return names


def seeds(names: np.ndarray, offset: int, lags: range) -> list[tuple[int, int]]:
    """Each place with the lag to the next place of its sequence, for the given lags, in order."""
    places, pairs = pair_names(names, offset)
    order = np.argsort(pairs, kind="stable")
    here, there = places[order[:-1]], places[order[1:]]
    lag = there - here
    hit = (pairs[order[:-1]] == pairs[order[1:]]) & (lag >= lags.start) & (lag < lags.stop)
    here, lag = here[hit], lag[hit]
    by_place = np.argsort(here)
    return list(zip(here[by_place].tolist(), lag[by_place].tolist()))


def equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays share, read in growing steps."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        differ = np.flatnonzero(a[done : min(done + step, n)] != b[done : min(done + step, n)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return n


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Every run of a sequence of numbers as ``(start, length, period)``, by start, then period."""
    found, n = [], len(words)
    names, width = renamed(n, np.arange(n), words), 1
    shortest = 1  # least lag of the current octave
    while PERIODS * shortest <= n:
        length = max(MIN_WORDS, PERIODS * shortest) - shortest
        while 2 * width <= length:
            names, width = renamed(n, *pair_names(names, width)), 2 * width
        furthest: dict[int, int] = {}
        for place, lag in seeds(names, length - width, range(shortest, 2 * shortest)) if length > width else []:
            if place < furthest.get(lag, 0):
                continue
            end = place + equal_ahead(words[place:], words[place + lag :])
            start = place - equal_ahead(words[:place][::-1], words[: place + lag][::-1])
            furthest[lag] = end
            if end + lag - start >= max(MIN_WORDS, PERIODS * lag):
                found.append((start, end + lag - start, lag))
        if names.max(initial=-1) < 0:
            break  # no sequence of this length repeats, so no longer one does
        shortest *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def search(texts: list[list[bytes]]) -> list[tuple[list[dict], str]]:
    """Runs and collapsed text of several texts, given as words.

    The texts are searched as one sequence with a number of its own between any two.
    """
    sizes = np.array([len(words) for words in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    known = pa.array([w for words in texts for w in [*words, None]], pa.binary()).dictionary_encode()
    numbers = known.indices.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    numbers[starts[1:] - 1] = len(known.dictionary) + np.arange(len(texts))
    found: list[list[dict]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    for start, length, period in runs_of(numbers):
        i = int(np.searchsorted(starts, start, side="right")) - 1
        first = start - int(starts[i])
        found[i].append({"start": first, "length": length, "period": period})
        dropped.setdefault(i, np.zeros(sizes[i], bool))[first + period : first + length] = True
    results = []
    for i, words in enumerate(texts):
        kept = words if i not in dropped else [words[k] for k in np.flatnonzero(~dropped[i])]
        results.append((found[i], b" ".join(kept).decode("utf-8")))
    return results


def periodic_runs(text: Column) -> Column:
    """Struct column with a text's runs and the text with each run cut to its first period."""

    @F.arrow_udf(RETURNS)
    def searched(texts: pa.Array) -> pa.Array:
        results, held, size = [], [], 0
        for text in texts:
            held.append((text.as_py() or "").encode("utf-8").split())  # splits at the six ASCII white-space characters
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                results += search(held)
                held, size = [], 0
        if held:
            results += search(held)
        columns = list(zip(*results)) or [()] * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FIELDS)], fields=list(FIELDS))

    return searched(text)


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words) and ``collapsed`` (the words that no
    run repeats, joined by one space); columns of these names are replaced."""
    return add_fields(docs, periodic_runs(F.col("text")), [f.name for f in FIELDS])
