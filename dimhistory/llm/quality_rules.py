"""Repetition rules: how much of a text lies inside repeated word sequences and lines.

Word hashes are combined into rolling hashes of several sequence lengths; a character counts
as repeated when it belongs to a sequence (or line) that already occurred earlier in its text.

Defined results for odd input: a NULL or empty text has no words, so every count is zero and
the base rule (fewer than ten words) fails; repeated rows get equal results; texts of any
length are measured whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import add_fields

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
WINDOW = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest share of a text's word characters inside repeated sequences, by length in words."""

    sequences: tuple[tuple[int, float], ...] = ((5, 0.15), (6, 0.14), (7, 0.13), (8, 0.12), (9, 0.11), (10, 0.10))
    lines: float = 0.20
    min_words: int = 10
    repeat_word_percent: int = 20


FIELDS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("repeated_share", pa.float64()),
        ("dup_line_share", pa.float64()),
    ]
)
RETURNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, repeated_share double, dup_line_share double"
)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mask of the ``n`` words inside the sequences of ``length`` words that begin at ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:n]) > 0


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every hash that occurs twice or more, and of its second and later occurrences."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    later = order[1:][same]
    return np.union1d(later, order[:-1][same]), later


def measure(text: str | None, limits: RepetitionLimits) -> tuple:
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()  # splits at the six ASCII white-space characters
    n = len(words)
    word_chars = len(text or "") - (len(raw) - len(raw.translate(None, SPACES)))
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))

    seen: set[bytes] = set()
    repeated_lines = []
    for line in raw.split(b"\n"):
        if line.strip():
            if line in seen:
                repeated_lines.append(line)
            seen.add(line)

    n_repeat, worst, over = 0, 0.0, False
    if n > WINDOW:
        hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        rolling, lengths = hashes, None
        limit = dict(limits.sequences)
        for k in range(2, max(WINDOW, *limit) + 1):
            if k > n:
                break
            rolling = rolling[:-1] * MULTIPLIER + hashes[k - 1 :]
            if k != WINDOW and k not in limit:
                continue
            every, later = repeats(rolling)
            if not len(later):
                if k >= WINDOW:
                    break  # a longer sequence cannot repeat either
                continue
            if k == WINDOW:
                n_repeat = int(covered(every, k, n).sum())
            if k in limit:
                if lengths is None:
                    lengths = np.fromiter((len(w.decode("utf-8")) for w in words), np.int64, n)
                share = float(lengths[covered(later, k, n)].sum()) / max(word_chars, 1)
                worst = max(worst, share)
                over = over or share > limit[k]

    line_share = sum(len(x.decode("utf-8")) for x in repeated_lines) / max(len(text or ""), 1)
    failed = n < limits.min_words or 100 * n_repeat > limits.repeat_word_percent * n
    kept = not failed and not over and line_share <= limits.lines
    return n, word_chars, n_symbols, len(repeated_lines), n_repeat, failed, kept, worst, line_share


def repetition(text: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Struct column with a text's counts, repeated shares and verdict."""

    @F.arrow_udf(RETURNS)
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py(), limits) for t in texts]
        columns = list(zip(*rows)) or [()] * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FIELDS)], fields=list(FIELDS))

    return measured(text)


def apply_rules(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """``docs`` with the columns of ``repetition``; columns of these names are replaced."""
    return add_fields(docs, repetition(F.col("text"), limits), [f.name for f in FIELDS])
