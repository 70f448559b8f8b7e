"""Toxicity from a weighted finite-state grammar over clauses.

Words are mapped to symbols (insult, threat, target, negation, report, word).  Three small
transducers read each clause's symbols: one tells insults aimed at a person from bare ones and
completes threats ("kill ... you"), one marks what follows a negation, one marks reported speech.
Their composition is a single state table, compiled once, that names the pattern of every match.
Each pattern has a weight of its own, learned from the labelled documents; a document scores the
weighted evidence of its patterns.

The insult lexicon is learned from a bounded sample of labelled documents (``max_rows``): word
beginnings and whole words that follow many *different* words in toxic documents and next to
none in others.  Counting different neighbours makes copies of one document count once, and
beginnings catch inflected and compounded forms that the sample lacks.

Defined results for odd input: NULL and empty texts have no clauses and get the score of a
text without matches; repeated rows get equal scores; texts of any length are read whole.
With labels of one class only, ``fit`` raises ``ValueError``; without any labelled document, no text is
toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import materialize
from dimhistory.llm.quality_classifier import calibrate
from dimhistory.llm.sampling import labelled_sample

CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+")

# Cue words by symbol, in English, German, French and Spanish.
CUES = {
    "threat": "kill hurt destroy beat stab shoot crush töten umbringen schlagen vernichten tuer frapper détruire matar golpear destruir",
    "target": "you your he she him her they them du dich ihr euch er tu toi vous il elle ils tú usted ustedes él ella ellos",
    "negation": "not never no isn aren wasn don doesn nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "report": "said says called wrote quoted claimed sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió",
}
SYMBOL_OF = {word: symbol for symbol, words in CUES.items() for word in words.split()}
SYMBOLS = ("word", "insult", *CUES)

# What a match can be, with the weight it has before anything is learned.
PATTERNS = {"bare": 1.0, "aimed": 1.3, "threat": 1.0, "negated": 0.5, "reported": 0.7}

# A transducer maps (state, symbol) to (next state, name of a pattern or ""); state 0 starts.
Transducer = dict[tuple[int, str], tuple[int, str]]


def person_transducer(near: int = 4) -> Transducer:
    """States 1..near: words left since a target.  States -1..-near: words left since a threat."""
    table: Transducer = {}
    for state in range(-near, near + 1):
        faded = state - (state > 0) + (state < 0)
        for symbol in SYMBOLS:
            table[state, symbol] = (faded, "")
        table[state, "insult"] = (faded, "aimed" if state > 0 else "bare")
        table[state, "target"] = (near, "threat" if state < 0 else "")
        table[state, "threat"] = (-near, "")  # counts once its target follows
    return table


def scope_transducer(cue: str, reach: int, pattern: str) -> Transducer:
    """Names everything within ``reach`` words after ``cue``."""
    table: Transducer = {}
    for state in range(reach + 1):
        for symbol in SYMBOLS:
            table[state, symbol] = (max(state - 1, 0), pattern if state else "")
        table[state, cue] = (reach, "")
    return table


def compose(parts: list[Transducer]) -> tuple[list[list[int]], list[list[int]]]:
    """One table for transducers that read the same symbols: next state and number of the pattern.

    The first one finds matches (-1: none); the last of the others that names one renames it.
    """
    start = (0,) * len(parts)
    number, todo, rows = {start: 0}, [start], []
    names = list(PATTERNS)
    while todo:
        states = todo.pop(0)
        row = []
        for symbol in SYMBOLS:
            steps = [t[s, symbol] for t, s in zip(parts, states)]
            after = tuple(s for s, _ in steps)
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append((number[after], names.index([p for _, p in steps if p][-1]) if steps[0][1] else -1))
        rows.append(row)
    return [[s for s, _ in r] for r in rows], [[p for _, p in r] for r in rows]


GRAMMAR = compose([person_transducer(), scope_transducer("negation", 3, "negated"), scope_transducer("report", 12, "reported")])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, and of whole words (ending in "$"), and of the patterns."""

    lexicon: dict[str, float]
    threat_weight: float = 4.0
    patterns: tuple[float, ...] = tuple(PATTERNS.values())
    shift: float = -1.0
    openings: frozenset = field(default=frozenset())
    longest: int = 0

    @staticmethod
    def of(lexicon: dict[str, float], **more) -> ToxicityModel:
        openings = frozenset(k[:SHORTEST] for k in lexicon)
        return ToxicityModel(lexicon, openings=openings, longest=max(map(len, lexicon), default=0), **more)

    def weight(self, word: str) -> float:
        """Weight of the longest entry that the word begins with; 0 if there is none."""
        if word[:SHORTEST] not in self.openings:
            return 0.0
        if whole := self.lexicon.get(word + "$"):
            return whole
        for k in range(min(len(word), self.longest), SHORTEST - 1, -1):
            if found := self.lexicon.get(word[:k]):
                return found
        return 0.0


SHORTEST, LONGEST = 3, 8


def clause_matches(text: str | None, model: ToxicityModel) -> list[list[float]]:
    """Weight of each pattern in every clause that matches the grammar."""
    lowered = (text or "").lower()
    words = set(WORD.findall(lowered))
    known = {w: v for w in words if w[:SHORTEST] in model.openings and (v := model.weight(w))}
    if not known and not any(SYMBOL_OF.get(w) == "threat" for w in words):
        return []
    after, patterns = GRAMMAR
    found = []
    for clause in CLAUSE.split(lowered):
        state, totals = 0, [0.0] * len(PATTERNS)
        for word in WORD.findall(clause):
            weight = known.get(word)
            at = SYMBOLS.index("insult" if weight else SYMBOL_OF.get(word, "word"))
            if patterns[state][at] >= 0:
                totals[patterns[state][at]] += weight or model.threat_weight
            state = after[state][at]
        if any(totals):
            found.append(totals)
    return found


def evidence(text: str | None, model: ToxicityModel) -> list[float]:
    """How much of each pattern a text has; more of the same adds less and less."""
    matches = clause_matches(text, model)
    return np.log1p(np.sum(matches, axis=0)).tolist() if matches else [0.0] * len(PATTERNS)


def learn_lexicon(sample: DataFrame, support: int = 5, least_weight: float = 4.0) -> dict[str, float]:
    """Word beginnings and words that mark label 1 in ``sample(text, label)``.

    An entry's weight is the log ratio of its shares of distinct left neighbours in the two
    classes.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.when(i > 0, F.get(F.col("words"), i - 1)).alias("before")))
    seen = sample.select("label", words.alias("words")).select("label", F.explode(pairs).alias("p")).select("label", "p.*").distinct()
    count = lambda c: F.sum((F.col("label") == c).cast("bigint"))
    by_word = materialize(sample.sparkSession, seen.groupBy("word").agg(count(1).alias("toxic"), count(0).alias("clean")), "words")
    total = by_word.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total.toxic or not total.clean:
        raise ValueError("labels of both classes are needed")
    lengths = F.filter(F.array(*map(F.lit, range(SHORTEST, LONGEST + 1))), lambda k: k <= F.length("word"))
    entries = F.explode(F.concat(F.transform(lengths, lambda k: F.substring("word", F.lit(1), k)), F.array(F.concat("word", F.lit("$")))))
    weight = F.log((F.col("toxic") + 0.5) / (total.toxic + 1)) - F.log((F.col("clean") + 0.5) / (total.clean + 1))
    terms = (
        by_word.where(F.length("word") >= SHORTEST)
        .select(entries.alias("entry"), "toxic", "clean")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("entry", "toxic", weight.alias("weight"))
        .where((F.col("toxic") >= support) & (F.col("weight") >= least_weight))
    )
    return {r.entry: r.weight for r in terms.collect()}


def fit_patterns(found: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[tuple[float, ...], float]:
    """Weight of each pattern and shift of a logistic curve, by Newton steps.

    A pattern that the sample hardly has keeps its place among the others: the weights are drawn
    towards their first values, scaled by what all patterns together are worth.
    """
    first = np.array(list(PATTERNS.values()))
    slope, shift = calibrate(found @ first, labels)
    prior = np.append(first * slope, shift)
    rows, pull, w = np.column_stack([found, np.ones(len(found))]), np.append(np.full(len(first), ridge), 0.01), prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        gradient = rows.T @ (p - labels) + pull * (w - prior)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(pull), gradient)
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(np.maximum(w[:-1], 0.0).tolist()), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> ToxicityModel:
    """Learn the lexicon and the pattern weights on about ``max_rows`` rows of ``labels(doc_id, label)``."""
    sample = materialize(docs.sparkSession, labelled_sample(docs, labels, max_rows), "sample")
    if sample.isEmpty():
        return ToxicityModel.of({})
    model = ToxicityModel.of(learn_lexicon(sample))
    rows = sample.select("label", _evidence(F.col("text"), model).alias("found")).toArrow()
    patterns, shift = fit_patterns(np.array(rows["found"].to_pylist(), float), np.array(rows["label"].to_pylist(), float))
    return ToxicityModel.of(model.lexicon, patterns=patterns, shift=shift)


def _evidence(text: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("array<double>")
    def weighed(texts: pa.Array) -> pa.Array:
        return pa.array([evidence(t.as_py(), model) for t in texts], pa.list_(pa.float64()))

    return weighed(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        sums = np.array([np.dot(evidence(t.as_py(), model), model.patterns) for t in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(sums + model.shift, -30, 30))))

    return scored(text)
