"""Personal data: base patterns joined by a skip-chain conditional random field.

The base patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers.
The random field then labels the remaining *candidate tokens* of a document (tokens with a
digit or an at sign): its unary potentials come from a token's shape and the words before it,
its chain potentials link neighbouring candidates, and its skip potentials link distant
candidates that are equal or end in the same digits.  Loopy belief propagation over these
links makes labels agree within a document, so a phone number written once in full and later
without its country code, or a key shown once after "password=" and later alone, is found
both times.  Spans of the base patterns enter as observed labels and are always kept.

Work per document is linear in its length: patterns are anchored so that they cannot
backtrack over long runs, and equal tokens are linked in a ring through their group instead
of pair by pair.  A group with an observed member has a shared label node instead, linked to
all others, so that the observed label reaches each of them however often the token is repeated.

Defined results for odd input: NULL and empty texts have no spans; repeated rows get equal
results; texts of any length are searched whole.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.columns import add_fields

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
LABELS = ("none", *KINDS)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
# A match can only begin at the start of a run of digits, so later starts are not tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"""(?<![^\s"'=:,;<>()\[\]])[^\s"'=:,;<>()\[\]]*[0-9@][^\s"'=:,;<>()\[\]]*""")
NOT_DIGIT = re.compile(r"[^0-9]+")

SECRET_CUES = re.compile(r"(?:password|passwd|secret|token|api[_-]?key|access[_-]?key|bearer)\W{0,6}$", re.IGNORECASE)
PHONE_CUES = re.compile(r"(?:phone|tel|call|mobile|fax|whatsapp)\W{0,6}$", re.IGNORECASE)
CUE_REACH = 24


@dataclass(frozen=True)
class FieldWeights:
    """Log potentials of the random field, and how long messages are passed."""

    plain: float = 2.0  # for "none" on any candidate
    secret_shape: float = 4.0  # long token mixing letters and digits
    secret_cue: float = 3.0  # after "password", "token" and the like
    phone_shape: float = 1.0  # seven or more digits grouped as a phone number
    phone_cue: float = 2.5
    chain: float = 0.3  # neighbouring candidates share a label
    skip: float = 4.0  # equal or similar candidates share a label
    observed: float = 12.0  # spans of the base patterns
    rounds: int = 12
    damping: float = 0.3
    accept: float = 0.8  # smallest marginal of a reported span


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right: for each at sign, the run before it and the domain after it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            found.append((start, m.end()))
            free = m.end()
        at = text.find("@", free)
    return found


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    spans = {"email": emails(text), "ip": [], "card": [], "phone": []}
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans["ip"].append(m.span())
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans["card"].append(m.span())
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans["phone"].append(m.span())
    return spans


def candidates(text: str, base: dict) -> list[tuple[int, int, int]]:
    """(start, end, observed label) of each base span and each other token with a digit or an at sign."""
    taken = sorted((s, e, LABELS.index(k)) for k, spans in base.items() for s, e in spans)
    nodes, i, reach = list(taken), 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        end = start + len(m[0].rstrip(".!?"))
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if start >= reach and end > start:
            nodes.append((start, end, 0))
    return sorted(nodes)


def unary(text: str, nodes: list, w: FieldWeights) -> np.ndarray:
    scores = np.zeros((len(nodes), len(LABELS)))
    scores[:, 0] = w.plain
    secret, phone = LABELS.index("secret"), LABELS.index("phone")
    for i, (start, end, observed) in enumerate(nodes):
        if observed:
            scores[i] = 0.0
            scores[i, observed] = w.observed
            continue
        token, before = text[start:end], text[max(0, start - CUE_REACH) : start]
        digits = sum(map(str.isdigit, token))
        letters = sum(map(str.isalpha, token))
        scores[i, 1 : 1 + len(BASE_KINDS)] = -1.0
        if len(token) >= 16 and letters >= 4 and digits >= 2 and token.isascii() and token.isalnum():
            scores[i, secret] += w.secret_shape
        elif len(token) < 6 or digits < 1:
            scores[i, secret] -= 4.0
        if digits >= 7 and not letters:
            scores[i, phone] += w.phone_shape
        elif digits < 6 or letters:
            scores[i, phone] -= 6.0
        if len(token) >= 6 and SECRET_CUES.search(before):
            scores[i, secret] += w.secret_cue
        if digits >= 6 and PHONE_CUES.search(before):
            scores[i, phone] += w.phone_cue
    return scores


def links(text: str, nodes: list, w: FieldWeights) -> tuple[list[tuple[int, int, float]], np.ndarray]:
    """Chain links between neighbours, skip links between equal tokens and equal last digits.

    The shared label nodes of groups with an observed member are numbered after ``nodes``;
    their scores are returned with the links.
    """
    edges = {(i, i + 1): w.chain for i in range(len(nodes) - 1)}
    groups = defaultdict(list)
    for i, (start, end, _) in enumerate(nodes):
        token = text[start:end]
        groups["=" + token.casefold()].append(i)
        digits = NOT_DIGIT.sub("", token)
        if len(digits) >= 7 and not any(map(str.isalpha, token)):
            groups["#" + digits[-7:]].append(i)
    shared = []
    for members in groups.values():
        observed = [nodes[i][2] for i in members if nodes[i][2]]
        if observed:
            # As strong as both links of a ring; the node's own score outweighs all that comes back.
            edges |= {(i, len(nodes) + len(shared)): 2 * w.skip for i in members if not nodes[i][2]}
            shared.append(np.bincount(observed, minlength=len(LABELS)) * (w.observed + 2 * w.skip * len(members)))
            continue
        ring = zip(members, members[1:] + members[:1]) if len(members) > 2 else zip(members, members[1:])
        for a, b in ring:
            edges[min(a, b), max(a, b)] = w.skip
    return [(a, b, v) for (a, b), v in edges.items()], np.array(shared).reshape(-1, len(LABELS))


def marginals(scores: np.ndarray, edges: list[tuple[int, int, float]], w: FieldWeights) -> np.ndarray:
    """Loopy sum-product belief propagation with one "same label" potential per link."""
    if edges:
        a, b, v = (np.array(x) for x in zip(*edges))
        src, dst = np.concatenate([a, b]), np.concatenate([b, a])
        gain = np.expm1(np.concatenate([v, v]))[:, None]
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        messages = np.zeros((len(src), scores.shape[1]))
        for _ in range(w.rounds):
            belief = scores.copy()
            np.add.at(belief, dst, messages)
            out = belief[src] - messages[back]
            p = np.exp(out - out.max(1, keepdims=True))
            new = np.log(p.sum(1, keepdims=True) + gain * p)
            new -= new.max(1, keepdims=True)
            step = w.damping * messages + (1 - w.damping) * new
            still = np.abs(step - messages).max() < 1e-3
            messages = step
            if still:
                break
        scores = scores.copy()
        np.add.at(scores, dst, messages)
    p = np.exp(scores - scores.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def find(text: str | None, w: FieldWeights = FieldWeights()) -> tuple[dict, dict]:
    """Base spans by kind, and all spans by kind."""
    text = text or ""
    base = base_spans(text)
    spans = {k: list(base.get(k, [])) for k in KINDS}
    nodes = candidates(text, base)
    if any(not seen for _, _, seen in nodes):
        edges, shared = links(text, nodes, w)
        p = marginals(np.concatenate([unary(text, nodes, w), shared]), edges, w)
        for (start, end, seen), row in zip(nodes, p):
            best = int(row.argmax())
            if not seen and best and row[best] >= w.accept:
                spans[LABELS[best]].append((start, end))
    return base, {k: sorted(v) for k, v in spans.items()}


def as_text(spans: dict) -> str:
    return ",".join(f"{k}:{s}:{e}" for k in KINDS for s, e in spans.get(k, []))


FIELDS = pa.struct([*((f"n_{k}", pa.int64()) for k in BASE_KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])
RETURNS = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"


def personal_data(text: Column, weights: FieldWeights = FieldWeights()) -> Column:
    """Struct column: base counts, a digest of the base spans, and all spans as ``kind:start:end``."""

    @F.arrow_udf(RETURNS)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            base, spans = find(t.as_py(), weights)
            digest = hashlib.sha256(as_text(base).encode()).hexdigest()
            rows.append((*(len(base[k]) for k in BASE_KINDS), digest, as_text(spans)))
        columns = list(zip(*rows)) or [()] * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FIELDS)], fields=list(FIELDS))

    return found(text)


def find_personal_data(docs: DataFrame, weights: FieldWeights = FieldWeights()) -> DataFrame:
    """``docs`` with the columns of ``personal_data``; columns of these names are replaced."""
    return add_fields(docs, personal_data(F.col("text"), weights), [f.name for f in FIELDS])
