"""Operations that judge one document at a time."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from dimhistory.llm import personal_data, quality_classifier, quality_rules, toxicity
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, score string"
WORDS = "river stone cloud light paper garden window yellow silent copper morning bridge".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "ed"]) for _ in range(n)) + "."


def random_text(rng, alphabet, longest):
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest)))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside)


def test_repetition_counts_match_a_plain_count():
    rng = random.Random(1)
    limits = quality_rules.RepetitionLimits()
    for _ in range(3000):
        text = random_text(rng, "ab  \n\t\x0b\x85é#|　", 80)
        assert quality_rules.measure(text, limits)[:5] == plain_counts(text)


def test_repetition_verdicts(spark):
    rng = random.Random(2)
    clean, line = prose(rng, 300), prose(rng, 12)
    rows = [(1, clean, "a"), (2, "\n".join([line] * 20), "a"), (3, None, "a"), (4, "", None), (1, clean, "a"), (5, "word " * 100_000, "a")]
    out = quality_rules.apply_rules(spark.createDataFrame(rows, DOCS).withColumn("Kept", F.lit("clash"))).collect()
    verdict = {(r.doc_id, r.base_failed, r.kept) for r in out}
    assert len(out) == 6 and verdict == {(1, False, True), (2, True, False), (3, True, False), (4, True, False), (5, True, False)}
    assert quality_rules.apply_rules(spark.createDataFrame([], DOCS)).count() == 0


def plain_spans(text):
    """The base patterns as plain regular expressions."""
    found = {k: [] for k in personal_data.BASE_KINDS}
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found["email"].append(m.span())
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0:
            found["card"].append(m.span())
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found["phone"].append(m.span())
    return found


def test_base_spans_match_plain_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = random_text(rng, "aZ0159..@@+- ()%_é\n", 45)
        assert personal_data.base_spans(text) == plain_spans(text)


def test_linked_tokens_share_their_label():
    # Made-up contact data and credentials.
    text = "Call +1 (499) 555-6503 today. Or write. Later the number 499-555-6503 came up; password=5197f409e51a76f6b0 was set, then 5197f409e51a76f6b0 again."
    base, spans = personal_data.find(text)
    shown = {k: [text[s:e] for s, e in v] for k, v in spans.items()}
    assert len(base["phone"]) == 1 and shown["phone"] == ["+1 (499) 555-6503", "499-555-6503"]
    assert shown["secret"] == ["5197f409e51a76f6b0"] * 2
    assert personal_data.find("In 2024 we sold 1,200 of 35 kinds for 12.50 each.")[1] == {k: [] for k in personal_data.KINDS}


@pytest.mark.parametrize("repeats", [1, 4, 100])
@pytest.mark.parametrize("forms", [["499-555-6503"], ["499-555-6503", "499.555.6503", "4995556503"]])
def test_a_full_number_reaches_all_its_short_forms(repeats, forms):
    # Made-up phone numbers.
    short = [forms[i % len(forms)] for i in range(repeats)]
    text = "Write to +1 (499) 555-6503 today. " + " ".join(f"In 2024 then {number} came up 17 times." for number in short)
    assert [text[s:e] for s, e in personal_data.find(text)[1]["phone"]] == ["+1 (499) 555-6503", *short]


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a@b.cd " * 3000 + "1" * 50_000, "x"), (3, "é a@b.cd", None), (None, "é a@b.cd", None)]
    out = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS).withColumn("spans", F.lit(0))).collect()
    assert Counter((r.doc_id, r.n_email) for r in out) == {(1, 0): 1, (2, 0): 1, (3, 3000): 1, (3, 1): 1, (None, 1): 1}
    assert {r.spans for r in out if r.n_email == 1} == {"email:2:8"}


def labelled(rng, n):
    """Clean and spoiled texts; the insults and the marks are made up."""
    rows = []
    for i in range(n):
        text, bad, rude = prose(rng, rng.randint(20, 120)), i % 4 == 0, i % 3 == 0
        if bad:
            text = " ".join(w + "$$$" for w in text.split())
        if rude:
            words = text.split()
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "grumbl" + rng.choice(["er", "ing", "ish", "ot"]))
            text = " ".join(words)
        rows.append((i, text, int(not bad), int(rude)))
    return rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_classifiers_on_held_out_rows(spark, name):
    data = spark.createDataFrame(labelled(random.Random(4), 600), "doc_id bigint, text string, quality int, toxic int")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = data.where(~held).select("doc_id", F.col(name).alias("label"))
    docs = data.select("doc_id", "text")
    if name == "quality":
        score = quality_classifier.quality(F.col("text"), quality_classifier.fit(docs, labels))
    else:
        score = toxicity.toxicity(F.col("text"), toxicity.fit(docs, labels))
    out = data.where(held).select(name, score.alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r[name] for r in out]) > 0.97
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "x" * 100_000, "")], DOCS).select(score.alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[0] == odd[1]


def test_classifiers_need_both_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "more text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id bigint, label int")
    for module in (quality_classifier, toxicity):
        with pytest.raises(ValueError):
            module.fit(docs, labels)
        module.fit(docs.limit(0), labels.limit(0))


def test_grammar_weighs_clauses():
    model = toxicity.ToxicityModel.of({"grumbl": 5.0})  # a made-up insult
    weight = lambda text: sum(np.dot(clause, model.patterns) for clause in toxicity.clause_matches(text, model))
    assert weight("you grumbler") > weight("the grumbler") > weight("not a grumbler") > 0
    assert weight("they said he is a grumbler") < weight("he is a grumbler")
    assert weight("I will kill you") > 0 == weight("they kill time")
    assert weight("I will kill time. You wait") == 0  # the clauses are apart
    assert weight("a grumbler. a grumbler") == 2 * weight("a grumbler")


def test_patterns_decide_where_words_are_equal():
    """Texts with the same made-up insult, toxic only when it is aimed at someone and not reported."""
    rng = random.Random(9)
    model = toxicity.ToxicityModel.of({"grumbl": 5.0})
    frames = [("You are a grumbler.", 1), ("She said you are a grumbler.", 0), ("The grumbler sat there.", 0), ("You are not a grumbler.", 0)]
    rows = [(prose(rng, 9) + " " + text, label) for text, label in frames for _ in range(50)]
    found = np.array([toxicity.evidence(text, model) for text, _ in rows])
    labels = np.array([label for _, label in rows], float)
    patterns, shift = toxicity.fit_patterns(found, labels)
    assert ((found @ patterns + shift > 0) == labels).all()
    together = found.sum(1)  # the words alone
    assert len(set(together.round(6))) == 1


def test_coverage_rejects_what_the_base_rule_keeps():
    """One in ten words repeats, which the base rule allows, but these words hold most of the characters."""
    heavy = [f"{'long' * 6}{i}" for i in range(14)]
    plain = [f"w{i}" for i in range(140)]
    text = " ".join([*heavy, *plain, *heavy])
    n_words, _, _, _, repeated, failed, kept, *_ = quality_rules.measure(text, quality_rules.RepetitionLimits())
    assert (n_words, repeated, failed, kept) == (168, 28, False, False)
    assert quality_rules.measure(" ".join([*heavy, *plain]), quality_rules.RepetitionLimits())[6]
