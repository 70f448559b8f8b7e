"""The corpus queries and the pipeline over a small folder of tables, against plain computations."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from dimhistory.llm import queries
from dimhistory.llm.personal_data import BASE_KINDS
from test_corpus import plain_fingerprint, roots
from test_documents import labelled, plain_counts, plain_spans, prose

COPY, CAPITALS, QUOTATION, MISSING, EMPTY, CONTACT = range(400, 406)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder, texts by doc_id, and labels by doc_id.  All texts are made up."""
    rng = random.Random(20)
    rows = labelled(rng, 400)
    texts = {i: text for i, text, *_ in rows}
    item = " ".join(f"term{rng.randrange(5000)}" for _ in range(30))
    texts |= {
        COPY: texts[1],
        CAPITALS: texts[5].upper(),
        QUOTATION: f"{prose(rng, 40)} {item} {prose(rng, 40)}",
        MISSING: None,
        EMPTY: "",
        CONTACT: f"{prose(rng, 30)} Write to ann@example.org or call +1 (499) 555-6503.",
    }
    folder = str(tmp_path_factory.mktemp("corpus"))
    sources = ("b", "a", None, "c", "b", "b")
    docs = [(i, text, "en", sources[i % 6], len(text or "")) for i, text in texts.items()]
    labels = {i: (quality, toxic) for i, _, quality, toxic in rows}
    write = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    write("documents", docs, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    write("labels", [(i, *both) for i, both in labels.items()], "doc_id bigint, quality int, toxic int")
    write("benchmark", [(7, item), (8, None), (9, "")], "item_id bigint, text string")
    return folder, texts, labels


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def rows_of(found, columns, texts):
    """The rows by doc_id, one for each document."""
    assert found.columns[: len(columns)] == columns
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


@pytest.mark.parametrize("query,label,folds,out", [(queries.document_quality, 0, 3, 1), (queries.document_toxicity, 1, 5, 0)])
def test_scores_of_held_out_documents(spark, tables, query, label, folds, out):
    folder, texts, labels = tables
    rows = rows_of(query(spark, folder), ["doc_id", "held_out", "score", "predicted"], texts)
    for i, r in rows.items():
        assert r.held_out == (fold(i, folds) == out) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    held = [i for i in labels if rows[i].held_out]
    assert sum(rows[i].predicted == labels[i][label] for i in held) > 0.97 * len(held)


def test_repetition_counts_and_verdicts(spark, tables):
    folder, texts, _ = tables
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = rows_of(queries.repetition_rules(spark, folder), ["doc_id", *counts, "base_failed", "kept"], texts)
    for i, r in rows.items():
        n, *_, repeated = plain = plain_counts(texts[i] or "")
        assert tuple(r[c] for c in counts) == plain
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and not (r.base_failed and r.kept)


def test_shards_are_near_equal_in_bytes(spark, tables):
    folder, texts, _ = tables
    rows = rows_of(queries.document_shards(spark, folder), ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"], texts)
    held, places = Counter(), defaultdict(list)
    for i, r in rows.items():
        raw = (texts[i] or "").encode()
        assert (r["size"], r.law, r.grown_shard) == (len(raw) + 1, "bytes", None)
        assert texts[i] is None or r.text_crc32 == zlib.crc32(raw)
        held[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert sorted(held) == list(range(16)) and max(held.values()) - min(held.values()) <= 2 * max(r["size"] for r in rows.values())
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_groups_match_all_pairs_of_fingerprints(spark, tables):
    folder, texts, _ = tables
    rows = rows_of(queries.near_duplicate_groups(spark, folder), ["doc_id", "fingerprint", "component_id"], texts)
    prints = {i: plain_fingerprint(text or "") for i, text in texts.items()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in rows.items()} == roots(prints, links)
    assert rows[COPY].component_id == 1 and rows[CAPITALS].component_id == 5


def test_digest_of_personal_data(spark, tables):
    folder, texts, _ = tables
    columns = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
    for i, r in rows_of(queries.personal_data_spans(spark, folder), columns, texts).items():
        spans = plain_spans(texts[i] or "")
        listed = [f"{kind}:{start}:{end}" for kind in ("email", "ip", "card", "phone") for start, end in spans[kind]]
        assert [r[f"n_{kind}"] for kind in BASE_KINDS] == [len(spans[kind]) for kind in BASE_KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(r.spans.split(","))
        assert len(listed) == 2 * (i == CONTACT)


def test_copies_lose_their_lines_and_quotations_are_listed(spark, tables):
    folder, texts, _ = tables
    rows = rows_of(queries.deduplicated_lines(spark, folder), ["doc_id", "text", "removed_lines"], texts)
    assert {i: (r.text, r.removed_lines) for i, r in rows.items()} == {i: (text, 0) for i, text in texts.items()} | {COPY: ("", 1)}
    assert [(r.doc_id, r.item_id) for r in queries.benchmark_quotations(spark, folder).collect()] == [(QUOTATION, 7)]


def test_mix_meets_its_targets(spark, tables):
    folder, texts, _ = tables
    rows = rows_of(queries.source_mix(spark, folder), ["doc_id", "size", "source_size", "target", "taken"], texts)
    sizes, taken, target = Counter(), Counter(), {}
    for i, r in rows.items():
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")) and r.taken in (0, r["size"], 2 * r["size"])
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in rows.values())
    weights, full = {"a": 3, "b": 1, "c": 2, None: 3}, {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        shares = {s: left * w / sum(x for t, x in weights.items() if t not in full) for s, w in weights.items() if s not in full}
        over = {s: 2.0 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(shares | full)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_segmentations_of_every_document(spark, tables):
    folder, texts, _ = tables
    rows = queries.sampled_segmentations(spark, folder).collect()
    assert all(r.restores for r in rows)
    assert Counter(r.doc_id for r in rows) == {i: 2 if text else 1 for i, text in texts.items()}


def test_pipeline_keeps_one_clean_copy_of_everything(spark, tables):
    """The copy loses its only line; of the documents without words the first stays."""
    folder, texts, _ = tables
    toxic = {r.doc_id for r in queries.document_toxicity(spark, folder).where("predicted = 1").collect()}
    found = corpus_pipeline.run(spark, folder)
    assert len(toxic) > 100 and {r.doc_id for r in found.collect()} == set(texts) - toxic - {CAPITALS, QUOTATION, MISSING, EMPTY}


def test_pipeline_of_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
