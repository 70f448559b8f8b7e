"""Operations that compare documents with each other or with given texts."""

import math
import os
import random
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from dimhistory.llm import components, decontamination, licences, line_dedup, segmentation, sharding, simhash_dedup
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, component_id string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)


def words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def roots(nodes, links):
    """Smallest node reachable from each node, by union and find."""
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.root for r in found} == roots(linked, [x for x in links if x[0] != x[1]]) and len(found) == len(linked)


def plain_fingerprint(text, n=3):
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    grams = [b" ".join(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 4, 50, 300, 700):
        text = " \n".join(words(rng, n, 30)).upper()
        assert simhash_dedup.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("distance,crowded", [(2, 200), (2, 2), (3, 2), (1, 2)])
def test_links_connect_all_close_fingerprints(spark, distance, crowded):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for seed in list(prints)[:12]:
        for _ in range(15):
            seed ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
            prints.add(seed)
    prints = sorted(simhash_dedup._signed(p) for p in prints)
    wanted = roots(prints, [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) % (1 << 64)).bit_count() <= distance])
    frame = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    links = [(r.a, r.b) for r in simhash_dedup.close_links(frame, distance, crowded).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= distance for a, b in links)
    assert roots(prints, links) == wanted


def test_near_duplicate_groups_of_odd_rows(spark):
    rng = random.Random(5)
    text = " ".join(words(rng, 400))
    rows = [(7, text), (3, text.upper()), (9, None), (8, ""), (6, " \n"), (4, " ".join(words(rng, 400))), (4, " ".join(words(rng, 400))), (None, text), (3, text.upper())]
    docs = docs_of(spark, rows)
    groups = Counter((r.doc_id, r.component_id) for r in simhash_dedup.group_near_duplicates(docs).collect())
    assert groups == {(7, 3): 1, (3, 3): 2, (None, 3): 1, (9, 6): 1, (8, 6): 1, (6, 6): 1, (4, 4): 2}
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 4, 6]
    assert simhash_dedup.drop_near_duplicates(docs_of(spark, [])).count() == 0


def test_repeated_passages_leave_the_later_document(spark):
    rng = random.Random(6)
    line = lambda: " ".join(words(rng, 9))
    shared, other, own = [line(), "Yes.", line()], [line(), line()], [line() for _ in range(9)]
    texts = {
        1: [own[0], *shared, own[1], "Yes."],
        2: [own[2], "Yes.", own[3], *shared],  # a short line alone stays, one inside a passage goes
        5: [*other, own[4], *shared],
        6: [*shared, own[5], *other],  # the passages in another order
        9: [own[6], own[6]],  # a repeat within one document stays
    }
    rows = [(k, "\n".join(v)) for k, v in texts.items()] + [(10, "\n".join(texts[1])), (11, None), (12, ""), (9, "\n".join(texts[9]))]
    rows += [(100 + i, own[7]) for i in range(1200)]  # one line in very many documents
    out = line_dedup.drop_repeated_lines(docs_of(spark, rows), removed="gone")
    assert out.columns == ["doc_id", "text", "component_id", "gone"] and out.count() == len(rows)
    got = {r.doc_id: (r.text, r.gone) for r in out.collect()}
    assert got[1] == ("\n".join(texts[1]), 0)
    assert got[2] == ("\n".join([own[2], "Yes.", own[3]]), 3)
    assert got[5] == ("\n".join([*other, own[4]]), 3)
    assert got[6] == (own[5], 5)
    assert got[9] == ("\n".join(texts[9]), 0) and got[10] == ("", 6) and got[11] == (None, 0) and got[12] == ("", 0)
    assert got[100] == (own[7], 0) and all(got[100 + i] == ("", 1) for i in range(1, 1200))
    assert line_dedup.drop_repeated_lines(docs_of(spark, [])).count() == 0


def test_alignment_is_a_common_subsequence():
    rng = random.Random(7)
    for _ in range(500):
        a, b = ([rng.randrange(12) for _ in range(rng.randint(0, 25))] for _ in range(2))
        pairs = line_dedup.patience(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x < y and u < v for (x, u), (y, v) in zip(pairs, pairs[1:]))


@pytest.mark.parametrize(
    "earlier,later,left",
    [
        ("A x B A", "p A q", "pq"),  # held twice by the earlier document
        ("A x B", "A p A q B x", "pqx"),  # held twice by the later one
        ("m A B n", "n p A B q m", "npqm"),  # short lines in another order
        ("A x p A y", "q A y r A x", "qr"),  # the neighbours belong to different holders
        ("A" * 3000, "pA" * 3000, "p" * 3000),
    ],
)
def test_no_rare_line_of_the_earlier_document_is_left(earlier, later, left):
    a, b = ([ord(c) for c in text if c != " "] for text in (earlier, later))
    gone = set(line_dedup.repeated_lines(a, b, [9 if chr(h).isupper() else 1 for h in b]))
    assert "".join(chr(h) for j, h in enumerate(b) if j not in gone) == left


def test_passages_of_short_lines_and_without_spaces_are_cut(spark):
    verse = "The gate stood open\n\nA cold wind\nCame from the sea"
    unspaced = "昨日は海の近くの古い町を歩いて写真を撮りました。"
    rows = [(1, "One\n" + verse), (2, verse + "\nTwo"), (3, unspaced), (4, "四\n" + unspaced), (5, "A cold wind\nFive")]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs_of(spark, rows)).collect()}
    assert out == {1: rows[0][1], 2: "Two", 3: unspaced, 4: "四", 5: rows[4][1]}


def test_quotations_are_found_and_clean_documents_left(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([3, 6, 9, 15, 22, 31, 48, 70, 400])] + [(50, None), (51, ""), (None, "a b c d e f")]
    rows = []
    for i, text in items[:9]:
        before, after = words(rng, rng.randrange(200)), words(rng, rng.randrange(200))
        rows.append((i, " ".join(before) + "\n" + text.upper().replace(" ", ", ") + " " + " ".join(after)))
    edited = items[7][1].split()
    edited[30] = "changed"
    rows += [(20, " ".join(words(rng, 60) + edited)), (21, " ".join(words(rng, 3000))), (22, None), (23, ""), (24, items[6][1][: len(items[6][1]) // 2])]
    docs, benchmark = docs_of(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.quotations(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(9)} | {(20, 7)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [21, 22, 23, 24]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 3)
    key = lambda r: (r.doc_id, r.item_id, r.first_word, round(r.similarity, 9))
    assert sorted(map(key, decontamination.quotations(docs, benchmark).collect())) == sorted(map(key, found.collect()))


def test_every_quotation_at_the_threshold_is_found():
    rng = random.Random(10)
    items = [(i, words(rng, n)) for i, n in enumerate([15, 20, 30, 34, 45, 59, 100, 500, 1000] * 6)]
    index = decontamination.ItemIndex(items)
    wanted = 0
    for i, item in items:
        for cut in (0, 0.08, 0.15, 0.18):
            for changes in (0, 1, len(item) // 30, len(item) // 26):
                quoted = item[int(cut * len(item)) :]
                for c in range(changes):  # evenly spread, which leaves the shortest unchanged runs
                    quoted[(c + 1) * len(quoted) // (changes + 1)] = "changed"
                if index.similarity(i, quoted) >= 0.8:
                    wanted += 1
                    text = " ".join(words(rng, rng.randrange(1000, 1100)) + quoted + words(rng, 50))
                    assert i in {k for k, _, _ in index.matches([text], 0.8)[0]}
    assert wanted > 300


def test_shards_are_even_and_places_gapless(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randrange(3000)) for i in range(3000)] + [(5000, None), (None, "é"), (7, "again")]
    path = str(tmp_path / "map")
    out = sharding.assign_shards(docs_of(spark, rows), 8, path).collect()
    load, places = Counter(), {}
    for r in out:
        load[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.position)
    assert len(out) == len(rows) and max(load.values()) - min(load.values()) < 0.002 * sum(load.values()) / 8
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert {r.doc_id: r.size for r in out}[5000] == 1 and {r.doc_id: r.size for r in out}[None] == 3
    # Two more shards: a new version of the map, in which most slots stay.
    sharding.assign_shards(docs_of(spark, rows), 10, path).count()
    before, after = ({r.slot: r.shard for r in sharding.load_map(spark, path, v).collect()} for v in (1, 2))
    assert sharding.map_versions(spark, path) == [1, 2] and set(after.values()) == set(range(10))
    assert sum(before[s] != after[s] for s in before) < 0.35 * len(before)
    assert sharding.assign_shards(docs_of(spark, []), 4, str(tmp_path / "none")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_segmentations_restore_the_text(spark, vocabulary):
    texts = ["  two  spaces\n\nand\ttabs ", "漢字🤖\x00 ▁ ﬁ é é", "a", None, "", " ", "\n", "9" * 3000, "the cat sat " * 9000]
    docs = docs_of(spark, list(enumerate(texts)))
    out = segmentation.encode_documents(docs, vocabulary, samples=3)
    rows = out.withColumn("back", segmentation.decoded(F.col("ids"), vocabulary)).collect()
    assert all(r.restores and r.back == (texts[r.doc_id] or "") for r in rows) and {r.doc_id for r in rows} == set(range(len(texts)))
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    again = segmentation.encode_documents(docs.repartition(5), vocabulary, samples=3)
    assert {(r.doc_id, r.sample, tuple(r.ids)) for r in again.collect()} == {(r.doc_id, r.sample, tuple(r.ids)) for r in rows}
    assert segmentation.encode_documents(docs.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("u", [2.0**-54, 1.0])
def test_random_numbers_at_their_limits_give_valid_paths(vocabulary, monkeypatch, u):
    monkeypatch.setattr(segmentation, "uniform", lambda x: np.full(len(x), u))
    texts = [f"unbelievable internationalisation {word}\n漢字 of the {word}s" for word in ("station", "quotation", "xyzzy", "understanding")]
    pieces = pa.array(vocabulary.pieces, pa.large_binary())
    for text, found in zip(texts, segmentation.Encoder(vocabulary, 2, 1.0).encode(texts, list(range(len(texts))))):
        assert segmentation.decode_ids(pa.array([ids for ids, _, _ in found]), pieces) == [text] * 2
        assert all(math.isfinite(log) for _, log, _ in found)


def test_samples_follow_the_lattice_distribution(vocabulary):
    n = 20_000
    rows = segmentation.Encoder(vocabulary, 3, 0.5).encode(["that"] * n, list(range(n)))
    chance = {tuple(ids): math.exp(log) for row in rows for ids, log, _ in row}
    assert abs(sum(chance.values()) - 1) < 1e-4
    first = Counter(tuple(row[0][0]) for row in rows)
    # Weighted by their inclusion probabilities, samples without replacement estimate each path's share.
    weighed = Counter()
    for row in rows:
        for ids, log, inclusion in row:
            weighed[tuple(ids)] += math.exp(log - inclusion) / n
    for ids, p in chance.items():
        assert abs(first[ids] / n - p) < 0.02 and abs(weighed[ids] - p) < 0.02


def test_licences_from_notices_and_folders(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    prose = "The gate opened and a cold wind came in from the sea. " * 20
    files = [
        ("a/LICENSE", mit), ("a/x.txt", prose), ("a/b/y.txt", prose), ("a/b/c/LICENSE", apache), ("a/b/c/d/z.txt", prose),
        ("a/own.txt", prose + "\n" + apache + "\n" + prose), ("e/f.txt", prose), ("top.txt", None), (None, ""), ("e/g.txt", "A license to sing, and other poems of the open sea."),
        ("a/x.txt", prose),
    ]
    frame = spark.createDataFrame([(p, t, i) for i, (p, t) in enumerate(files)], "path string, text string, size int")
    out = {r["size"]: (r.licence, r.origin, r.licence_path) for r in licences.scan_licences(frame).collect()}
    assert out == {
        0: ("MIT", "notice", "a/LICENSE"), 1: ("MIT", "folder", "a/LICENSE"), 2: ("MIT", "folder", "a/LICENSE"), 3: ("Apache-2.0", "notice", "a/b/c/LICENSE"),
        4: ("Apache-2.0", "folder", "a/b/c/LICENSE"), 5: ("Apache-2.0", "notice", "a/own.txt"), 6: (None, None, None), 7: (None, None, None), 8: (None, None, None),
        9: (None, None, None), 10: ("MIT", "folder", "a/LICENSE"),
    }
    assert licences.scan_licences(frame.limit(0)).count() == 0


def test_complete_licences_cover_their_folder(spark):
    texts = dict(licences.licence_texts())
    files = [(f"{k}/LICENSE", "Copyright (c) 2021 The Authors\n\n" + t) for k, t in texts.items()] + [(f"{k}/src/x.txt", "The gate opened.") for k in texts]
    out = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in out} == {path: path.split("/")[0] for path, _ in files}


def test_notices_wrapped_over_several_lines(spark):
    code = "\n\nint main() { return 0; }\n" * 5
    notices = {k: t for k, t in licences.TEMPLATES if len(t) > 80}
    files = [(f"{k}{width}.c", "/*\n * " + "\n * ".join(textwrap.wrap(t, width)) + "\n */" + code) for k, t in notices.items() for width in (30, 70)]
    out = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in out} == {f"{k}{width}.c": k for k in notices for width in (30, 70)}


def test_standard_headers_above_code(spark):
    """The headers that the licences themselves ask for, at full length."""
    no_warranty = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    code = "\n\nint main() { return 0; }\n" * 9
    gnu = {k: next(t for n, t in licences.TEMPLATES if n == k and len(t) > 150) for k in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")}
    headers = {k: f"Copyright (C) 2019 The Authors\n\n{t}.\n\n{no_warranty}" for k, t in gnu.items()}
    headers |= {k: t for k, t in licences.licence_texts() if k.startswith("BSD")}
    files = [(f"{k}/x.c", "/*\n * " + "\n * ".join(line for part in t.split("\n") for line in textwrap.wrap(part, 72) or [""]) + "\n */" + code, 7) for k, t in headers.items()]
    frame = spark.createDataFrame(files, "path string, text string, above int").withColumn("folder", F.lit("kept")).withColumn("text_hash", F.lit("kept"))
    out = licences.scan_licences(frame).collect()
    assert {r.path: r.licence for r in out} == {f"{k}/x.c": k for k in headers}
    assert {(r.above, r.folder, r.text_hash) for r in out} == {(7, "kept", "kept")}
