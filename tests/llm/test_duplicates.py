"""Duplicate finders against brute force on small rows that the tests make up."""

import hashlib
import random

import numpy as np

from courtsync.llm import near_duplicates as near_module
from courtsync.llm import suffixes
from courtsync.llm.common import likely_among
from courtsync.llm.embeddings import near_embeddings
from courtsync.llm.near_duplicates import near_duplicates, one_of_each
from courtsync.llm.passages import shared_passages, without_shared_passages
from courtsync.llm.suffixes import remove_repeated_strings, suffix_array


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        data = bytes(rng.choice([0, 97, 97, 98, 255]) for _ in range(rng.randrange(1, 150)))
        assert suffix_array(np.frombuffer(data, np.uint8), 200).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeated_strings_are_cut_exactly(spark):
    rng = random.Random(2)
    shared = ["".join(rng.choice("abcé ") for _ in range(rng.randrange(40, 90))) for _ in range(6)]
    rows = [(k, "".join(rng.choice([*shared, "x" * rng.randrange(70), "own" + str(k)]) for _ in range(4))) for k in range(40)]
    rows += [(40, None), (41, ""), (None, shared[0] * 2), (39, rows[39][1])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, hash string")
    got = sorted((r.id if r.id is not None else -1, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_strings(docs).collect())
    want, seen = [], {}
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        mask = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            if key is not None and seen.setdefault(data[k:k + 50], key) < key:
                mask[k:k + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~mask[:-1]])
        want.append((-1 if key is None else key, len(data), int(mask.sum()), int((mask[1:] < mask[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    assert got == sorted(want)
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_strings_of_a_frequent_seed_are_not_gathered_in_one_array(spark, monkeypatch):
    def bounded(pieces, length, inner=suffixes.least_owner):
        assert pieces["piece"].str.len().sum() < 12000
        return inner(pieces, length)

    monkeypatch.setattr(suffixes, "ARRAY_BYTES", 4000)
    monkeypatch.setattr(suffixes, "least_owner", bounded)
    rng = random.Random(7)
    rows = [(k, " ".join(words(rng, 9)) + " a phrase of thirty-nine letters or so " + " ".join(words(rng, 9))) for k in range(400)]
    rows.append((400, "new " + rows[7][1][20:90]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.id: r.n_removed for r in remove_repeated_strings(docs).collect() if r.n_removed} == {400: 70}


def test_periodic_texts_are_cut_whole(spark):
    rows = [(1, "ab" * 300), (2, "start " + "ab" * 200 + " end"), (3, "xyz" * 100), (4, "xyz" * 80 + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.id: r.n_removed for r in remove_repeated_strings(docs).collect()} == {1: 0, 2: 400, 3: 0, 4: 240}


def test_bytes_of_equal_surroundings_are_not_gathered(spark, monkeypatch):
    def none(pieces, length):
        raise AssertionError("a copy was compared byte by byte")

    monkeypatch.setattr(suffixes, "least_owner", none)
    text = " ".join(words(random.Random(9), 300))
    docs = spark.createDataFrame([(k, text) for k in range(3)], "doc_id long, text string")
    assert {r.id: r.n_removed for r in remove_repeated_strings(docs).collect()} == {0: 0, 1: len(text), 2: len(text)}


def test_near_copies_are_found_whoever_leads(spark, monkeypatch):
    monkeypatch.setattr(near_module, "LEADERS", 1)
    rng = random.Random(8)
    base, rows = words(rng, 205), []
    for k in range(200):  # all differ in the same place and are 0.74 alike, but the first four pairs share a part of it and are 0.82 alike
        own = [f"own{k}-{i}" for i in range(16)] + [f"pair{k // 2 if k < 8 else k}-{i}" for i in range(10)]
        rows.append((k, " ".join(base[:100] + own + base[126:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r.id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups == {k: k - k % 2 if k < 8 else k for k in range(200)}


def test_texts_without_a_partner_are_left_out_before_a_join(spark):
    docs = spark.range(-5000, 5000).selectExpr("id", "'text' AS text").unionByName(spark.sql("SELECT CAST(NULL AS LONG) AS id, 'x' AS text"))
    wanted = spark.range(-300, 3000, 3)
    left = [r.id for r in likely_among(docs, wanted).collect()]
    assert set(range(-300, 3000, 3)) <= set(left) and len(left) == len(set(left)) < 1110
    assert likely_among(docs, wanted.limit(0)).count() == 0
    named = docs.selectExpr("CAST(id AS STRING) AS id", "text")
    assert {"-300", "2997"} <= {r.id for r in likely_among(named, wanted.selectExpr("CAST(id AS STRING) AS id")).collect()}


def test_near_copies_share_a_group(spark):
    rng = random.Random(3)
    base = words(rng, 200)
    near, far = base[:], base[:]
    near[50] = "changed"
    for k in range(0, 200, 8):
        far[k] = "other"
    rows = [(5, base), (3, near), (9, base), (4, far), (7, words(rng, 200)), (8, ["short"]), (6, ["short"]), (1, []), (2, []), (None, base), (7, base[:4])]
    docs = spark.createDataFrame([(k, " ".join(t), "clash", 1) for k, t in rows], "doc_id long, text string, key string, n_chars long")
    got = {(r.id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (4, 4), (7, 7), (8, 6), (6, 6), (1, 1), (2, 2), (None, None)}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]


def test_shared_passages_are_found_and_cut(spark):
    rng = random.Random(4)
    passage = words(rng, 60)
    changed = passage[:]
    changed[30] = "changed"
    changed.insert(12, "new")
    rows = {1: words(rng, 80) + passage + words(rng, 70), 2: words(rng, 20) + passage + words(rng, 40), 3: words(rng, 60) + changed,
            4: words(rng, 200), 5: passage[:40] + words(rng, 70), 6: []}
    docs = spark.createDataFrame([(k, " ".join(t), 0) for k, t in rows.items()] + [(None, " ".join(passage), 0), (8, None, 0)],
                                 "doc_id long, text string, source long")
    found = {r.id: r for r in shared_passages(docs).collect()}
    assert set(found) == {2, 3} and {r.source_id for r in found.values()} == {1}
    text = " ".join(rows[2])
    assert text[found[2].start:found[2].end] == " ".join(passage) and found[3].words == 61
    left = {r.doc_id: r.text for r in without_shared_passages(docs).collect()}
    assert len(left) == 8 and left[1] == " ".join(rows[1]) and len(left[2].split()) == 60


def test_passages_whose_parts_are_elsewhere_first_are_found(spark):
    rng = random.Random(6)
    halves, whole = words(rng, 96), words(rng, 56)
    rows = {1: words(rng, 30) + halves[:48] + words(rng, 30), 2: halves[48:] + words(rng, 30), 8: words(rng, 20) + halves + words(rng, 9), 9: words(rng, 40) + halves,
            11: words(rng, 9) + whole[:46] + words(rng, 9), 12: whole[10:] + words(rng, 9), 18: words(rng, 7) + whole + words(rng, 9), 19: words(rng, 3) + whole}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in rows.items()], "doc_id long, text string")
    assert {(r.id, r.source_id, r.words) for r in shared_passages(docs).collect()} == {(9, 8, 96), (19, 18, 56)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    vectors = [(centres[k % 6] + rng.normal(scale=0.12, size=20)).tolist() for k in range(150)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, vectors[0], 0), (202, None, 0), (203, [0.0] * 20, 0),
                                                             (204, [float("nan")] * 20, 0), (205, vectors[0], None), (206, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component_id) for r in near_embeddings(table).collect()}
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows if k < 202}
    labels = {k: label for k, _, label in rows}
    near = {a: {b for b in usable if b != a and labels[a] == labels[b] and usable[a] @ usable[b] >= 0.98} for a in usable}
    for key in (k for k, _, _ in rows):
        reached, todo = {key}, [key]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert got[key] == (len(near.get(key, ())), min(reached))
    assert near_embeddings(table.limit(0)).count() == 0
