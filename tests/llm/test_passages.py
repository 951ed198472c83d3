"""Shared passages against a plain search over all strings of words."""

import numpy as np

from courtsync.llm import passages
from courtsync.llm.passages import chains, covering, passages_around, shared_passages


def test_needed_strings_cover_the_same_words():
    rng = np.random.default_rng(1)
    for _ in range(500):
        n, length = int(rng.integers(1, 60)), int(rng.integers(1, 12))
        strings, start = rng.integers(0, 4, n).astype(np.uint64), np.sort(rng.choice(120, n, replace=False))
        kept = covering(strings, start, length)
        words = lambda rows: {(strings[k], w) for k in rows for w in range(start[k], start[k] + length)}
        assert words(range(n)) == words(kept)
    assert len(covering(np.zeros(1000, np.uint64), np.arange(1000), 50)) < 25


def test_chains_rise_on_both_sides_and_hold_the_longest_run():
    at, there = np.array([0, 5, 9, 14, 20, 26]), np.array([100, 105, 3, 114, 120, 127])
    found = chains(at, there)
    assert all((np.diff(at[c]) >= 0).all() and (np.diff(there[c]) >= 0).all() for c in found)
    assert any(at[c[0]] == 0 and at[c[-1]] == 26 for c in found)


def test_many_pairs_are_aligned_at_once(monkeypatch):
    calls = []
    monkeypatch.setattr(passages, "_matching", lambda *args, inner=passages._matching: calls.append(1) or inner(*args))
    rng = np.random.default_rng(3)
    word = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    texts, others, rows = [], [], []
    for n in range(40):
        shared, before, ahead = word(60 + 9 * n), n % 7, n % 5
        changed = shared[:30] + ["other"] + shared[31:45] + ["é", "new"] + shared[45:]
        texts.append(" ".join(word(before) + changed + word(9)))
        others.append(" ".join(word(ahead) + shared + word(12)))
        rows.append([(np.array([before + 2, before + 8]), np.array([ahead + 2, ahead + 8])), (np.array([before + 50]), np.array([ahead + 48]))])
    found = passages_around(texts, others, rows, 50, 0.8)
    at_once, calls[:] = len(calls), []
    assert found == [passages_around([a], [b], [r], 50, 0.8)[0] for a, b, r in zip(texts, others, rows)]
    assert at_once * 10 < len(calls)
    for n, (text, other, (p, *again)) in enumerate(zip(texts, others, found)):
        assert all(q == p for q in again)
        assert (p["at"], p["words"], p["whole"]) == (n % 7, 62 + 9 * n, False) and p["similarity"] == (59 + 9 * n) / (62 + 9 * n)
        assert text[p["start"]:p["end"]].split()[0] == other[p["source_start"]:].split()[0] and len(text[p["start"]:p["end"]].split()) == p["words"]


def test_every_string_of_an_earlier_document_is_covered(spark):
    rng, length = np.random.default_rng(7), 50
    word = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    shared = [word(n) for n in (50, 55, 80, 130)]
    texts = [word(int(rng.integers(0, 60))) + shared[k % 4] + word(int(rng.integers(0, 60))) for k in range(12)]
    texts += [["again"] * 52 + word(9), word(5) + ["again"] * 400, word(3) + "one two three".split() * 60, "one two three".split() * 90]
    texts += [shared[3][:60] + shared[2][:70], word(40) + shared[3][20:60] + shared[2][:30] + word(4), shared[3][20:60] + shared[2][:30], [], word(49)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(None, "x"), (len(texts), None)]
    found: dict[int, list] = {}
    for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.source_id < r.id
        found.setdefault(r.id, []).append((r.start, r.end))
    seen: set[tuple] = set()
    for k, words in enumerate(texts):
        ends = np.cumsum([len(w) + 1 for w in words]) - 1 if words else []
        strings = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
        for i in (i for i, s in enumerate(strings) if s in seen):
            for w in range(i, i + length):
                assert any(s <= ends[w] - len(words[w]) and ends[w] <= e for s, e in found.get(k, [])), (k, w)
        seen.update(strings)
    assert 0 not in found and len(texts) - 1 not in found


def test_empty_tables_have_no_passages(spark):
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
