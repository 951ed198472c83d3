"""Benchmark matching against a plain dynamic-programming search."""

import random

from courtsync.llm.decontamination import ItemMatcher, benchmark_matches, best_end, char_masks, split_item, without_leaks


def least_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, t in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (p != t))
    return min(row)


def edited(text, n, rng):
    chars = list(text)
    for _ in range(n):
        at = rng.randrange(len(chars))
        chars[at:at + rng.choice([0, 1, 1])] = rng.choice(["", "q", "zz"])[:1]
    return "".join(chars)


def test_bit_parallel_distance_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 80)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 90)))
        assert best_end(char_masks(pattern), len(pattern), text)[0] == least_distance(pattern, text)


def test_items_within_the_error_budget_are_found():
    rng = random.Random(2)
    items = [(k, "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(40, 300))).strip()) for k in range(20)]
    matcher = ItemMatcher(items, 16)
    for key, item in items:
        budget = len(split_item(item, 16)) - 1
        text = "before " * 20 + edited(item, budget, rng) + " after" * 20
        hits = [h for h in matcher.find(text) if h[0] == key]
        assert len(hits) == 1
        _, start, end, distance = hits[0]
        assert distance <= budget and distance == least_distance(item, text[start:end])


def test_matches_in_tables_with_odd_rows(spark):
    item = "which of these rivers is the longest one in the whole country"
    docs = [(1, f"x {item} y {item}", 0), (2, None, 0), (3, "", 0), (4, "clean text", 0), (None, item.upper(), 0), (5, item.replace(" ", "\n"), 0), (5, item.replace(" ", "\n"), 0)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, distance int")
    items = spark.createDataFrame([(7, item), (8, None), (9, " "), (None, "another question of some length")], "item_id long, text string")
    for block_bytes in (1 << 20, 40):
        got = benchmark_matches(documents, items, block_bytes=block_bytes).collect()
        assert sorted((r.id or 0, r.start, r.distance) for r in got) == [(0, 0, 0), (1, 2, 0), (1, 66, 0), (5, 0, 0), (5, 0, 0)]
    assert sorted(r.doc_id for r in without_leaks(documents, items).collect()) == [2, 3, 4]
    assert benchmark_matches(documents, items.limit(0)).count() == 0


def test_a_letter_that_grows_in_lower_case_hides_no_item(spark):
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    docs = spark.createDataFrame([(1, "İstanbul " + item.title() + " end"), (2, "İstanbul only")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in without_leaks(docs, items).collect()] == [2]
