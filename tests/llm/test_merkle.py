"""Manifests against a plain recursive tree, on groups below, at and above the size of a block."""

import hashlib

from pyspark.sql import functions as F

from courtsync.llm.merkle import BLOCK, folded, manifest, record_hash, siblings, verified


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([hashed(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def proof(tree, place):
    found = []
    for level in tree[:-1]:
        found += level[place ^ 1:][:1]
        place //= 2
    return found


def expected(rows):
    groups = {}
    for key, group, text, *_ in rows:
        groups.setdefault(group, []).append((key is not None, key, hashed(field(key), field(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    top = levels([t[-1][0] for t in trees])
    return sorted((leaf, t[-1][0], top[-1][0], "".join(proof(t, i) + proof(top, k)))
                  for k, t in enumerate(trees) for i, leaf in enumerate(t[0]))


def proofs(spark, rows, received=None):
    # Columns named like the manifest's own must not disturb it.
    table = spark.createDataFrame(rows, "key long, lang string, text string, tree string, place int")
    return manifest(table, "key", "lang", record_hash(F.col("key"), F.col("text")), received)


def test_manifest_equals_a_recursive_tree(spark):
    sizes = {"a": 1, "é": 2, "b": 3, "": BLOCK, None: BLOCK + 1, "c": 3 * BLOCK - 5}
    rows = [(1000 * k + i, lang, f"text {i}" if i % 5 else None, "x", 1) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(9001, "b", "again", "x", 1)] * 3
    got = proofs(spark, rows).select("leaf", "subroot", "root", siblings(F.col("steps")), folded(F.col("leaf"), F.col("steps"))).collect()
    assert sorted(tuple(r[:4]) for r in got) == expected(rows)
    assert all(r[4] == r["root"] for r in got)


def test_changed_rows_are_found(spark):
    rows = [(i, "a" if i % 3 else None, "text", "x", 1) for i in range(40)]
    other = F.when(F.col("key") == 7, record_hash(F.col("key"), F.lit("changed")))
    got = verified(proofs(spark, rows, other)).collect()
    assert {r["id"] for r in got if not r["verified"]} == {7}
    assert {r["group"] for r in got} == {"a", None}


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    (row,) = verified(proofs(spark, [(None, None, None, "x", 1)])).collect()
    assert row["leaf"] == row["root"] == row["subroot"] == hashed("--") and row["verified"]
    assert row["proof_sha256"] == hashed()
    assert proofs(spark, []).count() == 0
