"""MinHash groups against all pairs, on texts made up for the tests."""

import random
import re

import pytest

from custvalue.llm import minhash, skew

SCHEMA = "doc_id long, text string, component int, n int, bucket string"


def _texts():
    rng = random.Random(11)
    words = [f"w{k}" for k in range(300)]
    base = rng.choices(words, k=150)
    out = [None, "", " \t\n", "one", "One  two", "one TWO", "x" * 5000, " ".join(rng.choices(words, k=20_000))]
    for _ in range(120):  # near copies, some on either side of the limit
        own = list(base)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(len(own))] = rng.choice(words)
        out.append(" ".join(own))
    out += [" ".join(base)] * 80
    # passages in common, but different texts
    out += [" ".join(rng.choices(words, k=40) + base[:60] + rng.choices(words, k=30)) for _ in range(40)]
    return out


def _expected(texts, percent=80):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set())
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, x in enumerate(sets):
        for b in range(a):
            y = sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)}


def test_groups_equal_all_pairs(spark):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, 1, None, "b") for i, t in enumerate(texts)] + [(None, "one", 1, 1, "b")], SCHEMA).repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicate_groups(documents).collect()}
    assert got == _expected(texts)


def test_no_documents(spark):
    assert minhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_a_plain_join(spark, how):
    rows = spark.createDataFrame([(i, 7 if i % 3 else i) for i in range(900)] + [(1000, None)], "v int, k int").repartition(4)
    lookup = spark.createDataFrame([(k, str(k)) for k in range(0, 600)], "k int, name string")
    got, want = skew.split_join(rows, lookup, "k", how), rows.join(lookup, "k", how)
    assert sorted(map(str, got.select("v", "k", "name").collect())) == sorted(map(str, want.select("v", "k", "name").collect()))
