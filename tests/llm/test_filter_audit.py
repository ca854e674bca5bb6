"""The audit of filters against a walk through every order, on rows made up for the test."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from custvalue.llm import filteraudit

SCHEMA = "doc_id long, text string, source string, kept int, chosen string, toxic long"
LABELS = "doc_id long, quality int, toxic int"


def _rows():
    rng = random.Random(3)
    kinds = ["", "Aa " * 60, "a b c", " ".join(f"w{k}" for k in range(70)), "COST $5 " * 9, " ".join(f"w{k}" for k in range(70)) + " #x",
             " ".join(f"W{k}" for k in range(70)), "long" * 50_000, "\x0b\x0c", None]
    return [(i, rng.choice(kinds) if i % 4 else f"own text {i}", rng.choice(["web", "web", "web", "", None, "book"]), 1, "x", None) for i in range(200)]


def _expected(rows, labels):
    of_id, seen, kinds = {i: (q, t) for i, q, t in labels}, set(), defaultdict(Counter)
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        quality, toxic = of_id.get(i, (0, 0))
        kinds[source or ""]["".join(f for f in fails if fails[f]), quality == 1, toxic == 1] += 1
    out = {}
    for part, counts in kinds.items():
        shapley, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = counts
            for step, f in enumerate(order):
                gone = {k: n for k, n in left.items() if f in k[0]}
                left = {k: n for k, n in left.items() if f not in k[0]}
                removed = sum(gone.values())
                shapley[f] += removed
                steps.append(((part, "".join(order), step + 1), f, (
                    sum(left.values()), removed, sum(n for k, n in counts.items() if f in k[0]) - removed, sum(n for k, n in counts.items() if k[0] == f),
                    sum(n for k, n in gone.items() if k[1]), sum(n for k, n in gone.items() if k[2]))))
        out |= {key: (*values, shapley[f]) for key, f, values in steps}
    return out


def test_audit_equals_a_walk_through_every_order(spark):
    rows = _rows()
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 230, 3)]
    got = filteraudit.audit(spark.createDataFrame(rows + [(None, "x", "web", 1, "x", None)], SCHEMA).repartition(3), spark.createDataFrame(labels, LABELS))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == _expected(rows, labels)


def test_repeated_rows_are_one_document_and_no_rows_give_none(spark):
    labels = spark.createDataFrame([], LABELS)
    rows = [(1, "a b", "web", 1, "x", None), (1, "a b", "web", 1, "x", None), (2, "a b", "web", 1, "x", None)]
    first = {r["filter_order"]: r for r in filteraudit.audit(spark.createDataFrame(rows, SCHEMA), labels).where("step = 1").collect()}
    assert (first["EABCD"]["removed"], first["EABCD"]["kept"], first["ABCDE"]["removed"]) == (1, 1, 2)
    assert filteraudit.audit(spark.createDataFrame([], SCHEMA), labels).collect() == []
