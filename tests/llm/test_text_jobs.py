"""Text jobs against brute force, exact round trips and held-out labels."""

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from custvalue.llm import boilerplate, decontaminate, fixity, hashindex, jaccard, licences, packing, secrets, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, score int, hub string"
TOKENIZER = Path(os.environ.get("TOKENIZER_DIR", "")) / "byte_bpe_50k.json"


def words(rng, n):
    return [rng.choice("able bird coal dune echo fern gold hill iris jade kelp lime".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: near copies, shared passages and odd rows."""
    rng = random.Random(5)
    base, passage = words(rng, 120), words(rng, 40)
    out = [None, "", " \t\n", "one two", "One  TWO", "x" * 300, "é" * 90, "short"]
    for k in range(25):
        own = list(base)
        for _ in range(rng.randrange(5)):
            own[rng.randrange(len(own))] = f"new{k}"
        out.append(" ".join(own))
    for _ in range(25):
        out.append(" ".join(words(rng, rng.randrange(3, 80)) + passage + words(rng, 5)))
    out += [" ".join(base)] * 6 + [" ".join(words(rng, 9_000))]
    return [(i, t, None, None, "h") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_near_duplicate_groups_equal_all_pairs(documents, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicate_groups(documents).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_removed_substrings_equal_brute_force(documents, rows, monkeypatch):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(data[p:p + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in substrings.remove_repeats(documents).collect()} == want


def test_large_anchor_groups_are_read_in_parts(monkeypatch):
    """The same stretches come out when a group is larger than what is sorted at once."""
    import pyarrow as pa
    rng = np.random.default_rng(3)
    kinds = rng.integers(97, 99, (6, substrings.WIDTH)).astype(np.uint8)
    kinds[:, 40:130] = 99
    picks = rng.integers(0, 6, 60)
    table = pa.RecordBatch.from_pydict({
        "anchor": pa.array(np.zeros(60, np.int64)), "doc_id": pa.array(np.arange(60)), "place": pa.array(np.full(60, 500)),
        "first": pa.array(np.zeros(60, np.int32)), "last": pa.array(np.full(60, substrings.BEFORE, np.int32)),
        "around": pa.array([kinds[k].tobytes() for k in picks], pa.binary())})
    parts = [table.slice(k, 7) for k in range(0, 60, 7)]

    def found():
        return [r for b in substrings._removed(iter(parts)) for r in b.to_pylist()]

    whole = found()
    monkeypatch.setattr(substrings, "AT_ONCE", 10)
    assert found() == whole
    assert len(whole) >= 54


def test_benchmark_passages_with_edits_are_found(spark):
    rng = random.Random(2)
    item = " ".join(words(rng, 30))
    edited = item[:40] + "X" + item[41:90] + item[92:]
    texts = ["so " + item + " end", " ".join(words(rng, 50)) + edited, " ".join(words(rng, 400)), None, "", item[:30]]
    docs = spark.createDataFrame([(i, t, None, None, "h") for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, "tiny")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert set(got) == {0, 1}
    assert texts[0][got[0]["start"]:got[0]["end"]] == item
    clean = decontaminate.without_benchmark(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 5]
    assert decontaminate.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_secrets_match_their_patterns_and_are_masked(spark):
    # credentials made up for the test
    texts = ['a "password": "Abcdefgh12345" b', "token=short secret: 0123456789abcdef0123", "AKIA" + "Q1" * 8, None, "", "é AKIA1 " + "deadbeef" * 2]
    docs = spark.createDataFrame([(i, t, None, None, "h") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in secrets.find_secrets(docs, None).collect()}
    assert [got[i]["spans"] for i in range(6)] == ["assign:3:28", "assign:12:40,hex:20:40", "access:0:20", "", "", "hex:8:24"]
    assert got[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, None).collect()}
    assert masked[1] == "token=short [secret]" and masked[3] is None and masked[5] == "é AKIA1 [secret]"


def test_character_network_tells_random_strings_from_words():
    rng = random.Random(1)
    def window(token):
        text = "some words = " + token + " more"
        return secrets.window(text, 13, 13 + len(token))
    good = [window("".join(rng.choice("abcdef0123456789") for _ in range(32))) for _ in range(300)]
    bad = [window("-".join(w.rstrip("0123456789") for w in words(rng, 5))) for _ in range(300)]
    net = secrets.CharNetwork.fit(np.stack(good[:200] + bad[:200]), np.repeat([1.0, 0.0], 200).astype(np.float32))
    assert (net.probability(np.stack(good[200:])) >= net.threshold).mean() >= 0.95
    assert (net.probability(np.stack(bad[200:])) >= net.threshold).mean() <= 0.05


def test_network_judges_long_tokens_without_digits_and_sees_their_ends(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # keys made up for the test
    keys = ["".join(rng.choice(letters) for _ in range(24)) for _ in range(320)]
    plain = ["-".join(w.rstrip("0123456789") for w in words(rng, 5)) for _ in range(320)]
    def window(token):
        return secrets.window(f"see {token} there", 4, 4 + len(token))
    net = secrets.CharNetwork.fit(np.stack([window(t) for t in keys[:300] + plain[:300]]), np.repeat([1.0, 0.0], 300).astype(np.float32))
    docs = spark.createDataFrame([(i, f"see {t} there", None, None, "h") for i, t in enumerate(keys[300:] + plain[300:])], SCHEMA)
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs, net).collect()}
    assert sum(got[i] == "model:4:28" for i in range(20)) >= 18 and sum(got[i] != "" for i in range(20, 40)) <= 2
    token = "a" * 60
    assert (secrets.window(token + "9", 0, 61) != secrets.window(token + "b", 0, 61)).any()
    assert (secrets.window(token + " = 1", 0, 60) != secrets.window(token + ", so", 0, 60)).any()


def test_dated_paths_and_part_numbers_are_no_secrets(spark):
    rng = random.Random(6)
    def clean():
        name = "-".join(w.rstrip("0123456789") for w in words(rng, 3))
        return rng.choice([f"/news/20{rng.randrange(10, 25)}/{rng.randrange(10, 13)}/{rng.randrange(10, 29)}/{name}", f"part-{rng.randrange(10**4)}-{rng.randrange(10**4)}-{rng.randrange(10**4)}",
                           f"20{rng.randrange(10, 25)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}T{rng.randrange(10**6):06}"])
    # texts and credentials made up for the test; the long tokens stand behind three plain words
    texts = [f"something wonderful happening at {clean()} and {clean()} then" for _ in range(900)]
    for k in range(0, 900, 6):
        texts[k] += " password=" + "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(24))
    docs = spark.createDataFrame([(i, t, None, None, "h") for i, t in enumerate(texts)], SCHEMA)
    network = secrets.fit(docs.where("doc_id < 600"))
    got = [r["spans"] for r in secrets.find_secrets(docs.where("doc_id >= 600"), network).collect()]
    assert sum("assign" in s for s in got) == 50
    assert sum("model" in s for s in got) <= 6


@pytest.mark.skipif(not TOKENIZER.is_file(), reason="needs a tokenizer file")
def test_packed_pieces_are_gapless_and_cover_every_token(documents, rows):
    import zlib

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    got = packing.pack(packing.token_pieces(documents, TOKENIZER)).toPandas()
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = got[got.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 2048).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]] and part.length.sum() <= 2048
    assert got.sequence_id.nunique() == -(-got.length.sum() // 2048)


def test_main_text_leaves_out_what_stands_beside_it(spark):
    article = "<h2>A &amp; B</h2><p>One <i>two</i>\n three.<p>Four<br>five</p>"
    page = ("<html><body><nav>menu</nav><div class='site'><div class='post post-{0}'>" + article + "</div><div class='sidebar'>side</div>"
            "<section class='comments'><p>" + "a long comment " * 40 + "</p></section></div><footer>end</footer>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(4)] + [(9, None, None), (10, "x", ""), (11, "http://h.example/z", "<p>only")]
    got = {r["page_id"]: r["text"] for r in boilerplate.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(4), "A & B\nOne two three.\nFour five"), 9: "", 10: "", 11: "only"}


def test_names_that_only_mention_a_part_keep_the_main_text():
    body = "<p>" + "The main text goes on. " * 20 + "</p>"
    want = ["Title", ("The main text goes on. " * 20).strip()]
    aside = "<div class='sidebar'>side</div><div class='post-comments'><p>" + "a long comment " * 60 + "</p></div><div class='my-widget-x'>small</div>"
    for name in ("content no-sidebar", "has-sidebar", "with-comments", "content-sidebar-wrap", "x-widget-text"):
        page = f"<body><div class='{name}'><div class='entry-header'><h1>Title</h1></div>{body}</div>{aside}</body>"
        assert boilerplate._text(*boilerplate.containers(page), None).split("\n") == want, name
    # many small parts with such a name are the article, not something beside it
    parts = "".join(f"<div class='kit-widget-text'><p>Part {k} of the text.</p></div>" for k in range(12))
    page = f"<body><article><header class='entry-header'><h1>Title</h1></header>{parts}</article>{aside}</body>"
    assert boilerplate._text(*boilerplate.containers(page), None).split("\n") == ["Title", *(f"Part {k} of the text." for k in range(12))]


def test_forms_closed_drawings_and_bare_attributes_keep_the_main_text():
    body = "<p>" + "The main text goes on. " * 20 + "</p>"
    want = ("The main text goes on. " * 20).strip()
    pages = [f"<body><form action=/page><nav>menu</nav><div>{body}</div></form></body>", f"<body><svg/><div>{body}</div><svg>drawn</svg></body>",
             f"<body><a href=/it's class=x></a><div>{body}</div></body>", f"<body><div>{body}</div><form>Your mail address</form></body>"]
    for page in pages:
        assert boilerplate._text(*boilerplate.containers(page), None) == want, page


def test_a_short_common_run_is_no_benchmark_passage():
    rng = random.Random(8)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300))
    index, own = decontaminate.ItemIndex([(1, letters)]), "".join(rng.choices("0123456789", k=100))
    for run, found in ((44, 0), (52, 0), (64, 1), (90, 1)):
        data = np.frombuffer((own + letters[100:100 + run] + own).encode(), np.uint8)
        assert len(index.matches(data, np.array([0, len(data)]))) == found, run


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3_000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5_000, None), (5_001, [0.0] * 32), (5_002, [float("nan")] * 32), (5_003, [None] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = hashindex.nearest(vectors.where("vec_id % 100 = 0"), vectors, query_block=16, index_block=1_000).toPandas()
    found = 0
    for q, part in got.groupby("query_id"):
        d = ((x.astype(np.float32).astype(float) - x[q].astype(np.float32)) ** 2).sum(axis=1)
        d[q] = np.inf
        found += len(set(np.argsort(d)[:10]) & set(part.vec_id))
        assert sorted(part["rank"]) == list(range(1, 11))
    assert found >= 0.9 * 300
    few = hashindex.nearest(vectors.limit(3), vectors.limit(3))
    assert few.count() == 6
    assert hashindex.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_licence_rules_need_their_sentences_in_order(spark):
    mit = [s for name, s in licences.RULES if name == "MIT" and len(s) == 2][0]
    texts = ["Text.\n# " + mit[0].capitalize() + ". Other words. " + mit[1] + ".", mit[1] + ". " + mit[0] + ".", "See: Licensed under CC BY-NC 4.0.", None, ""]
    docs = spark.createDataFrame([(i, t, None, None, "h") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).collect()}
    assert got == {0: ["MIT"], 1: [], 2: ["CC-BY-NC-4.0"], 3: [], 4: []}


def test_licences_are_found_in_their_real_wording(spark):
    mit = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    apache = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */"""
    gpl = """# This program is free software{0} you can redistribute it and/or modify
# it under the terms of the GNU {1}General Public License as published by
# the Free Software Foundation{2} either version {3} of the License, or
# (at your option) any later version.
"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    want = [
        (mit, ["MIT"]), (mit.replace("\n", "\r\n"), ["MIT"]), (bsd, ["BSD-3-Clause"]), (apache, ["Apache-2.0"]), (mpl, ["MPL-2.0"]),
        (gpl.format(":", "", ",", 3), ["GPL-3.0"]), (gpl.format(";", "", ";", 2), ["GPL-2.0"]),
        (gpl.format(";", "", ";", 2) + gpl.format(":", "Lesser ", ",", 3), ["GPL-2.0", "LGPL-3.0"]), (gpl.format(";", "Lesser ", ";", "2.1"), ["LGPL-2.1"]),
        ("This project is licensed under the MIT License.", ["MIT"]), ("It is distributed under the terms of the GPLv3, see COPYING", ["GPL-3.0"]),
        ("This file is not licensed under the MIT License.", []), ("We asked for permission to use the licence.", []),
    ]
    docs = spark.createDataFrame([(i, t, None, None, "h") for i, (t, _) in enumerate(want)], SCHEMA)
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(want)}


def test_licences_are_found_by_tags_headings_and_short_names(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
   and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    lgpl = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    want = [
        ("// SPDX-License-Identifier: MIT\n#include <a.h>", ["MIT"]), ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1"]), ("Licensed under MIT.", ["MIT"]),
        ("# MIT License\n\nCopyright (c) 2020 A. Person", ["MIT"]), ("The ISC License\n\nCopyright", ["ISC"]), ("License: Apache 2.0", ["Apache-2.0"]),
        (bsd, ["BSD-2-Clause"]), (isc, ["ISC"]), (lgpl, ["LGPL-2.1"]),
        ("Text is available under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
        ("We compared the MIT License with others.", []), ("She studied at MIT. A license is needed.", []),
    ]
    docs = spark.createDataFrame([(i, t, None, None, "h") for i, (t, _) in enumerate(want)], SCHEMA)
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(want)}
    assert licences.find_licences(docs.limit(0)).isEmpty()


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, "u", None if i % 50 == 0 else "page " * (i % 90)) for i in range(1_500)], "page_id long, url string, html string")
    other = pages.withColumn("html", F.when(F.col("page_id").isin(7, 701), F.regexp_replace("html", "^page", "pape")).otherwise(F.col("html")))
    a, b = fixity.archive_records(pages), fixity.archive_records(other)
    assert sorted(r["page_id"] for r in fixity.audit(a, b).collect()) == [7, 701]
    assert fixity.audit(a, a).count() == 0
    assert {r["problem"] for r in fixity.audit(a, b.where("page_id != 1499")).where("page_id = 1499").collect()} == {"missing"}
    assert fixity.audit(a.limit(0), b.limit(0)).count() == 0


def test_audit_tells_damaged_records_from_shifted_ones(spark):
    # damage made up for the test: a record is missing, one is cut short, one is added
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 40) for i in range(1_536) if i != 1_100], "page_id long, url string, html string")
    other = (pages.where("page_id != 5").withColumn("html", F.when(F.col("page_id") == 600, F.lit("page")).otherwise(F.col("html")))
             .unionByName(spark.createDataFrame([(1_100, "u", "new")], pages.schema)))
    got = fixity.audit(fixity.archive_records(pages), fixity.archive_records(other)).collect()
    assert sorted((r["page_id"], r["problem"]) for r in got if r["problem"] != "shifted") == [(5, "missing"), (600, "changed"), (1_100, "extra")]
    assert sorted(r["page_id"] for r in got if r["problem"] == "shifted") == [*range(6, 512), *range(601, 1_024), *range(1_101, 1_536)]


def test_toxicity_on_held_out_labels(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    scores = toxicity.toxicity_scores(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    n = {(r["toxic"], r["predicted"]): r["count"] for r in scores.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.01 * n[0, 0]


def test_negated_and_reported_insults_are_events_of_their_own():
    i, t, n, r = toxicity.INSULT, toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT
    assert toxicity.clause_events([t, 0, i]) == [(i, 1, "plain")]
    assert toxicity.clause_events([t, n, 0, i, 0, 0, i]) == [(i, 1, "negated"), (i, 1, "plain")]
    assert toxicity.clause_events([r, n, i]) == [(i, 0, "reported")]
