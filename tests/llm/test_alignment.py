"""Token alignment against a plain walk over the tokens' ends."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from custvalue.llm import alignment, tokens

FOLDER = Path(os.environ.get("TOKENIZER_DIR", ""))
BYTES, PIECES = FOLDER / "byte_bpe_50k.json", FOLDER / "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, pair long, row string, n_a int"
#: Made up for the test: white space, scripts, marks, special names, and one long text.
TEXTS = [None, "", " ", "  two  gaps ", "a\n\n b\tc", "Größe naïve café", "日本語のテキスト、です。", "x▁y", "<s>hi</s> <|endoftext|>", "don't we'll", "a\x00b", "é 🙂🙂",
         "=" * 500, "the same words", "the same words", "the same other words", "antidisestablishmentarianism " * 3000]


def _cuts(ends_a, ends_b):
    common = sorted(set(ends_a) & set(ends_b))
    return [int(np.searchsorted(common, e)) for e in ends_a], [int(np.searchsorted(common, e)) for e in ends_b]


@given(st.lists(st.booleans(), max_size=60), st.lists(st.booleans(), max_size=60))
def test_groups_end_where_both_sequences_end(a, b):
    n = max(len(a), len(b)) + 1
    ends = [np.array([k + 1 for k, cut in enumerate(own) if cut] + [n]) for own in (a, b)]
    assert [g.tolist() for g in alignment.token_groups(*ends)] == list(_cuts(*(e.tolist() for e in ends)))


def _expected(texts):
    first, second = Tokenizer.from_file(str(BYTES)), sentencepiece.SentencePieceProcessor(model_file=str(PIECES))
    first.encode_special_tokens = True
    spell_a, spell_b = tokens.WordTokenizer(BYTES).spellings(), tokens.PieceTokenizer(PIECES).spellings()
    found, counts, highest = [], Counter(), Counter()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if not text or any(b"".join(own).decode(errors="replace") != " " + text for own in ([spell_a[i] for i in a], [spell_b[i] for i in b])):
            found.append(None)
            continue
        group_a, group_b = _cuts(*(np.cumsum([len(s[i]) for i in own]).tolist() for s, own in ((spell_a, a), (spell_b, b))))
        groups = [([], []) for _ in range(group_a[-1] + 1)]
        for side, own, group in ((0, a, group_a), (1, b, group_b)):
            for i, g in zip(own, group, strict=True):
                groups[g][side].append(i)
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        counts.update(links.keys())
        found.append((len(a), len(b), groups, links))
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        f[0], f[1], len(f[2]), f[3].total(), sum(n for p, n in f[3].items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in f[3].items()),
        hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in f[2]).encode()).hexdigest()) for f in found]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 3])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, frequent):
    """The result doesn't depend on how many counts every task holds."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    documents = spark.createDataFrame([(i, t, 5, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in alignment.align_documents(documents, BYTES, PIECES).collect()}
    assert got == dict(enumerate(_expected(TEXTS)))


def test_repeated_ids_and_no_documents(spark):
    rows = [(1, "a word", 0, "x", 1), (1, "a word", 0, "x", 1), (None, "a word", 0, "x", 1)]
    got = alignment.align_documents(spark.createDataFrame(rows, SCHEMA), BYTES, PIECES).collect()
    assert len(got) == 3 and {r["count_sum"] for r in got} == {3 * got[0]["n_links"]}
    assert alignment.align_documents(spark.createDataFrame([], SCHEMA), BYTES, PIECES).collect() == []
