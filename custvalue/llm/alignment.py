"""Alignment of two tokenizers' tokens, and how often their tokens stand for each other.

Both tokenizers cut a text's bytes into tokens. Every token points to the token that
reaches farthest right among those it overlaps; following the pointers ends at a token
whose end both share. Pointers are doubled for all texts of a batch at once until they
stay, and tokens with the same last token form a group. Within a group, every token of one
tokenizer is linked with every token of the other.

The number of documents that link two ids is counted over the whole corpus. To bring the
counts back to the documents, the most frequent pairs go to every task as a table of
bounded size; the rare ones, which few documents hold, are joined.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.llm import textbytes as tb
from custvalue.llm.tokens import PieceTokenizer, WordTokenizer
from custvalue.sources.storage import materialize

#: Pairs whose counts every task holds, at most.
FREQUENT = 1 << 21
#: Links worked on at a time.
_LINKS = 1 << 22
#: Distinct pairs that a task counts before it hands them on.
_COUNTED = 1 << 22


def token_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two sequences that cut the same bytes; groups are
    numbered from the left.

    Tokens are given by their ends. The token that reaches farthest right among those
    overlapping a token is the one of the other sequence that holds its last byte, or the
    token itself where none goes on behind it.
    """
    n_a, n_b = len(ends_a), len(ends_b)
    if not n_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    to_b = n_a + np.searchsorted(ends_b, ends_a)
    to_a = np.searchsorted(ends_a, ends_b)
    # of two tokens that end together, the second sequence's is the last one
    to_a = np.where(ends_a[to_a] > ends_b, to_a, n_a + np.arange(n_b))
    successor = np.concatenate([to_b, to_a])
    while True:
        farther = successor[successor]
        if (farther == successor).all():
            break
        successor = farther
    last = np.zeros(n_a + n_b, bool)
    last[successor] = True
    number = np.cumsum(last) - 1
    return number[successor[:n_a]], number[successor[n_a:]]


class _Vocabulary:
    """The spelling of every id, in one run of bytes."""

    def __init__(self, spellings: list[bytes]):
        self.sizes = np.array([len(s) for s in spellings])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(spellings), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        total = np.cumsum(sizes)
        return self.data[np.repeat(self.firsts[ids] - (total - sizes), sizes) + np.arange(int(total[-1]) if len(total) else 0)]


@cache
def _tokenizers(path_a: str, path_b: str) -> list[tuple[WordTokenizer | PieceTokenizer, _Vocabulary]]:
    return [(t, _Vocabulary(t.spellings())) for t in (WordTokenizer(path_a), PieceTokenizer(path_b))]


def _decimal(ids: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in decimal digits, each with its separator behind it, and their ends."""
    widths = np.ones(len(ids), np.int64)
    for k in range(1, len(str(int(ids.max(initial=0))))):
        widths += ids >= 10**k
    ends = np.cumsum(widths + 1)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    out[ends - 1] = separators
    for k in range(int(widths.max(initial=0))):
        has = widths > k
        out[ends[has] - 2 - k] = ids[has] // 10**k % 10 + 48
    return out, ends


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[firsts], np.add.reduceat(counts[order], firsts)


class _Aligned:
    """Tokens, groups and links of a run of texts that both tokenizers spell exactly."""

    def __init__(self, ids: list[list[np.ndarray]], sizes: list[np.ndarray], texts: int):
        (self.a, self.b), n = (np.concatenate([*own, np.zeros(0, np.uint32)]).astype(np.int64) for own in ids), texts
        self.text_a, self.text_b = (np.repeat(np.arange(n), [len(x) for x in own]) for own in ids)
        group_a, group_b = token_groups(np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b]))
        self.group_a, self.n = group_a, n
        groups = int(group_a[-1]) + 1 if len(group_a) else 0
        self.in_a, self.in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        self.first_b = np.cumsum(self.in_b) - self.in_b
        self.text = np.zeros(groups, np.int64)
        self.text[group_a] = self.text_a

    def digests(self) -> list[str]:
        """SHA-256 of every text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        ids, marks = np.empty(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        last = np.cumsum(self.in_a + self.in_b)
        at_a = np.arange(len(self.a)) + self.first_b[self.group_a]
        behind_a = last - self.in_b
        is_a = np.zeros(len(ids), bool)
        is_a[at_a] = True
        ids[is_a], ids[~is_a] = self.a, self.b
        marks[behind_a - 1], marks[last - 1] = ord("|"), ord(";")
        written, ends = _decimal(ids, marks)
        per_text = np.cumsum(np.bincount(self.text_a, minlength=self.n) + np.bincount(self.text_b, minlength=self.n))
        stops = np.concatenate([[0], ends])[per_text]
        return [hashlib.sha256(written[a:max(a, b - 1)]).hexdigest() if b > a else "" for a, b in zip([0, *stops[:-1]], stops, strict=True)]

    def links(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(text, pair, links)`` for the distinct pairs ``a * width + b`` of every text."""
        partners = self.in_b[self.group_a]
        total = np.cumsum(partners)
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        first = 0
        while first < len(self.a):
            done = total[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(total, done + _LINKS, "right")))
            own = partners[first:stop]
            ends = np.cumsum(own)
            b = self.b[np.repeat(self.first_b[self.group_a[first:stop]] - (ends - own), own) + np.arange(int(ends[-1]))]
            pairs = np.repeat(self.a[first:stop], own) * width + b
            # a text's number within the run fits above the pair
            key, count = _sums(np.repeat(self.text_a[first:stop], own) << 36 | pairs, np.ones(len(pairs), np.int64))
            keys.append(key)
            counts.append(count)
            first = stop
        key, count = _sums(np.concatenate(keys), np.concatenate(counts)) if len(keys) > 2 else (keys[-1], counts[-1])
        return key >> 36, key & ((1 << 36) - 1), count


def align(data: np.ndarray, bounds: np.ndarray, tokenizers: list) -> tuple[np.ndarray, _Aligned]:
    """Which texts both tokenizers spell exactly, and their alignment. Each text begins
    with a space."""
    ids = [t.encode(data, bounds) for t, _ in tokenizers]
    exact = np.diff(bounds) > 0
    for own, (_, vocabulary) in zip(ids, tokenizers, strict=True):
        spelled = vocabulary.spell(np.concatenate([*own, np.zeros(0, np.uint32)]))
        stops = np.cumsum([int(vocabulary.sizes[x].sum()) for x in own])
        if len(spelled) == len(data) and (stops == bounds[1:]).all() and (spelled == data).all():
            continue
        for i, (a, b) in enumerate(zip([0, *stops[:-1]], stops, strict=True)):
            exact[i] &= np.array_equal(spelled[a:b], data[bounds[i]:bounds[i + 1]])
    kept = np.flatnonzero(exact)
    return exact, _Aligned([[own[i] for i in kept] for own in ids], [v.sizes for _, v in tokenizers], len(kept))


_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, links binary, "
           "pair long, documents long")


def _aligned_documents(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Rows of documents, with their distinct pairs and links, and rows ``(pair,
    documents)`` that count the documents of each task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(path_a, path_b)
        width = len(tokenizers[1][1].sizes)
        small = len(tokenizers[0][1].sizes) * width <= 1 << 32
        seen, waiting = (np.zeros(0, np.int64), np.zeros(0, np.int64)), []

        def counted() -> pa.RecordBatch:
            pairs, n = seen
            nothing = [pa.nulls(len(pairs), t) for t in (pa.int64(),) * 5 + (pa.string(), pa.binary(), pa.binary())]
            return pa.RecordBatch.from_arrays([*nothing, pa.array(pairs), pa.array(n)], names=names)

        names = [part.split()[0] for part in _SCHEMA.split(", ")]
        for batch in batches:
            for first, data, bounds in tb.slices(batch.column("text")):
                n = len(bounds) - 1
                exact, run = align(data, bounds, tokenizers)
                text, pairs, links = run.links(width)
                waiting.append(pairs)
                if sum(map(len, waiting)) > _COUNTED:
                    new = np.concatenate(waiting)
                    seen, waiting = _sums(np.concatenate([seen[0], new]), np.concatenate([seen[1], np.ones(len(new), np.int64)])), []
                    if len(seen[0]) > _COUNTED:
                        yield counted()
                        seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
                edges = np.searchsorted(text, np.arange(run.n + 1))
                packed = [pairs.astype(np.uint32 if small else np.uint64), links.astype(np.uint32)]
                held = [iter([own[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]) for own in packed]
                digests = iter(run.digests())
                per_text = np.zeros((4, n), np.int64)
                for row, own in enumerate((np.bincount(run.text_a, minlength=run.n), np.bincount(run.text_b, minlength=run.n), np.bincount(run.text, minlength=run.n),
                                           np.bincount(run.text, run.in_a * run.in_b, minlength=run.n))):
                    per_text[row, exact] = own
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), *[pa.array(c) for c in per_text], pa.array([next(digests) if e else "" for e in exact], pa.string()),
                     *[pa.array([next(own) if e else b"" for e in exact], pa.binary()) for own in held], pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names=names)
        new = np.concatenate([*waiting, np.zeros(0, np.int64)])
        seen = _sums(np.concatenate([seen[0], new]), np.concatenate([seen[1], np.ones(len(new), np.int64)]))
        yield counted()

    return documents.mapInArrow(scan, _SCHEMA)


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs with the highest counts, in order, with each one's count and whether it is its
    first id's highest. All pairs above some power of two are taken, so that they are at
    most ``FREQUENT``."""
    levels = counts.groupBy(F.floor(F.log2("documents")).alias("level")).count().collect()
    least, total = 64, 0
    for level, n in sorted(levels, reverse=True):
        total += n
        if total > FREQUENT:
            break
        least = level
    rows = counts.where(F.col("documents") >= F.lit(2.0**least)).sort("pair").toArrow()
    return tuple(rows[c].to_numpy() for c in ("pair", "documents", "best"))


def align_documents(documents: DataFrame, path_a: str | Path, path_b: str | Path) -> DataFrame:
    """Token groups and links of every document, and how common the links are.

    ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``.
    ``path_a`` is a byte-level BPE file and ``path_b`` a SentencePiece model; both encode
    the text behind one space. The count of a link is the number of documents that link
    its two ids. ``count_sum`` adds up the counts of all links, and ``n_best`` are the
    links whose count is the highest of their first id. A text that is NULL or empty, or
    that one of the tokenizers doesn't spell exactly, has no tokens: zeros and an empty
    ``groups_sha256``. Every row is a document of its own, also where a ``doc_id`` repeats
    or is NULL.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text"))
    aligned = materialize(_aligned_documents(texts, str(path_a), str(path_b)), "aligned-documents")
    width = PieceTokenizer(path_b).model.get_piece_size()
    counts = aligned.where("pair is not null").groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = materialize(counts.withColumn("a", F.expr(f"pair div {width}")), "pair-counts")
    # one row for each id of the first vocabulary
    highest = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("highest")))
    counts = counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    shared = spark.sparkContext.broadcast(_frequent(counts))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents_of, best = shared.value
        for batch in batches:
            sums, rare = np.zeros((2, len(batch)), np.int64), []
            for i, (pairs, links) in enumerate(zip(batch.column("pairs"), batch.column("links"), strict=True)):
                links = np.frombuffer(links.as_buffer(), np.uint32).astype(np.int64)
                pairs = pairs.as_buffer()
                pairs = np.frombuffer(pairs, np.uint32 if pairs.size == 4 * len(links) else np.uint64).astype(np.int64)
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                at = at[found]
                sums[:, i] = (links[found] * documents_of[at]).sum(), links[found][best[at]].sum()
                rare.append([{"pair": p, "links": n} for p, n in zip(pairs[~found].tolist(), links[~found].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *[pa.array(s) for s in sums], pa.array(rare, pa.list_(pa.struct([("pair", pa.int64()), ("links", pa.int64())])))],
                names=[*kept, "count_sum", "n_best", "rare"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    looked_up = aligned.where("pair is null").select(*kept, "pairs", "links").mapInArrow(
        look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, count_sum long, n_best long, "
                 "rare array<struct<pair: long, links: long>>")
    rows = materialize(looked_up.withColumn("row", F.monotonically_increasing_id()), "frequent-links")
    rare = (rows.select("row", F.inline("rare")).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("links") * F.col("documents")).alias("rare_sum"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("rare_best")))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece vocabulary in ``TOKENIZER_DIR`` over all documents."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    return align_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model")
