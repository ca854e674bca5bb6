"""Remove every byte that a string of ``LEAST`` bytes covers which also starts earlier.

Equal strings of that length have the same smallest ``GRAM``-byte hash at the same place,
their anchor. Anchors are a few hundredths of all positions, and only those that occur
again are looked at further, with the bytes around them.

The strings around one anchor are compared by a collection Burrows-Wheeler transform that
is built column by column: each round inserts one symbol of every string in front of what
is already sorted, which keeps the order and the common prefixes of neighbours up to date
with one stable sort. As strings stand aligned at their anchor, equal ones meet in the
same column. Spark sorts the strings by anchor on disk, and a task reads them in sequence,
so it holds one bounded run of them at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.llm import textbytes as tb
from custvalue.llm.idfilter import needed_rows
from custvalue.sources.storage import materialize

LEAST = 100
GRAM = 32
#: Places that an anchor can have in a string.
PLACES = LEAST - GRAM + 1
BEFORE = PLACES - 1
WIDTH = BEFORE + LEAST
#: Strings that a task sorts at once.
AT_ONCE = 100_000
_PLACE_BITS = np.uint64((1 << 31) - 1)
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position on."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    n = len(data) - GRAM + 1
    out = eight[:n] * np.uint64(_FACTORS[0])
    for k in range(1, GRAM // 8):
        out ^= out >> np.uint64(29)
        out += eight[8 * k:8 * k + n]
        out *= np.uint64(_FACTORS[k])
    return out ^ (out >> np.uint64(32))


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``LEAST`` bytes that lie
    within one text."""
    grams = _grams(data)
    n = len(data) - LEAST + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # of equal hashes the first counts, so the position fills the lower bits
    low = (grams & ~_PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= PLACES:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:n], low[PLACES - reach:PLACES - reach + n])
    inside = np.ones(n, bool)
    for end in bounds[1:-1]:
        inside[max(0, end - LEAST + 1):end] = False
    place = (low[inside] & _PLACE_BITS).astype(np.int64)
    place = place[np.concatenate([[True], place[1:] != place[:-1]])] if len(place) else place
    return place, grams[place]


def repeats(groups: np.ndarray, strings: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last column from which ``LEAST`` bytes also stand in an earlier row, and
    the number of such columns.

    ``strings`` has one row of ``WIDTH`` bytes for each string around an anchor, in text
    order within a group; rows of different ``groups`` (ascending) aren't compared. A row
    has text only in columns from ``first`` up to where a string from column ``last`` ends.
    Rows without a repeat get ``(WIDTH, -1, 0)``.
    """
    n = len(strings)
    columns = np.ascontiguousarray(strings.T)
    order = np.arange(n)
    group = np.cumsum(np.concatenate([[0], groups[1:] != groups[:-1]])).astype(np.int64)
    common = np.where(np.concatenate([[True], group[1:] != group[:-1]]), -1, 0).astype(np.int32)
    low, high, times = np.full(n, WIDTH), np.full(n, -1), np.zeros(n, np.int64)
    for column in range(WIDTH - 1, -1, -1):
        symbol = columns[column][order]
        key = (group << 8) | symbol  # order never leaves a group, so group stays sorted
        moved = np.argsort(key, kind="stable")
        same = key[moved[1:]] == key[moved[:-1]]
        fresh = np.zeros(n, np.int32)
        if same.any():
            a, b = moved[:-1][same] + 1, moved[1:][same] + 1
            if (b - a == 1).all():
                least = common[a]
            else:
                least = np.minimum.reduceat(np.append(common, 0), np.column_stack([a, b]).ravel())[::2]
            fresh[1:][same] = least + 1
        order, common = order[moved], fresh
        if column <= BEFORE:
            starts = np.flatnonzero(common < LEAST)
            if len(starts) == n:
                continue
            whole = (first[order] <= column) & (column <= last[order])
            earliest = np.minimum.reduceat(np.where(whole, order, n), starts)
            again = order[whole & (order > np.repeat(earliest, np.diff(np.append(starts, n))))]
            low[again] = column
            high[again] = np.maximum(high[again], column)
            times[again] += 1
    return low, high, times


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around every repeated anchor of a document."""
    for batch in batches:
        ids, places = batch.column("doc_id"), batch.column("places")
        for row, text in enumerate(batch.column("text")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            at = np.sort(places[row].values.to_numpy())
            padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LEAST, np.uint8)])
            keys = _grams(data)[at].view(np.int64)
            for k in range(0, len(at), 5_000):
                part = at[k:k + 5_000]
                around = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[k:k + 5_000]), pa.array(np.full(len(part), ids[row].as_py())), pa.array(part.astype(np.int64)),
                     pa.array(np.maximum(BEFORE - part, 0).astype(np.int32)), pa.array(np.minimum(len(data) - part - LEAST + BEFORE, BEFORE).astype(np.int32)),
                     pa.array([r.tobytes() for r in around], pa.binary())],
                    names=["anchor", "doc_id", "place", "first", "last", "around"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches to remove, from strings sorted by anchor and text order. Of a group that
    is larger than a task takes at once, only strings that brought something new are kept
    for comparison with later ones."""
    held: pa.Table | None = None
    carried = 0  # of held, the first rows are settled and only compared with

    def settle(rows: pa.Table, carried: int, final: bool):
        anchor = rows.column("anchor").to_numpy()
        strings = np.frombuffer(b"".join(rows.column("around").to_pylist()), np.uint8).reshape(-1, WIDTH)
        first, last = rows.column("first").to_numpy(), rows.column("last").to_numpy()
        low, high, times = repeats(anchor, strings, first, last)
        found = np.flatnonzero(high >= 0)
        found = found[found >= carried]
        place, n = rows.column("place").to_numpy()[found], len(found)
        made = pa.RecordBatch.from_arrays([pa.array(rows.column("doc_id").to_numpy()[found]), pa.array(place - BEFORE + low[found]),
                                           pa.array(place - BEFORE + high[found] + LEAST)], names=["doc_id", "start", "end"])
        if final:
            return made, None, 0
        fresh = (anchor == anchor[-1]) & (times <= last - first)
        rest = rows.filter(pa.array(fresh))
        return (made if n else None), rest, len(rest)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if len(held) - carried >= AT_ONCE:
            made, held, carried = settle(held.combine_chunks(), carried, False)
            if made is not None:
                yield made
    if held is not None and len(held) > carried:
        yield settle(held.combine_chunks(), carried, True)[0]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's stretches and take them out."""
    for batch in batches:
        out = []
        for text, starts, ends in zip(batch.column("text"), batch.column("starts"), batch.column("ends"), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, starts.values.to_numpy(), 1)
            np.add.at(change, ends.values.to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            out.append((int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        if out:
            removed, spans, digest = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                              pa.array(digest)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every document.

    Documents are ordered by ``doc_id``, which is taken to be unique. A NULL text counts as
    empty; texts shorter than ``LEAST`` bytes stay whole.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def places(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, data, bounds in tb.slices(batch.column("text")):
                at, keys = anchors(data, bounds)
                text = np.searchsorted(bounds, at, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[first + text]), pa.array((at - bounds[text]).astype(np.int32))],
                                                 names=["anchor", "doc_id", "place"])

    schema = "anchor long, doc_id long, place int"
    documents = documents.where("doc_id is not null")
    again = (documents.mapInArrow(places, schema).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(tb.repeated("anchor"), schema).groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    again = materialize(again, "repeated-anchors")
    stretches = (_only(documents, again).select("doc_id", "text").join(again, "doc_id")
                 .mapInArrow(_strings, "anchor long, doc_id long, place long, first int, last int, around binary")
                 .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place")
                 .mapInArrow(_removed, "doc_id long, start long, end long")
                 .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    stretches = materialize(stretches, "repeated-stretches")
    cut = (_only(documents, stretches).join(stretches, "doc_id").select("doc_id", F.length("text").cast("long").alias("n_bytes"), "text", "starts", "ends")
           .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
    nothing = F.lit(0).cast("long")
    whole = documents.select("doc_id", F.length("text").cast("long").alias("n_bytes"), nothing.alias("n_removed"), nothing.alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))
    return whole.join(stretches.select("doc_id"), "doc_id", "left_anti").unionByName(cut)


def _only(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents that ``rows`` name, and maybe a few others, without a shuffle of texts."""
    needed = needed_rows(rows.select("doc_id"))

    def chosen(batches):
        for batch in batches:
            yield batch.filter(needed(batch.column("doc_id")))

    return documents.mapInArrow(chosen, documents.schema)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
