"""Tables of fixed size that every task fills and every later task can read.

They tell which rows a later pass over the texts needs, and how frequent shingles are.

Texts are far larger than anything derived from them, so they aren't shuffled to select
some of them. Instead every task marks the ids that it needs in a bit table, the tables
are united on the executors, and the readers of the texts drop what isn't marked. An id
may get through without need, never the other way round; later joins drop it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from custvalue.llm import textbytes as tb

BITS = 1 << 25
#: Cells in which frequencies are counted, up to 255 each.
CELLS = 1 << 22
_BLOCK = 1 << 14


def _places(ids: pa.Array) -> np.ndarray:
    values = ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return (tb.mix(values) % np.uint64(BITS)).astype(np.int64)


_SCHEMA = "block int, cells binary"


def _blocks(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The blocks of a task's table that aren't empty."""
    blocks = table.reshape(-1, _BLOCK)
    for k in np.flatnonzero(blocks.any(axis=1)):
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([blocks[k].tobytes()], pa.binary())], names=["block", "cells"])


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum(a.astype(np.uint16) + b, 255).astype(np.uint8)


def _united(rows: DataFrame, size: int, how: Callable) -> np.ndarray:
    """The tables of all tasks as one, put together block by block on the executors."""

    def unite(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                own = np.frombuffer(cells, np.uint8)
                total[block] = how(total[block], own) if block in total else own
        for block, cells in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([cells.tobytes()], pa.binary())], names=["block", "cells"])

    table = np.zeros((size // _BLOCK, _BLOCK), np.uint8)
    for row in rows.repartition("block").mapInArrow(unite, _SCHEMA).toLocalIterator():
        table[row["block"]] = np.frombuffer(row["cells"], np.uint8)
    return table.ravel()


def frequencies(sets: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function for tasks that tells how many of ``sets``, a DataFrame of one binary
    column of 64-bit values, hold each value: up to 255, and more where values share a
    cell."""

    def count(batches):
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for own in batch.column(0):
                np.add.at(cells, np.frombuffer(own.as_buffer(), np.uint64) >> np.uint64(42), 1)
        yield from _blocks(np.minimum(cells, 255).astype(np.uint8))

    shared = sets.sparkSession.sparkContext.broadcast(_united(sets.mapInArrow(count, _SCHEMA), CELLS, _added))
    return lambda values: shared.value[values >> np.uint64(42)]


def needed_rows(ids: DataFrame) -> Callable[[pa.Array], pa.Array]:
    """A function for tasks that tells which values of an id column occur in ``ids``, a
    DataFrame of one long column without NULLs."""

    def mark(batches):
        bits = np.zeros(BITS // 8, np.uint8)
        for batch in batches:
            at = _places(batch.column(0))
            np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
        yield from _blocks(bits)

    table = _united(ids.mapInArrow(mark, _SCHEMA), BITS // 8, np.bitwise_or)
    shared = ids.sparkSession.sparkContext.broadcast(table)

    def needed(column: pa.Array) -> pa.Array:
        at = _places(column)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return needed
