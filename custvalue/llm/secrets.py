"""Find credentials in texts: fixed patterns, and a small character network for the rest.

The patterns for assignments, access keys and hexadecimal strings give the base
findings, which always stay. Every other long token is a candidate for a
convolutional network over its characters and the characters around it. The network is
trained on the corpus's own findings against its other long tokens; its output is
calibrated on rows that it wasn't fitted to, and its threshold finds the wanted share of
known secrets there with as few other tokens as possible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.llm import textbytes as tb
from custvalue.sources.storage import materialize

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: A candidate is a run of at least so many token characters.
LEAST = 16
_TOKEN_GAP = np.ones(256, bool)
_TOKEN_GAP[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = False

#: Characters that the network sees: before a candidate, its first ones, its last ones, and behind it.
BEFORE, INSIDE, LAST, BEHIND = 16, 48, 16, 16
WIDTH = 5
_CLASSES = 10


def _class_table() -> np.ndarray:
    table = np.full(128, 9, np.int8)
    for k, chars in enumerate(("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n", "\"'", ":=", "+/_.-")):
        for c in chars:
            table[ord(c)] = k
    return table


_CLASS = _class_table()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed patterns' findings, in characters."""
    spans = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def window(text: str, start: int, end: int) -> np.ndarray:
    """Character classes before and from a candidate's start, then up to and behind its end;
    -1 where there is no text, and between the two parts so that no filter spans both."""
    out = np.full(BEFORE + INSIDE + WIDTH - 1 + LAST + BEHIND, -1, np.int8)
    last = max(start, end - LAST)
    for centre, at, first, stop in ((BEFORE, start, start - BEFORE, min(end, start + INSIDE)), (len(out) - BEHIND, end, last, end + BEHIND)):
        first = max(0, first)
        codes = np.minimum(np.frombuffer(text[first:stop].encode("utf-32-le", "surrogatepass"), np.uint32), 127)
        out[centre - (at - first):centre - (at - first) + len(codes)] = _CLASS[codes]
    return out


@dataclass
class CharNetwork:
    """One convolution, its maximum over the token, and a logistic output."""

    filters: np.ndarray  # WIDTH x classes x filters
    offsets: np.ndarray
    out: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    @staticmethod
    def _columns(windows: np.ndarray) -> np.ndarray:
        hot = (windows[:, :, None] == np.arange(_CLASSES)).astype(np.float32)
        places = windows.shape[1] - WIDTH + 1
        return np.stack([hot[:, k:k + places] for k in range(WIDTH)], axis=2).reshape(len(windows), places, WIDTH * _CLASSES)

    def _forward(self, windows: np.ndarray):
        columns = self._columns(windows)
        made = columns @ self.filters + self.offsets
        top = made.argmax(axis=1)
        peak = np.take_along_axis(made, top[:, None], 1)[:, 0]
        mean = np.maximum(made, 0).mean(axis=1)
        hidden = np.concatenate([np.maximum(peak, 0), mean], axis=1)
        return columns, made, top, peak, hidden

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._forward(windows[k:k + 512])[-1] @ self.out + self.bias for k in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(windows) + self.shift, -30, 30)))

    @classmethod
    def fit(cls, windows: np.ndarray, labels: np.ndarray, recall: float = 0.99, filters: int = 12, epochs: int = 12, seed: int = 7) -> CharNetwork:
        """Train by Adam on four fifths of the rows; calibrate and set the threshold on the
        others. Both classes weigh the same."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(windows))
        check, train = order[::5], np.delete(order, np.s_[::5])
        net = cls(rng.normal(0, 0.3, (WIDTH * _CLASSES, filters)).astype(np.float32), np.zeros(filters, np.float32),
                  rng.normal(0, 0.3, 2 * filters).astype(np.float32), 0.0)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3)).astype(np.float32)
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.filters, net.offsets, net.out, np.zeros(1))]
        step = 0
        for _ in range(epochs):
            rng.shuffle(train)
            for k in range(0, len(train), 64):
                rows = train[k:k + 64]
                columns, made, top, peak, hidden = net._forward(windows[rows])
                p = 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.bias, -30, 30)))
                d = ((p - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
                d_hidden = d[:, None] * net.out
                d_made = (made > 0) * (d_hidden[:, None, filters:] / made.shape[1])
                r, c = np.indices(top.shape)
                d_made[r, top, c] += d_hidden[:, :filters] * (peak > 0)
                slopes = (np.tensordot(columns, d_made, ((0, 1), (0, 1))), d_made.sum((0, 1)), hidden.T @ d, np.array([d.sum()]))
                step += 1
                moves = []
                for (m, v), g in zip(moments, slopes, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    moves.append(0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8))
                net.filters = (net.filters - moves[0]).astype(np.float32)
                net.offsets = (net.offsets - moves[1]).astype(np.float32)
                net.out = (net.out - moves[2]).astype(np.float32)
                net.bias -= float(moves[3][0])
        net._calibrate(windows[check], labels[check], recall)
        return net

    def _calibrate(self, windows: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Logistic scaling of the output, then a threshold that keeps the recall: halfway from
        the lowest known secret to be found down to the next row of the other class, so that
        it doesn't hang on a single row."""
        if not len(labels) or labels.min() == labels.max():
            return
        z = self.logits(windows)
        a, b = 1.0, 0.0
        # smoothed targets keep the scaling finite when the classes are separable
        target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
        for _ in range(200):
            p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
            w = p * (1 - p) + 1e-6
            h = np.array([[(w * z * z).sum() + 1e-3, (w * z).sum()], [(w * z).sum(), w.sum() + 1e-3]])
            da, db = np.linalg.solve(h, [((target - p) * z).sum(), (target - p).sum()])
            size = max(1.0, abs(da), abs(db))
            a, b = a + da / size, b + db / size
        self.scale, self.shift = float(a), float(b)
        known = np.sort(self.probability(windows[labels == 1]))
        lowest = known[int((1 - recall) * len(known))]
        others = self.probability(windows[labels == 0])
        self.threshold = float(max(0.5, (lowest + others[others < lowest].max(initial=0.0)) / 2))


def _found(batch: pa.RecordBatch) -> Iterator[tuple[int, str | None, list[tuple[int, int, int]], list[tuple[int, int]]]]:
    """Row, text, base findings and other candidates of every text; most texts have no
    long token and are settled without reading them as characters."""
    column = batch.column("text")
    for first, data, bounds in tb.slices(column):
        starts, ends = tb.word_spans(data, bounds, _TOKEN_GAP)
        long = ends - starts >= LEAST
        starts, ends = starts[long], ends[long]
        cuts = np.searchsorted(starts, bounds)
        for i in range(len(bounds) - 1):
            text = column[first + i].as_py()
            if not text:
                yield first + i, None, [], []
                continue
            base = base_spans(text)
            others = []
            if cuts[i] < cuts[i + 1]:
                own = data[bounds[i]:bounds[i + 1]]
                plain = len(text) == len(own)
                for a, b in zip((starts[cuts[i]:cuts[i + 1]] - bounds[i]).tolist(), (ends[cuts[i]:cuts[i + 1]] - bounds[i]).tolist(), strict=True):
                    if not plain:
                        skipped = int(((own[:a] & 0xC0) == 0x80).sum())
                        a, b = a - skipped, b - skipped
                    if all(b <= s or a >= e for s, _, e in base):
                        others.append((a, b))
            yield first + i, text, base, others


class _Smallest:
    """The rows with the smallest keys, at most ``limit`` of them after ``cut_down``."""

    def __init__(self, limit: int) -> None:
        self.limit, self.highest, self.rows = limit, 2**64 - 1, []

    def add(self, key: int, row: bytes) -> None:
        self.rows.append((key, row))
        if len(self.rows) >= 2 * self.limit:
            self.cut_down()

    def cut_down(self) -> None:
        self.rows = sorted(set(self.rows))[:self.limit]
        if len(self.rows) == self.limit:
            self.highest = self.rows[-1][0]


def _key(doc_id: int | None, start: int) -> int:
    """A place in the corpus as an evenly spread number."""
    return int.from_bytes(hashlib.blake2b(f"{doc_id}:{start}".encode(), digest_size=8).digest())


def _shorter_words(batch: pa.RecordBatch, kept: _Smallest) -> None:
    """Add a sample of the words that are long, but not long enough for a candidate."""
    column, ids = batch.column("text"), batch.column("doc_id")
    for first, data, bounds in tb.slices(column):
        starts, ends = tb.word_spans(data, bounds, _TOKEN_GAP)
        some = (ends - starts >= 9) & (ends - starts < LEAST)
        starts, ends = starts[some], ends[some]
        rows = np.searchsorted(bounds, starts, "right") - 1
        seeds = np.array([_key(i, -1) for i in ids[first:first + len(bounds) - 1].to_pylist()], np.uint64)
        keys = tb.mix(seeds[rows] + (starts - bounds[rows]).astype(np.uint64))
        for k in np.argsort(keys)[:kept.limit].tolist():
            if int(keys[k]) > kept.highest:
                break
            own = data[bounds[rows[k]]:starts[k]].tobytes()
            text, at = column[first + int(rows[k])].as_py(), len(own.decode())
            end = at + int(ends[k] - starts[k])
            if all(end <= s or at >= e for s, _, e in base_spans(text)):
                kept.add(int(keys[k]), window(text, at, end).tobytes())


def fit(documents: DataFrame, max_windows: int = 6_000) -> CharNetwork | None:
    """Train on the findings of all documents against their other candidates and shorter
    words, from all places of the texts; None without enough findings. At most
    ``max_windows`` of either class are used, those with the smallest hash of their place."""
    limits = (max_windows // 2, max_windows, max_windows // 2)  # other candidates, findings, shorter words

    def examples(batches):
        kept = [_Smallest(n) for n in limits]
        for batch in batches:
            ids = batch.column("doc_id")
            for row, text, base, others in _found(batch):
                if not base and not others:
                    continue
                doc_id = ids[row].as_py()
                spans = [(1, ASSIGN.match(text, start).start(2) if kind == 0 else start, end) for start, kind, end in base]
                for group, start, end in [*spans, *((0, a, b) for a, b in others)]:
                    key = _key(doc_id, start)
                    if key <= kept[group].highest:
                        kept[group].add(key, window(text, start, end).tobytes())
            _shorter_words(batch, kept[2])
        for group, k in enumerate(kept):
            k.cut_down()
            if k.rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group] * len(k.rows), pa.int32()), pa.array([key.to_bytes(8) for key, _ in k.rows]), pa.array([w for _, w in k.rows])],
                    names=["group", "key", "window"])

    made = materialize(documents.select("doc_id", "text").mapInArrow(examples, "group int, key binary, window binary"), "secret-examples")
    found = [{bytes(r["window"]) for r in made.where(F.col("group") == g).orderBy("key", "window").limit(n).collect()} for g, n in enumerate(limits)]
    rows = [*sorted(found[1]), *sorted((found[0] | found[2]) - found[1])]
    labels = (np.arange(len(rows)) < len(found[1])).astype(np.float32)
    if len(rows) < 20 or labels.min() == labels.max():
        return None
    windows = np.stack([np.frombuffer(r, np.int8) for r in rows])
    # most known secrets follow a name; half of the rows hide what is around, so that the token itself counts
    windows[::2, :BEFORE] = windows[::2, -BEHIND:] = -1
    return CharNetwork.fit(windows, labels)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _all_spans(batch: pa.RecordBatch, network: CharNetwork | None) -> tuple[list[list[tuple[int, int, int]]], list[list[tuple[int, int, int]]]]:
    """The fixed patterns' findings of each row, and all findings."""
    base_of, extra, windows, where = [], [[] for _ in range(len(batch))], [], []
    for row, text, base, others in _found(batch):
        base_of.append(base)
        if network is not None:
            for a, b in others:
                windows.append(window(text, a, b))
                where.append((row, a, b))
    if windows:
        for (row, a, b), p in zip(where, network.probability(np.stack(windows)), strict=True):
            if p >= network.threshold:
                extra[row].append((a, 3, b))
    return base_of, [sorted(b + e) for b, e in zip(base_of, extra, strict=True)]


def find_secrets(documents: DataFrame, network: CharNetwork | None) -> DataFrame:
    """One row for each document with the number of findings of each fixed pattern, a
    digest of those findings and all findings as ``kind:start:end`` (characters, end
    exclusive). NULL and empty texts have none."""

    def scan(batches):
        for batch in batches:
            base_of, spans = _all_spans(batch, network)
            n = [[sum(k == kind for _, k, _ in base) for base in base_of] for kind in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in n),
                 pa.array([hashlib.sha256(_joined(b).encode()).hexdigest() for b in base_of], pa.string()),
                 pa.array([_joined(b) for b in spans], pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"))


def masked(text: str, spans: list[tuple[int, int, int]], mask: str = "[secret]") -> str:
    """``text`` with every stretch of touching or overlapping findings replaced once."""
    out, at = [], 0
    for start, _, end in spans:
        if start > at or not out:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(documents: DataFrame, network: CharNetwork | None) -> DataFrame:
    """``documents``, with all their columns, with findings masked in ``text``; a column
    ``n_chars`` follows the text."""

    def mask(batches):
        for batch in batches:
            _, spans = _all_spans(batch, network)
            rows = {i: masked(batch.column("text")[i].as_py(), s) for i, s in enumerate(spans) if s}
            for name, value in (("text", lambda t: t), ("n_chars", len)) if rows else ():
                if name in batch.schema.names:
                    k = batch.schema.names.index(name)
                    values = batch.column(k).to_pylist()
                    for i, text in rows.items():
                        values[i] = value(text)
                    batch = batch.set_column(k, batch.schema.field(k), pa.array(values, batch.schema.field(k).type))
            yield batch

    return documents.mapInArrow(mask, documents.schema)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_secrets(documents, fit(documents))
