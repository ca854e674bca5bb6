"""Toxicity by a weighted finite-state pattern grammar.

Words become classes (insult, threat, target, negation, reported speech), and small
transducers over the class sequence of a clause are composed into one: the first tells
whether the clause addresses somebody, the second whether a word stands under a
negation, the third whether it is reported speech. The composed machine turns a clause
into events such as "insult aimed at someone" or "negated insult", so a word never
counts by itself but by its clause.

The insults of a corpus are learned from labelled texts as word beginnings that occur
in toxic texts and hardly elsewhere; a short list of common English words is built in.
The weight of each event is fitted by logistic regression, which also calibrates the
score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.llm import textbytes as tb

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE = range(7)

#: Common words of each class, in lower case.
WORDS = {
    INSULT: "idiot moron stupid loser trash scum pathetic worthless disgusting clown dumb ugly fool",
    THREAT: "kill hurt destroy beat shoot burn stab strangle",
    TARGET: "you your yourself he she they them him her u du dich ihr sie tu te vous ils toi usted ustedes",
    NEGATION: "not never no nobody isn't aren't wasn't don't nicht kein keine niemals pas jamais nunca",
    REPORT: "said says wrote called quoted claimed reported sagte schrieb disait dijo escribió",
}

#: Bytes that end a word besides white space, and those that end a clause.
_GAP = tb.WHITE.copy()
_GAP[[b for b in range(128) if not (chr(b).isalnum() or chr(b) == "'")]] = True
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[list(b".,;:!?\n")] = True

#: Word beginnings of so many bytes are looked up; 8 stands for short words as a whole.
BEGINNINGS = (5, 6, 8)
EVENTS = tuple((kind, aimed, how) for kind in (INSULT, THREAT) for aimed in (0, 1) for how in ("plain", "negated", "reported"))


@dataclass(frozen=True)
class Transducer:
    """A deterministic letter transducer; ``step(state, letter)`` gives the next state
    and the output for that letter."""

    start: object
    step: Callable[[object, object], tuple[object, object]]

    def __call__(self, letters: list) -> list:
        state, out = self.start, []
        for letter in letters:
            state, made = self.step(state, letter)
            out.append(made)
        return out

    def compose(self, then: Transducer) -> Transducer:
        """One machine that feeds this one's output to ``then``."""

        def step(state, letter):
            left, made = self.step(state[0], letter)
            right, out = then.step(state[1], made)
            return (left, right), out

        return Transducer((self.start, then.start), step)


def _negation(left: int, word: int):
    """A negation reaches over the next three words."""
    return (3 if word == NEGATION else max(left - 1, 0)), (word, left > 0)


def _reported(state: tuple[int, int], letter: tuple[int, bool]):
    """After a verb of saying, the rest of the clause is reported."""
    word, negated = letter
    said = state or word == REPORT
    return said, (word, "reported" if said else "negated" if negated else "plain")


GRAMMAR = Transducer(0, _negation).compose(Transducer(False, _reported))


def clause_events(words: list[int]) -> list[tuple[int, int, str]]:
    """The insults and threats of one clause, each with whether the clause has a target
    and whether the word is plain, negated or reported."""
    aimed = int(TARGET in words)
    return [(word, aimed, how) for word, how in GRAMMAR(words) if word in (INSULT, THREAT)]


def _first_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first eight bytes of each word as one number, shorter words padded with 0."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
    size = np.minimum(ends - starts, 8).astype(np.uint64)
    return eight & (np.uint64(2**64 - 1) >> ((np.uint64(8) - size) * np.uint64(8)))


def _beginning(eight: np.ndarray, size: int) -> np.ndarray:
    return eight if size == 8 else eight & np.uint64((1 << (8 * size)) - 1)


def _word(text: str) -> int:
    return int.from_bytes(text.encode()[:8], "little")


@dataclass
class Lexicon:
    """Word beginnings of each class; learned insults by the number of bytes."""

    learned: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        pairs = sorted({_word(w): kind for kind, words in WORDS.items() for w in words.split()}.items())
        self._words = np.array([p[0] for p in pairs], np.uint64)
        self._kinds = np.array([p[1] for p in pairs], np.int8)

    def classes(self, eight: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._words, eight), len(self._words) - 1)
        found = np.where(self._words[at] == eight, self._kinds[at], OTHER).astype(np.int8)
        for size, values in self.learned.items():
            if len(values):
                own = _beginning(eight, size)
                at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                found[(values[at] == own) & (found == OTHER)] = INSULT
        return found


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return tb.slices(pc.utf8_lower(batch.column("text").cast(pa.string())))


def event_counts(data: np.ndarray, bounds: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """For each text, how often each of ``EVENTS`` occurs."""
    out = np.zeros((len(bounds) - 1, len(EVENTS)), np.float64)
    starts, ends = tb.word_spans(data, bounds, _GAP)
    if not len(starts):
        return out
    kinds = lexicon.classes(_first_bytes(data, starts, ends))
    hits = np.flatnonzero((kinds == INSULT) | (kinds == THREAT))
    if not len(hits):
        return out
    text = np.searchsorted(bounds, starts, "right") - 1
    stops = np.flatnonzero(_CLAUSE_END[data])
    clause = np.searchsorted(stops, starts) + text  # both only grow, so their sum tells clauses apart
    for c in np.unique(clause[hits]):
        a, b = np.searchsorted(clause, [c, c + 1])
        for event in clause_events(kinds[a:b].tolist()):
            out[text[a], EVENTS.index(event)] += 1
    return out


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, events: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(events) @ self.weights + self.bias, -30, 30)))


def features(events: np.ndarray) -> np.ndarray:
    """Damped counts of the events, and whether there is any."""
    return np.column_stack([np.log1p(events), (events.sum(axis=1) > 0).astype(float)])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method with a small ridge."""
    x1 = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x1.shape[1])
    penalty = np.diag([ridge] * x.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + penalty, x1.T @ (y - p) - penalty @ w)
        w += step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit(documents: DataFrame, labelled: DataFrame, max_rows: int = 12_000, max_entries: int = 4_000) -> ToxicityModel:
    """Learn insults and event weights from labelled texts.

    ``labelled`` has ``doc_id`` and ``toxic``. At most ``max_rows`` labelled documents
    take part, those with the smallest hash of their id; so what the driver holds does
    not grow with the corpus. Near copies of a text count once when insults are learned.
    """
    spark: SparkSession = documents.sparkSession
    chosen = (labelled.where("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).collect())
    rows = sorted((r["doc_id"], int(r["toxic"])) for r in chosen)
    ids, toxic = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
    lexicon = Lexicon()
    if not len(ids) or toxic.min() == toxic.max():
        return ToxicityModel(lexicon, np.r_[np.ones(len(EVENTS)), 1.0], -3.0)

    def labelled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            own = batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            found = np.flatnonzero((ids[at] == own) & (batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)))
            if len(found):
                yield batch.take(pa.array(found)), toxic[at[found]]

    def beginnings(batches):
        for batch, marks in labelled_rows(batches):
            for first, data, bounds in _texts(batch):
                starts, ends = tb.word_spans(data, bounds, _GAP)
                eight = _first_bytes(data, starts, ends)
                cuts = np.searchsorted(starts, bounds)
                shingles, runs = tb.word_shingles(data, bounds)
                for i in range(len(bounds) - 1):
                    own = np.unique(eight[cuts[i]:cuts[i + 1]])
                    if not len(own):
                        continue
                    # texts with one smallest shingle are taken for copies
                    copy_of = int(shingles[runs[i]:runs[i + 1]].min().view(np.int64))
                    sets = [np.unique(_beginning(own, k)) for k in BEGINNINGS]
                    n = [len(s) for s in sets]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(sum(n), copy_of)), pa.array(np.full(sum(n), marks[first + i])),
                        pa.array(np.repeat(BEGINNINGS, n).astype(np.int32)), pa.array(np.concatenate(sets).view(np.int64))],
                        names=["copy_of", "toxic", "size", "beginning"])

    texts = documents.select("doc_id", "text")
    seen = (texts.mapInArrow(beginnings, "copy_of long, toxic long, size int, beginning long")
            .groupBy("size", "beginning", "copy_of").agg(F.max("toxic").alias("toxic"))
            .groupBy("size", "beginning").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    share = float(toxic.mean() / (1 - toxic.mean()))
    # at least 30 times as frequent in toxic texts as in others, and in three of them
    strong = (seen.where((F.col("bad") >= 3) & (F.col("bad") >= 30 * share * (F.col("good") + F.lit(0.25))))
              .orderBy(F.desc("bad"), "size", "beginning").limit(max_entries).collect())
    lexicon = Lexicon({k: np.array(sorted(r["beginning"] & (2**64 - 1) for r in strong if r["size"] == k), np.uint64) for k in BEGINNINGS})

    def labelled_events(batches):
        for batch, marks in labelled_rows(batches):
            for first, data, bounds in _texts(batch):
                found = event_counts(data, bounds, lexicon)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks[first:first + len(found)]), pa.array(list(found), pa.list_(pa.float64()))], names=["toxic", "events"])

    made = texts.mapInArrow(labelled_events, "toxic long, events array<double>").collect()
    if not made:
        return ToxicityModel(lexicon, np.r_[np.ones(len(EVENTS)), 1.0], -3.0)
    weights, bias = fit_logistic(features(np.array([r["events"] for r in made])), np.array([r["toxic"] for r in made], float))
    return ToxicityModel(lexicon, weights, bias)


def score(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on) for
    every row; a NULL or empty text has no events and gets the model's lowest score."""

    def scored(batches):
        for batch in batches:
            made = [model.score(event_counts(data, bounds, model.lexicon)) for _, data, bounds in _texts(batch)]
            if made:
                p = np.concatenate(made)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(p), pa.array((p >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def keep_clean(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``documents``, with all their columns, without those that score ``threshold`` or more."""

    def clean(batches):
        for batch in batches:
            made = [model.score(event_counts(data, bounds, model.lexicon)) for _, data, bounds in _texts(batch)]
            if made:
                yield batch.filter(pa.array(np.concatenate(made) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; trained on the labels of documents that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit(documents, labels.where(~held_out()))
    return score(documents, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
