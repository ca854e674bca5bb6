"""Token ids of many texts, with one tokenizer call for each new word.

The vocabulary's split pattern cuts a text into words, spaces and punctuation that are
encoded independently. Here numpy finds the cuts, and the ids of every distinct piece are
kept, so only pieces that the task hasn't met are encoded; ``tiktoken`` does that with the
same vocabulary. Texts with characters or contractions that the cuts don't cover go to
the tokenizer whole.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from custvalue.llm import textbytes as tb

LETTER, NUMBER, OTHER, SPACE, WHITE, UNKNOWN = range(6)
_KNOWN = 0x2E80  # scripts beyond have characters whose class changes between Unicode versions
_CONTRACTION = re.compile(r"'(?:[stmd]|re|ve|ll)")
#: Pieces whose ids a task keeps at most; it then starts anew.
KEPT = 1_500_000


def _classes() -> np.ndarray:
    import unicodedata

    table = np.full(_KNOWN + 1, OTHER, np.uint8)
    for c in range(_KNOWN):
        kind = unicodedata.category(chr(c))
        if kind[0] in "LN":
            table[c] = LETTER if kind[0] == "L" else NUMBER
        elif kind in ("Cc", "Cn", "Cs", "Co"):
            table[c] = UNKNOWN
        elif kind[0] == "Z":
            table[c] = WHITE
    table[[9, 10, 11, 12, 13]] = WHITE
    table[32] = SPACE
    table[_KNOWN] = UNKNOWN
    return table


def _ranks(path: str | Path) -> dict[bytes, int]:
    """The vocabulary as bytes. Byte-level vocabularies write a byte as its Latin-1
    character where that is visible, and the others, in order, from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {t["content"] for t in vocabulary.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}


class PieceIds:
    """Keeps the ids of the distinct pieces of texts that a task has met."""

    def __init__(self) -> None:
        self._forget()

    def encode_pieces(self, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new pieces, one after the other, and each piece's number of ids.
        ``joined`` holds the pieces' characters, with a zero behind each."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.firsts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _slots(self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Where the ids of every piece are kept; new pieces are encoded first."""
        distinct, where, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != distinct
        if new.any():
            rows = where[new]
            # one call encodes all of them, with a zero character behind each
            spans = ends[rows] - starts[rows] + 1
            stops = np.cumsum(spans)
            source = np.repeat(starts[rows] - (stops - spans), spans) + np.arange(int(stops[-1]))
            joined = codes[np.minimum(source, len(codes) - 1)]
            joined[stops - 1] = 0
            made, sizes = self.encode_pieces(joined)
            self.firsts = np.concatenate([self.firsts, len(self.ids) + np.cumsum(sizes) - sizes])
            slots = len(self.sizes) + np.arange(len(rows))
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, made])
            self.keys, self.slots = np.insert(self.keys, at[new], distinct[new]), np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.keys, distinct)
        return self.slots[at][back]

    def ids_of(self, codes: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts cut into pieces at ``starts``, and the bounds of each text's ids;
        every text begins with a piece."""
        ends = np.append(starts[1:], len(codes))
        within = np.arange(len(codes)) - np.repeat(starts, ends - starts)
        value = codes * tb.POWERS[within & (len(tb.POWERS) - 1)]
        keys = tb.mix(np.add.reduceat(value, starts) + (ends - starts).astype(np.uint64))
        slots = self._slots(keys, starts, ends, codes)
        sizes = self.sizes[slots]
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.firsts[slots] - (total - sizes), sizes) + np.arange(int(total[-1]))]
        return ids, np.concatenate([[0], total])[np.searchsorted(starts, bounds)]


class WordTokenizer(PieceIds):
    """Encodes texts to the ids of the ``tokenizers`` file at ``path``; strings of special
    tokens count as ordinary text."""

    def __init__(self, path: str | Path):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.encode_special_tokens = True
        self.pieces = tiktoken.Encoding("pieces", pat_str=r"[^\x00]+|\x00", mergeable_ranks=_ranks(path), special_tokens={})
        self.gap = self.pieces.encode_single_token(b"\0")
        self.classes = _classes()

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_pieces(self, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        made = np.array(self.pieces.encode_ordinary(joined.tobytes().decode("utf-32-le")), np.uint32)
        gaps = np.flatnonzero(made == self.gap)
        return np.delete(made, gaps), np.diff(gaps, prepend=-1) - 1

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Ids of each text of a run of UTF-8 bytes."""
        text = data.tobytes().decode("utf-8")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(codes) != len(data):
            first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            bounds = first_bytes[bounds]
        kind = self.classes[np.minimum(codes, _KNOWN)]
        codes = np.maximum(codes, 1)  # a text with a zero character is odd, see below
        n = len(bounds) - 1
        odd = np.zeros(n, bool)
        odd[np.searchsorted(bounds, np.flatnonzero(kind == UNKNOWN), "right") - 1] = True
        if "'" in text:
            odd[[int(np.searchsorted(bounds, m.start(), "right")) - 1 for m in _CONTRACTION.finditer(text)]] = True
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * n
        if not len(codes):
            return out
        first = np.zeros(len(codes) + 1, bool)
        first[bounds] = True
        first = first[:-1]
        white = kind >= SPACE
        before_white = np.concatenate([[True], white[:-1]])
        after_solid = np.concatenate([~white[1:] & ~first[1:], [False]])
        changed = np.concatenate([[True], kind[1:] != kind[:-1]])
        after_space = np.concatenate([[False], kind[:-1] == SPACE])
        # a space goes to the word behind it; of more white space, the last character stands apart
        cut = first | np.where(white, ~before_white | after_solid, changed & ~after_space)
        starts = np.flatnonzero(cut)
        ids, edges = self.ids_of(codes, starts, bounds)
        for i in range(n):
            out[i] = (np.array(self.whole(text[bounds[i]:bounds[i + 1]]), np.uint32) if odd[i] else ids[edges[i]:edges[i + 1]])
        return out

    def spellings(self) -> list[bytes]:
        """The bytes of every id."""
        out = [b""] * self.tokenizer.get_vocab_size()
        for spelling, i in self.pieces._mergeable_ranks.items():
            out[i] = spelling
        return out


class PieceTokenizer(PieceIds):
    """Encodes texts that begin with a space to the ids of the SentencePiece model at
    ``path``, which writes that space itself.

    No piece of the model reaches from a word into the space behind it, so texts are cut
    where spaces begin. A model with such pieces gets whole texts.
    """

    SPACE_MARK = "\u2581"

    def __init__(self, path: str | Path):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        self.names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.space = self.model.piece_to_id(self.SPACE_MARK)
        self.separable = not any(re.search(f"[^{self.SPACE_MARK}]{self.SPACE_MARK}", name) for name in self.names)

    def whole(self, text: str) -> list[int]:
        return self.model.encode(text[1:])

    def encode_pieces(self, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces = joined.tobytes().decode("utf-32-le").split("\0")[:-1]
        # the model gives no ids at all for an empty text, so a lone space is named here
        made = [ids or [self.space] for ids in self.model.encode([p[1:] for p in pieces], num_threads=1)]
        return np.array([i for ids in made for i in ids], np.uint32), np.array([len(ids) for ids in made], np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Ids of each text of a run of UTF-8 bytes; each begins with a space."""
        text = data.tobytes().decode("utf-8")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(codes) != len(data):
            bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        n = len(bounds) - 1
        odd = np.full(n, not self.separable)
        odd[np.searchsorted(bounds, np.flatnonzero(codes == 0), "right") - 1] = True
        if not len(codes):
            return [np.zeros(0, np.uint32)] * n
        space = codes == 32
        starts = space & np.concatenate([[True], ~space[:-1]])
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        ids, edges = self.ids_of(np.maximum(codes, 1), np.flatnonzero(starts), bounds)
        return [np.array(self.whole(text[bounds[i]:bounds[i + 1]]), np.uint32) if odd[i] else ids[edges[i]:edges[i + 1]] for i in range(n)]

    def spellings(self) -> list[bytes]:
        """The bytes of every id: a mark stands for a space, ``<0xHH>`` for one byte."""
        return [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(self.SPACE_MARK, " ").encode() for i, name in enumerate(self.names)]
