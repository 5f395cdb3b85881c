"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer reads characters and writes piece ids.  It is compiled from a model
file: the normaliser rewrites spaces, arcs spell the pieces, and characters without
a piece leave as bytes.  Its states remember the last piece.  Going on with another
piece costs nothing when byte-pair merging leaves these two side by side, and is
impossible (infinite weight) otherwise.  An encoding is valid exactly when all its
neighbouring pieces are, so the shortest path in the tropical semiring is the one
path of finite weight, and it equals what merging the whole text would give.

No piece continues past the start of a space mark, so a text's path is the chain of
the paths of its space-led segments, which repeat a lot and are kept for reuse.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlflow.llm.textblocks import lists, text_blocks

SPACE = "▁"

# Paths of segments and verdicts on piece pairs that a Python worker keeps, over all of its tasks.
KEPT_SEGMENTS = 1 << 18
KEPT_PAIRS = 1 << 20

# Longer segments hardly ever repeat.
LONGEST_KEPT = 64

_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        out = shift = 0
        while True:
            byte = data[at]
            at += 1
            out |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return out

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            value: int | bytes = number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


class Transducer:
    """Encoder and decoder of one byte-pair model file with byte fallback."""

    def __init__(self, model: bytes):
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.spelled: list[bytes] = []
        self.bytes = [0] * 256
        options = {3: 1, 4: 1, 5: 1}  # dummy prefix, single inner spaces, spaces written as marks
        kind = fallback = 0
        for field, value in _fields(model):
            if field == 1:
                parts = dict(_fields(value))
                piece, role = parts[1].decode(), parts.get(3, _NORMAL)
                self.spelled.append(b"")
                if role == _BYTE:
                    self.bytes[int(piece[3:5], 16)] = len(self.spelled) - 1
                    self.spelled[-1] = bytes([int(piece[3:5], 16)])
                elif role == _NORMAL:
                    self.ids[piece] = len(self.spelled) - 1
                    self.rank[piece] = -struct.unpack("<f", parts.get(2, bytes(4)))[0]
                    self.spelled[-1] = piece.replace(SPACE, " ").encode()
                elif role == _UNKNOWN:
                    self.spelled[-1] = " ⁇ ".encode()
            elif field == 2:
                parts = dict(_fields(value))
                kind, fallback = parts.get(3, 1), parts.get(35, 0)
            elif field == 3:
                parts = dict(_fields(value))
                options |= {k: v for k, v in parts.items() if k in options}
                if parts.get(2):
                    raise ValueError("models with a character map are not supported")
        if kind != 2 or not fallback or not options[5]:
            raise ValueError("a byte-pair model with byte fallback and space marks is needed")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces must not go on past a space")
        self.prefix, self.squeeze = SPACE if options[3] else "", bool(options[4])
        self.arcs: dict = {}  # from character to character; "" leads to the piece that ends there
        for piece in self.ids:
            arcs = self.arcs
            for char in piece:
                arcs = arcs.setdefault(char, {})
            arcs[""] = piece
        self.path = lru_cache(KEPT_SEGMENTS)(self._path)
        self.meet = lru_cache(KEPT_PAIRS)(self._meet)
        self.edge = lru_cache(None)(self._edge)  # two entries a piece at most

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return self.prefix + text.replace(" ", SPACE) if text else ""

    def _merge(self, text: str, until: int = 1) -> list[str]:
        """Byte-pair merging down to ``until`` parts: the best-ranked neighbours join first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > until:
            best, i = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == np.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one edge of a piece while it is merged, each with the rank of the merge that takes it in."""
        out, taken = [], np.inf
        while True:
            out.append((piece, taken))
            if len(piece) == 1:
                return out
            taken, piece = self.rank[piece], self._merge(piece, 2)[side]

    def _meet(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces side by side.

        It doesn't if parts at their common edge join before either is taken in by
        its own piece.  Without a left piece: whether merging makes the right one.
        """
        if not left:
            return self._merge(right) == [right]
        if not self.meet("", right):
            return False
        rank = self.rank.get
        for a, before in self.edge(left, -1):
            for b, until in self.edge(right, 0):
                joined = rank(a + b)
                if joined is not None and joined < before and joined <= until:
                    return False
        return True

    def _arcs(self, segment: str, at: int) -> list[str]:
        """Pieces that the segment spells from a position on, the longest last; a character without a piece stands for itself."""
        out, arcs = [], self.arcs
        for place in range(at, len(segment)):
            arcs = arcs.get(segment[place])
            if arcs is None:
                break
            if "" in arcs:
                out.append(arcs[""])
        return out if out and len(out[0]) == 1 else [segment[at], *out]

    def _path(self, segment: str) -> tuple[int, ...]:
        """The ids on the one path of finite weight through a segment.

        The search tries long pieces first.  No position can be reached by two paths
        of finite weight, so it visits each at most once.
        """
        meet, size = self.meet, len(segment)
        path, left, at, before = [], [], 0, ""
        arcs = self._arcs(segment, 0)
        while at < size:
            while arcs and not meet(before, arcs[-1]):
                arcs.pop()
            if arcs:
                before = arcs.pop()
                path.append(before)
                left.append(arcs)
                at += len(before)
                arcs = self._arcs(segment, at) if at < size else []
            else:
                at -= len(path.pop())
                arcs = left.pop()
                before = path[-1] if path else ""
        return tuple(chain.from_iterable([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()] for p in path))

    def encode(self, text: str) -> array:
        """Piece ids of a text."""
        segments = _SEGMENT.findall(self.normalise(text))
        return array("i", chain.from_iterable(self.path(s) if len(s) <= LONGEST_KEPT else self._path(s) for s in segments))

    def decode(self, ids: Iterator[int]) -> str:
        """The normalised text that some ids spell, without the space put before it."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(1)
def transducer(model: bytes) -> Transducer:
    """The transducer of a model, compiled once per Python worker."""
    return Transducer(model)


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, and decode the result.

    ``model`` is the content of a SentencePiece model file.  Returns one row per
    input row: ``id, n_tokens, tokens`` and ``text``, decoded from the tokens.  It
    equals the input unless that holds the space mark itself.  Null and empty texts
    have no tokens and decode to an empty text.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(model)
        for block in text_blocks(batches, block_bytes=2 << 20):
            raw, bounds = block.data.tobytes(), block.bounds.tolist()
            tokens = [coder.encode(raw[a:b].decode()) for a, b in zip(bounds, bounds[1:])]
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            ids = pa.array(np.frombuffer(b"".join(tokens), np.int32))
            texts = pa.array(map(coder.decode, tokens), pa.string())
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.array(sizes), lists(sizes, ids), texts], ["id", "n_tokens", "tokens", "text"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, tokens array<int>, text string")
