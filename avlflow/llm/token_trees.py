"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into leaves where a word ends before a space.  No token of a
byte-pair encoding that splits words from the spaces before them reaches over such a
place, so leaf counts add up to the document's count.  A tree over the leaves holds
the sum of characters and tokens below each node.  An edit walks down to the leaves it
touches, takes in a neighbour where its edge is no longer a safe place to cut, encodes
only that region again, and updates the sums on the way up.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlflow.llm.textblocks import text_blocks

# How published byte-level encodings split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 256

_LEAF = re.compile(rf"(?s).{{{LEAF_CHARS}}}.*?\S(?=[ \n])|.+")


def encoder(ranks: bytes, split: str = SPLIT) -> Callable[[str], int]:
    """A function that counts tokens, from the content of a rank file (a base64 token and its rank per line)."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    encoding = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=merges, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text)) if text else 0


class TokenTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        self.leaves = _LEAF.findall(text) or [""]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.leaves += [""] * (self.width - len(self.leaves))
        self.chars = [0] * self.width + [len(x) for x in self.leaves]
        self.tokens = [0] * self.width + [count(x) for x in self.leaves]
        for node in reversed(range(1, self.width)):
            self._add_up(node)
        self.encoded = 0

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with text, and the characters before it."""
        node, before = 1, 0
        place = min(place, max(0, self.chars[1] - 1))
        while node < self.width:
            node *= 2
            if place - before >= self.chars[node]:
                before += self.chars[node]
                node += 1
        return node - self.width, before

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text to one side."""
        leaf += step
        while 0 <= leaf < self.width and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < self.width else None

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` (exclusive); places outside the text are moved to its edge."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        first, before = self._leaf_at(start)
        last, _ = self._leaf_at(max(start, end - 1))
        region = "".join(self.leaves[first : last + 1])
        region = region[: start - before] + new + region[end - before :]
        while (left := self._beside(first, -1)) is not None and not _safe(self.leaves[left], region):
            first, region = left, self.leaves[left] + region
        while (right := self._beside(last, 1)) is not None and not _safe(region, self.leaves[right]):
            last, region = right, region + self.leaves[right]
        # A region that has grown is cut again as far as its old leaves reach.
        parts = _LEAF.findall(region)
        room = last - first + 1
        parts = [*parts[: room - 1], "".join(parts[room - 1 :])]
        for leaf in range(first, last + 1):
            part = parts[leaf - first] if leaf - first < len(parts) else ""
            self.leaves[leaf] = part
            self.chars[self.width + leaf], self.tokens[self.width + leaf] = len(part), self.count(part)
        self.encoded += len(region)
        low, high = self.width + first, self.width + last
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self._add_up(node)


def _safe(left: str, right: str) -> bool:
    """Whether no token can reach over the place between two texts."""
    return bool(left and right) and right[0] in " \n" and not left[-1].isspace()


def count_after_edits(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text", edits_column: str = "edits") -> DataFrame:
    """Count tokens before and after a document's edits.

    ``edits_column`` is an array of structs ``start, end, text``, applied in order;
    places are characters of the text as earlier edits left it.  ``ranks`` is
    the content of a rank file.

    Returns one row per input row: ``id, tokens_before, tokens_after, chars_after``
    and ``chars_encoded``, how much text the edits had encoded again.  Null texts
    count as empty; null edits, and null fields in an edit, change nothing.  Other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(ranks)
        for block in text_blocks(batches):
            raw, bounds, out = block.data.tobytes(), block.bounds.tolist(), []
            for a, b, edits in zip(bounds, bounds[1:], block.rows.column(2).to_pylist()):
                tree = TokenTree(raw[a:b].decode(), count)
                before = tree.total
                for edit in edits or []:
                    if edit and None not in edit.values():
                        tree.edit(edit["start"], edit["end"], edit["text"])
                out.append((before, tree.total, tree.chars[1], tree.encoded))
            columns = np.array(out, np.int64).T
            yield pa.RecordBatch.from_arrays([block.rows.column(0), *map(pa.array, columns)], ["id", "tokens_before", "tokens_after", "chars_after", "chars_encoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(edits_column).alias("edits"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, tokens_before long, tokens_after long, chars_after long, chars_encoded long")
