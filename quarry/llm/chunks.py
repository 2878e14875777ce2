"""Distinct-chunk tables: segment each distinct chunk of text once, join ids back by position.

A tokenizer whose pieces cannot cross certain places in a text gives the same
ids for a whole text as for the chunks between those places.  Words repeat, so
a task segments each distinct chunk once, keeps its ids in flat arrays, and
builds every document's ids by gathering rows of those arrays in text order.

The table lives in the Python worker, so no word occurrence is ever shuffled;
its size is bounded, and a lost worker only has to segment its chunks again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: The table starts anew beyond this many characters of distinct chunks; a
#: worker keeps it between tasks, and each million characters take about 30 MB.
TABLE_CHARS = 4_000_000
#: Texts are cut into chunks in groups of about this many characters.
GROUP_CHARS = 1_000_000

#: Places where a byte-level BPE's pre-tokenizer always ends a token: after a
#: run of Latin letters without a further word character, after closing
#: punctuation before white space, around a single line break, and before a
#: space that a visible character follows.
BYTE_LEVEL_CHUNK = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?!\w)|[.,;:!?]++(?=[ \n])|\n(?=\S)|.+?(?= \S|\Z)", re.S
)
#: A run of word markers (spaces, or the marker itself) and what follows it.
MARKED_WORD = re.compile("[ ▁]+[^ ▁]*")


class _Rows(dict):
    """Row of each chunk; a chunk seen for the first time gets the next row."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = row = len(self)
        self.new.append(chunk)
        return row


class ChunkTable:
    """Ids of whole texts by way of their distinct chunks.

    ``split`` cuts a text into chunks; ``segment`` gives the ids of a list of
    chunks as one flat array and the number of ids of each chunk."""

    def __init__(
        self,
        split: Callable[[str], list[str]],
        segment: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        table_chars: int = TABLE_CHARS,
    ):
        self.split, self.segment, self.table_chars = split, segment, table_chars
        self._clear()

    def _clear(self) -> None:
        self.rows, self.chars, self.used = _Rows(), 0, 0
        self.flat = np.empty(1 << 16, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def _segment_new(self) -> None:
        new, self.rows.new = self.rows.new, []
        if not new:
            return
        ids, lengths = self.segment(new)
        self.chars += sum(map(len, new))
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        self.flat[self.used : self.used + len(ids)] = ids
        ends = self.used + np.cumsum(lengths)
        self.starts = np.concatenate([self.starts, ends - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += len(ids)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null counts as empty, and an empty text has none."""
        if self.chars > self.table_chars:
            self._clear()
        chunks: list[str] = []
        ends = []
        for text in texts:
            if text:
                chunks += self.split(text)
            ends.append(len(chunks))
        rows = np.fromiter(map(self.rows.__getitem__, chunks), np.int64, len(chunks))
        self._segment_new()
        lengths = self.lengths[rows]
        id_ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = np.repeat(self.starts[rows] - id_ends[:-1], lengths)
        ids = self.flat[shift + np.arange(len(shift))]
        return np.split(ids, id_ends[ends[:-1]]) if texts else []


def text_groups(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``chars`` characters, so memory stays bounded.

    A text counts as 128 characters more than it has, which bounds the texts of a list too."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text or "") + 128
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


_tables: dict[str, ChunkTable] = {}


def byte_level_table(tokenizer_json: str) -> ChunkTable:
    """The worker's table for a byte-level BPE file of the tokenizers library."""
    if tokenizer_json not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_json)
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        around_added = re.compile(f"({'|'.join(map(re.escape, added))})" if added else r"(?!)")

        def split(text: str) -> list[str]:
            """Each added token is a chunk of its own, and what stands between them is cut by itself."""
            parts = around_added.split(text)
            chunks = BYTE_LEVEL_CHUNK.findall(parts[0])
            for token, rest in zip(parts[1::2], parts[2::2]):
                chunks += [token, *BYTE_LEVEL_CHUNK.findall(rest)]
            return chunks

        def segment(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
            done = tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
            words = np.array(done.word_ids, np.int64)
            return np.array(done.ids, np.int32), np.bincount(words, minlength=len(chunks))

        _tables[tokenizer_json] = ChunkTable(split, segment)
    return _tables[tokenizer_json]
