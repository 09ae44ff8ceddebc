"""Whole texts as UTF-8 bytes in numpy: words, lines and fingerprints of many documents at once.

Everything here works on Arrow string columns inside a Spark task. Texts are handled in slices of
a few megabytes, so memory stays bounded whatever the batch holds; a single longer text forms a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 250_000
#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15 - 8  # odd and 5 modulo 8, so its powers take 2^62 values
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = self._table(_BASE, size)
            self.down = self._table(pow(_BASE, -1, 2**64), size)
        return self.up, self.down

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """A slice of documents: their bytes in a row, and where each document starts and ends."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # position of the slice's first document in its batch
    _memo: dict = field(default_factory=dict, repr=False)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def prefix(self) -> np.ndarray:
        up, _ = _POWERS.upto(len(self.data) + 1)
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=out[1:])
        return out

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of byte spans; equal bytes give equal fingerprints anywhere."""
        _, down = _POWERS.upto(len(self.data) + 1)
        return mix((self.prefix[ends] - self.prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word; words never cross documents."""
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[self.data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        cuts = self.offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(self.data))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # two documents touch inside a run
        return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each document's first word, and the number of words at the end."""
        return np.searchsorted(self.words[0], self.offsets)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """The document of every item, given where each document's items start."""
        return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case; all other characters stay."""
        data = self.data.copy()
        data[(data >= 65) & (data <= 90)] += 32
        return Texts(data, self.offsets, self.first)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut an Arrow string column into slices of whole documents; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last


def windows(values: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` items inside one document, and where each run starts."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    total = int(counts.sum())
    starts = np.arange(total) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    out = np.zeros(total, np.uint64)
    factor = 1
    for i in range(size):
        factor = factor * _BASE % 2**64
        out += values[starts + i] * np.uint64(factor)
    return mix(out), starts


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each document's items; zero where it has none."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def last_items(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The item before each item, zero at the start of a document."""
    out = np.zeros_like(values)
    out[1:] = values[:-1]
    out[offsets[:-1][np.diff(offsets) > 0]] = 0
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``key`` so that no group is split; with each table, where its groups start.

    For groups of a known bound: the rows of one group are held until the next begins.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            rows = pa.Table.from_batches([*held, batch.slice(0, cut)])
            if rows.num_rows:
                yield rows, _group_starts(rows, key)
            held, cut = [], cut
        held.append(batch.slice(cut))
    if held:
        rows = pa.Table.from_batches(held)
        yield rows, _group_starts(rows, key)


def _group_starts(rows: pa.Table, key: str) -> np.ndarray:
    keys = rows.column(key).to_numpy()
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
