"""Documents as flat arrays: helpers for functions that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only (doc_id long, text string); a null text counts as empty, other columns are left behind."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice take ``max_bytes`` at most, or the slice is one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (with the end as the last entry)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(offsets) else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for every pair."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class WordIds:
    """Token ids by word, worked out once for each word that a process meets.

    ``encode`` takes a list of new words and returns all their ids in one array, and how many each word has.
    The memory is emptied when it holds ``max_words``, which costs time only.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_words: int = 250_000):
        self.encode, self.max_words = encode, max_words
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.lists = pa.array([], pa.list_(pa.int32()))

    def of(self, words: list[str]) -> pa.ListArray:
        """The ids of each word."""
        if len(self.index) > self.max_words:
            self._clear()
        new = list(dict.fromkeys(w for w in words if w not in self.index))
        if new:
            flat, lengths = self.encode(new)
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            self.lists = pa.concat_arrays([self.lists, pa.ListArray.from_arrays(ends, pa.array(flat, pa.int32()))])
            self.index.update(zip(new, range(len(self.index), len(self.lists))))
        return self.lists.take(pa.array(np.fromiter(map(self.index.__getitem__, words), np.int32, len(words))))

    def ids(self, words: pa.Array, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that consist of ``words``, ``per_text`` of them each; and the number of ids of each text."""
        coded = words.dictionary_encode()
        lists = self.of(coded.dictionary.to_pylist()).take(coded.indices)
        ends = np.asarray(lists.offsets)
        text_ends = np.concatenate([[0], np.cumsum(per_text)])
        return np.asarray(lists.flatten()), np.diff(ends[text_ends]).astype(np.int64)


#: Lower-cases A-Z and maps each byte to whether it belongs to a word: ASCII letters and digits, and all beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def powers(base: np.uint64, size: int) -> np.ndarray:
    """``base ** k`` modulo 2**64 for k below ``size``."""
    known = _powers.get(int(base))
    if known is None or len(known) < size:
        known = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[int(base)] = known
    return known


class SpanHashes:
    """64-bit hashes of any spans of bytes or of 64-bit symbols, from one pass over them: equal spans have equal hashes."""

    def __init__(self, flat: np.ndarray):
        value = mix(np.arange(1, 257, dtype=np.uint64))[flat] if flat.dtype == np.uint8 else mix(flat)
        self.sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(value * powers(BASE, len(flat) + 1)[: len(flat)], out=self.sums[1:])
        self.inverse = powers(BASE_INVERSE, len(flat) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_spans(flat: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in the bytes of several texts, and how many words each text has.

    ``in_word`` says of each byte value whether it belongs to words.
    """
    inside = np.zeros(len(flat) + 2, bool)
    inside[1:-1] = in_word[flat]
    begins = inside[1:] & ~inside[:-1]
    begins[offsets] |= inside[offsets + 1]
    starts = np.flatnonzero(begins[:-1])
    stops = ~inside[1:] & inside[:-1]
    stops[offsets] |= inside[offsets]
    ends = np.flatnonzero(stops)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))
