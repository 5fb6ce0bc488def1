"""Token ids of documents in Parquet files made for selective reads.

Documents are range-partitioned and sorted by id, encoded in Arrow batches and written with one list column
of token ids.  The ids are dictionary-encoded (a vocabulary fits a dictionary page, so an id takes as many
bits as the vocabulary needs); the sorted integer columns beside them are delta-encoded.  Row groups have a
set size and pages a set number of rows, and Parquet's page indexes hold each page's smallest and largest
doc_id, so a read of a few documents, or of the counts alone, skips the rest.

Columns of the files: doc_id; part (number of the file in the order of doc_id); part_start (tokens of the
same part before this document); n_tokens; ids.

Null and empty texts have the end id alone.  Rows without an id come first, rows with equal ids are ordered
by text, and equal rows are kept as they are.  An empty table gives files without rows.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.llm.flat import SpanHashes, flat_bytes, id_and_text, ranges, slices, word_spans

#: All bytes but white space, which parts words.
IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Characters that the tokenizer's split pattern never joins with the letters before them.
TAIL = ".,!?;:|"


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class HashedWordIds:
    """Token ids by the 64-bit hash of a word, so that only words that aren't known yet are made into strings.

    The table has a place for each value of a hash's first bits, and keeps the word that came first.  Words without a place are
    encoded again in the next slice.  The memory is emptied when it holds ``max_words``, which costs time only.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], bits: int = 22, max_words: int = 2_000_000):
        self.encode, self.shift, self.max_words = encode, np.uint64(64 - bits), max_words
        self._clear()

    def _clear(self) -> None:
        size = 1 << (64 - int(self.shift))
        self.hashes, self.numbers = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self.flat, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        """The numbers of new words."""
        flat, lengths = self.encode(words)
        numbers = np.arange(len(words)) + len(self.ends) - 1
        self.flat = np.concatenate([self.flat, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        places = (hashes >> self.shift).astype(np.int64)
        free = np.flatnonzero(self.hashes[places] == 0)
        _, first = np.unique(places[free], return_index=True)
        free = free[first]
        self.hashes[places[free]], self.numbers[places[free]] = hashes[free], numbers[free]
        return numbers

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        if len(self.ends) > self.max_words:
            self._clear()
        flat, offsets = flat_bytes(texts)
        starts, ends, per_text = word_spans(flat, offsets, IN_WORD)
        hashes = SpanHashes(flat).of(starts, ends) | np.uint64(1)
        places = (hashes >> self.shift).astype(np.int64)
        numbers = self.numbers[places]
        new = np.flatnonzero(self.hashes[places] != hashes)
        if len(new):
            unknown, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            data = flat.tobytes()
            words = [data[a:b].decode() for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist())]
            numbers[new] = self._learn(words, unknown)[which]
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        text_ends = np.concatenate([[0], np.cumsum(per_text)])
        return self.flat[ranges(self.ends[numbers], lengths)], np.diff(np.concatenate([[0], np.cumsum(lengths)])[text_ends])


@functools.lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> HashedWordIds:
    """Ids by word, where a word is what lies between white space, which the tokenizer drops.

    Latin letters with a plain tail such as a comma are encoded apart from it, and without the normalisation and the
    split pattern, which leave such letters as they are.  Any other word takes the tokenizer's whole way.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    letters = Tokenizer(tokenizer.model)
    letters.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    suffix, shown = tokenizer.model.end_of_word_suffix, _byte_characters()
    is_end = np.zeros(tokenizer.get_vocab_size(), bool)
    is_end[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True

    def whole(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def of_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = [t if t.isascii() else t.encode().decode("latin-1").translate(shown) for t in texts]
        joined = [" ".join(texts[i : i + 500]) for i in range(0, len(texts), 500)]
        found = [np.array(x.ids, np.int32) for x in letters.encode_batch_fast(joined, add_special_tokens=False)]
        found = np.concatenate(found) if found else np.zeros(0, np.int32)
        return found, np.diff(np.flatnonzero(is_end[found]), prepend=-1)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cores, tails, other, is_plain = [], [], [], []
        for word in words:
            low = word.lower()
            core = low.rstrip(TAIL)
            plain = core.isalpha() and max(core) < "ɐ"
            is_plain.append(plain)
            if plain:
                cores.append(core)
                tails.append(low[len(core) :])
            else:
                other.append(word)
        numbers = {tail: i for i, tail in enumerate(dict.fromkeys(tails))}
        parts = of_letters(cores), whole(list(numbers)), whole(other)
        flat, lengths = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        starts = np.cumsum(lengths) - lengths
        # Each word has two parts: letters and their tail, or the whole word and nothing.
        plain = np.array(is_plain, bool)
        part = np.empty((len(words), 2), np.int64)
        part[plain, 0], part[plain, 1] = np.arange(len(cores)), len(cores) + np.fromiter(map(numbers.get, tails), np.int64, len(tails))
        part[~plain] = len(cores) + len(numbers) + np.arange(len(other))[:, None]
        sizes = lengths[part]
        sizes[~plain, 1] = 0
        return flat[ranges(starts[part.ravel()], sizes.ravel())], sizes.sum(axis=1)

    return HashedWordIds(encode)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, before = TaskContext.get().partitionId(), 0
    known = _word_ids(tokenizer_json)
    for batch in slices(batches):
        ids, counts = known.ids(batch.column("text"))
        lengths = counts + 1
        ends = np.cumsum(lengths)
        with_end = np.full(int(ends[-1]), end_id, np.int32)
        inner = np.ones(len(with_end), bool)
        inner[ends - 1] = False
        with_end[inner] = ids
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.full(len(lengths), part, np.int32)),
                pa.array(before + ends - lengths),
                pa.array(lengths),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(with_end)),
            ],
            ["doc_id", "part", "part_start", "n_tokens", "ids"],
        )
        before += int(ends[-1])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    row_group_bytes: int = 64 << 20,
    page_rows: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text with the tokenizer (the content of its JSON file) and write the files described above."""
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange(F.col("doc_id").asc_nulls_first())
    encoded = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(
        lambda batches: _encode(batches, tokenizer_json, end_id),
        "doc_id long, part int, part_start long, n_tokens long, ids array<int>",
    )
    options = {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#ids.list.element": "true",
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
    }
    encoded.write.options(**options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files with ``start``, the number of tokens of all documents before, in the order of doc_id.

    The tokens of each part are summed from the count column alone.  There is one row for each file, so the
    running sum over parts is small at any size.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        values, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("doc_id", "start", "n_tokens")], pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the CRC-32 of each document's ids as little-endian 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
