"""Long passages that repeat anywhere in a corpus, by run-length indexes of passages that belong together.

A suffix index of a whole corpus fits no machine, so passages that may match are brought together first:

1. Anchors.  Every window of ``length`` symbols picks the short gram in it with the smallest hash.  Equal windows
   pick the same one, at the same offset.  The windows of an anchor are cut into cells by that offset.  All windows of a cell
   share a core of text, so equal windows lie in cells with equal cores.
2. Cores that occur once hold no repeat, and their cells are dropped.  Cells whose whole passage occurs again are
   repeats as they stand; of such copies one goes on, for the others to be compared with.
3. Index.  The other passages of a core, which agree in part, are joined into a text whose Burrows-Wheeler
   transform is kept as runs.  Suffixes inside a run follow from the one before them in the text, so only those at the
   ends of runs are sampled with the length of their longest match.  Streaming over the text then gives every window's
   matching statistic, and windows that match ``length`` symbols are marked.

A core with very many different passages (such as the edge of a passage that half of all documents quote) isn't
gathered in one task: its cells are cut finer, which gives longer cores, down to single windows if need be.

Symbols are the UTF-8 bytes of a text, or its words: runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
lower-cased, whatever stands between them.  Matches never cross documents, and a match may overlap itself.  Null and empty
texts have no symbols.  Equal rows are copies of each other, so they lose whatever fills a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.llm.flat import LOWER, SpanHashes, flat_bytes, mix, ranges, slices, word_spans

SLICE = 2 << 20
#: Different passages of one core that a task indexes together at most; cores with more are cut finer.
PASSAGES = 2_000
CELL = "doc_id long, text_hash long, anchor long, low long, high long, core long, passage long"
#: Passages that a task indexes take about so many bytes, as long as that gives no more tasks than the second number.
TASK_BYTES, MOST_TASKS = 1 << 20, 20_000


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, offsets = flat_bytes(texts)
    flat = LOWER[flat]
    starts, ends, per_text = word_spans(flat, offsets)
    return SpanHashes(flat).of(starts, ends), np.concatenate([[0], np.cumsum(per_text)])


class Unit(NamedTuple):
    """What texts are compared by: their symbols in one array with each text's offset, and the symbols of an anchor."""

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    kind: type
    gram: int

    def bodies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and offsets of passages that were stored as binary."""
        flat, offsets = flat_bytes(column)
        return np.frombuffer(flat.tobytes(), self.kind), offsets // np.dtype(self.kind).itemsize


BYTES, WORDS = Unit(flat_bytes, np.uint8, 16), Unit(_words, np.uint64, 4)


def anchors(flat: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each stretch of windows, and the stretch's first and last window start."""
    width = length - gram + 1
    n = len(flat) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    spans = SpanHashes(flat)
    size = len(flat) - gram + 1
    keys = mix((spans.sums[gram:] - spans.sums[:-gram]) * spans.inverse[:size])
    keys = keys & np.uint64(0xFFFFFFFF00000000) | np.arange(size, dtype=np.uint64)
    blocks = np.full(-(-size // width) * width, np.uint64(2**64 - 1))
    blocks[:size] = keys
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    smallest = (np.minimum(after[:n], before[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(offsets)
    starts = ranges(offsets[:-1], np.maximum(lengths - length + 1, 0))
    chosen = smallest[starts]
    new = np.r_[True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)] if len(starts) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(starts)] - 1 if len(first) else first
    return chosen[first], starts[first], starts[last]


def cells(flat: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Cut stretches of windows into cells of ``width`` offsets from the anchor.

    Returns for each cell: the number of its stretch, its first and last window start, and the hashes of its core and
    of its whole passage (with the passage's place beside the anchor).
    """
    nearest, farthest = (anchor - high) // width, (anchor - low) // width
    count = farthest - nearest + 1
    of = np.repeat(np.arange(len(anchor)), count)
    step = ranges(nearest, count)
    anchor = anchor[of]
    start, stop = np.maximum(low[of], anchor - (step + 1) * width + 1), np.minimum(high[of], anchor - step * width)
    spans = SpanHashes(flat)
    core = spans.of(anchor - step * width, anchor - (step + 1) * width + 1 + length)
    passage = spans.of(start, stop + length)
    core = mix(core + step.astype(np.uint64))
    passage = mix(passage + (anchor - start).astype(np.uint64))
    return of, start, stop, core.view(np.int64), passage.view(np.int64)


def _cells_of_texts(batches: Iterator[pa.RecordBatch], unit: Unit, length: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=SLICE):
        flat, offsets = unit.symbols(batch.column("text"))
        anchor, low, high = anchors(flat, offsets, length, unit.gram)
        of, start, stop, core, passage = cells(flat, anchor, low, high, length, width)
        text = np.searchsorted(offsets, start, side="right") - 1
        begin = offsets[text]
        rows = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), *map(pa.array, (anchor[of] - begin, start - begin, stop - begin, core, passage))],
            ["doc_id", "text_hash", "anchor", "low", "high", "core", "passage"],
        )


def _passages(batches: Iterator[pa.RecordBatch], unit: Unit, length: int) -> Iterator[pa.RecordBatch]:
    """The cells that each text is asked for, with their symbols."""
    for batch in slices(batches, max_bytes=SLICE):
        flat, offsets = unit.symbols(batch.column("text"))
        lists = batch.column("cells")
        text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
        cell, rows = lists.flatten(), pa.array(text)
        low, high = (cell.field(side).to_numpy() for side in ("low", "high"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), *[cell.field(c) for c in ("anchor", "low", "high", "core", "kinds")],
             _cut(flat, offsets[text] + low, offsets[text] + high + length)],
            ["doc_id", "text_hash", "anchor", "low", "high", "core", "kinds", "body"],
        )


def _finer_cells(batches: Iterator[pa.RecordBatch], unit: Unit, length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Cells of ``width`` with their symbols, from larger cells with theirs."""
    for batch in slices(batches, "body", SLICE):
        flat, offsets = unit.bodies(batch.column("body"))
        column = {c: batch.column(c).to_numpy() for c in ("anchor", "low", "high")}
        shift = offsets[:-1] - column["low"]
        of, start, stop, core, passage = cells(flat, *[column[c] + shift for c in ("anchor", "low", "high")], length, width)
        rows = pa.array(of)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), batch.column("anchor").take(rows),
             *map(pa.array, (start - shift[of], stop - shift[of], core, passage)), _cut(flat, start, stop + length)],
            ["doc_id", "text_hash", "anchor", "low", "high", "core", "passage", "body"],
        )


def _cut(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    offsets = (np.concatenate([[0], np.cumsum(lengths)]) * flat.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(flat[ranges(starts, lengths)])])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of an array in the order of their first ``depth`` symbols or more."""
    keys, known = text, 1
    if text.dtype == np.uint8:
        padded, known = np.concatenate([text, np.zeros(8, np.uint8)]), 8
        keys = np.zeros(len(text), np.uint64)
        for k in range(8):
            keys = keys << np.uint64(8) | padded[k : k + len(text)]
    order = np.argsort(keys)
    while True:
        ordered = keys[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if known >= depth or rank[order[-1]] == len(text) - 1:
            return order
        following = np.zeros(len(text), np.int64)
        following[: len(text) - known] = rank[known:] + 1
        keys = rank * (len(text) + 1) + following
        order, known = np.argsort(keys), 2 * known


def longest_matches(text: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, the length of its longest match with any other one (exact up to ``depth`` symbols).

    The lengths come from the run-length Burrows-Wheeler transform: only the suffixes at the heads of runs are compared
    with the suffix before them in order; each other length is one less than that of the suffix before it in the text.
    """
    order = suffix_array(text, depth)
    before = text[order - 1]
    head = np.r_[True, before[1:] != before[:-1]]
    whole = int(np.flatnonzero(order == 0)[0])  # Nothing stands before the whole text.
    head[whole : whole + 2] = True
    sampled, neighbour = order[head], np.r_[order[0], order[:-1]][head]
    spans = SpanHashes(text)
    length = np.zeros(len(sampled), np.int64)
    room = len(text) - np.maximum(sampled, neighbour)
    step = 1 << int(depth).bit_length()
    while step:
        longer = length + step
        fits = np.flatnonzero(longer <= room)
        same = fits[spans.of(sampled[fits], sampled[fits] + longer[fits]) == spans.of(neighbour[fits], neighbour[fits] + longer[fits])]
        length[same] += step
        step >>= 1
    length[0] = 0
    by_place = np.argsort(sampled)
    samples, length = sampled[by_place], length[by_place]
    last = np.searchsorted(samples, np.arange(len(text)), side="right") - 1
    with_previous = np.maximum(length[last] - (np.arange(len(text)) - samples[last]), 0)
    with_next = np.zeros(len(text), np.int64)
    with_next[order[:-1]] = with_previous[order[1:]]
    return np.maximum(with_previous, with_next)


def _marked(rows: pa.Table, unit: Unit, length: int) -> pa.RecordBatch:
    """Spans of the passages in ``rows`` that some other passage, or another place of the same one, repeats."""
    flat, offsets = unit.bodies(rows.column("body").combine_chunks())
    n = rows.num_rows
    # Passages are parted by their numbers, after a byte that UTF-8 never has.  Hashes of words don't need that byte.
    gap = np.arange(n)[:, None]
    if unit.kind is np.uint8:
        gap = np.hstack([np.full((n, 1), 0xFF), gap >> 7 * np.arange(3) & 0x7F])
    between = gap.shape[1]
    sizes = np.diff(offsets)
    starts = offsets[:-1] + between * np.arange(n)
    text = np.empty(len(flat) + between * n, unit.kind)
    text[ranges(starts, sizes)] = flat
    text[ranges(starts + sizes, np.full(n, between))] = gap.ravel()
    matches = longest_matches(text, int(sizes.max()) + between)
    windows = ranges(starts, sizes - length + 1)
    windows = windows[matches[windows] >= length]
    first = np.flatnonzero(np.r_[True, np.diff(windows) != 1]) if len(windows) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(windows)] - 1 if len(first) else first
    a, b = windows[first], windows[last]
    row = np.searchsorted(starts, a, side="right") - 1
    low = rows.column("low").to_numpy()[row] - starts[row]
    at = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id").take(at).combine_chunks(), rows.column("text_hash").take(at).combine_chunks(), pa.array(a + low), pa.array(b + low + length)],
        ["doc_id", "text_hash", "start", "end"],
    )


def _search(batches: Iterator[pa.RecordBatch], unit: Unit, length: int) -> Iterator[pa.RecordBatch]:
    """Index whole cores together until they fill a slice; rows arrive in the order of their core."""
    held: list[pa.Table] = []
    for batch in slices(batches, "body", SLICE // 4):
        held.append(pa.Table.from_batches([batch]))
        if sum(t.nbytes for t in held) < SLICE // 2:
            continue
        rows = pa.concat_tables(held).combine_chunks()
        core = rows.column("core").to_numpy()
        cut = int(np.searchsorted(core, core[-1]))
        if cut:
            yield _marked(rows.slice(0, cut), unit, length)
            held = [rows.slice(cut)]
    if held:
        yield _marked(pa.concat_tables(held).combine_chunks(), unit, length)


def repeated_spans(docs: DataFrame, length: int, unit: Unit) -> DataFrame:
    """(doc_id, text_hash, start, end): symbols that ``length`` symbols cover which start at another place too.

    ``docs`` has doc_id, text_hash and text.  Spans may overlap.
    """
    spark = docs.sparkSession
    base = workspace.run_dir(spark, "repeats")
    key = ["doc_id", "text_hash"]

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def sorted_out(cells: DataFrame, name: str) -> DataFrame:
        """Cells whose core occurs again, with ``copies`` of their passage and ``kinds`` of passages with their core."""
        found = written(cells, f"{name}-cells")
        place = F.struct(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text_hash", "low")
        passages = found.groupBy("core", "passage").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
        cores = passages.groupBy("core").agg(F.sum("copies").alias("places"), F.count(F.lit(1)).alias("kinds"), F.count_if(F.col("copies") == 1).alias("single"))
        again = written(passages.join(cores.where("places > 1"), "core"), f"{name}-again")
        known = written(found.join(again, ["core", "passage"]).withColumn("is_first", F.col("first") == place).drop("first"), name)
        workspace.remove_own(spark, f"{base}/{name}-cells")
        workspace.remove_own(spark, f"{base}/{name}-again")
        return known

    def whole(known: DataFrame) -> DataFrame:
        return known.where("copies > 1").select(*key, F.col("low").alias("start"), (F.col("high") + length).alias("end"))

    open_cells = "single > 0 AND kinds > 1 AND (copies = 1 OR is_first)"
    width = (length - unit.gram + 2) // 2
    known = sorted_out(docs.mapInArrow(lambda b: _cells_of_texts(b, unit, length, width), CELL), "known")
    spans = [whole(known)]
    asked = known.where(open_cells).groupBy(*key).agg(F.collect_set(F.struct("anchor", "low", "high", "core", "kinds")).alias("cells"))
    asked = asked.select(F.col("doc_id").alias("asked_id"), F.col("text_hash").alias("asked_hash"), "cells")
    texts = docs.join(asked, (F.col("text_hash") == F.col("asked_hash")) & F.col("doc_id").eqNullSafe(F.col("asked_id")))
    body = "doc_id long, text_hash long, anchor long, low long, high long, core long, kinds long, body binary"
    passages = written(texts.select(*key, "text", "cells").mapInArrow(lambda b: _passages(b, unit, length), body), "passages")
    level = 0
    while True:
        few = passages.where(F.col("kinds") <= PASSAGES)
        size = few.agg(F.sum(F.length("body"))).first()[0] or 0
        tasks = min(MOST_TASKS, 1 + size // TASK_BYTES)
        found = few.repartition(tasks, "core").sortWithinPartitions("core").select(*key, "low", "core", "body")
        spans.append(found.mapInArrow(lambda b: _search(b, unit, length), "doc_id long, text_hash long, start long, end long"))
        many = passages.where(F.col("kinds") > PASSAGES)
        if width == 1 or many.isEmpty():
            break
        level, width = level + 1, max(1, width // 8)
        finer = many.select(*key, "anchor", "low", "high", "body").mapInArrow(lambda b, w=width: _finer_cells(b, unit, length, w), f"{CELL}, body binary")
        known = sorted_out(finer, f"known-{level}")
        spans.append(whole(known))
        passages = known.where(open_cells).select(*key, "anchor", "low", "high", "core", "kinds", "body").distinct()
    result = spans[0]
    for more in spans[1:]:
        result = result.unionByName(more)
    return result


def _places(flat: np.ndarray, offsets: np.ndarray, text: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words ``first`` to ``stop`` of a text stand in its bytes, with what follows them up to the next word."""
    starts, _, per_text = word_spans(flat, offsets)
    before = np.concatenate([[0], np.cumsum(per_text)])
    following = np.r_[starts, len(flat)][before[text] + stop]
    return starts[before[text] + first], np.where(stop < per_text[text], following, offsets[text + 1])


def _kept(batches: Iterator[pa.RecordBatch], unit: Unit, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        flat, offsets = flat_bytes(batch.column("text"))
        lists = batch.column("spans")
        text = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        values = lists.flatten()
        starts, ends = (values.field(side).to_numpy() for side in ("start", "end"))
        starts, ends = _places(flat, offsets, text, starts, ends) if unit == WORDS else (offsets[text] + starts, offsets[text] + ends)
        change = np.zeros(len(flat) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
        removed = np.cumsum(change)[:-1] > 0
        if whole_characters and len(flat):
            character = np.cumsum((flat & 0xC0) != 0x80) - 1
            removed = np.logical_and.reduceat(removed, np.flatnonzero((flat & 0xC0) != 0x80))[character]
        so_far = np.concatenate([[0], np.cumsum(removed)])
        begins = removed & ~np.r_[False, removed[:-1]]
        inner = offsets[:-1][offsets[:-1] < len(flat)]
        begins[inner] = removed[inner]
        runs = np.concatenate([[0], np.cumsum(begins)])
        kept = np.concatenate([[0], np.cumsum(~removed)])[offsets].astype(np.int32)
        bodies = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(kept), pa.py_buffer(flat[~removed])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), *map(pa.array, (np.diff(offsets), np.diff(so_far[offsets]), np.diff(runs[offsets]))), bodies],
            ["doc_id", "row", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(
    docs: DataFrame, length: int, by_words: bool = False, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """(doc_id, row, n_bytes, n_removed, n_spans, kept): each text's bytes without those that repeated strings cover.

    Strings have ``length`` bytes, or ``length`` words if ``by_words`` is set.  With ``whole_characters`` a character stays if
    any of its bytes does, so that ``kept`` is always text, as it is with words.  ``row`` is a struct with the columns
    named in ``carry``.
    """
    unit = WORDS if by_words else BYTES
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    carried = F.struct(F.lit(True).alias("_"), *carry) if not carry else F.struct(*carry)
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"), carried.alias("row"))
    spans = repeated_spans(read.drop("row"), length, unit).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("span_id"), F.col("text_hash").alias("span_hash"), "spans")
    joined = read.join(spans, (F.col("text_hash") == F.col("span_hash")) & F.col("doc_id").eqNullSafe(F.col("span_id")), "left")
    row = joined.schema["row"].dataType.simpleString()
    return joined.select("doc_id", "row", "text", "spans").mapInArrow(
        lambda b: _kept(b, unit, whole_characters), f"doc_id long, row {row}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
