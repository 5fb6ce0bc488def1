"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

A text is cut into words (a run of spaces with what follows it; no piece of the vocabulary reaches across
that border).  Words that were not seen before are encoded together: their characters lie in one flat array
of symbols, every neighbouring pair has the rank of the piece that it would make, and in each round every
word merges the leftmost places of its lowest rank at once, after which the arrays are compacted.  The rounds
end when no word has a pair left.

Where a merge would create a pair of a lower rank still, the places right of it wait for a later round, so
the result is that of merging one pair at a time.

Null and empty texts have no ids and decode to the empty text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeprep.llm.flat import WordIds, id_and_text, ranges, slices

SPACE = "▁"
NONE = np.int64(1) << 40


class PieceMerger:
    """Merge rounds over the pieces of a SentencePiece BPE model without text normalisation."""

    def __init__(self, processor):
        size = len(processor)
        plain = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        ids = {processor.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the vocabulary has pieces that reach across a word's border")
        self.size = size
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.symbols = np.arange(0x110000, dtype=np.int32) + size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        order = sorted(plain, key=lambda i: -processor.get_score(i))
        self.rank_id = np.array(order)
        rank = {i: r for r, i in enumerate(order)}
        pairs = {
            ids[p[:k]] * size + ids[p[k:]]: rank[i] for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        }
        self.bits = 21
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int64)
        late = {}
        for key, r in pairs.items():
            slot = int(self._slot(np.array([key]))[0])
            if self.keys[slot] < 0:
                self.keys[slot], self.ranks[slot] = key, r
            else:
                late[key] = r
        self.late_keys = np.array(sorted(late) or [-1], np.int64)
        self.late_ranks = np.array([late[k] for k in sorted(late)] or [NONE], np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair of symbols makes; NONE if there is no such piece."""
        known = (left < self.size) & (right < self.size)
        keys = np.where(known, left.astype(np.int64) * self.size + right, -2)
        slots = self._slot(keys)
        out = np.where(self.keys[slots] == keys, self.ranks[slots], NONE)
        missed = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0) & known)
        if len(missed):
            at = np.minimum(np.searchsorted(self.late_keys, keys[missed]), len(self.late_keys) - 1)
            out[missed] = np.where(self.late_keys[at] == keys[missed], self.late_ranks[at], NONE)
        return out

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each word has; a space before each word is implied."""
        text = SPACE + SPACE.join(words) if not any(SPACE in w for w in words) else "".join(SPACE + w for w in words)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        symbols = self.symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = self._ranks(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            counts = np.diff(np.r_[starts, len(word)])
            over = lowest == NONE
            if over.any():
                ended = np.repeat(over, counts)
                done.append((word[ended], symbols[ended]))
                symbols, word, ranks = symbols[~ended], word[~ended], ranks[~ended]
                lowest, counts = lowest[~over], counts[~over]
                if not len(symbols):
                    break
            symbols, word, ranks = self._merge(symbols, word, ranks, np.repeat(lowest, counts))
        owner = np.concatenate([d[0] for d in done]) if done else np.zeros(0, np.int64)
        merged = np.concatenate([d[1] for d in done]) if done else np.zeros(0, np.int32)
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(merged[order], owner[order], len(words))

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        ranks = np.full(len(symbols), NONE, np.int64)
        ranks[:-1] = np.where(word[1:] == word[:-1], self.pair_ranks(symbols[:-1], symbols[1:]), NONE)
        return ranks

    def _merge(self, symbols, word, ranks, lowest):
        """One round: merge the places of each word's lowest rank, from the left."""
        at = np.flatnonzero(ranks == lowest)
        # In a run of overlapping places every second one merges.
        run_start = np.r_[True, np.diff(at) != 1]
        in_run = np.arange(len(at)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
        at = at[in_run % 2 == 0]
        piece, rank = self.rank_id[ranks[at]].astype(np.int32), ranks[at]
        # The pairs that each merge creates: with its left neighbour, merged already if it was a place too, and
        # with its right one, which is not merged yet.
        previous = np.maximum(at - 1, 0)
        left = symbols[previous]
        joined = np.flatnonzero(np.r_[False, at[1:] - at[:-1] == 2])
        left[joined] = piece[joined - 1]
        has_left = (at > 0) & (word[previous] == word[at])
        following = np.minimum(at + 2, len(symbols) - 1)
        has_right = (at + 2 < len(symbols)) & (word[following] == word[at])
        created = np.minimum(
            np.where(has_left, self.pair_ranks(left, piece), NONE), np.where(has_right, self.pair_ranks(piece, symbols[following]), NONE)
        )
        early = np.flatnonzero(created < rank)
        if len(early):
            first_word, first = np.unique(word[at[early]], return_index=True)
            stop = np.searchsorted(first_word, word[at])
            hit = (stop < len(first_word)) & (first_word[np.minimum(stop, len(first_word) - 1)] == word[at])
            wait = hit & (np.arange(len(at)) > early[first][np.minimum(stop, len(first_word) - 1)])
            at, piece = at[~wait], piece[~wait]
        symbols[at] = piece
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
        new = at - np.arange(len(at))
        touched = np.zeros(len(symbols), bool)
        touched[new] = True
        touched[np.maximum(new - 1, 0)] = True
        if touched[-1]:
            ranks[-1], touched[-1] = NONE, False
        changed = np.flatnonzero(touched)
        ranks[changed] = np.where(word[changed] == word[changed + 1], self.pair_ranks(symbols[changed], symbols[changed + 1]), NONE)
        return symbols, word, ranks

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary become the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            code = symbols[unknown] - self.size
            width = np.ones(len(symbols), np.int64)
            width[unknown] = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
            raw = np.frombuffer("".join(map(chr, code.tolist())).encode(), np.uint8)
            starts = np.cumsum(width) - width
            symbols, word = np.repeat(symbols, width), np.repeat(word, width)
            symbols[ranges(starts[unknown], width[unknown])] = self.byte_ids[raw]
        return symbols, np.bincount(word, minlength=n_words)


@functools.lru_cache(maxsize=2)
def _model(proto: bytes):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=proto)
    return processor, WordIds(PieceMerger(processor).encode)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, without the first space of each, and their number by text."""
    irregular = pc.match_substring_regex(texts, f"^ |  |{SPACE}")
    lists = pc.split_pattern(texts, " ")
    if pc.any(irregular).as_py():
        own = [
            [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + t.replace(" ", SPACE))]
            for t in texts.filter(irregular).to_pylist()
        ]
        lists = _replaced(lists, irregular, own)
    counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    words = lists.flatten()
    if empty.any():
        words = words.filter(pa.array(np.repeat(~empty, counts)))
        counts = np.where(empty, 0, counts)
    return words, counts


def _replaced(lists: pa.Array, mask: pa.Array, own: list[list[str]]) -> pa.Array:
    """``lists`` with the entries of ``mask`` replaced by ``own``, in order."""
    both = pa.concat_arrays([lists, pa.array(own, lists.type)])
    chosen = mask.to_numpy(zero_copy_only=False)
    return both.take(pa.array(np.where(chosen, len(lists) + np.cumsum(chosen) - 1, np.arange(len(lists)))))


def _encode(batches: Iterator[pa.RecordBatch], proto: bytes, decode: bool) -> Iterator[pa.RecordBatch]:
    processor, known = _model(proto)
    for batch in slices(batches):
        ids, counts = known.ids(*_words(batch.column("text")))
        ends = np.concatenate([[0], np.cumsum(counts)])
        decoded = [None] * batch.num_rows
        if decode:
            plain = ids.tolist()
            decoded = [processor.decode(plain[a:b]) if b > a else "" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(decoded, pa.string())],
            ["doc_id", "ids", "decoded"],
        )


def encode_decode(docs: DataFrame, model: bytes, decode: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): each text's piece ids, and the text that they decode to (null without ``decode``).

    ``model`` is the content of a SentencePiece BPE model file with byte fallback.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        lambda batches: _encode(batches, model, decode), "doc_id long, ids array<int>, decoded string"
    )
