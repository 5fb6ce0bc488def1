"""Toxic spans by a linear-chain conditional random field.

Training takes a bounded sample of labelled documents.  Labels say only whether a document is toxic, so tokens get
theirs first: a word, or a beginning of a word, that toxic documents of the sample have far more often than others marks
its tokens as toxic.  On these labelled tokens the field learns a weight for each feature and for each change
between clean and toxic tokens.

Scoring runs forward and backward over a whole text and gives each token the probability of being toxic.  Most tokens
have no feature with a weight, and a stretch of them is one closed-form step.  A document's score is the probability
that at least one of its tokens is toxic, tokens taken as independent; the tokens that are toxic more likely
than not are returned with their places.

Words are runs of ASCII letters and digits and of characters beyond ASCII, lower-cased.  Null and empty texts score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.flat import SpanHashes, flat_bytes, id_and_text, mix, slices, word_spans

#: Bytes of the beginnings of words that are features beside the whole word.
BEGINNINGS = (4, 5, 6, 7)
CHUNK = 32
TABLE_BITS = 20


@dataclass
class Field:
    """A trained field: features (sorted hashes) and their weights, the weight of any toxic token, and of each change.

    ``change[i, j]`` is the weight of going from state i to state j; 0 is clean and 1 is toxic.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    change: np.ndarray


def token_features(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row for each token and a column for each kind of feature; 0 where a word is shorter than its beginning."""
    spans = SpanHashes(flat)
    columns = [spans.of(starts, ends)]
    for k, size in enumerate(BEGINNINGS, 1):
        long = ends - starts >= size
        found = np.zeros(len(starts), np.uint64)
        found[long] = mix(spans.of(starts[long], starts[long] + size) + np.uint64(k))
        columns.append(found)
    return np.stack(columns, axis=1)


def telling_features(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray, min_evidence: float = 12.0, min_share: float = 0.8) -> np.ndarray:
    """Features that toxic documents have far more often than others, by the likelihood ratio.

    The most telling one is taken first, and the toxic documents that have it no longer speak for any other.  So the
    other words of a toxic text don't count as toxic because the text has many copies.
    """
    ends = np.searchsorted(doc, np.arange(len(toxic) + 1))
    each = [np.unique(features[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    owner = np.repeat(np.arange(len(toxic)), [len(e) for e in each])
    found, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *each]), return_inverse=True)
    in_clean = np.bincount(place[toxic[owner] == 0], minlength=len(found))
    place, owner = place[toxic[owner] == 1], owner[toxic[owner] == 1]
    left, n_clean, chosen = toxic == 1, int((toxic == 0).sum()), []
    while left.any():
        in_toxic = np.bincount(place, minlength=len(found))
        in_any, base = np.maximum(in_toxic + in_clean, 1), left.sum() / (left.sum() + n_clean)
        share = in_toxic / in_any
        with np.errstate(divide="ignore", invalid="ignore"):
            evidence = 2 * (np.nan_to_num(in_toxic * np.log(share / base)) + np.nan_to_num(in_clean * np.log((1 - share) / (1 - base))))
        evidence[(share < min_share) | (found == 0)] = 0
        best = int(evidence.argmax())
        if evidence[best] < min_evidence:
            break
        chosen.append(found[best])
        left[owner[place == best]] = False
        place, owner = place[left[owner]], owner[left[owner]]
    return np.array(chosen, np.uint64)


def train_field(features: np.ndarray, states: np.ndarray, valid: np.ndarray, rounds: int = 80, decay: float = 0.02) -> Field:
    """Fit a field to chunks of tokens by gradient ascent on their likelihood.

    ``features`` has a row of hashes for each token of each chunk, ``states`` the tokens' labels and ``valid`` which
    places hold a token; a chunk's tokens come first.
    """
    known = np.unique(features[states == 1])
    known = known[known != 0]
    place = np.minimum(np.searchsorted(known, features), max(0, len(known) - 1))
    has = (known[place] == features) & valid[..., None] if len(known) else np.zeros(features.shape, bool)
    params = [np.zeros(len(known) + 1), np.array([-3.0]), np.array([[0.0, -1.0], [0.0, 0.0]])]
    place = np.where(has, place, len(known))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    previous = np.concatenate([np.zeros((len(states), 1), int), states[:, :-1]], axis=1)
    n = max(1, len(states))
    for step in range(1, rounds + 1):
        weights, bias, change = params
        emit = weights[place].sum(axis=2) + bias[0]
        own, pair = _marginals(emit, change, valid)
        error = np.where(valid, states - own, 0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (previous[valid], states[valid]), 1)
        gradient = [
            np.bincount(place.ravel(), np.repeat(error.ravel(), place.shape[2]), len(weights)) / n - decay * weights / n,
            np.array([error.sum() / n]),
            (seen - pair) / n,
        ]
        gradient[0][-1] = 0
        gradient[2][0, 0] = 0
        for p, g, (m, v) in zip(params, gradient, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights, bias, change = params
    strong = np.abs(weights[:-1]) > 0.3
    return Field(known[strong], weights[:-1][strong], float(bias[0]), change)


def _marginals(emit: np.ndarray, change: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of state 1 at each place of each chunk, and the expected number of each change."""
    n, size = emit.shape
    step = np.exp(change)[None, None] * np.stack([np.ones_like(emit), np.exp(emit)], axis=-1)[:, :, None, :]
    step = np.where(valid[..., None, None], step, np.eye(2))
    forward, backward = np.zeros((size + 1, n, 2)), np.ones((size + 1, n, 2))
    forward[0, :, 0] = 1
    for t in range(size):
        forward[t + 1] = np.einsum("ni,nij->nj", forward[t], step[:, t])
        forward[t + 1] /= forward[t + 1].sum(axis=1, keepdims=True)
    for t in range(size - 1, -1, -1):
        backward[t] = np.einsum("nij,nj->ni", step[:, t], backward[t + 1])
        backward[t] /= backward[t].sum(axis=1, keepdims=True)
    both = forward[1:] * backward[1:]
    own = (both[..., 1] / both.sum(axis=-1)).T
    pair = np.einsum("tni,ntij,tnj->tnij", forward[:-1], step, backward[1:])
    pair = pair / pair.sum(axis=(2, 3), keepdims=True)
    return own, pair[valid.T].sum(axis=0)


def train(docs: DataFrame, labels: DataFrame, sample: int = 4_000, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Fit a field to ``sample`` labelled documents, or all if there are fewer, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows without either are passed over.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").alias("labelled"), "toxic")
    chosen = known.orderBy(F.xxhash64("labelled"), "labelled").limit(sample)
    texts = id_and_text(docs, id_col, text_col)
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "toxic").toArrow()
    features, doc, toxic = [np.zeros((0, 1 + len(BEGINNINGS)), np.uint64)], [np.zeros(0, np.int64)], rows.column("toxic").to_numpy().astype(float)
    before = 0
    for batch in slices(iter(rows.to_batches())):
        flat, offsets = flat_bytes(pc.utf8_lower(batch.column("text")))
        starts, ends, per_text = word_spans(flat, offsets)
        features.append(token_features(flat, starts, ends))
        doc.append(np.repeat(np.arange(before, before + len(per_text)), per_text))
        before += len(per_text)
    features, doc = np.concatenate(features), np.concatenate(doc)
    if not len(doc) or not 0 < toxic.mean() < 1:
        return Field(np.zeros(0, np.uint64), np.zeros(0), -10.0, np.zeros((2, 2)))
    states = np.isin(features, telling_features(features, doc, toxic)).any(axis=1) & (toxic[doc] == 1)
    # Chunks of neighbouring tokens: all with a toxic one, and three times as many others.
    first = np.searchsorted(doc, np.arange(len(toxic)))
    chunk = np.unique(np.stack([doc, (np.arange(len(doc)) - first[doc]) // CHUNK]), axis=1, return_index=True)[1]
    has_toxic = np.add.reduceat(states, chunk) > 0
    rng = np.random.default_rng(0)
    others = np.flatnonzero(~has_toxic)
    kept = np.r_[np.flatnonzero(has_toxic), rng.permutation(others)[: 3 * max(100, has_toxic.sum())]]
    size = np.diff(np.r_[chunk, len(doc)])[kept]
    at = np.minimum(chunk[kept][:, None] + np.arange(CHUNK), len(doc) - 1)
    valid = np.arange(CHUNK) < size[:, None]
    return train_field(features[at], np.where(valid, states[at], 0).astype(int), valid)


class _Table:
    """Feature weights in a table of fixed size, so that a look-up is one read."""

    def __init__(self, field: Field):
        self.keys, self.weights = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS)
        order = np.argsort(np.abs(field.weights))  # of two features in one place the stronger stays
        slots = (field.features[order] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        self.keys[slots], self.weights[slots] = field.features[order], field.weights[order]

    def sums(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that have a known feature, and the sum of their weights."""
        known = self.keys[features >> np.uint64(64 - TABLE_BITS)] == features
        known &= features != 0
        rows = np.flatnonzero(known.any(axis=1))
        slots = features[rows] >> np.uint64(64 - TABLE_BITS)
        return rows, np.where(known[rows], self.weights[slots], 0).sum(axis=1)


def toxic_tokens(field: Field, emit: np.ndarray, position: np.ndarray, per_text: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """The probability of being toxic for each token that has known features.

    ``emit`` is the sum of such a token's weights, ``position`` its place in its text; ``per_text`` counts them by text
    and ``n_tokens`` all tokens.  The tokens between them follow from the powers of one matrix.
    """
    change = np.exp(field.change)
    plain = change * np.array([1, np.exp(field.bias)])
    values, vectors = np.linalg.eig(plain)
    order = np.argsort(-np.abs(values))
    values, vectors = values[order], vectors[:, order]
    parts = [np.outer(vectors[:, k], np.linalg.inv(vectors)[k]) for k in (0, 1)]

    def stretch(length: np.ndarray) -> np.ndarray:
        return parts[0] + (values[1] / values[0]) ** length[:, None, None] * parts[1]

    steps = change * np.stack([np.ones_like(emit), np.exp(np.clip(emit + field.bias, -60, 60))], axis=-1)[:, None, :]
    first = np.cumsum(per_text) - per_text
    by_count = np.argsort(-per_text, kind="stable")
    counts = -np.sort(-per_text)
    gap = np.diff(position, prepend=-1) - 1
    gap[first[per_text > 0]] = position[first[per_text > 0]]
    forward, backward = np.zeros((len(emit), 2)), np.ones((len(emit), 2))
    rounds = [by_count[: np.searchsorted(-counts, -k)] for k in range(int(counts[0]) if len(counts) else 0)]
    for k, texts in enumerate(rounds):
        at = first[texts] + k
        before = forward[at - 1] if k else np.tile([1.0, 0.0], (len(at), 1))
        now = np.einsum("ni,nij,njk->nk", before, stretch(gap[at]), steps[at])
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for k in range(len(rounds) - 1, -1, -1):
        texts = rounds[k]
        at = first[texts] + k
        last = per_text[texts] == k + 1
        now = np.empty((len(at), 2))
        rest = n_tokens[texts[last]] - 1 - position[at[last]]
        now[last] = stretch(rest).sum(axis=2)
        following = at[~last] + 1
        now[~last] = np.einsum("nij,njk,nk->ni", stretch(gap[following]), steps[following], backward[following])
        backward[at] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def _score(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    table = _Table(field)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
    for batch in slices(batches):
        flat, offsets = flat_bytes(pc.utf8_lower(batch.column("text")))  # as many characters as before
        characters = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])
        starts, ends, n_tokens = word_spans(flat, offsets)
        rows, emit = table.sums(token_features(flat, starts, ends))
        token_ends = np.cumsum(n_tokens)
        text = np.searchsorted(token_ends, rows, side="right")
        per_text = np.bincount(text, minlength=len(n_tokens))
        toxic = toxic_tokens(field, emit, rows - (token_ends - n_tokens)[text], per_text, n_tokens)
        score = 1 - np.exp(np.bincount(text, np.log1p(-np.minimum(toxic, 1 - 1e-12)), len(n_tokens)))
        spans: list[list[dict]] = [[] for _ in n_tokens]
        for i in np.flatnonzero(toxic >= 0.5):
            a, b = characters[[starts[rows[i]], ends[rows[i]]]] - characters[offsets[text[i]]]
            spans[text[i]].append({"start": int(a), "end": int(b), "probability": float(toxic[i])})
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(spans, span)], ["doc_id", "score", "spans"])


def score(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, spans): each text's probability of being toxic, and its toxic words by character offsets."""
    return id_and_text(docs, id_col, text_col).mapInArrow(
        lambda batches: _score(batches, field), "doc_id long, score double, spans array<struct<start:int,end:int,probability:double>>"
    )
