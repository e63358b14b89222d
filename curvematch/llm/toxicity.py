"""Toxic spans and document scores from a linear-chain conditional random field.

The field has two states for each word (plain, toxic), weights for the hashed
word and its first 4, 5 and 6 bytes (so inflected forms share their stem's
weight) and a 2 x 2 transition table.  Documents carry one label each, so
word labels are derived first: the smallest set of words and stems that explains
the toxic documents and hardly occurs in the others.  The field is then trained on
whole word sequences, and forward-backward marginals give both the spans and
the document score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from curvematch.llm import labelled, text

WEIGHT_BITS = 18
STEPS = 256
STEMS = (4, 5, 6)
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
SPAN_PROBABILITY = 0.5
#: Words below this chance say nothing about a document; their sum would only grow with its length.
EVIDENCE_PROBABILITY = 0.1
START_WEIGHT = -1.5
#: A feature of this share of toxic documents and of no other counts as toxic even if others explain them.
COMMON_SHARE = 0.1

SCORES = StructType().add("score", "double").add("spans", ArrayType(
    StructType().add("start", "integer").add("end", "integer").add("probability", "double")))


class Field(NamedTuple):
    """Trained parameters: feature weights, log transition table, and the calibration of document scores."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    offset: float


def _features(piece: text.Texts, found: text.Words) -> np.ndarray:
    """One row of weight indexes for each kind of feature; 0 where a word has no such stem."""
    hashes = [found.hashes, *(text.prefixes(piece, found, k) for k in STEMS)]
    return np.stack([(h >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32) for h in hashes])


def _columns(values: np.ndarray, fill: float) -> np.ndarray:
    """Lay a chain out as columns of ``STEPS`` consecutive values."""
    width = -(-len(values) // STEPS)
    out = np.full(width * STEPS, fill, np.float64)
    out[:len(values)] = values
    return out.reshape(width, STEPS).T.copy()


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of each word, and of each (toxic, toxic) pair with the next word, within each text.

    All texts form one long chain that is reset where a text begins.  It is cut
    into columns that advance together; a second pass starts every column from
    the state in which its left neighbour ended, which is exact up to rounding
    as a state's influence fades by a constant factor with each word.
    """
    n = len(scores)
    if not n:
        return np.zeros(0), np.zeros(0)
    (a00, a01), (a10, a11) = np.exp(transitions)
    gain = _columns(np.exp(np.clip(scores, -30, 30)), 1.0)
    head = np.zeros(n)
    head[first[:-1][first[:-1] < n]] = 1
    tail = np.zeros(n)
    tail[first[1:][first[1:] > 0] - 1] = 1
    head, tail = _columns(head, 1.0) > 0, _columns(tail, 1.0) > 0
    ahead, back = np.empty_like(gain), np.empty_like(gain)
    state = np.ones(gain.shape[1])
    for _ in range(2):
        for t in range(STEPS):
            state = np.where(head[t], 1.0, (state * a11 + a01) / (state * a10 + a00)) * gain[t]
            ahead[t] = state
        state = np.concatenate(([1.0], state[:-1]))
    state = np.ones(gain.shape[1])
    for _ in range(2):
        for t in range(STEPS - 1, -1, -1):
            state = np.where(tail[t], 1.0, state)
            back[t] = state
            seen = state * gain[t]
            state = (a10 + a11 * seen) / (a00 + a01 * seen)
        state = np.concatenate((state[1:], [1.0]))
    ahead, back, gain = (x.T.reshape(-1)[:n] for x in (ahead, back, gain))
    odds = ahead * back
    pair = np.zeros(n)
    later = gain[1:] * back[1:]
    both = ahead[:-1] * a11 * later
    pair[:-1] = both / (both + ahead[:-1] * a10 + a01 * later + a00)
    pair[first[1:][first[1:] > 0] - 1] = 0
    return odds / (1 + odds), pair


def _explaining_features(ids: np.ndarray, doc: np.ndarray, toxic: np.ndarray, least: int, purity: float) -> np.ndarray:
    """Greedy cover: features of many toxic documents not yet explained that are rare in other documents."""
    size = 1 << WEIGHT_BITS
    unique = np.unique((ids.astype(np.int64) * len(toxic) + doc).reshape(-1))
    feature, doc = unique // len(toxic), unique % len(toxic)
    clean = np.bincount(feature[~toxic[doc]], minlength=size) / max(1, (~toxic).sum())
    feature, doc = feature[toxic[doc]], doc[toxic[doc]]
    allowed = clean <= purity * np.bincount(feature, minlength=size) / max(1, toxic.sum())
    allowed[0] = False
    frequent = np.bincount(feature, minlength=size) >= max(least, COMMON_SHARE * toxic.sum())
    chosen = allowed & frequent & (clean == 0)
    while len(feature):
        count = np.where(allowed, np.bincount(feature, minlength=size), 0)
        best = int(count.argmax())
        if count[best] < least:
            break
        chosen[best] = True
        explained = np.zeros(len(toxic), bool)
        explained[doc[feature == best]] = True
        left = ~explained[doc]
        feature, doc = feature[left], doc[left]
    return chosen


def _document_evidence(probability: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log of the expected weight of likely toxic words in each text (a noisy-or); very low without any."""
    likely = np.where(probability >= EVIDENCE_PROBABILITY, probability, 0.0)
    surprise = np.concatenate(([0.0], np.cumsum(-np.log1p(-np.minimum(likely, 1 - 1e-12)))))
    return np.log(np.maximum(surprise[first[1:]] - surprise[first[:-1]], 0.0) + 1e-6)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 20) -> Field:
    """Train on labelled texts.  Without any toxic text the field calls nothing toxic."""
    toxic = np.asarray(toxic, bool)
    parts, shift, firsts = [np.zeros((1 + len(STEMS), 0), np.int32)], 0, [np.zeros(1, np.int64)]
    for piece in text.slices(texts):
        found = text.words(piece, ~LETTERS)
        parts.append(_features(piece, found))
        firsts.append(found.first[1:] + shift)
        shift += len(found.hashes)
    ids, first = np.concatenate(parts, 1), np.concatenate(firsts)
    doc = np.repeat(np.arange(len(toxic)), np.diff(first))
    marked = _explaining_features(ids, doc, toxic, max(2, int(0.004 * toxic.sum())), 0.01)
    label = marked[ids].any(0) & toxic[doc]
    follows = np.concatenate((doc[:-1] == doc[1:], [False]))[:len(doc)]
    next_label = np.concatenate((label[1:], [False]))[:len(doc)]
    count = lambda by: sum(np.bincount(row, by, minlength=1 << WEIGHT_BITS) for row in ids)
    seen, target = count(None), count(label)
    want = np.array([(label & ~next_label)[follows].sum(), (next_label & ~label)[follows].sum(),
                     (label & next_label)[follows].sum()])
    weights = np.full(1 << WEIGHT_BITS, START_WEIGHT)
    transitions = np.zeros((2, 2))
    for _ in range(rounds):
        weights[0] = START_WEIGHT
        p, both = marginals(weights[ids].sum(0), first, transitions)
        step = (target - count(p) - 0.05 * (weights - START_WEIGHT)) / (0.25 * len(ids) * seen + 0.5)
        weights += np.clip(step, -1, 1)
        next_p = np.concatenate((p[1:], [0.0]))[:len(doc)]
        got = np.array([(p - both)[follows].sum(), (next_p - both)[follows].sum(), both.sum()])
        free = transitions.reshape(-1)[[2, 1, 3]]
        transitions.reshape(-1)[[2, 1, 3]] += np.clip((want - got) / max(1.0, label.sum()), -0.5, 0.5) - 0.01 * free
    weights[0] = START_WEIGHT
    evidence = _document_evidence(marginals(weights[ids].sum(0), first, transitions)[0], first)
    return Field(weights.astype(np.float32), transitions, *_calibrate(evidence, toxic))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the evidence; plain documents weigh more, as they are the rule."""
    if not y.any() or y.all():
        return 0.0, 30.0 if y.any() else -30.0
    weight = np.where(y, 0.15 / y.sum(), 0.85 / (~y).sum())
    beta = np.array([1.0, 0.0])
    rows = np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 1e-4 * beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-4 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -3, 3)
    return float(beta[0]), float(beta[1])


def tag(texts: pa.Array, field: Field) -> pa.StructArray:
    """Score and toxic spans (code points, end exclusive) of each text."""
    scores, counts, begin, end, chance = [], [], [], [], []
    for piece in text.slices(texts):
        found = text.words(piece, ~LETTERS)
        p, _ = marginals(field.weights[_features(piece, found)].sum(0), found.first, field.transitions)
        x = field.slope * _document_evidence(p, found.first) + field.offset
        scores.append(1 / (1 + np.exp(-np.clip(x, -30, 30))))
        hit = np.flatnonzero(p >= SPAN_PROBABILITY)
        owner = np.searchsorted(found.first, hit, "right") - 1
        counts.append(np.bincount(owner, minlength=len(piece.rows)))
        at = text.characters(piece.data)
        base = at[piece.offsets[owner]]
        begin.append(at[found.starts[hit]] - base)
        end.append(at[found.ends[hit]] - base)
        chance.append(p[hit])
    join = lambda x, kind: np.concatenate(x).astype(kind) if x else np.zeros(0, kind)
    spans = pa.StructArray.from_arrays(
        [pa.array(join(begin, np.int32)), pa.array(join(end, np.int32)), pa.array(join(chance, np.float64))],
        ["start", "end", "probability"])
    offsets = pa.array(np.concatenate(([0], np.cumsum(join(counts, np.int64)))).astype(np.int32))
    return pa.StructArray.from_arrays([pa.array(join(scores, np.float64)), pa.ListArray.from_arrays(offsets, spans)],
                                      ["score", "spans"])


def train(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> Field:
    """Fit on about ``per_label`` documents of each label value (``labels``: doc_id, toxic)."""
    return labelled.fit_on_sample(documents, labels, "toxic", per_label,
                                  lambda rows: fit(rows["text"], rows["toxic"].to_numpy() == 1))


def score(documents: DataFrame, field: Field, column: str = "toxicity") -> DataFrame:
    """Add ``column`` (struct of score and spans) to every row of ``documents`` by its ``text``.

    A null or empty text has no span and the score of a text without evidence.
    Any further columns pass through; one that has the name of ``column`` is replaced.
    """
    documents = documents.drop(column)
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, tag(texts, field)], [*names, column])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField(column, SCORES)]))
