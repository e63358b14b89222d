"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector that follows from its hash.  A
word's context vector is the sum of its neighbours' random vectors over the
training texts.  Words are also seen by their form (length, capitals, digits,
other signs), which carries over to words never seen before.  A document is the
mean of its words' vectors; a network with one hidden layer scores it, and a
temperature fitted on texts set aside makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from curvematch.llm import labelled, text

WORD_BITS = 15
DEPTH = 32
NONZERO = 4
HIDDEN = 24
REACH = 2
FORMS = 4 * 3 * 2 * 4
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_SIGN = (np.arange(256) > 32) & (np.arange(256) < 128) & ~_UPPER & ~_DIGIT & ~np.isin(np.arange(256), np.arange(97, 123))


class Model(NamedTuple):
    """Context vectors of hashed words and of word forms, network layers, input scaling and temperature."""

    words: np.ndarray
    forms: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def _terms(piece: text.Texts) -> tuple[text.Words, np.ndarray, np.ndarray]:
    """Words with their vector index and their form."""
    found = text.words(piece)
    length = found.ends - found.starts

    def inside(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(table[piece.data], dtype=np.int32)))
        return sums[found.ends] - sums[found.starts]

    upper, digit, sign = inside(_UPPER), inside(_DIGIT), inside(_SIGN)
    form = np.digitize(length, [3, 7, 13])
    form = form * 3 + np.where(upper == 0, 0, np.where(upper == 1, 1, 2))
    form = (form * 2 + (digit > 0)) * 4 + np.minimum(sign, 3)
    return found, (found.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), form


def _index_entries(size: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Place and sign of the few non-zero entries of each random vector; they follow from its number alone."""
    out = []
    for k in range(NONZERO):
        h = text.mix(np.arange(size, dtype=np.uint64) + np.uint64(1 + seed + k * 1_000_003))
        out.append(((h % np.uint64(DEPTH)).astype(np.int64), np.where(h >> np.uint64(63), 1.0, -1.0)))
    return out


def _summed(at: np.ndarray, others: np.ndarray, entries: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """For each of ``size`` terms, the sum of the random vectors of the terms beside it."""
    return sum(np.bincount(at * DEPTH + place[others], sign[others], minlength=size * DEPTH)
               for place, sign in entries).reshape(size, DEPTH)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def _context_vectors(pieces: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << WORD_BITS
    words, forms = np.zeros((size, DEPTH)), np.zeros((FORMS, DEPTH))
    word_entries, form_entries = _index_entries(size, 0), _index_entries(FORMS, 77)
    for found, word, form in pieces:
        owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
        for reach in range(1, REACH + 1):
            near = np.flatnonzero(owner[reach:] == owner[:-reach])
            for at, other in ((near, near + reach), (near + reach, near)):
                words += _summed(word[at], word[other], word_entries, size)
                forms += _summed(form[at], form[other], form_entries, FORMS)
    return _unit(words), _unit(forms + _summed(np.arange(FORMS), np.arange(FORMS), form_entries, FORMS))


def _pooled(found: text.Words, word: np.ndarray, form: np.ndarray, words: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """Mean word and form vectors of each text, its share of distinct words, and the logarithm of its length."""
    count = np.diff(found.first)
    out = np.zeros((len(count), 2 * DEPTH + 2), np.float32)
    has = np.flatnonzero(count)
    if len(has):
        starts = found.first[has]
        out[has, :DEPTH] = np.add.reduceat(words[word], starts) / count[has, None]
        owner = np.repeat(np.arange(len(count)), count)
        shares = np.bincount(owner * FORMS + form, minlength=len(count) * FORMS).reshape(-1, FORMS)
        out[has, DEPTH:-2] = (shares[has] / count[has, None]) @ forms
        distinct = np.unique((owner << WORD_BITS) + word) >> WORD_BITS
        out[:, -2] = np.bincount(distinct, minlength=len(count)) / np.maximum(count, 1)
    out[:, -1] = np.log1p(count)
    return out


def _logits(x: np.ndarray, layers: tuple) -> np.ndarray:
    first, bias, second, last = layers
    return np.tanh(x @ first + bias) @ second + last


def _network(x: np.ndarray, y: np.ndarray, rounds: int = 400) -> tuple:
    random = np.random.default_rng(3)
    values = [random.normal(0, 0.1, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, HIDDEN), np.zeros(1)]
    mean, square = [0 * v for v in values], [0 * v for v in values]
    for step in range(1, rounds + 1):
        hidden = np.tanh(x @ values[0] + values[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ values[2] + values[3], -30, 30))) - y) / len(y)
        back = error[:, None] * values[2] * (1 - hidden * hidden)
        grads = [x.T @ back + 1e-4 * values[0], back.sum(0), hidden.T @ error + 1e-4 * values[2], error.sum(keepdims=True)]
        for k, g in enumerate(grads):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            values[k] = values[k] - 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return values[0], values[1], values[2], float(values[3][0])


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least log loss."""
    choices = np.geomspace(0.2, 10, 60)
    loss = [np.mean(np.logaddexp(0, -np.where(y, logits, -logits) / t)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit(texts: pa.Array, good: np.ndarray) -> Model:
    """Train on labelled texts; every fifth is set aside for the temperature.  No texts: every score is one half."""
    pieces = [_terms(piece) for piece in text.slices(texts)]
    words, forms = _context_vectors(pieces)
    if not pieces:
        none = np.zeros(HIDDEN)
        return Model(words, forms, np.zeros(1), np.ones(1), (np.zeros((2 * DEPTH + 2, HIDDEN)), none, none, 0.0), 1.0)
    x = np.concatenate([_pooled(*piece, words, forms) for piece in pieces]).astype(np.float64)
    y = np.asarray(good, bool)
    center, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - center) / scale
    aside = np.arange(len(y)) % 5 == 4
    layers = _network(x[~aside], y[~aside])
    temperature = _temperature(_logits(x[aside], layers), y[aside]) if aside.any() else 1.0
    return Model(words, forms, center, scale, layers, temperature)


def probabilities(texts: pa.Array, model: Model) -> np.ndarray:
    out = [np.zeros(0)]
    for piece in text.slices(texts):
        x = (_pooled(*_terms(piece), model.words, model.forms) - model.center) / model.scale
        out.append(1 / (1 + np.exp(-np.clip(_logits(x, model.layers) / model.temperature, -30, 30))))
    return np.concatenate(out)


def train(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> Model:
    """Fit on about ``per_label`` documents of each label value (``labels``: doc_id, quality)."""
    return labelled.fit_on_sample(documents, labels, "quality", per_label,
                                  lambda rows: fit(rows["text"], rows["quality"].to_numpy() == 1))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every row by its ``text``; a null text scores as an empty one."""
    documents = documents.drop("quality_score")
    columns = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(probabilities(batch.column(columns.index("text")), model))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*columns, "quality_score"])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField("quality_score", DoubleType())]))
