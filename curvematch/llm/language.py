"""Language identification with a convolutional network over bytes, in numpy.

Bytes are embedded, filters of several widths slide over windows of fixed
length, each filter keeps its largest response in a window, and a softmax layer
names the language.  A text's probabilities are those of its windows, averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from curvematch.llm import labelled, text

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDED = 8
UNDETERMINED = "und"
BATCH_WINDOWS = 256
PREDICTION = StructType().add("language", "string").add("probability", "double")

Network = dict[str, np.ndarray]


def windows(piece: text.Texts) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each padded with zero bytes, and each text's first window."""
    count = -(-np.diff(piece.offsets) // WINDOW)
    first = np.concatenate(([0], np.cumsum(count)))
    out = np.zeros((first[-1], WINDOW), np.uint8)
    owner = np.repeat(np.arange(len(count)), np.diff(piece.offsets))
    at = np.arange(len(piece.data)) - piece.offsets[owner]
    out.reshape(-1)[first[owner] * WINDOW + at] = piece.data
    return out, first


def _responses(net: Network, batch: np.ndarray) -> list[np.ndarray]:
    """For each filter width, the response of each filter at each position of each window.

    A filter's share at one offset depends on one byte only, so it is looked up instead of multiplied.
    """
    out = []
    for width in WIDTHS:
        parts = net[f"filters{width}"].reshape(width, EMBEDDED, FILTERS)
        span = WINDOW - width + 1
        total = np.take(net["bytes"] @ parts[0], batch[:, :span], axis=0)
        for k in range(1, width):
            total += np.take(net["bytes"] @ parts[k], batch[:, k:k + span], axis=0)
        out.append(total)
    return out


def _classes(net: Network, largest: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Class probabilities and hidden layer from each filter's largest response."""
    bias = np.concatenate([net[f"bias{width}"] for width in WIDTHS])
    hidden = np.maximum(np.concatenate(largest, 1) + bias, 0)
    logits = hidden @ net["out"] + net["out_bias"]
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True), hidden


def _gradients(net: Network, batch: np.ndarray, label: np.ndarray) -> Network:
    responses = _responses(net, batch)
    places = [r.argmax(1) for r in responses]
    p, hidden = _classes(net, [np.take_along_axis(r, at[:, None], 1)[:, 0] for r, at in zip(responses, places, strict=True)])
    p[np.arange(len(label)), label] -= 1
    p /= len(label)
    back = (p @ net["out"].T) * (hidden > 0)
    grads = {"out": hidden.T @ p, "out_bias": p.sum(0), "bytes": np.zeros_like(net["bytes"])}
    rows = np.arange(len(batch))[:, None]
    for k, width in enumerate(WIDTHS):
        part = back[:, k * FILTERS:(k + 1) * FILTERS]
        seen = np.stack([batch[rows, places[k] + w] for w in range(width)], 2)
        patch = net["bytes"][seen].reshape(len(batch), FILTERS, width * EMBEDDED)
        grads[f"filters{width}"] = np.einsum("nfd,nf->df", patch, part)
        grads[f"bias{width}"] = part.sum(0)
        to_bytes = (part[:, :, None] * net[f"filters{width}"].T[None]).reshape(-1, EMBEDDED)
        np.add.at(grads["bytes"], seen.reshape(-1), to_bytes)
    return grads


def fit(texts: pa.Array, labels: np.ndarray, classes: int, epochs: int = 6, most_windows: int = 8) -> Network:
    """Train on up to ``most_windows`` windows of each labelled text, spread over the whole text."""
    random = np.random.default_rng(7)
    batches, targets = [], []
    for piece in text.slices(texts):
        every, first = windows(piece)
        for k, row in enumerate(piece.rows):
            n = first[k + 1] - first[k]
            chosen = first[k] + np.unique(np.linspace(0, n - 1, min(n, most_windows)).astype(np.int64)) if n else []
            batches.append(every[chosen])
            targets.append(np.full(len(chosen), labels[row]))
    data, target = np.concatenate(batches), np.concatenate(targets)
    net: Network = {"bytes": random.normal(0, 0.5, (256, EMBEDDED)).astype(np.float32)}
    for width in WIDTHS:
        net[f"filters{width}"] = random.normal(0, 1 / np.sqrt(width * EMBEDDED), (width * EMBEDDED, FILTERS)).astype(np.float32)
        net[f"bias{width}"] = np.zeros(FILTERS, np.float32)
    net["out"] = random.normal(0, 0.1, (FILTERS * len(WIDTHS), classes)).astype(np.float32)
    net["out_bias"] = np.zeros(classes, np.float32)
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(data))
        for begin in range(0, len(order), 128):
            step += 1
            rows = order[begin:begin + 128]
            for k, g in _gradients(net, data[rows], target[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                rate = 0.004 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                net[k] = (net[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return net


def predict(texts: pa.Array, net: Network) -> np.ndarray:
    """Mean class probabilities of each text over all its windows; zeros for an empty text."""
    out = []
    for piece in text.slices(texts):
        every, first = windows(piece)
        found = [_classes(net, [r.max(1) for r in _responses(net, every[i:i + BATCH_WINDOWS])])[0]
                 for i in range(0, len(every), BATCH_WINDOWS)]
        sums = np.cumsum(np.concatenate([np.zeros((1, len(net["out_bias"]))), *found]), 0)
        out.append((sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))[:, None])
    return np.concatenate(out) if out else np.zeros((0, len(net["out_bias"])))


def train(documents: DataFrame, per_language: int = 800) -> tuple[Network, list[str]]:
    """Fit on about ``per_language`` documents of each ``lang``; rows without one are left out."""
    def learn(rows: pa.Table) -> tuple[Network, list[str]]:
        names = sorted(set(rows["lang"].to_pylist()))
        labels = np.array([names.index(x) for x in rows["lang"].to_pylist()], int)
        return (fit(rows["text"], labels, len(names)) if names else {}), names

    return labelled.fit_on_sample(documents, documents, "lang", per_language, learn)


def identify(documents: DataFrame, net: Network, names: list[str]) -> DataFrame:
    """Add ``predicted`` (language, probability) to every row by its ``text``.

    A text that is null or has no letter is ``und`` with probability 0.  Other columns pass through.
    """
    documents = documents.drop("predicted")
    columns = documents.columns
    table = pa.array(names, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = predict(batch.column(columns.index("text")), net)
            named = pa.StructArray.from_arrays(
                [table.take(pa.array(p.argmax(1))), pa.array(np.clip(p.max(1), 0, 1).astype(np.float64))],
                ["language", "probability"])
            yield pa.RecordBatch.from_arrays([*batch.columns, named], [*columns, "predicted"])

    schema = StructType([*documents.schema.fields, StructField("predicted", PREDICTION)])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("probability"))
    if not names:
        return documents.withColumn("predicted", unknown)
    found = documents.mapInArrow(run, schema)
    return found.withColumn("predicted", F.when(lettered, F.col("predicted")).otherwise(unknown))
