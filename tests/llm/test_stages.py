"""Operators that change documents, on rows with repeats, empty texts and columns of clashing names; all texts are made up."""

from __future__ import annotations

import numpy as np

from curvematch.llm import  secret_scan, vectors

CLASHING = "doc_id long, text string, spans string, secret_spans string, passage_id string, _cut string, _id string, n_chars long"


def test_redaction_keeps_rows_and_columns(spark):
    said = "password = Xk29vQ81mmZ now"  # no real credential
    rows = [(1, said, "s", "t", "p", "c", "i", len(said)), (2, None, None, None, None, None, None, None), (2, "", "s", "t", "p", "c", "i", 0)]
    table = spark.createDataFrame(rows + rows[:1], CLASHING)
    clean = "[SECRET] now"
    assert sorted(map(repr, secret_scan.redact(table).collect())) == sorted(
        map(repr, spark.createDataFrame([(1, clean, *rows[0][2:7], len(clean))] * 2 + rows[1:], CLASHING).collect()))


def test_every_link_of_a_component_is_counted(spark):
    draw = np.random.default_rng(9)
    a = draw.normal(size=(1500, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = draw.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = draw.uniform(0.9001, 0.91, (len(a), 1))  # pairs just above the limit, where windows differ from line to line
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate((a, near * a + np.sqrt(1 - near**2) * b)))]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    size = found.groupby("component_id").vec_id.transform("size")
    assert (found.n_links[size == 2] == 1).all() and (found.n_links[size == 1] == 0).all() and (size > 1).mean() > 0.9
