"""Binary pieces of documents, against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curvematch.llm.packing import binary_pieces, binary_sequences, token_ids, tokenizes_words, write_buckets

TEXTS = [None, "", " \n ", "a", "Don't STOP, it's 12.5 km!", "Étion naïve été ΣΑΣ İstanbul", "tab\tand\x0bfeed wide gap",
         "<|endoftext|> is plain here", "x" * 3000, "word 'll 's ' s", "日本語 のテキスト 🙂🙂 ok"]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> str:
    return Path(os.environ["TOKENIZER_DIR"], request.param).read_text()


def texts() -> list[str | None]:
    """Odd texts and some made-up prose with marks, digits and accents."""
    draw = random.Random(4)
    prose = ["".join(draw.choice("ab é'ö.,;3-\n  tions") for _ in range(draw.randint(1, 4000))) for _ in range(40)]
    return TEXTS + prose + prose[:2]


def test_ids_of_whole_texts(tokenizer):
    ids, first = token_ids(pa.array([t or "" for t in texts()]), tokenizer)
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    for k, t in enumerate(texts()):
        assert ids[first[k]:first[k + 1]].tolist() == plain.encode(t or "", add_special_tokens=False).ids
    assert tokenizes_words(tokenizer) == ("</w>" in tokenizer)


def test_piece_lengths():
    assert binary_pieces(1, 8) == [1] and binary_pieces(8, 8) == [8] and binary_pieces(29, 8) == [8, 8, 8, 4, 1]


def test_documents_come_back(spark, tokenizer):
    rows = list(enumerate(texts()))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string").repartition(3)
    found = binary_sequences(table, tokenizer, longest=64).collect()
    assert len({r.sequence_id for r in found}) == len(found)
    documents = defaultdict(list)
    for r in sorted(found, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(documents[r.doc_id]) and len(ids) == r.length <= 64 and r.length & (r.length - 1) == 0
        documents[r.doc_id] += ids
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    assert documents == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    assert all(r.doc_tokens == len(documents[r.doc_id]) for r in found)


def test_buckets_hold_one_length_each(spark, tokenizer):
    table = spark.createDataFrame([(1, "one two three four"), (1, "one two three four"), (2, None)], "doc_id long, text string")
    folder = tempfile.mkdtemp() + "/sequences"
    write_buckets(binary_sequences(table, tokenizer), folder)
    assert spark.read.parquet(f"{folder}/length=1").count() == 3 and spark.read.parquet(folder).count() == 5
    assert binary_sequences(table.limit(0), tokenizer).count() == 0
    with pytest.raises(ValueError):
        binary_sequences(table, tokenizer, longest=100)
