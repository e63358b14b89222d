"""Training sequences of binary lengths: no sequence crosses a document, and next to none is padded.

Each document's token ids, with an end token, are cut into pieces whose lengths are powers
of two: as many of the longest as fit, then one for each binary digit of the rest.  Every
piece is a sequence of its own, and sequences of equal length go into one bucket, so a
training step reads a batch from a single bucket and never attends across documents.

Tokenizers spend most of their time on words they have met before, so each worker keeps the
ids of words and looks whole batches up at once.  Words are cut at white space only, which
suits tokenizers that drop it; :func:`tokenizes_words` says whether a tokenizer does.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a worker keeps, some 170 bytes each; beyond it begins anew.
MOST_WORDS = 1_000_000
#: Texts are looked up in runs of about so many bytes.
RUN_BYTES = 6_000_000

SEQUENCES = "doc_id long, start long, length long, ids binary, doc_tokens long"


@cache
def _loaded(tokenizer: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer of this JSON text, with the ids of the words met so far."""
    found = Tokenizer.from_str(tokenizer)
    found.encode_special_tokens = True
    return found, {}


@cache
def tokenizes_words(tokenizer: str) -> bool:
    """Whether a text's ids are those of its words in lower case, one after another.

    White space then gives no token and joins none, and neither does a mark after a letter.
    """
    settings = json.loads(tokenizer)
    steps = json.dumps([settings["normalizer"], settings["pre_tokenizer"]])
    return settings["model"].get("end_of_word_suffix") is not None and all(
        x in steps for x in ('"Lowercase"', r"[\\p{L}]+", r"[^\\s\\p{L}\\p{N}]+", '"add_prefix_space": false'))


def _word_ids(words: list[str], tokenizer: str) -> list[bytes]:
    """Ids of each word."""
    encoder, known = _loaded(tokenizer)
    new = [w for w in words if w not in known]
    if len(known) + len(new) > MOST_WORDS:
        known.clear()
        new = words
    pack, plain, model = struct.Struct, [], encoder.model
    for word in new:
        if word.isascii() and word.isalpha():  # one piece of the vocabulary's own letters, so the model alone will do
            found = [t.id for t in model.tokenize(word)]
            known[word] = pack(f"<{len(found)}I").pack(*found)
        else:
            plain.append(word)
    for word, found in zip(plain, encoder.encode_batch(plain, add_special_tokens=False), strict=True):
        known[word] = pack(f"<{len(found.ids)}I").pack(*found.ids)
    return [known[w] for w in words]


def token_ids(texts: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text begins (one more than texts)."""
    if not tokenizes_words(tokenizer):
        found = [e.ids for e in _loaded(tokenizer)[0].encode_batch(texts.to_pylist(), add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([0, *map(len, found)], dtype=np.int64)
    apart = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,]\s)", r"\1 \2")
    words = pc.ascii_split_whitespace(apart)
    coded = words.flatten().dictionary_encode()
    each = _word_ids(coded.dictionary.to_pylist(), tokenizer)
    size = np.array([len(x) for x in each], np.int32) // 4
    begin = np.cumsum(size, dtype=np.int32) - size
    flat, code = np.frombuffer(b"".join(each), "<u4"), coded.indices.to_numpy()
    lengths = size[code]
    ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    # every id's place in the list of words' ids: its word's beginning there, and its rank in the word
    at = np.repeat(begin[code] - ends[:-1], lengths) + np.arange(ends[-1])
    return flat[at], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


def binary_pieces(tokens: int, longest: int) -> list[int]:
    """Lengths, falling, of the pieces of a document: powers of two up to ``longest`` that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts in runs of whole texts of about ``RUN_BYTES``."""
    ids, texts = batch.column(0), batch.column(1).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + RUN_BYTES, "right")))
        yield ids.slice(begin, end - begin), texts.slice(begin, end - begin)
        begin = end


def binary_sequences(documents: DataFrame, tokenizer: str, longest: int = 4096, end_id: int = 2) -> DataFrame:
    """One row for each piece: doc_id, start, length, ids, doc_tokens, sequence_id.

    ``tokenizer`` is the text of a tokenizer's JSON file; ``longest`` must be a power of two.  ``ids`` holds
    unsigned little-endian 32-bit token ids, ``start`` the document's ids before it, ``doc_tokens`` all of them.
    ``end_id`` closes every document, so a null, empty or blank text is one sequence of that id alone.
    ``sequence_id`` is unique, also for repeated rows.  Further columns of ``documents`` are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in _runs(batch):
                ids, first = token_ids(texts, tokenizer)
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                total = np.diff(first) + 1
                pieces = [binary_pieces(int(n), longest) for n in total]
                length = np.array([n for p in pieces for n in p], np.int64)
                row = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
                ends = np.cumsum(length)
                starts = ends - length - (np.cumsum(total) - total)[row]
                offsets = np.concatenate(([0], ends)) * 4
                data = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row)), pa.array(starts), pa.array(length), data.cast(pa.binary()), pa.array(total[row])],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    found = documents.select("doc_id", "text").mapInArrow(cut, SEQUENCES)
    return found.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences to a new folder with one sub-folder for each length."""
    sequences.write.partitionBy("length").parquet(folder)
