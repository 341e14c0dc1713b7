"""Token ids of texts by a public byte-level BPE vocabulary, and documents cut into pieces of token ids."""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tradewell.workspace import new_location

VOCABULARY = "byte_bpe_50k"
#: How byte-level BPE of this family splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2

# Characters that every version of Unicode tables sorts alike.
_COMMON = re.compile(r"[\x00-ɏ‐-‧€]*")


def _common(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _COMMON.fullmatch(text) is not None
    return True


class Encoder:
    """Encodes texts by the vocabulary ``name`` in ``folder``, which exists there as ranks, ``name.tiktoken``.

    Where ``name.json`` exists too, it encodes texts with rare characters, so that
    ids never depend on the version of a library's Unicode tables.  Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, folder: str, name: str = VOCABULARY):
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._exact = None
        if os.path.exists(path := os.path.join(folder, f"{name}.json")):
            self._exact = Tokenizer.from_file(path)
            self._exact.encode_special_tokens = True

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._exact is None or _common(text):
            ids = self._fast.encode_ordinary(text)
        else:
            ids = self._exact.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        return self._fast.decode_bytes(ids.tolist()).decode()


@lru_cache(maxsize=4)
def encoder(folder: str | None = None, name: str = VOCABULARY) -> Encoder:
    """The encoder of a vocabulary in ``folder`` or TOKENIZER_DIR, read once by each process for all its tasks."""
    return Encoder(folder or os.environ["TOKENIZER_DIR"], name)


PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, nth long"


def token_pieces(documents: DataFrame, size: int, tokenizer_dir: str | None = None, name: str = VOCABULARY,
                 end: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut the token ids of every document into pieces of at most ``size``; written once and read back.

    A document's ids end with ``end``; a null text has no other.  Only longer
    documents are cut, all their pieces but the first are full.  ``start`` counts
    the document's ids before the piece, ``ids`` holds little-endian unsigned
    32-bit integers.  ``task`` and ``nth`` number the pieces of each length within
    the task that made them.  A repeated or null ``doc_id`` is kept as it is.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir, name).encode
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + last
                total, at, piece = len(ids) // 4, 0, 0
                while at < total:
                    length = (total - 1) % size + 1 if at == 0 else size
                    rows.append((doc.as_py(), piece, at, length, ids[4 * at:4 * (at + length)], task, seen[length]))
                    seen[length] += 1
                    at, piece = at + length, piece + 1
                held += len(ids)
                if held > 8_000_000:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    path = new_location(documents.sparkSession, "token-pieces")
    cut_docs = documents.select("doc_id", "text").mapInArrow(cut, PIECES)
    cut_docs.write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.schema(PIECES).parquet(path)


_BATCH = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                    ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _BATCH)], schema=_BATCH)
