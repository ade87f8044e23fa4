"""Byte-level BPE: token ids of texts, and the bytes of token ids.

The ranks come from a file in tiktoken's format, which Spark sends to the machines. Long texts are
encoded piece by piece, cut where white space follows other text: the split pattern never matches
across such a place, so the ids are those of the whole text. A long run of white space is one match of
the pattern, less its last character if text follows, and is encoded as such without searching it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.llm.wordhash import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARACTERS = 1 << 16

_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")
_LONG_SPACE = regex.compile(r"\s{4096,}+")
_SLICE = 1 << 20


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """ranks: the content of a rank file, a line for each token with its bytes in base64 and its number."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARACTERS) -> Iterator[str]:
    """Parts of at least `size` characters, but for the last, that tokenize on their own as they do in the text."""
    start = 0
    while cut := _BOUNDARY.search(text, start + size):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _ids(text: str, coder: tiktoken.Encoding) -> np.ndarray:
    found, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        found += map(coder.encode_ordinary, pieces(text[start : run.start()]))
        start = run.end() - (run.end() < len(text))
        found.append(coder._encode_single_piece(text[run.start() : start]))
    found += map(coder.encode_ordinary, pieces(text[start:]))
    return np.concatenate([np.asarray(ids, np.int32) for ids in found])


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add `token_ids` to `docs`: the ids of the whole `text`, without special tokens; none if it is null or empty.

    rank_file: a path that the driver can read. An existing column token_ids is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    kept = [c for c in docs.columns if c != "token_ids"]
    out = docs.select(*kept, F.lit(None).cast("array<int>").alias("token_ids"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                ids = [_ids(text or "", coder) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], lists], names=part.schema.names)

    return out.mapInArrow(encoded, out.schema)


def decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add `decoded` to `docs`: the bytes that `token_ids` stand for, which need not be valid text.

    Null ids give null. An existing column decoded is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    kept = [c for c in docs.columns if c != "decoded"]
    out = docs.select(*kept, F.lit(None).cast("binary").alias("decoded"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        for batch in batches:
            ids = batch.column("token_ids")
            texts = (None if x.as_py() is None else coder.decode_bytes(x.values.to_numpy().tolist()) for x in ids)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.binary())], names=batch.schema.names)

    return out.mapInArrow(decoded, out.schema)
