"""Pack tokenised documents into training sequences of a fixed length.

Every task packs the documents it reads as they come, so nothing is shuffled and
memory stays bounded: a fixed number of bins is open, kept in a bitset keyed by
free space.  A piece goes into the fullest bin that still holds it (best fit);
when too many bins are open, the fullest one closes first.  The pieces of one
Arrow batch are placed longest first, which leaves fewer gaps.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from eventkeel.llm.tables import read

SEQUENCE_TOKENS = 1024
OPEN_BINS = 4096
END_ID = 2

# The split pattern that belongs to the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Latin text without unusual control characters or special-token brackets; both encoders agree on it.
_PLAIN = re.compile("[\t\n\r -~¡-ɏ]*")


class Encoder:
    """Token ids of the byte-level vocabulary in ``folder``.

    ``byte_bpe_50k.json`` defines the ids.  Plain Latin text goes through the
    same vocabulary's rank file, which gives equal ids several times faster.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if "<|" not in text and _PLAIN.fullmatch(text):
            found = self.fast.encode_to_numpy(text, disallowed_special=())
        else:
            found = self.exact.encode(text, add_special_tokens=False).ids
        return np.append(np.asarray(found, "<u4"), np.uint32(END_ID)).astype("<u4", copy=False)


class OpenBins:
    """Bounded-space best fit over bins of ``capacity``; ``limit`` bins are open at most."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, limit: int = OPEN_BINS):
        self.capacity, self.limit = capacity, limit
        self.spaces = 0  # bit s is set while a bin with s free tokens is open
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        self.open -= 1
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.spaces ^= 1 << free
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Bin number and offset for a piece of ``length`` tokens (1 to capacity)."""
        fits = self.spaces >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.bins[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.capacity - free


def cut(length: int, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than the capacity."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS,
         open_bins: int = OPEN_BINS, keep_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of ``capacity`` tokens.

    A document's ids end with an end-of-text id.  Returns one row per piece:
    doc_id, piece, start, length, ids_crc32, sequence_id, offset, and the ids
    themselves with ``keep_ids``.  A null or empty text is the end id alone; a
    repeated row is packed each time it occurs.  Other columns are not read.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = Encoder(folder), OpenBins(capacity, open_bins)
        base = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows, ids = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encoder.ids(text.as_py() or "")
                for piece, (start, length) in enumerate(cut(len(own), capacity)):
                    part = own[start:start + length]
                    rows.append((doc, piece, start, length, zlib.crc32(part)))
                    if keep_ids:
                        ids.append(part)
            lengths = np.array([r[3] for r in rows], np.int64)
            places = np.zeros((len(rows), 2), np.int64)
            for k in np.argsort(-lengths, kind="stable").tolist():
                places[k] = bins.place(rows[k][3])
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            columns += [pa.array(places[:, 0] + base), pa.array(places[:, 1])]
            if keep_ids:
                columns.append(pa.array([part.astype(np.int32) for part in ids], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    schema += ", ids array<int>" if keep_ids else ""
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def packed_documents(spark, folder: str) -> DataFrame:
    """Placement of all documents of the ``documents`` table."""
    return pack(read(spark, folder, "documents"))
