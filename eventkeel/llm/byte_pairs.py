"""Byte-level BPE encoding and decoding of whole texts.

A word's merges depend on nothing but its own bytes, so every task replays the
merges over its slice of the corpus at once instead of word by word.  The words
that are new to the slice lie one after the other as byte tokens; an inverted
index leads from every token pair to the positions where it occurs.  Merges are
applied in rank order, each to all its positions, and touch only the neighbours
of these positions: their pairs change and enter the index anew.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from eventkeel.llm.tables import read

# The split pattern that belongs to the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 1_000_000  # texts whose new words are merged together
KNOWN_CHARS = 8_000_000  # words whose ids a task remembers


class Vocabulary:
    """Tokens and their ranks, which are also their ids, from a file of base64 tokens and ranks."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as lines:
            self.rank = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        self.token = [b""] * (1 + max(self.rank.values()))
        for token, rank in self.rank.items():
            self.token[rank] = token
        self.words = regex.compile(SPLIT).findall
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)])
        self.of_two = np.array([self.rank.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian 32-bit ``ids`` stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Little-endian 32-bit ids of every text."""
        split = [self.words(text) for text in texts]
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {}, 0
        new = list(set().union(*split) - self.known.keys())
        self.known_chars += sum(map(len, new))
        self.known.update(zip(new, self._replay([word.encode() for word in new])))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _replay(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of distinct words, from one replay of the merges over all of them."""
        whole = [self.rank.get(word) for word in words]
        merged = self._merge([word for word, rank in zip(words, whole) if rank is None])
        return (next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole)

    def _merge(self, words: list[bytes]) -> Iterator[bytes]:
        if not words:
            return
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(word) for word in words])
        pairs = np.append(self.of_two[data[:-1].astype(np.int64) << 8 | data[1:]], -1)
        pairs[ends - 1] = -1
        # Positions by pair; a pair is named by the rank of the token it makes.
        order = np.argsort(pairs, kind="stable")
        order = order[np.searchsorted(pairs[order], 0):]
        starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        where = {int(pairs[spots[0]]): spots.tolist() for spots in np.split(order, starts[1:]) if len(spots)}

        token, pair = self.of_byte[data].tolist(), pairs.tolist()
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        for end in ends.tolist():
            after[end - 1] = -1
            if end < len(data):
                before[end] = -1
        text, ranks, positions = self.token, self.rank.get, where.get
        heap = list(where)
        heapq.heapify(heap)
        while heap:
            rank = heapq.heappop(heap)
            whole = text[rank]
            spots = where.pop(rank)
            spots.sort()
            earlier = False  # whether a new pair comes before this one
            for done, at in enumerate(spots, 1):
                if pair[at] != rank:
                    continue  # a neighbour's merge has changed this pair
                gone = after[at]
                following, previous = after[gone], before[at]
                token[at] = rank
                after[at] = following
                token[gone] = pair[gone] = pair[at] = -1
                if following >= 0:
                    before[following] = at
                    made = ranks(whole + text[token[following]])
                    if made is not None:
                        pair[at] = made
                        found = positions(made)
                        if found is None:
                            where[made] = [at]
                            heapq.heappush(heap, made)
                        else:
                            found.append(at)
                        earlier = made < rank
                if previous >= 0:
                    made = ranks(text[token[previous]] + whole)
                    if made is None:
                        pair[previous] = -1
                    else:
                        pair[previous] = made
                        found = positions(made)
                        if found is None:
                            where[made] = [previous]
                            heapq.heappush(heap, made)
                        else:
                            found.append(previous)
                        earlier = earlier or made < rank
                if earlier:
                    # The other positions wait for their turn.
                    if done < len(spots):
                        where[rank] = spots[done:]
                        heapq.heappush(heap, rank)
                    break
        token = np.array(token)
        left = np.concatenate(([0], np.cumsum(token >= 0)[ends - 1])).tolist()
        ids = token[token >= 0].astype("<u4").tobytes()
        for begin, end in zip(left, left[1:]):
            yield ids[4 * begin:4 * end]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of runs of rows of about ``SLICE_CHARS`` characters; a null text is empty."""
    first, run, chars = 0, [], 0
    for row, text in enumerate(texts):
        run.append(text.as_py() or "")
        chars += len(run[-1])
        if chars >= SLICE_CHARS:
            yield first, run
            first, run, chars = row + 1, [], 0
    if run:
        yield first, run


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text by the rank file ``vocabulary``: the id column and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; strings of special
    tokens are ordinary text.  A null or empty text has no ids, a repeated row is
    encoded each time, no documents give no rows.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(vocabulary)
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                ids = pa.array(known.encode(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (with ``ids`` as of :func:`encode`) and the bytes its ids stand for, as ``decoded``.

    Null ids stand for no bytes; an older column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(vocabulary)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            decoded = [known.decode(ids.as_py() or b"") for ids in batch.column(at)]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def encoded_documents(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of the ids of every document, and the digest of what they decode to.

    Without ``vocabulary``, the file ``byte_bpe_50k.tiktoken`` of the folder in
    the environment variable TOKENIZER_DIR is taken.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = decode(encode(read(spark, folder, "documents"), vocabulary), vocabulary)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
