"""Compress embedding vectors to a few bytes by product quantisation, in whole numbers throughout.

A vector is cut into parts, and every part is replaced by the number of its
nearest codebook entry.  Equal parts of a slice of vectors are kept once, in
lexicographic order with their number: this order is a trie over their
components, walked depth first.  All parts below a node share the components up
to it, so its distances to the codebook entries are added up once and handed
down; a leaf takes the nearest entry, and its components count as often as the
part occurs.

The tries are built and written once; every round of training reads them and
returns only sums per codebook entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventkeel.llm.tables import materialise, read

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 1 << 27  # components are kept within +-LARGEST, so that no sum of squares overflows


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """id, label and the vector in whole numbers, of all vectors whose components are finite numbers."""
    x = F.col("vector")
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(float(LARGEST))),
                                                        F.lit(float(-LARGEST)))).cast("int"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
            .filter((F.size(x) > 0) & ~odd).withColumn("vector", whole))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches with their vectors (last column) as rows of a matrix."""
    for batch in batches:
        if len(batch):
            yield batch, batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(len(batch), width)


def _leaves(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``parts`` in lexicographic order, and for every row the number of its leaf."""
    order = np.lexsort(parts.T[::-1])
    inorder = parts[order]
    first = np.ones(len(parts), bool)
    first[1:] = (inorder[1:] != inorder[:-1]).any(axis=1)
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(first) - 1
    return inorder[first], leaf


def nearest(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` (the first of equally near ones) and its squared distance, for every leaf.

    ``leaves`` are distinct and in lexicographic order, which visits the trie depth first.
    """
    leaves, book = leaves.astype(np.int64), book.astype(np.int64)
    begins = np.zeros(len(leaves), bool)  # where a node of the current depth has its first leaf
    begins[0] = True
    shared = np.zeros((1, len(book)), np.int64)  # distances of the nodes one level up
    for depth in range(leaves.shape[1]):
        parent = np.cumsum(begins) - 1
        begins[1:] |= leaves[1:, depth] != leaves[:-1, depth]
        node = np.flatnonzero(begins)
        step = leaves[node, depth, None] - book[:, depth]
        shared = shared[parent[node]] + step * step
    codes = shared.argmin(axis=1)
    return codes, shared[np.arange(len(leaves)), codes]


def _tries(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """One row per part position and slice of vectors: its distinct parts in order and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _matrices(batches, width):
            rows = []
            for part, own in enumerate(np.split(matrix, parts, axis=1)):
                leaves, leaf = _leaves(own)
                rows.append((part, leaves.astype("<i4").tobytes(), np.bincount(leaf).astype("<i8").tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "leaves", "copies"), row)) for row in rows],
                                             pa.schema([("part", pa.int32()), ("leaves", pa.binary()), ("copies", pa.binary())]))

    return vectors.select("vector").mapInArrow(run, "part int, leaves binary, copies binary")


def _sums(tries: DataFrame, books: np.ndarray) -> DataFrame:
    """Per part position, entry and component: sum over the parts nearest to the entry; component -1 counts them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, size = books.shape
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for part, leaves, copies in zip(*batch.columns):
                leaves = np.frombuffer(leaves.as_py(), "<i4").reshape(-1, size)
                copies = np.frombuffer(copies.as_py(), "<i8")
                codes, _ = nearest(leaves, books[part.as_py()])
                np.add.at(sums[part.as_py()], codes, np.column_stack((leaves * copies[:, None], copies)))
        place = np.indices(sums.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(sums.ravel())], ["part", "entry", "component", "total"])

    found = tries.mapInArrow(run, "part int, entry int, component int, total long")
    return found.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"))


def _next_books(tries: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; an entry without parts stays."""
    parts, entries, size = books.shape
    sums = np.zeros((parts, entries, size + 1), np.int64)
    for row in _sums(tries, books).collect():  # one row per number of the codebooks
        sums[row.part, row.entry, row.component] = row.total
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def _coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Every vector's id, label, code and squared distance to what the code stands for."""
    parts, _, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _matrices(batches, parts * size):
            codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for part, own in enumerate(np.split(matrix, parts, axis=1)):
                leaves, leaf = _leaves(own)
                code, distance = nearest(leaves, books[part])
                codes[:, part] = code[leaf]
                error += distance[leaf]
            text = codes.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([text[k:k + 2 * parts] for k in range(0, len(text), 2 * parts)]),
                 pa.array(error)], ["id", "label", "code", "error"])

    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return vectors.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, component) for ``vectors`` as of :func:`_whole_numbers`; None if there are none."""
    first = [row.vector for row in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return None
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components do not divide into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    tries = materialise(_tries(vectors, parts, len(first[0])), "tries")
    for _ in range(rounds):
        books = _next_books(tries, books)
    return books


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code of every vector: the id column, code, error, label_error and codebooks_sha256.

    Components are multiplied by ``SCALE`` and rounded down, beyond +-``LARGEST``
    they count as that.  Vectors that are null, empty or have a null or
    non-finite component are left out.  The codebooks start with the parts of the vectors
    with the smallest ids (those without an id come last).  ``code`` has two hex
    digits per part, ``error`` is the squared distance to the entries it names,
    ``label_error`` the sum of errors over the rows of an equal label, where nulls
    are equal.  A repeated row is coded each time; no vectors give no rows.  All
    vectors must have the same length, a multiple of ``parts``; ``entries`` is at
    most 256.  Other columns are not read.
    """
    whole = _whole_numbers(vectors, id_col, vector_col, label_col)
    books = train(whole, parts, entries, rounds)
    if books is None:
        books = np.zeros((parts, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialise(_coded(whole, books), "codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def compressed_embeddings(spark, folder: str) -> DataFrame:
    """Codes of all vectors of the ``embeddings`` table."""
    return compress(read(spark, folder, "embeddings"))
