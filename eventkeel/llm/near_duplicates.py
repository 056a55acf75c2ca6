"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

The join works in three steps.

1. Every document becomes a set of hashed word n-grams.  Documents with equal
   sets are linked at once and only the one with the smallest id goes on.
2. Forty-eight keys per set bring similar sets together: each key combines the
   minima of a few random orders of the set, so that a pair at the threshold
   misses all keys with a probability below one in a million, while sets that
   merely share a passage rarely meet.  All sets under one key form a tile,
   named after its smallest document.
3. Inside a tile, sets are ordered by size; only sizes that the threshold allows
   are compared (the size band).  Counting bits of hashed bitmaps bounds the
   overlap from above, and the sorted arrays of the pairs that remain are
   intersected exactly.  Sets already known to be connected are not compared.

Large tiles are split by size band and then into blocks that share the tile's
smallest document, which usually connects them.  Whatever stays apart from the
tile's main component is then compared block by block, two blocks to a task, so
splitting loses no link and no task holds more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventkeel.llm import words
from eventkeel.llm.components import connected_components
from eventkeel.llm.tables import materialise

WIDTH = 5
THRESHOLD_PERCENT = 80
ORDERS, KEYS, ORDERS_PER_KEY = 144, 48, 5
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 4096, 4_000_000
BANDS = 1 << 20  # numbers for the blocks of a size band

_random = np.random.Generator(np.random.PCG64(11))
_ORDERS = _random.integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHOICE = np.array([_random.permutation(ORDERS)[:ORDERS_PER_KEY] for _ in range(KEYS)])
_WEIGHTS = _random.integers(0, 2**63, (KEYS, ORDERS_PER_KEY), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _minima(codes: np.ndarray) -> np.ndarray:
    parts = [np.multiply.outer(codes[k:k + 4096], _ORDERS).min(axis=0) for k in range(0, len(codes), 4096)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: id, set size, two sums that identify the set, and the keys."""
    for batch in batches:
        sizes, sums, keys = [], [], []
        for _, data, offsets in words.chunks(batch.column(1)):
            for codes in words.shingle_sets(words.find(data, offsets, fold_case=True), WIDTH):
                sizes.append(len(codes))
                sums.append((codes.sum(dtype=np.uint64), words.mix(codes).sum(dtype=np.uint64)))
                if len(codes):
                    keys.append(words.mix((_minima(codes)[_CHOICE] * _WEIGHTS).sum(axis=1, dtype=np.uint64)))
        sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        lengths = np.where(np.array(sizes, np.int64) > 0, KEYS, 0)
        values = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
            ["id", "n_shingles", "sum_1", "sum_2", "keys"])


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common elements of two sorted arrays without repeats."""
    both = np.concatenate((a, b))
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def linked(common: int, size_a: int, size_b: int) -> bool:
    """Whether the intersection is at least the threshold's share of the union."""
    return 100 * common >= THRESHOLD_PERCENT * (size_a + size_b - common)


def link_sets(sets: list[np.ndarray], known: list[int] | None = None) -> list[tuple[int, int]]:
    """Links (pairs of positions) that connect all sets which links of any kind connect.

    Sets with equal numbers in ``known`` are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    if len(sets) == 2:
        a, b = sets
        return [(0, 1)] if 100 * sizes[0] >= THRESHOLD_PERCENT * sizes[1] and linked(overlap(a, b), *sizes) else []
    bits = 1 << max(8, int(2 * np.median(sizes)).bit_length())
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for k, i in enumerate(order):
        flags = np.zeros(bits, bool)
        flags[sets[i] & np.uint64(bits - 1)] = True
        maps[k] = np.packbits(flags).view(np.uint64)
    component = np.arange(len(sets)) if known is None else np.unique(known, return_inverse=True)[1][order]
    found = []
    for k in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, 100 * sizes[k] // THRESHOLD_PERCENT, "right"))
        others = np.arange(k + 1, last)
        others = others[component[others] != component[k]]
        if not len(others):
            continue
        only_here = np.bitwise_count(maps[k] & ~maps[others]).sum(axis=1, dtype=np.int64)
        only_there = np.bitwise_count(maps[others] & ~maps[k]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[k] - only_here, sizes[others] - only_there)
        need = 100 * most >= THRESHOLD_PERCENT * (sizes[k] + sizes[others] - most)
        for j in others[need]:
            if component[j] != component[k] and linked(overlap(sets[order[k]], sets[order[j]]), sizes[k], sizes[j]):
                component[component == component[j]] = component[k]
                found.append((int(order[k]), int(order[j])))
    return found


def _link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with equal (tile, block); rows arrive sorted by these."""
    tile, ids, known, sets = None, [], [], []

    def links() -> pa.RecordBatch:
        pairs = [(ids[i], ids[j]) for i, j in link_sets(sets, known)] if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        own = []
        for _, data, offsets in words.chunks(batch.column(4)):
            own += words.shingle_sets(words.find(data, offsets, fold_case=True), WIDTH)
        for at, block, doc, component, codes in zip(*(batch.column(k).to_pylist() for k in range(4)), own):
            if (at, block) != tile:
                yield links()
                tile, ids, known, sets = (at, block), [], [], []
            ids.append(doc)
            known.append(component)
            sets.append(codes)
    yield links()


def _links(texts: DataFrame, tiles: DataFrame) -> DataFrame:
    """Links within the rows of each (tile, block) of ``tiles`` (tile, block, id, component)."""
    # Tiles grow with the corpus: a merge join at every size, never a broadcast.
    rows = tiles.hint("merge").join(texts, "id").select("tile", "block", "id", "component", "text")
    rows = rows.repartition("tile", "block").sortWithinPartitions("tile", "block", "id")
    return rows.mapInArrow(_link_tiles, "a long, b long")


def _blocks(tiles: DataFrame) -> DataFrame:
    """Add ``block`` to ``tiles`` (tile, id, n_shingles): 0 in a small tile, else a positive number within the size band.

    Sets can only be linked within a band or with the next one.
    """
    need = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    large = tiles.groupBy("tile").agg(need.alias("need")).filter("need > 1").select("tile")
    band = F.floor(F.log(F.col("n_shingles")) / math.log(100 / THRESHOLD_PERCENT) + 1e-9) + 1
    inside = tiles.join(large, "tile").withColumn("band", band)
    parts = materialise(inside.groupBy("tile", "band").agg(need.alias("parts")), "parts")
    number = F.col("band") * BANDS + F.pmod(F.xxhash64("id"), F.col("parts"))
    numbered = inside.join(parts, ["tile", "band"]).select("tile", "id", "n_shingles", number.alias("block"))
    return tiles.join(large, "tile", "left_anti").withColumn("block", F.lit(0).cast("long")).unionByName(numbered)


def _between_blocks(split: DataFrame) -> DataFrame:
    """Pairs of blocks with a document apart from its tile's main component, as new blocks of at most two old ones.

    ``split`` holds tile, block, id and component of the large tiles.
    """
    main = (split.groupBy("tile", "component").count()
            .groupBy("tile").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    split = materialise(split.join(main, "tile").withColumn("apart", F.col("component") != F.col("main")).drop("main"), "split")
    blocks = materialise(split.groupBy("tile", "block").agg(F.max("apart").alias("apart")), "block-list")
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(b, (F.col("a.tile") == F.col("b.tile")) & (F.col("a.block") < F.col("b.block"))).filter(
        (F.floor(F.col("b.block") / BANDS) - F.floor(F.col("a.block") / BANDS) <= 1) & (F.col("a.apart") | F.col("b.apart")))
    pair = F.shiftleft(F.col("a.block"), 32) + F.col("b.block")
    # From each block all documents, or only those apart if the other block has none such.
    sides = pairs.select(F.col("a.tile").alias("tile"), pair.alias("pair"), F.inline(F.array(
        F.struct(F.col("a.block").alias("block"), F.col("b.apart").alias("all")), F.struct(F.col("b.block").alias("block"), F.col("a.apart").alias("all")))))
    return split.join(sides, ["tile", "block"]).filter(F.col("all") | F.col("apart")).select("tile", F.col("pair").alias("block"), "id", "component")


def components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that links of at least 80 % n-gram similarity connect.

    Words are lower-cased (A-Z); a document's set holds its distinct five-word
    runs, or its whole sequence if it has fewer words.  Returns, per row of
    ``docs``, the id, ``n_shingles`` and ``component_id``, the smallest id it
    reaches.  Null, empty and blank texts have no n-grams and stay alone, and so
    does a row without an id.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialise(texts.mapInArrow(
        _describe, "id long, n_shingles long, sum_1 long, sum_2 long, keys array<long>"), "sets")
    filled = sets.filter("n_shingles > 0 and id is not null")
    same = ["n_shingles", "sum_1", "sum_2"]
    # Written first, so that the join below can split a set that very many documents have.
    leaders = materialise(filled.groupBy(*same).agg(F.min("id").alias("leader")), "leaders")
    members = materialise(filled.select("id", *same).join(leaders, same).select("id", "leader", "n_shingles"), "members")
    leading = members.filter("id = leader").select("id", "n_shingles").distinct()

    postings = (filled.join(leading.select("id"), "id", "left_semi")
                .select("id", F.explode("keys").alias("key")))
    shared = (postings.groupBy("key").agg(F.min("id").alias("tile"), F.max("id").alias("last"))
              .filter("tile <> last").select("key", "tile"))
    tiles = materialise(postings.join(shared, "key").select("tile", "id").distinct().join(leading, "id"), "tiles")
    tiles = materialise(_blocks(tiles), "blocks")
    # The smallest document of a tile is in all its blocks.
    smallest = tiles.filter("block > 0").select("tile", "block").distinct().withColumn("id", F.col("tile"))
    first = tiles.select("tile", "block", "id").union(smallest).distinct().withColumn("component", F.col("id"))
    links = materialise(_links(texts, first), "links")
    labels = connected_components(links)

    split = tiles.filter("block > 0")
    if not split.isEmpty():
        split = split.join(labels, F.col("id") == F.col("node"), "left").select("tile", "block", "id", F.coalesce("component", "id").alias("component"))
        labels = connected_components(links.union(_links(texts, _between_blocks(split))))

    grouped = (members.join(labels, F.col("leader") == F.col("node"), "left")
               .select("id", F.coalesce("component", "leader").alias("component_id")).distinct())
    return (sets.select("id", "n_shingles").join(grouped, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def one_per_component(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of every component, all columns unchanged.

    A document without an id comes after those with one, and of equal ones without an id one stays.
    """
    beyond = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), beyond))
    kept = components(keyed, "_key").filter("_key = component_id").select("_key").distinct()
    keyed = keyed.join(kept, "_key", "left_semi")
    without_id = keyed.filter("doc_id is null").dropDuplicates(["_key"])
    return keyed.filter("doc_id is not null").unionByName(without_id).select(*docs.columns)


def near_duplicates(spark, folder: str) -> DataFrame:
    """Components of near-duplicate documents of the ``documents`` table."""
    from eventkeel.llm.tables import read

    return components(read(spark, folder, "documents"))
