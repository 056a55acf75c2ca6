"""How the vocabulary of every source differs from the other sources and the whole of its language.

Terms are counted in numpy, without an object per term.  A term of up to 16
bytes is packed into one or two 64-bit words, which are radix-sorted 16 bits at
a time; equal terms then lie in runs whose lengths are the counts.  Longer terms
go to one bucket per length, sorted by their bytes.  Rows are put in order of
language and source first and every sort is stable, so the runs also tell
sources and documents apart.

What a slice of documents has counted is shuffled once, by language and term.
All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventkeel.llm import words
from eventkeel.llm.tables import materialise, read

LEAST_DOCUMENTS = 30  # a language keeps the terms that as many of its documents have
ADDED = 5  # added to every count, so that a term is never impossible
SHARES = 1_000_000_000
TOP_TERMS = 50
SLICE_BYTES = 16 << 20

# Terms consist of the letters A-Z and a-z and of all characters beyond ASCII.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_LEADING = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)  # mask of the first n bytes


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given ranges one after the other, and where each begins."""
    offsets = np.concatenate(([0], np.cumsum(length)))
    return data[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])], offsets


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by 64-bit ``keys``, the last one first in importance."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16-bit numbers
    return order


def _buckets(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per bucket: its terms in order, and whether each differs from the one before."""
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)

    def packed(terms: np.ndarray, skipped: int) -> np.ndarray:
        word = eight[start[terms] + skipped].view(">u8")[:, 0].astype(np.uint64)
        return word & _LEADING[np.minimum(length[terms] - skipped, 8)]

    for size in (1, 2):
        terms = np.flatnonzero((length > 8 * (size - 1)) & (length <= 8 * size))
        if len(terms):
            keys = [packed(terms, 8 * k) for k in reversed(range(size))]
            order = _radix_order(keys)
            differs = np.ones(len(terms), bool)
            differs[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
            yield terms[order], differs
    long = np.flatnonzero(length > 16)
    long = long[np.argsort(length[long], kind="stable")]
    for terms in np.split(long, np.flatnonzero(np.diff(length[long])) + 1):
        if len(terms):
            texts = _gather(data, start[terms], length[terms])[0].view(f"S{length[terms[0]]}")
            order = np.argsort(texts, kind="stable")
            differs = np.ones(len(terms), bool)
            differs[1:] = texts[order[1:]] != texts[order[:-1]]
            yield terms[order], differs


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(group, term, occurrences, documents) of the terms of some rows, which are in order of ``group``."""
    start, end = words.runs(_IN_TERM[data], offsets)
    row = np.searchsorted(offsets, start, "right") - 1
    data = _FOLDED[data]
    for terms, differs in _buckets(data, start, end - start):
        own, at = group[row[terms]], row[terms]
        differs[1:] |= own[1:] != own[:-1]
        run = np.flatnonzero(differs)
        differs[1:] |= at[1:] != at[:-1]
        first = terms[run]
        text, places = _gather(data, start[first], end[first] - start[first])
        text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(text))
        yield own[run], text, np.diff(run, append=len(terms)), np.add.reduceat(differs, run, dtype=np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        batch = batch.take(pc.sort_indices(batch, [("lang", "ascending"), ("source", "ascending")]))
        lang, source = batch.column("lang"), batch.column("source")
        changes = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(source[1:], source[:-1]))
        group = np.concatenate(([0], np.cumsum(changes.to_numpy(zero_copy_only=False))))
        leader = np.searchsorted(group, np.arange(group[-1] + 1))
        for first, data, offsets in words.chunks(batch.column("text"), SLICE_BYTES):
            for own, term, n, documents in count_terms(data, offsets, group[first:first + len(offsets) - 1]):
                rows = pa.array(leader[own])
                yield pa.RecordBatch.from_arrays([lang.take(rows), source.take(rows), term.cast(pa.string()), pa.array(n),
                                                  pa.array(documents)], ["lang", "source", "term", "n", "documents"])


def _share(n: Column, total: Column, kept: Column) -> Column:
    """Share of a term with ``n`` occurrences among ``total``, where the language keeps ``kept`` terms."""
    over = ((n + ADDED).cast("decimal(19,0)") * F.lit(SHARES).cast("decimal(10,0)"))
    return F.lit(1) + F.call_function("div", over, (total + ADDED * kept).cast("decimal(19,0)"))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, for every two of its sources, the sum of differences between their shares."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        for code, name in enumerate(lang.dictionary.to_pylist()):
            own = batch.column(1).filter(pc.equal(lang.indices, code))
            shares = own.flatten().to_numpy().reshape(len(own), -1)
            total = sums.setdefault(name, np.zeros((shares.shape[1],) * 2, np.int64))
            for k in range(len(total)):
                total[k] += np.abs(shares - shares[:, k, None]).sum(axis=0)
    for name, total in sums.items():
        a, b = np.indices(total.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array([name] * total.size), pa.array(a), pa.array(b), pa.array(total.ravel())],
                                         ["lang", "a", "b", "value"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the term shares of every (lang, source) of ``docs`` (text, lang, source).

    A term's share in a source is 1 + floor(10**9 * (n + 5) / (N + 5 * V)), with n
    its occurrences there, N those of all V terms that the language keeps.
    Returns lang, source, part, item, value and rank:

    * part ``pair``: every other source of the language with the sum of
      differences between both sources' shares, the most different first;
    * part ``term``: up to ``top_terms`` terms that the source has and that are more
      frequent there than in the whole language, by that difference.

    Null texts, languages and sources count as empty; a source without terms is
    compared like any other, and a language that keeps no term has differences of
    0.  A repeated row is another document.  Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = docs.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    terms = materialise(
        counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents"),
                                     F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
        .filter(F.col("documents") >= least_documents).drop("documents"), "terms")

    in_source = terms.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total"))
    groups = materialise(docs.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left")
                         .join(kept, "lang", "left").fillna(0, ["total", "kept", "lang_total"]), "groups")
    # One row per language; how it is joined is left to Spark, which knows the written table's size.
    langs = materialise(groups.groupBy("lang", "kept").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources")), "langs")

    shares = F.transform("sources", lambda s: _share(
        F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("kept")))
    sums = (terms.join(langs, "lang").select("lang", shares.alias("shares")).mapInArrow(_add_up, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("a", "own"))
             .select("lang", "a", "own", F.posexplode("sources").alias("b", "other")).filter("a <> b")
             .join(sums, ["lang", "a", "b"], "left")
             .select("lang", F.col("own.source").alias("source"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))

    more = (_share(F.col("n"), F.col("total"), F.col("kept")) - _share(F.col("in_lang"), F.col("lang_total"), F.col("kept")))
    frequent = (terms.select("lang", F.col("term").alias("item"), "in_lang", F.explode("by_source").alias("source", "n"))
                .join(groups, ["lang", "source"]).select("lang", "source", "item", more.alias("value")).filter("value > 0"))
    return _ranked(pairs, "pair").unionByName(_ranked(frequent, "term").filter(F.col("rank") <= top_terms))


def diverging_sources(spark, folder: str) -> DataFrame:
    """Divergence of the sources of the ``documents`` table."""
    return divergence(read(spark, folder, "documents"))
