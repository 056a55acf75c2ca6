"""Find and remove documents that contain passages of a benchmark.

Only places that share at least one five-word run with an item can be similar to
it, so these places alone are looked at: a window of the item's size is laid
there.  A 64-bit SimHash of each window is compared with the fingerprint of the
item that led there through an index of bit blocks: with one block more than
differing bits are allowed, two fingerprints within the radius agree in at least
one block, so none is missed.  Candidates are then compared exactly by weighted
similarity.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventkeel.llm.tables import materialise, read

WIDTH = 5
SIMILARITY = 0.8
RADIUS = 23  # bits that may differ; at the similarity above, about 10 do, with a deviation of 3
BROADCAST_RUNS = 1_000_000  # runs of items sent to every task at once; more take another pass over the documents


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _codes(words: str, width: int) -> Column:
    """Hash of every run of ``width`` words; none if there are fewer."""
    return F.slice(F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, width)))),
                   1, F.greatest(F.size(words) - (width - 1), F.lit(0)))


def _fingerprint(codes: str) -> Column:
    """SimHash: each bit is what most of the codes have there."""
    votes = lambda bit: F.aggregate(codes, F.lit(0), lambda sum_, code: sum_ + F.getbit(code, bit).cast("int") * 2 - 1)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda found, bit: F.when(
        votes(bit) > 0, found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(found))


def _blocks(fingerprint: str) -> Column:
    """(number, bits) of the RADIUS + 1 blocks of a fingerprint."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.explode(F.array(*(F.struct(F.lit(k).alias("number"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("bits")) for k, (a, b) in enumerate(zip(edges, edges[1:])))))


def _codes_by_width(widths: list[int]) -> Column:
    """For each of ``widths``, the hashes of the runs of so many of the column ``words``."""
    return F.array(*(_codes("words", width) for width in widths))


def _windows(docs: DataFrame, items: DataFrame, widths: list[int], key: str) -> DataFrame:
    """Where items may lie in documents: the key, and windows of item_id, kind (place in ``widths``), start, length, size."""
    places = materialise(items.select("item_id", "kind", F.size("codes").alias("size"), F.posexplode("codes").alias("place", "code")), "places")
    parts = places.count() // BROADCAST_RUNS + 1
    runs = (docs.select(key, _words(F.col("text")).alias("words")).select(key, F.posexplode_outer(_codes_by_width(widths)).alias("kind", "codes"))
            .select(key, "kind", F.posexplode_outer("codes").alias("at", "code")))
    found = None
    for part in range(parts):
        own = places.filter(F.pmod(F.xxhash64("code", "item_id"), F.lit(parts)) == part)
        matches = runs.join(F.broadcast(own), ["kind", "code"])  # about BROADCAST_RUNS rows
        found = matches if found is None else found.union(matches)
    begin = F.col("at") - F.col("place")
    window = F.struct("item_id", "kind", F.greatest(begin, F.lit(0)).alias("start"), (F.col("size") + F.least(begin, F.lit(0))).alias("length"), "size")
    return materialise(found.select(key, window.alias("window")).distinct().groupBy(key).agg(F.collect_list("window").alias("windows")), "windows")


def _matches(docs: DataFrame, items: DataFrame, widths: list[int], key: str) -> DataFrame:
    """Matches of ``items`` (item_id, kind, codes, weighted) in documents."""
    # Documents are joined with their windows alike at every size, so by merging.
    texts = docs.select(key, "text").join(_windows(docs, items, widths, key).hint("merge"), key)
    texts = texts.select(key, "windows", _words(F.col("text")).alias("words")).select(key, "windows", _codes_by_width(widths).alias("all"))
    windows = texts.select(key, F.explode_outer("windows").alias("window"), "all").select(
        key, "window.item_id", "window.start", "window.size", F.slice(F.get("all", F.col("window.kind")), F.col("window.start") + 1, F.col("window.length")).alias("codes"))
    windows = materialise(windows.withColumn("print", _fingerprint("codes")), "fingerprints")

    index = items.select("item_id", _fingerprint("codes").alias("item_print"))
    candidates = (windows.select(key, "item_id", "start", "print", _blocks("print").alias("block"))
                  .join(index.select("item_id", "item_print", _blocks("item_print").alias("block")), ["item_id", "block"])
                  .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(key, "item_id", "start").distinct())
    total = lambda pairs: F.aggregate(pairs, F.lit(0.0), lambda sum_, pair: sum_ + pair["weight"])
    distinct = windows.select(key, "item_id", "start", "size", F.array_distinct("codes").alias("codes")).distinct()
    pairs = (candidates.join(distinct, [key, "item_id", "start"]).join(items.select("item_id", "kind", "weighted"), "item_id")
             .withColumn("common", F.filter("weighted", lambda pair: F.array_contains("codes", pair["code"]))))
    # A run that the item lacks weighs as much as the item's own do on average.
    common, extra = F.size("common"), F.size("codes") - F.size("common")
    weighted = total(F.col("common")) / (total(F.col("weighted")) * (1 + extra / F.size("weighted")))
    plain = common / (F.size("weighted") + extra)
    width = F.get(F.array(*map(F.lit, widths)), F.col("kind"))
    return (pairs.withColumn("similarity", F.greatest(weighted, plain)).filter(F.col("similarity") >= SIMILARITY)
            .select(key, "item_id", F.col("start").cast("long"), (F.col("size") + width - 1).cast("long").alias("n_words"), "similarity"))


def _weighted(items: DataFrame) -> DataFrame:
    """Add ``weighted`` to ``items`` (item_id, codes): its distinct codes, each with 1 / the number of items that have it."""
    codes = items.select("item_id", F.explode(F.array_distinct("codes")).alias("code"))
    weights = codes.groupBy("code").agg((1 / F.count("*")).alias("weight"))
    return items.join(codes.join(weights, "code").groupBy("item_id").agg(
        F.collect_list(F.struct("code", "weight")).alias("weighted")), "item_id")


def overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Benchmark items that documents contain: the key column, item_id, start, n_words, similarity.

    ``docs`` needs the key and text, ``benchmark`` item_id and text.  One row per
    key and item, for the most similar place (the first of equals); ``start``
    counts the words before it.  A run that several items share weighs less, but
    a place whose plain similarity suffices always counts.  Items with fewer than
    five words are compared as one run; null and blank texts and rows without a
    key match nothing.  Repeated rows count once.
    """
    items = (benchmark.filter("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
             .select("item_id", _words(F.col("text")).alias("words")).filter(F.size("words") > 0)
             .withColumn("width", F.least(F.size("words"), F.lit(WIDTH))))
    codes = F.coalesce(*(F.when(F.col("width") == n, _codes("words", n)) for n in range(1, WIDTH + 1)))
    items = materialise(_weighted(items.select("item_id", "width", codes.alias("codes"))), "items")
    widths = [r.width for r in items.select("width").distinct().orderBy("width").collect()]
    docs = docs.filter(F.col(key).isNotNull())
    if not widths:
        kinds = {field.name: field.dataType.simpleString() for field in docs.schema}
        return docs.sparkSession.createDataFrame([], f"{key} {kinds[key]}, item_id long, start long, n_words long, similarity double")
    items = items.withColumn("kind", F.array_position(F.array(*map(F.lit, widths)), F.col("width")).cast("int") - 1)
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start")))
    return _matches(docs, items, widths, key).groupBy(key, "item_id").agg(best.alias("best")).select(key, "item_id", "best.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, whatever their ids; all columns stay."""
    keyed = docs.withColumn("_digest", F.sha2("text", 256))
    leaking = materialise(overlaps(keyed.select("_digest", "text"), benchmark, "_digest").select("_digest").distinct(), "leaking")
    return keyed.join(leaking, "_digest", "left_anti").select(*docs.columns)


def benchmark_overlaps(spark, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
