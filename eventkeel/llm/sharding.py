"""Move documents from their present shards into new ones with as few bytes moved as possible.

The bytes in the old shards and the capacities of the new ones form a small
transport network; a minimum-cost flow says how many bytes go from where to
where.  Staying costs nothing, so the fewest bytes move.  Each transfer is a
block: a run of rows that follow one another in the files of the old shard.  The
plan is a short table of row ranges per file.  Texts are shuffled once, on their
way into the new files; files that give no rows away are left where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from eventkeel import session
from eventkeel.llm.tables import materialise, read

SHARDS = 16
MOST_OLD_SHARDS = 256
FILE_BYTES = 64 << 20
ROWS_PER_STEP = 100_000


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[float]]) -> dict[tuple[int, int], int]:
    """Units sent from each source to each sink so that all supply arrives at the least total cost.

    Repeats the cheapest path through the remaining network (Bellman-Ford, since
    undoing an earlier transfer has a negative cost).
    """
    if sum(supply) > sum(capacity):
        raise ValueError("the new shards can't hold all rows")
    left, room = list(supply), list(capacity)
    flow: dict[tuple[int, int], int] = {}
    while any(left):
        to_source = [0.0 if n else float("inf") for n in left]
        to_sink = [float("inf")] * len(room)
        from_source, from_sink = [-1] * len(room), [-1] * len(left)
        changed = True
        while changed:
            changed = False
            for i, base in enumerate(to_source):
                for j in range(len(room)) if base < float("inf") else ():
                    if base + cost[i][j] < to_sink[j] - 1e-9:
                        to_sink[j], from_source[j], changed = base + cost[i][j], i, True
            for (i, j), units in flow.items():
                if units and to_sink[j] - cost[i][j] < to_source[i] - 1e-9:
                    to_source[i], from_sink[i], changed = to_sink[j] - cost[i][j], j, True
        sink = min((j for j in range(len(room)) if room[j]), key=lambda j: to_sink[j])
        path, j = [], sink
        while True:
            i = from_source[j]
            path.append((i, j, 1))
            if from_sink[i] < 0:
                break
            j = from_sink[i]
            path.append((i, j, -1))
        units = min([left[i], room[sink], *(flow[a, b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] = flow.get((a, b), 0) + way * units
        left[i] -= units
        room[sink] -= units
    return {pair: units for pair, units in flow.items() if units}


def _size() -> Column:
    """Bytes of a document in its shard."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _file() -> Column:
    return F.col("_metadata.file_path")


def present_rows(docs: DataFrame) -> DataFrame:
    """File, row and size of every document of a table of files, and its old shard: the number of its file.

    With more than ``MOST_OLD_SHARDS`` files, neighbouring ones make up one old shard.
    """
    rows = materialise(docs.select(_file().alias("file"), F.col("_metadata.row_index").alias("row"), _size().alias("size")), "sizes")
    files = rows.select("file").distinct()
    number = F.row_number().over(Window.orderBy("file")) - 1
    step = max(1.0, files.count() / MOST_OLD_SHARDS)
    return rows.join(files.select("file", F.floor(number / step).cast("int").alias("old_shard")), "file")


def _ranges(rows: DataFrame, supply: list[int], room: list[int]) -> DataFrame:
    """Cut the rows of every old shard into the runs that the cheapest flow asks for.

    Returns one row per file and new shard: file, old_shard, shard, first, last, size.
    """
    cost = [[float(i != j) for j in range(len(room))] for i in range(len(supply))]
    runs, start = [], [0] * len(supply)
    for (i, j), size in sorted(cheapest_flow(supply, room, cost).items()):
        runs.append((i, start[i], start[i] + size, j))
        start[i] += size
    runs = rows.sparkSession.createDataFrame(runs, "old_shard int, begin long, stop long, shard int")
    # The bytes before each row are summed up in steps, so that no task holds all rows of a shard.
    rows = rows.withColumn("step", F.floor(F.col("row") / ROWS_PER_STEP))
    earlier = (Window.unboundedPreceding, -1)
    before = F.sum("bytes").over(Window.partitionBy("old_shard").orderBy("file", "step").rowsBetween(*earlier))
    steps = (rows.groupBy("old_shard", "file", "step").agg(F.sum("size").alias("bytes"))
             .select("file", "step", F.coalesce(before, F.lit(0)).alias("before")))
    own = F.sum("size").over(Window.partitionBy("file", "step").orderBy("row").rowsBetween(*earlier))
    places = rows.withColumn("own", F.coalesce(own, F.lit(0))).join(steps, ["file", "step"])
    middle = F.col("before") + F.col("own") + F.floor(F.col("size") / 2)
    return (places.withColumn("middle", middle).join(F.broadcast(runs), "old_shard")  # at most MOST_OLD_SHARDS + shards runs
            .filter((F.col("middle") >= F.col("begin")) & (F.col("middle") < F.col("stop")))
            .groupBy("file", "old_shard", "shard").agg(F.min("row").alias("first"), F.max("row").alias("last"), F.sum("size").alias("size")))


def plan(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Divide ``rows`` (file, row, size, old_shard) into ``shards`` shards of nearly equal bytes.

    Returns ranges of rows: file, old_shard, is_large, least_large, first, last,
    shard, size.  A range holds the file's rows from ``first`` to ``last`` whose size
    is at least ``least_large`` if it ``is_large``, and smaller otherwise.  An old
    shard with the number of a new one is its predecessor.  Large rows go first;
    small ones, at least a tenth of all bytes, then even out what large rows left
    uneven.
    """
    magnitude = F.floor(F.log2("size")).cast("int")
    groups = rows.groupBy("old_shard", magnitude.alias("magnitude")).agg(F.sum("size").alias("size")).collect()
    schema = "file string, old_shard int, is_large boolean, least_large long, first long, last long, shard int, size long"
    if not groups:
        return rows.sparkSession.createDataFrame([], schema)
    total = sum(g.size for g in groups)
    limit = next(m for m in range(64) if 10 * sum(g.size for g in groups if g.magnitude < m) >= total)
    least_large = F.lit(1 << limit).cast("long")
    old = range(max(shards, 1 + max(g.old_shard for g in groups)))
    large, small = ([sum(g.size for g in groups if g.old_shard == i and (g.magnitude >= limit) == is_large) for i in old]
                    for is_large in (True, False))

    # Every shard keeps room for its own small rows and for an even part of those that have to move.
    even = -(-total // shards)
    staying = [min(n, even * n // max(1, n + large[j])) for j, n in enumerate(small[:shards])]
    moving = (sum(small) - sum(staying)) // shards
    room = [max(0, even - own - moving) for own in staying]
    room[room.index(max(room))] += max(0, sum(large) - sum(room))
    first = materialise(_ranges(rows.filter(F.col("size") >= least_large), large, room), "large")
    taken = {r.shard: r.size for r in first.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    room = [max(0, even - taken.get(j, 0)) for j in range(shards)]
    room[room.index(max(room))] += max(0, sum(small) - sum(room))
    second = _ranges(rows.filter(F.col("size") < least_large), small, room)
    ranges = first.withColumn("is_large", F.lit(True)).union(second.withColumn("is_large", F.lit(False)))
    return materialise(ranges.withColumn("least_large", least_large).select(*[field.split()[0] for field in schema.split(", ")]), "ranges")


def moving_files(ranges: DataFrame) -> DataFrame:
    """Files with a row that has to leave its shard."""
    return ranges.filter("shard <> old_shard").select("file").distinct()


def rewrite(docs: DataFrame, ranges: DataFrame, target: str) -> None:
    """Write the rows of all files that give rows away into new files, in folders _shard=N of ``target``."""
    own = ranges.join(moving_files(ranges), "file", "left_semi")
    files = {r.shard: -(-r.size // FILE_BYTES) for r in own.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    if not files:
        return
    number = F.create_map(*[F.lit(x) for pair in files.items() for x in pair])[F.col("_range.shard")]
    # The table's own columns stay in a struct until they are written, apart from those of the plan.
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), _size().alias("_size"), _file().alias("_file"), F.col("_metadata.row_index").alias("_row"))
    place = ((F.col("_file") == F.col("_range.file")) & F.col("_row").between(F.col("_range.first"), F.col("_range.last"))
             & ((F.col("_size") >= F.col("_range.least_large")) == F.col("_range.is_large")))
    (rows.join(own.select(F.struct("*").alias("_range")), place)
     .repartition(F.col("_range.shard"), F.pmod(F.xxhash64("_file", "_row"), number))
     .select("_doc.*", F.col("_range.shard").alias("_shard")).write.partitionBy("_shard").parquet(target))


def read_back(docs: DataFrame, ranges: DataFrame, target: str) -> DataFrame:
    """Documents as they lie after ``rewrite``: doc_id, size, text_crc32, shard, slot.

    Sizes and checksums come from the texts in the new files, and in the old ones
    that were left where they are.  ``slot`` numbers the rows of a shard file by file.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    columns = [F.col("doc_id").cast("long").alias("doc_id"), _size().alias("size"), checksum, _file().alias("file"), F.col("_metadata.row_index").alias("row")]
    moving = moving_files(ranges)
    kept = ranges.join(moving, "file", "left_anti").select("file", F.col("shard")).distinct()
    found = docs.select(*columns).join(kept, "file")
    if not moving.isEmpty():
        schema = StructType([*docs.schema.fields, StructField("_shard", IntegerType())])
        new = docs.sparkSession.read.schema(schema).parquet(target)
        found = found.unionByName(new.select(*columns, F.col("_shard").alias("shard")))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = found.groupBy("shard", "file").agg(F.count("*").alias("n")).select("file", F.coalesce(earlier, F.lit(0)).alias("before"))
    return found.join(files, "file").select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("row")).alias("slot"))


def sharded_documents(spark, folder: str) -> DataFrame:
    """Move the ``documents`` table, sharded as its files are now, into sixteen even shards and read these back."""
    docs = read(spark, folder, "documents")
    ranges = plan(present_rows(docs))
    target = session.workspace(spark, "shards") + "/table"
    rewrite(docs, ranges, target)
    return read_back(docs, ranges, target).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                                  F.lit(None).cast("int").alias("grown_shard"))
