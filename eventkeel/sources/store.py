"""The event store: Parquet tables that the ingestion appends to batch by batch.

Tables under one root folder, each partitioned by what is named::

    records/         table, month       clicks, views, purchases, quarantine and skipped records
    rollup_hourly/   month              clicks per hour and product, added by each batch
    rollup_revenue/                     revenue per product and currency, added by each batch
    exact_hourly/    month              the same over distinct events, as changes made by each batch
    exact_revenue/
    exact_types/     month              distinct events per hour and type, likewise
    offsets/         span               bitmaps of the offsets that a batch consumed
    batch_log/                          one row per batch, written last
    merges/                             one row per merge of small batches

Every table is also partitioned by ``writer_id`` and ``batch_id`` and written with
dynamic partition overwrite, so a batch that runs again replaces its own output
and nothing else.  ``writer_id`` names one stream checkpoint: batch ids restart
at 0 with a new checkpoint, so a new checkpoint needs a new writer id.

A merge reads finished batches and writes them as a batch of the writer
``merged``; its row in ``merges`` says up to which batch of every writer readers
take that instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel import schemas
from eventkeel.operators import dedup, rollups
from eventkeel.streaming import consumed

MERGED = "merged"
EVENT_TABLES = {"click": "clicks", "view": "views", "purchase": "purchases"}

_STORED = [field for field in schemas.STORED_RECORD.fields if field.name != "month"]
_RECORD = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in _STORED) + ", raw string, reason string, key string"
_BATCH = "writer_id string, batch_id long"
# Columns of every table; those that partition it come last.
TABLES = {
    "records": f"{_RECORD}, table string, month int, {_BATCH}",
    "rollup_hourly": f"hour timestamp, product_id string, clicks long, month int, {_BATCH}",
    "rollup_revenue": f"product_id string, currency string, revenue_cents decimal(38,0), {_BATCH}",
    "exact_hourly": f"hour timestamp, product_id string, clicks long, month int, {_BATCH}",
    "exact_revenue": f"product_id string, currency string, revenue_cents decimal(38,0), purchases long, {_BATCH}",
    "exact_types": f"hour timestamp, event_type string, events long, month int, {_BATCH}",
    "offsets": f"topic string, partition int, bucket long, bits binary, span long, {_BATCH}",
    "batch_log": ("logged_at timestamp, consumed map<string,long>, stored map<string,long>, quarantined map<string,long>, "
                  f"skipped map<string,long>, bad_payloads long, rows_written map<string,long>, write_seconds double, {_BATCH}"),
    "merges": f"table string, month int, through map<string,long>, {_BATCH}",
}
PARTITIONS = {"records": ["table", "month"], "rollup_hourly": ["month"], "exact_hourly": ["month"], "exact_types": ["month"], "offsets": ["span"]}


class EventStore:
    """Reader and writer of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ------------------------------------------------------------ batches

    def write(self, rows: DataFrame, table: str, writer_id: str, batch_id: int, order: tuple[str, ...] = (),
              observe: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Write one batch's rows of a table; see :meth:`put`."""
        self.put(rows.withColumns({"writer_id": F.lit(writer_id), "batch_id": F.lit(batch_id).cast("long")}), table, order, observe)

    def put(self, rows: DataFrame, table: str, order: tuple[str, ...] = (),
            observe: Callable[[DataFrame], DataFrame] = lambda rows: rows, gathered: bool = False) -> None:
        """Write rows that name their batch, sorted by ``order`` in files of a sensible size.

        ``observe`` may attach metrics; they are taken in the tasks that write, which count once.
        Rows read from a table of a store are ``gathered`` as its files are, and need no shuffle.
        """
        columns = [field.split()[0] for field in TABLES[table].split(", ")]
        parts = PARTITIONS.get(table, []) + ["writer_id", "batch_id"]
        # Adaptive execution splits large partitions and merges small ones, without sampling the rows first.
        rows = rows.select(columns) if gathered else rows.select(columns).hint("rebalance", *parts)
        # Ids are most of a row: zstd halves them, and a Bloom filter takes the size that its file needs, not always 1 MB.
        (observe(rows.sortWithinPartitions(*parts, *order)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").option("parquet.bloom.filter.enabled#event_id", "true")
         .option("parquet.bloom.filter.adaptive.enabled", "true").partitionBy(*parts).parquet(self.path(table)))

    def read(self, table: str) -> DataFrame:
        """All rows of a table, whichever batch or merge wrote them; none before the first batch."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.path(table))
        if not folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder):
            # The limit tells Spark that there are no rows, so that a join with them shuffles nothing.
            return self.spark.createDataFrame([], TABLES[table]).limit(0)
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    # ------------------------------------------------------------ what readers see

    def _merges(self, table: str) -> list:
        """The newest merge of each month of a table (month 0: of the whole table): a short list."""
        return (self.read("merges").where(F.col("table") == table).groupBy("month")
                .agg(F.max("batch_id").alias("merge"), F.max_by("through", "batch_id").alias("through")).collect())

    def current(self, table: str) -> DataFrame:
        """Rows of a table with merged batches in place of those they cover.

        The condition names partition columns only, so other files are not read.
        """
        merged = F.col("writer_id") == MERGED
        seen: Column = ~merged
        for row in self._merges(table):
            covered = F.create_map(*[F.lit(x) for pair in row.through.items() for x in pair])
            newest = (merged & (F.col("batch_id") == row.merge)) | (
                ~merged & (F.col("batch_id") > F.coalesce(F.try_element_at(covered, F.col("writer_id")), F.lit(-1))))
            seen = newest if row.month == 0 else F.when(F.col("month") == row.month, newest).otherwise(seen)
        return self.read(table).where(seen)

    def events(self) -> DataFrame:
        """Stored events of all three tables, for reads that remove copies themselves."""
        return self.current("records").where(F.col("table").isin(*EVENT_TABLES.values())).select(*schemas.STORED_COLUMNS)

    def stored_rows(self) -> DataFrame:
        """Every event row the ingestion stored, copies included, whether merged since or not."""
        return (self.read("records").where(F.col("table").isin(*EVENT_TABLES.values()) & (F.col("writer_id") != MERGED))
                .select(*schemas.STORED_COLUMNS))

    def quarantine(self) -> DataFrame:
        return self.read("records").where("table = 'quarantine'").select(*schemas.QUARANTINE.fieldNames(), "key")

    def batch_log(self) -> DataFrame:
        return self.read("batch_log")

    def hourly_partials(self) -> DataFrame:
        """Clicks per hour and product, still to be summed over the rows of a key."""
        return self.current("rollup_hourly").drop("writer_id", "batch_id")

    def revenue_partials(self) -> DataFrame:
        """Revenue per product and currency, still to be summed over the rows of a key."""
        return self.current("rollup_revenue").drop("writer_id", "batch_id")

    def exact_hourly(self) -> DataFrame:
        """Clicks of distinct events per hour and product."""
        return rollups.merge_hourly(self.current("exact_hourly")).where("clicks > 0")

    def exact_revenue(self) -> DataFrame:
        """Revenue of distinct events per product and currency."""
        return rollups.merge_exact_revenue(self.current("exact_revenue")).where("purchases > 0").drop("purchases")

    def exact_types(self) -> DataFrame:
        """Distinct events per hour and type."""
        return (self.current("exact_types").groupBy("hour", "event_type", "month").agg(F.sum("events").alias("events"))
                .where("events > 0"))

    def bucketed_events(self, name: str, buckets: int) -> DataFrame:
        """Save what :meth:`events` gives as the catalog table ``name``, bucketed by event_id, and return that table.

        Copies of an event lie in one bucket, so deduplication needs no shuffle, for
        as many queries as read the table.  A bucket is read by one task: take about
        as many as the events have times 128 MB.
        """
        (self.events().repartition(buckets, "event_id").sortWithinPartitions("month", "event_id")
         .write.mode("overwrite").partitionBy("month").bucketBy(buckets, "event_id").saveAsTable(name))
        return self.spark.table(name).select(*schemas.STORED_COLUMNS)

    # ------------------------------------------------------------ merges

    def _merge(self, table: str, merge: Callable[[DataFrame], DataFrame], month: int = 0, order: tuple[str, ...] = ()) -> None:
        """Write what ``merge`` makes of the finished batches of a table, for readers to take instead.

        A batch is finished once it is in the log.  The row in ``merges`` is
        written last: until then readers see the batches as before.  These stay
        until an operator removes them.
        """
        through = {r.writer_id: r.batch_id for r in self.batch_log().groupBy("writer_id").agg(F.max("batch_id").alias("batch_id")).collect()}
        finished = F.lit(False)
        for writer, last in through.items():
            finished = finished | ((F.col("writer_id") == writer) & (F.col("batch_id") <= last))
        rows = self.current(table).where((F.col("writer_id") == MERGED) | finished)
        number = 1 + (self.read("merges").agg(F.max("batch_id")).first()[0] or 0)
        self.write(merge(rows if month == 0 else rows.where(F.col("month") == month)), table, MERGED, number, order)
        self.write(self.spark.createDataFrame([(table, month, through)], "table string, month int, through map<string,long>"),
                   "merges", MERGED, number)

    def compact_month(self, month: int) -> None:
        """Merge a month of the event tables into distinct events, sorted for reads by user and time."""
        self._merge("records", dedup.last_copies, month, ("user_id", "timestamp", "event_id"))

    def compact_rollups(self) -> None:
        """Merge what the batches added to each rollup to one row per key."""
        self._merge("rollup_hourly", lambda rows: rollups.merge_hourly(rows, "month"), order=("hour", "product_id"))
        self._merge("rollup_revenue", rollups.merge_revenue, order=("product_id", "currency"))

    def compact_offsets(self) -> None:
        """Merge the bitmaps of consumed offsets to one per bucket."""
        self._merge("offsets", consumed.merged)

    def rebuild_exact_rollups(self) -> None:
        """Count the rollups over distinct events anew, instead of what the batches have added so far."""
        events = dedup.last_copies(self.events()).withColumns({"sign": F.lit(1), "revenue_cents": rollups.line_revenue()})
        self._merge("exact_hourly", lambda _: rollups.exact_hourly_changes(events), order=("hour", "product_id"))
        self._merge("exact_revenue", lambda _: rollups.exact_revenue_changes(events), order=("product_id", "currency"))
        self._merge("exact_types", lambda _: rollups.exact_type_changes(events), order=("hour",))
