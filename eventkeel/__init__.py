"""eventkeel: shop-event analytics on Spark.

Click, view and purchase events arrive as JSON, either as records of three
message topics or as HTTP request bodies.  eventkeel decodes them strictly,
validates them with ordered rules, stores them in month-partitioned Parquet
tables through replay-safe Structured Streaming batches, deduplicates at read
time, keeps incremental rollups, and answers the shop's analytics and the
pipeline's operational metrics -- all as DataFrame / SQL plans.
"""

__version__ = "0.1.0"
