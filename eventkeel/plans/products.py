"""What happens to products: where they lose users, and what is bought with them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_funnel(events: DataFrame) -> DataFrame:
    """Per product: users who clicked it, then viewed it, then bought it.

    ``events`` are deduplicated and read several times.  A step counts at or after
    the one before; equal times are in order.  Every product with an event has a row.
    """
    who = ["product_id", "user_id"]

    def of(kind: str) -> DataFrame:
        return events.where(F.col("event_type") == kind).select(*who, "timestamp")

    # The earliest click allows the most views, and the earliest of these the most purchases.
    clicked = of("click").groupBy(*who).agg(F.min("timestamp").alias("clicked"))
    viewed = of("view").join(clicked, who).where("timestamp >= clicked").groupBy(*who).agg(F.min("timestamp").alias("viewed"))
    bought = of("purchase").groupBy(*who).agg(F.max("timestamp").alias("bought"))
    steps = clicked.join(viewed, who, "left").join(bought, who, "left").groupBy("product_id").agg(
        F.count("*").alias("clickers"), F.count("viewed").alias("viewers"), F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"))
    return events.select("product_id").distinct().join(steps, "product_id", "left").fillna(0)


def bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance they do (lift).

    A product counts once per order; every pair occurs once, the lesser id first.
    """
    lines = events.where(F.col("event_type") == "purchase").select("order_id", "product_id").distinct()
    orders = lines.select("order_id").distinct().agg(F.count("*").alias("n"))
    single = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = (lines.withColumnRenamed("product_id", "product_a").join(lines.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(single.withColumnsRenamed({"product_id": f"product_{side}", "orders": f"orders_{side}"}), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * orders.scalar() / expected).alias("lift"))
