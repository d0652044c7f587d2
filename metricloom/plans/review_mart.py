"""The dashboard data set of orders and reviews, with markers that let a report count repeated values once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.plans.common import current_orders
from metricloom.plans.marketplace import CURRENT_ORDERS_CTE
from metricloom.session import output_root
from metricloom.sources.files import write_run
from metricloom.sources.tables import read_table


def order_review_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current order and line, with the buyer's latest review of the product.

    ``order_row`` and ``review_row`` number the rows that repeat an order's total or a review. The
    numbering runs over one order or one buyer's lines of a product at a time; lines without a review
    are spread by their own id instead of meeting in one group. Lines are numbered
    on their way to their order, which sorts them by order anyway. The mean rating of a product is
    aggregated and joined, so that a best-seller's lines never share a task.
    """
    orders = current_orders(spark, data_dir).select("order_id", "order_date", "status", F.col("total_amount").cast("decimal(18,2)").alias("total_amount"), "buyer_id")
    lines = read_table(spark, data_dir, "order_lines", ["order_item_id", "order_id", "product_id", "quantity", "price_at_order_time"])
    products = read_table(spark, data_dir, "products", ["product_id", "title", "seller_id", "category_id"])
    categories = read_table(spark, data_dir, "categories", ["category_id", F.col("name").alias("category_name")])
    reviews = (read_table(spark, data_dir, "reviews", ["review_id", "user_id", "product_id", "rating", "review_date"])
               .groupBy(F.col("user_id").alias("buyer_id"), "product_id")
               .agg(F.max_by(F.struct("review_id", "rating", "review_date"), F.struct("review_date", "review_id")).alias("review")))
    of_order = Window.partitionBy("order_id")
    lines = lines.withColumns({"order_row": F.row_number().over(of_order.orderBy("order_item_id")).cast("long"),
                               "items_per_order": F.sum("quantity").over(of_order)})
    rows = orders.join(lines, "order_id", "left").withColumn("order_row", F.coalesce("order_row", F.lit(1)))
    rows = rows.join(reviews, ["buyer_id", "product_id"], "left").select("*", "review.*").drop("review")
    ratings = rows.filter("rating IS NOT NULL").groupBy("product_id").agg(F.avg("rating").alias("product_rating"))
    alone = F.when(F.col("review_id").isNull(), F.coalesce("order_item_id", "order_id"))
    of_review = Window.partitionBy("review_id", alone).orderBy("order_item_id", "order_row")
    rows = rows.withColumn("review_row", F.when(F.col("review_id").isNotNull(), F.row_number().over(of_review)).cast("long"))
    rows = rows.join(ratings, "product_id", "left").join(products.join(categories, "category_id", "left"), "product_id", "left")
    return rows.select("order_id", "order_item_id", "order_date", "status", "total_amount", "buyer_id", "product_id", "title", "seller_id",
                       "category_id", "category_name", "quantity", "price_at_order_time", "review_id", "rating", "review_date", "order_row",
                       "review_row", "items_per_order", "product_rating")


def order_review_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order and review mart and return the written rows."""
    return spark.read.parquet(write_run(order_review_frame(spark, data_dir), output_root(spark, out_dir), "order_review_mart"))


ORDER_REVIEW_MART_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY review_date DESC, review_id DESC) = 1),
j AS (SELECT c.order_id, l.order_item_id, c.order_date, c.status, c.total_amount::DECIMAL(18,2) AS total_amount, c.buyer_id, l.product_id, p.title,
             p.seller_id, p.category_id, k.name AS category_name, l.quantity, l.price_at_order_time, r.review_id, r.rating, r.review_date
      FROM cur c LEFT JOIN order_lines l USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
      LEFT JOIN categories k ON k.category_id = p.category_id LEFT JOIN r ON r.user_id = c.buyer_id AND r.product_id = l.product_id)
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id)::BIGINT AS order_row,
       CASE WHEN review_id IS NOT NULL THEN row_number() OVER (PARTITION BY review_id ORDER BY order_item_id) END::BIGINT AS review_row,
       (sum(quantity) OVER (PARTITION BY order_id))::BIGINT AS items_per_order,
       CASE WHEN product_id IS NOT NULL THEN avg(rating) OVER (PARTITION BY product_id) END AS product_rating FROM j
"""
