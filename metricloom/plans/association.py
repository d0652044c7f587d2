"""Association jobs: rank correlation of review ratings with prices, and phi-K of listing attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.association import kendall_tau_b, phik_against
from metricloom.sources.tables import read_table


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-corrected Kendall tau-b between each review's rating and its product's price."""
    reviews = read_table(spark, data_dir, "reviews", ["product_id", "rating"])
    products = read_table(spark, data_dir, "products", ["product_id", "price"])
    pairs = reviews.join(products, "product_id", "inner").select("rating", F.col("price").cast("double").alias("price"))
    return kendall_tau_b(pairs, "rating", "price")


CORR_KENDALL_SQL = """
WITH p AS (SELECT row_number() OVER () AS id, r.rating AS x, p.price::DOUBLE AS y
           FROM reviews r JOIN products p USING (product_id) WHERE r.rating IS NOT NULL AND p.price IS NOT NULL),
s AS (SELECT sum(sign(a.x - b.x) * sign(a.y - b.y)) AS s, count(*) AS n0,
             count(*) FILTER (WHERE a.x = b.x) AS n1, count(*) FILTER (WHERE a.y = b.y) AS n2
      FROM p a JOIN p b ON a.id < b.id)
SELECT (SELECT count(*) FROM p)::BIGINT AS pairs,
       CASE WHEN (n0 - n1) > 0 AND (n0 - n2) > 0 THEN s / sqrt((n0 - n1)::DOUBLE * (n0 - n2)) END AS tau_b FROM s
"""

# Listing columns compared with the price: measured quantities, and labels.
PHIK_INTERVAL = ["total_area", "rooms", "ceiling_height", "days_exposition", "floor"]
PHIK_CATEGORICAL = ["city", "settlement_type"]


def corr_phik(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """phi-K association of listing attributes with the price, ranked from strongest to weakest."""
    df = read_table(spark, data_dir, "listings", ["last_price", *PHIK_INTERVAL, *PHIK_CATEGORICAL])
    return phik_against(df, "last_price", PHIK_INTERVAL, PHIK_CATEGORICAL, bins)
