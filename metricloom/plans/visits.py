"""Jobs over visits to the app or site: success of an experiment, kept plans, one user's history.

A visit has its user, start, pages seen and, where the user entered one, a planned return
(day and kind).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.text import lower_trim
from metricloom.operators.hypothesis import two_proportion_ztest
from metricloom.plans.common import assignments
from metricloom.plans.experiments import clean_units
from metricloom.sources.tables import read_table


def session_success_test(spark: SparkSession, data_dir: str, min_pages: int = 4) -> DataFrame:
    """Per experiment, the share of visits with at least ``min_pages`` pages in either arm, with a z-test (B - A).

    Visits count from the user's first assignment on; users in both arms or in several
    experiments are left out. An experiment without visits keeps its row.
    """
    a = assignments(spark, data_dir, ["assigned_at", "device"])
    visits = read_table(spark, data_dir, "visits", ["user_id", "started_at", "pages"])
    seen = (visits.join(clean_units(a).select("experiment", "user_id", "arm", "t0"), "user_id")
            .filter(F.col("started_at") >= F.col("t0")))
    success = F.coalesce(F.col("pages") >= min_pages, F.lit(False))
    is_a, is_b = F.col("arm") == "A", F.col("arm") == "B"
    counts = seen.groupBy("experiment").agg(
        F.count_if(is_a).alias("visits_a"), F.count_if(is_b).alias("visits_b"),
        F.count_if(is_a & success).alias("success_a"), F.count_if(is_b & success).alias("success_b"))
    names = ["visits_a", "visits_b", "success_a", "success_b"]
    out = a.select("experiment").distinct().join(counts, "experiment", "left").fillna(0, names)
    test = two_proportion_ztest(F.col("visits_b"), F.col("success_b"), F.col("visits_a"), F.col("success_a"))
    return out.select("experiment", *names, F.try_divide("success_a", "visits_a").alias("rate_a"),
                      F.try_divide("success_b", "visits_b").alias("rate_b"),
                      *[test[c].alias(c) for c in ("lift", "z", "p_value")])


def plan_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind of planned visit: distinct plans, those whose user came on the planned day, and their share."""
    visits = read_table(spark, data_dir, "visits", ["user_id", "started_at", "planned_date", "planned_type"])
    plans = (visits.filter("user_id IS NOT NULL AND planned_date IS NOT NULL")
             .select("user_id", F.col("planned_date").alias("day"), lower_trim("planned_type").alias("planned_type"))
             .distinct())
    came = visits.select("user_id", F.to_date("started_at").alias("day")).distinct().withColumn("came", F.lit(True))
    out = plans.join(came, ["user_id", "day"], "left").groupBy("planned_type").agg(
        F.count(F.lit(1)).alias("planned"), F.count("came").alias("fulfilled"))
    return out.withColumn("share", F.col("fulfilled") / F.col("planned"))


PLAN_FULFILMENT_SQL = """
WITH p AS (SELECT DISTINCT user_id, planned_date, nullif(lower(trim(planned_type)), '') AS planned_type
           FROM visits WHERE user_id IS NOT NULL AND planned_date IS NOT NULL),
c AS (SELECT p.*, EXISTS (SELECT 1 FROM visits v WHERE v.user_id = p.user_id
                          AND v.started_at::DATE = p.planned_date) AS came FROM p)
SELECT planned_type, count(*) AS planned, count(*) FILTER (WHERE came) AS fulfilled,
       count(*) FILTER (WHERE came)::DOUBLE / count(*) AS share FROM c GROUP BY 1
"""


def most_active_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visits of the user with the most visits (of several, the smallest id)."""
    visits = read_table(spark, data_dir, "visits")
    top = (visits.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "user_id").limit(1).select("user_id"))
    return visits.join(F.broadcast(top), "user_id", "left_semi")


MOST_ACTIVE_USER_VISITS_SQL = """
SELECT * FROM visits WHERE user_id = (SELECT user_id FROM visits WHERE user_id IS NOT NULL
                                      GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
"""
