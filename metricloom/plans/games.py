"""Jobs over plays of team games: how rare achievements are, and what winners have in common.

A play is one player's part in a match: side, result, figures of the player's hero and the
achievements earned. A release is a game of a genre on one platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.sources.tables import read_table

RELEASE = ["genre", "game", "platform"]
TRAITS = ["kills", "xp_per_min", "attack", "move_speed", "health_regen"]


def rarity_profile(spark: SparkSession, data_dir: str, rare_percent: int = 5) -> DataFrame:
    """Achievements, rare ones and their holders per genre, per game and per platform.

    An achievement belongs to one release and is rare when fewer than ``rare_percent`` of the
    release's players hold it. The players come from the same pass as the holders: each play
    counts its user under every name earned and under no name at all.
    """
    plays = read_table(spark, data_dir, "plays", ["user_id", *RELEASE, "achievements"]).filter("user_id IS NOT NULL")
    earned = F.array_union(F.array(F.lit(None).cast("string")), F.coalesce("achievements", F.array().cast("array<string>")))
    held = (plays.select(*RELEASE, "user_id", F.explode(earned).alias("name"))
            .groupBy(*RELEASE, "name").agg(F.count_distinct("user_id").alias("holders")))
    players = F.max(F.when(F.col("name").isNull(), F.col("holders"))).over(Window.partitionBy(*RELEASE))
    names = held.withColumn("players", players).filter("name IS NOT NULL")
    levels = F.inline(F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).alias("value")) for c in RELEASE]))
    out = names.select(levels, "holders", (F.col("holders") * 100 < F.col("players") * rare_percent).alias("is_rare"))
    return (out.groupBy("level", "value")
            .agg(F.count(F.lit(1)).alias("achievements"), F.count_if("is_rare").alias("rare"), F.sum("holders").alias("holdings"))
            .select("level", "value", "achievements", "rare", (F.col("rare") / F.col("achievements")).alias("rare_share"), "holdings"))


RARITY_PROFILE_SQL = """
WITH p AS (SELECT * FROM plays WHERE user_id IS NOT NULL),
n AS (SELECT genre, game, platform, count(DISTINCT user_id) AS players FROM p GROUP BY ALL),
u AS (SELECT genre, game, platform, user_id, unnest(achievements) AS name FROM p),
h AS (SELECT genre, game, platform, name, count(DISTINCT user_id) AS holders FROM u WHERE name IS NOT NULL GROUP BY ALL),
r AS (SELECT h.*, holders * 20 < players AS rare FROM h JOIN n ON h.genre IS NOT DISTINCT FROM n.genre
      AND h.game IS NOT DISTINCT FROM n.game AND h.platform IS NOT DISTINCT FROM n.platform),
l AS (SELECT 'genre' AS level, genre AS value, * FROM r UNION ALL SELECT 'game', game, * FROM r
      UNION ALL SELECT 'platform', platform, * FROM r)
SELECT level, value, count(*)::BIGINT AS achievements, count(*) FILTER (WHERE rare)::BIGINT AS rare,
       count(*) FILTER (WHERE rare)::DOUBLE / count(*) AS rare_share, sum(holders)::BIGINT AS holdings
FROM l GROUP BY 1, 2
"""


def outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matches won per side and of players who won per role, with mean figures of winners and losers.

    A side counts distinct matches, a role its player rows; one pass yields both grains. Matches
    that were broken off are left out.
    """
    plays = read_table(spark, data_dir, "plays", ["match_id", "side", "role", "won", *TRAITS]).filter("won IS NOT NULL")
    levels = F.inline(F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).alias("value")) for c in ("side", "role")]))
    rows = plays.select(levels, F.when(F.col("won"), "won").otherwise("lost").alias("outcome"), "match_id", *TRAITS)
    out = rows.groupBy("level", "value", "outcome").agg(
        F.count_distinct("match_id").alias("matches"), F.count(F.lit(1)).alias("players"), *[F.avg(c).alias(c) for c in TRAITS])
    out = out.withColumn("n", F.when(F.col("level") == "side", F.col("matches")).otherwise(F.col("players")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("level", "value"))
    return out.select("level", "value", "outcome", "n", share.alias("share"), *TRAITS)


OUTCOME_PROFILE_SQL = """
WITH l AS (SELECT 'side' AS level, side AS value, * FROM plays WHERE won IS NOT NULL
           UNION ALL SELECT 'role', role, * FROM plays WHERE won IS NOT NULL),
g AS (SELECT level, value, CASE WHEN won THEN 'won' ELSE 'lost' END AS outcome,
             CASE WHEN level = 'side' THEN count(DISTINCT match_id) ELSE count(*) END AS n, avg(kills) AS kills,
             avg(xp_per_min) AS xp_per_min, avg(attack) AS attack, avg(move_speed) AS move_speed,
             avg(health_regen) AS health_regen FROM l GROUP BY 1, 2, 3)
SELECT level, value, outcome, n::BIGINT AS n, n::DOUBLE / sum(n) OVER (PARTITION BY level, value) AS share,
       kills, xp_per_min, attack, move_speed, health_regen FROM g
"""
