"""Accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.text import lower_trim
from metricloom.operators.components import connected_components
from metricloom.sources.tables import read_table


def person_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the smallest account of its person and how many accounts the person has.

    Accounts with the same e-mail address (trimmed, in lower case) or the same digits in their phone number
    belong together, through chains of any length. Each address or number links its accounts to the
    smallest of them, so one that very many accounts share adds one link per account, not one per pair.
    """
    accounts = read_table(spark, data_dir, "accounts", ["user_id", "email", "phone"])
    digits = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    keys = accounts.select("user_id", F.explode(F.array(F.struct(F.lit("email").alias("kind"), lower_trim("email").alias("key")),
                                                        F.struct(F.lit("phone").alias("kind"), digits.alias("key")))).alias("k")).filter("k.key IS NOT NULL")
    keys = keys.select("user_id", "k.*")
    shared = keys.groupBy("kind", "key").agg(F.min("user_id").alias("b"), F.max("user_id").alias("most")).filter("b < most")
    links = keys.join(shared, ["kind", "key"]).select(F.col("user_id").alias("a"), "b")
    persons = connected_components(links)
    out = accounts.join(persons, F.col("user_id") == F.col("node"), "left").select("user_id", F.coalesce("component", "user_id").alias("person_id"))
    sizes = persons.groupBy(F.col("component").alias("person_id")).agg(F.count(F.lit(1)).alias("n"))
    return out.join(sizes, "person_id", "left").select("user_id", "person_id", F.coalesce("n", F.lit(1)).cast("long").alias("accounts"))


PERSON_ACCOUNTS_SQL = """
WITH RECURSIVE k AS (SELECT user_id, 'e' || lower(trim(email)) AS key FROM accounts WHERE trim(email) <> ''
                     UNION ALL SELECT user_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM accounts
                     WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''),
s AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM k a JOIN k b USING (key) WHERE a.user_id <> b.user_id),
r(user_id, other) AS (SELECT user_id, user_id FROM accounts UNION SELECT r.user_id, s.b FROM r JOIN s ON s.a = r.other)
SELECT user_id, min(other) AS person_id, count(*)::BIGINT AS accounts FROM r GROUP BY 1
"""
