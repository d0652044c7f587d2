"""Experiment jobs: assignment hygiene, balance, conversion, test readouts and planning.

Inputs: ``assignments`` (user, experiment, arm, assignment time, device,
region; arms arrive with stray case and blanks, some rows repeat, a few users
sit in two experiments or in both arms of one) and the ``app_events`` log
(copies share an event id). The unit of analysis is a user; every test is an
aggregation to per-arm sufficient statistics followed by column expressions,
so one job evaluates every experiment and segment at once.

Joins between units (one row per user and experiment) and events put the
event log on the streamed side, where adaptive execution can split the
partition of a very heavy account; per-user results are reduced with partial
aggregation before any second shuffle.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import elapsed_days
from metricloom.functions.stats import normal_p_value_sql, t_p_value_sql
from metricloom.operators.hypothesis import pooled_ttest, two_proportion_ztest
from metricloom.operators.relational import complete_grid
from metricloom.plans.common import app_event_rows, app_events, assignments
from metricloom.sources.tables import read_table

DEFAULT_EXPERIMENT = "checkout_redesign_2024"
HORIZON_HOURS = 7 * 24

# Normalised assignments and one-row-per-event-id events, shared by the statements below.
EXPERIMENT_CTES = """
asg AS (SELECT user_id, experiment, nullif(upper(trim(arm)), '') AS arm, assigned_at, device, region
        FROM assignments),
ev AS (SELECT DISTINCT event_id, user_id, event_time, nullif(lower(trim(event)), '') AS event, platform
       FROM app_events),
orders AS (SELECT DISTINCT event_id, user_id, event_time FROM ev WHERE event = 'order')"""


def _hours(h: int) -> Column:
    return F.expr(f"INTERVAL {int(h)} HOURS")


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events of known users, one row per event id: (user_id, event_id, event_time)."""
    ev = app_events(spark, data_dir, ["user_id", "event_time", "event"])
    return (ev.filter((F.col("event") == "order") & F.col("user_id").isNotNull())
            .select("user_id", "event_id", "event_time"))


def unit_starts(asg: DataFrame, by_arm: bool = False) -> DataFrame:
    """One row per (experiment, user[, arm]) with the earliest assignment time ``t0``."""
    keys = ["experiment", "user_id"] + (["arm"] if by_arm else [])
    return asg.groupBy(*keys).agg(F.min("assigned_at").alias("t0"))


def converted_units(units: DataFrame, orders: DataFrame, keys: list[str],
                    horizon_hours: int | None = None) -> DataFrame:
    """``units`` (with ``t0``) plus a boolean ``converted``: an order at or after ``t0`` (within the horizon).

    The join emits at most one row per qualifying order; those collapse to one
    row per unit with a map-side partial aggregate before the shuffle.
    """
    cond = F.col("event_time") >= F.col("t0")
    if horizon_hours is not None:
        cond = cond & (F.col("event_time") < F.col("t0") + _hours(horizon_hours))
    hits = (orders.join(units.select(*keys, "t0"), "user_id", "inner").filter(cond)
            .select(*keys).distinct().withColumn("converted", F.lit(True)))
    return (units.join(hits, keys, "left")
            .withColumn("converted", F.coalesce(F.col("converted"), F.lit(False))))


def contaminated_units(asg: DataFrame) -> DataFrame:
    """(experiment, user_id, reason) for users in several experiments or in both arms of one."""
    several = (asg.groupBy("user_id").agg(F.count_distinct("experiment").alias("n_exp"))
               .filter(F.col("n_exp") > 1).select("user_id", F.lit(True).alias("several")))
    per = asg.groupBy("experiment", "user_id").agg(F.count_distinct("arm").alias("arms"))
    tagged = per.join(several, "user_id", "left")
    reason = F.concat_ws(",", F.when(F.col("several"), F.lit("several_experiments")),
                         F.when(F.col("arms") > 1, F.lit("both_arms")))
    return (tagged.withColumn("reason", F.nullif(reason, F.lit("")))
            .filter(F.col("reason").isNotNull()).select("experiment", "user_id", "reason"))


def clean_units(asg: DataFrame) -> DataFrame:
    """One row per kept (experiment, user_id, arm) with ``t0``, contaminated users removed.

    The unit's device is that of its earliest assignment; at equal times a
    named device wins over a missing one, then the smaller name.
    """
    units = asg.groupBy("experiment", "user_id").agg(
        F.min("arm").alias("arm"), F.min("assigned_at").alias("t0"),
        F.min_by("device", F.struct("assigned_at", F.col("device").isNull(), "device")).alias("device"))
    return units.join(contaminated_units(asg), ["experiment", "user_id"], "left_anti")


# -------------------------------------------------------------- hygiene

def multi_experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users enrolled in two or more experiments, with the sorted list of them."""
    a = read_table(spark, data_dir, "assignments", ["user_id", "experiment"])
    per = a.groupBy("user_id").agg(F.count_distinct("experiment").alias("experiments"),
                                   F.array_join(F.array_sort(F.collect_set("experiment")), ",")
                                   .alias("experiment_list"))
    return per.filter(F.col("experiments") >= 2).select(
        "user_id", F.col("experiments").cast("int"), "experiment_list")


MULTI_EXPERIMENT_UNITS_SQL = """
SELECT user_id, count(DISTINCT experiment)::INTEGER AS experiments,
       string_agg(DISTINCT experiment, ',' ORDER BY experiment) AS experiment_list
FROM assignments GROUP BY 1 HAVING count(DISTINCT experiment) >= 2
"""


def cross_arm_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen in two or more arms of one experiment, with their first assignment time."""
    a = assignments(spark, data_dir, ["assigned_at"])
    per = a.groupBy("experiment", "user_id").agg(F.count_distinct("arm").alias("arms"),
                                                 F.min("assigned_at").alias("first_assigned"))
    return per.filter(F.col("arms") >= 2).select("experiment", "user_id", F.col("arms").cast("int"),
                                                 "first_assigned")


CROSS_ARM_UNITS_SQL = f"""
WITH {EXPERIMENT_CTES}
SELECT experiment, user_id, count(DISTINCT arm)::INTEGER AS arms, min(assigned_at) AS first_assigned
FROM asg GROUP BY 1, 2 HAVING count(DISTINCT arm) >= 2
"""


def arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and share per arm of each experiment, and the gap between arms in percent of A."""
    a = assignments(spark, data_dir)
    per_arm = a.groupBy("experiment", "arm").agg(F.count_distinct("user_id").alias("units"))
    totals = a.groupBy("experiment").agg(F.count_distinct("user_id").alias("_total"))
    out = per_arm.join(totals, "experiment", "inner")
    w = Window.partitionBy("experiment")
    ua = F.max(F.when(F.col("arm") == "A", F.col("units"))).over(w)
    ub = F.max(F.when(F.col("arm") == "B", F.col("units"))).over(w)
    return out.select("experiment", "arm", "units", (F.col("units") / F.col("_total")).alias("share"),
                      (F.lit(100.0) * F.abs(ua - ub) / ua).alias("gap_pct"))


ARM_BALANCE_SQL = f"""
WITH {EXPERIMENT_CTES},
pa AS (SELECT experiment, arm, count(DISTINCT user_id) AS units FROM asg GROUP BY 1, 2),
t AS (SELECT experiment, count(DISTINCT user_id) AS total FROM asg GROUP BY 1)
SELECT pa.experiment, pa.arm, pa.units::BIGINT AS units, pa.units::DOUBLE / t.total AS share,
       100.0 * abs(max(units) FILTER (WHERE arm = 'A') OVER w - max(units) FILTER (WHERE arm = 'B') OVER w)
         / max(units) FILTER (WHERE arm = 'A') OVER w AS gap_pct
FROM pa JOIN t USING (experiment) WINDOW w AS (PARTITION BY pa.experiment)
"""


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and region mix per arm as shares of the arm's distinct users, on a zero-filled shared domain."""
    a = assignments(spark, data_dir, ["assigned_at", "device", "region"]).distinct()
    long = a.select("experiment", "arm", "user_id", F.inline(F.array(
        F.struct(F.lit("device").alias("covariate"), F.col("device").alias("value")),
        F.struct(F.lit("region").alias("covariate"), F.col("region").alias("value")))))
    counts = long.groupBy("experiment", "covariate", "value", "arm").agg(
        F.count_distinct("user_id").alias("units"))
    values = long.select("experiment", "covariate", "value").distinct()
    arms = a.select("experiment", "arm").distinct()
    grid = values.join(arms, "experiment", "inner")
    keys = ["experiment", "covariate", "value", "arm"]
    cond = [grid[k].eqNullSafe(counts[k]) for k in keys]
    full = grid.join(counts, cond, "left").select(*[grid[k] for k in keys],
                                                  F.coalesce(counts["units"], F.lit(0)).alias("units"))
    arm_sizes = a.groupBy("experiment", "arm").agg(F.count_distinct("user_id").alias("_arm_units"))
    out = full.join(arm_sizes, ["experiment", "arm"], "inner")
    return out.select(*keys, F.col("units").cast("long"), (F.col("units") / F.col("_arm_units")).alias("share"))


COVARIATE_BALANCE_SQL = f"""
WITH {EXPERIMENT_CTES},
d AS (SELECT DISTINCT * FROM asg),
l AS (SELECT experiment, arm, user_id, 'device' AS covariate, device AS value FROM d
      UNION ALL SELECT experiment, arm, user_id, 'region', region FROM d),
c AS (SELECT experiment, covariate, value, arm, count(DISTINCT user_id) AS units FROM l GROUP BY ALL),
v AS (SELECT DISTINCT experiment, covariate, value FROM l),
ar AS (SELECT experiment, arm, count(DISTINCT user_id) AS arm_units FROM d GROUP BY 1, 2)
SELECT v.experiment, v.covariate, v.value, ar.arm, coalesce(c.units, 0)::BIGINT AS units,
       coalesce(c.units, 0)::DOUBLE / ar.arm_units AS share
FROM v JOIN ar USING (experiment)
LEFT JOIN c ON c.experiment = v.experiment AND c.covariate = v.covariate
           AND c.value IS NOT DISTINCT FROM v.value AND c.arm IS NOT DISTINCT FROM ar.arm
"""


def device_region_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment rows by device and region over the full grid of seen values; absent cells are 0."""
    a = read_table(spark, data_dir, "assignments", ["device", "region"])
    counts = a.groupBy("device", "region").agg(F.count(F.lit(1)).alias("rows"))
    return complete_grid(counts, ["device", "region"], {"rows": 0}).select(
        "device", "region", F.col("rows").cast("long"))


DEVICE_REGION_CROSSTAB_SQL = """
WITH dv AS (SELECT DISTINCT device FROM assignments), rg AS (SELECT DISTINCT region FROM assignments),
c AS (SELECT device, region, count(*) AS rows FROM assignments GROUP BY 1, 2)
SELECT dv.device, rg.region, coalesce(c.rows, 0)::BIGINT AS rows
FROM dv CROSS JOIN rg LEFT JOIN c ON c.device IS NOT DISTINCT FROM dv.device
                                 AND c.region IS NOT DISTINCT FROM rg.region
"""


# ------------------------------------------------------------ conversion

def horizon_events(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                   days: int = 7) -> DataFrame:
    """Participants' events in the first ``days`` x 24 h after each participant's own first event."""
    participants = (read_table(spark, data_dir, "assignments", ["user_id", "experiment"])
                    .filter(F.col("experiment") == experiment).select("user_id").distinct())
    ev = app_event_rows(spark, data_dir, ["event_id", "user_id", "event_time", "event"])
    t0 = ev.groupBy("user_id").agg(F.min("event_time").alias("t0")).join(participants, "user_id", "left_semi")
    # Adaptive execution splits a heavy account's events only if neither side of the join comes out of an
    # aggregation by user, so the first events are dealt out anew. Repeats go afterwards.
    t0 = t0.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    joined = ev.join(t0, "user_id", "inner").filter(F.col("event_time") < F.col("t0") + _hours(days * 24)).distinct()
    return joined.select("user_id", "event_id", "event", "event_time",
                         elapsed_days("event_time", "t0").alias("elapsed_days"))


HORIZON_EVENTS_SQL = f"""
WITH {EXPERIMENT_CTES},
p AS (SELECT DISTINCT user_id FROM assignments WHERE experiment = '{DEFAULT_EXPERIMENT}'),
e AS (SELECT ev.* FROM ev JOIN p USING (user_id)),
f AS (SELECT user_id, min(event_time) AS t0 FROM e GROUP BY 1)
SELECT e.user_id, e.event_id, e.event, e.event_time,
       floor(date_diff('microsecond', f.t0, e.event_time) / 86400000000)::INTEGER AS elapsed_days
FROM e JOIN f USING (user_id) WHERE e.event_time < f.t0 + INTERVAL 168 HOURS
"""


def arm_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: assigned users, users with an order after their first assignment, and the rate."""
    a = assignments(spark, data_dir, ["assigned_at"])
    starts = unit_starts(a)
    units = a.select("experiment", "arm", "user_id").distinct().join(starts, ["experiment", "user_id"], "inner")
    conv = converted_units(units, order_events(spark, data_dir), ["experiment", "arm", "user_id"])
    out = conv.groupBy("experiment", "arm").agg(F.count(F.lit(1)).alias("units"),
                                                F.count_if("converted").alias("converters"))
    return out.withColumn("rate", F.col("converters") / F.col("units"))


ARM_CONVERSION_SQL = f"""
WITH {EXPERIMENT_CTES},
st AS (SELECT experiment, user_id, min(assigned_at) AS t0 FROM asg GROUP BY 1, 2),
u AS (SELECT DISTINCT a.experiment, a.arm, a.user_id, st.t0 FROM asg a JOIN st USING (experiment, user_id)),
c AS (SELECT DISTINCT u.experiment, u.arm, u.user_id FROM u JOIN orders o ON o.user_id = u.user_id
      WHERE o.event_time >= u.t0)
SELECT u.experiment, u.arm, count(*)::BIGINT AS units, count(c.user_id)::BIGINT AS converters,
       count(c.user_id)::DOUBLE / count(*) AS rate
FROM u LEFT JOIN c USING (experiment, arm, user_id) GROUP BY 1, 2
"""


def _ztest_columns(n_a: Column, s_a: Column, n_b: Column, s_b: Column) -> dict[str, Column]:
    return two_proportion_ztest(n_b, s_b, n_a, s_a, "two-sided")


def experiment_readout(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                       horizon_hours: int = HORIZON_HOURS, out_dir: str | None = None) -> DataFrame:
    """Readout of one experiment: per arm units, 7-day converters and rate, with the pooled z-test (B - A).

    Users in another experiment or in both arms are removed; the removed users
    and their reasons are written as a table of their own, and their number is
    reported on every row.
    """
    from metricloom.sources.files import resolve_root, write_run
    a = assignments(spark, data_dir, ["assigned_at", "device"])
    removed = contaminated_units(a).filter(F.col("experiment") == experiment)
    write_run(removed, resolve_root(spark, out_dir), "experiment_removed_units")
    units = clean_units(a).filter(F.col("experiment") == experiment)
    conv = converted_units(units, order_events(spark, data_dir), ["experiment", "user_id"], horizon_hours)
    per_arm = conv.groupBy("experiment", "arm").agg(F.count(F.lit(1)).alias("units"),
                                                    F.count_if("converted").alias("converters"))
    w = Window.partitionBy("experiment")

    def arm_value(c: str, arm: str) -> Column:
        return F.max(F.when(F.col("arm") == arm, F.col(c))).over(w)

    test = _ztest_columns(arm_value("units", "A"), arm_value("converters", "A"),
                          arm_value("units", "B"), arm_value("converters", "B"))
    n_removed = removed.select(F.count_distinct("user_id")).scalar()
    return per_arm.select("experiment", "arm", "units", "converters",
                          (F.col("converters") / F.col("units")).alias("rate"),
                          test["lift"].alias("lift"), test["z"].alias("z"), test["p_value"].alias("p_value"),
                          F.lit(n_removed).cast("long").alias("removed_units"))


def _ztest_sql(n_a: str, s_a: str, n_b: str, s_b: str) -> tuple[str, str, str]:
    pooled = f"(({s_a} + {s_b})::DOUBLE / ({n_a} + {n_b}))"
    valid = f"({n_a} > 0 AND {n_b} > 0 AND {pooled} > 0 AND {pooled} < 1)"
    z = (f"CASE WHEN {valid} THEN ({s_b}::DOUBLE / {n_b} - {s_a}::DOUBLE / {n_a}) / "
         f"sqrt({pooled} * (1 - {pooled}) * (1.0 / {n_a} + 1.0 / {n_b})) END")
    lift = f"CASE WHEN {n_a} > 0 AND {n_b} > 0 THEN {s_b}::DOUBLE / {n_b} - {s_a}::DOUBLE / {n_a} END"
    return lift, z, normal_p_value_sql(z)


# Units kept for a readout: users of one experiment in exactly one arm and in no other experiment.
CLEAN_UNITS_CTE = """
multi AS (SELECT user_id FROM asg GROUP BY 1 HAVING count(DISTINCT experiment) > 1),
dv AS (SELECT experiment, user_id, device FROM asg
       QUALIFY row_number() OVER (PARTITION BY experiment, user_id ORDER BY assigned_at, device IS NULL, device) = 1),
pe AS (SELECT experiment, user_id, count(DISTINCT arm) AS arms, min(arm) AS arm, min(assigned_at) AS t0,
              any_value(dv.device) AS device
       FROM asg JOIN dv USING (experiment, user_id) GROUP BY 1, 2),
kept AS (SELECT * FROM pe WHERE arms <= 1 AND user_id NOT IN (SELECT user_id FROM multi)),
conv AS (SELECT k.*, EXISTS (SELECT 1 FROM orders o WHERE o.user_id = k.user_id AND o.event_time >= k.t0
                             AND o.event_time < k.t0 + INTERVAL 168 HOURS) AS converted FROM kept k)"""

_RL, _RZ, _RP = _ztest_sql("na", "sa", "nb", "sb")
EXPERIMENT_READOUT_SQL = f"""
WITH {EXPERIMENT_CTES}, {CLEAN_UNITS_CTE},
pa AS (SELECT experiment, arm, count(*) AS units, count(*) FILTER (WHERE converted) AS converters
       FROM conv WHERE experiment = '{DEFAULT_EXPERIMENT}' GROUP BY 1, 2),
w AS (SELECT *, max(units) FILTER (WHERE arm = 'A') OVER p AS na, max(converters) FILTER (WHERE arm = 'A') OVER p AS sa,
             max(units) FILTER (WHERE arm = 'B') OVER p AS nb, max(converters) FILTER (WHERE arm = 'B') OVER p AS sb
      FROM pa WINDOW p AS (PARTITION BY experiment)),
rm AS (SELECT count(*) AS removed FROM pe WHERE experiment = '{DEFAULT_EXPERIMENT}'
       AND (arms > 1 OR user_id IN (SELECT user_id FROM multi)))
SELECT experiment, arm, units::BIGINT AS units, converters::BIGINT AS converters, converters::DOUBLE / units AS rate,
       {_RL} AS lift, {_RZ} AS z, {_RP} AS p_value, (SELECT removed FROM rm)::BIGINT AS removed_units
FROM w
"""


def ztest_proportions(spark: SparkSession, data_dir: str, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Pooled two-proportion z-test of 7-day order conversion (B - A) per experiment and device, plus 'all'.

    Each kept unit is emitted once for its device and once for 'all', so one
    aggregate produces both levels.
    """
    a = assignments(spark, data_dir, ["assigned_at", "device"])
    units = clean_units(a)
    conv = converted_units(units, order_events(spark, data_dir), ["experiment", "user_id"], horizon_hours)
    levels = conv.withColumn("device", F.explode(F.array(F.col("device"), F.lit("all"))))
    is_a, is_b = F.col("arm") == "A", F.col("arm") == "B"
    agg = levels.groupBy("experiment", "device").agg(
        F.count_if(is_a).alias("n_a"), F.count_if(is_b).alias("n_b"),
        F.count_if(is_a & F.col("converted")).alias("success_a"),
        F.count_if(is_b & F.col("converted")).alias("success_b"))
    test = _ztest_columns(F.col("n_a"), F.col("success_a"), F.col("n_b"), F.col("success_b"))
    return agg.select("experiment", "device", "n_a", "n_b", "success_a", "success_b",
                      test["lift"].alias("lift"), test["z"].alias("z"), test["p_value"].alias("p_value"))


_ZL, _ZZ, _ZP = _ztest_sql("n_a", "success_a", "n_b", "success_b")
ZTEST_PROPORTIONS_SQL = f"""
WITH {EXPERIMENT_CTES}, {CLEAN_UNITS_CTE},
lv AS (SELECT experiment, device, arm, converted FROM conv UNION ALL SELECT experiment, 'all', arm, converted FROM conv),
g AS (SELECT experiment, device, count(*) FILTER (WHERE arm = 'A') AS n_a, count(*) FILTER (WHERE arm = 'B') AS n_b,
             count(*) FILTER (WHERE arm = 'A' AND converted) AS success_a,
             count(*) FILTER (WHERE arm = 'B' AND converted) AS success_b
      FROM lv GROUP BY 1, 2)
SELECT experiment, device, n_a::BIGINT AS n_a, n_b::BIGINT AS n_b, success_a::BIGINT AS success_a,
       success_b::BIGINT AS success_b, {_ZL} AS lift, {_ZZ} AS z, {_ZP} AS p_value
FROM g
"""


def ttest_pooled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-variance t-test (B - A) of events per user after the first assignment, per experiment.

    Users in both arms of an experiment are removed; users without events count 0.
    """
    a = assignments(spark, data_dir, ["assigned_at"])
    per = a.groupBy("experiment", "user_id").agg(F.count_distinct("arm").alias("_arms"), F.min("arm").alias("arm"),
                                                 F.min("assigned_at").alias("t0"))
    units = per.filter(F.col("_arms") == 1).drop("_arms")
    ev = app_events(spark, data_dir, ["user_id", "event_time"]).filter(F.col("user_id").isNotNull())
    counts = (ev.join(units.select("experiment", "user_id", "t0"), "user_id", "inner")
              .filter(F.col("event_time") >= F.col("t0"))
              .groupBy("experiment", "user_id").agg(F.count(F.lit(1)).alias("events")))
    metric = units.join(counts, ["experiment", "user_id"], "left").withColumn(
        "events", F.coalesce(F.col("events"), F.lit(0)).cast("double"))
    is_a, is_b = F.col("arm") == "A", F.col("arm") == "B"
    e = F.col("events")
    mom = metric.groupBy("experiment").agg(
        F.count_if(is_a).alias("_na"), F.avg(F.when(is_a, e)).alias("mean_a"), F.var_samp(F.when(is_a, e)).alias("_va"),
        F.count_if(is_b).alias("_nb"), F.avg(F.when(is_b, e)).alias("mean_b"), F.var_samp(F.when(is_b, e)).alias("_vb"))
    test = pooled_ttest(F.col("_nb"), F.col("mean_b"), F.col("_vb"), F.col("_na"), F.col("mean_a"), F.col("_va"))
    return mom.select("experiment", "mean_a", "mean_b", test["t"].alias("t"), test["df"].cast("double").alias("df"),
                      test["p_value"].alias("p_value"))


TTEST_POOLED_SESSIONS_SQL = f"""
WITH {EXPERIMENT_CTES},
pe AS (SELECT experiment, user_id, min(arm) AS arm, min(assigned_at) AS t0 FROM asg GROUP BY 1, 2
       HAVING count(DISTINCT arm) = 1),
m AS (SELECT pe.experiment, pe.arm, pe.user_id,
             (SELECT count(*) FROM ev WHERE ev.user_id = pe.user_id AND ev.event_time >= pe.t0)::DOUBLE AS events
      FROM pe),
g AS (SELECT experiment, count(*) FILTER (WHERE arm = 'A') AS na, avg(events) FILTER (WHERE arm = 'A') AS mean_a,
             var_samp(events) FILTER (WHERE arm = 'A') AS va, count(*) FILTER (WHERE arm = 'B') AS nb,
             avg(events) FILTER (WHERE arm = 'B') AS mean_b, var_samp(events) FILTER (WHERE arm = 'B') AS vb
      FROM m GROUP BY 1),
t AS (SELECT *, ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2) AS sp2 FROM g),
s AS (SELECT *, CASE WHEN na >= 2 AND nb >= 2 AND sp2 > 0
                     THEN (mean_b - mean_a) / sqrt(sp2 * (1.0 / na + 1.0 / nb)) END AS tt,
             CASE WHEN na >= 2 AND nb >= 2 AND sp2 > 0 THEN (na + nb - 2)::DOUBLE END AS dof FROM t)
SELECT experiment, mean_a, mean_b, tt AS t, dof AS df, {t_p_value_sql("tt", "dof")} AS p_value FROM s
"""


# -------------------------------------------------------------- tracking

def cumulative_arm_metrics(spark: SparkSession, data_dir: str, tail_days: int = 14) -> DataFrame:
    """Per experiment, arm and day: cumulative enrolled users, their orders since assignment, buyers and conversion.

    Days run from the arm's first assignment day to its last plus ``tail_days``.
    Each user contributes a first-assignment day, a first-order day and order
    days; these are counted per day and turned into running totals over the
    small calendar of each arm.
    """
    a = assignments(spark, data_dir, ["assigned_at"])
    units = unit_starts(a, by_arm=True)
    bounds = a.groupBy("experiment", "arm").agg(
        F.to_date(F.min("assigned_at")).alias("_first"),
        F.date_add(F.to_date(F.max("assigned_at")), tail_days).alias("_last"))
    calendar = bounds.select("experiment", "arm", "_last",
                             F.explode(F.sequence("_first", "_last")).alias("day"))
    orders = (order_events(spark, data_dir).join(units, "user_id", "inner")
              .filter(F.col("event_time") >= F.col("t0"))
              .select("experiment", "arm", "user_id", "event_id", F.to_date("event_time").alias("day")))
    new_units = units.groupBy("experiment", "arm", F.to_date("t0").alias("day")).agg(
        F.count(F.lit(1)).alias("_new_units"))
    new_orders = orders.groupBy("experiment", "arm", "day").agg(F.count_distinct("event_id").alias("_new_orders"))
    new_buyers = (orders.groupBy("experiment", "arm", "user_id").agg(F.min("day").alias("day"))
                  .groupBy("experiment", "arm", "day").agg(F.count(F.lit(1)).alias("_new_buyers")))
    keys = ["experiment", "arm", "day"]
    daily = (calendar.join(new_units, keys, "left").join(new_orders, keys, "left").join(new_buyers, keys, "left")
             .fillna({"_new_units": 0, "_new_orders": 0, "_new_buyers": 0}))
    w = Window.partitionBy("experiment", "arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = daily.select(*keys, F.sum("_new_units").over(w).alias("enrolled"),
                       F.sum("_new_orders").over(w).alias("orders"), F.sum("_new_buyers").over(w).alias("buyers"))
    return out.select(*keys, F.col("enrolled").cast("long"), F.col("orders").cast("long"),
                      F.col("buyers").cast("long"), F.try_divide(F.col("buyers").cast("double"), F.col("enrolled"))
                      .alias("conversion"))


CUMULATIVE_ARM_METRICS_SQL = f"""
WITH {EXPERIMENT_CTES},
u AS (SELECT experiment, arm, user_id, min(assigned_at) AS t0 FROM asg GROUP BY 1, 2, 3),
b AS (SELECT experiment, arm, min(assigned_at)::DATE AS f, max(assigned_at)::DATE + 14 AS l FROM asg GROUP BY 1, 2),
cal AS (SELECT experiment, arm, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS day FROM b),
o AS (SELECT u.experiment, u.arm, u.user_id, o.event_id, o.event_time::DATE AS day
      FROM u JOIN orders o ON o.user_id = u.user_id AND o.event_time >= u.t0),
c AS (SELECT cal.experiment, cal.arm, cal.day,
       (SELECT count(*) FROM u WHERE u.experiment = cal.experiment AND u.arm = cal.arm AND u.t0::DATE <= cal.day)::BIGINT AS enrolled,
       (SELECT count(DISTINCT event_id) FROM o WHERE o.experiment = cal.experiment AND o.arm = cal.arm AND o.day <= cal.day)::BIGINT AS orders,
       (SELECT count(DISTINCT user_id) FROM o WHERE o.experiment = cal.experiment AND o.arm = cal.arm AND o.day <= cal.day)::BIGINT AS buyers
      FROM cal)
SELECT experiment, arm, day, enrolled, orders, buyers, buyers::DOUBLE / nullif(enrolled, 0) AS conversion FROM c
"""


# -------------------------------------------------------------- planning

def required_per_arm(p: Column, relative_mde: float, alpha: float, power: float) -> Column:
    """Units per arm for a two-sided test of p against p * (1 + relative_mde) (normal approximation)."""
    za = NormalDist().inv_cdf(1 - alpha / 2)
    zb = NormalDist().inv_cdf(power)
    p1, p2 = p, p * (1 + relative_mde)
    pbar = (p1 + p2) / 2
    num = F.lit(za) * F.sqrt(2 * pbar * (1 - pbar)) + F.lit(zb) * F.sqrt(p1 * (1 - p1) + p2 * (1 - p2))
    n = F.ceil(num * num / ((p2 - p1) * (p2 - p1)))
    return F.when((p > 0) & (p2 < 1), n).cast("long")


def _platform_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = app_events(spark, data_dir, ["user_id", "platform", "event"]).filter(F.col("user_id").isNotNull())
    per_user = ev.groupBy("platform", "user_id").agg(F.max((F.col("event") == "order").cast("int")).alias("o"))
    return per_user.groupBy("platform").agg(F.count(F.lit(1)).alias("available"),
                                           (F.sum("o") / F.count(F.lit(1))).alias("baseline"))


def sample_size_plan(spark: SparkSession, data_dir: str, relative_mde: float = 0.1, alpha: float = 0.05,
                     power: float = 0.8) -> DataFrame:
    """Per platform: baseline order conversion, units needed per arm, users available and whether they suffice."""
    base = _platform_baseline(spark, data_dir)
    n = required_per_arm(F.col("baseline"), relative_mde, alpha, power)
    return base.select("platform", "baseline", n.alias("n_per_arm"), "available",
                       (F.col("available") >= 2 * n).alias("sufficient"))


def _n_sql(p: str, mde: float = 0.1, alpha: float = 0.05, power: float = 0.8) -> str:
    za, zb = NormalDist().inv_cdf(1 - alpha / 2), NormalDist().inv_cdf(power)
    p2 = f"({p} * {1 + mde})"
    pbar = f"(({p} + {p2}) / 2)"
    num = f"({za!r} * sqrt(2 * {pbar} * (1 - {pbar})) + {zb!r} * sqrt({p} * (1 - {p}) + {p2} * (1 - {p2})))"
    return f"CASE WHEN {p} > 0 AND {p2} < 1 THEN ceil({num} * {num} / (({p2} - {p}) * ({p2} - {p})))::BIGINT END"


PLATFORM_BASELINE_CTE = """
pu AS (SELECT platform, user_id, max((event = 'order')::INTEGER) AS o FROM ev WHERE user_id IS NOT NULL GROUP BY 1, 2),
pb AS (SELECT platform, count(*) AS available, sum(o)::DOUBLE / count(*) AS baseline FROM pu GROUP BY 1)"""

SAMPLE_SIZE_PLAN_SQL = f"""
WITH {EXPERIMENT_CTES}, {PLATFORM_BASELINE_CTE}
SELECT platform, baseline, {_n_sql("baseline")} AS n_per_arm, available::BIGINT AS available,
       available >= 2 * {_n_sql("baseline")} AS sufficient FROM pb
"""


def experiment_duration(spark: SparkSession, data_dir: str, relative_mde: float = 0.1, alpha: float = 0.05,
                        power: float = 0.8) -> DataFrame:
    """Per platform: units per arm, mean daily users and the days needed to enrol both arms."""
    base = _platform_baseline(spark, data_dir)
    n = required_per_arm(F.col("baseline"), relative_mde, alpha, power)
    ev = app_events(spark, data_dir, ["user_id", "platform", "event_time"])
    daily = (ev.filter(F.col("user_id").isNotNull())
             .groupBy("platform", F.to_date("event_time").alias("day"))
             .agg(F.count_distinct("user_id").alias("dau"))
             .groupBy("platform").agg(F.avg("dau").alias("mean_daily_users")))
    out = base.select("platform", n.alias("n_per_arm")).join(
        daily, base["platform"].eqNullSafe(daily["platform"]), "inner").drop(daily["platform"])
    return out.select("platform", "n_per_arm", "mean_daily_users",
                      F.ceil(2 * F.col("n_per_arm") / F.col("mean_daily_users")).cast("int").alias("days"))


EXPERIMENT_DURATION_SQL = f"""
WITH {EXPERIMENT_CTES}, {PLATFORM_BASELINE_CTE},
d AS (SELECT platform, avg(dau) AS mean_daily_users FROM
        (SELECT platform, event_time::DATE AS day, count(DISTINCT user_id) AS dau FROM ev
         WHERE user_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT pb.platform, {_n_sql("baseline")} AS n_per_arm, d.mean_daily_users,
       ceil(2 * {_n_sql("baseline")} / d.mean_daily_users)::INTEGER AS days
FROM pb JOIN d ON pb.platform IS NOT DISTINCT FROM d.platform
"""

