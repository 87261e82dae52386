"""How experiments developed: arms compared as of every day of the period.

Nothing is analysed day by day.  A user's arm, eligibility and totals change only on
days of their own, so each user-day yields what it adds to its arm's sums and
what it takes away.  These changes are summed per day, and running sums over the few days
give the sizes, means and variances that an analysis after each of them would have found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ablift.functions.distributions import erfc_udf
from ablift.operators.parametric import t_statistics

METRICS = ("arpu", "messages", "user_retention")
# Running sums that go down again must return exactly to what they were.
EXACT = "decimal(38,8)"


def user_states(user_days: DataFrame) -> DataFrame:
    """Per user, day and experiment: ``arm``, ``counts`` (1 while eligible, else 0) and the metrics' values so far.

    Only experiments that assign a user on the very first day can ever count them, and
    do so until the first day on which the user's arm is another or none.
    """
    so_far = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = user_days.select("user_id", "date", "flags", "price_usd", "messages_count",
                             F.first("date").over(so_far).alias("first_date"), F.first("flags").over(so_far).alias("first_flags"))
    totals = begun.select(
        "user_id", "date", "flags", "first_flags",
        F.sum("price_usd").over(so_far).alias("arpu"), F.sum("messages_count").over(so_far).alias("messages"),
        F.max((F.col("date") == F.date_add("first_date", 1)).cast("int")).over(so_far).alias("user_retention"))
    by_experiment = totals.select("user_id", "date", "flags", *METRICS, F.explode("first_flags").alias("experiment", "flag"))
    stays = F.coalesce(F.try_element_at("flags", F.col("experiment")) == F.col("flag"), F.lit(False)).cast("int")
    until_now = Window.partitionBy("user_id", "experiment").orderBy("date")
    return by_experiment.select("user_id", "date", "experiment", F.col("flag").cast("int").alias("arm"), *METRICS, F.min(stays).over(until_now).alias("counts"))


def experiment_timeline(user_days: DataFrame) -> DataFrame:
    """Arms of every experiment and metric as the analysis would compare them after each day.

    ``as_of`` runs over all dates of ``user_days``; days before an experiment's first eligible
    user, and after its last, have no row.  A user who switches arm counts until then.  ``p_value`` is Welch's, and
    ``ratio_p_value`` tests whether users fall into both arms alike (chi-squared, one degree of freedom).
    """
    order = Window.partitionBy("user_id", "experiment").orderBy("date")
    parts = {"n": F.col("counts").cast("decimal(38,8)")}
    for metric in METRICS:
        value = F.col(metric).cast("decimal(18,4)") * F.col("counts")
        parts |= {f"{metric}_1": value.cast(EXACT), f"{metric}_2": (value * F.col(metric).cast("decimal(18,4)")).cast(EXACT)}
    states = user_states(user_days).select("user_id", "experiment", "arm", "date", *[c.alias(name) for name, c in parts.items()])
    changes = states.select("experiment", "arm", "date", *[(F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0))).cast(EXACT).alias(c) for c in parts])
    daily = changes.groupBy("experiment", "arm", "date").agg(*[F.sum(c).cast(EXACT).alias(c) for c in parts])

    # From here on there is one row per experiment, arm and date at most.
    dates = user_days.agg(F.collect_set("date").alias("dates"))
    grid = daily.select("experiment", "arm").distinct().crossJoin(dates).select("experiment", "arm", F.explode("dates").alias("date"))
    until = Window.partitionBy("experiment", "arm").orderBy("date")
    sums = grid.join(daily, ["experiment", "arm", "date"], "left").select(
        "experiment", "arm", F.col("date").alias("as_of"), *[F.coalesce(F.sum(c).over(until), F.lit(0)).cast(EXACT).alias(c) for c in parts])
    rows = sums.select("experiment", "arm", "as_of", "n", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_1").alias("total"), F.col(f"{m}_2").alias("squares")) for m in METRICS])).alias("m"))
    n, total = F.col("n"), F.col("m.total")
    spread = (n * F.col("m.squares") - total * total).cast("double")  # exactly 0 if all values are equal
    moments = rows.select("experiment", "m.metric", "as_of", "arm", n.cast("long").alias("n"), F.when(n > 0, total.cast("double") / n.cast("double")).alias("mean"),
                          F.when(n > 1, spread / (n.cast("double") * (n.cast("double") - 1))).alias("var"))
    arms = [F.max(F.when(F.col("arm") == arm, F.col(c))).alias(f"{c}_{x}") for c in ("n", "mean", "var") for arm, x in ((0, "a"), (1, "b"))]
    both = moments.groupBy("as_of", "experiment", "metric").agg(*arms).fillna(0, ["n_a", "n_b"]).where("n_a + n_b > 0").withColumn("delta", F.col("mean_b") - F.col("mean_a"))
    apart = F.abs(F.col("n_a") - F.col("n_b")) / F.sqrt(2.0 * (F.col("n_a") + F.col("n_b")))
    return t_statistics(both).select("as_of", "experiment", "metric", "n_a", "n_b", "mean_a", "mean_b", "delta", "p_value", erfc_udf(apart).alias("ratio_p_value"))
