"""Experiment effects broken down by product, by day since joining,
by user segment and by the arm of another experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ablift.functions.distributions import erfc_udf
from ablift.functions.flags import allow_repeated_keys, parsed_payload
from ablift.operators.assignment import eligible
from ablift.operators.metrics import GROUP, arm_summary
from ablift.operators.parametric import t_statistics

SEGMENTS = ("country", "platform")


def revenue_by_product(clean: DataFrame, payments: DataFrame, latest: DataFrame, assign: DataFrame) -> DataFrame:
    """Revenue, payments and payers per experiment, arm, product and store.

    ``clean`` are the payments that count, ``payments`` their full lines with product
    and store.  Only payments on a user's snapshot days count.  They are summed per user
    before they meet the experiments, of which a user has several.
    """
    lines = payments.groupBy("file_name", "line_no").agg(F.min(F.struct("product_sku", "store")).alias("bought"))
    per_user = (
        clean.join(latest.select("user_id", "date"), ["user_id", "date"], "left_semi")
        .join(lines, ["file_name", "line_no"])
        .groupBy("user_id", "bought.product_sku", "bought.store")
        .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("price_usd"), F.lit(0)).alias("revenue"))
    )
    users = eligible(assign)
    sizes = users.groupBy("experiment", "arm").agg(F.count(F.lit(1)).alias("users"))
    totals = users.join(per_user, "user_id").groupBy("experiment", "arm", "product_sku", "store").agg(
        F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("payers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    return totals.join(sizes, ["experiment", "arm"]).select(
        "experiment", F.col("arm").cast("int").alias("arm"), "product_sku", "store", "payments", "payers", "revenue",
        (F.col("revenue").cast("double") / F.col("users")).alias("revenue_per_user"))


def retention_curve(latest: DataFrame, assign: DataFrame) -> DataFrame:
    """Share of each arm's users who are back exactly N days after their first day.

    A user counts for as many days as the data reach past the first one.  Users
    are counted by first day before the days are laid out.
    """
    users = eligible(assign)
    first = latest.groupBy("user_id").agg(F.min("date").alias("first_date"))
    until = F.datediff(latest.agg(F.max("date")).scalar(), F.col("first_date"))
    joined = users.join(first, "user_id").groupBy("experiment", "arm", "first_date").agg(F.count(F.lit(1)).alias("users"))
    observed = joined.select("experiment", "arm", "users", F.explode(F.sequence(F.lit(0), until)).alias("day_n"))
    visits = latest.select("user_id", "date").join(first, "user_id").select("user_id", F.datediff("date", "first_date").alias("day_n"))
    back = users.join(visits, "user_id").groupBy("experiment", "arm", "day_n").agg(F.count(F.lit(1)).alias("retained"))
    curve = observed.groupBy("experiment", "arm", "day_n").agg(F.sum("users").alias("users")).join(back, ["experiment", "arm", "day_n"], "left")
    retained = F.coalesce("retained", F.lit(0))
    return curve.select("experiment", F.col("arm").cast("int").alias("arm"), "day_n", "users", retained.alias("retained"), (retained / F.col("users")).alias("share"))


def payload_text(payload: F.Column, key: str) -> F.Column:
    """A payload entry that is text, by its key without ``$``; the later of two wins."""
    entries = F.filter(F.map_entries(parsed_payload(payload)), lambda e: F.btrim(e["key"], F.lit("$")) == key)
    value = F.try_element_at(entries, F.lit(-1))["value"]
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def user_segments(latest: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each user's country and platform, from the snapshot of the last day."""
    allow_repeated_keys(snapshots.sparkSession)
    last = latest.groupBy("user_id").agg(F.max_by(F.struct("file_name", "line_no"), "date").alias("l")).select("user_id", "l.*")
    payloads = snapshots.join(last, ["user_id", "file_name", "line_no"], "left_semi").groupBy("user_id").agg(F.min("ampl_user_data").alias("payload"))
    return payloads.select("user_id", *[payload_text(F.col("payload"), s).alias(s) for s in SEGMENTS])


def segment_effects(samples: DataFrame, segments: DataFrame) -> DataFrame:
    """Arm sizes, means and Welch's p-value of every metric per country and per platform."""
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("dimension"), F.col(s).alias("segment")) for s in SEGMENTS]))
    split = samples.join(segments, "user_id", "left").select(*GROUP, "arm", "value", sides.alias("side")).select("*", "side.*")
    keys = [*GROUP, "dimension", "segment"]
    return t_statistics(arm_summary(split, keys)).select(*keys, "n_a", "n_b", "mean_a", "mean_b", "delta", "p_value")


def experiment_interactions(wide: DataFrame, metric: str = "arpu") -> DataFrame:
    """Users and mean of a metric in the four arm combinations of every two experiments.

    ``interaction`` is how much the second experiment's treatment changes the first
    one's effect, and ``p_independent`` tests whether users' arms in the two are
    independent.  Users in the same arms of the same experiments are summed up before
    experiments are paired, so pairs are built per set of arms, not per user.
    """
    users = wide.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("experiment", "arm"))).alias("arms"), F.max(F.col(metric).cast("double")).alias("value"))
    alike = users.groupBy("arms").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v"))
    pairs = (
        alike.select("n", "m", "v", "arms", F.posexplode("arms").alias("place", "one"))
        .select("n", "m", "v", "one", F.explode(F.slice("arms", F.col("place") + 2, F.size("arms"))).alias("two"))
        .select("n", "m", "v", F.col("one.experiment").alias("experiment_1"), F.col("two.experiment").alias("experiment_2"), (F.col("one.arm") * 2 + F.col("two.arm")).alias("cell"))
    )
    names = ["experiment_1", "experiment_2"]
    cell = Window.partitionBy(*names, "cell")
    centred = pairs.withColumn("mean", F.sum(F.col("n") * F.col("m")).over(cell) / F.sum("n").over(cell))
    squares = F.col("n") * (F.col("v") + (F.col("m") - F.col("mean")) * (F.col("m") - F.col("mean")))
    cells = {"00": 0, "01": 1, "10": 2, "11": 3}
    table = centred.groupBy(*names).agg(*[
        column for k, i in cells.items() for column in (
            F.coalesce(F.sum(F.when(F.col("cell") == i, F.col("n"))), F.lit(0)).alias(f"n_{k}"),
            F.max(F.when(F.col("cell") == i, F.col("mean"))).alias(f"mean_{k}"),
            F.sum(F.when(F.col("cell") == i, squares)).alias(f"squares_{k}"))])
    n = {k: F.col(f"n_{k}").cast("double") for k in cells}
    mean = {k: F.col(f"mean_{k}") for k in cells}
    spread = sum((F.when(n[k] >= 2, F.try_divide(F.col(f"squares_{k}"), n[k] * (n[k] - 1))) for k in cells), F.lit(0.0))
    crossed = n["00"] * n["11"] - n["01"] * n["10"]
    margins = (n["00"] + n["01"]) * (n["10"] + n["11"]) * (n["00"] + n["10"]) * (n["01"] + n["11"])
    chi_squared = F.try_divide(crossed * crossed * (n["00"] + n["01"] + n["10"] + n["11"]), margins)
    return table.withColumn("x", F.sqrt(chi_squared / 2)).select(
        *names, *[f"n_{k}" for k in cells], *[f"mean_{k}" for k in cells],
        (mean["11"] - mean["01"] - (mean["10"] - mean["00"])).alias("interaction"), F.sqrt(spread).alias("interaction_se"),
        F.when(F.col("x").isNotNull(), erfc_udf("x")).alias("p_independent"))
