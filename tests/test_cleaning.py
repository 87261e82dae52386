import datetime as dt

from pyspark.sql import functions as F

from ablift.operators import assignment, cleaning, decisions

BASE = dt.datetime(2025, 5, 5, 10, 0, 0)

# (insert_id, user, ms after BASE or None) -> global / per-user kept
PAYMENTS = [("p1", 1, 0), ("p2", 2, 200), ("p3", 1, 400), ("p4", 1, 700), ("p5", 1, 700), ("p1", 1, 5000), ("p6", 3, None)]
GLOBAL_KEPT = {"p1", "p4", "p6"}
PER_USER_KEPT = {"p1", "p2", "p3", "p4", "p6"}


def _payments(spark, shift_ms=0):
    rows = [(i, u, None if ms is None else BASE + dt.timedelta(milliseconds=ms + shift_ms), 1.0,
             "payments_all_2025-05-05_s000.csv", n + 2) for n, (i, u, ms) in enumerate(PAYMENTS)]
    return spark.createDataFrame(
        rows, "insert_id string, user_id long, ts timestamp_ntz, price_usd double, file_name string, line_no long"
    ).withColumn("price_usd", F.col("price_usd").cast("decimal(18,4)"))


def test_debounce_rules_across_bucket_edges(spark):
    for shift in (0, 59_700, 59_500):
        dedup = cleaning.dedup_payments(_payments(spark, shift))
        kept = {r.insert_id for r in cleaning.debounce_payments(dedup).collect()}
        per_user = {r.insert_id for r in cleaning.debounce_payments(dedup, partition_by=["user_id"]).collect()}
        assert kept == GLOBAL_KEPT and per_user == PER_USER_KEPT, shift


def test_dedup_keeps_earliest(spark):
    rows = cleaning.dedup_payments(_payments(spark)).where("insert_id = 'p1'").collect()
    assert len(rows) == 1 and rows[0].line_no == 2


def _snap(spark, rows):
    return spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, ampl_user_data string, file_name string, line_no long")


def test_assignment_outcomes(spark):
    day = ["users_all_2025-05-0%d_s000.csv" % d for d in (5, 6, 7)]
    t = lambda h: BASE + dt.timedelta(hours=h)
    a = lambda v: "{'exp_a': %s}" % v
    other, none = "{'exp_b': 1}", "{'country': 'US'}"
    rows = [
        (1, t(0), a(0), day[0], 2), (1, t(0), a(0), day[1], 2),
        (2, t(0), a(1), day[0], 3), (2, t(0), a(1), day[2], 3),
        (3, t(0), a(0), day[0], 4), (3, t(0), a(1), day[1], 4),
        (4, t(0), a(0), day[0], 5), (4, t(1), a(1), day[0], 6), (4, t(0), a(1), day[1], 5),
        (5, t(0), other, day[0], 7), (5, t(0), a(1), day[1], 7), (5, t(0), a(1), day[2], 7),
        (6, t(0), none, day[0], 8), (6, t(0), a(1), day[1], 8), (6, t(0), a(1), day[2], 8),
        (7, t(0), a(1), day[0], 9), (7, t(1), none, day[0], 10),
        (8, t(0), a(0), day[2], 11),
        (9, t(0), other, day[0], 12), (9, t(0), other, day[1], 12),
    ]
    latest = cleaning.latest_snapshot(cleaning.drop_unflagged(_snap(spark, rows)))
    got = {(r.user_id): (r.status, r.arm) for r in assignment.assignments(latest).where("experiment = 'exp_a'").collect()}
    assert got == {1: ("eligible", 0), 2: ("eligible", 1), 3: ("switched", None), 4: ("eligible", 1),
                   5: ("partly_unassigned", None), 6: ("eligible", 1), 7: ("eligible", 1), 8: ("eligible", 0)}


def test_verdict_rules(spark):
    cases = {
        "all_reject": [("REJECT", None)] * 2,
        "keep": [("REJECT", None), ("KEEP_RUNNING", None)],
        "pos": [("ACCEPT", "+"), ("REJECT", None)],
        "neg": [("ACCEPT", "-"), ("REJECT", None)],
        "mixed": [("ACCEPT", "+"), ("ACCEPT", "-")],
        "mixed_underpowered": [("ACCEPT", "+"), ("KEEP_RUNNING", "-")],
    }
    rows = [(e, f"t{i}", d, s) for e, rs in cases.items() for i, (d, s) in enumerate(rs)]
    df = spark.createDataFrame(rows, "experiment string, test_name string, decision string, direction string")
    got = {r.experiment: (r.verdict, r.effect, r.needs_review) for r in decisions.experiment_verdict(df).collect()}
    assert got == {"all_reject": ("REJECTED", None, False), "keep": ("KEEP_RUNNING", None, False),
                   "pos": ("ACCEPTED", "positive", False), "neg": ("ACCEPTED", "negative", False),
                   "mixed": ("ACCEPTED", "mixed", True), "mixed_underpowered": ("ACCEPTED", "mixed", True)}


def test_dates_of_file_names(spark):
    day = "2025-05-05"
    cases = {f"a_all_{day}_s000.csv": day, f"a_all_{day}.csv": day, f"a_{day}.csv": None, f"a_all_{day}.csv.gz": None, "a_all_2025-5-05.csv": None,
             "a_all_2025-02-30.csv": None, f"a_all_ {day}.csv": None, f"a_all_{day}T10.csv": None, "": None, ".csv": None, f"a_b.c_{day}": None}
    df = spark.createDataFrame([(n,) for n in cases], "file_name string")
    dated = cleaning.with_file_date(df)
    assert {r.file_name: r.date and str(r.date) for r in dated.collect()} == cases
    assert "regexp" not in dated._jdf.queryExecution().toString().lower() and "rlike" not in dated._jdf.queryExecution().toString().lower()
