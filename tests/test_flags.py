from pyspark.sql import functions as F

from ablift.functions.flags import flags_column, is_plain, payload_problem, reader_flags, with_flags
from flag_rule import parse_payload

# Payloads are made up for the test.
CASES = [
    ("{'$exp_a': 1, 'exp_a': 0}", {"exp_a": False}),
    ("{'a': '1', 'b': 1, 'c': '2', 'd': '-1', 'e': true, 'f': 1.9}", dict.fromkeys("abcdef", True)),
    ("{'a': '0', 'b': 0, 'c': false, 'd': 0.7}", dict.fromkeys("abcd", False)),
    ("{'a': null, 'b': '', 'c': 'off', 'd': 'true', 'e': '0.7', 'f': [1], 'g': {'x': 1}}", dict.fromkeys("abcdefg", None)),
    ("{'a': ' 7 ', 'a$': '0'}", {"a": False}),
    ("None", None), ("True", None), ("", None), (None, None), ("{'city': 'Qal'at Sura'}", None),
    ('{"exp_a": 1} x', None), ('{"exp_a": 1}}', None), ('{"exp_a": 1} {"exp_b": 1}', None), ('{"exp_a": 1}, {"exp_b": 1}', None),
    ('{"exp_a": 1}]', None), ('{"exp_a": 1},{}] x', None), ('{"exp_a": NaN}', None), ('{"exp_a": Infinity}', None),
    ('{"exp_a": {"x": 1, "x": 2}, "exp_b": 1}', {"exp_a": None, "exp_b": True}), ("{}", {}),
    ("[1, 2]", None), ('{"$exp_b": "1"}', {"exp_b": True}),
]


def test_flag_values(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "ampl_user_data string")
    got = [None if r.flags is None else dict(r.flags) for r in with_flags(df).collect()]
    assert got == [e for _, e in CASES]
    assert got == [parse_payload(text) for text, _ in CASES]


def test_problem_reasons(spark):
    rows = [(None,), ("",), ("  ",), ("[1]",), ("5",), ("None",), ("{'a': 'it's'}",), ("{'a': 1}",), ("{'a': 1} x",), ("null",), ("5 6",), ("NaN",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(payload_problem(F.col("p"))).collect()]
    assert got == ["null", "empty", "empty", "not_object", "not_object", "not_json", "not_json", None, "not_json", "not_object", "not_json", "not_json"]


def test_matches_brute_force_on_tables(spark, data_dir):
    for sub in ("sf0.001",):
        df = spark.read.parquet(f"{data_dir}/{sub}/user_snapshots.parquet").select("ampl_user_data").distinct()
        for r in with_flags(df).collect():
            got = None if r.flags is None else dict(r.flags)
            assert got == parse_payload(r.ampl_user_data), r.ampl_user_data


def test_quarantine_equals_null_flags(spark, data_dir):
    from ablift.operators import cleaning
    snaps = spark.read.parquet(f"{data_dir}/sf0.001/user_snapshots.parquet")
    bad = cleaning.payload_validation(snaps).select("file_name", "line_no")
    null = cleaning.parse_flags(snaps).where(F.col("flags").isNull()).select("file_name", "line_no")
    assert bad.exceptAll(null).count() == 0 and null.exceptAll(bad).count() == 0


def test_only_keys_with_a_prefix(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "ampl_user_data string")
    got = [None if r.flags is None else dict(r.flags) for r in with_flags(df, prefix="exp").collect()]
    assert got == [e if e is None else {k: v for k, v in e.items() if k.startswith("exp")} for _, e in CASES]


def test_plain_payloads_need_no_reader(spark):
    # Made up for the test: what the patterns read themselves, and what looks much like it.
    plain = ["{'exp': '+5'}", "{'exp': '--5'}", "{'exp': ' 12 '}", "{'exp': '1 2'}", "{'exp': -0.5, 'b': 0}", "{'exp': 0.999999999999999}",
             "{'exp$$': 1, '$exp': 0, 'exp_b': '2'}", "{'a':'x', ':b': 1}", "{'$$': 1,'':2}", "{'exp_a': 'b', 'exp_b': 'exp_c', 'exp_c$d$': 3}",
             "{'exp': '007', 'expo': '000'}", "{'x': 'exp', 'expo': null}", "{'exp': '', 'exp_b': '-', 'exp_c': '-7', 'exp_d': '1.0'}"]
    other = ["{}", "{'a':1,}", "{'exp': 007}", "{'exp': 1}\n", "{'exp': 'x\ty'}", "{'exp': 1.0e5}", "{'exp': 1.}", "{'exp': .5}", "{'exp' : 1}",
             "{'exp': True}", "{'exp': [1], 'exp_b': 0}", "{'exp': 'a\\\\b'}", "{'exp': 1 'b': 2}", "{'exp': 123456789012345678901234567890}"]
    df = spark.createDataFrame([(t,) for t in plain + other], "p string").coalesce(1)
    p = F.col("p")
    rows = df.select(is_plain(p), flags_column(p), reader_flags(p, ""), flags_column(p, "exp"), reader_flags(p, "exp")).collect()
    assert [r[0] for r in rows] == [True] * len(plain) + [False] * len(other)
    for text, r in zip(plain + other, rows, strict=True):
        assert r[1] == r[2] and r[3] == r[4], text


def test_plain_flags_take_one_pass():
    assert str(flags_column(F.col("p"), "exp")).count("regexp_extract_all") == 1
