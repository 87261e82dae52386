"""Secret scans against Python's regular expressions. All credentials are made up for the test."""

import hashlib
import random
import re

import pytest

from ablift.llm import secrets
from ablift.llm.lookups import look_up

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kind string, start string, value string, match string"
ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
OPAQUE = "qZ81hB7xKw02LmPt5RyVn"


def plain_spans(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16])


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    parts = ["password", "API_KEY", "apikey", "Token", "=", ":", " ", "'", '"', "AKIA", "AKIAQ7EXAMPLE4ZZ90", "deadbeef00112233", "0a1b", "é", "日本", "\n", "secret",
             "abcdefghijkl", "Zz9/+_.=-", "𝒳", "ſecret=aaaaaaaaaaaaaaa", "word"]
    return ["".join(chance.choices(parts, k=chance.randint(0, 60))) for _ in range(300)] + [None, "", "   ", "token=secret=abcdefghijklmnop", "password=token:abcdefghijklmnop", "deadbeef00112233 " * 3000]


def test_named_kinds_equal_a_plain_search(spark, texts, tmp_path):
    rows = [(i, t, None, None if i % 9 == 0 else f"s{i % 4}", None, "k", "s", "v", "m") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[3]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = secrets.document_secrets(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = plain_spans(texts[r.doc_id] or "")
        joined = ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[3] == k for s in spans) for k in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("opaque")] == [s for s in joined.split(",") if s]


def test_opaque_tokens_count_by_owner(spark):
    """The same token is a live credential with one owner and an example with many."""
    own, copied = OPAQUE, OPAQUE[::-1]
    rows = [(1, f"call {own} now", "a"), (2, f"{own}", "a"), (3, None, "a")] + [(i, f"see {copied}, password={'x' * 12}", f"o{i % 5}") for i in range(10, 40)]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    opaque = [(r.doc_id, r.start, r.stop, r.n_repositories, r.n_owners, r.copied) for r in got if r.kind == "opaque"]
    assert sorted(opaque) == [(1, 5, 26, 2, 1, False), (2, 0, 21, 2, 1, False)]
    named = [r for r in got if r.kind == "assign"]
    assert len(named) == 30 and all((r.n_repositories, r.n_owners, r.copied) == (30, 5, True) for r in named)


def test_no_documents(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_look_up_keeps_rows_without_a_match(spark):
    rows = spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(50)], "i long, k string")
    got = look_up(rows, spark.createDataFrame([("a", 5)], "k string, n long"), ["k"], ["i"])
    assert sorted((r.i, r.n) for r in got.collect()) == [(i, 5 if i % 2 else None) for i in range(50)]
