import pyarrow as pa

from ablift.functions.entries import flags_of
from flag_rule import parse_payload


def test_plain_payloads_are_read_by_the_batch():
    # Made up for the test; the last four are left to the other readers.
    payloads = ["{'$exp_a': '1', 'b': 'x', 'exp_b$': false}", "{'exp_a': 1, 'exp_a$': ' -0 '}", "{'exp_a': '007', 'exp_b': 0.9, 'exp_c': null}", "{'b': true}",
                "{'exp_a': 1, 'b': 'x, y'}", "{'exp_a': 1}, {'exp_b': 1}", "{}", None]
    for batch in (pa.array(payloads), pa.array(["{'exp_z': 1}", *payloads]).slice(1)):
        got = [None if flags is None else dict(flags) for flags in flags_of(batch, "exp").to_pylist()]
        assert got[4:] == [None] * 4
        assert got[:4] == [{k: v for k, v in parse_payload(p).items() if k.startswith("exp")} for p in payloads[:4]]
    assert flags_of(pa.array([], pa.string()), "exp").to_pylist() == []
