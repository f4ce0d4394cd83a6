import math
import random

from pyspark.sql import functions as F

from custodian.functions.jsnumber import js_number
from custodian.functions.jsontext import js_number_text, js_string
from custodian.functions.money import money_text
from custodian.functions.timetext import locale_datetime_text, typed_time
from tests.jsref import js_number_text as ref_text
from tests.jsref import to_fixed2


def _values():
    rng = random.Random(3)
    vals = [0.0, -0.0, 1.0, 900.0, 12345678.5, 0.1, 0.30000000000000004, 1e21, 1e-7, 1.5e-7, 1e-6, 123456789012345680000.0,
            2.5, -2.0, 1.005, 2.675, 0.125, -0.125, 1234.5, 99.99, 5e-324, 1.7976931348623157e308, 1e20, 0.000001234, 2e23]
    for _ in range(8000):
        kind = rng.randrange(5)
        if kind == 0:
            vals.append(round(rng.uniform(-1000, 1000), rng.randrange(0, 7)))
        elif kind == 1:
            vals.append(rng.uniform(-1e6, 1e6))
        elif kind == 2:
            vals.append(rng.randrange(-10**6, 10**6) / 8)
        elif kind == 3:
            vals.append(10 ** rng.uniform(-307, 308))
        else:
            vals.append(10 ** rng.uniform(-12, 25) * rng.choice((1, -1)))
    return vals


def test_number_text_matches_javascript_layout(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(js_number_text(F.col("x"))).collect()]
    bad = [(v, g, ref_text(v)) for v, g in zip(vals, got) if g != ref_text(v)]
    assert [b for b in bad if abs(b[0]) < 1e17] == []
    assert all(float(g) == v and len(g) == len(want) for v, g, want in bad) and len(bad) <= len(vals) // 1000, bad


def test_money_text_rounds_exact_binary_half_away(spark):
    vals = [v for v in _values() if abs(v) < 1e21] + [1234567890123456.75, -4398046511104.995, 2.0**40, 999999999999999.9]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(money_text(F.col("x"))).collect()]
    assert [(v, g) for v, g in zip(vals, got) if g != to_fixed2(v)] == []
    fixed = {1.005: "1.00", 2.675: "2.67", 0.125: "0.13", 1234.5: "1234.50"}
    df2 = spark.createDataFrame([(k,) for k in fixed], "x double")
    assert [r[0] for r in df2.select(money_text(F.col("x"))).collect()] == list(fixed.values())


def test_js_number_parsing(spark):
    cases = {
        "": 0.0, "  ": 0.0, " 7 ": 7.0, "1e2": 100.0, "0x10": 16.0, "0o17": 15.0, "0b101": 5.0, "2.5": 2.5,
        "-2": -2.0, ".5": 0.5, "5.": 5.0, "+3": 3.0, "Infinity": math.inf, "-Infinity": -math.inf,
        "5d": None, "inf": None, "1,50": None, "$3": None, "NaN": None, "abc": None, "-0x10": None, "1e": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict((r[0], r[1]) for r in df.select("t", js_number(F.col("t"))).collect())
    assert got == cases


def test_js_string_escapes(spark):
    # Made-up strings exercising each escape rule.
    texts = ['a"b', "back\\slash", "line\nbreak", "tab\t", "\x01\x1f", "ünï", " ", None]
    want = ['"a\\"b"', '"back\\\\slash"', '"line\\nbreak"', '"tab\\t"', '"\\u0001\\u001f"', '"ünï"', '" "', "null"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(js_string(F.col("t"))).collect()] == want


def test_typed_times(spark):
    times = {
        "2026-03-07": "3/7/2026, 12:00:00 AM",
        "2026-03-07 14:30": "3/7/2026, 2:30:00 PM",
        "2026-03-07T14:30Z": "3/7/2026, 2:30:00 PM",
        "2026-03-07T14:30:05": "3/7/2026, 2:30:05 PM",
        "2026-03-07 14:30:05.123456789Z": "3/7/2026, 2:30:05 PM",
        "2026-03-07 23:30-02:15": "3/8/2026, 1:45:00 AM",
        "2026-03-07T14:30+0530": "3/7/2026, 9:00:00 AM",
        "2026-02-30 10:00": None,
        "2026-03-07  14:30": None,
        "2026-03-07 24:00": None,
        "2026-03-07 2:30": None,
        "2026-03-07 14:30\n": None,
        "2026-03-07T": None,
        "tomorrow": None,
        "": None,
    }
    table = spark.createDataFrame([(t,) for t in times] + [(None,)], "t string")
    assert [r[0] for r in table.select(locale_datetime_text(typed_time(F.col("t")))).collect()] == [*times.values(), None]
