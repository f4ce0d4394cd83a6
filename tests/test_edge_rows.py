"""Rows at the edge of what the rules allow; all of them are made up for the tests."""

import datetime as dt
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.hexcodes import is_address
from custodian.jobs import labels
from custodian.plans import batches, logs

NOW = dt.datetime(2026, 3, 1)


def word(n):
    return f"{n:064x}"


def test_bad_logs_do_not_stop_the_query(spark):
    topic = "0x" + "1" * 64
    updated, registered = [K.TOPIC_UPDATED, topic, topic], [K.TOPIC_REGISTERED, topic, topic]
    note = word(2) + "6869".ljust(64, "0")
    rows = [
        ("0xA", 0, updated, "0x" + word(3) + word(1_770_000_000) + word(96) + note, NOW),
        ("0xa", 0, updated, "0x" + word(3) + word(1_770_000_000) + word(96) + note, NOW + dt.timedelta(hours=1)),
        ("0xa", 1, updated, "0x" + word(3) + word(1_770_000_000) + word(96) + word(2**62) + "0" * 64, NOW),
        ("0xa", 2, updated, "0x" + word(3) + word(2**62) + word(96) + note, NOW),
        ("0xa", 3, registered, "0x" + word(2**63 - 1), NOW),
        ("0xa", 4, ["0x1234"], "0x", NOW),
        ("0xa", 5, [], "0x", NOW),
    ]
    table = spark.createDataFrame(rows, "ledger string, seq long, topics array<string>, data string, ingested_at timestamp")
    found = {r["seq"]: (r["error"], r["note"]) for r in logs.decode(logs.distinct_logs(table)).collect()}
    bad = ("malformed", None)
    assert found == {0: (None, "hi"), 1: bad, 2: bad, 3: bad, 4: ("unknown event", None), 5: bad}
    assert logs.distinct_logs(table).count() == 6


def test_large_and_fine_prices_stay_in_the_total(spark):
    table = spark.createDataFrame([(1, 1e17), (3, 0.000000000001), (2, 0.125), (1, None)], "q int, p double")
    total = table.agg(batches.exact_total(F.col("q"), F.col("p"))).first()[0]
    assert total == Decimal("100000000000000000.250000000003")


def test_totals_take_every_quantity_and_price(spark):
    def total(*lines):
        table = spark.createDataFrame(list(lines), "q int, p double")
        return table.agg(batches.total_value(F.col("q"), F.col("p"))).first()[0]

    most = 2**31 - 1
    assert total((10_000_000, 999.99), (most, 0.01), (-most - 1, 0.01)) == Decimal("9999899999.99")
    assert total((most, 1e8)) == Decimal("214748364700000000.00")
    assert total((most, 1e-13), (1, 0.0047852516353)) == Decimal("0.01")
    assert total((1, 0.995), (-1, 1.0), (-1, 1.0)) == Decimal("-1.01")
    assert total((1, 1.005)) == Decimal("1.01") and total((1, -1.005)) == Decimal("-1.01")
    assert total((1, 1e18)) is None and total((most, 1e17)) is None
    assert total((1, float("nan")), (2, float("inf")), (1, 2.5)) == Decimal("2.50")
    assert total((1, None)) is None and total((None, 1.0)) is None


def test_address_followed_by_a_line_break_is_no_address(spark):
    table = spark.createDataFrame([("0x" + "a" * 40,), ("0x" + "a" * 40 + "\n",)], "a string")
    assert [r[0] for r in table.select(is_address(F.col("a"))).collect()] == [True, False]


def test_catalog_appends_and_missing_catalog(spark, tiny_dir, tmp_path):
    existing = labels.read_catalog(spark, tiny_dir).count()
    once = labels.append_catalog(spark, tiny_dir, str(tmp_path / "out")).count()
    twice = labels.append_catalog(spark, tiny_dir, str(tmp_path / "out")).count()
    assert twice - once == once - existing > 0
    (tmp_path / "bare").mkdir()
    shutil.copy(f"{tiny_dir}/label_requests.parquet", tmp_path / "bare")
    assert labels.read_catalog(spark, str(tmp_path / "bare")).count() == 0
    assert labels.append_catalog(spark, str(tmp_path / "bare")).count() == once - existing
