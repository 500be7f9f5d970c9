"""Column helpers: trimming, exact products, rounding, number text, open ends."""

from __future__ import annotations

from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from chargeflow.functions.columns import clean, clean_key_sql, exact_amount, plain_number, round_half_up
from chargeflow.operators.subscriptions import resolve_open_end, subscription_status
from tests.builders import ts


def test_clean_trims_control_characters_and_blanks(spark):
    df = spark.createDataFrame([("\t ab \x00",), ("   ",), ("",), (None,), ("a b",)], "v string")
    got = [r[0] for r in df.select(clean("v")).collect()]
    assert got == ["ab", None, None, None, "a b"]


def test_keys_are_trimmed_like_all_other_text(spark):
    # Values made up for the test.
    values = [None, "", "  ", "a", "  a b ", "\ta", "a\n", "a \x00 ", "\x01 a\x1f", "\x00 \x00", "é ", "é\x02", "!", "\x7f"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", F.expr(clean_key_sql("v")).alias("key"), clean("v").alias("text"))
    for row in rows.collect():
        expected = (row.v or "").strip("".join(map(chr, range(0x21)))) or None
        assert (row.key, row.text) == (expected, expected)


def test_exact_amount_is_exact_and_rounds_half_away_from_zero(spark):
    rows = [
        ("0.0049999", 1, 2, "0.00"),
        ("0.005", 1, 2, "0.01"),
        ("-0.005", 1, 2, "-0.01"),
        ("12.5", 1, 0, "13.00"),
        ("1.25", 1, 1, "1.30"),
        ("0.000000000000000001", 2000000000000, 2, "0.00"),
        ("5490.91", 2000000000000, 2, "10981820000000000.00"),
        ("-2.345", 3, 2, "-7.04"),
    ]
    df = spark.createDataFrame(
        [(Decimal(p), q, n) for p, q, n, _ in rows], "price decimal(28,18), qty bigint, places int")
    out = df.select(exact_amount("price", "qty").alias("exact")).withColumn("places", F.lit(None))
    exact = [r[0] for r in df.select(exact_amount("price", "qty")).collect()]
    assert exact[5] == Decimal("0.000002")
    assert exact[6] == Decimal("10981820000000000")
    rounded = [r[0] for r in df.withColumn("exact", exact_amount("price", "qty"))
               .select(round_half_up("exact", "places")).collect()]
    assert [str(v) for v in rounded] == [want for *_, want in rows]
    assert out.schema["exact"].dataType.simpleString() == "decimal(38,18)"


def test_exact_amount_overflow_gives_null(spark):
    df = spark.createDataFrame([(Decimal("9999999999.5"), 9000000000000000000)], "price decimal(28,18), qty bigint")
    assert df.select(exact_amount("price", "qty")).first()[0] is None


def test_amounts_of_twenty_digits_keep_every_place(spark):
    rows = [(Decimal("5000000000"), 10**10), (Decimal("-5000000000.000000000000000001"), 10**10 + 1),
            (Decimal("9.999999999999999999"), 9 * 10**18), (Decimal("-7000000000.1"), -(10**10))]
    df = spark.createDataFrame(rows, "price decimal(28,18), qty bigint")
    with localcontext(prec=60):
        assert [r[0] for r in df.select(exact_amount("price", "qty")).collect()] == [p * q for p, q in rows]


def test_plain_number_needs_no_session_setting(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(Decimal("0"),), (Decimal("0.0000001"),), (Decimal("1234567.5"),)], "v decimal(38,18)")
        assert [r[0] for r in df.select(plain_number("v")).collect()] == ["0", ".0000001", "1234567.5"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_plain_number_text(spark):
    df = spark.createDataFrame(
        [(Decimal(v),) for v in ["2.50", "0.5", "-0.5", "3.000", "10", "0", "-12.250"]], "v decimal(38,18)")
    got = [r[0] for r in df.select(plain_number("v")).collect()]
    assert got == ["2.5", ".5", "-.5", "3", "10", "0", "-12.25"]
    ints = spark.createDataFrame([(10,), (0,), (2000000000000,)], "v bigint")
    assert [r[0] for r in ints.select(plain_number("v")).collect()] == ["10", "0", "2000000000000"]


def test_century_starts_mean_no_end(spark):
    ends = {"2200-01-01 00:00:00": "2100-01-01 00:00:00", "2050-01-01 00:00:00": "2050-01-01 00:00:00",
            "2200-01-02 00:00:00": "2200-01-02 00:00:00"}
    df = spark.createDataFrame([(ts(e),) for e in ends], "v timestamp_ntz")
    assert [r[0] for r in df.select(resolve_open_end("v")).collect()] == [ts(e) for e in ends.values()]


def test_status_needs_a_forward_validity_and_no_cancellation(spark):
    day = lambda d: ts(f"2026-05-{d:02d} 00:00:00")
    df = spark.createDataFrame([(day(4), day(3), None), (day(4), None, "n"), (None, day(3), "y"), (day(2), day(3), "x")],
                               "a timestamp_ntz, b timestamp_ntz, c string")
    assert [r[0] for r in df.select(subscription_status("a", "b", "c")).collect()] == ["INACTIVE", "ACTIVE", "INACTIVE", "ACTIVE"]
