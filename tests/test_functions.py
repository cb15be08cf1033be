"""Column functions: missing-value tokens, time texts, dates and city keys."""

import datetime as dt


from ordermart.functions import (MISSING_TOKENS, is_valid_timestamp_text, month_offset, normalize_nulls,
                                 parse_timestamp)
from ordermart.functions.text import city_key, city_key_text


def test_tokens_whole_cell_only(spark):
    cells = list(MISSING_TOKENS) + [" NA", "na", "Null", "N/A ", "x", None]
    df = spark.createDataFrame([(c, 1) for c in cells], "s string, n int")
    out = [r["s"] for r in normalize_nulls(df).collect()]
    assert out[:len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == [" NA", "na", "Null", "N/A ", "x", None]
    twice = normalize_nulls(normalize_nulls(df)).collect()
    assert [r["s"] for r in twice] == out
    assert len(MISSING_TOKENS) == 19


def test_timestamp_rules(spark):
    cases = {
        "2018-01-01": dt.datetime(2018, 1, 1),
        "2018-01-01 10:11:12": dt.datetime(2018, 1, 1, 10, 11, 12),
        "2018-01-01T10:11:12": dt.datetime(2018, 1, 1, 10, 11, 12),
        "2018-01-01 10:11:12.5": dt.datetime(2018, 1, 1, 10, 11, 12, 500000),
        "2018-01-01 10:11:12.123456": dt.datetime(2018, 1, 1, 10, 11, 12, 123456),
        "2017-10-15 00:30:00": dt.datetime(2017, 10, 15, 0, 30),
        "2018-02-30 00:00:00": None, "2018-13-01": None, "0000-01-01": None, "2018-01-01 24:00:00": None,
        "2018-01-01 10:60:00": None, "31/01/2018 08:15:00": None, "yesterday": None, "2018-1-01": None,
        "2018-01-01 10:11:12.1234567": None, "0000-00-00 00:00:00": None, "2018-01-01 1:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    rows = df.select("s", parse_timestamp("s").alias("t"), is_valid_timestamp_text("s").alias("ok")).collect()
    for r in rows:
        if r["s"] is None:
            assert r["t"] is None and r["ok"] is None
        else:
            assert r["t"] == cases[r["s"]], r["s"]
            assert r["ok"] == (cases[r["s"]] is not None)


def test_timestamps_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        t = spark.createDataFrame([("2018-11-04 00:30:00",)], "s string").select(parse_timestamp("s")).collect()[0][0]
        assert t == dt.datetime(2018, 11, 4, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_month_offset(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 31), dt.date(2019, 2, 1))], "a date, b date")
    assert df.select(month_offset("b", "a")).collect()[0][0] == 13


def test_city_key(spark):
    assert city_key_text("  São   Paulo ") == "sao paulo"
    assert city_key_text("SAO PAULO") == "sao paulo"
    assert city_key_text("itajun d'oeste") == "itajun d'oeste"
    assert city_key_text("ﬁgueira") == "figueira"
    df = spark.createDataFrame([("Goiânia",), (None,), ("   ",)], "c string")
    assert [r[0] for r in df.select(city_key("c")).collect()] == ["goiania", None, ""]


def test_time_text_with_line_break_is_rejected(spark):
    from ordermart.functions.timestamps import parse_timestamp
    rows = spark.createDataFrame([("2018-01-01\n",), ("2018-01-01",)], "t string").select(parse_timestamp("t").alias("p")).collect()
    assert rows[0]["p"] is None and rows[1]["p"] is not None


def test_time_between_ignores_session_zone(spark):
    from ordermart.functions.timestamps import micros_between
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # its clocks changed between these times
    try:
        times = spark.sql("SELECT timestamp_ntz'2018-11-03 23:30:00' AS a, timestamp_ntz'2018-11-04 00:30:00.5' AS b")
        assert times.select(micros_between("b", "a")).first()[0] == 3_600_500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
