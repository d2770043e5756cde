import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from kursbook.functions import dates, keys, text


def test_date_spine_is_empty_for_reversed_bounds(spark):
    assert dates.date_spine(spark, dt.date(2020, 1, 2), dt.date(2020, 1, 1)).count() == 0
    assert dates.date_spine(spark, dt.date(2019, 1, 1), dt.date(2022, 12, 31)).count() == 1461


def test_date_attributes_of_leap_day(spark):
    row = dates.date_attributes(spark.createDataFrame([(dt.date(2020, 2, 29),)], "day date")).first()
    assert (row.date_id, row.day_of_year, row.day_of_quarter, row.month_of_quarter, row.quarter) == (20200229, 60, 60, 2, 1)
    assert (row.last_of_month, row.first_of_quarter, row.last_of_quarter) == (dt.date(2020, 2, 29), dt.date(2020, 1, 1), dt.date(2020, 3, 31))


def test_localized_names_and_week_numbers(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 15),), (dt.date(2021, 1, 1),), (dt.date(2021, 1, 3),)], "day date")
    rows = {r.day: r for r in dates.date_display_columns(dates.localized_date_names(df, culture="ru-ru")).collect()}
    assert rows[dt.date(2020, 1, 15)].day_name == "среда"
    assert rows[dt.date(2020, 1, 15)].month_name == "Январь"
    assert rows[dt.date(2021, 1, 1)].week_of_year == 1
    assert rows[dt.date(2021, 1, 3)].week_of_year == 2
    assert rows[dt.date(2020, 1, 15)].russian_date == "15.01.2020"


def test_date_key_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 31),)], "day date")
    row = df.select(dates.date_key("day").alias("k")).select("k", dates.key_to_date("k").alias("d"), dates.key_quarter("k").alias("q")).first()
    assert (row.k, row.d, row.q) == (20201231, dt.date(2020, 12, 31), 4)


def test_identity_hash_matches_known_value(spark):
    row = spark.range(1).select(keys.hash_key(F.lit(20200115), F.lit(1)).alias("k")).first()
    assert row.k == "996b3220869f11186e6913d6cf093188"


def test_money_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("-0.0050"),), (Decimal("2.0050"),), (Decimal("100"),)], "v decimal(19,4)")
    assert [r.t for r in df.select(keys.money_text(F.col("v")).alias("t")).collect()] == ["-0.01", "2.01", "100.00"]


def test_version_key_hashes_null_amount(spark):
    df = spark.createDataFrame([(1, 20200101, 1, None)], "t long, d int, l int, v decimal(19,4)")
    c = F.col
    row = df.select(keys.version_key(c("t"), c("d"), c("l"), c("v"), F.lit(None), F.lit(None), F.lit(None)).alias("k")).first()
    assert row.k is not None and len(row.k) == 32


def test_plain_decimal(spark):
    df = spark.createDataFrame(
        [(Decimal("0.00000010000"),), (Decimal("100"),), (Decimal("0"),), (Decimal("-12.50"),), (None,), (Decimal("250.0005"),)],
        "v decimal(36,16)",
    )
    out = [r.t for r in df.select(text.plain_decimal(F.col("v")).alias("t")).collect()]
    assert out == ["0.0000001", "100", "0", "-12.5", None, "250.0005"]


def test_split_items_and_integers(spark):
    df = spark.createDataFrame([(" a, ,b,,a ",), (None,)], "s string")
    out = df.select(text.split_items(F.col("s")).alias("x")).collect()
    assert out[0].x == ["a", "b", "a"] and out[1].x is None
    nums = spark.createDataFrame([("12",), ("-3",), ("x1",), ("99999999999999999999",), ("1.5",)], "s string")
    kept = [r.s for r in nums.filter(text.is_integer_text(F.col("s"))).collect()]
    assert kept == ["12", "-3"]


def test_name_and_tax_number_normalisation(spark):
    # Made-up names: one composed, one decomposed with doubled spaces.
    df = spark.createDataFrame([("Ёлкин  Пётр ", " 1234 5678 9012"), ("Ёлкин Пётр", "'123456789012"), ("x", "12345")], "n string, t string")
    rows = df.select(text.name_key(F.col("n")).alias("n"), text.normalized_tax_number(F.col("t")).alias("t")).collect()
    assert rows[0].n == rows[1].n == "ёлкин пётр"
    assert rows[0].t == rows[1].t == "123456789012" and rows[2].t is None
