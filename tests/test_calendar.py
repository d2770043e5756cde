from kursbook.plans.calendar import extend_calendar

from tests.helpers import rows_of


def test_loading_a_longer_range_keeps_the_stored_days(spark, tmp_path):
    def ledger(*days):
        rows = spark.createDataFrame([(a, b) for a, b in days], "a string, b string")
        return rows.selectExpr("CAST(a AS timestamp_ntz) AS receipt_date", "CAST(b AS timestamp_ntz) AS exchange_date")

    path = str(tmp_path / "days")
    extend_calendar(ledger(("2024-02-28", "2024-03-01")), path, "en-us")
    assert [r.day_name for r in spark.read.parquet(path).orderBy("day").collect()] == ["Wednesday", "Thursday", "Friday"]
    extend_calendar(ledger(("2024-02-29", None), ("2024-02-27", "2024-03-02")), path)
    first = spark.read.parquet(path).orderBy("day")
    assert [r.day_name for r in first.collect()] == ["вторник", "Wednesday", "Thursday", "Friday", "суббота"]
    before = rows_of(first)
    extend_calendar(ledger(("2024-02-27", "2024-03-02")), path)
    extend_calendar(ledger((None, None)), path)
    assert rows_of(spark.read.parquet(path)) == before
