import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kursbook.operators import series
from kursbook.plans.rates import daily_rates_from, quotes_from
from kursbook.sources import rate_xml
from kursbook.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def doc(doc_id, records, status=200, currency="USD", fetched=TS(2024, 1, 1), root="Rates", decl='<?xml version="1.0" encoding="utf-8"?>', tail=None):
    body = None
    if records is not None:
        recs = "".join(f'<Record Date="{d}" Id="X"><Nominal>{n}</Nominal><Value>{v}</Value></Record>' for d, n, v in records)
        body = f"{decl}\n<{root}>{recs}</{root}>" if tail is None else f"{decl}\n<{root}>{recs}{tail}"
    return (doc_id, 1, currency, f"u{doc_id}", D(2020, 1, 1), D(2020, 2, 24), fetched, status, body, None)


def docs_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["rate_documents"])


def test_shredding_quarantines_bad_documents_and_records(spark):
    # Made-up rate documents: good, truncated, failed, and with unusable values.
    rows = [
        doc(1, [("10.01.2020", "1", "60,0000"), ("14.01.2020", "1", "62,5000")]),
        doc(1, [("10.01.2020", "1", "60,0000"), ("14.01.2020", "1", "62,5000")]),
        doc(2, [("15.01.2020", "1", "61,0000")], tail="<Record Date="),
        doc(3, None, status=503),
        doc(4, None, status=None),
        doc(5, [("16.01.2020", "1", "61.5000"), ("17.01.2020", "1", ""), ("18.01.2020", "1", "н/д"), ("xx.01.2020", "1", "1,0")], root="RateSeries"),
        doc(6, [("14.01.2020", "1", "62,6000")], fetched=TS(2024, 2, 1), currency=" usd"),
    ]
    docs = docs_df(spark, rows)
    states = {r.doc_id: r.state for r in rate_xml.with_document_state(rate_xml.distinct_documents(docs)).collect()}
    assert states == {1: "usable", 2: "malformed", 3: "http_error", 4: "no_response", 5: "usable", 6: "usable"}
    cands = rate_xml.quote_candidates(docs)
    assert cands.filter(~F.col("valid")).count() == 4
    quotes = {(r.currency, r.quote_date): (r.rate, r.doc_id) for r in quotes_from(docs).collect()}
    assert quotes == {("USD", D(2020, 1, 10)): (Decimal("60.0000"), 1), ("USD", D(2020, 1, 14)): (Decimal("62.6000"), 6)}


def test_records_nested_at_any_depth_are_shredded(spark):
    # Made-up rate documents: records grouped below wrappers, one nested in
    # another record, one nested record without a value, and a flat one.
    nested = (
        '<?xml version="1.0" encoding="windows-1251"?>\n<Rates>'
        '<Record Date="01.02.2020"><Nominal>1</Nominal><Value>63,1385</Value></Record>'
        '<Group><Record Date="02.02.2020"><Nominal> 1 </Nominal><Value>63,5</Value></Record>'
        '<Sub><Record Date="03.02.2020"><Nominal>1</Nominal></Record>'
        '<Record Date="04.02.2020"><Nominal>10</Nominal><Value>1,5</Value>'
        '<Record Date="05.02.2020"><Nominal>1</Nominal><Value>2,5</Value></Record></Record></Sub></Group></Rates>'
    )
    only_deep = '<Rates><Day><Record Date="06.02.2020"><Nominal>1</Nominal><Value>64,0</Value></Record></Day></Rates>'
    # Record tags inside a comment and a CDATA section are text, not records.
    commented = (
        '<Rates><!-- <Record Date="08.02.2020"> --><Note><![CDATA[<Record Date="09.02.2020">]]></Note>'
        '<Record Date="10.02.2020"><Nominal>1</Nominal><Value>66,0</Value></Record></Rates>'
    )
    rows = [
        (1, 1, "USD", "u1", D(2020, 1, 1), D(2020, 2, 24), TS(2024, 1, 1), 200, nested, None),
        (2, 1, "USD", "u2", D(2020, 1, 1), D(2020, 2, 24), TS(2024, 1, 1), 200, only_deep, None),
        doc(3, [("07.02.2020", "1", "65,0000")]),
        (4, 1, "USD", "u4", D(2020, 1, 1), D(2020, 2, 24), TS(2024, 1, 1), 200, commented, None),
    ]
    docs = docs_df(spark, rows)
    cands = rate_xml.quote_candidates(docs)
    assert cands.count() == 8
    assert cands.filter(~F.col("valid")).count() == 1
    quotes = {r.quote_date: (r.nominal, r.rate, r.doc_id) for r in quotes_from(docs).collect()}
    assert quotes == {
        D(2020, 2, 1): (1, Decimal("63.1385"), 1),
        D(2020, 2, 2): (1, Decimal("63.5000"), 1),
        D(2020, 2, 4): (10, Decimal("1.5000"), 1),
        D(2020, 2, 5): (1, Decimal("2.5000"), 1),
        D(2020, 2, 6): (1, Decimal("64.0000"), 2),
        D(2020, 2, 7): (1, Decimal("65.0000"), 3),
        D(2020, 2, 10): (1, Decimal("66.0000"), 4),
    }


GOLDEN_QUOTES = [(D(2020, 1, 10), "60.0000"), (D(2020, 1, 14), "62.5000"), (D(2020, 3, 31), "70.1234"), (D(2020, 4, 2), "68.0000"), (D(2020, 4, 10), "75.0000")]


def golden_quotes(spark):
    return spark.createDataFrame(
        [("USD", d, 1, Decimal(v), 1, TS(2024, 1, 1), 1) for d, v in GOLDEN_QUOTES],
        "currency string, quote_date date, nominal int, rate decimal(18,4), doc_id long, fetched_at timestamp_ntz, batch_id long",
    )


def test_forward_fill_covers_first_to_last_quote(spark):
    daily = {r.day: r.rate for r in daily_rates_from(golden_quotes(spark)).collect()}
    assert min(daily) == D(2020, 1, 10) and max(daily) == D(2020, 4, 10) and len(daily) == 92
    assert daily[D(2020, 1, 13)] == Decimal("60.0000") and daily[D(2020, 4, 1)] == Decimal("70.1234")
    iv = {r.valid_from: r.valid_to for r in series.quote_intervals(golden_quotes(spark)).collect()}
    assert iv[D(2020, 4, 10)] == D(2020, 4, 10) and iv[D(2020, 1, 14)] == D(2020, 3, 30)
    extended = series.fill_forward(golden_quotes(spark), extend_last=True, end=D(2020, 4, 30))
    assert extended.agg(F.max("day")).first()[0] == D(2020, 4, 30)


def test_islands_and_month_periods(spark):
    days = spark.createDataFrame([(D(2020, 1, 10),), (D(2020, 3, 5),), (D(2020, 3, 6),), (D(2020, 6, 1),), (D(2020, 6, 2),)], "day date")
    isl = sorted((r.island_no, r.start_day, r.end_day, r.days) for r in series.islands(days).collect())
    assert isl == [(1, D(2020, 1, 10), D(2020, 1, 10), 1), (2, D(2020, 3, 5), D(2020, 3, 6), 2), (3, D(2020, 6, 1), D(2020, 6, 2), 2)]
    two = spark.createDataFrame([(D(2020, 1, 5), D(2020, 1, 6)), (D(2020, 1, 20), D(2020, 1, 21)), (D(2020, 2, 3), D(2020, 2, 3)), (D(2020, 5, 1), D(2020, 5, 1))], "start_day date, end_day date")
    periods = sorted((r.period_start, r.period_end) for r in series.month_periods(two).collect())
    assert periods == [(D(2020, 1, 1), D(2020, 3, 1)), (D(2020, 5, 1), D(2020, 6, 1))]


def test_request_windows_tile_the_period(spark):
    p = spark.createDataFrame([(D(2020, 1, 1), D(2020, 2, 24)), (D(2020, 3, 1), D(2020, 4, 25))], "period_start date, period_end date")
    w = sorted((r.period_start, r.window_no, r.date_from, r.date_to) for r in series.request_windows(p, D(2030, 1, 1)).collect())
    assert w == [
        (D(2020, 1, 1), 1, D(2020, 1, 1), D(2020, 2, 24)),
        (D(2020, 3, 1), 1, D(2020, 3, 1), D(2020, 4, 24)),
        (D(2020, 3, 1), 2, D(2020, 4, 25), D(2020, 4, 25)),
    ]
    clamped = series.request_windows(p, D(2020, 2, 1)).filter(F.col("period_start") == D(2020, 1, 1)).first()
    assert clamped.date_to == D(2020, 2, 1)


def test_days_in_periods_is_an_equi_join(spark):
    cal = spark.createDataFrame([(D(2020, 1, 1) + dt.timedelta(days=i),) for i in range(70)], "day date")
    p = spark.createDataFrame([(D(2020, 2, 1), D(2020, 3, 1))], "period_start date, period_end date")
    out = series.days_in_periods(cal, p)
    assert out.count() == 29
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
