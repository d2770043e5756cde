"""Shredding of landed rate documents into official quotes.

A document is one fetch of a rate request.  Its body is XML whose root
element may have any name and holds ``Record`` elements, at any depth, with a
``Date`` attribute (``dd.MM.yyyy``), a ``Nominal`` child (units quoted) and a
``Value`` child written with a decimal comma.  Each body is parsed once, by a
parser that reports text or elements after the root; Spark's XML functions
accept the first and fail on the second.  Values stay text until they are
validated.
"""

from __future__ import annotations

import re
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kursbook.sources.tables import RATE

RECORD_TYPE = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("_Date", "Nominal", "Value")]))
DECLARATION = re.compile(r"^\s*<\?xml[^>]*\?>")
# Official values: digits, a decimal comma and at most four decimals.
VALUE_PATTERN = r"^[0-9]+,[0-9]{0,4}$"
DATE_PATTERN = "dd.MM.yyyy"


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``: a fetch landed twice is an identical copy."""
    return docs.dropDuplicates(["doc_id"])


def records_of(body: str | None) -> list[tuple[str | None, str | None, str | None]] | None:
    """(date, nominal, value) text of every ``Record``, or None if the body is not well-formed XML.

    A record without exactly one nominal or value keeps that field empty.
    """
    if body is None:
        return None
    try:
        root = ElementTree.fromstring(DECLARATION.sub("", body))
    except ElementTree.ParseError:
        return None

    def only(record: ElementTree.Element, name: str) -> str | None:
        found = record.findall(name)
        return (found[0].text or "").strip() if len(found) == 1 else None

    return [((r.get("Date") or "").strip() or None, only(r, "Nominal"), only(r, "Value")) for r in root.iter("Record")]


@F.pandas_udf(RECORD_TYPE)
def shredded(bodies: pd.Series) -> pd.Series:
    return bodies.map(records_of)


def with_document_state(docs: DataFrame) -> DataFrame:
    """Adds ``records`` (the shredded body) and ``state``.

    ``state`` is ``usable``, ``no_response`` (no status), ``http_error``
    (status other than 200) or ``malformed`` (status 200 with a NULL or
    not well-formed body).
    """
    out = docs.withColumn("records", shredded(F.when(F.col("status") == 200, F.col("body"))))
    state = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") != 200, "http_error")
        .when(F.col("records").isNull(), "malformed")
        .otherwise("usable")
    )
    return out.withColumn("state", state)


def quote_candidates(docs: DataFrame) -> DataFrame:
    """Every ``Record`` of a usable document, with its parse verdict.

    Columns: currency, quote_date, nominal, rate, doc_id, batch_id,
    fetched_at, record_no, valid, and the raw date, nominal and value text.
    """
    return shredded_candidates(with_document_state(distinct_documents(docs)))


def shredded_candidates(states: DataFrame) -> DataFrame:
    """``quote_candidates`` of documents whose state is already known."""
    records = states.filter(F.col("state") == "usable").select(
        F.upper(F.trim("currency")).alias("currency"),
        "doc_id",
        "batch_id",
        "fetched_at",
        F.posexplode("records").alias("record_no", "rec"),
    )
    value_text = F.col("rec.Value")
    rate = F.when(value_text.rlike(VALUE_PATTERN), F.regexp_replace(value_text, ",", ".").try_cast(RATE))
    return records.select(
        "currency",
        F.try_to_date(F.col("rec._Date"), DATE_PATTERN).alias("quote_date"),
        F.trim(F.col("rec.Nominal")).try_cast("int").alias("nominal"),
        rate.alias("rate"),
        "doc_id",
        "batch_id",
        "fetched_at",
        "record_no",
        F.col("rec._Date").alias("date_text"),
        F.col("rec.Nominal").alias("nominal_text"),
        value_text.alias("value_text"),
    ).withColumn(
        "valid", F.col("quote_date").isNotNull() & F.col("nominal").isNotNull() & F.col("rate").isNotNull()
    )


def choose_quotes(candidates: DataFrame) -> DataFrame:
    """One quote per currency and day: the latest fetch wins, then the larger doc_id."""
    valid = candidates.filter("valid")
    w = Window.partitionBy("currency", "quote_date").orderBy(
        F.col("fetched_at").desc(), F.col("doc_id").desc(), F.col("record_no").desc()
    )
    return (
        valid.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .select("currency", "quote_date", "nominal", "rate", "doc_id", "fetched_at", "batch_id")
    )


def per_unit(quotes: DataFrame) -> DataFrame:
    """Rate of one currency unit instead of ``nominal`` units (optional view)."""
    return quotes.withColumn("rate", F.round(F.col("rate") / F.col("nominal"), 4).cast(RATE))
