"""An ordered log of deletes and moves, replayed as sets.

Each request sees the ids as earlier requests left them, but none needs a
job of its own.  First it is settled which requests count: one that needs an
id deleted before it does not.  Then every reference is followed from event
to event, all references at once, so the number of jobs is the longest chain
of requests that build on each other, not the number of requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def settled(events: DataFrame, ids: DataFrame) -> DataFrame:
    """The events that count.

    ``events`` is (at, id, to, deletes): at ``at``, which orders them, references
    to ``id`` go to ``to``, or end if it is null, and ``deletes`` says whether ``id``
    itself is deleted.  An event counts if neither ``id`` nor ``to`` was deleted
    before, and both are among ``ids``.  The earliest open event of an id can
    always be settled, so every round settles some.
    """
    known = ids.toDF("known").distinct()
    events = events.join(known, F.col("id") == F.col("known"), "left_semi")
    events = events.join(known, F.col("to") == F.col("known"), "left_semi").unionByName(events.filter("to IS NULL"))
    events = events.withColumn("counts", F.lit(None).cast("boolean")).checkpoint()
    while not events.filter("counts IS NULL").isEmpty():
        deleted = events.filter("deletes AND coalesce(counts, true)").groupBy("id").agg(F.min("at").alias("earliest"), F.min(F.when(F.col("counts"), F.col("at"))).alias("latest"))
        here = deleted.select(F.col("id"), F.col("earliest").alias("e1"), F.col("latest").alias("l1"))
        there = deleted.select(F.col("id").alias("to"), F.col("earliest").alias("e2"), F.col("latest").alias("l2"))
        met = events.join(here, "id", "left").join(there, "to", "left")
        too_late = F.coalesce(F.col("l1") < F.col("at"), F.lit(False)) | F.coalesce(F.col("l2") < F.col("at"), F.lit(False))
        in_time = F.coalesce(F.col("e1") >= F.col("at"), F.lit(True)) & F.coalesce(F.col("e2") >= F.col("at"), F.lit(True))
        verdict = F.when(F.col("counts").isNotNull(), F.col("counts")).when(too_late, False).when(in_time, True)
        events = met.withColumn("counts", verdict).select("at", "id", "to", "deletes", "counts").checkpoint()
    return events.filter("counts").drop("counts")


def followed(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What becomes of references to each id, and which events they pass.

    Returns (id, last_id, ended) for every id with an event, ``last_id`` being the
    id referred to in the end, and (id, at) for every event that changes such references.
    """
    # The event that comes next for what an event moves: arrivals and departures of an id in order.
    arrivals = events.filter("to IS NOT NULL").select(F.col("to").alias("at_id"), "at", F.lit(True).alias("arrives"), F.lit(None).cast("long").alias("leaves_to"), F.col("id").alias("from_id"))
    starts = events.select(F.col("id").alias("at_id"), F.lit(None).cast(events.schema["at"].dataType).alias("at"), F.lit(True).alias("arrives"), F.lit(None).cast("long").alias("leaves_to"), F.lit(None).cast("long").alias("from_id")).distinct()
    departures = events.select(F.col("id").alias("at_id"), "at", F.lit(False).alias("arrives"), F.col("to").alias("leaves_to"), F.lit(None).cast("long").alias("from_id"))
    later = Window.partitionBy("at_id").orderBy("at", F.desc("arrives")).rowsBetween(1, Window.unboundedFollowing)
    leaving = F.when(~F.col("arrives"), F.struct("at", F.col("leaves_to").alias("to")))
    steps = arrivals.unionByName(starts).unionByName(departures).withColumn("next", F.first(leaving, ignorenulls=True).over(later)).filter("arrives")
    steps = steps.select("at_id", "at", "from_id", "next").checkpoint()
    going = steps.filter("from_id IS NULL").select(F.col("at_id").alias("id"), F.col("at_id").alias("last_id"), "next")
    done, passed = [], []
    while True:
        going = going.checkpoint()
        passed.append(going.filter("next IS NOT NULL").select("id", "next.at"))
        done.append(going.filter("next IS NULL").select("id", "last_id", F.lit(False).alias("ended")))
        done.append(going.filter("next IS NOT NULL AND next.to IS NULL").select("id", "last_id", F.lit(True).alias("ended")))
        going = going.filter("next.to IS NOT NULL")
        if going.isEmpty():
            return reduce(DataFrame.unionByName, done), reduce(DataFrame.unionByName, passed)
        # Where the moved references arrive: the same event, seen from the id that they come from.
        arrive = steps.select(F.col("from_id").alias("last_id"), F.col("at").alias("moved_at"), F.col("at_id").alias("new_id"), F.col("next").alias("then"))
        same = (going.last_id == arrive.last_id) & (going.next["at"] == arrive.moved_at)
        going = going.join(arrive, same).select("id", F.col("new_id").alias("last_id"), F.col("then").alias("next"))


def claims(rows: DataFrame, mapping: DataFrame, key: str, owner: str, unique: F.Column) -> DataFrame:
    """Rows that follow their owner, and whether each may: (key, retired_id, survivor_id, conflict).

    An owner may hold each value of ``unique`` once.  What the survivor holds
    stays, then rows move in the order of ``key``, and the first with a value
    gets it.  Null never repeats.
    """
    new = rows.select(F.col(key).alias("key"), F.col(owner).alias("owner"), unique.alias("value")).join(mapping, F.col("owner") == F.col("retired_id"), "left")
    holder = F.coalesce("survivor_id", "owner")
    first = Window.partitionBy("holder", "value").orderBy(F.col("retired_id").isNotNull(), "key")
    held = new.filter("value IS NOT NULL").withColumn("holder", holder).withColumn("conflict", F.row_number().over(first) > 1)
    free = new.filter("value IS NULL").withColumn("holder", holder).withColumn("conflict", F.lit(False))
    return held.unionByName(free).filter("retired_id IS NOT NULL").select("key", "retired_id", "survivor_id", "conflict")
