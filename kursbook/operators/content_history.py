"""Change history of receipts that are recognised by their content, not by their place in the upload.

Within a taxpayer's day, the rows of a new upload are matched one to one with
the open receipts: first those equal in every amount, then those equal in
income, then what is left, each time in load order.  So re-sorting a workbook
changes nothing, and removing one receipt closes one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kursbook.operators.history import deal_by_day
from kursbook.session import list_dirs, path_exists

VALUES = ["income_usd", "exchange_date_id", "exchange_value", "exchange_rate"]
VERSION_COLUMNS = ["receipt_id", "batch_id", "end_batch_id", "taxpayer_id", "date_id", *VALUES]
#: ``latest_entry`` is the load-order id of the receipt's latest row; ``kind`` is the folder, open or closed.
STORED = (
    "receipt_id long, batch_id long, end_batch_id long, taxpayer_id long, date_id int, income_usd decimal(19,4), "
    "exchange_date_id int, exchange_value decimal(19,4), exchange_rate decimal(18,4), latest_entry long, kind string"
)
DAY = ["taxpayer_id", "date_id"]


def matched(open_versions: DataFrame, upload: DataFrame, n_uploaded: int) -> DataFrame:
    """One row per receipt: ``was`` (the open version), ``row`` (the uploaded row) and ``same`` (equal in all amounts).

    Everything happens within a taxpayer's day, so both sides are shuffled once
    and each pass sorts once: of equal candidates, the first of either side meet.
    """
    was = open_versions.select(*DAY, *VALUES, F.col("latest_entry").alias("at"), "receipt_id", "batch_id", F.lit(False).alias("new"))
    none = F.lit(None).cast("long")
    new = upload.select(*DAY, *VALUES, F.col("entry_id").alias("at"), none.alias("receipt_id"), none.alias("batch_id"), F.lit(True).alias("new"))
    rows = deal_by_day(was.unionByName(new), 2 * n_uploaded).withColumn("pass", F.lit(None).cast("int")).withColumn("place", F.col("at"))
    income, *others = [F.round(c, 2) if c != "exchange_date_id" else F.col(c) for c in VALUES]
    free, is_new = F.col("pass").isNull(), F.col("new").cast("int")
    for number, equal in enumerate(([income, *others], [income], []), 1):
        candidates = Window.partitionBy(*DAY, *equal, free).orderBy("at")
        so_far, all_of_them = (candidates.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, Window.unboundedFollowing))
        place = F.when(F.col("new"), F.sum(is_new).over(so_far)).otherwise(F.sum(1 - is_new).over(so_far))
        pairs = F.least(F.sum(is_new).over(all_of_them), F.sum(1 - is_new).over(all_of_them))
        rows = rows.withColumn("n", F.when(free & (place <= pairs), place))
        rows = rows.withColumn("pass", F.when(F.col("n").isNotNull(), F.lit(number)).otherwise(F.col("pass"))).withColumn("place", F.coalesce("n", "place"))
    met_by = [F.when(F.col("pass") <= last, c).alias(f"by_{i}") for i, (c, last) in enumerate([(income, 2), *((c, 1) for c in others)])]
    side = F.struct("batch_id", "at", *VALUES, "receipt_id")
    receipts = rows.groupBy(*DAY, "pass", "place", F.when(free, F.col("new")).alias("alone"), *met_by).agg(
        F.max(F.when(~F.col("new"), side)).alias("was"), F.max(F.when(F.col("new"), side)).alias("row")
    )
    return receipts.select(*DAY, F.coalesce("was.receipt_id", "row.at").alias("receipt_id"), "was", "row", F.coalesce(F.col("pass") == 1, F.lit(False)).alias("same"))


def versions_after(receipts: DataFrame, batch_id: int) -> DataFrame:
    """The versions open after the batch and those that it closed."""
    this = F.lit(batch_id).cast("long")

    def version(values: str, opened: F.Column, end: F.Column, latest: F.Column) -> F.Column:
        amounts = [F.col(f"{values}.{c}").alias(c) for c in VALUES]
        return F.struct(opened.alias("batch_id"), end.cast("long").alias("end_batch_id"), *amounts, latest.cast("long").alias("latest_entry"))

    none = F.lit(None)
    kept = F.when(F.col("same"), version("was", F.col("was.batch_id"), none, F.col("row.at")))
    opened = F.when(F.col("row").isNotNull() & ~F.col("same"), version("row", this, none, F.col("row.at")))
    closed = F.when(F.col("was").isNotNull() & ~F.col("same"), version("was", F.col("was.batch_id"), this, F.col("was.at")))
    out = receipts.select("receipt_id", *DAY, F.explode(F.array_compact(F.array(kept, opened, closed))).alias("v"))
    return out.select("receipt_id", *DAY, "v.*").withColumn("kind", F.when(F.col("end_batch_id").isNull(), "open").otherwise("closed"))


class ContentHistory:
    """The history below ``root``: one folder per batch with the versions that it closed and those open after it.

    A folder counts once it is complete, so a batch that stopped is applied again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, batch_id: int) -> str:
        return f"{self.root}/after={batch_id}"

    def applied(self) -> list[int]:
        names = [name for name in list_dirs(self.spark, self.root) if name.startswith("after=")]
        return sorted(int(name[6:]) for name in names if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"))

    def _read(self, batches: list[int], kind: str) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], STORED)
        parts = [self.spark.read.schema(STORED).parquet(self._path(b)).filter(F.col("kind") == kind) for b in batches]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def open_versions(self) -> DataFrame:
        return self._read(self.applied()[-1:], "open")

    def history(self) -> DataFrame:
        """All versions; ``end_batch_id`` is null while a version is open."""
        return self._read(self.applied(), "closed").unionByName(self.open_versions()).select(*VERSION_COLUMNS)

    def apply(self, upload: DataFrame, batch_id: int) -> bool:
        """Applies one upload, as rows of ``dated_receipts`` or staged; an empty one and one applied before change nothing.  Batches come in ascending order."""
        done = self.applied()
        if batch_id in done or not (n_uploaded := upload.count()):
            return False
        if done and batch_id < done[-1]:
            raise ValueError(f"batch {batch_id} cannot follow batch {done[-1]}")
        versions_after(matched(self.open_versions(), upload, n_uploaded), batch_id).write.mode("overwrite").partitionBy("kind").parquet(self._path(batch_id))
        return True
