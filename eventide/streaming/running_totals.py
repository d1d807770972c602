"""Running login totals per name, as a changelog in which new totals replace deleted old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.copies import first_deliveries
from eventide.operators.decode import decode_login_lines
from eventide.operators.running import running_sum, running_values
from eventide.plans.login import inserts_only
from eventide.schemas import ARRIVAL
from eventide.streaming.jobs import DEFAULT_TRIGGER, Job, start_query
from eventide.streaming.kept import KeptTable

CHANGELOG = "partition int, offset bigint, is_add boolean, name string, total bigint"


def total_changes(lines: DataFrame, before: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The changes that login lines make to the totals ``before`` them, and the totals after them.

    Lines count in order of arrival.  A name's first line adds its total; each later one that changes
    the total deletes the old one and adds the new.  Totals are ``name, total``.
    """
    rows = lines.select(*ARRIVAL, "name", F.col("n").cast("bigint").alias("n"))
    if before is not None:
        # An earlier total stands before all lines, as NULL sorts first.
        rows = rows.unionByName(before.select("name", F.col("total").alias("n")), allowMissingColumns=True)
    values = {"total": running_sum(F.col("n")), "place": running_sum(F.lit(1))}
    summed = running_values(rows, ["name"], ARRIVAL, values).where("offset IS NOT NULL")
    new = F.struct(F.lit(True).alias("is_add"), F.col("total").alias("total"))
    old = F.struct(F.lit(False).alias("is_add"), (F.col("total") - F.col("n")).alias("total"))
    changes = F.when(F.col("place") == 1, F.array(new)).when(F.col("n") != 0, F.array(old, new))
    changes = summed.select("partition", "offset", "name", F.inline(changes))
    return changes.select("partition", "offset", "is_add", "name", "total"), rows.groupBy("name").agg(F.sum("n").alias("total"))


def start_login_running_totals(
    topic: DataFrame, work: str, *, out: str, additions_out: str | None = None, trigger: dict = DEFAULT_TRIGGER
) -> Job:
    """Write the changelog of running totals to ``out``, and without its deletions to ``additions_out``.

    Micro-batches must bring the records in order of arrival.  The totals are kept in the work folder,
    one row for each name, so a stopped job goes on from them.
    """
    lines = decode_login_lines(first_deliveries(topic), on_error="drop", keep=ARRIVAL)
    totals = KeptTable(f"{work}/totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            changes, after = total_changes(batch, totals.before(batch.sparkSession, batch_id))
            changes.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            if additions_out:
                changes = batch.sparkSession.read.schema(CHANGELOG).parquet(f"{out}/batch={batch_id}")
                inserts_only(changes).write.mode("overwrite").parquet(f"{additions_out}/batch={batch_id}")
            totals.write(after, batch_id)
        finally:
            batch.unpersist()

    return Job([start_query(lines, f"{work}/checkpoints/running_totals", trigger, sink=write)])
