"""Corrections of the streaming event rollup: the windows from which it dropped late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.events import rollup_aggregates
from eventide.plans.replay import event_replay
from eventide.schemas import ARRIVAL
from eventide.session import new_work_dir

KEY = ("uid", "window_start")
VALUES = ("biz_tag", "event", "tag", "create_time", "num")


def corrections_of(marked: DataFrame) -> DataFrame:
    """Full rows of all windows with late records, from events marked ``late`` or not.

    ``written_num`` is the count that the streaming job wrote for the window, NULL if all its records
    were late, so that it wrote none.  ``late_records`` counts the late ones.
    """
    on_time = ~F.col("late")
    windows = marked.groupBy(*KEY).agg(
        *rollup_aggregates(ARRIVAL),
        F.when(F.count_if(on_time) > 0, F.count(F.when(on_time, F.col("event")))).alias("written_num"),
        F.count_if("late").alias("late_records"),
    )
    return windows.where("late_records > 0").select(*KEY, *VALUES, "written_num", "late_records")


def corrected(rollup: DataFrame, corrections: DataFrame) -> DataFrame:
    """The rollup with the corrected windows in place of its own; a second time changes nothing.

    ``rollup`` holds ``window_start`` next to the rollup's columns.  A NULL user is a user like any other.
    """
    same = [rollup[key].eqNullSafe(corrections[key]) for key in KEY]
    columns = [*KEY, *VALUES]
    return rollup.join(corrections, same, "left_anti").select(columns).unionByName(corrections.select(columns))


def correct_rollup(spark: SparkSession, event_feed: str, out: str) -> DataFrame:
    """Write the corrected rollup of an event topic to ``out``, and return the corrections."""
    marked, final = event_replay(spark, event_feed)
    corrections = corrections_of(marked).checkpoint()
    closed = marked.where(~F.col("late") & (F.col("window_end") <= final))
    written = closed.groupBy(*KEY).agg(*rollup_aggregates(ARRIVAL))
    corrected(written, corrections).write.parquet(out)
    return corrections


def event_rollup_corrections(spark: SparkSession, event_feed: str) -> DataFrame:
    """Correct a copy of the rollup in a new work folder, and return the corrections."""
    return correct_rollup(spark, event_feed, f"{new_work_dir(spark, 'corrected-rollup')}/rollup")
