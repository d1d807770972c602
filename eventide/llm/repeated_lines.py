"""Lines that earlier documents have, removed by levelled sorted runs of line hashes.

A run is a table of the hashes of lines, bucketed and sorted by hash.  Documents come in batches.
Each batch is merged with all runs; hashes that none of them has become a run of their own.  When a
level holds ``FAN`` runs, they are merged into one run on the next level, so a batch never meets more
than a few runs, however many batches came before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import saved
from eventide.llm.joins import Apart, join_uneven
from eventide.session import file_system, new_work_dir

SHORTEST = 10
BATCHES = 4
FAN = 3
#: White space that doesn't count at the ends of a line.
BLANK = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# What is left of every document, in DuckDB SQL over the table ``documents``.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
),
firsts AS (SELECT key, min(doc_id) AS first FROM keyed GROUP BY key),
marked AS (SELECT doc_id, place, line, length(key) >= 10 AND doc_id > first AS lost FROM keyed JOIN firsts USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT lost), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


class LineRuns:
    """The hashes of all lines seen so far, as levelled runs in a folder that all machines share."""

    def __init__(self, spark: SparkSession, buckets: int | None = None):
        self.spark, self.folder = spark, new_work_dir(spark, "line-runs")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = hashes.repartition(self.buckets, "hash").write.bucketBy(self.buckets, "hash").sortBy("hash")
        writer.option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")
            fs, path = file_system(self.spark, f"{self.folder}/{name}")
            fs.delete(path, True)

    def add(self, hashes: DataFrame) -> DataFrame:
        """Add the hashes that no run has yet as a new run, and return that run; ``hashes`` has none twice."""
        for name in sum(self.levels, []):
            hashes = hashes.join(self.spark.table(name), "hash", "left_anti")
        name = self._write(hashes)
        self.levels[0].append(name)
        return self.spark.table(name)

    def compact(self) -> None:
        """Merge the runs of every full level into one run on the next."""
        for level, names in enumerate(self.levels):
            if len(names) >= FAN:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(reduce(DataFrame.unionByName, map(self.spark.table, names))))
                self.levels[level] = []
                self._drop(names)

    def close(self) -> None:
        """Remove all runs."""
        self._drop(sum(self.levels, []))
        self.levels = [[]]


def line_key(line: Column) -> Column:
    """What counts of a line: all but white space at its ends and the case of A to Z."""
    return F.translate(F.btrim(line, F.lit(BLANK)), CAPITALS, CAPITALS.lower())


def lost_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Of one batch of ``id, print, place, hash``, the lines to drop; the batch's hashes go into the runs.

    These are lines that an earlier batch has, or a document of this batch with a smaller id.
    """
    holders = lines.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("uses"))
    holders = saved(holders)
    fresh = runs.add(holders.select("hash")).withColumn("fresh", F.lit(True))
    marked = holders.join(fresh, "hash", "left").where("fresh IS NULL OR first < last")
    repeated = saved(marked.select("hash", "uses", F.when(F.col("fresh"), F.col("first")).alias("first")))
    lost = saved(join_uneven(lines, repeated, "hash").where("first IS NULL OR id > first").select("id", "print", "place"))
    runs.compact()
    return lost


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Add ``kept``, the text without repeated lines, and the numbers ``n_lines`` and ``n_dropped``.

    A line is repeated if a document with a smaller ``doc_id`` has it too, but for white space at its
    ends and the case of A to Z.  Lines of less than ten characters always stay.  Lines end at line
    feeds; a NULL or empty text is one empty line.  Texts of any length are read whole.  Rows with one
    ``doc_id`` count as one document, and lose a line only to another; rows without one lose none.
    """
    spark, whole = docs.sparkSession, Apart(docs)
    text = F.coalesce(whole["text"], F.lit(""))
    rows = whole.df.select("*", whole["doc_id"].alias("id"), F.xxhash64(text).alias("print"))
    # Batches follow the ids: whichever batch has a line first also has the smallest id with it.
    shares = [i / batches for i in range(1, batches)] or [1.0]
    edges = sorted(set(rows.agg(F.percentile_approx("id", shares, 1000)).first()[0] or []))
    batch = sum(((F.col("id") > edge).cast("int") for edge in edges), F.lit(0))
    lines = rows.where("id IS NOT NULL").select("id", "print", batch.alias("batch"), F.posexplode(F.split(text, "\n", -1)).alias("place", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= SHORTEST)
    lines = lines.select("id", "print", "place", F.unhex(F.md5("line")).alias("hash"), "batch")
    place = f"{new_work_dir(spark, 'lines')}/lines"
    lines.write.partitionBy("batch").parquet(place)
    lines, runs = spark.read.schema(lines.schema).parquet(place), LineRuns(spark)
    lost = [lost_lines(lines.where(F.col("batch") == i).drop("batch"), runs) for i in range(len(edges) + 1)]
    runs.close()
    places = reduce(DataFrame.unionByName, lost).groupBy("id", "print").agg(F.sort_array(F.collect_set("place")).alias("places"))
    places = saved(places)

    def up_to(place: Column, i: Column) -> Column:
        before = F.coalesce(F.get("places", i - 1), F.lit(-1))
        return F.concat(F.array_repeat(F.lit(False), place - before - 1), F.array(F.lit(True)))

    # A flag for every line up to the last lost one, so that each line finds its own at once.
    flags = places.select("id", "print", F.size("places").alias("lost"), F.flatten(F.transform("places", up_to)).alias("flags"))
    found = rows.join(flags, ["id", "print"], "left")
    left = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.coalesce(F.get("flags", i), F.lit(False)))
    return whole.restore(
        found.select(
            "*",
            F.when(F.col("lost") > 0, F.array_join(left, "\n")).otherwise(text).alias("kept"),
            (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
            F.coalesce("lost", F.lit(0)).cast("long").alias("n_dropped"),
        ),
        "kept",
        "n_lines",
        "n_dropped",
    )
