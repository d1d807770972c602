"""Personal data in texts, found with DataFrame functions alone.

E-mail and IP addresses, card and phone numbers follow fixed patterns.  They are the seeds of a
bootstrapped extraction: the words before a seed are a lexical pattern, which also introduces
identifiers that no fixed pattern knows.  Patterns and the identifiers they introduce form a graph.
Scores pass through it in rounds, from seeds to patterns and from patterns to identifiers, and
identifiers introduced by trusted patterns are personal data too, of the kind ``other``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import hinted, saved

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ["email", "ip", "card", "phone"]
OTHER = "other"

#: Possessive parts and the looks behind keep long runs from being searched again and again; a match
#: may follow directly on the one before (``\G``).
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9][0-9 -]{10,}[0-9]",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A word of letters, digits and joining marks with four digits or more.
IDENTIFIER = r"(?<![A-Za-z0-9])(?=[A-Za-z_.:/-]{0,20}[0-9])[A-Za-z0-9](?:[A-Za-z0-9_.:/-]{2,62}[A-Za-z0-9])(?![A-Za-z0-9])"

#: Matches that are placed together.
GROUP = 200
SPANS = "array<struct<start:int,end:int,value:string>>"


@dataclass
class Bootstrap:
    """Rounds of scoring; the score, and the number of different identifiers, that a trusted pattern needs."""

    rounds: int = 3
    trust: float = 0.5
    support: int = 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    turned = F.reverse(digits)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda n, i: n
        + F.when(i % 2 == 1, F.substring(turned, i, F.lit(1)))
        .otherwise(F.translate(F.substring(turned, i, F.lit(1)), "123456789", "246813579"))
        .cast("int"),
    )
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(999)) <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _located(df: DataFrame, text: str, pattern: str, to: str) -> DataFrame:
    """Add all matches of a pattern, left to right, as ``SPANS`` in code points.

    A match starts where the text before it ends: after the earlier matches and the gaps between.  They
    are placed group by group, as a list is copied each time it gets longer.
    """
    df = df.withColumn("_found", F.regexp_extract_all(text, F.lit(pattern), 0))
    gaps = F.when(F.size("_found") > 0, F.split(text, pattern, -1))
    df = df.withColumn("_parts", F.arrays_zip(gaps.alias("gap"), F.col("_found").alias("value")))
    none = F.array().cast(SPANS)

    def place(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        spans = F.when(part["value"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span))
        return F.struct(end.alias("at"), spans.alias("spans"))

    def place_group(done: Column, i: Column) -> Column:
        start = F.struct(F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0)).alias("at"), none.alias("spans"))
        return F.array_append(done, F.aggregate(F.slice("_parts", i * GROUP + 1, F.lit(GROUP)), start, place))

    numbers = F.sequence(F.lit(0), F.floor((F.size("_parts") - 1) / GROUP).cast("int"))
    groups = F.aggregate(numbers, F.array().cast(f"array<struct<at:int,spans:{SPANS}>>"), place_group)
    placed = F.when(F.size("_found") > 0, F.flatten(groups["spans"]))
    return df.withColumn(to, F.coalesce(placed, none)).drop("_found", "_parts")


def _kept(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def _seeded(docs: DataFrame) -> DataFrame:
    """Add the spans of each fixed kind, under its name."""
    # A separator that is followed by another one cannot be inside a card number.
    df = docs.withColumn("_single", F.regexp_replace("text", "[ -](?=[ -])", "\u0001"))
    for kind, pattern in PATTERNS.items():
        df = _located(df, "_single" if kind == "card" else "text", pattern, kind)
        df = df.withColumn(kind, _kept(kind))
    return df.drop("_single")


def _listed(kind: str) -> Column:
    rank = KINDS.index(kind) if kind in KINDS else len(KINDS)
    return F.transform(
        kind, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))
    )


def spans_text(spans: str | Column) -> Column:
    """Sorted spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in [*KINDS, OTHER]))
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"]))
    )


def _introduced(seeded: DataFrame) -> DataFrame:
    """A row for each seed or identifier with words before it: its place, value and pattern."""
    found = _located(seeded, "text", IDENTIFIER, OTHER)
    seeds = F.concat(*(F.transform(k, lambda s: F.struct(*(s[c] for c in ("start", "end", "value")), F.lit(True))) for k in KINDS))
    free = F.filter(
        OTHER,
        lambda s: (F.length(_digits(s["value"])) >= 4)
        & ~F.exists(F.concat(*(F.col(k) for k in KINDS)), lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"])),
    )
    others = F.transform(free, lambda s: F.struct(*(s[c] for c in ("start", "end", "value")), F.lit(False)))
    kind = "array<struct<start:int,end:int,value:string,seed:boolean>>"
    rows = found.select("doc", "same", "text", F.explode(F.concat(seeds.cast(kind), others.cast(kind))).alias("x"))
    before = F.substring("text", F.greatest(F.col("x.start") - 39, F.lit(1)), F.least(F.col("x.start"), F.lit(40)))
    # The last two words before it, lower-case, with what stands between them and the identifier.
    pattern = F.lower(F.regexp_extract(before, r"((?:[\p{L}]+[^\p{L}\n]{1,3})?[\p{L}]+[^\p{L}\n]{1,6})$", 1))
    return rows.select("doc", "same", "x.*", pattern.alias("pattern")).where("pattern != ''")


def _trusted(found: DataFrame, settings: Bootstrap) -> DataFrame:
    """Score patterns and identifiers in turn; return the patterns to trust."""
    edges = saved(found.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")))
    useful = edges.groupBy("pattern").agg(F.count("*").alias("n"), F.sum("seed").alias("seeds"))
    edges = saved(edges.join(useful.where(F.col("n") >= settings.support).select("pattern"), "pattern", "left_semi"))
    scores = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(settings.rounds):
        patterns = edges.join(scores, "value").groupBy("pattern").agg(F.avg("score").alias("trust"))
        # An identifier is personal data unless all the patterns that introduce it are wrong.
        doubt = F.exp(F.sum(F.log1p(-F.least(F.col("trust"), F.lit(0.999)))))
        scores = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), 1 - doubt).alias("score"))
        scores = saved(scores)
    return patterns.where(F.col("trust") >= settings.trust).select("pattern")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def find_personal_data(docs: DataFrame, settings: Bootstrap | None = None, key: str = "doc_id") -> DataFrame:
    """Return a row for each document: the key, ``same`` (a hash of the text), ``base`` and ``spans``.

    Both are sorted arrays of ``start, rank, end`` (code points, end exclusive; ``rank`` is the kind's
    place in ``KINDS``, or the one after for ``other``).  ``base`` holds the fixed kinds only.  NULL
    counts as the empty text; rows without a key are found too.  Repeated rows have equal results.
    """
    settings = settings or Bootstrap()
    text = F.coalesce("text", F.lit(""))
    seeded = _seeded(docs.select(F.col(key).alias("doc"), text.alias("text")).withColumn("same", F.xxhash64("text")))
    base = seeded.select("doc", "same", F.array_sort(F.concat(*map(_listed, KINDS))).alias("base"))
    found = saved(_introduced(seeded))
    more = (
        found.where("not seed")
        .join(_trusted(found, settings), "pattern", "left_semi")
        .groupBy("doc", "same")
        .agg(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end")).alias("more"))
        .withColumnsRenamed({"doc": "doc_", "same": "same_"})
    )
    joined = base.join(hinted(more), F.col("doc").eqNullSafe(F.col("doc_")) & (F.col("same") == F.col("same_")), "left")
    every = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return joined.select(F.col("doc").alias(key), "same", "base", every.alias("spans"))


def redact(text: str | Column, spans: str | Column) -> Column:
    """Replace each span by its kind in angle brackets; of spans that overlap, the first one stands for all."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    names = F.array(*(F.lit(f"<{k}>") for k in [*KINDS, OTHER]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        name = F.when(s["start"] >= done["at"], F.get(names, s["rank"])).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], gap, name).alias("text"))

    return F.aggregate(
        spans, start, replace, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    )


def redact_documents(docs: DataFrame, settings: Bootstrap | None = None, key: str = "doc_id") -> DataFrame:
    """Redact ``text`` and count ``n_chars`` anew where a document holds personal data; keep all else."""
    spans = find_personal_data(docs, settings, key).where(F.size("spans") > 0).dropDuplicates([key, "same"])
    spans = hinted(spans.select(F.col(key).alias("_key"), F.col("same").alias("_same"), F.col("spans").alias("_spans")))
    same = F.xxhash64(F.coalesce("text", F.lit("")))
    joined = docs.join(spans, docs[key].eqNullSafe(spans["_key"]) & (same == spans["_same"]), "left")
    clean = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redact("text", "_spans")))
    if "n_chars" in docs.columns:
        length = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        clean = clean.withColumn("n_chars", length)
    return clean.select(docs.columns)
