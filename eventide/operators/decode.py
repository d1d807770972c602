"""Decoders from topic records to typed rows, with an error policy.

Each decoder is a narrow projection (no shuffle): the payload is parsed once per record
with built-in expressions and a ``_ok`` flag says whether the record decoded.  The
policy then decides what happens to records that did not:

* ``"fail"``: the job stops with an error naming the record;
* ``"drop"``: they are left out;
* ``"keep"``: every record is kept and a ``bad`` column flags the undecodable ones;
* ``"quarantine"``: only the undecodable records, with the ``keep`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.json_fields import is_json_boolean, json_object_fields, parsed_ok
from eventide.functions.numbers import lenient_integral, strict_integral
from eventide.schemas import CHAT_FIELDS, EVENT_FIELDS

ON_ERROR = ("fail", "drop", "keep")
_OK = "_ok"


def _where(keep: Sequence[str]) -> Column:
    parts: list[Column] = [F.lit("undecodable record")]
    for n in keep:
        parts += [F.lit(f" {n}="), F.coalesce(F.col(n).cast("string"), F.lit("NULL"))]
    return F.concat(*parts)


def emit_rows(src: DataFrame, keep: Sequence[str], fields: Sequence[Column], ok: Column, on_error: str) -> DataFrame:
    """Emit the typed row of each record under the error policy.

    ``fields`` are aliased Columns over ``src``; ``ok`` says whether the record decoded.
    Rows are emitted as a flat map (``inline`` of a zero- or one-element array) so the
    parse is evaluated once per record: a plain filter on ``ok`` would be pushed below
    the parsing projection and re-evaluate the parser once per use of a field.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    ok = F.coalesce(ok, F.lit(False))
    if on_error == "keep":
        return src.select(*[F.col(k) for k in keep], *fields, (~ok).alias("bad"))
    # The passed-through columns stay outside the generated struct, so a partitioning
    # of the input on them is still known after decoding.
    row = F.array(F.struct(*fields))
    if on_error == "drop":
        rows = F.when(ok, row)
    else:
        rows = F.when(ok, row).otherwise(F.raise_error(_where(keep)))
    return src.select(*[F.col(k) for k in keep], F.inline(rows))


def undecodable_rows(src: DataFrame, keep: Sequence[str], ok: Column) -> DataFrame:
    """The ``keep`` columns of the records that did not decode (the quarantine view)."""
    ok = F.coalesce(ok, F.lit(False))
    return src.select(*[F.col(k) for k in keep], F.explode(F.when(~ok, F.array(F.lit(True)))).alias("_bad")).drop("_bad")


def _payload_text(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn("_text", F.col(value_col).cast("string"))


def decode_chat(
    df: DataFrame,
    *,
    on_error: str = "fail",
    value_col: str = "value",
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Decode chat JSON payloads into ``user_id, msg_type, to_id, send_time, msg_count``.

    Missing, null, ``""`` or ``false`` numbers give 0 and ``true`` 1; numbers and numeric
    strings truncate toward zero.  A NULL payload, a payload that is not one JSON object,
    or a non-numeric or out-of-range field (int; bigint for ``sendTime``) is undecodable.
    ``msg_count`` is the constant 1.  Columns in ``keep`` are passed through first.
    """
    src = _payload_text(df, value_col)
    src = src.withColumn("_j", json_object_fields(F.col("_text"), CHAT_FIELDS.keys()))
    cols, oks = [], [parsed_ok(F.col("_text"), F.col("_j"))]
    for field, name in CHAT_FIELDS.items():
        type_name = "bigint" if name == "send_time" else "int"
        boolean = is_json_boolean(F.col("_text"), field)
        value, ok = lenient_integral(F.get("_j", 0).getField(field), type_name, 0, boolean)
        cols.append(value.alias(name))
        oks.append(ok)
    ok_all = oks[0]
    for o in oks[1:]:
        ok_all = ok_all & o
    if on_error == "quarantine":
        return undecodable_rows(src, keep, ok_all)
    return emit_rows(src, keep, [*cols, F.lit(1).cast("bigint").alias("msg_count")], ok_all, on_error)


def decode_event(
    df: DataFrame,
    *,
    defaults: bool = False,
    require_time: bool = False,
    on_error: str = "fail",
    value_col: str = "value",
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Decode business-event JSON into ``biz_tag, uid, event, tag, create_time``.

    Strings are kept as given; other JSON values become their text; missing or null give
    NULL.  ``uid`` (int) and ``create_time`` (bigint, epoch ms) coerce leniently: missing
    or null give NULL, or 0 with ``defaults=True``.  ``require_time=True`` also treats a
    NULL ``create_time`` as undecodable (a row without event time cannot be windowed).
    """
    src = _payload_text(df, value_col)
    src = src.withColumn("_j", json_object_fields(F.col("_text"), EVENT_FIELDS))
    text, j = F.col("_text"), F.get("_j", 0)
    miss = 0 if defaults else None
    uid, uid_ok = lenient_integral(j.getField("uid"), "int", miss, is_json_boolean(text, "uid"))
    ctime, ctime_ok = lenient_integral(j.getField("create_time"), "bigint", miss, is_json_boolean(text, "create_time"))
    ok_all = parsed_ok(text, F.col("_j")) & uid_ok & ctime_ok
    if require_time:
        ok_all = ok_all & ctime.isNotNull()
    if on_error == "quarantine":
        return undecodable_rows(src, keep, ok_all)
    fields = [
        j.getField("biz_tag").alias("biz_tag"),
        uid.alias("uid"),
        j.getField("event").alias("event"),
        j.getField("tag").alias("tag"),
        ctime.alias("create_time"),
    ]
    return emit_rows(src, keep, fields, ok_all, on_error)


def decode_login_lines(
    df: DataFrame,
    *,
    on_error: str = "fail",
    value_col: str = "value",
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Split ``name:seconds:n`` lines into ``name, epoch_s, n``.

    The seconds and count fields must match ``^[+-]?[0-9]+$`` and fit bigint and int;
    fields after the third are ignored; the name is the first field exactly (possibly
    empty).  A NULL line, fewer than three fields or a malformed number is undecodable.
    """
    text = F.col(value_col).cast("string")
    src = df.withColumn("_parts", F.split(text, ":", -1))
    parts = F.col("_parts")
    epoch_s, s_ok = strict_integral(F.get(parts, 1), "bigint")
    n, n_ok = strict_integral(F.get(parts, 2), "int")
    ok_all = text.isNotNull() & (F.size(parts) >= 3) & s_ok & n_ok
    if on_error == "quarantine":
        return undecodable_rows(src, keep, ok_all)
    fields = [F.get(parts, 0).alias("name"), epoch_s.alias("epoch_s"), n.alias("n")]
    return emit_rows(src, keep, fields, ok_all, on_error)
