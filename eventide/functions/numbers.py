"""Number coercion rules for decoded text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integral text: an optional sign and decimal digits only, to the very end of the text
# (``\z``: unlike ``$``, no trailing line feed is allowed).
INTEGRAL_PATTERN = r"^[+-]?[0-9]+\z"


# A plain decimal number; its fraction is cut, however long it is.
DECIMAL_PATTERN = r"^[+-]?[0-9]+\.[0-9]*\z"


def lenient_integral(
    v: Column, type_name: str, missing: Column | int | None, is_boolean: Column
) -> tuple[Column, Column]:
    """Coerce a JSON field read as text to ``type_name`` ('int' or 'bigint').

    ``missing`` is the value for a missing field or JSON null (0, or None for NULL).
    ``""`` and ``false`` give 0, ``true`` 1; numbers and numeric strings truncate toward
    zero.  ``is_boolean`` tells the JSON values ``true`` and ``false`` from strings of that
    text, which are not numbers; it is evaluated for such text only.  Returns ``(value, ok)``:
    ``ok`` is false for non-numeric or out-of-range text.
    """
    default = missing if isinstance(missing, Column) else F.lit(missing).cast(type_name)
    # Integral text casts directly; only other text (1e3, ...) is parsed as a decimal.
    whole = F.when(v.rlike(DECIMAL_PATTERN), F.substring_index(v, ".", 1)).otherwise(v)
    as_number = F.coalesce(whole.try_cast(type_name), v.try_cast("decimal(38,18)").try_cast(type_name))
    value = (
        F.when(v.isNull(), default)
        .when((v == F.lit("")) | (v == F.lit("false")), F.lit(0).cast(type_name))
        .when(v == F.lit("true"), F.lit(1).cast(type_name))
        .otherwise(as_number)
    )
    ok = F.when(v.isin("false", "true"), is_boolean).otherwise(v.isNull() | (v == "") | as_number.isNotNull())
    return value, ok


def strict_integral(v: Column, type_name: str) -> tuple[Column, Column]:
    """Parse text that must be ``[+-]digits`` and fit ``type_name``; returns ``(value, ok)``."""
    value = F.when(v.rlike(INTEGRAL_PATTERN), v.try_cast(type_name))
    return value, value.isNotNull()
