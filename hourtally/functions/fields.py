"""Text, number and JSON field columns.

Fixed-width user keys, blank checks, strict signed-integer reading, lenient
JSON attribute extraction and compact JSON export, all as native column
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_KEY_WIDTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_key(text: Column | str, width: int = USER_KEY_WIDTH) -> Column:
    """Remove every U+0020 and left-pad with ``0`` to ``width``; never truncate.

    Null and empty give all zeros. Signs and letters stay where they are, so
    ``-5`` gives ``00000000-5``.
    """
    s = F.coalesce(F.replace(_col(text), F.lit(" "), F.lit("")), F.lit(""))
    return F.lpad(s, F.greatest(F.lit(width), F.length(s)), F.lit("0"))


def pad_user_id(user_id: Column | str, width: int = USER_KEY_WIDTH) -> Column:
    """A numeric user id as a fixed-width key (``-5`` gives ``00000000-5``)."""
    return pad_key(_col(user_id).cast("string"), width)


def pad_ids(df: DataFrame, col: str = "user_ref", out_col: str = "user_key",
            width: int = USER_KEY_WIDTH) -> DataFrame:
    """Add the fixed-width key of a typed user id column."""
    return df.withColumn(out_col, pad_key(col, width))


def is_blank(text: Column | str) -> Column:
    """True for null, empty or only U+0020 spaces; a tab is not blank."""
    return F.coalesce(F.replace(_col(text), F.lit(" "), F.lit("")), F.lit("")) == ""


@functools.lru_cache(maxsize=1)
def _unicode_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit other than 0-9, and its ASCII value.

    Built by rule from the Unicode database, so Arabic-Indic, Devanagari,
    full-width and all other decimal digit blocks read as numbers.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def strict_long(text: Column | str, default: int | None = 0) -> Column:
    """Read text whole as an optional sign and decimal digits fitting a signed long.

    Anything else (spaces, fractions, commas, suffixes, overflow, null, empty)
    gives ``default``. Any Unicode decimal digit counts with its value.
    """
    s = _col(text)
    src, dst = _unicode_digit_map()
    ascii_digits = F.translate(s, src, dst)
    value = F.when(s.rlike(r"^[+-]?\p{Nd}+\z"), ascii_digits.try_cast("bigint"))
    return F.coalesce(value, F.lit(default).cast("bigint")) if default is not None else value


def clean_fields(df: DataFrame) -> DataFrame:
    """Flag blank user references and read user and amount text as longs (0 when unreadable)."""
    return (df.withColumn("user_blank", is_blank("user_ref"))
              .withColumn("user_long", strict_long("user_ref"))
              .withColumn("amount_long", strict_long("amount_text")))


# ---------------------------------------------------------------- JSON

def _only_value(text: Column) -> Column:
    """The text if it is one JSON value with nothing after it, else null; parsers stop at the value's end."""
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, text)


def lenient_json_object(text: Column | str) -> Column:
    """Parse one JSON object, single or double quoted, into ``map<string, variant>``.

    Null when the text is not one complete object. A repeated key keeps its
    last value (the session must allow duplicate variant keys, see
    ``hourtally.session.JOB_CONF``).
    """
    v = F.from_json(_only_value(_col(text)), "variant", {"allowSingleQuotes": "true"})
    return F.try_variant_get(v, "$", "map<string,variant>")


def lenient_json_list(text: Column | str) -> Column:
    """Parse one JSON array, single or double quoted, into ``array<variant>``; null otherwise."""
    v = F.from_json(_col(text), "variant", {"allowSingleQuotes": "true"})
    return F.try_variant_get(v, "$", "array<variant>")


def variant_as_text(v: Column) -> Column:
    """A JSON value as text: strings as they are, other values as compact JSON."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
             .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
             .otherwise(F.to_json(v)))


def variant_as_integer(v: Column) -> Column:
    """A JSON value as a long when it is a whole-number literal, else null."""
    kind = F.schema_of_variant(v)
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "bigint"))


def _last_value(entries: Column, key: str) -> Column:
    """The value of the last entry named ``key`` (a repeated key keeps its last value)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(-1))["value"]


def extract_json_fields(df: DataFrame, col: str = "attrs", text_keys: tuple[str, ...] = ("channel",),
                        int_keys: tuple[str, ...] = ("retry",), count_col: str = "key_count") -> DataFrame:
    """Open schemaless JSON attributes and pull out top-level keys by literal name.

    Keys are case-sensitive literals, not paths. Text keys give strings as
    they are and other values as compact JSON in their original key order;
    integer keys give a long only for a whole-number literal. ``count_col``
    counts the distinct top-level keys. Text that is not one complete object
    (single or double quotes) gives null everywhere.
    """
    as_text = F.from_json(_only_value(F.col(col)), "map<string,string>", {"allowSingleQuotes": "true"})
    df = df.withColumn("_attrs_text", F.map_entries(as_text)).withColumn("_attrs_map", lenient_json_object(col))
    entries, m = F.col("_attrs_text"), F.col("_attrs_map")
    for k in text_keys:
        df = df.withColumn(k, _last_value(entries, k))
    for k in int_keys:
        df = df.withColumn(k, variant_as_integer(m.getItem(k)))
    return (df.withColumn(count_col, F.size(F.array_distinct(F.transform(entries, lambda e: e["key"]))).cast("int"))
              .withColumn(count_col, F.when(entries.isNotNull(), F.col(count_col)))
              .drop("_attrs_map", "_attrs_text"))


def compact_json(*cols: str) -> Column:
    """Columns as one compact JSON object in the given key order, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def export_json(df: DataFrame, cols: tuple[str, ...], out_col: str = "json") -> DataFrame:
    """Add each row as one compact JSON message of ``cols``."""
    return df.withColumn(out_col, compact_json(*cols))


def envelope(items_json: Column) -> Column:
    """JSON item texts joined into the dashboard envelope ``{data:[...]}``.

    The ``data`` key is written unquoted, the dashboard's wire format.
    """
    return F.concat(F.lit("{data:["), F.array_join(items_json, ","), F.lit("]}"))
