"""Decoding transaction requests from JSON messages.

A request is one JSON object::

    {"userId": long, "day": "yyyy-MM-dd", "begintime": epoch ms,
     "endtime": epoch ms, "data": [{"system": str, "transactionsum": long}, ...]}

Each message is parsed once into a ``variant`` (text after the closing brace
is ignored, single quotes are not JSON) and every rule below is a native
column expression over it, so decoding runs in the JVM with no Python UDF.

Rules, in the order their rejection reason is reported:

1. ``malformed``: null, not JSON, or not an object.
2. ``unknown_field``: a key outside the request keys, or outside the item keys
   in an object element of ``data``. Keys are case-sensitive.
3. ``bad_type``: a value of the wrong kind. Longs take integers, fractions or
   numeric strings, cut toward zero; strings take strings or numbers as text;
   ``data`` must be a list whose elements are objects or null.
4. ``no_user``: ``userId`` is 0 (absent, null and ``""`` mean 0).
5. ``no_items``: ``data`` absent, null or empty.
6. ``bad_time``: ``begintime`` absent, null or outside years 1 to 9999.
7. ``null_item``: a null element in ``data``.

A repeated key keeps its last value. Item amounts may also arrive under the
misspelt key ``transationSum``, which producers send and the job accepts.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.functions.times import in_report_range

# Keys a request object may carry.
REQUEST_KEYS = ("userId", "day", "begintime", "endtime", "data")
# Keys an item object may carry; transationSum is a misspelt alias of transactionsum.
ITEM_KEYS = ("system", "transactionsum", "transationSum")

# Rejection reasons in order of precedence.
REASONS = ("malformed", "unknown_field", "bad_type", "no_user", "no_items", "bad_time", "null_item")

ITEM_TYPE = "array<struct<system:string,amount:bigint>>"

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def _long_value(v: Column, empty_as_zero: bool) -> tuple[Column, Column]:
    """Coerce a JSON value to a long: (value, is_bad_type).

    Absent and null give 0 for ``empty_as_zero`` fields (user id, amount) and
    null otherwise; so does ``""``. Numbers and numeric strings are cut toward
    zero; anything else, overflow included, is a bad type.
    """
    text = F.trim(F.try_variant_get(v, "$", "string"))
    missing = v.isNull() | _is_json_null(v) | (text == "")
    # Cut at the point as text, since a decimal would round what it cannot hold.
    whole = F.when(text.rlike(r"^[+-]?[0-9]+\.[0-9]*$"), F.substring_index(text, ".", 1)).otherwise(text)
    number = whole.try_cast("decimal(38,18)").try_cast("bigint")
    default = F.lit(0).cast("bigint") if empty_as_zero else F.lit(None).cast("bigint")
    value = F.when(missing, default).otherwise(number)
    bad = ~missing & number.isNull()
    return value, bad


def _string_value(v: Column) -> tuple[Column, Column]:
    """Coerce a JSON value to a string: (value, is_bad_type). Numbers become their text."""
    kind = F.schema_of_variant(v)
    ok_kind = (kind == "STRING") | kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")
    missing = v.isNull() | _is_json_null(v)
    value = F.when(~missing & ok_kind, F.try_variant_get(v, "$", "string"))
    bad = ~missing & ~ok_kind
    return value, bad


def _decoded_items(data: Column) -> Column:
    """Per-element decode of ``data``: kind flags, key check and coerced fields."""
    elems = F.try_variant_get(data, "$", "array<variant>")

    def one(x: Column) -> Column:
        obj = F.try_variant_get(x, "$", "map<string,variant>")
        system, system_bad = _string_value(obj.getItem("system"))
        amount_v = F.coalesce(obj.getItem("transactionsum"), obj.getItem("transationSum"))
        amount, amount_bad = _long_value(amount_v, empty_as_zero=True)
        unknown = F.exists(F.map_keys(obj), lambda k: ~k.isin(*ITEM_KEYS))
        return F.struct(
            _is_json_null(x).alias("is_null"),
            obj.isNotNull().alias("is_object"),
            F.coalesce(unknown, F.lit(False)).alias("unknown"),
            F.coalesce(system_bad | amount_bad, F.lit(False)).alias("bad"),
            system.alias("system"),
            amount.alias("amount"),
        )

    return F.transform(elems, one)


# The variant schema of a regular request: known keys only, integers where
# longs belong and strings where strings belong, nulls allowed. Records with
# this shape are decoded by one typed cast; all others take the exact path.
_ITEM_FIELD = r"(system: (STRING|VOID), transactionsum: (BIGINT|VOID)|system: (STRING|VOID)|transactionsum: (BIGINT|VOID))"
REGULAR_SHAPE = (r"^OBJECT<(begintime: (BIGINT|VOID), )?data: ARRAY<OBJECT<" + _ITEM_FIELD + r">>"
                 r"(, day: (STRING|VOID))?(, endtime: (BIGINT|VOID))?(, userId: (BIGINT|VOID))?>$")
_REGULAR_TYPE = ("struct<userId:bigint,day:string,begintime:bigint,endtime:bigint,"
                 "data:array<struct<system:string,transactionsum:bigint>>>")


@functools.lru_cache(maxsize=8)
def _decode_stages(value_col: str) -> tuple[Column, list[Column], list[Column], list[Column], list[Column]]:
    """The decode expressions, stage by stage, without the carried columns.

    They are unresolved expressions that name their inputs, so they are built
    once per process and reused by every plan that decodes messages.
    """
    parsed = F.from_json(F.col(value_col), "variant", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}).alias("_v")
    v = F.col("_v")
    regular = F.coalesce(F.schema_of_variant(v).rlike(REGULAR_SHAPE), F.lit(False))
    stage1 = [regular.alias("_regular"),
              F.when(regular, F.try_variant_get(v, "$", _REGULAR_TYPE)).alias("_typed"),
              F.when(~regular, F.try_variant_get(v, "$", "map<string,variant>")).alias("_obj")]

    obj = F.col("_obj")
    user, user_bad = _long_value(obj.getItem("userId"), empty_as_zero=True)
    day, day_bad = _string_value(obj.getItem("day"))
    begin, begin_bad = _long_value(obj.getItem("begintime"), empty_as_zero=False)
    end, end_bad = _long_value(obj.getItem("endtime"), empty_as_zero=False)
    data = obj.getItem("data")
    data_missing = data.isNull() | _is_json_null(data)
    elems = F.try_variant_get(data, "$", "array<variant>")
    stage2 = [
        F.col("_regular"), F.col("_typed"),
        obj.isNull().alias("_malformed"),
        F.exists(F.map_keys(obj), lambda k: ~k.isin(*REQUEST_KEYS)).alias("_unknown_top"),
        (user_bad | day_bad | begin_bad | end_bad | (~data_missing & elems.isNull())).alias("_bad_top"),
        user.alias("_user"), day.alias("_day"), begin.alias("_begin"), end.alias("_end"),
        (data_missing | (F.size(elems) == 0)).alias("_no_items"),
        _decoded_items(data).alias("_items"),
    ]

    items = F.col("_items")
    typed = F.col("_typed")
    t_data = typed["data"]
    is_regular = F.col("_regular")
    user_c = F.when(is_regular, F.coalesce(typed["userId"], F.lit(0).cast("bigint"))).otherwise(F.col("_user"))
    begin_c = F.when(is_regular, typed["begintime"]).otherwise(F.col("_begin"))
    has_null_item = F.when(is_regular, F.size(t_data) != F.size(F.array_compact(t_data))).otherwise(
        F.coalesce(F.exists(items, lambda e: e["is_null"]), F.lit(False)))
    unknown = ~is_regular & (F.col("_unknown_top") | F.coalesce(F.exists(items, lambda e: e["unknown"]), F.lit(False)))
    bad_type = ~is_regular & (F.col("_bad_top") | F.coalesce(
        F.exists(items, lambda e: (~e["is_null"] & ~e["is_object"]) | e["bad"]), F.lit(False)))
    reason = (F.when(~is_regular & F.col("_malformed"), F.lit("malformed"))
               .when(unknown, F.lit("unknown_field"))
               .when(bad_type, F.lit("bad_type"))
               .when(user_c == 0, F.lit("no_user"))
               .when(~is_regular & F.col("_no_items"), F.lit("no_items"))
               .when(begin_c.isNull() | ~in_report_range(begin_c), F.lit("bad_time"))
               .when(has_null_item, F.lit("null_item")))
    stage3 = [user_c.alias("_user"),
              F.when(is_regular, typed["day"]).otherwise(F.col("_day")).alias("_day"),
              begin_c.alias("_begin"),
              F.when(is_regular, typed["endtime"]).otherwise(F.col("_end")).alias("_end"),
              F.col("_regular"), F.col("_typed"), F.col("_items"), reason.alias("reason")]

    ok = F.col("reason").isNull()
    regular_items = F.transform(F.col("_typed")["data"], lambda e: F.struct(
        e["system"].alias("system"), F.coalesce(e["transactionsum"], F.lit(0).cast("bigint")).alias("amount")))
    other_items = F.transform(items, lambda e: F.struct(e["system"].alias("system"), e["amount"].alias("amount")))
    out_items = F.when(F.col("_regular"), regular_items).otherwise(other_items)
    verdict = [
        F.when(ok, F.col("_user")).alias("user_id"),
        F.when(ok, F.col("_day")).alias("day"),
        F.when(ok, F.col("_begin")).alias("begintime"),
        F.when(ok, F.col("_end")).alias("endtime"),
        F.when(ok, out_items).cast(ITEM_TYPE).alias("items"),
        F.col("reason"),
    ]
    return parsed, stage1, stage2, stage3, verdict


def decode_requests(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Decode messages; keeps ``keep`` columns (default: all) and adds request fields and ``reason``.

    Each message is parsed once to a variant. Its variant schema tells
    whether it is a regular request; regular ones (nearly all traffic) are
    cast in one step to a typed struct, and only irregular ones go through
    the per-field and per-item checks. Decoding runs as staged projections
    closed by a generator, so the optimizer cannot copy the JSON parse into
    filters placed above it: every message is parsed exactly once.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep_cols = list(messages.columns if keep is None else keep)
    parsed, stage1, stage2, stage3, verdict = _decode_stages(value_col)
    out = (messages.select(*keep_cols, parsed)
                   .select(*keep_cols, *stage1)
                   .select(*keep_cols, *stage2)
                   .select(*keep_cols, *stage3))
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in keep_cols], *verdict))))


PARSED_COLUMNS = ("topic", "partition", "offset", "user_id", "day", "begintime", "endtime", "items", "reason")


def parse_requests(messages: DataFrame) -> DataFrame:
    """One row per message: its decoded request, or the first reason to reject it."""
    return decode_requests(messages, keep=("topic", "partition", "offset")).select(*PARSED_COLUMNS)


def valid_requests(decoded: DataFrame) -> DataFrame:
    """Decoded messages that carry a usable request (no rejection reason)."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def rejected_requests(decoded: DataFrame) -> DataFrame:
    """Decoded messages that are dropped, with their reason; the complement of ``valid_requests``."""
    return decoded.where(F.col("reason").isNotNull())


def explode_items(valid: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per line item of each valid request, carrying user and begin time.

    ``item_index`` is the item's place in ``data`` from 0. Repeated systems in
    one request stay separate rows; a missing system is null, a missing amount 0.
    """
    return valid.select(*keep, "user_id", "begintime",
                        F.posexplode("items").alias("item_index", "item")).select(
        *keep, F.col("item_index").cast("int").alias("item_index"), "user_id", "begintime",
        F.col("item.system").alias("system"), F.col("item.amount").alias("amount"))


def valid_typed_items(items: DataFrame) -> DataFrame:
    """Items of already-typed requests that pass the request checks.

    ``items`` has one row per item with ``user_id``, ``begintime``, ``system``
    and ``amount``; an item is kept when its request has a non-zero user and a
    begin time in years 1 to 9999, as for decoded messages.
    """
    return items.where(F.col("user_id").isNotNull() & (F.col("user_id") != 0)
                       & F.col("begintime").isNotNull() & in_report_range(F.col("begintime")))
