"""Selects documents so that a corpus reaches target weights per source.

Sources form a tree of domains, languages and sources. A token budget flows down
the tree by weight. A branch that holds too few tokens, even when repeated, passes
what it cannot use to its siblings; only when those are exhausted too does it go
to the branches above. Each source then takes whole passes (epochs) over its
documents and, from the last one, the beginning of a seeded random order that
fills the rest of its budget.

Everything is DataFrame functions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.llm.tables import stored

TREE = ("domain", "lang", "source")


# Scripts that are written without spaces between words: Thai and Lao, Burmese, Khmer, Japanese kana, Chinese characters.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def count_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: its words between white space, and each letter of unspaced scripts; none for null."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    mixed = F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"))
    # Without characters from there on, both patterns count alike, and the short one is faster.
    return F.coalesce(F.when(text.rlike(r"[\u0E00-\x{10FFFF}]"), mixed).otherwise(words), F.lit(0)).cast("bigint")


def weight_of(names: Column, weights: dict[str, float]) -> Column:
    """The weight given for a name, else 1."""
    chosen = F.lit(1.0)
    for name, weight in weights.items():
        chosen = F.when(names.eqNullSafe(name), F.lit(float(weight))).otherwise(chosen)
    return chosen


def _share(nodes: DataFrame, parents: list[str], weight: Column) -> DataFrame:
    """Divide ``budget`` of each parent among its children by weight, none above its ``room``.

    With children in ascending order of room per weight, each one is asked which
    level (budget per weight) would hold if all before it were full. The highest
    answer is the level that the open children get.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    nodes = nodes.withColumn("weight", weight).withColumn("fill", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")))
    order = siblings.orderBy(F.col("fill").asc_nulls_last(), *TREE[:len(parents) + 1])
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    asked = F.when(open_weight > 0, (F.col("budget") - before) / open_weight)
    return (nodes.withColumn("asked", asked).withColumn("level", F.max("asked").over(siblings))
                 .withColumn("budget", F.least(F.col("room").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0))))
                 .drop("weight", "fill", "asked", "level"))


def share_budget(leaves: DataFrame, total: Column, weights: dict[str, dict[str, float]], max_epochs: int) -> DataFrame:
    """The token budget of every leaf (domain, lang, source, supply)."""
    used = F.least(*(weight_of(F.col(c), weights.get(c, {})) for c in TREE)) > 0
    rooms = leaves.withColumn("room", F.when(used, F.col("supply") * max_epochs).otherwise(0))
    budgets = None
    for depth, name in enumerate(TREE):
        level = rooms.groupBy(*TREE[:depth + 1]).agg(F.sum("room").alias("room"))
        if budgets is None:
            level = level.crossJoin(leaves.agg(total.alias("budget")))  # one row
        else:
            above = budgets.select(*(F.col(c).alias(f"_{c}") for c in TREE[:depth]), "budget")
            same = [level[c].eqNullSafe(above[f"_{c}"]) for c in TREE[:depth]]
            level = level.join(above, same).drop(*(f"_{c}" for c in TREE[:depth]))
        budgets = _share(level, list(TREE[:depth]), weight_of(F.col(name), weights.get(name, {})))
    keys = leaves.select(*(F.col(c).alias(f"_{c}") for c in TREE), "supply")
    return budgets.join(keys, [budgets[c].eqNullSafe(keys[f"_{c}"]) for c in TREE]).drop(*(f"_{c}" for c in TREE))


def mix_sources(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]] | None = None,
                total_tokens: int | None = None, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """Choose documents, repeated if need be, by target weights.

    ``weights`` gives weights by name for "domain", "lang" and "source"; a name
    without one has weight 1, and weight 0 leaves a branch out. The default total
    is the number of tokens in ``docs``. No document is taken more than
    ``max_epochs`` times. Returns ``doc`` (all input columns), domain, n_tokens
    and ``epoch`` (from 0), one row per copy.

    The last document of a source is taken if at least half of it fits its
    budget. Null names are branches of their own. Texts without tokens are taken
    with the whole passes only. Rows without a doc_id share one place in the order.
    An empty table gives no rows.

    A source's order is that of a seeded hash, so it does not depend on other documents, and is
    cut into ranges by the hash's highest bits. Ranges are summed first, and only the one range in which a budget
    ends is looked at row by row, so no source has to fit one task.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), domain.alias("domain"), "lang", "source",
                       count_tokens(F.col("text")).alias("n_tokens"))
    light = stored(rows.drop("doc"), "token-counts")
    leaves = light.groupBy(*TREE).agg(F.sum("n_tokens").alias("supply"))
    total = F.lit(total_tokens) if total_tokens is not None else F.sum("supply")
    budgets = share_budget(leaves, total, weights or {}, max_epochs).withColumn(
        "passes", F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(0).cast("int"))
    plan = stored(budgets.select(*(F.col(c).alias(f"leaf_{c}") for c in TREE), "passes",
                                 F.greatest(F.col("budget") - F.col("passes") * F.col("supply"), F.lit(0.0)).alias("rest")), "mix-plan")

    place = F.xxhash64(F.lit(seed), F.col("passes"), F.col("doc_id"))
    leaf = [f"leaf_{c}" for c in TREE]

    def planned(table: DataFrame) -> DataFrame:
        return (table.join(plan, [table[c].eqNullSafe(plan[f"leaf_{c}"]) for c in TREE])
                     .withColumn("place", place).withColumn("range", F.shiftright("place", 48)))

    sums = planned(light).groupBy(*leaf, "rest", "range").agg(F.sum("n_tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("range"))
    # The range in which a source's budget ends, and the tokens before it: one row per source.
    ends = stored(sums.withColumn("start", upto - F.col("tokens")).where("start < rest AND start + tokens >= rest")
                      .groupBy(*leaf).agg(F.min("range").alias("last_range"), F.min("start").alias("start")), "mix-ends")

    def with_end(table: DataFrame) -> DataFrame:
        end = ends.select(*(F.col(c).alias(f"end_{c}") for c in leaf), "last_range", "start")
        return table.join(end, [table[c].eqNullSafe(end[f"end_{c}"]) for c in leaf], "left")

    before = F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy(*leaf).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (with_end(planned(light)).where("range = last_range").withColumn("before", F.col("start") + before)
                .where("n_tokens > 0 AND before + n_tokens / 2 <= rest").select(F.col("doc_id").alias("last_id")).distinct())
    last = stored(last, "mix-last")

    chosen = with_end(planned(rows)).join(last, F.col("doc_id") == F.col("last_id"), "left")
    partly = F.coalesce((F.col("range") < F.col("last_range")) & (F.col("n_tokens") > 0), F.lit(False)) | (
        (F.col("range") == F.col("last_range")) & F.col("last_id").isNotNull())
    copies = F.col("passes") + F.coalesce(partly, F.lit(False)).cast("int")
    return (chosen.withColumn("copies", copies).where("copies > 0")
                  .select("doc", "domain", "n_tokens", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")))
