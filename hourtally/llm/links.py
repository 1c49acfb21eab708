"""Confirms which members of common buckets are similar, without pairing buckets up.

Candidate search puts similar shingle sets into common buckets. Here the members of a
bucket are compared exactly with one of them, the hub, then those not linked to it with
a further hub of their own, as long as that links many. What remains are pairs of
members from different components. Two of them can only be similar if they differ
from their hub in the same shingles, so they are looked for by rare common differences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import connected_components
from hourtally.llm.tables import stored
from hourtally.llm.words import LOWER, distinct, shingle_hashes, text_bytes, word_hashes

# A further hub is tried while the last one linked at least this share of the members compared with it.
WORTHWHILE = 0.2


def shingle_set(text, words: int) -> np.ndarray:
    """The different shingle hashes of an Arrow string scalar, A-Z lower-cased."""
    return distinct(shingle_hashes(word_hashes(LOWER[text_bytes(text)]), words))


def compare_with_hubs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare full shingle sets: (node, hub, linked, differ, excess, slack, step).

    ``differ`` holds the shingles that only one of the two has; see
    :func:`_other_pairs` for the last three.
    """
    both = (pairs.join(texts.toDF("node", "node_text"), "node").join(texts.toDF("hub", "hub_text"), "hub")
                 .select("node", "hub", "node_text", "hub_text"))
    b = (100 - percent) / (100 + percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub_set = None, None
        for batch in batches:
            linked, differ, excess, slack, step = [], [], [], [], []
            for hub, text, hub_text in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if hub != last:  # the join leaves a hub's rows together
                    last, hub_set = hub, shingle_set(hub_text, words)
                own = shingle_set(text, words)
                only = np.setxor1d(own, hub_set, assume_unique=True)
                joint = (len(own) + len(hub_set) - len(only)) // 2
                linked.append(100 * joint >= percent * (joint + len(only)))
                differ.append(only.view(np.int64))
                slack.append(b * len(own))
                excess.append(len(only) - b * len(own))
                step.append(b * len(hub_set) / 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(differ, pa.list_(pa.int64())),
                 *(pa.array(x, pa.float64()) for x in (excess, slack, step))],
                names=["node", "hub", "linked", "differ", "excess", "slack", "step"])

    kind = pairs.schema["node"].dataType.simpleString()
    return both.mapInArrow(run, f"node {kind}, hub {kind}, linked boolean, differ array<bigint>, excess double, slack double, step double")


def _other_pairs(compared: DataFrame, groups: DataFrame, percent: int, last: bool) -> DataFrame:
    """Pairs of a hub's members in different components that may be similar enough.

    Two members x and y differ in the symmetric difference of their own differences Dx
    and Dy from the hub h. With b = (1 - t) / (1 + t) for the threshold t, they are similar
    enough when Dx and Dy share at least (excess(x) + excess(y)) / 2 shingles, where
    excess(x) = |Dx| - b|x|. So in any common order one of the shared shingles stands
    among the first |Dx| + 1 - that number of Dx, and likewise in Dy.

    To know that number beforehand, members are classed by their excess, in steps of
    b|h| / 2, and meet class by class. A member linked to the hub has an excess of
    two steps at most and one not linked more, so two linked ones need not meet. Rare
    shingles come first, so few pairs meet. Of the members that share a shingle, those of the
    largest component there need not meet each other.

    Unless this is the ``last`` hub, members that are both not linked to it are left
    to the next one, which is closer to them.
    """
    open_hubs = compared.where("NOT linked").select("hub").distinct()
    placed = compared.join(open_hubs, "hub", "left_semi").join(groups, "node", "left").select(
        "hub", "node", F.coalesce("component", "node").alias("component"), F.struct("excess", "slack", "step").alias("limits"), "differ")
    # Dealt out by both columns, or all shingles of a hub would be counted in one task.
    one = placed.select("hub", "node", "component", "limits", F.explode("differ").alias("shingle")).repartition("hub", "shingle")
    often = (one.groupBy("hub", "shingle", "component").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("hub", "shingle").agg(F.sum("n").alias("often"), F.max_by("component", F.struct("n", "component")).alias("largest"),
                                               F.count(F.lit(1)).alias("components")).where("often > 1"))
    ranked = (one.join(often, ["hub", "shingle"], "left").groupBy("hub", "node")
                 .agg(F.first("component").alias("component"), F.first("limits").alias("limits"),
                      F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(1)).alias("often"), "shingle", "largest", "components"))).alias("differ"))
                 .select("hub", "node", "component", "limits.*", F.size("differ").alias("size"), F.posexplode("differ").alias("at", "one"))
                 .where("one.components > 1"))
    own = F.floor(F.col("excess") / F.col("step"))
    # The classes whose members can share enough with this one if the shingle at ``at`` is the first that they
    # share: y has at most |x| / t shingles and shares |Dy| at most, x shares those from ``at`` on at most.
    least = F.floor((F.col("excess") - F.col("slack") * (200 / percent)) / F.col("step") - 1e-6)
    most = F.floor((2 * (F.col("size") - F.col("at")) - F.col("excess")) / F.col("step") + 1e-6)
    met = (ranked.withColumn("own", own).withColumn("least", F.greatest(least, F.when(own < 2, 2)))
                 .withColumn("most", most if last else F.least(most, F.when(own > 2, 2)))
                 .where("most >= least")
                 .select("hub", "one.shingle", "own", F.explode(F.sequence("least", "most")).alias("other"), "node", "component", "excess",
                         (F.col("size") - F.col("at")).alias("left"), (F.col("component") == F.col("one.largest")).alias("in_largest")))
    sides = [met.select("hub", "shingle", F.col(mine).alias("a"), F.col(theirs).alias("b"), "in_largest",
                        *(F.col(c).alias(f"{side}_{c}") for c in ("node", "component", "excess", "left")))
             for side, mine, theirs in (("x", "own", "other"), ("y", "other", "own"))]
    return (sides[0].where("NOT in_largest").drop("in_largest").join(sides[1].drop("in_largest"), ["hub", "shingle", "a", "b"])
            .where("x_component <> y_component AND least(x_left, y_left) >= (x_excess + y_excess) / 2 - 1e-6")
            .select(F.greatest("x_node", "y_node").alias("node"), F.least("x_node", "y_node").alias("hub")).distinct())


def similar_groups(members: DataFrame, texts: DataFrame, words: int, percent: int,
                   likely: Callable[[DataFrame, bool], DataFrame] = lambda pairs, first: pairs) -> DataFrame:
    """Components of nodes whose shingle sets have ``percent`` of their union in common: (node, component).

    ``members`` has (bucket, node), each pair once, and only pairs of nodes with a common
    bucket are found; ``texts`` has (node, text). Nodes that are the smallest of their
    component get no row. ``likely`` may drop pairs (node, hub, size) that cannot be similar;
    with its second argument true, it must keep those from buckets of more than two.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rest = stored(members.join(sizes, "bucket").select("bucket", "node", "size"), "buckets")
    # The hub is the member that meets the most others over all its buckets: in a
    # group of edited copies that is the text they were made from.
    reach = stored(rest.groupBy("node").agg(F.sum("size").alias("reach")), "reach")
    texts = stored(texts.toDF("node", "text").join(reach.select("node"), "node", "left_semi").dropDuplicates(["node"]), "bucket-texts")

    rounds = []
    while True:
        hubs = rest.join(reach, "node").groupBy("bucket").agg(F.max_by("node", F.struct("reach", -F.col("node"))).alias("hub"))
        others = stored(rest.join(hubs, "bucket").where("node <> hub"), "others")
        pairs = others.groupBy("node", "hub").agg(F.max("size").alias("size"))
        compared = stored(compare_with_hubs(likely(pairs, True), texts, words, percent), "compared")
        rounds.append(compared)
        linked = compared.where("linked").select("node", "hub")
        found = compared.agg(F.count(F.lit(1)).alias("n"), F.count_if("linked").alias("linked")).first()
        left = others.select("bucket", "node", "hub").join(linked, ["node", "hub"], "left_anti")
        sizes = left.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        rest = stored(left.join(sizes, "bucket").select("bucket", "node", "size"), "buckets")
        if found.linked < WORTHWHILE * found.n or rest.isEmpty():
            break
    groups = connected_components(reduce(DataFrame.union, (r.where("linked").select("node", "hub") for r in rounds)))
    # Hubs that link few are edited copies like the rest, no closer to them than the hub before, and a node meets
    # one in almost every bucket. The hub before leads to the same pairs, with one set of differences a node.
    searched = rounds[:-1] if len(rounds) > 1 and found.linked < WORTHWHILE * found.n else rounds
    pairs = reduce(DataFrame.union, (_other_pairs(r, groups, percent, r is searched[-1]) for r in searched)).distinct()
    more = stored(compare_with_hubs(likely(pairs.withColumn("size", F.lit(2)), False), texts, words, percent)
                  .where("linked").select("node", "hub"), "links")
    return groups if more.isEmpty() else connected_components(groups.union(more))
