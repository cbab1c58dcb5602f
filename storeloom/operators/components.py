"""Connected components over shared keys, by alternating star contractions.

Records that share a key are linked, and links are transitive.  A key held
by many records costs one link per record, to the smallest of them, never
all pairs.  Each round then rewires the links twice:

1. every node hands its larger neighbours over to the smallest node it knows,
2. every node hands itself and its smaller neighbours to the smallest of them.

Neither step loses a connection, and paths shorten by a factor, so a chain
of n records needs a number of rounds that grows with log(n).  The loop ends
when every node is linked to the smallest node of its component and nothing
else.  Each step is written to the shared folder: a lost executor costs one
step at most, and adaptive execution can split a busy node in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.sources.sinks import run_folder, stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_of(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node that ``links`` connects to another one.

    ``component`` is the smallest node of the component, which has a row of
    its own.  Links to nothing (NULL) or to the node itself count as none.
    """
    folder = run_folder(links.sparkSession, "components")
    links = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct(),
        f"{folder}/links",
    )
    before, round_no = _signature(links), 0
    while before[0]:
        at, round_no = f"{folder}/{round_no}", round_no + 1
        both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        both = both.toDF("node", "other")
        least = stored(both.groupBy("node").agg(F.min("other").alias("least")), f"{at}/least-of-all")
        larger = stored(
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct(),
            f"{at}/larger",
        )
        least = stored(larger.groupBy("high").agg(F.min("low").alias("least")), f"{at}/least-of-smaller")
        links = stored(
            larger.join(least, "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
            .where("high != low")
            .distinct(),
            f"{at}/links",
        )
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Return (node, component, component_size) for every node of ``memberships``.

    ``component`` is the smallest node id of the connected component; nodes
    that appear with a NULL key only are alone.
    """
    folder = run_folder(memberships.sparkSession, "memberships")
    held = stored(memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct(), f"{folder}/held")
    first = stored(
        held.where("key is not null").groupBy("key").agg(F.min("node").alias("first")), f"{folder}/first"
    )
    labels = component_of(held.join(first, "key"), "node", "first")
    assigned = (
        held.select("node").distinct().join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = assigned.groupBy("component").agg(F.count("*").alias("component_size"))
    return assigned.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")
