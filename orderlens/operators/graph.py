"""Connected components of linked ids.

Every round reconnects each id's neighbours to the least of them, first those
above the id and then those below it.  Long chains shorten by a constant factor
per round, so the rounds grow with the logarithm of the longest chain.  Each
round's links are stored in the shared checkpoint directory, which keeps the
lineage short; a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import materialize


def component_labels(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) for every id that has a link.

    The first two columns of ``links`` are the two linked ids; NULLs and links
    of an id to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = materialize(links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("lower")).distinct())
    state = _digest(pairs)
    while state[0]:
        # Neighbours above an id move to the least id of its neighbourhood.
        around = pairs.union(pairs.select("lower", "id"))
        least = around.groupBy("id").agg(F.least("id", F.min("lower")).alias("least"))
        raised = around.join(least, "id").where(F.col("lower") > F.col("id")) \
            .select(F.col("lower").alias("id"), F.col("least").alias("lower")).distinct()
        # Then an id and its lower neighbours move to the least of those.
        raised = materialize(raised)
        least = raised.groupBy("id").agg(F.min("lower").alias("least"))
        pairs = materialize(
            raised.join(least, "id").where(F.col("lower") != F.col("least")).select(F.col("lower").alias("id"), "least")
            .union(least).toDF("id", "lower").distinct())
        before, state = state, _digest(pairs)
        if state == before:
            break
    return pairs.toDF("id", "component").union(pairs.select("lower", "lower").distinct())


def _digest(pairs: DataFrame) -> tuple:
    hashed = F.xxhash64(*pairs.columns).cast("decimal(38,0)")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def connected_components(nodes: DataFrame, links: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Component label (least id) for every node.

    ``nodes`` has one column ``id``; ``links`` has ``id`` and ``key``, and two
    ids sharing a key are linked.  ``pairs`` may hold further linked ids in its
    two columns.  Returns ``id, component``.
    """
    # Linking every id to the least id of its key joins the same ids.
    least = links.groupBy("key").agg(F.min("id").alias("least"))
    linked = links.join(least, "key").select("id", "least")
    labels = component_labels(linked if pairs is None else linked.union(pairs))
    return nodes.distinct().join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
