"""Connected components of the client-subscriber link graph.

Clients and subscriber ids are the nodes of a bipartite graph; every link row
joins its client and its subscriber. Components are found by min-label
propagation with pointer jumping: each round, every subscriber takes the
smallest label of its clients, every client the smallest label of its
subscribers and then the label of its label. Each round is a few joins and
partial-then-final aggregations, and its result is written to the shared
checkpoint folder so lineage stays short however many rounds are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.session import materialize


def client_link_components(subscribers: DataFrame) -> DataFrame:
    """One row per distinct client id: its component (smallest client id in it,
    by binary string order), and the numbers of clients and subscriber ids in it."""
    clients = subscribers.where(F.col("IdClient").isNotNull()).select(F.col("IdClient").alias("c")).distinct()
    edges = (
        subscribers.where(F.col("IdClient").isNotNull() & F.col("IdOnPSX").isNotNull())
        .select(F.col("IdClient").alias("c"), F.col("IdOnPSX").alias("s")).distinct()
    )
    edges = materialize(edges, "link-edges")
    labels = materialize(clients.select("c", F.col("c").alias("label")), "link-labels")
    while True:
        sub_label = edges.join(labels, "c").groupBy("s").agg(F.min("label").alias("sl"))
        via_subs = edges.join(sub_label, "s").groupBy("c").agg(F.min("sl").alias("nl"))
        stepped = (
            labels.join(via_subs, "c", "left")
            .select("c", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label"))
        )
        # Pointer jumping: take the label of the client named by the label.
        jumped = (
            stepped.alias("a")
            .join(stepped.alias("b"), F.col("a.label") == F.col("b.c"), "left")
            .select(
                F.col("a.c").alias("c"), F.col("a.old").alias("old"),
                F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
            )
        )
        jumped = materialize(jumped, "link-labels")
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("c", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("clients"))
    subs = edges.join(labels, "c").select("label", "s").distinct().groupBy("label").agg(
        F.count(F.lit(1)).alias("subscribers"))
    return (
        labels.join(sizes, "label").join(subs, "label", "left")
        .select(
            F.col("c").alias("IdClient"), F.col("label").alias("component"), "clients",
            F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers"),
        )
    )
