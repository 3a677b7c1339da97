"""Connected components of link graphs, for households and person identities.

Components are found by alternating two steps until nothing changes. The
large-star step links every larger neighbour of a node to the smallest node
in its neighbourhood; the small-star step does the same for the smaller
neighbours and the node itself. Both keep the components intact while the
paths shrink quickly, so long chains need few rounds, and the number of edges
never grows. At the end every node points to the smallest node of its
component. Each round is stored and read back, which cuts the lineage and
keeps the size estimates real.

Node ids carry a one-letter type prefix so that the smallest node of every
component is one of the wanted kind (a person or an id) in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelake.functions import name_key
from citelake.scratch import Scratch


def with_group_totals(rows: DataFrame, key: str, *totals: Column) -> DataFrame:
    """``rows`` plus aggregates over all rows of the same key; rows with a null key are left out.

    The join key comes out of the aggregate, not out of the grouping, so the join shuffles this side anew. Spark
    splits a hot key only in joins whose two sides both come from a shuffle.
    """
    groups = rows.groupBy(key).agg(F.min(key).alias("_group"), *totals).drop(key)
    return rows.join(groups, F.col(key) == F.col("_group")).drop("_group")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    linked = with_group_totals(both, "src", F.min("dst").alias("m")).where(F.col("dst") > F.col("src"))
    return linked.select(F.col("dst").alias("src"), F.least("src", "m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    linked = with_group_totals(edges, "src", F.min("dst").alias("m"))
    # The edge to the smallest neighbour keeps the node itself; every other one moves its neighbour there.
    return linked.select(F.when(F.col("dst") == F.col("m"), F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("m").alias("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of undirected edges (src, dst); label = smallest node of its component."""
    scratch = Scratch(edges.sparkSession, "components")
    content = {
        "edges": F.count(F.lit(1)),
        "content": F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")),
    }
    nodes = scratch.save(edges.select("src", "dst").where("src is not null and dst is not null").distinct(), "input")
    pairs = nodes.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links, before = scratch.save_observed(pairs.distinct(), "links", content)
    while before["edges"]:
        new, after = scratch.save_observed(_small_star(_large_star(links).distinct()).distinct(), "links", content)
        scratch.drop(links)
        links = new
        if after == before:
            break
        before = after
    linked = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    every = nodes.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return every.join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def owner_plate_components(silver_automobiles: DataFrame) -> DataFrame:
    """Owners linked through shared plates: component (smallest person_id), people and plates in it."""
    edges = silver_automobiles.select(
        F.concat(F.lit("p:"), F.col("person_id")).alias("src"),
        F.concat(F.lit("v:"), F.col("license_plate")).alias("dst"),
    )
    labels = connected_components(edges)
    people = F.count_if(F.col("node").startswith("p:")).alias("people")
    plates = F.count_if(F.col("node").startswith("v:")).alias("plates")
    return (
        with_group_totals(labels, "label", people, plates)
        .where(F.col("node").startswith("p:"))
        .select(
            F.substring(F.col("node"), 3, 1 << 30).alias("person_id"),
            F.substring(F.col("label"), 3, 1 << 30).alias("component"),
            F.col("people").cast("long"),
            F.col("plates").cast("long"),
        )
    )


def person_identity_clusters(silver_people: DataFrame) -> DataFrame:
    """People records resolved to identities: same id, or same name key and birth date, transitively."""
    key = name_key(F.col("full_name"))
    rows = silver_people.select(
        F.concat(F.lit("i:"), F.col("id")).alias("id_node"),
        F.when(
            (key != "") & F.col("date_of_birth").isNotNull(),
            F.concat(F.lit("k:"), key, F.lit("\u0001"), F.col("date_of_birth").cast("string")),
        ).alias("key_node"),
    )
    edges = rows.select(F.col("id_node").alias("src"), F.coalesce("key_node", "id_node").alias("dst"))
    labels = connected_components(edges).where(F.col("node").startswith("i:"))
    records = rows.groupBy(F.col("id_node").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    with_records = labels.join(records, "node")
    sizes = F.count(F.lit(1)).alias("ids"), F.sum("n").alias("records")
    return with_group_totals(with_records, "label", *sizes).select(
        F.substring(F.col("node"), 3, 1 << 30).alias("id"),
        F.substring(F.col("label"), 3, 1 << 30).alias("cluster"),
        F.col("ids").cast("long"),
        F.col("records").cast("long"),
    )
