"""Duplicate clustering: collapse exact duplicates into nodes, then find connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from sparestock.llm.frames import join_with_skew_handling, stored, with_partition_id
from sparestock.operators.skew import (
    skew_aware_join,
    salted_join,
    estimate_hot_key_salts,
)


def row_identity(row_id: Column, content: Column) -> Column:
    """Build a key that distinguishes rows with null or duplicate IDs. It sorts by ID, nulls last."""
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.cast("long").alias("id"),
        xxhash64(content).alias("digest"),
    )


def join_by_identity(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join on ``identity``, salting heavily duplicated rows to spread them across tasks.

    Only rows with a hot ID can be heavily duplicated, so skew detection reads only their text.
    Duplicates are identical in every column, so they are salted by source partition ID.
    """
    join_key = col("identity").cast("string")
    id_hash = xxhash64("identity.id")
    keyed_df = df.withColumn("_key", join_key)
    salts = {}
    if hot_ids := estimate_hot_key_salts(df.select(id_hash.alias("id")), "id"):
        salts = estimate_hot_key_salts(keyed_df.filter(id_hash.isin(*hot_ids)), "_key")
    lookup_df = lookup_df.withColumn("_key", join_key).drop("identity")
    return salted_join(
        keyed_df, lookup_df, "_key", salts, spark_partition_id(), how
    ).drop("_key")


def deduplicate_by_fingerprint(df: DataFrame, payload_col: str) -> DataFrame:
    """Return one node per non-null ``fingerprint`` with a new ``id``, ``first`` row and ``group_size``."""
    nodes = (
        df.filter("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(
            F.min("identity").alias("first"),
            count("*").alias("group_size"),
            any_value(payload_col).alias(payload_col),
        )
    )
    return stored(nodes.withColumn("id", monotonically_increasing_id()))


def assign_components(df: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the ``kept`` flag and the matching node's columns to each row.

    The node columns are null for rows with no duplicates and no edges.
    """
    members = with_roots(nodes, roots)
    components = members.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("group_size").alias("rows")
    )
    salts = estimate_hot_key_salts(roots, "root")
    lookup_df = salted_join(
        members, components.filter("rows > 1"), "root", salts, "id", "inner"
    )
    lookup_df = stored(lookup_df.drop("first", "rows"))
    labeled_df = join_with_skew_handling(
        df, lookup_df, "fingerprint", with_partition_id("identity"), 160
    )
    canonical = coalesce("keeper", "identity")
    return labeled_df.withColumns(
        {"component_id": canonical["id"], "kept": canonical == col("identity")}
    )


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``root``, defaulting to its own ``id``."""
    return nodes.join(roots, "id", "left").withColumn("root", coalesce("root", "id"))


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each node ``id`` in an edge list to its ``root``, the smallest ID in its component.

    Root nodes are omitted. In each iteration, a node takes its smallest neighbor as its parent,
    moves its other edges to that parent, and does one step of pointer jumping. Path lengths shrink
    geometrically, and the loop ends when every component is a star graph.
    """
    edges = stored(
        _canonicalize_edges(pairs.toDF("a", "b").withColumn("moved", lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("id").agg(F.min("root").alias("hook"))
        grandparents = parents.toDF("root", "above")
        salts = estimate_hot_key_salts(edges, "root")
        joined = salted_join(
            skew_aware_join(edges, parents, "id"), grandparents, "root", salts, "id"
        )
        compressed_edges = joined.selectExpr(
            "if(root = hook, id, hook) as a",
            "ifnull(above, root) as b",
            "root != hook or above is not null as moved",
        )
        edges = stored(_canonicalize_edges(compressed_edges))
    return edges.drop("moved")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("id"), least("a", "b").alias("root")
    return (
        edges.filter("a != b").groupBy(*endpoints).agg(bool_or("moved").alias("moved"))
    )


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run task-local union-find on edges ``(a, b)`` and return each node's smallest connected index."""
    roots = roots.copy()
    while True:
        a, b = roots[a], roots[b]
        disjoint = a != b
        if not disjoint.any():
            return roots
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
