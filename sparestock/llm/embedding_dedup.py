"""Near-duplicate embedding detection using an inverted multi-index and exact cosine verification.

Each vector is indexed in its nearest (home) cell and also probes the next nearest cells. Cells in a
grid row are grouped into tiles, so a vector is shuffled once per tile rather than once per cell.
Each task compares the query vectors and indexed vectors of one tile, and emits edge counts and a
spanning forest instead of the matching pairs.

In the core of a large near-duplicate cluster, the triangle inequality guarantees that every pair
matches, so core members are only compared with vectors outside their core.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from sparestock.llm import ragged
from sparestock.llm.components import (
    find_connected_components,
    deduplicate_by_fingerprint,
    row_identity,
    assign_components,
    union_roots,
)
from sparestock.llm.frames import assign_block_pairs, stored, materialize_with_cleanup
from sparestock.llm.multi_index import ROW_STRIDE, MultiIndex, normalize_rows
from sparestock.llm.tasks import map_groups, make_chunked_udf
from sparestock.operators.keys import stack
from sparestock.operators.skew import salted_join, estimate_hot_key_salts

VECTORS_PER_CELL = 32
CELLS_PER_TILE = 256
VALUES_PER_BLOCK = 1 << 21
COSINE_BATCH_SIZE = 1 << 21


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 32_768,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Reads only ``vec_id`` and ``embedding``. Returns one row per input row with ``vec_id``,
    ``n_links`` (the number of other rows it matches directly), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether it represents that component). ``recall`` is the
    target recall for pairs exactly at the threshold; more similar pairs have higher recall. The
    index is fitted on at most ``sample_rows`` distinct vectors, but all vectors are indexed.

    Null, empty and zero vectors, and those containing a null or non-finite value, never match.
    Neither do vectors of different dimensions. Duplicate rows match each other and get the same
    result. Null ids sort last. Empty input returns an empty DataFrame.
    """
    vector = embeddings["embedding"]
    rows = embeddings.select(
        row_identity(embeddings["vec_id"], vector).alias("identity"),
        _fingerprint(vector).alias("fingerprint"),
        vector.alias("vector"),
    )
    return materialize_with_cleanup(
        rows.sparkSession,
        partial(_find_duplicates, rows, min_cosine, recall, sample_rows),
    )


def _find_duplicates(
    rows: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> DataFrame:
    nodes = deduplicate_by_fingerprint(rows, "vector")
    index = _fit_index(nodes, min_cosine, recall, sample_rows)
    assignments = stored(_assign_cells(nodes, index, min_cosine))
    edges = stored(
        _find_verified_edges(assignments, min_cosine).union(
            _build_core_edges(assignments)
        )
    )
    degrees = edges.groupBy("id").agg(F.sum("links").alias("links"))
    nodes = nodes.drop("vector").join(degrees, "id", "left")
    return assign_components(
        rows, nodes, find_connected_components(edges.select("id", "root"))
    ).select(
        col("identity.id").alias("vec_id"),
        expr("ifnull(links, 0) + ifnull(group_size - 1, 0)").alias("n_links"),
        "component_id",
        "kept",
    )


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether all values in a vector are finite and at least one is nonzero."""
    all_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return all_finite & exists(vector, lambda value: value != 0)


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, and null for any other vector."""
    hashes = (F.hex(xxhash64(lit(seed), vector)) for seed in range(2))
    return when(is_finite_nonzero(vector), concat_ws(" ", *hashes))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return ragged.from_lists(vectors)[0].reshape(len(vectors), -1)


def _fit_index(
    nodes: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> MultiIndex:
    """Fit the index on vectors of the most common dimension.

    Vectors of other dimensions are truncated or padded during cell assignment.
    """
    dim_counts = nodes.groupBy(size("vector").alias("width")).count()
    most_common = dim_counts.orderBy(desc("count"), "width").first()
    if most_common is None:
        return MultiIndex.fit(np.eye(2), 1, min_cosine, recall)
    dim, n_vectors = most_common
    in_sample = (size("vector") == dim) & (
        pmod(xxhash64("fingerprint"), n_vectors) < sample_rows
    )
    sample = (
        nodes.filter(in_sample)
        .orderBy("fingerprint")
        .limit(sample_rows)
        .select("vector")
        .toArrow()
    )
    n_codes = (
        min(math.isqrt(n_vectors // VECTORS_PER_CELL), sample_rows // 8, ROW_STRIDE - 1)
        + 1
    )
    return MultiIndex.fit(
        normalize_rows(as_matrix(sample["vector"])), n_codes, min_cosine, recall
    )


def _assign_cells(nodes: DataFrame, index: MultiIndex, min_cosine: float) -> DataFrame:
    """Add each vector's ``core``, its ``home`` cell, and the ``cells`` it probes.

    Vectors only probe cells numbered at or above their home cell, to avoid counting a pair twice.
    """
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)

    def assign_same_dim(vectors: np.ndarray) -> pa.StructArray:
        query_idx, cells = broadcast_index.value.nearest_cells(vectors)
        home = cells[np.searchsorted(query_idx, np.arange(len(vectors)))]
        probe_mask = cells >= home[query_idx]
        probes = ragged.to_lists(
            cells[probe_mask],
            ragged.lengths_to_offsets(np.bincount(query_idx[probe_mask])),
        )
        columns = {
            "core": broadcast_index.value.cores(vectors, min_cosine),
            "home": home,
            "cells": probes,
        }
        return pa.record_batch(columns).to_struct_array()

    def assign_batch(vectors: pa.Array) -> pa.StructArray:
        dims = np.diff(ragged.from_lists(vectors)[1])
        assignments = [
            assign_same_dim(as_matrix(vectors.filter(dims == n)))
            for n in np.unique(dims)
        ]
        return pa.concat_arrays(assignments).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    assign_udf = make_chunked_udf(
        nodes.sparkSession, assign_batch, "core long, home long, cells array<long>"
    )
    return nodes.withColumn("at", assign_udf("vector")).select(
        "id", "group_size", "vector", "at.*"
    )


def _build_core_edges(assignments: DataFrame) -> DataFrame:
    """Return each core member with the core's smallest id as ``root`` and its in-core degree."""
    members = assignments.filter("core >= 0")
    cores = members.groupBy("core").agg(
        F.min("id").alias("root"), F.sum("group_size").alias("n")
    )
    # Safe to broadcast: the number of cores is bounded by the number of seeds the index tried.
    return members.join(broadcast(cores), "core").selectExpr(
        "id", "root", "n - group_size"
    )


def _find_verified_edges(assignments: DataFrame, min_cosine: float) -> DataFrame:
    """Return each matched ``id`` with its ``root`` and ``links`` count per block pair of a tile.

    Query vectors are grouped by core and compared with the tile's indexed vectors outside that
    core. Queries without a core are not subject to this exclusion.
    """
    tile_expr = (
        f"shiftleft(bigint(size(vector)), 32) + {{}} div {CELLS_PER_TILE}".format
    )
    tiles = expr(f"array_distinct(transform(cells, cell -> {tile_expr('cell')}))")
    queries = assignments.withColumns({"tile": explode(tiles), "guests": col("core")})
    query_cores = queries.groupBy("tile").agg(collect_set("guests").alias("parties"))
    indexed = assignments.withColumn("tile", expr(tile_expr("home"))).drop("cells")
    indexed = salted_join(
        indexed, query_cores, "tile", estimate_hot_key_salts(indexed, "tile"), "id"
    )
    indexed = indexed.withColumn("guests", explode("parties")).drop("parties")
    sides = stack(
        [queries, indexed.filter("guests < 0 or guests != core")]
    ).withColumns({"meeting": struct("tile", "guests"), "is_left": isnotnull("cells")})
    return map_groups(
        assign_block_pairs(sides, "meeting", size("vector"), VALUES_PER_BLOCK),
        ["tile", "guests", "left_block", "right_block"],
        partial(_compare_tile, min_cosine=min_cosine),
        "id long, root long, links long",
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    unit_vectors = normalize_rows(as_matrix(tile["vector"]))
    home, group_sizes, is_query = (
        tile[name].to_numpy() for name in ("home", "group_size", "is_left")
    )
    ids, node_idx = np.unique(tile["id"].to_numpy(), return_inverse=True)
    cells, offsets = ragged.from_lists(tile["cells"])
    query_idx, _ = ragged.element_indices(np.diff(offsets))
    roots = np.arange(len(ids))
    degrees = np.zeros(len(ids), np.int64)
    for cell in np.unique(home[~is_query]):
        candidates = np.flatnonzero(~is_query & (home == cell))
        cell_queries = query_idx[cells == cell]
        n_batches = len(cell_queries) * len(candidates) // COSINE_BATCH_SIZE + 1
        for queries in np.array_split(cell_queries, n_batches):
            matches = unit_vectors[queries] @ unit_vectors[candidates].T >= min_cosine
            matches &= (home[queries, None] != cell) | (
                node_idx[queries, None] < node_idx[candidates]
            )
            degrees[node_idx[queries]] += matches @ group_sizes[candidates]
            degrees[node_idx[candidates]] += group_sizes[queries] @ matches
            src, dst = np.nonzero(matches)
            roots = union_roots(
                roots, node_idx[queries][src], node_idx[candidates][dst]
            )
    return pa.table({"id": ids, "root": ids[roots], "links": degrees}).filter(
        degrees > 0
    )
