"""Measure the recall of the embedding index on real data against a brute-force baseline.

The index calibrates its search radius on simulated pairs. To validate that calibration for a given
table, a fixed set of query vectors is compared with all vectors, block by block, without an index.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, size

from sparestock.llm.embedding_dedup import (
    COSINE_BATCH_SIZE,
    VALUES_PER_BLOCK,
    as_matrix,
    is_finite_nonzero,
)
from sparestock.llm.frames import assign_block_pairs, stored
from sparestock.llm.multi_index import normalize_rows
from sparestock.llm.tasks import map_groups
from sparestock.operators.keys import stack


def evaluate_edge_recall(
    embeddings: DataFrame,
    duplicates: DataFrame,
    min_cosine: float = 0.95,
    every: int = 100,
) -> DataFrame:
    """Measure the edge recall of ``find_embedding_duplicates`` on ids divisible by ``every``.

    Returns one row with the number of ``queries``, their ``found_links`` and ``true_links``, and
    the ``recall``. Every reported edge has been verified, so comparing counts is sufficient. Recall
    is null if there are no true edges. Null ids are never used as queries, and each duplicate row
    counts as a separate query.
    """
    is_query = (col("vec_id") % every).eqNullSafe(0)
    vectors = embeddings.filter(is_finite_nonzero(col("embedding"))).select(
        monotonically_increasing_id().alias("id"),
        is_query.alias("is_query"),
        size("embedding").alias("width"),
        "embedding",
    )
    side_flags = expr("explode(if(is_query, array(true, false), array(false)))")
    sides = stored(vectors).withColumn("is_left", side_flags)
    true_counts = map_groups(
        assign_block_pairs(sides, "width", col("width"), VALUES_PER_BLOCK),
        ["width", "left_block", "right_block"],
        partial(_count_true_edges, min_cosine=min_cosine),
        "true_links long",
    )
    found_counts = duplicates.filter(is_query).selectExpr("n_links as found_links")
    return stack([found_counts, true_counts]).selectExpr(
        "count(found_links) as queries",
        "ifnull(sum(found_links), 0) as found_links",
        "ifnull(sum(true_links), 0) as true_links",
        "try_divide(sum(found_links), sum(true_links)) as recall",
    )


def _count_true_edges(blocks: pa.Table, min_cosine: float) -> pa.Table:
    unit_vectors = normalize_rows(as_matrix(blocks["embedding"]))
    ids = blocks["id"].to_numpy()
    is_left = blocks["is_left"].to_numpy()
    candidates = unit_vectors[~is_left]
    candidate_ids = ids[~is_left]
    n_edges = 0
    n_batches = np.count_nonzero(is_left) * len(candidates) // COSINE_BATCH_SIZE + 1
    for queries in np.array_split(np.flatnonzero(is_left), n_batches):
        matches = unit_vectors[queries] @ candidates.T >= min_cosine
        n_edges += np.count_nonzero(matches & (ids[queries, None] != candidate_ids))
    return pa.table({"true_links": [n_edges]})
