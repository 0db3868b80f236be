"""Find near-duplicate documents with a MinHash LSH forest and verify them on full shingle sets.

Each tree sorts the documents by its own sequence of MinHash labels. A region is an LSH bucket: the
documents that share the first ``MIN_DEPTH`` labels in a tree. In a sparse region, all pairs are
candidates. In a dense region, the search descends to the longest prefix that a document shares
with a neighbour, so a large duplicate cluster costs only a few comparisons per document.

Dense regions that still span multiple connected components are then resolved exactly, so the
result is equivalent to comparing every pair of documents that share a region.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    size,
    struct,
)

from sparestock.llm import ragged
from sparestock.llm.components import (
    find_connected_components,
    deduplicate_by_fingerprint,
    row_identity,
    join_by_identity,
    assign_components,
    union_roots,
    with_roots,
)
from sparestock.llm.frames import (
    assign_block_pairs,
    broadcast_if_small,
    stored,
    materialize_with_cleanup,
    unwrap_columns,
    wrap_columns,
)
from sparestock.llm.shingles import (
    compute_fingerprints,
    minhash_labels,
    intersection_sizes,
    shingle_sets,
)
from sparestock.llm.tasks import Batches, map_batches, map_groups, make_chunked_udf
from sparestock.operators.skew import (
    compute_hot_key_salts,
    salted_join,
    estimate_hot_key_salts,
)

MIN_DEPTH, MAX_DEPTH = 4, 8
LABEL_BYTES = 2
MAX_SPARSE_REGION_SIZE = 4
NEIGHBOURS = 2
SHINGLES_PER_BLOCK, DOCS_PER_BLOCK = 1 << 19, 512


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, trees: int = 20
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether it is the component's representative). Words are
    ASCII-lowercased before comparison. There are no false-positive edges. A pair with similarity s
    shares no region with probability ``(1 - s ** 4) ** trees``: 3 in 100,000 at 0.8. Use more
    trees for a lower threshold.

    A text shorter than one shingle becomes a single shingle. Null texts and texts without words
    match nothing and are kept. Duplicate rows get the same result, null ids sort last, and other
    columns are ignored. Empty input produces empty output.
    """
    components = _materialize_components(docs, shingle_words, min_percent, trees)
    return components.selectExpr(
        "identity.id as doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, trees: int = 20
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated, except that all rows without words are kept.
    """
    components = _materialize_components(
        docs, shingle_words, min_percent, trees
    ).filter("group_size is not null")
    duplicates = stored(
        components.groupBy("identity", "kept").count().filter("not kept or count > 1")
    )
    duplicates = broadcast_if_small(duplicates.drop("count"), 96)
    rows = wrap_columns(docs, identity=row_identity(docs["doc_id"], docs["text"]))
    flagged = join_by_identity(rows, duplicates, "left")
    representatives = flagged.filter("kept").dropDuplicates(["identity"])
    return unwrap_columns(
        flagged.filter("kept is null").unionByName(representatives), {}
    )


def _materialize_components(
    docs: DataFrame, width: int, percent: int, trees: int
) -> DataFrame:
    columns = ["identity", "n_shingles", "component_id", "kept", "group_size"]
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicates(docs, width, percent, trees)[columns],
    )


def _find_duplicates(
    docs: DataFrame, width: int, percent: int, trees: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        row_identity(docs["doc_id"], docs["text"]).alias("identity"), "text"
    )
    schema = "struct<n_shingles: long, digest: binary, labels: binary>"
    signature_udf = make_chunked_udf(
        spark, partial(_compute_signatures, width=width, trees=trees), schema
    )
    signatures = texts.select("identity", signature_udf("text").alias("set")).select(
        "identity", "set.*"
    )
    signatures = stored(signatures).selectExpr(
        "*", "if(n_shingles > 0, hex(digest), null) as fingerprint"
    )
    nodes = deduplicate_by_fingerprint(signatures, "labels")

    members = stored(_region_members(nodes, trees))
    dense_members = members.filter(col("size") > MAX_SPARSE_REGION_SIZE)
    node_shingles = stored(
        _rebuild_shingle_sets(texts, nodes.join(members, "id", "left_semi"), width)
    )
    candidates = _sparse_region_pairs(members).union(
        _longest_prefix_neighbours(dense_members)
    )
    roots = find_connected_components(
        _verify_candidates(candidates, node_shingles, percent)
    )
    merged_roots = find_connected_components(
        _find_remaining_edges(with_roots(dense_members, roots), node_shingles, percent)
    )
    salts = estimate_hot_key_salts(roots, "root")
    roots = salted_join(roots, merged_roots.toDF("root", "above"), "root", salts, "id")
    roots = merged_roots.union(roots.selectExpr("id", "ifnull(above, root)"))
    return assign_components(signatures, nodes.drop("labels"), stored(roots))


def _compute_signatures(texts: pa.Array, width: int, trees: int) -> pa.StructArray:
    shingles = shingle_sets(texts, width)
    binary_columns = [
        ragged.to_binary(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
        for matrix in (
            compute_fingerprints(shingles),
            minhash_labels(shingles, trees * MAX_DEPTH),
        )
    ]
    columns = [pa.array(np.diff(shingles[1])), *binary_columns]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "labels"])


def _region_members(nodes: DataFrame, trees: int) -> DataFrame:
    """Return the members of each ``region`` that has more than one node.

    Each row has the node's remaining labels (``deeper``) and the region's ``size`` and ``pivot``
    (its smallest node id).
    """
    prefix_bytes = MIN_DEPTH * LABEL_BYTES
    tree_bytes = MAX_DEPTH * LABEL_BYTES
    leaves = nodes.selectExpr(
        "id", "labels", f"explode(sequence(0, {trees - 1})) as tree"
    )
    leaves = leaves.selectExpr(
        "id",
        f"xxhash64(tree, substring(labels, tree * {tree_bytes} + 1, {prefix_bytes})) as region",
        f"substring(labels, tree * {tree_bytes} + {prefix_bytes + 1}, {tree_bytes - prefix_bytes}) as deeper",
    )
    regions = leaves.groupBy("region").agg(
        count("*").alias("size"), F.min("id").alias("pivot")
    )
    return _join_groups(leaves, regions.filter("size > 1"), "region")


def _join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows to their groups, salting the keys of groups with a large ``size`` to avoid skew."""
    groups = stored(groups).hint("merge")
    return salted_join(
        rows,
        groups,
        key,
        compute_hot_key_salts(groups.select(key, "size")),
        "id",
        "inner",
    )


def _sparse_region_pairs(members: DataFrame) -> DataFrame:
    sparse_members = members.filter(col("size") <= MAX_SPARSE_REGION_SIZE).select(
        "region", "id"
    )
    pairs = sparse_members.join(
        sparse_members.toDF("region", "other"), "region"
    ).filter("id > other")
    return pairs.select("id", "other")


def _longest_prefix_neighbours(dense_members: DataFrame) -> DataFrame:
    """Pair each node with its longest-common-prefix neighbours in any tree and its smallest pivot.

    The pivot connects the small clusters that nearest neighbours form within a dense region.
    """
    ordered = dense_members.select("region", "deeper", "id").orderBy(
        "region", "deeper", "id"
    )
    adjacent_pairs = map_batches(
        ordered, _pair_adjacent_rows, "id long, other long, depth long"
    )
    pair_stats = adjacent_pairs.groupBy("id", "other").agg(
        F.max("depth").alias("depth"), count("*").alias("trees")
    )
    rank_window = Window.partitionBy("id").orderBy(
        desc("depth"), desc("trees"), "other"
    )
    nearest = pair_stats.withColumn("rank", row_number().over(rank_window))
    nearest = nearest.filter(col("rank") <= NEIGHBOURS).select("id", "other")
    return nearest.union(dense_members.groupBy("id").agg(F.min("pivot")))


def _pair_adjacent_rows(batches: Batches) -> Batches:
    """Yield pairs of consecutive sorted rows in the same region, with their common prefix depth."""
    previous_row = []
    for batch in batches:
        batch = pa.concat_batches([*previous_row, batch])
        previous_row = [batch[-1:]]
        ids = batch["id"].to_numpy()
        regions = batch["region"].to_numpy()
        labels = ragged.from_binary(batch["deeper"], "u2")[0].reshape(len(ids), -1)
        depth = MIN_DEPTH + np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1)
        pairs = pa.record_batch({"id": ids[1:], "other": ids[:-1], "depth": depth})
        yield pairs.filter(regions[1:] == regions[:-1])


def _rebuild_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Recompute each node's ``shingles`` from the text of its first row."""

    def compute_shingles(text_chunk: pa.Array) -> pa.ListArray:
        values, offsets = shingle_sets(text_chunk, width)
        return ragged.to_lists(values.view(np.int64), offsets)

    node_lookup = broadcast_if_small(
        stored(nodes.selectExpr("first as identity", "id")), 96
    )
    shingles_udf = make_chunked_udf(texts.sparkSession, compute_shingles, "array<long>")
    node_texts = (
        join_by_identity(texts, node_lookup, "inner").select("id", "text").distinct()
    )
    return node_texts.select("id", shingles_udf("text").alias("shingles"))


def _verify_candidates(
    candidates: DataFrame, node_shingles: DataFrame, percent: int
) -> DataFrame:
    pairs = candidates.selectExpr(
        "greatest(id, other) as id", "least(id, other) as other"
    )
    pairs = stored(pairs.filter("id != other").distinct())
    other_shingles = node_shingles.toDF("other", "others")
    salts = estimate_hot_key_salts(pairs, "other")
    joined = salted_join(
        pairs.join(node_shingles, "id"), other_shingles, "other", salts, "id"
    )
    overlap = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        "id", "other"
    )


def _find_remaining_edges(
    dense_members: DataFrame, node_shingles: DataFrame, percent: int
) -> DataFrame:
    """Find all edges between components that still share a dense region, as pairs of roots.

    A region's anchor is its largest component. Regions with the same anchor represent the same
    cluster in different trees, so they are compared only once. Pairs within the anchor are skipped.
    """
    component_sizes = dense_members.groupBy("region", "root").count()
    region_stats = component_sizes.groupBy("region").agg(
        count("*").alias("parts"),
        F.sum("count").alias("size"),
        F.max(struct("count", "root"))["root"].alias("anchor"),
    )
    unresolved = _join_groups(dense_members, region_stats.filter("parts > 1"), "region")
    unresolved = stored(unresolved.select("anchor", "id", "root").distinct())
    eligible = _filter_by_shared_shingles(
        unresolved.select("id", "root").distinct().join(node_shingles, "id"), percent
    )
    join_sides = stored(
        unresolved.join(eligible, "id", "left_semi").join(node_shingles, "id")
    )
    join_sides = join_sides.withColumn("is_left", explode(lit([True, False])))
    join_sides = join_sides.filter("root != anchor or not is_left")
    weight = greatest(size("shingles"), lit(SHINGLES_PER_BLOCK // DOCS_PER_BLOCK))
    return map_groups(
        assign_block_pairs(join_sides, "anchor", weight, SHINGLES_PER_BLOCK),
        ["anchor", "left_block", "right_block"],
        partial(_compare_blocks, percent=percent),
        "id long, other long",
    )


def _filter_by_shared_shingles(nodes: DataFrame, percent: int) -> DataFrame:
    """Keep nodes that share enough shingles with other components to reach the threshold.

    This prunes large groups that share only a common passage, without pairwise comparisons.
    """
    postings = nodes.selectExpr(
        "id", "root", "size(shingles) as own", "explode(shingles) as shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("size"), (F.min("root") != F.max("root")).alias("several")
    )
    shared_counts = (
        _join_groups(postings, shingle_stats.filter("several"), "shingle")
        .groupBy("id", "own")
        .count()
    )
    return shared_counts.filter(100 * col("count") >= percent * col("own").cast("long"))


def _compare_blocks(blocks: pa.Table, percent: int) -> pa.Table:
    is_left = blocks["is_left"].to_numpy()
    left, right = (
        ragged.from_lists(blocks["shingles"].filter(mask))
        for mask in (is_left, ~is_left)
    )
    total_sizes = np.add.outer(np.diff(left[1]), np.diff(right[1]))
    i, j = np.nonzero(
        (100 + percent) * intersection_sizes(left, right) >= percent * total_sizes
    )
    ids, node_idx = np.unique(blocks["root"].to_numpy(), return_inverse=True)
    roots = ids[
        union_roots(np.arange(len(ids)), node_idx[is_left][i], node_idx[~is_left][j])
    ]
    return pa.table({"id": ids, "other": roots}).filter(ids != roots)
