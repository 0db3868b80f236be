"""Pool the word vectors of each text into a single feature vector.

Common vectors are broadcast to every task. The rest are partitioned into shards of bounded size:
each text sends a shard the row ids it needs, and the shard returns the sum of those vectors.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    spark_partition_id,
    substring,
)

from sparestock.llm import ragged
from sparestock.llm.frames import (
    assign_block_pairs,
    stored,
    materialize_with_cleanup,
    unwrap_columns,
    wrap_columns,
)
from sparestock.llm.tasks import (
    Batches,
    chunks,
    map_batches,
    map_groups,
    make_chunked_udf,
)
from sparestock.llm.word_vectors import BLOCK_ROWS, DIMENSIONS, WordIndex, WordVectors
from sparestock.llm.words import Words
from sparestock.operators.skew import compute_hot_key_salts, salted_join

# Mean vector, its norm and lexical diversity for both spelling and shape, plus the word count.
NUM_FEATURES = 2 * (DIMENSIONS + 2) + 1

VECTOR_BYTES = 4 * DIMENSIONS
SHARD_BYTES = 32 << 20

# Per-text aggregates used to compute features, and an embedding row id with its count in a text.
TOTALS_DTYPE = np.dtype(
    [("sums", "f4", (2, DIMENSIONS)), ("distinct", "i4", (2,)), ("words", "i4")]
)
ROW_COUNT_DTYPE = np.dtype([("row", "u4"), ("count", "f4")])


def with_pooled_features(
    docs: DataFrame,
    vectors: WordVectors,
    output_col: str,
    transform: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``transform`` to the pooled features of each full ``text``.

    A null text is treated as empty, and its features are all 0.
    """
    spark = docs.sparkSession
    broadcast = vectors.shared
    num_shards = vectors.index.height * VECTOR_BYTES // SHARD_BYTES + 1

    def transform_texts(texts: pa.Array) -> pa.Array:
        return transform(_compute_features(_common_totals(texts, *broadcast.value)[0]))

    if vectors.others is None:
        return docs.withColumn(
            output_col, make_chunked_udf(spark, transform_texts, return_type)("text")
        )

    def transform_totals(batches: Batches) -> Batches:
        for batch in batches:
            results = transform(_compute_features(_merge_totals(batch)))
            yield pa.record_batch({"digest": batch["digest"], "result": results})

    text = coalesce(docs["text"].cast("string"), lit(""))
    digest = substring(sha2(text, 256), 1, 32)

    def compute_results_by_digest() -> DataFrame:
        texts = map_batches(
            docs.select(digest.alias("digest"), text.alias("text")),
            lambda batches: _split_texts_by_shard(
                batches, *broadcast.value, num_shards
            ),
            "digest string, totals binary, wanted array<struct<shard: long, uses: binary>>",
        )
        texts = stored(texts.withColumn("id", monotonically_increasing_id()))
        sums_df = _compute_shard_sums(texts, vectors.others, num_shards)
        joined_df = texts.drop("wanted").join(sums_df.hint("merge"), "id", "left")
        per_text_df = map_batches(
            joined_df, transform_totals, f"digest string, result {return_type}"
        )
        return per_text_df.groupBy("digest").agg(
            count("*").alias("copies"), F.max("result").alias("result")
        )

    results_df = materialize_with_cleanup(spark, compute_results_by_digest)
    salts = compute_hot_key_salts(results_df.select("digest", "copies"))
    keyed_df = wrap_columns(docs, digest=digest)
    keyed_df = salted_join(
        keyed_df, results_df.hint("merge"), "digest", salts, spark_partition_id()
    )
    return unwrap_columns(keyed_df, {output_col: col("result")})


def _common_totals(
    texts: pa.Array, index: WordIndex, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text totals over the common vectors, unresolved lookups and their text indices.

    Each embedding row is read once per text, regardless of the text's length.
    """
    words = Words.of(texts, lower=False)
    totals = np.zeros(len(texts), TOTALS_DTYPE)
    text_bounds = np.arange(len(texts) + 1)
    totals["words"] = np.diff(words.offsets)
    word_text_idx = np.repeat(text_bounds[:-1], totals["words"])
    unresolved = []
    unresolved_text_idx = []
    for kind, rows in enumerate(index.rows(words)):
        keys, counts = np.unique(
            word_text_idx * index.height + rows, return_counts=True
        )
        text_idx, row = np.divmod(keys, index.height)
        lookups = np.rec.fromarrays([row, counts], ROW_COUNT_DTYPE)
        slots = index.slots[row]
        is_common = slots >= 0
        weighted = (
            common.take(slots[is_common], axis=0) * lookups["count"][is_common, None]
        )
        totals["sums"][:, kind] = ragged.sums(
            weighted, np.searchsorted(text_idx[is_common], text_bounds)
        )
        totals["distinct"][:, kind] = np.diff(np.searchsorted(text_idx, text_bounds))
        unresolved.append(lookups[~is_common])
        unresolved_text_idx.append(text_idx[~is_common])
    return totals, np.concatenate(unresolved), np.concatenate(unresolved_text_idx)


def _split_texts_by_shard(
    batches: Batches, index: WordIndex, common: np.ndarray, num_shards: int
) -> Batches:
    """Yield each text's totals over the common vectors, and its remaining lookups by shard."""
    for chunk in chunks(batches, "text"):
        totals, lookups, text_idx = _common_totals(chunk["text"], index, common)
        keys = text_idx * num_shards + lookups["row"] // BLOCK_ROWS % num_shards
        order = np.argsort(keys, kind="stable")
        unique_keys, starts = np.unique(keys[order], return_index=True)
        packed = ragged.to_binary(lookups[order], np.append(starts, len(lookups)))
        requests = pa.StructArray.from_arrays(
            [unique_keys % num_shards, packed], ["shard", "uses"]
        )
        requests = ragged.to_lists(
            requests, unique_keys.searchsorted(np.arange(len(chunk) + 1) * num_shards)
        )
        yield pa.record_batch(
            {
                "digest": chunk["digest"],
                "totals": _pack_rows(totals),
                "wanted": requests,
            }
        )


def _compute_shard_sums(
    texts: DataFrame, others: DataFrame, num_shards: int
) -> DataFrame:
    """Collect the shards' partial sums per text id, sorted to be independent of shuffle order."""
    vectors_df = others.selectExpr(
        "block as id",
        f"block % {num_shards} as shard",
        "rows",
        "vectors",
        "true as is_left",
    )
    requests_df = texts.selectExpr("id", "inline(wanted)", "false as is_left")
    row_bytes = coalesce(length("vectors"), VECTOR_BYTES + length("uses"))
    combined_df = vectors_df.unionByName(requests_df, allowMissingColumns=True)
    blocked_df = assign_block_pairs(combined_df, "shard", row_bytes, SHARD_BYTES)
    group_cols = ["shard", "left_block", "right_block"]
    sums_df = map_groups(
        blocked_df, group_cols, _sum_group_vectors, "id long, sums binary"
    )
    return sums_df.groupBy("id").agg(sort_array(collect_list("sums")).alias("sums"))


def _sum_group_vectors(group: pa.Table) -> pa.Table:
    """For each text in the group, sum the requested vectors that are present in the group."""
    vector_table = group.select(["rows", "vectors"]).filter(group["is_left"])
    row_index = pd.Index(ragged.from_lists(vector_table["rows"])[0])
    vectors = ragged.from_binary(vector_table["vectors"].combine_chunks(), "f4")[
        0
    ].reshape(-1, DIMENSIONS)
    requests = group.select(["id", "uses"]).filter(pc.invert(group["is_left"]))
    sums = []
    for chunk in chunks(requests.to_batches(), "uses"):
        lookups, offsets = ragged.from_binary(chunk["uses"], ROW_COUNT_DTYPE)
        slots = row_index.get_indexer(lookups["row"].astype(np.int64))
        matched = np.flatnonzero(slots >= 0)
        weighted = (
            vectors.take(slots[matched], axis=0) * lookups["count"][matched, None]
        )
        sums.append(_pack_rows(ragged.sums(weighted, matched.searchsorted(offsets))))
    return pa.table({"id": requests["id"], "sums": pa.chunked_array(sums, pa.binary())})


def _pack_rows(values: np.ndarray) -> pa.BinaryArray:
    return ragged.to_binary(
        values.ravel(), np.arange(len(values) + 1) * values[:1].size
    )


def _merge_totals(batch: pa.RecordBatch) -> np.ndarray:
    """Add the shards' partial sums to the spelling totals. Shape vectors are never sharded."""
    totals = ragged.from_binary(batch["totals"], TOTALS_DTYPE)[0].copy()
    sums = ragged.from_binary(pc.list_flatten(batch["sums"]), "f4")[0].reshape(
        -1, DIMENSIONS
    )
    lengths = pc.list_value_length(batch["sums"]).fill_null(0).to_numpy()
    totals["sums"][:, 0] += ragged.sums(sums, ragged.lengths_to_offsets(lengths))
    return totals


def _compute_features(totals: np.ndarray) -> np.ndarray:
    features = []
    divisor = np.maximum(totals["words"], 1)
    for kind in range(2):
        mean = totals["sums"][:, kind] / divisor[:, None]
        diversity = np.log1p(totals["distinct"][:, kind]) / np.log1p(divisor)
        features += [mean, np.linalg.norm(mean, axis=1), diversity]
    scaled_word_count = np.sqrt(totals["words"]) / (np.sqrt(totals["words"]) + 10)
    return np.column_stack([*features, scaled_word_count]).astype(np.float32)
