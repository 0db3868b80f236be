"""Remove near-duplicate lines using an exact set-similarity join.

One earlier match is enough to remove a line, so the join never enumerates all pairs. Each line is
first verified against its best candidates. Only the few lines left unresolved are then compared
with every earlier line that passes the filters.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from sparestock.llm import prefix_filter
from sparestock.llm.components import row_identity, join_by_identity
from sparestock.llm.frames import (
    assign_block_pairs,
    broadcast_if_small,
    with_array_computed_once,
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
    memory_released,
    sum_partition_arrays,
)
from sparestock.llm.words import WORD, ascii_lower, split_lines, split_words
from sparestock.operators.skew import salted_join, estimate_hot_key_salts
from sparestock.parallel import get_shuffle_partitions

POSTINGS_PER_GROUP = 500_000
POSTINGS_PER_BLOCK = 4096
MAX_ID = (1 << 63) - 1


def remove_repeated_lines(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of an earlier line.

    Lines are split on line feeds and compared as sets of ASCII-lowercased words. A line is removed
    if its Jaccard similarity with any earlier line, removed or not, is at least ``min_percent``.
    Lines are ordered by ``doc_id``, then line number. Adds ``n_lines`` (the original line count)
    and ``removed_lines`` (zero-based line numbers).

    Lines without words are always retained. Null text stays null and has no lines. Null ids sort
    last, and lines from different texts with the same id are ordered by line number. Rows with the
    same id and text count as one document and get the same result. Empty input produces empty
    output.
    """
    rows = wrap_columns(docs, identity=row_identity(docs["doc_id"], docs["text"]))
    retained = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_retained_lines(rows, min_percent)
    )
    return _rebuild_documents(join_by_identity(rows, retained, "left"))


def _find_retained_lines(rows: DataFrame, percent: int) -> DataFrame:
    """Return, per document, the numbers of lines that contain a word and match no earlier line."""
    lines = stored(_get_first_occurrences(rows))
    retained = lines.join(_find_near_duplicate_ids(lines, percent), "id", "left_anti")
    return retained.groupBy("identity").agg(collect_list("line_no").alias("kept"))


def _get_first_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with a generated ``id`` and its first position."""
    lines = rows.select(
        "identity.*", posexplode(split_lines(col("row.text"))).alias("no", "line")
    )
    position = struct("unnamed", "id", "no", "digest")
    first_seen = (
        lines.filter(col("line").rlike(WORD))
        .groupBy("line")
        .agg(F.min(position).alias("at"))
    )
    return first_seen.select(
        monotonically_increasing_id().alias("id"),
        struct("at.unnamed", "at.id", "at.digest").alias("identity"),
        coalesce("at.id", lit(MAX_ID)).alias("doc"),
        col("at.no").alias("line_no"),
        "line",
    )


def _find_near_duplicate_ids(lines: DataFrame, percent: int) -> DataFrame:
    """Return the ``id`` of every line that is a near duplicate of an earlier line."""
    postings = stored(_scan_prefix_postings(lines, percent))
    best_candidates = postings.filter("best is not null").selectExpr(
        "id", "best as other"
    )
    matched = _verify_pairs(best_candidates, lines, percent)
    unresolved = postings.filter("open").join(matched, "id", "left_anti")
    return matched.union(
        _verify_pairs(
            _generate_candidate_pairs(unresolved, postings, percent), lines, percent
        )
    )


@memory_released()
def _scan_prefix_postings(lines: DataFrame, percent: int) -> DataFrame:
    word_counts = sum_partition_arrays(lines.select("line"), prefix_filter.count_words)
    levels_bc = lines.sparkSession.sparkContext.broadcast(
        prefix_filter.frequency_levels(word_counts)
    )
    estimated_postings = (
        int(word_counts.sum(dtype=float)) * (100 - percent) // 100 + lines.count()
    )
    num_groups = max(
        estimated_postings // POSTINGS_PER_GROUP, 2 * get_shuffle_partitions(lines)
    )

    def build_postings(batches: Batches) -> Batches:
        for chunk in chunks(batches, "line"):
            yield prefix_filter.build_prefix_postings(
                chunk, levels_bc.value, percent, num_groups
            )

    packed = map_batches(
        lines.drop("identity"), build_postings, "group int, postings binary"
    )
    scan_group = partial(prefix_filter.scan_postings, percent=percent)
    return map_groups(packed, ["group"], scan_group, prefix_filter.SCAN_SCHEMA)


def _generate_candidate_pairs(
    unresolved: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Block-join each unresolved line with every earlier line that passes the filters."""
    left = unresolved.withColumn("is_left", lit(True))
    join_sides = stored(left.unionByName(postings.withColumn("is_left", lit(False))))
    blocks = assign_block_pairs(join_sides, "token", lit(1), POSTINGS_PER_BLOCK)
    join_keys = ["token", "left_block", "right_block"]
    position = struct(*prefix_filter.PRECEDENCE)
    posting = struct("id", "size", "rest", "low", "high", position.alias("place"))
    pairs = (
        blocks.filter("is_left")
        .select(*join_keys, posting.alias("a"))
        .join(
            blocks.filter("not is_left").select(*join_keys, posting.alias("b")),
            join_keys,
        )
    )
    total_size = col("a.size").cast("long") + col("b.size")
    hamming_distance = expr("bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)")
    max_overlap = least(
        "a.rest", "b.rest", shiftright(total_size - hamming_distance, 1)
    )
    is_candidate = (col("b.place") < col("a.place")) & (
        max_overlap * (100 + percent) >= total_size * percent
    )
    return pairs.filter(is_candidate).selectExpr("a.id", "b.id as other")


def _verify_pairs(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Return the distinct ``id`` values of pairs whose exact Jaccard similarity is high enough."""
    pairs = stored(pairs.distinct())
    line_ids = stored(
        pairs.select(explode(array("id", "other")).alias("id")).distinct()
    )
    words = array_distinct(split_words(ascii_lower(col("line"))))
    word_sets = lines.join(broadcast_if_small(line_ids, 32), "id", "left_semi")
    word_sets = stored(word_sets.select("id", array_join(words, " ").alias("words")))
    joined = salted_join(
        pairs, word_sets, "id", estimate_hot_key_salts(pairs, "id"), "other", "inner"
    )
    other_sets = word_sets.toDF("other", "others")
    joined = salted_join(
        joined,
        other_sets,
        "other",
        estimate_hot_key_salts(pairs, "other"),
        "id",
        "inner",
    )
    left_words = split("words", " ")
    right_words = split("others", " ")
    overlap = size(array_intersect(left_words, right_words)).cast("long")
    is_similar = (100 + percent) * overlap >= percent * (
        size(left_words).cast("long") + size(right_words)
    )
    return stored(joined.filter(is_similar).select("id").distinct())


def _rebuild_documents(rows: DataFrame) -> DataFrame:
    """Rebuild each document from its ``kept`` lines and any lines without words."""
    text, lines = col("row.text"), col("lines")
    rows = with_array_computed_once(
        rows, "lines", when(text.isNull(), array()).otherwise(split_lines(text))
    )
    indices = transform(lines, lambda _, i: i)
    indices_with_words = F.filter(indices, lambda i: lines[i].rlike(WORD))
    rows = rows.withColumn(
        "removed", array_except(indices_with_words, coalesce("kept", array()))
    )
    retained_lines = transform(array_except(indices, "removed"), lambda i: lines[i])
    output_columns = {
        "text": when(text.isNotNull(), array_join(retained_lines, "\n")),
        "n_lines": size(lines).cast("long"),
        "removed_lines": col("removed"),
    }
    return unwrap_columns(rows, output_columns)
