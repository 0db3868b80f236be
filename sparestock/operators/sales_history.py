"""Deduplication, sorting and voucher revisions for the loaded sales history."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    ifnull,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    unix_date,
    when,
    xxhash64,
)

from sparestock.operators.keys import stack
from sparestock.operators.skew import is_hot_key
from sparestock.operators.vouchers import BY_VOUCHER, SALE, VOUCHER_KEY, prune_history
from sparestock.parallel import calculate_task_count
from sparestock.sources.scratch import materialize
from sparestock.sources.store import Parts
from sparestock.sources.tables import create_small_df

LINE_KEY = [*VOUCHER_KEY, "sku"]
NULL_KEY_PREDICATE = "voucher_id is null or sku is null"

# Limits the broadcast table of voucher keys to about 50 MB.
MAX_BROADCAST_VOUCHERS = 500_000

# Bloom filter size in 64-bit words; also about 50 MB as a broadcast table.
FILTER_WORDS = 1 << 20

# Target lines per sort task, which needs about 400 MB of memory.
LINES_PER_SORT = 1_500_000

# Sentinel epoch day for null dates; sorts before any valid date.
UNDATED = -(1 << 32)


class DuplicateSplit(NamedTuple):
    """The result of deduplicating the sales history.

    ``single`` holds the lines without duplicates. For the rest, ``survivors`` holds the retained
    row with the key's total ``copies``, and ``removed`` each dropped row with its own ``copies``.
    """

    single: DataFrame
    survivors: DataFrame
    removed: DataFrame


def split_copies(sales: DataFrame) -> DuplicateSplit:
    """Deduplicate sales lines by key, keeping the highest quantity, then the latest date.

    Identical rows are collapsed into counts and the survivor is selected by aggregation, so even
    millions of duplicates of one line are never shuffled to a single task.
    """
    unique_lines, candidates = _split_by_key_hash(sales)
    variants = materialize(
        candidates.groupBy(sales.columns).agg(count("*").alias("copies"))
    )
    rank_cols = ["quantity", "sale_date"]
    value_cols = [
        *rank_cols,
        *(name for name in sales.columns if name not in LINE_KEY + rank_cols),
    ]
    best_per_key = variants.groupBy(*BY_VOUCHER, "sku").agg(
        F.max(struct(*value_cols)).alias("best"), F.sum("copies").alias("copies")
    )
    survivors = materialize(best_per_key.select("*", "best.*").select(variants.columns))
    grouped = stack([variants, survivors.withColumn("copies", lit(-1))]).groupBy(
        sales.columns
    )
    removed = grouped.agg(F.sum("copies").alias("copies")).filter("copies > 0")
    return DuplicateSplit(unique_lines, survivors, materialize(removed))


def _split_by_key_hash(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into unique lines and duplicate candidates that share a key hash.

    Counting hashes keeps the shuffled rows small, and a collision only adds a candidate. Null keys
    hash to 0. Only lines that match the Bloom filter go through the joins, and rows with a hot hash
    bypass them too.
    """
    hash_sql = f"xxhash64({', '.join(LINE_KEY)}) | 1"
    line_hash = expr(f"if({NULL_KEY_PREDICATE}, 0, {hash_sql})")
    hashed = sales.withColumn("line_hash", line_hash)
    has_key = col("line_hash") != 0
    hash_counts = materialize(hashed.groupBy("line_hash").count().filter("count > 1"))
    duplicate_hashes = hash_counts.filter(has_key)
    is_hot = is_hot_key(hash_counts, "line_hash")
    bloom_misses, bloom_hits = _split_by_bloom_filter(hashed, duplicate_hashes)
    non_hot = bloom_hits.filter(~is_hot)
    hot = bloom_hits.filter(is_hot)
    unique_lines = stack(
        [bloom_misses, non_hot.join(duplicate_hashes, "line_hash", "left_anti")]
    )
    candidates = stack([non_hot.join(duplicate_hashes, "line_hash", "left_semi"), hot])
    return unique_lines.select(sales.columns), candidates.select(sales.columns)


def _split_by_bloom_filter(
    hashed: DataFrame, duplicate_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Separate null-key and definitely unique lines from possible duplicates, without a shuffle.

    Each duplicate hash sets four bits in one word. The filter size is capped at ``FILTER_WORDS``,
    so more hashes only raise the false positive rate.
    """
    word_index = pmod(shiftright("line_hash", 32), lit(FILTER_WORDS)).alias("word")
    mask = expr(
        " | ".join(f"(1L << int((line_hash >> {n}) & 63))" for n in (1, 7, 13, 19))
    )
    bloom = materialize(
        duplicate_hashes.groupBy(word_index).agg(bit_or(mask).alias("set_bits"))
    )
    probed = hashed.select("*", word_index).join(broadcast(bloom), "word", "left")
    is_candidate = (col("line_hash") != 0) & mask.eqNullSafe(
        mask.bitwiseAND(col("set_bits"))
    )
    candidates = materialize(probed.filter(is_candidate).select(hashed.columns))
    return probed.filter(~is_candidate).select(hashed.columns), candidates


def sort_by_date(single: DataFrame, history: DataFrame) -> DataFrame:
    """Sort the history's unique lines (``single``) by date, in partitions of bounded size.

    Scan partitions are sized in compressed bytes, and sorting them needs many times that memory.
    Range boundaries come from the history's daily line counts, because Spark would recompute
    ``single`` up to twice more just to sample it. Large days are split by a hash of the line key.
    Null-key lines are split by scan position, which is deterministic across task retries because
    they have not been shuffled.
    """
    day = ifnull(unix_date("sale_date"), lit(UNDATED)).alias("day")
    daily_counts = dict(sorted(history.groupBy(day).count().collect()))
    *offsets, total_lines = accumulate(daily_counts.values(), initial=0)
    day_rows = zip(daily_counts, daily_counts.values(), offsets)
    day_offsets = create_small_df(
        history.sparkSession, day_rows, "day bigint, lines bigint, earlier bigint"
    )

    num_partitions = calculate_task_count(total_lines, LINES_PER_SORT)
    null_key_salt = when(expr(NULL_KEY_PREDICATE), monotonically_increasing_id())
    position = col("earlier") + pmod(xxhash64(*LINE_KEY, null_key_salt), "lines")
    partition_id = (
        (position / (total_lines // num_partitions + 1)).cast("int").alias("task")
    )
    joined = single.select("*", day).join(broadcast(day_offsets), "day", "left")
    partitioned = joined.select(*single.columns, partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.drop("task").sortWithinPartitions("sale_date")


def get_revised_keys(vouchers: DataFrame) -> DataFrame:
    """Return the keys of vouchers whose version voids or replaces their stored lines."""
    kind = col("header.kind")
    is_revised = (kind != SALE) | ((kind == SALE) & isnotnull("detail"))
    return vouchers.filter(is_revised).select(VOUCHER_KEY)


def with_revised_flag(
    sales: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_VOUCHERS
) -> DataFrame:
    """Add a ``revised`` flag marking the lines whose voucher is in ``keys``.

    Avoids a full shuffle of the history's wide rows. Up to ``max_broadcast`` keys are broadcast.
    Above that, the affected date partitions are looked up first and only those are joined.
    """
    flags = keys.distinct().withColumn("revised", lit(True))
    if keys.count() <= max_broadcast:
        flagged = sales.join(broadcast(flags), VOUCHER_KEY, "left")
    else:
        is_affected = get_voucher_partitions(sales, keys).holds_row()
        affected = sales.filter(is_affected).join(flags, BY_VOUCHER, "left")
        flagged = stack([sales.filter(~is_affected), affected])
    return flagged.select(*sales.columns, isnotnull("revised").alias("revised"))


def get_voucher_partitions(sales: DataFrame, keys: DataFrame) -> Parts:
    """Return the ``sale_date`` partitions that contain lines of the given vouchers."""
    return Parts.of(
        prune_history(sales, keys).join(keys, BY_VOUCHER, "left_semi"), "sale_date"
    )
