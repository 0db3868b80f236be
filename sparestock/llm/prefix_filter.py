"""Candidate filters for an exact Jaccard similarity join on the word sets of lines.

Under a global word order, two similar lines must share a word in their prefixes (prefix filter).
Ordering the rarest words first keeps the candidate count low. The number of words remaining from
the first shared word bounds the overlap (positional filter), which in turn bounds the difference
in set size (length filter). A 128-bit parity bitmap of each set then gives a lower bound on the
symmetric difference. None of these filters produces false negatives.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from sparestock.llm import ragged
from sparestock.llm.tasks import Batches, chunks
from sparestock.llm.words import Words, mix64

COUNTER_BITS = 22
LEVELS_PER_DOUBLING = 4

# A sort key packs the line's index in its chunk, the word's frequency level and part of its hash.
LINE_SHIFT, LEVEL_SHIFT = 47, 39

# Words that occur more often than this are salted across tasks.
MAX_BUCKET = 1 << 15

# Above this many candidates a line is in a near-duplicate cluster, where more scanning adds little.
MAX_CANDIDATES = 128

# One posting per word in a line's prefix. ``rest`` counts the remaining words, including this one.
POSTING_DTYPE = np.dtype(
    [
        ("token", "i4"),
        ("size", "i4"),
        ("rest", "i4"),
        ("doc", "i8"),
        ("line_no", "i4"),
        ("id", "i8"),
        ("low", "i8"),
        ("high", "i8"),
        ("open", "?"),
    ]
)
SCAN_SCHEMA = (
    "token int, size int, rest int, doc long, line_no int, id long, low long, high long, "
    "open boolean, best long"
)

# Sort order for lines. The last two fields only break ties between rows that share a document id.
PRECEDENCE = ["doc", "line_no", "low", "id"]


def count_words(batches: Batches) -> np.ndarray:
    """Count word occurrences in a fixed number of hash buckets. Colliding words share a count."""
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for chunk in chunks(batches, "line"):
        np.add.at(counts, _counter_index(Words.of(chunk["line"]).hashes()), 1)
    # float32 is precise enough for the totals, but incrementing it would saturate at 2 ** 24.
    return counts.astype(np.float32)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize counts on a log scale. The join stays exact if all lines use the same word order."""
    return np.ceil(LEVELS_PER_DOUBLING * np.log2(counts + 1)).astype(np.uint8)


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ((1 << COUNTER_BITS) - 1)


def build_prefix_postings(
    lines: pa.RecordBatch, levels: np.ndarray, percent: int, num_groups: int
) -> pa.RecordBatch:
    """Build postings for each line's prefix words, hash-partitioned by word into packed groups."""
    words = Words.of(lines["line"])
    hashes = words.hashes()
    keys = np.repeat(
        np.arange(len(lines), dtype=np.uint64) << LINE_SHIFT, np.diff(words.offsets)
    )
    keys |= (
        levels[_counter_index(hashes)].astype(np.uint64) << LEVEL_SHIFT
        | hashes >> 64 - LEVEL_SHIFT
    )
    keys.sort()
    distinct = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[distinct]
    offsets = np.searchsorted(distinct, words.offsets)
    sizes = np.diff(offsets)
    bits = np.uint64(1) << (keys & 63)
    high = np.bitwise_xor.reduceat(bits * (keys >> 6 & 1), offsets[:-1])
    low = np.bitwise_xor.reduceat(bits, offsets[:-1]) ^ high

    line_idx, position = ragged.element_indices(sizes * (100 - percent) // 100 + 1)
    keys = keys[offsets[line_idx] + position]
    tokens = keys >> 8 & 0x7FFFFFFF
    num_salts = np.ceil(
        np.exp2((keys >> LEVEL_SHIFT & 255) / LEVELS_PER_DOUBLING) / MAX_BUCKET
    )
    salt = mix64(mix64(low)[line_idx] + high[line_idx] + tokens) % num_salts.astype(
        np.uint64
    )
    group = (mix64(salt << 32 | tokens) % num_groups).astype(np.int32)
    order = np.argsort(group)
    line_idx = line_idx[order]

    postings = np.empty(len(line_idx), POSTING_DTYPE)
    postings["token"], postings["open"] = tokens[order], num_salts[order] > 1
    postings["size"], postings["rest"] = (
        sizes[line_idx],
        sizes[line_idx] - position[order],
    )
    postings["low"], postings["high"] = low[line_idx], high[line_idx]
    for name in ("doc", "line_no", "id"):
        postings[name] = lines[name].to_numpy()[line_idx]
    group_ids, lengths = np.unique(group, return_counts=True)
    packed = ragged.to_binary(postings, ragged.lengths_to_offsets(lengths))
    return pa.record_batch({"group": group_ids, "postings": packed})


def scan_postings(group: pa.Table, percent: int) -> pa.Table:
    """Filter the pairs that share a word, and return postings that have a candidate or are open.

    ``best`` is the id of the earlier line estimated to be most similar. ``open`` means there may
    be other candidates: several were found, the word was salted across tasks, or the scan stopped
    early after exceeding ``MAX_CANDIDATES``.
    """
    postings = ragged.from_binary(group["postings"].combine_chunks(), POSTING_DTYPE)[0]
    postings = postings[
        np.argsort(postings["token"].astype(np.int64) << 32 | postings["size"])
    ]
    token, size, remaining = (
        postings[name].astype(np.int64) for name in ("token", "size", "rest")
    )
    low, high = (postings[name].astype(np.uint64) for name in ("low", "high"))

    # In this sort order, candidates that pass the positional and length filters are contiguous.
    max_size = np.maximum(remaining * (100 + percent) // percent - size, 0)
    ends = np.searchsorted(token << 32 | size, token << 32 | max_size, "right")
    num_candidates, num_earlier = np.zeros((2, len(postings)), np.int64)
    best = np.zeros(len(postings), np.int64)
    best_distance = np.full(len(postings), 255, np.uint8)
    active = np.arange(len(postings))
    for offset in count(1):
        active = active[
            (active + offset < ends[active])
            & (num_candidates[active] <= MAX_CANDIDATES)
        ]
        if not len(active):
            break
        a, b = active, active + offset
        distance = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(
            high[a] ^ high[b]
        )
        total_size = size[a] + size[b]
        max_overlap = np.minimum(remaining[b], (total_size - distance) >> 1)
        passed = np.flatnonzero(max_overlap * (100 + percent) >= total_size * percent)
        if len(passed):
            a = a[passed]
            b = b[passed]
            distance = distance[passed]
            a_is_later = _comes_later(postings[a], postings[b])
            for current, other, is_later in ((a, b, a_is_later), (b, a, ~a_is_later)):
                num_candidates[current] += 1
                num_earlier[current] += is_later
                closer = is_later & (distance < best_distance[current])
                best[current[closer]], best_distance[current[closer]] = (
                    other[closer],
                    distance[closer],
                )

    postings["open"] |= (num_earlier > 1) | np.isin(
        token, token[num_candidates > MAX_CANDIDATES]
    )
    selected = np.flatnonzero(postings["open"] | (num_candidates > 0))
    columns = {name: postings[name][selected] for name in POSTING_DTYPE.names}
    best_ids = pa.array(postings["id"][best[selected]], mask=num_earlier[selected] == 0)
    return pa.table({**columns, "best": best_ids})


def _comes_later(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    is_later = np.zeros(len(a), bool)
    for name in reversed(PRECEDENCE):
        is_later = (a[name] > b[name]) | ((a[name] == b[name]) & is_later)
    return is_later
