"""Quality rules for documents and for the hosts they come from, on built-in expressions alone.

A host that mostly publishes junk is rejected as a whole, so its few passable pages go too. Its
failure rate is first shrunk towards that of all hosts, which spares a small host its bad luck.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from sparestock.llm.frames import (
    with_array_computed_once,
    join_with_skew_handling,
    stored,
    unwrap_columns,
    with_partition_id,
    wrap_columns,
)
from sparestock.llm.words import WORD, split_lines, split_words

SYMBOL = "[#*$%&|<>]"

# Bounds on how many documents the prior counts for, if hosts differ wholly or not at all.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """What a document needs to pass, and how often a host's documents may fail."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 60
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """The spread of failure rates among hosts, as so many imagined failures and passes."""

    failures: float
    passes: float


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read, each over the whole text. All are 0 for a null text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines``, the lines
    with a word; ``n_dup_lines``, those among them that equal an earlier one; ``n_repeat_words``,
    the words inside any run of three words that occurs more than once.
    """
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    parts = with_array_computed_once(
        wrap_columns(docs, text=docs["text"]), "words", split_words(text)
    )
    parts = with_array_computed_once(parts, "runs", _sorted_trigrams(words))
    parts = with_array_computed_once(
        parts, "repeats", _repeated_trigram_starts(col("runs"))
    )
    parts = parts.withColumn(
        "lines", F.filter(split_lines(text), lambda line: line.rlike(WORD))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeats")),
    }
    return unwrap_columns(
        parts, {name: count.cast("long") for name, count in counts.items()}
    )


def _sorted_trigrams(words: Column) -> Column:
    """The hash and start of every three words in a row, sorted so that equal runs are adjacent."""
    firsts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))

    def run(word: Column, start: Column) -> Column:
        digest = xxhash64(word, words[start + 1], words[start + 2])
        return struct(digest.alias("hash"), start.alias("start"))

    return sort_array(transform(firsts, run))


def _repeated_trigram_starts(runs: Column) -> Column:
    def has_twin(run: Column, place: Column) -> Column:
        return run["hash"].isin(
            get(runs, place - 1)["hash"], get(runs, place + 1)["hash"]
        )

    return sort_array(F.filter(runs, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each run covers three words, less those that the next run covers as well."""
    own = transform(
        starts, lambda start, at: least(get(starts, at + 1) - start, lit(3))
    )
    return aggregate(own, lit(0), lambda total, count: total + count)


def apply_host_rules(
    signals: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the verdicts to documents that have their ``text_signals``.

    ``base_failed``: too short or too repetitive. ``rule_failed``: that, or too many symbols or
    repeated lines. ``host_failure_rate``: the host's shrunk share of such documents. ``kept``:
    neither the document nor its host fails.

    A null or empty text is too short. A document with a null host has no rate and is judged on
    its own. Repeated rows count as often as they occur. A value equal to its limit passes. No
    rows give no rows. All columns are stored once, so leave out those that you do not need.
    """
    words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * words
    base_failed = (words < rules.min_words) | repetitive
    failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbols_per_100_words * words)
        | (100 * col("n_dup_lines") > rules.max_dup_line_percent * col("n_lines"))
    )
    docs = stored(
        wrap_columns(signals, host=host, base_failed=base_failed, failed=failed)
    )
    rates = host_failure_rates(docs)
    host_bytes = 64 + octet_length("host")
    judged = join_with_skew_handling(
        docs, rates, "host", with_partition_id("row.doc_id"), host_bytes
    )
    host_failed = coalesce(col("rate") > rules.max_host_failure_rate, lit(False))
    verdicts = {
        "base_failed": col("base_failed"),
        "rule_failed": col("failed"),
        "host_failure_rate": col("rate"),
        "kept": ~col("failed") & ~host_failed,
    }
    return unwrap_columns(judged, verdicts)


def host_failure_rates(docs: DataFrame) -> DataFrame:
    """Per ``host``, its ``group_size``, how many ``failed``, and the posterior mean ``rate``."""
    totals = F.count("*").alias("group_size"), count_if("failed").alias("failures")
    hosts = stored(docs.filter("host is not null").groupBy("host").agg(*totals))
    prior = fit_prior(hosts)
    rate = (col("failures") + prior.failures) / (col("group_size") + sum(prior))
    return hosts.withColumn("rate", rate)


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the hosts' failure rates by the method of moments.

    Each host counts once, so the largest cannot set the prior. The variance that small samples
    would show even among equal hosts is taken off first.
    """
    rate = col("failures") / col("group_size")
    mean, variance, noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("group_size"))
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    weakest, strongest = PRIOR_STRENGTH
    total = mean * (1 - mean)
    between_hosts = variance - total * noise
    differ = between_hosts > 0 and noise < 1
    strength = total * (1 - noise) / between_hosts - 1 if differ else strongest
    strength = min(max(strength, weakest), strongest)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or ``www.``. Null if it has none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))
