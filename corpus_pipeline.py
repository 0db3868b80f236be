"""Pipeline from raw documents to packed training sequences, materialized to Parquet per stage.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from sparestock.cli import main
from sparestock.llm import jobs
from sparestock.llm.frames import materialize_with_cleanup, unwrap_columns, wrap_columns
from sparestock.llm.host_rules import apply_host_rules, with_text_signals
from sparestock.llm.line_dedup import remove_repeated_lines
from sparestock.llm.minhash_forest import drop_near_duplicates
from sparestock.llm.packing import pack_pieces
from sparestock.llm.quality_classifier import score_quality
from sparestock.llm.words import WORD


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a source where most documents fail.

    Null and empty texts are dropped. IDs are ignored, and duplicate rows get the same result.
    """
    wrapped = wrap_columns(
        docs, doc_id=docs["doc_id"], text=docs["text"], source=docs["source"]
    )
    flagged = apply_host_rules(with_text_signals(wrapped).drop("text"), col("source"))
    return unwrap_columns(flagged.filter("kept"), {})


def quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose classifier score is below the quality threshold.

    The model is trained on the documents and labels in ``data_dir``, because the rules have removed
    most negative examples from this stage's input. Null texts are treated as empty, and identical
    texts get the same result.
    """
    model = jobs.fitted_quality_model(spark, data_dir)
    scored = score_quality(wrap_columns(docs, text=docs["text"]), model)
    return unwrap_columns(scored.filter(col("score") >= jobs.MIN_QUALITY), {})


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left without words as a result.

    ``n_chars`` is recomputed. Null and empty texts are kept, and duplicate rows get the same result.
    """
    cleaned = remove_repeated_lines(
        wrap_columns(docs, doc_id=docs["doc_id"], text=docs["text"])
    )
    cleaned = cleaned.filter((size("removed_lines") == 0) | col("text").rlike(WORD))
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return unwrap_columns(
        cleaned, {name: updates[name] for name in updates if name in docs.columns}
    )


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each group.

    Identical rows count as duplicates, null IDs sort last, and texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk and its position in the training sequences.

    A null or empty text yields one chunk containing the EOS ID. Duplicate rows are each packed.
    """
    return pack_pieces(jobs.training_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the data directory."""
    docs = jobs.read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
