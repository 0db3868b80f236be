"""Jobs that run each operator with production parameters on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from sparestock.llm.embedding_dedup import find_embedding_duplicates
from sparestock.llm.embedding_recall import evaluate_edge_recall
from sparestock.llm.frames import stored
from sparestock.llm.host_rules import apply_host_rules, with_text_signals
from sparestock.llm.html_extraction import extract_articles
from sparestock.llm.language_model import score_documents, train_language_model
from sparestock.llm.line_dedup import remove_repeated_lines
from sparestock.llm.minhash_forest import find_near_duplicates
from sparestock.llm.packing import split_into_pieces, pack_pieces
from sparestock.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from sparestock.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from sparestock.llm.sharding import assign_shards, rendezvous_shard
from sparestock.llm.token_ids import TextEncoder

SHARDS = 8
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY = 0.7

# One fold of the documents is held out from training and used to evaluate the models.
LANGUAGE_FOLDS = 7
QUALITY_FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(base_dir, filename)


def held_out(num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the held-out fold. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(HELD_OUT_FOLD)


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing its host's boilerplate."""
    articles = extract_articles(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate edges and cluster."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def embedding_index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the index's edge recall on a 1% sample of the embeddings."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return evaluate_edge_recall(embeddings, find_embedding_duplicates(embeddings))


def minhash_near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return find_near_duplicates(read_corpus(spark, data_dir), shingle_words)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on all but the held-out fold, then score every document."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(~held_out(LANGUAGE_FOLDS)))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def fitted_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the document quality classifier on the labels outside the held-out fold."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(
        ~held_out(QUALITY_FOLDS)
    )
    return train_quality_model(read_corpus(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality and whether it meets ``MIN_QUALITY``."""
    model = fitted_quality_model(spark, data_dir)
    return score_quality(read_corpus(spark, data_dir), model).select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def rendezvous_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Build a manifest assigning documents to equally weighted shards.

    ``grown_shard`` is the assignment each document would get if one more shard were added.
    """
    docs = read_corpus(spark, data_dir)
    text_bytes = coalesce(docs["text"], lit("")).cast("binary")
    manifest = docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = rendezvous_shard(col("doc_id"), [1] * (shards + 1))
    # Sorting scans its input twice, first to sample range partition bounds. Materialize the
    # manifest to avoid reading the texts twice.
    return assign_shards(stored(manifest), [1] * shards).withColumn(
        "grown_shard", grown_shard
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and whether it and its source pass the rules."""
    signals = with_text_signals(
        read_corpus(spark, data_dir).select("doc_id", "text", "source")
    )
    return apply_host_rules(signals.drop("text"), col("source")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule_failed", "host_failure_rate"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    round_tripped = decode_pieces(
        encode_pieces(read_corpus(spark, data_dir), model), model
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into pieces that each fit in a training sequence."""
    encoder = TextEncoder(tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return split_into_pieces(docs, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences, returning their positions and checksums."""
    pieces = training_pieces(read_corpus(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
