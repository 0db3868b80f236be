"""Text quality classifier: a small neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, pmod, xxhash64

from sparestock.llm import ragged
from sparestock.llm.frames import stored
from sparestock.llm.network import Network
from sparestock.llm.pooling import NUM_FEATURES, with_pooled_features
from sparestock.llm.tasks import memory_released
from sparestock.llm.word_vectors import WordVectors, build_word_vectors
from sparestock.sources.scratch import working_tables


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that scores their pooled features."""

    vectors: WordVectors
    network: Network


@memory_released()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 50_000,
    broadcast_words: int = 65_536,
) -> QualityModel:
    """Build word vectors from all texts and fit the network to ``labels`` (doc_id, quality).

    At most ``max_labelled_rows`` labelled documents are sampled by id hash. Null labels, null ids
    and labels with no matching document are dropped. Multiple labels for a document are averaged,
    and examples are deduplicated by ``doc_id``. With no training examples, every score is 0.5.

    Vectors for the ``broadcast_words`` most frequent words are broadcast. The rest are joined
    from a table, which produces the same features up to floating-point rounding.
    """
    vectors = build_word_vectors(docs, broadcast_words)

    def to_list_array(features: np.ndarray) -> pa.ListArray:
        return ragged.to_lists(
            features.ravel(), np.arange(len(features) + 1) * NUM_FEATURES
        )

    with working_tables(docs.sparkSession):
        labels_df = labels.select("doc_id", labels["quality"].cast("double")).dropna()
        labels_df = stored(
            labels_df.groupBy("doc_id").agg(avg("quality").alias("label"))
        )
        hash_bucket = pmod(xxhash64("doc_id"), max(labels_df.count(), 1))
        sample_df = labels_df.filter(hash_bucket < max_labelled_rows).orderBy(
            hash_bucket, "doc_id"
        )
        sample_df = broadcast(sample_df.limit(max_labelled_rows))
        train_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
        train_df = with_pooled_features(
            train_df, vectors, "features", to_list_array, "array<float>"
        )
        train_df = train_df.groupBy("doc_id", "label").agg(
            F.max("features").alias("features")
        )
        features, targets = _collect_in_id_order(train_df.toArrow())
    return QualityModel(vectors, Network.fit(features, targets))


def _collect_in_id_order(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels sorted by ``doc_id``, copying each feature batch only once."""
    order = pc.sort_indices(examples["doc_id"]).to_numpy()
    batches = examples["features"].chunks
    batch_row_indices = np.split(
        np.argsort(order), np.cumsum([len(batch) for batch in batches])
    )
    features = np.empty((len(order), NUM_FEATURES), np.float32)
    for batch, row_indices in zip(batches, batch_row_indices):
        features[row_indices] = ragged.from_lists(batch)[0].reshape(-1, NUM_FEATURES)
    return features, examples["label"].to_numpy()[order]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is high quality.

    The score depends only on the text, so identical texts get the same score. Null text is treated
    as empty and has all-zero features. Empty input returns an empty DataFrame. ``docs`` is scanned
    twice if any vectors need to be joined.
    """
    network = model.network

    def predict(features: np.ndarray) -> pa.Array:
        return pa.array(network.probabilities(features))

    return with_pooled_features(docs, model.vectors, "score", predict, "double")
