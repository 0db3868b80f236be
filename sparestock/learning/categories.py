"""Naive Bayes prediction of product categories from product names.

The model is a table of scores per word and category. Training is an aggregation and prediction a
join, so neither the vocabulary nor the model has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from sparestock.functions.text import null_to_empty, stripped, text_key
from sparestock.operators.skew import (
    compute_hot_key_salts,
    skew_aware_join,
    salted_join,
)
from sparestock.parallel import spread
from sparestock.sources.scratch import materialize

# Hold out one in five labeled rows to evaluate prediction accuracy.
HOLDOUT_MODULUS = 5

# Pseudo-count of products for smoothing each word's category distribution toward the class priors.
PRIOR_PRODUCTS = 5

# Scores are summed as fixed-point integers so that identical names get exactly equal totals.
SCORE_SCALE = 1_000_000


def predict_category_from_name(products: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each product master row with a non-empty name.

    ``role`` marks the row as unlabeled ('fill'), used for training ('train') or held out ('test').
    A prediction that differs from the existing category suggests the row may be mislabeled.
    """
    role = (
        when(null_to_empty(stripped("category")) == "", "fill")
        .when(col("row_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples = products.filter(stripped("product_name") != "").withColumn("role", role)
    train_df = examples.filter("role = 'train'")
    share = col("count") / train_df.agg(count("*")).scalar()
    priors = (
        train_df.groupBy("category").count().select("category", share.alias("share"))
    )
    priors = materialize(
        priors.withColumn("prior", expr(f"bigint({SCORE_SCALE} * ln(share))"))
    )
    scores = materialize(_compute_word_scores(train_df, priors))

    words = _tokenize_names(spread(examples, "row_id"), "row_id")
    salts = compute_hot_key_salts(scores.select("word", "products"))
    candidates = (
        salted_join(words, scores, "word", salts, col("row_id"))
        .selectExpr("row_id", "weight", "inline(scores)")
        .groupBy("row_id", "category")
        .agg(expr("max(prior) + sum(bigint(weight * score)) as score"))
        .groupBy("row_id")
        .agg(expr("max(struct(score, category)) as best"))
    )
    # Of the categories that share no word with a name, only the most frequent can score highest.
    majority_class = priors.agg(expr("max(struct(prior as score, category))")).scalar()
    predicted = greatest("best", majority_class)["category"].alias("predicted_category")
    return examples.join(candidates, "row_id", "left").select(
        "row_id", "sku", "category", "role", predicted
    )


def _tokenize_names(products: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode names into distinct words. Earlier words weigh more, as names start with the part type."""
    words = regexp_extract_all(text_key("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    tokens = products.select(
        *keep_cols, posexplode(array_distinct(words)).alias("place", "word")
    )
    return tokens.withColumn("weight", expr("1 / (place + 1)"))


def _compute_word_scores(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each word's product count (``products``) and per-category ``scores``.

    A score is the word's log-likelihood ratio minus that of a category it never occurred in. This
    keeps the model sparse, so a name never has to be scored against all categories.
    """
    counts = _tokenize_names(train_df, "category").groupBy("word", "category").count()
    score = expr(f"{SCORE_SCALE} * log1p(count / ({PRIOR_PRODUCTS} * share)) as score")
    return (
        skew_aware_join(counts, priors, "category")
        .groupBy("word")
        .agg(
            F.sum("count").alias("products"),
            collect_list(struct("category", "prior", score)).alias("scores"),
        )
    )
