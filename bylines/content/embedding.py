"""Local text embeddings using signed feature hashing of word counts (Weinberger et al., ICML 2009).

The model has no trained state, so embeddings are deterministic and comparable across runs. It runs
in the JVM and needs no shuffle.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.text import strip_markup, words
from bylines.staging.references import REFERENCE_LABELS
from bylines.staging.texts import ARTICLE_LABELS, EMBEDDING_PREFIX

DIMENSIONS = 256

# Shorter words are mostly stop words (articles and prepositions) in all the alliance's languages.
_MIN_WORD_LENGTH = 4

# Field labels appear in every embedding input and carry no information about its topic.
_LABELS = "|".join([*ARTICLE_LABELS.values(), *REFERENCE_LABELS.values()])
_BOILERPLATE = rf"^{EMBEDDING_PREFIX}|\s(?:{_LABELS}):"


def find_articles_without_vectors(articles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the ``articles`` with no row, valid or invalid, from the external embedding model."""
    embedded_dois = vectors.selectExpr("lower(doi) AS article_doi").distinct()
    return articles.join(embedded_dois, "article_doi", "left_anti")


def with_embedding(texts: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Replace ``embedding_input`` with an L2-normalized ``embedding``."""
    cleaned_text = F.regexp_replace(strip_markup("embedding_input"), _BOILERPLATE, " ")
    # A word's bucket determines both its dimension and its sign, so collisions tend to cancel.
    hashing_tf = HashingTF(
        numFeatures=2 * dimensions, inputCol="words", outputCol="buckets"
    )
    positive, negative = (
        F.slice("counts", start, dimensions) for start in (1, dimensions + 1)
    )
    default_vector = f"concat(array(1D), array_repeat(0D, {dimensions - 1}))"
    return (
        hashing_tf.transform(
            texts.withColumn("words", words(cleaned_text, _MIN_WORD_LENGTH))
        )
        .withColumn("counts", vector_to_array(F.col("buckets")))
        .withColumn(
            "sums", F.zip_with(positive, negative, lambda x, y: F.sqrt(x) - F.sqrt(y))
        )
        .withColumn(
            "norm", F.expr("sqrt(aggregate(sums, 0D, (total, x) -> total + x * x))")
        )
        .select(
            *(column for column in texts.columns if column != "embedding_input"),
            F.expr(
                f"IF(norm > 0, transform(sums, x -> x / norm), {default_vector}) AS embedding"
            ),
        )
    )
