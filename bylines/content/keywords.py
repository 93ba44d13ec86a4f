"""Keyword extraction using TF-IDF."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.arrays import run_length_encode
from bylines.functions.text import words
from bylines.operators.joins import broadcast_if_small, lookup
from bylines.operators.ranking import top_per_key
from bylines.sources.scratch import materialize

MIN_WORD_LENGTH = 3

# Round scores to this precision so floating-point error does not affect the ranking.
_DECIMALS = 9


def extract_top_keywords(texts: DataFrame, corpus: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` ``keywords`` per text. ``texts`` must be a subset of ``corpus``.

    A word's score is its term frequency times ``ln(N / n)``, where ``N`` is the corpus size and
    ``n`` is its document frequency. Ties are broken lexicographically. Both inputs are read twice.
    """
    tokens = words("embedding_input", MIN_WORD_LENGTH)
    idf = materialize(
        corpus.select(F.explode(F.array_distinct(tokens)).alias("word"))
        .groupBy("word")
        .agg(F.ln(F.lit(corpus.count()) / F.count("*")).alias("rarity"))
    )
    term_counts = texts.select(
        "article_doi", F.sort_array(tokens).alias("words")
    ).select("article_doi", F.inline(run_length_encode("words")).alias("word", "count"))
    score = F.rint(F.col("count") * F.col("rarity") * 10**_DECIMALS)
    scored = lookup(
        term_counts, broadcast_if_small(idf, idf.count()), ["word"], "inner"
    )
    keywords = (
        top_per_key(scored, ["article_doi"], [score.desc(), "word"], k, "rank")
        .groupBy("article_doi")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "keywords"
            )
        )
    )
    return texts.join(keywords, "article_doi", "left").select(
        "article_doi", F.coalesce("keywords", F.array()).alias("keywords")
    )
