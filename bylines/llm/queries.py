"""Queries that run each corpus operator with standard settings on the full tables in ``sf_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.llm.decontamination import find_contamination
from bylines.llm.divergence import audit_sources
from bylines.llm.html_extraction import extract_main_text
from bylines.llm.jaccard_join import cluster_by_jaccard
from bylines.llm.language_id import identify_languages, train_language_profiles
from bylines.llm.lexical_search import build_index, search
from bylines.llm.lm_scoring import score_texts, train_language_model
from bylines.llm.mixing import plan_mix
from bylines.llm.recipe import assign_cyclic_weights, export_tokens
from bylines.llm.substring_dedup import remove_repeated_passages
from bylines.llm.tables import read_table
from bylines.llm.top_k import quantize, top_k_by_inner_product
from bylines.llm.toxicity import fit_toxicity, score_toxicity
from bylines.sources.scratch import create_scratch_dir


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the words sampled from each document to meet its source's training mix target."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "row.source",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the corpus, to find outliers."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=7, fold=2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export token files for training and return each document's offset and checksum."""
    return export_tokens(
        read_table(spark, sf_dir, "documents"), create_scratch_dir(spark)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 3/4 of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's article as plain text, without boilerplate or comments."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select("page_id", "url", "text", n_chars, "path")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its direct match count."""
    return cluster_by_jaccard(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=256)
    return top_k_by_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in each document, since training on them contaminates evaluation."""
    docs, benchmark = (
        read_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence, using a model trained on 4/5 of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=5, fold=0)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "evidence"
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrieve the top 50 documents per benchmark item by BM25, to find paraphrased leaks."""
    docs, benchmark = (
        read_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    return search(build_index(docs, for_queries=benchmark), benchmark, k=50)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise term divergence between sources and each one's 200 most distinctive terms."""
    return audit_sources(
        read_table(spark, sf_dir, "documents"), min_documents=3, top_terms=200
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")
