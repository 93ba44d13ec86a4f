"""Prepare a training corpus, from raw documents to token files.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return rows of ``docs`` with the same columns. See each stage's operator for how it handles
nulls, empty and very long texts, duplicate rows and empty tables.

Stages share executor memory, so they configure the session to send small Arrow batches to Python.
Results are evaluated lazily, so the setting must outlive the stage; ``run`` restores it at the end.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bylines.llm.batches import small_batches, use_small_batches
from bylines.llm.decontamination import drop_contaminated
from bylines.llm.jaccard_join import drop_near_duplicates
from bylines.llm.mixing import mix_sources
from bylines.llm.recipe import assign_cyclic_weights, export_tokens
from bylines.llm.tables import read_table
from bylines.llm.toxicity import drop_toxic, fit_toxicity
from bylines.session import build_session
from bylines.sources.scratch import materialize_parquet, create_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest neighbors in ``labels``, if there are any."""
    use_small_batches(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Null and blank texts form one cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target word share."""
    use_small_batches(spark)
    return mix_sources(docs, assign_cyclic_weights(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids to a new shared ``folder`` and return their location and checksum.

    Duplicate rows are all written, and a null text yields only the end token. The folder is logged.
    """
    folder = folder or create_scratch_dir(spark)
    logging.getLogger(__name__).info("Writing token files to %s.", folder)
    return export_tokens(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Apply all ``STAGES`` to ``documents``, materializing each result as Parquet.

    Token files are written to ``token_folder``, by default the session's shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            stage_kwargs = (
                {"folder": token_folder} if stage is write_token_files else {}
            )
            docs = materialize_parquet(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    args = parser.parse_args(argv)
    manifest = run(
        SparkSession.getActiveSession() or build_session(), args.data, args.output
    )
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
