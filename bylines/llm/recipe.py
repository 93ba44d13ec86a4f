"""Configuration of the standard training mix: source weights, tokenizer and chat template."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.llm.chat_format import Template, format_conversations
from bylines.llm.tables import tokenizer_file
from bylines.llm.token_files import read_tokens, write_tokens
from bylines.operators.running import with_prefix_sums
from bylines.sources.scratch import materialize

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
WEIGHT_CYCLE = (1, 2, 3)
CHAT_TEMPLATE = Template()


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign ``WEIGHT_CYCLE`` to sources round-robin, in code point order with nulls last."""
    order = F.asc_nulls_last("source")
    sources = (
        docs.select(F.col("source").cast("string")).distinct().repartitionByRange(order)
    )
    partitioned = materialize(sources.withColumn("range", F.spark_partition_id()))
    weight = F.lit(list(WEIGHT_CYCLE))[
        (F.col("preceding") % len(WEIGHT_CYCLE)).cast("int")
    ]
    numbered = with_prefix_sums(partitioned, [], [order], F.col("range"))
    return numbered.select("source", weight.alias("weight"))


def export_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token files for ``docs`` to ``output_dir``, then read them back and summarize them.

    Returns one row per document with its ``doc_id``, corpus token offset (``start``), token count
    (``n_tokens``), and the checksum of its ids as little-endian 32-bit integers (``ids_crc32``).
    """
    write_tokens(docs, output_dir, tokenizer_file(TOKENIZER), END_ID)
    return read_tokens(docs.sparkSession, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def export_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the resulting texts and loss masks and summarize them.

    Returns one row per ``conv_id`` with ``n_turns``, a digest of every newline-terminated role and
    text (``turns_sha256``), the length and digest of the text that contributes to the training loss
    (``loss_chars``, ``loss_sha256``), and the total formatted length (``formatted_chars``).
    """
    parsed = format_conversations(turns, CHAT_TEMPLATE).select(
        "conv_id",
        CHAT_TEMPLATE.turns_of("text").alias("turns"),
        CHAT_TEMPLATE.text_under("text", "loss_spans").alias("learned"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
