"""Formats conversations as training texts with turn markers and a loss mask.

A conversation is a root-to-leaf path in a reply tree; see ``reply_trees``. A linear sequence of
turns is a tree with one branch. Paths are selected without shuffling the texts, and only the texts
on the selected paths are then assembled.

Message content cannot inject a marker: every control string in a role or text is escaped by
inserting a backslash, and backslashes are doubled. Turns can therefore be parsed back losslessly.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.llm.reply_trees import PATH_COLUMNS, select_best_paths, message_key
from bylines.operators.joins import broadcast_if_small, lookup
from bylines.sources.scratch import materialize_parquet

_ESCAPE = "\\"
_LAST_TURN = 2**63 - 1


def _can_overlap(first: str, second: str) -> bool:
    """Return whether ``second`` can start inside ``first``, after its first character."""
    suffixes = (first[start:] for start in range(1, len(first)))
    return any(
        second.startswith(suffix) or suffix.startswith(second) for suffix in suffixes
    )


@dataclass(frozen=True)
class Template:
    """A chat template: the conversation markers and the roles included in the training loss.

    Between ``begin`` and ``end``, each turn is ``role_mark``, its role, ``text_mark``, its text and
    ``turn_end``. The ``reserved`` strings are not markers, but are also escaped because a tokenizer
    would read them as control tokens. Markers that message content could forge are rejected.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    turn_end: str = "<|end|>"
    end: str = "</s>"
    reserved: Collection[str] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned_roles: Collection[str] = ("assistant",)

    def __post_init__(self):
        for control in self.control_strings:
            if len(control) < 2 or _ESCAPE in control:
                raise ValueError(
                    f"{control!r} must have two characters or more, and no backslash."
                )
            for marker in self.markers:
                if _can_overlap(control, marker) or _can_overlap(marker, control):
                    raise ValueError(
                        f"A text next to {marker!r} could complete {control!r}."
                    )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.begin, self.role_mark, self.text_mark, self.turn_end, self.end

    @property
    def control_strings(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escaped(self, text: Column | str) -> Column:
        """Insert a backslash after each backslash and each control string's first character."""
        to_escape = [_ESCAPE, *self.control_strings]
        pattern = "|".join(
            f"{_escape_regex(string[0])}(?={_escape_regex(string[1:])})"
            for string in to_escape
        )
        first_chars = _escape_regex("".join(string[0] for string in to_escape))
        return F.regexp_replace(text, f"(?=[{first_chars}])(?:{pattern})", r"$0\\")

    def unescaped(self, text: Column | str) -> Column:
        """Remove the backslashes inserted by ``escaped``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns_of(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header = F.split_part(turn, F.lit(self.text_mark), F.lit(1))
            role = F.split_part(header, F.lit(self.role_mark), F.lit(2))
            text = F.split_part(turn, F.lit(self.text_mark), F.lit(2))
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        segments = F.split(formatted, _escape_regex(self.turn_end))
        return F.transform(F.array_remove(segments, self.end), parse_turn)

    def text_under(self, formatted: Column | str, spans: Column | str) -> Column:
        """Extract, concatenate and unescape the ``spans`` of a formatted conversation."""
        return self.unescaped(
            F.arrow_udf(_extract_span_texts, "string")(formatted, spans)
        )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: Template = Template()
) -> DataFrame:
    """Format the best ``branches`` paths of each tree, with one conversation per path.

    ``messages`` needs ``role``, ``text`` and the input columns of ``select_best_paths``, which
    documents how ties, cycles and missing parents are handled. The result has ``PATH_COLUMNS``,
    ``n_turns``, the formatted ``text`` and ``loss_spans``: the ``begin`` and ``end`` of each text
    from ``learned_roles``, as zero-based, end-exclusive code point offsets.

    A null role or text becomes an empty string, and invalid UTF-8 bytes become U+FFFD. Texts and
    paths are never truncated, so each conversation must fit in one row. Rows that share a message
    id all become turns at that position, ordered by role and text. Extra columns are ignored, and
    empty input gives an empty result.
    """
    return _format_paths(select_best_paths(messages, branches), messages, template)


def format_conversations(
    turns: DataFrame, template: Template = Template()
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows as ``format_reply_trees`` does.

    Turns are chained in ascending order of ``turn``, with nulls last. Every row becomes a turn,
    including duplicates. Returns ``n_turns``, ``text`` and ``loss_spans`` for each ``conv_id``.
    """
    message_id = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias(
        "message_id"
    )
    messages = turns.select(
        F.col("conv_id").alias("tree_id"), message_id, "role", "text"
    )
    nodes = messages.select("tree_id", "message_id").distinct()
    parent_id = F.lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    paths = select_best_paths(
        nodes.withColumns({"parent_id": parent_id, "score": F.lit(None)})
    )
    formatted = _format_paths(paths, messages, template)
    return formatted.select(
        F.col("tree_id").alias("conv_id"), "n_turns", "text", "loss_spans"
    )


def _format_paths(
    paths: DataFrame, messages: DataFrame, template: Template
) -> DataFrame:
    def sanitize(name: str) -> Column:
        return F.make_valid_utf8(
            F.coalesce(F.col(name).cast("string"), F.lit(""))
        ).alias(name)

    path_nodes = materialize_parquet(
        paths.select(message_key(), *PATH_COLUMNS, "position")
    )
    contents = messages.select(message_key(), sanitize("role"), sanitize("text"))
    turns = lookup(
        contents, broadcast_if_small(path_nodes, path_nodes.count()), ["node"], "inner"
    )

    header = F.concat(
        F.lit(template.role_mark), template.escaped("role"), F.lit(template.text_mark)
    )
    window = Window.partitionBy("tree_id", "rank").orderBy("position", "role", "text")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_length = F.sum(
        F.length("head") + F.length("text") + len(template.turn_end)
    ).over(window)
    end = len(template.begin) + running_length - len(template.turn_end)
    span = F.struct((F.col("end") - F.length("text")).alias("begin"), "end")
    loss_spans = F.collect_list(
        F.when(F.col("role").isin(*template.learned_roles), span)
    )
    turn = F.concat("head", "text", F.lit(template.turn_end)).alias("turn")
    body = F.array_join(F.sort_array(F.collect_list(F.struct("end", turn)))["turn"], "")
    return (
        turns.select(*PATH_COLUMNS, "position", "role", "text")
        .repartition("tree_id", "rank")
        .withColumns({"head": header, "text": template.escaped("text")})
        .withColumn("end", end)
        .groupBy(*PATH_COLUMNS)
        .agg(
            F.count("*").alias("n_turns"),
            F.concat(F.lit(template.begin), body, F.lit(template.end)).alias("text"),
            F.sort_array(loss_spans).alias("loss_spans"),
        )
    )


def _extract_span_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def concat_spans(text: str, row_spans: list[dict]) -> str:
        return "".join(text[span["begin"] : span["end"]] for span in row_spans)

    rows = zip(texts, spans)
    return pa.array(
        [concat_spans(text.as_py(), row_spans.as_py()) for text, row_spans in rows],
        pa.string(),
    )


def _escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Spark regular expression."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
