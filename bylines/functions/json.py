"""Strictly typed parsing of JSON records.

A field that is missing, null or of the wrong type is read as null without affecting other fields.
Plain ``from_json`` and ``get_json_object`` do not guarantee this: they coerce numbers and objects
to strings, and one array element of the wrong type can null out the rest of the record.

Declare the fields to extract with composable readers::

    read("record_json", title=text("title[0]"), names=items("author", text("family")))

The schema is derived from the paths the readers access, so the parser skips all other fields.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ENTRY = "[]"
_OBJECT_WRAPPER = ("seal", '{"seal":', "}")
_STANDARD_JSON = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'misfit')"
)


@dataclass(frozen=True)
class Node:
    """A node in a parsed record: its SQL expression and the nested fields accessed so far.

    Leaf nodes are parsed as VARIANT, which preserves the original JSON type.
    """

    sql: str
    shape: dict = field(default_factory=dict)

    def at(self, path: str) -> "Node":
        """Return the node at ``path`` (e.g. ``funder[0].name``) and add the path to ``shape``."""
        sql, shape = self.sql, self.shape
        for segment in filter(None, path.split(".")):
            name, *indexes = segment.replace("]", "").split("[")
            if name:
                sql = f"{sql}.`{name}`"
                shape = shape.setdefault(name, {})
            for index in indexes:
                sql = f"get({sql}, {index})"
                shape = shape.setdefault(_ENTRY, {})
        return Node(sql, shape)

    def as_text(self) -> str:
        """Return SQL that casts the value to a string, regardless of its JSON type."""
        return f"CAST({self.sql} AS STRING)"

    def exactly(self, sql_type: str) -> str:
        """Return SQL that yields the value if it already has the scalar ``sql_type``, else null."""
        cast_sql = f"CAST({self.sql} AS {sql_type})"
        return f"IF(schema_of_variant({self.sql}) = '{sql_type}', {cast_sql}, NULL)"


# Builds the SQL expression that reads a typed value from a node or its descendants.
Reader = Callable[[Node], str]


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in the session, keeping the last value. Required by ``read``.

    Spark does not expose this as an option on the parsing functions.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read(json_column: str, /, **fields: Reader) -> Column:
    """Parse JSON into an array with one struct of ``fields``, or an empty array if it is invalid.

    Valid input is exactly one JSON object, or one array if the readers expect an array.
    Apply ``inline`` to the result to drop invalid rows, or ``inline_outer`` to keep them as nulls.
    Call ``allow_repeated_keys`` on the session first.
    """
    record = Node("get(parsed.records, 1)")
    projection = struct(**fields)(record)

    # Spark ignores content after the first JSON value. To detect it, wrap the input in an array
    # between two sentinels. Each sentinel holds the input's own hash, so the input cannot forge it.
    path, prefix, suffix = (
        ("[0]", "[", "]") if _ENTRY in record.shape else _OBJECT_WRAPPER
    )
    digest = f"string(xxhash64({json_column}))"
    sentinel = f"'{prefix}', {digest}, '{suffix}'"
    wrapped = f"""concat('{{"records":[', {sentinel}, ',', {json_column}, ',', {sentinel}, ']}}')"""
    first, last = (
        Node(f"get(parsed.records, {i})", record.shape).at(path) for i in (0, 2)
    )
    is_valid = (
        f"size(parsed.records) = 3 AND {record.sql} IS NOT NULL "
        f"AND {first.as_text()} = {last.as_text()} AND {last.as_text()} = {digest}"
    )
    schema = f"STRUCT<records: ARRAY<{_sql_type(record.shape)}>, misfit: STRING>"

    # Fall back to slower VARIANT parsing only for records that do not match the schema.
    fast_path = f"from_json({wrapped}, '{schema}', {_STANDARD_JSON})"
    fallback = _try_cast_sql(f"try_parse_json({wrapped})", schema)
    parsed = f"transform(array({fast_path}), parsed -> IF(parsed.misfit IS NULL, parsed, {fallback}))"
    return F.expr(
        f"transform(filter({parsed}, parsed -> {is_valid}), parsed -> {projection})"
    )


def text(path: str = "") -> Reader:
    """Read a JSON string, decoding escape sequences."""
    return lambda node: node.at(path).exactly("STRING")


def boolean(path: str) -> Reader:
    """Read a JSON boolean."""
    return lambda node: node.at(path).exactly("BOOLEAN")


def boolean_or_string(path: str) -> Reader:
    """Read a boolean from a JSON boolean or the string ``true`` or ``false``."""
    return lambda node: (
        f"CASE {node.at(path).as_text()} WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def integer_or_string(path: str) -> Reader:
    """Read an integer from a JSON integer or its string representation."""

    def reader(node: Node) -> str:
        value = node.at(path)
        digits = rf"regexp_extract({value.exactly('STRING')}, r'^-?\d+\z', 0)"
        return f"coalesce({value.exactly('BIGINT')}, try_cast({digits} AS BIGINT))"

    return reader


def raw_json(path: str) -> Reader:
    """Read a value of any type as serialized JSON."""
    return lambda node: f"to_json({node.at(path).sql})"


def constant(sql: str) -> Reader:
    """Return a reader that yields the same value for every valid record."""
    return lambda node: sql


def length(path: str) -> Reader:
    """Read the size of an array, or null if the value is not an array."""

    def reader(node: Node) -> str:
        # Requesting a nonexistent field makes the parser skip the contents of each element.
        node.at(f"{path}[0].none")
        return f"array_size({node.at(path).sql})"

    return reader


def struct(path: str = "", /, **fields: Reader) -> Reader:
    """Read a struct of ``fields``, whose paths are relative to ``path``."""

    def reader(node: Node) -> str:
        args = (
            f"'{name}', {field_reader(node.at(path))}"
            for name, field_reader in fields.items()
        )
        return f"named_struct({', '.join(args)})"

    return reader


def items(path: str, item_reader: Reader) -> Reader:
    """Read each array element with ``item_reader``. Non-array values yield an empty array."""

    def reader(node: Node) -> str:
        array_node = node.at(path)
        entry = Node("entry", array_node.shape.setdefault(_ENTRY, {}))
        return f"coalesce(transform({array_node.sql}, entry -> {item_reader(entry)}), array())"

    return reader


def children(path: str, item_reader: Reader) -> Reader:
    """Like ``items``, but treat a single object as a one-element array, as in XML-derived JSON."""

    def reader(node: Node) -> str:
        value, entry = node.at(path).sql, Node("entry")
        projection = item_reader(entry)
        array_sql = _try_cast_sql(value, f"ARRAY<{_sql_type(entry.shape)}>")
        return f"transform(coalesce({array_sql}, {_cast_valid_entries_sql([value], entry)}), entry -> {projection})"

    return reader


def objects_at_paths(paths: Sequence[str], item_reader: Reader) -> Reader:
    """Read the objects at ``paths`` with ``item_reader``, skipping non-object values."""

    def reader(node: Node) -> str:
        entry = Node("entry")
        projection = item_reader(entry)
        values = [node.at(path).sql for path in paths]
        return f"transform({_cast_valid_entries_sql(values, entry)}, entry -> {projection})"

    return reader


def flattened(nested_reader: Reader) -> Reader:
    """Flatten the array of arrays read by ``nested_reader``."""
    return lambda node: f"flatten({nested_reader(node)})"


def _sql_type(shape: dict) -> str:
    if _ENTRY in shape:
        return f"ARRAY<{_sql_type(shape[_ENTRY])}>"
    fields_ddl = ", ".join(
        f"`{name}`: {_sql_type(child)}" for name, child in shape.items()
    )
    return f"STRUCT<{fields_ddl}>" if fields_ddl else "VARIANT"


def _try_cast_sql(variant: str, sql_type: str) -> str:
    """Return SQL that casts a VARIANT, nulling only the parts that cannot be cast."""
    return f"try_cast({variant} AS {sql_type})"


def _cast_valid_entries_sql(variants: Sequence[str], entry: Node) -> str:
    cast_sql = _try_cast_sql("entry", _sql_type(entry.shape))
    values = f"transform(array({', '.join(variants)}), entry -> {cast_sql})"
    return f"filter({values}, entry -> entry IS NOT NULL)"
