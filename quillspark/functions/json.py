"""JSON column expressions: strict validity, typed field access, rendering.

Spark's JSON parsers stop at the end of the first complete value and ignore
whatever follows, so ``{"a":1}}`` parses.  A line is only accepted as "exactly
one JSON object" when two wrapped parses agree:

* ``[`` + line + ``]`` parses to an array with a single element.  Trailing
  junk after the object makes this fail unless the junk starts with ``]``.
* ``{"k":`` + line + ``}`` parses.  A ``]`` right after the object is a
  mismatched closer there, so this catches exactly the case the first misses.

Both run inside the JVM; the second only tokenizes (no field is materialized).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's own insignificant white space: space, tab, line feed, carriage return.
_JSON_WS = "[ \\t\\n\\r]"
_OPEN_OBJECT = f"^{_JSON_WS}*[{{]"


def is_blank(col: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return F.regexp_like(col, F.lit("(?U)^\\s*$"))


def wrapped_document(col: Column) -> Column:
    """Variant of ``[line]``; element 0 is the document when the line is valid."""
    return F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))


def _closes_cleanly(col: Column) -> Column:
    parsed = F.from_json(F.concat(F.lit('{"k":'), col, F.lit("}")),
                         "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})
    return parsed.getField("_corrupt").isNull()


def is_single_object(col: Column, wrapped: Column | None = None) -> Column:
    """True when the text is exactly one JSON object, surrounding white space aside."""
    wrapped = wrapped if wrapped is not None else wrapped_document(col)
    return F.coalesce(
        F.regexp_like(col, F.lit(_OPEN_OBJECT))
        & wrapped.isNotNull()
        & F.variant_get(wrapped, "$[1]", "variant").isNull()
        & _closes_cleanly(col),
        F.lit(False),
    )


def is_single_value(col: Column, wrapped: Column | None = None) -> Column:
    """True when the text is exactly one JSON value of any shape."""
    wrapped = wrapped if wrapped is not None else wrapped_document(col)
    return F.coalesce(
        wrapped.isNotNull()
        & F.variant_get(wrapped, "$[0]", "variant").isNotNull()
        & F.variant_get(wrapped, "$[1]", "variant").isNull()
        & _closes_cleanly(col),
        F.lit(False),
    )


def document(wrapped: Column) -> Column:
    """The parsed document inside a wrapped parse."""
    return F.variant_get(wrapped, "$[0]", "variant")


def _typed(doc: Column, path: str, variant_type: str, sql_type: str) -> Column:
    node = F.variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(node) == variant_type, node.cast(sql_type))


def json_string(doc: Column, path: str) -> Column:
    """The string at ``path``; null when missing, JSON null or another type."""
    return _typed(doc, path, "STRING", "string")


def json_long(doc: Column, path: str) -> Column:
    """The integer at ``path`` when it fits 64 bits; null otherwise."""
    return _typed(doc, path, "BIGINT", "bigint")


def json_is_object(doc: Column, path: str) -> Column:
    """True when the node at ``path`` is a JSON object."""
    node = F.variant_get(doc, path, "variant")
    return F.coalesce(F.schema_of_variant(node).startswith("OBJECT"), F.lit(False))


def json_is_integer(doc: Column, path: str) -> Column:
    """True when the node at ``path`` is an integer, also one beyond 64 bits."""
    kind = F.schema_of_variant(F.variant_get(doc, path, "variant"))
    return F.coalesce((kind == "BIGINT") | F.regexp_like(kind, F.lit("^DECIMAL\\(\\d+,0\\)$")), F.lit(False))


def compact_json(text: Column) -> Column:
    """Valid JSON text on one line: white space goes, every string and number stays as written."""
    return F.regexp_replace(text, r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\r\n]+', "$1")


def struct_to_json(col: Column, pretty: bool = False) -> Column:
    """Serialize a struct to JSON, leaving out null fields (nested ones too).

    Timestamps become ISO-8601 text with the zone offset, so parsing gives back
    the same instant.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "ignoreNullFields": "true"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(col, options)


def row_to_json(df_columns: list[str], pretty: bool = False) -> Column:
    """Serialize the named columns of a row as one JSON object."""
    return struct_to_json(F.struct(*[F.col(c) for c in df_columns]), pretty)
