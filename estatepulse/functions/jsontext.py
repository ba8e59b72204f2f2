"""JSON text built with column expressions, byte-for-byte like Python's ``json.dumps``.

Audit keys hash the JSON text of ``[bucket, key, version]`` as Python writes it by
default: ``", "`` between items, quotes and backslashes escaped, short escapes
for common control characters and every non-ASCII UTF-16 unit as a lower-case
``\\uXXXX`` escape. ``to_json`` differs (no space, raw non-ASCII), so the text is
assembled from the string's UTF-16 code units instead, all on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes json.dumps uses for these code units (hex code unit -> escape text).
SHORT_ESCAPES = {
    "0022": '\\"',
    "005C": "\\\\",
    "0008": "\\b",
    "000C": "\\f",
    "000A": "\\n",
    "000D": "\\r",
    "0009": "\\t",
}


def _escape_unit(unit: Column) -> Column:
    """Escape text for one UTF-16 code unit given as four upper-case hex digits."""
    code = F.conv(unit, 16, 10).cast("int")
    expr = F.when(F.lit(False), F.lit(""))
    for hex_unit, text in SHORT_ESCAPES.items():
        expr = expr.when(unit == hex_unit, F.lit(text))
    return (
        expr.when(code < 0x20, F.concat(F.lit("\\u"), F.lower(unit)))
        .when(code < 0x7F, F.chr(code))
        .otherwise(F.concat(F.lit("\\u"), F.lower(unit)))
    )


# Text that needs no escaping: printable ASCII except the quote and the backslash.
PLAIN_TEXT = r"^[\x20\x21\x23-\x5B\x5D-\x7E]*$"


def json_string(c: Column) -> Column:
    """The JSON literal of a string column (``null`` for NULL).

    Plain ASCII text is only quoted; other text goes through the per-unit escaping.
    """
    hexed = F.hex(F.encode(c, "UTF-16BE"))
    units = F.transform(
        F.sequence(F.lit(0), (F.length(hexed) / 4 - 1).cast("int")),
        lambda i: _escape_unit(F.substring(hexed, i * 4 + 1, 4)),
    )
    body = F.when(c.rlike(PLAIN_TEXT), c).otherwise(F.array_join(units, ""))
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def json_array(*cols: Column) -> Column:
    """``json.dumps([...])`` of string columns."""
    parts = [json_string(c) for c in cols]
    joined = parts[0]
    for part in parts[1:]:
        joined = F.concat(joined, F.lit(", "), part)
    return F.concat(F.lit("["), joined, F.lit("]"))
