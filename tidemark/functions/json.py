"""JSON reading: strict parsing, the quote repair for queue bodies, and printed Python literals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used.

    Spark writes a column out again wherever an expression names it, which multiplies long ones; a lambda's argument is a variable.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into ``schema``; NULL unless the text is exactly one readable object.

    Spark's parser stops at the end of the first value and ignores what follows. The text is read as the only element of an
    array, which fails on anything after the object but a closing bracket. Where there may be one, the text is read
    again as the first field of an object that ends with a field of its own: no text but a single value passes both.
    """

    def read(t: Column) -> Column:
        found = F.from_json(F.concat(F.lit("["), t, F.lit("]")), T.ArrayType(schema), STRICT)
        ended = F.from_json(F.concat(F.lit('{"value":'), t, F.lit(',"ended":true}')), "ended boolean", STRICT)["ended"]
        return let(found, lambda f: F.when((F.size(f) == 1) & (~t.rlike(r"\}\s*+\]") | ended), F.get(f, F.lit(0))))

    return let(text, read)


def is_readable(parsed: Column) -> Column:
    """True when ``parse_object`` read the text."""
    return parsed.isNotNull()


def repair_quotes(text: Column) -> Column:
    """The known quoting faults of queue bodies: single quotes for double, and ``""""`` for ``""``."""
    return F.replace(F.replace(text, F.lit("'"), F.lit('"')), F.lit('""""'), F.lit('""'))


def change_top_level(text: Column, key: str, old: str, new: str) -> Column:
    """The text of a JSON object in which ``key`` has the value ``new`` wherever it had ``old`` at the top level.

    Everything else stays as it was written: repeated keys, long numbers, white space, and the same key further down. The text must
    be valid JSON; keys and values are plain words, and spellings with escapes are not found.
    """
    pattern = rf'(?<!\\)"{key}"\s*+:\s*+"{old}"'
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def onward(so_far: Column, part: Column) -> Column:
        outside_strings = F.regexp_replace(F.regexp_replace(part["before"], r"(?s)\\.", ""), '"[^"]*+"', "")
        depth = so_far["depth"] + F.regexp_count(outside_strings, F.lit(r"[{\[]")) - F.regexp_count(outside_strings, F.lit(r"[}\]]"))
        found = F.coalesce(part["found"], F.lit(""))
        written = F.when(depth == 1, F.replace(found, F.lit(f'"{old}"'), F.lit(f'"{new}"'))).otherwise(found)
        return F.struct(depth.alias("depth"), F.concat(so_far["text"], part["before"], written).alias("text"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), onward, lambda end: end["text"])


# Python's literal constants and their JSON spellings.
PYTHON_CONSTANTS = {"None": "null", "True": "true", "False": "false"}
# Stand-ins for an escaped backslash and escaped quotes. Printed text never holds control characters as they are.
_BACKSLASH, _APOSTROPHE, _QUOTE = "\x01", "\x02", "\x03"
# A string in either kind of quotes, the text between strings, or a quote without a partner.
_PYTHON_TOKEN = r"""'[^']*+'|"[^"]*+"|[^'"]++|['"]"""


def _decode_wide_escapes(text: Column) -> Column:
    """Characters beyond 16 bits, which Python prints as ``\\U0001f600``, as themselves."""
    wide = r"\\U00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{4}"

    def decode(t: Column) -> Column:
        pieces = F.regexp_extract_all(t, F.lit(wide + r"|[^\\]++|\\"), F.lit(0))
        decoded = F.transform(pieces, lambda p: F.when(p.rlike(f"^{wide}$"), F.decode(F.unhex(F.substring(p, 3, 8)), "UTF-32")).otherwise(p))
        return F.when(F.contains(t, F.lit("\\U")), F.array_join(decoded, "")).otherwise(t)

    return let(text, decode)


def python_literal_as_json(text: Column) -> Column:
    """Rewrite a printed Python literal as JSON text, in one pass over its strings and the text between them.

    Strings get double quotes and JSON escapes; the constants ``None``, ``True`` and ``False`` outside strings become ``null``,
    ``true`` and ``false``. Octal and named escapes, which Python never prints, stay and make the text unreadable.
    """
    for escape, stand_in in (("\\\\", _BACKSLASH), ("\\'", _APOSTROPHE), ('\\"', _QUOTE), ("\\a", r"\u0007"), ("\\v", r"\u000b"), ("\\\n", "")):
        text = F.replace(text, F.lit(escape), F.lit(stand_in))
    text = F.regexp_replace(text, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    text = _decode_wide_escapes(F.regexp_replace(text, r"\\U0000([0-9a-fA-F]{4})", r"\\u$1"))
    text = F.regexp_replace(text, r"\\(?![bfnrtuUxN0-7])", _BACKSLASH)

    def as_json(token: Column) -> Column:
        bare = token
        for word, spelling in PYTHON_CONSTANTS.items():
            bare = F.regexp_replace(bare, rf"\b{word}\b", spelling)
        inner = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit('"'), F.lit('\\"'))
        is_string = F.substring(token, 1, 1).isin("'", '"') & (F.length(token) > 1)
        return F.when(is_string, F.concat(F.lit('"'), inner, F.lit('"'))).otherwise(bare)

    text = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_PYTHON_TOKEN), F.lit(0)), as_json), "")
    for stand_in, written in ((_BACKSLASH, "\\\\"), (_APOSTROPHE, "'"), (_QUOTE, '\\"')):
        text = F.replace(text, F.lit(stand_in), F.lit(written))
    return text


def from_first_brace(text: Column) -> Column:
    """The text from the first ``{`` to the end; NULL without one."""
    pos = F.instr(text, "{")
    return F.when(pos > 0, text.substr(pos, F.length(text)))
