"""Strict JSON field access over Spark's VARIANT type.

``from_json`` is lenient (it coerces numbers to strings, rounds fractions into
integer columns, ignores trailing text and keeps the last of repeated keys).
The event format is strict, so a payload is parsed once into a VARIANT and
every field is checked for presence, null and exact JSON type before its value
is taken.  All checks are built-in expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_WIDE_INTEGER_TYPES = ["DECIMAL(19,0)", "DECIMAL(20,0)"]
U32_MAX = 4294967295
U64_MAX = 18446744073709551615
_I64_MAX = 9223372036854775807


def parse_document(text: Column) -> Column:
    """Parse ``text`` as the first element of a JSON array (VARIANT), or null.

    The array's second element is the text's own checksum.  The parser stops at
    the first closing bracket, so the checksum is in its place only if the text
    is one JSON value with nothing after it; repeated keys make the parser
    return null.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]')))


def member(doc: Column, path: str) -> Column:
    """The VARIANT at ``path`` of a parsed document, null when missing."""
    return F.try_variant_get(doc, path, "variant")


def is_single_object(doc: Column, text: Column) -> Column:
    """True when ``text`` parsed (as ``doc``) into exactly one JSON object.

    With its checksum as second and last element, the text is one JSON value; it
    is an object exactly when its first non-blank character is an opening brace.
    """
    first_char = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    complete = (F.try_variant_get(doc, "$[1]", "string") == F.sha2(text, 256)) & member(doc, "$[2]").isNull()
    return F.coalesce(complete & (first_char == "{"), F.lit(False))


def json_type(raw: Column) -> Column:
    """JSON type name of a VARIANT (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID...)."""
    return F.schema_of_variant(raw)


class Field:
    """One JSON member, given as its VARIANT column and its type-name column."""

    def __init__(self, name: str, raw: Column, kind: Column):
        self.name = name
        self.raw = raw
        self.kind = kind

    @property
    def missing(self) -> Column:
        return self.raw.isNull()

    @property
    def is_null(self) -> Column:
        return F.coalesce(self.kind == "VOID", F.lit(False))

    @property
    def absent(self) -> Column:
        """Missing or explicitly null."""
        return self.missing | self.is_null

    def is_type(self, *names: str) -> Column:
        return F.coalesce(self.kind.isin(*names), F.lit(False))

    @property
    def is_object(self) -> Column:
        return F.coalesce(self.kind.startswith("OBJECT"), F.lit(False))

    @property
    def string(self) -> Column:
        """The value when it is a JSON string, else null."""
        return F.when(self.is_type("STRING"), F.try_variant_get(self.raw, "$", "string"))

    def unsigned(self, maximum: int, text: Column | None = None) -> Column:
        """Integer value in 0..maximum when the member is a JSON integer, else null.

        A fraction (``2.5``, ``2.0``), an exponent (``1e3``), a quoted number,
        a boolean or a negative number gives null.  The parser drops the zero
        fraction of numbers beyond 64 signed bits, so these are also looked up as
        written in the payload's ``text``.
        """
        if maximum > _I64_MAX:
            value = F.try_variant_get(self.raw, "$", "decimal(20,0)")
            plain = self.is_type(*_INTEGER_TYPES) | (
                self.is_type(*_WIDE_INTEGER_TYPES) & (value > F.lit(_I64_MAX))
                & text.rlike(rf'"{self.name}"\s*:\s*[0-9]{{19,20}}\s*[,}}]'))
            upper = F.lit(str(maximum)).cast("decimal(20,0)")
        else:
            value = F.try_variant_get(self.raw, "$", "bigint")
            plain = self.is_type(*_INTEGER_TYPES)
            upper = F.lit(maximum)
        return F.when(plain & (value >= 0) & (value <= upper), value)
