"""UUID text handling as Column expressions.

Accepted spellings of a UUID: 32 plain hex digits, the hyphenated 8-4-4-4-12
form, the hyphenated form in braces, or the hyphenated form after the URN prefix
``urn:uuid:``; hex digits in any case.  Everything is stored in the canonical
lower-case hyphenated form.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NIL_UUID = "00000000-0000-0000-0000-000000000000"

_HEX = "[0-9a-fA-F]"
_HYPHENATED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
UUID_PATTERN = (
    rf"\A(?:{_HEX}{{32}}|{_HYPHENATED}|\{{{_HYPHENATED}\}}|urn:uuid:{_HYPHENATED})\z"
)


def canonical_uuid(text: Column) -> Column:
    """Canonical lower-case hyphenated UUID, or null when ``text`` is not a UUID.

    One regular expression validates the spelling; the canonical form is then
    cut out at fixed positions (the four spellings differ in length).
    """
    n = F.length(text)
    hyphenated = (F.when(n == 38, F.substring(text, 2, 36))
                  .when(n == 45, F.substring(text, 10, 36))
                  .otherwise(text))
    from_plain = F.concat_ws(
        "-",
        F.substring(text, 1, 8),
        F.substring(text, 9, 4),
        F.substring(text, 13, 4),
        F.substring(text, 17, 4),
        F.substring(text, 21, 12),
    )
    canonical = F.lower(F.when(n == 32, from_plain).otherwise(hyphenated))
    return F.when(text.rlike(UUID_PATTERN), canonical)


def uuid_from_key(*parts: Column) -> Column:
    """A deterministic UUID named by ``parts`` (SHA-256 based, RFC 9562 version 8).

    Used where an id must be generated but has to come out the same when the
    same input is processed again (a replayed micro-batch, a re-run backfill).
    """
    digest = F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256)
    nibble = F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (nibble % 4) + 1)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("8"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
