"""Repair of case-type labels that carry their UTF-8 bytes as literal escapes.

Feeds sometimes deliver a label such as ``Apela\\xc3\\xa7\\xc3\\xa3o`` where each
non-ASCII character appears as backslash-x-hex escapes of its UTF-8 bytes.
The repair is a pure Spark expression, so it runs inside whole-stage code
generation with no Python round trip:

1. split the label into tokens that are either one escape (a backslash, the
   letter x and two hex digits, either case) or one character;
2. map each escape to its two hex digits and each character to the hex of its
   own UTF-8 bytes, and join them into one hex string;
3. turn the hex into bytes and, if they form valid UTF-8, decode them;
   otherwise keep the raw label.

Labels without a backslash skip the work entirely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One escape of a byte, or any single character (DOTALL so newlines count too).
TOKEN_PATTERN = r"(?s)(\\x[0-9A-Fa-f]{2}|.)"
ESCAPE_PATTERN = r"^\\x[0-9A-Fa-f]{2}$"


def repair_label(label: Column | str) -> Column:
    """Decode literal ``\\xNN`` byte escapes of ``label`` into UTF-8 text.

    A label whose bytes are not valid UTF-8 after decoding is returned as is,
    as is a label without escapes. NULL stays NULL.
    """
    raw = F.col(label) if isinstance(label, str) else label
    tokens = F.regexp_extract_all(raw, F.lit(TOKEN_PATTERN), 1)
    hex_digits = F.array_join(
        F.transform(
            tokens,
            lambda tok: F.when(tok.rlike(ESCAPE_PATTERN), F.upper(F.substring(tok, 3, 2)))
            .otherwise(F.hex(F.encode(tok, "UTF-8"))),
        ),
        "",
    )
    decoded_bytes = F.unhex(hex_digits)
    decoded = F.when(F.is_valid_utf8(decoded_bytes), F.decode(decoded_bytes, "UTF-8")).otherwise(raw)
    return F.when(raw.contains("\\x"), decoded).otherwise(raw)
