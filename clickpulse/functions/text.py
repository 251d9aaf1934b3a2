"""String helpers with the semantics click logs and word counts need.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space and control characters, code points U+0000 to U+0020: what a
# classic string trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def trim_ws(col: Column | str) -> Column:
    """Trim white space and control characters (up to U+0020) from both ends.

    Most values need no trimming, so the set-based trim only runs when the first or
    last character is one of those characters (about three times cheaper per row).
    """
    c = F.col(col) if isinstance(col, str) else col
    edge = (F.substring(c, 1, 1) <= F.lit(" ")) | (F.substring(c, -1, 1) <= F.lit(" "))
    return F.when(edge, F.btrim(c, F.lit(CONTROL_AND_SPACE))).otherwise(c)


def split_drop_trailing(col: Column | str, sep: str) -> Column:
    """Split at every ``sep`` character, dropping trailing empty tokens.

    Leading and inner empty tokens are kept. An empty string gives one empty token; a
    string made only of separators gives no token. A null string gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    escaped = re.escape(sep)
    stripped = F.regexp_replace(c, rf"(?:{escaped})+\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when((c != "") & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, escaped, -1))
    )
