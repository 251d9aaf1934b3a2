"""A table function splitting a string into parts, callable laterally from SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPLIT_PARTS_FUNCTION = "split_parts"


def register_split_parts(spark: SparkSession, name: str = SPLIT_PARTS_FUNCTION) -> str:
    """Register ``name(s STRING, sep STRING) RETURNS TABLE (pos INT, word STRING, len INT)``.

    Splits at every ``sep``; trailing empty parts are dropped, leading and inner ones
    kept; an empty string gives one empty part; a null string, or one made only of
    separators, gives no row. ``len`` counts UTF-16 code units. The function is plain
    SQL, so a lateral call compiles to a native generator.
    """
    stripped = "regexp_replace(s, concat('(?:\\\\Q', sep, '\\\\E)+\\\\z'), '')"
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING)
RETURNS TABLE (pos INT, word STRING, len INT)
RETURN SELECT CAST(pos AS INT) AS pos, word,
              CAST(octet_length(encode(word, 'UTF-16BE')) DIV 2 AS INT) AS len
FROM (SELECT posexplode(CASE WHEN s = '' THEN array('')
                             WHEN {stripped} = '' THEN CAST(array() AS ARRAY<STRING>)
                             ELSE split({stripped}, concat('\\\\Q', sep, '\\\\E'), -1) END) AS (pos, word))
""")
    return name
