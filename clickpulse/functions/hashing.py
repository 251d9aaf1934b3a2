"""The classic 32-bit string hash (h = 31 * h + unit over UTF-16 code units), as a
native expression and as a SQL function registered by name."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

STRING_HASH_FUNCTION = "string_hash"

# SQL body: hex of the UTF-16BE bytes gives 4 hex digits per code unit; fold them
# modulo 2^32, then shift the result into the range of a signed 32-bit integer.
STRING_HASH_BODY = """
CAST(aggregate(
  transform(regexp_extract_all(hex(encode(s, 'UTF-16BE')), '(.{4})', 1), u -> CAST(conv(u, 16, 10) AS BIGINT)),
  0L, (h, u) -> pmod(h * 31 + u, 4294967296L), h -> pmod(h + 2147483648L, 4294967296L) - 2147483648L) AS INT)
"""


def string_hash(col: Column | str) -> Column:
    """Signed 32-bit hash over UTF-16 code units; "" gives 0, null gives null."""
    c = F.col(col) if isinstance(col, str) else col
    units = F.transform(F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(.{4})"), 1),
                        lambda u: F.conv(u, 16, 10).cast("long"))
    signed = F.aggregate(units, F.lit(0).cast("long"), lambda h, u: F.pmod(h * 31 + u, F.lit(1 << 32)),
                         lambda h: F.pmod(h + (1 << 31), F.lit(1 << 32)) - (1 << 31))
    return signed.cast("int")


def register_string_hash(spark: SparkSession, name: str = STRING_HASH_FUNCTION) -> str:
    """Register ``name(s STRING) -> INT`` as a temporary SQL function (evaluated natively)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {STRING_HASH_BODY}")
    return name
