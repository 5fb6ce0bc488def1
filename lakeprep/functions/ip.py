"""IPv4 address columns: validation, integer form and coarse bucket keys."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# One octet: 0 to 255 written with one to three ASCII digits (leading zeros allowed).
OCTET_PATTERN = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# A dotted IPv4 address: four octets, nothing before or after.
IPV4_PATTERN = rf"^{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}\z"

# Width of the buckets used to turn a range lookup into an equi-join.
DEFAULT_BUCKET_WIDTH = 65536


def ipv4_to_int(address: Column | str) -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d (BIGINT); NULL unless a valid IPv4.

    The pattern validates every octet, so the value is folded from one split
    without further checks (an expression Spark evaluates once per row).
    """
    address = F.col(address) if isinstance(address, str) else address
    value = F.aggregate(F.split(address, r"\."), F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet.cast("bigint"))
    return F.when(address.rlike(IPV4_PATTERN), value)


def ip_bucket(value: Column | str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """The value rounded down to a multiple of ``width`` (floor, also for negatives)."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(width).cast("bigint"))


def parse_ip(address: Column | str) -> Column:
    """struct<host, family, ipv4>: the validated address, 4, and its integer; NULLs if invalid."""
    address = F.col(address) if isinstance(address, str) else address
    value = ipv4_to_int(address)
    return F.struct(
        F.when(value.isNotNull(), address).alias("host"),
        F.when(value.isNotNull(), F.lit(4)).alias("family"),
        value.alias("ipv4"),
    )


def register_sql_functions(spark: SparkSession, width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Expose ``ip_to_int(text)`` and ``ip_join_key(text)`` to Spark SQL as SQL functions.

    They are SQL expressions, so the analyzer inlines them and plans stay JVM-only.
    """
    pattern = IPV4_PATTERN.replace("\\", "\\\\")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION ip_to_int(ip STRING) RETURNS BIGINT RETURN "
        f"CASE WHEN ip RLIKE '{pattern}' "
        "THEN aggregate(split(ip, '\\\\.'), CAST(0 AS BIGINT), (acc, x) -> acc * 256 + CAST(x AS BIGINT)) END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION ip_join_key(ip STRING) RETURNS BIGINT "
        f"RETURN ip_to_int(ip) - pmod(ip_to_int(ip), CAST({int(width)} AS BIGINT))"
    )


def address_blocks(lo: Column, hi: Column) -> Column:
    """The fewest blocks ``a.b.c.d/n`` that cover exactly the integers from ``lo`` to ``hi``, as an array in order.

    The highest bit in which ``lo`` and ``hi + 1`` differ gives the multiple of the largest power of two between them.
    Blocks grow from ``lo`` up to that point, one for each bit of the way there, and shrink after it.
    """
    one = F.lit(1).cast("bigint")

    def power(k: Column) -> Column:
        return F.call_function("shiftleft", one, k)

    def parts(start: Column, end: Column) -> Column:
        bits = F.sequence(F.lit(0), F.length(F.bin(start.bitwiseXOR(end))).cast("int") - 1)
        middle = end - F.pmod(end, power(F.get(F.reverse(bits), 0)))
        rising = F.filter(bits, lambda k: (middle - start).bitwiseAND(power(k)) != 0)
        falling = F.filter(F.reverse(bits), lambda k: (end - middle).bitwiseAND(power(k)) != 0)
        return F.concat(
            F.transform(rising, lambda k: F.struct((start + F.pmod(middle - start, power(k))).alias("first"), k.alias("bits"))),
            F.transform(falling, lambda k: F.struct((end - F.pmod(end, power(k)) - power(k)).alias("first"), k.alias("bits"))),
        )

    def text(block: Column) -> Column:
        octets = [F.pmod(F.call_function("shiftright", block["first"], F.lit(shift)), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]
        return F.concat(F.concat_ws(".", *octets), F.lit("/"), (32 - block["bits"]).cast("string"))

    return F.transform(parts(lo, hi + 1), text)
