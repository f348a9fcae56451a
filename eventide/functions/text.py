"""String column expressions, all evaluated JVM-side.

Token splitting follows the Java ``String.split`` convention that text
pipelines written for the JVM rely on: inner empty tokens are kept, trailing
empty tokens are dropped, and an empty input yields a single empty token.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# One white-space character per separator: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

_TWO_32 = 1 << 32


def split_tokens(s: Column, pattern: str) -> Column:
    """Split ``s`` on the regex ``pattern`` with Java split semantics.

    ``'a##b##'`` on ``'#'`` gives ``['a', '', 'b']``; ``'#'`` gives ``[]``;
    ``''`` gives ``['']``.
    """
    stripped = F.regexp_replace(s, f"(?:{pattern})+\\z", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def java_string_hash(s: Column, factor: int = 1) -> Column:
    """JVM ``String.hashCode`` of ``s`` times ``factor``, wrapped to signed 32 bits.

    Folds ``h = 31*h + unit`` over the UTF-16 code units in ``long``
    arithmetic modulo 2^32, so the result never overflows under ANSI mode.
    """
    hexed = F.hex(F.encode(s, "UTF-16BE"))
    units = F.sequence(F.lit(0), F.floor(F.length(hexed) / 4).cast("int") - 1)
    folded = F.aggregate(
        F.when(F.length(hexed) > 0, units).otherwise(F.array().cast("array<int>")),
        F.lit(0).cast("long"),
        lambda h, i: F.pmod(h * 31 + F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10)
                            .cast("long"), F.lit(_TWO_32)))
    scaled = F.pmod(folded.cast("decimal(38,0)") * F.lit(factor % _TWO_32)
                    + F.lit(1 << 31), F.lit(_TWO_32)) - F.lit(1 << 31)
    return scaled.cast("int")


def register_string_hash(spark: SparkSession, name: str = "string_hash",
                         factor: int = 10) -> str:
    """Register ``name(s)`` for SQL: the JVM string hash of ``s`` times ``factor``.

    The body is a SQL expression, so calls stay inside whole-stage codegen
    instead of crossing to Python.
    """
    units = "hex(encode(s, 'UTF-16BE'))"
    folded = (f"aggregate(IF(length({units}) > 0, "
              f"sequence(0, CAST(length({units}) / 4 AS INT) - 1), "
              f"CAST(array() AS ARRAY<INT>)), CAST(0 AS BIGINT), "
              f"(acc, i) -> pmod(acc * 31 + CAST(conv(substring({units}, i * 4 + 1, 4), "
              f"16, 10) AS BIGINT), 4294967296))")
    scaled = (f"pmod(CAST({folded} AS DECIMAL(38,0)) * {factor % _TWO_32} "
              f"+ 2147483648, 4294967296) - 2147483648")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN CAST({scaled} AS INT)")
    return name


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, always with a fraction digit.

    ``52.0``, ``75.34``, ``-273.0``; scientific notation is expanded to plain
    decimal, and null stays null.  Java can print a digit too many, for very
    large and small numbers mostly, so these are tried with fewer digits.
    """
    plain = x.cast("string")
    fewer = F.array(*(F.regexp_replace(F.regexp_replace(F.format_string(f"%.{n}e", x), "e\\+?", "E"),
                                       "^(-?[0-9])E", "$1.0E") for n in range(16)))
    shortest = F.get(F.filter(fewer, lambda t: t.cast("double") == x), F.lit(0))
    long = plain.contains("E") | (F.length(F.regexp_replace(plain, "[^0-9]", "")) > 16)
    text = F.when(long & ~plain.isin("NaN", "Infinity", "-Infinity"), F.coalesce(shortest, plain)).otherwise(plain)
    part = lambda i: F.regexp_extract(text, "^(-?)([0-9])\\.([0-9]+)E(-?[0-9]+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    power = part(4).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(F.instr(text, "E") > 0, F.concat(
        part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)
