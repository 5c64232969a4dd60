"""Column types of text files that come without a declared layout.

Types are found from every value in one pass.  Unlike Spark's own inference,
numbers with a needless leading zero stay text, so codes such as '0942' keep
their zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = r"-?(?:0|[1-9][0-9]*)"
#: Types from the narrowest to the widest with the text of their values; what fits none is a string.
PATTERNS = {
    "boolean": r"^(?i:true|false)\z",
    "bigint": rf"^{WHOLE}\z",
    "double": rf"^{WHOLE}(?:\.[0-9]+)?(?:E-?[0-9]+)?\z",
}


#: The bit of each type that a value can have; numbers count as the narrowest that holds them.
BITS = {"boolean": 1, "bigint": 2, "double": 4, "string": 8}


def type_bit(text: Column) -> Column:
    """The bit in :data:`BITS` of the first type that a text is a value of; null for null."""
    # Plain comparisons spare most texts the patterns: numbers start with a minus or digit, and 'false' has five letters.
    whole = F.when(text.try_cast("bigint").isNotNull(), BITS["bigint"]).otherwise(BITS["double"])
    number = F.when(text.rlike(PATTERNS["bigint"]), whole).when(text.rlike(PATTERNS["double"]), BITS["double"])
    truth = F.when(text.rlike(PATTERNS["boolean"]), BITS["boolean"])
    found = F.when((text >= "-") & (text < ":"), number).when(F.octet_length(text) <= 5, truth)
    return F.when(text.isNotNull(), F.coalesce(found, F.lit(BITS["string"])))


def column_types(text: DataFrame) -> DataFrame:
    """(column, type, n_values) of a table of text columns.

    The type is the first of boolean, bigint and double that fits every value,
    or else string, also where there are no values.  Spaces and empty text are
    values that only fit string.
    """
    def summary(name: str) -> Column:
        value = F.col(f"`{name}`")
        found = F.bit_or(type_bit(value))
        kind = F.when(found == BITS["boolean"], "boolean").when(found == BITS["bigint"], "bigint").when(
            found.isin(BITS["double"], BITS["double"] | BITS["bigint"]), "double").otherwise("string")
        return F.struct(F.lit(name).alias("column"), kind.alias("type"), F.count(value).alias("n_values"))

    return text.agg(F.array(*map(summary, text.columns)).alias("columns")).select(F.inline("columns"))


def with_found_types(text: DataFrame) -> DataFrame:
    """The table with every column cast to the type that :func:`column_types` finds."""
    types = {r["column"]: r["type"] for r in column_types(text).collect()}
    return text.select(*[F.col(f"`{name}`").cast(types[name]).alias(name) for name in text.columns])
