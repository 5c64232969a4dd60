"""Finding licence texts by their canonical digest.

A text is brought to a canonical form: lower case, no copyright lines, no
punctuation, single spaces, one spelling of words that licences write in two
ways.  The digest of the whole form is then joined with the digests of known
licences.  Entire documents and entire lines are looked up, so both a licence
file and a one-line notice inside a longer text are found.

Null texts, and texts or lines that canonicalise to nothing, match nothing.
Repeated rows each give their own matches.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.license_texts import LICENSES, TITLES, long_licenses
from blotter.sources.files import read_table

#: Spellings that count as equal in licence texts.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "licence": "license",
    "licenced": "licensed",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}


def folded(text: Column) -> Column:
    """Lower-case words between single spaces, without copyright lines; line feeds stay."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}©\n]*+(?:copyright\s*(?:©|\(c\)|\d)|©|\(c\)\s|all rights reserved\W*$).*$", " ")
    text = F.regexp_replace(F.replace(text, F.lit("\n"), F.lit(" \n ")), r"[^\p{L}\p{N}\n]+", " ")
    return F.concat(F.lit(" "), text, F.lit(" "))


def in_one_line(text: Column) -> Column:
    """Folded text with its line feeds taken out."""
    return F.replace(text, F.lit(" \n"), F.lit(""))


def digests(parts: DataFrame) -> DataFrame:
    """Adds `digest` of the column `part`, folded text in one line, in its usual spelling; empty parts go."""
    part = F.concat(F.lit(" "), F.trim("part"), F.lit(" "))
    for other, usual in SPELLINGS.items():
        part = F.replace(part, F.lit(f" {other} "), F.lit(f" {usual} "))
    return parts.where("trim(part) != ''").withColumn("digest", F.sha2(part, 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digest and identifier of each known licence text and notice."""
    titled = [(name, f"{title}\n{text}") for name, text in LICENSES if "\n" in text for title in TITLES.get(name, [])]
    texts = spark.createDataFrame([*LICENSES, *titled, *long_licenses()], "license string, part string")
    return digests(texts.withColumn("part", in_one_line(folded(F.col("part"))))).groupBy("digest").agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per match: doc_id, line (null: the whole document, else from 1), license and digest.

    `known` has one row per digest; Spark broadcasts it while it is small.
    """
    lines = F.transform(F.split("text", "\n"), lambda part, i: F.struct((i + 1).alias("line"), part.alias("part")))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), in_one_line(F.col("text")).alias("part")))
    # A document of one line is looked up once, as a whole.
    parts = docs.where("text IS NOT NULL").select("doc_id", folded(F.col("text")).alias("text")).select("doc_id", F.inline(
        F.when(F.contains("text", F.lit("\n")), F.concat(whole, lines)).otherwise(whole)))
    return digests(parts).drop("part").join(known, "digest").select("doc_id", "line", "license", "digest")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every known licence text or notice in the documents."""
    return find_licenses(read_table(spark, sf_dir, "documents"), known_licenses(spark))
