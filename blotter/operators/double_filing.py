"""Events that were filed twice: cases that agree more than chance explains.

Two filings of one event start within an hour of each other at almost the same
place, but texts may differ.  How much an agreement tells is learned without
labelled pairs.  Cases that match in the same way except for lying a whole
number of weeks apart can't be one event; they show how often cases of one
place and time of day agree by chance, and how many such pairs to expect.
What the candidates have beyond that is due to double filing.

Only counts per pattern of agreement reach the driver, at most 3 to the power
of the number of times and traits for each source.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import scalars
from blotter.operators.hotspots import usable_position
from blotter.sources.feeds import FEEDS
from blotter.sources.files import read_back, write_parquet

#: Columns that make up each trait; a trait with no value at all is not compared.
TRAITS = {
    "offence": ["crime_description"],
    "premise": ["location_description"],
    "victim": ["victim_age_raw", "victim_sex_raw", "victim_race"],
    "suspect": ["suspect_age", "suspect_sex_raw", "suspect_race"],
    "weapon": ["weapon_description"],
    "behaviour": ["mocodes"],
    "address": ["address_block"],
}
#: Times that are compared like traits; in pairs that lie weeks apart, they do so too.
TIMES = ["start", "reported"]
#: Candidates share one of these traits.
SHARED = ["offence", "premise"]
SECONDS = 3600
DEGREES = 0.001
#: Slightly more than that, as decimal coordinates are rounded in doubles.
REACH = DEGREES + 1e-9
#: Cases meet in blocks of so many seconds and degrees.
BLOCK_SECONDS = 12 * 3600
BLOCK_DEGREES = 0.01
#: Pairs so many weeks apart show what chance does.
WEEKS = (1, 2)
WEEK = 7 * 86400


def start_second() -> Column:
    """Start of an incident in seconds since 1970; without a readable clock, midnight."""
    with_marker = [spec.source for spec in FEEDS.values() if spec.clock == "datetime"]
    clock = F.when(F.col("source").isin(with_marker), scalars.time_from_datetime(F.col("occurrence_start_date"), meridiem=True)).otherwise(
        F.col("occurred_time"))
    second = scalars.clock_hour(clock) * 3600 + F.substring(clock, 4, 2).try_cast("int") * 60 + F.substring(clock, 7, 2).try_cast("int")
    return F.unix_date("occurred_date").cast("long") * 86400 + F.coalesce(second, F.lit(0))


def case_traits(enriched: DataFrame) -> DataFrame:
    """One row per case, from its earliest report: source, case_id, reported, start, lat, lon, district and hashed traits.

    Cases without a start date are left out.  A case without a usable position
    has its district instead.
    """
    # Short hashes do, as two unequal values of one trait share one once in 4 billion times.
    def trait(columns: list[str]) -> Column:
        values = [F.nullif(F.trim(F.col(c).cast("string")), F.lit("(null)")) for c in columns]
        return F.when(F.coalesce(*values).isNotNull(), F.hash(*values))

    placed = usable_position()
    # Both times are in seconds, so that they can be moved alike.
    reported = (F.unix_date("report_date").cast("long") * 86400).alias("reported")
    case = F.struct(reported, "start", F.when(placed, F.col("latitude")).alias("lat"), F.when(placed, F.col("longitude")).alias("lon"),
                    F.when(~placed, F.xxhash64("area_name", "reporting_district")).alias("district"),
                    F.array(*[trait(columns) for columns in TRAITS.values()]).alias("traits"))
    return enriched.where("case_id IS NOT NULL AND occurred_date IS NOT NULL").withColumn("start", start_second()).groupBy(
        "source", "case_id").agg(F.min(case).alias("case")).select("source", "case_id", "case.*")


def blocks_near(value: Column, reach: float, size: float) -> Column:
    """The blocks that hold anything within reach of a value; one null where there is none."""
    return F.when(value.isNull(), F.array(F.lit(None).cast("long"))).otherwise(
        F.sequence(F.floor((value - reach) / size), F.floor((value + reach) / size)))


def blocks_to_search(cases: DataFrame) -> DataFrame:
    """Each case moved back by 0 or more `weeks`, once for every block (t, y, x) that may hold a case near it."""
    return cases.select("*", F.explode(F.array(*map(F.lit, (0, *WEEKS)))).alias("weeks")).withColumns(
        {time: F.col(time) - F.col("weeks") * WEEK for time in TIMES}).select(
        "*", F.explode(blocks_near(F.col("start"), SECONDS, BLOCK_SECONDS)).alias("t")).select(
        "*", F.explode(blocks_near(F.col("lat"), REACH, BLOCK_DEGREES)).alias("y")).select(
        "*", F.explode(blocks_near(F.col("lon"), REACH, BLOCK_DEGREES)).alias("x"))


def candidate_pairs(cases: DataFrame) -> DataFrame:
    """(source, case_id_a, case_id_b, weeks, pattern) of cases that nearly coincide, or would but for `weeks` weeks.

    The pattern has 1 for an equal time or trait, 0 for a different one and null
    for one that either case lacks.  Each pair comes once.
    """
    names = list(TRAITS)
    block = F.xxhash64("source", "t", "y", "x", "district").alias("block")
    one = cases.withColumns({
        "t": F.floor(F.col("start") / BLOCK_SECONDS), "y": F.floor(F.col("lat") / BLOCK_DEGREES), "x": F.floor(F.col("lon") / BLOCK_DEGREES)})
    a, b = one.select(*cases.columns, block).alias("a"), blocks_to_search(cases).select(*cases.columns, "weeks", block).alias("b")

    def near(name: str, reach: float) -> Column:
        return F.coalesce(F.abs(F.col(f"a.{name}") - F.col(f"b.{name}")) <= reach, F.col(f"a.{name}").isNull() & F.col(f"b.{name}").isNull())

    alike = reduce(lambda one, other: one | other, [
        F.get("a.traits", names.index(name)).eqNullSafe(F.get("b.traits", names.index(name))) for name in SHARED])
    same = (F.col("a.block") == F.col("b.block")) & (F.col("a.source") == F.col("b.source")) & alike & (
        F.col("a.case_id") < F.col("b.case_id")) & near("start", SECONDS) & near("lat", REACH) & near("lon", REACH) & (
        F.col("a.district").eqNullSafe(F.col("b.district")))
    equal = [F.col(f"a.{time}") == F.col(f"b.{time}") for time in TIMES] + [
        F.get("a.traits", k) == F.get("b.traits", k) for k in range(len(names))]
    return a.join(b, same).select("a.source", F.col("a.case_id").alias("case_id_a"), F.col("b.case_id").alias("case_id_b"), "b.weeks",
                                  F.array(*[e.cast("int") for e in equal]).alias("pattern"))


def match_probabilities(patterns: np.ndarray, candidates: np.ndarray, chance: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a candidate pair with each pattern is one event.

    patterns: a row per pattern with 1, 0 or nan per trait; candidates: pairs
    with that pattern; chance: how many are expected by chance.  How chance
    pairs agree is known, and so is about how many there are.  That leaves
    expectation-maximisation to learn how often the filings of one event agree,
    and their share, which is at most what chance leaves.
    """
    known, equal = ~np.isnan(patterns), np.nan_to_num(patterns)

    def agreement(weights: np.ndarray, prior: float, strength: float) -> np.ndarray:
        return (weights @ equal + prior * strength) / (weights @ known + strength)

    def likelihood(rate: np.ndarray) -> np.ndarray:
        return np.where(known, np.where(equal == 1, rate, 1 - rate), 1).prod(axis=1)

    share = most = np.clip(1 - chance.sum() / max(candidates.sum(), 1), 1e-6, 1 - 1e-6)
    unrelated = likelihood(agreement(chance, 0.5, 2))
    rate = np.full(patterns.shape[1], 0.9)
    for _ in range(rounds):
        one_event = share * likelihood(rate)
        probability = one_event / (one_event + (1 - share) * unrelated)
        rate = agreement(probability * candidates, 0.9, 2)
        share = np.clip(probability @ candidates / max(candidates.sum(), 1), 1e-6, most)
    return probability


def same_event_cases(enriched: DataFrame, folder: str) -> DataFrame:
    """(source, case_id_a, case_id_b, probability) of cases that are more likely than not one event.

    Cases and candidate pairs are written below `folder`.
    """
    spark = enriched.sparkSession
    cases = case_traits(enriched)
    cases = read_back(spark, cases, write_parquet(cases, f"{folder}/cases"))
    pairs = candidate_pairs(cases)
    pairs = read_back(spark, pairs, write_parquet(pairs, f"{folder}/pairs"))
    counts = pairs.groupBy("source", "pattern").agg(
        F.count_if(F.col("weeks") == 0).alias("candidates"), (F.count_if(F.col("weeks") > 0) / len(WEEKS)).alias("chance")).toPandas()
    learned = []
    for source, found in counts.groupby("source"):
        patterns = np.array([list(p) for p in found["pattern"]], dtype=float)
        probability = match_probabilities(patterns, found["candidates"].to_numpy(float), found["chance"].to_numpy(float))
        learned += [(source, [None if np.isnan(v) else int(v) for v in p], float(q)) for p, q in zip(patterns, probability) if q > 0.5]
    weights = spark.createDataFrame(learned, "source string, pattern array<int>, probability double")
    return pairs.where("weeks = 0").join(weights, ["source", "pattern"]).select("source", "case_id_a", "case_id_b", "probability")
