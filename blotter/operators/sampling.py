"""Stratified Bernoulli sampling that a rerun repeats exactly.

``DataFrame.sampleBy`` draws from a per-partition random stream, so the kept
rows change with the partitioning, and it rejects a null stratum.  Here each
row is kept when a seeded 64-bit hash of its key falls below the stratum's
fraction of the hash range: every row is an independent draw with the
stratum's probability, no list of strata is collected, and the same input
keeps the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 32


def _uniform(seed: int, key: list[str]) -> Column:
    """A value in [0, 2^32) per row, determined by the seed and the key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(_RANGE))


def stratified_sample(df: DataFrame, col: str, fraction: float | dict = 0.01, seed: int = 42,
                      key: str | list[str] | None = None, null_fraction: float | None = None
                      ) -> DataFrame:
    """Keeps each row with the probability of its ``col`` stratum.

    ``fraction`` is one probability for every stratum or a dict of stratum ->
    probability (unlisted strata are not sampled); ``null_fraction`` is the
    probability of the null stratum (default: the uniform fraction, else 0).
    ``key`` names the column(s) that identify a row; without it the row's
    values are hashed, so identical rows are kept or dropped together.
    """
    keys = [key] if isinstance(key, str) else (list(key) if key else df.columns)
    draw = _uniform(seed, keys)
    if isinstance(fraction, dict):
        mapping = F.create_map(*[x for s, p in fraction.items() for x in (F.lit(s), F.lit(float(p)))])
        p_null = 0.0 if null_fraction is None else null_fraction
        p = F.when(F.col(col).isNull(), F.lit(p_null)).otherwise(F.coalesce(mapping[F.col(col)], F.lit(0.0)))
    else:
        p_null = fraction if null_fraction is None else null_fraction
        p = F.when(F.col(col).isNull(), F.lit(float(p_null))).otherwise(F.lit(float(fraction)))
    return df.where(draw < p * F.lit(float(_RANGE)))
