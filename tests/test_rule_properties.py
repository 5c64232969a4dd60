"""Rule compilers against a plain first-match loop, on generated text.

The texts mix rule keywords, lower-case and padded variants, and noise, so
several rules often match at once; the first matching rule must win.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import rules

KEYWORDS = sorted({k for _, ks in rules.CRIME_CATEGORY_RULES + rules.WEAPON_CATEGORY_RULES for k in ks})
VALUES = sorted({v for rule in rules.LOCATION_CATEGORY_RULES for v in rule[1]})
FRAGMENT = st.one_of(st.sampled_from(KEYWORDS), st.sampled_from(KEYWORDS).map(str.lower),
                     st.sampled_from([" ", "-", "/", "X", "MTA", "(null)"]), st.text("ABC xyz", max_size=3))
TEXT = st.one_of(st.none(), st.lists(FRAGMENT, max_size=4).map("".join),
                 st.sampled_from(VALUES), st.sampled_from(VALUES).map(lambda v: v + " "))


def first_keyword_match(text, rule_list, default):
    if text is None:
        return default
    for label, keywords in rule_list:
        if any(k in text for k in keywords):
            return label
    return default


def first_value_match(text, rule_list, default):
    if text is None:
        return default
    for label, values, prefixes in rule_list:
        if text in values or any(text.startswith(p) for p in prefixes):
            return label
    return default


def labels(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("t"))).collect()]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=1, max_size=60))
def test_keyword_and_value_rules_match_first_rule(spark, texts):
    weapon_rules = [(rules.WEAPON_BODY_FORCE_LABELS["three_city"] if label == rules.BODY_FORCE else label, ks)
                    for label, ks in rules.WEAPON_CATEGORY_RULES]
    assert labels(spark, texts, rules.crime_category) == [
        first_keyword_match(t, rules.CRIME_CATEGORY_RULES, rules.CRIME_CATEGORY_DEFAULT) for t in texts]
    assert labels(spark, texts, rules.weapon_category) == [
        first_keyword_match(t, weapon_rules, rules.WEAPON_CATEGORY_DEFAULT) for t in texts]
    assert labels(spark, texts, rules.location_category) == [
        first_value_match(t, rules.LOCATION_CATEGORY_RULES, rules.LOCATION_CATEGORY_DEFAULT) for t in texts]
