"""Hand-derived cases for the parsers and classifiers, on rows built here.

Expected values are worked out from the rule definitions, not from the code,
so a mistake in a rule list shows up here even where the reference SQL was
written from the same list.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import rules, scalars


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    """Every parser must give the same answer with ANSI mode on and off."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_int_truncating(spark, ansi):
    values = ["25", "25.7", "-3", "x", None, "N/A", "120", "0", " 7 ", "-1.9"]
    assert apply(spark, scalars.to_int_truncating, values) == [25, 25, -3, None, None, None, 120, 0, 7, -1]


def test_double(spark, ansi):
    assert apply(spark, scalars.to_double, ["34.05", "0", "abc", None, "NaN", "-118.2"]) == [
        34.05, 0.0, None, None, None, -118.2]


def test_hhmm_clock(spark, ansi):
    # A missing clock gives '00', the value curated tables have always carried.
    values = ["5", "930", "2400", "12345", None, "0", "1200"]
    assert apply(spark, scalars.hhmm_to_clock, values) == [
        "00:05:00", "09:30:00", "24:00:00", "12:34:00", "00", "00:00:00", "12:00:00"]


def test_second_token_drops_meridiem(spark, ansi):
    values = ["01/02/2020 03:15:00 PM", "01/02/2020 15:15:00", "01/02/2020", None]
    assert apply(spark, scalars.second_token, values) == ["03:15:00", "15:15:00", None, None]


def test_leading_date(spark, ansi):
    values = ["02/29/2020 12:00:00 AM", "02/30/2015", "1/7/2016", "(null)", "13/45/2019", None,
              "12/31/2024", "02/03/20155"]
    assert apply(spark, scalars.report_date, values) == [
        dt.date(2020, 2, 29), None, None, None, None, None, dt.date(2024, 12, 31), None]


def test_clock_hour(spark, ansi):
    values = ["00:00:00", "23:59:59", "24:00:00", "12:60:00", "00", None, "7:05:00", "05:00:00"]
    assert apply(spark, scalars.clock_hour, values) == [0, 23, None, None, None, None, None, 5]


def test_timestamp_parts(spark, ansi):
    values = ["07/19/2022 10:45:00 PM", "01/11/2016 12:10:00 AM", "01/11/2016 12:10:00 PM",
              "2014-05-07 01:03:00", "not recorded", None, "02/30/2016 01:00:00 AM", "2014-05-07"]
    df = one_column(spark, values)
    date, hour = scalars.parse_timestamp_parts(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(scalars.day_name(date), hour).collect()]
    assert got == [("Tuesday", 22), ("Monday", 0), ("Monday", 12), ("Wednesday", 1),
                   (None, None), (None, None), (None, None), (None, None)]


def test_flag(spark):
    got = apply(spark, lambda c: scalars.derive_flag(c, "AR"), ["AR", None, "ar", "AO"])
    assert got == ["true", "false", "false", "false"]


def test_crime_category(spark):
    values = ["SEXUAL ASSAULT", "THEFT FROM VEHICLE", "VEHICLE - STOLEN", "theft", "NARCOTICS", None,
              "CHILD ABUSE", "DOMESTIC VIOLENCE", "PIMPING", "CREDIT CARDS", "DISORDERLY CONDUCT"]
    assert apply(spark, rules.crime_category, values) == [
        "Assault & Battery", "Theft & Burglary", "Traffic & Vehicle Offenses", "Other / Miscellaneous",
        "Other / Miscellaneous", "Other / Miscellaneous", "Child-Related Crimes",
        "Domestic & Intimate Partner Violence", "Sex Work / Human Trafficking", "Fraud & Forgery",
        "Public Disturbance & Nuisance"]


def test_weapon_category_profiles(spark):
    values = ["STARTER PISTOL", "TOY GUN", "PIPE BOMB", "BOMB THREAT", "TOY", None, "",
              "STRONG-ARM (HANDS, FIST, FEET OR BODILY FORCE)", "VERBAL THREAT", "KITCHEN KNIFE"]
    three = apply(spark, lambda c: rules.weapon_category(c, "three_city"), values)
    two = apply(spark, lambda c: rules.weapon_category(c, "two_city"), values)
    assert three == ["Firearm", "Firearm", "Blunt Object", "Chemical/Explosive", "Simulated Weapon",
                     "Other/Unknown", "Other/Unknown", "Biological/Animal/Body Force", "Verbal/Threat",
                     "Knife/Sharp Object"]
    assert two[7] == "Physical Assault/Animal/Body Force"
    assert [a for i, a in enumerate(two) if i != 7] == [a for i, a in enumerate(three) if i != 7]


def test_location_category(spark):
    values = ["MTA BUS", "PARKING LOT", "HOUSE", "COURTHOUSE", "WAREHOUSE", None, "STREET ", "STREET", "mta bus"]
    assert apply(spark, rules.location_category, values) == [
        "Transit", "Transit", "Residential", "Government", "Other", "Other", "Other", "Outdoor", "Other"]


def test_victim_race_group(spark):
    values = ["A", "BLACK HISPANIC", "K", "HISPANIC", "-", None, "(null)", "", "ASIAN / PACIFIC ISLANDER",
              "I", "W", "UNKNOWN"]
    assert apply(spark, rules.victim_race_group, values) == [
        "Asian", "Hispanic", "Other", "Other", "Unknown", "Unknown", "Unknown", "Other",
        "Asian / Pacific Islander", "American Indian / Alaska Native", "White", "Unknown"]


def test_suspect_race_group(spark):
    values = ["WHITE HISPANIC", "WHITE", "(null)", None, "HISPANIC", "UNKNOWN", "white hispanic"]
    assert apply(spark, rules.suspect_race_group, values) == [
        "HISPANIC", "WHITE", "UNKNOWN", "UNKNOWN", "HISPANIC", "UNKNOWN", "white hispanic"]


def test_age_bands(spark):
    ages = [-2, 0, 18, 19, 30, 31, 45, 46, 60, 61, None, 120]
    got = apply(spark, lambda c: rules.victim_age_group(scalars.absolute_age(c)), ages, "int")
    assert got == ["0-18", "0-18", "0-18", "19-30", "19-30", "31-45", "31-45", "46-60", "46-60", "60+",
                   None, "60+"]


def test_victim_sex(spark):
    values = ["F", "U", "-", "", None, "Q", " F", "(null)", "M", "X"]
    assert apply(spark, rules.victim_sex, values) == [
        "Female", "Others", "Others", "Unknown", "Unknown", "Q", " F", "Unknown", "Male", "Others"]


def test_suspect_sex(spark):
    values = [" F", "U", "Q", None, " M ", "f", "(null)", ""]
    assert apply(spark, rules.suspect_sex, values) == [
        "Female", "Unknown", "Unknown", "Unknown", "Male", "Unknown", "Unknown", "Unknown"]


def test_time_of_day(spark):
    values = ["05:00:00", "12:00:00", "17:00:00", "04:59:00", "21:00:00", "24:00:00", None, "00", "11:59:59",
              "20:59:59"]
    assert apply(spark, rules.time_of_day, values) == [
        "Morning", "Afternoon", "Evening", "Night", "Night", "Night", "Night", "Night", "Morning", "Evening"]


def test_city(spark):
    assert apply(spark, rules.city_from_source, ["nypd", "lapd", "cpd", "other", None]) == [
        "New York", "Los Angeles", "Chicago", "Unknown", "Unknown"]


def test_time_with_meridiem(spark, ansi):
    values = ["01/02/2020 03:15:00 PM", "01/02/2020 12:10:00 AM", "01/02/2020 12:10:00 PM",
              "01/02/2020 15:15:00", "01/02/2020", None]
    got = apply(spark, lambda c: scalars.time_from_datetime(c, meridiem=True), values)
    assert got == ["15:15:00", "00:10:00", "12:10:00", "15:15:00", None, None]
