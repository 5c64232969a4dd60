"""Rule-based classifiers, declared as data and compiled to ``CASE WHEN``.

Every rule list is ordered and the first matching rule wins.  Matching is
case-sensitive and untrimmed unless a classifier says otherwise, so labels
stay identical to those the published incident tables have always carried.
The compiled expressions are plain Catalyst ``CaseWhen`` trees: they run
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import scalars

# Crime category of an offence description: (label, keywords that occur as
# case-sensitive substrings), in priority order.
CRIME_CATEGORY_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("Assault & Battery", ("ASSAULT", "BATTERY")),
    ("Homicide & Attempted Murder", ("HOMICIDE", "MURDER")),
    ("Theft & Burglary", ("THEFT", "BURGLARY", "LARCENY")),
    ("Robbery", ("ROBBERY",)),
    ("Sex Crimes", ("RAPE", "SEX")),
    ("Drug-Related Offenses", ("DRUG",)),
    ("Weapons Offenses", ("WEAPON", "FIREARM")),
    ("Child-Related Crimes", ("CHILD",)),
    ("Fraud & Forgery", ("FRAUD", "FORGERY", "CREDIT")),
    ("Traffic & Vehicle Offenses", ("VEHICLE", "DRIVING")),
    ("Public Disturbance & Nuisance", ("LOITERING", "DISORDERLY")),
    ("Domestic & Intimate Partner Violence", ("DOMESTIC", "PARTNER")),
    ("Sex Work / Human Trafficking", ("PROSTITUTION", "PIMPING")),
]
CRIME_CATEGORY_DEFAULT = "Other / Miscellaneous"

# Weapon category of a weapon description: (label, substring keywords), in
# priority order.  BODY_FORCE marks the class whose label depends on the
# profile (see WEAPON_BODY_FORCE_LABELS).
BODY_FORCE = "<body force>"
WEAPON_CATEGORY_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("Firearm", ("GUN", "RIFLE", "REVOLVER", "PISTOL", "FIREARM")),
    ("Knife/Sharp Object", ("KNIFE", "BLADE", "RAZOR", "SWORD", "ICE PICK", "CLEAVER", "SCREWDRIVER")),
    ("Blunt Object", ("PIPE", "BAT", "HAMMER", "BOARD", "IRON", "BRICK", "CHAIN", "BLUNT INSTRUMENT")),
    ("Chemical/Explosive", ("MACE", "PEPPER SPRAY", "CHEMICAL", "EXPLOSIVE", "SCALDING LIQUID", "BOMB")),
    ("Simulated Weapon", ("SIMULATED", "TOY", "STARTER PISTOL")),
    ("Verbal/Threat", ("DEMAND NOTE", "VERBAL THREAT")),
    (BODY_FORCE, ("DOG", "PHYSICAL", "STRONG-ARM", "LIQUOR")),
]
WEAPON_CATEGORY_DEFAULT = "Other/Unknown"
# Label of the body-force class under each pipeline profile.
WEAPON_BODY_FORCE_LABELS = {
    "three_city": "Biological/Animal/Body Force",
    "two_city": "Physical Assault/Animal/Body Force",
}

# Location category of a premise description: (label, exact values, value
# prefixes), in priority order.
LOCATION_CATEGORY_RULES: list[tuple[str, tuple[str, ...], tuple[str, ...]]] = [
    ("Residential", ("SINGLE FAMILY DWELLING", "MULTI-UNIT DWELLING", "APARTMENT",
                     "CONDOMINIUM/TOWNHOUSE", "HOUSE", "MOBILE HOME/TRAILERS"), ()),
    ("Commercial", ("GAS STATION", "JEWELRY STORE", "GROCERY STORE", "LIQUOR STORE",
                    "CLOTHING STORE", "SUPERMARKET", "BAR/COCKTAIL/NIGHTCLUB", "NAIL SALON",
                    "PHOTO/COPY", "RESTAURANT/FAST FOOD"), ()),
    ("Transit", ("BUS STOP", "SUBWAY PLATFORM", "TRAIN TRACKS", "PARKING LOT", "TAXI",
                 "AIRPORT TERMINAL"), ("MTA",)),
    ("Medical", ("HOSPITAL", "DOCTOR/DENTIST OFFICE", "NURSING HOME", "CLINIC", "VETERINARIAN",
                 "HOSPICE", "MEDICAL MARIJUANA"), ()),
    ("Educational", ("ELEMENTARY SCHOOL", "HIGH SCHOOL", "COLLEGE", "UNIVERSITY",
                     "PRIVATE SCHOOL", "TRADE SCHOOL"), ()),
    ("Government", ("GOVERNMENT FACILITY", "FIRE STATION", "POLICE FACILITY", "POST OFFICE",
                    "COURTHOUSE", "JAIL/DETENTION CENTER"), ()),
    ("Religious", ("CHURCH", "MOSQUE", "SYNAGOGUE", "TEMPLE", "PLACE OF WORSHIP"), ()),
    ("Outdoor", ("PARK/PLAYGROUND", "STREET", "ALLEY", "BEACH", "LAKE", "RIVER", "YARD",
                 "OPEN LOT"), ()),
]
LOCATION_CATEGORY_DEFAULT = "Other"

# Victim race group: (label, exact values).  The feeds mix words and
# one-letter codes; a null value is Unknown as well.
VICTIM_RACE_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("White", ("WHITE", "W")),
    ("Black or African American", ("BLACK", "B")),
    ("Hispanic", ("WHITE HISPANIC", "BLACK HISPANIC", "H")),
    ("Asian / Pacific Islander", ("ASIAN / PACIFIC ISLANDER",)),
    ("Asian", ("A",)),
    ("American Indian / Alaska Native", ("AMERICAN INDIAN/ALASKAN NATIVE", "I")),
    ("Unknown", ("UNKNOWN", "X", "-", "(null)")),
]
VICTIM_RACE_NULL_LABEL = "Unknown"
VICTIM_RACE_DEFAULT = "Other"

# Suspect race: these values fold into HISPANIC; missing values are UNKNOWN;
# anything else passes through unchanged.
SUSPECT_HISPANIC_VALUES = ("WHITE HISPANIC", "BLACK HISPANIC", "HISPANIC")
SUSPECT_HISPANIC_LABEL = "HISPANIC"
MISSING_TEXT = ("(null)",)
SUSPECT_UNKNOWN_LABEL = "UNKNOWN"

# Victim sex codes, matched untrimmed; unlisted values pass through.
VICTIM_SEX_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("Female", ("F",)),
    ("Male", ("M",)),
    ("Others", ("E", "D", "H", "L", "N", "U", "X", "-")),
    ("Unknown", ("(null)", "")),
]
VICTIM_SEX_NULL_LABEL = "Unknown"

# Suspect sex codes, matched after trimming; everything else is Unknown.
SUSPECT_SEX_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("Female", ("F",)),
    ("Male", ("M",)),
]
SUSPECT_SEX_DEFAULT = "Unknown"

# Victim age bands: (inclusive upper bound, label); above the last bound is '60+'.
VICTIM_AGE_BANDS: list[tuple[int, str]] = [
    (18, "0-18"),
    (30, "19-30"),
    (45, "31-45"),
    (60, "46-60"),
]
VICTIM_AGE_TOP_BAND = "60+"

# Time-of-day bands over the hour: (first hour, first hour after, label).
TIME_OF_DAY_BANDS: list[tuple[int, int, str]] = [
    (5, 12, "Morning"),
    (12, 17, "Afternoon"),
    (17, 21, "Evening"),
]
TIME_OF_DAY_DEFAULT = "Night"

# City of each feed's source tag.
CITY_BY_SOURCE = {"nypd": "New York", "lapd": "Los Angeles", "cpd": "Chicago"}
CITY_DEFAULT = "Unknown"


def keyword_rules(col: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """First rule with a keyword occurring as a case-sensitive substring wins; null -> default."""
    expr = None
    for label, keywords in rules:
        cond = None
        for k in keywords:
            c = col.contains(k)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def value_rules(col: Column, rules: Sequence[tuple], default: Column | str | None,
                null_label: str | None = None) -> Column:
    """First rule whose exact values (or value prefixes) match wins.

    ``rules`` holds ``(label, values)`` or ``(label, values, prefixes)``.
    ``null_label`` labels a null input; ``default`` labels everything else
    (a Column default lets unmatched values pass through).
    """
    expr = F.when(col.isNull(), F.lit(null_label)) if null_label is not None else None
    for rule in rules:
        label, values = rule[0], rule[1]
        prefixes = rule[2] if len(rule) > 2 else ()
        cond = col.isin(*values) if values else F.lit(False)
        for p in prefixes:
            cond = cond | col.startswith(p)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def crime_category(col: Column) -> Column:
    """One of 14 crime categories of an offence description."""
    return keyword_rules(col, CRIME_CATEGORY_RULES, CRIME_CATEGORY_DEFAULT)


def weapon_category(col: Column, profile: str = "three_city") -> Column:
    """Weapon category of a weapon description; the body-force label depends on ``profile``."""
    body = WEAPON_BODY_FORCE_LABELS[profile]
    rules = [(body if label == BODY_FORCE else label, kws) for label, kws in WEAPON_CATEGORY_RULES]
    return keyword_rules(col, rules, WEAPON_CATEGORY_DEFAULT)


def city_from_source(col: Column, sources: Sequence[str] | None = None) -> Column:
    """City name of a feed's source tag; unknown tags give 'Unknown'."""
    mapping = CITY_BY_SOURCE if sources is None else {s: CITY_BY_SOURCE[s] for s in sources}
    return value_rules(col, [(city, (src,)) for src, city in mapping.items()], CITY_DEFAULT)


def location_category(col: Column) -> Column:
    """One of nine location categories of a premise description (whole value)."""
    return value_rules(col, LOCATION_CATEGORY_RULES, LOCATION_CATEGORY_DEFAULT)


def victim_race_group(col: Column) -> Column:
    """Eight victim race groups merged from the word and letter vocabularies."""
    return value_rules(col, VICTIM_RACE_RULES, VICTIM_RACE_DEFAULT, null_label=VICTIM_RACE_NULL_LABEL)


def fill_unknown(col: Column, sentinels: Sequence[str] = MISSING_TEXT,
                 label: str = SUSPECT_UNKNOWN_LABEL) -> Column:
    """Null and the sentinel texts become ``label``; other values pass through."""
    return F.when(col.isNull() | col.isin(*sentinels), F.lit(label)).otherwise(col)


def suspect_race_group(col: Column) -> Column:
    """Hispanic values fold into one; missing values are UNKNOWN; the rest pass through."""
    folded = F.when(col.isin(*SUSPECT_HISPANIC_VALUES), F.lit(SUSPECT_HISPANIC_LABEL)).otherwise(col)
    return fill_unknown(folded)


def victim_age_group(age: Column) -> Column:
    """Five age bands with inclusive upper bounds; a null age stays null."""
    expr = None
    for bound, label in VICTIM_AGE_BANDS:
        cond = age <= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(age.isNotNull(), F.lit(VICTIM_AGE_TOP_BAND))


def victim_sex(col: Column) -> Column:
    """Decodes victim sex without trimming; unlisted values pass through unchanged."""
    return value_rules(col, VICTIM_SEX_RULES, col, null_label=VICTIM_SEX_NULL_LABEL)


def suspect_sex(col: Column) -> Column:
    """Decodes suspect sex after trimming; anything unrecognised is Unknown."""
    return value_rules(F.trim(col), SUSPECT_SEX_RULES, SUSPECT_SEX_DEFAULT)


def time_of_day_from_hour(hour: Column) -> Column:
    """Band an hour into Morning, Afternoon, Evening; other or missing hours are Night."""
    expr = None
    for lo, hi, label in TIME_OF_DAY_BANDS:
        cond = (hour >= lo) & (hour < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(TIME_OF_DAY_DEFAULT))


def time_of_day(clock: Column) -> Column:
    """Time-of-day band of an 'HH:mm:ss' clock text; an invalid clock is Night."""
    return time_of_day_from_hour(scalars.clock_hour(clock))
