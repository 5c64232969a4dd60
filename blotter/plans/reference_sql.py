"""Reference SQL (DuckDB dialect) stating what queries return.

Each constant is a complete query over the input tables registered as views
under their table names.  The SQL is written from the query definitions,
independently of the Spark code, and the tests run it with DuckDB and
compare results.  Where a definition leaves a choice open (which of tied
values takes a position), the SQL breaks ties the way the library does:
by value, ascending.

Conventions: Spark sorts nulls first, so orderings say NULLS FIRST; integer
sums are cast back to BIGINT; text is matched case-sensitively.
"""

from __future__ import annotations


def _double(col: str) -> str:
    """Decimal text -> double; not a number (or NaN) -> null."""
    return f"(CASE WHEN isnan(TRY_CAST({col} AS DOUBLE)) THEN NULL ELSE TRY_CAST({col} AS DOUBLE) END)"


_INT_TEXT = r"'^\s*([+-]?\d+)(\.\d*)?\s*$'"


def _int(col: str) -> str:
    """Integer text, or decimal text cut to its integer part; else null."""
    return (f"(CASE WHEN regexp_matches({col}, {_INT_TEXT}) "
            f"THEN TRY_CAST(regexp_extract({col}, {_INT_TEXT}, 1) AS INTEGER) END)")


def _us_date(col: str) -> str:
    """'MM/dd/yyyy' text -> date when it names a real date; else null."""
    return (rf"(CASE WHEN regexp_matches({col}, '^\d{{2}}/\d{{2}}/\d{{4}}$') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)")


def _leading_date(col: str) -> str:
    """Date of the text before the first space."""
    return _us_date(f"split_part({col}, ' ', 1)")


def _clock_hour(col: str) -> str:
    """Hour of an 'HH:mm:ss' clock text with hour <= 23, minute and second <= 59; else null."""
    return (rf"(CASE WHEN regexp_matches({col}, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') "
            f"THEN CAST(substr({col}, 1, 2) AS INTEGER) END)")


_S = "CAST(NULL AS VARCHAR)"
_D = "CAST(NULL AS DOUBLE)"

LA_MASTER_ROWS = f"""
SELECT DR_NO AS case_id, Date_Rptd AS report_date, DATE_OCC AS occurrence_start_date,
       TIME_OCC AS occurrence_start_time, {_S} AS occurrence_end_date, {_S} AS occurrence_end_time,
       Crm_Cd AS crime_code, Crm_Cd_Desc AS crime_description, Status_Desc AS crime_completed,
       Part_1_2 AS offense_severity, Weapon_Desc AS weapon_description, Mocodes AS mocodes,
       Premis_Desc AS location_description, Cross_Street AS address_block, LOCATION AS location_name,
       {_double('LAT')} AS latitude, {_double('LON')} AS longitude, {_D} AS x_coord, {_D} AS y_coord,
       Rpt_Dist_No AS reporting_district, AREA_NAME AS area_name, {_S} AS jurisdiction,
       {_S} AS station_name, {_S} AS fbi_code,
       CASE WHEN Status = 'AR' THEN 'true' ELSE 'false' END AS arrest_made,
       {_S} AS domestic_incident, {_int('Vict_Age')} AS victim_age, Vict_Sex AS victim_sex,
       Vict_Descent AS victim_race, {_S} AS suspect_age, {_S} AS suspect_sex, {_S} AS suspect_race,
       {_S} AS housing_project_name, {_S} AS park_name, {_S} AS transit_district, 'lapd' AS source
FROM (SELECT * FROM la_reports_early UNION ALL SELECT * FROM la_reports_recent)
"""

NY_MASTER_ROWS = f"""
SELECT CMPLNT_NUM AS case_id, RPT_DT AS report_date, CMPLNT_FR_DT AS occurrence_start_date,
       CMPLNT_FR_TM AS occurrence_start_time, CMPLNT_TO_DT AS occurrence_end_date,
       CMPLNT_TO_TM AS occurrence_end_time, KY_CD AS crime_code, OFNS_DESC AS crime_description,
       CRM_ATPT_CPTD_CD AS crime_completed, LAW_CAT_CD AS offense_severity,
       {_S} AS weapon_description, {_S} AS mocodes, PREM_TYP_DESC AS location_description,
       {_S} AS address_block, Lat_Lon AS location_name,
       {_double('Latitude')} AS latitude, {_double('Longitude')} AS longitude,
       {_double('X_COORD_CD')} AS x_coord, {_double('Y_COORD_CD')} AS y_coord,
       ADDR_PCT_CD AS reporting_district, BORO_NM AS area_name, JURIS_DESC AS jurisdiction,
       STATION_NAME AS station_name, {_S} AS fbi_code,
       CASE WHEN CRM_ATPT_CPTD_CD = 'COMPLETED' THEN 'true' ELSE 'false' END AS arrest_made,
       {_S} AS domestic_incident, CAST(NULL AS INTEGER) AS victim_age, VIC_SEX AS victim_sex,
       VIC_RACE AS victim_race, SUSP_AGE_GROUP AS suspect_age, SUSP_SEX AS suspect_sex,
       SUSP_RACE AS suspect_race, HADEVELOPT AS housing_project_name, PARKS_NM AS park_name,
       TRANSIT_DISTRICT AS transit_district, 'nypd' AS source
FROM ny_complaints
"""

CHI_MASTER_ROWS = f"""
SELECT Case_Number AS case_id, Updated_On AS report_date, "Date" AS occurrence_start_date,
       {_S} AS occurrence_start_time, {_S} AS occurrence_end_date, {_S} AS occurrence_end_time,
       IUCR AS crime_code, Primary_Type AS crime_description,
       CASE WHEN Arrest = 'true' THEN 'true' ELSE 'false' END AS crime_completed,
       {_S} AS offense_severity, {_S} AS weapon_description, {_S} AS mocodes,
       Location_Description AS location_description, Block AS address_block, "Location" AS location_name,
       {_double('Latitude')} AS latitude, {_double('Longitude')} AS longitude,
       {_double('X_Coordinate')} AS x_coord, {_double('Y_Coordinate')} AS y_coord,
       District AS reporting_district, Community_Area AS area_name, {_S} AS jurisdiction,
       {_S} AS station_name, FBI_Code AS fbi_code, Arrest AS arrest_made, Domestic AS domestic_incident,
       CAST(NULL AS INTEGER) AS victim_age, {_S} AS victim_sex, {_S} AS victim_race, {_S} AS suspect_age,
       {_S} AS suspect_sex, {_S} AS suspect_race, {_S} AS housing_project_name, {_S} AS park_name,
       {_S} AS transit_district, 'cpd' AS source
FROM chi_incidents
"""

THREE_CITY_MASTER = f"""
{LA_MASTER_ROWS}
UNION ALL
{NY_MASTER_ROWS}
UNION ALL
{CHI_MASTER_ROWS}
"""

# The occurrence clock: lapd HHmm digits padded to four characters ('00' when
# missing), the time token of the midwest datetime, the east-coast text as is.
_OCCURRED_TIME = """(CASE source
    WHEN 'lapd' THEN (CASE WHEN occurrence_start_time IS NULL THEN '00'
                           ELSE substr(lpad(occurrence_start_time, 4, '0'), 1, 2) || ':'
                                || substr(lpad(occurrence_start_time, 4, '0'), 3, 2) || ':00' END)
    WHEN 'cpd' THEN str_split(occurrence_start_date, ' ')[2]
    ELSE occurrence_start_time END)"""

_CRIME_CATEGORY = """(CASE
    WHEN contains(crime_description, 'ASSAULT') OR contains(crime_description, 'BATTERY') THEN 'Assault & Battery'
    WHEN contains(crime_description, 'HOMICIDE') OR contains(crime_description, 'MURDER') THEN 'Homicide & Attempted Murder'
    WHEN contains(crime_description, 'THEFT') OR contains(crime_description, 'BURGLARY')
         OR contains(crime_description, 'LARCENY') THEN 'Theft & Burglary'
    WHEN contains(crime_description, 'ROBBERY') THEN 'Robbery'
    WHEN contains(crime_description, 'RAPE') OR contains(crime_description, 'SEX') THEN 'Sex Crimes'
    WHEN contains(crime_description, 'DRUG') THEN 'Drug-Related Offenses'
    WHEN contains(crime_description, 'WEAPON') OR contains(crime_description, 'FIREARM') THEN 'Weapons Offenses'
    WHEN contains(crime_description, 'CHILD') THEN 'Child-Related Crimes'
    WHEN contains(crime_description, 'FRAUD') OR contains(crime_description, 'FORGERY')
         OR contains(crime_description, 'CREDIT') THEN 'Fraud & Forgery'
    WHEN contains(crime_description, 'VEHICLE') OR contains(crime_description, 'DRIVING') THEN 'Traffic & Vehicle Offenses'
    WHEN contains(crime_description, 'LOITERING') OR contains(crime_description, 'DISORDERLY')
         THEN 'Public Disturbance & Nuisance'
    WHEN contains(crime_description, 'DOMESTIC') OR contains(crime_description, 'PARTNER')
         THEN 'Domestic & Intimate Partner Violence'
    WHEN contains(crime_description, 'PROSTITUTION') OR contains(crime_description, 'PIMPING')
         THEN 'Sex Work / Human Trafficking'
    ELSE 'Other / Miscellaneous' END)"""


def _weapon_category(body_force_label: str) -> str:
    w = "weapon_description"
    return f"""(CASE
    WHEN contains({w}, 'GUN') OR contains({w}, 'RIFLE') OR contains({w}, 'REVOLVER')
         OR contains({w}, 'PISTOL') OR contains({w}, 'FIREARM') THEN 'Firearm'
    WHEN contains({w}, 'KNIFE') OR contains({w}, 'BLADE') OR contains({w}, 'RAZOR') OR contains({w}, 'SWORD')
         OR contains({w}, 'ICE PICK') OR contains({w}, 'CLEAVER') OR contains({w}, 'SCREWDRIVER')
         THEN 'Knife/Sharp Object'
    WHEN contains({w}, 'PIPE') OR contains({w}, 'BAT') OR contains({w}, 'HAMMER') OR contains({w}, 'BOARD')
         OR contains({w}, 'IRON') OR contains({w}, 'BRICK') OR contains({w}, 'CHAIN')
         OR contains({w}, 'BLUNT INSTRUMENT') THEN 'Blunt Object'
    WHEN contains({w}, 'MACE') OR contains({w}, 'PEPPER SPRAY') OR contains({w}, 'CHEMICAL')
         OR contains({w}, 'EXPLOSIVE') OR contains({w}, 'SCALDING LIQUID') OR contains({w}, 'BOMB')
         THEN 'Chemical/Explosive'
    WHEN contains({w}, 'SIMULATED') OR contains({w}, 'TOY') OR contains({w}, 'STARTER PISTOL')
         THEN 'Simulated Weapon'
    WHEN contains({w}, 'DEMAND NOTE') OR contains({w}, 'VERBAL THREAT') THEN 'Verbal/Threat'
    WHEN contains({w}, 'DOG') OR contains({w}, 'PHYSICAL') OR contains({w}, 'STRONG-ARM')
         OR contains({w}, 'LIQUOR') THEN '{body_force_label}'
    ELSE 'Other/Unknown' END)"""


_LOCATION_CATEGORY = """(CASE
    WHEN location_description IN ('SINGLE FAMILY DWELLING', 'MULTI-UNIT DWELLING', 'APARTMENT',
         'CONDOMINIUM/TOWNHOUSE', 'HOUSE', 'MOBILE HOME/TRAILERS') THEN 'Residential'
    WHEN location_description IN ('GAS STATION', 'JEWELRY STORE', 'GROCERY STORE', 'LIQUOR STORE',
         'CLOTHING STORE', 'SUPERMARKET', 'BAR/COCKTAIL/NIGHTCLUB', 'NAIL SALON', 'PHOTO/COPY',
         'RESTAURANT/FAST FOOD') THEN 'Commercial'
    WHEN starts_with(location_description, 'MTA') OR location_description IN ('BUS STOP', 'SUBWAY PLATFORM',
         'TRAIN TRACKS', 'PARKING LOT', 'TAXI', 'AIRPORT TERMINAL') THEN 'Transit'
    WHEN location_description IN ('HOSPITAL', 'DOCTOR/DENTIST OFFICE', 'NURSING HOME', 'CLINIC',
         'VETERINARIAN', 'HOSPICE', 'MEDICAL MARIJUANA') THEN 'Medical'
    WHEN location_description IN ('ELEMENTARY SCHOOL', 'HIGH SCHOOL', 'COLLEGE', 'UNIVERSITY',
         'PRIVATE SCHOOL', 'TRADE SCHOOL') THEN 'Educational'
    WHEN location_description IN ('GOVERNMENT FACILITY', 'FIRE STATION', 'POLICE FACILITY', 'POST OFFICE',
         'COURTHOUSE', 'JAIL/DETENTION CENTER') THEN 'Government'
    WHEN location_description IN ('CHURCH', 'MOSQUE', 'SYNAGOGUE', 'TEMPLE', 'PLACE OF WORSHIP') THEN 'Religious'
    WHEN location_description IN ('PARK/PLAYGROUND', 'STREET', 'ALLEY', 'BEACH', 'LAKE', 'RIVER', 'YARD',
         'OPEN LOT') THEN 'Outdoor'
    ELSE 'Other' END)"""

_VICTIM_RACE_GROUP = """(CASE
    WHEN victim_race IS NULL THEN 'Unknown'
    WHEN victim_race IN ('WHITE', 'W') THEN 'White'
    WHEN victim_race IN ('BLACK', 'B') THEN 'Black or African American'
    WHEN victim_race IN ('WHITE HISPANIC', 'BLACK HISPANIC', 'H') THEN 'Hispanic'
    WHEN victim_race = 'ASIAN / PACIFIC ISLANDER' THEN 'Asian / Pacific Islander'
    WHEN victim_race = 'A' THEN 'Asian'
    WHEN victim_race IN ('AMERICAN INDIAN/ALASKAN NATIVE', 'I') THEN 'American Indian / Alaska Native'
    WHEN victim_race IN ('UNKNOWN', 'X', '-', '(null)') THEN 'Unknown'
    ELSE 'Other' END)"""

_SUSPECT_RACE_GROUP = """(CASE
    WHEN suspect_race IN ('WHITE HISPANIC', 'BLACK HISPANIC', 'HISPANIC') THEN 'HISPANIC'
    WHEN suspect_race IS NULL OR suspect_race = '(null)' THEN 'UNKNOWN'
    ELSE suspect_race END)"""

_VICTIM_SEX = """(CASE
    WHEN victim_sex IS NULL THEN 'Unknown'
    WHEN victim_sex = 'F' THEN 'Female'
    WHEN victim_sex = 'M' THEN 'Male'
    WHEN victim_sex IN ('E', 'D', 'H', 'L', 'N', 'U', 'X', '-') THEN 'Others'
    WHEN victim_sex IN ('(null)', '') THEN 'Unknown'
    ELSE victim_sex END)"""

_SUSPECT_SEX = """(CASE WHEN trim(suspect_sex) = 'F' THEN 'Female'
                        WHEN trim(suspect_sex) = 'M' THEN 'Male' ELSE 'Unknown' END)"""


def _age_group(age: str) -> str:
    return f"""(CASE WHEN {age} <= 18 THEN '0-18' WHEN {age} <= 30 THEN '19-30'
                     WHEN {age} <= 45 THEN '31-45' WHEN {age} <= 60 THEN '46-60'
                     WHEN {age} IS NOT NULL THEN '60+' END)"""


def _time_of_day(clock: str) -> str:
    h = _clock_hour(clock)
    return f"""(CASE WHEN {h} >= 5 AND {h} < 12 THEN 'Morning' WHEN {h} >= 12 AND {h} < 17 THEN 'Afternoon'
                     WHEN {h} >= 17 AND {h} < 21 THEN 'Evening' ELSE 'Night' END)"""


_CITY = """(CASE source WHEN 'nypd' THEN 'New York' WHEN 'lapd' THEN 'Los Angeles'
                        WHEN 'cpd' THEN 'Chicago' ELSE 'Unknown' END)"""


def _enriched(master_sql: str, body_force_label: str) -> str:
    """Curated values of every master row (without the global number), plus master fields."""
    return f"""
SELECT {_leading_date('report_date')} AS report_dt,
       {_leading_date('occurrence_start_date')} AS occurred_date,
       {_OCCURRED_TIME} AS occurred_time,
       crime_code, latitude, longitude, jurisdiction, arrest_made, domestic_incident,
       abs(victim_age) AS victim_age_abs,
       {_VICTIM_SEX} AS victim_sex_label, {_SUSPECT_SEX} AS suspect_sex_label, source,
       {_CRIME_CATEGORY} AS crime_category, {_weapon_category(body_force_label)} AS weapon_category,
       {_CITY} AS city, {_LOCATION_CATEGORY} AS location_category,
       {_VICTIM_RACE_GROUP} AS victim_race_group, {_SUSPECT_RACE_GROUP} AS suspect_race_group,
       {_age_group('abs(victim_age)')} AS victim_age_group,
       area_name, weapon_description, location_description, case_id, address_block, location_name
FROM ({master_sql})
"""


ENRICHED_THREE_CITY = _enriched(THREE_CITY_MASTER, "Biological/Animal/Body Force")

TWO_CITY_MASTER = f"""
{LA_MASTER_ROWS}
UNION ALL
{NY_MASTER_ROWS}
"""
ENRICHED_TWO_CITY = _enriched(TWO_CITY_MASTER, "Physical Assault/Animal/Body Force")

# Curated rows without case_num (its order among rows of one report date is
# open); the tests check case_num separately.
THREE_CITY_CURATED_WITHOUT_NUMBER = f"""
SELECT report_dt AS report_date, occurred_date, occurred_time, crime_code, latitude, longitude,
       jurisdiction, arrest_made, domestic_incident, victim_age_abs AS victim_age,
       victim_sex_label AS victim_sex, suspect_sex_label AS suspect_sex, source, crime_category,
       weapon_category, city, location_category, victim_race_group, suspect_race_group, victim_age_group
FROM ({ENRICHED_THREE_CITY})
"""

TWO_CITY_CURATED_WITHOUT_NUMBER = f"""
SELECT report_dt AS report_date, occurred_date, occurred_time, crime_code, latitude, longitude,
       jurisdiction, arrest_made, victim_age_abs AS victim_age,
       victim_sex_label AS victim_sex, suspect_sex_label AS suspect_sex, source, crime_category,
       weapon_category, city, location_category, victim_race_group, suspect_race_group, victim_age_group,
       {_time_of_day('occurred_time')} AS time_of_day
FROM ({ENRICHED_TWO_CITY})
"""

OCCURRENCE_CLOCK_TIMES = f"""
SELECT source, raw_time, {_OCCURRED_TIME.replace('occurrence_start_time', 'raw_time')
                          .replace('occurrence_start_date', 'raw_time')} AS occurred_time, n
FROM (SELECT source,
             CASE WHEN source = 'cpd' THEN occurrence_start_date ELSE occurrence_start_time END AS raw_time,
             count(*) AS n
      FROM ({THREE_CITY_MASTER}) GROUP BY ALL)
"""

INCIDENT_DATES = f"""
SELECT source, field, raw_text,
       CASE WHEN field = 'end_date' THEN {_us_date('raw_text')} ELSE {_leading_date('raw_text')} END
           AS parsed_date,
       n
FROM (
  SELECT source, field, raw_text, count(*) AS n FROM (
    SELECT source, 'report_date' AS field, report_date AS raw_text FROM ({THREE_CITY_MASTER})
    UNION ALL SELECT source, 'occurred_date', occurrence_start_date FROM ({THREE_CITY_MASTER})
    UNION ALL SELECT source, 'end_date', occurrence_end_date FROM ({THREE_CITY_MASTER}) WHERE source = 'nypd'
  ) GROUP BY ALL)
"""

# ------------------------------------------------------------------ labels

CRIME_CATEGORY_LABELS = f"""
SELECT source, crime_description, {_CRIME_CATEGORY} AS crime_category, n
FROM (SELECT source, crime_description, count(*) AS n FROM ({THREE_CITY_MASTER}) GROUP BY ALL)
"""

WEAPON_CATEGORY_LABELS = f"""
SELECT weapon_description, {_weapon_category('Biological/Animal/Body Force')} AS weapon_category,
       {_weapon_category('Physical Assault/Animal/Body Force')} AS two_city_category, n
FROM (SELECT weapon_description, count(*) AS n FROM ({LA_MASTER_ROWS}) GROUP BY ALL)
"""

LOCATION_CATEGORY_LABELS = f"""
SELECT source, location_description, {_LOCATION_CATEGORY} AS location_category, n
FROM (SELECT source, location_description, count(*) AS n FROM ({THREE_CITY_MASTER}) GROUP BY ALL)
"""

VICTIM_RACE_LABELS = f"""
SELECT source, victim_race, {_VICTIM_RACE_GROUP} AS victim_race_group, n
FROM (SELECT source, victim_race, count(*) AS n FROM ({TWO_CITY_MASTER}) GROUP BY ALL)
"""

SUSPECT_RACE_LABELS = f"""
SELECT suspect_race, {_SUSPECT_RACE_GROUP} AS suspect_race_group, n
FROM (SELECT SUSP_RACE AS suspect_race, count(*) AS n FROM ny_complaints GROUP BY ALL)
"""

VICTIM_AGE_BANDS = f"""
SELECT raw_age, abs({_int('raw_age')}) AS victim_age, {_age_group(f"abs({_int('raw_age')})")} AS victim_age_group, n
FROM (SELECT Vict_Age AS raw_age, count(*) AS n
      FROM (SELECT Vict_Age FROM la_reports_early UNION ALL SELECT Vict_Age FROM la_reports_recent)
      GROUP BY ALL)
"""

VICTIM_SEX_LABELS = f"""
SELECT source, raw_sex, {_VICTIM_SEX.replace('victim_sex', 'raw_sex')} AS victim_sex, n
FROM (SELECT source, victim_sex AS raw_sex, count(*) AS n FROM ({TWO_CITY_MASTER}) GROUP BY ALL)
"""

SUSPECT_SEX_LABELS = f"""
SELECT raw_sex, {_SUSPECT_SEX.replace('suspect_sex', 'raw_sex')} AS suspect_sex, n
FROM (SELECT SUSP_SEX AS raw_sex, count(*) AS n FROM ny_complaints GROUP BY ALL)
"""

TIME_OF_DAY_LABELS = f"""
SELECT occurred_time, {_time_of_day('occurred_time')} AS time_of_day, n
FROM (SELECT {_OCCURRED_TIME} AS occurred_time, count(*) AS n FROM ({TWO_CITY_MASTER}) GROUP BY ALL)
"""

# ------------------------------------------------------------------ analysis extract

COLUMN_PROFILE = """
SELECT * FROM (VALUES
  ('ID', 'bigint', (SELECT count(*) FROM eda_extract), (SELECT count(ID) FROM eda_extract)),
  ('Primary_Type', 'string', (SELECT count(*) FROM eda_extract), (SELECT count(Primary_Type) FROM eda_extract)),
  ('Year', 'int', (SELECT count(*) FROM eda_extract), (SELECT count(Year) FROM eda_extract)),
  ('Arrest', 'boolean', (SELECT count(*) FROM eda_extract), (SELECT count(Arrest) FROM eda_extract)),
  ('Domestic', 'boolean', (SELECT count(*) FROM eda_extract), (SELECT count(Domestic) FROM eda_extract)),
  ('Date_OCC', 'string', (SELECT count(*) FROM eda_extract), (SELECT count(Date_OCC) FROM eda_extract)),
  ('Crime_Category', 'string', (SELECT count(*) FROM eda_extract), (SELECT count(Crime_Category) FROM eda_extract)),
  ('weapon_description', 'string', (SELECT count(*) FROM eda_extract),
   (SELECT count(weapon_description) FROM eda_extract))
) AS t(column_name, data_type, "rows", non_null)
"""

DISTINCT_COUNTS = """
SELECT * FROM (VALUES
  ('ID', (SELECT count(DISTINCT ID) FROM eda_extract)),
  ('Primary_Type', (SELECT count(DISTINCT Primary_Type) FROM eda_extract)),
  ('Year', (SELECT count(DISTINCT Year) FROM eda_extract)),
  ('Arrest', (SELECT count(DISTINCT Arrest) FROM eda_extract)),
  ('Domestic', (SELECT count(DISTINCT Domestic) FROM eda_extract)),
  ('Date_OCC', (SELECT count(DISTINCT Date_OCC) FROM eda_extract)),
  ('Crime_Category', (SELECT count(DISTINCT Crime_Category) FROM eda_extract)),
  ('weapon_description', (SELECT count(DISTINCT weapon_description) FROM eda_extract))
) AS t(column_name, n_distinct)
"""

TOP_PRIMARY_TYPES = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, primary_type) AS INTEGER) AS position, primary_type, n
FROM (SELECT Primary_Type AS primary_type, count(*) AS n FROM eda_extract
      WHERE Primary_Type IS NOT NULL GROUP BY ALL)
ORDER BY n DESC, primary_type LIMIT 10
"""

YEARLY_COUNTS = """
SELECT Year AS year, count(*) AS n FROM eda_extract WHERE Year IS NOT NULL GROUP BY Year ORDER BY Year
"""

ARREST_SHARES = """
SELECT Arrest AS arrest, count(*) AS n, CAST(100 AS DOUBLE) * count(*) / sum(count(*)) OVER () AS pct
FROM eda_extract WHERE Arrest IS NOT NULL GROUP BY Arrest
"""

DOMESTIC_COUNTS = """
SELECT Domestic AS domestic, count(*) AS n FROM eda_extract WHERE Domestic IS NOT NULL GROUP BY Domestic
"""

HOUR_WEEKDAY_EXTRACT = r"""
SELECT ID,
       CAST(hour(ts) AS INTEGER) AS hour,
       dayname(ts) AS day_name
FROM (SELECT ID,
             CASE WHEN regexp_matches(Date_OCC, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]$')
                       THEN try_strptime(Date_OCC, '%m/%d/%Y %I:%M:%S %p')
                  WHEN regexp_matches(Date_OCC, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                       THEN try_strptime(Date_OCC, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM eda_extract)
"""

CATEGORY_DOMESTIC_CROSSTAB = """
SELECT Crime_Category AS crime_category, CAST(count_if(NOT Domestic) AS BIGINT) AS domestic_false,
       CAST(count_if(Domestic) AS BIGINT) AS domestic_true
FROM eda_extract WHERE Crime_Category IS NOT NULL AND Domestic IS NOT NULL GROUP BY Crime_Category
"""

WEAPON_PRESENCE_RATE = """
SELECT CAST(100 AS DOUBLE) * count(weapon_description) / count(*) AS pct_with_weapon FROM eda_extract
"""

WEAPON_PRESENCE_SPLIT = """
SELECT 'Weapon Involved' AS label, CAST(100 AS DOUBLE) * count(weapon_description) / count(*) AS pct FROM eda_extract
UNION ALL
SELECT 'No Weapon', CAST(100 AS DOUBLE) - CAST(100 AS DOUBLE) * count(weapon_description) / count(*) FROM eda_extract
"""

WEAPON_ARREST_CROSSTAB = """
SELECT CASE WHEN weapon_description IS NOT NULL THEN 'Weapon Used' ELSE 'No Weapon' END AS weapon,
       CAST(count_if(NOT Arrest) AS BIGINT) AS arrest_false, CAST(count_if(Arrest) AS BIGINT) AS arrest_true
FROM eda_extract WHERE Arrest IS NOT NULL GROUP BY 1
"""

CRIME_WEAPON_PIVOT = """
WITH pairs AS (
  SELECT Primary_Type AS primary_type, weapon_description, count(*) AS n FROM eda_extract
  WHERE Primary_Type IS NOT NULL AND weapon_description IS NOT NULL GROUP BY ALL)
SELECT t.primary_type, w.weapon_description, coalesce(p.n, 0) AS n
FROM (SELECT DISTINCT primary_type FROM pairs) t
CROSS JOIN (SELECT DISTINCT weapon_description FROM pairs) w
LEFT JOIN pairs p ON p.primary_type = t.primary_type AND p.weapon_description = w.weapon_description
"""

_MODAL_TYPE = """(SELECT Primary_Type FROM eda_extract WHERE Primary_Type IS NOT NULL
                  GROUP BY Primary_Type ORDER BY count(*) DESC, Primary_Type LIMIT 1)"""

MODAL_CRIME_TYPE = """
SELECT Primary_Type AS primary_type, count(*) AS n FROM eda_extract WHERE Primary_Type IS NOT NULL
GROUP BY Primary_Type ORDER BY n DESC, primary_type LIMIT 1
"""

TOP_TYPE_YEARLY_TREND = f"""
SELECT Primary_Type AS primary_type, Year AS year, count(*) AS n FROM eda_extract
WHERE Year IS NOT NULL AND Primary_Type = {_MODAL_TYPE}
GROUP BY ALL ORDER BY year
"""

CATEGORY_FREQUENCY_ORDER = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, crime_category) AS INTEGER) AS position, crime_category, n
FROM (SELECT Crime_Category AS crime_category, count(*) AS n FROM eda_extract
      WHERE Crime_Category IS NOT NULL GROUP BY ALL)
"""

PRIMARY_TYPE_STRATA = """
SELECT primary_type, count(*) AS n FROM portal_extract GROUP BY primary_type
"""

ORDERED_PREVIEW = """
SELECT * FROM eda_extract ORDER BY ID LIMIT 5
"""

CATEGORY_FILTER = """
SELECT * FROM eda_extract WHERE Primary_Type = 'THEFT'
"""

PORTAL_WITHOUT_WARD_AND_AREA = """
SELECT id, case_number, "date", block, iucr, primary_type, location_description, arrest, domestic,
       beat, district, fbi_code, "year", updated_on, latitude, longitude
FROM portal_extract
"""

SOURCE_SUMMARY = f"""
SELECT source, count(*) AS "rows", count(DISTINCT case_id) AS case_ids,
       CAST(count_if(arrest_made = 'true') AS BIGINT) AS arrests
FROM ({THREE_CITY_MASTER}) GROUP BY source
"""

# ------------------------------------------------------------------ latest report per case

# One row per (source, case_id): the latest report date wins (null or
# unreadable dates are oldest); equal dates are settled by the row's values,
# each compared descending with nulls below any value.
LATEST_REPORT_PER_CASE = f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT m.*, row_number() OVER (
    PARTITION BY source, case_id
    ORDER BY {_leading_date('report_date')} IS NOT NULL DESC, {_leading_date('report_date')} DESC,
             case_id DESC NULLS LAST, report_date DESC NULLS LAST, occurrence_start_date DESC NULLS LAST,
             occurrence_start_time DESC NULLS LAST, occurrence_end_date DESC NULLS LAST,
             occurrence_end_time DESC NULLS LAST, crime_code DESC NULLS LAST, crime_description DESC NULLS LAST,
             crime_completed DESC NULLS LAST, offense_severity DESC NULLS LAST,
             weapon_description DESC NULLS LAST, mocodes DESC NULLS LAST, location_description DESC NULLS LAST,
             address_block DESC NULLS LAST, location_name DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST, x_coord DESC NULLS LAST, y_coord DESC NULLS LAST,
             reporting_district DESC NULLS LAST, area_name DESC NULLS LAST, jurisdiction DESC NULLS LAST,
             station_name DESC NULLS LAST, fbi_code DESC NULLS LAST, arrest_made DESC NULLS LAST,
             domestic_incident DESC NULLS LAST, victim_age DESC NULLS LAST, victim_sex DESC NULLS LAST,
             victim_race DESC NULLS LAST, suspect_age DESC NULLS LAST, suspect_sex DESC NULLS LAST,
             suspect_race DESC NULLS LAST, housing_project_name DESC NULLS LAST, park_name DESC NULLS LAST,
             transit_district DESC NULLS LAST, source DESC NULLS LAST) AS _rank
  FROM ({THREE_CITY_MASTER}) m)
WHERE _rank = 1
"""

# ------------------------------------------------------------------ reports

CITY_CATEGORY_COUNTS = f"""
SELECT city, crime_category, count(*) AS n FROM ({ENRICHED_THREE_CITY}) GROUP BY ALL
"""

TOP_CRIMES_BY_CITY = f"""
SELECT city, CAST(position AS INTEGER) AS position, crime_category, n, share FROM (
  SELECT city, crime_category, n, n / sum(n) OVER (PARTITION BY city) AS share,
         row_number() OVER (PARTITION BY city ORDER BY n DESC, crime_category) AS position
  FROM (SELECT city, crime_category, count(*) AS n FROM ({ENRICHED_THREE_CITY}) GROUP BY ALL))
WHERE position <= 5
"""

PEAK_HOURS = f"""
SELECT city, day_name, hour, n,
       CAST(rank() OVER (PARTITION BY city, day_name ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT city, dayname(occurred_date) AS day_name, {_clock_hour('occurred_time')} AS hour, count(*) AS n
      FROM ({ENRICHED_THREE_CITY})
      WHERE occurred_date IS NOT NULL AND {_clock_hour('occurred_time')} IS NOT NULL
      GROUP BY ALL)
"""

WEAPON_TRENDS = f"""
SELECT crime_category, year, weapon_category, n,
       n / sum(n) OVER (PARTITION BY crime_category, year) AS share
FROM (SELECT crime_category, CAST(year(occurred_date) AS INTEGER) AS year, weapon_category, count(*) AS n
      FROM ({ENRICHED_THREE_CITY})
      WHERE weapon_description IS NOT NULL AND occurred_date IS NOT NULL GROUP BY ALL)
"""

HOTSPOT_CELLS = f"""
SELECT city, CAST(position AS INTEGER) AS position, cell_lat, cell_lon, n FROM (
  SELECT city, cell_lat, cell_lon, n,
         row_number() OVER (PARTITION BY city ORDER BY n DESC, cell_lat, cell_lon) AS position
  FROM (SELECT city, CAST(floor(latitude * 100) AS BIGINT) AS cell_lat,
               CAST(floor(longitude * 100) AS BIGINT) AS cell_lon, count(*) AS n
        FROM ({ENRICHED_THREE_CITY})
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
        GROUP BY ALL))
WHERE position <= 10
"""

AREA_TREND_ANOMALIES = f"""
WITH rows AS (
  SELECT city, area_name, CAST(year(occurred_date) AS INTEGER) AS year FROM ({ENRICHED_THREE_CITY})
  WHERE area_name IS NOT NULL AND occurred_date IS NOT NULL),
counts AS (SELECT city, area_name, year, count(*) AS n FROM rows GROUP BY ALL),
years AS (SELECT CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM rows),
filled AS (
  SELECT a.city, a.area_name, y.year, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT city, area_name FROM counts) a CROSS JOIN years y
  LEFT JOIN counts c ON c.city = a.city AND c.area_name = a.area_name AND c.year = y.year),
moments AS (
  SELECT *, n - lag(n) OVER (PARTITION BY city, area_name ORDER BY year) AS change,
         count(n) OVER (PARTITION BY city, area_name) AS c,
         sum(CAST(n AS HUGEINT)) OVER (PARTITION BY city, area_name) AS s1,
         sum(CAST(n AS HUGEINT) * n) OVER (PARTITION BY city, area_name) AS s2
  FROM filled),
scored AS (
  SELECT *, CAST(s1 AS DOUBLE) / c AS mean_n,
         CAST(c * s2 - s1 * s1 AS DOUBLE) / CAST(c * c AS DOUBLE) AS var
  FROM moments)
SELECT city, area_name, year, n, change,
       CASE WHEN var <> 0 THEN (n - mean_n) / sqrt(var) END AS z,
       coalesce(var <> 0 AND abs((n - mean_n) / sqrt(var)) >= 2.0, false) AS flagged
FROM scored
"""

PATROL_WINDOWS = f"""
WITH hourly AS (
  SELECT city, area_name, {_clock_hour('occurred_time')} AS hour, count(*) AS n FROM ({ENRICHED_THREE_CITY})
  WHERE area_name IS NOT NULL AND {_clock_hour('occurred_time')} IS NOT NULL GROUP BY ALL),
windows AS (
  SELECT a.city, a.area_name, s.start_hour, CAST(coalesce(sum(h.n), 0) AS BIGINT) AS n
  FROM (SELECT DISTINCT city, area_name FROM hourly) a
  CROSS JOIN (SELECT CAST(unnest(range(24)) AS INTEGER) AS start_hour) s
  LEFT JOIN hourly h ON h.city = a.city AND h.area_name = a.area_name
       AND ((h.hour - s.start_hour) % 24 + 24) % 24 < 4
  GROUP BY ALL)
SELECT city, area_name, start_hour, n FROM (
  SELECT *, row_number() OVER (PARTITION BY city, area_name ORDER BY n DESC, start_hour) AS r FROM windows)
WHERE r = 1
"""

DASHBOARD_CUBE = f"""
SELECT city, year, crime_category, location_category,
       CAST(GROUPING(city, year, crime_category, location_category) AS INTEGER) AS grouping_id,
       count(*) AS n
FROM (SELECT city, CAST(year(occurred_date) AS INTEGER) AS year, crime_category, location_category
      FROM ({ENRICHED_THREE_CITY}))
GROUP BY CUBE (city, year, crime_category, location_category)
"""

MONTHLY_CITY_COUNTS = f"""
SELECT city, CAST(date_trunc('month', occurred_date) AS DATE) AS month, crime_category, count(*) AS n
FROM ({ENRICHED_THREE_CITY}) WHERE occurred_date IS NOT NULL GROUP BY ALL
"""

VICTIM_PROFILE_COUNTS = f"""
SELECT city, victim_age_group, victim_sex_label AS victim_sex, victim_race_group, count(*) AS n
FROM ({ENRICHED_THREE_CITY}) GROUP BY ALL
"""

ARREST_RATE_TRENDS = f"""
SELECT city, CAST(year(occurred_date) AS INTEGER) AS year, crime_category, count(*) AS n,
       CAST(count_if(lower(arrest_made) = 'true') AS BIGINT) AS arrests,
       CAST(count_if(lower(arrest_made) = 'true') AS BIGINT) / count(*) AS arrest_rate
FROM ({ENRICHED_THREE_CITY}) WHERE occurred_date IS NOT NULL GROUP BY ALL
"""

REPORT_DELAY_OUTLIERS = f"""
SELECT source, crime_category, count(*) AS n,
       CAST(count_if(report_dt - occurred_date > 365) AS BIGINT) AS late,
       CAST(count_if(report_dt - occurred_date > 365) AS BIGINT) / count(*) AS late_share
FROM ({ENRICHED_THREE_CITY}) WHERE report_dt IS NOT NULL AND occurred_date IS NOT NULL GROUP BY ALL
"""

REPEAT_LOCATION_INCIDENTS = f"""
WITH daily AS (
  SELECT city, coalesce(address_block, location_name) AS place,
         CAST(occurred_date - DATE '1970-01-01' AS INTEGER) AS day, count(*) AS n
  FROM ({ENRICHED_THREE_CITY})
  WHERE coalesce(address_block, location_name) IS NOT NULL AND occurred_date IS NOT NULL
  GROUP BY ALL),
flagged AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY city, place ORDER BY day
                                  RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM daily)
SELECT city, place, CAST(sum(n) AS BIGINT) AS incidents,
       CAST(sum(CASE WHEN earlier > 0 THEN n ELSE n - 1 END) AS BIGINT) AS repeats,
       CAST(sum(CASE WHEN earlier > 0 THEN n ELSE n - 1 END) AS BIGINT) / CAST(sum(n) AS BIGINT) AS repeat_share
FROM flagged GROUP BY city, place
HAVING sum(CASE WHEN earlier > 0 THEN n ELSE n - 1 END) > 0
"""

LIVE_DAILY_COUNTS = f"""
SELECT occurred_date, city, crime_category, count(*) AS n FROM ({ENRICHED_THREE_CITY}) GROUP BY ALL
"""

TOP_PREMISES = f"""
SELECT source, CAST(position AS INTEGER) AS position, premise, n_est FROM (
  SELECT source, premise, n_est,
         row_number() OVER (PARTITION BY source ORDER BY n_est DESC, premise) AS position
  FROM (SELECT source, location_description AS premise, count(*) AS n_est FROM ({THREE_CITY_MASTER})
        WHERE location_description IS NOT NULL GROUP BY ALL))
WHERE position <= 20
"""

# Exact lag quantiles by rank (the query itself may approximate them).
REPORT_LAG_EXACT = f"""
SELECT city, count(*) AS n,
       quantile_disc(lag, 0.5) AS p50, quantile_disc(lag, 0.9) AS p90, quantile_disc(lag, 0.99) AS p99
FROM (SELECT city, CAST(report_dt - occurred_date AS INTEGER) AS lag FROM ({ENRICHED_THREE_CITY})
      WHERE report_dt IS NOT NULL AND occurred_date IS NOT NULL)
GROUP BY city
"""

# Row count of each published table of the three-city job.
STAR_MANIFEST = f"""
WITH curated AS ({THREE_CITY_CURATED_WITHOUT_NUMBER})
SELECT 'raw_lapd_early' AS "table", (SELECT count(*) FROM la_reports_early) AS "rows"
UNION ALL SELECT 'raw_lapd_recent', (SELECT count(*) FROM la_reports_recent)
UNION ALL SELECT 'raw_nypd', (SELECT count(*) FROM ny_complaints)
UNION ALL SELECT 'raw_cpd', (SELECT count(*) FROM chi_incidents)
UNION ALL SELECT 'master', (SELECT count(*) FROM curated)
UNION ALL SELECT 'curated', (SELECT count(*) FROM curated)
UNION ALL SELECT 'fact', (SELECT count(*) FROM curated)
UNION ALL SELECT 'dim_crime', (SELECT count(*) FROM (SELECT DISTINCT crime_code, crime_category,
                                                     weapon_category, source FROM curated))
UNION ALL SELECT 'dim_victim', (SELECT count(*) FROM (SELECT DISTINCT victim_age, victim_sex,
                                                      victim_race_group, victim_age_group FROM curated))
UNION ALL SELECT 'dim_suspect', (SELECT count(*) FROM (SELECT DISTINCT suspect_sex, suspect_race_group
                                                       FROM curated))
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude, city,
                                                        location_category FROM curated))
UNION ALL SELECT 'dim_jurisdiction', (SELECT count(*) FROM (SELECT DISTINCT jurisdiction FROM curated))
"""

CURATED_CATALOG_COLUMNS = """
SELECT * FROM (VALUES
  (1, 'report_date', 'date'), (2, 'occurred_date', 'date'), (3, 'occurred_time', 'string'),
  (4, 'crime_code', 'string'), (5, 'latitude', 'double'), (6, 'longitude', 'double'),
  (7, 'jurisdiction', 'string'), (8, 'arrest_made', 'string'), (9, 'victim_age', 'int'),
  (10, 'victim_sex', 'string'), (11, 'suspect_sex', 'string'), (12, 'source', 'string'),
  (13, 'crime_category', 'string'), (14, 'weapon_category', 'string'), (15, 'city', 'string'),
  (16, 'location_category', 'string'), (17, 'victim_race_group', 'string'), (18, 'case_num', 'bigint'),
  (19, 'suspect_race_group', 'string'), (20, 'victim_age_group', 'string'), (21, 'time_of_day', 'string')
) AS t(position, col_name, data_type)
"""

_LA_MASTER_WITH_RAW_AGE = LA_MASTER_ROWS.replace("'lapd' AS source", "'lapd' AS source, Vict_Age AS raw_age")

_QUALITY_ROWS = f"""
SELECT m.*,
       (report_date IS NOT NULL AND {_leading_date('report_date')} IS NULL) AS report_date_invalid,
       (occurrence_start_date IS NOT NULL AND {_leading_date('occurrence_start_date')} IS NULL)
           AS occurred_date_invalid,
       (latitude IS NULL OR longitude IS NULL) AS coordinates_missing,
       coalesce(latitude = 0 AND longitude = 0, false) AS coordinates_zero,
       (raw_age IS NOT NULL AND victim_age IS NULL) AS victim_age_invalid,
       ({_clock_hour(_OCCURRED_TIME)} IS NULL) AS time_invalid
FROM (
  SELECT * FROM ({_LA_MASTER_WITH_RAW_AGE})
  UNION ALL SELECT n.*, NULL FROM ({NY_MASTER_ROWS}) n
  UNION ALL SELECT c.*, NULL FROM ({CHI_MASTER_ROWS}) c) m
"""

FEED_QUALITY_REPORT = f"""
WITH q AS ({_QUALITY_ROWS}),
per_source AS (
  SELECT source, count(*) AS n,
         CAST(count_if(report_date_invalid) AS BIGINT) AS report_date_invalid,
         CAST(count_if(occurred_date_invalid) AS BIGINT) AS occurred_date_invalid,
         CAST(count_if(coordinates_missing) AS BIGINT) AS coordinates_missing,
         CAST(count_if(coordinates_zero) AS BIGINT) AS coordinates_zero,
         CAST(count_if(victim_age_invalid) AS BIGINT) AS victim_age_invalid,
         CAST(count_if(time_invalid) AS BIGINT) AS time_invalid,
         CAST(count(*) - count(DISTINCT case_id) AS BIGINT) AS repeated_case_ids
  FROM q GROUP BY source),
distinct_rows AS (
  SELECT source, count(*) AS d FROM (SELECT DISTINCT * EXCLUDE (raw_age, report_date_invalid,
      occurred_date_invalid, coordinates_missing, coordinates_zero, victim_age_invalid, time_invalid) FROM q)
  GROUP BY source)
SELECT source, "check", n AS rows_checked, rows_failed FROM (
  SELECT p.source, p.n, 'report_date_invalid' AS "check", report_date_invalid AS rows_failed FROM per_source p
  UNION ALL SELECT source, n, 'occurred_date_invalid', occurred_date_invalid FROM per_source
  UNION ALL SELECT source, n, 'coordinates_missing', coordinates_missing FROM per_source
  UNION ALL SELECT source, n, 'coordinates_zero', coordinates_zero FROM per_source
  UNION ALL SELECT source, n, 'victim_age_invalid', victim_age_invalid FROM per_source WHERE source = 'lapd'
  UNION ALL SELECT source, n, 'time_invalid', time_invalid FROM per_source
  UNION ALL SELECT p.source, p.n, 'duplicate_rows', CAST(p.n - d.d AS BIGINT) FROM per_source p
            JOIN distinct_rows d USING (source)
  UNION ALL SELECT source, n, 'repeated_case_ids', repeated_case_ids FROM per_source)
"""
