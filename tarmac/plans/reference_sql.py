"""Reference SQL (DuckDB dialect) for the warehouse jobs, used to test them.

Each statement runs over the five delivered tables registered as views under their own names
(``flight_records``, ``airport_list``, ``airline_seed``, ``faa_aircraft``, ``aircraft_catalog``)
and states what the matching job returns, written independently of the Spark plans. Jobs whose
result needs the manufacturer-name mapping (similarity search and clustering) have none.
"""

from __future__ import annotations

from tarmac.plans import rules as R
from tarmac.sources.readers import NA_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _nt(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _int(c: str) -> str:
    return f"CAST(trunc(CAST({_nt(c)} AS DOUBLE)) AS INTEGER)"


def _dbl(c: str) -> str:
    return f"CAST({_nt(c)} AS DOUBLE)"


def _guid(x: str) -> str:
    h = f"md5({x})"
    parts = [f"substr({h},{i},2)" for i in (7, 5, 3, 1)]
    return (
        "upper(" + "||".join(parts) + "||'-'||" + f"substr({h},11,2)||substr({h},9,2)" + "||'-'||"
        + f"substr({h},15,2)||substr({h},13,2)" + "||'-'||" + f"substr({h},17,4)" + "||'-'||"
        + f"substr({h},21,12))"
    )


_UNKNOWN = _guid("'UNKNOWN'")


def _case(expr: str, pairs, default: str, null_label: str | None = None) -> str:
    out = "CASE"
    if null_label is not None:
        out += f" WHEN {expr} IS NULL THEN '{null_label}'"
    for k, v in pairs:
        key = f"'{k}'" if isinstance(k, str) else str(k)
        out += f" WHEN {expr} = {key} THEN '{v}'"
    return out + f" ELSE '{default}' END"


def _sets(expr: str, groups, default: str) -> str:
    out = "CASE"
    for label, members in groups:
        vals = ", ".join(f"'{m}'" if isinstance(m, str) else str(m) for m in members)
        out += f" WHEN {expr} IN ({vals}) THEN '{label}'"
    return out + f" ELSE '{default}' END"


_FLIGHT_TYPES = [
    ("YEAR", "i"), ("MONTH", "i"), ("DAY", "i"), ("DAY_OF_WEEK", "i"), ("AIRLINE", "s"),
    ("FLIGHT_NUMBER", "i"), ("TAIL_NUMBER", "s"), ("ORIGIN_AIRPORT", "s"), ("DESTINATION_AIRPORT", "s"),
    ("SCHEDULED_DEPARTURE", "i"), ("DEPARTURE_DELAY", "d"), ("TAXI_OUT", "d"), ("AIR_TIME", "d"),
    ("DISTANCE", "i"), ("TAXI_IN", "d"), ("ARRIVAL_DELAY", "d"), ("DIVERTED", "i"), ("CANCELLED", "i"),
    ("CANCELLATION_REASON", "s"), ("AIR_SYSTEM_DELAY", "d"), ("SECURITY_DELAY", "d"),
    ("AIRLINE_DELAY", "d"), ("LATE_AIRCRAFT_DELAY", "d"), ("WEATHER_DELAY", "d"),
]


def _typed(c: str, t: str) -> str:
    return {"i": _int, "d": _dbl, "s": _nt}[t](c) + f" AS {c}"


RAW_FLIGHTS_SQL = "SELECT " + ", ".join(_typed(c, t) for c, t in _FLIGHT_TYPES) + " FROM flight_records"
RAW_FLIGHTS_WITH_FILES_SQL = (
    "SELECT " + ", ".join(_typed(c, t) for c, t in _FLIGHT_TYPES) + ", source_file, received_at FROM flight_records"
)
RAW_AIRPORTS_SQL = "SELECT " + ", ".join(
    _nt(c) + f" AS {c}" for c in ("IATA_CODE", "AIRPORT", "CITY", "STATE", "COUNTRY")) + " FROM airport_list"
RAW_AIRCRAFT_FAA_SQL = (
    f"SELECT {_nt('N_NUMBER')} AS N_NUMBER, {_nt('MFR')} AS MFR, {_nt('MODEL')} AS MODEL, "
    f"{_int('TYPE_ENG')} AS TYPE_ENG, {_nt('AC_WEIGHT')} AS AC_WEIGHT, {_int('NO_SEATS')} AS NO_SEATS FROM faa_aircraft"
)
RAW_AIRCRAFT_DB_SQL = "SELECT " + ", ".join(
    _nt(c) + f" AS {c}" for c in ("registration", "manufacturericao", "manufacturername", "model", "built")
) + " FROM aircraft_catalog"
AIRLINE_SEED_SQL = "SELECT NULLIF(IATA_CODE, '') AS IATA_CODE, NULLIF(AIRLINE, '') AS AIRLINE FROM airline_seed"

_TAIL = "upper(trim(substring(TAIL_NUMBER, 1, 30)))"

_STAGED_FLIGHT_COLUMNS = f"""
    YEAR AS Year, MONTH AS Month, DAY AS Day, DAY_OF_WEEK AS Day_Of_Week,
    substring(trim(AIRLINE), 1, 2) AS Airline_Code,
    substring(CAST(FLIGHT_NUMBER AS VARCHAR), 1, 10) AS Flight_Number,
    CASE WHEN TAIL_NUMBER IS NULL THEN NULL WHEN {_TAIL} LIKE 'N%' THEN {_TAIL} ELSE 'N' || {_TAIL} END AS Tail_Number,
    substring(trim(ORIGIN_AIRPORT), 1, 5) AS Origin_Airport_Code,
    substring(trim(DESTINATION_AIRPORT), 1, 5) AS Dest_Airport_Code,
    CAST((SCHEDULED_DEPARTURE % 10000) // 100 AS INTEGER) AS Scheduled_Hour,
    CAST(SCHEDULED_DEPARTURE % 100 AS INTEGER) AS Scheduled_Minute,
    DISTANCE AS Distance,
    CAST(AIR_TIME AS DECIMAL(10,2)) AS Air_Time,
    CAST(TAXI_OUT AS DECIMAL(10,2)) AS Taxi_Out,
    CAST(TAXI_IN AS DECIMAL(10,2)) AS Taxi_In,
    CAST(ARRIVAL_DELAY AS DECIMAL(10,2)) AS Arrival_Delay,
    CAST(DEPARTURE_DELAY AS DECIMAL(10,2)) AS Departure_Delay,
    CANCELLED <> 0 AS Is_Cancelled,
    DIVERTED <> 0 AS Is_Diverted,
    substring(trim(CANCELLATION_REASON), 1, 1) AS Cancellation_Reason_Code,
    CAST(AIR_SYSTEM_DELAY AS DECIMAL(10,2)) AS Air_System_Delay,
    CAST(SECURITY_DELAY AS DECIMAL(10,2)) AS Security_Delay,
    CAST(AIRLINE_DELAY AS DECIMAL(10,2)) AS Airline_Delay,
    CAST(LATE_AIRCRAFT_DELAY AS DECIMAL(10,2)) AS Late_Aircraft_Delay,
    CAST(WEATHER_DELAY AS DECIMAL(10,2)) AS Weather_Delay"""

_FAA_TAIL = "upper(trim(N_NUMBER))"
_BUILT = "trim(built)"
_YEAR_BUILT = f"""CASE
      WHEN regexp_full_match({_BUILT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN year(try_strptime({_BUILT}, '%Y-%m-%d'))
      WHEN regexp_full_match({_BUILT}, '[0-9]{{8}}') THEN year(try_strptime({_BUILT}, '%Y%m%d'))
      WHEN regexp_full_match({_BUILT}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN year(try_strptime({_BUILT}, '%m/%d/%Y'))
    END"""



def _SEASON_OF(m: str) -> str:
    return _sets(m, R.SEASONS, R.SEASON_OTHER)


def _TIME_OF(h: str) -> str:
    return _sets(h, R.TIME_CATEGORIES, R.TIME_OTHER)


# The warehouse as a chain of views: raw loads, staging, dimensions (aircraft without makers)
# and the initial fact.
WAREHOUSE_VIEWS_SQL = f"""
WITH raw_flights AS ({RAW_FLIGHTS_SQL}),
raw_airports AS ({RAW_AIRPORTS_SQL}),
raw_faa AS ({RAW_AIRCRAFT_FAA_SQL}),
raw_db AS ({RAW_AIRCRAFT_DB_SQL}),
airlines AS ({AIRLINE_SEED_SQL}),
stg_flights AS (SELECT {_STAGED_FLIGHT_COLUMNS} FROM raw_flights),
stg_airports AS (
  SELECT substring(trim(IATA_CODE), 1, 3) AS IATA_Code, substring(trim(AIRPORT), 1, 80) AS Airport_Name,
         substring(trim(CITY), 1, 40) AS City, substring(trim(STATE), 1, 2) AS State,
         substring(trim(COUNTRY), 1, 3) AS Country
  FROM raw_airports WHERE IATA_CODE IS NOT NULL),
stg_faa AS (
  SELECT substring(CASE WHEN {_FAA_TAIL} LIKE 'N%' THEN {_FAA_TAIL} ELSE 'N' || {_FAA_TAIL} END, 1, 10) AS Tail_Number,
         upper(trim(MFR)) AS Manufacturer_Raw, substring(upper(trim(MODEL)), 1, 20) AS Model,
         TYPE_ENG AS Engine_Type, NULLIF(NO_SEATS, 0) AS Seat_Count, upper(trim(AC_WEIGHT)) AS Weight_Class
  FROM raw_faa WHERE N_NUMBER IS NOT NULL),
db_us AS (
  SELECT *, rtrim(upper(replace(registration, '-', ''))) AS reg_key
  FROM raw_db
  WHERE registration IS NOT NULL AND upper(ltrim(registration)) LIKE 'N%'
    AND upper(trim(registration)) NOT IN ('NSERV', 'NGND', 'NTWR') AND NOT contains(registration, '+')),
db_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reg_key ORDER BY built DESC NULLS LAST, registration ASC NULLS LAST,
         manufacturername ASC NULLS LAST, manufacturericao ASC NULLS LAST, model ASC NULLS LAST) AS rn
  FROM db_us),
stg_db AS (
  SELECT substring(reg_key, 1, 10) AS Tail_Number, substring(upper(trim(model)), 1, 20) AS Model,
         CASE WHEN yb >= 1900 THEN yb END AS Year_Built, built, reg_key
  FROM (SELECT *, {_YEAR_BUILT} AS yb FROM db_ranked WHERE rn = 1)),
dim_airport AS (
  SELECT {_guid('IATA_Code')} AS Airport_SK, IATA_Code AS Airport_Code, Airport_Name, City, State, Country FROM stg_airports
  UNION ALL SELECT {_UNKNOWN}, 'UNKNOWN', 'Unknown', 'Unknown', 'Unknown', 'Unknown'),
dim_airline AS (
  SELECT {_guid('IATA_CODE')} AS Airline_SK, IATA_CODE AS Airline_Code, AIRLINE AS Airline_Name,
         {_sets('AIRLINE', R.CARRIER_TYPES, R.CARRIER_OTHER)} AS Carrier_Type
  FROM airlines WHERE IATA_CODE IN (SELECT Airline_Code FROM stg_flights WHERE Airline_Code IS NOT NULL)
  UNION ALL SELECT {_UNKNOWN}, 'UNKNOWN', 'Unknown', 'Unknown'),
flown_tails AS (SELECT DISTINCT Tail_Number FROM stg_flights WHERE Tail_Number IS NOT NULL),
aircraft_merged AS (
  SELECT coalesce(f.Tail_Number, d.Tail_Number) AS Tail_Number, d.Year_Built, f.Seat_Count, f.Engine_Type, f.Weight_Class
  FROM stg_faa f FULL OUTER JOIN stg_db d ON f.Tail_Number = d.Tail_Number),
dim_aircraft AS (
  SELECT {_guid('Tail_Number')} AS Aircraft_SK, Tail_Number, Year_Built, Seat_Count,
         {_case('Engine_Type', R.ENGINE_TYPES.items(), R.UNKNOWN_TEXT)} AS Engine_Type,
         {_case('Weight_Class', R.WEIGHT_CLASSES.items(), R.UNKNOWN_TEXT)} AS Weight_Class,
         CASE WHEN Year_Built IS NULL THEN 'Unknown' WHEN Year_Built < 1970 THEN 'Old (Pre-1970)'
              WHEN Year_Built <= 1999 THEN 'Legacy (1970-1999)' WHEN Year_Built <= 2015 THEN 'Modern (2000-2015)'
              ELSE 'Next-Gen (2016+)' END AS Year_Built_Category,
         CASE WHEN Seat_Count IS NULL OR Seat_Count = 0 THEN 'Unknown' WHEN Seat_Count <= 3 THEN 'Ultra Light (1-3 seats)'
              WHEN Seat_Count <= 20 THEN 'Light (4-20 seats)' WHEN Seat_Count <= 100 THEN 'Regional (21-100 seats)'
              WHEN Seat_Count <= 250 THEN 'Narrowbody (100-250 seats)' WHEN Seat_Count <= 400 THEN 'Widebody (250-400 seats)'
              ELSE 'Jumbo Jet (400+ seats)' END AS Seat_Count_Category
  FROM aircraft_merged WHERE Tail_Number IN (SELECT Tail_Number FROM flown_tails)
  UNION ALL SELECT {_UNKNOWN}, 'UNKNOWN', NULL, NULL, 'Unknown', 'Unknown', 'Unknown', 'Unknown'),
dim_cancellation_reason AS (
  SELECT {_guid("coalesce(Cancellation_Reason_Code, 'NOT_CANCELLED')")} AS CancelReason_SK,
         Cancellation_Reason_Code AS Reason_Code,
         {_case('Cancellation_Reason_Code', R.CANCELLATION_REASONS.items(), R.UNKNOWN_TEXT, R.NOT_CANCELLED_LABEL)} AS Reason_Description
  FROM (SELECT DISTINCT Cancellation_Reason_Code FROM stg_flights)),
dim_date AS (
  SELECT CAST(Year * 10000 + Month * 100 + Day AS INTEGER) AS Date_SK, Year, monthname(d) AS Month_Name, Day,
         CAST(quarter(d) AS INTEGER) AS Quarter, dayname(d) AS Day_Name,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS Is_Weekend, {_SEASON_OF('Month')} AS Season
  FROM (SELECT *, make_date(Year, Month, Day) AS d FROM (SELECT DISTINCT Year, Month, Day, Day_Of_Week FROM stg_flights
        WHERE Year IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL))),
dim_time AS (
  SELECT CAST(Scheduled_Hour * 100 + Scheduled_Minute AS INTEGER) AS Time_SK, Scheduled_Hour AS Hour,
         Scheduled_Minute AS Minute, {_TIME_OF('Scheduled_Hour')} AS Time_Category
  FROM (SELECT DISTINCT Scheduled_Hour, Scheduled_Minute FROM stg_flights
        WHERE Scheduled_Hour IS NOT NULL AND Scheduled_Minute IS NOT NULL)),
fact_flights AS (
  SELECT
    CAST(f.Year * 10000 + f.Month * 100 + f.Day AS VARCHAR) || '_' || lpad(CAST(f.Scheduled_Hour AS VARCHAR), 2, '0')
      || lpad(CAST(f.Scheduled_Minute AS VARCHAR), 2, '0') || '_' || f.Airline_Code || '_' || f.Flight_Number || '_'
      || f.Origin_Airport_Code || '_' || f.Dest_Airport_Code AS Flight_Business_Key,
    CAST(f.Year * 10000 + f.Month * 100 + f.Day AS INTEGER) AS Date_SK,
    CAST(f.Scheduled_Hour * 100 + f.Scheduled_Minute AS INTEGER) AS Time_SK,
    {_guid("coalesce(f.Airline_Code, 'UNKNOWN')")} AS Airline_SK,
    coalesce(o.Airport_SK, {_UNKNOWN}) AS OriginAirport_SK,
    coalesce(t.Airport_SK, {_UNKNOWN}) AS DestAirport_SK,
    coalesce(a.Aircraft_SK, {_UNKNOWN}) AS Aircraft_SK,
    {_guid("coalesce(f.Cancellation_Reason_Code, 'NOT_CANCELLED')")} AS CancelReason_SK,
    f.Flight_Number, f.Distance, f.Air_Time,
    CASE WHEN f.Is_Cancelled THEN NULL ELSE f.Taxi_Out END AS Taxi_Out,
    CASE WHEN f.Is_Cancelled THEN NULL ELSE f.Departure_Delay END AS Departure_Delay,
    CASE WHEN f.Is_Cancelled OR f.Is_Diverted THEN NULL ELSE f.Taxi_In END AS Taxi_In,
    CASE WHEN f.Is_Cancelled OR f.Is_Diverted THEN NULL ELSE f.Arrival_Delay END AS Arrival_Delay,
    CASE WHEN f.Is_Cancelled OR f.Is_Diverted THEN NULL ELSE CAST(coalesce(f.Weather_Delay, 0) AS DECIMAL(10,2)) END AS Weather_Delay,
    CASE WHEN f.Is_Cancelled OR f.Is_Diverted THEN NULL ELSE CAST(coalesce(f.Airline_Delay, 0) AS DECIMAL(10,2)) END AS Airline_Delay,
    CASE WHEN f.Is_Cancelled OR f.Is_Diverted THEN NULL ELSE CAST(coalesce(f.Late_Aircraft_Delay, 0) AS DECIMAL(10,2)) END AS Late_Aircraft_Delay,
    CASE WHEN f.Is_Cancelled OR f.Is_Diverted THEN NULL ELSE CAST(coalesce(f.Security_Delay, 0) AS DECIMAL(10,2)) END AS Security_Delay,
    CASE WHEN f.Is_Cancelled OR f.Is_Diverted THEN NULL ELSE CAST(coalesce(f.Air_System_Delay, 0) AS DECIMAL(10,2)) END AS Air_System_Delay,
    f.Is_Cancelled, f.Is_Diverted
  FROM stg_flights f
  LEFT JOIN dim_airport o ON f.Origin_Airport_Code = o.Airport_Code
  LEFT JOIN dim_airport t ON f.Dest_Airport_Code = t.Airport_Code
  LEFT JOIN (SELECT Aircraft_SK, Tail_Number FROM dim_aircraft) a ON f.Tail_Number = a.Tail_Number)
"""


def _over(select: str) -> str:
    return WAREHOUSE_VIEWS_SQL + select


_MEAN = "CAST(avg(CAST({c} AS DOUBLE)) AS DOUBLE)"

ONTIME_BY_AIRLINE_MONTH_SQL = _over("""
SELECT g.Airline_SK, a.Airline_Name, g.Year, g.Month, flights, cancelled, diverted, delayed, avg_arrival_delay, on_time_share
FROM (SELECT Airline_SK, CAST(Date_SK // 10000 AS INTEGER) AS Year, CAST((Date_SK // 100) % 100 AS INTEGER) AS Month,
             count(*) AS flights, count(*) FILTER (WHERE Is_Cancelled) AS cancelled,
             count(*) FILTER (WHERE Is_Diverted) AS diverted, count(*) FILTER (WHERE Arrival_Delay >= 15) AS delayed,
             avg(CAST(Arrival_Delay AS DOUBLE)) AS avg_arrival_delay,
             CASE WHEN count(Arrival_Delay) > 0 THEN (count(*) FILTER (WHERE Arrival_Delay < 15)) / count(Arrival_Delay) END AS on_time_share
      FROM fact_flights WHERE Date_SK IS NOT NULL GROUP BY 1, 2, 3) g
LEFT JOIN dim_airline a ON g.Airline_SK = a.Airline_SK""")

DELAY_CAUSE_TOTALS_SQL = _over("""
SELECT Airline_SK, CAST(Date_SK // 10000 AS INTEGER) AS Year, count(*) FILTER (WHERE Arrival_Delay >= 15) AS delayed_flights,
       CAST(sum(Weather_Delay) AS DECIMAL(20,2)) AS weather_minutes, CAST(sum(Airline_Delay) AS DECIMAL(20,2)) AS airline_minutes,
       CAST(sum(Late_Aircraft_Delay) AS DECIMAL(20,2)) AS late_aircraft_minutes,
       CAST(sum(Security_Delay) AS DECIMAL(20,2)) AS security_minutes, CAST(sum(Air_System_Delay) AS DECIMAL(20,2)) AS air_system_minutes
FROM fact_flights WHERE Date_SK IS NOT NULL GROUP BY 1, 2""")

CANCELLATIONS_BY_REASON_MONTH_SQL = _over("""
SELECT c.Year, c.Month, r.Reason_Description, count(*) AS cancelled, count(*) / max(m.n) AS share
FROM (SELECT CAST(Date_SK // 10000 AS INTEGER) AS Year, CAST((Date_SK // 100) % 100 AS INTEGER) AS Month, CancelReason_SK
      FROM fact_flights WHERE Date_SK IS NOT NULL AND Is_Cancelled) c
JOIN (SELECT CAST(Date_SK // 10000 AS INTEGER) AS Year, CAST((Date_SK // 100) % 100 AS INTEGER) AS Month, count(*) AS n
      FROM fact_flights WHERE Date_SK IS NOT NULL GROUP BY 1, 2) m ON c.Year = m.Year AND c.Month = m.Month
LEFT JOIN dim_cancellation_reason r ON c.CancelReason_SK = r.CancelReason_SK
GROUP BY 1, 2, 3""")

AIRPORT_DEPARTURE_DELAYS_SQL = _over("""
SELECT g.OriginAirport_SK, a.Airport_Code, departures, cancelled, avg_departure_delay, avg_taxi_out
FROM (SELECT OriginAirport_SK, count(*) AS departures, count(*) FILTER (WHERE Is_Cancelled) AS cancelled,
             avg(CAST(Departure_Delay AS DOUBLE)) AS avg_departure_delay, avg(CAST(Taxi_Out AS DOUBLE)) AS avg_taxi_out
      FROM fact_flights GROUP BY 1) g
LEFT JOIN (SELECT DISTINCT Airport_SK, Airport_Code FROM dim_airport) a ON g.OriginAirport_SK = a.Airport_SK""")

ROUTE_SUMMARY_SQL = _over("""
SELECT OriginAirport_SK, DestAirport_SK, count(*) AS flights, min(Distance) AS min_distance, max(Distance) AS max_distance,
       avg(CAST(Air_Time AS DOUBLE)) AS avg_air_time, avg(CAST(Arrival_Delay AS DOUBLE)) AS avg_arrival_delay
FROM fact_flights GROUP BY 1, 2""")

DELAY_BY_TIME_OF_DAY_SEASON_SQL = _over(f"""
SELECT {_TIME_OF('Time_SK // 100')} AS Time_Category, {_SEASON_OF('(Date_SK // 100) % 100')} AS Season,
       count(*) AS flights, avg(CAST(Arrival_Delay AS DOUBLE)) AS avg_arrival_delay,
       CASE WHEN count(Arrival_Delay) > 0 THEN (count(*) FILTER (WHERE Arrival_Delay >= 15)) / count(Arrival_Delay) END AS delayed_share
FROM fact_flights WHERE Time_SK IS NOT NULL AND Date_SK IS NOT NULL GROUP BY 1, 2""")

DELAY_BY_AIRCRAFT_AGE_SQL = _over("""
SELECT c.Year_Built_Category, count(*) AS flights, avg(CAST(f.Departure_Delay AS DOUBLE)) AS avg_departure_delay,
       avg(CAST(f.Arrival_Delay AS DOUBLE)) AS avg_arrival_delay
FROM fact_flights f JOIN (SELECT DISTINCT Aircraft_SK, Year_Built_Category FROM dim_aircraft) c ON f.Aircraft_SK = c.Aircraft_SK
GROUP BY 1""")

TAIL_UTILIZATION_SQL = _over("""
SELECT Tail_Number, count(*) AS flights, count(*) FILTER (WHERE Is_Cancelled) AS cancelled,
       CAST(coalesce(sum(Distance), 0) AS BIGINT) AS total_distance,
       CAST(min(Year * 10000 + Month * 100 + Day) AS INTEGER) AS first_date_sk,
       CAST(max(Year * 10000 + Month * 100 + Day) AS INTEGER) AS last_date_sk,
       count(DISTINCT Airline_Code) AS airlines
FROM stg_flights WHERE Tail_Number IS NOT NULL GROUP BY 1""")

TOP_DELAYED_ROUTES_SQL = _over("""
SELECT CAST(row_number() OVER (ORDER BY avg_arrival_delay DESC, Origin_Airport_Code, Dest_Airport_Code) AS INTEGER) AS rank,
       Origin_Airport_Code, Dest_Airport_Code, measured, avg_arrival_delay
FROM (SELECT Origin_Airport_Code, Dest_Airport_Code, count(*) AS measured, avg(CAST(Arrival_Delay AS DOUBLE)) AS avg_arrival_delay
      FROM stg_flights WHERE Origin_Airport_Code IS NOT NULL AND Dest_Airport_Code IS NOT NULL AND Arrival_Delay IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) >= 30)
ORDER BY rank LIMIT 10""")

HUB_MONTHLY_RANK_SQL = _over("""
SELECT * FROM (
  SELECT Year, Month, Origin_Airport_Code, departures,
         CAST(rank() OVER (PARTITION BY Year, Month ORDER BY departures DESC) AS INTEGER) AS rank
  FROM (SELECT Year, Month, Origin_Airport_Code, count(*) AS departures FROM stg_flights
        WHERE Year IS NOT NULL AND Month IS NOT NULL AND Origin_Airport_Code IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5""")

WEEKEND_VS_WEEKDAY_SQL = _over("""
SELECT CASE WHEN dayofweek(make_date(Date_SK // 10000, (Date_SK // 100) % 100, Date_SK % 100)) IN (0, 6) THEN 1 ELSE 0 END AS Is_Weekend,
       count(*) AS flights, (count(*) FILTER (WHERE Is_Cancelled)) / count(*) AS cancelled_share,
       avg(CAST(Arrival_Delay AS DOUBLE)) AS avg_arrival_delay
FROM fact_flights WHERE Date_SK IS NOT NULL GROUP BY 1""")

CARRIER_TYPE_SUMMARY_SQL = _over("""
SELECT coalesce(a.Carrier_Type, 'Unknown') AS Carrier_Type, count(*) AS flights,
       count(*) FILTER (WHERE f.Is_Cancelled) AS cancelled, avg(CAST(f.Arrival_Delay AS DOUBLE)) AS avg_arrival_delay
FROM fact_flights f LEFT JOIN dim_airline a ON f.Airline_SK = a.Airline_SK GROUP BY 1""")

_KEYS = [("dim_airport", "Airport_SK"), ("dim_airline", "Airline_SK"), ("dim_aircraft", "Aircraft_SK"),
         ("dim_date", "Date_SK"), ("dim_time", "Time_SK"), ("dim_cancellation_reason", "CancelReason_SK"),
         ("fact_flights", "Flight_Business_Key")]
_FKS = [("Date_SK", "dim_date", "Date_SK"), ("Time_SK", "dim_time", "Time_SK"), ("Airline_SK", "dim_airline", "Airline_SK"),
        ("OriginAirport_SK", "dim_airport", "Airport_SK"), ("DestAirport_SK", "dim_airport", "Airport_SK"),
        ("Aircraft_SK", "dim_aircraft", "Aircraft_SK"), ("CancelReason_SK", "dim_cancellation_reason", "CancelReason_SK")]
_ACCEPTED = [("dim_date", "Season", "'Spring','Summer','Autumn','Winter'", "Season"),
             ("dim_time", "Time_Category", "'Morning','Afternoon','Evening','Night'", "Time_Category"),
             ("dim_cancellation_reason", "Reason_Code", "'A','B','C','D'", "Reason_Code"),
             ("fact_flights", "Is_Cancelled", "'0','1'", "CASE WHEN Is_Cancelled THEN '1' WHEN NOT Is_Cancelled THEN '0' END"),
             ("fact_flights", "Is_Diverted", "'0','1'", "CASE WHEN Is_Diverted THEN '1' WHEN NOT Is_Diverted THEN '0' END")]
_CAUSES = "Weather_Delay, Airline_Delay, Late_Aircraft_Delay, Security_Delay, Air_System_Delay"
_ROW_RULES = {
    "check_seat_count": ("dim_aircraft", "Seat_Count IS NOT NULL AND Seat_Count <= 0", "Aircraft_SK, Tail_Number, Seat_Count"),
    "check_year_built": ("dim_aircraft", "Year_Built IS NOT NULL AND (Year_Built < 1900 OR Year_Built > 2024)",
                         "Aircraft_SK, Tail_Number, Year_Built"),
    "check_distance": ("fact_flights", "Distance IS NULL OR Distance <= 0", "Flight_Business_Key, Distance"),
    "check_cancelled_measures": ("fact_flights", "Is_Cancelled AND coalesce(Taxi_Out, Taxi_In, Arrival_Delay, Departure_Delay, "
                                 + _CAUSES + ") IS NOT NULL", "Flight_Business_Key"),
    "check_diverted_measures": ("fact_flights", "Is_Diverted AND coalesce(Taxi_In, Arrival_Delay, " + _CAUSES + ") IS NOT NULL",
                                "Flight_Business_Key"),
    "check_delay_sum": ("fact_flights", "Arrival_Delay >= 15 AND Arrival_Delay <> Weather_Delay + Airline_Delay + "
                        "Late_Aircraft_Delay + Security_Delay + Air_System_Delay",
                        "Flight_Business_Key, Arrival_Delay, " + _CAUSES),
    "check_minor_delays": ("fact_flights", "(Arrival_Delay < 15 OR Arrival_Delay IS NULL) AND (Weather_Delay <> 0 OR "
                           "Airline_Delay <> 0 OR Late_Aircraft_Delay <> 0 OR Security_Delay <> 0 OR Air_System_Delay <> 0)",
                           "Flight_Business_Key"),
}

ROW_RULE_SQL = {name: _over(f"SELECT {cols} FROM {t} WHERE {cond}") for name, (t, cond, cols) in _ROW_RULES.items()}

_NOT_NULL = _KEYS + [("fact_flights", c) for c, _, _ in _FKS]

WAREHOUSE_TEST_FAILURES_SQL = _over(" UNION ALL ".join(
    [f"SELECT 'unique_{t}_{c}' AS test_name, (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
     f"GROUP BY 1 HAVING count(*) > 1)) AS failures" for t, c in _KEYS]
    + [f"SELECT 'not_null_{t}_{c}', (SELECT count(*) FROM {t} WHERE {c} IS NULL)" for t, c in _NOT_NULL]
    + [f"SELECT 'relationships_fact_flights_{c}', (SELECT count(*) FROM fact_flights f WHERE f.{c} IS NOT NULL AND "
       f"NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{k} = f.{c}))" for c, p, k in _FKS]
    + [f"SELECT 'accepted_values_{t}_{c}', (SELECT count(DISTINCT v) FROM (SELECT {e} AS v FROM {t}) WHERE v IS NOT NULL "
       f"AND v NOT IN ({vals}))" for t, c, vals, e in _ACCEPTED]
    + [f"SELECT '{name}', (SELECT count(*) FROM {t} WHERE {cond})" for name, (t, cond, _) in _ROW_RULES.items()]
))

UNIQUE_KEY_VIOLATIONS_SQL = _over(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in _KEYS))

NOT_NULL_VIOLATIONS_SQL = _over("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, c in _NOT_NULL) + ") WHERE null_rows > 0")

ACCEPTED_VALUE_VIOLATIONS_SQL = _over(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, v AS value, count(*) AS occurrences "
    f"FROM (SELECT {e} AS v FROM {t}) WHERE v IS NOT NULL AND v NOT IN ({vals}) GROUP BY v" for t, c, vals, e in _ACCEPTED))

RELATIONSHIP_VIOLATIONS_SQL = _over(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(f.{c} AS VARCHAR) AS value, count(*) AS rows FROM fact_flights f "
    f"WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{k} = f.{c}) GROUP BY 2" for c, p, k in _FKS))

DUPLICATE_FLIGHT_KEYS_SQL = _over("""
, keyed AS (
  SELECT CAST(YEAR * 10000 + MONTH * 100 + DAY AS VARCHAR) || '_' || lpad(CAST((SCHEDULED_DEPARTURE % 10000) // 100 AS VARCHAR), 2, '0')
      || lpad(CAST(SCHEDULED_DEPARTURE % 100 AS VARCHAR), 2, '0') || '_' || substring(trim(AIRLINE), 1, 2) || '_'
      || substring(CAST(FLIGHT_NUMBER AS VARCHAR), 1, 10) || '_' || substring(trim(ORIGIN_AIRPORT), 1, 5) || '_'
      || substring(trim(DESTINATION_AIRPORT), 1, 5) AS Flight_Business_Key, r.*
  FROM (""" + RAW_FLIGHTS_WITH_FILES_SQL + """) r)
SELECT Flight_Business_Key, count(*) AS rows,
       count(DISTINCT (YEAR, MONTH, DAY, DAY_OF_WEEK, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT,
             DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, DEPARTURE_DELAY, TAXI_OUT, AIR_TIME, DISTANCE, TAXI_IN,
             ARRIVAL_DELAY, DIVERTED, CANCELLED, CANCELLATION_REASON, AIR_SYSTEM_DELAY, SECURITY_DELAY,
             AIRLINE_DELAY, LATE_AIRCRAFT_DELAY, WEATHER_DELAY)) AS versions,
       count(DISTINCT source_file) AS files
FROM keyed WHERE Flight_Business_Key IS NOT NULL GROUP BY 1 HAVING count(*) >= 2""")

DAILY_LOAD_LOG_SQL = _over("""
, files AS (
  SELECT row_number() OVER (ORDER BY min(received_at), source_file) AS load_no, source_file,
         min(received_at) AS received_at, count(*) AS received_rows
  FROM flight_records GROUP BY source_file)
, keyed AS (
  SELECT load_no, CAST(YEAR * 10000 + MONTH * 100 + DAY AS VARCHAR) || '_' || SCHEDULED_DEPARTURE % 10000 || '_'
      || substring(trim(AIRLINE), 1, 2) || '_' || substring(CAST(FLIGHT_NUMBER AS VARCHAR), 1, 10) || '_'
      || substring(trim(ORIGIN_AIRPORT), 1, 5) || '_' || substring(trim(DESTINATION_AIRPORT), 1, 5) AS k
  FROM (""" + RAW_FLIGHTS_WITH_FILES_SQL + """) r JOIN files USING (source_file))
, firsts AS (SELECT k, min(load_no) AS first_load FROM keyed WHERE k IS NOT NULL GROUP BY k)
SELECT load_no, source_file, received_at, received_rows,
       count(*) FILTER (WHERE first_load = load_no), count(*) FILTER (WHERE first_load < load_no), count(*) FILTER (WHERE k IS NULL),
       (SELECT count(*) FROM firsts WHERE first_load <= f.load_no)
FROM files f JOIN keyed USING (load_no) LEFT JOIN firsts USING (k) GROUP BY ALL""")

FLIGHTS_UNKNOWN_AIRCRAFT_SQL = _over("""
SELECT Tail_Number, count(*) AS flights, count(DISTINCT Airline_Code) AS airlines FROM stg_flights
WHERE Tail_Number IS NOT NULL AND Tail_Number NOT IN (SELECT Tail_Number FROM dim_aircraft) GROUP BY 1""")

UNKNOWN_AIRPORT_CODES_SQL = _over("""
SELECT code, count(*) FILTER (WHERE role = 'o') AS as_origin, count(*) FILTER (WHERE role = 'd') AS as_destination
FROM (SELECT Origin_Airport_Code AS code, 'o' AS role FROM stg_flights UNION ALL SELECT Dest_Airport_Code, 'd' FROM stg_flights)
WHERE code IS NOT NULL AND code NOT IN (SELECT Airport_Code FROM dim_airport) GROUP BY 1""")

ORPHAN_AIRLINE_CODES_SQL = _over("""
SELECT Airline_Code, count(*) AS flights FROM stg_flights
WHERE Airline_Code IS NOT NULL AND Airline_Code NOT IN (SELECT IATA_CODE FROM airlines WHERE IATA_CODE IS NOT NULL) GROUP BY 1""")

REPEATED_REGISTRATIONS_SQL = _over("""
SELECT g.reg_key AS registration_key, records, built_values, k.built AS kept_built
FROM (SELECT reg_key, count(*) AS records, count(DISTINCT built) AS built_values FROM db_us GROUP BY 1 HAVING count(*) >= 2) g
JOIN db_ranked k ON k.reg_key = g.reg_key AND k.rn = 1""")

FAA_DUPLICATE_TAILS_SQL = _over("""
SELECT d.Tail_Number, d.records, d.Tail_Number IN (SELECT Tail_Number FROM flown_tails) AS active,
       CASE WHEN d.Tail_Number IN (SELECT Tail_Number FROM flown_tails)
            THEN (SELECT count(*) FROM fact_flights f WHERE f.Aircraft_SK = """ + _guid("d.Tail_Number") + """) ELSE 0 END AS fact_rows
FROM (SELECT Tail_Number, count(*) AS records FROM stg_faa GROUP BY 1 HAVING count(*) >= 2) d""")

WEEKDAY_MISMATCHES_SQL = _over("""
SELECT CAST(Year * 10000 + Month * 100 + Day AS INTEGER) AS Date_SK,
       count(*) FILTER (WHERE Day_Of_Week IS NULL OR Day_Of_Week <> isodow(make_date(Year, Month, Day))) AS mismatched_rows,
       count(DISTINCT coalesce(CAST(Day_Of_Week AS VARCHAR), 'null')) AS weekdays
FROM stg_flights WHERE Year IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL GROUP BY 1 HAVING mismatched_rows > 0""")

RAW_NULL_TOKEN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, count(*) AS occurrences FROM flight_records "
    f"WHERE {c} IS NULL OR {c} IN ({_TOKENS}) GROUP BY 2" for c, _ in _FLIGHT_TYPES)

STAGED_SQL = {
    "load_raw_flights": RAW_FLIGHTS_SQL,
    "load_raw_airports": RAW_AIRPORTS_SQL,
    "load_raw_aircraft_faa": RAW_AIRCRAFT_FAA_SQL,
    "load_raw_aircraft_db": RAW_AIRCRAFT_DB_SQL,
    "load_airline_seed": AIRLINE_SEED_SQL,
    "stg_flights": _over("SELECT * FROM stg_flights"),
    "stg_airports": _over("SELECT * FROM stg_airports"),
    "dim_airport": _over("SELECT * FROM dim_airport"),
    "dim_airline": _over("SELECT * FROM dim_airline"),
    "dim_cancellation_reason": _over("SELECT * FROM dim_cancellation_reason"),
    "dim_date": _over("SELECT * FROM dim_date"),
    "dim_time": _over("SELECT * FROM dim_time"),
    "fact_flights_initial": _over("SELECT * FROM fact_flights"),
    "fact_flights_restart": _over("SELECT * FROM fact_flights"),
    "stream_stg_flights": _over("SELECT * FROM stg_flights"),
}

REACTIONARY_DELAYS_SQL = _over("""
SELECT Airline_Code, Year, Month, count(*) AS rotations,
       count(*) FILTER (WHERE prev_arrival >= 15) AS late_inbound,
       count(*) FILTER (WHERE prev_arrival >= 15 AND Departure_Delay >= 15) AS late_inbound_late_outbound,
       CASE WHEN count(*) FILTER (WHERE prev_arrival >= 15) > 0
            THEN (count(*) FILTER (WHERE prev_arrival >= 15 AND Departure_Delay >= 15))
                 / (count(*) FILTER (WHERE prev_arrival >= 15)) END AS propagation_share,
       CAST(sum(Departure_Delay) FILTER (WHERE prev_arrival >= 15) AS DOUBLE)
           / nullif(count(Departure_Delay) FILTER (WHERE prev_arrival >= 15), 0) AS avg_departure_delay_after_late_inbound,
       CAST(sum(Departure_Delay) FILTER (WHERE prev_arrival < 15) AS DOUBLE)
           / nullif(count(Departure_Delay) FILTER (WHERE prev_arrival < 15), 0) AS avg_departure_delay_after_on_time_inbound
FROM (
  SELECT Airline_Code, Year, Month, Origin_Airport_Code, Departure_Delay,
         lag(Dest_Airport_Code) OVER w AS prev_dest, lag(Arrival_Delay) OVER w AS prev_arrival
  FROM (SELECT DISTINCT Tail_Number, Year, Month, Day, Scheduled_Hour, Scheduled_Minute, Airline_Code, Flight_Number,
                        Origin_Airport_Code, Dest_Airport_Code, Arrival_Delay, Departure_Delay
        FROM stg_flights WHERE Tail_Number IS NOT NULL AND NOT Is_Cancelled AND NOT Is_Diverted) legs
  WINDOW w AS (PARTITION BY Tail_Number, Year, Month, Day
               ORDER BY Scheduled_Hour NULLS FIRST, Scheduled_Minute NULLS FIRST, Airline_Code NULLS FIRST,
                        Flight_Number NULLS FIRST, Origin_Airport_Code NULLS FIRST, Dest_Airport_Code NULLS FIRST,
                        Arrival_Delay NULLS FIRST, Departure_Delay NULLS FIRST)
) paired
WHERE prev_dest = Origin_Airport_Code
GROUP BY Airline_Code, Year, Month""")

# Real dates only: the text of a date that doesn't exist can't be cast.
_MIDNIGHT = "try_cast(format('{:04d}-{:02d}-{:02d}', Year, Month, Day) AS DATE) - DATE '1970-01-01'"

TAXI_QUEUE_CONGESTION_SQL = _over(f"""
, departures AS (
  SELECT DISTINCT Airline_Code, Flight_Number, Origin_Airport_Code AS o, Dest_Airport_Code, s, s + Departure_Delay AS p,
         s + Departure_Delay + Taxi_Out AS t, Taxi_Out
  FROM (SELECT *, ({_MIDNIGHT}) * 1440 + Scheduled_Hour * 60 + Scheduled_Minute AS s FROM stg_flights)
  WHERE s + Departure_Delay + Taxi_Out IS NOT NULL AND Origin_Airport_Code IS NOT NULL AND Is_Cancelled IS NOT TRUE)
, queues AS (
  SELECT o, Taxi_Out, (SELECT count(*) FROM departures b WHERE b.o = a.o AND b.p <= a.p AND b.t > a.p)
         - CASE WHEN t > p THEN 1 ELSE 0 END AS queue_length FROM departures a)
SELECT o, queue_length, count(*), CAST(sum(Taxi_Out) AS DOUBLE) / count(*) FROM queues GROUP BY ALL""")

RECOVERED_AIRPORT_CODES_SQL = _over("""
, slots AS (
  SELECT DISTINCT 'o' AS side, Airline_Code AS a, Flight_Number AS f, Scheduled_Hour AS h, Scheduled_Minute AS m, Origin_Airport_Code AS code FROM stg_flights
  UNION SELECT DISTINCT 'd', Airline_Code, Flight_Number, Scheduled_Hour, Scheduled_Minute, Dest_Airport_Code FROM stg_flights)
, shared AS (
  SELECT i.code AS id, c.code, count(*) AS n FROM slots i JOIN slots c USING (side, a, f, h, m)
  WHERE regexp_full_match(i.code, '[0-9]{5}') AND c.code IN (SELECT IATA_Code FROM stg_airports) GROUP BY ALL)
, best AS (SELECT id, first(code ORDER BY n DESC, code) AS code, max(n) AS n FROM shared GROUP BY id)
SELECT f.id, b.code, coalesce(b.n, 0), coalesce((SELECT max(n) FROM shared s WHERE s.id = f.id AND s.code <> b.code), 0), f.flights
FROM (SELECT id, count(*) AS flights
      FROM (SELECT Origin_Airport_Code AS id FROM stg_flights
            UNION ALL SELECT Dest_Airport_Code FROM stg_flights WHERE Dest_Airport_Code IS DISTINCT FROM Origin_Airport_Code)
      WHERE regexp_full_match(id, '[0-9]{5}') GROUP BY id) f LEFT JOIN best b ON b.id = f.id""")

ROUTE_CARRIER_SHARE_SQL = _over("""
SELECT Origin_Airport_Code, Dest_Airport_Code, Year, Month, Airline_Code, flights, delayed,
       flights / sum(flights) OVER r AS flight_share,
       CASE WHEN sum(delayed) OVER r > 0 THEN delayed / sum(delayed) OVER r END AS delayed_share
FROM (SELECT Origin_Airport_Code, Dest_Airport_Code, Year, Month, Airline_Code, count(*) AS flights,
             count(*) FILTER (WHERE Arrival_Delay >= 15) AS delayed
      FROM stg_flights GROUP BY ALL) g
WINDOW r AS (PARTITION BY Origin_Airport_Code, Dest_Airport_Code, Year, Month)""")


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result the SQL states exactly."""
    q = dict(STAGED_SQL)
    q.update({
        "ontime_by_airline_month": ONTIME_BY_AIRLINE_MONTH_SQL,
        "delay_cause_totals": DELAY_CAUSE_TOTALS_SQL,
        "cancellations_by_reason_month": CANCELLATIONS_BY_REASON_MONTH_SQL,
        "airport_departure_delays": AIRPORT_DEPARTURE_DELAYS_SQL,
        "route_summary": ROUTE_SUMMARY_SQL,
        "delay_by_time_of_day_season": DELAY_BY_TIME_OF_DAY_SEASON_SQL,
        "delay_by_aircraft_age": DELAY_BY_AIRCRAFT_AGE_SQL,
        "tail_utilization": TAIL_UTILIZATION_SQL,
        "top_delayed_routes": TOP_DELAYED_ROUTES_SQL,
        "reactionary_delays": REACTIONARY_DELAYS_SQL,
        "taxi_queue_congestion": TAXI_QUEUE_CONGESTION_SQL,
        "recover_airport_codes": RECOVERED_AIRPORT_CODES_SQL,
        "route_carrier_share": ROUTE_CARRIER_SHARE_SQL,
        "hub_monthly_rank": HUB_MONTHLY_RANK_SQL,
        "weekend_vs_weekday": WEEKEND_VS_WEEKDAY_SQL,
        "carrier_type_summary": CARRIER_TYPE_SUMMARY_SQL,
        "warehouse_checks": WAREHOUSE_TEST_FAILURES_SQL,
        "check_unique_keys": UNIQUE_KEY_VIOLATIONS_SQL,
        "check_not_null_keys": NOT_NULL_VIOLATIONS_SQL,
        "check_accepted_values": ACCEPTED_VALUE_VIOLATIONS_SQL,
        "check_relationships": RELATIONSHIP_VIOLATIONS_SQL,
        "daily_warehouse_loads": DAILY_LOAD_LOG_SQL,
        "duplicate_flight_keys": DUPLICATE_FLIGHT_KEYS_SQL,
        "flights_unknown_aircraft": FLIGHTS_UNKNOWN_AIRCRAFT_SQL,
        "unknown_airport_codes": UNKNOWN_AIRPORT_CODES_SQL,
        "orphan_airline_codes": ORPHAN_AIRLINE_CODES_SQL,
        "repeated_registrations": REPEATED_REGISTRATIONS_SQL,
        "faa_duplicate_tails": FAA_DUPLICATE_TAILS_SQL,
        "weekday_mismatches": WEEKDAY_MISMATCHES_SQL,
        "raw_null_token_counts": RAW_NULL_TOKEN_COUNTS_SQL,
    })
    q.update(ROW_RULE_SQL)
    return q
