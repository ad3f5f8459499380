"""SQL equivalents of the jobs, in DuckDB's dialect, over the input tables as views.

Each constant states in plain SQL what one job returns, with the same
rules as the Spark code: ids and times conformed the same way, exact
decimal means rounded half away from zero, NaN lowest in orderings, and
the same surviving copy of a repeated reading. Tests run the constants in
DuckDB and compare with the Spark jobs. They are written for clarity, not
speed; the Spark jobs are what runs at scale.
"""

from __future__ import annotations

# The five supported pollutants, as an SQL list.
_POLLUTANTS = "('pm25', 'pm10', 'no2', 'co', 'o3')"
_TIME_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"


def _strip(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _blank(c: str) -> str:
    return f"coalesce({_strip(c)}, '') = ''"


def _int_id(c: str) -> str:
    t = _strip(c)
    return (
        rf"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]*)?') "
        rf"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _reading_time(c: str) -> str:
    offset_minutes = (
        f"(CASE WHEN substr({c}, 20, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({c}, 21, 2) AS INTEGER) * 60 + CAST(substr({c}, 24, 2) AS INTEGER))"
    )
    return (
        f"CASE WHEN regexp_full_match({c}, '{_TIME_TEXT}') THEN "
        f"try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') - "
        f"to_minutes(CAST(CASE WHEN substr({c}, 20) = 'Z' THEN 0 ELSE {offset_minutes} END AS BIGINT)) END"
    )


def _pollutant(c: str) -> str:
    return f"CASE WHEN lower(trim({c})) = 'pm2.5' THEN 'pm25' ELSE lower(trim({c})) END"


def _units(v: str) -> str:
    """A finite double as an exact integer count of 1e-18 units of its shortest decimal text."""
    return (
        f"CASE WHEN isfinite({v}) THEN CAST(replace(CAST(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,18)) "
        f"AS VARCHAR), '.', '') AS HUGEINT) END"
    )


def _special(v: str) -> str:
    return (
        f"WHEN count_if(isnan({v})) > 0 THEN 'NaN'::DOUBLE "
        f"WHEN count_if({v} = 'inf'::DOUBLE) > 0 AND count_if({v} = '-inf'::DOUBLE) > 0 THEN 'NaN'::DOUBLE "
        f"WHEN count_if({v} = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE "
        f"WHEN count_if({v} = '-inf'::DOUBLE) > 0 THEN '-inf'::DOUBLE "
    )


def _mean(v: str, scale: int | None = None) -> str:
    """Exact mean of a group's values; rounded half away from zero when `scale` is given."""
    s = f"sum({_units(v)})"
    if scale is None:
        finite = f"CAST({s} AS DOUBLE) / 1e18 / count({v})"
    else:
        half = f"CAST({10 ** (18 - scale)} AS HUGEINT) * count({v})"
        finite = f"sign({s}) * ((2 * abs({s}) + {half}) // (2 * {half})) / {float(10 ** scale)}"
    return f"(CASE {_special(v)}WHEN count({v}) > 0 THEN CAST({finite} AS DOUBLE) END)"


SCOPE_CTE = f"""
scope AS (
  SELECT {_strip('location_id')} AS location_id, {_strip('city')} AS city, upper({_strip('country')}) AS country
  FROM station_registry
  WHERE NOT ({_blank('location_id')}) AND NOT ({_blank('city')}) AND NOT ({_blank('country')})
),
scope_int AS (
  SELECT {_int_id('location_id')} AS location_id, city, country FROM scope
  WHERE {_int_id('location_id')} IS NOT NULL
)"""

CONFORMED_CTE = f"""
conformed AS (
  SELECT {_int_id('location_id')} AS location_id, {_int_id('sensors_id')} AS sensor_id,
         trim(location) AS location_name, {_pollutant('parameter')} AS pollutant,
         value AS measurement_value, trim(units) AS measurement_unit,
         {_reading_time('datetime')} AS measurement_datetime,
         lat AS latitude, lon AS longitude, source_file, datetime AS raw_datetime
  FROM aq_readings
)"""

SILVER_CTE = f"""{SCOPE_CTE},{CONFORMED_CTE},
kept AS (
  SELECT s.city, s.country, c.location_id, c.location_name, c.sensor_id, c.pollutant,
         c.measurement_value, c.measurement_unit, c.measurement_datetime,
         CAST(c.measurement_datetime AS DATE) AS measurement_date, c.latitude, c.longitude,
         current_date AS batch_date, c.source_file, c.raw_datetime
  FROM conformed c JOIN scope_int s ON c.location_id = s.location_id
  WHERE c.measurement_datetime IS NOT NULL AND c.measurement_value IS NOT NULL
    AND c.pollutant IN {_POLLUTANTS}
),
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY city, location_id, measurement_datetime, pollutant, measurement_value
      ORDER BY country NULLS FIRST, location_name NULLS FIRST, sensor_id NULLS FIRST,
               measurement_unit NULLS FIRST, measurement_date NULLS FIRST, latitude NULLS FIRST,
               longitude NULLS FIRST, batch_date NULLS FIRST, source_file NULLS FIRST) AS rn
    FROM kept)
  WHERE rn = 1
),
staging AS (SELECT * FROM silver)"""

_SILVER_COLUMNS = (
    "city, country, location_id, location_name, sensor_id, pollutant, measurement_value, "
    "measurement_unit, measurement_datetime, measurement_date, latitude, longitude, batch_date, source_file"
)

LOAD_SCOPE_SQL = f"WITH {SCOPE_CTE} SELECT location_id, city, country FROM scope"

SILVER_READINGS_SQL = f"WITH {SILVER_CTE} SELECT {_SILVER_COLUMNS} FROM silver"

STAGING_READINGS_SQL = f"""WITH {SILVER_CTE}
SELECT city, country, measurement_datetime, measurement_date, location_id, location_name, sensor_id,
       latitude, longitude, pollutant, measurement_value, measurement_unit, batch_date, source_file
FROM silver"""

SILVER_ROWS_PER_CITY_SQL = f"""WITH {SILVER_CTE}
SELECT city, count(*) AS readings FROM silver GROUP BY city ORDER BY city"""

FACT_ROW_COUNT_SQL = f"WITH {SILVER_CTE} SELECT count(*) AS row_count FROM silver"

DAILY_POLLUTANT_TRENDS_SQL = f"""WITH {SILVER_CTE}
SELECT measurement_date, city, country, pollutant,
       {_mean('measurement_value', 3)} AS avg_measurement_value,
       max(measurement_value) AS max_measurement_value, count(*) AS measurement_count
FROM staging GROUP BY ALL"""

DAILY_PM25_BY_CITY_SQL = f"""WITH {SILVER_CTE}
SELECT measurement_date, city, country, {_mean('measurement_value', 3)} AS avg_pm25,
       max(measurement_value) AS max_pm25, count(*) AS measurement_count
FROM staging WHERE pollutant = 'pm25' GROUP BY ALL"""

CITY_COMPARISON_SQL = f"""WITH {SILVER_CTE}
SELECT city, country,
       {_mean("CASE WHEN pollutant = 'pm25' THEN measurement_value END", 3)} AS avg_pm25,
       {_mean("CASE WHEN pollutant = 'pm10' THEN measurement_value END", 3)} AS avg_pm10,
       {_mean("CASE WHEN pollutant = 'no2' THEN measurement_value END", 3)} AS avg_no2,
       max(measurement_date) AS latest_measurement_date, count(*) AS measurement_count
FROM staging GROUP BY ALL"""

UNMEASURED_COMPARISON_CITIES_SQL = f"""WITH {SILVER_CTE},
cmp AS (
  SELECT city, country,
         {_mean("CASE WHEN pollutant = 'pm25' THEN measurement_value END", 3)} AS avg_pm25,
         {_mean("CASE WHEN pollutant = 'pm10' THEN measurement_value END", 3)} AS avg_pm10,
         {_mean("CASE WHEN pollutant = 'no2' THEN measurement_value END", 3)} AS avg_no2,
         count(*) AS measurement_count
  FROM staging GROUP BY ALL)
SELECT * FROM cmp WHERE coalesce(avg_pm25, avg_pm10, avg_no2) IS NULL"""

EXACT_POLLUTANT_DISTRIBUTION_SQL = f"""WITH {SILVER_CTE},
ordered AS (
  SELECT city, country, pollutant, measurement_value,
         row_number() OVER (PARTITION BY city, country, pollutant
                            ORDER BY isnan(measurement_value) DESC, measurement_value) AS pos,
         count(*) OVER (PARTITION BY city, country, pollutant) AS n
  FROM staging),
picked AS (
  SELECT city, country, pollutant,
         max(CASE WHEN pos = ceil(0.5 * n) THEN measurement_value END) AS median_measurement_value,
         max(CASE WHEN pos = ceil(0.95 * n) THEN measurement_value END) AS p95_measurement_value
  FROM ordered GROUP BY ALL),
stats AS (
  SELECT city, country, pollutant, {_mean('measurement_value', 3)} AS avg_measurement_value,
         count(*) AS measurement_count
  FROM staging GROUP BY ALL)
SELECT s.city, s.country, s.pollutant, s.avg_measurement_value, p.median_measurement_value,
       p.p95_measurement_value, s.measurement_count
FROM stats s JOIN picked p USING (city, country, pollutant)"""

TOP_READINGS_PER_CITY_POLLUTANT_SQL = f"""WITH {SILVER_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY city, pollutant
    ORDER BY isnan(measurement_value) ASC, measurement_value DESC, measurement_datetime DESC,
             location_id ASC, sensor_id ASC NULLS FIRST, country ASC NULLS FIRST,
             location_name ASC NULLS FIRST, measurement_unit ASC NULLS FIRST) AS rnk
  FROM staging)
SELECT measurement_datetime, measurement_date, city, country, location_name, pollutant,
       measurement_value, measurement_unit, CAST(rnk AS BIGINT) AS city_pollutant_rank
FROM ranked WHERE rnk <= 10"""

CITY_DIMENSION_SQL = f"""WITH {SILVER_CTE}
SELECT city, country, count(DISTINCT location_id) AS station_count,
       {_mean('latitude', 6)} AS avg_latitude, {_mean('longitude', 6)} AS avg_longitude
FROM silver GROUP BY ALL"""

POLLUTANT_DIMENSION_SQL = f"""WITH {SILVER_CTE}
SELECT pollutant, min(measurement_unit) AS measurement_unit FROM silver GROUP BY ALL"""

_OUTCOME = f"""CASE WHEN c.location_id IS NULL THEN 'bad_location_id'
            WHEN i.location_id IS NULL THEN 'unknown_location'
            WHEN c.measurement_datetime IS NULL THEN 'bad_datetime'
            WHEN c.measurement_value IS NULL THEN 'null_value'
            WHEN c.pollutant IS NULL OR c.pollutant NOT IN {_POLLUTANTS} THEN 'unsupported_pollutant'
            ELSE 'passed' END"""

_CLASSIFIED_CTE = f"""{SCOPE_CTE},
raw AS (SELECT *, {_int_id('location_id')} AS _loc, {_reading_time('datetime')} AS _ts,
               {_pollutant('parameter')} AS _pollutant FROM aq_readings),
ids AS (SELECT DISTINCT location_id FROM scope_int),
classified AS (
  SELECT r.location_id, r.sensors_id, r.location, r.datetime, r.lat, r.lon, r.parameter, r.units,
         r.value, r.source_file,
         {_OUTCOME.replace('c.location_id', 'r._loc').replace('c.measurement_datetime', 'r._ts')
                  .replace('c.measurement_value', 'r.value').replace('c.pollutant', 'r._pollutant')} AS outcome
  FROM raw r LEFT JOIN ids i ON r._loc = i.location_id)"""

REJECTED_READINGS_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, source_file,
       outcome AS reason
FROM classified WHERE outcome <> 'passed'"""

READINGS_PER_OUTCOME_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT outcome, count(*) AS rows FROM classified GROUP BY outcome"""

_UNFILTERED_CTE = f"""{SCOPE_CTE},{CONFORMED_CTE},
unfiltered AS (
  SELECT s.city, c.location_id, c.measurement_datetime, c.pollutant, c.measurement_value
  FROM conformed c LEFT JOIN scope_int s ON c.location_id = s.location_id)"""

RAW_DUPLICATE_READINGS_SQL = f"""WITH {_UNFILTERED_CTE},
per_key AS (SELECT count(*) AS n FROM unfiltered
            GROUP BY city, location_id, measurement_datetime, pollutant, measurement_value)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_keys,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_count
FROM per_key"""

RAW_MISSING_KEY_VALUES_SQL = f"""WITH {_UNFILTERED_CTE}
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count FROM unfiltered
UNION ALL SELECT 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM unfiltered
UNION ALL SELECT 'measurement_datetime', count(*) FILTER (WHERE measurement_datetime IS NULL) FROM unfiltered
UNION ALL SELECT 'pollutant', count(*) FILTER (WHERE pollutant IS NULL) FROM unfiltered
UNION ALL SELECT 'measurement_value',
  count(*) FILTER (WHERE measurement_value IS NULL OR isnan(measurement_value)) FROM unfiltered"""

PARAMETER_SPELLINGS_SQL = f"""
SELECT parameter AS raw_parameter, {_pollutant('parameter')} AS pollutant,
       coalesce({_pollutant('parameter')} IN {_POLLUTANTS}, false) AS supported, count(*) AS row_count
FROM aq_readings GROUP BY ALL"""

UNSUPPORTED_QUANTITIES_SQL = f"""
SELECT {_pollutant('parameter')} AS pollutant, count(*) AS rows FROM aq_readings
WHERE {_pollutant('parameter')} IS NOT NULL AND {_pollutant('parameter')} NOT IN {_POLLUTANTS}
GROUP BY ALL"""

CITY_COVERAGE_GAPS_SQL = f"""WITH {SILVER_CTE},
observed AS (SELECT DISTINCT city FROM silver WHERE city IS NOT NULL),
expected AS (SELECT DISTINCT city FROM scope)
SELECT city, 'missing' AS side FROM expected WHERE city NOT IN (SELECT city FROM observed)
UNION ALL
SELECT city, 'unexpected' FROM observed WHERE city NOT IN (SELECT city FROM expected)"""

# --- Ingest selection -------------------------------------------------------------------------

_AS_OF = "DATE '2026-03-10'"

_IDS_CTE = f"""ids AS (
  SELECT DISTINCT {_strip('location_id')} AS location_id FROM station_registry
  WHERE NOT ({_blank('location_id')}))"""

_PARTITIONS_CTE = f"""{_IDS_CTE},
months AS (
  SELECT unnest(generate_series(make_date(year({_AS_OF}) - 2, 1, 1), date_trunc('month', {_AS_OF})::DATE,
                                INTERVAL 1 MONTH))::DATE AS m),
partitions AS (
  SELECT i.location_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
  FROM ids i, months)"""

BACKFILL_MONTHS_SQL = f"WITH {_PARTITIONS_CTE} SELECT location_id, year, month FROM partitions"

_CANDIDATES_CTE = f"""{_PARTITIONS_CTE},
candidates AS (
  SELECT a.object_key, p.location_id, p.year, p.month, a.size_bytes
  FROM archive_objects a JOIN partitions p
    ON starts_with(a.object_key, 'records/csv.gz/locationid=' || p.location_id || '/year='
                   || lpad(CAST(p.year AS VARCHAR), 4, '0') || '/month=' || lpad(CAST(p.month AS VARCHAR), 2, '0') || '/')
  WHERE ends_with(a.object_key, '.csv.gz'))"""

BACKFILL_FILES_SQL = f"WITH {_CANDIDATES_CTE} SELECT object_key, location_id, year, month FROM candidates"

FILES_TO_LAND_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT object_key, size_bytes FROM candidates
WHERE object_key NOT IN (SELECT object_key FROM landed_files)"""

BACKFILL_SELECTION_SQL = f"""WITH {_CANDIDATES_CTE}
SELECT object_key, location_id, year, month,
       object_key IN (SELECT object_key FROM landed_files) AS already_landed
FROM candidates"""

_LATEST_CTE = f"""{_IDS_CTE},
latest AS (
  SELECT i.location_id, max(a.object_key) AS object_key
  FROM archive_objects a JOIN ids i
    ON (starts_with(a.object_key, 'records/csv.gz/locationid=' || i.location_id || '/year=' || year({_AS_OF}) || '/')
        OR starts_with(a.object_key, 'records/csv.gz/locationid=' || i.location_id || '/year=' || (year({_AS_OF}) - 1) || '/'))
  WHERE ends_with(a.object_key, '.csv.gz')
  GROUP BY i.location_id)"""

NEWEST_FILE_PER_STATION_SQL = f"WITH {_LATEST_CTE} SELECT location_id, object_key FROM latest"

DAILY_SELECTION_SQL = f"""WITH {_LATEST_CTE}
SELECT location_id, object_key, object_key NOT IN (SELECT object_key FROM landed_files) AS needs_landing
FROM latest"""

STATIONS_WITHOUT_FILES_SQL = f"""
WITH reg AS (
  SELECT DISTINCT {_strip('location_id')} AS location_id, {_strip('city')} AS city, {_strip('country')} AS country
  FROM station_registry WHERE NOT ({_blank('location_id')}))
SELECT * FROM reg r WHERE NOT EXISTS (
  SELECT 1 FROM landed_files l
  WHERE starts_with(l.object_key, 'records/csv.gz/locationid=' || r.location_id || '/')
    AND ends_with(l.object_key, '.csv.gz'))"""

FILE_COUNTS_PER_MONTH_SQL = f"""WITH {_CANDIDATES_CTE},
per_month AS (
  SELECT p.location_id, p.year, p.month, count(c.object_key) AS files_scanned,
         count(c.object_key) FILTER (WHERE c.object_key NOT IN (SELECT object_key FROM landed_files)) AS files_downloaded
  FROM partitions p LEFT JOIN candidates c USING (location_id, year, month)
  GROUP BY ALL)
SELECT 'month' AS level, location_id, year, month, CAST(files_scanned AS BIGINT) AS files_scanned,
       CAST(files_downloaded AS BIGINT) AS files_downloaded FROM per_month
UNION ALL
SELECT 'station', location_id, NULL, NULL, CAST(sum(files_scanned) AS BIGINT), CAST(sum(files_downloaded) AS BIGINT)
FROM per_month GROUP BY location_id
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(coalesce(sum(files_scanned), 0) AS BIGINT),
       CAST(coalesce(sum(files_downloaded), 0) AS BIGINT) FROM per_month"""

_KEY_RE = r"^records/csv\.gz/locationid=([0-9]+)/year=([0-9]{4})/month=([0-9]{2})/[^/]+$"

STATION_FILE_LISTING_SQL = f"""
WITH sides AS (
  SELECT 'archive' AS side, object_key, size_bytes FROM archive_objects
  UNION ALL SELECT 'landed', object_key, size_bytes FROM landed_files)
SELECT side, object_key,
       TRY_CAST(regexp_extract(object_key, '{_KEY_RE}', 1) AS BIGINT) AS location_id,
       CAST(regexp_extract(object_key, '{_KEY_RE}', 2) AS INTEGER) AS year,
       CAST(regexp_extract(object_key, '{_KEY_RE}', 3) AS INTEGER) AS month,
       max(size_bytes) AS size_bytes
FROM sides
WHERE ends_with(object_key, '.csv.gz') AND regexp_matches(object_key, '{_KEY_RE}')
GROUP BY ALL"""

LANDED_VERSUS_ARCHIVE_SQL = """
WITH a AS (SELECT object_key, max(size_bytes) AS archive_size FROM archive_objects GROUP BY object_key),
l AS (SELECT object_key, arg_max(size_bytes, (landed_at, size_bytes)) AS landed_size, count(*) AS landings
      FROM landed_files GROUP BY object_key)
SELECT coalesce(a.object_key, l.object_key) AS object_key, a.archive_size, l.landed_size,
       coalesce(l.landings, 0) AS landings,
       CASE WHEN l.object_key IS NULL THEN 'not_landed'
            WHEN a.object_key IS NULL THEN 'gone_upstream'
            WHEN a.archive_size IS DISTINCT FROM l.landed_size THEN 'size_mismatch'
            ELSE 'match' END AS status
FROM a FULL OUTER JOIN l ON a.object_key = l.object_key"""

LANDED_FILE_PROFILE_SQL = f"""
WITH files AS (SELECT DISTINCT object_key FROM landed_files WHERE ends_with(object_key, '.csv.gz')),
per_file AS (
  SELECT source_file AS object_key, count(*) AS row_count,
         count(*) FILTER (WHERE ({_reading_time('datetime')}) IS NULL) AS bad_time_rows,
         min({_reading_time('datetime')}) AS min_time, max({_reading_time('datetime')}) AS max_time
  FROM aq_readings GROUP BY source_file)
SELECT f.object_key,
       try_strptime(nullif(regexp_extract(f.object_key, '([0-9]{{8}})(\\.[^/.]+)*$', 1), ''), '%Y%m%d')::DATE AS file_day,
       coalesce(p.row_count, 0) AS row_count, coalesce(p.bad_time_rows, 0) AS bad_time_rows,
       p.min_time, p.max_time
FROM files f LEFT JOIN per_file p USING (object_key)"""

REGISTRY_CHECKS_SQL = f"""
WITH r AS (SELECT {_strip('location_id')} AS id, {_strip('city')} AS city, {_strip('country')} AS country
           FROM station_registry)
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE coalesce(id, '') = '') AS blank_id_rows,
       count(*) FILTER (WHERE coalesce(city, '') = '' OR coalesce(country, '') = '') AS blank_city_or_country_rows,
       count(*) FILTER (WHERE coalesce(id, '') <> '') - count(DISTINCT CASE WHEN coalesce(id, '') <> '' THEN id END)
         AS repeated_id_rows,
       count(DISTINCT CASE WHEN coalesce(city, '') <> '' AND coalesce(country, '') <> ''
                           THEN replace(lower(upper(city)), 'ß', 'ss') || chr(0) || upper(country) END) AS distinct_city_country
FROM r"""

# The registry checks with the default expectation of five registry rows.
REGISTRY_VALIDATION_SQL = f"""
WITH checks AS ({REGISTRY_CHECKS_SQL})
SELECT *, blank_id_rows = 0 AND blank_city_or_country_rows = 0 AND repeated_id_rows = 0
          AND row_count = 5 AND distinct_city_country = 5 AS valid
FROM checks"""

_COMPARABLE = f"""
  SELECT DISTINCT {_strip('location_id')} AS location_id, replace(lower(upper({_strip('city')})), 'ß', 'ss') AS city,
         upper({_strip('country')}) AS country
  FROM {{table}}
  WHERE NOT ({_blank('location_id')}) AND NOT ({_blank('city')}) AND NOT ({_blank('country')})"""

SNAPSHOT_DIFFERENCES_SQL = f"""
WITH reg AS ({_COMPARABLE.format(table='station_registry')}),
snap AS ({_COMPARABLE.format(table='registry_snapshot')})
SELECT 'registry_only' AS side, * FROM (SELECT * FROM reg EXCEPT SELECT * FROM snap)
UNION ALL
SELECT 'snapshot_only' AS side, * FROM (SELECT * FROM snap EXCEPT SELECT * FROM reg)"""

# --- Analyses ----------------------------------------------------------------------------------

STATION_DAY_STATS_SQL = f"""WITH {SILVER_CTE}
SELECT measurement_date, city, country, location_id, pollutant,
       {_mean('measurement_value', 3)} AS avg_value,
       CASE WHEN count_if(isnan(measurement_value)) > 0 THEN 'NaN'::DOUBLE ELSE min(measurement_value) END AS min_value,
       max(measurement_value) AS max_value, count(*) AS readings
FROM staging GROUP BY ALL"""

MONTHLY_CITY_TRENDS_SQL = f"""WITH {SILVER_CTE}
SELECT date_trunc('month', measurement_date)::DATE AS month, city, country, pollutant,
       {_mean('measurement_value', 3)} AS avg_value, count(*) AS readings,
       count(DISTINCT measurement_date) AS days_with_data
FROM staging GROUP BY ALL"""

SEVEN_DAY_PM25_SQL = f"""WITH {SILVER_CTE},
daily AS (SELECT city, country, measurement_date, {_mean('measurement_value')} AS m
          FROM staging WHERE pollutant = 'pm25' GROUP BY ALL)
SELECT city, country, measurement_date,
       round(avg(m) OVER w, 3) AS rolling_avg_pm25,
       CAST(count(m) OVER w AS INTEGER) AS days_in_window
FROM daily
WINDOW w AS (PARTITION BY city, country ORDER BY measurement_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

DAY_OVER_DAY_CHANGE_SQL = f"""WITH {SILVER_CTE},
trends AS (SELECT measurement_date, city, country, pollutant,
                  {_mean('measurement_value', 3)} AS avg_measurement_value
           FROM staging GROUP BY ALL)
SELECT city, country, pollutant, measurement_date, avg_measurement_value,
       lag(measurement_date) OVER w AS previous_date, lag(avg_measurement_value) OVER w AS previous_avg,
       round(avg_measurement_value - lag(avg_measurement_value) OVER w, 3) AS change
FROM trends WINDOW w AS (PARTITION BY city, country, pollutant ORDER BY measurement_date)"""

DAILY_PM25_CITY_RANK_SQL = f"""WITH {SILVER_CTE},
daily AS (SELECT measurement_date, city, country, {_mean('measurement_value', 3)} AS avg_pm25
          FROM staging WHERE pollutant = 'pm25' GROUP BY ALL)
SELECT measurement_date, city, country, avg_pm25,
       CAST(rank() OVER (PARTITION BY measurement_date ORDER BY isnan(avg_pm25), avg_pm25 DESC) AS INTEGER) AS pm25_rank,
       count(*) OVER (PARTITION BY measurement_date) AS cities_that_day
FROM daily"""

HOURS_REPORTED_SQL = f"""WITH {SILVER_CTE}
SELECT location_id, pollutant, measurement_date,
       CAST(count(DISTINCT hour(measurement_datetime)) AS INTEGER) AS hours_reported,
       round(CAST(count(DISTINCT hour(measurement_datetime)) AS DECIMAL(20, 0)) / 24, 4)::DOUBLE AS completeness,
       count(*) AS readings
FROM staging GROUP BY ALL"""

_FILE_DAY_OF_SOURCE = (
    r"try_strptime(nullif(regexp_extract(source_file, '([0-9]{8})(\.[^/.]+)*$', 1), ''), '%Y%m%d')::DATE"
)

LATENESS_DAYS_SQL = f"""WITH {SILVER_CTE}
SELECT location_id, CAST({_FILE_DAY_OF_SOURCE} - measurement_date AS INTEGER) AS lateness_days,
       count(*) AS readings
FROM staging WHERE {_FILE_DAY_OF_SOURCE} IS NOT NULL GROUP BY ALL"""

CONFLICTING_VALUES_SQL = f"""WITH {SILVER_CTE}
SELECT city, location_id, measurement_datetime, pollutant,
       count(DISTINCT measurement_value) AS distinct_values,
       coalesce(min(measurement_value) FILTER (WHERE NOT isnan(measurement_value)), min(measurement_value)) AS min_value,
       coalesce(max(measurement_value) FILTER (WHERE NOT isnan(measurement_value)), max(measurement_value)) AS max_value,
       count(DISTINCT sensor_id) AS sensors
FROM staging GROUP BY ALL HAVING count(DISTINCT measurement_value) >= 2"""

UNITS_PER_POLLUTANT_SQL = f"""WITH {SILVER_CTE},
per_unit AS (SELECT pollutant, measurement_unit, count(*) AS readings, count(DISTINCT location_id) AS stations
             FROM staging GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY pollutant) AS units_for_pollutant FROM per_unit"""

SUSPECT_VALUE_COUNTS_SQL = f"""WITH {SILVER_CTE},
counts AS (
  SELECT city, location_id, pollutant,
         count(*) FILTER (WHERE measurement_value = -999) AS sentinel,
         count(*) FILTER (WHERE measurement_value <> -999 AND measurement_value < 0
                          AND NOT isnan(measurement_value)) AS negative,
         count(*) FILTER (WHERE isnan(measurement_value)) AS not_a_number,
         count(*) FILTER (WHERE measurement_value = 'inf'::DOUBLE) AS infinite,
         count(*) AS readings
  FROM staging GROUP BY ALL)
SELECT * FROM counts WHERE sentinel + negative + not_a_number + infinite > 0"""

LOCAL_HOUR_PROFILE_SQL = f"""WITH {SILVER_CTE}
SELECT city, country, pollutant, CAST(substr(raw_datetime, 12, 2) AS INTEGER) AS local_hour,
       {_mean('measurement_value', 3)} AS avg_value, count(*) AS readings
FROM silver GROUP BY ALL"""

PM25_EXCEEDANCE_SQL = f"""WITH {SILVER_CTE},
daily AS (SELECT city, country, measurement_date, {_mean('measurement_value')} AS m
          FROM staging WHERE pollutant = 'pm25' GROUP BY ALL)
SELECT city, country, count(*) AS days_with_data,
       count(*) FILTER (WHERE NOT isnan(m) AND m > 15.0) AS exceedance_days,
       round(CAST(count(*) FILTER (WHERE NOT isnan(m) AND m > 15.0) AS DECIMAL(20, 0)) / count(*), 4)::DOUBLE
         AS exceedance_share
FROM daily GROUP BY ALL"""

YEAR_OVER_YEAR_SQL = f"""WITH {SILVER_CTE},
monthly AS (SELECT date_trunc('month', measurement_date)::DATE AS month, city, country, pollutant,
                   {_mean('measurement_value', 3)} AS avg_value
            FROM staging GROUP BY ALL)
SELECT m.month, m.city, m.country, m.pollutant, m.avg_value, p.avg_value AS prior_avg,
       CASE WHEN p.avg_value IS NOT NULL AND p.avg_value <> 0
            THEN round(100.0 * (m.avg_value - p.avg_value) / abs(p.avg_value), 2) END AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.city = m.city AND p.country = m.country AND p.pollutant = m.pollutant
 AND p.month = (m.month - INTERVAL 12 MONTH)::DATE"""

COORDINATE_DRIFT_SQL = f"""WITH {SILVER_CTE},
pairs AS (SELECT location_id, latitude, longitude, min(measurement_datetime) AS first_seen,
                 max(measurement_datetime) AS last_seen
          FROM staging GROUP BY ALL)
SELECT location_id,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS positions,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       arg_max(first_seen, (last_seen, latitude, longitude))
         FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS first_seen_last_position
FROM pairs GROUP BY location_id
HAVING count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) > 1"""

STATION_FRESHNESS_SQL = f"""WITH {SILVER_CTE},
reg AS (SELECT DISTINCT location_id FROM scope_int),
latest AS (SELECT location_id, max(measurement_datetime) AS latest_reading FROM silver GROUP BY ALL),
files AS (
  SELECT regexp_extract(object_key, '^records/csv\\.gz/locationid=([^/]+)/', 1) AS loc,
         max(try_strptime(nullif(regexp_extract(object_key, '([0-9]{{8}})(\\.[^/.]+)*$', 1), ''), '%Y%m%d')::DATE)
           AS latest_file_day
  FROM landed_files
  WHERE starts_with(object_key, 'records/csv.gz/') AND ends_with(object_key, '.csv.gz')
  GROUP BY ALL)
SELECT r.location_id, l.latest_reading, f.latest_file_day,
       CAST({_AS_OF} - CAST(l.latest_reading AS DATE) AS INTEGER) AS age_days,
       l.latest_reading IS NULL OR ({_AS_OF} - CAST(l.latest_reading AS DATE)) > 2 AS stale
FROM reg r LEFT JOIN latest l USING (location_id) LEFT JOIN files f ON f.loc = CAST(r.location_id AS VARCHAR)"""

BRONZE_CHECKS_SQL = f"""
WITH c1 AS (SELECT 1 AS check_order, 'files_exist' AS check_name, count(DISTINCT object_key) AS n
            FROM landed_files WHERE starts_with(object_key, 'records/csv.gz/') AND ends_with(object_key, '.csv.gz')),
c2 AS (SELECT 2, 'snapshot_valid',
              count(*) FILTER (WHERE {_blank('location_id')} OR {_blank('city')} OR {_blank('country')}),
              count(*) AS rows FROM registry_snapshot),
reg AS (SELECT DISTINCT {_strip('location_id')} AS i, replace(lower(upper({_strip('city')})), 'ß', 'ss') AS c, {_strip('country')} AS k
        FROM station_registry WHERE NOT ({_blank('location_id')})),
snap AS (SELECT DISTINCT {_strip('location_id')} AS i, replace(lower(upper({_strip('city')})), 'ß', 'ss') AS c, {_strip('country')} AS k
         FROM registry_snapshot),
c3 AS (SELECT 3, 'snapshot_matches_registry',
              (SELECT count(*) FROM (SELECT * FROM reg EXCEPT SELECT * FROM snap))
            + (SELECT count(*) FROM (SELECT * FROM snap EXCEPT SELECT * FROM reg)) AS n),
{_IDS_CTE},
c4 AS (SELECT 4, 'locations_covered', count(*) AS n FROM ids i WHERE NOT EXISTS (
         SELECT 1 FROM landed_files l WHERE starts_with(l.object_key, 'records/csv.gz/locationid=' || i.location_id || '/')
           AND ends_with(l.object_key, '.csv.gz'))),
checks AS (
  SELECT check_order, check_name, n > 0 AS passed, n AS detail_count FROM c1
  UNION ALL SELECT 2, 'snapshot_valid', rows > 0 AND n = 0, n FROM (SELECT * FROM c2) t(o, name, n, rows)
  UNION ALL SELECT 3, 'snapshot_matches_registry', n = 0, n FROM c3
  UNION ALL SELECT 4, 'locations_covered', n = 0, n FROM c4),
stop AS (SELECT coalesce(min(check_order) FILTER (WHERE NOT passed), 4) AS s FROM checks)
SELECT CAST(check_order AS INTEGER) AS check_order, check_name, passed, CAST(detail_count AS BIGINT) AS detail_count
FROM checks, stop WHERE check_order <= s"""

GAP_FILLED_SERIES_SQL = f"""WITH {SILVER_CTE},
hourly AS (
  SELECT location_id, pollutant, date_trunc('hour', measurement_datetime) AS hour_start,
         {_mean('measurement_value')} AS value
  FROM staging WHERE isfinite(measurement_value) GROUP BY ALL),
nexts AS (
  SELECT *, lead(hour_start) OVER w AS next_hour, lead(value) OVER w AS next_value
  FROM hourly WINDOW w AS (PARTITION BY location_id, pollutant ORDER BY hour_start)),
gaps AS (
  SELECT location_id, pollutant, hour_start, value, next_value,
         CAST(epoch(next_hour - hour_start) / 3600 AS BIGINT) AS gap,
         unnest(range(1, CAST(epoch(next_hour - hour_start) / 3600 AS BIGINT))) AS k
  FROM nexts WHERE next_hour IS NOT NULL AND epoch(next_hour - hour_start) > 3600)
SELECT location_id, pollutant, hour_start, value, false AS filled FROM hourly
UNION ALL
SELECT location_id, pollutant, hour_start + to_hours(k) AS hour_start,
       CASE WHEN gap <= 7 THEN value + (next_value - value) * k / gap END AS value,
       gap <= 7 AS filled
FROM gaps"""

STATION_INVENTORY_SQL = f"""WITH {SILVER_CTE}
SELECT city, country, location_id, pollutant, min(measurement_datetime) AS first_reading,
       max(measurement_datetime) AS last_reading, count(DISTINCT measurement_date) AS days_with_data,
       count(*) AS readings, list_sort(list_distinct(list(measurement_unit))) AS units
FROM staging GROUP BY ALL"""

WEEKDAY_PROFILE_SQL = f"""WITH {SILVER_CTE}
SELECT city, country, pollutant, CAST(isodow(measurement_date) AS INTEGER) AS weekday,
       {_mean('measurement_value', 3)} AS avg_value, count(*) AS readings
FROM staging GROUP BY ALL"""
