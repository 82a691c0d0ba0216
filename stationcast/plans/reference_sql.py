"""Reference SQL for the jobs, for checking them with an independent engine.

Each constant is one DuckDB statement over views named ``daily_weather``,
``cities`` and ``countries`` that states what the job of the same name
returns. The tests run both and compare the rows. Shared steps are written
once as common table expressions and composed below.
"""

from __future__ import annotations

_CAPITAL = """
capital AS (
    SELECT DISTINCT s.station_id, s.city_name
    FROM cities s
    WHERE EXISTS (SELECT 1 FROM countries c WHERE c.iso3 = s.iso3 AND c.capital = s.city_name)
)"""

_COUNTS = _CAPITAL + """,
counts AS (
    SELECT d.station_id, d.city_name, count(*) AS count
    FROM daily_weather d JOIN capital c ON d.station_id = c.station_id AND d.city_name = c.city_name
    GROUP BY d.station_id, d.city_name
)"""

_TOP = _COUNTS + """,
top AS (
    SELECT station_id, city_name, count,
           CAST(row_number() OVER (ORDER BY count DESC, station_id, city_name) AS INTEGER) AS rank
    FROM counts
    QUALIFY rank <= 10
),
top_rows AS (
    SELECT d.* FROM daily_weather d
    WHERE EXISTS (SELECT 1 FROM top t WHERE t.station_id = d.station_id AND t.city_name = d.city_name)
)"""

_ENRICH = """
st AS (SELECT DISTINCT station_id, city_name, latitude, longitude, iso3 FROM cities),
co AS (SELECT DISTINCT iso3, region, continent FROM countries)"""

_COHORT = _TOP + "," + _ENRICH + """,
cohort AS (
    SELECT d.*, st.latitude, st.longitude, st.iso3, co.region, co.continent
    FROM top_rows d
    JOIN st ON d.station_id = st.station_id AND d.city_name = st.city_name
    JOIN co ON st.iso3 = co.iso3
),
clean AS (SELECT * FROM cohort WHERE min_temp_c IS NOT NULL)"""


def _trusted(source: str) -> str:
    return f""",
versions AS (SELECT DISTINCT * FROM {source}),
trusted AS (
    SELECT * FROM versions
    QUALIFY count(*) OVER (PARTITION BY station_id, city_name, date) = 1
)"""


_WINDOWED = """,
modelled AS (
    SELECT station_id, city_name, date, season, latitude, longitude, region, continent,
           CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month(date AT TIME ZONE 'UTC') AS INTEGER) AS month,
           CAST(day(date AT TIME ZONE 'UTC') AS INTEGER) AS day,
           lag(min_temp_c, 1) OVER s AS prev_day_min_temp,
           lag(avg_temp_c, 1) OVER s AS prev_day_avg_temp,
           lag(max_temp_c, 1) OVER s AS prev_day_max_temp,
           avg(min_temp_c) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d_min_temp,
           avg(min_temp_c) OVER (s ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30d_min_temp,
           lag(min_temp_c, 1) OVER s - lag(min_temp_c, 2) OVER s AS temp_trend,
           min_temp_c
    FROM trusted
    WINDOW s AS (PARTITION BY station_id, city_name ORDER BY date)
),
history AS (
    SELECT * FROM modelled
    WHERE prev_day_min_temp IS NOT NULL AND rolling_7d_min_temp IS NOT NULL
      AND rolling_30d_min_temp IS NOT NULL AND temp_trend IS NOT NULL
),
features AS (
    SELECT * FROM history
    WHERE station_id IS NOT NULL AND city_name IS NOT NULL AND date IS NOT NULL AND season IS NOT NULL
      AND region IS NOT NULL AND continent IS NOT NULL
      AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
      -- a sum of doubles is NaN when any term is NaN and null when any is null
      AND NOT isnan(latitude + longitude + prev_day_min_temp + prev_day_avg_temp + prev_day_max_temp
                    + rolling_7d_min_temp + rolling_30d_min_temp + temp_trend + min_temp_c)
),
split AS (
    SELECT *, CASE WHEN date < TIMESTAMPTZ '2010-01-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split
    FROM features
)"""

_FEATURES = "WITH " + _COHORT + _trusted("clean") + _WINDOWED

_ALL_SERIES = (
    "WITH "
    + _ENRICH.strip()
    + """,
clean AS (
    SELECT d.*, st.latitude, st.longitude, st.iso3, co.region, co.continent
    FROM daily_weather d
    JOIN st ON d.station_id = st.station_id AND d.city_name = st.city_name
    JOIN co ON st.iso3 = co.iso3
    WHERE d.min_temp_c IS NOT NULL
)"""
    + _trusted("clean")
    + _WINDOWED
)

_SERIES_ROWS = "WITH obs AS (SELECT * FROM daily_weather WHERE min_temp_c IS NOT NULL)" + _trusted("obs")

_FEATURE_COLUMNS = (
    "station_id, city_name, date, season, latitude, longitude, region, continent, year, month, day, "
    "prev_day_min_temp, prev_day_avg_temp, prev_day_max_temp, rolling_7d_min_temp, rolling_30d_min_temp, "
    "temp_trend, min_temp_c"
)

_METRICS = """
    count(*) AS n,
    avg(abs(prediction - label)) AS mae,
    sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
    CASE WHEN count(*) > 0 AND var_pop(label) <> 0
         THEN 1 - avg((prediction - label) * (prediction - label)) / var_pop(label) END AS r2"""

MATCH_CAPITAL_STATIONS_SQL = "WITH " + _CAPITAL + " SELECT * FROM capital"

DISTINCT_ENTITIES_SQL = "SELECT DISTINCT station_id, city_name FROM daily_weather"

RESTRICT_TO_ENTITIES_SQL = "WITH " + _CAPITAL + """
SELECT d.* FROM daily_weather d
WHERE EXISTS (SELECT 1 FROM capital c WHERE c.station_id = d.station_id AND c.city_name = d.city_name)"""

ENTITY_RECORD_COUNTS_SQL = "WITH " + _COUNTS + " SELECT * FROM counts"

TOP_N_ENTITIES_SQL = "WITH " + _TOP + " SELECT * FROM top"

RESTRICT_TO_TOP_N_SQL = "WITH " + _TOP + " SELECT * FROM top_rows"

ENRICH_STATION_SQL = "WITH " + _ENRICH.strip() + """
SELECT d.*, st.latitude, st.longitude, st.iso3
FROM daily_weather d JOIN st ON d.station_id = st.station_id AND d.city_name = st.city_name"""

ENRICH_COUNTRY_SQL = "WITH " + _ENRICH.strip() + """
SELECT d.*, st.latitude, st.longitude, st.iso3, co.region, co.continent
FROM daily_weather d
JOIN st ON d.station_id = st.station_id AND d.city_name = st.city_name
JOIN co ON st.iso3 = co.iso3"""

INGEST_FLOW_SQL = "WITH " + _COHORT + " SELECT * FROM cohort"

CLEAN_FLOW_SQL = "WITH " + _COHORT + " SELECT * FROM clean"

DROP_NULL_TARGET_SQL = "SELECT * FROM daily_weather WHERE min_temp_c IS NOT NULL"

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM daily_weather
WHERE station_id IS NOT NULL AND city_name IS NOT NULL AND date IS NOT NULL AND season IS NOT NULL
  AND min_temp_c IS NOT NULL AND NOT isnan(min_temp_c)
  AND avg_temp_c IS NOT NULL AND NOT isnan(avg_temp_c)
  AND max_temp_c IS NOT NULL AND NOT isnan(max_temp_c)"""

NULL_PROFILE_SQL = """
SELECT column_name AS "column", CAST(null_count AS BIGINT) AS null_count, CAST(total AS BIGINT) AS total
FROM (
    SELECT count(*) AS total,
           count(*) - count(station_id) AS station_id, count(*) - count(city_name) AS city_name,
           count(*) - count(date) AS date, count(*) - count(season) AS season,
           count(*) - count(avg_temp_c) AS avg_temp_c, count(*) - count(min_temp_c) AS min_temp_c,
           count(*) - count(max_temp_c) AS max_temp_c, count(*) - count(precipitation_mm) AS precipitation_mm,
           count(*) - count(snow_depth_mm) AS snow_depth_mm, count(*) - count(avg_wind_dir_deg) AS avg_wind_dir_deg,
           count(*) - count(avg_wind_speed_kmh) AS avg_wind_speed_kmh,
           count(*) - count(peak_wind_gust_kmh) AS peak_wind_gust_kmh,
           count(*) - count(avg_sea_level_pres_hpa) AS avg_sea_level_pres_hpa,
           count(*) - count(sunshine_total_min) AS sunshine_total_min
    FROM daily_weather
) UNPIVOT (null_count FOR column_name IN (
    station_id, city_name, date, season, avg_temp_c, min_temp_c, max_temp_c, precipitation_mm,
    snow_depth_mm, avg_wind_dir_deg, avg_wind_speed_kmh, peak_wind_gust_kmh, avg_sea_level_pres_hpa,
    sunshine_total_min))"""

CALENDAR_FEATURES_SQL = """
SELECT station_id, city_name, date,
       CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(date AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM daily_weather"""

LAG_FEATURES_SQL = _SERIES_ROWS + """
SELECT station_id, city_name, date,
       lag(min_temp_c, 1) OVER s AS prev_day_min_temp,
       lag(avg_temp_c, 1) OVER s AS prev_day_avg_temp,
       lag(max_temp_c, 1) OVER s AS prev_day_max_temp
FROM trusted WINDOW s AS (PARTITION BY station_id, city_name ORDER BY date)"""

ROLLING_MEAN_SHORT_SQL = _SERIES_ROWS + """
SELECT station_id, city_name, date,
       avg(min_temp_c) OVER (PARTITION BY station_id, city_name ORDER BY date
                             ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d_min_temp
FROM trusted"""

ROLLING_MEAN_LONG_SQL = _SERIES_ROWS + """
SELECT station_id, city_name, date,
       avg(min_temp_c) OVER (PARTITION BY station_id, city_name ORDER BY date
                             ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30d_min_temp
FROM trusted"""

TREND_FEATURE_SQL = _SERIES_ROWS + """
SELECT station_id, city_name, date,
       lag(min_temp_c, 1) OVER s - lag(min_temp_c, 2) OVER s AS temp_trend
FROM trusted WINDOW s AS (PARTITION BY station_id, city_name ORDER BY date)"""

SELECT_MODEL_COLUMNS_SQL = _FEATURES + " SELECT * FROM modelled"

DROP_INCOMPLETE_HISTORY_SQL = _FEATURES + " SELECT * FROM history"

FEATURE_FLOW_SQL = _FEATURES + " SELECT * FROM features"

ALL_SERIES_FEATURES_SQL = _ALL_SERIES + " SELECT * FROM features"

TEMPORAL_SPLIT_SQL = _FEATURES + " SELECT * FROM split"

SPLIT_SUMMARY_SQL = _FEATURES + """,
sides AS (SELECT 'train' AS split UNION ALL SELECT 'test'),
sized AS (
    SELECT sides.split, (SELECT count(*) FROM split s WHERE s.split = sides.split) AS rows FROM sides
)
SELECT split, CAST(rows AS BIGINT) AS rows,
       CASE WHEN sum(rows) OVER () > 0 THEN 100.0 * rows / sum(rows) OVER () END AS pct
FROM sized"""

SPLIT_OVERLAP_CHECK_SQL = _FEATURES + """
SELECT max(date) FILTER (WHERE split = 'train') AS max_train_date,
       min(date) FILTER (WHERE split = 'test') AS min_test_date,
       max(date) FILTER (WHERE split = 'train') < min(date) FILTER (WHERE split = 'test') AS ok
FROM split"""


def _baseline(feature: str) -> str:
    return _FEATURES + f"""
SELECT station_id, city_name, date, split, min_temp_c AS label, {feature} AS prediction FROM split"""


BASELINE_PERSISTENCE_SQL = _baseline("prev_day_min_temp")
BASELINE_COVARIATE_SQL = _baseline("prev_day_avg_temp")
BASELINE_ROLLING_MEAN_SQL = _baseline("rolling_7d_min_temp")

REGRESSION_METRICS_SQL = _FEATURES + """,
scored AS (SELECT min_temp_c AS label, prev_day_min_temp AS prediction FROM split WHERE split = 'test')
SELECT count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n,
       count(*) FILTER (WHERE label IS NULL OR prediction IS NULL) AS null_rows,
       avg(abs(prediction - label)) AS mae,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
       CASE WHEN count(*) > 0 AND var_pop(label) <> 0
            THEN 1 - avg((prediction - label) * (prediction - label)) / var_pop(label) END AS r2,
       avg((prediction - label) * (prediction - label)) AS mse,
       avg((prediction - (SELECT avg(label) FROM scored)) * (prediction - (SELECT avg(label) FROM scored))) AS var
FROM scored"""

PERSISTENCE_HOLDOUT_REPORT_SQL = _FEATURES + """,
scored AS (SELECT min_temp_c AS label, prev_day_min_temp AS prediction FROM split WHERE split = 'test')
SELECT """ + _METRICS + " FROM scored"

TRAIN_TEST_METRICS_SQL = _FEATURES + """,
scored AS (SELECT split, min_temp_c AS label, prev_day_min_temp AS prediction FROM split),
m AS (SELECT split, """ + _METRICS + """ FROM scored GROUP BY split)
SELECT metric,
       max(value) FILTER (WHERE split = 'train') AS train,
       max(value) FILTER (WHERE split = 'test') AS test
FROM (SELECT split, mae, rmse, r2 FROM m) UNPIVOT (value FOR metric IN (mae, rmse, r2))
GROUP BY metric"""

PER_SERIES_BASELINE_METRICS_SQL = _ALL_SERIES + """,
scored AS (
    SELECT station_id, city_name, split, 'Persistence_min' AS model, min_temp_c AS label,
           prev_day_min_temp AS prediction FROM split
    UNION ALL
    SELECT station_id, city_name, split, 'Persistence_avg', min_temp_c, prev_day_avg_temp FROM split
    UNION ALL
    SELECT station_id, city_name, split, 'Rolling_7d_mean', min_temp_c, rolling_7d_min_temp FROM split
)
SELECT station_id, city_name, split, model, """ + _METRICS + """
FROM scored GROUP BY station_id, city_name, split, model"""

CV_FOLD_COUNTS_SQL = _FEATURES + " SELECT count(*) AS train_rows FROM split WHERE split = 'train'"

SERIES_KEY_VALIDATION_SQL = """
WITH per_version AS (SELECT *, count(*) AS c FROM daily_weather GROUP BY ALL)
SELECT station_id, city_name, date, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions,
       count(*) > 1 AS conflict
FROM per_version GROUP BY station_id, city_name, date HAVING sum(c) > 1"""

DEDUPE_OBSERVATIONS_SQL = """
WITH versions AS (SELECT DISTINCT * FROM daily_weather)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY station_id, city_name, date) = 1"""

DIMENSION_CONFLICTS_SQL = """
WITH s AS (SELECT station_id, count(DISTINCT (city_name, latitude, longitude, iso3)) AS versions,
                  count(*) AS rows FROM cities GROUP BY station_id),
     c AS (SELECT iso3, count(DISTINCT (capital, region, continent)) AS versions,
                  count(*) AS rows FROM countries GROUP BY iso3)
SELECT 'cities' AS source, station_id AS key, versions, rows FROM s WHERE versions > 1
UNION ALL
SELECT 'countries', iso3, versions, rows FROM c WHERE versions > 1"""

MEASURE_RANGE_CHECK_SQL = """
SELECT 'nan' AS reason,
       count(*) FILTER (WHERE isnan(min_temp_c) OR isnan(avg_temp_c) OR isnan(max_temp_c)) AS rows
FROM daily_weather
UNION ALL
SELECT 'out_of_range', count(*) FILTER (WHERE
       (NOT isnan(min_temp_c) AND (min_temp_c < -90 OR min_temp_c > 60))
    OR (NOT isnan(avg_temp_c) AND (avg_temp_c < -90 OR avg_temp_c > 60))
    OR (NOT isnan(max_temp_c) AND (max_temp_c < -90 OR max_temp_c > 60)))
FROM daily_weather
UNION ALL
SELECT 'min_above_max', count(*) FILTER (WHERE NOT isnan(min_temp_c) AND NOT isnan(max_temp_c)
                                         AND min_temp_c > max_temp_c)
FROM daily_weather"""

SERIES_COVERAGE_PROFILE_SQL = """
WITH d AS (SELECT *, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day FROM daily_weather)
SELECT station_id, city_name, count(*) AS rows, count(DISTINCT day) AS days,
       min(day) AS first_day, max(day) AS last_day,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(DISTINCT day) AS BIGINT) AS missing_days,
       count(*) - count(min_temp_c) AS null_target_rows
FROM d GROUP BY station_id, city_name"""

CALENDAR_GAP_RUNS_SQL = """
WITH days AS (SELECT DISTINCT station_id, city_name, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day
              FROM daily_weather),
     stepped AS (SELECT *, lag(day) OVER (PARTITION BY station_id, city_name ORDER BY day) AS prev FROM days)
SELECT station_id, city_name, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev, day) - 1 AS INTEGER) AS gap_days
FROM stepped WHERE date_diff('day', prev, day) > 1"""

COUNTRY_STATION_COVERAGE_SQL = "WITH " + _CAPITAL.replace(
    "SELECT DISTINCT s.station_id, s.city_name", "SELECT DISTINCT s.iso3, s.station_id, s.city_name"
) + """,
listed AS (SELECT DISTINCT iso3, station_id FROM cities WHERE iso3 IS NOT NULL)
SELECT c.iso3,
       (SELECT count(*) FROM listed l WHERE l.iso3 = c.iso3) AS stations,
       (SELECT count(*) FROM capital k WHERE k.iso3 = c.iso3) AS capital_stations,
       (SELECT count(*) FROM daily_weather d JOIN listed l ON d.station_id = l.station_id
        WHERE l.iso3 = c.iso3) AS observation_rows
FROM (SELECT DISTINCT iso3 FROM countries) c"""

APPROX_DISTINCT_STATIONS_EXACT_SQL = """
SELECT city_name, count(DISTINCT station_id) AS stations FROM daily_weather GROUP BY city_name"""

APPROX_TEMPERATURE_QUANTILES_EXACT_SQL = """
SELECT station_id, city_name, count(*) AS n FROM daily_weather
WHERE min_temp_c IS NOT NULL AND NOT isnan(min_temp_c) GROUP BY station_id, city_name"""

_LABELS = _FEATURES + """,
train AS (SELECT * FROM split WHERE split = 'train'),
labels AS (
    SELECT 'city_name' AS "column", city_name AS label FROM train
    UNION ALL SELECT 'season', season FROM train
    UNION ALL SELECT 'region', region FROM train
    UNION ALL SELECT 'continent', continent FROM train
),
indexed AS (
    SELECT "column", label, count(*) AS frequency,
           CAST(row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS "index"
    FROM labels WHERE label IS NOT NULL GROUP BY "column", label
),
sizes AS (SELECT "column", count(*) AS k FROM indexed GROUP BY "column")"""

INDEX_CATEGORIES_SQL = _LABELS + " SELECT * FROM indexed"

ONE_HOT_ENCODE_SQL = _LABELS + """
SELECT s.station_id, s.city_name, s.date, s.split,
       ci."index" AS city_slot, se."index" AS season_slot, re."index" AS region_slot, co."index" AS continent_slot
FROM split s
LEFT JOIN indexed ci ON ci."column" = 'city_name' AND ci.label = s.city_name
LEFT JOIN indexed se ON se."column" = 'season' AND se.label = s.season
LEFT JOIN indexed re ON re."column" = 'region' AND re.label = s.region
LEFT JOIN indexed co ON co."column" = 'continent' AND co.label = s.continent"""

_NUMERIC_LONG = """,
numeric AS (
    SELECT station_id, city_name, date, split, slot, feature, value FROM (
        SELECT station_id, city_name, date, split,
               CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
               CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day,
               prev_day_min_temp, prev_day_avg_temp, prev_day_max_temp,
               rolling_7d_min_temp, rolling_30d_min_temp, temp_trend
        FROM split
    ) UNPIVOT (value FOR feature IN (latitude, longitude, year, month, day, prev_day_min_temp,
        prev_day_avg_temp, prev_day_max_temp, rolling_7d_min_temp, rolling_30d_min_temp, temp_trend))
    JOIN (SELECT * FROM (VALUES (0, 'latitude'), (1, 'longitude'), (2, 'year'), (3, 'month'), (4, 'day'),
          (5, 'prev_day_min_temp'), (6, 'prev_day_avg_temp'), (7, 'prev_day_max_temp'),
          (8, 'rolling_7d_min_temp'), (9, 'rolling_30d_min_temp'), (10, 'temp_trend')) AS t(slot, name))
      ON name = feature
),
deviation AS (
    SELECT feature, stddev_samp(value) AS s FROM numeric WHERE split = 'train' GROUP BY feature
),
scaled AS (
    SELECT n.station_id, n.city_name, n.date, n.split, n.slot, n.feature,
           CASE WHEN d.s IS NULL OR d.s = 0 THEN 0.0 ELSE n.value / d.s END AS scaled
    FROM numeric n JOIN deviation d ON n.feature = d.feature
)"""

ASSEMBLE_NUMERIC_SQL = _FEATURES + _NUMERIC_LONG + """
SELECT station_id, city_name, date, CAST(slot AS INTEGER) AS slot, feature, value FROM numeric"""

SCALE_NUMERIC_SQL = _FEATURES + _NUMERIC_LONG + """
SELECT station_id, city_name, date, feature, scaled FROM scaled"""

ASSEMBLE_FEATURES_SQL = _LABELS + _NUMERIC_LONG + """,
offsets AS (
    SELECT 11 AS city, 11 + (SELECT coalesce(max(k), 0) FROM sizes WHERE "column" = 'city_name') AS season,
           11 + (SELECT coalesce(sum(k), 0) FROM sizes WHERE "column" IN ('city_name', 'season')) AS region,
           11 + (SELECT coalesce(sum(k), 0) FROM sizes WHERE "column" IN ('city_name', 'season', 'region'))
               AS continent
)
SELECT station_id, city_name, date, CAST(slot AS INTEGER) AS slot, scaled AS value FROM scaled WHERE scaled <> 0
UNION ALL
SELECT s.station_id, s.city_name, s.date, CAST(o.city + i."index" AS INTEGER), 1.0
FROM split s JOIN indexed i ON i."column" = 'city_name' AND i.label = s.city_name, offsets o
UNION ALL
SELECT s.station_id, s.city_name, s.date, CAST(o.season + i."index" AS INTEGER), 1.0
FROM split s JOIN indexed i ON i."column" = 'season' AND i.label = s.season, offsets o
UNION ALL
SELECT s.station_id, s.city_name, s.date, CAST(o.region + i."index" AS INTEGER), 1.0
FROM split s JOIN indexed i ON i."column" = 'region' AND i.label = s.region, offsets o
UNION ALL
SELECT s.station_id, s.city_name, s.date, CAST(o.continent + i."index" AS INTEGER), 1.0
FROM split s JOIN indexed i ON i."column" = 'continent' AND i.label = s.continent, offsets o"""

ROW_AUDIT_SQL = _FEATURES + """,
stages AS (
    SELECT 1 AS seq, 'raw' AS stage, (SELECT count(*) FROM daily_weather) AS rows
    UNION ALL SELECT 2, 'capital', (SELECT count(*) FROM daily_weather d WHERE EXISTS (
        SELECT 1 FROM capital c WHERE c.station_id = d.station_id AND c.city_name = d.city_name))
    UNION ALL SELECT 3, 'top_n', (SELECT count(*) FROM top_rows)
    UNION ALL SELECT 4, 'enriched', (SELECT count(*) FROM cohort)
    UNION ALL SELECT 5, 'target_present', (SELECT count(*) FROM clean)
    UNION ALL SELECT 6, 'history_complete', (SELECT count(*) FROM history)
    UNION ALL SELECT 7, 'rows_complete', (SELECT count(*) FROM features)
    UNION ALL SELECT 8, 'train', (SELECT count(*) FROM split WHERE split = 'train')
    UNION ALL SELECT 9, 'test', (SELECT count(*) FROM split WHERE split = 'test')
)
SELECT CAST(seq AS INTEGER) AS seq, stage, CAST(rows AS BIGINT) AS rows,
       CASE WHEN stage IN ('raw', 'train', 'test') THEN NULL
            ELSE CAST(lag(rows) OVER (ORDER BY seq) - rows AS BIGINT) END AS dropped
FROM stages"""

BASELINE_TEST_METRICS_SQL = _FEATURES + """,
scored AS (
    SELECT 'Persistence_min' AS model, min_temp_c AS label, prev_day_min_temp AS prediction
    FROM split WHERE split = 'test'
    UNION ALL SELECT 'Persistence_avg', min_temp_c, prev_day_avg_temp FROM split WHERE split = 'test'
    UNION ALL SELECT 'Rolling_7d_mean', min_temp_c, rolling_7d_min_temp FROM split WHERE split = 'test'
)
SELECT model, """ + _METRICS + " FROM scored GROUP BY model"

YEARLY_PERSISTENCE_SQL = _FEATURES + """,
yearly AS (
    SELECT CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS cutoff_year,
           min_temp_c AS label, prev_day_min_temp AS prediction
    FROM features
)
SELECT cutoff_year, 'Persistence_min' AS model, """ + _METRICS + """
FROM yearly WHERE cutoff_year BETWEEN 2001 AND 2023 GROUP BY cutoff_year"""

SEASONAL_NAIVE_BASELINE_SQL = _FEATURES + """,
year_ago AS (
    -- NaN readings are left out inside the aggregate: DuckDB mis-pushes an isnan filter below the window
    SELECT station_id, city_name, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
           avg(min_temp_c) FILTER (WHERE NOT isnan(min_temp_c)) AS prediction
    FROM trusted
    GROUP BY station_id, city_name, CAST(date AT TIME ZONE 'UTC' AS DATE)
)
SELECT s.station_id, s.city_name, s.date, s.split, s.min_temp_c AS label, y.prediction
FROM split s LEFT JOIN year_ago y
  ON y.station_id = s.station_id AND y.city_name = s.city_name
 AND y.day = CAST(CAST(s.date AT TIME ZONE 'UTC' AS DATE) - INTERVAL 1 YEAR AS DATE)"""
