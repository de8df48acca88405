"""DuckDB SQL for the results of :mod:`reelroute.plans.ingest`."""


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def _id(expr: str) -> str:
    return _cast_if_matches(expr, "[0-9]{1,18}", "BIGINT")


def _parse_small_int(expr: str) -> str:
    return _cast_if_matches(expr, "[0-9]{1,4}", "INTEGER")


def _parse_decimal(expr: str) -> str:
    return _cast_if_matches(expr, "-?[0-9]+([.][0-9]+)?", "DOUBLE")


def _parse_date(expr: str) -> str:
    return f"CASE WHEN {expr} >= '0001' THEN {_cast_if_matches(expr, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 'DATE')} END"


RATINGS_INGEST = f"""
WITH split AS (SELECT line_id, line, string_split(line, ',') AS f FROM rating_lines),
typed AS (
    SELECT line_id, line, f, {_id('f[1]')} AS movie_id, {_id('f[2]')} AS user_id,
           {_cast_if_matches('f[3]', '[1-5]', 'INTEGER')} AS rating, {_parse_date('f[4]')} AS rating_date
    FROM split),
judged AS (
    SELECT line_id, CASE WHEN line = '' THEN 'blank' WHEN len(f) <> 4 THEN 'field_count'
                         WHEN movie_id IS NULL OR user_id IS NULL THEN 'bad_id' WHEN rating IS NULL THEN 'bad_rating'
                         WHEN rating_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM typed)
SELECT judged.*, movie_id, user_id, rating, rating_date
FROM judged LEFT JOIN typed ON judged.line_id = typed.line_id AND status = 'ok'
"""

# ISO-8859-1 maps each byte to the same Unicode code point, so chr() decodes it directly.
TITLES_INGEST = f"""
WITH decoded AS (
    SELECT line_id, coalesce(array_to_string(
        [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''), '') AS line
    FROM title_lines),
split AS (SELECT line_id, string_split(line, ',') AS f FROM decoded),
typed AS (
    SELECT line_id, f, {_id('f[1]')} AS movie_id, {_cast_if_matches('f[2]', '[0-9]{4}', 'INTEGER')} AS release_year,
           array_to_string(f[3:], ',') AS title, f[3] AS short_title
    FROM split),
judged AS (
    SELECT line_id, CASE WHEN len(f) < 3 THEN 'field_count' WHEN movie_id IS NULL THEN 'bad_id'
                         WHEN title = '' THEN 'no_title' ELSE 'ok' END AS status
    FROM typed)
SELECT judged.*, movie_id, release_year, title, short_title
FROM judged LEFT JOIN typed ON judged.line_id = typed.line_id AND status = 'ok'
"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*),'

FLIGHTS_INGEST = f"""
WITH split AS (
    SELECT line_id, regexp_full_match(line || ',', '({_CSV_FIELD})+') AS well_quoted,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD}', 1)] AS f
    FROM flight_lines),
typed AS (
    SELECT line_id, {_parse_small_int('f[1]')} AS flight_year, {_parse_small_int('f[3]')} AS flight_month, {_parse_date('f[6]')} AS flight_date,
           nullif(f[12], '') AS origin, nullif(f[18], '') AS dest, {_parse_small_int('f[25]')} AS dep_time,
           {_parse_small_int('f[36]')} AS arr_time, {_parse_decimal('f[38]')} AS arr_delay, {_parse_decimal('f[42]')} <> 0 AS cancelled,
           {_parse_decimal('f[44]')} <> 0 AS diverted
    FROM split),
judged AS (
    SELECT line_id, CASE WHEN NOT well_quoted OR len(f) < 44 THEN 'malformed'
                         WHEN {_parse_date('f[6]')} IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM split)
SELECT judged.*, typed.* EXCLUDE (line_id)
FROM judged LEFT JOIN typed ON judged.line_id = typed.line_id AND status = 'ok'
"""

POINTS_INGEST = f"""
WITH split AS (SELECT line_id, string_split(line, chr(9)) AS f FROM point_lines),
first_three AS (
    SELECT line_id, f[1] AS title, {_parse_small_int('f[2]')} AS rating_year, {_parse_decimal('f[3]')} AS avg_rating FROM split
    WHERE rating_year IS NOT NULL AND avg_rating IS NOT NULL),
last_two AS (
    SELECT line_id, {_parse_decimal('f[-2]')} AS x, {_parse_decimal('f[-1]')} AS y FROM split WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT line_id, len(f)::INTEGER AS n_fields, title, rating_year, avg_rating, x, y
FROM split LEFT JOIN first_three USING (line_id) LEFT JOIN last_two USING (line_id)
"""
