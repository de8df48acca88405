"""DuckDB SQL for the results of :mod:`reelroute.plans.flights`. It lists every itinerary, so it suits small data."""

from reelroute.plans.ingest_sql import FLIGHTS_INGEST

WITH_ITINERARIES = """
WITH RECURSIVE in_period AS (FROM flights WHERE flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'),
legs AS (
    SELECT * REPLACE (CASE WHEN isfinite(arr_delay) THEN arr_delay END AS arr_delay)
    FROM in_period WHERE NOT cancelled AND NOT diverted),
first_legs AS (FROM legs WHERE origin = 'ORD' AND dest NOT IN ('ORD', 'JFK')),
second_legs AS (FROM legs WHERE dest = 'JFK' AND origin NOT IN ('ORD', 'JFK')),
itineraries AS (
    SELECT a.flight_id AS first_id, b.flight_id AS second_id, a.flight_date, a.dest AS hub, a.arr_time, b.dep_time,
           a.arr_delay + b.arr_delay AS total_delay
    FROM first_legs a
    JOIN second_legs b ON a.dest = b.origin AND a.flight_date = b.flight_date AND a.arr_time < b.dep_time)"""

DELAY_SUMMARY = "count(*) AS n_itineraries, count(total_delay) AS n_with_delay, avg(total_delay) AS avg_delay"

FLIGHT_LEGS = f"""{WITH_ITINERARIES}
SELECT flight_id, 'first' AS leg, dest AS hub, flight_date, arr_time AS connect_time, arr_delay
FROM legs WHERE origin = 'ORD' AND dest <> 'JFK' AND arr_time IS NOT NULL
UNION ALL
SELECT flight_id, 'second', origin, flight_date, dep_time, arr_delay
FROM legs WHERE dest = 'JFK' AND origin <> 'ORD' AND dep_time IS NOT NULL
"""

FLIGHT_CONNECTIONS = f"{WITH_ITINERARIES} SELECT * FROM itineraries"

FLIGHT_BEST_CONNECTIONS = f"""{WITH_ITINERARIES}
SELECT flight_date,
       row_number() OVER (PARTITION BY flight_date ORDER BY total_delay, first_id, second_id)::INTEGER AS trip_rank,
       first_id, second_id, hub, total_delay
FROM itineraries WHERE total_delay IS NOT NULL QUALIFY trip_rank <= 5
"""

FLIGHT_NEXT_CONNECTION = f"""{WITH_ITINERARIES},
onward AS (FROM itineraries QUALIFY row_number() OVER (PARTITION BY first_id ORDER BY dep_time, second_id) = 1)
SELECT a.flight_id AS first_id, a.flight_date, a.dest AS hub, second_id, onward.dep_time, total_delay
FROM first_legs a LEFT JOIN onward ON a.flight_id = onward.first_id WHERE a.arr_time IS NOT NULL
"""

FLIGHT_LAYOVER_CONNECTIONS = f"""{WITH_ITINERARIES},
timed AS (
    SELECT *, flight_date + to_hours(dep_time // 100) + to_minutes(dep_time % 100) AS leaves,
           flight_date + to_hours(arr_time // 100 + if(arr_time < dep_time, 24, 0))
               + to_minutes(arr_time % 100) AS lands
    FROM legs
    WHERE dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60 AND arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60)
SELECT a.flight_id AS first_id, b.flight_id AS second_id, a.dest AS hub,
       date_diff('minute', a.lands, b.leaves)::INTEGER AS layover_minutes, a.arr_delay + b.arr_delay AS total_delay
FROM timed a JOIN timed b ON a.dest = b.origin
WHERE a.origin = 'ORD' AND b.dest = 'JFK' AND a.dest NOT IN ('ORD', 'JFK') AND layover_minutes BETWEEN 30 AND 720
"""

FLIGHT_EARLIEST_ARRIVAL = f"""{WITH_ITINERARIES},
hops AS (FROM legs WHERE dep_time < arr_time AND dest IS NOT NULL),
chains AS (
    SELECT flight_date, dest AS airport, arr_time, 1 AS n_legs FROM hops WHERE origin = 'ORD'
    UNION
    SELECT hops.flight_date, dest, hops.arr_time, n_legs + 1
    FROM chains JOIN hops ON hops.flight_date = chains.flight_date AND origin = airport AND dep_time > chains.arr_time)
SELECT flight_date, airport, min(arr_time) AS earliest_arrival, min(n_legs) AS min_legs
FROM chains WHERE airport <> 'ORD' GROUP BY ALL
"""

FLIGHT_DELAY_BY_HUB_MONTH = f"""{WITH_ITINERARIES}
SELECT hub, month_start, {DELAY_SUMMARY}
FROM (SELECT *, date_trunc('month', flight_date)::DATE AS month_start FROM itineraries)
GROUP BY ROLLUP (hub, month_start)
"""

FLIGHT_DELAY_ALL_PAIRS = f"""{WITH_ITINERARIES}
SELECT origin, dest, {DELAY_SUMMARY}
FROM (SELECT a.origin, b.dest, a.arr_delay + b.arr_delay AS total_delay
      FROM legs a JOIN legs b ON a.dest = b.origin AND a.flight_date = b.flight_date AND a.arr_time < b.dep_time
      WHERE a.origin <> a.dest AND b.origin <> b.dest AND a.origin <> b.dest)
GROUP BY ALL
"""

ROUTE_COMPLETION_REPORT = f"""{WITH_ITINERARIES}
SELECT origin, dest, count(*) AS n_flights, count(*) FILTER (fate = 'cancelled') AS n_cancelled,
       count(*) FILTER (fate = 'diverted') AS n_diverted, count(*) FILTER (fate = 'completed') AS n_completed,
       count(*) FILTER (fate = 'unknown') AS n_unknown,
       avg(arr_delay) FILTER (fate = 'completed' AND isfinite(arr_delay)) AS avg_delay
FROM (SELECT *, CASE WHEN cancelled THEN 'cancelled' WHEN diverted THEN 'diverted'
                     WHEN NOT cancelled AND NOT diverted THEN 'completed' ELSE 'unknown' END AS fate
      FROM in_period WHERE origin IS NOT NULL AND dest IS NOT NULL)
GROUP BY ALL
"""

FLIGHT_DELAY_JOB = f"""
WITH flights AS (SELECT line_id AS flight_id, * FROM ({FLIGHTS_INGEST}))
SELECT {DELAY_SUMMARY} FROM ({FLIGHT_CONNECTIONS})
"""
