"""DuckDB SQL for the results of :mod:`reelroute.plans.rating_jobs`."""

from reelroute.plans.ingest_sql import RATINGS_INGEST, TITLES_INGEST
from reelroute.plans.ratings_sql import COUNT_AND_MEAN, WITH_RATINGS, quadrant_case

_WITH_LINES = f"""
WITH rated AS (SELECT *, year(rating_date)::INTEGER AS rating_year FROM ({RATINGS_INGEST}) WHERE status = 'ok'),
title_rows AS (FROM ({TITLES_INGEST}) WHERE status = 'ok'),
listed AS (
    SELECT movie_id, release_year, title FROM title_rows
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, release_year DESC NULLS LAST) = 1),
loaded AS (
    SELECT 'movie' || movie_id AS row_key, movie_id, arg_max(title, line_id) AS title FROM title_rows GROUP BY ALL)
"""

YEARLY_AVERAGE_JOB = f"""{_WITH_LINES}
SELECT movie_id, title, rating_year, {COUNT_AND_MEAN} FROM rated JOIN listed USING (movie_id) GROUP BY ALL
"""

YEARLY_AVERAGE_BY_TITLE_JOB = f"""{_WITH_LINES}
SELECT title, rating_year, {COUNT_AND_MEAN} FROM rated JOIN listed USING (movie_id) GROUP BY ALL
"""

TITLE_LOOKUP_LOAD_JOB = f"{_WITH_LINES} SELECT * FROM loaded"

YEARLY_AVERAGE_LOOKUP_JOB = f"""{_WITH_LINES}
SELECT row_key, movie_id, title, rating_year, {COUNT_AND_MEAN} FROM rated JOIN loaded USING (movie_id) GROUP BY ALL
"""

MOVIE_PROFILE_JOB = f"""{_WITH_LINES}
SELECT movie_id, min(rating_date) AS first_rated, max(rating_date) AS last_rated, release_year, {COUNT_AND_MEAN}, title
FROM rated LEFT JOIN listed USING (movie_id) GROUP BY ALL
"""

USER_PROFILE_JOB = (
    f"{_WITH_LINES} SELECT user_id, {COUNT_AND_MEAN} FROM rated GROUP BY ALL"
)

MOVIE_QUADRANTS_JOB = f"""{WITH_RATINGS}
SELECT {quadrant_case('n_ratings', 'avg_rating', 6000)} AS quadrant, movie_id, title, n_ratings, avg_rating
FROM movies LEFT JOIN named USING (movie_id)
"""

USER_QUADRANTS_JOB = f"""{WITH_RATINGS}
SELECT {quadrant_case('n_ratings', 'avg_rating', 1130)} AS quadrant, user_id, n_ratings, avg_rating FROM users
"""

RATING_REPORTS_JOB = f"""{_WITH_LINES}
SELECT 'yearly_average' AS report, count(DISTINCT (movie_id, rating_year)) AS n_rows, count(*) AS n_ratings
FROM rated JOIN listed USING (movie_id)
UNION ALL SELECT 'movie_profile', count(DISTINCT movie_id), count(*) FROM rated
UNION ALL SELECT 'movie_quadrants', count(DISTINCT movie_id), count(*) FROM rated
UNION ALL SELECT 'user_profile', count(DISTINCT user_id), count(*) FROM rated
UNION ALL SELECT 'user_quadrants', count(DISTINCT user_id), count(*) FROM rated
"""
