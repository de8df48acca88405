"""DuckDB SQL for the results of :mod:`reelroute.plans.ratings`."""


def quadrant_case(
    count_col: str, mean_col: str, min_count: object, min_mean: object = 3.5
) -> str:
    return f"""CASE WHEN {count_col} >= {min_count} THEN CASE WHEN {mean_col} >= {min_mean} THEN 1 ELSE 2 END
                    ELSE CASE WHEN {mean_col} >= {min_mean} THEN 3 ELSE 4 END END"""


RATING_CLASS = """CASE WHEN NOT isfinite(avg_rating) THEN NULL WHEN avg_rating < 2.2::DOUBLE THEN 'Bad'
                       WHEN avg_rating < 3.2::DOUBLE THEN 'Average' WHEN avg_rating IS NOT NULL THEN 'Good' END"""
COUNT_AND_MEAN = "count(*) AS n_ratings, sum(rating)::DOUBLE / count(*) AS avg_rating"

WITH_RATINGS = f"""
WITH valid AS (
    FROM ratings WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rating_date IS NOT NULL
                   AND rating BETWEEN 1 AND 5),
rated AS (SELECT *, year(rating_date)::INTEGER AS rating_year FROM valid),
named AS (SELECT movie_id, max(title) AS title FROM titles WHERE title IS NOT NULL GROUP BY movie_id),
listed AS (
    FROM titles
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST, release_year DESC NULLS LAST) = 1),
yearly AS (SELECT movie_id, rating_year, {COUNT_AND_MEAN}, sum(rating) AS stars FROM rated GROUP BY ALL),
movies AS (SELECT movie_id, {COUNT_AND_MEAN} FROM rated GROUP BY ALL),
users AS (SELECT user_id, {COUNT_AND_MEAN} FROM rated GROUP BY ALL)"""

YEARLY_AVERAGE = f"""{WITH_RATINGS}
SELECT movie_id, title, rating_year, n_ratings, avg_rating FROM yearly JOIN named USING (movie_id)
"""

RATINGS_WITH_TITLES = f"""{WITH_RATINGS}
SELECT movie_id, user_id, rating, rating_date, title, release_year FROM rated JOIN listed USING (movie_id)
"""

RATINGS_WITH_TITLES_SHUFFLED = RATINGS_WITH_TITLES

TOP_MOVIES_PER_YEAR = f"""{WITH_RATINGS}
SELECT rating_year,
       row_number() OVER (PARTITION BY rating_year ORDER BY n_ratings DESC, avg_rating DESC, movie_id)::INTEGER
           AS movie_rank,
       movie_id, title, n_ratings, avg_rating
FROM yearly LEFT JOIN named USING (movie_id)
QUALIFY movie_rank <= 5
"""

SHARED_TITLE_GAPS = f"""{WITH_RATINGS}
SELECT movie_id, rating_year, title, count(*) OVER namesakes AS n_movies, avg_rating AS movie_avg,
       (sum(stars) OVER namesakes)::DOUBLE / sum(n_ratings) OVER namesakes AS pooled_avg
FROM yearly JOIN named USING (movie_id)
WINDOW namesakes AS (PARTITION BY title, rating_year)
QUALIFY n_movies > 1
"""

YEARLY_RATING_TREND = f"""{WITH_RATINGS}
SELECT movie_id, rating_year, avg_rating, label, lag(rating_year) OVER by_year AS previous_year,
       lag(label) OVER by_year AS previous_label, avg_rating - lag(avg_rating) OVER by_year AS avg_change
FROM (SELECT *, {RATING_CLASS} AS label FROM yearly)
WINDOW by_year AS (PARTITION BY movie_id ORDER BY rating_year)
"""

MOVIE_QUADRANT_HISTORY = f"""{WITH_RATINGS},
to_date AS (
    SELECT yearly.movie_id, yearly.rating_year, count(*) AS n_to_date, sum(rating)::DOUBLE / count(*) AS avg_to_date
    FROM yearly JOIN rated ON rated.movie_id = yearly.movie_id AND rated.rating_year <= yearly.rating_year
    GROUP BY ALL)
SELECT *, lag(quadrant) OVER (PARTITION BY movie_id ORDER BY rating_year) AS previous_quadrant
FROM (SELECT *, {quadrant_case('n_to_date', 'avg_to_date', 6000)} AS quadrant FROM to_date)
"""

MOVIE_QUADRANTS_RELATIVE = f"""{WITH_RATINGS}
SELECT *, {quadrant_case('n_ratings', 'avg_rating', 'count_limit', 'avg_limit')} AS quadrant
FROM (SELECT *, (SELECT count(*) / count(DISTINCT movie_id) FROM rated) AS count_limit,
             (SELECT sum(rating)::DOUBLE / count(*) FROM rated) AS avg_limit
      FROM movies)
"""

RATINGS_BY_RELEASE_YEAR = f"""{WITH_RATINGS}
SELECT release_year, rating_year, count(DISTINCT movie_id) AS n_movies, {COUNT_AND_MEAN}
FROM rated LEFT JOIN listed USING (movie_id) GROUP BY ALL
"""

CATALOG_COVERAGE_AUDIT = f"""{WITH_RATINGS},
counted AS (
    SELECT movie_id, count(rating) AS n_ratings, count(*) - count(rating) AS n_title_rows,
           count(DISTINCT title) AS n_titles
    FROM (FROM rated UNION ALL BY NAME FROM titles) WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT *, CASE WHEN n_title_rows = 0 THEN 'missing' WHEN n_titles = 0 THEN 'untitled' WHEN n_titles > 1 THEN 'conflict'
               WHEN n_ratings = 0 THEN 'unrated' ELSE 'ok' END AS status
FROM counted
"""

USER_RATING_SEQUENCE = f"""{WITH_RATINGS}
SELECT user_id, count(*) OVER so_far AS seq_no, rating_date, movie_id, rating, avg(rating) OVER so_far AS running_avg
FROM rated
WINDOW so_far AS (PARTITION BY user_id ORDER BY rating_date, movie_id, rating ROWS UNBOUNDED PRECEDING)
"""

USER_MOVIE_LISTS = f"""{WITH_RATINGS}
SELECT user_id, {COUNT_AND_MEAN}, count(DISTINCT movie_id) AS n_movies, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM rated GROUP BY user_id
"""

QUADRANT_CROSS_MATRIX = f"""{WITH_RATINGS}
SELECT {quadrant_case('users.n_ratings', 'users.avg_rating', 1130)} AS user_quadrant,
       {quadrant_case('movies.n_ratings', 'movies.avg_rating', 6000)} AS movie_quadrant,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating
FROM rated JOIN users USING (user_id) JOIN movies USING (movie_id) GROUP BY 1, 2
"""

PROFILE_RATING_FORECAST = f"""{WITH_RATINGS},
train AS (FROM rated WHERE rating_year < (SELECT max(rating_year) FROM rated)),
test AS (
    SELECT *, (SELECT avg(rating) FROM train) AS g FROM rated
    WHERE rating_year = (SELECT max(rating_year) FROM rated) AND EXISTS (FROM train)),
means AS (
    SELECT rating, g, coalesce(m, g) AS m, coalesce(u, g) AS u
    FROM test LEFT JOIN (SELECT movie_id, avg(rating) AS m FROM train GROUP BY ALL) USING (movie_id)
              LEFT JOIN (SELECT user_id, avg(rating) AS u FROM train GROUP BY ALL) USING (user_id)),
errors AS (
    SELECT unnest(['overall', 'movie', 'user', 'both']) AS model_name,
           unnest([g, m, u, least(5, greatest(1, m + u - g))]) - rating AS miss
    FROM means)
SELECT model_name, count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae FROM errors GROUP BY ALL
"""

MOVIE_PROFILE_INCREMENTAL = f"""{WITH_RATINGS}
SELECT movie_id, min(rating_date) AS first_rated, max(rating_date) AS last_rated, {COUNT_AND_MEAN},
       max(year(received_date))::INTEGER AS last_delivery
FROM rated GROUP BY movie_id
"""

RATINGS_MERGE_LATEST = f"""{WITH_RATINGS}
SELECT user_id, movie_id, rating, rating_date, received_date FROM rated
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rating_date DESC, received_date DESC, rating DESC) = 1
"""
