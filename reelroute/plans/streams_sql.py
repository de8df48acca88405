"""DuckDB SQL for the results of :mod:`reelroute.plans.streams`: each table as if all rows had arrived at once."""

from reelroute.plans.clustering_sql import (
    FIRST_CENTROID_SET,
    LINE_POINTS,
    nearest_centroids,
    with_kmeans_iterations,
)
from reelroute.plans.flights_sql import DELAY_SUMMARY, WITH_ITINERARIES
from reelroute.plans.neighbors_sql import KNN_CLASSIFY_JOB
from reelroute.plans.rating_jobs_sql import USER_QUADRANTS_JOB
from reelroute.plans.ratings_sql import COUNT_AND_MEAN, WITH_RATINGS, YEARLY_AVERAGE
from reelroute.plans.titles_sql import TITLE_LOOKUP_UPSERT
from reelroute.plans.words_sql import WORD_COUNTS

STREAM_WORD_COUNT = WORD_COUNTS

STREAM_YEARLY_AVERAGE = f"SELECT movie_id, rating_year, title, n_ratings, avg_rating FROM ({YEARLY_AVERAGE})"

STREAM_USER_QUADRANTS = (
    f"SELECT user_id, n_ratings, avg_rating, quadrant FROM ({USER_QUADRANTS_JOB})"
)

STREAM_DISTINCT_RATINGS = (
    f"{WITH_RATINGS} SELECT DISTINCT movie_id, user_id, rating, rating_date FROM rated"
)

STREAM_MONTHLY_RATINGS = f"""{WITH_RATINGS}
SELECT date_trunc('month', rating_date)::DATE AS month_start, {COUNT_AND_MEAN},
       count(*) FILTER (received_date - rating_date > 1) AS n_late,
       max(received_date - rating_date)::INTEGER AS max_lag_days
FROM rated GROUP BY 1
"""

STREAM_TITLE_LOOKUP = TITLE_LOOKUP_UPSERT

STREAM_FLIGHT_DELAY = f"{WITH_ITINERARIES} SELECT flight_date, {DELAY_SUMMARY} FROM itineraries GROUP BY flight_date"

STREAM_KNN_CLASSIFY = f"SELECT query_id, label, votes FROM ({KNN_CLASSIFY_JOB})"

STREAM_CLUSTER_TOTALS = f"""{with_kmeans_iterations(LINE_POINTS, FIRST_CENTROID_SET)}
SELECT cluster_id, count(*) AS n_points, avg(vector[1]) AS mean_x, avg(vector[2]) AS mean_y, sum(distance ^ 2) AS cost
FROM {nearest_centroids('starts')} GROUP BY cluster_id
"""
