"""DuckDB SQL for the results of :mod:`reelroute.plans.clustering`. Points and centroids are lists of doubles."""

from reelroute.plans.ingest_sql import POINTS_INGEST
from reelroute.plans.neighbors_sql import VALID_VECTORS
from reelroute.plans.ratings_sql import YEARLY_AVERAGE

LINE_POINTS = f"SELECT line_id AS point_id, [x, y] AS vector FROM ({POINTS_INGEST}) WHERE x IS NOT NULL"
_TRAINING_POINTS = """
    SELECT point_id, [rating_year::DOUBLE, avg_rating] AS vector FROM train_points
    WHERE rating_year IS NOT NULL AND isfinite(avg_rating)"""
_MOVIE_YEARS = f"""
    SELECT row_number() OVER (ORDER BY movie_id, rating_year) AS point_id, [rating_year::DOUBLE, avg_rating] AS vector,
           movie_id, rating_year, avg_rating
    FROM ({YEARLY_AVERAGE})"""
_EMBEDDINGS = f"SELECT vec_id AS point_id, vector FROM ({VALID_VECTORS})"

_INITIAL_CENTROID_SETS = (
    "SELECT config_id, cluster_id, [x, y] AS centroid FROM start_centroids"
)
FIRST_CENTROID_SET = f"{_INITIAL_CENTROID_SETS} WHERE config_id = (SELECT min(config_id) FROM start_centroids)"
_FIRST_FIVE_POINTS = """
    SELECT 0::BIGINT AS config_id, row_number() OVER (ORDER BY point_id) - 1 AS cluster_id, vector AS centroid
    FROM points ORDER BY point_id LIMIT 5"""


def nearest_centroids(centroids_table: str) -> str:
    """Build a subquery that assigns every point to its nearest centroid in each centroid set."""
    return f"""(
        SELECT points.*, config_id, cluster_id, centroid, list_distance(vector, centroid) AS distance
        FROM points, {centroids_table}
        QUALIFY row_number() OVER (PARTITION BY point_id, config_id ORDER BY distance, cluster_id) = 1)"""


def with_kmeans_iterations(
    points_sql: str,
    initial_centroids_sql: str,
    loop_condition: str = "iteration < 5",
    n_features: int = 2,
) -> str:
    """Build a recursive WITH clause that runs k-means iterations while ``loop_condition`` is true.

    The ``passes`` CTE holds the initial centroids and every iteration; ``fitted`` holds the last iteration.
    """
    mean_exprs = ", ".join(
        f"avg(vector[{feature_index + 1}])" for feature_index in range(n_features)
    )
    return f"""
    WITH RECURSIVE points AS MATERIALIZED ({points_sql}),
    starts AS ({initial_centroids_sql}),
    passes AS (
        SELECT 0 AS iteration, config_id, cluster_id, centroid, 0::BIGINT AS n_points, false AS converged FROM starts
        UNION ALL (
            WITH active AS (FROM passes WHERE {loop_condition}),
            means AS (
                SELECT config_id, cluster_id, [{mean_exprs}] AS mean, count(*) AS size
                FROM {nearest_centroids('active')} GROUP BY config_id, cluster_id)
            SELECT iteration + 1, config_id, cluster_id, coalesce(mean, centroid), coalesce(size, 0),
                   converged OR bool_and([printf('%.2f', value) FOR value IN centroid]
                       = [printf('%.2f', value) FOR value IN coalesce(mean, centroid)]) OVER (PARTITION BY config_id)
            FROM active LEFT JOIN means USING (config_id, cluster_id))),
    fitted AS (FROM passes QUALIFY iteration = max(iteration) OVER (PARTITION BY config_id))"""


_CENTROID_XY = "centroid[1] AS x, centroid[2] AS y"
_UNTIL_CONVERGED = "iteration < 100 AND (iteration < 5 OR NOT converged)"

KMEANS_JOB = f"""{with_kmeans_iterations(LINE_POINTS, FIRST_CENTROID_SET)}
SELECT iteration, cluster_id, {_CENTROID_XY}, n_points FROM passes WHERE iteration > 0
"""

KMEANS_RESUME_JOB = f"""{with_kmeans_iterations(LINE_POINTS, FIRST_CENTROID_SET, 'iteration < 8')}
SELECT iteration, cluster_id, {_CENTROID_XY}, n_points, if(iteration <= 3, 1, 2) AS run_no FROM passes WHERE iteration > 0
"""

KMEANS_MULTI_START_JOB = f"""{with_kmeans_iterations(LINE_POINTS, _INITIAL_CENTROID_SETS, _UNTIL_CONVERGED)}
SELECT config_id, cluster_id, {_CENTROID_XY}, n_points, iteration AS iterations, converged FROM fitted
"""

KMEANS_ASSIGN = f"""{with_kmeans_iterations(_TRAINING_POINTS, _INITIAL_CENTROID_SETS)}
SELECT point_id, config_id, cluster_id, distance FROM {nearest_centroids('starts')}
"""

KMEANS_STEP = f"""{with_kmeans_iterations(_TRAINING_POINTS, _INITIAL_CENTROID_SETS, 'iteration < 1')}
SELECT config_id, cluster_id, {_CENTROID_XY}, n_points, list_distance(centroid, start) AS moved
FROM fitted JOIN (SELECT config_id, cluster_id, centroid AS start FROM starts) USING (config_id, cluster_id)
"""

KMEANS_BEST_START = f"""{with_kmeans_iterations(_TRAINING_POINTS, _INITIAL_CENTROID_SETS)},
costs AS (
    SELECT config_id, coalesce(start_cost, 0) AS start_cost, coalesce(final_cost, 0) AS final_cost
    FROM (SELECT DISTINCT config_id FROM starts)
    LEFT JOIN (SELECT config_id, sum(distance ^ 2) AS start_cost FROM {nearest_centroids('starts')} GROUP BY ALL)
        USING (config_id)
    LEFT JOIN (SELECT config_id, sum(distance ^ 2) AS final_cost FROM {nearest_centroids('fitted')} GROUP BY ALL)
        USING (config_id))
SELECT *, final_cost <= 1.000001 * min(final_cost) OVER () AS is_best FROM costs
"""

KMEANS_SILHOUETTE = f"""{with_kmeans_iterations(_TRAINING_POINTS, FIRST_CENTROID_SET)},
members AS MATERIALIZED (
    SELECT point_id, cluster_id, vector[1] AS x, vector[2] AS y FROM {nearest_centroids('fitted')}),
to_clusters AS (
    SELECT p.point_id, p.cluster_id = q.cluster_id AS is_own,
           avg((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) AS mean
    FROM members p JOIN members q ON p.point_id <> q.point_id GROUP BY p.point_id, p.cluster_id, q.cluster_id),
sides AS (
    SELECT point_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b FROM to_clusters GROUP BY 1)
SELECT cluster_id, count(*) AS n_points, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM members LEFT JOIN sides USING (point_id) GROUP BY cluster_id
"""

KMEANS_OUTLIERS = f"""{with_kmeans_iterations(_TRAINING_POINTS, FIRST_CENTROID_SET)}
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY distance DESC, point_id)::INT AS outlier_rank,
       point_id, vector[1] AS x, vector[2] AS y, distance
FROM {nearest_centroids('fitted')} QUALIFY outlier_rank <= 5
"""

RATINGS_TO_KMEANS = f"""{with_kmeans_iterations(_MOVIE_YEARS, FIRST_CENTROID_SET)}
SELECT movie_id, rating_year, avg_rating, cluster_id, centroid[1] AS centroid_x, centroid[2] AS centroid_y
FROM {nearest_centroids('fitted')}
"""

VECTOR_KMEANS = f"""{with_kmeans_iterations(_EMBEDDINGS, _FIRST_FIVE_POINTS, n_features=64)}
SELECT cluster_id, (generate_subscripts(centroid, 1) - 1)::INTEGER AS feature_no, unnest(centroid) AS coordinate,
       n_points
FROM fitted
"""
