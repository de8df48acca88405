"""DuckDB SQL for the results of :mod:`reelroute.plans.neighbors`. It uses brute force, so it suits small data."""

from reelroute.plans.ratings_sql import RATING_CLASS, YEARLY_AVERAGE

_LABEL_PRIORITY = "list_position(['Good', 'Average', 'Bad'], label)"
_FEATURES = "title_length, rating_year"


def _with_neighbors(
    train: str = "train_points", queries: str = "query_points", k: int = 5
) -> str:
    return f"""
    WITH train AS (
        SELECT *, length(title) AS title_length, {RATING_CLASS} AS label FROM {train}
        WHERE title IS NOT NULL AND rating_year IS NOT NULL AND isfinite(avg_rating)),
    queries AS (SELECT *, length(title) AS title_length FROM {queries}),
    nearest AS (
        SELECT q.title_length, q.rating_year, min({{
            'distance': sqrt(pow(q.title_length - t.title_length, 2) + pow(q.rating_year::DOUBLE - t.rating_year, 2)),
            'neighbor_title': t.title, 'neighbor_year': t.rating_year, 'neighbor_id': t.point_id, 'label': t.label,
            'neighbor_rating': t.avg_rating}}, {k}) AS found
        FROM (SELECT DISTINCT {_FEATURES} FROM queries WHERE title IS NOT NULL AND rating_year IS NOT NULL) q, train t
        GROUP BY ALL),
    neighbors AS (
        SELECT {_FEATURES}, generate_subscripts(found, 1)::INTEGER AS neighbor_rank, unnest(found, recursive := true)
        FROM nearest),
    tallies AS (
        SELECT {_FEATURES}, label, count(*)::INTEGER AS votes, sum(distance) AS distance_sum,
               sum(1 / (1 + distance)) AS weight
        FROM neighbors GROUP BY ALL),
    evidence AS (
        SELECT *, row_number() OVER (PARTITION BY {_FEATURES} ORDER BY votes DESC, {_LABEL_PRIORITY}) = 1 AS is_winner
        FROM tallies),
    classified AS (
        SELECT queries.*, label, coalesce(votes, 0) AS votes
        FROM queries LEFT JOIN (FROM evidence WHERE is_winner) USING ({_FEATURES}))"""


POINT_FEATURES = f"""
SELECT point_id, length(title)::INTEGER AS title_length, rating_year, {RATING_CLASS} AS label,
       title IS NOT NULL AND rating_year IS NOT NULL AND label IS NOT NULL AS usable
FROM train_points
"""

KNN_CLASSIFY_JOB = f"{_with_neighbors()} SELECT query_id, title, rating_year, label, votes FROM classified"

_QUERY_LINES = """(
    SELECT f[1] AS title, try_cast(f[2] AS INTEGER) AS rating_year
    FROM (SELECT string_split(line, chr(9)) AS f FROM point_lines) WHERE regexp_full_match(f[2], '[0-9]{1,4}'))"""

KNN_CLASSIFY_BULK_JOB = f"""{_with_neighbors(queries=_QUERY_LINES)}
SELECT title, rating_year, label, votes FROM classified
"""

KNN_NEIGHBORS = f"""{_with_neighbors()}
SELECT query_id, neighbor_rank, neighbor_id AS point_id, distance FROM queries JOIN neighbors USING ({_FEATURES})
"""

KNN_NEIGHBORS_PARTITIONED = KNN_NEIGHBORS

KNN_CLASS_VOTES = f"""{_with_neighbors()}
SELECT query_id, label, votes, distance_sum, is_winner FROM queries JOIN evidence USING ({_FEATURES})
"""

KNN_WEIGHTED_CLASSIFY = f"""{_with_neighbors()},
leaders AS (
    SELECT *, weight / sum(weight) OVER per_vector AS weight_share FROM tallies
    WINDOW per_vector AS (PARTITION BY {_FEATURES}) QUALIFY weight >= max(weight) OVER per_vector - 1e-9),
winners AS (FROM leaders QUALIFY row_number() OVER (PARTITION BY {_FEATURES} ORDER BY {_LABEL_PRIORITY}) = 1)
SELECT query_id, label, weight_share FROM queries LEFT JOIN winners USING ({_FEATURES})
"""

KNN_PREDICT_RATING = f"""{_with_neighbors()}
SELECT query_id, count(neighbor_id)::INTEGER AS n_neighbors, avg(neighbor_rating) AS predicted_rating
FROM queries LEFT JOIN neighbors USING ({_FEATURES}) GROUP BY query_id
"""

KNN_CONFUSION_MATRIX = f"""{_with_neighbors()},
labels AS (SELECT unnest(['Good', 'Average', 'Bad']) AS name)
SELECT actual.name AS actual_label, predicted.name AS predicted_label,
       (SELECT count(*) FROM classified WHERE {RATING_CLASS} = actual.name AND label = predicted.name) AS n
FROM labels actual, labels predicted
"""

KNN_CHOOSE_K = f"""{_with_neighbors(queries='train_points', k=16)},
ks AS (SELECT unnest([1, 3, 5, 7, 9, 15]) AS k),
others AS (
    SELECT point_id, train.label AS own, neighbors.label,
           row_number() OVER (PARTITION BY point_id ORDER BY neighbor_rank) AS place
    FROM train JOIN neighbors USING ({_FEATURES}) WHERE neighbor_id <> point_id),
winners AS (
    FROM (SELECT k, point_id, own, label, count(*) AS votes FROM others JOIN ks ON place <= k GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY k, point_id ORDER BY votes DESC, {_LABEL_PRIORITY}) = 1)
SELECT *, n_correct / nullif(n_points, 0) AS accuracy
FROM (SELECT k, (SELECT count(*) FROM train) AS n_points,
             (SELECT count(*) FROM winners WHERE winners.k = ks.k AND label = own) AS n_correct
      FROM ks)
"""

_LATEST_YEAR = "(SELECT max(rating_year) FROM points)"
_EARLIER_POINTS = (
    f"(SELECT *, movie_id AS point_id FROM points WHERE rating_year < {_LATEST_YEAR})"
)
_LATEST_POINTS = f"(FROM points WHERE rating_year = {_LATEST_YEAR})"

RATINGS_TO_KNN = f"""
WITH points AS ({YEARLY_AVERAGE})
SELECT movie_id, rating_year, {RATING_CLASS} AS actual_label, label AS predicted_label, votes
FROM ({_with_neighbors(_EARLIER_POINTS, _LATEST_POINTS)} FROM classified)
"""

VALID_VECTORS = """
SELECT vec_id, embedding::DOUBLE[] AS vector, label FROM embeddings
WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64
"""

VECTOR_KNN_CLASSIFY = f"""
WITH vectors AS MATERIALIZED ({VALID_VECTORS}),
neighbors AS (
    SELECT q.vec_id, t.label FROM vectors q JOIN vectors t ON q.vec_id <> t.vec_id AND t.label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.vector, t.vector), t.vec_id) <= 5),
winners AS (
    FROM (SELECT vec_id, label AS predicted_label, count(*)::INTEGER AS votes FROM neighbors GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY votes DESC, predicted_label) = 1)
SELECT vec_id, label, predicted_label, coalesce(votes, 0) AS votes FROM vectors LEFT JOIN winners USING (vec_id)
"""
