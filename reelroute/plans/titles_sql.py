"""DuckDB SQL for the results of :mod:`reelroute.plans.titles`."""

_WITH_WRITES = """
WITH writes AS (
    SELECT 'movie' || movie_id AS row_key, movie_id, max(title) AS title, load_no::BIGINT AS version
    FROM (SELECT *, 0 AS load_no FROM titles UNION ALL BY NAME FROM title_updates)
    WHERE movie_id IS NOT NULL AND title IS NOT NULL GROUP BY movie_id, load_no)
"""

TITLE_LOOKUP_UPSERT = f"{_WITH_WRITES} SELECT * FROM writes QUALIFY version = max(version) OVER (PARTITION BY row_key)"

TITLE_LOOKUP_PREFIX_SCAN = (
    f"SELECT * FROM ({TITLE_LOOKUP_UPSERT}) WHERE row_key LIKE 'movie1%'"
)

TITLE_LOOKUP_BEFORE_LAST_LOAD = f"""{_WITH_WRITES}
SELECT * FROM writes WHERE version < (SELECT max(version) FROM writes)
QUALIFY version = max(version) OVER (PARTITION BY row_key)
"""

TITLE_LOOKUP_HISTORY = f"""{_WITH_WRITES}
SELECT row_key, version AS from_version, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS to_version, title
FROM (FROM writes QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY row_key ORDER BY version))
"""
