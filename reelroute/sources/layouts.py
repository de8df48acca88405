"""DDL schemas for the TSV files that the jobs read and write."""

YEARLY_AVERAGE = "title string, rating_year int, avg_rating double"
MOVIE_PROFILE = (
    "movie_id bigint, first_rated date, last_rated date, release_year int, n_ratings bigint, avg_rating double, "
    "title string"
)
USER_PROFILE = "user_id bigint, n_ratings bigint, avg_rating double"
MOVIE_QUADRANTS = "quadrant int, movie_id bigint, title string"
USER_QUADRANTS = "quadrant int, user_id bigint"

# Point files share the yearly average report's schema. The numbered variants prepend an ID column.
POINTS = YEARLY_AVERAGE
NUMBERED_TRAINING_POINTS = f"point_id bigint, {POINTS}"
NUMBERED_QUERY_POINTS = f"query_id bigint, {POINTS}"
