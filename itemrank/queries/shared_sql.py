"""DuckDB SQL subqueries shared across queries."""

from __future__ import annotations

from itemrank.sources.schemas import MOVIE_TEXT_COLUMNS

MOVIE_TEXT_SELECT_LIST = ", ".join(MOVIE_TEXT_COLUMNS)
YEAR_MONTH = "strftime(make_timestamp(timestamp::BIGINT * 1000000), '%Y%m')"
FINITE_AVERAGE = "avg(score) FILTER (isfinite(score))"


def top_n_per_group(query: str, partition_by: str, order_by: str, n: int) -> str:
    """Build SQL that selects the top ``n`` rows of ``query`` per group and adds a ``rank`` column."""
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    ranked_sql = f"SELECT *, row_number() OVER ({partition_clause}ORDER BY {order_by})::INT AS rank FROM ({query})"
    return f"SELECT * FROM ({ranked_sql}) WHERE rank <= {n}"


def top_n_per_user(query: str, n: int) -> str:
    return top_n_per_group(query, "uid", "round(score, 6) DESC, mid", n)


def top_n_per_movie(query: str, n: int) -> str:
    return top_n_per_group(query, "mid", "round(score, 6) DESC, similar_mid", n)


def _split_fields(table: str, separator: str) -> str:
    trim_expr = r"regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"(SELECT *, list_transform(string_split(line, '{separator}'), lambda piece: {trim_expr}) AS f FROM {table})"


def _parse_integer_field(position: int, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{position}], '[+-]?[0-9]+') THEN try_cast(f[{position}] AS {sql_type}) END"


_SCORE = r"""CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(f[3] AS DOUBLE)) THEN try_cast(f[3] AS DOUBLE) END"""
_MOVIE_FIELDS = ", ".join(
    f"f[{position}] AS {name}" for position, name in enumerate(MOVIE_TEXT_COLUMNS, 2)
)

VALIDATED_MOVIE_LINES = f"""(
    SELECT *, CASE WHEN len(f) < 10 THEN 'too_few_fields' WHEN mid IS NULL THEN 'bad_id' END AS reason
    FROM (SELECT *, {_parse_integer_field(1, "BIGINT")} AS mid, {_MOVIE_FIELDS} FROM {_split_fields("movie_lines", "^")}))"""

VALIDATED_RATING_LINES = f"""(
    SELECT *, CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN uid IS NULL OR mid IS NULL THEN 'bad_id'
                   WHEN score IS NULL THEN 'bad_score' WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM (SELECT *, {_parse_integer_field(1, "BIGINT")} AS uid, {_parse_integer_field(2, "BIGINT")} AS mid, {_SCORE} AS score,
                 {_parse_integer_field(4, "INT")} AS timestamp
          FROM {_split_fields("rating_lines", ",")}))"""

VALIDATED_TAG_LINES = f"""(
    SELECT *, CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN uid IS NULL OR mid IS NULL THEN 'bad_id'
                   WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM (SELECT *, {_parse_integer_field(1, "BIGINT")} AS uid, {_parse_integer_field(2, "BIGINT")} AS mid, f[3] AS tag,
                 {_parse_integer_field(4, "INT")} AS timestamp
          FROM {_split_fields("tag_lines", ",")}))"""

PARSED_MOVIES = f"(SELECT mid, {MOVIE_TEXT_SELECT_LIST} FROM {VALIDATED_MOVIE_LINES} WHERE reason IS NULL)"
PARSED_RATINGS = f"(SELECT uid, mid, score, timestamp FROM {VALIDATED_RATING_LINES} WHERE reason IS NULL)"
PARSED_TAGS = (
    f"(SELECT uid, mid, tag, timestamp FROM {VALIDATED_TAG_LINES} WHERE reason IS NULL)"
)

LATEST_PARSED_MOVIES = f"""(
    SELECT mid, {MOVIE_TEXT_SELECT_LIST} FROM {VALIDATED_MOVIE_LINES} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY line_no DESC) = 1)"""

SCORED_PAIRS = "(SELECT uid, mid, avg(score) AS score FROM ratings WHERE isfinite(score) GROUP BY uid, mid)"

VALID_EVENTS = """(
    SELECT DISTINCT * FROM rating_events
    WHERE uid IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL AND isfinite(score))"""


def match_genre_labels(movies: str = "movies") -> str:
    return f"(SELECT DISTINCT genre, mid FROM {movies} JOIN genre_labels ON contains(lower(genres), lower(genre)))"


def top_movies_per_genre(movie_genres: str, scores: str) -> str:
    return top_n_per_group(
        f"SELECT genre, mid, score FROM {movie_genres} JOIN {scores} USING (mid)",
        "genre",
        "score DESC, mid",
        10,
    )


def genre_top(movie_genres: str, ratings: str = "ratings") -> str:
    average_scores_sql = f"(SELECT mid, avg(score) AS score FROM {ratings} WHERE isfinite(score) GROUP BY mid)"
    return top_movies_per_genre(movie_genres, average_scores_sql)


def tag_lists(tags: str = "movie_tags") -> str:
    return f"""(SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags, count(*) AS tag_count
                FROM (SELECT DISTINCT mid, tag FROM {tags} WHERE tag IS NOT NULL) GROUP BY mid)"""


def usable(vectors: str) -> str:
    return f"""(SELECT * REPLACE (features::DOUBLE[] AS features) FROM {vectors}
                WHERE len(features) = 32 AND len(list_filter(features, lambda x: isfinite(x))) = 32
                  AND len(list_filter(features, lambda x: x <> 0)) > 0)"""


def cosine_similarities(vectors: str) -> str:
    return f"""
        WITH usable AS MATERIALIZED {usable(vectors)}
        SELECT a.mid, b.mid AS similar_mid, list_cosine_similarity(a.features, b.features) AS score
        FROM usable a JOIN usable b ON a.mid <> b.mid"""


def neighbours(vectors: str) -> str:
    return f"({top_n_per_movie(f'SELECT * FROM ({cosine_similarities(vectors)}) WHERE score > 0', 20)})"


VECTOR_COSINES = cosine_similarities("movie_vectors")
VECTOR_NEIGHBOURS = neighbours("movie_vectors")


def recommend_from_neighbours(neighbours_sql: str) -> str:
    """Build SQL for each user's top 10 unrated movies, by the similarity-weighted mean of their neighbour ratings."""
    candidates_sql = f"""
        SELECT p.uid, n.mid, sum(n.score * p.score) / sum(n.score) AS score
        FROM ({neighbours_sql}) n JOIN {SCORED_PAIRS} p ON p.mid = n.similar_mid GROUP BY p.uid, n.mid"""
    return top_n_per_user(
        f"SELECT * FROM ({candidates_sql}) ANTI JOIN ratings USING (uid, mid)", 10
    )
