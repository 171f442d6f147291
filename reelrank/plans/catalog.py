"""Jobs on catalog uploads: lines, parsing, validation and the new catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import candidates as C
from reelrank.operators import catalog as K
from reelrank.operators import ratings as R
from reelrank.operators.duplicates import duplicate_movies
from reelrank.plans.ratings import RATING_EVENTS_CTE
from reelrank.session import join_path, new_run_dir
from reelrank.sources import snapshots, tables


def read_catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload body split into trimmed, non-blank, numbered lines."""
    return K.catalog_lines(tables.catalog_uploads(spark, tables_dir))


def parse_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog line parsed into movie id and title, malformed lines marked."""
    return K.parsed_movies(tables.catalog_uploads(spark, tables_dir))


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: accepted or rejected as a whole, with line counts and first bad line."""
    return K.validation_report(tables.catalog_uploads(spark, tables_dir))


def upload_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply accepted uploads whole, in arrival order, and write the new catalog.

    Writes the per-upload status table and a new catalog snapshot under
    ``out_dir``; the stored catalog that is read is never overwritten.
    """
    out_dir = out_dir or new_run_dir(spark, "upload_catalog")
    uploads = tables.catalog_uploads(spark, tables_dir)
    snapshots.write_snapshot(K.validation_report(uploads), join_path(out_dir, "upload_status"))
    catalog = K.apply_uploads(tables.movie_titles(spark, tables_dir), uploads, "accepted")
    path = snapshots.write_snapshot(catalog, join_path(out_dir, "movies"))
    return spark.read.parquet(path)


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with the accepted uploads applied, computed without writing."""
    return K.apply_uploads(tables.movie_titles(spark, tables_dir),
                           tables.catalog_uploads(spark, tables_dir), "accepted")


def apply_catalog_line_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog a line-by-line writer leaves: each upload's lines before its first bad one."""
    return K.apply_uploads(tables.movie_titles(spark, tables_dir),
                           tables.catalog_uploads(spark, tables_dir), "prefix")


def cold_catalog_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued movies nobody rated; they can never be recommended."""
    events = R.valid_rating_rows(tables.rating_log(spark, tables_dir))
    return C.cold_catalog_movies(events, tables.movie_titles(spark, tables_dir))


def off_catalog_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalog, with their event and user counts."""
    events = R.valid_rating_rows(tables.rating_log(spark, tables_dir))
    return C.off_catalog_rated_movies(events, tables.movie_titles(spark, tables_dir))


def duplicate_catalog_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies catalogued under several ids, with the lowest id of each group."""
    return duplicate_movies(tables.movie_titles(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

# Lines of each upload (trimmed of U+0000..U+0020, blank ones dropped), their
# parse, and each upload's status.
CATALOG_LINES_CTE = r"""
upload_lines AS (
    SELECT upload_id, received_at,
           list_filter(list_transform(regexp_split_to_array(body, '[\r\n]+'),
                                      lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                       lambda x: x <> '') AS lines
    FROM catalog_uploads WHERE body IS NOT NULL
),
catalog_lines AS (
    SELECT upload_id AS batch_id, received_at, unnest(lines) AS value,
           CAST(unnest(generate_series(1, len(lines))) AS INTEGER) AS seq
    FROM upload_lines
),
catalog_fields AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id_value
    FROM (SELECT *, string_split(value, '::') AS f FROM catalog_lines)
),
movie_lines AS (
    SELECT batch_id, received_at, seq, value,
           CASE WHEN ok THEN id_value END AS movie_id,
           CASE WHEN ok THEN f[2] END AS title,
           NOT ok AS malformed
    FROM (SELECT *, id_value IS NOT NULL AND f[2] IS NOT NULL AND f[2] <> '' AS ok FROM catalog_fields)
),
upload_status AS (
    SELECT u.upload_id AS batch_id, u.received_at,
           CASE WHEN u.body IS NULL OR coalesce(s.n_lines, 0) = 0 THEN 'empty'
                WHEN s.n_bad > 0 THEN 'malformed' ELSE 'ok' END AS status,
           CAST(coalesce(s.n_lines, 0) AS BIGINT) AS n_lines,
           CAST(coalesce(s.n_bad, 0) AS BIGINT) AS n_bad,
           s.first_bad_seq
    FROM catalog_uploads u LEFT JOIN (
        SELECT batch_id, count(*) AS n_lines, count(*) FILTER (WHERE malformed) AS n_bad,
               min(seq) FILTER (WHERE malformed) AS first_bad_seq
        FROM movie_lines GROUP BY batch_id) s ON s.batch_id = u.upload_id
)"""


def _applied_catalog_cte(line_filter: str) -> str:
    return CATALOG_LINES_CTE + f""",
title_assignments AS (
    SELECT CAST(movie_id AS INTEGER) AS movie_id, title, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS received_at,
           CAST(NULL AS BIGINT) AS upload_id, CAST(NULL AS INTEGER) AS seq
    FROM movie_titles
    UNION ALL
    SELECT m.movie_id, m.title, 1, s.received_at, m.batch_id, m.seq
    FROM movie_lines m JOIN upload_status s ON s.batch_id = m.batch_id
    WHERE {line_filter}
),
applied_catalog AS (
    SELECT movie_id, title FROM (
        SELECT movie_id, title, row_number() OVER (
            PARTITION BY movie_id ORDER BY src DESC, received_at DESC, upload_id DESC, seq DESC) AS pick
        FROM title_assignments) WHERE pick = 1
)"""


# The catalog after accepted uploads, whole and in arrival order.
ACCEPTED_CATALOG_CTE = _applied_catalog_cte("s.status = 'ok'")
# The catalog a line-by-line writer leaves: lines before each upload's first bad one.
PREFIX_CATALOG_CTE = _applied_catalog_cte(
    "NOT m.malformed AND (s.first_bad_seq IS NULL OR m.seq < s.first_bad_seq)")

CATALOG_LINES_SQL = f"WITH {CATALOG_LINES_CTE} SELECT batch_id, seq, value FROM catalog_lines"

MOVIE_LINES_SQL = f"WITH {CATALOG_LINES_CTE} SELECT batch_id, seq, movie_id, title, malformed FROM movie_lines"

UPLOAD_STATUS_SQL = f"""WITH {CATALOG_LINES_CTE}
SELECT batch_id, status,
       CASE status WHEN 'empty' THEN 'Movies information is empty.'
                   WHEN 'malformed' THEN 'Malformed movies information.' END AS message,
       n_lines, n_bad, first_bad_seq
FROM upload_status"""

ACCEPTED_CATALOG_SQL = f"WITH {ACCEPTED_CATALOG_CTE} SELECT movie_id, title FROM applied_catalog"

PREFIX_CATALOG_SQL = f"WITH {PREFIX_CATALOG_CTE} SELECT movie_id, title FROM applied_catalog"

COLD_CATALOG_MOVIES_SQL = f"""WITH {RATING_EVENTS_CTE}
SELECT CAST(movie_id AS INTEGER) AS movie_id, title FROM movie_titles t
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.movie_id = t.movie_id)"""

OFF_CATALOG_RATED_MOVIES_SQL = f"""WITH {RATING_EVENTS_CTE}
SELECT movie_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM events e
WHERE NOT EXISTS (SELECT 1 FROM movie_titles t WHERE t.movie_id = e.movie_id)
GROUP BY movie_id"""
