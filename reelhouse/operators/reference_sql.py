"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant computes one query's result from the landed tables, registered
as views under their table names, independently of the Spark code: the tests
run both and compare.  The processed rows are rebuilt here from the raw lines
with DuckDB's own JSON and regular-expression functions, and means are
rounded half up on the exact decimal mean with integer arithmetic.
"""

from __future__ import annotations

# White space trimmed around raw lines and bodies: space, tab, LF, CR, FF, VT, no-break space.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)"
_INT_RE = r"'^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$'"
_DEC_RE = r"'^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$'"


def _int(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {_INT_RE}, 1), '') AS INTEGER)"


def _dec(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, {_DEC_RE}) THEN TRY_CAST(trim({expr}, {_WS}) AS DOUBLE) END"


def _mean(expr: str, places: int) -> str:
    """Mean of non-NULL values rounded half up to ``places`` on the exact decimal mean."""
    u = f"CAST(SUM(CAST({expr} AS DECIMAL(18,6))) * 1000000 AS HUGEINT)"
    n = f"COUNT({expr})"
    scale = 10**places
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({u}) * ((abs({u}) * {2 * scale} + {n} * 1000000) "
        f"// ({n} * 2000000)) AS DOUBLE) / {scale} END"
    )


_FIELDS = (
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer", "Actors", "Plot",
    "Language", "Country", "Awards", "Poster", "Metascore", "imdbRating", "imdbVotes", "imdbID", "Type",
    "BoxOffice", "Response", "Error",
)
_FIELD_SQL = ",\n    ".join(f"json_extract_string(j, '$.{f}') AS \"{f}\"" for f in _FIELDS)

def _scanned_cte(source: str) -> str:
    """Scanned raw lines of ``source`` (a relation with record_id, landed_at, source_file, line)."""
    return f"""
raw_trim AS (
  SELECT record_id, landed_at, source_file, line, trim(line, {_WS}) AS t0 FROM {source}
),
raw_text AS (
  SELECT *, trim(CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END, {_WS}) AS t
  FROM raw_trim WHERE t0 <> ''
),
raw_obj AS (
  SELECT *, CASE WHEN starts_with(t, '{{') AND ends_with(t, '}}') AND json_valid(t) THEN t END AS j FROM raw_text
),
scanned AS (
  SELECT record_id, landed_at, source_file, line, j IS NOT NULL AS parse_ok,
    {_FIELD_SQL}
  FROM raw_obj
)"""


SCANNED_LINES_CTE = _scanned_cte("movie_records")

CLEANED_CTE = f"""
cleaned AS (
  SELECT record_id, landed_at, source_file, line, parse_ok, "Year" AS raw_year, "Runtime" AS raw_runtime, "BoxOffice" AS raw_box_office,
    "Title" AS title,
    {_int('"Year"')} AS year,
    "Rated" AS rating_certification,
    "Released" AS released_date,
    {_int("replace(\"Runtime\", ' min', '')")} AS runtime_minutes,
    CASE WHEN "Genre" IS NOT NULL THEN string_split("Genre", ', ') END AS genres,
    "Director" AS director, "Writer" AS writer, "Actors" AS actors, "Country" AS country,
    "Language" AS language, "Awards" AS awards, "Plot" AS plot,
    {_dec('"imdbRating"')} AS imdb_rating,
    {_int("replace(\"imdbVotes\", ',', '')")} AS imdb_votes,
    "imdbID" AS imdb_id,
    CASE WHEN "Metascore" <> 'N/A' THEN {_int('"Metascore"')} END AS metascore,
    CASE WHEN "BoxOffice" IS NOT NULL AND "BoxOffice" <> 'N/A'
         THEN {_dec("replace(replace(\"BoxOffice\", '$', ''), ',', '')")} END AS box_office_usd,
    "Type" AS type, "Poster" AS poster_url
  FROM scanned
)"""

PROCESSED_CTE = f"""
processed AS (
  SELECT title, year, rating_certification, released_date, runtime_minutes, genres, director, writer,
    actors, country, language, awards, plot, imdb_rating, imdb_votes, imdb_id, metascore, box_office_usd,
    type, poster_url,
    year - ((year % 10) + 10) % 10 AS decade,
    CAST(sign(runtime_minutes) * ((abs(runtime_minutes) * 200 + 60) // 120) AS DOUBLE) / 100 AS runtime_hours,
    CAST(len(genres) AS INTEGER) AS genre_count,
    genres[1] AS primary_genre,
    CASE WHEN imdb_rating >= 8.5 THEN 'Masterpiece' WHEN imdb_rating >= 7.5 THEN 'Great'
         WHEN imdb_rating >= 6.5 THEN 'Good' WHEN imdb_rating >= 5.0 THEN 'Average' ELSE 'Below Average' END AS rating_category,
    CASE WHEN imdb_votes >= 1000000 THEN 'Very Popular' WHEN imdb_votes >= 500000 THEN 'Popular'
         WHEN imdb_votes >= 100000 THEN 'Known' ELSE 'Niche' END AS popularity_tier,
    CASE WHEN year < 1970 THEN 'Classic' WHEN year < 1990 THEN 'Vintage' WHEN year < 2010 THEN 'Modern'
         ELSE 'Contemporary' END AS era,
    record_id, landed_at
  FROM cleaned
  WHERE title IS NOT NULL AND year IS NOT NULL AND imdb_rating IS NOT NULL
)"""

_PROCESSED = f"WITH {SCANNED_LINES_CTE},{CLEANED_CTE},{PROCESSED_CTE}"


def _ties(*more: str) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in ("title", "year", "imdb_id", *more))


TOP_RATED = f"""{_PROCESSED}
SELECT title, year, primary_genre, director, imdb_rating, rating_category FROM processed
ORDER BY imdb_rating DESC NULLS LAST, {_ties("primary_genre", "director", "rating_category")} LIMIT 10"""

TOP_RATED_BRIEF = f"""{_PROCESSED}
SELECT title, year, director, imdb_rating FROM processed
ORDER BY imdb_rating DESC NULLS LAST, {_ties("director")} LIMIT 10"""

BY_DECADE = f"""{_PROCESSED}
SELECT decade, COUNT(*) AS movie_count, {_mean('imdb_rating', 2)} AS avg_rating,
  {_mean('runtime_minutes', 0)} AS avg_runtime_min
FROM processed GROUP BY decade ORDER BY decade"""

BEST_DIRECTORS = f"""{_PROCESSED}
SELECT director, COUNT(*) AS movies_in_dataset, {_mean('imdb_rating', 2)} AS avg_rating, MAX(imdb_rating) AS best_rating
FROM processed WHERE director IS NOT NULL GROUP BY director HAVING COUNT(*) >= 2
ORDER BY avg_rating DESC NULLS LAST, director ASC NULLS LAST LIMIT 10"""

POPULAR_GENRES = f"""{_PROCESSED}
SELECT primary_genre, COUNT(*) AS movies, {_mean('imdb_rating', 2)} AS avg_rating,
  {_mean('runtime_minutes', 0)} AS avg_runtime
FROM processed WHERE primary_genre IS NOT NULL GROUP BY primary_genre
ORDER BY movies DESC, primary_genre ASC NULLS LAST"""

ERA_COMPARISON = f"""{_PROCESSED}
SELECT era, COUNT(*) AS movies, {_mean('imdb_rating', 2)} AS avg_rating, {_mean('runtime_minutes', 0)} AS avg_runtime
FROM processed GROUP BY era"""

BOX_OFFICE_HITS = f"""{_PROCESSED}
SELECT title, year, director,
  CAST((CAST(CAST(box_office_usd AS DECIMAL(38,4)) * 10000 AS HUGEINT) * 2 + 100000000) // 200000000 AS DOUBLE) / 100
    AS box_office_millions_usd,
  imdb_rating
FROM processed WHERE box_office_usd IS NOT NULL
ORDER BY box_office_usd DESC NULLS LAST, {_ties("director", "imdb_rating")} LIMIT 15"""

POPULARITY_SCORE = f"""{_PROCESSED},
scored AS (
  SELECT *, CAST((CAST(CAST(imdb_rating AS DECIMAL(18,6)) * 1000000 AS HUGEINT) * imdb_votes * 2 + 10000000000)
               // 20000000000 AS DOUBLE) / 100 AS popularity_score
  FROM processed WHERE imdb_votes IS NOT NULL
)
SELECT title, year, director, imdb_rating, imdb_votes, popularity_score FROM scored
ORDER BY popularity_score DESC NULLS LAST, {_ties("director", "imdb_rating", "imdb_votes")} LIMIT 15"""

HIDDEN_GEMS = f"""{_PROCESSED}
SELECT title, year, imdb_id, imdb_rating, imdb_votes FROM processed
WHERE popularity_tier = 'Niche' AND imdb_votes IS NOT NULL
ORDER BY imdb_rating DESC NULLS LAST, {_ties("imdb_votes")} LIMIT 20"""

GENRE_BREAKDOWN = f"""{_PROCESSED},
listed AS (SELECT DISTINCT rid, genre, imdb_rating, runtime_minutes FROM (
  SELECT row_number() OVER () AS rid, unnest(genres) AS genre, imdb_rating, runtime_minutes FROM processed))
SELECT genre, COUNT(*) AS films, {_mean('imdb_rating', 2)} AS avg_rating, {_mean('runtime_minutes', 0)} AS avg_runtime
FROM listed GROUP BY genre"""

CERTIFICATION_BREAKDOWN = f"""{_PROCESSED}
SELECT rating_certification, COUNT(*) AS films, {_mean('imdb_rating', 2)} AS avg_rating
FROM processed GROUP BY rating_certification"""

TIER_MIX_BY_DECADE = f"""{_PROCESSED}
SELECT decade, popularity_tier, COUNT(*) AS films FROM processed GROUP BY decade, popularity_tier"""

RATING_CATEGORY_COUNTS = f"""{_PROCESSED}
SELECT rating_category, COUNT(*) AS films, MIN(imdb_rating) AS min_rating, MAX(imdb_rating) AS max_rating
FROM processed GROUP BY rating_category"""

DECADE_GENRE_MATRIX = f"""{_PROCESSED},
counts AS (SELECT decade, primary_genre, COUNT(*) AS films FROM processed
           WHERE primary_genre IS NOT NULL GROUP BY decade, primary_genre)
SELECT decade, primary_genre, films, films / SUM(films) OVER (PARTITION BY decade) AS share_of_decade FROM counts"""


def _credit_breakdown(column: str, alias: str, extra: str = "") -> str:
    return f"""{_PROCESSED},
numbered AS (SELECT row_number() OVER () AS rid, * FROM processed),
credits AS (SELECT DISTINCT rid, trim(part, {_WS}) AS {alias}, imdb_rating, rating_category
            FROM (SELECT rid, unnest(string_split({column}, ', ')) AS part, imdb_rating, rating_category
                  FROM numbered WHERE {column} IS NOT NULL))
SELECT {alias}, COUNT(*) AS films, {_mean('imdb_rating', 2)} AS avg_rating{extra}
FROM credits WHERE {alias} <> '' AND {alias} <> 'N/A' GROUP BY {alias}"""


LANGUAGE_BREAKDOWN = _credit_breakdown("language", "language")
ACCLAIMED_COUNTRIES = _credit_breakdown(
    "country", "country", ", COUNT(*) FILTER (WHERE rating_category = 'Masterpiece') AS masterpieces"
)

RATING_HISTOGRAM = f"""{_PROCESSED},
buckets AS (SELECT CAST((CAST(CAST(imdb_rating AS DECIMAL(18,6)) * 1000000 AS HUGEINT) * 2 + 100000) // 200000 AS DOUBLE) / 10
            AS bucket FROM processed)
SELECT bucket, COUNT(*) AS films, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM buckets GROUP BY bucket"""

ROW_COUNTS = f"""WITH {SCANNED_LINES_CTE},{CLEANED_CTE}
SELECT COUNT(*) AS rows_read,
  COUNT(*) FILTER (WHERE title IS NOT NULL AND year IS NOT NULL AND imdb_rating IS NOT NULL) AS rows_kept,
  COUNT(*) - COUNT(*) FILTER (WHERE title IS NOT NULL AND year IS NOT NULL AND imdb_rating IS NOT NULL) AS rows_dropped
FROM cleaned"""

TYPE_BREAKDOWN = f"""WITH {SCANNED_LINES_CTE},{CLEANED_CTE}
SELECT type, COUNT(*) AS records,
  COUNT(*) FILTER (WHERE title IS NOT NULL AND year IS NOT NULL AND imdb_rating IS NOT NULL) AS kept,
  COUNT(*) FILTER (WHERE title IS NOT NULL AND year IS NOT NULL AND imdb_rating IS NOT NULL) / COUNT(*) AS kept_share
FROM cleaned WHERE parse_ok GROUP BY type"""

# --- ingest -----------------------------------------------------------------

OUTCOMES_CTE = f"""
resp_text AS (
  SELECT request_id, response_id, fetched_at, body, transport_error, trim(body, {_WS}) AS t FROM api_responses
),
resp_obj AS (
  SELECT *, CASE WHEN starts_with(t, '{{') AND ends_with(t, '}}') AND json_valid(t) THEN t END AS j FROM resp_text
),
classified AS (
  SELECT request_id, response_id, fetched_at, body, transport_error, j,
    CASE WHEN body IS NULL THEN 'error'
         WHEN j IS NOT NULL AND json_type(j, '$.Response') = 'VARCHAR' AND json_extract_string(j, '$.Response') = 'True' THEN 'found'
         WHEN j IS NOT NULL THEN 'not_found'
         ELSE 'error' END AS status
  FROM resp_obj
),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM classified) WHERE rn = 1
),
outcomes AS (
  SELECT r.request_id, r.run_id, r.request_title, r.requested_at, c.response_id, c.fetched_at,
    CASE WHEN c.response_id IS NULL THEN 'error' ELSE c.status END AS status,
    CASE WHEN c.response_id IS NULL THEN 'no response'
         WHEN c.status = 'found' THEN NULL
         WHEN c.status = 'not_found' THEN CASE WHEN json_type(c.j, '$.Error') = 'VARCHAR'
                                               THEN json_extract_string(c.j, '$.Error') ELSE 'Unknown error' END
         ELSE coalesce(c.transport_error, CASE WHEN c.body IS NULL THEN 'no response' ELSE 'invalid JSON' END) END AS reason
  FROM title_requests r LEFT JOIN chosen c ON r.request_id = c.request_id
)"""

LOOKUP_OUTCOMES = f"""WITH {OUTCOMES_CTE}
SELECT request_id, run_id, request_title, response_id, status, reason FROM outcomes"""

REJECT_REPORT = f"""WITH {OUTCOMES_CTE}
SELECT request_id, request_title, status, reason FROM outcomes WHERE status <> 'found'"""

INGEST_TALLY = f"""WITH {OUTCOMES_CTE}
SELECT COUNT(*) AS requested, COUNT(*) FILTER (WHERE status = 'found') AS succeeded,
  COUNT(*) FILTER (WHERE status <> 'found') AS failed FROM outcomes"""

RUN_SUMMARY = f"""WITH {OUTCOMES_CTE}
SELECT run_id, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status = 'found') AS found,
  COUNT(*) FILTER (WHERE status = 'not_found') AS not_found, COUNT(*) FILTER (WHERE status = 'error') AS error,
  MIN(requested_at) AS first_requested_at, MAX(requested_at) AS last_requested_at,
  COUNT(*) FILTER (WHERE status = 'found') / COUNT(*) AS success_rate
FROM outcomes GROUP BY run_id"""

DUPLICATE_DELIVERIES = """
SELECT request_id, COUNT(*) AS rows, COUNT(DISTINCT response_id) AS deliveries,
  COUNT(*) - COUNT(DISTINCT response_id) AS exact_copies,
  MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM api_responses GROUP BY request_id HAVING COUNT(*) > 1"""

# --- ratings and scores -------------------------------------------------------

CURRENT_RATINGS_CTE = """
current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viewer_id, imdb_id ORDER BY rated_at DESC, rating_id DESC) AS rn
                 FROM viewer_ratings) WHERE rn = 1 AND stars IS NOT NULL
)"""

FILM_VIEWER_STATS = f"""WITH {CURRENT_RATINGS_CTE}
SELECT imdb_id, COUNT(*) AS viewers, AVG(stars) AS mean_stars, MIN(stars) AS min_stars, MAX(stars) AS max_stars
FROM current GROUP BY imdb_id"""

VIEWER_PROFILES = f"""WITH {CURRENT_RATINGS_CTE},
events AS (SELECT viewer_id, COUNT(*) AS events, MIN(rated_at) AS first_rated_at, MAX(rated_at) AS last_rated_at
           FROM viewer_ratings GROUP BY viewer_id),
films AS (SELECT viewer_id, COUNT(*) AS films, AVG(stars) AS mean_stars FROM current GROUP BY viewer_id)
SELECT e.viewer_id, e.events, coalesce(f.films, 0) AS films, f.mean_stars, e.first_rated_at, e.last_rated_at
FROM events e LEFT JOIN films f ON e.viewer_id = f.viewer_id"""

UNKNOWN_FILM_RATINGS = f"""WITH {SCANNED_LINES_CTE}
SELECT rating_id, viewer_id, imdb_id, rated_at FROM viewer_ratings
WHERE imdb_id NOT IN (SELECT "imdbID" FROM scanned WHERE "imdbID" IS NOT NULL)"""

NORMALIZE_EXTERNAL_SCORES = r"""
WITH squeezed AS (SELECT *, regexp_replace(score_value, '\s', '', 'g') AS s FROM external_scores),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '([0-9]+(?:\.[0-9]+)?|\.[0-9]+)/10')
           THEN CAST(CAST(regexp_extract(s, '^([0-9.]+)/', 1) AS DECIMAL(24,6)) * 10 AS DOUBLE)
         WHEN regexp_full_match(s, '([0-9]+(?:\.[0-9]+)?|\.[0-9]+)/100')
           THEN CAST(CAST(regexp_extract(s, '^([0-9.]+)/', 1) AS DECIMAL(24,6)) AS DOUBLE)
         WHEN regexp_full_match(s, '([0-9]+(?:\.[0-9]+)?|\.[0-9]+)%')
           THEN CAST(CAST(regexp_extract(s, '^([0-9.]+)%', 1) AS DECIMAL(24,6)) AS DOUBLE) END AS v
  FROM squeezed
)
SELECT score_id, imdb_id, source, score_value, fetched_at,
  CASE WHEN v >= 0 AND v <= 100 THEN v END AS score_100
FROM parsed"""


# --- raw scan, cleaning, dimensions ---------------------------------------------

_FIELD_LIST = ", ".join(f'"{f}"' for f in _FIELDS)

SCAN_JSON_LINES = f"""WITH {SCANNED_LINES_CTE}
SELECT record_id, {_FIELD_LIST}, parse_ok FROM scanned"""

CLEAN_FIELDS = f"""WITH {SCANNED_LINES_CTE},{CLEANED_CTE}
SELECT record_id, title, year, rating_certification, released_date, runtime_minutes, genres, director, writer,
  actors, country, language, awards, plot, imdb_rating, imdb_votes, imdb_id, metascore, box_office_usd, type, poster_url
FROM cleaned"""

DERIVE_DIMENSIONS = f"""WITH {SCANNED_LINES_CTE},{CLEANED_CTE}
SELECT record_id,
  year - ((year % 10) + 10) % 10 AS decade,
  CAST(sign(runtime_minutes) * ((abs(runtime_minutes) * 200 + 60) // 120) AS DOUBLE) / 100 AS runtime_hours,
  CAST(len(genres) AS INTEGER) AS genre_count,
  genres[1] AS primary_genre,
  CASE WHEN imdb_rating >= 8.5 THEN 'Masterpiece' WHEN imdb_rating >= 7.5 THEN 'Great'
       WHEN imdb_rating >= 6.5 THEN 'Good' WHEN imdb_rating >= 5.0 THEN 'Average' ELSE 'Below Average' END AS rating_category,
  CASE WHEN imdb_votes >= 1000000 THEN 'Very Popular' WHEN imdb_votes >= 500000 THEN 'Popular'
       WHEN imdb_votes >= 100000 THEN 'Known' ELSE 'Niche' END AS popularity_tier,
  CASE WHEN year < 1970 THEN 'Classic' WHEN year < 1990 THEN 'Vintage' WHEN year < 2010 THEN 'Modern'
       ELSE 'Contemporary' END AS era
FROM cleaned"""

# --- quality -----------------------------------------------------------------------

_RULES = (
    ("malformed_line", "NOT parse_ok"),
    ("missing_title", f"parse_ok AND (title IS NULL OR trim(title, {_WS}) = '')"),
    ("unparsed_year", "parse_ok AND year IS NULL"),
    ("unparsed_rating", "parse_ok AND imdb_rating IS NULL"),
    ("rating_out_of_range", "imdb_rating < 1 OR imdb_rating > 10"),
    ("unparsed_runtime", "raw_runtime IS NOT NULL AND raw_runtime <> 'N/A' AND runtime_minutes IS NULL"),
    ("unparsed_box_office", "raw_box_office IS NOT NULL AND raw_box_office <> 'N/A' AND box_office_usd IS NULL"),
    ("not_a_movie", "parse_ok AND (type IS NULL OR type <> 'movie')"),
)

QUALITY_RULES = f"""WITH {SCANNED_LINES_CTE},{CLEANED_CTE},
counts AS (SELECT COUNT(*) AS rows_checked,
  {", ".join(f"COUNT(*) FILTER (WHERE coalesce({cond}, false)) AS {name}" for name, cond in _RULES)}
  FROM cleaned)
{" UNION ALL ".join(
    f"SELECT '{name}' AS rule, {name} AS violations, rows_checked, "
    f"CASE WHEN rows_checked > 0 THEN {name} / rows_checked ELSE 0.0 END AS share FROM counts"
    for name, _ in _RULES)}"""

QUARANTINE_RECORDS = f"""WITH {SCANNED_LINES_CTE},{CLEANED_CTE},
reasons AS (SELECT record_id, source_file, line,
  CASE WHEN NOT parse_ok THEN 'malformed' WHEN title IS NULL THEN 'no_title'
       WHEN year IS NULL THEN 'no_year' WHEN imdb_rating IS NULL THEN 'no_rating' END AS reason FROM cleaned)
SELECT record_id, source_file, line, reason FROM reasons WHERE reason IS NOT NULL"""

SERIES_YEAR_RANGES = f"""WITH {SCANNED_LINES_CTE},{CLEANED_CTE},
ranged AS (SELECT *, trim(raw_year, {_WS}) AS y FROM cleaned WHERE parse_ok)
SELECT record_id, imdb_id, title, type,
  CAST(regexp_extract(y, '^([0-9]{{4}})–([0-9]{{4}})?$', 1) AS INTEGER) AS start_year,
  TRY_CAST(NULLIF(regexp_extract(y, '^([0-9]{{4}})–([0-9]{{4}})?$', 2), '') AS INTEGER) AS end_year,
  regexp_extract(y, '^([0-9]{{4}})–([0-9]{{4}})?$', 2) = '' AS running
FROM ranged WHERE regexp_matches(y, '^[0-9]{{4}}–([0-9]{{4}})?$')"""

LATE_FILES = r"""
WITH files AS (
  SELECT source_file, MIN(landed_at) AS first_landed, COUNT(*) AS lines,
    TRY_CAST(NULLIF(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS file_date
  FROM movie_records GROUP BY source_file
)
SELECT source_file, file_date, first_landed,
  CAST(CAST(timezone('UTC', first_landed) AS DATE) - file_date AS INTEGER) AS days_late, lines
FROM files WHERE CAST(timezone('UTC', first_landed) AS DATE) - file_date > 1"""

DUPLICATE_LANDINGS = f"""WITH {SCANNED_LINES_CTE}
SELECT "imdbID" AS imdb_id, COUNT(*) AS lines, COUNT(DISTINCT line) AS distinct_lines,
  MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed, COUNT(DISTINCT source_file) AS files
FROM scanned WHERE "imdbID" IS NOT NULL GROUP BY "imdbID" HAVING COUNT(*) > 1"""

COLUMN_PROFILE = f"""{_PROCESSED}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"COUNT(*) FILTER (WHERE {c} = 'N/A')" if kind == "text" else
       f"COUNT(*) FILTER (WHERE list_contains({c}, 'N/A'))" if kind == "list" else "0")
    + " AS na_text FROM processed"
    for c, kind in (
        ("title", "text"), ("year", "num"), ("rating_certification", "text"), ("released_date", "text"),
        ("runtime_minutes", "num"), ("genres", "list"), ("director", "text"), ("writer", "text"),
        ("actors", "text"), ("country", "text"), ("language", "text"), ("awards", "text"), ("plot", "text"),
        ("imdb_rating", "num"), ("imdb_votes", "num"), ("imdb_id", "text"), ("metascore", "num"),
        ("box_office_usd", "num"), ("type", "text"), ("poster_url", "text"), ("decade", "num"),
        ("runtime_hours", "num"), ("genre_count", "num"), ("primary_genre", "text"),
        ("rating_category", "text"), ("popularity_tier", "text"), ("era", "text"),
    ))}"""

# --- more breakdowns over processed rows -------------------------------------------

DIRECTOR_CAREERS = f"""{_PROCESSED},
numbered AS (SELECT row_number() OVER () AS rid, * FROM processed),
credits AS (SELECT DISTINCT rid, trim(part, {_WS}) AS director, imdb_id, year, imdb_rating
            FROM (SELECT rid, unnest(string_split(director, ', ')) AS part, imdb_id, year, imdb_rating
                  FROM numbered WHERE director IS NOT NULL))
SELECT director, COUNT(*) AS rows, COUNT(DISTINCT imdb_id) AS distinct_films, MIN(year) AS first_year,
  MAX(year) AS last_year, {_mean('imdb_rating', 2)} AS avg_rating, MAX(imdb_rating) AS best_rating
FROM credits WHERE director <> '' AND director <> 'N/A' GROUP BY director"""

GENRE_PAIRS = f"""{_PROCESSED},
numbered AS (SELECT row_number() OVER () AS rid, genres FROM processed WHERE genres IS NOT NULL),
listed AS (SELECT DISTINCT rid, unnest(genres) AS g FROM numbered)
SELECT a.g AS genre_a, b.g AS genre_b, COUNT(*) AS films
FROM listed a JOIN listed b ON a.rid = b.rid AND a.g < b.g GROUP BY a.g, b.g"""

RELEASES_BY_MONTH = f"""{_PROCESSED},
dated AS (SELECT *, CASE WHEN regexp_full_match(released_date, '[0-9]{{2}} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{4}}')
                         THEN CAST(month(try_strptime(released_date, '%d %b %Y')) AS INTEGER) END AS month FROM processed)
SELECT month, COUNT(*) AS films, {_mean('imdb_rating', 2)} AS avg_rating FROM dated GROUP BY month"""


def _pearson(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 "
        f"AND MIN({x}) FILTER (WHERE {both}) < MAX({x}) FILTER (WHERE {both}) "
        f"AND MIN({y}) FILTER (WHERE {both}) < MAX({y}) FILTER (WHERE {both}) "
        f"THEN corr({x}, {y}) END"
    )


METASCORE_VS_RATING = f"""{_PROCESSED}
SELECT rating_category, COUNT(*) AS films, COUNT(metascore) AS with_metascore,
  {_mean('metascore', 2)} AS avg_metascore, {_pearson('CAST(metascore AS DOUBLE)', 'imdb_rating')} AS pearson
FROM processed GROUP BY rating_category"""

BOX_OFFICE_VS_RATING = f"""{_PROCESSED}
SELECT decade, COUNT(*) AS n, {_pearson('box_office_usd', 'imdb_rating')} AS pearson
FROM processed WHERE box_office_usd IS NOT NULL GROUP BY GROUPING SETS ((decade), ())"""

TOP_RATED_PER_DECADE = f"""{_PROCESSED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY imdb_rating DESC NULLS LAST, {_ties()}) AS rank
           FROM processed)
SELECT decade, CAST(rank AS INTEGER) AS rank, title, year, imdb_id, imdb_rating FROM ranked WHERE rank <= 3"""

# --- history -------------------------------------------------------------------------

LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY landed_at DESC, record_id DESC) AS rn,
      COUNT(*) OVER (PARTITION BY imdb_id) AS versions
    FROM processed WHERE imdb_id IS NOT NULL) WHERE rn = 1
)"""

_LATEST_COLS = (
    "imdb_id, record_id, landed_at, title, year, director, actors, country, primary_genre, runtime_minutes, "
    "imdb_rating, imdb_votes, box_office_usd, decade, rating_category, popularity_tier"
)

LATEST_FILM_RECORDS = f"""{_PROCESSED},{LATEST_CTE}
SELECT {_LATEST_COLS}, versions FROM latest"""

ACTOR_APPEARANCES = f"""{_PROCESSED},{LATEST_CTE},
credits AS (SELECT DISTINCT imdb_id, trim(part, {_WS}) AS actor, imdb_rating, year
            FROM (SELECT imdb_id, unnest(string_split(actors, ', ')) AS part, imdb_rating, year
                  FROM latest WHERE actors IS NOT NULL))
SELECT actor, COUNT(*) AS films, {_mean('imdb_rating', 2)} AS avg_rating, MIN(year) AS first_year, MAX(year) AS last_year
FROM credits WHERE actor <> '' AND actor <> 'N/A' GROUP BY actor"""

BOX_OFFICE_BY_DECADE = f"""{_PROCESSED},{LATEST_CTE}
SELECT decade, COUNT(*) AS films, SUM(box_office_usd) AS total_usd, SUM(box_office_usd) / COUNT(*) AS avg_usd,
  MAX(box_office_usd) AS max_usd
FROM latest WHERE box_office_usd IS NOT NULL GROUP BY decade"""

TOP_GROSSING_DIRECTORS = f"""{_PROCESSED},{LATEST_CTE}
SELECT director, COUNT(*) AS films, SUM(box_office_usd) AS total_usd FROM latest
WHERE box_office_usd IS NOT NULL AND director IS NOT NULL AND director <> 'N/A'
GROUP BY director ORDER BY total_usd DESC NULLS LAST, director ASC NULLS LAST LIMIT 10"""

VOTE_GROWTH = f"""{_PROCESSED},
voted AS (SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY landed_at, record_id) AS up,
                    row_number() OVER (PARTITION BY imdb_id ORDER BY landed_at DESC, record_id DESC) AS down,
                    COUNT(*) OVER (PARTITION BY imdb_id) AS n
          FROM processed WHERE imdb_id IS NOT NULL AND imdb_votes IS NOT NULL),
f AS (SELECT * FROM voted WHERE up = 1 AND n >= 2),
l AS (SELECT * FROM voted WHERE down = 1 AND n >= 2)
SELECT f.imdb_id, f.imdb_votes AS first_votes, l.imdb_votes AS last_votes,
  CAST(l.imdb_votes AS BIGINT) - f.imdb_votes AS vote_change, f.imdb_rating AS first_rating, l.imdb_rating AS last_rating,
  CAST((epoch_us(l.landed_at) - epoch_us(f.landed_at)) // 86400000000 AS INTEGER) AS days_between
FROM f JOIN l ON f.imdb_id = l.imdb_id"""

SNAPSHOT_DIFF = f"""{_PROCESSED},
snap1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY landed_at DESC, record_id DESC) AS rn
          FROM processed WHERE imdb_id IS NOT NULL AND landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE rn = 1),
snap2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY landed_at DESC, record_id DESC) AS rn
          FROM processed WHERE imdb_id IS NOT NULL AND landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') WHERE rn = 1)
SELECT s2.imdb_id, CASE WHEN s1.imdb_id IS NULL THEN 'added' ELSE 'changed' END AS change,
  s1.imdb_rating AS old_rating, s2.imdb_rating AS new_rating, s1.imdb_votes AS old_votes, s2.imdb_votes AS new_votes
FROM snap2 s2 LEFT JOIN snap1 s1 ON s1.imdb_id = s2.imdb_id
WHERE s1.imdb_id IS NULL OR s1.imdb_rating IS DISTINCT FROM s2.imdb_rating OR s1.imdb_votes IS DISTINCT FROM s2.imdb_votes"""

# --- scores and audience over current records ---------------------------------------

ENRICHED_CTE = f"""
normalized AS ({NORMALIZE_EXTERNAL_SCORES}),
latest_scores AS (
  SELECT imdb_id, source, score_100 FROM (
    SELECT *, row_number() OVER (PARTITION BY imdb_id, source ORDER BY fetched_at DESC, score_id DESC) AS rn
    FROM normalized WHERE score_100 IS NOT NULL) WHERE rn = 1
),
pivoted AS (
  SELECT imdb_id,
    MAX(score_100) FILTER (WHERE source = 'Festival Jury') AS festival_jury,
    MAX(score_100) FILTER (WHERE source = 'Audience Meter') AS audience_meter,
    MAX(score_100) FILTER (WHERE source = 'Critic Consensus') AS critic_consensus
  FROM latest_scores GROUP BY imdb_id
),
enriched AS (
  SELECT l.imdb_id, l.title, l.imdb_rating, CAST(CAST(l.imdb_rating AS DECIMAL(18,6)) * 10 AS DOUBLE) AS catalog_score,
    p.festival_jury, p.audience_meter, p.critic_consensus,
    CASE WHEN (p.festival_jury IS NOT NULL)::INT + (p.audience_meter IS NOT NULL)::INT + (p.critic_consensus IS NOT NULL)::INT > 0
         THEN (0.0 + coalesce(p.festival_jury, 0.0) + coalesce(p.audience_meter, 0.0) + coalesce(p.critic_consensus, 0.0))
              / ((p.festival_jury IS NOT NULL)::INT + (p.audience_meter IS NOT NULL)::INT + (p.critic_consensus IS NOT NULL)::INT)
    END AS external_mean
  FROM latest l LEFT JOIN pivoted p ON l.imdb_id = p.imdb_id
)"""

ENRICH_EXTERNAL_SCORES = f"""{_PROCESSED},{LATEST_CTE},{ENRICHED_CTE}
SELECT * FROM enriched"""

CRITIC_GAP = f"""{_PROCESSED},{LATEST_CTE},{ENRICHED_CTE}
SELECT imdb_id, title, catalog_score, external_mean, catalog_score - external_mean AS gap FROM enriched
WHERE external_mean IS NOT NULL AND imdb_rating IS NOT NULL
ORDER BY abs(catalog_score - external_mean) DESC NULLS LAST, imdb_id ASC NULLS LAST LIMIT 20"""

VIEWER_VS_CATALOG = f"""{_PROCESSED},{LATEST_CTE},{CURRENT_RATINGS_CTE},
stats AS (SELECT imdb_id, COUNT(*) AS viewers, AVG(stars) AS mean_stars FROM current GROUP BY imdb_id)
SELECT s.imdb_id, l.title, l.imdb_rating, s.viewers, s.mean_stars, s.mean_stars - l.imdb_rating AS diff
FROM stats s JOIN latest l ON s.imdb_id = l.imdb_id WHERE l.imdb_rating IS NOT NULL"""

# --- ingest state ----------------------------------------------------------------------

LATEST_OUTCOME_PER_TITLE = f"""WITH {OUTCOMES_CTE},
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_title ORDER BY requested_at DESC, request_id DESC) AS rn
         FROM outcomes) WHERE rn = 1),
counts AS (SELECT request_title, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status = 'found') AS found
           FROM outcomes GROUP BY request_title)
SELECT c.request_title, c.requests, c.found, l.status AS last_status, l.reason AS last_reason,
  l.requested_at AS last_requested_at
FROM counts c JOIN last l ON c.request_title IS NOT DISTINCT FROM l.request_title"""

RESUME_INGEST = f"""WITH {OUTCOMES_CTE},
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_title ORDER BY requested_at DESC, request_id DESC) AS rn
         FROM outcomes) WHERE rn = 1),
counts AS (SELECT request_title, COUNT(*) AS attempts,
             bool_or(status IN ('found', 'not_found')) AS answered FROM outcomes GROUP BY request_title)
SELECT c.request_title, c.attempts, l.request_id AS last_request_id, l.reason AS last_reason
FROM counts c JOIN last l ON c.request_title IS NOT DISTINCT FROM l.request_title WHERE NOT c.answered"""

ERROR_REASONS_BY_DAY = f"""WITH {OUTCOMES_CTE}
SELECT CAST(timezone('UTC', coalesce(fetched_at, requested_at)) AS DATE) AS day, status, reason, COUNT(*) AS requests
FROM outcomes WHERE status <> 'found' GROUP BY 1, 2, 3"""


# --- published tables and streams -------------------------------------------------

_PROCESSED_COLUMNS = (
    "title, year, rating_certification, released_date, runtime_minutes, genres, director, writer, actors, country, "
    "language, awards, plot, imdb_rating, imdb_votes, imdb_id, metascore, box_office_usd, type, poster_url, decade, "
    "runtime_hours, genre_count, primary_genre, rating_category, popularity_tier, era"
)

RAW_TO_PROCESSED = f"""{_PROCESSED}
SELECT {_PROCESSED_COLUMNS} FROM processed"""

STREAM_RECORDS_TO_PROCESSED = RAW_TO_PROCESSED

DECADE_SLICE = f"""{_PROCESSED}
SELECT {_PROCESSED_COLUMNS} FROM processed WHERE decade IN (1990, 2000)"""

INCREMENTAL_LOAD = f"""{_PROCESSED},
stored AS (SELECT * FROM processed WHERE landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
batch AS (SELECT * FROM processed WHERE landed_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT {_PROCESSED_COLUMNS}, 'stored' AS batch FROM stored
UNION ALL
SELECT {_PROCESSED_COLUMNS}, 'appended' AS batch FROM batch
WHERE imdb_id IS NULL OR imdb_id NOT IN (SELECT imdb_id FROM stored WHERE imdb_id IS NOT NULL)"""

UPSERT_LATEST = f"""{_PROCESSED},{LATEST_CTE}
SELECT {_LATEST_COLS} FROM latest"""

STREAM_LATEST_FILM_STATE = f"""{_PROCESSED},{LATEST_CTE}
SELECT imdb_id, record_id, landed_at, title, year, imdb_rating, imdb_votes, decade, versions FROM latest"""

STREAM_RATING_COUNTS = FILM_VIEWER_STATS

REGISTER_TABLES = f"""{_PROCESSED}
SELECT 'movies' AS table_name, (SELECT COUNT(*) FROM scanned) AS row_count, CAST(NULL AS INTEGER) AS partitions
UNION ALL
SELECT 'processed_movies', COUNT(*), CAST(COUNT(DISTINCT decade) AS INTEGER) FROM processed"""

RUN_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, (SELECT COUNT(*) FROM ({sql})) AS result_rows"
    for name, sql in (
        ("top_rated", TOP_RATED), ("by_decade", BY_DECADE), ("best_directors", BEST_DIRECTORS),
        ("popular_genres", POPULAR_GENRES), ("era_comparison", ERA_COMPARISON),
        ("box_office_hits", BOX_OFFICE_HITS), ("popularity_score", POPULARITY_SCORE),
    )
)

INGEST_TITLES = LOOKUP_OUTCOMES

STREAM_INGEST_RESPONSES = f"""WITH {OUTCOMES_CTE}
SELECT DISTINCT c.response_id, c.request_id, a.fetched_at, a.landed_at, a.body
FROM classified c JOIN api_responses a ON a.response_id = c.response_id
WHERE c.status = 'found'"""

STREAM_TRENDING_FILMS = """
WITH windows AS (
  SELECT imdb_id, (floor(epoch(rated_at) / 21600) - k) * 21600 AS start_s
  FROM viewer_ratings, range(0, 4) AS r(k)
),
counts AS (SELECT start_s, imdb_id, COUNT(*) AS ratings FROM windows GROUP BY start_s, imdb_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY start_s ORDER BY ratings DESC, imdb_id ASC) AS rank FROM counts)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 86400) AS window_end,
  CAST(rank AS INTEGER) AS rank, imdb_id, ratings
FROM ranked WHERE rank <= 5"""

_REFRESH_SOURCE = f"""(
  SELECT record_id, landed_at, source_file, line FROM movie_records
  UNION ALL
  SELECT NULL, NULL, NULL, trim(a.body, {_WS}) FROM outcomes o JOIN api_responses a ON a.response_id = o.response_id
  WHERE o.status = 'found'
  QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY a.fetched_at) = 1
)"""

REFRESH_ALL = f"""WITH {OUTCOMES_CTE},{_scanned_cte(_REFRESH_SOURCE)},{CLEANED_CTE},{PROCESSED_CTE}
SELECT
  (SELECT COUNT(*) FROM outcomes) AS requested,
  (SELECT COUNT(*) FROM outcomes WHERE status = 'found') AS succeeded,
  (SELECT COUNT(*) FROM outcomes WHERE status <> 'found') AS failed,
  (SELECT COUNT(*) FROM scanned) AS rows_read,
  (SELECT COUNT(*) FROM processed) AS rows_kept"""
