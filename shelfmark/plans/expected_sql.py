"""Expected-result SQL for the catalog jobs, written for DuckDB.

Each statement restates what a job returns in plain SQL over the raw tables
(registered as views under their table names), without any of the Spark
job's planning choices: full outer joins are plain FULL OUTER JOINs, top-k is
ORDER BY ... LIMIT, and so on. The tests run both and compare the rows, so
these statements are the executable specification of the jobs.

Means are summed as DECIMAL and divided as DOUBLE, exactly as the jobs do, so
both sides agree to the last bit whatever order rows are added in.
"""

from __future__ import annotations

# ---- conformed sources, with source-prefixed columns ------------------------

_YEAR4 = "'[0-9]{4}'"
_DECIMAL = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"
_WHOLE = r"'^\s*([+-]?[0-9]+)(\.0*)?\s*$'"
_DATE_START = r"'^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*$'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DECIMAL}) THEN TRY_CAST(trim({c}) AS DOUBLE) ELSE 0.0 END"


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_WHOLE}) THEN TRY_CAST(regexp_extract({c}, {_WHOLE}, 1) AS BIGINT) END"


def _year4(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, {_YEAR4}), '') AS INTEGER)"


def _date_year(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, {_DATE_START}) THEN "
        f"COALESCE(year(TRY_CAST(substr(trim({c}), 1, 10) AS DATE)), year(TRY_CAST(substr(trim({c}), 1, 7) || '-01' AS DATE)), "
        f"year(TRY_CAST(substr(trim({c}), 1, 4) || '-01-01' AS DATE))) END"
    )


SEASON_CASE = (
    "CASE WHEN substr(aired, 1, 3) IN ('Jan', 'Feb', 'Mar') THEN 'winter' "
    "WHEN substr(aired, 1, 3) IN ('Apr', 'May', 'Jun') THEN 'spring' "
    "WHEN substr(aired, 1, 3) IN ('Jul', 'Aug', 'Sep') THEN 'summer' "
    "WHEN substr(aired, 1, 3) IN ('Oct', 'Nov', 'Dec') THEN 'fall' ELSE 'UNKNOWN' END"
)

CSV_RELEASE_YEAR = (
    f"COALESCE(CASE WHEN {_year4('premiered')} > 0 THEN {_year4('premiered')} END, {_year4('aired')}, 0)"
)

REST_RELEASE_YEAR = f"CAST(COALESCE(year, {_date_year('aired.\"from\"')}, 0) AS INTEGER)"

GRAPH_STUDIOS = (
    "CASE WHEN len(list_filter(list_transform(studios.nodes, lambda n: lower(trim(n.name, ' '))), "
    "lambda x, i: list_contains(al.names, x) AND list_position(list_transform(studios.nodes, lambda n: lower(trim(n.name, ' '))), x) = i)) > 0 "
    "THEN list_filter(list_transform(studios.nodes, lambda n: lower(trim(n.name, ' '))), "
    "lambda x, i: list_contains(al.names, x) AND list_position(list_transform(studios.nodes, lambda n: lower(trim(n.name, ' '))), x) = i) "
    "ELSE ['Unknown'] END"
)

REST_TIE_ORDER = ", ".join(
    f"r_{c} DESC NULLS LAST"
    for c in "title title_english release_year score episodes duration favorites type status genres source season studios themes rank rating".split()
)

CONFORMED = f"""
r_all AS (
  SELECT mal_id AS r_mal_id, trim(title, ' ') AS r_title, trim(title_english, ' ') AS r_title_english,
    {REST_RELEASE_YEAR} AS r_release_year,
    score AS r_score, CAST(episodes AS DOUBLE) AS r_episodes, duration AS r_duration,
    CAST(members AS DOUBLE) AS r_favorites, type AS r_type, CAST(NULL AS VARCHAR) AS r_status,
    list_transform(genres, lambda x: x.name) AS r_genres, source AS r_source, season AS r_season,
    list_transform(studios, lambda x: x.name) AS r_studios, list_transform(themes, lambda x: x.name) AS r_themes,
    CAST(rank AS DOUBLE) AS r_rank, rating AS r_rating, true AS in_r,
    fetched_at AS by_fetched_at, crawl_id AS by_crawl_id, page AS by_page
  FROM rest_records
),
r AS (
  SELECT * EXCLUDE (rn, by_fetched_at, by_crawl_id, by_page) FROM (
    SELECT *, row_number() OVER (PARTITION BY r_mal_id ORDER BY by_fetched_at DESC, by_crawl_id DESC, by_page DESC,
      {REST_TIE_ORDER}) AS rn
    FROM r_all) WHERE rn = 1
),
g AS (
  SELECT idMal AS g_mal_id, trim(COALESCE(title.romaji, title.english), ' ') AS g_title,
    trim(title.english, ' ') AS g_title_english, CAST(COALESCE(seasonYear, 0) AS INTEGER) AS g_release_year,
    COALESCE(averageScore, 0) / 10 AS g_score, CAST(episodes AS DOUBLE) AS g_episodes,
    CAST(duration AS VARCHAR) AS g_duration, CAST(favourites AS DOUBLE) AS g_favorites, format AS g_type,
    status AS g_status, genres AS g_genres, source AS g_source, season AS g_season,
    {GRAPH_STUDIOS} AS g_studios, CAST([] AS VARCHAR[]) AS g_themes, CAST(NULL AS DOUBLE) AS g_rank,
    CAST(NULL AS VARCHAR) AS g_rating, true AS in_g
  FROM graph_records, (SELECT list(lower(trim(studio_name, ' '))) AS names FROM studio_allowlist) al
),
c AS (
  SELECT {_whole('anime_id')} AS c_mal_id, name AS c_title, english_name AS c_title_english,
    CAST({CSV_RELEASE_YEAR} AS INTEGER) AS c_release_year, {_num('score')} AS c_score,
    {_num('episodes')} AS c_episodes, duration AS c_duration, {_num('favorites')} AS c_favorites,
    type AS c_type, status AS c_status, string_split(genres, ', ') AS c_genres, source AS c_source,
    {SEASON_CASE} AS c_season, string_split(studios, ', ') AS c_studios, CAST([] AS VARCHAR[]) AS c_themes,
    {_num('rank')} AS c_rank, rating AS c_rating, true AS in_c
  FROM export_rows
)"""


JOINED = (
    CONFORMED
    + """,
j AS (
  SELECT * FROM r FULL OUTER JOIN g ON r.r_mal_id = g.g_mal_id
  FULL OUTER JOIN c ON COALESCE(r.r_mal_id, g.g_mal_id) = c.c_mal_id
)"""
)

_USABLE = "CASE WHEN {s} IS NOT NULL AND {s} <> 0 THEN {v} ELSE {z} END"


def _consensus() -> str:
    total = " + ".join(_USABLE.format(s=f"{p}_score", v=f"{p}_score", z="0.0") for p in "rgc")
    count = " + ".join(_USABLE.format(s=f"{p}_score", v="1", z="0") for p in "rgc")
    return f"COALESCE(({total}) / NULLIF(CAST({count} AS DOUBLE), 0), 0.0)"


CONSENSUS = _consensus()

MASTER_SELECT = f"""
  SELECT COALESCE(r_mal_id, g_mal_id, c_mal_id) AS mal_id,
    COALESCE(r_title, g_title, c_title) AS title,
    COALESCE(r_title_english, g_title_english, c_title_english) AS title_english,
    COALESCE(r_release_year, g_release_year, c_release_year, 0) AS release_year,
    {CONSENSUS} AS score,
    COALESCE(r_episodes, g_episodes, c_episodes, 0.0) AS episodes,
    COALESCE(r_duration, g_duration, c_duration) AS duration,
    COALESCE(r_favorites, g_favorites, c_favorites, 0.0) AS favorites,
    COALESCE(r_type, g_type, c_type, 'Unknown') AS type,
    COALESCE(r_status, g_status, c_status, 'Unknown') AS status,
    COALESCE(r_genres, g_genres, c_genres) AS genres,
    COALESCE(r_source, g_source, c_source) AS source,
    COALESCE(r_season, g_season, c_season, 'Unknown') AS season,
    COALESCE(r_studios, g_studios, c_studios) AS studios,
    COALESCE(r_themes, c_themes) AS themes,
    COALESCE(r_rank, c_rank, 0.0) AS rank,
    COALESCE(r_rating, c_rating, 'Unknown') AS rating
  FROM j"""

MASTER_CTES = JOINED + f""",
master AS ({MASTER_SELECT}
)"""

MASTER_COLS = (
    "mal_id, title, title_english, release_year, score, episodes, duration, favorites, type, status, "
    "genres, source, season, studios, themes, rank, rating"
)


def with_master(body: str) -> str:
    """A statement over the master CTE."""
    return f"WITH {MASTER_CTES}\n{body}"


def _avg(c: str = "score") -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(28,17))) AS DOUBLE) / count({c})"


def _prefixed(p: str) -> str:
    return ", ".join(f"{p}_{c.strip()}" for c in MASTER_COLS.split(","))


RANK_ORDER = "score DESC, mal_id ASC NULLS LAST, title ASC"

HAS_GENRE = "list_bool_or(list_transform(genres, lambda x: lower(x) = lower({g})))"

LOWER_GENRES = "list_distinct(list_transform(genres, lambda x: lower(x)))"


def _health(columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, rule in columns:
        q = f'"{name}"'
        if rule == "null":
            cond = f"{q} IS NULL"
        elif rule == "empty":
            cond = f"({q} IS NULL OR len({q}) = 0)"
        elif rule == "nodes":
            cond = f"({q} IS NULL OR COALESCE(len({q}.nodes) = 0, false))"
        else:
            cond = f"({q} IS NULL OR CAST({q} AS VARCHAR) IN ('Unknown', 'N/A', ''))"
        parts.append(f"CAST(count_if({cond}) AS BIGINT) AS {q}")
    return ",\n  ".join(parts)


_MASTER_HEALTH = [(c.strip(), "empty" if c.strip() in ("genres", "studios") else "text") for c in MASTER_COLS.split(",")]
_REST_STRUCTS = {"aired", "producers", "licensors", "studios", "genres", "themes", "demographics"}
_REST_COLS = (
    "mal_id crawl_id page fetched_at url approved title title_english type source episodes status airing aired "
    "duration rating score scored_by rank popularity members favorites synopsis background season year producers "
    "licensors studios genres themes demographics"
).split()
_GRAPH_COLS = (
    "id idMal crawl_id page fetched_at source title format status episodes duration season seasonYear "
    "averageScore popularity favourites genres studios"
).split()
_CSV_COLS = (
    "anime_id name english_name other_name score genres synopsis type episodes aired premiered status producers "
    "licensors studios source duration rating rank popularity favorites scored_by members image_url"
).split()

_GRAPH_RULES = {"title": "null", "genres": "empty", "studios": "nodes"}

_TOP_RANKINGS_FILTERED = f"""
SELECT CAST(row_number() OVER (ORDER BY {RANK_ORDER}) AS INTEGER) AS position, *
FROM (SELECT * FROM master WHERE release_year = 2019 AND {HAS_GENRE.format(g="'comedy'")}
      ORDER BY {RANK_ORDER} LIMIT 10)
ORDER BY position"""

_STUDIO_STATS = f"""
studio_stats AS (
  SELECT studio, {_avg()} AS avg_score, count(mal_id) AS title_count, max(score) AS top_score
  FROM (SELECT mal_id, score, unnest(studios) AS studio FROM master{{where}})
  GROUP BY studio
),
studio_trends AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, studio ASC) AS INTEGER) AS rank, *
  FROM (SELECT * FROM studio_stats WHERE title_count > 10 ORDER BY avg_score DESC, studio ASC LIMIT 10)
)"""


def _studio_ctes(where: str = "") -> str:
    return _STUDIO_STATS.replace("{where}", where)


_REQUESTS = r"""
req AS (
  SELECT *, lower(replace(trim(text, ' '), ' ', '')) AS k, trim(year_text, ' ') AS yt,
    lower(trim(genre_text, ' ')) AS gt
  FROM lookup_requests
),
known AS (SELECT DISTINCT lower(unnest(genres)) AS genre FROM master),
validation AS (
  SELECT request_id, kind,
    CASE
      WHEN kind = 'search' AND (k IS NULL OR k = '') THEN 'blank_text'
      WHEN kind = 'rankings' AND NOT (yt IS NULL OR yt = '') AND NOT regexp_matches(yt, '^[+-]?[0-9]+$') THEN 'bad_year'
      WHEN kind = 'surprise' AND (gt IS NULL OR gt = '') THEN 'blank_genre'
      WHEN kind IN ('rankings', 'surprise') AND NOT (gt IS NULL OR gt = '') AND gt NOT IN (SELECT genre FROM known WHERE genre IS NOT NULL) THEN 'unknown_genre'
    END AS reason
  FROM req
)"""

# GraphQL records with the catalog id that their title belongs to, where they lack one and one id alone has it.
RECOVERED_GRAPH = f"""(
  SELECT g.* REPLACE (COALESCE(g.idMal, k.id) AS idMal) FROM graph_records g LEFT JOIN (
    SELECT key, min(id) AS id FROM (
      SELECT lower(replace(title, ' ', '')) AS key, mal_id AS id FROM rest_records
      UNION SELECT lower(replace(name, ' ', '')), {_whole('anime_id')} FROM export_rows)
    WHERE id IS NOT NULL AND key <> '' GROUP BY key HAVING count(DISTINCT id) = 1
  ) k ON g.idMal IS NULL AND lower(replace(COALESCE(g.title.romaji, g.title.english), ' ', '')) = k.key
)"""

HARMONISED = {c: f"trim(replace(lower({c}), '_', ' '), ' ')" for c in ("type", "status", "source", "season")}

TITLE_HISTORY = """
WITH seen AS (
  SELECT mal_id, fetched_at, max((crawl_id, page, COALESCE(status, ''), COALESCE(episodes, -1), COALESCE(score, -1))) AS m,
    arg_max({'s': status, 'e': episodes, 'c': score}, (crawl_id, page, COALESCE(status, ''), COALESCE(episodes, -1), COALESCE(score, -1))) AS v
  FROM rest_records GROUP BY mal_id, fetched_at
), marked AS (
  SELECT *, lag(v) OVER w IS NULL OR lag(v.s) OVER w IS DISTINCT FROM v.s OR lag(v.e) OVER w IS DISTINCT FROM v.e
    OR lag(v.c) OVER w IS DISTINCT FROM v.c AS starts
  FROM seen WINDOW w AS (PARTITION BY mal_id ORDER BY fetched_at)
)
SELECT mal_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY mal_id ORDER BY fetched_at) AS valid_to,
  v.s AS status, v.e AS episodes, v.c AS score
FROM marked WHERE starts"""

RISING_TITLES = """
WITH daily AS (
  SELECT mal_id, CAST(fetched_at AS DATE) AS day, arg_max(members, (fetched_at, crawl_id, page, members, title)) AS members,
    trim(arg_max(title, (fetched_at, crawl_id, page, members, title)), ' ') AS title
  FROM rest_records GROUP BY ALL
), gains AS (
  SELECT *, lag(day) OVER w AS since, members - lag(members) OVER w AS gained FROM daily
  WINDOW w AS (PARTITION BY mal_id ORDER BY day)
), rates AS (SELECT *, CAST(gained AS DOUBLE) / (day - since) AS per_day FROM gains WHERE gained > 0)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY per_day DESC, mal_id) AS INTEGER) AS position,
  mal_id, title, since, gained, per_day
FROM rates QUALIFY position <= 10"""

SIMILAR_TITLES = with_master("""
, each AS (
  SELECT mal_id, score, lower(unnest(list_concat(COALESCE(genres, []), COALESCE(themes, [])))) AS tag FROM master
), t AS (
  SELECT mal_id, (SELECT round(max(score), 6) FROM master m WHERE m.mal_id = e.mal_id) AS score, list(DISTINCT tag) AS tags
  FROM each e WHERE mal_id IS NOT NULL AND trim(tag, ' ') <> '' AND tag <> 'unknown' GROUP BY mal_id
), pairs AS (
  SELECT a.mal_id, b.mal_id AS similar_mal_id, b.score,
    len(list_intersect(a.tags, b.tags)) / len(list_distinct(list_concat(a.tags, b.tags))) AS similarity
  FROM t a, t b WHERE a.mal_id <> b.mal_id AND list_has_any(a.tags, b.tags)
)
SELECT mal_id, CAST(row_number() OVER (PARTITION BY mal_id ORDER BY similarity DESC, score DESC, similar_mal_id) AS INTEGER) AS position,
  similar_mal_id, similarity, score
FROM pairs QUALIFY position <= 10""".lstrip())


BY_QUERY: dict[str, str] = {
    "title_history": TITLE_HISTORY,
    "rising_titles": RISING_TITLES,
    "similar_titles": SIMILAR_TITLES,
    "merge_with_recovered_ids": with_master(f"SELECT {MASTER_COLS} FROM master").replace("FROM graph_records", f"FROM {RECOVERED_GRAPH}"),
    "harmonised_master": with_master(f"""
SELECT * REPLACE ({HARMONISED['type']} AS type, {HARMONISED['season']} AS season,
  CASE {HARMONISED['status']} WHEN 'finished' THEN 'finished airing' WHEN 'releasing' THEN 'currently airing'
    WHEN 'not yet released' THEN 'not yet aired' ELSE {HARMONISED['status']} END AS status,
  CASE {HARMONISED['source']} WHEN 'video game' THEN 'game' WHEN 'multimedia project' THEN 'mixed media'
    ELSE {HARMONISED['source']} END AS source)
FROM master"""),
    "conform_rest": f"WITH {CONFORMED}\nSELECT {', '.join(f'r_{c.strip()} AS {c.strip()}' for c in MASTER_COLS.split(','))} FROM r",
    "conform_graph": f"WITH {CONFORMED}\nSELECT {', '.join(f'g_{c.strip()} AS {c.strip()}' for c in MASTER_COLS.split(','))} FROM g",
    "conform_csv": f"WITH {CONFORMED}\nSELECT {', '.join(f'c_{c.strip()} AS {c.strip()}' for c in MASTER_COLS.split(','))} FROM c",
    "merge_sources": with_master(f"SELECT {MASTER_COLS} FROM master"),
    "build_master_catalog": with_master(f"SELECT {MASTER_COLS} FROM master"),
    "publish_master_by_year": with_master(f"SELECT {MASTER_COLS} FROM master"),
    "latest_rest_record": """
SELECT mal_id, arg_max(crawl_id, (fetched_at, crawl_id, page)) AS crawl_id,
  arg_max(page, (fetched_at, crawl_id, page)) AS page, max(fetched_at) AS fetched_at, count(*) AS records
FROM rest_records GROUP BY mal_id""",
    "join_rest_graph": """
SELECT r.mal_id AS rest_mal_id, g.id AS graph_id, g.idMal AS graph_mal_id
FROM (SELECT DISTINCT mal_id FROM rest_records) r FULL OUTER JOIN graph_records g ON r.mal_id = g.idMal""",
    "source_overlap_profile": f"WITH {JOINED}\n"
    + """SELECT COALESCE(in_r, false) AS in_rest, COALESCE(in_g, false) AS in_graph, COALESCE(in_c, false) AS in_csv,
  count(*) AS titles, count_if(COALESCE(r_mal_id, g_mal_id, c_mal_id) IS NULL) AS null_key
FROM j GROUP BY ALL""",
    "consensus_score": f"WITH {JOINED}\n"
    + f"""SELECT COALESCE(r_mal_id, g_mal_id, c_mal_id) AS mal_id, r_score AS rest_score, g_score AS graph_score,
  c_score AS csv_score,
  CAST({' + '.join(_USABLE.format(s=f'{p}_score', v='1', z='0') for p in 'rgc')} AS INTEGER) AS sources,
  {CONSENSUS} AS score
FROM j""",
    "csv_year_and_season": f"SELECT anime_id, premiered, aired, CAST({CSV_RELEASE_YEAR} AS INTEGER) AS release_year, {SEASON_CASE} AS season FROM export_rows",
    "rest_release_year": f"SELECT mal_id, year, aired.\"from\" AS aired_from, {REST_RELEASE_YEAR} AS release_year FROM rest_records",
    "graph_studio_allowlist": f"""
SELECT id, list_transform(studios.nodes, lambda n: n.name) AS raw_names, {GRAPH_STUDIOS} AS studios
FROM graph_records, (SELECT list(lower(trim(studio_name, ' '))) AS names FROM studio_allowlist) al""",
    "csv_number_parsing": f"""
SELECT {_whole('anime_id')} AS mal_id, {_num('score')} AS score, {_num('episodes')} AS episodes,
  {_num('rank')} AS rank, {_num('favorites')} AS favorites, {_num('members')} AS members
FROM export_rows""",
    "csv_list_split": """
SELECT anime_id, string_split(genres, ', ') AS genres, string_split(studios, ', ') AS studios,
  string_split(producers, ', ') AS producers, string_split(licensors, ', ') AS licensors
FROM export_rows""",
    "graph_title_fallback": """
SELECT id, trim(COALESCE(title.romaji, title.english), ' ') AS title, trim(title.english, ' ') AS title_english,
  COALESCE(averageScore, 0) / 10 AS score
FROM graph_records""",
    "search_keys": """
SELECT request_id, text, lower(replace(text, ' ', '')) AS search_key,
  COALESCE(lower(replace(text, ' ', '')) = '', true) AS blank
FROM lookup_requests WHERE kind = 'search'""",
    "title_studio_pairs": with_master("SELECT mal_id, title, score, unnest(studios) AS studio FROM master"),
    "title_genre_pairs": with_master("SELECT mal_id, title, release_year, score, unnest(genres) AS genre FROM master"),
    "source_columns_prefixed": f"WITH {JOINED}\nSELECT {_prefixed('r')}, {_prefixed('g')}, {_prefixed('c')} FROM j",
    "health_report_master": with_master(f"SELECT\n  {_health(_MASTER_HEALTH)}\nFROM master"),
    "health_report_rest": "SELECT\n  "
    + _health([(c, "null" if c in _REST_STRUCTS else "text") for c in _REST_COLS])
    + "\nFROM rest_records",
    "health_report_graph": "SELECT\n  "
    + _health([(c, _GRAPH_RULES.get(c, "text")) for c in _GRAPH_COLS])
    + "\nFROM graph_records",
    "health_report_csv": "SELECT\n  " + _health([(c, "text") for c in _CSV_COLS]) + "\nFROM export_rows",
    "vocabulary_profile": """
SELECT source, column_name, value, count(*) AS rows FROM (
  SELECT 'rest' AS source, k AS column_name, v AS value FROM (
    SELECT unnest([{'k': 'type', 'v': type}, {'k': 'status', 'v': status}, {'k': 'season', 'v': season},
                   {'k': 'source', 'v': source}, {'k': 'rating', 'v': rating}], recursive := true) FROM rest_records)
  UNION ALL
  SELECT 'graph', k, v FROM (
    SELECT unnest([{'k': 'format', 'v': format}, {'k': 'status', 'v': status}, {'k': 'season', 'v': season},
                   {'k': 'source', 'v': source}], recursive := true) FROM graph_records)
  UNION ALL
  SELECT 'csv', k, v FROM (
    SELECT unnest([{'k': 'type', 'v': type}, {'k': 'status', 'v': status}, {'k': 'source', 'v': source},
                   {'k': 'rating', 'v': rating}], recursive := true) FROM export_rows)
) GROUP BY ALL""",
    "studio_name_variants": """
WITH names AS (
  SELECT unnest(list_transform(studios, lambda x: x.name)) AS name FROM rest_records
  UNION ALL SELECT unnest(list_transform(studios.nodes, lambda x: x.name)) FROM graph_records
  UNION ALL SELECT name FROM (SELECT unnest(string_split(studios, ', ')) AS name FROM export_rows) WHERE name <> 'UNKNOWN'
)
SELECT norm, list_sort(list(DISTINCT name)) AS spellings, count(*) AS occurrences
FROM (SELECT name, lower(trim(name, ' ')) AS norm FROM names WHERE name IS NOT NULL)
GROUP BY norm HAVING count(DISTINCT name) >= 2""",
    "score_disagreement": f"WITH {JOINED},\n"
    + f"""cs AS (
  SELECT COALESCE(r_mal_id, g_mal_id, c_mal_id) AS mal_id, {CONSENSUS} AS score,
    list_filter([r_score, g_score, c_score], lambda s: s IS NOT NULL AND s <> 0) AS s
  FROM j
)
SELECT mal_id, list_min(s) AS low, list_max(s) AS high, list_max(s) - list_min(s) AS spread, score
FROM cs WHERE len(s) >= 2 AND list_max(s) - list_min(s) > 1.0""",
    "single_source_ids": f"""
WITH ids AS (
  SELECT mal_id, 'rest' AS source FROM rest_records
  UNION ALL SELECT idMal, 'graph' FROM graph_records
  UNION ALL SELECT {_whole('anime_id')}, 'csv' FROM export_rows
)
SELECT mal_id, max(source) AS source, count(*) AS rows FROM ids WHERE mal_id IS NOT NULL
GROUP BY mal_id HAVING count(DISTINCT source) = 1""",
    "duplicate_key_report": f"""
WITH v AS (
  SELECT 'rest' AS source, mal_id AS k, count(*) AS n, count(DISTINCT rest_records) AS d
  FROM rest_records WHERE mal_id IS NOT NULL GROUP BY mal_id
  UNION ALL
  SELECT 'graph', idMal, count(*), count(DISTINCT graph_records) FROM graph_records WHERE idMal IS NOT NULL GROUP BY idMal
  UNION ALL
  SELECT 'csv', k, count(*), count(DISTINCT e) FROM (
    SELECT {_whole('anime_id')} AS k, export_rows AS e FROM export_rows) WHERE k IS NOT NULL GROUP BY k
)
SELECT source, k AS mal_id, n AS rows, n - d AS exact_repeats, d AS distinct_versions FROM v WHERE n >= 2""",
    "page_audit": """
WITH recs AS (
  SELECT 'rest' AS source, crawl_id, page, count(*) AS records FROM rest_records GROUP BY ALL
  UNION ALL SELECT 'graph', crawl_id, page, count(*) FROM graph_records GROUP BY ALL
),
log AS (SELECT * FROM page_log WHERE source IN ('rest', 'graph')),
hi AS (
  SELECT source, crawl_id, max(page) AS last FROM (
    SELECT source, crawl_id, page FROM log UNION ALL SELECT source, crawl_id, page FROM recs)
  GROUP BY ALL
),
grid AS (SELECT source, crawl_id, CAST(unnest(range(1, last + 1)) AS INTEGER) AS page FROM hi),
landed AS (
  SELECT source, crawl_id, page, bool_or(http_status = 200) AS landed,
    max(CASE WHEN http_status = 200 THEN landed_at END) AS last_landed_at
  FROM log GROUP BY ALL
)
SELECT g.source, g.crawl_id, g.page, COALESCE(l.landed, false) AS landed, COALESCE(r.records, 0)::BIGINT AS records,
  l.last_landed_at
FROM grid g LEFT JOIN landed l USING (source, crawl_id, page) LEFT JOIN recs r USING (source, crawl_id, page)""",
    "crawl_resume_plan": """
WITH per_page AS (
  SELECT source, crawl_id, page,
    bool_or(http_status = 200 AND (byte_size = 2 OR byte_size >= 1000)) AS landed, bool_or(http_status = 200) AS any_ok
  FROM page_log GROUP BY ALL
),
ends AS (
  SELECT source, crawl_id,
    COALESCE(min(CASE WHEN http_status = 200 AND byte_size = 2 THEN page END), max(page) + 1) AS e
  FROM page_log GROUP BY ALL
),
grid AS (SELECT source, crawl_id, CAST(unnest(range(1, e)) AS INTEGER) AS page FROM ends)
SELECT g.source, g.crawl_id, g.page,
  CASE WHEN p.any_ok IS NULL THEN 'missing' WHEN NOT p.any_ok THEN 'failed' ELSE 'truncated' END AS reason
FROM grid g LEFT JOIN per_page p USING (source, crawl_id, page)
WHERE NOT COALESCE(p.landed, false)""",
    "landing_lag": """
WITH last AS (
  SELECT 'rest' AS source, crawl_id, page, max(fetched_at) AS last_fetched_at FROM rest_records GROUP BY ALL
  UNION ALL SELECT 'graph', crawl_id, page, max(fetched_at) FROM graph_records GROUP BY ALL
)
SELECT l.source, l.crawl_id, l.page, l.attempt, l.landed_at, f.last_fetched_at,
  CAST(trunc((epoch_us(l.landed_at) - epoch_us(f.last_fetched_at)) / 1000000) AS BIGINT) AS lag_seconds,
  trunc((epoch_us(l.landed_at) - epoch_us(f.last_fetched_at)) / 1000000) > 86400 AS late
FROM page_log l JOIN last f USING (source, crawl_id, page)
WHERE l.http_status = 200""",
    "title_search": with_master(f"""
SELECT {MASTER_COLS} FROM master
WHERE 'hoshino' <> '' AND (
  COALESCE(contains(lower(replace(title, ' ', '')), 'hoshino'), false)
  OR COALESCE(contains(lower(replace(title_english, ' ', '')), 'hoshino'), false))
ORDER BY release_year DESC, mal_id ASC NULLS LAST, title ASC"""),
    "top_rankings": with_master(_TOP_RANKINGS_FILTERED),
    "studio_stats": with_master(f"""
SELECT studio, {_avg()} AS avg_score, count(mal_id) AS title_count, max(score) AS top_score
FROM (SELECT mal_id, score, unnest(studios) AS studio FROM master) GROUP BY studio"""),
    "studio_trends": "WITH " + MASTER_CTES + "," + _studio_ctes() + "\nSELECT * FROM studio_trends ORDER BY rank",
    "studio_trends_for_genre": "WITH "
    + MASTER_CTES
    + ","
    + _studio_ctes(" WHERE " + HAS_GENRE.format(g="'action'"))
    + "\nSELECT * FROM studio_trends ORDER BY rank",
    "studio_score_bars": "WITH "
    + MASTER_CTES
    + ","
    + _studio_ctes()
    + """
SELECT rank, studio, CAST(round(CAST(CAST(avg_score AS VARCHAR) AS DECIMAL(38,17)), 2) AS VARCHAR) AS score_text,
  repeat('+', CAST(floor(avg_score * 2) AS INTEGER)) AS bar, title_count
FROM studio_trends ORDER BY rank""",
    "dataset_status": with_master(f"""
SELECT count(*) AS total_records, {_avg()} AS avg_score, CAST(min(release_year) AS INTEGER) AS oldest_year,
  CAST(max(release_year) AS INTEGER) AS newest_year
FROM master"""),
    "title_cards": with_master("""
SELECT title,
  CASE WHEN mal_id IS NOT NULL AND mal_id <> 0 THEN CAST(mal_id AS VARCHAR) ELSE 'N/A' END AS id_text,
  CASE WHEN score IS NOT NULL AND score <> 0 THEN CAST(round(CAST(CAST(score AS VARCHAR) AS DECIMAL(38,17)), 2) AS VARCHAR) || '/10' ELSE 'N/A' END AS score_text,
  CASE WHEN rank > 0 THEN '#' || CAST(CAST(trunc(rank) AS BIGINT) AS VARCHAR) ELSE 'N/A' END AS rank_text,
  CASE WHEN episodes IS NOT NULL AND episodes <> 0 THEN CAST(CAST(trunc(episodes) AS BIGINT) AS VARCHAR) ELSE '0' END AS episodes_text,
  CASE WHEN favorites IS NOT NULL AND favorites <> 0 THEN CAST(CAST(trunc(favorites) AS BIGINT) AS VARCHAR) ELSE '0' END AS favorites_text,
  CASE WHEN title_english IS NULL OR title_english = '' THEN 'N/A' ELSE title_english END AS english_text,
  CASE WHEN type IS NULL OR type = '' THEN 'N/A' ELSE type END AS type_text,
  CASE WHEN status IS NULL OR status = '' THEN 'N/A' ELSE status END AS status_text,
  CASE WHEN release_year IS NOT NULL AND release_year <> 0 THEN CAST(release_year AS VARCHAR) ELSE 'Unknown' END AS year_text,
  CASE WHEN duration IS NULL OR duration = '' THEN 'Unknown' ELSE duration END AS duration_text,
  CASE WHEN season IS NULL OR season = '' THEN 'Unknown' ELSE season END AS season_text,
  CASE WHEN source IS NULL OR source = '' THEN 'Original' ELSE source END AS source_text,
  CASE WHEN rating IS NULL OR rating = '' THEN 'Not Rated' ELSE rating END AS rating_text,
  CASE WHEN len(genres) > 0 THEN array_to_string(list_filter(genres, lambda x: x IS NOT NULL), ', ') ELSE 'N/A' END AS genres_text,
  CASE WHEN len(studios) > 0 THEN array_to_string(list_filter(studios, lambda x: x IS NOT NULL), ', ') ELSE 'Unknown' END AS studios_text,
  CASE WHEN len(themes) > 0 THEN array_to_string(list_filter(themes, lambda x: x IS NOT NULL), ', ') ELSE 'None Listed' END AS themes_text
FROM master"""),
    "genre_stats": with_master(f"""
SELECT genre, count(*) AS titles, {_avg()} AS avg_score, max(score) AS top_score, count_if(score = 0) AS unscored
FROM (SELECT score, unnest({LOWER_GENRES}) AS genre FROM master) GROUP BY genre"""),
    "hidden_gem_pool_sizes": with_master(f"""
SELECT genre, count_if(score >= 8.0) AS pool, max(CASE WHEN score >= 8.0 THEN score END) AS best
FROM (SELECT score, unnest({LOWER_GENRES}) AS genre FROM master) GROUP BY genre"""),
    "year_distribution": with_master(f"""
SELECT release_year, count(*) AS titles, {_avg()} AS avg_score, count_if(score > 0) AS scored
FROM master GROUP BY release_year"""),
    "genre_year_top_rankings": with_master(f"""
SELECT release_year, genre, position, mal_id, title, score FROM (
  SELECT release_year, genre, mal_id, title, score,
    CAST(row_number() OVER (PARTITION BY release_year, genre ORDER BY {RANK_ORDER}) AS INTEGER) AS position
  FROM (SELECT release_year, mal_id, title, score, unnest({LOWER_GENRES}) AS genre FROM master))
WHERE position <= 10"""),
    "master_key_fanout": "WITH "
    + MASTER_CTES
    + """
SELECT m.mal_id, m.rows, COALESCE(gr.n, 0) AS graph_rows, COALESCE(cr.n, 0) AS csv_rows
FROM (SELECT mal_id, count(*) AS rows FROM master WHERE mal_id IS NOT NULL GROUP BY mal_id HAVING count(*) > 1) m
LEFT JOIN (SELECT g_mal_id AS mal_id, count(*) AS n FROM g WHERE g_mal_id IS NOT NULL GROUP BY ALL) gr USING (mal_id)
LEFT JOIN (SELECT c_mal_id AS mal_id, count(*) AS n FROM c WHERE c_mal_id IS NOT NULL GROUP BY ALL) cr USING (mal_id)""",
    "lookup_request_validation": "WITH "
    + MASTER_CTES
    + ","
    + _REQUESTS
    + "\nSELECT request_id, kind, reason IS NULL AS valid, reason FROM validation",
    "batch_title_search": "WITH "
    + MASTER_CTES
    + ","
    + _REQUESTS
    + """
SELECT q.request_id, m.mal_id, m.title, m.title_english, m.release_year
FROM (SELECT request_id, k FROM req WHERE kind = 'search' AND k IS NOT NULL AND k <> '') q
JOIN master m ON COALESCE(contains(lower(replace(m.title, ' ', '')), q.k), false)
  OR COALESCE(contains(lower(replace(m.title_english, ' ', '')), q.k), false)""",
    "batch_top_rankings": "WITH "
    + MASTER_CTES
    + ","
    + _REQUESTS
    + f""",
params AS (
  SELECT req.request_id, NULLIF(req.yt, '') AS y, NULLIF(req.gt, '') AS g
  FROM req JOIN validation v USING (request_id)
  WHERE v.reason IS NULL AND req.kind = 'rankings'
),
ranked AS (
  SELECT p.request_id, m.mal_id, m.title, m.score,
    CAST(row_number() OVER (PARTITION BY p.request_id ORDER BY m.score DESC, m.mal_id ASC NULLS LAST, m.title ASC) AS INTEGER) AS position
  FROM params p JOIN master m
    ON (p.y IS NULL OR m.release_year = TRY_CAST(p.y AS BIGINT))
   AND (p.g IS NULL OR {HAS_GENRE.format(g="p.g")})
)
SELECT request_id, position, mal_id, title, score FROM ranked WHERE position <= 10""",
    "title_duplicates_across_ids": with_master("""
SELECT title_key, count(*) AS ids, min(mal_id) AS min_id, max(mal_id) AS max_id, sum(n)::BIGINT AS rows
FROM (
  SELECT lower(replace(title, ' ', '')) AS title_key, mal_id, count(*) AS n FROM master
  WHERE mal_id IS NOT NULL AND title IS NOT NULL AND lower(replace(title, ' ', '')) <> ''
  GROUP BY ALL
) GROUP BY title_key HAVING count(*) >= 2"""),
    "sql_over_master": with_master("""
SELECT type, count(*) AS titles, max(score) AS top_score FROM master
WHERE release_year BETWEEN 2000 AND 2019 AND contains(title_english, 'It''s') GROUP BY type"""),
    "studio_stats_canonical": with_master(f"""
SELECT CASE WHEN s.norm = 'unknown' THEN 'Unknown' ELSE any_value(n.studio) END AS studio,
  {_avg()} AS avg_score, count(mal_id) AS title_count, max(score) AS top_score
FROM (SELECT mal_id, score, unnest(list_distinct(list_transform(studios, lambda x: lower(trim(x, ' '))))) AS norm FROM master) s
LEFT JOIN (
  SELECT lower(name) AS norm, arg_min(name, (-n, name)) AS studio
  FROM (SELECT trim(name, ' ') AS name, count(*) AS n FROM (
    SELECT unnest(list_transform(studios, lambda x: x.name)) AS name FROM rest_records
    UNION ALL SELECT unnest(list_transform(studios.nodes, lambda x: x.name)) FROM graph_records
    UNION ALL SELECT unnest(string_split(studios, ', ')) FROM export_rows) GROUP BY ALL)
  GROUP BY ALL) n ON n.norm = s.norm
WHERE s.norm <> '' GROUP BY s.norm"""),
    "zero_check_report": with_master("\nUNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, "
        + (f"count_if(TRY_CAST(trim({c}, ' ') AS DOUBLE) = 0)" if dataset == "csv" else f"count_if({c} = 0)")
        + f" AS zeros, count(*) AS rows FROM {table}"
        for dataset, table, columns in (
            ("rest", "rest_records", "mal_id crawl_id page episodes score scored_by rank popularity members favorites year"),
            ("graph", "graph_records", "id idMal crawl_id page episodes duration seasonYear averageScore popularity favourites"),
            ("csv", "export_rows", "anime_id score episodes rank popularity favorites scored_by members"),
            ("master", "master", "mal_id release_year score episodes favorites rank"),
        )
        for c in columns.split()
    )),
    "studio_canonical_names": """
WITH names AS (
  SELECT unnest(list_transform(studios, lambda x: x.name)) AS name FROM rest_records
  UNION ALL SELECT unnest(list_transform(studios.nodes, lambda x: x.name)) FROM graph_records
  UNION ALL SELECT name FROM (SELECT unnest(string_split(studios, ', ')) AS name FROM export_rows) WHERE name <> 'UNKNOWN'
),
spellings AS (
  SELECT lower(trim(name, ' ')) AS norm, name, count(*) AS n FROM names WHERE name IS NOT NULL GROUP BY ALL
)
SELECT norm, arg_min(name, (-n, name)) AS canonical, count(*) AS spellings, sum(n)::BIGINT AS occurrences
FROM spellings GROUP BY norm""",
    "crawl_coverage_by_day": """
WITH log AS (
  SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM page_log WHERE source IN ('rest', 'graph')
),
recs AS (
  SELECT 'rest' AS source, crawl_id, page, count(*) AS records FROM rest_records GROUP BY ALL
  UNION ALL SELECT 'graph', crawl_id, page, count(*) FROM graph_records GROUP BY ALL
),
per_day AS (
  SELECT source, crawl_id, day, count_if(http_status <> 200) AS failed_attempts,
    sum(CASE WHEN http_status = 200 THEN byte_size ELSE 0 END) AS bytes
  FROM log GROUP BY ALL
),
pages AS (
  SELECT p.source, p.crawl_id, p.day, count(*) AS pages_landed, sum(COALESCE(r.records, 0)) AS records
  FROM (SELECT DISTINCT source, crawl_id, day, page FROM log WHERE http_status = 200) p
  LEFT JOIN recs r USING (source, crawl_id, page)
  GROUP BY ALL
)
SELECT d.source, d.crawl_id, d.day, COALESCE(p.pages_landed, 0)::BIGINT AS pages_landed,
  d.failed_attempts::BIGINT AS failed_attempts, d.bytes::BIGINT AS bytes, COALESCE(p.records, 0)::BIGINT AS records
FROM per_day d LEFT JOIN pages p USING (source, crawl_id, day)""",
}
