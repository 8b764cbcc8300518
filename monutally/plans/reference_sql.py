"""Reference SQL of the batch reports, for checking them against another engine.

Each constant is a standalone DuckDB query over the four project tables registered as
views named ``places``, ``code_map``, ``monuments`` and ``uploads``. They state what each
report returns in plain SQL; the tests run them and compare with the Spark results.
The shared pieces (place-name cleaning, upload-time parsing, upload events) are built
from the same rule constants as the Spark expressions.
"""

from __future__ import annotations

from monutally.scheme import DEFAULT_SCHEME, EDGE_CHARACTERS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _literal(text: str) -> str:
    """A DuckDB string expression for ``text``; characters that SQL text cannot hold
    literally (control characters, no-break space) become chr() calls."""
    parts: list[str] = []
    plain = ""
    for ch in text:
        if ord(ch) < 0x20 or ord(ch) == 0xA0:
            if plain:
                parts.append(_quote(plain))
                plain = ""
            parts.append(f"chr({ord(ch)})")
        else:
            plain += ch
    if plain or not parts:
        parts.append(_quote(plain))
    return "(" + " || ".join(parts) + ")"


def clean_sql(column: str) -> str:
    """DuckDB expression cleaning a place-name column with the default rules."""
    expr = column
    for find, replacement in DEFAULT_SCHEME.place_name_rules:
        expr = f"replace({expr}, {_literal(find)}, {_literal(replacement)})"
    for delimiter in DEFAULT_SCHEME.place_name_cuts:
        expr = f"split_part({expr}, {_literal(delimiter)}, 1)"
    return f"trim({expr}, {_literal(EDGE_CHARACTERS)})"


def upload_time_sql(column: str) -> str:
    """DuckDB expression reading an upload time as a UTC timestamp, or NULL."""
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
    zone = r"([+-])([0-9]{2}):([0-9]{2})$"
    return f"""(CASE WHEN regexp_full_match({column}, '{pattern}') THEN
        try_strptime(substr({column}, 1, 10) || ' ' || substr({column}, 12, 8), '%Y-%m-%d %H:%M:%S')
        + to_microseconds(CAST(substr(rpad(regexp_extract({column}, '\\.([0-9]+)', 1), 6, '0'), 1, 6) AS BIGINT))
        - (CASE regexp_extract({column}, '{zone}', 1) WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END)
          * to_minutes(CAST(coalesce(nullif(regexp_extract({column}, '{zone}', 2), ''), '0') AS BIGINT) * 60
                       + CAST(coalesce(nullif(regexp_extract({column}, '{zone}', 3), ''), '0') AS BIGINT))
    END)"""


UPLOAD_TIME = upload_time_sql("upload_date")
CLEANED_MUNICIPALITY = clean_sql("municipality")

# Common table expressions shared by the reports.
EVENTS_CTE = f"""events AS (
    SELECT page_id, author, monument, regexp_extract(monument, '^([0-9]+)', 1) AS region, upload_date_ts
    FROM (SELECT page_id, author, unnest(string_split(monument_id, ';')) AS monument, {UPLOAD_TIME} AS upload_date_ts
          FROM uploads) e
    WHERE monument <> ''
)"""

CODES_CTE = """codes AS (
    SELECT id, name, municipality, image, 'UA' || substring(id, 1, 2) AS adm1,
           substring(id, 1, 2) || CASE WHEN substring(id, 1, 2) IN ('80', '85') THEN '000' ELSE substring(id, 4, 3) END
           || '00000' AS legacy_district
    FROM monuments
)"""

PROFILE_CTE = """profile AS (
    SELECT koatuu_prefix, name, cnt, katotth, koatuu, category FROM (
        SELECT substring(koatuu, 1, 5) AS koatuu_prefix, name, katotth, koatuu, category,
               CAST(count(*) OVER (PARTITION BY substring(koatuu, 1, 5), name) AS BIGINT) AS cnt,
               row_number() OVER (PARTITION BY substring(koatuu, 1, 5), name
                                  ORDER BY katotth ASC NULLS FIRST, koatuu ASC NULLS FIRST, category ASC NULLS FIRST) AS rn
        FROM code_map) p
    WHERE rn = 1
)"""

CLEANED_CTE = f"""cleaned AS (
    SELECT id, name, {CLEANED_MUNICIPALITY} AS municipality, image, adm1, legacy_district FROM codes
)"""

MATCHES_CTE = """matches AS (
    SELECT c.id, c.name, c.image, c.adm1, k.katotth, c.legacy_district
    FROM cleaned c JOIN profile k
      ON k.cnt = 1 AND substring(c.legacy_district, 1, 5) = k.koatuu_prefix AND c.municipality = k.name
)"""


def resolved_cte(lang: str) -> str:
    return f"""resolved AS (
    SELECT m.id, m.name, m.image, m.adm1, m.katotth, p.code AS adm4, p.name AS municipality,
           substring(p.code, 1, 6) AS adm2, substring(p.code, 1, 9) AS adm3, m.legacy_district
    FROM matches m JOIN (SELECT DISTINCT adm4_pcode AS code, adm4_{lang.lower()} AS name FROM places) p
      ON substring(m.katotth, 1, 12) = p.code
)"""


ADM1_EN_CTE = "adm1_names AS (SELECT DISTINCT adm1_pcode AS code, adm1_en AS name FROM places)"

STATUS_CTE = """status AS (
    SELECT c.id, c.municipality, c.adm1, c.legacy_district,
           """ + clean_sql("c.municipality") + """ AS cleaned,
           k.cnt AS key_rows, k.katotth AS key_katotth,
           EXISTS (SELECT 1 FROM places p WHERE k.cnt = 1 AND p.adm4_pcode = substring(k.katotth, 1, 12)) AS has_settlement
    FROM codes c LEFT JOIN profile k
      ON substring(c.legacy_district, 1, 5) = k.koatuu_prefix AND """ + clean_sql("c.municipality") + """ = k.name
)"""

STATUS_REASON = """CASE WHEN id IS NULL THEN 'no_id'
            WHEN municipality IS NULL THEN 'no_place'
            WHEN key_rows > 1 THEN 'ambiguous_name'
            WHEN key_rows IS NULL THEN 'unknown_name'
            WHEN NOT has_settlement THEN 'no_settlement' END"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


UPLOAD_EVENTS = _with(EVENTS_CTE) + "SELECT author, monument, region, upload_date_ts FROM events"

DERIVED_CODES = _with(CODES_CTE) + "SELECT * FROM codes"

CLEAN_PLACE_NAMES = (
    "SELECT raw, " + clean_sql("raw") + " AS cleaned FROM (SELECT DISTINCT municipality AS raw FROM monuments "
    "WHERE municipality IS NOT NULL) r"
)

CLEANED_CATALOGUE = _with(CODES_CTE, CLEANED_CTE) + "SELECT * FROM cleaned"

KEY_PROFILE = _with(PROFILE_CTE) + "SELECT * FROM profile"

UNIQUE_KEYS = _with(PROFILE_CTE) + "SELECT koatuu_prefix, name, katotth, koatuu, category FROM profile WHERE cnt = 1"

AMBIGUOUS_KEYS = _with(PROFILE_CTE) + "SELECT * FROM profile WHERE cnt > 1"

UNMAPPED_CODES = _with(CODES_CTE) + (
    "SELECT * FROM codes c WHERE NOT EXISTS "
    "(SELECT 1 FROM code_map k WHERE k.koatuu IS NOT NULL AND k.koatuu = c.legacy_district)"
)

NAME_MATCHES = _with(CODES_CTE, CLEANED_CTE, PROFILE_CTE, MATCHES_CTE) + (
    "SELECT id, name, image, adm1, katotth FROM matches"
)

RESOLVED_CATALOGUE = _with(CODES_CTE, CLEANED_CTE, PROFILE_CTE, MATCHES_CTE, resolved_cte("EN")) + (
    "SELECT id, name, image, adm1, katotth, adm4, municipality, adm2, adm3 FROM resolved"
)

UNIT_NAMES = " UNION ".join(
    f"SELECT '{level}' AS level, '{lang}' AS lang, {level.lower()}_pcode AS code, {level.lower()}_{lang.lower()} AS name "
    "FROM places"
    for level in ("ADM0", "ADM1", "ADM2", "ADM3", "ADM4")
    for lang in ("EN", "UK")
)

CATALOGUE_BY_REGION = _with(CODES_CTE, ADM1_EN_CTE) + """SELECT n.code, n.name, t.count
FROM (SELECT adm1, CAST(count(*) AS BIGINT) AS count FROM codes GROUP BY adm1) t JOIN adm1_names n ON t.adm1 = n.code
ORDER BY t.count DESC"""

_RESOLVED_EN = _with(CODES_CTE, CLEANED_CTE, PROFILE_CTE, MATCHES_CTE, resolved_cte("EN"), ADM1_EN_CTE)

MONUMENTS_BY_REGION = _RESOLVED_EN + """SELECT n.code, n.name, t.count
FROM (SELECT adm1, CAST(count(*) AS BIGINT) AS count FROM resolved GROUP BY adm1) t JOIN adm1_names n ON t.adm1 = n.code
ORDER BY t.count DESC"""

PICTURED_BY_REGION = _RESOLVED_EN + """SELECT n.code, n.name, t.count
FROM (SELECT adm1, CAST(count(*) AS BIGINT) AS count FROM resolved WHERE image IS NOT NULL GROUP BY adm1) t
JOIN adm1_names n ON t.adm1 = n.code
ORDER BY t.count DESC"""

COVERAGE_BY_REGION = _RESOLVED_EN + """SELECT n.code, n.name, t."all", t.part, CAST(100.0 AS DOUBLE) * t.part / t."all" AS percentage
FROM (SELECT adm1, CAST(count(*) AS BIGINT) AS "all", CAST(count(image) AS BIGINT) AS part FROM resolved GROUP BY adm1) t
JOIN adm1_names n ON t.adm1 = n.code
ORDER BY percentage DESC"""

COVERAGE_TOP_REGIONS = (
    "SELECT * FROM (" + COVERAGE_BY_REGION.replace("ORDER BY percentage DESC", "")
    + ") r ORDER BY percentage DESC, code ASC NULLS LAST, name ASC NULLS LAST LIMIT 30"
)

COVERAGE_JOB = COVERAGE_BY_REGION


def _coverage_unit_block(lang: str) -> str:
    units = " UNION ALL ".join(
        f"SELECT '{level}' AS level, {expr} AS code, image FROM resolved_{lang.lower()}"
        for level, expr in (
            ("ADM0", "substring(adm1, 1, 2)"),
            ("ADM1", "adm1"),
            ("ADM2", "adm2"),
            ("ADM3", "adm3"),
            ("ADM4", "adm4"),
        )
    )
    return f"""SELECT level, '{lang}' AS lang, code, CAST(count(*) AS BIGINT) AS "all", CAST(count(image) AS BIGINT) AS part
    FROM ({units}) u GROUP BY level, code"""


COVERAGE_BY_UNIT = (
    _with(
        CODES_CTE,
        CLEANED_CTE,
        PROFILE_CTE,
        MATCHES_CTE,
        resolved_cte("EN").replace("resolved AS", "resolved_en AS").replace("adm4_en", "adm4_en"),
        resolved_cte("UK").replace("resolved AS", "resolved_uk AS"),
        "names AS (" + UNIT_NAMES + ")",
    )
    + f"""SELECT t.level, t.lang, t.code, n.name, t."all", t.part, CAST(100.0 AS DOUBLE) * t.part / t."all" AS percentage
FROM ({_coverage_unit_block('EN')} UNION ALL {_coverage_unit_block('UK')}) t
JOIN names n ON n.level = t.level AND n.lang = t.lang AND n.code = t.code"""
)

RESOLUTION_RATE_BY_REGION = _with(CODES_CTE, PROFILE_CTE, STATUS_CTE) + f"""SELECT adm1,
       CAST(count(*) AS BIGINT) AS catalogue_rows,
       CAST(count(*) FILTER (WHERE ({STATUS_REASON}) IS NULL) AS BIGINT) AS resolved_rows,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE ({STATUS_REASON}) IS NULL) / count(*) AS share
FROM status WHERE id IS NOT NULL GROUP BY adm1"""

UNRESOLVED_MONUMENTS = _with(CODES_CTE, PROFILE_CTE, STATUS_CTE) + f"""SELECT id, municipality, cleaned, reason
FROM (SELECT *, {STATUS_REASON} AS reason FROM status) s WHERE reason IS NOT NULL"""

UNPICTURED_MONUMENTS = _with(CODES_CTE, CLEANED_CTE, PROFILE_CTE, MATCHES_CTE, resolved_cte("UK")) + (
    "SELECT DISTINCT adm4, municipality, id, name FROM resolved WHERE image IS NULL"
)

DISTRICT_TRANSITIONS = _RESOLVED_EN + """SELECT substring(legacy_district, 1, 5) AS legacy_prefix, adm2,
       CAST(count(*) AS BIGINT) AS monuments
FROM resolved GROUP BY 1, 2"""

def _delete_at(column: str) -> str:
    return f"substring({column}, 1, i - 1) || substring({column}, i + 1)"


# Brute force over every (unknown name, key) pair of a district: distance one means one
# code point deleted from the longer equals the shorter, or the same position deleted
# from both equal-length names gives equal strings.
FUZZY_NAME_CANDIDATES = _with(
    CODES_CTE,
    PROFILE_CTE,
    STATUS_CTE,
    f"""pairs AS (
    SELECT u.legacy_prefix, u.cleaned, k.name AS candidate_name, k.katotth
    FROM (SELECT DISTINCT substring(legacy_district, 1, 5) AS legacy_prefix, cleaned
          FROM status WHERE ({STATUS_REASON}) = 'unknown_name') u
    JOIN profile k ON k.cnt = 1 AND k.koatuu_prefix = u.legacy_prefix
    WHERE u.cleaned <> k.name AND abs(length(u.cleaned) - length(k.name)) <= 1
)""",
) + f"""SELECT DISTINCT p.legacy_prefix, p.cleaned, p.candidate_name, p.katotth
FROM pairs p, range(1, greatest(length(p.cleaned), length(p.candidate_name)) + 1) r(i)
WHERE (length(p.cleaned) = length(p.candidate_name)
       AND {_delete_at('p.cleaned')} = {_delete_at('p.candidate_name')})
   OR (length(p.cleaned) = length(p.candidate_name) + 1 AND {_delete_at('p.cleaned')} = p.candidate_name)
   OR (length(p.candidate_name) = length(p.cleaned) + 1 AND {_delete_at('p.candidate_name')} = p.cleaned)"""

# Audits

REPEATED_UPLOADS = """SELECT page_id, min(title) AS title, CAST(count(*) AS BIGINT) AS copies
FROM uploads GROUP BY page_id HAVING count(*) > 1"""

CATALOGUE_DUPLICATE_IDS = """SELECT id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT row(id, name, municipality, adm2, address, lat, lon, image, commonscat, source, changed, type))
            AS BIGINT) AS distinct_rows
FROM monuments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

MALFORMED_MONUMENT_IDS = """SELECT id, name FROM monuments
WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9]{2}-[0-9]{3}-[0-9]{4,}')"""

CROSSWALK_ORPHANS = """SELECT DISTINCT katotth, koatuu, category, name FROM code_map c
WHERE category IN ('M', 'T', 'C', 'X', 'K')
  AND NOT EXISTS (SELECT 1 FROM places p WHERE p.adm4_pcode = substring(c.katotth, 1, 12))"""

NAME_COLLISIONS = """SELECT adm2_pcode, adm4_uk, CAST(count(DISTINCT adm4_pcode) AS BIGINT) AS settlements
FROM places WHERE adm4_uk IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT adm4_pcode) > 1"""

AUTHOR_NAME_VARIANTS = f"""SELECT folded, author, rows FROM (
    SELECT author, rows, folded, count(*) OVER (PARTITION BY folded) AS variants
    FROM (SELECT author, CAST(count(*) AS BIGINT) AS rows, lower(trim(author, {_literal(EDGE_CHARACTERS)})) AS folded
          FROM uploads WHERE author IS NOT NULL GROUP BY author) a) v
WHERE variants > 1"""

UNPARSED_UPLOAD_DATES = f"""SELECT page_id, author, upload_date FROM uploads
WHERE upload_date IS NOT NULL AND {UPLOAD_TIME} IS NULL"""

UNKNOWN_MONUMENT_UPLOADS = _with(EVENTS_CTE) + """SELECT monument, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT author) AS BIGINT) AS authors
FROM events e WHERE NOT EXISTS (SELECT 1 FROM monuments m WHERE m.id = e.monument)
GROUP BY monument"""

# Upload events and leaderboards

DEDUPLICATED_UPLOAD_EVENTS = (
    _with(EVENTS_CTE.replace("FROM uploads) e", "FROM (SELECT DISTINCT * FROM uploads) d) e"))
    + "SELECT page_id, author, monument, region, upload_date_ts FROM events"
)

CUMULATIVE_LEADERBOARD = _with(EVENTS_CTE, ADM1_EN_CTE) + """SELECT t.author, n.name AS region_name, t.monuments_pictured
FROM (SELECT author, region, CAST(count(DISTINCT monument) AS BIGINT) AS monuments_pictured
      FROM events GROUP BY author, region) t
LEFT JOIN adm1_names n ON 'UA' || t.region = n.code
ORDER BY monuments_pictured DESC"""

LEADERBOARD_TOP_N = (
    "SELECT * FROM (" + CUMULATIVE_LEADERBOARD.replace("ORDER BY monuments_pictured DESC", "")
    + ") b ORDER BY monuments_pictured DESC, author ASC NULLS LAST, region_name ASC NULLS LAST LIMIT 20"
)


def windowed_sql(window: str, delay: str | None) -> str:
    closed = (
        f"WHERE t.window_end <= (SELECT max(upload_date_ts) FROM events) - INTERVAL '{delay}'" if delay else ""
    )
    return _with(EVENTS_CTE, ADM1_EN_CTE) + f"""SELECT {{'start': t.window_start, 'end': t.window_end}} AS "window",
       t.author, n.name AS region_name, t.monuments_pictured
FROM (SELECT time_bucket(INTERVAL '{window}', upload_date_ts, TIMESTAMP '1970-01-01') AS window_start,
             time_bucket(INTERVAL '{window}', upload_date_ts, TIMESTAMP '1970-01-01') + INTERVAL '{window}' AS window_end,
             author, region, CAST(count(DISTINCT monument) AS BIGINT) AS monuments_pictured
      FROM events WHERE upload_date_ts IS NOT NULL GROUP BY 1, 2, author, region) t
LEFT JOIN adm1_names n ON 'UA' || t.region = n.code
{closed}"""


WINDOWED_LEADERBOARD = windowed_sql("31 days", None)
WINDOWED_LEADERBOARD_CLOSED = windowed_sql("31 days", "1 day")
SHORT_WINDOW_LEADERBOARD = windowed_sql("10 minutes", "2 minutes")

TOP_AUTHORS_PER_REGION = _with(EVENTS_CTE) + """SELECT region, author, monuments_pictured, rank FROM (
    SELECT region, author, monuments_pictured,
           CAST(rank() OVER (PARTITION BY region ORDER BY monuments_pictured DESC) AS INTEGER) AS rank
    FROM (SELECT region, author, CAST(count(DISTINCT monument) AS BIGINT) AS monuments_pictured
          FROM events WHERE author IS NOT NULL AND region <> '' GROUP BY region, author) t) r
WHERE rank <= 10"""

TOP_MONUMENTS_PER_REGION = _with(EVENTS_CTE) + """SELECT region, monument, authors, uploads, rank FROM (
    SELECT region, monument, authors, uploads,
           CAST(rank() OVER (PARTITION BY region ORDER BY authors DESC) AS INTEGER) AS rank
    FROM (SELECT region, monument, CAST(count(DISTINCT author) AS BIGINT) AS authors, CAST(count(*) AS BIGINT) AS uploads
          FROM events WHERE region <> '' GROUP BY region, monument) t) r
WHERE rank <= 10"""

# Activity

FIRST_UPLOAD_PER_MONUMENT = _with(EVENTS_CTE) + """SELECT e.monument, f.first_upload_ts,
       min(e.author) FILTER (WHERE e.upload_date_ts = f.first_upload_ts) AS first_author,
       CAST(count(*) AS BIGINT) AS uploads, CAST(count(DISTINCT e.author) AS BIGINT) AS authors
FROM events e JOIN (SELECT monument, min(upload_date_ts) AS first_upload_ts FROM events
                    WHERE upload_date_ts IS NOT NULL GROUP BY monument) f ON e.monument = f.monument
WHERE e.upload_date_ts IS NOT NULL
GROUP BY e.monument, f.first_upload_ts"""

NEWLY_PICTURED_BY_YEAR = _with(EVENTS_CTE) + """SELECT CAST(year(first_upload_ts) AS INTEGER) AS year,
       regexp_extract(monument, '^([0-9]+)', 1) AS region, CAST(count(*) AS BIGINT) AS new_monuments
FROM (SELECT monument, min(upload_date_ts) AS first_upload_ts FROM events WHERE upload_date_ts IS NOT NULL
      GROUP BY monument) f
WHERE monument IN (SELECT id FROM monuments WHERE id IS NOT NULL)
GROUP BY 1, 2"""

CONTEST_YEAR_SUMMARY = _with(EVENTS_CTE) + f"""SELECT r.year, r.uploads, r.authors, coalesce(e.monuments, 0) AS monuments
FROM (SELECT CAST(year({UPLOAD_TIME}) AS INTEGER) AS year, CAST(count(DISTINCT page_id) AS BIGINT) AS uploads,
             CAST(count(DISTINCT author) AS BIGINT) AS authors
      FROM uploads WHERE {UPLOAD_TIME} IS NOT NULL GROUP BY 1) r
LEFT JOIN (SELECT CAST(year(upload_date_ts) AS INTEGER) AS year, CAST(count(DISTINCT monument) AS BIGINT) AS monuments
           FROM events WHERE upload_date_ts IS NOT NULL GROUP BY 1) e ON r.year = e.year"""

NEW_AUTHORS_BY_YEAR = f"""SELECT CAST(year(first) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS new_authors
FROM (SELECT author, min({UPLOAD_TIME}) AS first FROM uploads
      WHERE author IS NOT NULL AND {UPLOAD_TIME} IS NOT NULL GROUP BY author) a
GROUP BY 1"""

AUTHOR_REGION_BREADTH = _with(EVENTS_CTE) + """SELECT f.author, f.files, coalesce(e.monuments, 0) AS monuments,
       coalesce(e.regions, 0) AS regions
FROM (SELECT author, CAST(count(DISTINCT page_id) AS BIGINT) AS files FROM uploads WHERE author IS NOT NULL
      GROUP BY author) f
LEFT JOIN (SELECT author, CAST(count(DISTINCT monument) AS BIGINT) AS monuments,
                  CAST(count(DISTINCT nullif(region, '')) AS BIGINT) AS regions
           FROM events WHERE author IS NOT NULL GROUP BY author) e ON f.author = e.author"""

SPECIAL_NOMINATION_SUMMARY = _with(EVENTS_CTE) + """SELECT f.nomination, f.files, f.authors,
       coalesce(e.monuments, 0) AS monuments
FROM (SELECT special_nominations AS nomination, CAST(count(DISTINCT page_id) AS BIGINT) AS files,
             CAST(count(DISTINCT author) AS BIGINT) AS authors
      FROM uploads WHERE special_nominations IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT u.special_nominations AS nomination, CAST(count(DISTINCT e.monument) AS BIGINT) AS monuments
           FROM (SELECT DISTINCT page_id, special_nominations FROM uploads WHERE special_nominations IS NOT NULL) u
           JOIN events e ON e.page_id = u.page_id GROUP BY 1) e ON f.nomination = e.nomination"""

DAILY_UPLOADS_BY_REGION = _with(EVENTS_CTE) + """SELECT CAST(upload_date_ts AS DATE) AS day, region,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT monument) AS BIGINT) AS monuments,
       CAST(count(DISTINCT author) AS BIGINT) AS authors
FROM events WHERE upload_date_ts IS NOT NULL GROUP BY 1, 2"""

UPLOAD_COVERAGE_BY_REGION = _with(EVENTS_CTE) + """SELECT 'UA' || substring(id, 1, 2) AS adm1,
       CAST(count(*) AS BIGINT) AS monuments,
       CAST(count(*) FILTER (WHERE id IN (SELECT monument FROM events)) AS BIGINT) AS uploaded,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE id IN (SELECT monument FROM events)) / count(*) AS share
FROM (SELECT DISTINCT id FROM monuments WHERE id IS NOT NULL) c GROUP BY 1"""

COVERAGE_BY_SETTLEMENT_TYPE = _with(CODES_CTE, CLEANED_CTE, PROFILE_CTE, MATCHES_CTE) + """SELECT m.adm1,
       p.settlement_type, CAST(count(*) AS BIGINT) AS "all", CAST(count(m.image) AS BIGINT) AS part,
       CAST(100.0 AS DOUBLE) * count(m.image) / count(*) AS percentage
FROM matches m JOIN places p ON p.adm4_pcode = substring(m.katotth, 1, 12)
GROUP BY 1, 2"""

PICTURED_SHARE_BY_YEAR = _with(EVENTS_CTE) + """SELECT adm1, year, new_monuments,
       CAST(sum(new_monuments) OVER (PARTITION BY adm1 ORDER BY year) AS BIGINT) AS pictured_to_date,
       catalogue_monuments,
       CAST(100.0 AS DOUBLE) * sum(new_monuments) OVER (PARTITION BY adm1 ORDER BY year) / catalogue_monuments AS share_to_date
FROM (SELECT 'UA' || substring(f.monument, 1, 2) AS adm1, CAST(year(f.first_upload_ts) AS INTEGER) AS year,
             CAST(count(*) AS BIGINT) AS new_monuments
      FROM (SELECT monument, min(upload_date_ts) AS first_upload_ts FROM events WHERE upload_date_ts IS NOT NULL
            GROUP BY monument) f
      WHERE f.monument IN (SELECT id FROM monuments WHERE id IS NOT NULL)
      GROUP BY 1, 2) y
JOIN (SELECT 'UA' || substring(id, 1, 2) AS code, CAST(count(*) AS BIGINT) AS catalogue_monuments
      FROM (SELECT DISTINCT id FROM monuments WHERE id IS NOT NULL) c GROUP BY 1) c ON c.code = y.adm1"""

AUTHOR_RETENTION_BY_FIRST_YEAR = f"""SELECT first_year, CAST(count(*) AS BIGINT) AS new_authors,
       CAST(count(*) FILTER (WHERE last_year > first_year) AS BIGINT) AS returning_authors,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE last_year > first_year) / count(*) AS returning_share
FROM (SELECT author, CAST(min(year({UPLOAD_TIME})) AS INTEGER) AS first_year,
             CAST(max(year({UPLOAD_TIME})) AS INTEGER) AS last_year
      FROM uploads WHERE author IS NOT NULL AND {UPLOAD_TIME} IS NOT NULL GROUP BY author) a
GROUP BY first_year"""

CONTEST_MONTH_PROGRESS = _with(
    EVENTS_CTE,
    """firsts AS (
    SELECT CAST(year(upload_date_ts) AS INTEGER) AS year, monument, min(CAST(upload_date_ts AS DATE)) AS day
    FROM events
    WHERE upload_date_ts IS NOT NULL AND month(upload_date_ts) = 9
      AND monument IN (SELECT id FROM monuments WHERE id IS NOT NULL)
    GROUP BY 1, 2
)""",
    """calendar AS (
    SELECT y.year, CAST(d.day AS DATE) AS day
    FROM (SELECT DISTINCT year FROM firsts) y,
         generate_series(make_date(y.year, 9, 1), make_date(y.year, 9, 30), INTERVAL 1 day) d(day)
)""",
) + """SELECT c.year, c.day, CAST(coalesce(n.new_monuments, 0) AS BIGINT) AS new_monuments,
       CAST(sum(coalesce(n.new_monuments, 0)) OVER (PARTITION BY c.year ORDER BY c.day) AS BIGINT) AS pictured_so_far,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM monuments) AS catalogue_monuments,
       CAST(100.0 AS DOUBLE) * sum(coalesce(n.new_monuments, 0)) OVER (PARTITION BY c.year ORDER BY c.day)
           / (SELECT count(DISTINCT id) FROM monuments) AS share_so_far
FROM calendar c LEFT JOIN (SELECT year, day, count(*) AS new_monuments FROM firsts GROUP BY 1, 2) n
  ON n.year = c.year AND n.day = c.day"""

SETTLEMENT_GAPS = _with(CODES_CTE, CLEANED_CTE, PROFILE_CTE, MATCHES_CTE, resolved_cte("UK"), EVENTS_CTE) + (
    """SELECT adm4, municipality, CAST(count(*) AS BIGINT) AS monuments,
       CAST(count(*) FILTER (WHERE id NOT IN (SELECT monument FROM events)) AS BIGINT) AS without_upload
FROM (SELECT DISTINCT adm4, municipality, id FROM resolved) r
GROUP BY adm4, municipality"""
)

# Name -> reference SQL, for every batch report that has one. Reports with estimated
# counts have none: only their row sets and tolerances can be checked.
CATALOGUE_PICTURES = """WITH cited AS (
    SELECT unnest(string_split(monument_id, ';')) AS monument, title, page_id,
           CASE WHEN regexp_full_match(width, '[0-9]+') AND regexp_full_match(height, '[0-9]+')
                THEN CAST(width AS HUGEINT) * CAST(height AS HUGEINT) ELSE 0 END AS pixels
    FROM uploads),
largest AS (
    SELECT monument, regexp_replace(title, '^File:', '') AS file FROM cited WHERE monument <> ''
    QUALIFY row_number() OVER (PARTITION BY monument ORDER BY pixels DESC, page_id) = 1)
SELECT m.id, m.name, coalesce(m.image, l.file) AS image,
       CASE WHEN m.image IS NOT NULL THEN 'catalogue' WHEN l.monument IS NOT NULL THEN 'upload' ELSE 'none' END AS image_source
FROM monuments m LEFT JOIN largest l ON m.id = l.monument"""

PICTURES_KNOWN_AT_EDIT = f"""WITH files AS (
    SELECT DISTINCT unnest(string_split(monument_id, ';')) AS monument, page_id, {UPLOAD_TIME} AS uploaded FROM uploads),
entries AS (SELECT row_number() OVER () AS entry, id, changed, image, {upload_time_sql("changed")} AS edited FROM monuments)
SELECT any_value(id) AS id, any_value(changed) AS changed, CAST(count(DISTINCT page_id) AS BIGINT) AS pictures,
       first(page_id ORDER BY uploaded DESC, page_id) AS latest_page_id, max(uploaded) AS latest_upload_ts,
       count(image) = 0 AND count(page_id) > 0 AS overlooked
FROM entries LEFT JOIN files ON monument = id AND monument <> '' AND uploaded <= edited GROUP BY entry"""

PICTURE_CATEGORIES = """
WITH files AS (SELECT DISTINCT page_id, categories, monument_id FROM uploads),
shown AS (SELECT page_id, categories, unnest(string_split(monument_id, ';')) AS monument FROM files),
catalogued AS (SELECT id, unnest(string_split(commonscat, '|')) AS category FROM monuments),
missing AS (
  SELECT DISTINCT page_id, category FROM shown JOIN catalogued ON monument = id
  WHERE monument <> '' AND category <> '' AND NOT list_contains(string_split(categories, '|'), category)),
added AS (SELECT page_id, string_agg(category, '|' ORDER BY category) AS more, count(*) AS added FROM missing GROUP BY page_id)
SELECT page_id, CASE WHEN more IS NULL THEN categories WHEN categories = '' THEN more ELSE categories || '|' || more END AS categories,
       coalesce(added, 0) AS added
FROM files LEFT JOIN added USING (page_id)"""

REFERENCE_SQL: dict[str, str] = {
    "picture_category_job": PICTURE_CATEGORIES,
    "catalogue_picture_job": CATALOGUE_PICTURES,
    "upload_events": UPLOAD_EVENTS,
    "derived_codes": DERIVED_CODES,
    "clean_place_names": CLEAN_PLACE_NAMES,
    "cleaned_catalogue": CLEANED_CATALOGUE,
    "key_profile": KEY_PROFILE,
    "unique_keys": UNIQUE_KEYS,
    "ambiguous_keys": AMBIGUOUS_KEYS,
    "unmapped_codes": UNMAPPED_CODES,
    "name_matches": NAME_MATCHES,
    "resolved_catalogue": RESOLVED_CATALOGUE,
    "unit_names": UNIT_NAMES,
    "catalogue_by_region": CATALOGUE_BY_REGION,
    "monuments_by_region": MONUMENTS_BY_REGION,
    "pictured_by_region": PICTURED_BY_REGION,
    "coverage_by_region": COVERAGE_BY_REGION,
    "coverage_top_regions": COVERAGE_TOP_REGIONS,
    "coverage_job": COVERAGE_JOB,
    "coverage_by_unit": COVERAGE_BY_UNIT,
    "resolution_rate_by_region": RESOLUTION_RATE_BY_REGION,
    "unresolved_monuments": UNRESOLVED_MONUMENTS,
    "unpictured_monuments": UNPICTURED_MONUMENTS,
    "district_transitions": DISTRICT_TRANSITIONS,
    "fuzzy_name_candidates": FUZZY_NAME_CANDIDATES,
    "catalogue_ingest": CLEANED_CATALOGUE,
    "crosswalk_keys_job": UNIQUE_KEYS,
    "repeated_uploads": REPEATED_UPLOADS,
    "catalogue_duplicate_ids": CATALOGUE_DUPLICATE_IDS,
    "malformed_monument_ids": MALFORMED_MONUMENT_IDS,
    "crosswalk_orphans": CROSSWALK_ORPHANS,
    "name_collisions": NAME_COLLISIONS,
    "author_name_variants": AUTHOR_NAME_VARIANTS,
    "unparsed_upload_dates": UNPARSED_UPLOAD_DATES,
    "unknown_monument_uploads": UNKNOWN_MONUMENT_UPLOADS,
    "deduplicated_upload_events": DEDUPLICATED_UPLOAD_EVENTS,
    "cumulative_leaderboard": CUMULATIVE_LEADERBOARD,
    "leaderboard_top_n": LEADERBOARD_TOP_N,
    "windowed_leaderboard": WINDOWED_LEADERBOARD,
    "windowed_leaderboard_closed": WINDOWED_LEADERBOARD_CLOSED,
    "short_window_leaderboard": SHORT_WINDOW_LEADERBOARD,
    "top_authors_per_region": TOP_AUTHORS_PER_REGION,
    "first_upload_per_monument": FIRST_UPLOAD_PER_MONUMENT,
    "newly_pictured_by_year": NEWLY_PICTURED_BY_YEAR,
    "contest_year_summary": CONTEST_YEAR_SUMMARY,
    "new_authors_by_year": NEW_AUTHORS_BY_YEAR,
    "author_region_breadth": AUTHOR_REGION_BREADTH,
    "special_nomination_summary": SPECIAL_NOMINATION_SUMMARY,
    "daily_uploads_by_region": DAILY_UPLOADS_BY_REGION,
    "upload_coverage_by_region": UPLOAD_COVERAGE_BY_REGION,
    "coverage_by_settlement_type": COVERAGE_BY_SETTLEMENT_TYPE,
    "pictured_share_by_year": PICTURED_SHARE_BY_YEAR,
    "author_retention_by_first_year": AUTHOR_RETENTION_BY_FIRST_YEAR,
    "top_monuments_per_region": TOP_MONUMENTS_PER_REGION,
    "contest_month_progress": CONTEST_MONTH_PROGRESS,
    "settlement_gaps": SETTLEMENT_GAPS,
    "pictures_known_at_edit": PICTURES_KNOWN_AT_EDIT,
}
