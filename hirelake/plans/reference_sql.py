"""Reference SQL (DuckDB dialect) stating what the posting, poll and skill jobs return.

Each constant is one self-contained SELECT over the input tables, registered
as views under their table names.  The tests run them in DuckDB and compare
with the Spark jobs; they restate the rules independently of the Spark code:

* a message is one (topic, partition, offset); its payload is parsed only
  when it is one JSON object; a repeated key keeps its last value;
* a text field takes a JSON string as it is and any other non-null value as
  its JSON text; numeric fields take only JSON numbers and the remote flag
  only JSON booleans; ``company`` counts only when it is an object;
* publication texts are read as ISO-8601 (date, or date and time joined by
  ``T`` or a space, optional fraction and offset), anything else is null.
"""

# Field value (JSON) of the last occurrence of a key in a key/value list.
_LAST = "list_last(list_filter(kvs, lambda x: x[1] = '{key}'))[2]"


def _text(j: str) -> str:
    return (f"CASE WHEN {j} IS NULL OR json_type({j}) = 'NULL' THEN NULL "
            f"WHEN json_type({j}) = 'VARCHAR' THEN {j} ->> '$' ELSE CAST({j} AS VARCHAR) END")


def _number(j: str) -> str:
    return f"CASE WHEN json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({j} AS DOUBLE) END"


def _flag(j: str) -> str:
    return f"CASE WHEN json_type({j}) = 'BOOLEAN' THEN CAST({j} AS BOOLEAN) END"


_TEXT_FIELDS = ["id", "title", "location", "published", "description", "application_url", "salary_currency"]

# Messages once each, decoded and parsed; one row per posting_log message.
PARSED_MESSAGES = f"""
msg AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp",
           CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
    FROM posting_log
),
obj AS (
    SELECT *, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS is_object FROM msg
),
kv AS (
    SELECT *, CASE WHEN is_object THEN list_zip(json_keys(raw), json_extract(raw, '$.*')) END AS kvs FROM obj
),
fields AS (
    SELECT topic, "partition", "offset", "timestamp", raw, is_object,
           {", ".join(f"{_LAST.format(key=k)} AS j_{k}" for k in _TEXT_FIELDS)},
           {_LAST.format(key="has_remote")} AS j_has_remote,
           {_LAST.format(key="salary_min")} AS j_salary_min,
           {_LAST.format(key="salary_max")} AS j_salary_max,
           {_LAST.format(key="company")} AS j_company
    FROM kv
),
company_kv AS (
    SELECT *, CASE WHEN json_type(j_company) = 'OBJECT'
                   THEN list_zip(json_keys(j_company), json_extract(j_company, '$.*')) END AS ckvs
    FROM fields
),
parsed AS (
    SELECT topic, "partition", "offset", "timestamp", raw, is_object,
           {", ".join(f"{_text('j_' + k)} AS {k}" for k in _TEXT_FIELDS)},
           {_flag('j_has_remote')} AS has_remote,
           {_number('j_salary_min')} AS salary_min,
           {_number('j_salary_max')} AS salary_max,
           json_type(j_company) = 'OBJECT' AS has_company,
           {_text("list_last(list_filter(ckvs, lambda x: x[1] = 'name'))[2]")} AS company_name
    FROM company_kv
),
silver AS (
    SELECT * FROM parsed WHERE id IS NOT NULL
),
latest AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)"""

ISO_8601 = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?"


def iso8601_to_utc(text: str) -> str:
    """DuckDB expression: ISO-8601 text as a UTC timestamp, null when not valid."""
    return (
        f"CASE WHEN regexp_full_match({text}, '{ISO_8601}') THEN "
        f"CASE WHEN length({text}) = 10 THEN TRY_CAST(TRY_CAST({text} AS DATE) AS TIMESTAMP) "
        f"WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') "
        f"THEN TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE TRY_CAST({text} AS TIMESTAMP) END END"
    )


def _with(body: str) -> str:
    return f"WITH {PARSED_MESSAGES}\n{body}"


# Whole-word, case-insensitive skill match of the five tracked skills.
SKILL_WORDS = [("python", "Python"), ("sql", "SQL"), ("java", "Java"), ("spark", "Spark"), ("aws", "AWS")]


def skill_match(text: str, word: str) -> str:
    return f"regexp_matches({text}, '(^|[^\\p{{L}}\\p{{N}}_]){word}($|[^\\p{{L}}\\p{{N}}_])', 'i')"


JOBS_BY_COMPANY = _with("""
SELECT company_name, count(*) AS job_count FROM silver WHERE company_name IS NOT NULL GROUP BY company_name
""")

TOP_COMPANIES = _with("""
SELECT company_name, count(*) AS job_count FROM silver WHERE company_name IS NOT NULL GROUP BY company_name
ORDER BY job_count DESC, encode(company_name) ASC LIMIT 10
""")

COMPANY_DISTINCT_POSTINGS = _with("""
SELECT company_name, count(DISTINCT id) AS postings FROM silver WHERE company_name IS NOT NULL GROUP BY company_name
""")

TOP_COMPANIES_DISTINCT = _with("""
SELECT company_name, count(DISTINCT id) AS postings FROM silver WHERE company_name IS NOT NULL GROUP BY company_name
ORDER BY postings DESC, encode(company_name) ASC LIMIT 10
""")

DEAD_LETTER_CAUSES = _with("""
SELECT CASE WHEN is_object THEN 'missing_id' ELSE 'not_object' END AS cause, count(*) AS messages
FROM parsed WHERE id IS NULL GROUP BY 1
""")

QUALITY_CHECKS = _with(f"""
SELECT
    (SELECT count(*) FROM parsed WHERE is_object AND id IS NULL) AS missing_id,
    (SELECT count(*) - count(DISTINCT id) FROM silver) AS duplicate_id_rows,
    (SELECT count(*) FROM silver WHERE company_name IS NULL) AS missing_company,
    (SELECT count(*) FROM silver WHERE published IS NOT NULL AND ({iso8601_to_utc('published')}) IS NULL) AS invalid_date,
    (SELECT count(*) FROM silver WHERE salary_min > salary_max) AS min_above_max,
    (SELECT count(*) FROM silver WHERE title IS NULL) AS null_title
""")

LAYER_COUNTS = _with("""
SELECT
    (SELECT count(*) FROM parsed) AS bronze_count,
    (SELECT count(*) FROM silver) AS silver_count,
    (SELECT count(*) FROM parsed WHERE id IS NULL) AS dead_letter_count,
    (SELECT count(*) FROM (SELECT id FROM serving_jobs UNION SELECT id FROM silver WHERE title IS NOT NULL)) AS gold_count
""")

PUBLISHED_TO_TIMESTAMP = _with(f"""
SELECT published, {iso8601_to_utc('published')} AS published_at
FROM (SELECT DISTINCT published FROM silver WHERE published IS NOT NULL)
""")

POSTING_DELIVERY_STATS = _with("""
SELECT id, count(*) AS deliveries, min("timestamp") AT TIME ZONE 'UTC' AS first_seen,
       max("timestamp") AT TIME ZONE 'UTC' AS last_seen,
       count(DISTINCT raw) AS versions
FROM silver GROUP BY id
""")

REMOTE_VS_ONSITE = _with("""
SELECT has_remote, count(*) AS postings FROM latest GROUP BY has_remote
""")

SALARY_RANGES_BY_CURRENCY = _with("""
SELECT salary_currency, count(*) AS postings, min(salary_min) AS min_salary, max(salary_max) AS max_salary,
       median(salary_min) AS median_salary_min
FROM latest WHERE salary_min IS NOT NULL OR salary_max IS NOT NULL GROUP BY salary_currency
""")

POSTING_TREND_DAILY = _with(f"""
SELECT CAST(t AS DATE) AS day, count(*) AS postings
FROM (SELECT {iso8601_to_utc('published')} AS t FROM latest) WHERE t IS NOT NULL GROUP BY 1
""")

SALARY_MIN_ABOVE_MAX = _with("""
SELECT id, salary_min, salary_max, salary_currency, company_name FROM latest WHERE salary_min > salary_max
""")

_FLAGS = ", ".join(f"{skill_match('description', w)} AS f_{n}" for n, w in SKILL_WORDS)

SKILL_DEMAND_BY_COMPANY = _with(f"""
SELECT company_name, count(*) AS postings,
       {", ".join(f"count(*) FILTER (WHERE f_{n}) AS {n}" for n, _ in SKILL_WORDS)}
FROM (SELECT company_name, {_FLAGS} FROM latest WHERE company_name IS NOT NULL) GROUP BY company_name
""")

_PAIRS = [(a, b) for i, a in enumerate(sorted(n for n, _ in SKILL_WORDS)) for b in sorted(n for n, _ in SKILL_WORDS)[i + 1:]]

SKILL_COOCCURRENCE = _with(f"""
SELECT skill_a, skill_b, postings FROM (
{" UNION ALL ".join(
    f"SELECT '{a}' AS skill_a, '{b}' AS skill_b, count(*) FILTER (WHERE f_{a} AND f_{b}) AS postings "
    f"FROM (SELECT {_FLAGS} FROM latest)" for a, b in _PAIRS)}
)
""")

SALARY_BY_SKILL = _with(f"""
SELECT skill, salary_currency, count(*) AS postings, median(salary_min) AS median_salary_min FROM (
{" UNION ALL ".join(
    f"SELECT '{n}' AS skill, salary_currency, salary_min FROM latest "
    f"WHERE salary_min IS NOT NULL AND {skill_match('description', w)}" for n, w in SKILL_WORDS)}
) GROUP BY skill, salary_currency
""")

SKILL_TREND_WEEKLY = _with(f"""
SELECT week_start, skill, count(DISTINCT id) AS postings FROM (
{" UNION ALL ".join(
    f"SELECT CAST(date_trunc('week', \"timestamp\" AT TIME ZONE 'UTC') AS DATE) AS week_start, '{n}' AS skill, id "
    f"FROM silver WHERE {skill_match('description', w)}" for n, w in SKILL_WORDS)}
) GROUP BY week_start, skill
""")

SKILL_FLAG_REPORT = _with(f"""
SELECT title AS job_title, {", ".join(f"{skill_match('description', w)} AS requires_{n}" for n, w in SKILL_WORDS)}
FROM silver
""")

FLAT_VIEW = _with(f"""
SELECT id, title AS job_title, location AS location_name, {iso8601_to_utc('published')} AS published_at,
       description AS job_description, application_url, has_remote, salary_min, salary_max, salary_currency,
       company_name
FROM silver
""")

GOLD_PROJECTION = _with(f"""
SELECT topic, "partition", "offset", id, title AS job_title, location AS location_name,
       {iso8601_to_utc('published')} AS published, description AS job_description, application_url,
       company_name, salary_min, salary_max, salary_currency
FROM silver
""")

GOLD_CONTRACT_SPLIT = _with("""
SELECT topic, "partition", "offset", id, title IS NOT NULL AS accepted FROM silver
""")

PARSE_POSTINGS = _with("""
SELECT topic, "partition", "offset", raw, id, title, location, published, description, application_url,
       has_remote, salary_min, salary_max, salary_currency, company_name
FROM parsed
""")

APPROX_TOP_COMPANIES = TOP_COMPANIES.replace("count(*) AS job_count", "count(*) AS job_count_estimate").replace(
    "ORDER BY job_count DESC", "ORDER BY job_count_estimate DESC")

RECENT_GOLD = """
SELECT id, job_title, company_name, location_name, published AT TIME ZONE 'UTC' AS published,
       updated_at AT TIME ZONE 'UTC' AS updated_at
FROM serving_jobs
ORDER BY updated_at DESC, encode(id) ASC LIMIT 10
"""

BATCH_INGESTION_METRICS = _with("""
SELECT batch_id, count(*) AS messages, count(id) AS valid, count(*) - count(id) AS dead_letters,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT CASE WHEN title IS NOT NULL THEN id END) AS gold_rows
FROM (SELECT *, (row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1) // 1000 AS batch_id
      FROM parsed)
GROUP BY batch_id
""")

FETCH_REQUEST_PLAN = """
SELECT run_id, CAST(position AS INTEGER) AS position, country, upper(country) AS location,
       coalesce(title, 'data engineer') AS title, CAST(coalesce(page_limit, 20) AS INTEGER) AS page_limit,
       CAST(coalesce(max_pages, 5) AS INTEGER) AS max_pages, 'description' AS extra_fields
FROM (
    SELECT run_id, title, page_limit, max_pages, row_number() OVER (PARTITION BY run_id ORDER BY i) AS position,
           country
    FROM (
        SELECT run_id, title, page_limit, max_pages, i,
               lower(regexp_replace(parts[i], '^\\s+|\\s+$', '', 'g')) AS country
        FROM (SELECT *, string_split(coalesce(countries, 'za'), ',') AS parts FROM poll_runs),
             LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
    )
    WHERE country <> ''
)
"""

SKILL_EVENT_COUNTS = """
WITH msg AS (
    SELECT DISTINCT topic, "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
    FROM skill_event_log
),
obj AS (
    SELECT *, CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS is_object FROM msg
),
skills AS (
    SELECT topic, "partition", "offset",
           list_last(list_filter(list_zip(json_keys(raw), json_extract(raw, '$.*')), lambda x: x[1] = 'skills'))[2] AS j
    FROM obj WHERE is_object
),
elements AS (
    SELECT topic, "partition", "offset", unnest(json_extract(j, '$[*]')) AS e FROM skills WHERE json_type(j) = 'ARRAY'
),
names AS (
    SELECT DISTINCT topic, "partition", "offset",
           lower(regexp_replace(CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' ELSE CAST(e AS VARCHAR) END,
                                '^\\s+|\\s+$', '', 'g')) AS skill
    FROM elements WHERE json_type(e) <> 'NULL'
)
SELECT skill, count(*) AS events FROM names WHERE skill <> '' GROUP BY skill
"""

# Landed pages: shape of 200 pages, item count and next cursor; the walk of
# each (run, country) from page 1 along the cursors, one landing per page.
_PAGE_OBJECT = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
PAGE_WALK = f"""
plan AS ({FETCH_REQUEST_PLAN.strip()}),
req AS (
    SELECT run_id, country, min(position) AS position, any_value(max_pages) AS max_pages
    FROM plan GROUP BY run_id, country
),
shaped AS (
    SELECT *, CASE WHEN NOT is_object THEN 'not_json'
                   WHEN list_contains(json_keys(body), 'data') AND json_type(body, '$.data') <> 'ARRAY'
                   THEN 'data_not_list' END AS body_shape
    FROM (SELECT *, {_PAGE_OBJECT} AS is_object FROM api_pages)
),
pg AS (
    SELECT page_id, run_id, country, page_no, cursor, status, body,
           CASE WHEN status = 200 THEN body_shape END AS shape,
           CASE WHEN body_shape IS NULL THEN CAST(coalesce(json_array_length(body, '$.data'), 0) AS INTEGER) END
               AS items,
           CASE WHEN is_object AND json_type(body, '$.pagination') = 'OBJECT'
                THEN {_text("json_extract(body, '$.pagination.next_page')")} END AS next_page
    FROM shaped
),
walk AS (
    SELECT r.run_id, r.country, r.max_pages, p.page_no, p.page_id, p.cursor, p.status, p.shape, p.items, p.next_page
    FROM req r JOIN (SELECT * FROM pg WHERE page_no = 1 AND cursor IS NULL
                     QUALIFY row_number() OVER (PARTITION BY run_id, country ORDER BY page_id) = 1) p
      ON p.run_id = r.run_id AND p.country = r.country
    UNION ALL
    SELECT w.run_id, w.country, w.max_pages, p.page_no, p.page_id, p.cursor, p.status, p.shape, p.items, p.next_page
    FROM walk w JOIN pg p
      ON p.run_id = w.run_id AND p.country = w.country AND p.page_no = w.page_no + 1 AND p.cursor = w.next_page
    WHERE w.status = 200 AND w.shape IS NULL AND coalesce(w.next_page, '') <> '' AND w.page_no < w.max_pages
      AND p.page_id = (SELECT min(q.page_id) FROM pg q WHERE q.run_id = w.run_id AND q.country = w.country
                       AND q.page_no = w.page_no + 1 AND q.cursor = w.next_page)
),
last_page AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY run_id, country ORDER BY page_no DESC) = 1
),
country_cause AS (
    SELECT r.run_id, r.country, r.position,
           CASE WHEN l.page_no IS NULL THEN 'missing_page'
                WHEN l.status <> 200 THEN 'http_status'
                WHEN l.shape IS NOT NULL THEN 'bad_body'
                WHEN coalesce(l.next_page, '') <> '' AND l.page_no < l.max_pages THEN 'missing_page' END AS cause
    FROM req r LEFT JOIN last_page l ON l.run_id = r.run_id AND l.country = r.country
),
failed AS (
    SELECT run_id, arg_min(cause, position) AS cause FROM country_cause WHERE cause IS NOT NULL GROUP BY run_id
),
fetched AS (
    SELECT w.run_id, w.country, w.page_no, CAST(e.i - 1 AS INTEGER) AS position, e.v AS payload
    FROM walk w JOIN pg p ON p.page_id = w.page_id,
         LATERAL (SELECT unnest(range(1, len(json_extract(p.body, '$.data[*]')) + 1)) AS i,
                         unnest(json_extract(p.body, '$.data[*]')) AS v) e
    WHERE w.run_id NOT IN (SELECT run_id FROM failed)
)"""

FOLLOW_PAGE_CURSORS = f"""WITH RECURSIVE {PAGE_WALK}
SELECT w.run_id, w.country, w.page_no, w.page_id, w.items, w.next_page,
       (w.page_no = l.page_no AND w.status = 200 AND w.shape IS NULL AND coalesce(w.next_page, '') <> ''
        AND w.page_no >= w.max_pages) AS truncated
FROM walk w JOIN last_page l ON l.run_id = w.run_id AND l.country = w.country
"""

FAILED_POLL_RUNS = f"""WITH RECURSIVE {PAGE_WALK}
SELECT run_id, cause FROM failed
"""

BAD_PAGE_SHAPES = f"""WITH shaped AS (
    SELECT page_id, run_id, CASE WHEN NOT is_object THEN 'not_json'
                   WHEN list_contains(json_keys(body), 'data') AND json_type(body, '$.data') <> 'ARRAY'
                   THEN 'data_not_list' END AS reason
    FROM (SELECT *, {_PAGE_OBJECT} AS is_object FROM api_pages WHERE status = 200)
)
SELECT page_id, run_id, reason FROM shaped WHERE reason IS NOT NULL
"""

POSTINGS_BY_COUNTRY = f"""WITH RECURSIVE {PAGE_WALK}
SELECT country, count(*) AS deliveries, count(DISTINCT id) AS postings,
       count(DISTINCT CASE WHEN remote THEN id END) AS remote_postings
FROM (SELECT country,
             CASE WHEN json_type(payload) = 'OBJECT' THEN {_text("json_extract(payload, '$.id')")} END AS id,
             CASE WHEN json_type(payload) = 'OBJECT' THEN {_flag("json_extract(payload, '$.has_remote')")} END
                 AS remote
      FROM fetched)
GROUP BY country
"""

INGEST_API_TO_TOPIC = f"""WITH RECURSIVE {PAGE_WALK}
SELECT run_id, country, page_no, position, CAST(payload AS VARCHAR) AS payload FROM fetched
"""

KEYED_PUBLISH = f"""WITH RECURSIVE {PAGE_WALK}
SELECT run_id, country, page_no, position,
       CASE WHEN json_type(payload) = 'OBJECT'
             AND json_type(payload, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN {_text("json_extract(payload, '$.id')")} END AS message_key,
       CAST(payload AS VARCHAR) AS payload
FROM fetched
"""

PAGE_UNNEST = f"""
SELECT p.page_id, p.run_id, p.country, p.page_no, CAST(e.i - 1 AS INTEGER) AS position, CAST(e.v AS VARCHAR) AS record
FROM (SELECT * FROM api_pages WHERE status = 200 AND {_PAGE_OBJECT}
        AND json_type(body, '$.data') = 'ARRAY') p,
     LATERAL (SELECT unnest(range(1, len(json_extract(p.body, '$.data[*]')) + 1)) AS i,
                     unnest(json_extract(p.body, '$.data[*]')) AS v) e
"""

# Older dump files: units are array elements or whole objects (.json) and
# non-blank lines (.jsonl); a carriage return before a line end is ignored.
_IS_OBJECT = "CASE WHEN json_valid({x}) THEN json_type({x}) = 'OBJECT' ELSE false END"
LEGACY_UNITS = f"""
files AS (
    SELECT file_id, path, saved_at, regexp_replace(content, '\\r(\\n|$)', '\\1', 'g') AS text,
           lower(path) LIKE '%.jsonl' AS lines_layout
    FROM legacy_dumps
),
whole AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_type(text) END AS t FROM files WHERE NOT lines_layout
),
lined AS (
    SELECT file_id, path, saved_at,
           list_filter(string_split(text, chr(10)), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g') <> '') AS lines
    FROM files WHERE lines_layout
),
units AS (
    SELECT file_id, path, saved_at, CAST(e.i - 1 AS INTEGER) AS position, CAST(e.v AS VARCHAR) AS unit, true AS ok
    FROM whole, LATERAL (SELECT unnest(range(1, len(json_extract(text, '$[*]')) + 1)) AS i,
                                unnest(json_extract(text, '$[*]')) AS v) e
    WHERE t = 'ARRAY'
    UNION ALL
    SELECT file_id, path, saved_at, 0, text, true FROM whole WHERE t = 'OBJECT'
    UNION ALL
    SELECT file_id, path, saved_at, NULL, NULL, false FROM whole WHERE t IS NULL OR t NOT IN ('ARRAY', 'OBJECT')
    UNION ALL
    SELECT file_id, path, saved_at, CAST(e.i - 1 AS INTEGER), e.v, {_IS_OBJECT.format(x="e.v")}
    FROM lined, LATERAL (SELECT unnest(range(1, len(lines) + 1)) AS i, unnest(lines) AS v) e
),
records AS (
    SELECT file_id, position, saved_at,
           {_text("json_extract(unit, '$.id')")} AS id,
           {_text("json_extract(unit, '$.title')")} AS title,
           {_text("json_extract(unit, '$.created')")} AS created,
           {_text("json_extract(unit, '$.description')")} AS description,
           CASE WHEN json_type(unit, '$.company') = 'OBJECT'
                THEN {_text("json_extract(unit, '$.company.display_name')")} END AS company_name,
           CASE WHEN json_type(unit, '$.location') = 'OBJECT'
                THEN {_text("json_extract(unit, '$.location.display_name')")} END AS location_name,
           CASE WHEN json_type(unit, '$.location') = 'OBJECT' AND json_type(unit, '$.location.area') = 'ARRAY'
                THEN list_transform(json_extract(unit, '$.location.area[*]'),
                                    lambda a: {_text("a")}) END AS area,
           {_text("json_extract(unit, '$.contract_type')")} AS contract_type,
           CAST(trunc({_number("json_extract(unit, '$.salary_min')")}) AS BIGINT) AS salary_min
    FROM units WHERE ok AND json_type(unit) = 'OBJECT'
)"""

LEGACY_JSON_SCAN = f"""WITH {LEGACY_UNITS}
SELECT file_id, position, id, title, created, description, company_name, location_name, area, contract_type,
       salary_min
FROM records
"""

LEGACY_CORRUPT_RECORDS = f"""WITH {LEGACY_UNITS}
SELECT file_id, path, position FROM units WHERE NOT ok
"""

DEDUP_AUDIT = f"""WITH {LEGACY_UNITS}
SELECT count(*) AS before, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS after,
       count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS removed
FROM records
"""

LEGACY_FILE_DEDUP = f"""WITH {LEGACY_UNITS}
SELECT id, title AS job_title, location_name, created AS created_date, description AS job_description
FROM records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at, file_id, position) = 1
"""

# Skill-topic messages parsed with no validity filter; non-objects give all-null rows.
SKILL_EVENTS_PARSED = f"""
msg AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp",
           CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
    FROM skill_event_log
),
kv AS (
    SELECT *, CASE WHEN CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END
                   THEN list_zip(json_keys(raw), json_extract(raw, '$.*')) END AS kvs
    FROM msg
),
events AS (
    SELECT "timestamp", "partition", "offset",
           {_text(_LAST.format(key="job_id"))} AS job_id,
           {_text(_LAST.format(key="title"))} AS title,
           CASE WHEN json_type({_LAST.format(key="skills")}) = 'ARRAY'
                THEN list_transform(json_extract({_LAST.format(key="skills")}, '$[*]'), lambda e: {_text("e")})
           END AS skills
    FROM kv
)"""

PARSE_SKILL_EVENTS = f"""WITH {SKILL_EVENTS_PARSED}
SELECT job_id, title, skills FROM events
"""

SKILL_EVENT_LATEST = f"""WITH {SKILL_EVENTS_PARSED}
SELECT job_id, title, skills FROM events WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

# The serving table after one merge of the latest accepted postings; ``{now}``
# is the merge's clock, a TIMESTAMP literal filled in by the caller.
GOLD_UPSERT_MERGE_AT = _with(f"""
, updates AS (
    SELECT * FROM silver WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id, title AS job_title, location AS location_name, {iso8601_to_utc('published')} AS published,
       description AS job_description, application_url, company_name, salary_min, salary_max, salary_currency,
       TIMESTAMP '{{now}}' AS updated_at
FROM updates
UNION ALL
SELECT id, job_title, location_name, published AT TIME ZONE 'UTC', job_description, application_url, company_name,
       CAST(salary_min AS DOUBLE), CAST(salary_max AS DOUBLE), salary_currency, updated_at AT TIME ZONE 'UTC'
FROM serving_jobs WHERE id NOT IN (SELECT id FROM updates)
""")

# The serving table after applying the log in batches of 1,000 messages in
# arrival order, batch b stamped ``{t0}`` + b seconds.
GOLD_INCREMENTAL_FOLD_AT = _with(f"""
, numbered AS (
    SELECT *, (row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1) // 1000 AS batch_id FROM parsed
),
updates AS (
    SELECT * FROM numbered WHERE id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id, title AS job_title, location AS location_name, {iso8601_to_utc('published')} AS published,
       description AS job_description, application_url, company_name, salary_min, salary_max, salary_currency,
       TIMESTAMP '{{t0}}' + to_seconds(batch_id) AS updated_at
FROM updates
UNION ALL
SELECT id, job_title, location_name, published AT TIME ZONE 'UTC', job_description, application_url, company_name,
       CAST(salary_min AS DOUBLE), CAST(salary_max AS DOUBLE), salary_currency, updated_at AT TIME ZONE 'UTC'
FROM serving_jobs WHERE id NOT IN (SELECT id FROM updates)
""")

# Streams drained to the end hold what the batch queries hold.
STREAM_COMPANY_COUNTS = JOBS_BY_COMPANY
STREAM_SKILL_COUNTS = SKILL_EVENT_COUNTS

STREAM_BRONZE_LAYER = _with("""
SELECT coalesce(raw, '') AS value FROM parsed
""")

STREAM_POSTINGS_TO_LAKE = _with("""
SELECT 'bronze' AS layer, count(*) AS "rows" FROM parsed
UNION ALL SELECT 'dead_letter', count(*) FROM parsed WHERE id IS NULL
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(DISTINCT id) FROM silver WHERE title IS NOT NULL
""")

SKILL_SERVING_TABLE = _with(f"""
SELECT id, title, location, published, application_url, has_remote, salary_min, salary_max, salary_currency,
       company_name, {", ".join(f"{skill_match('description', w)} AS requires_{n}" for n, w in SKILL_WORDS)}
FROM silver
""")

# The last valid delivery per id with its Silver columns (company as a struct) and arrival.
DEDUP_BY_KEY = _with("""
SELECT id, title, location, published, description, application_url, has_remote, salary_min, salary_max,
       salary_currency, CASE WHEN has_company THEN {'name': company_name} END AS company,
       topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM latest
""")

# Query name -> reference SQL.
BY_QUERY = {
    "jobs_by_company": JOBS_BY_COMPANY,
    "top_companies": TOP_COMPANIES,
    "company_distinct_postings": COMPANY_DISTINCT_POSTINGS,
    "top_companies_distinct": TOP_COMPANIES_DISTINCT,
    "approx_top_companies": APPROX_TOP_COMPANIES,
    "dead_letter_causes": DEAD_LETTER_CAUSES,
    "quality_checks": QUALITY_CHECKS,
    "layer_counts": LAYER_COUNTS,
    "published_to_timestamp": PUBLISHED_TO_TIMESTAMP,
    "posting_delivery_stats": POSTING_DELIVERY_STATS,
    "remote_vs_onsite": REMOTE_VS_ONSITE,
    "salary_ranges_by_currency": SALARY_RANGES_BY_CURRENCY,
    "posting_trend_daily": POSTING_TREND_DAILY,
    "salary_min_above_max": SALARY_MIN_ABOVE_MAX,
    "skill_demand_by_company": SKILL_DEMAND_BY_COMPANY,
    "skill_cooccurrence": SKILL_COOCCURRENCE,
    "salary_by_skill": SALARY_BY_SKILL,
    "skill_trend_weekly": SKILL_TREND_WEEKLY,
    "skill_flag_report": SKILL_FLAG_REPORT,
    "flat_view": FLAT_VIEW,
    "gold_projection": GOLD_PROJECTION,
    "gold_contract_split": GOLD_CONTRACT_SPLIT,
    "parse_postings": PARSE_POSTINGS,
    "recent_gold": RECENT_GOLD,
    "batch_ingestion_metrics": BATCH_INGESTION_METRICS,
    "stream_company_counts": STREAM_COMPANY_COUNTS,
    "stream_skill_counts": STREAM_SKILL_COUNTS,
    "stream_bronze_layer": STREAM_BRONZE_LAYER,
    "stream_postings_to_lake": STREAM_POSTINGS_TO_LAKE,
    "skill_serving_table": SKILL_SERVING_TABLE,
}

# Jobs whose JSON text columns equal the reference in value, not in spelling:
# escapes of characters outside the Basic Multilingual Plane may differ.
BY_QUERY_JSON_VALUED = {
}
