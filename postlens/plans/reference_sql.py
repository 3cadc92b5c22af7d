"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named after the
landed tables. The tests run each statement next to the Spark job and compare the rows.

Each statement is self-contained: it rebuilds the archive (and what else it needs) in CTEs.
"""

# Creation time 'Www Mmm dd HH:mm:ss +hhmm yyyy' parsed to UTC (weekday not checked).
_CREATED = r"""CASE WHEN regexp_full_match(r.created_at,
        '[A-Za-z]{3} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
    THEN timezone('UTC', try_strptime(substr(r.created_at, 5), '%b %d %H:%M:%S %z %Y')) END"""

# Cleaned text: the kept character class, then line feeds to spaces.
_CLEAN = r"""replace(regexp_replace(r.text,
        '[^\p{L}\p{N}\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}#@/:%.,_-]', '', 'g'), chr(10), ' ')"""

_LANG_OK = "(r.lang IS NULL OR r.lang NOT IN ('hi', 'tl', 'in'))"
_HANDLE_OK = """(r."user".screen_name IS NULL OR NOT contains(lower(r."user".screen_name), 'nexora')
      OR lower(r."user".screen_name) = 'nexoranews')"""

def _flat_columns(text: str) -> str:
    return f"""r."user".id AS user_id, r."user".screen_name AS username, r.id,
    {_CREATED} AS created_at_datetime,
    {text} AS text, r.lang, r.reply_count, r.retweet_count, r.favorite_count, r.view_count,
    r."user".location AS location, r.hashtags, r.in_reply_to, r.quote, r.quote_count, r.company,
    timezone('UTC', r.fetched_at) AS fetched_at"""

ARCHIVE_CTE = f"""archive AS (
  SELECT * FROM (
    SELECT {_flat_columns(_CLEAN)}
    FROM raw_posts r
    WHERE {_LANG_OK} AND {_HANDLE_OK}
  ) WHERE created_at_datetime IS NOT NULL
)"""

# One row per (company, id): latest fetch, then the larger counters, nulls lowest, then the
# remaining columns as (present, value) pairs.
_TIE_BREAK = ", ".join(
    f"({c} IS NOT NULL, {c})"
    for c in ("user_id", "username", "created_at_datetime", "text", "lang", "location", "in_reply_to", "quote")
)
POSTS_CTE = ARCHIVE_CTE + f""",
posts AS (
  SELECT unnest(arg_max(a, (fetched_at, coalesce(favorite_count IS NOT NULL, false), favorite_count,
                            retweet_count IS NOT NULL, retweet_count, reply_count IS NOT NULL, reply_count,
                            quote_count IS NOT NULL, quote_count, view_count IS NOT NULL, view_count,
                            {_TIE_BREAK},
                            (hashtags IS NOT NULL,
                             array_to_string(list_transform(hashtags, lambda x: coalesce(x, chr(2))), chr(1))))))
  FROM archive a WHERE id IS NOT NULL GROUP BY company, id
)"""

_RAW_COLUMNS = """r.id, r.crawl_id, r.page_no, timezone('UTC', r.fetched_at) AS fetched_at, r.company,
    r.created_at, r.text, r.lang, r."user", r.reply_count, r.retweet_count, r.favorite_count,
    r.view_count, r.hashtags, r.in_reply_to, r.quote, r.quote_count"""

ARCHIVE_ROWS_SQL = f"WITH {ARCHIVE_CTE} SELECT * FROM archive"

FLAT_POSTS_SQL = f"SELECT {_flat_columns('r.text')} FROM raw_posts r"

ALLOWED_LANGUAGE_ROWS_SQL = f"SELECT {_RAW_COLUMNS} FROM raw_posts r WHERE {_LANG_OK}"

ALLOWED_HANDLE_ROWS_SQL = f"SELECT {_RAW_COLUMNS} FROM raw_posts r WHERE {_HANDLE_OK}"

CLEANED_TEXTS_SQL = f"SELECT r.crawl_id, r.page_no, r.id, r.text, {_CLEAN} AS clean_text FROM raw_posts r"

PARSED_CREATION_TIMES_SQL = f"""SELECT r.crawl_id, r.page_no, r.id, r.created_at,
    {_CREATED} AS created_at_datetime, ({_CREATED}) IS NOT NULL AS valid FROM raw_posts r"""

KEYWORD_MATCHES_SQL = f"""WITH {ARCHIVE_CTE}
SELECT id, company, created_at_datetime, username, text FROM archive
WHERE contains(lower(text), 'huelga') AND created_at_datetime < TIMESTAMP '2024-07-01 00:00:00'"""

CHOSEN_COMPANY_ROWS_SQL = f"WITH {ARCHIVE_CTE} SELECT * FROM archive WHERE company IN ('lumetra', 'tecnova')"

NULL_ID_ROWS_SQL = "SELECT id, 'Null' AS idNull FROM raw_posts WHERE id IS NULL"

POST_SURVIVORS_SQL = f"WITH {POSTS_CTE} SELECT * FROM posts"

NEWEST_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT company, rank, id, created_at_datetime, username, text FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY company
                                    ORDER BY created_at_datetime DESC, id DESC) AS INTEGER) AS rank
  FROM posts WHERE created_at_datetime IS NOT NULL) WHERE rank <= 20"""

EXPORT_MARKERS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT id,
  CASE WHEN lang IS NULL OR lang = '' THEN 'N/A' ELSE lang END AS lang,
  CASE WHEN location IS NULL OR location = '' THEN 'N/A' ELSE location END AS location,
  CASE WHEN hashtags IS NULL OR len(hashtags) = 0 THEN 'N/A'
       ELSE '[' || array_to_string(list_transform(hashtags, lambda x: '''' || x || ''''), ', ') || ']' END
    AS hashtags,
  CASE WHEN in_reply_to IS NULL THEN 'N/A' ELSE CAST(in_reply_to AS VARCHAR) END AS in_reply_to
FROM archive"""

BACKFILL_CURSORS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT t.company, coalesce(strftime(min(a.created_at_datetime), '%Y-%m-%d'), '2024-12-31') AS cursor_day
FROM tracked_companies t LEFT JOIN archive a ON a.company = t.company GROUP BY t.company"""

NEXT_SEARCHES_SQL = f"""WITH {ARCHIVE_CTE},
cur AS (
  SELECT t.company, t.keyword,
         coalesce(strftime(min(a.created_at_datetime), '%Y-%m-%d'), '2024-12-31') AS cursor_day
  FROM tracked_companies t LEFT JOIN archive a ON a.company = t.company
  WHERE t.active GROUP BY t.company, t.keyword)
SELECT company, cursor_day, keyword || ' until:' || cursor_day AS search_query,
       strftime(CAST(cursor_day AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS previous_day FROM cur"""

_PAGES_CTE = """pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no) AS copy FROM page_log)
  WHERE copy = 1),
carried AS (
  SELECT *, last_value(last_kept_id IGNORE NULLS) OVER (PARTITION BY crawl_id ORDER BY page_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried_id FROM pages),
flagged AS (
  SELECT *, CASE WHEN lag(carried_id) OVER w IS NULL OR lag(carried_id) OVER w <> carried_id
                 THEN 1 ELSE 0 END AS changed
  FROM carried WINDOW w AS (PARTITION BY crawl_id ORDER BY page_no)),
runs AS (
  SELECT *, sum(changed) OVER (PARTITION BY crawl_id ORDER BY page_no) AS run_no FROM flagged),
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, run_no ORDER BY page_no) AS run_position FROM runs),
fired AS (
  SELECT *, carried_id IS NOT NULL AND run_position >= 4 AND (run_position - 1) % 3 = 0 AS fires
  FROM positioned)"""

STALL_PAGES_SQL = f"""WITH {_PAGES_CTE}
SELECT crawl_id, page_no, carried_id, CAST(run_position AS INTEGER) AS run_position FROM fired WHERE fires"""

REQUEST_WINDOWS_SQL = """WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no) AS copy FROM page_log)
  WHERE copy = 1)
SELECT account_slot, timezone('UTC', time_bucket(INTERVAL 15 MINUTE, fetched_at)) AS window_start,
       count(*) AS requests, count(DISTINCT crawl_id) AS crawls, count(*) > 120 AS over_budget
FROM pages GROUP BY 1, 2"""

CRAWL_SUMMARIES_SQL = f"""WITH {_PAGES_CTE},
s AS (
  SELECT crawl_id, arg_min(search_query, page_no) AS q, count(*) AS pages,
         min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
         CAST(sum(returned) AS BIGINT) AS returned,
         count(*) FILTER (WHERE last_kept_id IS NULL) AS empty_pages,
         count(*) FILTER (WHERE fires) AS stalls
  FROM fired GROUP BY crawl_id)
SELECT crawl_id,
       CASE WHEN strpos(q, ' until:') > 0 THEN substr(q, 1, strpos(q, ' until:') - 1) ELSE q END AS company,
       CASE WHEN strpos(q, ' until:') > 0 THEN substr(q, strpos(q, ' until:') + 7) END AS cursor_day,
       pages, timezone('UTC', first_fetch) AS first_fetch, timezone('UTC', last_fetch) AS last_fetch,
       returned, empty_pages, stalls
FROM s"""

LANGUAGE_SHARES_SQL = """SELECT company, lang, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY company) AS share,
  coalesce(lang IN ('hi', 'tl', 'in'), false) AS blocked
FROM raw_posts GROUP BY company, lang"""

INGEST_FUNNEL_SQL = f"""WITH staged AS (
  SELECT r.company, r.id, {_LANG_OK} AS l, {_LANG_OK} AND {_HANDLE_OK} AS h,
         {_LANG_OK} AND {_HANDLE_OK} AND ({_CREATED}) IS NOT NULL AS a
  FROM raw_posts r),
counts AS (
  SELECT company, count(*) AS raw_rows, count(*) FILTER (WHERE l) AS after_language,
         count(*) FILTER (WHERE h) AS after_handle, count(*) FILTER (WHERE a) AS archived
  FROM staged GROUP BY company),
posts AS (SELECT DISTINCT company, id FROM staged WHERE a AND id IS NOT NULL),
scored AS (SELECT DISTINCT company, id FROM model_scores WHERE scores IS NOT NULL),
pc AS (
  SELECT p.company, count(*) AS posts, count(s.id) AS scored
  FROM posts p LEFT JOIN scored s ON s.company = p.company AND s.id = p.id GROUP BY p.company)
SELECT c.company, raw_rows, after_language, after_handle, archived,
       coalesce(posts, 0) AS posts, coalesce(scored, 0) AS scored
FROM counts c LEFT JOIN pc ON pc.company = c.company"""

# Label rule over p, u, n; NaN in any score gives Neutral, a null score a null label.
_LABEL = """CASE WHEN p IS NULL OR u IS NULL OR n IS NULL THEN NULL
  WHEN isnan(p) OR isnan(u) OR isnan(n) THEN 'Neutral'
  WHEN p > u AND p > n AND (p - n) + u > 0.75 AND (u > 0.1 OR p < 0.7) THEN 'Neutral'
  WHEN p > u AND p > n AND (p - n) + u > 0.75 THEN 'Positivo'
  WHEN n > p AND n > u AND (p - n) + u < -0.3 THEN 'Negativo'
  ELSE 'Neutral' END"""

LABELLED_CTE = f"""unpacked AS (
  SELECT id, company, model, timezone('UTC', scored_at) AS scored_at, scores IS NOT NULL AS stored,
         scores[1][1].score AS p, scores[1][2].score AS u, scores[1][3].score AS n
  FROM model_scores),
labelled AS (
  SELECT id, company, model, scored_at, stored, p, u, n, (p - n) + u AS polarity, {_LABEL} AS label
  FROM unpacked)"""

LABELLED_SCORES_SQL = f"""WITH {LABELLED_CTE}
SELECT id, company, model, scored_at, p AS positive, u AS neutral, n AS negative, polarity, label
FROM labelled"""

CURRENT_SENTIMENTS_SQL = f"""WITH {LABELLED_CTE}
SELECT company, id, b.model, b.scored_at, b.polarity, b.label, runs FROM (
  SELECT company, id,
         arg_max({{'model': model, 'scored_at': scored_at, 'polarity': polarity, 'label': label}},
                 (scored_at, model)) FILTER (WHERE stored) AS b,
         count(*) AS runs
  FROM labelled GROUP BY company, id) WHERE b IS NOT NULL"""

LABEL_CHANGES_SQL = f"""WITH {LABELLED_CTE},
g AS (
  SELECT company, id, count(*) AS k,
         arg_min({{'model': model, 'label': label, 'polarity': polarity}}, (scored_at, model)) AS o,
         arg_max({{'model': model, 'label': label, 'polarity': polarity}}, (scored_at, model)) AS w
  FROM labelled WHERE stored GROUP BY company, id)
SELECT company, id, o.model AS old_model, w.model AS new_model, o.label AS old_label,
       w.label AS new_label, o.polarity AS old_polarity, w.polarity AS new_polarity
FROM g WHERE k >= 2 AND o.label IS DISTINCT FROM w.label"""

SCORED_ARCHIVE_ROWS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT * FROM archive a WHERE a.id IN (SELECT id FROM model_scores WHERE scores IS NOT NULL)"""

_SENTIMENTS_CTE = f"""{LABELLED_CTE},
sentiments AS (SELECT id, company, label AS Sentimiento, polarity AS Polaridad FROM labelled
               WHERE label IS NOT NULL)"""

ATTACHED_SENTIMENTS_SQL = f"""WITH {ARCHIVE_CTE}, {_SENTIMENTS_CTE}
SELECT a.id, a.user_id, a.username, a.created_at_datetime, a.text, a.lang, a.reply_count,
       a.retweet_count, a.favorite_count, a.view_count, a.location, a.hashtags, a.in_reply_to,
       a.quote, a.quote_count, a.company, a.fetched_at, s.Sentimiento, s.Polaridad
FROM archive a LEFT JOIN sentiments s ON s.id = a.id"""

RIGHT_MERGED_SENTIMENTS_SQL = f"""WITH {ARCHIVE_CTE}, {_SENTIMENTS_CTE}
SELECT p.user_id, p.username, s.id, p.created_at_datetime, p.text, p.lang, p.reply_count,
       p.retweet_count, p.favorite_count, p.view_count, p.location, p.hashtags, p.in_reply_to,
       p.quote, p.quote_count, p.company, p.fetched_at, s.Sentimiento, s.Polaridad
FROM (SELECT * FROM archive WHERE company = 'lumetra') p
RIGHT JOIN (SELECT * FROM sentiments WHERE company = 'lumetra') s ON p.id = s.id"""

LOCATED_ARCHIVE_ROWS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT a.*, l.location_name FROM archive a LEFT JOIN post_locations l ON l.id = a.id"""

TOPIC_ARCHIVE_ROWS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT a.*, t.topic FROM archive a LEFT JOIN post_topics t ON t.id = a.id"""

# Name normalisation: white-space runs to one space, trimmed, lower case, NFC, empty as null.
_WS = r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _normalized(col: str) -> str:
    return f"nullif(nfc_normalize(lower(trim(regexp_replace({col}, '{_WS}+', ' ', 'g')))), '')"


LOCATION_DIMENSION_SQL = f"""SELECT location_name, count(DISTINCT id) AS posts, count(DISTINCT raw) AS variants
FROM (SELECT id, location_name AS raw, {_normalized('location_name')} AS location_name FROM post_locations)
WHERE location_name IS NOT NULL GROUP BY location_name"""

TOPIC_DIMENSION_SQL = f"""SELECT topic, count(DISTINCT id) AS posts, count(DISTINCT raw) AS variants
FROM (SELECT id, topic AS raw, {_normalized('topic')} AS topic FROM post_topics)
WHERE topic IS NOT NULL GROUP BY topic"""

USER_DIMENSION_SQL = f"""WITH {ARCHIVE_CTE}
SELECT user_id, c.username, c.location, handles, posts, first_post, last_post FROM (
  SELECT user_id,
         arg_max({{'username': username, 'location': location}},
                 (created_at_datetime, fetched_at, username)) AS c,
         count(DISTINCT username) AS handles, count(DISTINCT id) AS posts,
         min(created_at_datetime) AS first_post, max(created_at_datetime) AS last_post
  FROM archive WHERE user_id IS NOT NULL GROUP BY user_id)"""

DAILY_ACTIVITY_SQL = f"""WITH {POSTS_CTE}
SELECT company, CAST(created_at_datetime AS DATE) AS day, count(*) AS posts,
       count(DISTINCT user_id) AS authors, CAST(sum(favorite_count) AS BIGINT) AS favorites,
       CAST(sum(retweet_count) AS BIGINT) AS retweets, CAST(sum(reply_count) AS BIGINT) AS replies,
       CAST(sum(quote_count) AS BIGINT) AS quotes, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS views
FROM posts WHERE created_at_datetime IS NOT NULL GROUP BY 1, 2"""

TOP_TAGS_SQL = f"""WITH {POSTS_CTE},
tags AS (SELECT company, unnest(list_distinct(list_transform(hashtags, lambda x: lower(x)))) AS tag FROM posts),
counted AS (SELECT company, tag, count(*) AS posts FROM tags WHERE tag IS NOT NULL AND tag <> ''
            GROUP BY 1, 2)
SELECT company, rank, tag, posts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY posts DESC, tag ASC) AS INTEGER) AS rank
  FROM counted) WHERE rank <= 10"""

TOP_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT company, rank, id, user_id, created_at_datetime, engagement, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY engagement DESC, id DESC) AS INTEGER) AS rank
  FROM (SELECT *, favorite_count + retweet_count + reply_count + quote_count AS engagement FROM posts))
WHERE rank <= 10"""

LATENESS_BUCKETS_SQL = f"""WITH {ARCHIVE_CTE},
p AS (
  SELECT company, id, epoch_us(min(fetched_at)) - epoch_us(min(created_at_datetime)) AS late_us
  FROM archive WHERE id IS NOT NULL GROUP BY company, id),
b AS (
  SELECT company, CASE WHEN late_us >= 30 * 86400000000 THEN '>=30d'
                       WHEN late_us >= 7 * 86400000000 THEN '7-30d'
                       WHEN late_us >= 86400000000 THEN '1-7d' ELSE '<1d' END AS bucket
  FROM p)
SELECT company, bucket, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM b GROUP BY 1, 2"""

COVERAGE_GAPS_SQL = f"""WITH {ARCHIVE_CTE},
d AS (SELECT DISTINCT company, CAST(created_at_datetime AS DATE) AS day FROM archive),
n AS (SELECT company, day, lead(day) OVER (PARTITION BY company ORDER BY day) AS next_day FROM d)
SELECT company, CAST(day + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(next_day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(next_day - day - 1 AS INTEGER) AS days
FROM n WHERE next_day - day > 1"""

REPEATED_FETCHES_SQL = """WITH rows AS (SELECT * FROM raw_posts WHERE id IS NOT NULL),
d AS (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM rows) GROUP BY id),
g AS (
  SELECT id, count(*) AS fetches, count(DISTINCT company) AS companies,
         timezone('UTC', min(fetched_at)) AS first_fetch, timezone('UTC', max(fetched_at)) AS last_fetch,
         arg_max(favorite_count, (fetched_at, favorite_count))
           - arg_min(favorite_count, (fetched_at, favorite_count)) AS favorite_growth
  FROM rows GROUP BY id HAVING count(*) >= 2)
SELECT g.id, fetches, companies, first_fetch, last_fetch, fetches - distinct_rows AS exact_repeats,
       CAST(favorite_growth AS BIGINT) AS favorite_growth
FROM g JOIN d ON d.id = g.id"""

RULE_VIOLATIONS_SQL = f"""WITH c AS (SELECT r.*, {_CREATED} AS created FROM raw_posts r)
SELECT crawl_id, page_no, id, 'null_id' AS rule FROM c WHERE id IS NULL
UNION ALL SELECT crawl_id, page_no, id, 'bad_created_at' FROM c WHERE created IS NULL
UNION ALL SELECT crawl_id, page_no, id, 'null_user' FROM c WHERE "user" IS NULL OR "user".id IS NULL
UNION ALL SELECT crawl_id, page_no, id, 'negative_counter' FROM c
  WHERE coalesce(reply_count < 0, false) OR coalesce(retweet_count < 0, false)
     OR coalesce(favorite_count < 0, false) OR coalesce(view_count < 0, false)
     OR coalesce(quote_count < 0, false)
UNION ALL SELECT crawl_id, page_no, id, 'created_after_fetch' FROM c
  WHERE coalesce(created > timezone('UTC', fetched_at), false)
UNION ALL SELECT crawl_id, page_no, id, 'blank_text' FROM c
  WHERE text IS NULL OR regexp_full_match(text, '{_WS}*')"""

REPLY_COVERAGE_SQL = f"""WITH {POSTS_CTE},
c AS (SELECT in_reply_to AS id, count(DISTINCT id) AS collected FROM posts
      WHERE in_reply_to IS NOT NULL GROUP BY 1)
SELECT p.company, p.id, p.reply_count AS reported, coalesce(c.collected, 0) AS collected,
       CASE WHEN p.reply_count <> 0 THEN coalesce(c.collected, 0) / p.reply_count END AS coverage
FROM posts p LEFT JOIN c ON c.id = p.id WHERE p.reply_count > 0 OR coalesce(c.collected, 0) > 0"""

REPLY_PARENTS_SQL = f"""WITH {POSTS_CTE},
other AS (SELECT id, arg_min({{'user_id': user_id, 'created': created_at_datetime}}, company) AS o
          FROM posts GROUP BY id)
SELECT r.company, r.id AS reply_id, r.user_id AS reply_user_id, r.in_reply_to AS parent_id,
       o.o IS NOT NULL AS parent_collected,
       coalesce(CASE WHEN s.id IS NOT NULL THEN s.user_id END, o.o.user_id) AS parent_user_id,
       CASE WHEN s.id IS NOT NULL THEN s.created_at_datetime ELSE o.o.created END AS parent_created_at,
       CASE WHEN o.o IS NOT NULL THEN r.user_id =
            (CASE WHEN s.id IS NOT NULL THEN s.user_id ELSE o.o.user_id END) END AS self_reply
FROM posts r
LEFT JOIN posts s ON s.company = r.company AND s.id = r.in_reply_to
LEFT JOIN other o ON o.id = r.in_reply_to
WHERE r.in_reply_to IS NOT NULL"""

FIRST_WEEK_AUTHORS_SQL = f"""WITH {POSTS_CTE},
f AS (SELECT company, user_id, min(created_at_datetime) AS first_post FROM posts
      WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT company, CAST(date_trunc('week', first_post) AS DATE) AS week_start, count(*) AS new_authors
FROM f WHERE first_post IS NOT NULL GROUP BY 1, 2"""

HANDLE_HISTORY_SQL = f"""WITH {ARCHIVE_CTE},
h AS (
  SELECT user_id, username, min(created_at_datetime) AS first_seen, max(created_at_datetime) AS last_seen,
         count(DISTINCT id) AS posts
  FROM archive WHERE user_id IS NOT NULL AND username IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM h)
SELECT user_id, username, first_seen, last_seen, posts,
       lead(username) OVER (PARTITION BY user_id ORDER BY first_seen ASC NULLS LAST, username ASC) AS next_username
FROM k WHERE n >= 2"""

# Warehouse post table for every company, as the load builds it.
TUITS_CTE = POSTS_CTE + f""",
{LABELLED_CTE},
current AS (
  SELECT company, id, b.label AS Sentimiento, b.polarity AS Polaridad FROM (
    SELECT company, id, arg_max({{'polarity': polarity, 'label': label}}, (scored_at, model))
             FILTER (WHERE stored) AS b
    FROM labelled GROUP BY company, id) WHERE b IS NOT NULL),
loc AS (SELECT id, min({_normalized('location_name')}) AS location_name FROM post_locations GROUP BY id),
top AS (SELECT id, min({_normalized('topic')}) AS topic FROM post_topics GROUP BY id),
tuits AS (
  SELECT p.user_id, p.username, s.id, p.created_at_datetime, p.text, p.lang, p.reply_count,
         p.retweet_count, p.favorite_count, p.view_count, p.location, p.hashtags, p.in_reply_to,
         p.quote, p.quote_count, s.company, p.fetched_at, l.location_name, t.topic,
         s.Sentimiento, s.Polaridad
  FROM current s
  LEFT JOIN posts p ON p.company = s.company AND p.id = s.id
  LEFT JOIN loc l ON l.id = s.id
  LEFT JOIN top t ON t.id = s.id)"""

_MEAN_POLARITY = "avg(CASE WHEN NOT isnan(Polaridad) THEN Polaridad END)"

SENTIMENT_SHARES_SQL = f"""WITH {TUITS_CTE}
SELECT company, Sentimiento, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share, {_MEAN_POLARITY} AS mean_polarity
FROM tuits GROUP BY company, Sentimiento"""

TOPIC_SHARES_SQL = f"""WITH {TUITS_CTE}
SELECT company, topic, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share, {_MEAN_POLARITY} AS mean_polarity
FROM tuits GROUP BY company, topic"""

LOCATION_SENTIMENTS_SQL = f"""WITH {TUITS_CTE}
SELECT location_name, count(*) AS posts, count(DISTINCT user_id) AS authors,
       count(*) FILTER (WHERE Sentimiento = 'Positivo') AS positivo,
       count(*) FILTER (WHERE Sentimiento = 'Neutral') AS neutral,
       count(*) FILTER (WHERE Sentimiento = 'Negativo') AS negativo
FROM tuits GROUP BY location_name"""

COMPANY_ROLLUP_SQL = f"""WITH {TUITS_CTE}
SELECT CASE WHEN grouping(company) = 0 THEN company END AS company, grouping(company) = 1 AS all_companies,
       count(*) AS posts, count(DISTINCT user_id) AS authors,
       count(*) FILTER (WHERE Sentimiento = 'Positivo') AS positivo,
       count(*) FILTER (WHERE Sentimiento = 'Neutral') AS neutral,
       count(*) FILTER (WHERE Sentimiento = 'Negativo') AS negativo,
       {_MEAN_POLARITY} AS mean_polarity
FROM tuits GROUP BY ROLLUP (company)"""

DAILY_SENTIMENT_TREND_SQL = f"""WITH {TUITS_CTE},
d AS (
  SELECT company, CAST(created_at_datetime AS DATE) AS day, count(*) AS posts,
         count(*) FILTER (WHERE Sentimiento = 'Positivo') AS positivo,
         count(*) FILTER (WHERE Sentimiento = 'Neutral') AS neutral,
         count(*) FILTER (WHERE Sentimiento = 'Negativo') AS negativo,
         sum(CASE WHEN NOT isnan(Polaridad) THEN Polaridad END) AS s,
         count(CASE WHEN NOT isnan(Polaridad) THEN Polaridad END) AS k
  FROM tuits WHERE created_at_datetime IS NOT NULL GROUP BY 1, 2)
SELECT company, day, posts, positivo, neutral, negativo,
       s / nullif(k, 0) AS mean_polarity,
       sum(s) OVER w / nullif(sum(k) OVER w, 0) AS mean_polarity_7d
FROM d WINDOW w AS (PARTITION BY company ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

TUITS_SQL = f"WITH {TUITS_CTE} SELECT * FROM tuits"

# Checksum stand-in scorer: first three MD5 bytes of the text, each plus one and cubed, over
# their sum; null text is rejected.
_CHECKSUM_CTE = ARCHIVE_CTE + """,
bytes AS (
  SELECT a.*, CAST('0x' || substr(md5(text), 1, 2) AS BIGINT) + 1 AS b1,
         CAST('0x' || substr(md5(text), 3, 2) AS BIGINT) + 1 AS b2,
         CAST('0x' || substr(md5(text), 5, 2) AS BIGINT) + 1 AS b3
  FROM archive a WHERE id IS NOT NULL),
scored AS (
  SELECT *, CAST(b1 * b1 * b1 AS DOUBLE) / (b1 * b1 * b1 + b2 * b2 * b2 + b3 * b3 * b3) AS p,
         CAST(b2 * b2 * b2 AS DOUBLE) / (b1 * b1 * b1 + b2 * b2 * b2 + b3 * b3 * b3) AS u,
         CAST(b3 * b3 * b3 AS DOUBLE) / (b1 * b1 * b1 + b2 * b2 * b2 + b3 * b3 * b3) AS n
  FROM bytes)"""

CHECKSUM_SCORES_SQL = f"""WITH {_CHECKSUM_CTE}
SELECT id, p AS positive, u AS neutral, n AS negative,
       CASE WHEN text IS NULL THEN 'ValueError: text input is null' END AS error
FROM scored"""

CHECKSUM_REJECTS_SQL = f"""WITH {_CHECKSUM_CTE}
SELECT id, 'ValueError: text input is null' AS error FROM scored WHERE text IS NULL"""

CHECKSUM_LABELLED_ROWS_SQL = f"""WITH {_CHECKSUM_CTE}
SELECT user_id, username, id, created_at_datetime, text, lang, reply_count, retweet_count,
       favorite_count, view_count, location, hashtags, in_reply_to, quote, quote_count, company,
       fetched_at, {_LABEL} AS Sentimiento, (p - n) + u AS Polaridad
FROM scored WHERE text IS NOT NULL"""

DAILY_STREAM_COUNTS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT company, CAST(created_at_datetime AS DATE) AS day, count(*) AS rows, count(DISTINCT id) AS posts
FROM archive GROUP BY 1, 2"""

ARCHIVED_CURSORS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT company, strftime(min(created_at_datetime), '%Y-%m-%d') AS cursor_day FROM archive GROUP BY company"""

HASHTAG_SENTIMENT_SQL = f"""WITH {TUITS_CTE},
tags AS (SELECT company, id, unnest(list_distinct(list_transform(hashtags, lambda x: lower(x)))) AS tag
         FROM posts)
SELECT g.company, g.tag, count(*) AS posts,
       count(*) FILTER (WHERE t.Sentimiento = 'Positivo') AS positivo,
       count(*) FILTER (WHERE t.Sentimiento = 'Neutral') AS neutral,
       count(*) FILTER (WHERE t.Sentimiento = 'Negativo') AS negativo,
       avg(CASE WHEN NOT isnan(t.Polaridad) THEN t.Polaridad END) AS mean_polarity
FROM tags g JOIN tuits t ON t.company = g.company AND t.id = g.id
WHERE g.tag IS NOT NULL AND g.tag <> '' GROUP BY g.company, g.tag"""

ENGAGEMENT_BY_HOUR_SQL = f"""WITH {POSTS_CTE}
SELECT company, CAST(hour(created_at_datetime) AS INTEGER) AS hour, count(*) AS posts,
       CAST(sum(favorite_count + retweet_count + reply_count + quote_count) AS BIGINT) AS engagement,
       avg(favorite_count + retweet_count + reply_count + quote_count) AS mean_engagement
FROM posts WHERE created_at_datetime IS NOT NULL GROUP BY 1, 2"""

TOPIC_SENTIMENT_MATRIX_SQL = f"""WITH {TUITS_CTE}
SELECT company, topic, count(*) FILTER (WHERE Sentimiento = 'Positivo') AS positivo,
       count(*) FILTER (WHERE Sentimiento = 'Neutral') AS neutral,
       count(*) FILTER (WHERE Sentimiento = 'Negativo') AS negativo
FROM tuits GROUP BY company, topic"""

EXPORTED_ARCHIVE_SQL = f"""WITH {ARCHIVE_CTE}
SELECT user_id, username, id, created_at_datetime, text,
  CASE WHEN lang IS NULL OR lang = '' THEN 'N/A' ELSE lang END AS lang,
  reply_count, retweet_count, favorite_count, view_count,
  CASE WHEN location IS NULL OR location = '' THEN 'N/A' ELSE location END AS location,
  CASE WHEN hashtags IS NULL OR len(hashtags) = 0 THEN 'N/A'
       ELSE '[' || array_to_string(list_transform(hashtags, lambda x: '''' || x || ''''), ', ') || ']' END
    AS hashtags,
  CASE WHEN in_reply_to IS NULL THEN 'N/A' ELSE CAST(in_reply_to AS VARCHAR) END AS in_reply_to,
  quote, quote_count, company
FROM archive"""

PREVIEW_ROWS_SQL = f"""WITH {_CHECKSUM_CTE.replace("FROM archive a WHERE id IS NOT NULL", "FROM archive a")},
chosen AS (SELECT * FROM scored WHERE company = 'lumetra' ORDER BY id ASC NULLS LAST LIMIT 100)
SELECT user_id, username, id, created_at_datetime, text, lang, reply_count, retweet_count,
       favorite_count, view_count, location, hashtags, in_reply_to, quote, quote_count, company,
       fetched_at,
       CASE WHEN id IS NOT NULL AND text IS NOT NULL THEN {_LABEL} END AS Sentimiento,
       CASE WHEN id IS NOT NULL AND text IS NOT NULL THEN (p - n) + u END AS Polaridad
FROM chosen"""

_KEYED_TUITS = """SELECT *,
       CASE WHEN user_id IS NOT NULL THEN md5(CAST(user_id AS VARCHAR)) END AS user_key,
       CASE WHEN location_name IS NOT NULL THEN md5(location_name) END AS location_key,
       CASE WHEN topic IS NOT NULL THEN md5(topic) END AS topic_key,
       CASE WHEN Sentimiento IS NOT NULL THEN md5(Sentimiento) END AS sentiment_key
FROM tuits"""

WAREHOUSE_POSTS_SQL = f"WITH {TUITS_CTE} SELECT * FROM ({_KEYED_TUITS}) WHERE company = 'lumetra'"

_USERS_CTE = """users AS (
  SELECT user_id, c.username, c.location FROM (
    SELECT user_id, arg_max({'username': username, 'location': location},
                            (created_at_datetime, fetched_at, username)) AS c
    FROM archive WHERE user_id IS NOT NULL GROUP BY user_id))"""

POST_AUTHORS_SQL = f"""WITH {TUITS_CTE}, {_USERS_CTE}
SELECT t.company, t.id, t.user_id, u.username, u.location AS user_location
FROM tuits t LEFT JOIN users u ON u.user_id = t.user_id"""

POST_SENTIMENT_LABELS_SQL = f"""WITH {TUITS_CTE}
SELECT company, id, CASE WHEN Sentimiento IS NOT NULL THEN md5(Sentimiento) END AS sentiment_key,
       Sentimiento AS label
FROM tuits"""

TOP_AUTHORS_SQL = f"""WITH {POSTS_CTE}, {_USERS_CTE},
a AS (SELECT company, user_id, count(*) AS posts,
             CAST(sum(favorite_count + retweet_count + reply_count + quote_count) AS BIGINT) AS engagement
      FROM posts WHERE user_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY engagement DESC, user_id ASC) AS INTEGER)
                AS rank FROM a)
SELECT r.company, r.rank, r.user_id, u.username, r.posts, r.engagement
FROM r LEFT JOIN users u ON u.user_id = r.user_id WHERE r.rank <= 10"""

_FIRST_FETCH_TIE_BREAK = ", ".join(
    f"{c} IS NULL, {c}"
    for c in (
        "crawl_id", "page_no", "created_at", "text", "lang", '"user".id', '"user".screen_name', '"user".location',
        "company", "favorite_count", "retweet_count", "reply_count", "quote_count", "view_count", "in_reply_to", "quote",
    )
)

FIRST_FETCHES_SQL = f"""SELECT * FROM (
  SELECT unnest(arg_min(r, (fetched_at, {_FIRST_FETCH_TIE_BREAK})))
  FROM (SELECT {_RAW_COLUMNS} FROM raw_posts r) r
  WHERE r.id IS NOT NULL GROUP BY r.id)
UNION ALL
SELECT {_RAW_COLUMNS} FROM raw_posts r WHERE r.id IS NULL"""


def _profile_sql() -> str:
    strings = ["company", "created_at", "text", "lang", "quote"]
    arrays = ["hashtags"]
    columns = [
        "id", "crawl_id", "page_no", "fetched_at", "company", "created_at", "text", "lang", "user",
        "reply_count", "retweet_count", "favorite_count", "view_count", "hashtags", "in_reply_to",
        "quote", "quote_count",
    ]
    nested = {"user.id": '"user".id', "user.screen_name": '"user".screen_name', "user.location": '"user".location'}
    parts = []
    for name in columns + list(nested):
        expr = nested.get(name, f'"{name}"')
        if name in strings or name in ("user.screen_name", "user.location"):
            empty = f"count(*) FILTER (WHERE regexp_full_match({expr}, '{_WS}*'))"
        elif name in arrays:
            empty = f"count(*) FILTER (WHERE len({expr}) = 0)"
        else:
            empty = "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({expr}) AS nulls, "
            f"CAST({empty} AS BIGINT) AS empties, count(DISTINCT {expr}) AS distinct_values FROM raw_posts"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

# Thread roots by walking parent links; a walk longer than the number of ids is on a cycle.
_THREADS_CTE = POSTS_CTE + """,
nodes AS (SELECT id, min(in_reply_to) AS parent FROM posts GROUP BY id),
link AS (SELECT n.id, n.parent, CASE WHEN p.id IS NOT NULL THEN n.parent END AS nxt
         FROM nodes n LEFT JOIN nodes p ON p.id = n.parent),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM link
  UNION ALL
  SELECT w.id, l.nxt, w.depth + 1 FROM walk w JOIN link l ON l.id = w.cur
  WHERE l.nxt IS NOT NULL AND w.depth <= (SELECT count(*) FROM link)),
ends AS (SELECT id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY id),
threads AS (
  SELECT e.id, CASE WHEN l.nxt IS NULL THEN e.cur END AS root_id,
         CAST(CASE WHEN l.nxt IS NULL THEN e.depth END AS INTEGER) AS depth,
         CASE WHEN l.nxt IS NULL THEN l.parent IS NOT NULL END AS root_is_reply
  FROM ends e JOIN link l ON l.id = e.cur)"""

THREAD_ROOTS_SQL = f"WITH RECURSIVE {_THREADS_CTE} SELECT * FROM threads"

THREAD_SHAPES_SQL = f"""WITH RECURSIVE {_THREADS_CTE}
SELECT t.root_id, count(DISTINCT t.id) AS posts, CAST(max(t.depth) AS INTEGER) AS max_depth,
       count(DISTINCT p.user_id) AS authors, count(DISTINCT p.company) AS companies
FROM threads t LEFT JOIN posts p ON p.id = t.id
WHERE t.root_id IS NOT NULL GROUP BY t.root_id HAVING count(DISTINCT t.id) >= 2"""

AUTHOR_OVERLAP_SQL = f"""WITH {POSTS_CTE},
c AS (SELECT user_id, company, count(*) AS posts FROM posts WHERE user_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS companies FROM c)
SELECT user_id, company, posts, companies FROM k WHERE companies >= 2"""

REPLY_SENTIMENT_FLOW_SQL = f"""WITH {TUITS_CTE}
SELECT r.company, p.Sentimiento AS parent_label, r.Sentimiento AS reply_label, count(*) AS replies
FROM tuits r JOIN tuits p ON p.company = r.company AND p.id = r.in_reply_to
GROUP BY 1, 2, 3"""

LOCATION_DAILY_TREND_SQL = f"""WITH {TUITS_CTE}
SELECT location_name, CAST(created_at_datetime AS DATE) AS day, count(*) AS posts,
       avg(CASE WHEN NOT isnan(Polaridad) THEN Polaridad END) AS mean_polarity
FROM tuits WHERE created_at_datetime IS NOT NULL GROUP BY 1, 2"""

AUTHOR_SENTIMENT_SQL = f"""WITH {TUITS_CTE}
SELECT company, user_id, count(*) AS posts,
       count(*) FILTER (WHERE Sentimiento = 'Positivo') AS positivo,
       count(*) FILTER (WHERE Sentimiento = 'Neutral') AS neutral,
       count(*) FILTER (WHERE Sentimiento = 'Negativo') AS negativo,
       avg(CASE WHEN NOT isnan(Polaridad) THEN Polaridad END) AS mean_polarity
FROM tuits WHERE user_id IS NOT NULL GROUP BY 1, 2"""

CRAWL_YIELD_SQL = f"""WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no) AS copy FROM page_log)
  WHERE copy = 1),
p AS (SELECT crawl_id, CAST(sum(returned) AS BIGINT) AS returned, count(*) AS pages FROM pages GROUP BY 1),
l AS (SELECT crawl_id, count(*) AS landed FROM raw_posts GROUP BY 1),
k AS (SELECT r.crawl_id, count(*) AS kept FROM raw_posts r WHERE {_LANG_OK} AND {_HANDLE_OK} GROUP BY 1)
SELECT p.crawl_id, pages, returned, coalesce(landed, 0) AS landed, coalesce(kept, 0) AS kept,
       coalesce(kept, 0) / CASE WHEN returned > 0 THEN returned END AS kept_share
FROM p LEFT JOIN l ON l.crawl_id = p.crawl_id LEFT JOIN k ON k.crawl_id = p.crawl_id"""

WEEKLY_VIEWS_SQL = f"""WITH {POSTS_CTE}
SELECT company, CAST(date_trunc('week', created_at_datetime) AS DATE) AS week_start, count(*) AS posts,
       CAST(sum(view_count) AS BIGINT) AS views, avg(view_count) AS mean_views
FROM posts WHERE view_count IS NOT NULL AND created_at_datetime IS NOT NULL GROUP BY 1, 2"""

_QUOTED_ID = """TRY_CAST(nullif(regexp_extract(quote, '^<Tweet id="([0-9]+)">$', 1), '') AS BIGINT)"""

QUOTED_POSTS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT company, quoted_id, count(DISTINCT id) AS quotes, quoted_id IN (SELECT id FROM archive WHERE id IS NOT NULL) AS collected
FROM (SELECT company, id, {_QUOTED_ID} AS quoted_id FROM archive)
WHERE id IS NOT NULL AND quoted_id IS NOT NULL GROUP BY company, quoted_id"""

# Posts of an archive that no run has scored, with the text of their latest fetch.
PENDING_SCORES_SQL = f"""WITH {_CHECKSUM_CTE},
latest AS (
  SELECT company, id, unnest(arg_max({{'p': p, 'u': u, 'n': n, 'text': text}}, (fetched_at, text IS NOT NULL, text)))
  FROM scored GROUP BY company, id)
SELECT company, id, p AS positive, u AS neutral, n AS negative, (p - n) + u AS polarity, {_LABEL} AS label
FROM latest l WHERE text IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM model_scores s WHERE s.company = l.company AND s.id = l.id AND s.scores IS NOT NULL)"""

_WORDS = rf"""list_transform(regexp_extract_all(
    regexp_replace(text, '(?i)https?://{_WS.replace("[", "[^", 1)}*', '', 'g'), '[\p{{L}}\p{{N}}]+'), lambda x: lower(x))"""

NEGATIVE_TERMS_SQL = f"""WITH {TUITS_CTE},
labelled_posts AS (
  SELECT DISTINCT company, id, coalesce(Sentimiento = 'Negativo', false) AS negative
  FROM current SEMI JOIN archive USING (company, id)),
totals AS (
  SELECT company, count(*) FILTER (WHERE negative) AS n, count(*) FILTER (WHERE NOT negative) AS m
  FROM labelled_posts GROUP BY company),
terms AS (
  SELECT company, word, count(*) FILTER (WHERE negative) AS a, count(*) FILTER (WHERE NOT negative) AS b
  FROM (SELECT DISTINCT company, id, unnest({_WORDS}) AS word FROM archive) JOIN labelled_posts USING (company, id)
  GROUP BY company, word)
SELECT company, word, a AS negative_posts, b AS other_posts,
       ((a + 0.5::DOUBLE) / (n - a + 0.5::DOUBLE)) / ((b + 0.5::DOUBLE) / (m - b + 0.5::DOUBLE)) AS odds_ratio
FROM terms JOIN totals USING (company)"""

_ENGAGEMENT = "favorite_count + retweet_count + reply_count + quote_count"

COMPLAINT_RESPONSES_SQL = f"""WITH {TUITS_CTE},
own (company, user_id) AS (VALUES ('lumetra', 88412911), ('corvanta', 88412912), ('brisel', 88412913), ('tecnova', 88412914)),
complaints AS (
  SELECT p.* FROM posts p JOIN current c USING (company, id)
  WHERE c.Sentimiento = 'Negativo' AND NOT EXISTS (SELECT 1 FROM own o WHERE o.company = p.company AND o.user_id = p.user_id)),
found AS (
  SELECT c.company, c.id, count(DISTINCT r.id) AS replies, count(DISTINCT r.id) FILTER (WHERE o.user_id IS NOT NULL) AS answers,
         min(r.created_at_datetime) FILTER (WHERE o.user_id IS NOT NULL) AS first_answer_at
  FROM complaints c LEFT JOIN posts r ON r.in_reply_to = c.id LEFT JOIN own o ON o.company = c.company AND o.user_id = r.user_id
  GROUP BY c.company, c.id)
SELECT company, id, created_at_datetime, {_ENGAGEMENT} AS engagement, replies, answers, first_answer_at,
       date_diff('second', created_at_datetime, first_answer_at) AS response_seconds
FROM complaints JOIN found USING (company, id)"""

# Every day of a company counts, also those without negative posts.
NEGATIVE_SURGES_SQL = f"""WITH {TUITS_CTE},
negative AS (
  SELECT company, id, CAST(created_at_datetime AS DATE) AS day, {_ENGAGEMENT} AS engagement
  FROM posts JOIN current USING (company, id) WHERE current.Sentimiento = 'Negativo'),
days AS (
  SELECT company, min(created_at_datetime)::DATE AS first_day,
         CAST(unnest(generate_series(min(created_at_datetime)::DATE, max(created_at_datetime)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM posts GROUP BY company),
daily AS (
  SELECT company, first_day, day, (SELECT count(*) FROM negative n WHERE n.company = d.company AND n.day = d.day) AS n FROM days d),
usual AS (
  SELECT *, avg(n) OVER w AS m, stddev_pop(n) OVER w AS s
  FROM daily WINDOW w AS (PARTITION BY company ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
surging AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY company ORDER BY day) AS INTEGER) AS run
  FROM usual WHERE n > m + 3 * s + 1e-9 AND day - first_day >= 28),
members AS (SELECT company, run, id, engagement FROM negative JOIN surging USING (company, day)),
tagged AS (
  SELECT company, run, topic, count(*) AS k FROM members
  JOIN (SELECT DISTINCT id, {_normalized('topic')} AS topic FROM post_topics) USING (id) WHERE topic IS NOT NULL GROUP BY company, run, topic)
SELECT company, min(day) AS start_day, max(day) AS end_day, sum(n)::BIGINT AS negative_posts, sum(m) AS expected,
       (SELECT arg_max(id, (engagement, -id)) FROM members x WHERE x.company = s.company AND x.run = s.run) AS top_post,
       (SELECT arg_min(topic, (-k, topic)) FROM tagged x WHERE x.company = s.company AND x.run = s.run) AS top_topic
FROM surging s GROUP BY company, run"""

LEARNED_LOCATIONS_SQL = f"""WITH {ARCHIVE_CTE},
profiles AS (SELECT id, min({_normalized('location')}) AS profile FROM archive WHERE id IS NOT NULL GROUP BY id),
names AS (SELECT DISTINCT id, {_normalized('location_name')} AS name FROM post_locations),
placed AS (SELECT id, profile, name FROM profiles JOIN names USING (id) WHERE name IS NOT NULL),
best AS (
  SELECT profile, arg_min({{'name': name, 'k': k}}, (-k, name)) AS b
  FROM (SELECT profile, name, count(*) AS k FROM placed GROUP BY profile, name) GROUP BY profile),
sizes AS (SELECT profile, count(DISTINCT id) AS k FROM placed GROUP BY profile)
SELECT id, profile, b.name AS location_name, coalesce(b.k, 0) AS support, b.k / sizes.k AS share
FROM profiles LEFT JOIN best USING (profile) LEFT JOIN sizes USING (profile)
WHERE id NOT IN (SELECT id FROM placed)"""

RECOVERED_POSTS_SQL = f"""WITH parsed AS (
  SELECT {_flat_columns(_CLEAN)}, {_LANG_OK} AND {_HANDLE_OK} AS passes FROM raw_posts r WHERE r.id IS NOT NULL),
dated AS (SELECT id, min(created_at_datetime) AS t FROM parsed GROUP BY id HAVING t IS NOT NULL),
bounds AS (
  SELECT p.*, coalesce(own.t, earlier.t) AS created_from, coalesce(own.t, later.t) AS created_to
  FROM (SELECT * FROM parsed WHERE passes AND created_at_datetime IS NULL) p
  LEFT JOIN dated own ON own.id = p.id
  ASOF LEFT JOIN dated earlier ON p.id > earlier.id
  ASOF LEFT JOIN dated later ON p.id < later.id)
SELECT * EXCLUDE (passes) REPLACE (coalesce(created_from, created_to) AS created_at_datetime)
FROM bounds WHERE created_from IS NOT NULL OR created_to IS NOT NULL"""


def _daily(fetched: str) -> str:
    return f"SELECT * FROM ({DAILY_ACTIVITY_SQL.replace('FROM raw_posts r', f'FROM (SELECT * FROM raw_posts WHERE {fetched}) r')})"


REFRESHED_DAYS_SQL = f"""WITH before AS ({_daily("timezone('UTC', fetched_at) < TIMESTAMP '2024-07-01'")}), after AS ({_daily("true")})
SELECT coalesce(a.company, b.company) AS company, coalesce(a.day, b.day) AS day,
       CASE WHEN a.company IS NULL THEN 'removed' WHEN b.company IS NULL THEN 'added' ELSE 'changed' END AS change,
       a.posts, a.authors, a.favorites, a.retweets, a.replies, a.quotes, a.views
FROM before b FULL JOIN after a ON a.company = b.company AND a.day = b.day WHERE a IS DISTINCT FROM b"""
