"""DuckDB statements of what the table-level jobs return.

They are independent checks of the Spark plans: each one is written directly
from the definition of its result, over the input tables registered as views
under their own names. Patterns are the same as the Spark ones.
"""

from __future__ import annotations

NOT_SPACE = r"[^\x09-\x0D\x1C-\x1F\x85\p{Z}]"

# DuckDB's lower() uses the simple case mapping; the full mapping turns U+0130
# into "i" followed by U+0307, which is spelled out before lowering.
CLEAN_TWEET_SQL = (
    "lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tweet, "
    rf"'https?://{NOT_SPACE}+', '', 'g'), "
    r"'[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]+', '', 'g'), "
    rf"'@{NOT_SPACE}+', '', 'g'), "
    rf"'&amp{NOT_SPACE}+', '', 'g'), "
    r"'[^\p{L}\p{N}_]+', ' ', 'g'), chr(304), 'i' || chr(775)))"
)

STRICT_DATE_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)

TOPIC_SQL = (
    "CASE WHEN (contains(text, 'ukraine') OR contains(text, 'kiev') OR contains(text, 'ukranian') "
    "OR contains(text, 'ukrainiankyiv') OR contains(text, 'zelensky')) "
    "AND NOT (contains(text, 'russia') OR contains(text, 'putin')) THEN 1 "
    "WHEN (contains(text, 'russia') OR contains(text, 'putin')) "
    "AND NOT (contains(text, 'ukraine') OR contains(text, 'kiev') OR contains(text, 'ukranian') "
    "OR contains(text, 'ukrainiankyiv') OR contains(text, 'zelensky')) THEN 2 ELSE 0 END"
)

KEPT_SQL = (
    "language = 'en' AND regexp_matches(near, '^[A-Z]') AND NOT starts_with(near, 'False') "
    "AND length(tweet) - length(replace(tweet, ' ', '')) >= 2 "
    "AND regexp_extract(source_file, '^raw_tweets/([^/]*)/', 1) <> '2022-03-03'"
)

SCORED_POSTS_CTE = f"""
kept AS (
  SELECT near AS location, {STRICT_DATE_SQL.format(c='date')} AS date, user_id,
         {CLEAN_TWEET_SQL} AS text
  FROM landing_posts WHERE {KEPT_SQL}
),
scored AS (
  SELECT location, date, user_id, text, {TOPIC_SQL} AS topic,
    (len(list_filter(string_split(text, ' '), lambda x: x IN ('good', 'peace'))) + 1)::DOUBLE
    / (len(list_filter(string_split(text, ' '), lambda x: x IN ('good', 'peace')))
       + len(list_filter(string_split(text, ' '), lambda x: x IN ('bad', 'worthless', 'idiot', 'stupid'))) + 2)
    AS score
  FROM kept
)
"""

DAILY_SENTIMENT_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT location, date, avg(score) AS sentiment, count(*) AS count
FROM scored GROUP BY location, date
"""

DAILY_SENTIMENT_BY_TOPIC_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT location, date, topic, avg(score) AS sentiment, count(*) AS count
FROM scored WHERE topic IN (1, 2) GROUP BY location, date, topic
"""

DAILY_RESULTS_SQL = f"""
WITH {SCORED_POSTS_CTE},
scoped AS (
  SELECT 'overall' AS scope, * FROM scored
  UNION ALL SELECT 'ukraine', * FROM scored WHERE topic = 1
  UNION ALL SELECT 'russia', * FROM scored WHERE topic = 2
)
SELECT scope, location, date, avg(score) AS sentiment, count(*) AS count
FROM scoped GROUP BY scope, location, date
"""

TOPIC_COUNTS_DAILY_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT location, date, count(*) FILTER (WHERE topic = 0) AS n0, count(*) FILTER (WHERE topic = 1) AS n1,
       count(*) FILTER (WHERE topic = 2) AS n2, count(*) AS total
FROM scored GROUP BY location, date
"""

TERM_FREQUENCIES_SQL = f"""
WITH {SCORED_POSTS_CTE},
terms AS (SELECT unnest(string_split(text, ' ')) AS term FROM scored)
SELECT term, count(*) AS n FROM terms
WHERE term <> '' AND term NOT IN (SELECT word FROM stop_words)
GROUP BY term
"""

TOP_TERMS_SQL = f"""
WITH freq AS ({TERM_FREQUENCIES_SQL})
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM freq ORDER BY n DESC, term LIMIT 150
"""

PERIOD_SENTIMENT_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT location, avg(score) AS sentiment, count(*) AS count FROM scored
WHERE date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31' GROUP BY location
"""

BATCH_SENTIMENT_SQL = f"""
WITH rows AS (
  SELECT regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^_]*_(.*)_[^_]*_tweets[.]csv$', 1) AS batch_country,
         regexp_extract(source_file, '^raw_tweets/([^/]*)/', 1) AS batch_day, *
  FROM landing_posts WHERE regexp_extract(source_file, '^raw_tweets/([^/]*)/', 1) <> '2022-03-03'
),
scored AS (
  SELECT batch_country, batch_day,
    CASE WHEN {KEPT_SQL} THEN
      (len(list_filter(string_split({CLEAN_TWEET_SQL}, ' '), lambda x: x IN ('good', 'peace'))) + 1)::DOUBLE
      / (len(list_filter(string_split({CLEAN_TWEET_SQL}, ' '), lambda x: x IN ('good', 'peace')))
         + len(list_filter(string_split({CLEAN_TWEET_SQL}, ' '), lambda x: x IN ('bad', 'worthless', 'idiot', 'stupid'))) + 2)
    END AS score
  FROM rows
)
SELECT batch_country AS location, batch_day AS date, avg(score) AS sentiment, count(score) AS count
FROM scored GROUP BY batch_country, batch_day
"""

LANGUAGE_COUNTS_SQL = "SELECT language, count(*) AS n FROM landing_posts GROUP BY language"

ROW_COUNTS_SQL = """
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE language = 'en') AS rows_english,
       count(*) FILTER (WHERE language = 'en' AND regexp_matches(near, '^[A-Z]') AND NOT starts_with(near, 'False')) AS rows_kept
FROM landing_posts
"""

FILE_FIELDS_SQL = (
    "CAST(try_strptime(regexp_extract(source_file, '^raw_tweets/([^/]*)/', 1), '%Y-%m-%d') AS DATE) AS day, "
    "regexp_extract(source_file, '^raw_tweets/[^/]*/([^/]*)/', 1) AS ffeed, "
    "regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^_]*_(.*)_[^_]*_tweets[.]csv$', 1) AS country"
)

LANDING_AUDIT_SQL = f"""
SELECT source_file, day, ffeed AS feed, country, count(*) AS rows, any_value(is_excluded) AS is_excluded
FROM (SELECT source_file, {FILE_FIELDS_SQL},
             regexp_extract(source_file, '^raw_tweets/([^/]*)/', 1) = '2022-03-03' AS is_excluded
      FROM landing_posts)
GROUP BY source_file, day, ffeed, country
"""

PAIR_FEEDS_SQL = f"""
WITH f AS (SELECT {FILE_FIELDS_SQL} FROM landing_posts)
SELECT country, day, count(*) FILTER (WHERE ffeed = 'ukraine') AS ukraine_rows,
       count(*) FILTER (WHERE ffeed = 'russia') AS russia_rows,
       CASE WHEN count(*) FILTER (WHERE ffeed = 'ukraine') > 0 AND count(*) FILTER (WHERE ffeed = 'russia') > 0 THEN 'both'
            WHEN count(*) FILTER (WHERE ffeed = 'ukraine') > 0 THEN 'ukraine_only' ELSE 'russia_only' END AS status
FROM f GROUP BY country, day
"""

FEED_OVERLAP_SQL = f"""
WITH f AS (SELECT id, {FILE_FIELDS_SQL} FROM landing_posts),
both_ids AS (
  SELECT country, day, id FROM f WHERE id IS NOT NULL
  GROUP BY country, day, id HAVING count(DISTINCT ffeed) FILTER (WHERE ffeed IN ('ukraine', 'russia')) = 2
),
pairs AS (SELECT DISTINCT country, day, ffeed, id FROM f)
SELECT g.country, g.day, g.rows, g.posts,
       coalesce(b.in_both, 0) AS in_both, g.rows - p.n_pairs AS extra_rows
FROM (SELECT country, day, count(*) AS rows, count(DISTINCT id) AS posts FROM f GROUP BY country, day) g
JOIN (SELECT country, day, count(*) AS n_pairs FROM pairs GROUP BY country, day) p USING (country, day)
LEFT JOIN (SELECT country, day, count(*) AS in_both FROM both_ids GROUP BY country, day) b USING (country, day)
"""

MANIFEST_GAPS_SQL = f"""
WITH f AS (SELECT DISTINCT {FILE_FIELDS_SQL} FROM landing_posts),
days AS (SELECT DISTINCT day FROM f),
countries AS (SELECT DISTINCT country FROM country_manifest),
grid AS (
  SELECT c.country, d.day,
    EXISTS (SELECT 1 FROM f WHERE f.country = c.country AND f.day = d.day AND f.ffeed = 'ukraine') AS has_ukraine,
    EXISTS (SELECT 1 FROM f WHERE f.country = c.country AND f.day = d.day AND f.ffeed = 'russia') AS has_russia
  FROM countries c, days d
)
SELECT * FROM grid WHERE NOT (has_ukraine AND has_russia)
"""

RESTRICT_TO_MANIFEST_SQL = """
SELECT * FROM landing_posts
WHERE regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^_]*_(.*)_[^_]*_tweets[.]csv$', 1)
      IN (SELECT country FROM country_manifest)
"""

COUNT_DUPLICATES_SQL = """
SELECT count(*) - count(DISTINCT link) - (CASE WHEN count(*) FILTER (WHERE link IS NULL) > 0 THEN 1 ELSE 0 END) AS duplicates
FROM landing_posts
"""

DOC_DAY_SQL = (
    "CASE WHEN substr(date, 11) = '' OR starts_with(substr(date, 11), 'T') "
    "THEN " + STRICT_DATE_SQL.format(c="substr(date, 1, 10)") + " END"
)

VALIDATE_POINTS_SQL = f"""
SELECT *, coalesce(location IS NOT NULL AND count IS NOT NULL AND ({DOC_DAY_SQL}) IS NOT NULL, false) AS is_valid
FROM sentiment_docs
"""

FILTER_BEFORE_SQL = f"""
SELECT * FROM sentiment_docs
WHERE ({STRICT_DATE_SQL.format(c='substr(date, 1, 10)')}) < TIMESTAMP '2022-04-24 00:01:00'
"""

FILL_SENTIMENT_SQL = "SELECT doc_id, sentiment, coalesce(sentiment, 0.0) AS shown FROM sentiment_docs"

DATE_LABEL_SQL = f"""
SELECT date, day, strftime(day, '%d %b') AS label
FROM (SELECT date, {DOC_DAY_SQL} AS day FROM (SELECT DISTINCT date FROM sentiment_docs))
"""

LATEST_RESULT_DOCUMENTS_SQL = f"""
SELECT scope, location, day, doc_id, sentiment, count, written_at FROM (
  SELECT *, {DOC_DAY_SQL} AS day FROM sentiment_docs
) QUALIFY row_number() OVER (PARTITION BY scope, location, day ORDER BY written_at DESC, doc_id DESC) = 1
"""

SEARCH_GRID_SQL = """
SELECT c.country, c.city_ascii AS city, t.feed, t.keyword, t.position, DATE '2022-04-24' AS day
FROM (SELECT DISTINCT country, city_ascii FROM cities) c, search_terms t
"""

KEYWORD_HARVEST_SQL = """
SELECT t.feed, t.keyword, t.position, c.country, c.city_ascii AS city, p.id, p.link, p.time, p.tweet,
       p.likes_count, p.fetched_at
FROM geo_posts p
JOIN (SELECT DISTINCT country, city_ascii FROM cities) c ON p.near = c.city_ascii
JOIN search_terms t ON contains(lower(p.tweet), t.keyword)
WHERE p.date = '2022-04-24' AND p.language = 'en'
"""

TEXT_FUNCTION_SQL = "SELECT tweet, {expr} AS result FROM (SELECT DISTINCT tweet FROM landing_posts)"

CLEAN_TEXT_SQL = TEXT_FUNCTION_SQL.format(expr=CLEAN_TWEET_SQL)
STRIP_URLS_SQL = TEXT_FUNCTION_SQL.format(expr=rf"regexp_replace(tweet, 'https?://{NOT_SPACE}+', '', 'g')")
STRIP_MENTIONS_SQL = TEXT_FUNCTION_SQL.format(expr=rf"regexp_replace(tweet, '@{NOT_SPACE}+', '', 'g')")
STRIP_AMP_SQL = TEXT_FUNCTION_SQL.format(expr=rf"regexp_replace(tweet, '&amp{NOT_SPACE}+', '', 'g')")
STRIP_EMOJI_SQL = TEXT_FUNCTION_SQL.format(
    expr=r"regexp_replace(tweet, '[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]+', '', 'g')"
)
ASSIGN_TOPIC_SQL = (
    f"SELECT tweet, text, {TOPIC_SQL} AS topic FROM "
    f"(SELECT tweet, {CLEAN_TWEET_SQL} AS text FROM (SELECT DISTINCT tweet FROM landing_posts))"
)

PARSE_POST_DATE_SQL = (
    f"SELECT date, {STRICT_DATE_SQL.format(c='date')} AS day FROM (SELECT DISTINCT date FROM landing_posts)"
)

SELECT_POST_COLUMNS_SQL = "SELECT date, tweet, language, near AS location FROM landing_posts"
FILTER_LANGUAGE_SQL = "SELECT * FROM landing_posts WHERE language = 'en'"
FILTER_LOCATION_SQL = "SELECT * FROM landing_posts WHERE regexp_matches(near, '^[A-Z]') AND NOT starts_with(near, 'False')"
FILTER_MIN_TOKENS_SQL = "SELECT * FROM landing_posts WHERE length(tweet) - length(replace(tweet, ' ', '')) >= 2"
FILTER_VALID_TIME_SQL = (
    "SELECT * FROM landing_posts WHERE regexp_full_match(time, '(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]')"
)
EXCLUDE_DATES_SQL = (
    "SELECT * FROM landing_posts WHERE coalesce("
    + STRICT_DATE_SQL.format(c="date") + " <> DATE '2022-03-03', true)"
)
UNION_FEEDS_SQL = (
    "SELECT * FROM landing_posts WHERE feed = 'ukraine' UNION ALL SELECT * FROM landing_posts WHERE feed = 'russia'"
)
FILTER_DAY_SQL = """
SELECT id, created_at, near, tweet, language, fetched_at FROM geo_posts
WHERE created_at >= TIMESTAMPTZ '2022-04-24 00:00:00+00' AND created_at < TIMESTAMPTZ '2022-04-25 00:00:00+00'
"""
READ_GAZETTEER_SQL = "SELECT country, city_ascii FROM cities"
READ_DOCUMENTS_SQL = "SELECT * FROM sentiment_docs WHERE scope = 'overall'"

VALID_SCOPE_DOCS_SQL = f"""
SELECT *, {DOC_DAY_SQL} AS day FROM sentiment_docs
WHERE scope = 'overall' AND location IS NOT NULL AND count IS NOT NULL AND ({DOC_DAY_SQL}) IS NOT NULL
"""

DASHBOARD_VIEW_SQL = f"""
WITH latest AS (
  SELECT * FROM ({VALID_SCOPE_DOCS_SQL}) WHERE day < TIMESTAMP '2022-04-24 00:01:00'
  QUALIFY row_number() OVER (PARTITION BY location, day ORDER BY written_at DESC, doc_id DESC) = 1
)
SELECT location, day AS date, strftime(day, '%d %b') AS label, coalesce(sentiment, 0.0) AS sentiment, count,
       CAST(row_number() OVER (PARTITION BY location ORDER BY day) AS INTEGER) AS pos
FROM latest
"""

AVAILABLE_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT day FROM ({VALID_SCOPE_DOCS_SQL}) WHERE day < TIMESTAMP '2022-04-24 00:01:00'),
r AS (SELECT day FROM d WHERE day > (SELECT min(day) FROM d))
SELECT day AS date, (SELECT min(day) FROM r) AS first_day, (SELECT max(day) FROM r) AS last_day FROM r
"""

SCORE_SENTIMENT_SQL = f"""
WITH t AS (SELECT tweet, {CLEAN_TWEET_SQL} AS text FROM (SELECT DISTINCT tweet FROM landing_posts)),
c AS (
  SELECT tweet, text,
    CAST(coalesce(len(list_filter(string_split(text, ' '), lambda x: x IN ('good', 'peace'))), 0) AS INTEGER) AS p,
    CAST(coalesce(len(list_filter(string_split(text, ' '), lambda x: x IN ('bad', 'worthless', 'idiot', 'stupid'))), 0) AS INTEGER) AS n
  FROM t
)
SELECT tweet, text, p, n, (p + 1)::DOUBLE / (p + n + 2) AS score FROM c
"""

NORMALIZE_TEXT_SQL = TEXT_FUNCTION_SQL.format(
    expr=r"lower(replace(regexp_replace(tweet, '[^\p{L}\p{N}_]+', ' ', 'g'), chr(304), 'i' || chr(775)))"
)

FILTER_TOPIC_SQL = f"""
SELECT id, location, date, text, topic FROM (
  SELECT id, near AS location, {STRICT_DATE_SQL.format(c='date')} AS date, text, {TOPIC_SQL} AS topic
  FROM (SELECT *, {CLEAN_TWEET_SQL} AS text FROM landing_posts)
) WHERE topic = 1
"""

STANDARDIZED_POSTS_SQL = """
SELECT id, regexp_extract(source_file, '^raw_tweets/([^/]*)/', 1) AS date, time, user_id, username, name, tweet,
       language, hashtags, replies_count, retweets_count, likes_count, link,
       regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^_]*_(.*)_[^_]*_tweets[.]csv$', 1) AS near,
       regexp_extract(source_file, '^raw_tweets/[^/]*/([^/]*)/', 1) AS feed, source_file, collected_at
FROM landing_posts
"""

COMBINE_BY_TOPIC_SQL = f"SELECT * FROM ({STANDARDIZED_POSTS_SQL}) WHERE feed = 'ukraine'"

EXTRACT_SCORE_SQL = r"""
SELECT annotation_id, post_id, CAST(i AS INTEGER) AS pos,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE) END AS score
FROM (
  SELECT annotation_id, post_id, i, map_values(sentiment[i].metadata)[2] AS v
  FROM post_annotations, LATERAL (SELECT unnest(generate_series(1, len(sentiment))) AS i)
)
"""

DAILY_SENTIMENT_CHANGE_SQL = f"""
WITH d AS ({DAILY_SENTIMENT_SQL})
SELECT location, date, sentiment, count,
       lag(date) OVER (PARTITION BY location ORDER BY date) AS prev_date,
       lag(sentiment) OVER (PARTITION BY location ORDER BY date) AS prev_sentiment,
       sentiment - lag(sentiment) OVER (PARTITION BY location ORDER BY date) AS change
FROM d WHERE date IS NOT NULL
"""

TOPIC_SHARE_DAILY_SQL = f"""
WITH c AS ({TOPIC_COUNTS_DAILY_SQL})
SELECT location, date, total, n1 / total AS share_ukraine, n2 / total AS share_russia FROM c
"""

ANNOTATION_DAILY_SENTIMENT_SQL = rf"""
WITH latest AS (
  SELECT * FROM post_annotations
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY annotated_at DESC, annotation_id DESC) = 1
),
elems AS (
  SELECT post_id, map_values(sentiment[i].metadata)[2] AS v
  FROM latest, LATERAL (SELECT unnest(generate_series(1, len(sentiment))) AS i)
),
scores AS (
  SELECT post_id,
         CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE) END AS score
  FROM elems
),
posts AS (
  SELECT id, near AS location, {STRICT_DATE_SQL.format(c='date')} AS date, {CLEAN_TWEET_SQL} AS text
  FROM landing_posts WHERE {KEPT_SQL}
),
scored AS (
  SELECT p.location, p.date, {TOPIC_SQL} AS topic, s.score FROM posts p JOIN scores s ON p.id = s.post_id
),
scoped AS (
  SELECT 'overall' AS scope, * FROM scored
  UNION ALL SELECT 'ukraine', * FROM scored WHERE topic = 1
  UNION ALL SELECT 'russia', * FROM scored WHERE topic = 2
)
SELECT scope, location, date, avg(score) AS sentiment, count(*) AS count FROM scoped GROUP BY scope, location, date
"""

WEEKLY_SENTIMENT_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week, avg(score) AS sentiment, count(*) AS count
FROM scored WHERE date IS NOT NULL GROUP BY location, CAST(date_trunc('week', date) AS DATE)
"""

FEED_SENTIMENT_GAP_SQL = f"""
WITH t AS ({DAILY_SENTIMENT_BY_TOPIC_SQL})
SELECT u.location, u.date, u.sentiment AS ukraine_sentiment, r.sentiment AS russia_sentiment,
       u.sentiment - r.sentiment AS gap
FROM t u JOIN t r ON u.location = r.location AND u.date IS NOT DISTINCT FROM r.date
WHERE u.topic = 1 AND r.topic = 2
"""
