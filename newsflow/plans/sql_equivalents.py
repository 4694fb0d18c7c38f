"""Plain SQL statements of some batch jobs, over the landed tables as views.

Each constant states in ANSI-style SQL (as DuckDB runs it) what the job of the
same name in :mod:`newsflow.plans.batch` returns. The tests run both and
compare; they are a second, independent statement of the rules, not a code
path of the library.
"""

# Unicode white space (Python's str.strip set) as an RE2 character class.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# One well-formed UTF-8 sequence, as upper-case hex pairs.
_UTF8_SEQ_HEX = ("[0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
                 "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
                 "|F0(9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]"
                 "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]")


def _dec(cell: str) -> str:
    """SQL for a binary cell decoded as UTF-8 with invalid bytes dropped; null stays null."""
    return f"decode(unhex(regexp_replace(hex({cell}), '({_UTF8_SEQ_HEX})|[0-9A-F]{{2}}', '\\1', 'g')))"


_STORE_VIEW = f"""
WITH latest AS (
  SELECT row_key,
    arg_max(subreddit, {{'v': version, 's': put_seq}}) FILTER (WHERE subreddit IS NOT NULL) AS subreddit,
    arg_max(prediction_label, {{'v': version, 's': put_seq}}) FILTER (WHERE prediction_label IS NOT NULL) AS lab,
    arg_max(prediction_confidence, {{'v': version, 's': put_seq}})
      FILTER (WHERE prediction_confidence IS NOT NULL) AS conf
  FROM store_puts GROUP BY row_key
), texts AS (
  SELECT row_key,
    coalesce({_dec("subreddit")}, '') AS subreddit,
    upper(regexp_replace(coalesce({_dec("lab")}, ''), '^{_WS}+|{_WS}+$', '', 'g')) AS lab,
    regexp_replace(coalesce({_dec("conf")}, ''), '^{_WS}+|{_WS}+$', '', 'g') AS conf
  FROM latest
), view AS (
  SELECT row_key, subreddit,
    CASE WHEN lab IN ('LABEL_0', 'REAL', 'TRUE') THEN 'REAL'
         WHEN lab IN ('LABEL_1', 'FAKE', 'FALSE') THEN 'FAKE'
         WHEN lab = '' THEN 'UNKNOWN' ELSE lab END AS label,
    CASE WHEN regexp_full_match(conf, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND NOT isnan(try_cast(conf AS DOUBLE))
         THEN coalesce(try_cast(conf AS DOUBLE), 0.0) ELSE 0.0 END AS confidence
  FROM texts
)"""

DASHBOARD_KPIS = _STORE_VIEW + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE label = 'FAKE') AS fake_count,
       count(*) FILTER (WHERE label = 'REAL') AS real_count,
       coalesce(avg(confidence), 0.0) AS avg_confidence
FROM view
"""

LABEL_DISTRIBUTION = _STORE_VIEW + """
SELECT label, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM view GROUP BY label
"""

SUBREDDIT_COUNTS = _STORE_VIEW + """
SELECT subreddit, count(*) AS posts FROM view GROUP BY subreddit
"""

STORE_ROW_COUNT = """
SELECT count(DISTINCT row_key) AS row_count, count(DISTINCT row_key) = 0 AS is_empty FROM store_puts
"""

FETCH_STATUS_BY_FEED_HOUR = """
WITH pages AS (
  SELECT fetch_seq, any_value(feed_url) AS feed_url, any_value(fetched_at) AS fetched_at,
         any_value(status) AS status, bool_or(body IS NOT NULL) AS has_body
  FROM listing_pages GROUP BY fetch_seq
)
SELECT feed_url, date_trunc('hour', fetched_at) AS hour,
       count(*) AS fetches,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND has_body) AS ok,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND NOT has_body) AS empty,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE NOT (status BETWEEN 200 AND 299) AND status <> 429
                          AND NOT (status BETWEEN 500 AND 599)) AS other
FROM pages GROUP BY 1, 2
"""

TOPIC_VOLUME_BY_PARTITION = """
SELECT partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) - count(DISTINCT {'k': key, 'v': value}) AS repeats
FROM news_topic GROUP BY partition
"""

VERDICT_CONFLICTS = f"""
WITH v AS (
  SELECT post_id, desk, labelled_at,
         lower(regexp_replace(verdict, '^{_WS}+|{_WS}+$', '', 'g')) AS verdict
  FROM headline_labels WHERE post_id IS NOT NULL
)
SELECT post_id,
       count(*) FILTER (WHERE verdict = 'fake') AS fake_votes,
       count(*) FILTER (WHERE verdict = 'real') AS real_votes,
       count(DISTINCT desk) AS desks,
       max(labelled_at) AS last_labelled_at
FROM v WHERE verdict IN ('fake', 'real')
GROUP BY post_id
HAVING count(*) FILTER (WHERE verdict = 'fake') > 0 AND count(*) FILTER (WHERE verdict = 'real') > 0
"""

LATE_MESSAGES = """
WITH t AS (
  SELECT partition, "offset", timestamp, key,
         max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM news_topic
)
SELECT partition, "offset", timestamp, try(decode(key)) AS key_text,
       (epoch_us(prev) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM t WHERE (epoch_us(prev) - epoch_us(timestamp)) / 1e6 > 600
"""

FETCH_GAPS = """
WITH p AS (
  SELECT fetch_seq, any_value(feed_url) AS feed_url, any_value(fetched_at) AS fetched_at,
         any_value(status) AS status, bool_or(body IS NOT NULL) AS has_body
  FROM listing_pages GROUP BY fetch_seq
), f AS (
  SELECT *, (status BETWEEN 200 AND 299 AND has_body) AS ok FROM p
), s AS (
  SELECT feed_url, fetched_at, fetch_seq,
         lead(fetched_at) OVER w AS next_at, lead(fetch_seq) OVER w AS next_seq
  FROM f WHERE ok
  WINDOW w AS (PARTITION BY feed_url ORDER BY fetched_at, fetch_seq)
)
SELECT s.feed_url, s.fetched_at AS gap_start, s.next_at AS gap_end,
       (epoch_us(s.next_at) - epoch_us(s.fetched_at)) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM f AS g
        WHERE g.feed_url = s.feed_url
          AND (g.fetched_at > s.fetched_at OR (g.fetched_at = s.fetched_at AND g.fetch_seq > s.fetch_seq))
          AND (g.fetched_at < s.next_at OR (g.fetched_at = s.next_at AND g.fetch_seq < s.next_seq))
       ) AS failed_between
FROM s
WHERE s.next_at IS NOT NULL AND (epoch_us(s.next_at) - epoch_us(s.fetched_at)) / 1e6 > 600
"""

_TOPIC_FIRSTS = """
WITH r AS (
  SELECT partition, "offset", timestamp, try(decode(value)) AS v FROM news_topic
), j AS (
  SELECT partition, "offset", timestamp, v::JSON AS v FROM r
  WHERE v IS NOT NULL AND try(json_type(v::JSON)) = 'OBJECT'
), e AS (
  SELECT partition, "offset", timestamp,
         json_extract_string(v, '$.id') AS id, json_type(v, '$.id') AS id_type,
         json_extract_string(v, '$.subreddit') AS subreddit,
         json_type(v, '$.created_utc') AS created_type,
         TRY_CAST(json_extract(v, '$.created_utc') AS DOUBLE) AS created_utc
  FROM j
), valid AS (
  SELECT * FROM e WHERE id_type = 'VARCHAR' AND id <> ''
)"""

COMMUNITY_DAILY_RANK = _TOPIC_FIRSTS + """
, firsts AS (
  SELECT id, arg_min({'ts': timestamp, 'sub': subreddit}, {'p': partition, 'o': "offset"}) AS f
  FROM valid GROUP BY id
), per_day AS (
  SELECT CAST(f.ts AS DATE) AS day, coalesce(f.sub, '') AS subreddit, count(*) AS new_posts
  FROM firsts GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY new_posts DESC, subreddit) AS INTEGER) AS rank
  FROM per_day
)
SELECT a.day, a.subreddit, a.new_posts, a.rank, b.rank AS prev_rank
FROM ranked a LEFT JOIN ranked b ON b.day = a.day - INTERVAL 1 DAY AND b.subreddit = a.subreddit
"""

POSTING_HOUR_HEATMAP = _TOPIC_FIRSTS + """
, firsts AS (
  SELECT id, arg_min(created_utc, {'p': partition, 'o': "offset"}) AS created_utc
  FROM valid WHERE created_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') GROUP BY id
), t AS (
  SELECT to_timestamp(created_utc) AS ts FROM firsts
)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS posts
FROM t GROUP BY 1, 2
"""

def _normalized_label(cell: str) -> str:
    """SQL for the normalised label of a raw label cell."""
    u = f"upper(regexp_replace(coalesce({_dec(cell)}, ''), '^{_WS}+|{_WS}+$', '', 'g'))"
    return (f"CASE WHEN {u} IN ('LABEL_0', 'REAL', 'TRUE') THEN 'REAL' "
            f"WHEN {u} IN ('LABEL_1', 'FAKE', 'FALSE') THEN 'FAKE' "
            f"WHEN {u} = '' THEN 'UNKNOWN' ELSE {u} END")


STORE_PUT_HISTORY = f"""
WITH per_version AS (
  SELECT row_key, version, count(*) AS n FROM store_puts GROUP BY row_key, version
), a AS (
  SELECT row_key, sum(n) AS puts, min(version) AS first_version, max(version) AS last_version,
         coalesce(sum(n) FILTER (WHERE n > 1), 0) AS same_version_puts
  FROM per_version GROUP BY row_key
), l AS (
  SELECT row_key, count(DISTINCT {_normalized_label("prediction_label")}) AS labels
  FROM store_puts WHERE prediction_label IS NOT NULL GROUP BY row_key
)
SELECT a.row_key, {_dec("a.row_key")} AS id, CAST(a.puts AS BIGINT) AS puts, a.first_version,
       a.last_version, CAST(a.same_version_puts AS BIGINT) AS same_version_puts,
       coalesce(l.labels, 0) AS labels
FROM a LEFT JOIN l USING (row_key)
"""

LABEL_SHARE_BY_WRITE_DAY = f"""
WITH p AS (
  SELECT CAST(epoch_ms(version) AS DATE) AS day, {_normalized_label("prediction_label")} AS label
  FROM store_puts WHERE prediction_label IS NOT NULL
)
SELECT day, label, count(*) AS puts, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM p GROUP BY day, label
"""

TOPIC_STORE_RECONCILE = _TOPIC_FIRSTS + f"""
, t AS (
  SELECT id, max(timestamp) AS last_seen FROM valid GROUP BY id
), s AS (
  SELECT {_dec("row_key")} AS id, epoch_ms(max(version)) AS last_seen FROM store_puts GROUP BY 1
)
SELECT coalesce(t.id, s.id) AS id, t.id IS NOT NULL AS in_topic, s.id IS NOT NULL AS in_store,
       coalesce(CAST(t.last_seen AS TIMESTAMP), s.last_seen) AS last_seen
FROM t FULL OUTER JOIN s ON t.id = s.id
WHERE t.id IS NULL OR s.id IS NULL
"""

_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _lenient_int(text: str) -> str:
    """SQL for a JSON number or numeric text truncated toward zero; anything else 0."""
    t = f"regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '{_NUMBER}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38, 9))) AS INTEGER) END, 0)")


_SIGHTINGS = """
WITH p AS (
  SELECT fetch_seq, any_value(feed_url) AS feed_url, any_value(fetched_at) AS fetched_at,
         any_value(status) AS status, any_value(body) AS body
  FROM listing_pages GROUP BY fetch_seq
), g AS (
  SELECT fetch_seq, feed_url, fetched_at, try(body::JSON) AS j FROM p
  WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
), good AS (
  SELECT * FROM g WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data.children') = 'ARRAY'
), kids AS (
  SELECT fetch_seq, feed_url, fetched_at, j,
         unnest(range(CAST(json_array_length(j, '$.data.children') AS BIGINT))) AS pos
  FROM good
), sightings AS (
  SELECT fetch_seq, feed_url, fetched_at, CAST(pos AS INTEGER) AS pos,
         json_extract(j, '$.data.children[' || pos || '].data') AS c
  FROM kids
)"""

INGEST_PAGES_TO_TOPIC = _SIGHTINGS + f"""
, fields AS (
  SELECT fetch_seq, feed_url, fetched_at, pos,
         json_extract_string(c, '$.id') AS id,
         json_extract_string(c, '$.subreddit') AS subreddit,
         json_extract_string(c, '$.title') AS title,
         json_extract_string(c, '$.author') AS author,
         json_extract_string(c, '$.url') AS url,
         json_extract_string(c, '$.permalink') AS permalink,
         json_extract_string(c, '$.score') AS score,
         json_extract_string(c, '$.num_comments') AS num_comments,
         CASE WHEN json_type(c, '$.created_utc') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(c, '$.created_utc') AS DOUBLE) END AS created_utc
  FROM sightings
), firsts AS (
  SELECT id, arg_min(fields, {{'s': fetch_seq, 'p': -pos}}) AS e
  FROM fields WHERE length(id) > 0 GROUP BY id
)
SELECT id, 'reddit' AS source,
       coalesce(e.subreddit, '') AS subreddit, coalesce(e.title, '') AS title,
       coalesce(e.author, '') AS author,
       {_lenient_int("e.score")} AS score, {_lenient_int("e.num_comments")} AS num_comments,
       coalesce(e.url, '') AS url, 'https://www.reddit.com' || coalesce(e.permalink, '') AS permalink,
       e.created_utc, e.fetched_at AS ingested_at, e.feed_url, e.fetch_seq, e.pos
FROM firsts
"""

_SIGHTING_FIELDS = """
, fields AS (
  SELECT fetch_seq, feed_url, fetched_at, pos,
         json_extract_string(c, '$.id') AS id,
         json_extract_string(c, '$.subreddit') AS subreddit,
         json_extract_string(c, '$.title') AS title,
         json_extract_string(c, '$.author') AS author,
         json_extract_string(c, '$.url') AS url,
         json_extract_string(c, '$.score') AS score,
         json_extract_string(c, '$.num_comments') AS num_comments,
         CASE WHEN json_type(c, '$.created_utc') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(c, '$.created_utc') AS DOUBLE) END AS created_utc
  FROM sightings
)"""

FLATTEN_LISTING_SIGHTINGS = _SIGHTINGS + _SIGHTING_FIELDS + f"""
SELECT fetch_seq, pos, feed_url, fetched_at, id, subreddit, title, author, url,
       {_lenient_int("score")} AS score, {_lenient_int("num_comments")} AS num_comments, created_utc
FROM fields
"""

NEW_POSTS_PER_FETCH = _SIGHTINGS + _SIGHTING_FIELDS + """
, firsts AS (
  SELECT id, arg_min(fetch_seq, {'s': fetch_seq, 'p': -pos}) AS fetch_seq
  FROM fields WHERE length(id) > 0 GROUP BY id
), new_per_fetch AS (
  SELECT fetch_seq, count(*) AS new_posts FROM firsts GROUP BY fetch_seq
)
SELECT g.fetch_seq, g.feed_url, g.fetched_at,
       CAST(json_array_length(g.j, '$.data.children') AS INTEGER) AS children,
       coalesce(n.new_posts, 0) AS new_posts
FROM good g LEFT JOIN new_per_fetch n USING (fetch_seq)
"""

_STORE_FIELDS = ["source", "subreddit", "title", "author", "score", "num_comments", "url", "permalink",
                 "ingested_at"]

CLASSIFY_TOPIC_TO_STORE = """
WITH r AS (
  SELECT partition, "offset", try(decode(value)) AS v FROM news_topic
), j AS (
  SELECT partition, "offset", v::JSON AS v FROM r WHERE v IS NOT NULL AND try(json_type(v::JSON)) = 'OBJECT'
), e AS (
  SELECT partition, "offset", json_extract_string(v, '$.id') AS id, """ + ", ".join(
    f"json_extract_string(v, '$.{f}') AS {f}" for f in _STORE_FIELDS) + """
  FROM j
), latest AS (
  SELECT id, arg_max(e, {'p': partition, 'o': "offset"}) AS r FROM e WHERE length(id) > 0 GROUP BY id
), rows AS (
  SELECT id, """ + ", ".join(f"coalesce(r.{f}, '') AS {f}" for f in _STORE_FIELDS) + f""",
         regexp_replace(coalesce(r.title, ''), '^{_WS}+|{_WS}+$', '', 'g') AS stripped
  FROM latest
), scored AS (
  SELECT *,
    list_sum(list_transform(regexp_extract_all(stripped, '[A-Za-z0-9]+'),
                            lambda w: ('0x' || substr(md5(lower(w)), 1, 2))::INTEGER - 128)) AS z
  FROM rows
)
SELECT id, {", ".join(_STORE_FIELDS)},
  CASE WHEN stripped = '' THEN 'UNKNOWN' WHEN stripped = '__fail__' THEN 'ERROR'
       WHEN coalesce(z, 0) > 0 THEN 'LABEL_1' ELSE 'LABEL_0' END AS prediction_label,
  CASE WHEN stripped = '' OR stripped = '__fail__' THEN 0.0
       ELSE 1.0 / (1.0 + exp(-abs(coalesce(z, 0)) / 256.0)) END AS prediction_confidence
FROM scored
"""

_CELLS = ["source", "subreddit", "title", "author", "score", "num_comments", "url", "permalink",
          "ingested_at", "prediction_label", "prediction_confidence"]

COMPACT_STORE_SNAPSHOT = "SELECT row_key, " + ", ".join(
    f"arg_max({c}, {{'v': version, 's': put_seq}}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _CELLS
) + ", max(version) AS last_version, count(*) AS puts FROM store_puts GROUP BY row_key"

STORE_COMPACTION_RETENTION = "SELECT *, 1 AS versions_kept FROM (" + COMPACT_STORE_SNAPSHOT + ")"

ARCHIVE_TOPIC_BY_DAY = """
SELECT partition, "offset", key, value, timestamp, CAST(timestamp AS DATE) AS day FROM news_topic
"""

FIRST_SEEN_RECORDS = _TOPIC_FIRSTS.replace(
    "json_extract_string(v, '$.subreddit') AS subreddit,",
    "json_extract_string(v, '$.subreddit') AS subreddit, json_extract_string(v, '$.title') AS title,",
) + """
SELECT id, f.partition, f."offset", f.timestamp, f.title, f.subreddit
FROM (SELECT id, arg_min({'partition': partition, 'offset': "offset", 'timestamp': timestamp,
                          'title': title, 'subreddit': subreddit}, {'p': partition, 'o': "offset"}) AS f
      FROM valid GROUP BY id)
"""

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z$"

_WIDE_VIEW = f"""
WITH latest AS (
  SELECT row_key,
    arg_max(subreddit, {{'v': version, 's': put_seq}}) FILTER (WHERE subreddit IS NOT NULL) AS subreddit,
    arg_max(author, {{'v': version, 's': put_seq}}) FILTER (WHERE author IS NOT NULL) AS author,
    arg_max(ingested_at, {{'v': version, 's': put_seq}}) FILTER (WHERE ingested_at IS NOT NULL) AS ingested_at,
    arg_max(prediction_label, {{'v': version, 's': put_seq}}) FILTER (WHERE prediction_label IS NOT NULL) AS lab,
    arg_max(prediction_confidence, {{'v': version, 's': put_seq}})
      FILTER (WHERE prediction_confidence IS NOT NULL) AS conf
  FROM store_puts GROUP BY row_key
), texts AS (
  SELECT row_key, {_dec("row_key")} AS id,
    coalesce({_dec("subreddit")}, '') AS subreddit,
    coalesce({_dec("author")}, '') AS author,
    coalesce({_dec("ingested_at")}, '') AS ingested_at,
    {_normalized_label("lab")} AS label,
    regexp_replace(coalesce({_dec("conf")}, ''), '^{_WS}+|{_WS}+$', '', 'g') AS conf
  FROM latest
), view AS (
  SELECT row_key, id, subreddit, author, label,
    CASE WHEN regexp_full_match(conf, '{_NUMBER}') AND NOT isnan(try_cast(conf AS DOUBLE))
         THEN coalesce(try_cast(conf AS DOUBLE), 0.0) ELSE 0.0 END AS confidence,
    CASE WHEN regexp_matches(ingested_at, '{_ISO}')
         THEN try_cast(replace(regexp_replace(ingested_at, '([.][0-9]{{6}})[0-9]+Z$', '\\1Z'), 'Z', '+00')
                       AS TIMESTAMPTZ) END AS ingested_at_dt
  FROM texts
)"""

CONFIDENCE_HISTOGRAM = _WIDE_VIEW + """
, b AS (SELECT label, CAST(least(greatest(floor(confidence * 20.0), 0), 19) AS INTEGER) AS bin FROM view)
SELECT label, bin, bin / 20.0 AS lo, (bin + 1) / 20.0 AS hi, count(*) AS posts FROM b GROUP BY label, bin
"""

TOP_SUBREDDITS = _WIDE_VIEW + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) AS rank, subreddit,
       count(*) AS posts
FROM view GROUP BY subreddit ORDER BY posts DESC, subreddit LIMIT 10
"""

FIRST_N_BY_KEY = _WIDE_VIEW + """
SELECT CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS key_rank, id,
       label AS prediction_label, confidence AS prediction_confidence
FROM view ORDER BY row_key LIMIT 300
"""

AUTHOR_FAKE_SHARE = _WIDE_VIEW + """
SELECT author, count(*) AS posts, count(*) FILTER (WHERE label = 'FAKE') AS fake,
       count(*) FILTER (WHERE label = 'REAL') AS real,
       CASE WHEN count(*) FILTER (WHERE label IN ('FAKE', 'REAL')) > 0
            THEN count(*) FILTER (WHERE label = 'FAKE') / count(*) FILTER (WHERE label IN ('FAKE', 'REAL')) END
         AS fake_share
FROM view GROUP BY author
"""

LABEL_COUNTS_BY_DAY = _WIDE_VIEW + """
SELECT CAST(ingested_at_dt AS DATE) AS day, label, count(*) AS posts, avg(confidence) AS mean_confidence
FROM view GROUP BY 1, 2
"""

DISTINCT_LABELS = _WIDE_VIEW + """
SELECT label, CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS ord FROM view GROUP BY label
"""

DISTINCT_SUBREDDITS = _WIDE_VIEW + """
SELECT subreddit, CAST(row_number() OVER (ORDER BY subreddit) AS INTEGER) AS ord FROM view GROUP BY subreddit
"""

LABEL_SHARE_BY_SUBREDDIT = _WIDE_VIEW + """
SELECT subreddit, count(*) AS posts, count(*) FILTER (WHERE label = 'FAKE') AS fake,
       count(*) FILTER (WHERE label = 'REAL') AS real,
       count(*) FILTER (WHERE label NOT IN ('FAKE', 'REAL')) AS other,
       CASE WHEN count(*) FILTER (WHERE label IN ('FAKE', 'REAL')) > 0
            THEN count(*) FILTER (WHERE label = 'FAKE') / count(*) FILTER (WHERE label IN ('FAKE', 'REAL')) END
         AS fake_share
FROM view GROUP BY subreddit
"""

LABEL_FLIPS_BETWEEN_PUTS = f"""
WITH p AS (
  SELECT row_key, version, {_normalized_label("prediction_label")} AS label,
         row_number() OVER (PARTITION BY row_key ORDER BY version DESC, put_seq DESC) AS rn
  FROM store_puts WHERE prediction_label IS NOT NULL
)
SELECT {_dec("l.row_key")} AS id, b.label AS previous_label, l.label AS latest_label,
       b.version AS previous_version, l.version AS latest_version
FROM p l JOIN p b ON b.row_key = l.row_key AND l.rn = 1 AND b.rn = 2
WHERE l.label <> b.label
"""

STORE_AS_OF = _WIDE_VIEW.replace(
    "arg_max(subreddit,", "arg_max(title, {'v': version, 's': put_seq}) FILTER (WHERE title IS NOT NULL) AS title,\n"
    "    max(version) AS last_version,\n    arg_max(subreddit,", 1).replace(
    "AS id,\n", "AS id, coalesce(" + _dec("title") + ", '') AS title, last_version,\n", 1).replace(
    "SELECT row_key, id, subreddit,", "SELECT row_key, id, title, last_version, subreddit,", 1) + """
SELECT row_key, id, title, label AS prediction_label, confidence AS prediction_confidence, last_version FROM view
"""

DUPLICATE_TITLES_ACROSS_IDS = f"""
WITH t AS (
  SELECT {_dec("row_key")} AS id,
         arg_max(title, {{'v': version, 's': put_seq}}) FILTER (WHERE title IS NOT NULL) AS title
  FROM store_puts GROUP BY row_key
), n AS (
  SELECT id, regexp_replace(regexp_replace(lower({_dec("title")}), '{_WS}+', ' ', 'g'),
                            '^ | $', '', 'g') AS norm_title
  FROM t WHERE title IS NOT NULL
)
SELECT norm_title, count(*) AS ids, min(id) AS first_id, list(id ORDER BY id) AS id_list
FROM n WHERE norm_title <> '' GROUP BY norm_title HAVING count(*) >= 2
"""

RESEND_SCORE_CHANGES = _TOPIC_FIRSTS.replace(
    "json_extract_string(v, '$.subreddit') AS subreddit,",
    "json_extract_string(v, '$.subreddit') AS subreddit, json_extract_string(v, '$.score') AS score, "
    "json_extract_string(v, '$.num_comments') AS num_comments,",
) + f"""
, n AS (
  SELECT id, "offset", partition, {_lenient_int("score")} AS score, {_lenient_int("num_comments")} AS comments
  FROM valid
)
SELECT id, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       arg_min(score, {{'o': "offset", 'p': partition}}) AS first_score,
       arg_max(score, {{'o': "offset", 'p': partition}}) AS last_score,
       arg_min(comments, {{'o': "offset", 'p': partition}}) AS first_comments,
       arg_max(comments, {{'o': "offset", 'p': partition}}) AS last_comments,
       arg_max(score, {{'o': "offset", 'p': partition}}) - arg_min(score, {{'o': "offset", 'p': partition}})
         AS score_gain
FROM n GROUP BY id HAVING count(*) >= 2
"""

_SIGHTING_SCORES = _SIGHTINGS + _SIGHTING_FIELDS + f"""
, scored AS (
  SELECT fetch_seq, feed_url, fetched_at, pos, id, {_lenient_int("score")} AS score
  FROM fields WHERE length(id) > 0
)"""

FEED_OVERLAP = _SIGHTING_SCORES + """
, s AS (SELECT DISTINCT feed_url, id FROM scored
), n AS (SELECT feed_url, count(*) AS ids FROM s GROUP BY feed_url
), sh AS (
  SELECT a.feed_url AS feed_a, b.feed_url AS feed_b, count(*) AS shared
  FROM s a JOIN s b ON a.id = b.id AND a.feed_url < b.feed_url GROUP BY 1, 2
)
SELECT na.feed_url AS feed_a, nb.feed_url AS feed_b, na.ids AS ids_a, nb.ids AS ids_b,
       coalesce(sh.shared, 0) AS shared,
       coalesce(sh.shared, 0) / (na.ids + nb.ids - coalesce(sh.shared, 0)) AS jaccard
FROM n na JOIN n nb ON na.feed_url < nb.feed_url
LEFT JOIN sh ON sh.feed_a = na.feed_url AND sh.feed_b = nb.feed_url
"""

POST_SIGHTING_HISTORY = _SIGHTING_SCORES + """
SELECT id,
       arg_min(fetched_at, {'s': fetch_seq, 'p': -pos}) AS first_seen_at,
       arg_max(fetched_at, {'s': fetch_seq, 'p': -pos}) AS last_seen_at,
       count(*) AS sightings, count(DISTINCT fetch_seq) AS fetches, count(DISTINCT feed_url) AS feeds,
       arg_min(score, {'s': fetch_seq, 'p': -pos}) AS first_score,
       arg_max(score, {'s': fetch_seq, 'p': -pos}) AS last_score
FROM scored GROUP BY id
"""

DAILY_TOP_POSTS = _SIGHTING_SCORES + """
, d AS (SELECT CAST(fetched_at AS DATE) AS day, id, max(score) AS peak_score FROM scored GROUP BY 1, 2
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY peak_score DESC, id) AS INTEGER) AS rank,
         id, peak_score
  FROM d
)
SELECT day, rank, id, peak_score FROM r WHERE rank <= 10
"""

SCORE_VELOCITY = _SIGHTING_SCORES + """
, v AS (
  SELECT id,
         arg_min({'t': fetched_at, 'score': score}, {'t': fetched_at, 's': fetch_seq, 'p': -pos}) AS f,
         arg_max({'t': fetched_at, 'score': score}, {'t': fetched_at, 's': fetch_seq, 'p': -pos}) AS l
  FROM scored GROUP BY id
)
SELECT id, f.t AS first_at, l.t AS last_at, f.score AS first_score, l.score AS last_score,
       (l.score - f.score) / ((epoch_us(l.t) - epoch_us(f.t)) / 3600e6) AS score_per_hour
FROM v WHERE f.t <> l.t
"""

HOT_FEED_DWELL = _SIGHTING_SCORES + """
SELECT id, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS dwell_seconds,
       count(DISTINCT fetch_seq) AS appearances, CAST(min(pos) + 1 AS INTEGER) AS best_rank
FROM scored WHERE contains(feed_url, '/hot.json') GROUP BY id
"""

FEED_FRESHNESS = _SIGHTINGS + _SIGHTING_FIELDS + """
SELECT fetch_seq, feed_url, fetched_at, CAST(count(*) AS INTEGER) AS dated,
       epoch_us(fetched_at) / 1e6 - max(created_utc) AS newest_age_seconds,
       epoch_us(fetched_at) / 1e6 - min(created_utc) AS oldest_age_seconds
FROM fields WHERE created_utc IS NOT NULL GROUP BY fetch_seq, feed_url, fetched_at
"""

ANTI_JOIN_SEEN_IDS = f"""
WITH candidates AS ({INGEST_PAGES_TO_TOPIC}), seen AS (
  SELECT DISTINCT {_dec("key")} AS id FROM news_topic WHERE key IS NOT NULL
)
SELECT c.id, c.fetch_seq, c.pos, c.feed_url FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.id = c.id)
"""

def _stripped(text: str) -> str:
    """SQL for text with leading and trailing Unicode white space removed."""
    return f"regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g')"

_SCORING_RESULTS = f"""
WITH c AS (
  SELECT call_id, post_id, called_at, latency_ms, text,
         CASE WHEN status BETWEEN 200 AND 299 AND try(json_type(body::JSON)) = 'OBJECT' THEN body::JSON END AS j
  FROM scoring_calls
), t AS (
  SELECT *, json_type(j, '$.confidence') AS ctype,
         {_stripped("json_extract_string(j, '$.confidence')")} AS ctext
  FROM c
), results AS (
  SELECT call_id, post_id, called_at, latency_ms,
         CASE WHEN j IS NULL THEN 'ERROR' ELSE coalesce(json_extract_string(j, '$.label'), 'UNKNOWN') END AS label,
         CASE WHEN j IS NULL THEN 0.0
              WHEN ctype IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(j, '$.confidence') AS DOUBLE)
              WHEN ctype = 'VARCHAR' AND regexp_full_match(ctext, '{_NUMBER}') AND NOT isnan(CAST(ctext AS DOUBLE))
                THEN CAST(ctext AS DOUBLE)
              ELSE 0.0 END AS confidence,
         regexp_full_match(text, '{_WS}*') AS blank_text
  FROM t
)"""

PARSE_SCORING_REPLIES = _SCORING_RESULTS + """
SELECT call_id, post_id, label, confidence, blank_text FROM results
"""

SCORING_HEALTH_BY_HOUR = _SCORING_RESULTS + """
SELECT date_trunc('hour', called_at) AS hour, count(*) AS calls,
       count(*) FILTER (WHERE label = 'ERROR') AS errors, count(*) FILTER (WHERE label = 'UNKNOWN') AS unknown,
       count(*) FILTER (WHERE blank_text) AS blank_text, avg(latency_ms) AS mean_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM results GROUP BY 1
"""

EVALUATE_PREDICTIONS_AGAINST_VERDICTS = _STORE_VIEW + f"""
, verdicts AS (
  SELECT post_id, arg_max(v, {{'t': labelled_at, 'id': label_id}}) AS verdict
  FROM (SELECT post_id, labelled_at, label_id, lower({_stripped("verdict")}) AS v FROM headline_labels
        WHERE post_id IS NOT NULL)
  WHERE v IN ('fake', 'real') GROUP BY post_id
), pairs AS (
  SELECT v.verdict, p.label FROM verdicts v JOIN view p ON {_dec("p.row_key")} = v.post_id
)
SELECT count(*) AS pairs, count(*) FILTER (WHERE label NOT IN ('FAKE', 'REAL')) AS unscored,
       count(*) FILTER (WHERE label = 'FAKE' AND verdict = 'fake') AS tp,
       count(*) FILTER (WHERE label = 'FAKE' AND verdict = 'real') AS fp,
       count(*) FILTER (WHERE label = 'REAL' AND verdict = 'fake') AS fn,
       count(*) FILTER (WHERE label = 'REAL' AND verdict = 'real') AS tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM pairs
"""

_DEDUPED_PAGES = """
WITH p AS (
  SELECT fetch_seq, any_value(feed_url) AS feed_url, any_value(fetched_at) AS fetched_at,
         any_value(status) AS status, any_value(body) AS body
  FROM listing_pages GROUP BY fetch_seq
)"""

QUARANTINE_BAD_PAGES = _DEDUPED_PAGES + """
, t AS (
  SELECT *, coalesce(try(json_type(body::JSON)), '') AS body_type,
         try(json_type(body::JSON, '$.data.children')) AS children_type
  FROM p WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
)
SELECT fetch_seq, feed_url, fetched_at, status,
       CASE WHEN body_type <> 'OBJECT' THEN 'malformed' ELSE 'no_children' END AS reason,
       CAST(length(body) AS INTEGER) AS body_chars
FROM t WHERE body_type <> 'OBJECT' OR coalesce(children_type, '') <> 'ARRAY'
"""

QUARANTINE_BAD_MESSAGES = f"""
WITH r AS (
  SELECT row_number() OVER () AS rn, partition, "offset", timestamp, key, value, try(decode(value)) AS v
  FROM news_topic
), objects AS (
  SELECT rn, json_type(v::JSON, '$.id') AS id_type, json_extract_string(v::JSON, '$.id') AS id FROM r
  WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'
)
SELECT r.partition, r."offset", r.timestamp,
       CASE WHEN r.value IS NULL THEN 'null_value' WHEN o.rn IS NULL THEN 'not_json' ELSE 'no_id' END AS reason,
       {_dec("r.key")} AS key_text
FROM r LEFT JOIN objects o USING (rn)
WHERE r.value IS NULL OR o.rn IS NULL OR coalesce(o.id_type, 'NULL') = 'NULL'
   OR (o.id_type = 'VARCHAR' AND o.id = '')
"""

def _number_or_zero(text: str) -> str:
    """SQL for trimmed text read as a decimal or scientific number; unreadable or NaN gives 0."""
    t = _stripped(text)
    return (f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND NOT isnan(try_cast({t} AS DOUBLE)) "
            f"THEN coalesce(try_cast({t} AS DOUBLE), 0.0) ELSE 0.0 END")


def _iso_utc(text: str) -> str:
    """SQL for ISO-8601 UTC text with 0-9 fraction digits and a trailing Z, cut to microseconds; else null."""
    return (f"CASE WHEN regexp_matches({text}, '{_ISO}') "
            f"THEN try_cast(replace(regexp_replace({text}, '([.][0-9]{{6}})[0-9]+Z$', '\\1Z'), 'Z', '+00') "
            f"AS TIMESTAMPTZ) END")


SCAN_STORE_LATEST = "WITH latest AS (" + COMPACT_STORE_SNAPSHOT + "), texts AS (SELECT " + ", ".join(
    [f'{_dec("row_key")} AS id'] + [f"coalesce({_dec(c)}, '') AS {c}" for c in _CELLS]
) + f""" FROM latest)
SELECT id, source, subreddit, title, author, {_number_or_zero("score")} AS score,
       {_number_or_zero("num_comments")} AS num_comments, url, permalink, ingested_at,
       {_iso_utc("ingested_at")} AS ingested_at_dt,
       CASE WHEN upper({_stripped("prediction_label")}) IN ('LABEL_0', 'REAL', 'TRUE') THEN 'REAL'
            WHEN upper({_stripped("prediction_label")}) IN ('LABEL_1', 'FAKE', 'FALSE') THEN 'FAKE'
            WHEN upper({_stripped("prediction_label")}) = '' THEN 'UNKNOWN'
            ELSE upper({_stripped("prediction_label")}) END AS prediction_label,
       {_number_or_zero("prediction_confidence")} AS prediction_confidence
FROM texts
"""

LIVE_FEED = "WITH s AS (" + SCAN_STORE_LATEST + """)
SELECT row_number() OVER (ORDER BY ingested_at_dt DESC NULLS LAST, id) AS rank, id, ingested_at, title, subreddit,
       source, prediction_label, printf('%.2f%%', prediction_confidence * 100) AS confidence_pct, score,
       num_comments, url
FROM s
"""

RECENT_ARTICLES = "WITH f AS (" + LIVE_FEED + """)
SELECT CAST(rank AS INTEGER) AS rank, id,
       '**[' || prediction_label || ']** ' || title || '  ' || chr(10) || 'Subreddit: `' || subreddit
       || '` | Source: `' || source || '` | Confidence: `' || confidence_pct || '`  ' || chr(10)
       || '[Open Article](' || url || ')' AS card
FROM f WHERE rank <= 20
"""

LISTING_FIELD_QUALITY = _SIGHTINGS + f"""
, per_feed AS (SELECT feed_url, count(*) AS pages FROM good GROUP BY feed_url
), k AS (
  SELECT feed_url, json_extract_string(c, '$.id') AS id, json_extract_string(c, '$.score') AS score,
         json_type(c, '$.created_utc') AS created_type, json_extract_string(c, '$.author') AS author,
         json_extract_string(c, '$.title') AS title
  FROM sightings
), a AS (
  SELECT feed_url, count(*) AS children,
         count(*) FILTER (WHERE coalesce(length(id), 0) = 0) AS missing_id,
         count(*) FILTER (WHERE regexp_full_match(id, '{_WS}+')) AS space_id,
         count(*) FILTER (WHERE score IS NULL OR NOT regexp_full_match({_stripped("score")}, '{_NUMBER}'))
           AS bad_score,
         count(*) FILTER (WHERE coalesce(created_type, '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
           AS missing_created,
         count(*) FILTER (WHERE author IS NULL OR author = '[deleted]') AS gone_author,
         count(*) FILTER (WHERE title IS NULL OR regexp_full_match(title, '{_WS}*')) AS blank_title
  FROM k GROUP BY feed_url
)
SELECT p.feed_url, p.pages, coalesce(a.children, 0) AS children, coalesce(a.missing_id, 0) AS missing_id,
       coalesce(a.space_id, 0) AS space_id, coalesce(a.bad_score, 0) AS bad_score,
       coalesce(a.missing_created, 0) AS missing_created, coalesce(a.gone_author, 0) AS gone_author,
       coalesce(a.blank_title, 0) AS blank_title
FROM per_feed p LEFT JOIN a USING (feed_url)
"""

TOPIC_INTEGRITY_CHECK = f"""
WITH r AS (
  SELECT row_number() OVER () AS rn, partition, "offset", key, value, try(decode(value)) AS v FROM news_topic
), ids AS (
  SELECT rn, json_extract_string(v::JSON, '$.id') AS id FROM r
  WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT' AND json_type(v::JSON, '$.id') = 'VARCHAR'
)
SELECT partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) - count(DISTINCT {{'k': key, 'v': value}}) AS repeats,
       count(*) FILTER (WHERE ids.id IS NOT NULL AND (key IS NULL OR {_dec("key")} <> ids.id)) AS key_mismatch
FROM r LEFT JOIN ids USING (rn) GROUP BY partition
"""

TOPIC_INSPECT = """
SELECT partition, "offset", try(decode(key)) AS key_text, try(decode(value)) AS value_text, timestamp
FROM news_topic
"""

TITLE_TOKEN_COUNTS_BY_LABEL = f"""
WITH latest AS (
  SELECT row_key,
    arg_max(title, {{'v': version, 's': put_seq}}) FILTER (WHERE title IS NOT NULL) AS title,
    arg_max(prediction_label, {{'v': version, 's': put_seq}}) FILTER (WHERE prediction_label IS NOT NULL) AS lab
  FROM store_puts GROUP BY row_key
), posts AS (
  SELECT row_key, {_normalized_label("lab")} AS label,
         regexp_extract_all(coalesce({_dec("title")}, ''), '[A-Za-z0-9]+') AS tokens
  FROM latest
), uses AS (
  SELECT row_key, label, lower(unnest(tokens)) AS token FROM posts
)
SELECT label, token, count(DISTINCT row_key) AS posts, count(*) AS occurrences FROM uses GROUP BY label, token
"""

BACKFILL_MISSING_IDS = "WITH candidates AS (" + CLASSIFY_TOPIC_TO_STORE + f"""), stored AS (
  SELECT DISTINCT {_dec("row_key")} AS id FROM store_puts
)
SELECT c.* FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = c.id)
"""

END_TO_END_HEADLINE_SUMMARY = "WITH posts AS (" + INGEST_PAGES_TO_TOPIC + f"""), t AS (
  SELECT {_stripped("title")} AS stripped FROM posts
), scored AS (
  SELECT stripped,
    list_sum(list_transform(regexp_extract_all(stripped, '[A-Za-z0-9]+'),
                            lambda w: ('0x' || substr(md5(lower(w)), 1, 2))::INTEGER - 128)) AS z
  FROM t
), labelled AS (
  SELECT CASE WHEN stripped = '' THEN 'UNKNOWN' WHEN stripped = '__fail__' THEN 'ERROR'
              WHEN coalesce(z, 0) > 0 THEN 'LABEL_1' ELSE 'LABEL_0' END AS label,
         CASE WHEN stripped = '' OR stripped = '__fail__' THEN 0.0
              ELSE 1.0 / (1.0 + exp(-abs(coalesce(z, 0)) / 256.0)) END AS confidence
  FROM scored
)
SELECT count(*) AS posts, count(*) FILTER (WHERE label = 'LABEL_1') AS fake,
       count(*) FILTER (WHERE label = 'LABEL_0') AS real, count(*) FILTER (WHERE label = 'UNKNOWN') AS unknown,
       count(*) FILTER (WHERE label = 'ERROR') AS error, coalesce(avg(confidence), 0.0) AS mean_confidence
FROM labelled
"""

RESCORE_ERROR_ROWS = f"""
WITH latest AS (
  SELECT row_key,
    arg_max(title, {{'v': version, 's': put_seq}}) FILTER (WHERE title IS NOT NULL) AS title,
    arg_max(prediction_label, {{'v': version, 's': put_seq}}) FILTER (WHERE prediction_label IS NOT NULL) AS lab
  FROM store_puts GROUP BY row_key
), err AS (
  SELECT {_dec("row_key")} AS id, coalesce({_dec("title")}, '') AS title FROM latest
  WHERE upper({_stripped("coalesce(" + _dec("lab") + ", '')")}) = 'ERROR'
), scored AS (
  SELECT id, title, {_stripped("title")} AS stripped,
    list_sum(list_transform(regexp_extract_all({_stripped("title")}, '[A-Za-z0-9]+'),
                            lambda w: ('0x' || substr(md5(lower(w)), 1, 2))::INTEGER - 128)) AS z
  FROM err
)
SELECT id, title,
  CASE WHEN stripped = '' THEN 'UNKNOWN' WHEN stripped = '__fail__' THEN 'ERROR'
       WHEN coalesce(z, 0) > 0 THEN 'LABEL_1' ELSE 'LABEL_0' END AS prediction_label,
  CASE WHEN stripped = '' OR stripped = '__fail__' THEN 0.0
       ELSE 1.0 / (1.0 + exp(-abs(coalesce(z, 0)) / 256.0)) END AS prediction_confidence
FROM scored
"""

REPLAY_TOPIC_INTO_STORE = "WITH replay AS (" + CLASSIFY_TOPIC_TO_STORE + "), latest AS (" + \
    COMPACT_STORE_SNAPSHOT + "), existing AS (SELECT " + ", ".join(
        [f'{_dec("row_key")} AS id'] + [f"coalesce({_dec(c)}, '') AS {c}" for c in _CELLS]) + """ FROM latest)
SELECT * FROM replay
UNION ALL
SELECT id, """ + ", ".join(_STORE_FIELDS) + f""", prediction_label,
       {_number_or_zero("prediction_confidence")} AS prediction_confidence
FROM existing e WHERE NOT EXISTS (SELECT 1 FROM replay r WHERE r.id = e.id)
"""

CLASSIFY_LABELLED_TITLES = f"""
WITH t AS (
  SELECT label_id, title, coalesce({_stripped("title")}, '') AS stripped FROM headline_labels
), scored AS (
  SELECT *,
    list_sum(list_transform(regexp_extract_all(stripped, '[A-Za-z0-9]+'),
                            lambda w: ('0x' || substr(md5(lower(w)), 1, 2))::INTEGER - 128)) AS z
  FROM t
)
SELECT label_id, title,
  CASE WHEN stripped = '' THEN 'UNKNOWN' WHEN stripped = '__fail__' THEN 'ERROR'
       WHEN coalesce(z, 0) > 0 THEN 'LABEL_1' ELSE 'LABEL_0' END AS prediction_label,
  CASE WHEN stripped = '' OR stripped = '__fail__' THEN 0.0
       ELSE 1.0 / (1.0 + exp(-abs(coalesce(z, 0)) / 256.0)) END AS prediction_confidence
FROM scored
"""

CALIBRATION_BY_CONFIDENCE_BIN = _STORE_VIEW + f"""
, verdicts AS (
  SELECT post_id, arg_max(v, {{'t': labelled_at, 'id': label_id}}) AS verdict
  FROM (SELECT post_id, labelled_at, label_id, lower({_stripped("verdict")}) AS v FROM headline_labels
        WHERE post_id IS NOT NULL)
  WHERE v IN ('fake', 'real') GROUP BY post_id
), pairs AS (
  SELECT v.verdict, p.label, p.confidence,
         CAST(least(greatest(floor(p.confidence * 10.0), 0), 9) AS INTEGER) AS bin
  FROM verdicts v JOIN view p ON {_dec("p.row_key")} = v.post_id
  WHERE p.label IN ('FAKE', 'REAL')
)
SELECT bin, count(*) AS posts, count(*) FILTER (WHERE lower(label) = verdict) AS correct,
       count(*) FILTER (WHERE lower(label) = verdict) / count(*) AS accuracy, avg(confidence) AS mean_confidence
FROM pairs GROUP BY bin
"""

HOURLY_FIRST_SEEN_COUNTS = _TOPIC_FIRSTS + """
, ev AS (
  SELECT partition, "offset", timestamp, id, subreddit, epoch_us(timestamp) AS us,
         max(epoch_us(timestamp)) OVER (PARTITION BY partition ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM valid
), firsts AS (
  SELECT id, arg_min({'ts': timestamp, 'sub': subreddit, 'late': coalesce(prev - us > 86400000000, false)},
                     {'p': partition, 'o': "offset"}) AS f
  FROM ev GROUP BY id
)
SELECT date_trunc('hour', f.ts) AS window_start, date_trunc('hour', f.ts) + INTERVAL 1 HOUR AS window_end,
       coalesce(f.sub, '') AS subreddit, count(*) AS new_posts
FROM firsts WHERE NOT f.late GROUP BY 1, 2, 3
"""

_TITLE_TOKEN_SETS = f"""
WITH t AS (
  SELECT {_dec("row_key")} AS id,
         arg_max(title, {{'v': version, 's': put_seq}}) FILTER (WHERE title IS NOT NULL) AS title
  FROM store_puts GROUP BY row_key
), uses AS (
  SELECT DISTINCT id, lower(unnest(regexp_extract_all(coalesce({_dec("title")}, ''), '[A-Za-z0-9]+'))) AS token
  FROM t
), sizes AS (
  SELECT id, count(*) AS n FROM uses GROUP BY id HAVING count(*) >= 3
), toks AS (
  SELECT u.id, u.token FROM uses u JOIN sizes USING (id)
), pairs AS (
  SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared
  FROM toks a JOIN toks b ON a.token = b.token AND a.id < b.id GROUP BY 1, 2
), edges AS (
  SELECT p.id_a, p.id_b, p.shared / (sa.n + sb.n - p.shared) AS jaccard
  FROM pairs p JOIN sizes sa ON sa.id = p.id_a JOIN sizes sb ON sb.id = p.id_b
  WHERE p.shared / (sa.n + sb.n - p.shared) >= 0.8
)"""

NEAR_DUPLICATE_TITLE_PAIRS = _TITLE_TOKEN_SETS + """
SELECT id_a, id_b, jaccard FROM edges
"""

REPOST_CLUSTERS = "WITH RECURSIVE " + _TITLE_TOKEN_SETS.strip()[len("WITH "):] + """
, links AS (SELECT id_a AS x, id_b AS y FROM edges UNION ALL SELECT id_b, id_a FROM edges
), reach(id, root) AS (
  SELECT DISTINCT x, x FROM links
  UNION
  SELECT l.y, r.root FROM reach r JOIN links l ON l.x = r.id
), labels AS (SELECT id, min(root) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
"""



def _with_predictions(rows: str) -> str:
    """SQL that adds the hash model's ``prediction_label`` and ``prediction_confidence`` for the column ``title`` of ``rows``."""
    return f"""
SELECT * EXCLUDE (stripped, z),
  CASE WHEN stripped = '' THEN 'UNKNOWN' WHEN stripped = '__fail__' THEN 'ERROR'
       WHEN coalesce(z, 0) > 0 THEN 'LABEL_1' ELSE 'LABEL_0' END AS prediction_label,
  CASE WHEN stripped IN ('', '__fail__') THEN 0.0 ELSE 1.0 / (1.0 + exp(-abs(coalesce(z, 0)) / 256.0)) END AS prediction_confidence
FROM (SELECT *, list_sum(list_transform(regexp_extract_all(stripped, '[A-Za-z0-9]+'),
                                        lambda w: ('0x' || substr(md5(lower(w)), 1, 2))::INTEGER - 128)) AS z
      FROM (SELECT *, {_stripped("title")} AS stripped FROM {rows}))"""


LIVE_FEEDS_TO_STORE = "WITH posts AS (" + INGEST_PAGES_TO_TOPIC + """), events AS (
  SELECT id, source, subreddit, title, author, CAST(score AS VARCHAR) AS score, CAST(num_comments AS VARCHAR) AS num_comments, url,
         permalink, regexp_replace(strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%fZ'), '([.]000)?000Z$|[.]000000Z$', 'Z') AS ingested_at
  FROM posts
)""" + _with_predictions("events")

VIRAL_FAKE_ALERTS = _SIGHTINGS + _SIGHTING_FIELDS + f"""
, posts AS (
  SELECT id, coalesce(title, '') AS title, {_lenient_int("score")} AS score, feed_url, fetched_at AS alerted_at, fetch_seq, pos
  FROM fields WHERE length(id) > 0
), scored AS (""" + _with_predictions("posts") + """
), alarming AS (
  SELECT id, arg_min(scored, {'s': fetch_seq, 'p': -pos}) AS r FROM scored WHERE score >= 100 AND prediction_label = 'LABEL_1' GROUP BY id
)
SELECT id, r.title, r.score, r.prediction_confidence, r.feed_url, r.alerted_at FROM alarming
"""

SHADOW_REPLAY_COMPARISON = "WITH live AS (" + SCAN_STORE_LATEST + "), candidate AS (" + CLASSIFY_TOPIC_TO_STORE + """), both_stores AS (
  SELECT coalesce(l.prediction_label, '') AS live_label,
         CASE c.prediction_label WHEN 'LABEL_0' THEN 'REAL' WHEN 'LABEL_1' THEN 'FAKE' ELSE coalesce(c.prediction_label, '') END AS candidate_label,
         l.prediction_confidence AS lc, c.prediction_confidence AS cc
  FROM live l FULL JOIN candidate c USING (id)
)
SELECT live_label, candidate_label, count(*) AS posts, avg(lc) AS live_confidence, avg(cc) AS candidate_confidence
FROM both_stores GROUP BY ALL
"""

REPAIR_STORE = "WITH stored AS (" + SCAN_STORE_LATEST + "), missing AS (" + BACKFILL_MISSING_IDS + "), rescored AS (" + RESCORE_ERROR_ROWS + """),
repaired AS (
  SELECT id, title, prediction_label, prediction_confidence, 'added' AS repair FROM missing
  UNION ALL SELECT id, title, prediction_label, prediction_confidence, 'rescored' FROM rescored
  UNION ALL SELECT id, title, prediction_label, prediction_confidence, 'none' FROM stored WHERE id NOT IN (SELECT id FROM rescored)
)
SELECT * REPLACE (CASE prediction_label WHEN 'LABEL_0' THEN 'REAL' WHEN 'LABEL_1' THEN 'FAKE' ELSE prediction_label END AS prediction_label)
FROM repaired
"""

REFRESH_STORE_ENGAGEMENT = _SIGHTINGS + _SIGHTING_FIELDS + f"""
, seen AS (
  SELECT id, arg_max(fields, {{'s': fetch_seq, 'p': -pos}}) AS e FROM fields WHERE length(id) > 0 GROUP BY id
), latest AS (""" + COMPACT_STORE_SNAPSHOT + f"""), stored AS (
  SELECT {_dec("row_key")} AS id, last_version, {_number_or_zero("coalesce(" + _dec("score") + ", '')")} AS old_score,
         {_number_or_zero("coalesce(" + _dec("num_comments") + ", '')")} AS old_num_comments
  FROM latest
)
SELECT id, e.fetched_at AS seen_at, old_score, old_num_comments,
  CASE WHEN regexp_full_match({_stripped("coalesce(e.score, '')")}, '{_NUMBER}') THEN {_lenient_int("e.score")} ELSE old_score END AS score,
  CASE WHEN regexp_full_match({_stripped("coalesce(e.num_comments, '')")}, '{_NUMBER}') THEN {_lenient_int("e.num_comments")}
       ELSE old_num_comments END AS num_comments
FROM stored JOIN seen USING (id) WHERE epoch_ms(e.fetched_at) > last_version
"""

BY_JOB = {
    "dashboard_kpis": DASHBOARD_KPIS,
    "label_distribution": LABEL_DISTRIBUTION,
    "subreddit_counts": SUBREDDIT_COUNTS,
    "store_row_count": STORE_ROW_COUNT,
    "fetch_status_by_feed_hour": FETCH_STATUS_BY_FEED_HOUR,
    "verdict_conflicts": VERDICT_CONFLICTS,
    "late_messages": LATE_MESSAGES,
    "fetch_gaps": FETCH_GAPS,
    "community_daily_rank": COMMUNITY_DAILY_RANK,
    "posting_hour_heatmap": POSTING_HOUR_HEATMAP,
    "store_put_history": STORE_PUT_HISTORY,
    "label_share_by_write_day": LABEL_SHARE_BY_WRITE_DAY,
    "topic_store_reconcile": TOPIC_STORE_RECONCILE,
    "ingest_pages_to_topic": INGEST_PAGES_TO_TOPIC,
    "flatten_listing_sightings": FLATTEN_LISTING_SIGHTINGS,
    "new_posts_per_fetch": NEW_POSTS_PER_FETCH,
    "classify_topic_to_store": CLASSIFY_TOPIC_TO_STORE,
    "compact_store_snapshot": COMPACT_STORE_SNAPSHOT,
    "confidence_histogram": CONFIDENCE_HISTOGRAM,
    "top_subreddits": TOP_SUBREDDITS,
    "first_n_by_key": FIRST_N_BY_KEY,
    "author_fake_share": AUTHOR_FAKE_SHARE,
    "label_counts_by_day": LABEL_COUNTS_BY_DAY,
    "distinct_labels": DISTINCT_LABELS,
    "distinct_subreddits": DISTINCT_SUBREDDITS,
    "label_share_by_subreddit": LABEL_SHARE_BY_SUBREDDIT,
    "label_flips_between_puts": LABEL_FLIPS_BETWEEN_PUTS,
    "store_as_of": STORE_AS_OF,
    "duplicate_titles_across_ids": DUPLICATE_TITLES_ACROSS_IDS,
    "resend_score_changes": RESEND_SCORE_CHANGES,
    "feed_overlap": FEED_OVERLAP,
    "post_sighting_history": POST_SIGHTING_HISTORY,
    "daily_top_posts": DAILY_TOP_POSTS,
    "score_velocity": SCORE_VELOCITY,
    "hot_feed_dwell": HOT_FEED_DWELL,
    "feed_freshness": FEED_FRESHNESS,
    "anti_join_seen_ids": ANTI_JOIN_SEEN_IDS,
    "parse_scoring_replies": PARSE_SCORING_REPLIES,
    "scoring_health_by_hour": SCORING_HEALTH_BY_HOUR,
    "evaluate_predictions_against_verdicts": EVALUATE_PREDICTIONS_AGAINST_VERDICTS,
    "quarantine_bad_pages": QUARANTINE_BAD_PAGES,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
    "scan_store_latest": SCAN_STORE_LATEST,
    "live_feed": LIVE_FEED,
    "recent_articles": RECENT_ARTICLES,
    "listing_field_quality": LISTING_FIELD_QUALITY,
    "topic_integrity_check": TOPIC_INTEGRITY_CHECK,
    "topic_inspect": TOPIC_INSPECT,
    "title_token_counts_by_label": TITLE_TOKEN_COUNTS_BY_LABEL,
    "backfill_missing_ids": BACKFILL_MISSING_IDS,
    "end_to_end_headline_summary": END_TO_END_HEADLINE_SUMMARY,
    "rescore_error_rows": RESCORE_ERROR_ROWS,
    "replay_topic_into_store": REPLAY_TOPIC_INTO_STORE,
    "shadow_replay_comparison": SHADOW_REPLAY_COMPARISON,
    "repair_store": REPAIR_STORE,
    "refresh_store_engagement": REFRESH_STORE_ENGAGEMENT,
    "classify_labelled_titles": CLASSIFY_LABELLED_TITLES,
    "calibration_by_confidence_bin": CALIBRATION_BY_CONFIDENCE_BIN,
    "hourly_first_seen_counts": HOURLY_FIRST_SEEN_COUNTS,
    "near_duplicate_title_pairs": NEAR_DUPLICATE_TITLE_PAIRS,
    "repost_clusters": REPOST_CLUSTERS,
}
