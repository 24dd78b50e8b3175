"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one self-contained statement over the landed tables registered
as views under their own names. The test suite runs them on DuckDB and compares
the rows with the Spark jobs'. Jobs whose values depend on a fitted model have
no constant here; they are tested by their laws instead.
"""

# English posts with a parseable creation time, flattened (links missing -> {missing}).
_FLAT = """
flat_src AS (
  SELECT *, CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
                 THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts_tz
  FROM posts
),
flat AS (
  SELECT id, upper(feed) AS company_id,
         timezone('UTC', ts_tz) AS ts,
         CAST(timezone('UTC', ts_tz) AS DATE) AS day,
         "user".followers_count AS followers,
         "user".friends_count AS friends,
         CAST(CASE WHEN entities IS NULL OR entities.urls IS NULL THEN {missing}
                   ELSE len(entities.urls) END AS INTEGER) AS n_urls,
         CASE WHEN CAST("user".friends_count AS DOUBLE) + 1 > 0
              THEN log2(CAST("user".friends_count AS DOUBLE) + 1)
                   + CAST("user".followers_count AS DOUBLE) END AS weight,
         text, timezone('UTC', landed_at) AS landed_at, feed
  FROM flat_src
  WHERE lang = 'en' AND ts_tz IS NOT NULL
)"""

_STANDIN = "CASE WHEN id % 7 IN (0, 1, 2) THEN 1 WHEN id % 7 IN (3, 4) THEN 0 ELSE -1 END"

_DAILY_SELECT = """
SELECT company_id, day, count(*) AS total,
       coalesce(sum(CASE WHEN s = 1 THEN weight END), 0.0) AS positive,
       coalesce(sum(CASE WHEN s = 0 THEN weight END), 0.0) AS neutral,
       coalesce(sum(CASE WHEN s = -1 THEN weight END), 0.0) AS negative,
       CAST(sum(CASE WHEN s = 1 THEN n_urls ELSE 0 END) AS BIGINT) AS positive_urls,
       CAST(sum(CASE WHEN s = 0 THEN n_urls ELSE 0 END) AS BIGINT) AS neutral_urls,
       CAST(sum(CASE WHEN s = -1 THEN n_urls ELSE 0 END) AS BIGINT) AS negative_urls
FROM {source}
GROUP BY company_id, day"""

_DAILY = ("WITH " + _FLAT.format(missing=0) + ",\nscored AS (SELECT *, " + _STANDIN
          + " AS s FROM flat),\ndaily AS (" + _DAILY_SELECT.format(source="scored") + ")")

_KEYWORDS = """
keyword_pairs AS (
  SELECT DISTINCT company_id, k AS keyword
  FROM (SELECT company_id, unnest(keywords) AS raw FROM companies)
  CROSS JOIN LATERAL (SELECT lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS k)
  WHERE k IS NOT NULL AND k <> ''
)"""

_ROUTES = _KEYWORDS + """,
post_tokens AS (
  SELECT DISTINCT id, tok
  FROM (SELECT id, unnest(regexp_split_to_array(lower(coalesce(text, '')),
                                                '[^\\p{L}\\p{Nd}_]+')) AS tok FROM posts)
  WHERE tok <> ''
),
routes AS (
  SELECT DISTINCT t.id, k.company_id FROM post_tokens t JOIN keyword_pairs k ON t.tok = k.keyword
)"""

_PARSED_QUOTES = r"""
split_lines AS (
  SELECT fetch_id, fetched_at, source_file, line,
         string_split(coalesce(line, ''), ',') AS parts FROM quote_lines
),
stripped AS (
  SELECT *, len(parts) AS n,
         list_transform(parts, lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS sp
  FROM split_lines
),
fields AS (
  SELECT *, list_transform(sp, lambda f: CASE WHEN length(f) >= 2 AND regexp_full_match(f, '".*"')
                                        THEN substr(f, 2, length(f) - 2) ELSE f END) AS fl
  FROM stripped
),
typed AS (
  SELECT fetch_id, fetched_at, source_file, line, n,
         fl[1] AS sym,
         CASE WHEN regexp_full_match(fl[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(fl[2], '%m/%d/%Y') AS DATE) END AS qday,
         CASE WHEN regexp_full_match(fl[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fl[3] AS DOUBLE) END AS qprice,
         CASE WHEN regexp_full_match(fl[4], '[0-9]+') THEN TRY_CAST(fl[4] AS BIGINT) END AS qvolume,
         CASE WHEN regexp_full_match(fl[5], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fl[5] AS DOUBLE) END AS qchange
  FROM fields
),
parsed AS (
  SELECT fetch_id, fetched_at, source_file, line,
         CASE WHEN n <> 5 THEN 'field_count'
              WHEN NOT (sym <> '' AND qday IS NOT NULL AND qprice IS NOT NULL AND NOT isnan(qprice)
                        AND NOT isinf(qprice) AND qvolume IS NOT NULL AND qchange IS NOT NULL
                        AND NOT isnan(qchange) AND NOT isinf(qchange)) IS NOT FALSE
              THEN 'bad_value' END AS reason,
         sym, qday, qprice, qvolume, qchange
  FROM typed
),
parsed_out AS (
  SELECT fetch_id, fetched_at, source_file, line, reason,
         CASE WHEN reason IS NULL THEN upper(sym) END AS company_id,
         CASE WHEN reason IS NULL THEN qday END AS day,
         CASE WHEN reason IS NULL THEN qprice END AS price,
         CASE WHEN reason IS NULL THEN qvolume END AS volume,
         CASE WHEN reason IS NULL THEN qchange END AS change
  FROM parsed
)"""

_CURRENT_QUOTES = _PARSED_QUOTES + """,
candidates AS (
  SELECT p.* FROM parsed_out p
  WHERE p.reason IS NULL AND p.company_id IN (SELECT company_id FROM companies)
),
current_quotes AS (
  SELECT company_id, day, price, volume, change FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, day
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM candidates) WHERE rn = 1
)"""

_NEXT_TRADING = """
closed AS (SELECT DISTINCT day FROM holidays WHERE day IS NOT NULL),
sessions AS (
  SELECT q.company_id, q.day, q.change FROM current_quotes q
  WHERE isodow(q.day) <= 5 AND q.day NOT IN (SELECT day FROM closed)
),
session_next AS (
  SELECT s.*, (SELECT min(CAST(c AS DATE)) FROM generate_series(s.day + 1, s.day + 40, INTERVAL 1 DAY) g(c)
               WHERE isodow(c) <= 5 AND CAST(c AS DATE) NOT IN (SELECT day FROM closed)) AS next_day
  FROM sessions s
),
previous_session AS (
  SELECT q.company_id, q.day, q.change, p.day AS prev_day, p.change AS prev_change
  FROM sessions q JOIN session_next p ON p.company_id = q.company_id AND p.next_day = q.day
)"""

_TRAILING = """
trail3 AS (
  SELECT a.company_id, a.day + 1 AS day,
         a.total AS d1_total, a.positive AS d1_positive, a.neutral AS d1_neutral, a.negative AS d1_negative,
         a.positive_urls AS d1_positive_urls, a.neutral_urls AS d1_neutral_urls, a.negative_urls AS d1_negative_urls,
         b.total AS d2_total, b.positive AS d2_positive, b.neutral AS d2_neutral, b.negative AS d2_negative,
         b.positive_urls AS d2_positive_urls, b.neutral_urls AS d2_neutral_urls, b.negative_urls AS d2_negative_urls,
         c.total AS d3_total, c.positive AS d3_positive, c.neutral AS d3_neutral, c.negative AS d3_negative,
         c.positive_urls AS d3_positive_urls, c.neutral_urls AS d3_neutral_urls, c.negative_urls AS d3_negative_urls
  FROM daily a
  JOIN daily b ON b.company_id = a.company_id AND b.day = a.day - 1
  JOIN daily c ON c.company_id = a.company_id AND c.day = a.day - 2
)"""

_FEATURES = """
  CAST(d1_total AS DOUBLE) AS f1, d1_positive AS f2, d1_neutral AS f3, d1_negative AS f4,
  CAST(d1_positive_urls AS DOUBLE) AS f5, CAST(d1_neutral_urls AS DOUBLE) AS f6, CAST(d1_negative_urls AS DOUBLE) AS f7,
  CAST(d2_total AS DOUBLE) AS f8, d2_positive AS f9, d2_neutral AS f10, d2_negative AS f11,
  CAST(d2_positive_urls AS DOUBLE) AS f12, CAST(d2_neutral_urls AS DOUBLE) AS f13, CAST(d2_negative_urls AS DOUBLE) AS f14,
  CAST(d3_total AS DOUBLE) AS f15, d3_positive AS f16, d3_neutral AS f17, d3_negative AS f18,
  CAST(d3_positive_urls AS DOUBLE) AS f19, CAST(d3_neutral_urls AS DOUBLE) AS f20, CAST(d3_negative_urls AS DOUBLE) AS f21"""

_TRAINING = (_DAILY + ",\n" + _CURRENT_QUOTES + ",\n" + _NEXT_TRADING + ",\n" + _TRAILING + """,
training AS (
  SELECT p.company_id, p.day, CASE WHEN p.change >= 0 THEN 1 ELSE 0 END AS label,
         p.prev_change AS f0, """ + _FEATURES + """
  FROM previous_session p JOIN trail3 t ON t.company_id = p.company_id AND t.day = p.day
)""")

_ASOF = """
targets AS (
  SELECT c.company_id, CAST(g.d AS DATE) AS day
  FROM (SELECT DISTINCT company_id FROM companies) c,
       generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) g(d)
  WHERE isodow(g.d) <= 5
),
asof_quote AS (
  SELECT t.company_id, t.day, q.day AS prev_day, q.change AS prev_change
  FROM targets t ASOF LEFT JOIN current_quotes q
    ON q.company_id = t.company_id AND t.day > q.day
)"""

_PREDICTIONS = """
current_predictions AS (
  SELECT company_id, day, regression, svm, decisiontree FROM (
    SELECT *, row_number() OVER (
      PARTITION BY company_id, day
      ORDER BY written_at DESC, regression DESC NULLS LAST, svm DESC NULLS LAST,
               decisiontree DESC NULLS LAST) AS rn
    FROM prediction_log) WHERE rn = 1
),
unpivoted AS (
  SELECT company_id, day, 'regression' AS method, regression AS prediction FROM current_predictions
  UNION ALL SELECT company_id, day, 'svm', svm FROM current_predictions
  UNION ALL SELECT company_id, day, 'decisiontree', decisiontree FROM current_predictions
)"""

_OUTCOMES = (_CURRENT_QUOTES + ",\n" + _PREDICTIONS + """,
outcomes AS (
  SELECT u.company_id, u.day, u.method, u.prediction, q.change,
         CASE WHEN q.change >= 0 AND u.prediction = 1 THEN 'up_hit'
              WHEN q.change < 0 AND u.prediction = 0 THEN 'down_hit'
              WHEN q.change >= 0 AND u.prediction = 0 THEN 'up_miss'
              WHEN q.change < 0 AND u.prediction = 1 THEN 'down_miss' END AS outcome
  FROM unpivoted u JOIN current_quotes q ON q.company_id = u.company_id AND q.day = u.day
),
confusion AS (
  SELECT company_id, method,
         count(*) FILTER (WHERE outcome = 'up_hit') AS up_hit,
         count(*) FILTER (WHERE outcome = 'down_hit') AS down_hit,
         count(*) FILTER (WHERE outcome = 'up_miss') AS up_miss,
         count(*) FILTER (WHERE outcome = 'down_miss') AS down_miss
  FROM outcomes GROUP BY company_id, method
),
recent AS (
  SELECT p.company_id, p.day, q.change, p.decisiontree, p.regression, p.svm
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY day DESC) AS rn
        FROM current_predictions) p
  LEFT JOIN current_quotes q ON q.company_id = p.company_id AND q.day = p.day
  WHERE p.rn <= 7
),
totals AS (
  SELECT company_id, method, CAST(up_hit + down_hit + up_miss + down_miss AS BIGINT) AS total
  FROM confusion
)""")

TRADING_CALENDAR_SQL = """
WITH closed AS (SELECT DISTINCT day FROM holidays WHERE day IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series(DATE '2026-03-02', DATE '2026-08-31', INTERVAL 1 DAY) g(d))
SELECT day, isodow(day) <= 5 AS is_weekday,
       isodow(day) <= 5 AND day NOT IN (SELECT day FROM closed) AS is_trading,
       (SELECT min(CAST(c AS DATE)) FROM generate_series(day + 1, day + 40, INTERVAL 1 DAY) g(c)
        WHERE isodow(c) <= 5 AND CAST(c AS DATE) NOT IN (SELECT day FROM closed)) AS next_trading_day
FROM days"""

PARSE_QUOTE_LINES_SQL = ("WITH " + _PARSED_QUOTES + """
SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at, line, reason, company_id, day, price,
       volume, change
FROM parsed_out""")

CURRENT_QUOTES_SQL = "WITH " + _CURRENT_QUOTES + "\nSELECT * FROM current_quotes"

REJECTED_QUOTE_LINES_SQL = ("WITH " + _PARSED_QUOTES + """
SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at, source_file, line,
       coalesce(reason, CASE WHEN company_id NOT IN (SELECT company_id FROM companies)
                             THEN 'untracked' END) AS reason
FROM parsed_out
WHERE reason IS NOT NULL OR company_id NOT IN (SELECT company_id FROM companies)""")

LABEL_DIRECTION_SQL = ("WITH " + _CURRENT_QUOTES + """
SELECT company_id, day, change, CASE WHEN change >= 0 THEN 1 ELSE 0 END AS label
FROM current_quotes""")

COMPANY_QUOTES_SQL = ("WITH " + _CURRENT_QUOTES + """
SELECT day, change FROM current_quotes WHERE company_id = 'KAVRO' ORDER BY day DESC""")

TICKER_LIST_SQL = """
SELECT string_agg(company_id, ',' ORDER BY company_id) AS tickers, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT company_id FROM companies)"""

LOAD_COMPANIES_SQL = """
SELECT company_id, name,
       coalesce(list_sort(list_distinct(list_filter(
         list_transform(keywords, lambda k: lower(regexp_replace(k, '^\\s+|\\s+$', '', 'g'))),
         lambda k: k IS NOT NULL AND k <> ''))), []::VARCHAR[]) AS keywords,
       landing_path
FROM companies"""

PREVIOUS_SESSION_CHANGE_SQL = ("WITH " + _CURRENT_QUOTES + ",\n" + _NEXT_TRADING
                               + "\nSELECT * FROM previous_session")

ASOF_PREVIOUS_CHANGE_SQL = ("WITH " + _CURRENT_QUOTES + ",\n"
                            + _ASOF.format(first="2026-08-03", last="2026-08-31")
                            + "\nSELECT * FROM asof_quote")

FLATTEN_POSTS_SQL = ("WITH " + _FLAT.format(missing=0) + """
SELECT id, company_id, ts, day, followers, friends, n_urls, weight, text FROM flat""")

DAILY_SENTIMENT_BY_FEED_SQL = _DAILY + "\nSELECT * FROM daily"

DAILY_SENTIMENT_LEGACY_SQL = ("WITH " + _FLAT.format(missing=-1) + ",\nscored AS (SELECT *, "
                              + _STANDIN + """ AS s FROM flat)
SELECT company_id, day, count(*) AS total,
       sum(CASE WHEN s = 1 THEN weight ELSE 0.0 END) AS positive,
       sum(CASE WHEN s = 0 THEN weight ELSE 0.0 END) AS neutral,
       sum(CASE WHEN s = -1 THEN weight ELSE 0.0 END) AS negative,
       CAST(sum(CASE WHEN s = 1 THEN n_urls ELSE 0 END) AS BIGINT) AS positive_urls,
       CAST(sum(CASE WHEN s = 0 THEN n_urls ELSE 0 END) AS BIGINT) AS neutral_urls,
       CAST(sum(CASE WHEN s = -1 THEN n_urls ELSE 0 END) AS BIGINT) AS negative_urls
FROM scored GROUP BY company_id, day""")

ROUTE_POSTS_SQL = "WITH " + _ROUTES + "\nSELECT id, company_id FROM routes"

ROUTED_DAILY_SENTIMENT_SQL = ("WITH " + _ROUTES + """,
first_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY landed_at, feed, created_at NULLS FIRST, lang NULLS FIRST,
               "user".friends_count NULLS FIRST, "user".followers_count NULLS FIRST,
               coalesce(len(entities.urls), 0)) AS rn
    FROM posts)
  WHERE rn = 1
),
""" + _FLAT.format(missing=0).replace("FROM posts", "FROM first_delivery") + """,
scored AS (
  SELECT r.company_id, f.day, f.weight, f.n_urls, """ + _STANDIN.replace("id %", "f.id %") + """ AS s
  FROM flat f JOIN routes r ON r.id = f.id
)""" + _DAILY_SELECT.format(source="scored"))

TRAILING_THREE_DAYS_SQL = _DAILY + ",\n" + _TRAILING + "\nSELECT * FROM trail3"

LOOKBACK_DAYS_SQL = (_DAILY + """
SELECT * FROM daily
WHERE company_id = 'KAVRO' AND day BETWEEN DATE '2026-08-25' AND DATE '2026-08-27'""")

TRAINING_SET_SQL = _TRAINING + "\nSELECT * FROM training"

SERVING_FEATURES_SQL = (_DAILY + ",\n" + _CURRENT_QUOTES + ",\n"
                        + _ASOF.format(first="2026-08-17", last="2026-08-31") + ",\n"
                        + _TRAILING + """
SELECT a.company_id, a.day, a.prev_change AS f0, """ + _FEATURES + """
FROM asof_quote a JOIN trail3 t ON t.company_id = a.company_id AND t.day = a.day
WHERE a.prev_change IS NOT NULL""")

SPLIT_TRAIN_TEST_SQL = (_TRAINING + """
SELECT company_id, day,
       (('0x' || substr(md5('11|' || company_id || '|' || CAST(day AS VARCHAR)), 1, 8))::BIGINT
        % 100) < 60 AS is_train
FROM training""")

CURRENT_PREDICTIONS_SQL = "WITH " + _PREDICTIONS + "\nSELECT * FROM current_predictions"

UNPIVOT_PREDICTIONS_SQL = "WITH " + _PREDICTIONS + "\nSELECT * FROM unpivoted"

PREDICTION_OUTCOMES_SQL = "WITH " + _OUTCOMES + "\nSELECT * FROM outcomes"

CONFUSION_MATRIX_SQL = "WITH " + _OUTCOMES + "\nSELECT * FROM confusion"

RECENT_REPORT_SQL = "WITH " + _OUTCOMES + "\nSELECT * FROM recent"

METHOD_TOTALS_SQL = ("WITH " + _OUTCOMES + """
SELECT company_id, method, total, max(total) OVER (PARTITION BY company_id) AS max_total
FROM totals""")

CUMULATIVE_OUTCOMES_SQL = ("WITH " + _OUTCOMES + """,
cells AS (
  SELECT company_id, method, 'up_hit' AS outcome, 1 AS position, up_hit AS n FROM confusion
  UNION ALL SELECT company_id, method, 'down_hit', 2, down_hit FROM confusion
  UNION ALL SELECT company_id, method, 'up_miss', 3, up_miss FROM confusion
  UNION ALL SELECT company_id, method, 'down_miss', 4, down_miss FROM confusion
)
SELECT company_id, method, outcome, position,
       CAST(coalesce(sum(n) OVER (PARTITION BY company_id, method ORDER BY position
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS lower,
       CAST(sum(n) OVER (PARTITION BY company_id, method ORDER BY position
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS upper
FROM cells""")

RANK_METHODS_SQL = ("WITH " + _OUTCOMES + """
SELECT company_id, method, total,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY total DESC, method) AS INTEGER)
         AS position
FROM totals""")

REPORT_DISPLAY_SQL = ("WITH " + _OUTCOMES + """
SELECT company_id, strftime(day, '%Y-%m-%d') AS fecha,
       coalesce(CAST(change AS VARCHAR), '') AS cambio,
       CASE decisiontree WHEN 1 THEN 'Sube' WHEN 0 THEN 'Baja' END AS decisiontree,
       CASE regression WHEN 1 THEN 'Sube' WHEN 0 THEN 'Baja' END AS regression,
       CASE svm WHEN 1 THEN 'Sube' WHEN 0 THEN 'Baja' END AS svm
FROM recent""")

HIT_RATES_SQL = ("WITH " + _OUTCOMES + """
SELECT company_id, method, CAST(up_hit + down_hit + up_miss + down_miss AS BIGINT) AS judged,
       CASE WHEN up_hit + down_hit + up_miss + down_miss > 0
            THEN (up_hit + down_hit) / (up_hit + down_hit + up_miss + down_miss) END AS hit_rate,
       CASE WHEN up_hit + down_hit + up_miss + down_miss > 0
            THEN (up_hit + up_miss) / (up_hit + down_hit + up_miss + down_miss) END AS always_up_rate,
       CASE WHEN up_hit + down_hit + up_miss + down_miss > 0
            THEN (up_hit + down_hit) / (up_hit + down_hit + up_miss + down_miss)
                 - (up_hit + up_miss) / (up_hit + down_hit + up_miss + down_miss) END AS lift
FROM confusion""")

EXPORT_REPORT_FILES_SQL = ("WITH " + _OUTCOMES + """
SELECT company_id, 'confusion' AS file, 1 AS line_no,
       'metodo,acierto_sube,acierto_baja,fallo_sube,fallo_baja' AS line
FROM (SELECT DISTINCT company_id FROM companies)
UNION ALL
SELECT company_id, 'recent', 1, 'fecha,cambio,decisiontree,regression,svm'
FROM (SELECT DISTINCT company_id FROM companies)
UNION ALL
SELECT company_id, 'confusion',
       CAST(1 + row_number() OVER (PARTITION BY company_id ORDER BY method) AS INTEGER),
       concat_ws(',', method, up_hit, down_hit, up_miss, down_miss)
FROM confusion
UNION ALL
SELECT company_id, 'recent',
       CAST(1 + row_number() OVER (PARTITION BY company_id ORDER BY day DESC) AS INTEGER),
       strftime(day, '%Y-%m-%d') || ',' || coalesce(CAST(change AS VARCHAR), '') || ','
       || coalesce(CAST(decisiontree AS VARCHAR), '') || ','
       || coalesce(CAST(regression AS VARCHAR), '') || ',' || coalesce(CAST(svm AS VARCHAR), '')
FROM recent""")

TRAIN_SENTIMENT_MODEL_SQL = r"""
WITH rows AS (
  SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, text
  FROM labelled_text
  WHERE text IS NOT NULL
    AND lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) IN ('pos', 'neg', 'neu')
),
grams AS (
  SELECT category, substring(text, i, 3) AS gram
  FROM (SELECT category, text, unnest(range(1, length(text) - 1)) AS i
        FROM rows WHERE length(text) >= 3)
)
SELECT category, gram, CAST(count(*) AS BIGINT) AS count FROM grams GROUP BY category, gram
UNION ALL
SELECT category, NULL, CAST(count(*) AS BIGINT) FROM rows GROUP BY category"""

LATE_POSTS_MISSED_SQL = ("WITH " + _FLAT.format(missing=0) + """
SELECT company_id, day, count(*) AS total,
       count(*) FILTER (WHERE landed_at > CAST(day AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 12 HOUR)
         AS missed,
       count(*) FILTER (WHERE landed_at > CAST(day AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 12 HOUR)
         / count(*) AS missed_share
FROM flat GROUP BY company_id, day""")

AGGREGATE_DAY_SQL = DAILY_SENTIMENT_BY_FEED_SQL + "\nWHERE day = DATE '2026-08-27'"

BACKFILL_SENTIMENT_SQL = DAILY_SENTIMENT_BY_FEED_SQL + "\nWHERE day < DATE '2026-08-24'"

SENTIMENT_CHANGE_CORRELATION_SQL = (_DAILY + ",\n" + _CURRENT_QUOTES + ",\n" + _NEXT_TRADING
                                    + ",\n" + _TRAILING + """,
joined AS (
  SELECT p.company_id, t.d1_positive - t.d1_negative AS net, p.change
  FROM previous_session p JOIN trail3 t ON t.company_id = p.company_id AND t.day = p.day
)
SELECT company_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(net) > 0 AND stddev_samp(change) > 0
            THEN covar_samp(net, change) / (stddev_samp(net) * stddev_samp(change)) END
         AS correlation
FROM joined GROUP BY company_id""")


def _json_int(path: str, cast: str) -> str:
    return (f"(json_type(value, '{path}') IS NULL OR json_type(value, '{path}') = 'NULL' OR "
            f"(json_type(value, '{path}') IN ('UBIGINT', 'BIGINT') AND "
            f"TRY_CAST(json_extract_string(value, '{path}') AS {cast}) IS NOT NULL))")


def _json_kind(path: str, kinds: str) -> str:
    return (f"(json_type(value, '{path}') IS NULL OR "
            f"json_type(value, '{path}') IN ('NULL', {kinds}))")


def _json_objects(path: str) -> str:
    return (f"({_json_kind(path, chr(39) + 'ARRAY' + chr(39))} AND coalesce(list_bool_and("
            f"list_transform(json_extract(value, '{path}[*]'), "
            f"lambda e: json_type(e) IN ('OBJECT', 'NULL'))), true))")


def _json_texts(path: str) -> str:
    return (f"coalesce(list_bool_and(list_transform(json_extract(value, '{path}'), "
            f"lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true)")


# A landed line is a valid post when it is one JSON object (no byte-order mark)
# whose declared fields have compatible types: integers in range for the integer
# fields, booleans for the flags, strings for the texts, objects for the nested records
# and arrays of objects for the entity lists.
_VALID_LINES = """
ready AS (SELECT * FROM post_lines WHERE NOT suffix(file_name, '.tmp')),
checked AS (
  SELECT *, coalesce(json_valid(value), false) AND NOT starts_with(value, chr(65279))
            AND json_type(value) = 'OBJECT'
            AND """ + " AND ".join(
    [_json_int("$.id", "BIGINT")]
    + [_json_int(p, "INTEGER") for p in ("$.retweet_count", "$.user.friends_count",
                                         "$.user.followers_count", "$.user.statuses_count",
                                         "$.user.utc_offset")]
    + [_json_kind(p, "'BOOLEAN'") for p in ("$.favorited", "$.user.verified")]
    + [_json_kind(p, "'OBJECT'") for p in ("$.retweeted_status", "$.retweeted_status.user",
                                           "$.entities", "$.user")]
    + [_json_objects(p) for p in ("$.entities.urls", "$.entities.user_mentions",
                                  "$.entities.hashtags")]
    + [_json_kind(p, "'VARCHAR'") for p in (
        "$.created_at", "$.source", "$.lang", "$.text", "$.in_reply_to_screen_name",
        "$.retweeted_status.text", "$.retweeted_status.user.screen_name", "$.retweeted_status.user.name",
        "$.user.screen_name", "$.user.name", "$.user.time_zone")]
    + [_json_texts(p) for p in ("$.entities.urls[*].expanded_url", "$.entities.user_mentions[*].screen_name",
                                "$.entities.user_mentions[*].name", "$.entities.hashtags[*].text")]) + """ AS ok
  FROM ready
),
valid_lines AS (
  SELECT file_name, line_no, landed_at, value,
         upper(regexp_extract(file_name, '(?:^|/)feed=([^/]*)/', 1)) AS feed,
         TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
         json_extract_string(value, '$.text') AS text
  FROM checked WHERE ok
)"""

INTAKE_POST_STREAM_SQL = ("WITH " + _VALID_LINES + ",\n" + _KEYWORDS + r""",
line_tokens AS (
  SELECT DISTINCT file_name, line_no, id, value, tok
  FROM (SELECT file_name, line_no, id, value,
               unnest(regexp_split_to_array(lower(coalesce(text, '')), '[^\p{L}\p{Nd}_]+')) AS tok
        FROM valid_lines)
  WHERE tok <> ''
)
SELECT DISTINCT k.company_id, t.file_name, t.line_no, t.id, t.value
FROM line_tokens t JOIN keyword_pairs k ON t.tok = k.keyword""")

# Stream posts: valid, English, dated lines flattened from their JSON; a post is
# dropped when its instant is more than 7 days before the newest instant among
# posts that landed strictly earlier.
STREAM_DAILY_SENTIMENT_SQL = ("WITH " + _VALID_LINES + """,
stream_src AS (
  SELECT feed, landed_at,
         TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
         json_extract_string(value, '$.created_at') AS created_at,
         json_extract_string(value, '$.lang') AS lang,
         TRY_CAST(json_extract_string(value, '$.user.friends_count') AS INTEGER) AS friends,
         TRY_CAST(json_extract_string(value, '$.user.followers_count') AS INTEGER) AS followers,
         CASE WHEN coalesce(json_type(value, '$.entities.urls'), 'NULL') = 'NULL' THEN 0
              ELSE CAST(json_array_length(value, '$.entities.urls') AS INTEGER) END AS n_urls
  FROM valid_lines
),
stream_dated AS (
  SELECT *, CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
                 THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts_tz
  FROM stream_src
),
stream_posts AS (
  SELECT feed AS company_id, id, timezone('UTC', ts_tz) AS ts,
         CAST(timezone('UTC', ts_tz) AS DATE) AS day, n_urls, landed_at,
         CASE WHEN CAST(friends AS DOUBLE) + 1 > 0
              THEN log2(CAST(friends AS DOUBLE) + 1) + CAST(followers AS DOUBLE) END AS weight
  FROM stream_dated WHERE lang = 'en' AND ts_tz IS NOT NULL
),
judged AS (
  SELECT *, max(ts) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                          EXCLUDE GROUP) AS newest_before
  FROM stream_posts
),
scored AS (
  SELECT *, """ + _STANDIN + """ AS s FROM judged
  WHERE newest_before IS NULL OR ts >= newest_before - INTERVAL 7 DAY
)""" + _DAILY_SELECT.format(source="scored"))


SCREEN_COMPANIES_SQL = ("WITH " + _FLAT.format(missing=0) + """,
feeds AS (SELECT upper(feed) AS company_id, id, lang, "user".screen_name AS author FROM posts),
volume AS (
  SELECT company_id, count(DISTINCT id) AS posts, count(DISTINCT author) AS authors,
         count(DISTINCT CASE WHEN lang = 'en' THEN id END) AS english
  FROM feeds GROUP BY company_id
),
top_authors AS (
  SELECT company_id, max(n) AS top
  FROM (SELECT company_id, author, count(DISTINCT id) AS n FROM feeds WHERE author IS NOT NULL GROUP BY ALL)
  GROUP BY company_id
),
post_days AS (SELECT company_id, count(DISTINCT day) AS post_days FROM flat GROUP BY company_id)
SELECT company_id, coalesce(posts, 0) AS posts, coalesce(post_days, 0) AS post_days,
       english / posts AS english_share, coalesce(authors, 0) AS authors,
       CASE WHEN posts > 0 THEN coalesce(top, 0) / posts END AS top_author_share
FROM companies LEFT JOIN volume USING (company_id) LEFT JOIN top_authors USING (company_id)
LEFT JOIN post_days USING (company_id)""")

# Daily rows of all days that the valid landed lines touch, after these were added to the posts.
LOAD_LANDED_POSTS_SQL = (STREAM_DAILY_SENTIMENT_SQL[:STREAM_DAILY_SENTIMENT_SQL.index("judged AS (")]
                         + _FLAT.format(missing=0) + """,
scored AS (
  SELECT *, """ + _STANDIN + """ AS s
  FROM (SELECT company_id, id, day, n_urls, weight, true AS landed FROM stream_posts
        UNION ALL SELECT company_id, id, day, n_urls, weight, false FROM flat)
  WHERE day IN (SELECT day FROM stream_posts)
)""" + _DAILY_SELECT.format(source="scored").replace(
    "\nFROM scored", ",\n       count(*) FILTER (landed) AS landed\nFROM scored"))

# Company-days of the stream whose end lies the lateness allowance before the newest event time.
SETTLED_DAILY_SENTIMENT_SQL = (STREAM_DAILY_SENTIMENT_SQL + """
HAVING CAST(day AS TIMESTAMP) + INTERVAL 8 DAY <= (SELECT max(ts) FROM stream_posts)""")

SIMULATE_TRADING_SQL = ("WITH " + _OUTCOMES + """,
factors AS (
  SELECT company_id, method, day, prediction, q.price / (q.price - q.change) AS factor
  FROM outcomes JOIN current_quotes q USING (company_id, day)
  WHERE outcome IS NOT NULL AND q.price > 0 AND q.price - q.change > 0
),
money AS (
  SELECT *, product(CASE WHEN prediction = 1 THEN factor ELSE 1 END)
              OVER (PARTITION BY company_id, method ORDER BY day) AS money
  FROM factors
),
peaks AS (
  SELECT *, greatest(1.0, max(money) OVER (PARTITION BY company_id, method ORDER BY day)) AS peak FROM money
)
SELECT company_id, method, count(*) AS days, count(*) FILTER (prediction = 1) AS days_held,
       arg_max(money, day) AS growth, product(factor) AS hold_growth, min(money / peak) AS lowest_ratio
FROM peaks GROUP BY company_id, method""")

DAILY_TALKING_POINTS_SQL = ("WITH " + _FLAT.format(missing=0) + """,
words AS (
  SELECT company_id, day, word, count(DISTINCT id) AS posts
  FROM (SELECT company_id, day, id, unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}_]+')) AS word FROM flat)
  WHERE word <> '' GROUP BY ALL
),
sizes AS (SELECT company_id, day, count(DISTINCT id) AS n FROM flat GROUP BY ALL),
expectations AS (
  SELECT w.*, CAST(n AS DOUBLE) * sum(posts) OVER (PARTITION BY company_id, word) / all_posts AS expected
  FROM words w JOIN sizes USING (company_id, day)
  JOIN (SELECT company_id, sum(n) AS all_posts FROM sizes GROUP BY company_id) USING (company_id)
),
scored AS (
  SELECT *, 2 * (posts * ln(posts / expected) - posts + expected) AS score
  FROM expectations WHERE posts >= 2 AND posts > expected
)
SELECT company_id, day, CAST(position AS INTEGER) AS position, word, posts, expected, score
FROM (SELECT *, row_number() OVER (PARTITION BY company_id, day ORDER BY score DESC, word) AS position FROM scored)
WHERE position <= 10""")
