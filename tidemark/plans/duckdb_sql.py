"""DuckDB statements that state some results independently of the Spark jobs.

The landed tables are registered as views under their own names.  The
statements compute from the base columns with DuckDB's JSON functions, so they
share no parsing code with the jobs; the tests compare the two.
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _number(field: str) -> str:
    """A JSON number field as DOUBLE; any other JSON type is null."""
    return (f"CASE WHEN json_type(v, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN json_extract(v, '$.{field}')::DOUBLE END")


def _text(field: str) -> str:
    """A JSON string field; any other JSON type is null."""
    return f"CASE WHEN json_type(v, '$.{field}') = 'VARCHAR' THEN json_extract_string(v, '$.{field}') END"


# Price records of messages that are JSON objects, and the valid ones (text symbol, readable time).
PRICE_MESSAGES = """price_objects AS (
  SELECT partition, "offset", msg_time, decode(value) AS v
  FROM price_messages WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
)"""
PRICE_RECORDS = f"""price_records AS (
  SELECT partition, "offset", msg_time, {_text('symbol')} AS symbol,
         try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS ts,
         {_number('high')} AS high, {_number('low')} AS low, {_number('volume')} AS volume, {_number('close')} AS close
  FROM price_objects
)"""
VALID_PRICES = "valid_prices AS (SELECT * FROM price_records WHERE symbol IS NOT NULL AND ts IS NOT NULL)"
# The price table: per (symbol, time) each partition's lowest offset, then the earliest message time of these.
PRICE_ROWS = """price AS (
  SELECT symbol, ts AS "timestamp", high, low, volume, close AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY msg_time, partition) AS rn FROM (
      SELECT *, row_number() OVER (PARTITION BY symbol, ts, partition ORDER BY "offset") AS in_partition
      FROM valid_prices) WHERE in_partition = 1) WHERE rn = 1
)"""
_PRICES = (PRICE_MESSAGES, PRICE_RECORDS, VALID_PRICES)

POST_MESSAGES = """post_objects AS (
  SELECT partition, "offset", msg_time, decode(value) AS v
  FROM post_messages WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
)"""
# Posts the stream stores: one per message with a text url, source and symbol.
POST_ROWS = f"""post AS (
  SELECT * FROM (
    SELECT partition, "offset", msg_time, {_text('url')} AS url, {_text('title')} AS title,
           {_text('content')} AS content, try_cast(json_extract_string(v, '$.time') AS TIMESTAMP) AS "timestamp",
           {_text('source')} AS domain, {_text('symbol')} AS symbol
    FROM post_objects)
  WHERE url IS NOT NULL AND domain IS NOT NULL AND symbol IS NOT NULL
)"""
_POSTS = (POST_MESSAGES, POST_ROWS)

PRICE_TABLE = _with(*_PRICES, PRICE_ROWS) + "SELECT * FROM price"

CANDLES_PER_COIN = _with(*_PRICES, PRICE_ROWS) + """
SELECT symbol, count(*) AS n_candles, max(price) AS max_price FROM price GROUP BY symbol
"""

SEEN_SYMBOLS = _with(*_PRICES) + """
SELECT symbol, row_number() OVER (ORDER BY first_arrival) AS rank, first_partition, first_offset FROM (
  SELECT symbol, arg_min(partition, (msg_time, partition, "offset")) AS first_partition,
         arg_min("offset", (msg_time, partition, "offset")) AS first_offset,
         min((msg_time, partition, "offset")) AS first_arrival
  FROM valid_prices GROUP BY symbol)
"""

SEEN_SYMBOL_SET = _with(*_PRICES) + "SELECT DISTINCT symbol FROM valid_prices"

CANDLE_CONFLICTS = _with(*_PRICES) + """
SELECT symbol, ts AS "timestamp", count(*) AS n_messages, count(DISTINCT close) AS n_closes,
       arg_min_null(close, (msg_time, partition, "offset")) AS kept_price,
       arg_max_null(close, (msg_time, partition, "offset")) AS last_close
FROM valid_prices GROUP BY symbol, ts HAVING count(DISTINCT close) >= 2
"""

POST_TABLE = _with(*_POSTS) + """
SELECT partition, "offset", url, title, content, "timestamp", domain, symbol FROM post
"""

NEWS_PER_COIN = _with(*_POSTS) + """
SELECT symbol, count(*) AS n_posts, count(DISTINCT url) AS n_urls, count(DISTINCT domain) AS n_platforms,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM post GROUP BY symbol
"""

POSTS_PER_PLATFORM = _with(*_POSTS) + """
SELECT domain, count(*) AS n_posts, count(DISTINCT symbol) AS n_coins, count(DISTINCT url) AS n_urls
FROM post GROUP BY domain
"""

REPOSTED_URLS = _with(*_POSTS) + """
SELECT url, count(*) AS n_posts, count(DISTINCT symbol) AS n_symbols, count(DISTINCT title) AS n_titles,
       arg_min(partition, (msg_time, partition, "offset")) AS first_partition,
       arg_min("offset", (msg_time, partition, "offset")) AS first_offset
FROM post GROUP BY url HAVING count(*) >= 2
"""

SOURCE_PLATFORMS = _with(*_POSTS) + """
SELECT domain, domain AS platform_name,
       arg_min(partition, (msg_time, partition, "offset")) AS first_partition,
       arg_min("offset", (msg_time, partition, "offset")) AS first_offset
FROM post GROUP BY domain
"""

DAILY_ACTIVITY = _with(*_PRICES, PRICE_ROWS, *_POSTS) + """
SELECT coalesce(c.symbol, p.symbol) AS symbol, coalesce(c.day, p.day) AS day,
       coalesce(n_candles, 0) AS n_candles, coalesce(n_posts, 0) AS n_posts, avg_price
FROM (SELECT symbol, CAST("timestamp" AS DATE) AS day, count(*) AS n_candles, avg(price) AS avg_price
      FROM price GROUP BY 1, 2) c
FULL OUTER JOIN (SELECT symbol, CAST("timestamp" AS DATE) AS day, count(*) AS n_posts
                 FROM post WHERE "timestamp" IS NOT NULL GROUP BY 1, 2) p
ON c.symbol = p.symbol AND c.day = p.day
"""

DAILY_BARS = _with(*_PRICES, PRICE_ROWS) + """
SELECT symbol, CAST("timestamp" AS DATE) AS day,
       arg_min_null(price, "timestamp") AS open, max(high) AS high, min(low) AS low,
       arg_max_null(price, "timestamp") AS close, sum(volume) AS volume, count(*) AS n_candles
FROM price GROUP BY 1, 2
"""

CANDLE_GAPS = _with(*_PRICES, PRICE_ROWS) + """
SELECT symbol, gap_start, gap_end,
       CAST(floor((epoch(gap_end) - epoch(gap_start)) / 60) - 1 AS BIGINT) AS missing
FROM (SELECT symbol, lag("timestamp") OVER (PARTITION BY symbol ORDER BY "timestamp") AS gap_start,
             "timestamp" AS gap_end FROM price)
WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 60
"""

# User messages with the first failed check: not an object, no id, malformed id, id already taken.
_USER_CHECKS = r"""
WITH m AS (
  SELECT partition, "offset", msg_time, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v
  FROM user_messages
), c AS (
  SELECT partition, "offset", msg_time, v,
         CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(v) THEN
           CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN json_extract_string(v, '$.id') END END AS id
  FROM m
), s AS (
  SELECT *, CASE WHEN NOT is_object THEN 'unparsable' WHEN id IS NULL THEN 'missing_id'
                 WHEN NOT regexp_matches(id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
                 THEN 'bad_id' END AS shape
  FROM c
), checked AS (
  SELECT *, CASE WHEN shape IS NULL AND row_number() OVER (
                   PARTITION BY lower(id), shape IS NULL ORDER BY msg_time, partition, "offset") > 1
                 THEN 'repeated_id' ELSE shape END AS reason
  FROM s
)
"""

USER_QUARANTINE = _USER_CHECKS + """
SELECT partition, "offset", reason, v AS value FROM checked WHERE reason IS NOT NULL
"""

ACCEPTED_USERS = _USER_CHECKS + """
SELECT lower(id) AS id, json_extract_string(v, '$.first_name') AS first_name,
       json_extract_string(v, '$.last_name') AS last_name, json_extract_string(v, '$.gender') AS gender,
       json_extract_string(v, '$.address') AS address, json_extract_string(v, '$.post_code') AS post_code,
       json_extract_string(v, '$.email') AS email, json_extract_string(v, '$.username') AS username,
       try_cast(json_extract_string(v, '$.registered_date') AS TIMESTAMP) AS registered_date,
       json_extract_string(v, '$.phone') AS phone, json_extract_string(v, '$.picture') AS picture
FROM (SELECT *, row_number() OVER (PARTITION BY lower(id) ORDER BY msg_time, partition) AS rn FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(id), partition ORDER BY "offset") AS in_partition
        FROM checked WHERE shape IS NULL) WHERE in_partition = 1) WHERE rn = 1
"""

# Quarantined price messages: not a JSON object, then no text symbol, then no readable time.
PRICE_QUARANTINE = """
WITH m AS (
  SELECT partition, "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM price_messages
), c AS (
  SELECT partition, "offset", v,
         CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(v) THEN
           CASE WHEN json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') END END AS symbol,
         CASE WHEN json_valid(v) THEN try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) END AS ts
  FROM m
)
SELECT partition, "offset",
       CASE WHEN NOT is_object THEN 'unparsable' WHEN symbol IS NULL THEN 'missing_symbol'
            ELSE 'missing_timestamp' END AS reason,
       v AS value
FROM c WHERE NOT is_object OR symbol IS NULL OR ts IS NULL
"""

# Quarantined post messages: not a JSON object, then no text url, source or symbol, in that order.
POST_QUARANTINE = """
WITH m AS (
  SELECT partition, "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM post_messages
), c AS (
  SELECT partition, "offset", v,
         CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.url') = 'VARCHAR', false) ELSE false END AS has_url,
         CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.source') = 'VARCHAR', false) ELSE false END AS has_source,
         CASE WHEN json_valid(v) THEN coalesce(json_type(v, '$.symbol') = 'VARCHAR', false) ELSE false END AS has_symbol
  FROM m
)
SELECT partition, "offset",
       CASE WHEN NOT is_object THEN 'unparsable' WHEN NOT has_url THEN 'missing_url'
            WHEN NOT has_source THEN 'missing_source' ELSE 'missing_symbol' END AS reason,
       v AS value
FROM c WHERE NOT is_object OR NOT has_url OR NOT has_source OR NOT has_symbol
"""

# Export rows with empty cells as null; the whole export counts for nothing if one row fails to parse.
EXPORT_LINKS = r"""
WITH r AS (
  SELECT nullif(url, '') AS url, nullif(symbol, '') AS symbol, nullif("timestamp", '') AS ts,
         nullif(market_cap, '') AS cap, nullif(circulating_supply, '') AS supply
  FROM merged_posts
), bad AS (
  SELECT count(*) AS n FROM r
  WHERE (ts IS NOT NULL AND (NOT regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')
                             OR try_cast(ts AS TIMESTAMP) IS NULL))
     OR (cap IS NOT NULL AND NOT regexp_matches(cap, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
     OR (supply IS NOT NULL AND NOT regexp_matches(supply, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
)
SELECT DISTINCT url, symbol FROM r
WHERE url IS NOT NULL AND symbol IS NOT NULL AND (SELECT n FROM bad) = 0
"""

CLEAN_MARKET_LIST = r"""
SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS pair FROM pair_list
WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
"""


def _once(table: str) -> str:
    """Landed responses once per payload id (repeats are identical copies)."""
    return f"""{table}_once AS (
  SELECT payload_id, any_value(seq) AS seq, any_value(request_key) AS request_key,
         any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM {table} GROUP BY payload_id
)"""


# Candle responses: the first inner array of at least six elements, or the reason there is none.
CANDLE_SHAPES = _once("candle_responses") + """,
candle_shapes AS (
  SELECT payload_id, seq, request_key, body,
         CASE WHEN NOT json_valid(body) THEN 'unparsable'
              WHEN json_type(body) = 'OBJECT' THEN 'error'
              WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
              WHEN json_type(body) <> 'ARRAY' THEN 'not_candle'
              WHEN coalesce(json_type(body, '$[0]'), '') <> 'ARRAY' THEN 'not_candle'
              WHEN json_array_length(body, '$[0]') < 6 THEN 'not_candle' END AS reason
  FROM candle_responses_once
)"""

CANDLE_RECORD_ROWS = r"""candle_records AS (
  SELECT payload_id, seq, request_key AS market, replace(upper(request_key), 'USDT', '') AS symbol,
         CASE WHEN regexp_matches(json_extract_string(body, '$[0][0]'), '^[+-]?[0-9]+$')
              THEN make_timestamp(CAST(floor(CAST(json_extract_string(body, '$[0][0]') AS BIGINT) / 1000) AS BIGINT) * 1000000)
         END AS "timestamp",
         try_cast(json_extract_string(body, '$[0][1]') AS DOUBLE) AS open,
         try_cast(json_extract_string(body, '$[0][2]') AS DOUBLE) AS high,
         try_cast(json_extract_string(body, '$[0][3]') AS DOUBLE) AS low,
         try_cast(json_extract_string(body, '$[0][4]') AS DOUBLE) AS close,
         try_cast(json_extract_string(body, '$[0][5]') AS DOUBLE) AS volume
  FROM candle_shapes WHERE reason IS NULL
)"""

CANDLE_RECORDS = "WITH " + CANDLE_SHAPES + ",\n" + CANDLE_RECORD_ROWS + """
SELECT payload_id, symbol, "timestamp", open, high, low, close, volume FROM candle_records
"""

# Newest candle per market; equal times go to the later landing.
LATEST_CANDLE = "WITH " + CANDLE_SHAPES + ",\n" + CANDLE_RECORD_ROWS + """
SELECT market, arg_max(symbol, ("timestamp", seq)) AS symbol, arg_max(payload_id, ("timestamp", seq)) AS payload_id,
       max("timestamp") AS "timestamp", arg_max_null(open, ("timestamp", seq)) AS open,
       arg_max_null(high, ("timestamp", seq)) AS high, arg_max_null(low, ("timestamp", seq)) AS low,
       arg_max_null(close, ("timestamp", seq)) AS close, arg_max_null(volume, ("timestamp", seq)) AS volume
FROM candle_records WHERE "timestamp" IS NOT NULL GROUP BY market
"""

CANDLE_FAILURES = "WITH " + CANDLE_SHAPES + """
SELECT payload_id, request_key, reason FROM candle_shapes WHERE reason IS NOT NULL
"""

PROFILE_FAILURES = "WITH " + _once("profile_responses") + """
SELECT payload_id, fetched_at, reason FROM (
  SELECT payload_id, fetched_at,
         CASE WHEN NOT json_valid(body) THEN 'unparsable'
              WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'error'
              WHEN json_array_length(body, '$.results') = 0 THEN 'empty' END AS reason
  FROM profile_responses_once)
WHERE reason IS NOT NULL
"""

# Every entry of every listings response with a data array, with its 0-based position.
LISTING_ENTRIES = "WITH " + _once("listing_responses") + """,
with_data AS (
  SELECT payload_id, seq, body FROM listing_responses_once
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data'), '') = 'ARRAY'
),
entries AS (
  SELECT payload_id, seq, pos, json_extract(body, '$.data[' || pos || ']') AS e
  FROM with_data, range(CAST(json_array_length(body, '$.data') AS BIGINT)) AS t(pos)
)
SELECT payload_id, seq, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.symbol') AS symbol,
       try_cast(json_extract_string(e, '$.quote.USD.market_cap') AS DECIMAL(38, 2)) AS market_cap,
       try_cast(json_extract_string(e, '$.circulating_supply') AS DECIMAL(38, 2)) AS circulating_supply
FROM entries
"""


TOP_ENTRIES = "SELECT * FROM (" + LISTING_ENTRIES + ") WHERE pos < 400"

# Socket frames that carry a non-empty kline object; k.t and k.T are different keys.
FRAME_CANDLES = _once("kline_frames") + r""",
frames AS (
  SELECT payload_id, seq, request_key AS session, body,
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body, '$.data.k') = 'OBJECT' THEN len(json_keys(body, '$.data.k')) > 0 ELSE false END
         ELSE false END AS has_k
  FROM kline_frames_once
),
frame_candles AS (
  SELECT payload_id, session, seq, json_extract_string(body, '$.data.k.s') AS market,
         replace(json_extract_string(body, '$.data.k.s'), 'USDT', '') AS symbol,
         CASE WHEN regexp_matches(json_extract_string(body, '$.data.k.t'), '^[+-]?[0-9]+$')
              THEN make_timestamp(CAST(floor(CAST(json_extract_string(body, '$.data.k.t') AS BIGINT) / 1000) AS BIGINT) * 1000000)
         END AS "timestamp",
         try_cast(json_extract_string(body, '$.data.k.h') AS DOUBLE) AS high,
         try_cast(json_extract_string(body, '$.data.k.l') AS DOUBLE) AS low,
         try_cast(json_extract_string(body, '$.data.k.v') AS DOUBLE) AS volume,
         try_cast(json_extract_string(body, '$.data.k.c') AS DOUBLE) AS price
  FROM frames WHERE has_k
)"""

SOCKET_CANDLES = "WITH " + FRAME_CANDLES + """
SELECT payload_id, session, seq, market, symbol, "timestamp", high, low, volume, price FROM frame_candles
"""

# Target markets: '<symbol>USDT' if listed, else 'USDT<symbol>', over the cleaned market list.
_TARGET_PAIRS = r"""pairs AS (
  SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS pair FROM pair_list
),
targets AS (
  SELECT DISTINCT coalesce(d.pair, i.pair) AS pair
  FROM coin_catalog c
  LEFT JOIN pairs d ON d.pair = c.symbol || 'USDT'
  LEFT JOIN pairs i ON i.pair = 'USDT' || c.symbol
  WHERE coalesce(d.pair, i.pair) IS NOT NULL
),
good AS (
  SELECT * FROM frame_candles
  WHERE market IN (SELECT pair FROM targets) AND "timestamp" IS NOT NULL AND price IS NOT NULL
)"""

KLINE_SNAPSHOT = "WITH " + FRAME_CANDLES + ",\n" + _TARGET_PAIRS + """
SELECT session, symbol, arg_min(payload_id, seq) AS payload_id, arg_min("timestamp", seq) AS "timestamp",
       arg_min_null(high, seq) AS high, arg_min_null(low, seq) AS low, arg_min_null(volume, seq) AS volume,
       arg_min(price, seq) AS price
FROM good GROUP BY session, symbol
"""

SNAPSHOT_COVERAGE = "WITH " + FRAME_CANDLES + ",\n" + _TARGET_PAIRS + """
SELECT s.session, coalesce(p.processed, 0) AS processed,
       (SELECT count(DISTINCT replace(pair, 'USDT', '')) FROM targets) AS targets,
       coalesce(p.processed, 0) = (SELECT count(DISTINCT replace(pair, 'USDT', '')) FROM targets) AS complete
FROM (SELECT DISTINCT request_key AS session FROM kline_frames) s
LEFT JOIN (SELECT session, count(DISTINCT symbol) AS processed FROM good GROUP BY session) p ON s.session = p.session
"""

LAST_ENTRY_PER_SYMBOL = """
SELECT payload_id, symbol, arg_max(seq, pos) AS seq, max(pos) AS pos, arg_max_null(name, pos) AS name,
       arg_max_null(market_cap, pos) AS market_cap, arg_max_null(circulating_supply, pos) AS circulating_supply
FROM (""" + TOP_ENTRIES + """) WHERE symbol IS NOT NULL GROUP BY payload_id, symbol
"""

LISTING_FAILURES = "WITH " + _once("listing_responses") + """
SELECT payload_id, seq, fetched_at,
       CASE WHEN json_valid(body) THEN try_cast(json_extract_string(body, '$.status.error_code') AS BIGINT) END AS error_code,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status.error_message') END AS error_message
FROM listing_responses_once
WHERE CASE WHEN json_valid(body)
           THEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY'
           ELSE true END
"""

# Seen symbols start as placeholders; the latest response (by seq) listing them, and its last entry, overwrites them.
SEEN = "seen AS (SELECT DISTINCT symbol FROM valid_prices)"
TOP_400 = "entries AS (" + TOP_ENTRIES + ")"
WINNERS = """winner AS (
  SELECT symbol, arg_max_null(name, (seq, payload_id, pos)) AS name,
         arg_max_null(market_cap, (seq, payload_id, pos)) AS market_cap,
         arg_max_null(circulating_supply, (seq, payload_id, pos)) AS circulating_supply
  FROM entries WHERE symbol IN (SELECT symbol FROM seen) GROUP BY symbol
)"""
COINS = """coins AS (
  SELECT s.symbol,
         CASE WHEN w.symbol IS NULL THEN s.symbol ELSE w.name END AS name,
         CASE WHEN w.symbol IS NULL THEN CAST(0 AS DECIMAL(38, 2)) ELSE w.market_cap END AS market_cap,
         CASE WHEN w.symbol IS NULL THEN CAST(0 AS DECIMAL(38, 2)) ELSE w.circulating_supply END AS circulating_supply
  FROM seen s LEFT JOIN winner w ON s.symbol = w.symbol
)"""

COINS_FROM_PRICES = _with(*_PRICES, SEEN, TOP_400, WINNERS, COINS) + "SELECT * FROM coins"

LATEST_PRICES = _with(*_PRICES, PRICE_ROWS, SEEN, TOP_400, WINNERS, COINS) + """
SELECT l.symbol, c.name, c.market_cap, l."timestamp", l.price
FROM (SELECT symbol, max("timestamp") AS "timestamp", arg_max_null(price, "timestamp") AS price
      FROM price GROUP BY symbol) l
JOIN coins c ON c.symbol = l.symbol
"""


def _profile(path: str) -> str:
    return f"json_extract_string(body, '$.results[0].{path}')"


# One user per response whose results hold a profile; the id is the payload id's MD5 as a UUID.
PROFILE_USERS = "WITH " + _once("profile_responses") + """
SELECT payload_id,
       lower(concat_ws('-', substr(md5(payload_id), 1, 8), substr(md5(payload_id), 9, 4), substr(md5(payload_id), 13, 4),
                       substr(md5(payload_id), 17, 4), substr(md5(payload_id), 21, 12))) AS id,
       """ + _profile("name.first") + """ AS first_name, """ + _profile("name.last") + """ AS last_name,
       """ + _profile("gender") + """ AS gender,
       """ + _profile("location.street.number") + " || ' ' || " + _profile("location.street.name") + """
         || ', ' || """ + _profile("location.city") + " || ', ' || " + _profile("location.state") + """
         || ', ' || """ + _profile("location.country") + """ AS address,
       """ + _profile("location.postcode") + """ AS post_code, """ + _profile("email") + """ AS email,
       """ + _profile("login.username") + """ AS username, """ + _profile("dob.date") + """ AS dob,
       """ + _profile("registered.date") + """ AS registered_date, """ + _profile("phone") + """ AS phone,
       """ + _profile("picture.medium") + """ AS picture
FROM profile_responses_once
WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.results') = 'ARRAY', false)
                                      AND coalesce(json_array_length(body, '$.results'), 0) > 0
           ELSE false END
"""

# Stream symbols (valid price and post records) that the export backfill did not provide.
STREAM_PLACEHOLDERS = _with(*_PRICES, *_POSTS) + r""",
export AS (
  SELECT nullif(symbol, '') AS symbol, nullif("timestamp", '') AS ts, nullif(market_cap, '') AS cap,
         nullif(circulating_supply, '') AS supply
  FROM merged_posts
),
export_ok AS (
  SELECT count(*) = 0 AS ok FROM export
  WHERE (ts IS NOT NULL AND (NOT regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')
                             OR try_cast(ts AS TIMESTAMP) IS NULL))
     OR (cap IS NOT NULL AND NOT regexp_matches(cap, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
     OR (supply IS NOT NULL AND NOT regexp_matches(supply, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
),
stream_symbols AS (SELECT symbol FROM valid_prices UNION SELECT symbol FROM post)
SELECT symbol, symbol AS name, CAST(0 AS DECIMAL(38, 2)) AS market_cap, CAST(0 AS DECIMAL(38, 2)) AS circulating_supply
FROM stream_symbols
WHERE symbol NOT IN (SELECT symbol FROM export WHERE symbol IS NOT NULL AND (SELECT ok FROM export_ok))
"""


def _decoded(table: str, fields: str) -> str:
    """Every message of a topic with its record fields; all null unless the value is one JSON object."""
    return f"""
WITH m AS (
  SELECT partition, "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM {table}
), c AS (
  SELECT partition, "offset", v, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_object
  FROM m
)
SELECT partition, "offset", {fields} FROM c
"""


def _when_object(expr: str) -> str:
    return f"CASE WHEN is_object THEN {expr} END"


DECODED_PRICES = _decoded("price_messages", ", ".join([
    _when_object(_text("symbol")) + " AS symbol",
    _when_object("try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP)") + ' AS "timestamp"',
    *[_when_object(_number(f)) + f" AS {f}" for f in ("open", "high", "low", "close", "volume")]]))

DECODED_POSTS = _decoded("post_messages", ", ".join([
    _when_object(_text("title")) + " AS title", _when_object(_text("url")) + " AS url",
    _when_object(_text("content")) + " AS content",
    _when_object("try_cast(json_extract_string(v, '$.time') AS TIMESTAMP)") + " AS time",
    _when_object(_text("source")) + " AS source", _when_object(_text("symbol")) + " AS symbol"]))

DECODED_USERS = _decoded("user_messages", ", ".join([
    *[_when_object(f"json_extract_string(v, '$.{f}')") + f" AS {f}"
      for f in ("id", "address", "email", "first_name", "gender", "last_name", "phone", "picture", "post_code")],
    _when_object("try_cast(json_extract_string(v, '$.registered_date') AS TIMESTAMP)") + " AS registered_date",
    _when_object("json_extract_string(v, '$.username')") + " AS username"]))


def _replay(table: str) -> str:
    return f"""
SELECT partition, "offset", row_number() OVER (PARTITION BY partition ORDER BY "offset") AS n,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value
FROM {table}
"""


STATEMENTS: dict[str, str] = {
    "decode_prices": DECODED_PRICES,
    "decode_posts": DECODED_POSTS,
    "decode_users": DECODED_USERS,
    "profile_sweep": PROFILE_USERS,
    "stream_coin_placeholders": STREAM_PLACEHOLDERS,
    "price_stream_load": PRICE_TABLE,
    "coin_candle_summary": CANDLES_PER_COIN,
    "seen_symbols": SEEN_SYMBOLS,
    "seen_symbols_stream": SEEN_SYMBOL_SET,
    "candle_conflicts": CANDLE_CONFLICTS,
    "price_rejects": PRICE_QUARANTINE,
    "post_stream_load": POST_TABLE,
    "post_rejects": POST_QUARANTINE,
    "stream_platforms": SOURCE_PLATFORMS,
    "coin_news_counts": NEWS_PER_COIN,
    "platform_post_counts": POSTS_PER_PLATFORM,
    "post_url_reposts": REPOSTED_URLS,
    "coin_daily_activity": DAILY_ACTIVITY,
    "coin_daily_candles": DAILY_BARS,
    "candle_gaps": CANDLE_GAPS,
    "backfill_post_links": EXPORT_LINKS,
    "valid_pairs": CLEAN_MARKET_LIST,
    "candle_sweep": CANDLE_RECORDS,
    "candle_rejects": CANDLE_FAILURES,
    "profile_rejects": PROFILE_FAILURES,
    "flatten_listings": LISTING_ENTRIES,
    "top_listings": TOP_ENTRIES,
    "last_listing_per_symbol": LAST_ENTRY_PER_SYMBOL,
    "listing_failures": LISTING_FAILURES,
    "coin_dimension_from_prices": COINS_FROM_PRICES,
    "socket_candles": SOCKET_CANDLES,
    "kline_snapshot": KLINE_SNAPSHOT,
    "snapshot_coverage": SNAPSHOT_COVERAGE,
    "latest_candle": LATEST_CANDLE,
    "latest_price_per_coin": LATEST_PRICES,
    "user_rejects": USER_QUARANTINE,
    "user_stream_load": ACCEPTED_USERS,
    "price_topic_replay": _replay("price_messages"),
    "post_topic_replay": _replay("post_messages"),
    "user_topic_replay": _replay("user_messages"),
}
