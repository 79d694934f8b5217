"""DuckDB statements for the reports on coins, news and publishers, and for what whole collections load."""

from __future__ import annotations

from tidemark.plans import duckdb_sql as base


def _inner(statement: str) -> str:
    return f"({statement})"


# Of a candle's landed records, the one that landed first.
COLLECTED_PRICES = "WITH " + base.CANDLE_SHAPES + ",\n" + base.CANDLE_RECORD_ROWS + """
SELECT symbol, "timestamp", arg_min_null(high, (seq, payload_id)) AS high, arg_min_null(low, (seq, payload_id)) AS low,
       arg_min_null(volume, (seq, payload_id)) AS volume, arg_min_null(close, (seq, payload_id)) AS price
FROM candle_records WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL GROUP BY symbol, "timestamp"
"""

_FETCHED = f"""fetched AS (
  SELECT e.*, r.fetched_at FROM {_inner(base.LAST_ENTRY_PER_SYMBOL)} e
  JOIN (SELECT DISTINCT payload_id, fetched_at FROM listing_responses) r ON r.payload_id = e.payload_id
)"""

# A version starts where an entry differs from the symbol's entry before.
ATTRIBUTE_VERSIONS = "WITH " + _FETCHED + """,
one_per_time AS (
  SELECT * FROM fetched QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq DESC, payload_id DESC) = 1
),
compared AS (
  SELECT *, lag(fetched_at) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w
            OR market_cap IS DISTINCT FROM lag(market_cap) OVER w
            OR circulating_supply IS DISTINCT FROM lag(circulating_supply) OVER w AS starts
  FROM one_per_time WINDOW w AS (PARTITION BY symbol ORDER BY fetched_at)
)
SELECT symbol, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS valid_to,
       name, market_cap, circulating_supply
FROM compared WHERE starts
"""

REFRESHED_COINS = base._with(*base._PRICES, base.SEEN, _FETCHED) + """,
newest AS (SELECT * FROM fetched QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC, payload_id DESC) = 1)
SELECT s.symbol, CASE WHEN n.symbol IS NULL THEN s.symbol ELSE n.name END AS name,
       CASE WHEN n.symbol IS NULL THEN 0::DECIMAL(38, 2) ELSE n.market_cap END AS market_cap,
       CASE WHEN n.symbol IS NULL THEN 0::DECIMAL(38, 2) ELSE n.circulating_supply END AS circulating_supply,
       n.fetched_at AS refreshed_at,
       (SELECT count(DISTINCT f.payload_id) FROM fetched f WHERE f.symbol = s.symbol) AS n_responses
FROM seen s LEFT JOIN newest n ON n.symbol = s.symbol
"""

SHARED_NEWS = base._with(*base._POSTS, f"links AS (SELECT url, symbol FROM {_inner(base.EXPORT_LINKS)} UNION SELECT url, symbol FROM post)") + """,
totals AS (SELECT symbol, count(*) AS n FROM links GROUP BY symbol),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_shared
  FROM links a JOIN links b ON a.url = b.url AND a.symbol < b.symbol GROUP BY 1, 2
)
SELECT symbol_a, symbol_b, n_shared, x.n + y.n - n_shared AS n_either, n_shared / (x.n + y.n - n_shared) AS overlap
FROM pairs JOIN totals x ON x.symbol = symbol_a JOIN totals y ON y.symbol = symbol_b
"""

RETURN_CORRELATION = base._with(*base._PRICES, base.PRICE_ROWS) + """,
closes AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS day, arg_max(price, "timestamp") AS price
  FROM price WHERE price > 0 GROUP BY 1, 2
),
returns AS (
  SELECT c.symbol, c.day, c.price / p.price - 1 AS change
  FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.day = c.day - 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.day = b.day AND a.symbol < b.symbol GROUP BY 1, 2 HAVING count(*) >= 3
"""

PRICE_REACTION = base._with(*base._PRICES, base.PRICE_ROWS, *base._POSTS) + """,
matched AS (
  SELECT p.domain, p.partition, p."offset",
         arg_max(c.price, c."timestamp") FILTER (c."timestamp" <= p."timestamp") AS before,
         arg_max(c.price, c."timestamp") FILTER (c."timestamp" > p."timestamp"
                                                 AND c."timestamp" <= p."timestamp" + INTERVAL 24 HOUR) AS after
  FROM post p LEFT JOIN price c ON c.symbol = p.symbol AND c.price > 0 GROUP BY 1, 2, 3
)
SELECT domain, count(*) AS n_posts, count(after / before) AS n_priced, count(*) FILTER (after > before) AS n_up,
       count(*) FILTER (after < before) AS n_down, avg(after / before - 1) AS avg_change
FROM matched GROUP BY domain
"""

MARKET_INDEX = base._with(*base._PRICES, base.PRICE_ROWS, f"versions AS {_inner(ATTRIBUTE_VERSIONS)}") + """,
closes AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS day, arg_max(price, "timestamp") AS price
  FROM price WHERE price > 0 GROUP BY 1, 2
),
weighted AS (
  SELECT c.day, c.price / p.price - 1 AS change, v.market_cap AS cap
  FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.day = c.day - 1
  JOIN versions v ON v.symbol = c.symbol AND v.valid_from <= c.day::TIMESTAMP
                     AND (v.valid_to > c.day::TIMESTAMP OR v.valid_to IS NULL)
  WHERE v.market_cap > 0
),
days AS (
  SELECT day, count(*) AS n_coins, sum(cap)::DECIMAL(38, 2) AS total_cap,
         sum(cap::DOUBLE * change) / sum(cap::DOUBLE) AS change
  FROM weighted GROUP BY day
)
SELECT *, 100 * product(1 + change) OVER (ORDER BY day) AS index_value FROM days
"""

# One post per exported URL, from its first row; none if the export is invalid and so has no links.
_EXPORTED_POSTS = f"""exported AS (
  SELECT url, nullif(title, '') AS title, nullif(content, '') AS content, nullif(domain, '') AS domain
  FROM (SELECT *, row_number() OVER () AS place FROM merged_posts)
  WHERE url <> '' AND EXISTS (FROM {_inner(base.EXPORT_LINKS)})
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY place) = 1
)"""

PLATFORM_SPELLINGS = base._with(*base._POSTS, _EXPORTED_POSTS) + r""",
names AS (
  SELECT domain, nullif(platform_name, '') AS platform_name
  FROM (SELECT *, row_number() OVER () AS place FROM merged_posts)
  WHERE domain <> '' AND EXISTS (FROM exported)
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY place) = 1
),
platform AS (
  SELECT * FROM names UNION ALL SELECT DISTINCT domain, domain FROM post WHERE domain NOT IN (SELECT domain FROM names)
),
counted AS (
  SELECT p.*, (SELECT count(*) FROM (SELECT domain FROM exported UNION ALL SELECT domain FROM post) x
               WHERE x.domain = p.domain) AS n_posts
  FROM platform p
)
SELECT domain, platform_name, n_posts,
       first_value(domain) OVER (PARTITION BY lower(trim(domain, E' \t\r\n')) ORDER BY n_posts DESC, domain) AS kept_domain
FROM counted
"""

# The statistic is 2 * sum(o * ln(o / e)) over the four groups of articles.
NEWS_KEYWORDS = base._with(*base._POSTS, _EXPORTED_POSTS, f"links AS (SELECT url, symbol FROM {_inner(base.EXPORT_LINKS)} UNION SELECT url, symbol FROM post)") + r""",
texts AS (SELECT url, title, content FROM exported UNION ALL SELECT url, title, content FROM post),
found AS (
  SELECT DISTINCT url, lower(unnest(regexp_extract_all(
    concat_ws(' ', title, CASE WHEN content <> 'Content not available' THEN content END), '[\p{L}\p{M}]+'))) AS word
  FROM texts WHERE url IN (SELECT url FROM links)
),
k AS (SELECT symbol, count(*) AS k FROM links GROUP BY symbol),
b AS (SELECT word, count(*) AS b FROM found GROUP BY word),
a AS (SELECT symbol, word, count(*) AS a FROM found JOIN links USING (url) GROUP BY ALL),
groups AS (
  SELECT symbol, word, a, unnest([[a, k, b], [k - a, k, n - b], [b - a, n - k, b], [n - k - b + a, n - k, n - b]]) AS g, n
  FROM a JOIN k USING (symbol) JOIN b USING (word), (SELECT count(DISTINCT url) AS n FROM links)
  WHERE a * n > b * k
),
scored AS (
  SELECT symbol, word, a, 2 * sum(CASE WHEN g[1] > 0 THEN g[1] * ln(g[1] / (g[2] * g[3] / n)) ELSE 0 END) AS score
  FROM groups GROUP BY symbol, word, a
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(score, 9) DESC, word)::INT AS rank, word, a AS n_articles, score
FROM scored QUALIFY rank <= 10
"""

STATEMENTS: dict[str, str] = {
    "market_index": MARKET_INDEX,
    "coin_news_keywords": NEWS_KEYWORDS,
    "platform_merge": PLATFORM_SPELLINGS,
    "collected_price_load": COLLECTED_PRICES,
    "coin_attribute_history": ATTRIBUTE_VERSIONS,
    "coin_refresh_stream": REFRESHED_COINS,
    "coin_news_overlap": SHARED_NEWS,
    "coin_return_correlation": RETURN_CORRELATION,
    "publisher_price_reaction": PRICE_REACTION,
}
