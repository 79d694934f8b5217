"""tidemark: set-based Spark jobs for coin-market, news and user-profile ingestion.

Raw inputs (topic messages, landed API responses, crawled pages, a flat post
export and two lookup lists) are decoded, validated and normalized into six
warehouse tables -- coin, platform, price, post, post_coin and created_users --
with the same DataFrame operators in batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
