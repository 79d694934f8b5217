"""The six warehouse tables after the backfill and both streams: keys are unique and every reference resolves."""

from pyspark.sql import functions as F

from tidemark.plans import jobs


def _dupes(df, keys):
    return df.groupBy(*keys).count().where(F.col("count") > 1).count()


def test_keys_unique_and_references_resolve(spark, medium):
    coin = jobs.warehouse_coin(spark, medium)
    platform = jobs.warehouse_platform(spark, medium)
    price = jobs.warehouse_price(spark, medium)
    post = jobs.warehouse_post(spark, medium)
    post_coin = jobs.warehouse_post_coin(spark, medium)
    users = jobs.warehouse_created_users(spark, medium)
    assert _dupes(coin, ["symbol"]) == 0 and _dupes(coin, ["coin_id"]) == 0
    assert _dupes(platform, ["domain"]) == 0 and _dupes(platform, ["platform_id"]) == 0
    assert _dupes(price, ["coin_id", "timestamp"]) == 0
    assert _dupes(post, ["post_id"]) == 0
    assert _dupes(post_coin, ["post_id", "coin_id"]) == 0
    assert _dupes(users, ["id"]) == 0
    assert price.join(coin, "coin_id", "left_anti").count() == 0
    assert post.where(F.col("platform_id").isNotNull()).join(platform, "platform_id", "left_anti").count() == 0
    assert post_coin.join(post, "post_id", "left_anti").count() == 0
    assert post_coin.join(coin, "coin_id", "left_anti").count() == 0
    assert post.join(post_coin, "post_id", "left_anti").count() == 0
