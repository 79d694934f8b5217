"""Typed access to the landed inputs under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import decode, markets, warehouse
from tidemark.session import use_utc
from tidemark.sources.tables import read_table, with_file_order, with_file_position


class Inputs:
    """The landed tables of one root folder, plus the decoded views most jobs share."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # lookup lists
    def catalog(self) -> DataFrame:
        """coin_catalog with its 1-based file position."""
        return with_file_position(self.table("coin_catalog"))

    def pairs(self) -> DataFrame:
        return markets.valid_pairs(self.table("pair_list"))

    def targets(self) -> DataFrame:
        return markets.fetch_targets(self.catalog(), self.pairs())

    # topics
    def prices(self) -> DataFrame:
        return decode.decode_prices(self.table("price_messages"))

    def posts(self) -> DataFrame:
        return decode.decode_posts(self.table("post_messages"))

    def users(self) -> DataFrame:
        return decode.decode_users(self.table("user_messages"))

    # export
    def export_rows(self) -> DataFrame:
        """Typed rows of the flat post export, including the ``_bad`` validation flag."""
        return warehouse.typed_export_rows(with_file_position(self.table("merged_posts")))

    def valid_export_rows(self) -> DataFrame:
        """Typed rows of the export, or none if any is invalid; ``position`` tells their order, not their number."""
        return warehouse.validated(warehouse.typed_export_rows(with_file_order(self.table("merged_posts"))))

    def stored_prices(self) -> DataFrame:
        return warehouse.price_rows(self.prices())

    def stored_posts(self) -> DataFrame:
        return warehouse.post_rows(self.posts())

