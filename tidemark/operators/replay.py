"""A topic's history as a console subscriber shows it: decoded text with a per-partition counter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.decode import message_text
from tidemark.operators.ordering import rank_in_group


def topic_replay(messages: DataFrame) -> DataFrame:
    """(partition, offset, n, value): n counts messages per partition in offset order from 1; nothing is parsed."""
    rows = messages.select("partition", "offset", message_text(F.col("value")).alias("value"))
    return rank_in_group(rows, "partition", "offset", "n").select("partition", "offset", "n", "value")
