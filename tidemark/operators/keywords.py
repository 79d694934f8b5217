"""What each coin's news is about: the words that its articles use more than all other news does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}]+"
#: Stands in for the text of an article that could not be read.
NO_CONTENT = "Content not available"


def words_of(text: Column) -> Column:
    """The distinct lower-cased words of a text: longest runs of letters and marks."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(F.lit(0.0))


def log_likelihood(with_both: Column, with_coin: Column, with_word: Column, total: Column) -> Column:
    """How far a word and a coin are from occurring independently (the G-test statistic of their four groups)."""
    groups = [(with_both, with_coin, with_word), (with_coin - with_both, with_coin, total - with_word),
              (with_word - with_both, total - with_coin, with_word),
              (total - with_coin - with_word + with_both, total - with_coin, total - with_word)]
    terms = [_surprise(observed, coin_side * word_side / total) for observed, coin_side, word_side in groups]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def coin_news_keywords(links: DataFrame, texts: DataFrame, keep: int = 10) -> DataFrame:
    """Per coin, the ``keep`` words that set its articles apart from all others, best first.

    ``links`` are distinct (url, symbol) pairs, ``texts`` rows of url, title and content; an article may have several.
    A word counts once per article, and only where the coin's articles use it more often than all articles do.
    An article's words are shuffled as one set, not each with the url. They are counted per set of coins first,
    so an article about many coins isn't repeated for each.
    """
    # Collecting the sets sorts all words by article: a digest takes less memory there than the url.
    article = F.unhex(F.md5("url")).alias("article")
    about = links.groupBy(article).agg(F.array_sort(F.collect_set("symbol")).alias("symbols"))
    readable = F.when(F.col("content") != NO_CONTENT, F.col("content"))
    words = texts.select(article, F.explode(words_of(F.concat_ws(" ", "title", readable))).alias("word"))
    vocabulary = words.groupBy("article").agg(F.collect_set("word").alias("words"))
    found = vocabulary.join(about, "article").select("symbols", F.explode("words").alias("word"))
    counts = found.groupBy("symbols", "word").agg(F.count("*").alias("n"))
    articles = about.groupBy("symbols").agg(F.count("*").alias("n"))

    total = articles.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    per_coin = articles.select(F.explode("symbols").alias("symbol"), "n").groupBy("symbol").agg(F.sum("n").alias("k"))
    per_word = counts.groupBy("word").agg(F.sum("n").alias("b"))
    # explode() would filter its input first; without that filter, per_word and both read the same shuffle of counts.
    by_symbol = counts.select(F.explode_outer("symbols").alias("symbol"), "word", "n")
    both = by_symbol.groupBy("symbol", "word").agg(F.sum("n").alias("a"))
    joined = both.join(per_coin, "symbol").join(per_word, "word").withColumn("n", total)
    typical = joined.where(F.col("a") * F.col("n") > F.col("b") * F.col("k"))
    scored = typical.withColumn("score", log_likelihood(F.col("a"), F.col("k"), F.col("b"), F.col("n")))
    best = Window.partitionBy("symbol").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
            .select("symbol", "rank", "word", F.col("a").alias("n_articles"), "score"))
