"""How the archive's language and topics move: trending terms, daily series, monthly wording, phrases, coherence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.functions.text import STANDARD_NGRAM_PREFIX
from topicflow.operators.scoring import count_scores, shares_of, topic_ids, top_topic_terms, total_of, wide_matrix
from topicflow.operators.vocabulary import ARTICLE_KEYS
from topicflow.session import checkpointed


def trending_terms(analyzed: DataFrame, n: int = 20, days: int = 28, tasks: int | None = None) -> DataFrame:
    """Per day, the ``n`` terms whose share of articles rose most clearly over that of the ``days`` days before.

    ``analyzed`` are articles with ``pub_date`` and ``terms``; undated ones are
    left out.  Terms are ranked by the log-likelihood ratio of the day's and
    the earlier articles with and without the term.  Terms are shuffled once:
    where all rows of a term are, its articles are counted by day, and the
    calendar windows read at most one row per day.  ``tasks`` is in how many
    tasks; ``analyzed`` is read twice.
    """
    dated = analyzed.where("pub_date is not null")
    found = dated.select("pub_date", F.explode_outer(F.array_distinct("terms")).alias("term")).where("term is not null")
    placed = found.repartition(tasks, "term") if tasks else found.repartition("term")

    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy("pub_date", *keys).agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.unix_date("pub_date"))

    def before(*keys: str) -> Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)), F.lit(0))

    totals = counted(dated).select("pub_date", F.col("n").alias("day_all"), before().alias("prior_all"))  # a row per day
    terms = counted(placed, "term").select("pub_date", "term", F.col("n").alias("a"), before("term").alias("b"))
    rows = terms.join(F.broadcast(totals), "pub_date").where("prior_all > 0 and a * prior_all > b * day_all")

    def part(observed: str, row: str, column: str) -> Column:
        o, expected = F.expr(observed).cast("double"), F.expr(f"cast({row} as double) * ({column}) / (day_all + prior_all)")
        return F.when(o > 0, o * F.ln(o / expected)).otherwise(0.0)

    score = 2 * (
        part("a", "day_all", "a + b")
        + part("day_all - a", "day_all", "day_all + prior_all - a - b")
        + part("b", "prior_all", "a + b")
        + part("prior_all - b", "prior_all", "day_all + prior_all - a - b")
    )
    ranked = rows.withColumn("score", score).withColumn("rank", F.row_number().over(Window.partitionBy("pub_date").orderBy(F.desc("score"), "term")))
    return ranked.where(F.col("rank") <= n).select("pub_date", "rank", "term", F.col("a").alias("day_articles"), F.col("b").alias("prior_articles"), "score")


def sector_topic_series(mixes: DataFrame, sectors: DataFrame, topic_weights: DataFrame, year: int, days: int = 7) -> DataFrame:
    """A row for every sector, day of ``year`` and topic: articles, their average share, and that of the last ``days`` days.

    ``mixes`` are sector articles' topic shares; NULL ones are left out.  In the
    longer average every article weighs the same, whatever its day.
    """
    daily = mixes.where("topic_share is not null").groupBy("sector", "pub_date", "topic").agg(F.count(F.lit(1)).alias("n"), F.sum("topic_share").alias("s"))
    topics = F.array(*[F.lit(t) for t in topic_ids(topic_weights)]).cast("array<int>")
    calendar = F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))
    frame = sectors.where("sector is not null").select("sector").distinct().select("sector", F.explode(calendar).alias("pub_date"))
    frame = frame.select("sector", "pub_date", F.explode(topics).alias("topic"))
    recent = Window.partitionBy("sector", "topic").orderBy("pub_date").rowsBetween(1 - days, 0)  # the frame has no gaps
    return frame.join(daily, ["sector", "pub_date", "topic"], "left").select(
        "sector",
        "pub_date",
        "topic",
        F.coalesce("n", F.lit(0)).alias("n_articles"),
        (F.col("s") / F.col("n")).alias("mean_share"),
        (F.sum("s").over(recent) / F.sum("n").over(recent)).alias(f"mean_share_{days}d"),
    )


def monthly_topic_wording(counts: DataFrame, topic_weights: DataFrame, vocab_lines: DataFrame, n: int = 20, tasks: int | None = None) -> DataFrame:
    """Per month and topic, the ``n`` terms that make up most of the topic in that month's articles.

    ``counts`` are articles' term counts with ``pub_date``.  An article deals
    out its occurrences of a term over the topics, by its own mix and by how
    much of each topic the term is in the stored matrix (``model_share``).
    Articles are dealt over ``tasks`` tasks, which find their mixes and join them
    to the counts: the more there are, the fewer counts each has to sort.
    """
    counts = checkpointed(counts.where("pub_date is not null").select(*ARTICLE_KEYS, "pub_date", "term_id", "n"))
    counts = counts.repartition(tasks, *ARTICLE_KEYS) if tasks else counts.repartition(*ARTICLE_KEYS)
    topics = topic_ids(topic_weights)
    totals = topic_weights.groupBy("topic").agg(F.sum("weight").alias("whole"))
    phi = topic_weights.join(F.broadcast(totals), "topic").select("term_id", "topic", (F.col("weight") / F.col("whole")).alias("weight"))  # a row per topic
    scores, _ = count_scores(counts, topic_weights, ARTICLE_KEYS)
    mixes = scores.select(*ARTICLE_KEYS, shares_of(F.col("scores")).alias("mix"))
    likely = counts.join(mixes, ARTICLE_KEYS).join(wide_matrix(phi, topics).withColumnRenamed("w", "phi"), "term_id")
    likely = likely.select(F.trunc("pub_date", "month").alias("month"), "term_id", "n", "phi", F.zip_with("mix", "phi", lambda m, p: m * p).alias("parts"))
    dealt = likely.withColumn("whole", total_of(F.col("parts"))).where("whole > 0")
    sums = [F.sum(F.col("n") * F.col("parts")[i] / F.col("whole")) for i in range(len(topics))]
    taken = dealt.groupBy("month", "term_id").agg(F.array(*sums).alias("e"), F.first("phi").alias("phi"))
    names = F.array(*[F.lit(t) for t in topics])
    rows = taken.select("month", "term_id", "phi", F.posexplode("e").alias("i", "e")).where("e > 0")
    rows = checkpointed(rows.select("month", "term_id", names[F.col("i")].cast("int").alias("topic"), F.get("phi", F.col("i")).alias("model_share"), "e"))
    whole = rows.groupBy("month", "topic").agg(F.sum("e").alias("whole"))
    order = Window.partitionBy("month", "topic").orderBy(F.desc("e"), "term_id")
    top = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).join(whole, ["month", "topic"])
    words = vocab_lines.select(F.col("pos").cast("bigint").alias("term_id"), "term")
    return top.join(words, "term_id", "left").select("month", "topic", "rank", "term_id", "term", (F.col("e") / F.col("whole")).alias("share"), "model_share")


def missing_phrases(ngrams: DataFrame, vocab_lines: DataFrame, min_df: int = 5, tasks: int | None = None) -> DataFrame:
    """Word sequences frequent in their own right that the vocabulary lacks, by the C-value of term extraction.

    ``ngrams`` are articles with their n-grams.  A phrase's ``value`` is what
    remains of its occurrences after those that the longer frequent phrases
    around it explain on average, weighted by its length.  Most phrases are
    rare, so they are shuffled as they are and counted only then, in ``tasks``
    tasks: the more there are, the fewer phrases each has to hold.
    """
    # Equal phrases of an article stand together once sorted, so the one before tells whether a phrase is new to it.
    ordered = ngrams.select(F.sort_array("ngrams").alias("term"))
    before = F.concat(F.array(F.lit(None).cast("string")), "term").alias("before")
    found = ordered.select(F.inline_outer(F.arrays_zip("term", before))).where("term is not null")
    found = found.select("term", (~F.col("term").eqNullSafe(F.col("before"))).alias("new"))
    placed = found.repartition(tasks, "term") if tasks else found.repartition("term")
    frequent = placed.groupBy("term").agg(F.count_if("new").alias("df"), F.count(F.lit(1)).alias("occurrences")).where(F.col("df") >= min_df)
    words = F.split(F.substring("term", len(STANDARD_NGRAM_PREFIX) + 1, 1_000_000_000), "_")
    frequent = checkpointed(frequent.withColumn("words", words).withColumn("n_words", F.size("words")))

    def inner(n: Column) -> Column:
        """All runs of ``n`` words within the phrase."""
        return F.transform(F.sequence(F.lit(1), F.col("n_words") - n + 1), lambda i: F.concat(F.lit(STANDARD_NGRAM_PREFIX), F.array_join(F.slice("words", i, n), "_")))

    shorter = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), inner)))
    parts = frequent.where("n_words > 2").select(F.explode(shorter).alias("term"), "occurrences")
    around = parts.groupBy("term").agg(F.avg("occurrences").alias("around"))
    value = F.log2("n_words") * (F.col("occurrences") - F.coalesce("around", F.lit(0.0)))
    unknown = frequent.join(vocab_lines.select("term").distinct(), "term", "left_anti").join(around, "term", "left")
    return unknown.select(F.col("term").alias("phrase"), "n_words", "df", "occurrences", value.alias("value")).where("value > 0")


def topic_coherence(held: DataFrame, n_articles: DataFrame, topic_weights: DataFrame, n: int = 20) -> DataFrame:
    """How often each topic's ``n`` top terms come together in articles (normalised pointwise mutual information).

    ``held`` says which article holds which term id, each once; ``n_articles`` is
    one row with the number of all articles.  Coherence is the average over all
    pairs of a topic's terms: 1 if they always come together, -1 if never.
    """
    top = checkpointed(top_topic_terms(topic_weights, n).select("topic", "term_id"))  # n rows a topic
    found = checkpointed(held.join(top.select("term_id").distinct(), "term_id", "left_semi"))
    singles = found.groupBy("term_id").agg(F.count(F.lit(1)).alias("c"))
    lists = found.join(top, "term_id").groupBy("topic", *ARTICLE_KEYS).agg(F.collect_list("term_id").alias("t")).where(F.size("t") > 1)  # n at most
    pairs = lists.select("topic", F.explode("t").alias("i"), "t").select("topic", "i", F.explode(F.filter("t", lambda j: j > F.col("i"))).alias("j"))
    together = pairs.groupBy("topic", "i", "j").agg(F.count(F.lit(1)).alias("both"))
    left, right = top.withColumnRenamed("term_id", "i"), top.withColumnRenamed("term_id", "j")
    every = left.join(right, "topic").where("i < j").join(together, ["topic", "i", "j"], "left")
    every = every.join(singles.select(F.col("term_id").alias("i"), F.col("c").alias("c_i")), "i", "left").join(singles.select(F.col("term_id").alias("j"), F.col("c").alias("c_j")), "j", "left")
    every = every.crossJoin(F.broadcast(n_articles.toDF("all")))  # one row
    share = F.col("both") / F.col("all")
    npmi = F.when(F.col("both").isNull(), -1.0).when(F.col("both") == F.col("all"), 1.0).otherwise(
        F.try_divide(F.ln(share / (F.col("c_i") / F.col("all") * (F.col("c_j") / F.col("all")))), -F.ln(share))
    )
    scored = every.groupBy("topic").agg(F.count("both").alias("pairs_found"), F.avg(npmi).alias("coherence"))
    return top.select("topic").distinct().join(scored, "topic", "left").select("topic", F.coalesce("pairs_found", F.lit(0)).alias("pairs_found"), "coherence")
