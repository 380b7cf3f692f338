"""What the archive says about the listed companies: mentions, topics, pairs, and articles that name none.

Names are matched as runs of words: the runs of every article that are as long
as some name are joined to the names, so a list may grow to any length, and
no pattern is tried on a text name by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.keywords import words_of
from topicflow.functions.text import empty_strings
from topicflow.operators.analyze import term_occurrences, with_terms
from topicflow.operators.scoring import article_scores, document_scores, shares_of, wide_matrix
from topicflow.operators.vocabulary import ARTICLE_KEYS, term_counts
from topicflow.plans.inputs import NewsTables
from topicflow.session import bounded_values, checkpointed
from topicflow.sources.vocabulary import vocabulary_ids

#: Different lengths of names, in words.
MAX_LENGTHS = 100
MAX_SECTORS = 1_000


def companies(sector_keywords: DataFrame) -> DataFrame:
    """``sector, company``: each sector's names as words with single spaces; names without words are none."""
    words = sector_keywords.where("sector is not null").select("sector", F.array_join(words_of("keyword"), " ").alias("company"))
    return words.where("company != ''").distinct()


def mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(file_path, ordinal, company)``: once for each article and company of ``names`` whose words it holds in a row."""
    lengths = bounded_values(names.select(F.size(F.split("company", " ")).alias("n")), "n", MAX_LENGTHS, "lengths of company names")
    words = texts.select(*ARTICLE_KEYS, words_of("text").alias("w"))

    def of_length(n: int) -> Column:
        starts = F.when(F.size("w") >= n, F.sequence(F.lit(1), F.size("w") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice("w", i, n), " "))

    runs = words.select(*ARTICLE_KEYS, F.explode(F.array_distinct(F.concat(empty_strings(), *map(of_length, sorted(lengths))))).alias("company"))
    return runs.join(names.select("company").distinct(), "company", "left_semi").select(*ARTICLE_KEYS, "company")


def company_topic_profile(tables: NewsTables, texts: DataFrame) -> DataFrame:
    """For every company and topic: mentioning articles, their average share, and its ratio to that of all articles.

    ``texts`` are the archive's first paragraphs.  Articles without known terms
    count as mentions but have no shares.
    """
    texts = checkpointed(texts.select(*ARTICLE_KEYS, "text"))
    listed = checkpointed(companies(tables.sector_keywords()))
    occurrences = term_occurrences(with_terms(texts, "standard", tables.stopwords()), ARTICLE_KEYS)
    per_doc, topics = article_scores(occurrences, vocabulary_ids(tables.vocab_lines()), tables.topic_weights(), ARTICLE_KEYS)
    shares = checkpointed(per_doc.select(*ARTICLE_KEYS, shares_of(F.col("scores")).alias("shares")))

    def averages(rows: DataFrame, *keys: str) -> DataFrame:
        """One row per group, with the averages of all topics side by side."""
        means = [F.avg(F.col("shares")[i]) for i in range(len(topics))]
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_articles"), F.array(*means).alias("means"))

    named = averages(mentions(texts, listed).join(shares, ARTICLE_KEYS), "company")
    everywhere = averages(shares).select(F.col("means").alias("all_means"))
    topic = F.array(*[F.lit(t) for t in topics])
    profile = listed.join(named, "company", "left").crossJoin(F.broadcast(everywhere))  # one row
    return profile.select("sector", "company", "n_articles", "means", "all_means", F.posexplode(topic).alias("i", "topic")).select(
        "sector",
        "company",
        F.col("topic").cast("int").alias("topic"),
        F.coalesce("n_articles", F.lit(0)).alias("n_articles"),
        F.get("means", F.col("i")).alias("mean_share"),
        F.try_divide(F.get("means", F.col("i")), F.get("all_means", F.col("i"))).alias("lift"),
    )


def company_co_mentions(texts: DataFrame, sector_keywords: DataFrame) -> DataFrame:
    """Pairs of companies that some article mentions both, with how much more often than by chance.

    Pairs where one name is part of the other are left out: the longer one
    always brings the shorter one along.
    """
    texts = checkpointed(texts.select(*ARTICLE_KEYS, "text"))
    found = checkpointed(mentions(texts, companies(sector_keywords)))
    singles = found.groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    together = found.groupBy(*ARTICLE_KEYS).agg(F.collect_set("company").alias("c")).where(F.size("c") > 1)  # at most the whole list
    pairs = together.select(F.explode("c").alias("company_a"), "c").select(
        "company_a", F.explode(F.filter("c", lambda other: other > F.col("company_a"))).alias("company_b")
    )

    def padded(name: str) -> Column:
        return F.concat(F.lit(" "), F.col(name), F.lit(" "))

    counted = pairs.groupBy("company_a", "company_b").agg(F.count(F.lit(1)).alias("n_both"))
    apart = counted.where(~(F.contains(padded("company_a"), padded("company_b")) | F.contains(padded("company_b"), padded("company_a"))))
    out = apart.join(singles.select(F.col("company").alias("company_a"), F.col("n").alias("n_a")), "company_a").join(
        singles.select(F.col("company").alias("company_b"), F.col("n").alias("n_b")), "company_b"
    )
    total = texts.agg(F.count(F.lit(1)).alias("total"))
    lift = F.col("n_both").cast("double") * F.col("total") / F.col("n_a") / F.col("n_b")
    return out.crossJoin(F.broadcast(total)).select("company_a", "company_b", "n_a", "n_b", "n_both", lift.alias("lift"))  # one row


def missed_sector_articles(tables: NewsTables, texts: DataFrame) -> DataFrame:
    """Articles that name no company of a sector but use words like those that do, with their log odds.

    For each sector, the articles that name one of its companies are compared
    with the others, term by term (naive Bayes with one added count a term).
    Terms that no unselected article has are left out: company names would say
    nothing new.  The weights of a term for all sectors stand side by side, so
    all articles are scored for all sectors in one pass.
    """
    texts = checkpointed(texts.select(*ARTICLE_KEYS, "pub_date", "text"))
    listed = companies(tables.sector_keywords())
    sectors = sorted(bounded_values(tables.sector_keywords().where("sector is not null"), "sector", MAX_SECTORS, "sectors"))
    if not sectors:
        return texts.select(F.lit("").alias("sector"), *ARTICLE_KEYS, "pub_date", F.lit(0.0).alias("score")).limit(0)
    naming = mentions(texts, listed).join(listed, "company").groupBy(*ARTICLE_KEYS).agg(F.collect_set("sector").alias("named"))
    articles = checkpointed(texts.select(*ARTICLE_KEYS, "pub_date").join(naming, ARTICLE_KEYS, "left").withColumn("named", F.coalesce("named", empty_strings())))
    counts = term_counts(with_terms(texts.drop("pub_date"), "standard", tables.stopwords()), vocabulary_ids(tables.vocab_lines()))
    counts = checkpointed(counts.join(articles, ARTICLE_KEYS))

    each = F.explode(F.array(*[F.struct(F.lit(i).alias("topic"), F.lit(s).alias("sector"), F.array_contains("named", s).alias("selected")) for i, s in enumerate(sectors)]))
    sides = counts.groupBy("term_id", "named").agg(F.sum("n").alias("n")).select("term_id", "n", each.alias("s")).select("term_id", "n", "s.*")
    used = sides.groupBy("topic", "term_id").agg(
        F.coalesce(F.sum(F.when(F.col("selected"), F.col("n"))), F.lit(0)).alias("inside"),
        F.coalesce(F.sum(F.when(~F.col("selected"), F.col("n"))), F.lit(0)).alias("outside"),
    ).where("outside > 0")
    totals = used.groupBy("topic").agg(F.count(F.lit(1)).alias("m"), F.sum("inside").alias("all_inside"), F.sum("outside").alias("all_outside"))
    odds = F.ln((1 + F.col("inside")) / (F.col("m") + F.col("all_inside"))) - F.ln((1 + F.col("outside")) / (F.col("m") + F.col("all_outside")))
    weights = checkpointed(used.join(F.broadcast(totals), "topic").select("term_id", "topic", odds.alias("weight")))  # a row per sector

    groups = articles.select(each.alias("s")).groupBy("s.topic").agg(F.count_if("s.selected").alias("yes"), F.count_if(~F.col("s.selected")).alias("no"))
    prior = groups.where("yes > 0 and no > 0").select("topic", F.ln(F.col("yes") / F.col("no")).alias("prior"))
    joined = counts.join(wide_matrix(weights, list(range(len(sectors)))), "term_id", "left")
    scored = document_scores(joined, ARTICLE_KEYS, sectors, multiplier=F.col("n").cast("double")).select(*ARTICLE_KEYS, "scores")
    rows = articles.join(scored, ARTICLE_KEYS, "left").select(*ARTICLE_KEYS, "pub_date", "scores", each.alias("s")).where(~F.col("s.selected"))
    score = F.col("prior") + F.coalesce(F.get("scores", F.col("s.topic")), F.lit(0.0))
    return rows.join(F.broadcast(prior), F.col("s.topic") == prior["topic"]).select(F.col("s.sector").alias("sector"), *ARTICLE_KEYS, "pub_date", score.alias("score")).where("score > 0")
