"""Daily sector topic mixes: the main job of the workload.

For each day of a year of news, the topic mix of every article that mentions
a company of a sector.  The whole year is one lazy plan:

    archive -> latest delivery per path -> from_xml -> articles -> text
      -> keyword filter -> standard terms -> vocabulary join -> counts
      -> matrix join -> scores -> shares per article

The keyword filter runs before the analyzer, so n-grams are only built for
sector articles.  Everything after the deduplicating aggregate is keyed by
the article, whose rows stay in the partition the aggregate put them in; no
document ever reaches the driver, and shares are listed per article, never
averaged over a day.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.functions.keywords import mentions_keyword, mentions_phrase
from topicflow.functions.text import DEFAULT_MAX_N
from topicflow.operators.analyze import term_occurrences, with_terms
from topicflow.operators.scoring import article_scores, topic_mix
from topicflow.operators.vocabulary import ARTICLE_KEYS
from topicflow.plans.inputs import NewsTables
from topicflow.plans.store import (
    append_day_log,
    finished_days,
    read_day_log,
    read_days,
    replace_days,
)
from topicflow.sources.archive import (
    article_texts,
    compact_parsed,
    parse_files,
    path_date,
    quarantine,
    texts_of_files,
    texts_of_parsed,
)
from topicflow.session import checkpointed
from topicflow.sources.vocabulary import vocabulary_ids

DEFAULT_YEAR = 2007
DEFAULT_SECTOR = "technology"
MIX_COLUMNS = ["pub_date", "file_path", "ordinal", "topic", "topic_share"]
MIX_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("topic", T.IntegerType()),
        T.StructField("topic_share", T.DoubleType()),
        T.StructField("total_score", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("pub_date", T.DateType()),
    ]
)


def select_sector(texts: DataFrame, keywords: list[str], phrases: bool = False) -> DataFrame:
    """Articles whose text names a keyword: whole tokens, or word runs with ``phrases``."""
    match = mentions_phrase if phrases else mentions_keyword
    return texts.where(match("text", keywords))


def topic_mix_of_texts(
    texts: DataFrame,
    stopwords: list[str],
    vocab_lines: DataFrame,
    topic_weights: DataFrame,
    max_n: int = DEFAULT_MAX_N,
    extra: list[str] = ("pub_date",),
    shifted: bool = False,
) -> DataFrame:
    """k rows per article of ``texts``: standard-term counts times the matrix, as ``topic_share`` and ``total_score``.

    ``extra`` columns of ``texts`` (constant per article) are carried along.
    """
    extra = list(extra)
    analyzed = with_terms(texts.select(*ARTICLE_KEYS, *extra, "text"), "standard", stopwords, max_n)
    occurrences = term_occurrences(analyzed, ARTICLE_KEYS, extra)
    return topic_mix(occurrences, vocabulary_ids(vocab_lines), topic_weights, ARTICLE_KEYS, extra, shifted)


def daily_sector_topics(
    tables: NewsTables,
    year: int = DEFAULT_YEAR,
    sector: str = DEFAULT_SECTOR,
    text: str = "first_paragraph",
    max_n: int = DEFAULT_MAX_N,
    topic_weights: DataFrame | None = None,
    shifted: bool = False,
    archive: DataFrame | None = None,
    files: DataFrame | None = None,
    parsed: DataFrame | None = None,
    totals: bool = False,
) -> DataFrame:
    """``pub_date, file_path, ordinal, topic, topic_share`` for the sector's articles of a year.

    ``archive`` replaces the table's delivery rows; ``files`` passes current
    files that are already deduplicated, ``parsed`` such files already parsed.
    With ``totals`` each row also has its article's ``total_score``.
    """
    if parsed is not None:
        texts = texts_of_parsed(parsed, text)
    elif files is not None:
        texts = texts_of_files(files, text)
    else:
        texts = article_texts(archive if archive is not None else tables.archive(), year, text)
    selected = select_sector(texts, tables.keywords(sector))
    mix = topic_mix_of_texts(
        selected,
        tables.stopwords(),
        tables.vocab_lines(),
        topic_weights if topic_weights is not None else tables.topic_weights(),
        max_n,
        shifted=shifted,
    )
    return mix.select(*MIX_COLUMNS, *(["total_score"] if totals else []))


def multi_sector_daily_topics(
    tables: NewsTables, year: int = DEFAULT_YEAR, max_n: int = DEFAULT_MAX_N
) -> DataFrame:
    """The daily mixes of every sector in one pass: each article is scored once.

    Each article gets the list of sectors it mentions; the mix is computed for
    articles with any sector and then fanned out to one copy per sector.
    """
    by_sector = tables.keywords_by_sector()
    texts = article_texts(tables.archive(), year)
    if not by_sector:
        return texts.select(F.lit(None).cast("string").alias("sector"), *MIX_COLUMNS).limit(0)
    sectors = F.filter(
        F.array(*[F.when(mentions_keyword("text", kws), F.lit(s)) for s, kws in by_sector.items()]),
        lambda s: s.isNotNull(),
    )
    tagged = texts.withColumn("sectors", sectors).where(F.size("sectors") > 0)
    mix = topic_mix_of_texts(
        tagged, tables.stopwords(), tables.vocab_lines(), tables.topic_weights(), max_n,
        extra=["pub_date", "sectors"],
    )
    return mix.select(F.explode("sectors").alias("sector"), *MIX_COLUMNS)


def article_table_texts(article_table: DataFrame, year: int | None = DEFAULT_YEAR, text: str = "first_paragraph") -> DataFrame:
    """Articles of the maintained article table with one of its stored texts as ``text``.

    The table is partitioned by publication day, so the year's bounds prune
    whole day folders at the scan.
    """
    if text not in ("first_paragraph", "full_text"):
        raise ValueError(f"unknown text {text!r}; expected first_paragraph or full_text")
    texts = article_table.select("file_path", "ordinal", "pub_date", "arrived_at", F.col(text).alias("text"))
    if year is None:
        return texts
    return texts.where(F.col("pub_date").between(date(year, 1, 1), date(year, 12, 31)))


def article_table_sector_topics(
    tables: NewsTables,
    article_table: DataFrame,
    year: int = DEFAULT_YEAR,
    sector: str = DEFAULT_SECTOR,
    text: str = "first_paragraph",
    max_n: int = DEFAULT_MAX_N,
) -> DataFrame:
    """The daily sector mixes computed from the article table instead of the raw XML.

    Same rows as ``daily_sector_topics`` over the archive the table mirrors;
    no document is parsed again, and only the year's day folders are read.
    """
    selected = select_sector(article_table_texts(article_table, year, text), tables.keywords(sector))
    mix = topic_mix_of_texts(selected, tables.stopwords(), tables.vocab_lines(), tables.topic_weights(), max_n)
    return mix.select(*MIX_COLUMNS)


def sector_day_counts(
    tables: NewsTables, year: int = DEFAULT_YEAR, max_n: int = DEFAULT_MAX_N, texts: DataFrame | None = None
) -> DataFrame:
    """Per sector and day: articles the keyword filter selects and those that get a mix.

    An article is scored when its shares are defined (its scores have a
    non-zero total); the difference to ``selected_articles`` is the number
    of articles whose mix is NULL.  Each article is analyzed once for all
    sectors; the per-day counts are partial aggregates before their shuffle,
    so a busy day or sector adds one row per task to the exchange.
    ``texts`` may pass article texts (``file_path, ordinal, pub_date, text``)
    read elsewhere, such as from the article table.
    """
    by_sector = tables.keywords_by_sector()
    if texts is None:
        texts = article_texts(tables.archive(), year)
    if not by_sector:
        empty = texts.select(F.lit(None).cast("string").alias("sector"), "pub_date")
        return empty.select(
            "sector", "pub_date", F.lit(0).cast("bigint").alias("selected_articles"),
            F.lit(0).cast("bigint").alias("scored_articles"),
        ).limit(0)
    sectors = F.filter(
        F.array(*[F.when(mentions_keyword("text", kws), F.lit(s)) for s, kws in by_sector.items()]),
        lambda s: s.isNotNull(),
    )
    tagged = texts.withColumn("sectors", sectors).where(F.size("sectors") > 0)
    analyzed = with_terms(tagged.select(*ARTICLE_KEYS, "pub_date", "sectors", "text"), "standard", tables.stopwords(), max_n)
    occurrences = term_occurrences(analyzed, ARTICLE_KEYS, ["pub_date", "sectors"])
    per_doc, _ = article_scores(
        occurrences, vocabulary_ids(tables.vocab_lines()), tables.topic_weights(), ARTICLE_KEYS, ["pub_date", "sectors"]
    )
    total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + s)
    flagged = per_doc.select(F.explode("sectors").alias("sector"), "pub_date", (total != 0).alias("_scored"))
    return flagged.groupBy("sector", "pub_date").agg(
        F.count(F.lit(1)).alias("selected_articles"),
        F.count(F.when(F.col("_scored"), F.lit(1))).alias("scored_articles"),
    )


def run_daily_sector_topics(
    tables: NewsTables,
    store: str,
    run_date: str = "2008-01-02",
    year: int = DEFAULT_YEAR,
    sector: str = DEFAULT_SECTOR,
    text: str = "first_paragraph",
    retrain: bool = False,
    max_n: int = DEFAULT_MAX_N,
    topic_weights: DataFrame | None = None,
    resume: bool = True,
) -> DataFrame:
    """The daily job with its side effects, restartable day by day.

    * malformed current files of the days computed now replace those days in
      ``<store>/quarantine``;
    * the stored matrix is used unless ``retrain`` (then the caller passes the
      retrained ``topic_weights``);
    * results go to ``<store>/daily_topics`` partitioned by run_date and
      pub_date, replacing only the days computed now;
    * each finished day, empty days too, is appended to ``<store>/day_log``
      under the run's settings, after the results are written;
    * days already finished under the same settings and with the same matrix,
      vocabulary, keywords and stop words are skipped, unless ``resume`` is
      false: then all days of the run date are computed and replaced.

    Returns this run date's stored rows, read back.
    """
    spark = tables.spark
    settings = f"sector={sector};text={text};year={year};max_n={max_n};run_date={run_date}"
    if retrain and topic_weights is None:
        raise ValueError("retrain needs the retrained topic_weights")
    matrix = topic_weights if topic_weights is not None else tables.topic_weights()
    inputs = (matrix, tables.vocab_lines(), tables.sector_keywords(), tables.stopword_list())
    settings += ";inputs=" + "-".join(map(_fingerprint, inputs))

    # Finished days leave before anything is parsed; what remains is parsed
    # once for the quarantine, the day set and the scoring.
    done = checkpointed(finished_days(read_day_log(spark, f"{store}/day_log"), settings))
    files = tables.current_files(year)
    if resume:  # finished days are calendar dates, bounded by the calendar
        files = files.join(F.broadcast(done), "pub_date", "left_anti")
    parsed = compact_parsed(parse_files(files)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = parsed.select("pub_date") if resume else parsed.select("pub_date").union(done)
        days = checkpointed(dates.distinct().withColumn("run_date", F.lit(run_date).cast("date")))
        if days.isEmpty() and not done.isEmpty():
            return stored_daily_topics(tables, store, run_date)
        replace_days(quarantine(parsed, "pub_date"), days.select("pub_date"), f"{store}/quarantine", ["pub_date"], "file_path")
        mix = daily_sector_topics(tables, year, sector, text, max_n, topic_weights=matrix, parsed=parsed, totals=True)
        rows = mix.withColumn("run_date", F.lit(run_date).cast("date")).select(*[f.name for f in MIX_SCHEMA.fields])
        replace_days(rows, days, f"{store}/daily_topics", ["run_date", "pub_date"], "file_path")
        append_day_log(days, f"{store}/day_log", settings)
    finally:
        parsed.unpersist()
    return stored_daily_topics(tables, store, run_date)


def _fingerprint(table: DataFrame) -> str:
    """A number that changes with the rows of a parameter table, not with their order."""
    total = table.agg(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()[0]
    return format(int(total or 0) % 2**64, "x")


def stored_daily_topics(tables: NewsTables, store: str, run_date: str | None = None, totals: bool = False) -> DataFrame:
    """Rows stored under ``<store>/daily_topics``, optionally for one run date and with ``total_score``."""
    rows = read_days(tables.spark, f"{store}/daily_topics", MIX_SCHEMA, "file_path")
    if run_date is not None:
        rows = rows.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return rows.select("run_date", *MIX_COLUMNS, *(["total_score"] if totals else []))


def late_arrival_rescore(
    tables: NewsTables,
    store: str,
    since: str = "2008-01-01 00:00:00",
    year: int = DEFAULT_YEAR,
    sector: str = DEFAULT_SECTOR,
    run_date: str = "2008-01-02",
) -> DataFrame:
    """Recompute only the days that received files after ``since``.

    Affected days are those named by the paths of deliveries newer than
    ``since``; their current articles are rescored over the whole archive
    and replace their results of ``run_date`` in ``<store>/daily_topics``.
    Returns the new rows of the affected days alone.
    """
    archive = tables.archive()
    affected = checkpointed(
        archive.where(F.col("arrived_at") > F.lit(since).cast("timestamp"))
        .select(path_date("file_path").alias("pub_date"))
        .where(F.col("pub_date").isNotNull())
        .distinct()
    )
    # Restrict the archive to affected days before the expensive steps; the
    # day set is at most a few hundred rows per year.
    days_only = (
        archive.withColumn("_day", path_date("file_path"))
        .join(F.broadcast(affected.withColumnRenamed("pub_date", "_day")), "_day", "left_semi")
        .drop("_day")
    )
    mix = daily_sector_topics(tables, year, sector, archive=days_only, totals=True)
    run = F.lit(run_date).cast("date")
    days = affected.where(F.year("pub_date") == year).withColumn("run_date", run)
    rows = mix.withColumn("run_date", run).select(*[f.name for f in MIX_SCHEMA.fields])
    replace_days(rows, days, f"{store}/daily_topics", ["run_date", "pub_date"], "file_path")
    return stored_daily_topics(tables, store, run_date).join(F.broadcast(affected), "pub_date", "left_semi").select(*MIX_COLUMNS)
