"""Ready-to-run jobs: each takes a session and a folder of input tables.

Every function here reads the workload's tables from ``tables_dir`` (one
``<name>.parquet`` per table) and returns a DataFrame.  Jobs that write
tables put them in a fresh run folder under the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions import text as tx
from topicflow.operators import vocabulary as vo
from topicflow.operators.analyze import term_occurrences, with_stopfree_tokens, with_terms, with_word_tokens
from topicflow.operators.ordinals import assign_dense_ids
from topicflow.operators.scoring import (
    article_scores,
    label_topic_terms,
    scores_rows,
    share_rows,
    top_topic_terms as top_terms_of,
)
from topicflow.plans import companies, daily, selection, training, trends
from topicflow.plans.articles import build_article_table, upsert_archive
from topicflow.plans.inputs import NewsTables
from topicflow.plans.report import (
    fit_summary,
    load_or_retrain_matrix,
    reloaded_matrix,
    score_docword_files,
    topic_report as report_of,
    train_topic_model,
)
from topicflow.session import checkpointed, new_run_dir
from topicflow.sources import docword as dw
from topicflow.sources.archive import (
    articles,
    compact_parsed,
    current_files,
    dated_files,
    headlines,
    parse_files,
    quarantine,
    texts_of_files,
)
from topicflow.sources.vocabulary import (
    vocabulary_duplicates as duplicates_of,
    vocabulary_ids,
    vocabulary_scan as scan_vocab,
)

KEYS = vo.ARTICLE_KEYS
#: Deliveries for each task that counts terms.  An article has some hundred distinct ones, so a task holds about a million.
DELIVERIES_PER_TASK = 5_000


def _tables(spark: SparkSession, tables_dir: str) -> NewsTables:
    return NewsTables(spark, tables_dir)


def _texts(t: NewsTables, text: str = "first_paragraph") -> DataFrame:
    """Every current, well-formed article of the archive with its text."""
    return texts_of_files(current_files(t.archive()), text)


def _standard(t: NewsTables) -> DataFrame:
    return with_terms(_texts(t).select(*KEYS, "text"), "standard", t.stopwords())


def _term_tasks(t: NewsTables) -> int:
    """In how many tasks to count the archive's terms, so that none has to hold more of them as the archive grows."""
    return max(t.spark.sparkContext.defaultParallelism, 1 + t.archive().count() // DELIVERIES_PER_TASK)


# ---- docword files -------------------------------------------------------


def docword_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, vocabulary size and entries of each bag-of-words file."""
    return dw.docword_header(_tables(spark, tables_dir).docword_lines())


def docword_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based triples with repeats summed; invalid lines written to a quarantine table."""
    t = _tables(spark, tables_dir)
    out = new_run_dir(spark, "docword_scan")
    dw.docword_bad_lines(t.docword_lines()).write.mode("overwrite").parquet(f"{out}/bad_lines")
    return dw.docword_triples(t.docword_lines())


def docword_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry lines that are neither blank nor a valid triple, with a reason."""
    return dw.docword_bad_lines(_tables(spark, tables_dir).docword_lines())


def docword_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each docword file checked against its header."""
    return dw.docword_validation(_tables(spark, tables_dir).docword_lines())


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse count vectors per document, the model's training input."""
    return dw.count_vectors(_tables(spark, tables_dir).docword_lines())


def docword_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic mix of every docword document under the stored matrix, written as a table."""
    t = _tables(spark, tables_dir)
    return score_docword_files(t.docword_lines(), t.topic_weights(), new_run_dir(spark, "docword_topics"), has_header=None)


# ---- archive scans -------------------------------------------------------


def xml_article_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per article of every current well-formed file; malformed files quarantined."""
    t = _tables(spark, tables_dir)
    out = new_run_dir(spark, "xml_article_scan")
    parsed = checkpointed(compact_parsed(parse_files(current_files(t.archive()))))  # read twice, parsed once
    quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return articles(parsed).select("file_path", "ordinal", "pub_date", "arrived_at", "blocks")


def xml_headline_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline parts of every current well-formed file."""
    return headlines(parse_files(current_files(_tables(spark, tables_dir).archive())))


def dated_archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files of 2007 with the day their folders name."""
    return dated_files(_tables(spark, tables_dir).archive(), 2007)


def first_paragraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first paragraph of each article's last block."""
    return _texts(_tables(spark, tables_dir)).select("file_path", "ordinal", "pub_date", "text")


def full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All paragraphs of each article's last block, joined by spaces."""
    return _texts(_tables(spark, tables_dir), "full_text").select("file_path", "ordinal", "pub_date", "text")


def corrupt_article_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files that are not well-formed XML, written to their own table."""
    out = new_run_dir(spark, "quarantine")
    bad = quarantine(parse_files(current_files(_tables(spark, tables_dir).archive())))
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def archive_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all deliveries into a keyed current-archive table, then replay them once more."""
    t = _tables(spark, tables_dir)
    table = f"{new_run_dir(spark, 'archive_upsert')}/current"
    upsert_archive(t.archive(), table)
    return upsert_archive(t.archive(), table)


def article_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned article table with headline, both texts and block count."""
    t = _tables(spark, tables_dir)
    return build_article_table(t.archive(), new_run_dir(spark, "article_table"))


def head_documents(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` articles by (file_path, ordinal), with their first paragraph."""
    top = _texts(_tables(spark, tables_dir)).orderBy("file_path", "ordinal").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("file_path", "ordinal")).cast("int").alias("rank"),
        "file_path",
        "ordinal",
        "text",
    )


def assign_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based article numbers in (pub_date, file_path, ordinal) order."""
    arts = _texts(_tables(spark, tables_dir)).select("file_path", "ordinal", "pub_date")
    numbered = assign_dense_ids(arts, ["pub_date", "file_path", "ordinal"], "doc_no")
    return numbered.select("file_path", "ordinal", "doc_no")


# ---- text analysis -------------------------------------------------------


def letters_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each first paragraph with every non-ASCII-letter code point replaced by a space."""
    return _texts(_tables(spark, tables_dir)).select(*KEYS, tx.letters_only("text").alias("clean"))


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned first paragraphs split on single spaces, empty tokens kept."""
    return _texts(_tables(spark, tables_dir)).select(*KEYS, tx.split_tokens(tx.letters_only("text")).alias("tokens"))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each cleaned first paragraph."""
    return with_word_tokens(_texts(_tables(spark, tables_dir)).select(*KEYS, "text")).select(*KEYS, "tokens")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens without the stop words of the stop-word table."""
    t = _tables(spark, tables_dir)
    return with_stopfree_tokens(_texts(t).select(*KEYS, "text"), t.stopwords()).select(*KEYS, "tokens")


def tag_capitalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word-free tokens with capitalized ones tagged in place."""
    t = _tables(spark, tables_dir)
    staged = with_stopfree_tokens(_texts(t).select(*KEYS, "text"), t.stopwords(), out="_t")
    return staged.select(*KEYS, tx.tag_capitalized("_t").alias("tokens"))


def ngram_range(spark: SparkSession, tables_dir: str, max_n: int = 5) -> DataFrame:
    """2..max_n-grams of the stop-word-free, lower-cased words."""
    t = _tables(spark, tables_dir)
    staged = with_stopfree_tokens(_texts(t).select(*KEYS, "text"), t.stopwords(), out="_t")
    lowered = staged.select(*KEYS, F.transform("_t", F.lower).alias("_w"))
    return lowered.select(*KEYS, tx.ngram_range("_w", tx.STANDARD_NGRAM_PREFIX, max_n).alias("ngrams"))


def terms_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default analyzer's terms of each first paragraph."""
    return _standard(_tables(spark, tables_dir)).select(*KEYS, "terms")


def terms_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case-preserving analyzer's terms of each first paragraph."""
    return with_terms(_texts(_tables(spark, tables_dir)).select(*KEYS, "text"), "raw").select(*KEYS, "terms")


def terms_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged analyzer's terms of each first paragraph."""
    return with_terms(_texts(_tables(spark, tables_dir)).select(*KEYS, "text"), "tagged").select(*KEYS, "terms")


def article_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged terms of each article's full text, and their number."""
    texts = _texts(_tables(spark, tables_dir), "full_text").select(*KEYS, "text")
    return with_terms(texts, "tagged").select(*KEYS, "terms", F.size("terms").cast("int").alias("n_terms"))


# ---- keyword selection ---------------------------------------------------


def keyword_filter(spark: SparkSession, tables_dir: str, sector: str = "technology") -> DataFrame:
    """Articles whose first paragraph names a sector company as a whole word."""
    t = _tables(spark, tables_dir)
    return daily.select_sector(_texts(t), t.keywords(sector)).select("file_path", "ordinal", "pub_date", "text")


def phrase_keyword_filter(spark: SparkSession, tables_dir: str, sector: str = "technology") -> DataFrame:
    """Articles naming a sector company as a run of whole words."""
    t = _tables(spark, tables_dir)
    return daily.select_sector(_texts(t), t.keywords(sector), phrases=True).select(
        "file_path", "ordinal", "pub_date", "text"
    )


def unmatchable_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector keywords the whole-word filter can never match, with the reason."""
    kw = _tables(spark, tables_dir).sector_keywords().distinct()
    # The same rule the whole-word filter applies: only lower-case runs of
    # a-z can ever equal a token of letters-only text.
    low = F.lower("keyword")
    bad = kw.where((low == "") | low.rlike("[^a-z]"))
    reason = (
        F.when(low == "", F.lit("empty keyword"))
        .when(low.rlike(r"\s"), F.lit("holds white space; tokens never do"))
        .when(low.rlike(r"[^\x00-\x7F]"), F.lit("holds a non-ASCII character; tokens are ASCII letters"))
        .when(low.rlike("[0-9]"), F.lit("holds a digit; tokens are letters only"))
        .otherwise(F.lit("holds punctuation; tokens are letters only"))
    )
    return bad.select("sector", "keyword", reason.alias("reason"))


# ---- vocabulary ----------------------------------------------------------


def vocabulary_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vocabulary line with its 0-based position as id."""
    return scan_vocab(_tables(spark, tables_dir).vocab_lines())


def vocabulary_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary terms listed on several lines and the id they encode to."""
    return duplicates_of(_tables(spark, tables_dir).vocab_lines())


def vocabulary_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's standard terms that are in the vocabulary, in order."""
    t = _tables(spark, tables_dir)
    return vo.vocabulary_filter(_standard(t), t.vocab_lines())


def vocabulary_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's known standard terms as vocabulary ids, in order."""
    t = _tables(spark, tables_dir)
    return vo.vocabulary_encode(_standard(t), vocabulary_ids(t.vocab_lines()))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct standard terms of the archive, code-point order, dense ids."""
    return vo.build_vocabulary(_standard(_tables(spark, tables_dir)))


def frequent_term_vocabulary(spark: SparkSession, tables_dir: str, min_df: int = 5) -> DataFrame:
    """Standard terms found in at least ``min_df`` articles, dense ids."""
    return vo.frequent_term_vocabulary(_standard(_tables(spark, tables_dir)), min_df)


def distinct_term_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size, with exact article and occurrence counts."""
    return vo.distinct_term_estimate(_standard(_tables(spark, tables_dir)))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each article."""
    t = _tables(spark, tables_dir)
    return vo.term_counts(_standard(t), vocabulary_ids(t.vocab_lines()))


def ngram_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bag of known term ids and counts per article."""
    t = _tables(spark, tables_dir)
    return vo.ngram_bags(_standard(t), vocabulary_ids(t.vocab_lines()))


# ---- scoring -------------------------------------------------------------


def _article_scores(t: NewsTables) -> tuple[DataFrame, list[int]]:
    occurrences = term_occurrences(_standard(t), KEYS)
    return article_scores(occurrences, vocabulary_ids(t.vocab_lines()), t.topic_weights(), KEYS)


def topic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic scores of each article with a known term."""
    per_doc, topics = _article_scores(_tables(spark, tables_dir))
    return scores_rows(per_doc, KEYS, topics)


def normalize_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic scores divided by each article's total, for articles with a known term."""
    per_doc, topics = _article_scores(_tables(spark, tables_dir))
    return share_rows(per_doc.where(F.col("n_known") > 0), KEYS, topics)


def document_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic mix of every article, k rows each, NULL shares when nothing is known."""
    t = _tables(spark, tables_dir)
    texts = _texts(t)
    return daily.topic_mix_of_texts(texts, t.stopwords(), t.vocab_lines(), t.topic_weights()).select(
        "file_path", "ordinal", "pub_date", "topic", "topic_share"
    )


def top_topic_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` heaviest terms of each topic of the stored matrix."""
    return top_terms_of(_tables(spark, tables_dir).topic_weights(), n)


def label_topic_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's ten heaviest terms labelled with their vocabulary words."""
    t = _tables(spark, tables_dir)
    return label_topic_terms(top_terms_of(t.topic_weights(), 10), t.vocab_lines())


# ---- daily jobs ----------------------------------------------------------


def daily_sector_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job: technology articles of 2007, their topic mix by day."""
    t = _tables(spark, tables_dir)
    stored = daily.run_daily_sector_topics(t, new_run_dir(spark, "daily_topics"))
    return stored.select(*daily.MIX_COLUMNS)


def daily_sector_topics_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job's result as one lazy plan, without writing anything."""
    return daily.daily_sector_topics(_tables(spark, tables_dir))


def full_text_daily_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sector mixes computed from each article's whole last block."""
    return daily.daily_sector_topics(_tables(spark, tables_dir), text="full_text")


def multi_sector_daily_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mixes for every sector of the keyword table in one job."""
    return daily.multi_sector_daily_topics(_tables(spark, tables_dir))


def article_table_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job's mixes read from the article table, which is brought up to date first.

    A daily pipeline keeps the table current and scores from it, so each
    delivery's XML is parsed once, when its day changes, not on every run.
    """
    t = _tables(spark, tables_dir)
    table = build_article_table(t.archive(), new_run_dir(spark, "article_table_topics"))
    return daily.article_table_sector_topics(t, table)


def sector_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and day of 2007: selected articles and those with a topic mix."""
    return daily.sector_day_counts(_tables(spark, tables_dir))


def legacy_shifted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mixes with bag ids one ahead of the matrix rows, as older results had."""
    return daily.daily_sector_topics(_tables(spark, tables_dir), shifted=True)


def daily_topics_sink(spark: SparkSession, tables_dir: str, run_date: str = "2008-01-02") -> DataFrame:
    """Daily mixes stored under the run date, partitioned by run date and day, read back."""
    t = _tables(spark, tables_dir)
    return daily.run_daily_sector_topics(t, new_run_dir(spark, "daily_topics_sink"), run_date=run_date, resume=False)


def late_arrival_rescore(spark: SparkSession, tables_dir: str, since: str = "2008-01-01 00:00:00") -> DataFrame:
    """Daily mixes recomputed for the days that received files after ``since``."""
    t = _tables(spark, tables_dir)
    return daily.late_arrival_rescore(t, new_run_dir(spark, "late_arrival_rescore"), since)


def sector_article_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's technology articles of 2007, stored by day and read back."""
    t = _tables(spark, tables_dir)
    return selection.store_sector_selection(t, f"{new_run_dir(spark, 'selection')}/selection")


def incremental_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selection of days not finished according to the selection log."""
    t = _tables(spark, tables_dir)
    return selection.incremental_selection(t, new_run_dir(spark, "incremental_selection"), t.selection_log())


def text_corpus_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selection written as a text folder, one article per line, read back."""
    t = _tables(spark, tables_dir)
    out = f"{new_run_dir(spark, 'text_corpus')}/corpus"
    selection.write_text_corpus(selection.sector_selection(t), out)
    return selection.read_text_corpus(spark, out)


# ---- bags over raw-term vocabularies -------------------------------------


def sector_bags(spark: SparkSession, tables_dir: str, sector: str = "technology") -> DataFrame:
    """Raw-term vocabulary of all articles; bags of the sector's articles."""
    t = _tables(spark, tables_dir)
    texts = checkpointed(_texts(t).select(*KEYS, "pub_date", "text"))  # the vocabulary and the bags share one parse
    raw = with_terms(texts, "raw")
    vocab = vo.build_vocabulary(raw)
    selected = daily.select_sector(texts, t.keywords(sector))
    out = f"{new_run_dir(spark, 'sector_bags')}/selected"
    selection.write_text_corpus(selected, out)
    chosen = with_terms(selected.select(*KEYS, "pub_date", "text"), "raw")
    return vo.ngram_bags(chosen, vocab.select("term", "term_id"), [*KEYS, "pub_date"])  # a path has one day


def corpus_bag_preview(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Raw-term counts of the first ``n`` articles against the whole archive's vocabulary."""
    t = _tables(spark, tables_dir)
    texts = checkpointed(_texts(t).select(*KEYS, "text"))
    raw = with_terms(texts, "raw")
    vocab = vo.build_vocabulary(raw)
    first = texts.orderBy("file_path", "ordinal").limit(n).select(*KEYS, "text")
    return vo.term_counts(with_terms(first, "raw"), vocab.select("term", "term_id"))


# ---- models --------------------------------------------------------------


def lda_fit(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Fit ten topics by EM to the docword documents; the model is saved."""
    t = _tables(spark, tables_dir)
    fitted = train_topic_model(t.docword_lines(), f"{new_run_dir(spark, 'lda')}/model", seed=seed)
    return fit_summary(spark, fitted)


def topic_matrix(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """The fitted model's expected count of every term in every topic."""
    t = _tables(spark, tables_dir)
    return train_topic_model(t.docword_lines(), f"{new_run_dir(spark, 'topic_matrix')}/model", seed=seed).matrix(spark)


def lda_model_io(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """A fitted model saved to a folder and loaded back: the weights that each of the two writes, side by side."""
    run = new_run_dir(spark, "lda_model_io")
    fitted = train_topic_model(_tables(spark, tables_dir).docword_lines(), f"{run}/model", seed=seed)
    before = fitted.matrix(spark).withColumnRenamed("weight", "weight_before")
    after = reloaded_matrix(spark, fitted, f"{run}/reloaded").withColumnRenamed("weight", "weight_after")
    return before.join(after, ["term_id", "topic"])


def topic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten topics fitted over 100 iterations, ten labelled terms each."""
    t = _tables(spark, tables_dir)
    return report_of(t, new_run_dir(spark, "topic_report"))


def topic_matrix_io(spark: SparkSession, tables_dir: str, retrain: bool = False) -> DataFrame:
    """The validated matrix table scoring jobs read."""
    t = _tables(spark, tables_dir)
    return load_or_retrain_matrix(t, new_run_dir(spark, "topic_matrix_io"), retrain)


def heldout_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New triples files, most without header lines, scored by a model of the training corpus."""
    t = _tables(spark, tables_dir)
    return training.score_heldout_files(t.docword_lines(), t.heldout_lines(), new_run_dir(spark, "heldout_topics"))


def topic_count_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out perplexity with 5, 10 and 20 topics, to choose a number before a long training run."""
    return training.compare_topic_counts(_tables(spark, tables_dir).docword_lines(), new_run_dir(spark, "topic_count_choice"))


def retrained_topic_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A retrained matrix whose topics keep the numbers of the stored one, so that daily series go on."""
    t = _tables(spark, tables_dir)
    return training.retrain_aligned(t.docword_lines(), t.topic_weights(), new_run_dir(spark, "retrained_topic_alignment"))


def archive_docword_export(spark: SparkSession, tables_dir: str, min_df: int = 5) -> DataFrame:
    """The archive as bag-of-words and vocabulary files, to train a model on its own terms; triples read back."""
    t = _tables(spark, tables_dir)
    analyzed = with_terms(_texts(t).select("pub_date", *KEYS, "text"), "standard", t.stopwords()).drop("text")
    return training.export_archive_corpus(analyzed, new_run_dir(spark, "archive_docword_export"), min_df)


# ---- trends and companies ------------------------------------------------


def trending_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per day, the terms in unusually many articles compared with the four weeks before."""
    t = _tables(spark, tables_dir)
    texts = checkpointed(_texts(t).select("pub_date", "text"))  # read for the terms and for the number of articles
    return trends.trending_terms(with_terms(texts, "standard", t.stopwords()), n, tasks=_term_tasks(t))


def sector_topic_series(spark: SparkSession, tables_dir: str, year: int = 2007) -> DataFrame:
    """Each sector's average topic mix for every day of the year, with a 7-day mean."""
    t = _tables(spark, tables_dir)
    return trends.sector_topic_series(daily.multi_sector_daily_topics(t, year), t.sector_keywords(), t.topic_weights(), year)


def monthly_topic_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, the terms that each stored topic takes up in the archive."""
    t = _tables(spark, tables_dir)
    tasks = _term_tasks(t)
    texts = _texts(t).select("pub_date", *KEYS, "text").repartition(tasks, *KEYS)  # where an article is, its terms are counted
    counts = vo.term_counts(with_terms(texts, "standard", t.stopwords()), vocabulary_ids(t.vocab_lines()), ["pub_date", *KEYS])
    return trends.monthly_topic_wording(counts, t.topic_weights(), t.vocab_lines(), tasks=tasks)


def missing_phrases(spark: SparkSession, tables_dir: str, min_df: int = 5) -> DataFrame:
    """Phrases frequent in the archive that the vocabulary file lacks."""
    t = _tables(spark, tables_dir)
    return trends.missing_phrases(ngram_range(spark, tables_dir), t.vocab_lines(), min_df, _term_tasks(t))


def topic_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each stored topic's top terms belong together in the archive's full texts."""
    t = _tables(spark, tables_dir)
    texts = checkpointed(_texts(t, "full_text").select(*KEYS, "text"))
    held = vo.term_counts(with_terms(texts, "standard", t.stopwords()), vocabulary_ids(t.vocab_lines())).drop("n")
    return trends.topic_coherence(held, texts.agg(F.count(F.lit(1))), t.topic_weights())


def company_topic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed company, the articles that mention it and the topics that stand out in them."""
    t = _tables(spark, tables_dir)
    return companies.company_topic_profile(t, _texts(t))


def company_co_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed companies that articles name together more often than chance."""
    t = _tables(spark, tables_dir)
    return companies.company_co_mentions(_texts(t, "full_text"), t.sector_keywords())


def missed_sector_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that read like a sector's news though they name none of its companies."""
    t = _tables(spark, tables_dir)
    return companies.missed_sector_articles(t, _texts(t))


# Reference SQL (DuckDB) for ``docword_topics``: the stored matrix applied to
# every document with a valid triple, k rows each.
DOCWORD_TOPIC_MIX_SQL = f"""
WITH triples AS ({dw.DOCWORD_TRIPLES_SQL}),
topics AS (SELECT DISTINCT topic FROM topic_weights),
docs AS (SELECT DISTINCT file, doc_id FROM triples),
scores AS (
  SELECT t.file, t.doc_id, w.topic, sum(t.n * w.weight) AS score
  FROM triples t JOIN topic_weights w ON w.term_id = t.term_id
  GROUP BY t.file, t.doc_id, w.topic
),
frame AS (SELECT d.file, d.doc_id, tp.topic FROM docs d, topics tp)
SELECT f.file, f.doc_id, f.topic::INTEGER AS topic,
  coalesce(s.score, 0) / nullif(sum(coalesce(s.score, 0)) OVER (PARTITION BY f.file, f.doc_id), 0) AS topic_share
FROM frame f LEFT JOIN scores s ON s.file = f.file AND s.doc_id = f.doc_id AND s.topic = f.topic
"""
