"""Bag-of-words ("docword") files: header, triples, rejected lines, checks.

A docword file holds three header lines (documents, vocabulary size V,
entries) and then one ``doc word count`` line per entry, with 1-based ids.
The files arrive as rows ``(file, line_no, line)``.  Lines are parsed with
built-in string functions; every line is judged on its own, so the scan is a
narrow map over the lines plus one small join to the header of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_LINES = 3
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def _integer(s: Column) -> Column:
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def docword_header(lines: DataFrame) -> DataFrame:
    """One row per file: n_docs, n_terms, n_entries from lines 1..3 (NULL if unusable)."""
    head = lines.where(F.col("line_no") <= HEADER_LINES).select(
        "file", "line_no", _integer(_strip(F.col("line"))).alias("value")
    )
    files = lines.select("file").distinct()
    per_file = head.groupBy("file").agg(
        *[
            F.max(F.when(F.col("line_no") == i, F.col("value"))).alias(name)
            for i, name in ((1, "n_docs"), (2, "n_terms"), (3, "n_entries"))
        ]
    )
    return files.join(per_file, "file", "left")


def judged_lines(lines: DataFrame, has_header: bool | None = True, vocab_size: int | None = None) -> DataFrame:
    """Every non-blank entry line with its parse and a rejection reason.

    Columns: file, line_no, line, doc, word, n, reason (NULL when valid).
    With ``has_header`` the first three lines are skipped and V comes from
    line 2 of the same file; otherwise ``vocab_size`` bounds word ids, if given.
    With None each file is looked at: it has a header if its first three lines
    are single integers.
    """
    body = lines.where(F.col("line_no") > HEADER_LINES) if has_header else lines
    stripped = body.select("file", "line_no", "line", _strip(F.col("line")).alias("s")).where(
        F.col("s") != ""
    )
    if has_header is not False:
        # One row a file.  Broadcast, so that the lines of a large file keep their own partitions instead of meeting in one.
        header = docword_header(lines)
        found = F.col("n_docs").isNotNull() & F.col("n_terms").isNotNull() & F.col("n_entries").isNotNull()
        sizes = header.select("file", F.col("n_terms").alias("v"), found.alias("headed"))
        stripped = stripped.join(F.broadcast(sizes), "file", "left")
        if has_header is None:
            stripped = stripped.where(~F.col("headed") | (F.col("line_no") > HEADER_LINES)).withColumn(
                "v", F.when(F.col("headed"), F.col("v")).otherwise(F.lit(vocab_size).cast("bigint"))
            )
    else:
        stripped = stripped.withColumn("v", F.lit(vocab_size).cast("bigint"))
    fields = stripped.withColumn("f", F.split(F.col("s"), " ", -1))
    f0, f1, f2 = F.get(F.col("f"), 0), F.get(F.col("f"), 1), F.get(F.col("f"), 2)
    parsed = fields.select(
        "file",
        "line_no",
        "line",
        "v",
        F.size("f").alias("n_fields"),
        _integer(f0).alias("doc"),
        _integer(f1).alias("word"),
        F.when(f2.rlike(_DECIMAL), f2.try_cast("double")).alias("n"),
    )
    if has_header or vocab_size is not None:
        word_ok = (F.col("word") >= 1) & (F.col("word") <= F.col("v"))
    else:
        word_ok = F.col("word") >= 1
    reason = (
        F.when(F.col("n_fields") < 3, F.lit("fewer than three space-separated fields"))
        .when(F.col("doc").isNull(), F.lit("document id is not an integer"))
        .when(F.col("doc") < 1, F.lit("document id below 1"))
        .when(F.col("word").isNull(), F.lit("word id is not an integer"))
        .when(~F.coalesce(word_ok, F.lit(False)), F.lit("word id outside 1..V"))
        .when(F.col("n").isNull(), F.lit("count is not a decimal number"))
    )
    return parsed.select("file", "line_no", "line", "doc", "word", "n", reason.alias("reason"))


def docword_bad_lines(lines: DataFrame, has_header: bool | None = True, vocab_size: int | None = None) -> DataFrame:
    """Quarantine: entry lines that are neither blank nor a valid triple."""
    return judged_lines(lines, has_header, vocab_size).where(F.col("reason").isNotNull()).select(
        "file", "line_no", "line", "reason"
    )


def docword_triples(lines: DataFrame, has_header: bool | None = True, vocab_size: int | None = None) -> DataFrame:
    """Valid triples as 0-based ``(file, doc_id, term_id, n)``, repeated pairs summed."""
    valid = judged_lines(lines, has_header, vocab_size).where(F.col("reason").isNull())
    return valid.groupBy(
        "file", (F.col("doc") - 1).alias("doc_id"), (F.col("word") - 1).alias("term_id")
    ).agg(F.sum("n").alias("n"))


def docword_validation(lines: DataFrame) -> DataFrame:
    """Per file: the header against what the lines hold."""
    judged = judged_lines(lines, True)
    valid = judged.where(F.col("reason").isNull())
    pair_counts = valid.groupBy("file", "doc", "word").agg(F.count(F.lit(1)).alias("c"))
    per_pair = pair_counts.groupBy("file").agg(
        F.sum("c").alias("valid_lines"),
        F.count_if(F.col("c") > 1).alias("repeated_pairs"),
        F.count_distinct("doc").alias("docs_present"),
        F.max("doc").alias("max_doc"),
    )
    bad = judged.where(F.col("reason").isNotNull()).groupBy("file").agg(F.count(F.lit(1)).alias("bad_lines"))
    out = docword_header(lines).join(per_pair, "file", "left").join(bad, "file", "left")
    return out.select(
        "file",
        "n_docs",
        "n_terms",
        "n_entries",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.coalesce("repeated_pairs", F.lit(0)).cast("bigint").alias("repeated_pairs"),
        F.coalesce("docs_present", F.lit(0)).cast("bigint").alias("docs_present"),
        F.col("max_doc").cast("bigint").alias("max_doc"),
        (F.col("n_entries") == F.coalesce("valid_lines", F.lit(0))).alias("entries_match"),
    )


def count_vectors(lines: DataFrame) -> DataFrame:
    """One sparse count vector per document with at least one valid triple.

    Columns: file, doc_id, size (V of the file), indices (ascending term ids),
    values (their summed counts).
    """
    triples = docword_triples(lines)
    sizes = docword_header(lines).select("file", F.col("n_terms").cast("int").alias("size"))
    grouped = triples.groupBy("file", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("term_id").cast("int").alias("i"), F.col("n").alias("v")))).alias("e")
    )
    return grouped.join(sizes, "file", "left").select(
        "file",
        "doc_id",
        "size",
        F.transform("e", lambda x: x["i"]).alias("indices"),
        F.transform("e", lambda x: x["v"]).alias("values"),
    )


# Reference SQL (DuckDB) for the docword queries, over a view ``docword_lines``.
_STRIP = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"
_INT = r"'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

DOCWORD_HEADER_SQL = f"""
WITH files AS (SELECT DISTINCT file FROM docword_lines),
head AS (SELECT file, line_no, {_STRIP} AS s FROM docword_lines WHERE line_no <= 3)
SELECT f.file,
  max(CASE WHEN h.line_no = 1 AND regexp_full_match(h.s, {_INT}) THEN TRY_CAST(h.s AS BIGINT) END) AS n_docs,
  max(CASE WHEN h.line_no = 2 AND regexp_full_match(h.s, {_INT}) THEN TRY_CAST(h.s AS BIGINT) END) AS n_terms,
  max(CASE WHEN h.line_no = 3 AND regexp_full_match(h.s, {_INT}) THEN TRY_CAST(h.s AS BIGINT) END) AS n_entries
FROM files f LEFT JOIN head h ON h.file = f.file
GROUP BY f.file
"""

_JUDGED_CTES = f"""
header AS ({DOCWORD_HEADER_SQL}),
body AS (
  SELECT l.file, l.line_no, l.line, {_STRIP.replace('line', 'l.line')} AS s, h.n_terms AS v
  FROM docword_lines l LEFT JOIN header h ON h.file = l.file
  WHERE l.line_no > 3
),
fields AS (SELECT *, string_split(s, ' ') AS f FROM body WHERE s <> ''),
judged AS (
  SELECT file, line_no, line, v, len(f) AS nf,
    CASE WHEN regexp_full_match(f[1], {_INT}) THEN TRY_CAST(f[1] AS BIGINT) END AS doc,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], {_INT}) THEN TRY_CAST(f[2] AS BIGINT) END AS word,
    CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], {_DEC}) THEN TRY_CAST(f[3] AS DOUBLE) END AS n
  FROM fields
),
flagged AS (
  SELECT *, coalesce(nf >= 3 AND doc >= 1 AND word >= 1 AND word <= v AND n IS NOT NULL, false) AS ok
  FROM judged
)"""

DOCWORD_TRIPLES_SQL = f"""
WITH {_JUDGED_CTES}
SELECT file, doc - 1 AS doc_id, word - 1 AS term_id, sum(n) AS n
FROM flagged WHERE ok
GROUP BY file, doc, word
"""

DOCWORD_VALIDATION_SQL = f"""
WITH {_JUDGED_CTES},
pairs AS (SELECT file, doc, word, count(*) AS c FROM flagged WHERE ok GROUP BY file, doc, word),
per_file AS (
  SELECT file, sum(c) AS valid_lines, count(*) FILTER (WHERE c > 1) AS repeated_pairs,
         count(DISTINCT doc) AS docs_present, max(doc) AS max_doc
  FROM pairs GROUP BY file
),
bad AS (SELECT file, count(*) AS bad_lines FROM flagged WHERE NOT ok GROUP BY file)
SELECT h.file, h.n_docs, h.n_terms, h.n_entries,
  coalesce(p.valid_lines, 0)::BIGINT AS valid_lines, coalesce(b.bad_lines, 0)::BIGINT AS bad_lines,
  coalesce(p.repeated_pairs, 0)::BIGINT AS repeated_pairs, coalesce(p.docs_present, 0)::BIGINT AS docs_present,
  p.max_doc::BIGINT AS max_doc, h.n_entries = coalesce(p.valid_lines, 0) AS entries_match
FROM header h LEFT JOIN per_file p ON p.file = h.file LEFT JOIN bad b ON b.file = h.file
"""

COUNT_VECTORS_SQL = f"""
WITH triples AS ({DOCWORD_TRIPLES_SQL}), header AS ({DOCWORD_HEADER_SQL})
SELECT t.file, t.doc_id, h.n_terms::INTEGER AS size,
  list(t.term_id::INTEGER ORDER BY t.term_id) AS indices, list(t.n ORDER BY t.term_id) AS "values"
FROM triples t LEFT JOIN header h ON h.file = t.file
GROUP BY t.file, t.doc_id, h.n_terms
"""
