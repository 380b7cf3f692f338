"""The dated XML news archive: current files, articles, headlines, quarantine.

The archive arrives as rows ``(file_path, xml, arrived_at)``, one per delivery
of a file ``YYYY/MM/DD/<id>.xml``.  A path can be delivered again, identically
(a replay) or with new content (a correction); the delivery with the latest
``arrived_at`` is the current one.

XML is parsed with Spark's built-in ``from_xml`` under a declared schema, so
the shape never drifts with the data and no Python touches the text.  A file
that is not well-formed XML yields a ``_corrupt_record`` and is routed to the
quarantine instead of the article table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARCHIVE_COLUMNS = ["file_path", "xml", "arrived_at"]
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("xml", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Declared shape of one news document.  The root element is the row; only the
# parts the jobs use are declared, the parser skips the rest.
BLOCK_XML = T.StructType(
    [
        T.StructField("_class", T.StringType()),
        T.StructField("p", T.ArrayType(T.StringType())),
    ]
)
# Headline parts are declared as lists so that the first of repeated
# children is kept (a plain string field would keep the last).
HEDLINE_XML = T.StructType(
    [
        T.StructField("hl1", T.ArrayType(T.StringType())),
        T.StructField("hl2", T.ArrayType(T.StringType())),
    ]
)
NEWS_XML_SCHEMA = T.StructType(
    [
        T.StructField(
            "body",
            T.ArrayType(
                T.StructType(
                    [T.StructField("body.content", T.ArrayType(T.StructType([T.StructField("block", T.ArrayType(BLOCK_XML))])))]
                )
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

BLOCKS_TYPE = "array<struct<block_class:string,p:array<string>>>"


def path_date(file_path: Column | str) -> Column:
    """The publication day named by the ``YYYY/MM/DD/`` folders of a path."""
    fp = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.try_to_date(F.regexp_extract(fp, r"^(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")


def year_prefix(year: int) -> str:
    return f"{int(year):04d}/"


def in_year(archive: DataFrame, year: int | None) -> DataFrame:
    """Keep deliveries whose path lies in ``year``; a prefix filter the scan can push down."""
    if year is None:
        return archive
    return archive.where(F.col("file_path").startswith(year_prefix(year)))


def current_files(archive: DataFrame, year: int | None = None) -> DataFrame:
    """One row per path: the delivery with the latest ``arrived_at``, of one year's days if ``year`` is given.

    Replays are identical rows, so ties carry the same content.  The partial
    aggregate collapses replays before the shuffle on ``file_path``, and the
    result stays hash-partitioned by ``file_path`` for every later per-article
    step.  Columns: file_path, pub_date, arrived_at, xml.
    """
    latest = (
        in_year(archive.select(*ARCHIVE_COLUMNS), year)
        .groupBy("file_path")
        .agg(
            F.max("arrived_at").alias("arrived_at"),
            F.max_by("xml", "arrived_at").alias("xml"),
        )
    )
    dated = latest.select("file_path", path_date("file_path").alias("pub_date"), "arrived_at", "xml")
    return dated if year is None else dated.where(F.year("pub_date") == year)


def dated_files(archive: DataFrame, year: int = 2007) -> DataFrame:
    """Current files of one year with the day their folders name (content unread)."""
    latest = (
        in_year(archive.select("file_path", "arrived_at"), year)
        .groupBy("file_path")
        .agg(F.max("arrived_at").alias("arrived_at"))
    )
    return latest.select("file_path", path_date("file_path").alias("pub_date"), "arrived_at")


_COMMENT, _CDATA, _INSTRUCTION = r"<!--.*?-->", r"<!\[CDATA\[.*?\]\]>", r"<\?.*?\?>"
#: The name of the root element, after declaration, comments and a plain document type.
_ROOT_NAME = rf"(?s)^\uFEFF?\s*(?:{_INSTRUCTION}\s*|{_COMMENT}\s*|<!DOCTYPE[^<>\[]*>\s*)*<([^\s<>/!?]+)"
#: Comments and CDATA are matched first, so that elements inside them don't count.
_HEDLINES = rf"(?s){_COMMENT}|{_CDATA}|<hedline(?:\s[^>]*)?/>|<hedline(?:\s[^>]*)?>.*?</hedline\s*>"


def goes_on_after_root(xml: Column) -> Column:
    """Whether more than comments, instructions and white space follows the root element's end.

    ``from_xml`` stops reading there.  Most documents name their root's end
    once, as the last thing in the text; only others are looked at tag by tag.
    """

    def depth(now: Column, tag: Column) -> Column:
        """Open elements of the root's name; -1 once one follows the root's end."""
        step = F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
        return F.when(now.isNull(), step).when(now <= 0, -1).otherwise(now + step)

    def more(bare: Column, name: Column) -> Column:
        tag = F.concat(F.lit(r"</?\Q"), name, F.lit(r"""\E(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""))
        tags = F.regexp_extract_all(bare, tag, F.lit(0))
        closed = F.aggregate(tags, F.lit(None).cast("int"), depth) == 0
        return ~(closed & F.btrim(bare, F.lit(" \t\r\n")).endswith(F.try_element_at(tags, F.lit(-1))))

    def goes_on(name: Column) -> Column:
        end = F.concat(F.lit("</"), name)
        plain = F.substring(xml, F.instr(xml, end) + F.length(end), F.length(xml)).rlike(r"^\s*>\s*$")
        bare = F.regexp_replace(xml, rf"(?s){_COMMENT}|{_CDATA}|{_INSTRUCTION}", "")
        return F.when((name == "") | plain, False).otherwise(F.transform(F.array(bare), lambda b: more(b, name))[0])

    # In lists of one, so that each is worked out once.
    return F.transform(F.array(F.regexp_extract(xml, _ROOT_NAME, 1)), goes_on)[0]


def parse_files(files: DataFrame) -> DataFrame:
    """Add the parsed document's ``body`` elements and ``_corrupt_record``, which is null for well-formed ones.

    The parse runs inside a generator (``inline_outer`` of a one-element
    array), so it is evaluated exactly once per file: filters on its output
    cannot be pushed below it, which would otherwise copy the whole XML parse
    into every predicate that reads it.
    """
    whole = F.when(goes_on_after_root(F.col("xml")), F.lit("<")).otherwise(F.col("xml"))  # "<" is never well-formed
    parsed = F.from_xml(whole, NEWS_XML_SCHEMA, {"mode": "PERMISSIVE"})
    return files.select("*", F.inline_outer(F.array(parsed)))


def is_well_formed() -> Column:
    return F.col("_corrupt_record").isNull()


def quarantine(parsed: DataFrame, *keep: str) -> DataFrame:
    """Files that are not well-formed XML: file_path, arrived_at, byte_length, reason and the columns ``keep``."""
    bad = parsed.where(~is_well_formed())
    truncated = ~F.rtrim(F.col("xml")).endswith(">") | ~F.rtrim(F.col("xml")).rlike(r"</[^<>]+>$")
    return bad.select(
        "file_path",
        "arrived_at",
        F.octet_length("xml").cast("bigint").alias("byte_length"),
        F.when(truncated, F.lit("not well-formed XML: document ends before its root closes"))
        .when(goes_on_after_root(F.col("xml")), F.lit("not well-formed XML: content after the root element"))
        .otherwise(F.lit("not well-formed XML: mismatched or unclosed element"))
        .alias("reason"),
        *keep,
    )


def _blocks(content: Column) -> Column:
    return F.transform(
        F.coalesce(content["block"], F.array().cast(F.ArrayType(BLOCK_XML))),
        lambda b: F.struct(
            b["_class"].alias("block_class"),
            F.coalesce(b["p"], F.array().cast("array<string>")).alias("p"),
        ),
    )


def _contents(parsed: DataFrame, *cols: str) -> DataFrame:
    """``cols`` plus ``ordinal`` and ``content``: one row per ``body.content`` element.

    ``posexplode_outer`` and an explicit NULL filter, rather than a plain
    ``posexplode``, keep the optimizer from inferring a filter on the parsed
    document and pushing a copy of the parse below the generator.
    """
    none = F.array().cast(NEWS_XML_SCHEMA["body"].dataType.elementType["body.content"].dataType)
    contents = F.flatten(F.transform("body", lambda b: F.coalesce(b["body.content"], none)))
    exploded = parsed.where(is_well_formed()).select(*cols, F.posexplode_outer(contents).alias("ordinal", "content"))
    return exploded.where(F.col("ordinal").isNotNull()).withColumn("ordinal", F.col("ordinal").cast("int"))


def articles(parsed: DataFrame) -> DataFrame:
    """One row per ``body.content`` element of each well-formed file.

    Columns: file_path, ordinal (0-based, document order), pub_date,
    arrived_at, blocks (class and paragraphs of each block, in order).
    """
    return _contents(parsed, "file_path", "pub_date", "arrived_at").select(
        "file_path", "ordinal", "pub_date", "arrived_at", _blocks(F.col("content")).alias("blocks")
    )


def _hedlines() -> Column:
    """The ``hedline`` elements of ``xml`` as text, wherever they stand."""
    return F.filter(F.regexp_extract_all(F.col("xml"), F.lit(_HEDLINES), F.lit(0)), lambda x: x.startswith("<hedline"))


def headlines(parsed: DataFrame) -> DataFrame:
    """One row per ``hedline`` of each well-formed file: file_path, ordinal, hl1, hl2."""
    found = parsed.where(is_well_formed()).select("file_path", F.posexplode_outer(_hedlines()).alias("ordinal", "h"))
    read = found.where(F.col("ordinal").isNotNull()).select(
        "file_path", F.col("ordinal").cast("int").alias("ordinal"), F.inline_outer(F.array(F.from_xml("h", HEDLINE_XML)))
    )
    return read.select("file_path", "ordinal", F.get("hl1", F.lit(0)).alias("hl1"), F.get("hl2", F.lit(0)).alias("hl2"))


def first_headline() -> Column:
    """``hl1`` of the first hedline in ``xml``, NULL if none."""
    return F.get(F.from_xml(F.get(_hedlines(), F.lit(0)), HEDLINE_XML)["hl1"], F.lit(0))


def last_block_paragraphs(blocks: Column | str = "blocks") -> Column:
    """Paragraphs of the last block; works on parsed ``block`` arrays and on ``blocks``."""
    b = F.col(blocks) if isinstance(blocks, str) else blocks
    return F.try_element_at(b, F.lit(-1))["p"]


def first_paragraph(blocks: Column | str = "blocks") -> Column:
    """First paragraph of the last block, or ``''`` when there is none."""
    return F.coalesce(F.get(last_block_paragraphs(blocks), 0), F.lit(""))


def full_text(blocks: Column | str = "blocks") -> Column:
    """Paragraphs of the last block joined by single spaces, or ``''``."""
    return F.coalesce(F.array_join(last_block_paragraphs(blocks), " "), F.lit(""))


def compact_parsed(parsed: DataFrame, *more: Column) -> DataFrame:
    """Parsed files without the raw XML of well-formed ones, for reuse across steps.

    Only malformed files keep ``xml`` (the quarantine reports on it); the
    others carry just their parsed body, so persisting the result holds each
    file once, parsed.  ``more`` are further columns, such as what is still
    needed of the raw XML.
    """
    return parsed.select(
        "file_path",
        "pub_date",
        "arrived_at",
        "body",
        "_corrupt_record",
        F.when(F.col("_corrupt_record").isNotNull(), F.col("xml")).alias("xml"),
        *more,
    )


def strip_markup(text: Column) -> Column:
    """Drop inline element tags (``<org>``, ``</org>``) that paragraphs keep as literal text."""
    return F.regexp_replace(text, r"</?[A-Za-z_][^<>]*>", "")


def texts_of_parsed(parsed: DataFrame, text: str = "first_paragraph", strip_tags: bool = False) -> DataFrame:
    """Articles of parsed current files with their analyzed text.

    ``text`` picks ``first_paragraph`` (what the daily jobs analyze) or
    ``full_text``.  Paragraphs keep inline markup as read; ``strip_tags``
    removes the tags (not their content) before analysis.  Columns:
    file_path, ordinal, pub_date, arrived_at, text.
    """
    pick = {"first_paragraph": first_paragraph, "full_text": full_text}[text]
    contents = _contents(parsed, "file_path", "pub_date", "arrived_at")
    value = pick(F.col("content")["block"])
    return contents.select(
        "file_path", "ordinal", "pub_date", "arrived_at", (strip_markup(value) if strip_tags else value).alias("text")
    )


def texts_of_files(files: DataFrame, text: str = "first_paragraph", strip_markup: bool = False) -> DataFrame:
    """Articles of current files (``file_path, pub_date, arrived_at, xml``) with their text."""
    return texts_of_parsed(parse_files(files), text, strip_markup)


def article_texts(archive: DataFrame, year: int | None = None, text: str = "first_paragraph") -> DataFrame:
    """Current, well-formed articles of the archive (optionally one year) with their text."""
    return texts_of_files(current_files(archive, year), text)


# Reference SQL (DuckDB) over a view ``archive_files``: current files of 2007
# with the day their folders name.
DATED_ARCHIVE_2007_SQL = """
SELECT file_path, strptime(substr(file_path, 1, 10), '%Y/%m/%d')::DATE AS pub_date, max(arrived_at) AS arrived_at
FROM archive_files WHERE file_path LIKE '2007/%'
GROUP BY file_path
"""
