"""Named input tables of the news topic workload, read from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import bounded_values, read_table
from topicflow.sources.archive import ARCHIVE_COLUMNS, current_files, path_date
from topicflow.sources.files import read_archive_folder, read_vocabulary

# Parameter lists folded into plans as literals; far above any real list.
MAX_STOPWORDS = 50_000
MAX_KEYWORDS = 50_000


@dataclass(frozen=True)
class NewsTables:
    """The workload's tables in ``tables_dir`` (``<name>.parquet`` each)."""

    spark: SparkSession
    tables_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def archive(self) -> DataFrame:
        return self._read("archive_files").select(*ARCHIVE_COLUMNS)

    def current_files(self, year: int) -> DataFrame:
        """The latest delivery of each file whose folders name a day of ``year``."""
        return current_files(self.archive(), year)

    def docword_lines(self) -> DataFrame:
        return self._read("docword_lines").select("file", "line_no", "line")

    def heldout_lines(self) -> DataFrame:
        return self._read("heldout_lines").select("file", "line_no", "line")

    def vocab_lines(self) -> DataFrame:
        return self._read("vocab_lines").select("pos", "term")

    def topic_weights(self) -> DataFrame:
        return self._read("topic_weights").select("term_id", "topic", "weight")

    def sector_keywords(self) -> DataFrame:
        return self._read("sector_keywords").select("sector", "keyword")

    def stopword_list(self) -> DataFrame:
        return self._read("stopword_list").select("word")

    def selection_log(self) -> DataFrame:
        return self._read("selection_log")

    def stopwords(self) -> list[str]:
        words = bounded_values(self.stopword_list(), "word", MAX_STOPWORDS, "stopword_list")
        return sorted(w for w in words if w is not None)

    def keywords(self, sector: str) -> list[str]:
        rows = self.sector_keywords().where(F.col("sector") == sector)
        return sorted(k for k in bounded_values(rows, "keyword", MAX_KEYWORDS, "sector_keywords") if k is not None)

    def keywords_by_sector(self) -> dict[str, list[str]]:
        pairs = self.sector_keywords().select(F.struct("sector", "keyword").alias("p"))
        out: dict[str, list[str]] = {}
        for p in bounded_values(pairs, "p", MAX_KEYWORDS, "sector_keywords"):
            if p["sector"] is not None and p["keyword"] is not None:
                out.setdefault(p["sector"], []).append(p["keyword"])
        return {s: sorted(ks) for s, ks in sorted(out.items())}


@dataclass(frozen=True)
class NewsFiles(NewsTables):
    """The same inputs with the archive as XML files in day folders and the vocabulary as a text file.

    A folder holds each file once, so nothing has to be compared or shuffled to
    find the current ones.
    """

    archive_dir: str
    vocab_path: str

    def current_files(self, year: int) -> DataFrame:
        files = read_archive_folder(self.spark, self.archive_dir, year)
        dated = files.select("file_path", path_date("file_path").alias("pub_date"), "arrived_at", "xml")
        return dated.where(F.col("pub_date").isNotNull())

    def vocab_lines(self) -> DataFrame:
        return read_vocabulary(self.spark, self.vocab_path)
