"""Language of texts, told by which language's dictionary compresses them best.

Each language is known by a zstandard dictionary of raw content: passages of
texts in that language.  Text that shares its words and endings needs fewer
bytes with it than with the dictionaries of other languages.  Texts are cut into
short pieces, each compressed on its own, so that the dictionary matters for
the whole of a long text and not only until the text itself has taught the
compressor its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.tables import named
from topicflow.session import checkpointed

UNDETERMINED = "und"
#: Bytes of a text that are compressed at once.
_PIECE = 1000
#: Lower levels find too few matches in dictionaries; higher ones gain little and cost twice as much.
_LEVEL = 6


@dataclass
class LanguageModel:
    """One dictionary of text per language, the most frequent language first."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for passages in self.dictionaries.values():
            shared = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=_LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False))
        return out


def plain_words(text: Column) -> Column:
    """Lower-case words with single spaces between them: case, digits and punctuation say little about a language."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def fit_languages(
    docs: DataFrame, learn_from: Column, passages: int = 128, passage_length: int = 256, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """A dictionary for every language of ``lang_col``, from rows where ``learn_from`` holds.

    Each language is learnt from ``passages`` different texts at most, chosen
    by a hash, and from ``passage_length`` characters of each, at a place that
    the hash decides.  Rows without a language or without letters are left out.
    """
    known = docs.where(learn_from).select(named(lang_col).alias("lang"), named(text_col).alias("text")).where(r"lang is not null and text rlike '\\p{L}'")
    known = known.withColumn("hash", F.xxhash64("text"))
    # Equal texts count once, so that a text with very many copies can't fill a dictionary.
    texts = checkpointed(known.groupBy("lang", "hash").agg(F.count(F.lit(1)).alias("n")))
    languages = checkpointed(texts.groupBy("lang").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts")))
    # Hashes are spread evenly, so the lowest ones are among the first few thousandths of a frequent language.
    low = F.shiftrightunsigned("hash", 1) < F.lit(4.0 * passages) / F.col("texts") * 2.0**63
    order = Window.partitionBy("lang").orderBy("place", "hash")
    chosen = texts.select("lang", "hash", F.shiftrightunsigned("hash", 1).alias("place")).join(F.broadcast(languages.select("lang", "texts")), "lang").where(low)
    chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= passages).select("lang", "hash")
    words = known.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", plain_words(F.col("text")).alias("words"))
    start = 1 + F.pmod("hash", F.greatest(F.length("words") - passage_length, F.lit(0)) + 1)
    taken = words.groupBy("lang", "hash").agg(F.min(F.substring("words", start.cast("int"), F.lit(passage_length))).alias("passage"))
    found: dict[str, list[str]] = {r["lang"]: [] for r in languages.orderBy(F.desc("n"), "lang").collect()}
    for r in taken.orderBy("lang", "hash").toLocalIterator():
        found[r["lang"]].append(r["passage"])
    return LanguageModel({lang: " ".join(texts).encode() for lang, texts in found.items()})


def identify_language(docs: DataFrame, model: LanguageModel, least_margin: float = 0.01, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """``docs`` with all their columns and the struct ``out_col`` of ``lang``, ``score`` and ``certain``.

    ``lang`` is the language whose dictionary leaves the fewest bytes; of equal
    ones, the more frequent.  ``score`` halves with each byte by which another
    language is near: 1 means that no other comes close, 0.5 that two are
    level.  ``certain`` is false, which rejects the guess, if the next language
    needs less than ``least_margin`` more bytes, as a share of the text.

    Null texts and those without any letter are ``und``, with a score of 0; so
    is every text if the model knows no language.  Repeated rows stay; a column
    that already has the name ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the parameters of fit_languages

    @F.pandas_udf("lang string, score double, certain boolean")
    def guess(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, compressors = list(shared.value.dictionaries), shared.value.compressors()

        def judge(text: str) -> tuple[str, float, bool]:
            if not text or not languages:
                return UNDETERMINED, 0.0, False
            data = text.encode()
            pieces = [data[at : at + _PIECE] for at in range(0, len(data), _PIECE)]
            sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in compressors]
            best = min(sizes)
            ahead = min((s for i, s in enumerate(sizes) if i != sizes.index(best)), default=best + len(data)) - best
            return languages[sizes.index(best)], 1 / sum(0.5 ** min(s - best, 60) for s in sizes), ahead > 0 and ahead >= least_margin * len(data)

        for batch in texts:
            yield pd.DataFrame([judge(t) for t in batch], columns=["lang", "score", "certain"])

    text = named(text_col).cast("string")
    return docs.withColumn(out_col, guess(F.when(text.rlike(r"\p{L}"), plain_words(text))))
