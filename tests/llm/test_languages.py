"""Language identification on invented sentences."""

from pyspark.sql import functions as F

from topicflow.llm import queries
from topicflow.llm.language_id import LanguageModel, fit_languages, identify_language

# Made up for the test: a few sentences per language, varied by number words.
SENTENCES = {
    "en": "the old house near the river was sold to a young teacher who had {} children and a dog",
    "de": "das alte haus neben dem fluss wurde an eine junge lehrerin verkauft die {} kinder und einen hund hatte",
    "fr": "la vieille maison au bord de la rivière a été vendue à une jeune institutrice qui avait {} enfants et un chien",
}
NUMBERS = ["one", "deux", "drei", "four", "cinq", "sechs"]


def corpus(spark):
    rows = [(10 * i + j, text.format(number), lang) for i, (lang, text) in enumerate(SENTENCES.items()) for j, number in enumerate(NUMBERS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_languages_are_told_apart_and_odd_rows_have_defined_results(spark):
    model = fit_languages(corpus(spark), F.lit(True))
    rows = [
        (1, "A teacher was near the old river, the dog had sold the house", 1),
        (2, "EINE LEHRERIN HATTE NEBEN DEM HAUS EINEN FLUSS VERKAUFT", 2),
        (3, "une institutrice au bord de la maison, un chien qui avait été vendue. " * 3000, 3),
        (4, None, 4), (5, "", 5), (6, "12 + 3 = 15 !?", 6), (7, "é", 7), (1, "A teacher was near the old river, the dog had sold the house", 1),
    ]
    docs = spark.createDataFrame(rows, "id int, text string, language int")
    got = identify_language(docs, model).select("id", "language.*").collect()
    found = {r["id"]: r for r in got}
    assert len(got) == len(rows) and [found[i]["lang"] for i in (1, 2, 3)] == ["en", "de", "fr"]
    assert all(found[i]["certain"] and found[i]["score"] > 0.9 for i in (1, 2, 3))
    assert all((found[i]["lang"], found[i]["score"], found[i]["certain"]) == ("und", 0, False) for i in (4, 5, 6))
    assert found[7]["lang"] in SENTENCES and not found[7]["certain"] and found[7]["score"] < 0.5
    assert identify_language(docs.limit(0), model).count() == 0


def test_copies_and_unusable_rows_do_not_change_what_is_learnt(spark):
    docs = corpus(spark)
    more = spark.createDataFrame([(90, None, "en"), (91, "12", "xx"), (92, "texte sans langue", None)], docs.schema)
    copies = docs.where("doc_id = 3").crossJoin(spark.range(50)).drop("id")
    assert fit_languages(docs.union(more).union(copies), F.lit(True)) == fit_languages(docs, F.lit(True))
    assert fit_languages(docs, F.col("doc_id") >= 10).dictionaries.keys() == {"de", "fr"}
    nothing = fit_languages(docs.limit(0), F.lit(True))
    assert nothing == LanguageModel({})
    assert {r["lang"] for r in identify_language(docs, nothing).select("language.lang").collect()} == {"und"}


def test_held_out_documents_are_identified(spark, sf001):
    found = queries.languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    share = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.98 and found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
