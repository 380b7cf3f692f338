"""Exact copies, near copies and repeated passages, against brute force on small invented texts."""

import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from topicflow.llm import queries, substring_dedup
from topicflow.llm.components import connected_components
from topicflow.llm.exact_dedup import COPIES_SQL, mark_copies
from topicflow.llm.filters import packed, repeated_fingerprints, unpacked
from topicflow.llm.near_dedup import near_duplicates
from topicflow.llm.substring_dedup import repeated_passages

SCHEMA = "doc_id bigint, text string, keep_id string, fingerprint int"  # the last two clash with names used inside


def prose(seed, words):
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeiloprstuéß", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    long = prose(2, 4000)
    rows = [base, base, " ".join(near), prose(3, 120), None, "", "one", "one", long, long + " end", prose(4, 60) + base[300:700], "a" * 120, "a" * 60]
    return list(enumerate(rows, 1))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], SCHEMA)


def test_copies_match_grouping_by_text(spark, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in mark_copies(frame(spark, texts)).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_copies_of_a_whole_table_match_sql(spark, sf001):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    assert sorted(map(tuple, queries.exact_copies(spark, sf001).collect())) == sorted(db.execute(COPIES_SQL).fetchall())


@pytest.mark.parametrize("entries", [1, 2, 1000])
def test_filters_keep_every_fingerprint_and_count_in_less_space(entries):
    rng = np.random.default_rng(entries)
    values = np.unique(rng.integers(0, 2**58, entries, dtype=np.uint64)) | np.uint64(5 << 58)
    values[-1] = (6 << 58) - 1
    counts = np.where(rng.random(len(values)) < 0.02, rng.integers(2, 10**12, len(values)), 1)
    parts = packed(values, counts, 6)
    got = unpacked(5, len(values), *parts, 6)
    assert (got[0] == values).all() and (got[1] == counts).all()
    assert entries < 1000 or sum(map(len, parts)) < 7 * len(values)


def test_merged_filters_find_what_occurs_more_than_once(spark):
    values = [i * 7919 * 2**40 % 2**64 - 2**63 for i in range(3000)]
    rows = [(v,) for v in values + values[::3] + [None, None]]
    found = repeated_fingerprints(spark.createDataFrame(rows, "f bigint").repartition(5), len(rows))
    assert sorted(r[0] for r in found.collect()) == sorted(values[::3])


def test_short_texts_with_one_more_word_are_near_copies(spark):
    # Invented texts of 8 and 9 words: four of five runs of words are the same.
    rows = []
    for i in range(3000):
        words = " ".join(f"w{i}x{j}" for j in range(8))
        rows += [(2 * i, words), (2 * i + 1, words + " more")]
    got = near_duplicates(frame(spark, rows))
    assert got.where("class_size != 2 or class_id != doc_id - doc_id % 2").count() == 0 and got.count() == 6000


def test_near_copies_share_a_class_and_others_stay_alone(spark, texts):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, texts)).collect()}
    assert got[1] == got[2] == got[3] == 1
    assert got[9] == got[10] == 9
    assert got[5] == got[6] == 5 and got[7] == got[8] == 7
    assert got[4] == 4 and got[11] == 11


def test_a_large_group_of_near_copies_is_found_whole(spark):
    base = prose(7, 150).split()
    rng = random.Random(8)
    rows = []
    for i in range(150):
        words = base.copy()
        words[rng.randrange(150)] = f"w{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, prose(100 + i, 80)) for i in range(20)]
    got = {r["doc_id"]: r["class_size"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert all(got[i] == 150 for i in range(150))
    assert all(got[1000 + i] == 1 for i in range(20))


def test_removed_passages_match_all_strings_compared(spark, texts):
    seen, expected = set(), {}
    for i, t in texts:
        data, new = (t or "").encode(), []
        gone = [False] * len(data)
        for p in range(len(data) - 49):
            string = data[p : p + 50]
            if string in seen:
                gone[p : p + 50] = [True] * 50
            else:
                new.append(string)
        seen.update(new)
        expected[i] = (len(data), bytes(c for c, g in zip(data, gone) if not g))
    rows = repeated_passages(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in rows} == expected
    assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_bytes"] - len(r["kept"]) for r in rows)


def test_a_common_phrase_is_not_gathered_in_one_group(spark, monkeypatch):
    # Invented texts that have nothing in common but one phrase, too short to be removed.
    texts = [f"{prose(1000 + i, 12)} the same phrase in every single text {prose(5000 + i, 12)}" for i in range(400)]
    docs = frame(spark, list(enumerate(texts))).repartition(8).checkpoint()
    shares, apply = [], GroupedData.applyInArrow

    def measured(grouped, func, schema):
        if "range" not in grouped._df.columns:
            return apply(grouped, func, schema)
        columns = [F.octet_length(name) for name, kind in grouped._df.dtypes if kind == "binary"]
        sizes = [r[1] for r in grouped._df.groupBy("range").agg(F.sum(sum(columns))).collect()]
        shares.append(max(sizes) / sum(sizes))
        return apply(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", measured)
    monkeypatch.setattr(substring_dedup, "_TEXT_PER_RANGE", 1 << 11)
    monkeypatch.setattr(substring_dedup, "_STRINGS_PER_RANGE", 1 << 8, raising=False)
    assert repeated_passages(docs).where("size(spans) > 0").count() == 0
    assert len(shares) == 2 and max(shares) < 0.25


@pytest.mark.parametrize("operator", [mark_copies, near_duplicates, repeated_passages])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(frame(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 130)}
