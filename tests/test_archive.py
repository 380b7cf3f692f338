"""The XML archive readers against the standard-library parser."""

import datetime as dt

import pytest

import bruteforce as bf
from topicflow.plans import jobs
from topicflow.sources.archive import articles, current_files, headlines, parse_files, path_date, quarantine, texts_of_files


def archive_rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/archive_files.parquet").select("file_path", "xml", "arrived_at").collect()]


# Made-up news files for the test; the last two are deliberately malformed.
SAMPLE = (
    '<nitf><body><body.head><hedline><hl1> Head &amp; co </hl1><hl2>Sub</hl2></hedline></body.head>'
    '<body.content><block class="lead_paragraph"><p>Lead.</p></block>'
    '<block class="full_text"><p>First one.</p><p>Second.</p></block></body.content></body></nitf>'
)
FILES = [
    ("2007/01/02/1.xml", SAMPLE),
    ("2007/01/02/2.xml", '<nitf><body><body.content><block class="a"><p>Only para</p></block></body.content></body></nitf>'),
    ("2007/01/02/3.xml", '<nitf><body><body.content></body.content></body></nitf>'),
    ("2007/01/02/4.xml", '<nitf><body><body.content><block class="a"><p>x</p></block><block class="b"></block></body.content></body></nitf>'),
    ("2007/01/02/5.xml", '<nitf><body><body.head><hedline><hl1>H</hl1></hedline></body.head></body></nitf>'),
    ("2007/01/02/6.xml", '<nitf><body><body.content><block class="a"><p>Buy <org>Intel</org> &amp; co\n now </p></block></body.content></body></nitf>'),
    ("2007/01/02/7.xml", '<nitf><body><body.content><block class="a"><p>one</block></body.content></body></nitf>'),
    ("2007/01/02/8.xml", '<nitf><body><body.content><block class="a"><p>one</p><p>tw'),
]


@pytest.fixture(scope="module")
def sample(spark):
    at = dt.datetime(2007, 1, 2, 6, 0)
    return spark.createDataFrame([(fp, x, at) for fp, x in FILES], "file_path string, xml string, arrived_at timestamp")


def test_first_paragraph_and_full_text_cases(spark, sample):
    files = current_files(sample)
    first = {(r.file_path, r.ordinal): r.text for r in texts_of_files(files).collect()}
    full = {(r.file_path, r.ordinal): r.text for r in texts_of_files(files, "full_text").collect()}
    assert first == {
        ("2007/01/02/1.xml", 0): "First one.",
        ("2007/01/02/2.xml", 0): "Only para",
        ("2007/01/02/3.xml", 0): "",
        ("2007/01/02/4.xml", 0): "",
        ("2007/01/02/6.xml", 0): "Buy <org>Intel</org> & co\n now",
    }
    assert full[("2007/01/02/1.xml", 0)] == "First one. Second."


def test_quarantine_and_headlines(spark, sample):
    parsed = parse_files(current_files(sample))
    bad = {r.file_path for r in quarantine(parsed).collect()}
    assert bad == {"2007/01/02/7.xml", "2007/01/02/8.xml"}
    heads = {r.file_path: (r.hl1, r.hl2) for r in headlines(parsed).collect()}
    assert heads == {"2007/01/02/1.xml": ("Head & co", "Sub"), "2007/01/02/5.xml": ("H", None)}


def test_latest_delivery_wins(spark):
    rows = [
        ("2007/03/04/9.xml", '<nitf><body><body.content><block><p>old</p></block></body.content></body></nitf>', dt.datetime(2007, 3, 4)),
        ("2007/03/04/9.xml", '<nitf><body><body.content><block><p>new</p></block></body.content></body></nitf>', dt.datetime(2007, 3, 9)),
        ("2007/03/04/9.xml", '<nitf><body><body.content><block><p>new</p></block></body.content></body></nitf>', dt.datetime(2007, 3, 9)),
    ]
    df = spark.createDataFrame(rows, "file_path string, xml string, arrived_at timestamp")
    out = texts_of_files(current_files(df)).collect()
    assert [(r.text, r.pub_date) for r in out] == [("new", dt.date(2007, 3, 4))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_match_bruteforce(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = archive_rows(spark, path)
    for text in ["first_paragraph", "full_text"]:
        expected = {k: v for k, v in bf.article_texts(rows, text).items()}
        got = {(r.file_path, r.ordinal): (r.pub_date, r.text) for r in getattr(jobs, text)(spark, path).collect()}
        assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_bruteforce(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = archive_rows(spark, path)
    expected = {fp for fp, (_at, xml) in bf.current_rows(rows).items() if bf.parse(xml) is None}
    got = jobs.corrupt_article_quarantine(spark, path).collect()
    assert {r.file_path for r in got} == expected
    cur = bf.current_rows(rows)
    assert all(r.byte_length == len(cur[r.file_path][1].encode("utf-8")) for r in got)


def test_xml_article_scan_blocks(spark, sf001):
    rows = archive_rows(spark, sf001)
    expected = {}
    for fp, (at, xml) in bf.current_rows(rows).items():
        root = bf.parse(xml)
        if root is not None:
            for ordinal, blocks in bf.articles(root):
                expected[(fp, ordinal)] = [(c, ps) for c, ps in blocks]
    got = {(r.file_path, r.ordinal): [(b.block_class, list(b.p)) for b in r.blocks] for r in jobs.xml_article_scan(spark, sf001).collect()}
    assert got == expected


def test_dated_archive_scan(spark, odd):
    rows = archive_rows(spark, odd)
    cur = bf.current_rows(rows)
    expected = {fp: (bf.path_date(fp), at) for fp, (at, _x) in cur.items() if fp.startswith("2007/")}
    got = {r.file_path: (r.pub_date, r.arrived_at) for r in jobs.dated_archive_scan(spark, odd).collect()}
    assert got == expected


def test_assign_ordinals_dense_and_stable(spark, sf001):
    from topicflow.operators.ordinals import assign_dense_ids

    texts = jobs.first_paragraph(spark, sf001).select("file_path", "ordinal", "pub_date")
    a = {(r.file_path, r.ordinal): r.doc_no for r in jobs.assign_ordinals(spark, sf001).collect()}
    shuffled = assign_dense_ids(texts.repartition(7), ["pub_date", "file_path", "ordinal"], "doc_no", num_partitions=3)
    b = {(r.file_path, r.ordinal): r.doc_no for r in shuffled.collect()}
    assert a == b
    order = sorted(texts.collect(), key=lambda r: (r.pub_date, r.file_path, r.ordinal))
    assert [a[(r.file_path, r.ordinal)] for r in order] == list(range(len(order)))


def test_head_documents(spark, sf001):
    got = jobs.head_documents(spark, sf001).collect()
    texts = sorted(jobs.first_paragraph(spark, sf001).collect(), key=lambda r: (r.file_path, r.ordinal))[:2]
    assert [(r.rank, r.file_path, r.ordinal, r.text) for r in got] == [
        (i + 1, r.file_path, r.ordinal, r.text) for i, r in enumerate(texts)
    ]


def test_first_of_repeated_headline_parts(spark):
    # A made-up file whose hedline repeats hl1; the first one counts.
    xml = (
        "<nitf><body><body.head><hedline><hl1>A</hl1><hl1>B</hl1><hl2> x </hl2></hedline>"
        "<hedline><hl2>only2</hl2></hedline></body.head><body.content/></body></nitf>"
    )
    df = spark.createDataFrame([("2007/01/01/a.xml", xml, dt.datetime(2007, 1, 1))], "file_path string, xml string, arrived_at timestamp")
    got = [(r.ordinal, r.hl1, r.hl2) for r in headlines(parse_files(df)).orderBy("ordinal").collect()]
    assert got == [(0, "A", "x"), (1, None, "only2")]


def test_strip_markup_option(spark, sample):
    files = current_files(sample)
    got = {r.file_path: r.text for r in texts_of_files(files, strip_markup=True).collect()}
    assert got["2007/01/02/6.xml"] == "Buy Intel & co\n now"


def test_whole_document_counts(spark):
    # Made-up files; those marked False are deliberately malformed after their root's end.
    text = "<body.content><block><p>{}</p></block></body.content>"
    docs = {
        "<nitf><body/></nitf><oops>": False,
        "<nitf><body/></nitf> junk": False,
        "<nitf><body/></nitf><nitf><body/></nitf>": False,
        "<nitf><body/></nitf><other></other>": False,
        "<nitf/><other/>": False,
        "<nitf/>": True,
        '<?xml version="1.0"?>\n<!-- <old> -->\n<!DOCTYPE nitf SYSTEM "x.dtd">\n<nitf><body/></nitf >\n<!-- </nitf> end -->\n': True,
        "<nitf><nitf a='>'/><nitf></nitf><body/></nitf>": True,
        "<nitf><body>" + text.format("a") + "</body><body>" + text.format("b") + text.format("c") + "</body></nitf>": True,
        "<nitf><head><hedline><hl1>Up &lt; here</hl1></hedline></head><!-- <hedline><hl1>no</hl1></hedline> -->"
        "<body><hedline/><body.head><hedline id='2'><hl2>two</hl2></hedline></body.head></body></nitf>": True,
    }
    at = dt.datetime(2007, 1, 1)
    rows = [(f"2007/01/01/{i}.xml", xml, at) for i, xml in enumerate(docs)]
    parsed = parse_files(spark.createDataFrame(rows, "file_path string, xml string, arrived_at timestamp").withColumn("pub_date", path_date("file_path")))
    bad = {r.file_path for r in quarantine(parsed).collect()}
    assert [path not in bad for path, _, _ in rows] == list(docs.values())
    roots = {path: bf.parse(xml) for path, xml, _ in rows}
    assert {path for path, root in roots.items() if root is None} == bad
    good = {path: root for path, root in roots.items() if root is not None}
    assert sorted(tuple(r) for r in headlines(parsed).collect()) == sorted((p, *h) for p, root in good.items() for h in bf.headlines(root))
    got = {(r.file_path, r.ordinal): [(b.block_class, list(b.p)) for b in r.blocks] for r in articles(parsed).collect()}
    assert got == {(p, i): blocks for p, root in good.items() for i, blocks in bf.articles(root)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_headlines_match_bruteforce(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    roots = {fp: bf.parse(xml) for fp, (_at, xml) in bf.current_rows(archive_rows(spark, path)).items()}
    expected = {(fp, *h) for fp, root in roots.items() if root is not None for h in bf.headlines(root)}
    assert {tuple(r) for r in jobs.xml_headline_scan(spark, path).collect()} == expected
