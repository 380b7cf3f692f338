"""Trends, phrases, coherence and companies, each against a plain-Python calculation over a whole small archive."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

import bruteforce as bf
from topicflow.plans import jobs, trends


class News:
    """A folder's tables as Python values."""

    def __init__(self, spark, path):
        def rows(name, *columns):
            return [tuple(r) for r in spark.read.parquet(f"{path}/{name}.parquet").select(*columns).collect()]

        archive = rows("archive_files", "file_path", "xml", "arrived_at")
        self.path, self.stops = path, [w for (w,) in rows("stopword_list", "word")]
        self.texts, self.full = bf.article_texts(archive), bf.article_texts(archive, "full_text")
        self.terms = {k: bf.standard_terms(text, self.stops) for k, (_day, text) in self.texts.items()}
        self.keywords, self.vocab = rows("sector_keywords", "sector", "keyword"), rows("vocab_lines", "pos", "term")
        self.ids, self.matrix = bf.vocab_ids(self.vocab), bf.matrix(rows("topic_weights", "term_id", "topic", "weight"))
        self.topics = sorted({t for w in self.matrix.values() for t in w})
        self.shares = {k: bf.topic_mix(terms, self.ids, self.matrix, self.topics) for k, terms in self.terms.items()}

    def companies(self):
        """{(sector, company)}, and which articles of ``texts`` mention a company."""
        found = {(s, words(k)) for s, k in self.keywords if words(k)}
        return found, lambda company, texts: {k for k, (_day, text) in texts.items() if f" {company} " in f" {words(text)} "}


def words(text):
    return " ".join(re.sub("[^a-zA-Z]", " ", text or "").lower().split())


def close(a, b):
    return a is b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def same(df, keys, expected):
    """Compare rows with ``{key: other columns}``, doubles with a tolerance."""
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in df.collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert all(close(a, b) if isinstance(b, float) or b is None else a == b for a, b in zip(got[key], values, strict=True)), (key, got[key], values)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def news(request, spark, data_dir):
    return News(spark, f"{data_dir}/{request.param}")


def test_trending_terms(spark, news):
    sizes, having = Counter(), defaultdict(Counter)
    for key, (day, _text) in news.texts.items():
        if day:
            sizes[day] += 1
            having[day].update(set(news.terms[key]))
    expected = {}
    for day, total in sizes.items():
        prior = [day - dt.timedelta(i) for i in range(1, 29)]
        before = sum(sizes[d] for d in prior)
        earlier = sum((having[d] for d in prior if d in having), Counter())
        scored = []
        for term, a in having[day].items():
            b = earlier[term]
            if before and a * before > b * total:
                cells = [(a, total, a + b), (total - a, total, total + before - a - b), (b, before, a + b), (before - b, before, total + before - a - b)]
                score = 2 * sum(o * math.log(o * (total + before) / (r * c)) for o, r, c in cells if o)
                scored.append((-round(score, 9), term, a, b))
        for rank, (score, term, a, b) in enumerate(sorted(scored)[:20], 1):
            expected[day, rank] = (term, a, b, -score)
    same(jobs.trending_terms(spark, news.path), 2, expected)


def test_sector_topic_series(spark, news):
    by_day = defaultdict(list)
    for sector in {s for s, _ in news.keywords}:
        names = [k for s, k in news.keywords if s == sector]
        for key, (day, text) in news.texts.items():
            if day and day.year == 2007 and bf.mentions(text, names) and news.shares[key][news.topics[0]] is not None:
                by_day[sector, day].append(news.shares[key])
    mean = lambda mixes, t: sum(m[t] for m in mixes) / len(mixes) if mixes else None
    expected = {}
    for sector in {s for s, _ in news.keywords}:
        for day in (dt.date(2007, 1, 1) + dt.timedelta(i) for i in range(365)):
            week = [m for i in range(7) for m in by_day.get((sector, day - dt.timedelta(i)), [])]
            for t in news.topics:
                expected[sector, day, t] = (len(by_day.get((sector, day), [])), mean(by_day.get((sector, day), []), t), mean(week, t))
    same(jobs.sector_topic_series(spark, news.path), 3, expected)


def test_monthly_topic_wording(spark, news):
    totals = {t: sum(w.get(t, 0) for w in news.matrix.values()) for t in news.topics}
    phi = {(w, t): news.matrix.get(w, {}).get(t, 0) / totals[t] for w in set(news.ids.values()) for t in news.topics}
    taken = defaultdict(float)
    for key, (day, _text) in news.texts.items():
        mix = news.shares[key]
        for w, n in Counter(news.ids[t] for t in news.terms[key] if t in news.ids).items():
            whole = sum((mix[t] or 0) * phi[w, t] for t in news.topics)
            for t in news.topics if day and whole else []:
                taken[day.replace(day=1), t, w] += n * mix[t] * phi[w, t] / whole
    groups, names, expected = defaultdict(list), dict(news.vocab), {}
    for (month, t, w), e in taken.items():
        groups[month, t].append((-round(e, 10), w))
    for (month, t), found in groups.items():
        whole = -sum(e for e, _ in found)
        for rank, (e, w) in enumerate(sorted(found)[:20], 1):
            expected[month, t, rank] = (-e / whole, phi[w, t])
    got = jobs.monthly_topic_wording(spark, news.path)
    assert all(r["term"] == names[r["term_id"]] for r in got.collect())
    same(got.select("month", "topic", "rank", "share", "model_share"), 3, expected)


def test_article_terms(spark, news):
    expected = {k: bf.tagged_terms(text) for k, (_day, text) in news.full.items()}
    same(jobs.article_terms(spark, news.path), 2, {k: (terms, len(terms)) for k, terms in expected.items()})


def test_missing_phrases(spark, news):
    counts, articles = Counter(), Counter()
    for _day, text in news.texts.values():
        found = bf.ngrams([t.lower() for t in bf.remove_stopwords(bf.word_tokens(text), news.stops)], "zzz_")
        counts.update(found)
        articles.update(set(found))
    frequent = {p: tuple(p[4:].split("_")) for p, n in articles.items() if n >= 5}
    known, expected = {term for _, term in news.vocab}, {}
    for phrase, own in frequent.items():
        around = [counts[p] for p, w in frequent.items() if len(w) > len(own) and any(w[i : i + len(own)] == own for i in range(len(w) - len(own) + 1))]
        value = math.log2(len(own)) * (counts[phrase] - (sum(around) / len(around) if around else 0))
        if value > 0 and phrase not in known:
            expected[phrase,] = (len(own), articles[phrase], counts[phrase], value)
    same(jobs.missing_phrases(spark, news.path), 1, expected)


def test_topic_coherence(spark, news):
    held = [{news.ids[t] for t in bf.standard_terms(text, news.stops) if t in news.ids} for _day, text in news.full.values()]
    expected = {}
    for topic in news.topics:
        top = sorted(news.matrix, key=lambda w: (-news.matrix[w][topic], w))[:20]
        values, found = [], 0
        for i, j in combinations(top, 2):
            both = sum(i in h and j in h for h in held)
            found += both > 0
            p, p_i, p_j = both / len(held), sum(i in h for h in held) / len(held), sum(j in h for h in held) / len(held)
            values.append(-1.0 if not both else 1.0 if p == 1 else math.log(p / (p_i * p_j)) / -math.log(p))
        expected[topic,] = (found, sum(values) / len(values))
    same(jobs.topic_coherence(spark, news.path), 1, expected)


def test_company_topic_profile(spark, news):
    listed, mentioning = news.companies()
    defined = [m for m in news.shares.values() if m[news.topics[0]] is not None]
    overall = {t: sum(m[t] for m in defined) / len(defined) for t in news.topics}
    expected = {}
    for sector, company in listed:
        found = mentioning(company, news.texts)
        mixes = [news.shares[k] for k in found if news.shares[k][news.topics[0]] is not None]
        for t in news.topics:
            mean = sum(m[t] for m in mixes) / len(mixes) if mixes else None
            expected[sector, company, t] = (len(found), mean, None if mean is None or not overall[t] else mean / overall[t])
    same(jobs.company_topic_profile(spark, news.path), 3, expected)


def test_company_co_mentions(spark, news):
    listed, mentioning = news.companies()
    found = {company: mentioning(company, news.full) for _, company in listed}
    expected = {}
    for a, b in combinations(sorted(found), 2):
        both = len(found[a] & found[b])
        if both and f" {a} " not in f" {b} " and f" {b} " not in f" {a} ":
            expected[a, b] = (len(found[a]), len(found[b]), both, both * len(news.full) / (len(found[a]) * len(found[b])))
    same(jobs.company_co_mentions(spark, news.path), 2, expected)


def test_missed_sector_articles(spark, news):
    listed, mentioning = news.companies()
    counts = {k: Counter(news.ids[t] for t in terms if t in news.ids) for k, terms in news.terms.items()}
    expected = {}
    for sector in {s for s, _ in news.keywords}:
        inside = set().union(*(mentioning(c, news.texts) for s, c in listed if s == sector))
        outside = news.texts.keys() - inside
        if not inside or not outside:
            continue
        used = sum((counts[k] for k in outside), Counter())
        naming = Counter({w: n for w, n in sum((counts[k] for k in inside), Counter()).items() if w in used})
        weight = {w: math.log((1 + naming[w]) / (len(used) + naming.total())) - math.log((1 + used[w]) / (len(used) + used.total())) for w in used}
        for k in outside:
            score = math.log(len(inside) / len(outside)) + sum(n * weight[w] for w, n in counts[k].items())
            if score > 0:
                expected[sector, *k] = (news.texts[k][0], score)
    same(jobs.missed_sector_articles(spark, news.path), 3, expected)


def test_phrases_are_counted_in_the_tasks_asked_for(spark):
    ngrams = spark.createDataFrame([(["zzz_a_b", "zzz_c_d", "zzz_a_b"],), (["zzz_a_b"],), ([],)], "ngrams array<string>")
    found = trends.missing_phrases(ngrams, spark.createDataFrame([("zzz_c_d",)], "term string"), 1, tasks=3)
    assert [tuple(r) for r in found.collect()] == [("zzz_a_b", 2, 2, 3, 3.0)]


def test_trending_terms_are_shuffled_by_term_alone(spark):
    days = [(dt.date(2007, 1, d), str(d), 0, ["old", "new"] if d > 2 else ["old"]) for d in (1, 2, 3)]
    rows = trends.trending_terms(spark.createDataFrame(days, "pub_date date, file_path string, ordinal int, terms array<string>"), tasks=3)
    assert [(r["pub_date"].day, r["term"], r["day_articles"], r["prior_articles"]) for r in rows.collect()] == [(3, "new", 1, 0)]
    plan = rows._jdf.queryExecution().sparkPlan().toString() + rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(term" in plan and not re.search(r"hashpartitioning\(pub_date#\d+, term", plan) and "explode" in plan


def test_monthly_wording_deals_articles_over_the_tasks_asked_for(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(trends, "checkpointed", lambda df: stored.append(df) or df)
    counts = spark.createDataFrame([("a", 0, dt.date(2007, 1, 2), 0, 3), ("b", 0, dt.date(2007, 1, 3), 1, 1)], "file_path string, ordinal int, pub_date date, term_id bigint, n bigint")
    weights = spark.createDataFrame([(0, 0, 1.0), (1, 1, 1.0)], "term_id bigint, topic int, weight double")
    rows = trends.monthly_topic_wording(counts, weights, spark.createDataFrame([(0, "x"), (1, "y")], "pos int, term string"), tasks=7)
    assert sorted((r["topic"], r["term"], r["share"]) for r in rows.collect()) == [(0, "x", 1.0), (1, "y", 1.0)]
    assert re.search(r"hashpartitioning\(file_path#\d+, ordinal#\d+, 7\)", stored[1]._jdf.queryExecution().executedPlan().toString())
