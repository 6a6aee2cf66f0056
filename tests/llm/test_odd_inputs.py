"""Operators that add columns: inputs with clashing names, repeated rows, nulls, or no rows. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from itemflow.llm import decontaminate, language, language_model, periodic, pii, quality, substrings, urls

PROSE = "the quick survey of harbour lights counted nine lamps and two buoys before the fog came in over the long pier at dawn"
TEXTS = [PROSE, PROSE, PROSE + " mail ann@example.org", None, "", "one two", "la " * 40, PROSE.upper() * 3]

# Names that operators use for columns of their own, with some that they add.
CLASHING = [
    "key", "_key", "_starts", "_row", "_part", "_levels", "_known", "_rare", "_more", "_more_known", "_email_matches", "_rule",
    "_features", "_guess", "others", "spans", "score", "n_words", "overlaps", "runs", "host", "verdict", "n_bytes", "lang_pred", "a b.c",
]


def find_items(documents):
    benchmark = documents.sparkSession.createDataFrame([("q", PROSE)], "item_id string, text string")
    return decontaminate.find_benchmark(documents, benchmark)


def score(documents):
    spark = documents.sparkSession
    model, rare = language_model.fit_language_model(spark.createDataFrame([(1, PROSE)], "doc_id int, text string"))
    return language_model.score_texts(documents, model, rare)


def languages(documents):
    rows = [(i, f"{PROSE} {i}" if i % 2 else f"der die das und {i} nicht ein Haus am See", "en" if i % 2 else "de") for i in range(40)]
    model = language.fit_language(documents.sparkSession.createDataFrame(rows, "doc_id int, text string, lang string"))
    return language.predict_language(documents, model)


OPERATORS = {
    "quality": lambda d: quality.judge_quality(d, None),
    "benchmark": find_items,
    "languages": languages,
    "repeated bytes": substrings.drop_repeated_bytes,
    "personal data": pii.find_personal_data,
    "language model": score,
    "periodic runs": periodic.find_periodic_runs,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_inputs(spark, name):
    operator = OPERATORS[name]
    plain = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").coalesce(2)
    found = operator(plain)
    added = [c for c in found.columns if c not in plain.columns]
    expected = {r.doc_id: r for r in found.collect()}
    assert added and expected.keys() == set(range(len(TEXTS)))

    clashing = plain.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING])
    wide = operator(clashing)
    assert set(wide.columns) == {*plain.columns, *CLASHING, *added}
    for r in wide.collect():
        row = r.asDict()
        assert all(row[c] == f"{c} {r.doc_id}" for c in CLASHING if c not in added)
        assert [row[c] for c in added] == [expected[r.doc_id][c] for c in added]

    empty = operator(plain.limit(0))
    assert empty.columns == found.columns and empty.count() == 0

    if name != "repeated bytes":  # rows that repeat there lose their text to each other
        twice = operator(plain.union(plain)).collect()
        assert len(twice) == 2 * len(TEXTS) and all(r == expected[r.doc_id] for r in twice)


def test_urls(spark):
    rules = (("shop.org", "/", "block"), ("shop.org", "/about/", "allow"), ("org", "/fr/", "allow"))
    cases = {
        "http://SHOP.org/Cart?x=1": ("shop.org", "/Cart", "shop.org/", "block"),
        "https://a.shop.org/about/us#top": ("a.shop.org", "/about/us", "shop.org/about/", "allow"),
        "http://myshop.org/cart": ("myshop.org", "/cart", None, "allow"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://shop.org": ("shop.org", "", None, "allow"),
        "http://shop.org?u=http://b/": ("shop.org", "", None, "allow"),
        "shop.org/cart": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "r", "h") for i, url in enumerate(cases)], "page_id int, url string, _rule string, _features string")
    found = urls.judge_urls(pages, None, rules)
    assert found.columns == ["page_id", "url", "_rule", "_features", "host", "path", "rule", "verdict"]
    assert {r.url: tuple(r)[4:] for r in found.collect()} == cases
    assert urls.judge_urls(pages.limit(0), None).count() == 0


def test_url_model_learns_words_of_hosts_and_paths(spark):
    rows = [(f"http://site{i}.net/{'casino' if i % 2 else 'garden'}/{i}", "block" if i % 2 else "allow") for i in range(200)]
    model = urls.fit_urls(spark.createDataFrame(rows, "url string, verdict string"))
    pages = spark.createDataFrame([(1, "http://new.com/casino/x"), (2, "http://new.com/garden/x"), (2, "http://new.com/garden/x")], "page_id int, url string")
    assert sorted((r.page_id, r.verdict) for r in urls.judge_urls(pages, model, ()).collect()) == [(1, "block"), (2, "allow"), (2, "allow")]
    assert urls.fit_urls(spark.createDataFrame(rows[1::2], "url string, verdict string")) is None
