"""URL filter. All URLs here are made up."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lineforge.llm import jobs, url_filter
from lineforge.llm.url_filter import Rule


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train_url_model(url_filter.labelled_urls(spark))


def test_names_kept_from_training_are_judged(spark):
    labelled = url_filter.labelled_urls(spark)
    held_out = F.crc32("name") % 4 == 0
    trained = url_filter.train_url_model(labelled.filter(~held_out))
    judged = url_filter.judge_urls(labelled.filter(held_out), trained).collect()
    right = [(r["verdict"] == "block") == r["blocked"] for r in judged]
    assert len(right) > 100
    assert sum(right) / len(right) > 0.7


def test_host_and_path(spark, model):
    urls = {
        "HTTP://WWW.Example.COM/A/b?c=/d": ("www.example.com", "/A/b"),
        "https://example.net#x/y": ("example.net", ""),
        "//example.net/a": ("", ""),
        "a://b://c/d": ("b:", "//c/d"),
        "x\n://ÄÖ.example\n/p\nq#": ("ÄÖ.example\n", "/p\nq"),
        "": ("", ""),
        None: ("", ""),
        "https://example.org/" + "a/" * 200_000: ("example.org", "/" + "a/" * 200_000),
    }
    rows = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, host string")
    got = url_filter.judge_urls(rows, model).collect()
    assert len(got) == 2 * len(urls)
    assert {r["url"]: (r["host"], r["path"]) for r in got} == urls
    assert {r["verdict"] for r in got if not r["host"]} == {"allow"}
    assert url_filter.judge_urls(rows.limit(0), model).collect() == []


def test_the_longest_fitting_rule_decides(spark, model):
    rules = [Rule("allow", "org"), Rule("block", "shop.org"), Rule("allow", "shop.org", "/books/"), Rule("block", "a.org", "/x"), Rule("allow", "b.a.org", "/"), Rule("allow", "a.org", "/x")]
    expected = {
        "http://casino.org/": ("org/", "allow"),
        "http://shop.org/pens": ("shop.org/", "block"),
        "http://www.shop.org/books/1": ("shop.org/books/", "allow"),
        "http://workshop.org/books/1": ("org/", "allow"),
        "http://shop.org": (None, "allow"),
        "http://a.org/xy": ("a.org/x", "block"),
        "http://b.a.org/x": ("b.a.org/", "allow"),
        "http://organ/": (None, "allow"),
    }
    rows = spark.createDataFrame([(u,) for u in expected], "url string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(rows, model, rules).collect()}
    assert got == expected


def test_every_page_has_a_verdict(spark, odd):
    got = jobs.page_verdicts(spark, odd).collect()
    assert len(got) == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert {r["verdict"] for r in got} == {"allow", "block"}
    for r in got:
        if r["rule"] in ("example.org/es/", "example.org/en/1", "com/de/"):
            assert r["verdict"] == "block"


def test_urls_are_judged_after_a_job_observed_metrics(spark):
    rows = Observation("rows")
    spark.range(3).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get == {"n": 3}
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    (judged,) = url_filter.judge_urls(spark.createDataFrame([("http://casino.example.com/",)], "url string"), model).collect()
    assert judged["verdict"] == "block"
