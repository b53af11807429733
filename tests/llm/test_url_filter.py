"""Tests for URL filtering rules and the n-gram classifier. All URLs are synthetic."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from speechtables.llm import jobs, url_filter
from speechtables.llm.corpus import read_corpus_table
from speechtables.llm.url_filter import Rule
from tests.llm.support import get_physical_plan, make_prose

CASES = {
    "https://WWW.Example.NET/en/1?q=/de/#x": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, None),
    "http://example.net?next=/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://intranet/": ("intranet", "/", None, None),
    "x://a.example.com/de/http://b.org/fr/": (
        "a.example.com",
        "/de/http://b.org/fr/",
        "example.com/de/",
        "block",
    ),
    "://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
    "example.net/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    assert {
        row.url: row[1:]
        for row in url_filter.apply_rules(
            make_urls_df(spark, CASES), jobs.URL_RULES
        ).collect()
    } == CASES


def test_ties_prefer_longer_host_then_block_rule(spark):
    rules = [
        Rule("allow", "org", "/ab"),
        Rule("allow", "a.org", "/"),
        Rule("block", "a.org", "/"),
    ]
    assert url_filter.apply_rules(
        make_urls_df(spark, ["http://a.org/ab"]), rules
    ).first()[3:] == ("a.org/", "block")


def test_model_generalises_and_rules_override_predictions(spark):
    names = re.findall("[a-z]+", make_prose(1, 400))
    templates = [
        "https://{}-casino.test/home",
        "https://{}.test/pills",
        "https://{}.test/home",
        "https://{}.test/wiki",
    ]
    rows = [
        (templates[i % 4].format(name), "block" if i % 4 < 2 else "allow")
        for i, name in enumerate(names)
    ]
    train_df = spark.createDataFrame(
        [*rows[:200], (None, "allow"), ("x", None)], "url string, verdict string"
    )
    weights = url_filter.fit_url_model(train_df)
    test_df = make_urls_df(
        spark, [*(url for url, _ in rows[200:]), "https://good-casino.test/home"]
    )
    *predicted_rows, overridden_row = url_filter.classify_urls(
        test_df, [Rule("allow", "good-casino.test", "/")], weights
    ).collect()
    assert [(row.url, row.verdict) for row in predicted_rows] == rows[200:]
    assert overridden_row.verdict == "allow" and overridden_row.block_chance > 0.5


def test_handles_no_training_data_long_urls_duplicates_and_column_collisions(spark):
    pages_df = make_urls_df(spark, [None, None, "http://a.com/" + "é" * 300_000])
    pages_df = pages_df.withColumns(
        {
            name: F.lit(1)
            for name in ("host", "path", "rule", "verdict", "block_chance", "grams")
        }
    )
    weights = url_filter.fit_url_model(url_filter.apply_rules(pages_df, jobs.URL_RULES))
    rows = url_filter.classify_urls(pages_df, jobs.URL_RULES, weights).collect()
    assert [(row.rule, row.verdict, row.block_chance, row.grams) for row in rows] == [
        (None, "allow", 0.5, 1)
    ] * 3
    assert url_filter.classify_urls(pages_df.limit(0), [], weights).count() == 0


def test_job_avoids_python_udfs_and_shuffles_and_model_agrees_with_rules(
    spark, large_sample_dir
):
    verdicts_df = jobs.url_verdicts(spark, large_sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(verdicts_df))
    rows = verdicts_df.collect()
    assert len(rows) == read_corpus_table(spark, large_sample_dir, "pages").count()
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}
    assert (
        np.mean(
            [
                (row.block_chance > 0.5) == (row.verdict == "block")
                for row in rows
                if row.rule
            ]
        )
        >= 0.99
    )
