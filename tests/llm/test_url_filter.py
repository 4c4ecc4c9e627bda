"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

import random

import pytest

from riskgrove.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    RuleIndex,
    fit_url_model,
    classify_urls,
)
from riskgrove.sources.tables import create_local_df
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "Shop.net", "/en/"),
    Rule(BLOCK, "bad.test"),
]


def labelled_url(seed: int) -> tuple[str, bool]:
    rng, (domain, page) = random.Random(seed), prose(seed, 2, 10**6).split()
    spam_keyword = rng.choice(["jackpot", "freespins", "miraclediet"])
    urls = [
        f"{domain}-{spam_keyword}.test/{page}",
        f"{domain}.test/{spam_keyword}/{page}",
        *[f"{domain}.test/{page}"] * 3,
    ]
    return f"https://{urls[seed % 5]}", seed % 5 < 2


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_url, range(300)),
        labelled_url(0),
        (None, True),
        ("http://a.test", None),
    ]
    return fit_url_model(
        with_conflicting_columns(
            create_local_df(spark, rows, LABELLED_URLS_SCHEMA), "label", "host"
        )
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    classified_df = classify_urls(
        create_local_df(
            spark, map(labelled_url, range(1000, 1300)), LABELLED_URLS_SCHEMA
        ),
        model,
    )
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
        >= 294
    )
    assert "Exchange" not in get_executed_plan(classified_df)


def test_rules_override_model_and_edge_case_urls_are_parsed(spark, model):
    long_path = "/" + "a" * 200_000
    expected = [
        (
            "HTTP://WWW.Shop.NET/en/jackpot?x=/y",
            "www.shop.net",
            "/en/jackpot",
            "shop.net/en/",
        ),
        ("http://shop.net/EN/", "shop.net", "/EN/", "net/"),
        ("http://myshop.net/en/", "myshop.net", "/en/", "net/"),
        ("http://shop.net?/en/", "shop.net", "", None),
        ("see x://É.bad.test#://y/z", "É.bad.test", "", "bad.test"),
        (f"http://planet{long_path}", "planet", long_path, None),
        ("shop.net/en/", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    urls_df = create_local_df(spark, [row[:1] for row in expected], "url string")
    rows = classify_urls(
        with_conflicting_columns(urls_df, "host", "verdict"), model, RULES
    ).collect()
    assert [(row.url, row.host, row.path, row.rule) for row in rows] == expected
    assert [row.verdict for row in rows if row.rule] == [ALLOW, BLOCK, BLOCK, BLOCK]
    assert all(
        (row.verdict == BLOCK) == (row.score >= 0.5) for row in rows if not row.rule
    )
    assert preserves_conflicting_columns(rows)


def test_equal_length_rules_prefer_longer_host_then_block():
    rule_index = RuleIndex(
        [(ALLOW, "a.b", "/"), (BLOCK, "b", "/cd"), (BLOCK, "x", ""), (ALLOW, "x", "")]
    )
    assert (
        rule_index.best("a.b", "/cd").verdict == ALLOW
        and rule_index.best("x", "").verdict == BLOCK
    )
    with pytest.raises(ValueError, match="maybe"):
        RuleIndex([Rule("maybe", "a")])


def test_empty_input_allows_all_urls_and_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], LABELLED_URLS_SCHEMA)
    model = fit_url_model(empty_df)
    assert (
        model.score("a.test", "/") < 0.5 and classify_urls(empty_df, model).count() == 0
    )
