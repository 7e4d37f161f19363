"""Tests for URL classification against manually derived verdicts. All hosts are fictional."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pantrylens.llm import url_filter
from pantrylens.llm.url_filter import build_rule_index, classify_urls
from tests.llm.corpus import collect_multiset, with_clashing_columns

RULE_SCHEMA = "host string, path string, verdict string"
RULE_ROWS = [
    ("test", "/", "allow"),
    ("Shop.test", "/en/", "block"),
    ("www.shop.test", "en/", "allow"),
    ("test", "/en/cart", "allow"),
    ("test", "/en/carts", "allow"),
    ("bad.invalid", None, "block"),
    ("bad.invalid", "", "allow"),
    (None, "/", "block"),
    ("odd.invalid", "/", None),
]
# Each case is an input URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Shop.TEST/en/1?x=/y#z",
        "a.shop.test",
        "/en/1",
        "shop.test/en/",
        "block",
    ),
    (
        "http://m.www.shop.test/en/",
        "m.www.shop.test",
        "/en/",
        "www.shop.test/en/",
        "allow",
    ),
    ("http://myshop.test/en/1", "myshop.test", "/en/1", "test/", "allow"),
    ("http://shop.test/EN/1", "shop.test", "/EN/1", "test/", "allow"),
    ("http://shop.test/en/carts", "shop.test", "/en/carts", "shop.test/en/", "block"),
    ("http://shop.test?next=http://x/", "shop.test", "", None, "allow"),
    ("ftp://É.bad.invalid", "É.bad.invalid", "", "bad.invalid", "block"),
    (
        "http://odd.invalid/\n" + "x" * 10**5,
        "odd.invalid",
        "/\n" + "x" * 10**5,
        None,
        "allow",
    ),
    ("shop.test/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def collect_verdicts(frame, index):
    pages = with_clashing_columns(frame([case[:1] for case in CASES], "url string"))
    return collect_multiset(
        classify_urls(pages, index), "url", "host", "path", "rule", "verdict"
    )


def test_longest_matching_rule_takes_precedence(frame):
    assert collect_verdicts(
        frame, build_rule_index(frame(RULE_ROWS, RULE_SCHEMA))
    ) == Counter(CASES)


def test_hash_collisions_do_not_affect_verdicts(frame, monkeypatch):
    monkeypatch.setattr(url_filter, "_digest", lambda key: F.xxhash64(key) % 2)
    assert collect_verdicts(
        frame, build_rule_index(frame(RULE_ROWS, RULE_SCHEMA))
    ) == Counter(CASES)


def test_large_rule_index_is_split_into_files(frame):
    extra_rules = [(f"site{i}.invalid", "/", "block") for i in range(5000)]
    index = build_rule_index(
        frame(RULE_ROWS + extra_rules, RULE_SCHEMA), file_bytes=150_000
    )
    assert len(index.files) > 2
    assert collect_verdicts(frame, index) == Counter(CASES)
    pages = frame([(f"http://{host}/x",) for host, _, _ in extra_rules], "url string")
    assert collect_multiset(classify_urls(pages, index), "verdict") == {
        ("block",): 5000
    }


def test_handles_empty_inputs_and_rejects_oversized_index(frame):
    index = build_rule_index(frame([], RULE_SCHEMA))
    pages = frame([("http://a.test/",)], "url string")
    assert collect_multiset(
        classify_urls(pages, index, "block"), "rule", "verdict"
    ) == {(None, "block"): 1}
    assert classify_urls(pages.limit(0), index).count() == 0
    with pytest.raises(ValueError, match="allowed"):
        build_rule_index(frame(RULE_ROWS, RULE_SCHEMA), max_bytes=10)
