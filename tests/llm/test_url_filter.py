"""Test URL rule matching against a linear scan of the rules. All URLs are synthetic."""

import random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df
from wardflow.llm import url_filter
from wardflow.llm.queries import URL_RULES
from wardflow.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules

DEEP_PATH = "/de/" + "x/" * 300_000
CASES = {
    "https://A.Example.ORG/en/12?x=/es/": (
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    "https://example.org/en/2#/es/": ("example.org", "/en/2", "org/", ALLOW),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "https://example.org": ("example.org", "", None, "review"),
    "https://example.org:80/es/": ("example.org:80", "/es/", None, "review"),
    "x://É.com/fr/\n://b.org/": ("É.com", "/fr/\n://b.org/", "com/fr/", ALLOW),
    "://com" + DEEP_PATH: ("com", DEEP_PATH, "com/de/", BLOCK),
    "file:///de/": ("", "/de/", None, "review"),
    "example.org/es/": ("", "", None, "review"),
    "": ("", "", None, "review"),
    None: ("", "", None, "review"),
}


def test_handles_edge_case_and_duplicate_urls(spark):
    pages = make_df(spark, [{"url": url} for url in CASES] * 2, "url string")
    result = apply_url_rules(
        with_conflicting_columns(pages, "host", "Rule"), URL_RULES, default="review"
    )
    expected = [(url, *fields) for url, fields in CASES.items()] * 2
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("ab/", k=5)))[: rng.randint(0, 6)]

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(400)
    ]
    trie = RuleTrie(rules)
    for host, path in (generate_host_and_path() for _ in range(2_000)):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matches = [rule for rule in host_rules if path.startswith(rule.path)]
        assert trie.longest_match(host, path) == max(
            matches, key=Rule.precedence, default=None
        )


def test_equal_length_rules_prefer_longer_host_then_block():
    rules = [
        Rule(BLOCK, "org", "/ab"),
        Rule(ALLOW, "A.org", "/"),
        Rule(ALLOW, "org", "/ab"),
    ]
    assert RuleTrie(rules).longest_match("a.org", "/ab") == Rule(ALLOW, "a.org", "/")
    assert RuleTrie(rules).longest_match("b.org", "/ab") == Rule(BLOCK, "org", "/ab")


def test_rejects_malformed_rules_and_oversized_rule_sets(monkeypatch):
    with pytest.raises(ValueError, match="not a rule"):
        RuleTrie([Rule(BLOCK, "org", "es")])
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 20)
    with pytest.raises(ValueError, match="exceed"):
        RuleTrie(URL_RULES)
