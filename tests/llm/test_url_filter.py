import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import assert_equals_sql, physical_plan
from tests.support import assert_rows
from textscreen.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from textscreen.llm.url_filter import RULES_SCHEMA, VERDICTS, RuleTrie, classify_urls
from textscreen.operators.lookups import create_local_dataframe

LONG_PATH = "/es" + "/x" * 100_000
CASES = [
    (
        "https://M.Example.ORG/en/123?q#f",
        "m.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    ("http://É.com/de/a\nb#http://x.org/", "É.com", "/de/a\nb", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        f"x://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.text("/ab", max_size=4)


@given(
    st.lists(st.tuples(hosts, paths, st.sampled_from(VERDICTS)), max_size=30),
    hosts,
    paths,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        (len(rule_host), len(rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    assert RuleTrie(rules).longest_match(host, path) == max(
        matching_rules, default=None
    )


def test_block_rule_wins_ties_and_longer_allow_rule_takes_precedence():
    trie = RuleTrie(
        [("A.b", None, "block"), ("a.b", "", "allow"), ("a.b", "/ok", "allow")]
    )
    assert trie.longest_match("a.b", "").verdict == "block"
    assert trie.longest_match("x.a.b", "/okay").verdict == "allow"


@pytest.mark.parametrize(
    "rule", [(None, "/", "allow"), ("a/b", "/", "allow"), ("a", "/", None)]
)
def test_rejects_malformed_rules(rule):
    with pytest.raises(ValueError, match="A rule needs"):
        RuleTrie([rule])


@pytest.mark.parametrize("trie_bytes", [1 << 20, 100])
def test_classifies_edge_case_urls_with_single_or_multiple_tries(spark, trie_bytes):
    rows = [(url, "old", "mine", "mine") for url, *_ in CASES]
    pages = create_local_dataframe(
        spark, rows, "url string, Host string, best string, page string"
    )
    classified = classify_urls(
        pages,
        create_local_dataframe(spark, URL_RULES, RULES_SCHEMA),
        trie_bytes=trie_bytes,
    )
    assert classified.columns == [
        "url",
        "best",
        "page",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows(
        classified, [(url, "mine", "mine", *expected) for url, *expected in CASES]
    )


def test_handles_empty_rules_and_pages(spark):
    pages = create_local_dataframe(spark, [("a://b/",)], "url string")
    rules = create_local_dataframe(spark, [], RULES_SCHEMA)
    assert_rows(
        classify_urls(pages, rules, default="block"),
        [("a://b/", "b", "/", None, "block")],
    )
    assert classify_urls(pages.limit(0), rules).isEmpty()


def test_url_verdicts_match_sql_without_shuffle(spark, small_dir):
    verdicts = url_verdicts(spark, small_dir)
    assert "Exchange" not in physical_plan(verdicts) and "html" not in physical_plan(
        verdicts
    )
    assert_equals_sql(verdicts, URL_VERDICTS_SQL, small_dir, "pages")
