import random
import re

import pytest
from pyspark.sql.functions import col, concat, lit

from desklens.llm.url_filter import (
    Rule,
    drop_blocked,
    index_rules,
    judge_urls,
    create_rules_df,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    get_physical_plan,
    table,
    add_extra_columns,
)

URL_SCHEMA = "page_id long, url string"
RULES = [
    Rule("allow", "||com/"),
    Rule("block", "||example.com/en/"),
    Rule("allow", "||www.example.com/en/"),
    Rule("block", "<casino>", priority=1),
    Rule("block", "/ads/*/*.gif|"),
    Rule("block", "|track."),
    Rule("block", "anner"),
    Rule("block", "?q=(a+b)[1]$\\E|x"),
    Rule("allow", "/tie/"),
    Rule("block", "/tie/"),
    Rule("block", "/tie/"),
]
# Maps each URL to its expected highest-precedence matching pattern.
CASES = {
    "https://example.com/en/1": "||example.com/en/",
    "HTTP://Blog.EXAMPLE.com/en/#top": "||example.com/en/",
    "https://m.www.example.com/en/1": "||www.example.com/en/",
    "https://notexample.com/en/1": "||com/",
    "https://example.com/EN/": "||com/",
    "https://example.com": None,
    "https://example.com:8080/en/": None,
    "https://example.com.example.org/x.example.com/en/": None,
    "https://example.org?next=.com/": None,
    "https://www.example.com/en/casino-night": "<casino>",
    "https://occasinos.example.org/#casino": None,
    "https://example.org/ads/a/b.gif/c.gif": "/ads/*/*.gif|",
    "https://example.org/ads/a/b.gif\n": None,
    "https://example.org/ads/b.gif": None,
    "https://track.example.org/": "|track.",
    "https://on.track.example.org/": None,
    "https://example.org/topbanners": "anner",
    "https://example.org/?q=(a+b)[1]$\\E|x": "?q=(a+b)[1]$\\E|x",
    "https://example.org/tie/": "/tie/",
    "https://example.org" + "/ads/x" * 3_000: None,
    "example.com/en/": None,
    "": None,
    None: None,
}


def reference_matching_rule(url, rules):
    host, path_and_query = re.search("://([^/?#]*)([^#]*)", url).groups()

    def matches_url(pattern):
        start = (
            "^([^/?]*[.])?"
            if pattern.startswith("||")
            else "^" * pattern.startswith("|")
        )
        metachars = {"*": ".*", "<": "(?<![A-Za-z0-9])", ">": "(?![A-Za-z0-9])"}
        body = "".join(metachars.get(c, re.escape(c)) for c in pattern.strip("|"))
        return re.search(
            start + body + "$" * pattern.endswith("|"), host.lower() + path_and_query
        )

    candidates = [
        (r.priority, len(r.pattern), r.verdict, r.pattern)
        for r in rules
        if matches_url(r.pattern)
    ]
    return max(candidates)[2:] if candidates else ("allow", None)


def test_matches_each_pattern_type(spark, either_size):
    results = judge_urls(
        table(spark, enumerate(CASES), URL_SCHEMA), create_rules_df(spark, RULES)
    ).collect()
    assert {row.url: row.pattern for row in results} == CASES
    verdicts = {rule.pattern: rule.verdict for rule in RULES} | {None: "allow"}
    assert all(row.verdict == verdicts[row.pattern] for row in results)
    url_parts = {row.url: (row.host, row.path) for row in results}
    assert url_parts["HTTP://Blog.EXAMPLE.com/en/#top"] == ("blog.example.com", "/en/")
    assert url_parts["https://example.org?next=.com/"] == ("example.org", "")
    assert url_parts[None] == url_parts["example.com/en/"] == ("", "")


def test_rules_are_case_sensitive_unless_ignore_case_is_set(spark, either_size):
    rules = [
        Rule("block", "<Poker>", ignore_case=True),
        Rule("block", "<Ads>", None, None),
    ]
    pattern_by_path = {
        "POKER": "<Poker>",
        "poker": "<Poker>",
        "Ads": "<Ads>",
        "ads": None,
    }
    pattern_by_path["PO\N{KELVIN SIGN}ER"] = None
    pages_df = table(
        spark, enumerate(f"x://a.org/{path}" for path in pattern_by_path), URL_SCHEMA
    )
    results = judge_urls(pages_df, create_rules_df(spark, rules)).collect()
    assert {row.path[1:]: row.pattern for row in results} == pattern_by_path


def test_indexed_lookup_matches_brute_force_reference(spark, either_size):
    rng = random.Random(0)
    tokens = ["a", "ab", "b", "ba", "c1", "d"]

    def join_random_tokens(separators, num_tokens):
        return "".join(
            f"{rng.choice(separators)}{t}" for t in rng.choices(tokens, k=num_tokens)
        )[1:]

    urls = [
        f"http://{join_random_tokens('.', 3)}/{join_random_tokens('/-?', 3)}"
        for _ in range(400)
    ]
    prefixes = ["", "|", "||", "<", "/"]
    suffixes = ["", "|", ">", "/"]
    patterns = [
        rng.choice(prefixes) + join_random_tokens("./*-", 3) + rng.choice(suffixes)
        for _ in range(150)
    ]
    rules = [
        Rule(rng.choice(["allow", "block"]), p, rng.randint(0, 1)) for p in patterns
    ]
    urls += urls[:1] * 200
    verdicts_df = judge_urls(
        table(spark, enumerate(urls), URL_SCHEMA), create_rules_df(spark, rules)
    )
    expected = [
        (page_id, *reference_matching_rule(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert len({pattern for _, _, pattern in expected}) > 30
    assert to_multiset(
        verdicts_df.select("page_id", "verdict", "pattern")
    ) == to_multiset(expected)


def test_rules_are_indexed_by_least_frequent_complete_token(spark):
    addresses = ["example.com/en/"] * 5 + ["example.com/de/", "www.example.org/en/"]
    addresses_df = table(spark, zip(addresses), "address string")
    index = index_rules(create_rules_df(spark, RULES[:7]), addresses_df)
    assert dict(index.frame.select("pattern", "token").collect()) == {
        "||com/": "com",
        "||example.com/en/": "en",
        "||www.example.com/en/": "www",
        "<casino>": "casino",
        "/ads/*/*.gif|": "ads",
        "|track.": "track",
        "anner": "",
    }


@pytest.mark.parametrize(
    ("default", "expected"), [("allow", [1, 1, 3, None]), ("block", [1, 1])]
)
def test_blocked_rows_are_dropped(spark, default, expected):
    rows = [
        *[(1, "x://a.com/")] * 2,
        (2, "x://casino/"),
        (3, "x://a.org/"),
        (None, None),
    ]
    pages_df = add_extra_columns(
        table(spark, rows, URL_SCHEMA), "verdict", "host", "address"
    )
    allowed_rows = drop_blocked(
        pages_df, create_rules_df(spark, RULES), default=default
    ).collect()
    assert to_multiset(row[:1] for row in allowed_rows) == to_multiset(zip(expected))
    assert_extra_columns_preserved(allowed_rows)


@pytest.mark.parametrize("apply", [judge_urls, drop_blocked])
def test_large_rule_set_is_applied_without_shuffling_pages(spark, apply):
    site = concat(lit("site"), col("id").cast("string"), lit(".example.org/"))
    pattern = concat(lit("||"), site)
    fields = map(lit, Rule("block", pattern))
    rules_df = spark.range(0, 40_000, 2).select(*fields).toDF(*Rule._fields)
    result_df = apply(
        spark.range(40_000).withColumn("url", concat(lit("http://"), site)), rules_df
    )
    assert re.findall("Join|Exchange|EvalPython", get_physical_plan(result_df)) == [
        "EvalPython"
    ]
    allowed_df = (
        result_df.where("verdict = 'allow'") if apply is judge_urls else result_df
    )
    assert to_multiset(allowed_df.groupBy(col("id") % 2).count()) == to_multiset(
        [(1, 20_000)]
    )


def test_empty_tables(spark):
    assert (
        judge_urls(
            table(spark, [], URL_SCHEMA), create_rules_df(spark, RULES)
        ).collect()
        == []
    )
    verdicts_df = judge_urls(
        table(spark, [(1, "x://a.com/")], URL_SCHEMA), create_rules_df(spark, [])
    )
    assert verdicts_df.first().verdict == "allow"


@pytest.mark.parametrize(
    "rule", [Rule("deny", "x"), Rule("block", ""), Rule(None, None)]
)
def test_invalid_rules_are_rejected(spark, rule):
    with pytest.raises(ValueError):
        judge_urls(table(spark, [], URL_SCHEMA), create_rules_df(spark, [rule]))
