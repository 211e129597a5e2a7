import random
import re
from fnmatch import fnmatchcase

import pytest

from millrace.llm import url_filter
from millrace.llm.crosscheck import get_crosscheck_sql
from millrace.llm.jobs import page_url_verdicts
from millrace.llm.url_filter import apply_url_rules
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.corpus import table, with_conflicting_columns

RULE_SCHEMA = "rule string, verdict string"


def reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    matches = [(0, "allow", None)]
    for rule, verdict in rules:
        domain, slash, prefix = rule.partition("/")
        if fnmatchcase(f".{host}", f"*.{domain}") and fnmatchcase(
            path, f"{slash}{prefix}*"
        ):
            matches.append((len(rule), verdict, rule))
    _, verdict, rule = max(matches)
    return url, host, path, rule, verdict


@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_verdicts_match_brute_force_reference(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)

    def generate_address(parts):
        host = ".".join(rng.choices(parts, k=rng.randint(1, 3)))
        return "/".join([host, *rng.choices([*parts, ""], k=rng.randint(0, 2))])

    literals = ["a", "ab", "b-a", "c+(", "é"]
    rules = [
        (generate_address([*literals, "*", "a*"]), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    urls = [
        f"http://{generate_address(literals)}{rng.choice(['', '?x=/a', '#/'])}"
        for _ in range(1500)
    ]
    verdicts_df = apply_url_rules(
        table(spark, [*zip(urls)], "url string"), table(spark, rules, RULE_SCHEMA)
    )
    assert_rows(verdicts_df, [reference_verdict(url, rules) for url in urls])


def test_indexes_rules_by_rarest_complete_token(spark):
    patterns = [
        "shop.example.com/cart/it",
        "example.com/cart/",
        "*.ad*/",
        "Example.COM",
    ]
    compiled_df = url_filter._compile_rules(
        table(spark, [(pattern, "block") for pattern in patterns], RULE_SCHEMA)
    )
    tokens_df = table(
        spark, [*zip(["com"] * 5 + ["example"] * 3 + ["cart"])], "token string"
    )
    index_df = url_filter._index_by_rarest_token(compiled_df, tokens_df).select(
        "rule", "token"
    )
    assert_rows(index_df, zip(patterns, ["shop", "cart", "", "example"]))


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("net/", "block"),
        ("net/", "allow"),
        ("x.net/en/", "allow"),
        (None, "block"),
    ]
    rules = table(spark, [*rules, ("", "block"), ("org/", None)], RULE_SCHEMA)
    expected = [
        (None, "", "", None, "allow"),
        ("x.net/a", "", "", None, "allow"),
        ("http://x.net?/en/", "x.net", "", None, "allow"),
        ("http://x.org/?u=http://x.net/", "x.org", "/", None, "allow"),
        ("HTTP://É.X.NET/EN/", "É.x.net", "/EN/", "net/", "block"),
        ("http://ax.net/en/\n", "ax.net", "/en/\n", "net/", "block"),
        *[
            (
                "://x.net/en" + "/a" * 10**5,
                "x.net",
                "/en" + "/a" * 10**5,
                "x.net/en/",
                "allow",
            )
        ]
        * 2,
    ]
    urls_df = with_conflicting_columns(
        table(spark, [row[:1] for row in expected], "url string")
    )
    verdicts_df = apply_url_rules(urls_df, rules)
    assert sorted(verdicts_df.columns) == sorted(urls_df.columns)
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), expected)
    assert_rows(apply_url_rules(urls_df.limit(0), rules), [])
    default_verdicts_df = apply_url_rules(urls_df, rules.limit(0), default="block")
    assert_rows(default_verdicts_df.select("verdict").distinct(), [("block",)])


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = page_url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, get_crosscheck_sql("page_url_verdicts"), sample_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
