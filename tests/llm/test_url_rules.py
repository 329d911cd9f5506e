"""Test sweep-based URL rule matching against brute force. Hosts and rules are synthetic."""

import random
import re

import pytest

from tests.llm.support import (
    with_conflicting_columns,
    create_table_df,
    sort_rows,
    sample_table,
)
from tests.support import data_folder, rows_of
from tidebook.guards import InputError
from tidebook.llm import queries
from tidebook.llm.url_rules import apply_url_rules


def test_nested_rules_propagate_across_range_partitions(spark, as_if_large):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/\U0010ffff", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(1_500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "allow", None))[2:])
        )

    urls = [
        (page_id, f"http://{host}{path}?q")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    result_df = apply_url_rules(
        create_table_df(spark, "pages", urls), create_table_df(spark, "rules", rules)
    )
    assert rows_of(result_df, "page_id", "verdict", "rule") == expected


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("NET", "/", "allow"),
        ("net", "/", "block"),
        ("a.net", None, "allow"),
        ("net", "/x", "block"),
        (None, "/", "allow"),
        ("org", "/", None),
    ]
    long_path = "/" + "y" * 200_000
    expected = {
        "HTTP://WWW.A.Net/x?to=http://b.org/": ("www.a.net", "/x", "a.net", "allow"),
        "http://ba.net/X#/": ("ba.net", "/X", "net/", "block"),
        f"http://b.net{long_path}": ("b.net", long_path, "net/", "block"),
        "http://a.net?/": ("a.net", "", "a.net", "allow"),
        "http://b.net": ("b.net", "", None, "block"),
        "http://a.net:80/": ("a.net:80", "/", None, "block"),
        "http://b.org/\n": ("b.org", "/\n", None, "block"),
        "a.net/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = with_conflicting_columns(
        create_table_df(spark, "pages", [(None, url) for url in expected] * 2)
    )
    result_df = apply_url_rules(
        pages,
        with_conflicting_columns(create_table_df(spark, "rules", rules)),
        default="block",
    )
    rows = rows_of(result_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(rows) == 2 * len(expected) and {row[0]: row[1:] for row in rows} == expected
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    result_df = apply_url_rules(
        create_table_df(spark, "pages", [(1, "http://a.net/")]),
        create_table_df(spark, "rules", []),
    )
    assert rows_of(result_df, "rule", "verdict") == [(None, "allow")]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(InputError, match="verdict"):
        apply_url_rules(
            create_table_df(spark, "pages", []),
            create_table_df(spark, "rules", [("net", "/", "deny")]),
        )


def test_url_verdicts_match_brute_force_on_sample_data(spark):
    expected = []
    for page_id, url in sample_table("pages", "page_id", "url", size="sf0.01"):
        url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (url_match[1].encode().lower().decode(), url_match[2])
            if url_match
            else ("", "")
        )
        matching_rules = [
            (len(name := rule["host"] + rule["path"]), name, rule["verdict"])
            for rule in queries.URL_RULES
            if f".{host}".endswith("." + rule["host"]) and path.startswith(rule["path"])
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:])
        )
    assert len({row[3] for row in expected}) > 2
    assert rows_of(queries.url_verdicts(spark, data_folder("sf0.01"))) == sort_rows(
        expected
    )
