"""Tests for URL rules and host reputation. All hosts and pages are fictional."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from subtide.llm.queries import URL_RULES, read, url_verdicts
from subtide.llm.url_reputation import host_reputation, evaluate_urls, looks_bad
from subtide.operators.joins import salted_join
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    apply_column_function,
    rows_of,
    settings,
)


def make_pages(spark, urls, ids=None):
    ids = pa.array(range(len(urls)) if ids is None else ids, pa.int64())
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.table({"page_id": ids, "url": pa.array(urls, pa.string())})
        )
    )


def outcomes(spark, host_counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of labelled pages from each host's (bad, total) page counts."""
    rows = [
        {"url": f"https://{host}/{page}", "is_bad": page < n_bad}
        for host, (n_bad, n_total) in host_counts.items()
        for page in range(n_total)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"url": pa.string(), "is_bad": pa.bool_()})
        )
    )


def make_domain_fixture() -> dict[str, tuple[int, int]]:
    """Return (bad, total) page counts per host for 20 good and 3 bad domains, plus three special-case hosts.

    Apart from the special cases, hosts in the same domain have similar bad-page rates.
    """
    good_hosts = {
        f"h{host}.good{domain}.test": (host % 2, 20)
        for domain in range(20)
        for host in range(4)
    }
    bad_hosts = {
        f"h{host}.bad{domain}.test": (20 - host % 2, 20)
        for domain in range(3)
        for host in range(4)
    }
    return {
        **good_hosts,
        **bad_hosts,
        "unlucky.good0.test": (1, 1),
        "lone.test": (1, 1),
        "proven.test": (30, 30),
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x" * 200_000
    cases = {
        "http://example.com/de/1": ("example.com", "/de/1", "com/", "allow"),
        "http://A.Example.COM/en/É?x=/y#z": (
            "a.example.com",
            "/en/É",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.net/fr/a\nb#/es/": (
            "example.net",
            "/fr/a\nb",
            "net/fr/",
            "block",
        ),
        "http://example.net/es": ("example.net", "/es", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "a?b://É.test/c://example.com/": ("É.test", "/c://example.com/", None, "allow"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    ids = [None, *range(1, len(cases))]
    verdicts = evaluate_urls(
        make_pages(spark, [*cases] * 2, ids * 2), outcomes(spark, {}), URL_RULES
    )
    expected = [(page_id, *result) for page_id, result in zip(ids, cases.values())] * 2
    assert_same_rows(
        rows_of(verdicts, "page_id", "host", "path", "rule", "verdict"), expected
    )


def test_verdicts_use_host_and_domain_reputation(spark, monkeypatch):
    cases = {
        "http://h1.bad0.test/": "block",
        "http://user@H1.bad0.test.:8080/": "block",
        "http://unseen.bad1.test/": "block",
        "http://proven.test/": "block",
        "http://h1.good0.test/": "allow",
        "http://unlucky.good0.test/": "allow",
        "http://lone.test/": "allow",
        "http://unseen.example/": "allow",
    }
    monkeypatch.setitem(salted_join.__kwdefaults__, "rows_per_salt", 3)
    monkeypatch.setitem(salted_join.__kwdefaults__, "max_broadcast_rows", 0)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        verdicts = evaluate_urls(
            make_pages(spark, [*cases] * 5), outcomes(spark, make_domain_fixture())
        )
        assert sorted(rows_of(verdicts, "page_id", "verdict")) == list(
            enumerate([*cases.values()] * 5)
        )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, true_rates = random.Random(0), {}
    for domain in range(60):
        domain_rate = rng.betavariate(1.5, 3)
        for host in range(8):
            true_rates[f"h{host}.d{domain}.test"] = rng.betavariate(
                20 * domain_rate, 20 * (1 - domain_rate)
            )
    host_counts = {
        host: (sum(rng.random() < rate for _ in range(6)), 6)
        for host, rate in true_rates.items()
    }
    rows = host_reputation(outcomes(spark, host_counts)).collect()
    squared_error = sum((row.bad_share - true_rates[row.site]) ** 2 for row in rows)
    assert squared_error < 0.5 * sum(
        (row.n_bad / row.n_labelled - true_rates[row.site]) ** 2 for row in rows
    )
    assert (
        0.88
        < sum(row.bad_share_floor < true_rates[row.site] for row in rows)
        / len(true_rates)
        < 0.99
    )


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("www.example.org", "example.org", "org"),
        ("192.0.2.7", "192.0.2.7", ""),
        ("localhost", "localhost", "localhost"),
    ]
    reputation = host_reputation(
        outcomes(spark, {site: (0, 1) for site, _, _ in expected})
    )
    assert_same_rows(rows_of(reputation, "site", "domain", "suffix"), expected)


def test_looks_bad_checks_only_visible_text(spark):
    cases = {
        "<p>Plain words about alphabets and caterpillars, at some length&#33;</p>": False,
        "<script>if (!a || !b) $('#casino')</script><a href='/pills'>Nothing odd here</a>": False,
        "<p>BUY!! NOW!! ### $$$</p>": True,
        "<p>Visit our Casino today": True,
        "<p> </p>": None,
        None: None,
    }
    assert apply_column_function(spark, looks_bad, list(cases)) == list(cases.values())


def test_evaluates_all_sample_pages_without_python_udfs(spark, sample_dir):
    df_class, plans = type(spark.range(0)), []
    with pytest.MonkeyPatch.context() as patch:
        checkpoint = df_class.checkpoint
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: plans.append(df._jdf.queryExecution()) or checkpoint(df),
        )
        verdicts = url_verdicts(spark, sample_dir).checkpoint()
    assert not any("Python" in plan.executedPlan().toString() for plan in plans)
    assert (
        verdicts.filter(col("verdict").isin("allow", "block")).count()
        == read(spark, sample_dir, "pages").count()
    )


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_urls(make_pages(spark, []), outcomes(spark, {})).collect() == []
