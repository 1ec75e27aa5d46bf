import numpy as np
from pyspark.sql.functions import col

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.url_filter import (
    has_banned_word,
    host_reputation,
    classify_urls,
    looks_like_spam,
)
from tests.support import assert_matches_sql, to_multiset, create_df


def pages(spark, rows):
    return create_df(spark, rows, "url string, bad boolean")


def crawl(host, n_good, n_bad):
    return [(f"http://{host}/", False)] * n_good + [(f"http://{host}/", True)] * n_bad


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.ORG/es/x?q=/#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://com/de/a://b\nc", "com", "/de/a://b\nc", "com/de/", "block"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        (f"https://{'a' * 100_000}.net/", f"{'a' * 100_000}.net", "/", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    classified_df = classify_urls(
        pages(spark, [(case[0], None) for case in cases]), col("bad"), queries.URL_RULES
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(cases)


def test_host_verdicts_account_for_domain_reputation(spark, either_join):
    rows = [
        page
        for n in range(40)
        for page in crawl(f"h{n}.site{n % 10}.test", 20 - n % 3, n % 3)
    ]
    rows += [page for n in range(6) for page in crawl(f"h{n}.spam.test", n % 2, 19)]
    rows += crawl("huge.site1.test", 10, 1_000) + crawl("unlucky.site2.test", 0, 1)
    rows += [
        (f"http://{host}/", None)
        for host in ("new.spam.test", "me@h0.spam.test.:8080", "new.site1.test")
    ]
    classified_rows = classify_urls(pages(spark, rows), col("bad")).collect()
    spam_hosts = {f"h{n}.spam.test" for n in range(6)} | {
        "new.spam.test",
        "me@h0.spam.test.:8080",
    }
    assert len(classified_rows) == len(rows)
    assert {
        row.host for row in classified_rows if row.verdict == "block"
    } == spam_hosts | {"huge.site1.test"}


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    rows = []
    for domain, mean in enumerate(rng.beta(2, 3, 60)):
        for host, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 8)):
            true_rates[f"h{host}.d{domain}.test"], n_bad = rate, rng.binomial(6, rate)
            rows += crawl(f"h{host}.d{domain}.test", 6 - n_bad, n_bad)
    hosts = host_reputation(pages(spark, rows), col("bad")).collect()
    raw_mse, shrunk_mse = (
        np.array(
            [[row.bad / row.n, row.bad_rate] - true_rates[row.site] for row in hosts]
        )
        ** 2
    ).mean(axis=0)
    assert shrunk_mse < raw_mse / 2
    assert (
        0.9 < np.mean([row.bad_rate_bound <= true_rates[row.site] for row in hosts]) < 1
    )


def test_registered_domains_handle_multi_label_suffixes_and_ip_addresses(spark):
    expected = [
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("192.0.2.1", "192.0.2.1", ""),
        ("x", "x", "x"),
    ]
    pages_df = pages(spark, [(f"http://{site}", False) for site, *_ in expected])
    assert to_multiset(
        host_reputation(pages_df, col("bad")).select("site", "domain", "suffix")
    ) == to_multiset(expected)


def test_spam_detection_uses_only_visible_text(spark):
    cases = [
        ("<p>buy$$$ now&amp;&amp;</p>", True),
        ("<script>$$$ = '</p>'</script><p>plain&nbsp;words</p>", False),
        ("<style>" * 50_000, None),
        (None, None),
    ]
    html_df = create_df(spark, cases, "html string, spam boolean")
    assert to_multiset(
        html_df.select("html", looks_like_spam(col("html")))
    ) == to_multiset(cases)


def test_banned_words_block_host_only_when_frequent(spark):
    urls = [f"http://lucky.test/Online-CASINO/{n}" for n in range(40)] + [
        "http://lucky.test/about"
    ]
    urls += [f"http://news.test/{n}" for n in range(40)] + [
        "http://news.test/casino-closes"
    ]
    urls += [f"http://alphabets.test/specialist/{n}" for n in range(40)]
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in urls]), has_banned_word(col("url"))
    )
    expected = {
        ("lucky.test", "block"): 41,
        ("news.test", "allow"): 41,
        ("alphabets.test", "allow"): 40,
    }
    assert to_multiset(classified_df.select("host", "verdict")) == expected


def test_query_rule_verdicts_match_sql(spark, sample_tables):
    classified_df = queries.url_verdicts(spark, sample_tables)
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(
        rule_verdicts_df, sample_tables, queries_sql.URL_RULE_VERDICTS_SQL
    )
