from itertools import product

import pytest
from pyspark.sql.functions import col, count_if, lit, xxhash64

from quipuline.llm import queries
from quipuline.llm.bloom import BlockedBloomFilter
from quipuline.llm.tables import SCHEMAS
from quipuline.llm.url_filter import canonicalize_url, classify_urls
from quipuline.sources.tables import create_literal_table
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, uses_python_udf
from tests.support import to_multiset

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("a.example.org", "/es/ok", "allow"),
    ("com", "/de/", "allow"),
    ("com", "/de/", "block"),
    ("ads.example.net", "", "block"),
]
INVALID_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("net", "/", None),
    ("net", "/", "maybe"),
]


def run_url_filter(spark, pages, blocked_urls=(), rules=(), **options):
    pages = create_literal_table(
        spark, pages, "page_id bigint, url string"
    ).withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    lookup_dfs = create_literal_table(
        spark, zip(blocked_urls), "url string"
    ), create_literal_table(spark, rules, SCHEMAS["url_rules"])
    return classify_urls(pages, *lookup_dfs, **options)


@pytest.mark.parametrize("bits_per_entry", [24, 0.01])
def test_classification_matches_brute_force_despite_bloom_false_positives(
    spark, bits_per_entry
):
    hosts = "org example.org a.example.org badexample.org example.org.example.net example.com x.ads.example.net".split()
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/es/okay",
        "/en/1",
        "/en/12",
        "/en/2",
        "/de/x",
        "/é",
    ]
    url_parts = list(product(hosts, paths))
    blocklist = {(host, path.rstrip("/")) for host, path in url_parts[::5]}
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        host_rules = (rule for rule in RULES if f".{host}".endswith(f".{rule[0]}"))
        matching_rules = [
            (len(domain + prefix), action, domain + prefix)
            for domain, prefix, action in host_rules
            if path.startswith(prefix)
        ]
        is_blocklisted = (host, path.rstrip("/")) in blocklist
        _, verdict, rule = max(
            matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
        )
        expected.append((page_id, host, path, rule, verdict, is_blocklisted))

    pages = [
        (page_id, f"HTTPS://{host.upper()}{path}#/es/")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    blocked_urls = [f"http://www.{host}{path}/" for host, path in blocklist] + [
        f"http://example.test/{n}" for n in range(2000)
    ]
    result_df = run_url_filter(
        spark,
        pages,
        blocked_urls,
        RULES * 2 + INVALID_RULES,
        bits_per_entry=bits_per_entry,
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert not uses_python_udf(result_df)


def test_handles_edge_case_urls(spark):
    long_path = "/es/" + "x" * 100_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "example.org/es/", "", "", None, "allow"),
        (3, "://", "", "", None, "allow"),
        (4, "http://example.org:8080/es/", "example.org:8080", "/es/", None, "allow"),
        (5, "http://ÉX.org?next=http://example.org/es/", "Éx.org", "", None, "allow"),
        (5, "http://x.org/\n", "x.org", "/\n", "org/", "allow"),
        *[
            (
                None,
                f"x://example.org{long_path}",
                "example.org",
                long_path,
                "example.org/es/",
                "block",
            )
        ]
        * 2,
    ]
    result_df = run_url_filter(
        spark, [case[:2] for case in cases], [None, "", "://"], RULES
    ).drop("listed")
    assert to_multiset(result_df) == to_multiset(
        (page_id, *expected) for page_id, _, *expected in cases
    )


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, [], ["http://example.org"], RULES).collect() == []
    assert run_url_filter(spark, [(1, "http://example.org")]).collect() == [
        (1, "example.org", "", None, "allow", False)
    ]


def test_job_reads_lookup_tables_and_rules_override_blocklist(spark, tmp_path):
    urls = ["http://a.example.net/", "http://b.example.org/", "http://c.example.net/"]
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)]
    for table, rows in {
        "pages": pages,
        "blocked_urls": zip(urls[:2]),
        "url_rules": RULES,
    }.items():
        create_literal_table(spark, rows, SCHEMAS[table]).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result_df = queries.url_verdicts(spark, str(tmp_path)).select("page_id", "verdict")
    assert dict(result_df.collect()) == {0: "block", 1: "allow", 2: "allow"}


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.org.:443/A/?utm_source=x&b=2&a=1&ref=y#top": "example.org/A?a=1&b=2",
        "http://m.example.org/?utm_medium=feed": "example.org",
        "http://example.org:8080/a?referee=1": "example.org:8080/a?referee=1",
        None: "",
    }
    urls_df = create_literal_table(spark, zip(cases), "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).withColumn("digest", xxhash64("id"))
    hits_df = BlockedBloomFilter.of(
        keys_df.filter("id < 20000"), "digest"
    ).possible_hits(keys_df, "digest")
    true_positives, false_positives = hits_df.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000 and false_positives < 60
