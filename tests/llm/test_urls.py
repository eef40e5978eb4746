from pyspark.sql import functions as F

from ledgerloom.llm import queries, queries_sql
from ledgerloom.llm.urls import index_rules, apply_url_rules, build_rule_table
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    run_sql,
    with_clashing_columns,
)
from tests.support import rows_of

# Synthetic rules and URLs.
RULES = [
    ("site", "org/", "allow"),
    ("site", "Example.org/en/1", "block"),
    ("site", "bare.test", "block"),
    ("site", "tie.test/", "allow"),
    ("site", "tie.test/", "block"),
    ("pattern", "||ads.", "block"),
    ("pattern", "||ads.", "block"),
    ("pattern", "||ads.kind.test^", "allow"),
    ("pattern", "/img/*.gif|", "block"),
    ("pattern", "|ftp:", "block"),
    ("pattern", "otter", "block"),
    ("pattern", "a+(b", "block"),
    ("pattern", "", "block"),
    ("pattern", None, "block"),
    ("pattern", "test", "maybe"),
    (None, "test", "block"),
]
LONG_PATH = "/a" * 200_000
CASES = [
    (
        "https://WWW.Example.ORG/en/12?q#f",
        "www.example.org",
        "/en/12",
        "Example.org/en/1",
        "block",
    ),
    ("https://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("https://myexample.org/en/1", "myexample.org", "/en/1", "org/", "allow"),
    ("https://ads.example.org/", "ads.example.org", "/", "org/", "allow"),
    ("https://example.org?/en/1", "example.org", "", None, "allow"),
    ("https://a.test/x.org/?u=http://b.org/", "a.test", "/x.org/", None, "allow"),
    ("http://bare.test", "bare.test", "", "bare.test", "block"),
    ("http://bare.test.net/", "bare.test.net", "/", None, "allow"),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("http://x.ADS.test/", "x.ads.test", "/", "||ads.", "block"),
    ("http://roads.test/ads.", "roads.test", "/ads.", None, "allow"),
    ("http://ads.kind.test:80", "ads.kind.test:80", "", "||ads.kind.test^", "allow"),
    ("http://a.test/img/x/y.GIF", "a.test", "/img/x/y.GIF", "/img/*.gif|", "block"),
    ("http://a.test/img/y.gif?1", "a.test", "/img/y.gif", None, "allow"),
    ("ftp://Ä.test/\n", "Ä.test", "/\n", "|ftp:", "block"),
    ("http://lottery.test", "lottery.test", "", "otter", "block"),
    ("a+(b", "", "", "a+(b", "block"),
    (f"http://a.org{LONG_PATH}", "a.org", LONG_PATH, "org/", "allow"),
    ("example.org/en/1", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_rules_to_edge_case_urls(spark):
    pages_df = spark.createDataFrame([case[:1] for case in CASES], "url string")
    pages_df = with_clashing_columns(pages_df).withColumn("verdict", F.lit(7))
    rows = apply_url_rules(pages_df, build_rule_table(spark, RULES)).collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert sorted(actual, key=str) == sorted(CASES, key=str)
    assert_clashing_columns_unchanged(rows)


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("org",)] * 3 + [("en",)] * 2 + [("shop",)], "token string"
    )
    rules = [("site", "shop.org/en/1", "block"), ("pattern", "rare.org/en/*x", "block")]
    index_df = index_rules(
        build_rule_table(spark, [*rules, ("pattern", "shop", "block")]), tokens_df
    )
    expected = [("rare.org/en/*x", "en"), ("shop", ""), ("shop.org/en/1", "shop")]
    assert rows_of(index_df, "rule", "token") == expected


def test_handles_empty_inputs(spark):
    pages_df = spark.createDataFrame([("http://a.test/",)], "url string")
    assert rows_of(
        apply_url_rules(pages_df, build_rule_table(spark, []), "block"), "verdict"
    ) == [("block",)]
    assert (
        apply_url_rules(pages_df.limit(0), build_rule_table(spark, RULES)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_root):
    result = (
        queries.url_verdicts(spark, str(data_root / "sf0.1"))
        .toArrow()
        .sort_by("page_id")
    )
    expected = run_sql(
        data_root / "sf0.1", f"{queries_sql.URL_VERDICTS} order by page_id"
    )
    assert result.to_pylist() == expected
