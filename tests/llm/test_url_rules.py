import random
from collections import Counter
from importlib.resources import files

import duckdb

from foliomart.llm.queries import url_verdicts
from foliomart.llm.url_rules import apply_url_rules
from foliomart.operators.rows import create_literal_df


def count_url_verdicts(spark, urls, rules):
    pages = create_literal_df(spark, urls, "page_id long, url string").selectExpr(
        "*", "1 key", "2 host"
    )
    rules = create_literal_df(spark, rules, "host string, path string, verdict string")
    return Counter(map(tuple, apply_url_rules(pages, rules).collect()))


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        sql = files("foliomart.llm").joinpath("sql/url_verdicts.sql").read_text()
        assert (
            sorted(url_verdicts(spark, sample_dir).collect())
            == connection.sql(sql).fetchall()
        )


def test_nested_rules_match_brute_force_across_ranges(spark):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randrange(1, 5)))
        return host or "a", "/" + "".join(rng.choices("x/Y", k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(2000)] + [
        ("ab.a", "/xY")
    ] * 1000
    expected = Counter()
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = (
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        )
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected[page_id, host, path, rule, verdict] += 1
    urls = [
        (page_id, f"https://{host}{path}?q=/x#y")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert count_url_verdicts(spark, urls, rules) == expected


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("NET", None, "block"), (None, "/", "block"), ("x.net", "", None)]
    long_path = "/" + "p" * 100_000
    urls = [
        (None, None),
        (None, "x.net/"),
        (2, "a://É.X.Net?u=b://c/"),
        (3, f"a://xnet{long_path}"),
    ]
    assert count_url_verdicts(spark, urls, rules) == {
        (None, "", "", None, "allow"): 2,
        (2, "É.x.net", "", "net", "block"): 1,
        (3, "xnet", long_path, None, "allow"): 1,
    }
    assert count_url_verdicts(spark, [], rules) == {}
    assert count_url_verdicts(spark, [(1, "a://net/")], []) == {
        (1, "net", "/", None, "allow"): 1
    }
