"""Tests for URL filter rules and the template tree. All URLs are synthetic."""

from uuid import UUID

from pyspark.sql import functions as F

from sessionworth.llm.plans import URL_RULES
from sessionworth.llm.url_filter import TreeSettings, filter_urls
from sessionworth.operators.small import create_small_dataframe
from tests.llm.samples import with_conflicting_columns

# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (
        "http://A.Example.COM/en/X?q=/y#z",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://b.com?to=http://c.net/fr/", "b.com", "", None, "allow"),
    ("://net/fr/\n" + "/x" * 5_000, "net", "/fr/\n" + "/x" * 5_000, "net/fr/", "block"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
    ("http://d.net/es", "d.net", "/es", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id or None, case[0]) for page_id, case in enumerate(CASES)] * 2
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )
    result_df = filter_urls(
        pages_df, URL_RULES, settings=TreeSettings(levels=2)
    ).orderBy("page_id")
    assert [row[1:5] for row in result_df.collect()] == [
        case[1:] for case in CASES for _ in range(2)
    ]


def test_unlabelled_pages_inherit_verdict_from_merged_template(crowded):
    def make_pages(
        pattern: str, num_spam: int, num_non_spam: int, verdict: str
    ) -> list[tuple]:
        labels = [True] * num_spam + [False] * num_non_spam + [None] * 5
        return [
            (
                pattern.format(n=n, id=UUID(int=n << 100), slug="z" * (n + 1)),
                label,
                verdict,
            )
            for n, label in enumerate(labels)
        ]

    # Five labels are too few to block one section's template, but three merged sections suffice.
    rows = [
        *make_pages("http://a.org/bets/{n}.html", 5, 0, "block"),
        *make_pages("http://a.org/pills/{n}.html", 5, 0, "block"),
        *make_pages("http://a.org/loans/{n}.html", 5, 0, "block"),
        *make_pages("http://a.org/news/{n}.html", 1, 40, "allow"),
        *make_pages("http://a.org/blog/{n}.html", 0, 30, "allow"),
        *make_pages("http://a.org/unseen/{n}.html", 0, 0, "allow"),
        *make_pages("http://b.org/bets/{n}.html", 5, 0, "allow"),
        *make_pages("http://c.org/{slug}/buy", 25, 0, "block"),
        *make_pages("http://c.org/{slug}/about", 0, 25, "allow"),
        *make_pages("http://d.org/track/{id}", 30, 1, "block"),
    ]
    schema = "page_id long, url string, spam boolean"
    pages_df = create_small_dataframe(
        crowded, [(i, *row[:2]) for i, row in enumerate(rows)], schema
    )
    result = filter_urls(pages_df, [], F.col("spam")).orderBy("page_id").collect()
    assert [row.verdict for row in result] == [verdict for _, _, verdict in rows]
    blocked = {
        (row.template, round(row.purity, 3)) for row in result if row.verdict == "block"
    }
    assert blocked == {
        ("/{100% bad}/{n}.html", round(15.2 / 17, 3)),
        ("/*/{100% bad}", round(25.2 / 27, 3)),
        ("/track/{id}", round(30.2 / 33, 3)),
    }
