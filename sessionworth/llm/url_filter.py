"""Classify URLs with rules and a learned tree of path templates, using only built-in functions.

Each host has a tree with one level per path segment, built top-down:

* Identifiers and numbers become ``{id}`` and ``{n}``, and rare segments become ``*``.
* Labelled branches that do not differ significantly from their parent also merge into ``*``. Those
  that do differ merge with siblings that have a similar bad-page rate, as in ``{80% bad}``.
* Frequent branches with too few labels for a significance test keep their names.

Merged branches pool their labels at all lower levels. Each leaf is a template, which is blocked
when its smoothed bad-page rate is high.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.llm.columns import ascii_lower
from sessionworth.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


class TreeSettings(NamedTuple):
    """Hyperparameters for learning path templates.

    ``levels`` is the maximum depth; the last level holds the remainder of the path. A segment with
    fewer than ``min_pages`` pages is rare. It needs ``min_labels`` labels to be tested against its
    parent, with ``min_z`` as the z-score threshold. Each template gets a pseudo-count of
    ``smoothing`` pages with a bad-page rate of ``prior``, and is blocked when its smoothed rate is
    at least ``min_purity``.
    """

    levels: int = 6
    min_pages: int = 5
    min_labels: int = 5
    min_z: float = 2.0
    smoothing: float = 2.0
    prior: float = 0.1
    min_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``(page_id, url)`` by its longest matching rule, falling back to its template.

    Templates are trained on pages that match a rule and on ``is_bad``, a condition on ``pages``
    that is null where unknown. As a training label, ``is_bad`` takes precedence over a rule.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for
    every row, including duplicates and null ids; other columns are ignored. A null URL, or one
    without ``://``, has an empty host and path. Ties in rule length go to the first rule. The
    purity of a template with no labels is the prior.
    """
    rule = _match_longest_rule(rules)
    urls = pages.select(
        "page_id",
        ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        (F.lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad"),
    ).withColumns(
        {
            "rule": rule.text,
            "ruling": rule.verdict,
            "is_bad": F.coalesce("is_bad", rule.verdict == BLOCK),
            "shape": normalize_path(F.col("path")),
        }
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("ruling", template_verdict).alias("verdict")
    return urls.join(learn_templates(urls, settings), ["host", "shape"]).select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def normalize_path(path: Column) -> Column:
    """Replace identifiers and numbers in the path with placeholders."""
    return F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a ``template`` and ``purity`` per ``(host, shape)`` from the nullable ``is_bad`` label.

    Aggregates are materialized before they are joined back, so the planner knows whether they can
    be broadcast. If they cannot, adaptive query execution splits the partitions of skewed hosts.
    """
    shapes = materialize(
        urls.groupBy("host", "shape")
        .agg(F.count("*"), F.count("is_bad"), F.count_if("is_bad"))
        .toDF("host", "shape", *_COUNT_COLUMNS)
        .withColumn("template", F.lit(""))
    )
    segments = F.split("shape", "/", settings.levels + 1)
    for level in range(1, shapes.agg(F.max(F.size(segments))).first()[0] or 0):
        segments_df = shapes.withColumn(
            "segment", F.coalesce(F.get(segments, level), F.lit("/"))
        )
        node_keys = ["host", "template", "segment"]
        branch_counts = materialize(
            _aggregate_counts(segments_df.filter("segment <> '/'"), node_keys, "branch")
        )
        parent_counts = materialize(
            _aggregate_counts(
                branch_counts.select(*node_keys, "branch.*"), node_keys[:2], "parent"
            )
        )
        joined_df = segments_df.join(
            branch_counts.join(parent_counts, node_keys[:2]), node_keys, "left"
        )
        template = F.concat_ws(
            "/", "template", F.when(F.isnotnull("branch"), _template_segment(settings))
        )
        shapes = materialize(
            joined_df.withColumn("template", template).select(*shapes.columns)
        )

    leaf_counts = materialize(_aggregate_counts(shapes, ["host", "template"], "leaf"))
    bad_pseudo_count = settings.smoothing * settings.prior
    purity = F.try_divide(
        F.col("leaf.bad") + bad_pseudo_count,
        F.col("leaf.labelled") + settings.smoothing,
    )
    templates_df = shapes.join(leaf_counts, ["host", "template"])
    return materialize(
        templates_df.select("host", "shape", "template", purity.alias("purity"))
    )


def _aggregate_counts(
    df: DataFrame, group_keys: list[str], output_column: str
) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    return df.groupBy(*group_keys).agg(F.struct(*sums).alias(output_column))


def _template_segment(settings: TreeSettings) -> Column:
    """Return the template segment for a branch. Siblings with the same segment are merged."""
    branch, parent = F.col("branch"), F.col("parent")
    branch_rate = branch.bad / branch.labelled
    parent_rate = parent.bad / parent.labelled
    # Variance of a proportion when sampling from the parent's pages without replacement.
    variance = (
        parent_rate * (1 - parent_rate) * (1 / branch.labelled - 1 / parent.labelled)
    )
    rate_bucket = F.format_string(
        "{%d%% bad}", (20 * F.round(5 * branch_rate)).cast("int")
    )
    return (
        F.when(branch.pages < settings.min_pages, "*")
        .when(branch.labelled < max(1, settings.min_labels), F.col("segment"))
        .when(branch.pages == parent.pages, F.col("segment"))
        .when((branch_rate - parent_rate) ** 2 <= settings.min_z**2 * variance, "*")
        .otherwise(rate_bucket)
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``text`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<text: string, verdict: string>"
    )
