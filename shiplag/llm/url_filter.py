"""Classify URLs using explicit rules, falling back to a learnt tree of path templates.

Each host has a tree with one level per path segment. Numbers and hexadecimal ids in a segment are
replaced by placeholders. Sibling segments that are rare, or whose bad-page rate does not differ
significantly from their parent's, merge into the wildcard ``*``; the others merge with siblings of
a similar rate. Merged branches pool their subtrees. A template's purity is its bad-page rate,
smoothed towards its parent's purity, and a URL is classified by its deepest matching template.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.llm.columns import ascii_lower, text_or_empty
from shiplag.llm.joins import null_safe_join
from shiplag.operators.frames import union_all
from shiplag.sources.storage import materialize

WILDCARD = "*"
URL_PARTS = r"://([^/?#]*)([^?#]*)"
HEX_ID = r"(?i)[0-9a-f]{8}[0-9a-f-]{8,}"
COUNTS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule matching URLs by host (or its subdomains) and path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the template trees.

    A segment stays out of the wildcard if it has at least ``min_labelled`` labelled pages and its
    bad-page rate is more than ``z_score`` standard errors from its parent's. Rates that round to
    the same multiple of ``band`` are grouped. The parent's purity is a prior with a pseudocount of
    ``smoothing``. Anything after a path's first ``depth`` segments is kept as one final segment.
    """

    min_labelled: int = 5
    z_score: float = 2.5
    band: float = 0.2
    smoothing: float = 2.0
    depth: int = 8

    def __post_init__(self) -> None:
        if min(self.smoothing, self.band, self.depth) <= 0:
            raise ValueError("smoothing, band and depth must be positive.")


def url_parts(url_col: str) -> dict[str, Column]:
    """Extract a URL's ASCII-lowercased ``host`` and its ``path``, both empty without ``://``."""
    host, path = (
        F.regexp_extract(text_or_empty(url_col), URL_PARTS, group) for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def fit_templates(
    pages: DataFrame,
    is_bad: Column,
    url_col: str = "url",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a template tree per host from all pages. ``is_bad`` is null for unlabelled pages.

    Each output row is an edge: in ``host``, the ``segment`` at ``depth`` leads from the template
    ``parent`` to ``template``, whose counts and ``purity`` the row holds. Depth 0 is the host's
    root, and ``is_rest`` marks the level holding the remainder of paths beyond the depth limit.
    """
    parts = url_parts(url_col)
    shape = _normalise_path(parts["path"], settings.depth)
    paths = (
        pages.select(
            parts["host"].alias("host"), shape.alias("shape"), is_bad.alias("is_bad")
        )
        .groupBy("host", "shape", F.lit("").alias("parent"))
        .agg(F.count("*"), F.count("is_bad"), F.count_if("is_bad"))
    )
    paths = materialize(paths.toDF("host", "shape", "parent", *COUNTS), "paths")
    prior, max_depth = paths.agg(
        F.try_divide(F.sum("bad"), F.sum("labelled")), F.max(F.size("shape"))
    ).first()

    level = _totals(paths, "host", "parent").withColumns(
        {
            "segment": F.lit(""),
            "template": F.lit(""),
            "purity": _smoothed_purity(F.lit(prior or 0.0), settings),
            "depth": F.lit(0),
        }
    )
    levels = [materialize(level, "hosts")]
    for depth in range(1, (max_depth or 0) + 1):
        paths = paths.where(F.size("shape") >= depth).withColumn(
            "segment", _segment(depth)
        )
        level = _build_tree_level(paths, levels[-1], settings).withColumn(
            "depth", F.lit(depth)
        )
        levels.append(materialize(level, "branches"))
        if depth < max_depth:
            edges = levels[-1].select("host", "parent", "segment", "template")
            joined = null_safe_join(paths, edges, ["host", "parent", "segment"])
            paths = joined.select(
                "host", "shape", F.col("template").alias("parent"), *COUNTS
            )
            paths = materialize(paths, "paths")
    return union_all(levels).withColumn("is_rest", F.col("depth") > settings.depth)


def classify_urls(
    pages: DataFrame,
    tree: DataFrame,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    max_purity: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    The longest matching rule applies, with ties going to the earlier rule. If none matches, a URL
    is blocked when its template's purity exceeds ``max_purity``. Hosts missing from the tree are
    allowed, and null or malformed URLs are treated as having an empty host.
    """
    parts = url_parts(url_col)
    rule = _match_longest_rule(rules, parts["host"], parts["path"])
    parsed = pages.withColumns(
        parts | {"rule": rule["name"], "verdict": rule["verdict"]}
    )
    max_depth, is_rest = tree.agg(F.max(F.struct("depth", "is_rest"))).first()[0] or (
        0,
        False,
    )
    shape = F.slice(_normalise_path("path", max_depth - is_rest), 1, max_depth).alias(
        "shape"
    )
    rows = parsed.drop("template", "purity").select(
        F.struct("*").alias("row"), "host", shape
    )
    matched = _match_templates(rows.select("host", "shape").distinct(), tree, max_depth)
    tree_verdict = F.when(F.col("purity") > max_purity, "block").otherwise("allow")
    scored = null_safe_join(rows, matched, ["host", "shape"]).select(
        "row.*", "template", "purity"
    )
    return scored.withColumn("verdict", F.coalesce("verdict", tree_verdict))


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    matches = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block: {rule}")
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        matches.append(
            F.when(is_match, F.struct(name.alias("name"), verdict.alias("verdict")))
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _normalise_path(path: Column | str, depth: int) -> Column:
    """Split a path into up to ``depth`` segments plus a remainder, masking numbers and hex ids."""
    masked = F.regexp_replace(F.regexp_replace(path, HEX_ID, "{id}"), "[0-9]+", "{n}")
    return F.array_remove(F.split(F.btrim(masked, F.lit("/")), "/+", depth + 1), "")


def _segment(depth: int) -> Column:
    return F.get("shape", depth - 1)


def _totals(df: DataFrame, *keys: str, also: Sequence[Column] = ()) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNTS), *also)


def _smoothed_purity(prior: Column, settings: TreeSettings) -> Column:
    return (F.col("bad") + settings.smoothing * prior) / (
        F.col("labelled") + settings.smoothing
    )


def _build_tree_level(
    paths: DataFrame, prev_level: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Build one tree level, mapping each segment under each parent to its merged template."""
    parents = prev_level.select(
        "host",
        F.col("template").alias("parent"),
        F.struct(*COUNTS, "purity").alias("above"),
    )
    segments = _totals(paths, "host", "parent", "segment")
    segments = null_safe_join(segments, parents.distinct(), ["host", "parent"])

    labelled = F.col("labelled")
    rate = F.try_divide("bad", "labelled")
    expected = F.try_divide("above.bad", "above.labelled")
    # Apply the finite population correction, as the segment's pages are a subset of its parent's.
    variance = (
        expected
        * (1 - expected)
        * (1 - F.try_divide(labelled, F.col("above.labelled")))
    )
    significant = (rate - expected) ** 2 * labelled > settings.z_score**2 * variance
    band = F.when(
        significant & (labelled >= settings.min_labelled), F.round(rate / settings.band)
    )
    segments = segments.withColumn("band", band.cast("int"))

    num_others = F.count("*") - 1
    name = (
        F.when(F.col("band").isNull(), WILDCARD)
        .when(
            (num_others == 0) & ~F.min("segment").rlike(r"(^|/)[*(]"), F.min("segment")
        )
        .otherwise(F.format_string("(%s and %d more)", F.min("segment"), num_others))
    )
    template = F.concat("parent", F.lit("/"), name).alias("template")
    keys = ("host", "parent", "band")
    merged = _totals(segments, *keys, also=[template, F.max("above").alias("above")])
    # Exclude the branch's own pages from the prior to avoid counting them again at every level.
    parent_weight = F.col("above.labelled") + settings.smoothing
    prior = (F.col("above.purity") * parent_weight - F.col("bad")) / (
        parent_weight - labelled
    )
    merged = merged.withColumn("purity", _smoothed_purity(prior, settings))
    return null_safe_join(segments.select(*keys, "segment"), merged, keys).drop(
        "band", "above"
    )


def _match_templates(shapes: DataFrame, tree: DataFrame, max_depth: int) -> DataFrame:
    """Find the deepest template for each host and shape. Unseen segments match the wildcard."""
    node = F.struct("template", "purity")
    roots = tree.where(F.col("depth") == 0).select("host", node.alias("node"))
    shapes = null_safe_join(shapes, roots, ["host"], "left")
    for depth in range(1, max_depth + 1):
        level = tree.where(F.col("depth") == depth)
        is_wildcard = F.col("template").endswith(f"/{WILDCARD}")
        exact = level.where(~is_wildcard).select(
            "host", "parent", "segment", node.alias("named")
        )
        wildcards = (
            level.where(is_wildcard)
            .select("host", "parent", node.alias("any"))
            .distinct()
        )
        shapes = shapes.withColumns(
            {"parent": F.col("node.template"), "segment": _segment(depth)}
        )
        shapes = null_safe_join(shapes, exact, ["host", "parent", "segment"], "left")
        shapes = null_safe_join(shapes, wildcards, ["host", "parent"], "left")
        child = F.when(F.col("segment").isNotNull(), F.coalesce("named", "any"))
        shapes = shapes.select("host", "shape", F.coalesce(child, "node").alias("node"))
    return shapes.select("host", "shape", "node.*")
