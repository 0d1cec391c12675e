"""Allow or block pages by URL, using explicit rules first and then templates learned from labelled pages.

Each host's paths form a tree, which is generalised top-down. Segments that look like identifiers or occur in few
pages become the wildcard ``*``. Named branches whose labels don't differ significantly from their siblings' are
merged into ``~``, so that their subtrees pool their label counts. The result is templates such as ``/~/ads/*``. A
template is blocked, including its unlabelled pages, if its smoothed share of bad pages is high.

Pages are aggregated to counts per path shape before any shuffle, so a large host is never collected in one place. A
subtree of bounded size is fully generalised within one row, at any depth. Only larger ones need a pass per fork.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from caudal.functions.values import evaluate_once
from caudal.llm.expressions import ascii_lower, null_to_empty, split_array_on_change
from caudal.operators.combine import lookup, union_by_name
from caudal.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
VARIABLE, MERGED = "*", "~"
SHAPES_PER_ROW = 8_192
CHARACTERS_PER_ROW = 2**23

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches a number, any segment with three consecutive digits, or a long hexadecimal key.
_IDENTIFIER_PATTERN = r"^\d+(\.\w+)?$|\d{3}|^[0-9a-fA-F-]{16,}$"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with ``path`` on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for learning URL templates.

    A branch keeps its name if it has at least ``min_pages`` pages and either no siblings or a share of bad pages more
    than ``min_z`` standard errors from theirs. There is no limit on path depth. Smoothing adds ``prior_labels``
    pseudo-labels at the rate of the rest of the host, and templates with a share above ``max_bad_share`` are blocked.
    """

    min_pages: int = 5
    min_z: float = 2.5
    prior_labels: float = 5.0
    max_bad_share: float = 0.6


def extract_host(url: Column | str) -> Column:
    """Return the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; empty if there is none."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if there is no host."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _split_path(path: Column | str) -> Column:
    return array_remove(split(path, "/"), "")


def _path_shape(path: Column) -> Column:
    masked = transform(
        _split_path(path),
        lambda part: when(part.rlike(_IDENTIFIER_PATTERN), VARIABLE).otherwise(part),
    )
    return array_join(masked, "/")


def _totals(df: DataFrame, by: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*by).agg(
        *[F.sum(col_name).alias(prefix + col_name) for col_name in _COUNT_COLUMNS]
    )


def _differs_from_siblings(branch: Column, parent: Column, min_z: float) -> Column:
    """Run a two-proportion z-test of a branch against its siblings; null unless both sides have labels."""
    n_branch = branch["labelled"]
    n_siblings = parent["labelled"] - branch["labelled"]
    rate_diff = try_divide(branch["bad"], n_branch) - try_divide(
        parent["bad"] - branch["bad"], n_siblings
    )
    pooled_rate = try_divide(parent["bad"], parent["labelled"])
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), n_branch) + try_divide(lit(1), n_siblings))
    )
    return F.abs(rate_diff) > min_z * sqrt(variance)


def _branch_name(
    segment: Column, branch: Column, parent: Column, config: TemplateTreeConfig
) -> Column:
    """Return a segment's name in the template, given its branch's counts and the totals over its parent's branches."""
    is_wildcard = (branch["pages"] < config.min_pages) | (segment == VARIABLE)
    keeps_name = (branch["pages"] == parent["pages"]) | _differs_from_siblings(
        branch, parent, config.min_z
    )
    return when(is_wildcard, VARIABLE).when(keeps_name, segment).otherwise(MERGED)


def _with_node_key(shapes: DataFrame) -> DataFrame:
    """Add a hash key of the host and template, so that a long template isn't copied for every segment below it."""
    return shapes.withColumn("node", unhex(sha2(concat("host", "template"), 256)))


def _compute_branch_names(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``name`` of each ``segment`` per ``level`` below a ``node``, valid down to the node's first fork."""
    level_keys = ["node", "level"]
    segments = shapes.select(
        "node", *_COUNT_COLUMNS, posexplode("rest").alias("level", "segment")
    )
    branches = _totals(segments, [*level_keys, "segment"])
    parent = struct(
        *[col(f"parent_{col_name}").alias(col_name) for col_name in _COUNT_COLUMNS]
    )
    name = _branch_name(col("segment"), struct(*_COUNT_COLUMNS), parent, config)
    return lookup(
        branches, _totals(branches, level_keys, "parent_"), level_keys
    ).select(*level_keys, "segment", name.alias("name"))


def _compute_node_prefixes(branch_names: DataFrame) -> DataFrame:
    """Return each node's ``stem``: the names before its first fork, a level whose branches get different names."""
    levels = branch_names.groupBy("node", "level").agg(
        F.min("name").alias("name"), F.max("name").alias("last")
    )
    ordered_names = sort_array(collect_list(struct("level", "name")))["name"]
    fork_level = F.min(when(col("name") != col("last"), col("level")))
    return levels.groupBy("node").agg(
        F.slice(ordered_names, 1, coalesce(fork_level, F.max("level") + 1)).alias(
            "stem"
        )
    )


def _descend(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Generalise each shape's segments up to and including the next fork, moving them from ``rest`` to ``template``."""
    branch_names = materialize(_compute_branch_names(shapes, config))
    fork_level = size("stem")
    n_remaining = size("rest")
    at_fork = lookup(
        shapes, _compute_node_prefixes(branch_names), ["node"]
    ).withColumns(
        {
            "template": concat_ws("/", "template", F.slice("stem", 1, n_remaining)),
            "level": fork_level,
            "segment": get("rest", fork_level),
            "rest": F.slice("rest", fork_level + 2, n_remaining),
        }
    )
    named = lookup(at_fork.drop("stem"), branch_names, ["node", "level", "segment"])
    return _with_node_key(
        named.withColumn("template", concat_ws("/", "template", "name"))
    ).select(shapes.columns)


def _resolve_subtree_templates(shapes: Column, config: TemplateTreeConfig) -> Column:
    """Return the index ``at`` and full ``template`` of each shape in a node's array, resolved level by level."""

    def make_entry(template: Column, index: Column, level: Column) -> Column:
        return struct(
            template.alias("template"),
            get(shapes[index]["rest"], level).alias("segment"),
            index.alias("at"),
        )

    def sum_counts(entries: Column) -> Column:
        def add_counts(acc: Column, entry: Column) -> Column:
            return struct(
                *[
                    (acc[field] + shapes[entry["at"]][field]).alias(field)
                    for field in _COUNT_COLUMNS
                ]
            )

        return aggregate(
            entries,
            struct(*[lit(0).cast("long").alias(field) for field in _COUNT_COLUMNS]),
            add_counts,
        )

    def advance_level(state: Column, level: Column) -> Column:
        def expand_branch(branch: Column, parent: Column) -> Column:
            name = evaluate_once(
                sum_counts(branch),
                lambda counts: _branch_name(
                    branch[0]["segment"], counts, parent, config
                ),
            )
            extended = concat_ws("/", branch[0]["template"], name)
            return evaluate_once(
                extended,
                lambda template: transform(
                    branch, lambda entry: make_entry(template, entry["at"], level)
                ),
            )

        def expand_node(node: Column) -> Column:
            def expand_branches(parent: Column) -> Column:
                return transform(
                    split_array_on_change(node, "segment"),
                    lambda branch: expand_branch(branch, parent),
                )

            return flatten(evaluate_once(sum_counts(node), expand_branches))

        pending = sort_array(
            F.filter(state["open"], lambda entry: entry["segment"].isNotNull())
        )
        children = evaluate_once(
            pending,
            lambda entries: flatten(
                transform(split_array_on_change(entries, "template"), expand_node)
            ),
        )
        finished = F.filter(state["open"], lambda entry: entry["segment"].isNull())
        return struct(
            children.alias("open"), concat(state["done"], finished).alias("done")
        )

    initial = transform(
        shapes, lambda shape, index: make_entry(shape["template"], index, lit(0))
    )
    levels = sequence(
        lit(1), array_max(transform(shapes, lambda shape: size(shape["rest"]))) + 1
    )
    return aggregate(
        levels,
        struct(initial.alias("open"), F.slice(initial, 1, 0).alias("done")),
        advance_level,
    )["done"]


def _settle(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Collect each node's shapes into one row and resolve their full ``template``. They must fit in a single row."""
    grouped = shapes.groupBy("node").agg(
        collect_list(struct(*shapes.drop("node").columns)).alias("shapes")
    )

    def with_template(entry: Column) -> Column:
        return col("shapes")[entry["at"]].withField("template", entry["template"])

    return grouped.select(
        inline(
            transform(_resolve_subtree_templates(col("shapes"), config), with_template)
        )
    ).drop("rest")


def _generalise_shapes(
    shape_counts: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the shapes with their full ``template``. Only large subtrees need another pass for the next fork."""
    pending = materialize(
        _with_node_key(
            shape_counts.withColumns(
                {"template": lit(""), "rest": _split_path("shape")}
            )
        )
    )
    too_large = (count("*") > SHAPES_PER_ROW) | (
        F.sum(length("shape")) > CHARACTERS_PER_ROW
    )
    finished = []
    while True:
        large_nodes = materialize(
            pending.groupBy("node")
            .agg(too_large.alias("large"))
            .filter("large")
            .select("node")
        )
        finished.append(
            materialize(
                _settle(lookup(pending, large_nodes, ["node"], "left_anti"), config)
            )
        )
        if large_nodes.isEmpty():
            return union_by_name(finished)
        shapes = materialize(
            _descend(lookup(pending, large_nodes, ["node"], "left_semi"), config)
        )
        finished.append(shapes.filter(size("rest") == 0).drop("node", "rest"))
        pending = shapes.filter(size("rest") > 0)


def learn_templates(
    pages: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return the ``template`` of every ``host`` and path ``shape``, with that template's smoothed ``bad_share``.

    ``pages`` has a ``url`` and the boolean label ``bad``, which is null for unlabelled pages.
    """
    shape_counts = pages.groupBy(
        extract_host("url").alias("host"),
        _path_shape(extract_path("url")).alias("shape"),
    ).agg(
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    shapes = _generalise_shapes(shape_counts, config)
    global_prior = shapes.agg(
        try_divide(F.sum("bad"), F.sum("labelled") + config.prior_labels)
    ).first()[0]

    def smoothed_share(bad: Column, labelled: Column, prior: Column | float) -> Column:
        return try_divide(
            bad + config.prior_labels * prior, labelled + config.prior_labels
        )

    templates = _totals(shapes, ["host", "template"])
    bad, labelled = col("bad"), col("labelled")
    host_prior = smoothed_share(
        col("host_bad") - bad, col("host_labelled") - labelled, global_prior or 0.0
    )
    shares = lookup(templates, _totals(templates, ["host"], "host_"), ["host"]).select(
        "host", "template", smoothed_share(bad, labelled, host_prior).alias("bad_share")
    )
    template = when(col("template") == "", "/").otherwise(col("template"))
    return lookup(shapes, shares, ["host", "template"]).select(
        "host", "shape", template.alias("template"), "bad_share"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict``, ``template`` and ``bad_share``.

    ``pages`` needs ``page_id``, ``url`` and the label ``bad``; other columns are ignored. The longest matching rule
    takes precedence, and block wins ties. If no rule matches, the template decides: a share equal to the threshold is
    allowed, as is every page when there are no labels. A null URL or one without ``://`` has an empty host and path.
    Rules match against the full path, whatever its length. Rows with duplicate or null ids are all counted and
    returned, and empty input gives empty output. Rules are inlined into the query plan, so they suit a short,
    hand-written list.
    """
    pages = pages.select("page_id", "url", "bad")
    host, path = col("host"), col("path")
    parsed = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    with_shape = parsed.withColumn("shape", _path_shape(path))
    scored = lookup(
        with_shape, materialize(learn_templates(pages, config)), ["host", "shape"]
    )

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_name = coalesce(
        *[when(rule.fits(host, path), rule.name) for rule in ranked_rules],
        lit(None).cast("string"),
    )
    template_verdict = when(col("bad_share") > config.max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce(
        *[when(rule.fits(host, path), rule.verdict) for rule in ranked_rules],
        template_verdict,
    )
    return scored.select(
        "page_id",
        host,
        path,
        rule_name.alias("rule"),
        verdict.alias("verdict"),
        "template",
        "bad_share",
    )
