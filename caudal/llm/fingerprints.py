"""Merkle trees over the paragraphs and sections of a text.

Equal root hashes imply equal texts. When roots differ, only sections with differing hashes need to be inspected to
find the edited paragraphs. Each line is a paragraph. Sections use content-defined chunking: a section ends at an empty
line or at a paragraph whose hash is below a threshold (about one in four). Since boundaries depend on content rather
than position, inserting a paragraph changes its own section and leaves all later ones unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    array_union,
    bool_and,
    bool_or,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from caudal.functions.values import evaluate_once
from caudal.llm.corpus import unique_column_name
from caudal.llm.expressions import split_lines, split_array, split_array_on_change
from caudal.operators.combine import lookup, union_by_name
from caudal.sources.storage import materialize

_HASH_DIGITS = 64
_SECTION_BOUNDARY_THRESHOLD = "4"


def _node_hash(node_type: str, content: Column) -> Column:
    """Hash the content prefixed with its node type, so that a paragraph cannot collide with a section or document."""
    return sha2(concat_ws(":", lit(node_type), content), 256)


def _build_leaf(paragraph: Column) -> Column:
    return struct(
        _node_hash("paragraph", paragraph).alias("hash"),
        length(paragraph).alias("chars"),
    )


def _build_section(leaves: Column) -> Column:
    return struct(
        _node_hash("section", leaves["hash"]).alias("hash"), leaves.alias("paragraphs")
    )


def _build_sections(leaves: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = leaves[position - 1]
        return (
            (position == size(leaves))
            | (leaf["chars"] == 0)
            | (leaf["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    return transform(split_array(leaves, is_section_end), _build_section)


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text as a struct of ``root`` and ``sections``.

    Each section has a ``hash`` and ``paragraphs``, and each paragraph has a ``hash`` and ``chars``. Null text is
    treated as empty. Runs in time linear in the text length.
    """

    def build_root(sections: Column) -> Column:
        return struct(
            _node_hash("document", sections["hash"]).alias("root"),
            sections.alias("sections"),
        )

    return evaluate_once(
        evaluate_once(transform(split_lines(text), _build_leaf), _build_sections),
        build_root,
    )


def _get_leaves(tree: Column) -> Column:
    return flatten(tree["sections"]["paragraphs"])


def paragraph_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two texts' distinct paragraphs; 1 for equal texts."""

    def leaf_keys(merkle_tree: Column) -> Column:
        return transform(
            _get_leaves(merkle_tree),
            lambda leaf: concat(leaf["hash"], (leaf["chars"] + 1).cast("string")),
        )

    def sum_lengths(keys: Column) -> Column:
        def add_length(acc: Column, key: Column) -> Column:
            return acc + substr(key, lit(_HASH_DIGITS + 1)).cast("long")

        return aggregate(keys, lit(0).cast("long"), add_length)

    jaccard = sum_lengths(
        array_intersect(leaf_keys(tree), leaf_keys(other))
    ) / sum_lengths(array_union(leaf_keys(tree), leaf_keys(other)))
    return when(tree["root"] == other["root"], 1.0).otherwise(jaccard)


def first_diff_index(tree: Column, other: Column) -> Column:
    """Return the 0-based index of the first paragraph at which two texts differ, or null if they are equal."""
    matches = zip_with(
        _get_leaves(tree)["hash"],
        _get_leaves(other)["hash"],
        lambda left, right: left.eqNullSafe(right),
    )
    return when(tree["root"] != other["root"], array_position(matches, False) - 1)


def _unmatched_nodes(nodes: Column) -> Column:
    """Return the nodes whose hash appears in only one version.

    The first two struct fields must be ``hash`` and ``is_new``, so that sorting makes matching nodes adjacent.
    """

    def drop_matched(sorted_nodes: Column) -> Column:
        hash_groups = split_array_on_change(sorted_nodes, "hash")
        return flatten(
            F.filter(
                hash_groups,
                lambda group: group[0]["is_new"] == element_at(group, -1)["is_new"],
            )
        )

    return evaluate_once(sort_array(nodes), drop_matched)


def diff_paragraphs(tree: Column, other: Column) -> Column:
    """Return the paragraphs removed from ``tree``, then those added in ``other``, each in text order, without a shuffle.

    Each entry has ``change``, ``section``, ``paragraph`` and ``chars``, matching what ``diff_fingerprints`` returns for
    two tables. Only sections missing from the other tree are inspected. Equal texts return an empty array.
    """

    def index_sections(merkle_tree: Column, is_new: bool) -> Column:
        def with_position(node: Column, index: Column) -> Column:
            position_fields = lit(is_new).alias("is_new"), index.alias("section")
            return struct(
                node["hash"].alias("hash"),
                *position_fields,
                node["paragraphs"].alias("paragraphs"),
            )

        return transform(merkle_tree["sections"], with_position)

    def index_paragraphs(section: Column) -> Column:
        def with_position(leaf: Column, index: Column) -> Column:
            position_fields = (
                section["is_new"].alias("is_new"),
                section["section"].alias("section"),
                index.alias("paragraph"),
            )
            return struct(
                leaf["hash"].alias("hash"),
                *position_fields,
                leaf["chars"].alias("chars"),
            )

        return transform(section["paragraphs"], with_position)

    def to_edit(node: Column) -> Column:
        change = when(node["is_new"], "added").otherwise("removed")
        return struct(
            change.alias("change"),
            *[node[name].alias(name) for name in ("section", "paragraph", "chars")],
        )

    changed_sections = _unmatched_nodes(
        concat(index_sections(tree, False), index_sections(other, True))
    )
    changed_paragraphs = _unmatched_nodes(
        flatten(transform(changed_sections, index_paragraphs))
    )
    sorted_changes = sort_array(
        transform(changed_paragraphs, lambda node: node.dropFields("hash"))
    )
    return when(tree["root"] == other["root"], array()).otherwise(
        transform(sorted_changes, to_edit)
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, Merkle ``tree`` and root hash as ``fingerprint``, without a shuffle.

    Null and empty texts have the same fingerprint. Rows with duplicate or null ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", build_merkle_tree("text").alias("tree")).withColumn(
        "fingerprint", col("tree.root")
    )


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Compare each row's ``text`` with the text columns named in ``version_cols``, without a shuffle.

    Adds the text's ``fingerprint`` and, for each version ``v``, the columns ``v_fingerprint``, ``near_v``
    (``paragraph_similarity``), ``first_v_paragraph`` (``first_diff_index``) and ``v_paragraphs`` (``diff_paragraphs``).
    Existing columns with those names are overwritten and all others pass through. Null text is treated as empty, texts
    are never truncated, all rows are preserved regardless of id, and empty input returns no rows.
    """
    trees_col = unique_column_name(docs, "trees")
    base_tree, new_columns = col(trees_col)[0], {}
    for index, name in enumerate(version_cols, start=1):
        other_tree = col(trees_col)[index]
        new_columns[f"{name}_fingerprint"], new_columns[f"near_{name}"] = other_tree[
            "root"
        ], paragraph_similarity(base_tree, other_tree)
        new_columns[f"first_{name}_paragraph"] = first_diff_index(base_tree, other_tree)
        new_columns[f"{name}_paragraphs"] = diff_paragraphs(base_tree, other_tree)
    with_trees = docs.withColumn(
        trees_col,
        transform(array("text", *version_cols), lambda text: build_merkle_tree(text)),
    )
    return with_trees.withColumns(
        {"fingerprint": base_tree["root"], **new_columns}
    ).drop(trees_col)


def _filter_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Keep the nodes whose hash is missing from the other version of their document."""
    version_flags = nodes.groupBy("doc_id", "hash").agg(
        bool_or("is_new").alias("new"), bool_and("is_new").alias("only")
    )
    shared_hashes = version_flags.filter(col("new") & ~col("only")).select(
        "doc_id", "hash"
    )
    return materialize(
        lookup(nodes, shared_hashes, ["doc_id", "hash"], "left_anti", nulls_match=True)
    )


def diff_fingerprints(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two ``fingerprint_documents`` results, without needing the texts.

    Returns ``doc_id``, ``change`` (removed or added), the ``section`` index, the ``paragraph`` index within that
    section, and ``chars``. Both indices are 0-based and refer to the paragraph's own version. The diff descends from
    roots to sections to paragraphs, pruning nodes common to both versions at each level, so text that was only moved
    or repeated is not reported. A document present on only one side is reported as entirely removed or added. Rows
    with the same id, including null, are compared as one document.
    """
    versions = [
        df.select(
            "doc_id",
            lit(is_new).alias("is_new"),
            col("tree.root").alias("hash"),
            "tree.sections",
        )
        for is_new, df in ((False, before), (True, after))
    ]
    keys = ["doc_id", "is_new"]
    sections = _filter_unmatched_nodes(union_by_name(versions)).select(
        *keys, posexplode("sections").alias("section", "node")
    )
    paragraphs = _filter_unmatched_nodes(
        sections.select(*keys, "section", "node.*")
    ).select(*keys, "section", posexplode("paragraphs").alias("paragraph", "node"))
    edits = _filter_unmatched_nodes(
        paragraphs.select(*keys, "section", "paragraph", "node.*")
    )
    change = when(col("is_new"), "added").otherwise("removed")
    return edits.select(
        "doc_id", change.alias("change"), "section", "paragraph", "chars"
    ).distinct()
