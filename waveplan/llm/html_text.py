"""Extract the main text of web pages by classifying flat text blocks with a decision tree.

The features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010):
the word count and link density of a block and of its two neighbours. A few structural features from the surrounding
markup are added, since counts alone cannot distinguish a user comment from an article paragraph. The tree is trained
with Spark ML and compiled to a column expression over each page's array of blocks, so extraction needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.html_blocks import BLOCK_FEATURES, read_blocks
from waveplan.llm.html_examples import MAIN_WORD, generate_example_pages
from waveplan.llm.per_text import map_texts
from waveplan.session import write_and_reread

NEIGHBOUR_FEATURES = BLOCK_FEATURES[:2]
NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
FEATURES = (
    *BLOCK_FEATURES,
    *(
        f"{side}_{feature}"
        for side in NEIGHBOUR_OFFSETS
        for feature in NEIGHBOUR_FEATURES
    ),
)


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are plain bools indicating whether the block is main text."""

    feature: str
    threshold: float
    up_to: SplitNode | bool
    above: SplitNode | bool


def extract_text(pages: DataFrame, tree: SplitNode | bool | None = None) -> DataFrame:
    """Replace ``html`` with the main ``text`` and its ``n_chars``, overwriting existing columns with those names.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Rows are processed independently, so null ids and duplicate rows are preserved. A page that is null, empty or has
    no main text yields an empty string, and malformed markup is parsed on a best-effort basis. By default the tree is
    trained on `example_blocks`.
    """
    tree = train_tree(example_blocks(pages.sparkSession)) if tree is None else tree
    main_blocks = F.filter(
        _with_neighbour_features(F.col("html")),
        lambda block: _predict_is_main(tree, block),
    )
    extracted_df = pages.withColumn("html", _parse_blocks()).withColumn(
        "text", F.array_join(main_blocks["text"], "\n\n")
    )
    return extracted_df.drop("html").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block with ``page_id``, ``position``, ``text`` and `FEATURES`, to label for training."""
    parsed_df = pages.select("page_id", _parse_blocks().alias("blocks"))
    exploded_df = parsed_df.select(
        "page_id",
        F.posexplode(_with_neighbour_features(F.col("blocks"))).alias(
            "position", "block"
        ),
    )
    return exploded_df.select("page_id", "position", "block.*")


def example_blocks(spark: SparkSession) -> DataFrame:
    """Return the built-in training set: about 5,000 blocks from common layouts, labelled with ``is_main``."""
    pages = generate_example_pages()
    blocks = extract_page_blocks(
        spark.createDataFrame(
            pa.table({"page_id": range(len(pages)), "html": pages})
        ).coalesce(1)
    )
    return blocks.withColumn("is_main", F.col("text").contains(MAIN_WORD))


def train_tree(
    blocks: DataFrame, max_depth: int = 7, min_leaf_size: int = 10
) -> SplitNode | bool:
    """Fit a decision tree to `extract_page_blocks` rows labelled with ``is_main``.

    Rows with a null feature or label are dropped. Raises ValueError if no rows remain.
    """
    labelled_df = blocks.select(
        *FEATURES, F.col("is_main").cast("boolean").cast("double").alias("label")
    ).dropna()
    labelled_df = write_and_reread(labelled_df)
    if labelled_df.isEmpty():
        raise ValueError("There is no labelled block to learn from")
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled_df)
    model = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_leaf_size, maxBins=128, seed=0
    ).fit(train_df)
    return _convert_java_node(model._call_java("rootNode"))


def _convert_java_node(node) -> SplitNode | bool:
    """Recursively convert a JVM tree node to Python, since PySpark exposes the tree only as a debug string."""
    if node.numDescendants() == 0:
        return node.prediction() == 1
    split = node.split()
    children = map(_convert_java_node, (node.leftChild(), node.rightChild()))
    return SplitNode(FEATURES[split.featureIndex()], split.threshold(), *children)


def _predict_is_main(tree: SplitNode | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    within_threshold = block[tree.feature] <= tree.threshold
    return F.when(within_threshold, _predict_is_main(tree.up_to, block)).otherwise(
        _predict_is_main(tree.above, block)
    )


def _parse_blocks() -> Column:
    flag_fields = ", ".join(
        f"{feature} boolean"
        for feature in BLOCK_FEATURES
        if feature not in NEIGHBOUR_FEATURES
    )
    block_schema = f"struct<text string, words int, link_density double, {flag_fields}>"
    return map_texts("html", lambda: read_blocks, f"array<{block_schema}>")


def _with_neighbour_features(blocks: Column) -> Column:
    """Map each block to a struct of its text and all `FEATURES` as doubles. Missing neighbours' features are 0."""

    def build_features(block: Column, position: Column) -> Column:
        block_features = (
            block[feature].cast("double").alias(feature) for feature in BLOCK_FEATURES
        )
        neighbour_features = (
            F.coalesce(F.get(blocks, position + offset)[feature], F.lit(0.0)).alias(
                f"{side}_{feature}"
            )
            for side, offset in NEIGHBOUR_OFFSETS.items()
            for feature in NEIGHBOUR_FEATURES
        )
        return F.struct(
            block["text"].alias("text"), *block_features, *neighbour_features
        )

    return F.transform(blocks, build_features)
