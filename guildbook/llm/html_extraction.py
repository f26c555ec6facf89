"""Extract the main text of web pages by classifying DOM blocks with gradient-boosted trees.

The model scores each block with the log-odds that it contains main text. Independent predictions can be inconsistent:
a paragraph may be kept inside a dropped sidebar, or a container kept without any children. Each page is therefore
decoded jointly, selecting the most likely set of blocks that includes every block's parent and at least one child of
every container. Pages are processed independently, so no shuffle is needed.
"""

import hashlib
import inspect
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit, xxhash64

from guildbook.llm.block_features import block_features
from guildbook.llm.boosting import BoostedTrees, fit_trees
from guildbook.llm.chunks import chunk_bounds
from guildbook.llm.dom import Page, read_page
from guildbook.llm.practice_pages import practice_page
from guildbook.parallelism import ensure_min_partitions
from guildbook.shipping import ship_library
from guildbook.sources import filesystem
from guildbook.sources.scratch import get_shared_dir

SYNTHETIC_PAGES = 4000

_CHUNK_BYTES = 1 << 20


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Map each row of ``page_id``, ``url`` and ``html`` to ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms and reader comments.
    Character references are decoded, whitespace is collapsed, and blocks are separated by single spaces. Pass a
    ``model`` from ``train_extractor`` to override the default from ``load_or_train_extractor``.

    Null or empty HTML, or a page without an article, produces empty text. Each page is parsed independently and in
    full regardless of length or depth, including duplicate rows and rows with null IDs. Other columns are ignored, and
    empty input produces an empty result.
    """
    ship_library(pages.sparkSession)
    model = model or load_or_train_extractor(pages.sparkSession)

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in chunk_bounds(batch, _CHUNK_BYTES):
                yield pa.array(
                    extract_text_batch(batch[start:stop].to_pylist(), model),
                    pa.string(),
                )

    input_df = ensure_min_partitions(
        pages.select(
            "page_id",
            "url",
            coalesce(col("html").cast("string"), lit("")).alias("html"),
        )
    )
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    extracted_df = input_df.select(
        "page_id", "url", extract.asNondeterministic()("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def train_extractor(
    labelled_df: DataFrame,
    *,
    max_pages: int = 2000,
    practice_pages: int = SYNTHETIC_PAGES,
) -> BoostedTrees:
    """Train on up to ``max_pages`` labelled pages, sampled by hash, plus ``practice_pages`` synthetic pages.

    In the ``html`` column, ``data-main="yes"`` marks main-text elements and ``"no"`` excludes elements nested in them.
    """
    sampled_rows = (
        labelled_df.select("html").dropna().orderBy(xxhash64("html")).take(max_pages)
    )
    return _fit(
        [
            *(row["html"] for row in sampled_rows),
            *map(practice_page, range(practice_pages)),
        ]
    )


@cache
def default_extractor() -> BoostedTrees:
    """Return the default model, trained on synthetic pages only."""
    return _fit(map(practice_page, range(SYNTHETIC_PAGES)))


def load_or_train_extractor(spark: SparkSession) -> BoostedTrees:
    """Load the ``default_extractor`` model from the shared directory, training and saving it first if it is missing.

    The file name includes a hash of the training source code, so a library change never loads a stale model.
    """
    training_modules = map(
        inspect.getmodule,
        (read_page, block_features, practice_page, fit_trees, labels_of),
    )
    version = hashlib.sha256(
        "".join(map(inspect.getsource, training_modules)).encode()
    ).hexdigest()[:16]
    path = f"{get_shared_dir(spark)}/guildbook-models/extractor-{version}.json"
    if not filesystem.exists(spark, path):
        with suppress(FileExistsError):
            filesystem.create_file_atomically(
                spark, path, default_extractor().to_json().encode()
            )
    return BoostedTrees.from_json(filesystem.read_text(spark, path))


def extract_text_batch(html_batch: Sequence[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page, scoring the blocks of all pages in one batch."""
    pages = [read_page(html) for html in html_batch]
    features = [row for page in pages for row in block_features(page)]
    scores = iter(
        model.log_odds(np.array(features, np.float32)).tolist() if features else []
    )
    return [
        page.text(decode(page, list(islice(scores, len(page.blocks)))))
        for page in pages
    ]


def decode(page: Page, log_odds: list[float]) -> list[bool]:
    """Return the block mask that maximises total log-odds.

    Every kept block must have a kept parent, and every kept container at least one kept child.
    """
    subtree_scores = list(log_odds)
    for block in reversed(page.blocks):
        if child_scores := [subtree_scores[child.index] for child in block.children]:
            subtree_scores[block.index] += sum(
                score for score in child_scores if score > 0
            ) or max(child_scores)

    keep_mask = [
        block.parent is None and subtree_scores[block.index] > 0
        for block in page.blocks
    ]
    for block in page.blocks:
        if keep_mask[block.index] and block.children:
            best_child = max(
                block.children, key=lambda child: subtree_scores[child.index]
            )
            for child in block.children:
                keep_mask[child.index] = (
                    child is best_child or subtree_scores[child.index] > 0
                )
    return keep_mask


def labels_of(page: Page) -> list[bool]:
    """Return whether each block of a labelled page has main text anywhere in its subtree."""
    labels = [block.labelled_main and not block.children for block in page.blocks]
    for block in reversed(page.blocks[1:]):
        labels[block.parent.index] |= labels[block.index]
    return labels


def _fit(labelled_html: Iterable[str]) -> BoostedTrees:
    features, labels = [], []
    for page in map(read_page, labelled_html):
        if page.blocks:
            features.append(np.array(block_features(page), np.float32))
            labels += labels_of(page)
    if not features:
        raise ValueError("There is no page with text to learn from")
    return fit_trees(np.concatenate(features), np.array(labels))
