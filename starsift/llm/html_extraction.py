"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

A page is a sequence of leaf blocks, each encoded as a vector of tag path, hashed word and layout
features. A bidirectional LSTM labels every block using the whole page as context. Training uses a
bounded sample of pages and needs no manual labels: examples come from pages whose markup clearly
identifies the article, and from synthetic pages built from the sampled text (see ``html_frames``).
"""

import random
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, xxhash64, zeroifnull

from starsift.llm import lstm
from starsift.llm.batches import (
    flat_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from starsift.llm.fitting import sample_by_hash
from starsift.llm.html_blocks import (
    BOILERPLATE,
    PATH_BITS,
    ROLE_BITS,
    Block,
    join_block_text,
    extract_leaf_blocks,
)
from starsift.llm.html_frames import generate_synthetic_example
from starsift.llm.html_layout import (
    NUM_LAYOUT_FEATURES,
    in_densest_container,
    layout_measures,
)
from starsift.models.adam import Adam
from starsift.models.tensors import Tensors

MAX_TRAINING_PAGES = 512
MAX_LABELLED_BLOCKS = 200_000
SYNTHETIC_PAGES = 1500

_WORD_BUCKETS = 64
_NUM_FEATURES = PATH_BITS + _WORD_BUCKETS + NUM_LAYOUT_FEATURES
# Feature columns for boilerplate roles, hashed names and hashed words.
_NAME_FEATURE_SLICE = slice(list(ROLE_BITS).index("header"), PATH_BITS + _WORD_BUCKETS)
# Training vectors are quantised to uint8 for transfer to the driver.
_QUANTISATION_LEVELS = 255
_SAMPLE_TASKS = 8
_PAGES_PER_STEP, _LONG_PAGE = 32, 50
_LEARNING_RATE, _DECAY, _DROPOUT = 0.04, 1e-3, 0.5


@dataclass(frozen=True)
class BlockLabeller:
    weights: Tensors

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = MAX_TRAINING_PAGES,
        max_blocks: int = MAX_LABELLED_BLOCKS,
        units: int = 24,
        steps: int = 400,
        seed: int = 0,
    ) -> "BlockLabeller":
        """Train on at most ``max_pages`` whole pages, sampled by a hash of ``page_id``.

        No more pages are added once ``max_blocks`` blocks are labelled. If no page has any text,
        the weights keep their initial values.
        """
        examples, lengths = _training_sample(pages, max_pages, max_blocks, seed)
        return cls.trained(examples, lengths, units, steps, seed)

    @classmethod
    def trained(
        cls,
        examples: np.ndarray,
        lengths: np.ndarray,
        units: int,
        steps: int,
        seed: int,
    ) -> "BlockLabeller":
        """Train on rows of block features followed by a label, grouped into pages by ``lengths``."""
        rng = np.random.default_rng(seed)
        offsets = lengths_to_offsets(lengths)
        optimiser = Adam(lstm.initial_weights(_NUM_FEATURES, units, rng))
        # The longest page in a batch determines its cost, so sample long pages less often.
        sampling_weights = 1 / np.maximum(lengths, _LONG_PAGE) ** 2
        for step in range(steps if len(lengths) else 0):
            page_indices = rng.choice(
                len(lengths),
                _PAGES_PER_STEP,
                p=sampling_weights / sampling_weights.sum(),
            )
            batch = examples[
                concat_ranges(offsets[page_indices], lengths[page_indices])
            ] / np.float32(_QUANTISATION_LEVELS)
            # Apply dropout to name and word features to avoid overfitting to a page template.
            keep_mask = (
                rng.random((len(page_indices), batch[:, _NAME_FEATURE_SLICE].shape[1]))
                >= _DROPOUT
            )
            batch[:, _NAME_FEATURE_SLICE] *= np.repeat(
                keep_mask / np.float32(1 - _DROPOUT), lengths[page_indices], axis=0
            )
            grads = lstm.gradients(
                optimiser.weights, batch[:, :-1], lengths[page_indices], batch[:, -1]
            )
            for name in (f"{layer}_input" for layer in ("direct", *lstm.DIRECTIONS)):
                grads[name][_NAME_FEATURE_SLICE] += (
                    _DECAY * optimiser.weights[name][_NAME_FEATURE_SLICE]
                )
            optimiser.step(grads, _LEARNING_RATE * (1 - step / steps))
        return cls(optimiser.weights)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace ``html`` with ``text``: the blocks labelled as content, joined by blank lines.

        Every block of every row is labelled. Null html and pages without content produce "".
        """
        return map_texts(pages, self._main_texts, "text string", column="html")

    def _main_texts(self, htmls: pa.Array) -> list[pa.Array]:
        pages = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
        lengths = np.array([len(blocks) for blocks in pages])
        is_content = (
            lstm.probabilities(self.weights, block_vectors(pages), lengths) >= 0.5
        )
        texts = [
            join_block_text(compress(blocks, labels))
            for blocks, labels in zip(pages, np.split(is_content, np.cumsum(lengths)))
        ]
        return [pa.array(texts, pa.string())]


def block_vectors(pages: Sequence[list[Block]]) -> np.ndarray:
    """Build one feature vector per block from its tag path, hashed word frequencies and layout."""
    blocks = list(chain.from_iterable(pages))
    path_bytes = b"".join(
        block.element.path.to_bytes(PATH_BITS // 8, "little") for block in blocks
    )
    path_bits = np.unpackbits(np.frombuffer(path_bytes, np.uint8), bitorder="little")

    words, offsets = split_words(
        pa.array([block.text for block in blocks], pa.string())
    )
    hashes = np.fromiter(map(zlib.crc32, words.dictionary.to_numpy(False)), np.int64)
    n_words = np.diff(offsets)
    row_indices = np.repeat(np.arange(len(blocks)), n_words)
    flat_indices = (
        row_indices * _WORD_BUCKETS + (hashes % _WORD_BUCKETS)[words.indices.to_numpy()]
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )

    vectors = np.empty((len(blocks), _NUM_FEATURES), np.float32)
    vectors[:, :PATH_BITS] = path_bits.reshape(-1, PATH_BITS)
    vectors[:, PATH_BITS:-NUM_LAYOUT_FEATURES] = (
        counts / np.maximum(n_words, 1)[:, None]
    )
    layout_features = list(chain.from_iterable(map(layout_measures, pages)))
    vectors[:, -NUM_LAYOUT_FEATURES:] = np.array(layout_features, np.float32).reshape(
        -1, NUM_LAYOUT_FEATURES
    )
    return vectors


def markup_labels(blocks: list[Block]) -> list[bool]:
    """Label content blocks heuristically, assuming that tags and class names are accurate.

    Content comes from the articles, falling back to the main element and then to the container
    with the most prose. Link rows, link lists and blocks under a boilerplate role are excluded.
    """
    link_counts = Counter()
    for block in blocks:
        link_counts[block.element.container] += block.n_links * (block.link_share > 0.5)

    def is_eligible(block: Block) -> bool:
        path = block.element.path
        headline_bits = ROLE_BITS["article"] | ROLE_BITS["heading"]
        # An article's headline is eligible even inside the article's own header.
        if path & headline_bits == headline_bits:
            return not path & BOILERPLATE & ~ROLE_BITS["header"]
        is_menu = block.link_share > 0.5 and link_counts[block.element.container] > 1
        return not (path & BOILERPLATE or is_menu)

    eligible = list(map(is_eligible, blocks))
    for role in ("article", "main"):
        labels = [
            ok and bool(b.element.path & ROLE_BITS[role])
            for b, ok in zip(blocks, eligible)
        ]
        if any(labels):
            return labels
    return [
        ok and in_container
        for ok, in_container in zip(eligible, in_densest_container(blocks))
    ]


def labelled_examples(html: str, n_frames: int) -> tuple[np.ndarray, list[int]]:
    """Build rows for ``BlockLabeller.trained`` from a page and ``n_frames`` synthetic variants.

    The page's markup labels are used only if they mark more than a quarter of its text as content.
    """
    blocks = extract_leaf_blocks(html)
    rng = random.Random(html)
    texts = [block.text for block in blocks]
    labels = markup_labels(blocks)
    content_texts = list(compress(texts, labels))
    has_reliable_markup = 4 * sum(map(len, content_texts)) > sum(map(len, texts))
    pages = [(blocks, labels)] * has_reliable_markup
    for _ in range(n_frames if texts else 0):
        pages.append(
            generate_synthetic_example(
                content_texts if has_reliable_markup else texts, rng
            )
        )
    pages = [page for page in pages if page[0]]
    vectors = block_vectors([blocks for blocks, _ in pages])
    rows = np.column_stack(
        [vectors, [label for _, labels in pages for label in labels]]
    )
    return np.rint(_QUANTISATION_LEVELS * rows).astype(np.uint8), [
        len(blocks) for blocks, _ in pages
    ]


def _training_sample(
    pages: DataFrame, max_pages: int, max_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    hashed_pages = pages.select(xxhash64(lit(seed), "page_id").alias("lot"), "html")
    sampled_pages = sample_by_hash(hashed_pages, col("lot"), max_pages)
    max_hash, n_pages = sampled_pages.agg(F.max("lot"), count("*")).first()
    examples = map_texts(
        hashed_pages.filter(col("lot") <= lit(max_hash)).repartition(_SAMPLE_TASKS),
        partial(_build_examples, -(-SYNTHETIC_PAGES // max(n_pages, 1))),
        "rows binary, lengths array<int>",
        column="html",
    )
    sort_keys = ["lot", xxhash64("rows")]
    preceding_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_preceding_blocks = zeroifnull(F.sum(length("rows")).over(preceding_window)) / (
        _NUM_FEATURES + 1
    )
    limited_examples = (
        examples.orderBy(*sort_keys)
        .limit(max_pages)
        .withColumn("labelled", n_preceding_blocks)
    )
    sample = limited_examples.filter(col("labelled") < max_blocks).toArrow()
    rows, lengths = (sample[name].combine_chunks() for name in ("rows", "lengths"))
    return flat_bytes(rows)[0].reshape(
        -1, _NUM_FEATURES + 1
    ), lengths.flatten().to_numpy().astype(int)


def _build_examples(n_frames: int, htmls: pa.Array) -> list[pa.Array]:
    rows, lengths = zip(
        *(labelled_examples(html, n_frames) for html in htmls.to_pylist())
    )
    return [
        pa.array([page_rows.tobytes() for page_rows in rows]),
        pa.array(lengths, pa.list_(pa.int32())),
    ]
