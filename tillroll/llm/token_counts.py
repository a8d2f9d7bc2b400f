"""Maintain exact token counts incrementally as texts are edited, without re-encoding whole texts.

Each document has a segment tree. A leaf covers a run of whole pre-tokens, and a node holds the character
and token counts of its subtree. An edit re-encodes only the affected leaves and updates only their
ancestors. The tree is a regular column, so it is stored and shuffled with its text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_batches import (
    concat_text_bytes,
    map_text_batches,
    lengths_to_offsets,
)
from tillroll.llm.tokenizing import Encoder, encoder_factory

LEAF_BYTES = 256

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_EDITED_TYPE = f"struct<text: string, tree: {_TREE_TYPE}, n_recounted: bigint>"

_ARROW_TREE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_ARROW_EDITED = pa.struct(
    {"text": pa.string(), "tree": _ARROW_TREE, "n_recounted": pa.int64()}
)

# A leaf's character count and token count.
Leaf = tuple[int, int]


def with_count_trees(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``count_tree`` for each text, replacing any existing columns with those names.

    A null text is treated as empty and has no tokens. Rows are processed independently, so duplicates
    and null ids are kept.
    """
    make_encoder = encoder_factory(docs.sparkSession, tokenizer_file)
    tree = map_text_batches(lambda: partial(_build_trees, make_encoder()), _TREE_TYPE)
    return docs.withColumns({"count_tree": tree, "n_tokens": _total_tokens(tree)})


def apply_edits(
    docs: DataFrame, edits: Column | str = "edits", tokenizer_file: str | None = None
) -> DataFrame:
    """Apply edits to the output of :func:`with_count_trees`, updating ``text``, ``count_tree`` and ``n_tokens``.

    ``edits`` is a list of ``(start, end, replacement)``, with code point offsets into the original text.
    Edits apply in position order, with ties in list order. Offsets are clamped to the text and to the end
    of the previous edit. A null list, edit or start is a no-op, a null end inserts, and a null
    replacement deletes. ``n_recounted``, added or replaced, is the number of re-encoded characters.
    The tokenizer must be the one that built the trees.
    """
    make_encoder = encoder_factory(docs.sparkSession, tokenizer_file)
    edits_col = (
        (F.col(edits) if isinstance(edits, str) else edits)
        .cast(EDITS_TYPE)
        .alias("edits")
    )
    edited = map_text_batches(
        lambda: partial(_edit_texts, make_encoder()),
        _EDITED_TYPE,
        "count_tree",
        edits_col,
    )
    tree = edited["tree"]
    return docs.withColumns(
        {
            "text": edited["text"],
            "count_tree": tree,
            "n_tokens": _total_tokens(tree),
            "n_recounted": edited["n_recounted"],
        }
    )


@dataclass
class CountTree:
    """A segment tree of counts in heap layout: node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "CountTree":
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        )
        tree = cls(chars, tokens)
        tree._add_up(width, 2 * width - 1)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing this character, or of the nearest leaf."""
        position = min(position, self.chars[1] - 1)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if start + self.chars[node] <= position:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, changes: list[tuple[int, int, list[Leaf]]]) -> "CountTree":
        """Replace each range of nodes with new leaves, rebuilding the tree if any do not fit."""
        if any(len(leaves) > last - first + 1 for first, last, leaves in changes):
            nodes = list(zip(self.chars, self.tokens))
            for first, last, leaves in reversed(changes):
                nodes[first : last + 1] = leaves
            return CountTree.over(
                [leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]]
            )
        for first, last, leaves in changes:
            padded = leaves + [(0, 0)] * (last - first + 1 - len(leaves))
            self.chars[first : last + 1], self.tokens[first : last + 1] = zip(*padded)
            self._add_up(first, last)
        return self

    def _add_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _EditRegion:
    """A contiguous range of leaves, its character span, and the edits within it."""

    first_leaf: int
    last_leaf: int
    begin: int
    end: int
    edits: list[tuple[int, int, str]]


def _total_tokens(tree: Column) -> Column:
    return tree["tokens"][1].cast("bigint")


def _build_trees(encoder: Encoder, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            vars(CountTree.over(leaves))
            for leaves in _build_leaves(encoder, texts, LEAF_BYTES)
        ],
        _ARROW_TREE,
    )


def _edit_texts(
    encoder: Encoder, texts: pa.Array, trees: pa.Array, edits: pa.Array
) -> pa.Array:
    rows = []
    for text, tree_fields, raw_edits in zip(
        texts.to_pylist(), trees.to_pylist(), edits.to_pylist()
    ):
        tree = CountTree(**tree_fields)
        sorted_edits = list(_normalize_edits(raw_edits or [], len(text)))
        rows.append(
            (text, tree, sorted_edits, _find_affected_regions(tree, sorted_edits))
        )
    region_texts = [
        _splice_edits(text, region.edits, region.begin, region.end)
        for text, *_, regions in rows
        for region in regions
    ]

    # Let a leaf grow to twice its size before splitting it, so that small edits do not trigger a rebuild.
    new_leaves = iter(
        _build_leaves(
            encoder, pa.array(region_texts, pa.large_string()), 2 * LEAF_BYTES
        )
    )
    results = []
    for text, tree, sorted_edits, regions in rows:
        changes = [
            (region.first_leaf, region.last_leaf, next(new_leaves))
            for region in regions
        ]
        n_recounted = sum(chars for *_, leaves in changes for chars, _ in leaves)
        results.append(
            (
                _splice_edits(text, sorted_edits, 0, len(text)),
                vars(tree.replace(changes)),
                n_recounted,
            )
        )
    return pa.array(results, _ARROW_EDITED)


def _normalize_edits(
    edits: list[dict | None], n_chars: int
) -> Iterator[tuple[int, int, str]]:
    end = 0
    for edit in sorted(
        (edit for edit in edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], end), n_chars)
        end = min(max(edit["end"] or 0, start), n_chars)
        yield start, end, edit["replacement"] or ""


def _find_affected_regions(
    tree: CountTree, edits: Iterable[tuple[int, int, str]]
) -> list[_EditRegion]:
    """Find the leaf ranges that cover each edit plus one character on either side.

    A segment boundary depends only on the two adjacent characters, and no edit changes the characters
    at a region's boundaries, so the counts of all other leaves remain valid.
    """
    regions: list[_EditRegion] = []
    for edit in edits:
        (first_leaf, first_start), (last_leaf, last_start) = tree.leaf_at(
            edit[0] - 1
        ), tree.leaf_at(edit[1])
        if not regions or regions[-1].last_leaf < first_leaf:
            regions.append(
                _EditRegion(first_leaf, last_leaf, first_start, first_start, [])
            )
        regions[-1].last_leaf, regions[-1].end = (
            last_leaf,
            last_start + tree.chars[last_leaf],
        )
        regions[-1].edits.append(edit)
    return regions


def _splice_edits(
    text: str, edits: Iterable[tuple[int, int, str]], begin: int, end: int
) -> str:
    parts = []
    for start, stop, replacement in edits:
        parts += text[begin:start], replacement
        begin = stop
    return "".join(parts) + text[begin:end]


def _build_leaves(
    encoder: Encoder, texts: pa.Array, leaf_bytes: int
) -> list[list[Leaf]]:
    """Encode texts and group the segments that start in the same ``leaf_bytes`` window into one leaf."""
    encoded = encoder.encode(texts)
    data, text_offsets = concat_text_bytes(texts)
    segment_starts = encoded.segment_bytes[:-1] - np.repeat(
        text_offsets[:-1], np.diff(encoded.text_segments)
    )
    is_leaf_start = (segment_starts == 0) | (
        np.diff(segment_starts // leaf_bytes, prepend=0) > 0
    )
    leaf_offsets = np.append(np.flatnonzero(is_leaf_start), len(segment_starts))

    char_offsets = lengths_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
        encoded.segment_bytes[leaf_offsets]
    ]
    leaves = list(
        zip(
            np.diff(char_offsets).tolist(),
            np.diff(encoded.segment_ids[leaf_offsets]).tolist(),
        )
    )
    text_bounds = leaf_offsets.searchsorted(encoded.text_segments).tolist()
    return [leaves[start:stop] for start, stop in zip(text_bounds, text_bounds[1:])]
