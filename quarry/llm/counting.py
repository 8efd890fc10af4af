"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree. A leaf is a stretch of pre-tokens that starts at a single space between visible
characters, where the vocabulary's split pattern always cuts, so leaves are encoded independently. Every inner node
holds the characters and tokens below it. An edit finds its leaves by descending through the character sums; only these
leaves are encoded again, with a neighbour if the edit spoils the cut between them, and the sums above are renewed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, texts, tokenizer_file, with_columns
from quarry.llm.packing import VOCABULARY
from quarry.llm.pii import Span, find_spans
from quarry.llm.tokens import TokenEncoder, encoder
from quarry.sources.tables import read_table

LEAF_CHARS = 400
CUT = re.compile(r"(?<=\S) (?=\S)")

Edit = tuple[int, int, str]


def token_count(codec: TokenEncoder, text: str) -> int:
    return len(codec.whole(text)) // 4 if text else 0


@dataclass
class TokenTree:
    """Heap-ordered sums: node 1 is the root, node i has the children 2 i and 2 i + 1."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def build(cls, text: str, codec: TokenEncoder, leaf_chars: int = LEAF_CHARS) -> TokenTree:
        cuts, at = [0], 0
        while cut := CUT.search(text, at + leaf_chars):
            at = cut.start()
            cuts.append(at)
        parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        width = 1 << (len(parts) - 1).bit_length()
        tree = cls(np.zeros(2 * width, np.int32), np.zeros(2 * width, np.int32))
        tree.chars[width:width + len(parts)] = [len(p) for p in parts]
        tree.tokens[width:width + len(parts)] = [token_count(codec, p) for p in parts]
        for node in range(width - 1, 0, -1):
            tree._renew(node)
        return tree

    def _renew(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _set(self, node: int, chars: int, tokens: int) -> None:
        self.chars[node], self.tokens[node] = chars, tokens
        while node := node // 2:
            self._renew(node)

    def leaf(self, offset: int) -> tuple[int, int]:
        """The leaf with the character at ``offset`` (the last one at the end of the text), and where it starts."""
        offset, node, start = min(offset, int(self.chars[1]) - 1), 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if offset - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def replace(self, text: str, edit: Edit, codec: TokenEncoder) -> tuple[str, int]:
        """Put ``edit`` into ``text`` and renew the tree; returns the new text and the characters encoded for it."""
        start, end, new = edit
        changed = text[:start] + new + text[end:]
        if not text:
            self._set(len(self.chars) // 2, len(new), token_count(codec, new))
            return changed, len(new)
        (first, low), (last, at) = self.leaf(start), self.leaf(max(start, end - 1))
        high, grown = at + int(self.chars[last]), len(changed) - len(text)
        while low and not CUT.match(changed, low):
            first, low = self.leaf(low - 1)
        while high < len(text) and not CUT.match(changed, high + grown):
            last, at = self.leaf(high)
            high = at + int(self.chars[last])
        for node in range(first + 1, last + 1):
            if self.chars[node]:
                self._set(node, 0, 0)
        self._set(first, high + grown - low, token_count(codec, changed[low:high + grown]))
        return changed, high + grown - low


def with_token_trees(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with its segment trees: columns ``tree_chars`` and ``tree_tokens``, whose entry 1 is the whole text's.

    A null text counts as empty: no tokens.
    """
    names = ("tree_chars", "tree_tokens")
    keep = [c for c in docs.columns if c not in names]

    def build(batches: Batches) -> Batches:
        codec = encoder(rank_file)
        for batch in batches:
            trees = [TokenTree.build(t, codec) for t in texts(batch)]
            sums = [pa.array([getattr(t, n) for t in trees], pa.list_(pa.int32())) for n in ("chars", "tokens")]
            yield with_columns(batch, dict(zip(names, sums)), keep)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(keep).mapInArrow(build, ", ".join(fields + [f"{n} array<int>" for n in names]))


def edited(trees: DataFrame, rank_file: str) -> DataFrame:
    """Apply the column ``edits`` (array of start, end and replacement) to texts with trees, and renew the trees.

    Edits name places in the text as it is, end exclusive, and do not overlap; null or none leaves a row as it was.
    Adds ``encoded_chars``, the characters that had to be encoded again. A null text becomes what is put into it.
    """
    keep = [c for c in trees.columns if c not in ("edits", "encoded_chars")]

    def apply(batches: Batches) -> Batches:
        codec = encoder(rank_file)
        for batch in batches:
            new: dict[str, list] = {"text": [], "tree_chars": [], "tree_tokens": [], "encoded_chars": []}
            old = (batch.column(c).to_pylist() for c in ("text", "tree_chars", "tree_tokens", "edits"))
            for text, chars, tokens, edits in zip(*old):
                tree, encoded = TokenTree(np.array(chars, np.int32), np.array(tokens, np.int32)), 0
                # From the end backwards, so that the places before an edit stay as named.
                for e in sorted(edits or [], key=lambda e: (e["start"], e["end"]), reverse=True):
                    text, size = tree.replace(text or "", (e["start"], e["end"], e["replacement"]), codec)
                    encoded += size
                for column, value in zip(new.values(), (text, tree.chars, tree.tokens, encoded)):
                    column.append(value)
            kinds = {"text": pa.string(), "encoded_chars": pa.int64()}
            arrays = {c: pa.array(v, kinds.get(c, pa.list_(pa.int32()))) for c, v in new.items()}
            names = [*keep, "encoded_chars"]
            yield pa.RecordBatch.from_arrays([arrays[c] if c in arrays else batch.column(c) for c in names], names)

    fields = [f"`{c}` {trees.schema[c].dataType.simpleString()}" for c in keep]
    return trees.select(*keep, "edits").mapInArrow(apply, ", ".join([*fields, "encoded_chars long"]))


def redactions(spans: list[Span]) -> list[Edit]:
    """One edit for each stretch of overlapping spans, which puts the kind of the longest in place of all."""
    merged: list[tuple[int, int, int, str]] = []  # start, end, size of the longest span and its kind
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        low, high, size, name = merged.pop() if merged and start < merged[-1][1] else (start, end, 0, kind)
        merged.append((low, max(high, end), *max((size, name), (end - start, kind), key=lambda s: s[0])))
    return [(low, high, f"[{name}]") for low, high, _, name in merged]


def with_redactions(docs: DataFrame) -> DataFrame:
    """``doc_id, text, edits``: the edits that take all personal data out of each text."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))

    def find(batches: Batches) -> Batches:
        for batch in batches:
            found = [[dict(zip(("start", "end", "replacement"), e)) for e in redactions(find_spans(t))] for t in texts(batch)]
            yield with_columns(batch, {"edits": pa.array(found, kind)}, ["doc_id", "text"])

    fields = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "text")]
    return docs.select("doc_id", "text").mapInArrow(
        find, ", ".join([*fields, "edits array<struct<start:int,end:int,replacement:string>>"]))


def redaction_token_counts(spark, root: str) -> DataFrame:
    """Tokens of every document before and after its personal data are replaced by the name of their kind."""
    rank_file = tokenizer_file(VOCABULARY)
    trees = with_token_trees(with_redactions(read_table(spark, root, "documents")), rank_file)
    before = trees.withColumn("n_tokens", F.element_at("tree_tokens", 2).cast("long"))
    after = edited(before.withColumn("n_edits", F.size("edits").cast("long")), rank_file)
    return after.select("doc_id", "n_tokens", "n_edits", F.element_at("tree_tokens", 2).cast("long").alias("n_tokens_redacted"),
                        "encoded_chars")
