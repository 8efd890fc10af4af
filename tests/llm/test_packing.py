"""Packing: a round trip of all token ids, and how full the sequences are."""

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import packing, tokens
from quarry.llm.common import tokenizer_file

RANKS = tokenizer_file(packing.VOCABULARY)


def test_pieces_hold_the_ids_of_the_public_tokenizer(spark, mid_root):
    docs = spark.read.parquet(os.path.join(mid_root, "documents.parquet")).where("doc_id < 200")
    codec = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    codec.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    want = {i: [*codec.encode(t, add_special_tokens=False).ids, packing.END_ID] for i, t in texts.items()}
    packed = packing.pack(packing.token_pieces(docs, RANKS, with_ids=True)).collect()
    got: dict[int, list[int]] = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got[r.doc_id] += r.ids
    assert got == want
    used: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024 and len(used) <= 1.02 * sum(map(len, want.values())) / 1024 + 1


PUBLIC = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
PUBLIC.encode_special_tokens = True


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*" \n\t\r\x1c\x85\xa0\u2003\u3000", "  ", "\n\n", "word", "W\u00f6rter", "12", "'s", "...", "<|unused|>"]),
                max_size=20).map("".join))
def test_ids_without_look_ahead_equal_the_public_tokenizer(text):
    # Look-ahead in the split pattern makes encoding several times slower.
    assert "(?!" not in tokens.SPLIT_PATTERN
    got = np.frombuffer(tokens.encoder(RANKS).whole(text), "<u4").tolist()
    assert got == PUBLIC.encode(text, add_special_tokens=False).ids


def test_pieces_with_ids_reach_python_in_small_batches(spark):
    # Made-up pieces that note how many rows came with them; large batches of texts and ids do not fit beside each other.
    def noted(batches):
        for batch in batches:
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([1] * n), pa.array([n] * n)], ["doc_id", "length", "rows"])

    pieces = spark.range(0, 3000, 1, 1).mapInArrow(noted, "doc_id long, length long, rows long")
    packed = packing.pack(pieces, expected=3000).collect()
    assert len(packed) == 3000 and max(r.rows for r in packed) <= 1000


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        bins, offsets = packing.best_fit_decreasing(lengths, 100)
        assert packing.bin_lower_bound(lengths, 100) <= bins.max() + 1
        assert (offsets + lengths).max() <= 100
    assert packing.bin_lower_bound(np.array([51, 51, 51]), 100) == 3


def test_odd_rows(odd, nothing):
    rows = packing.pack(packing.token_pieces(odd, RANKS)).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in odd.collect()}
    assert [r.length for r in rows if r.doc_id == 0] == [1]  # a null text is only the end id
    assert packing.pack(packing.token_pieces(nothing, RANKS)).count() == 0
    assert packing.sequences(packing.pack(packing.token_pieces(odd, RANKS, with_ids=True))).count() > 0
