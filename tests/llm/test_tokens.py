"""Test token IDs against the reference tokenizer and their lossless round trip through files."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tickloom.llm.queries import default_tokenizer
from tickloom.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokens import Encoder
from tickloom.session import session_settings

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sÉß×÷1_\x1f\x85\xa0\u1680\u2003\u205f\u3000Ωя中😀",
    "<|endoftext|>",
    "'ll",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)
RNG = np.random.default_rng(0)


@cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(default_tokenizer()).with_name(name).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(
    text: str | None, eos_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [*encoders(name)[1].encode(text or "", add_special_tokens=False).ids, eos_id]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, token_counts = encoders(name)[0].encode(
        pa.array(["skipped", *texts], pa.string())[1:], 2
    )
    expected = [reference_token_ids(text, 2, name) for text in texts]
    assert (ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [MAX_VOCABULARY - 1],
        [0] * 20_000 + [50_000] + [0] * 513,
        RNG.integers(0, MAX_VOCABULARY, 30_001),
        RNG.zipf(1.3, 200_000) % 50_257,
    ],
    ids=["empty", "one", "constant", "uniform", "skewed"],
)
def test_block_round_trip_preserves_token_ids(ids):
    assert decode_block(encode_block(ids)).tolist() == list(ids)


def test_each_context_order_improves_compression():
    def bits_per_token(ids: np.ndarray) -> float:
        return 8 * len(encode_block(ids)) / len(ids)

    # Each token has many possible successors, but nearly every bigram has only one.
    phrase = RNG.integers(0, 256, 3_000) * 190
    assert bits_per_token(RNG.choice(phrase, 300_000)) < 8.7
    assert bits_per_token(np.tile(np.unique(phrase)[:251], 1_000)) < 0.5
    assert bits_per_token(np.tile(phrase, 100)) < 1.5


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    # The bit flips and truncation are synthetic corruption for this test.
    block = encode_block(RNG.integers(0, 99, 200))
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    flipped_with_valid_crc = flipped_blocks[12][:-4] + zlib.crc32(
        flipped_blocks[12][:-4]
    ).to_bytes(4, "little")
    for corrupt_block in [*flipped_blocks, flipped_with_valid_crc, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="must be below"):
        encode_block([MAX_VOCABULARY])


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [*((500 - n, random_text(n, n)) for n in range(200)), *EDGE_CASE_ROWS]
    output_dir = f"{tmp_path}/ids"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, rows),
            output_dir,
            default_tokenizer(),
            2,
            block_bytes=9_000,
        )
    assert len(set(pq.read_table(output_dir)["part"].to_pylist())) > 3

    actual = collect_rows(read_token_files(spark, output_dir).orderBy("start"))
    doc_ids, offsets, token_counts, token_bytes = zip(*actual)
    assert list(doc_ids) == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert list(offsets) == [0, *np.cumsum(token_counts)[:-1]]
    expected = [
        (doc_id, np.array(reference_token_ids(text, 2), "<u4").tobytes())
        for doc_id, text in rows
    ]
    assert_rows(list(zip(doc_ids, token_bytes)), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), f"{tmp_path}/ids", default_tokenizer(), 2
    )
    assert collect_rows(read_token_files(spark, f"{tmp_path}/ids")) == []
