"""Token counts and token files match the tokenizer libraries' output for the full text."""

import json
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmlake.llm import range_coder, token_files, tokenizing
from firmlake.llm.token_counts import read_cached_counts, count_tokens
from firmlake.llm.token_files import (
    read_block_index,
    read_token_files,
    write_token_files,
)
from firmlake.llm.tokenizing import TextEncoder
from firmlake.session import session_settings
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, tokenizer_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

FRAGMENTS = [*" \n\t\r.,'sAΣß1é\u0301\u00a0\u2003\u3000\x1c\x85字"]
FRAGMENTS += ["  ", "'ll", "the", "<|endoftext|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=20)


@cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder(tokenizer_path(name))


@cache
def library(name: str):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_encoder_matches_reference_tokenizer(name, samples):
    ids = encoder(name).encode(pa.array(samples, pa.string()))
    assert [row.tolist() for row in ids] == list(map(library(name), samples))


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2000)
    for seed in range(6):
        text = random_text(seed, 200)
        assert encoder(BYTES).encode(pa.array([text]))[0].tolist() == library(BYTES)(
            text
        )


def test_per_word_encoding_requires_supported_tokenizer(tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTES)).read_bytes())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    modified_encoder = TextEncoder(str(tmp_path / "other.json"))
    assert (
        encoder(BYTES).by_word
        and encoder(WORDS).by_word
        and not modified_encoder.by_word
    )
    assert modified_encoder.version != encoder(BYTES).version


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_counts_tokens_for_edge_case_rows(spark, tmp_path, name):
    rows = [
        *EDGE_CASE_ROWS,
        (6, random_text(1, 30_000), None),
        (7, " a  row\nthat comes\ttwice ", None),
    ]
    docs = documents(spark, rows, clashing=True)
    text_encoder = TextEncoder(tokenizer_path(name))
    doc_texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    assert_same_rows(
        count_tokens(docs, text_encoder, str(tmp_path)).drop("text_hash"),
        [
            (doc_id, len(text.encode()), len(library(name)(text)))
            for doc_id, text in doc_texts
        ],
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_and_get_cache_size(name: str, *samples: str) -> int:
        docs = documents(spark, [(n, text, None) for n, text in enumerate(samples)])
        counts = count_tokens(docs, TextEncoder(tokenizer_path(name)), str(tmp_path))
        assert_same_rows(
            counts.select("n_tokens"), [(len(library(name)(t)),) for t in samples]
        )
        cache_df = spark.read.schema("n_tokens long").parquet(
            str(tmp_path), recursiveFileLookup=True
        )
        return cache_df.count()

    assert run_and_get_cache_size(WORDS) == 0
    assert (
        run_and_get_cache_size(WORDS, "one two", "one two", " one \n two", "three") == 2
    )
    assert run_and_get_cache_size(WORDS, "three", "four five", "one  two") == 3
    assert run_and_get_cache_size(BYTES, "one two", "one  two") == 5
    assert read_cached_counts(spark, encoder(BYTES), str(tmp_path)).count() == 2


@pytest.mark.parametrize("count", [0, 1, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 300, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trip(count, vocabulary):
    ids = np.random.default_rng(count).zipf(1.2, count) % vocabulary
    assert (
        range_coder.decode(range_coder.encode(ids, vocabulary), count, vocabulary)
        == ids
    ).all()


@pytest.mark.parametrize("order", [0, 1, 2])
def test_range_coder_adapts_to_each_context_order(order):
    rng = np.random.default_rng(order)
    next_id_by_context = rng.permutation(64)
    ids = [0, 0]
    for noise_id, draw in zip(rng.integers(0, 64, 200_000), rng.random(200_000)):
        context = [0, ids[-1], (ids[-1] + ids[-2]) % 64][order]
        ids.append(noise_id if draw < 0.1 else next_id_by_context[context])
    # Without a predictive model, each token ID would take six bits.
    assert 8 * len(range_coder.encode(np.array(ids), 64)) / len(ids) < 1.8


def test_range_coder_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([3]), 3)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("token ids")
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(n, 20_000 if n == 50 else n), None) for n in range(10, 90)),
    ]
    docs = documents(spark, rows, clashing=True)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        docs, str(folder), TextEncoder(tokenizer_path(BYTES)), 2, block_ids=1000
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return rows, folder


def test_token_files_round_trip_all_documents_in_order(spark, written):
    rows, folder = written
    actual = collect_tuples(
        read_token_files(read_block_index(spark, str(folder)), str(folder)).sort(
            "start"
        )
    )
    encoded = ((n, [*library(BYTES)(text or ""), 2]) for n, text, _ in rows)
    expected = [(n, np.array(ids, "<u4").tobytes()) for n, ids in encoded]
    assert_same_rows([(doc_id, ids) for doc_id, _, ids in actual], expected)
    assert [row[0] for row in actual] == [
        None,
        None,
        *sorted(n for n, *_ in rows if n is not None),
    ]
    end_offsets = np.cumsum([len(ids) // 4 for *_, ids in actual])
    assert [start for _, start, _ in actual] == [0, *end_offsets[:-1]]
    assert len(list(folder.glob("*.ids"))) > 1


def test_heavily_duplicated_row_is_spread_across_write_tasks(spark, tmp_path):
    docs = documents(spark, [(7, "the same row", None)] * 900)
    folder = str(tmp_path)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, folder, TextEncoder(tokenizer_path(BYTES)), 2)
    tokens_per_doc = len(library(BYTES)("the same row")) + 1
    tokens_df = read_token_files(read_block_index(spark, folder), folder)
    assert_same_rows(
        tokens_df.drop("ids"), [(7, tokens_per_doc * n) for n in range(900)]
    )
    assert len(list(tmp_path.glob("*.ids"))) == 3


def test_duplicate_rows_are_encoded_and_cached_once(spark, tmp_path):
    rows = [(7, "the same row", None)] * 900 + [
        (8, "another", None),
        (9, "another", None),
    ]
    counts = count_tokens(
        documents(spark, rows), TextEncoder(tokenizer_path(BYTES)), str(tmp_path)
    )
    expected = [(n, len(library(BYTES)(text))) for n, text, _ in rows[-3:]]
    assert_same_rows(counts.select("doc_id", "n_tokens"), expected[:1] * 899 + expected)
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2


def test_reads_only_selected_block(spark, written):
    folder = str(written[1])
    block = read_block_index(spark, folder).filter("first_id <= 70 AND 70 <= last_id")
    doc_ids = [doc_id for doc_id, *_ in collect_tuples(read_token_files(block, folder))]
    assert 70 in doc_ids and len(doc_ids) < 15


def test_both_checksums_detect_corruption():
    doc_table = np.array([(7, False, 2000)], token_files._DOC_TABLE_DTYPE)
    # Deliberately corrupt one byte of the encoded data.
    corrupted = bytearray(token_files.pack_block(doc_table, np.arange(2000) ** 2 % 499))
    corrupted[300] ^= 1
    with pytest.raises(ValueError, match="damaged block in here"):
        token_files.unpack_block(bytes(corrupted), "here")
    corrupted[-4:] = zlib.crc32(corrupted[:-4]).to_bytes(4, "little")
    with pytest.raises(ValueError, match="other ids"):
        token_files.unpack_block(bytes(corrupted), "here")


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    folder = str(tmp_path)
    text_encoder = TextEncoder(tokenizer_path(BYTES))
    write_token_files(documents(spark, []), folder, text_encoder, 2)
    assert read_token_files(read_block_index(spark, folder), folder).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), folder, text_encoder, 2)
