"""Test token files against the reference tokenizer, and the codec with round trips."""

import os
import shutil
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from footfall.llm import reports, stream_vbyte
from footfall.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_frames,
    read_tokens,
    write_tokens,
)
from footfall.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    TextGenerator,
    get_texts_by_id,
    documents,
    read_sample_table,
    with_edge_case_rows,
)

FRAGMENTS = [
    *"  \n\n\t\r.,'!<|>1é日  \u0085\x1c\x7f",
    "a",
    "s",
    "ll",
    "The",
    "<|endoftext|>",
]


def read_tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_file())


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer_file(request.param)
    return Tokenizer.from_str(tokenizer_json), TextEncoder(
        tokenizer_json, remembered_bytes=500
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(250, 260), max_size=50))
def test_stream_vbyte_round_trips_integers(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert len(data) == sum(max((value.bit_length() + 7) // 8, 1) for value in values)
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00, 0], list(range(1, 12)))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_full_text_tokenization(encoders, texts):
    reference, encoder = encoders
    ids = encoder.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[row].tolist() for row in range(len(texts))] == expected


@pytest.mark.parametrize("following", ["", "a", ".", " a", "\n"])
def test_token_ids_are_independent_of_adjacent_texts(encoders, following):
    reference, encoder = encoders
    short_texts = map("".join, product(["", *" \n\t'.s1é"], repeat=4))
    texts = [item for text in short_texts for item in (text, following)]
    ids = encoder.encode(pa.array(texts))
    for row, text in enumerate(texts):
        assert (
            ids[row].tolist() == reference.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_files_round_trip_in_id_order(spark, with_settings, tokenizer, tmp_path):
    generator = TextGenerator(1)
    rows = with_edge_case_rows(generator.prose(2) for _ in range(60))[::-1]
    output_dir = tmp_path / "token files"
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(documents(spark, rows), str(output_dir))
    expected = {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in get_texts_by_id(rows).items()
    }

    files = sorted(output_dir.glob("*.svb"))
    frames = [frame for file in files for frame in read_frames(file.as_uri())]
    assert len(files) > 1
    assert np.concatenate([doc_ids for doc_ids, _ in frames]).tolist() == list(expected)
    counts = np.bincount(np.concatenate([ranks.values for _, ranks in frames]))
    assert (np.diff(counts) <= 0).all()
    framing_bytes = sum(
        20 + 16 * len(ranks) + (len(ranks.values) + 3) // 4 for _, ranks in frames
    )
    data_bytes = counts[:256].sum() + 2 * counts[256:].sum()
    assert sum(file.stat().st_size for file in files) == framing_bytes + data_bytes

    # Simulate an orphan file left by a task attempt on a lost executor.
    shutil.copy(files[0], output_dir / "part-000000-999999.svb")
    stored = sorted(read_tokens(spark, str(output_dir)).collect())
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in stored
    } == expected
    assert [row.start for row in stored] == [
        0,
        *accumulate(map(len, expected.values())),
    ][:-1]


def test_empty_table_round_trips_and_output_is_not_overwritten(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path))


def test_report_matches_tokenizer_on_sample_data(spark, sample_dir, tokenizer):
    expected, offset = [], 0
    for doc in sorted(
        read_sample_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*tokenizer.encode(doc["text"] or "").ids, 2], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert (
        sorted(map(tuple, reports.token_files(spark, sample_dir).collect())) == expected
    )
