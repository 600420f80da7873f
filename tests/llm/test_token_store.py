import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    read_table_rows,
    texts,
    read_tokenizer_bytes,
    with_conflicting_columns,
)
from tests.support import assert_rows
from textscreen.llm.files import publish
from textscreen.llm.json_tokenizer import JsonTokenizer
from textscreen.llm.piece_codec import PieceCodec
from textscreen.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from textscreen.llm.queries import WORD_TOKENIZER, token_store_round_trip
from textscreen.llm.token_store import TokenStore

layouts = st.builds(
    PlaneLayout, st.integers(1, 20), st.integers(1, 4), st.sampled_from([1, 8])
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_tokenizer_bytes(WORD_TOKENIZER))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    tokenizer = JsonTokenizer(read_tokenizer_bytes(request.param))
    assert (
        tokenizer.drops_white_space
        == tokenizer.folds_words
        == (request.param == WORD_TOKENIZER)
    )
    return tokenizer, Tokenizer.from_buffer(tokenizer.content)


def make_plane_file(layout, *batches):
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout)
    for batch in batches:
        writer.append(np.array(batch, np.int32))
    writer.finish()
    return sink.getvalue().to_pybytes()


def test_split_transposes_ids_into_byte_and_bit_planes():
    ids = np.array([0x0102, 0x0301])
    assert PlaneLayout().split(ids).tolist() == [[2, 1], [1, 3]]
    bits = PlaneLayout(plane_bits=1).split(ids)[:, 0] >> 6
    assert bits.tolist() == [0b01, 0b10, *[0] * 6, 0b11, 0b01, *[0] * 6]


@given(layouts, st.data())
def test_range_reads_return_written_ids(layout, data):
    max_id = min(256**layout.id_bytes, 2**31) - 1
    batches = data.draw(
        st.lists(st.lists(st.integers(0, max_id), max_size=40), max_size=4)
    )
    ids = sum(batches, [])
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = PlaneReader(pa.BufferReader(make_plane_file(layout, *batches)))
    assert reader.read(start, end - start).tolist() == ids[start:end]


def test_corruption_is_detected_and_other_chunks_remain_readable():
    content = bytearray(make_plane_file(PlaneLayout(chunk_ids=100), range(300)))
    content[20] ^= 1  # Flip a bit to corrupt the first frame.
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.read(150, 100).tolist() == list(range(150, 250))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(IndexError):
        reader.read(299, 2)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))


def test_failed_task_does_not_publish_partial_file(tmp_path):
    uri = (tmp_path / "shard").as_uri()
    with pytest.raises(InterruptedError), publish(uri) as sink:
        sink.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with publish(uri) as sink:
            sink.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"


@settings(deadline=None)
@given(
    batch=st.lists(
        texts | st.from_regex(r"[A-Za-z]+[!-@]*", fullmatch=True), min_size=1
    )
)
def test_ids_match_reference_tokenizer_on_full_texts(both, batch):
    tokenizer, reference = both
    assert tokenizer.encode(pa.array(batch)).to_pylist() == [
        reference.encode(text).ids for text in batch
    ]


def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, library, many_partitions
):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_documents(spark, rows[::-1]))
    tokenizer = JsonTokenizer(read_tokenizer_bytes(WORD_TOKENIZER))
    store = TokenStore.write(
        docs, str(tmp_path / "s"), tokenizer, 2, plane_bits=1, chunk_ids=999
    )
    assert len(list(tmp_path.glob("s/*.planes"))) > 1
    encoded_rows = [
        (doc_id, [*library.encode(text or "").ids, 2]) for doc_id, text in rows
    ]
    expected = [(doc_id, len(ids), ids) for doc_id, ids in encoded_rows]
    assert_rows(store.read().drop("start"), expected)
    index_rows = store.read().drop("ids").orderBy("start").collect()
    assert [row.doc_id for row in index_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in index_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in index_rows])[:-1],
    ]
    assert_rows(store.read(col("doc_id") == 7).drop("start"), [expected[7]])


def test_supports_piece_codec_large_token_ids_and_empty_input(
    spark, tmp_path, piece_model
):
    docs = make_documents(spark, [(1, "some words")])
    codec = PieceCodec(piece_model)
    ids = [*piece_model.processor.encode("some words"), 70_000]
    assert_rows(
        TokenStore.write(docs, f"{tmp_path}/a", codec, 70_000).read(), [(1, 0, 3, ids)]
    )
    assert TokenStore.write(docs.limit(0), f"{tmp_path}/b", codec, 2).read().isEmpty()


def test_all_documents_round_trip(spark, tiny_dir, library):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*library.encode(row["text"]).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert_rows(token_store_round_trip(spark, tiny_dir), expected)
