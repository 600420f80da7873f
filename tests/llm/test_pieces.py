import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    physical_plan,
    read_table_rows,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_rows
from textscreen.llm.batches import WordCache
from textscreen.llm.piece_codec import (
    PieceCodec,
    decode_ids,
    encode_documents,
    encode_text,
)
from textscreen.llm.piece_model import SPACE_MARKER, PieceModel
from textscreen.llm.queries import piece_ids, token_counts
from textscreen.llm.token_counts import TokenCounter, count_tokens
from textscreen.operators.lookups import create_local_dataframe

# Appending this protobuf field to a model file overrides its model type to "unigram".
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"

batches = st.lists(texts, min_size=1, max_size=5)
no_deadline = settings(deadline=None)


@pytest.fixture(scope="module")
def codec(piece_model):
    return PieceCodec(piece_model)


@pytest.fixture(scope="module")
def unigram(piece_model):
    return PieceCodec(PieceModel(piece_model.content + UNIGRAM_MODEL_OVERRIDE))


@pytest.fixture(scope="module")
def counter(piece_model):
    return TokenCounter(piece_model)


@no_deadline
@given(batch=batches)
def test_ids_and_counts_match_sentencepiece(codec, counter, batch):
    expected = codec.model.processor.encode(batch, num_threads=1)
    assert codec.encode(pa.array(batch)).to_pylist() == expected
    assert counter.count(pa.array(batch)).to_pylist() == [len(ids) for ids in expected]


def test_full_vocabulary_and_tied_merges_match_sentencepiece(codec, counter):
    runs = [
        f"a{character * n}b"
        for character in (" ", "-", "=", "a", "𝔘")
        for n in (*range(40), 600)
    ]
    batch = [*codec.model.ids, *runs]
    expected = codec.model.processor.encode(batch)
    assert codec.encode(pa.array(batch)).to_pylist() == expected
    assert counter.count(pa.array(batch)).to_pylist() == [len(ids) for ids in expected]


@no_deadline
@given(word=st.text("aehinrst", min_size=1, max_size=9))
def test_unigram_segmentation_maximizes_score(unigram, word):
    scores = unigram.model.scores

    def compute_best_score(suffix):
        prefixes = [
            suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in scores
        ]
        return max(
            (
                scores[prefix] + compute_best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    pieces = unigram.segment(word)
    assert "".join(pieces) == word and sum(
        map(scores.get, pieces)
    ) == compute_best_score(word)


def test_unigram_model_is_supported_by_codec_but_rejected_by_counter(unigram):
    text = "The weather\nis 𝔘nusual"
    assert unigram.encode(pa.array([text])).to_pylist() == [
        unigram.model.processor.encode(text)
    ]
    with pytest.raises(ValueError, match="BPE"):
        TokenCounter(unigram.model)


def test_full_cache_still_encodes_every_word():
    cache = WordCache(lambda words: [[int(word)] * 2 for word in words], capacity=100)
    for start in range(0, 50, 5):
        numbers = range(start, start + 20)
        encoded = cache.encode(pa.array([[], [str(n) for n in numbers]]))
        assert encoded.to_pylist() == [[], [n for n in numbers for _ in range(2)]]


def test_decodes_control_unknown_and_invalid_ids(spark, piece_model):
    processor = piece_model.processor
    word_id = piece_model.ids[" a"]
    byte_ids = piece_model.byte_ids
    id_lists = [
        [],
        [1],
        [1, word_id, word_id, 2],
        [0, word_id],
        [byte_ids[32], word_id],
    ]
    id_lists.append([byte_ids[0xE2], byte_ids[0x96], word_id])
    expected = [(ids, processor.decode(ids)) for ids in id_lists]
    expected += [(None, None), ([None, -1, 10**6], processor.decode([0, 0, 0]))]
    df = create_local_dataframe(
        spark, [(ids,) for ids, _ in expected], "ids array<int>"
    ).coalesce(1)
    assert_rows(df.select("ids", decode_ids("ids", piece_model)), expected)


def test_handles_edge_case_rows(spark, piece_model):
    rows = make_edge_case_rows(f"a{SPACE_MARKER}b")
    docs = with_conflicting_columns(make_documents(spark, rows)).coalesce(2)
    encoded_rows = [
        (doc_id, text or "", piece_model.processor.encode(text or ""))
        for doc_id, text in rows
    ]
    assert_rows(
        encode_documents(docs, piece_model),
        [
            (doc_id, len(ids), ids, SPACE_MARKER not in text)
            for doc_id, text, ids in encoded_rows
        ],
    )
    assert_rows(
        docs.select(decode_ids(encode_text("text", piece_model), piece_model)),
        [(text.replace(SPACE_MARKER, " "),) for _, text, _ in encoded_rows],
    )
    assert_rows(
        count_tokens(docs, piece_model, limit=2),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 2)
            for doc_id, text, ids in encoded_rows
        ],
    )


def test_handles_empty_input(spark, piece_model):
    assert encode_documents(make_documents(spark, []), piece_model).isEmpty()
    assert count_tokens(make_documents(spark, []), piece_model).isEmpty()


def test_tokenizes_corpus_in_single_python_udf_pass(spark, tiny_dir, piece_model):
    encode = piece_model.processor.encode
    expected_ids = {
        row["doc_id"]: encode(row["text"])
        for row in read_table_rows(tiny_dir, "documents")
    }
    encoded = piece_ids(spark, tiny_dir)
    counts = token_counts(spark, tiny_dir)
    assert [physical_plan(df).count("EvalPython") for df in (encoded, counts)] == [1, 1]
    assert_rows(
        encoded, [(doc_id, len(ids), ids, True) for doc_id, ids in expected_ids.items()]
    )
    assert_rows(
        counts.drop("n_bytes"),
        [(doc_id, len(ids), len(ids) > 4096) for doc_id, ids in expected_ids.items()],
    )
