import base64
import json
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ebbline.errors import ConfigurationError, InvalidDataError, MissingInputError
from ebbline.llm import jobs, pieces
from ebbline.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    build_byte_to_unicode_table,
    decode_documents,
    encode_documents,
)
from ebbline.llm.frames import read_corpus_table
from ebbline.llm.pieces import PieceEncoder, resolve_tokenizer_path
from ebbline.llm.token_files import (
    MANIFEST_FILE,
    Shard,
    read_token_files,
    write_token_files,
)
from ebbline.operators.frames import create_small_df
from tests.comparing import to_indexed_pandas, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_CHARACTERS = st.sampled_from(
    " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'sStaΣé\u030112.日🙂"
)
TEXT_LIST_STRATEGY = st.lists(
    st.lists(st.just(" ") | EDGE_CASE_CHARACTERS | st.characters(codec="utf-8")).map(
        "".join
    )
)
LONG_TEXTS = [prose(1, 100_000), "ab" * 20_000]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_rank_file(resolve_tokenizer_path(jobs.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(jobs.BYTE_RANKS_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def word_file():
    return resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def by_words(word_file):
    tokenizer = Tokenizer.from_file(word_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder(word_file):
    return PieceEncoder(lambda: Tokenizer.from_file(word_file))


def test_byte_to_unicode_table_matches_byte_level_alphabet():
    assert sorted(build_byte_to_unicode_table()) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXT_LIST_STRATEGY)
def test_piecewise_encoding_matches_full_text_encoding(
    vocabulary, by_ranks, word_encoder, by_words, texts
):
    text_array = pa.array(texts, pa.string())
    token_ids = vocabulary.encode(text_array)
    assert token_ids.to_pylist() == [by_ranks(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]
    assert word_encoder.encode(text_array).to_pylist() == [
        by_words(text) for text in texts
    ]


def test_piece_cache_eviction_does_not_change_token_ids(
    word_encoder, by_words, monkeypatch
):
    monkeypatch.setattr(pieces, "REMEMBERED_PIECES", 10)
    for text in map(prose, [1, 2, 1]):
        assert word_encoder.encode(pa.array([text])).to_pylist() == [by_words(text)]


def test_documents_round_trip_through_token_ids(spark, vocabulary, by_ranks):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, texts), "token_ids"),
        vocabulary,
        keep=["*"],
    )
    result = to_indexed_pandas(
        decode_documents(encoded_df, vocabulary, keep=["doc_id", "token_ids"])
    )
    assert [list(ids) for ids in result.token_ids] == [
        by_ranks(text or "") for text in texts
    ]
    assert list(result.text) == [text or "" for text in texts]


def test_encoding_handles_null_ids_duplicate_rows_and_invalid_utf8(
    spark, vocabulary, by_ranks
):
    # The last text is intentionally invalid UTF-8.
    docs_df = make_documents_df(spark, ["a b"] * 3, [1, 1, None]).union(
        spark.sql("SELECT 2, string(X'61FF')")
    )
    actual = Counter(
        (doc_id, tuple(ids))
        for doc_id, ids in collect_rows(
            encode_documents(docs_df, vocabulary, ["token_ids"])
        )
    )
    valid_ids = tuple(by_ranks("a b"))
    repaired_ids = tuple(by_ranks("a\N{REPLACEMENT CHARACTER}"))
    assert actual == {(1, valid_ids): 2, (None, valid_ids): 1, (2, repaired_ids): 1}


def test_tokens_that_split_a_character_share_its_offsets(vocabulary):
    texts = pa.array(["", "hello world", "a𝔘b"])
    offsets = vocabulary.offsets(texts, vocabulary.encode(texts)).to_pylist()
    substrings = [
        [text[span["start"] : span["end"]] for span in spans]
        for text, spans in zip(texts.to_pylist(), offsets)
    ]
    assert substrings == [[], ["hello", " world"], ["a", "𝔘", "𝔘", "𝔘", "b"]]


def test_truncated_characters_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary, by_ranks
):
    invalid_sequences = [by_ranks("a𝔘")[:-1], [-1, None, 10**6], None]
    df = create_small_df(
        spark, enumerate(invalid_sequences), "doc_id long, token_ids array<int>"
    )
    decoded = to_indexed_pandas(decode_documents(df, vocabulary))
    assert (
        list(decoded.text) == ["a\ufffd", "\ufffd" * 3, ""]
        and decoded.decoded[0] == "a𝔘".encode()[:-1]
    )


def test_token_files_contain_all_documents_sorted_by_id(
    spark, word_file, by_words, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        *(prose(seed, seed % 40) for seed in range(400)),
    ]
    doc_ids = [None, 5, 5, *(i * 7919 % 1009 - 500 for i in range(3, len(texts)))]
    output_dir = tmp_path / "with space"
    write_token_files(
        with_conflicting_columns(
            make_documents_df(spark, texts, doc_ids), "shard", "tokens"
        ),
        str(output_dir),
        word_file,
        2,
    )

    sorted_docs = sorted(
        zip(doc_ids, texts), key=lambda row: -np.inf if row[0] is None else row[0]
    )
    expected = [[*by_words(text), 2] for _, text in sorted_docs]
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    actual = collect_rows(read_token_files(spark, str(output_dir)))
    assert actual == [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(sorted_docs, offsets, expected)
    ]

    shards = json.loads((output_dir / MANIFEST_FILE).read_text())["shards"]
    memmaps = [
        np.memmap(output_dir / f"{shard['shard']:05d}.tokens", "<u2", "r")
        for shard in shards
    ]
    assert len(shards) > 4 and np.concatenate(memmaps).tolist() == [
        token for tokens in expected for token in tokens
    ]


def test_large_token_ids_are_stored_as_uint32(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"small": 0, "large": 70_000}, "small"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    output_dir = str(tmp_path / "tokens")
    manifest = write_token_files(
        make_documents_df(spark, ["large small"]),
        output_dir,
        str(tmp_path / "tokenizer.json"),
        1,
    )
    assert manifest["dtype"] == "<u4" and collect_rows(
        read_token_files(spark, output_dir)
    ) == [(0, 0, 3, [70_000, 0, 1])]


def test_overwriting_token_files_or_reading_incomplete_files_raises(
    spark, word_file, tmp_path
):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    manifest = write_token_files(
        make_documents_df(spark, ["some words"]), str(tmp_path), word_file, 2
    )
    with pytest.raises(ConfigurationError):
        write_token_files(
            make_documents_df(spark, ["others"]), str(tmp_path), word_file, 2
        )
    (tmp_path / "00000.tokens").write_bytes(b"")
    with pytest.raises(InvalidDataError):
        Shard(str(tmp_path), manifest["shards"][0], manifest["dtype"])


def test_job_checksums_match_reference_tokenizers(
    spark, small_data, by_ranks, by_words
):
    texts = to_indexed_pandas(read_corpus_table(spark, small_data)).text
    round_trip = to_indexed_pandas(jobs.bpe_round_trip(spark, small_data))
    stored = to_indexed_pandas(jobs.binary_tokens(spark, small_data))
    assert list(round_trip.ids_sha256) == [
        sha256(np.array(by_ranks(text), "<u4")).hexdigest() for text in texts
    ]
    assert list(round_trip.decoded_sha256) == [
        sha256(text.encode()).hexdigest() for text in texts
    ]
    assert list(stored.ids_crc32) == [
        crc32(np.array([*by_words(text), 2], "<u4")) for text in texts
    ]
    assert list(stored.start) == list(stored.n_tokens.cumsum() - stored.n_tokens)
