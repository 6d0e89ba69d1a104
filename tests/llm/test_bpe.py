import os
import random
import sys
from base64 import b64encode
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionlens.llm import queries
from sessionlens.llm.bpe import backtracking, codec
from sessionlens.llm.bpe.backtracking import BacktrackingEncoder
from sessionlens.llm.bpe.codec import OffsetTable, TextEncoder, decode_ids, encode_texts
from sessionlens.llm.bpe.pieces import character_classes, piece_bounds
from sessionlens.llm.bpe.vocabulary import (
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
    load_ranks,
    load_vocabulary,
)
from sessionlens.llm.tables import read_corpus
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
)

END_OF_TEXT_TOKEN = "<|endoftext|>"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FRAGMENTS = [
    *"ab1 \n\t'.é語\xa0\x85\x1c\u2003\u0301\0",
    "'s",
    "'ll",
    "'re",
    "'S",
    "d",
    "  ",
    "🙂",
    END_OF_TEXT_TOKEN,
    END_OF_TEXT_TOKEN[:7],
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> TextEncoder:
    return TextEncoder(vocabulary, character_classes())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], queries.TOKENIZER_FILE)
    )


def apply_merges_in_order(
    piece: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in piece]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 2**32),
    st.lists(st.text("ab", max_size=30).map(str.encode), max_size=8),
)
def test_backtracking_matches_reference_bpe_for_random_merges(seed, pieces):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    for _ in range(25):
        pair = rng.choice(tokens[:8]), rng.choice(tokens[:8])
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    id_to_token = [*tokens[2:], *(bytes([byte]) for byte in range(256))]

    encoded = BacktrackingEncoder(
        Vocabulary({tok: i for i, tok in enumerate(id_to_token)}, merges, {})
    ).encode(pieces)

    assert [[id_to_token[i] for i in ids] for ids in encoded] == [
        apply_merges_in_order(p, merges) for p in pieces
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_token_ids_match_huggingface(encoder, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected


def test_pre_tokenization_matches_huggingface_for_all_unicode(library):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    sizes = np.diff(piece_bounds(text.encode(), np.array([0]), character_classes()))
    assert sizes.tolist() == [
        len(piece) for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_cache_overflow_does_not_affect_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(backtracking, "MAX_KNOWN_PAIRS", 5)
    monkeypatch.setattr(codec, "MAX_CACHE_BYTES", 100)
    small_cache_encoder = TextEncoder(vocabulary, character_classes())
    for text in map(prose, range(3)):
        assert small_cache_encoder.encode([text.encode()]).to_pylist() == [
            library.encode(text).ids
        ]


@pytest.mark.parametrize("skip_specials", [False, True])
def test_decoding_random_ids_matches_huggingface(vocabulary, library, skip_specials):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 5000, 50_256, 50_257, 99_999], k=size % 9)
        for size in range(3000)
    ]
    decoded = OffsetTable(vocabulary, skip_specials).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=skip_specials
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        f"a {END_OF_TEXT_TOKEN} b",
        "-" * 300_001,
        prose(1, 100_000).replace(" ", ""),
        prose(2, 400_000),
    ]
    corpus_df = make_documents_df(
        spark, [*enumerate(texts), (None, "it's"), (None, "it's")]
    )
    corpus_df = with_conflicting_columns(corpus_df, "ids")

    decoded_df = decode_ids(encode_texts(corpus_df, vocabulary), vocabulary)

    expected = [
        (row.doc_id, row.text or "", library.encode(row.text or "").ids)
        for row in corpus_df.collect()
    ]
    assert [(row.doc_id, row.text, row.ids) for row in decoded_df.collect()] == expected
    assert (
        decoded_df.columns == corpus_df.columns
        and "Exchange" not in get_executed_plan(decoded_df)
    )
    assert (
        decode_ids(encode_texts(corpus_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_handles_invalid_ids_and_malformed_utf8(spark, vocabulary):
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64],)], "ids array<bigint>"
    )
    assert [row.text for row in decode_ids(invalid_ids_df, vocabulary).collect()] == [
        "",
        "a",
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert (
        decode_ids(encode_texts(invalid_utf8_df, vocabulary), vocabulary).first().text
        == "a\ufffd"
    )


def test_special_token_can_be_encoded_as_plain_text(spark, vocabulary, library):
    ids = (
        encode_texts(
            make_documents_from_texts(spark, [END_OF_TEXT_TOKEN]),
            vocabulary,
            specials_as_text=True,
        )
        .first()
        .ids
    )
    assert len(ids) > 1 and library.decode(ids) == END_OF_TEXT_TOKEN


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_recovers_merges_from_ranks(vocabulary):
    recovered = load_ranks(
        "byte_bpe_50k.tiktoken", specials={END_OF_TEXT_TOKEN: 50_256}
    )
    assert (recovered.merges, recovered.specials) == (
        vocabulary.merges,
        vocabulary.specials,
    )


def test_rank_file_encoding_matches_tiktoken(spark, small_dir):
    rank_vocab = load_ranks(
        "byte_bpe_multi_50k.tiktoken", specials={END_OF_TEXT_TOKEN: 50_256}
    )
    reference = tiktoken.Encoding(
        "",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=rank_vocab.tokens,
        special_tokens={END_OF_TEXT_TOKEN: 50_256},
    )
    # Place every token between random neighbours so that the precedence of rare merges is tested too.
    token_texts = [
        END_OF_TEXT_TOKEN,
        *(token.decode(errors="ignore") for token in rank_vocab.tokens),
    ]
    texts = [
        "".join(random.Random(seed).sample(token_texts, len(token_texts)))
        for seed in range(3)
    ]
    texts += [
        row.text or "" for row in read_corpus(spark, small_dir, "documents").collect()
    ]

    actual = codec.round_trip(
        make_documents_from_texts(spark, texts), rank_vocab
    ).collect()

    assert [(row.text, row.ids) for row in actual] == [
        (t, reference.encode(t, allowed_special="all")) for t in texts
    ]


def test_rejects_inconsistent_ranks_and_special_token_id_collisions(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc", b"ab"]
    (tmp_path / "ranks").write_text(
        "".join(
            f"{b64encode(tok).decode()} {rank}\n" for rank, tok in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match="lower rank"):
        load_ranks("ranks", str(tmp_path))
    with pytest.raises(ValueError, match="ordinary tokens"):
        load_ranks("ranks", str(tmp_path), {END_OF_TEXT_TOKEN: 7})


def test_round_trip_digests_match_huggingface(spark, medium_dir, library):
    def compute_digests(doc_id: int, text: str | None) -> tuple:
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        compute_digests(*row[:2])
        for row in read_corpus(spark, medium_dir, "documents").collect()
    ]
    assert_rows_equal(queries.token_round_trip(spark, medium_dir), expected)
