"""Tests that sequence packing preserves each document's token IDs with little padding."""

import os
import random
import struct
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from flagfall.llm import packing, tokenizing
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_docs, generate_text

EOS_TOKEN_ID = 1


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(path or tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def collect_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence), initial=0
        )
        assert [
            chunk.offset for chunk in sequence
        ] == offsets and total_length <= capacity
    return list(sequences.values())


def assert_round_trip(chunks, documents):
    packed_tokens = Counter(
        (chunk.doc_id, chunk.doc_tokens, pos, token)
        for chunk in chunks
        for pos, token in enumerate(
            struct.unpack(f"<{chunk.length}I", chunk.ids), chunk.start
        )
    )
    assert packed_tokens == Counter(
        (row[0], len(ids) + 1, pos, token)
        for row, ids in zip(
            documents, reference_token_ids(row[1] for row in documents), strict=True
        )
        for pos, token in enumerate([*ids, EOS_TOKEN_ID])
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    return [(n, generate_text(n, int(rng.lognormvariate(4, 1.2)))) for n in range(600)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 40)
    rng = random.Random(6)
    parts = [
        "a",
        "Σ",
        "'s",
        "'",
        "7",
        ".",
        " ",
        "\n",
        "\x1c",
        " ",
        "́",
        "<|endoftext|>",
    ]
    encoder = tokenizing.Encoder(tokenizer_file(name))
    for _ in range(4):
        texts = [
            None,
            *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(100)),
        ]
        encoded = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
        assert encoded == reference_token_ids(texts, tokenizer_file(name))


@pytest.mark.parametrize(
    "normalizer", [None, normalizers.NFD(), normalizers.Replace("ß", "ss")]
)
def test_plain_word_encoding_matches_tokenizer_across_normalizers(normalizer, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    path = str(tmp_path / "tokenizer.json")
    if normalizer is not None:
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.Lowercase(), normalizer]
        )
    tokenizer.save(path)
    rng = random.Random(7)
    characters = [chr(code) for code in range(32, 384)]
    texts = [
        "".join(rng.choices(characters, k=n % 5) + rng.choices(".,;:!?'", k=n % 3))
        for n in range(6_000)
    ]
    encoded = [ids.tolist() for ids in tokenizing.Encoder(path).encode(pa.array(texts))]
    assert encoded == reference_token_ids(texts, path)


@pytest.mark.parametrize(("capacity", "classes"), [(2048, 16), (100, 5), (64, 1)])
def test_sequences_have_fixed_chunk_count_per_size_class(
    spark, documents, capacity, classes
):
    docs = make_docs(spark, documents).repartition(3)
    chunks = (
        packing.pack(docs, tokenizer_file(), EOS_TOKEN_ID, capacity, classes)
        .coalesce(1)
        .collect()
    )
    assert_round_trip(chunks, documents)
    sequences = collect_sequences(chunks, capacity)
    for sequence in sequences:
        (size_class,) = {chunk.size_class for chunk in sequence}
        if size_class < classes:
            assert [capacity // chunk.length for chunk in sequence] == [
                size_class
            ] * size_class
    total_tokens = sum(chunk.length for chunk in chunks)
    assert (len(sequences) - 3) * capacity <= 1.03 * total_tokens


def test_documents_are_not_split_when_padding_is_allowed(spark):
    docs = make_docs(spark, [(n, "word " * 700) for n in range(6)]).coalesce(1)
    chunks = packing.pack(docs, tokenizer_file(), EOS_TOKEN_ID, max_waste=1).collect()
    lengths = [
        [chunk.length for chunk in sequence]
        for sequence in collect_sequences(chunks, 2048)
    ]
    assert lengths == [[701, 701]] * 3


def test_packing_is_independent_of_row_order_within_partition(spark, documents):
    forward_chunks, reversed_chunks = (
        packing.pack(
            make_docs(spark, ordered).coalesce(1), tokenizer_file(), EOS_TOKEN_ID
        ).collect()
        for ordered in (documents[:50], documents[49::-1])
    )
    assert forward_chunks == reversed_chunks


def test_packs_all_edge_case_rows(odd_docs):
    chunks = packing.pack(odd_docs, tokenizer_file(), EOS_TOKEN_ID).collect()
    assert_round_trip(chunks, EDGE_CASE_DOCUMENTS)
    assert collect_sequences(chunks, 2048)


def test_empty_input_returns_no_rows(no_docs):
    assert packing.pack(no_docs, tokenizer_file(), EOS_TOKEN_ID).isEmpty()
