"""Test byte-pair encoding and token counts against the reference tokenizer libraries."""

import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plazaflow.errors import JobError
from plazaflow.llm.arrays import counts_to_offsets
from plazaflow.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from plazaflow.llm.corpus import resolve_tokenizer_path
from plazaflow.llm.merge_trees import MergeRules, merge_words
from plazaflow.llm.pretokens import (
    WORD_PREFIXES,
    PretokenCache,
    encode_texts,
    build_library_encoder,
    read_tokenizer,
)
from plazaflow.llm.token_counts import (
    LengthTable,
    TokenCounter,
    Vocabulary,
    count_tokens,
    build_length_table,
)
from tests.helpers import get_physical_plan, to_sorted_tuples
from tests.llm.texts import (
    clashing_columns_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *" ,.!*Q'\n\r\t\xa0\u2581\u2003\u0301sé1",
    "  ",
    " the",
    "ing",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
    min_size=1,
    max_size=4,
)


@cache
def library(name: str) -> Tokenizer | SentencePieceProcessor:
    path = str(resolve_tokenizer_path(name))
    return (
        SentencePieceProcessor(model_file=path)
        if name == PIECES
        else Tokenizer.from_file(path)
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    if name == PIECES:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    ids = reference_token_ids(name, text)
    return ids, library(name).decode(ids, skip_special_tokens=False)


@cache
def codec(name: str) -> BytePairCodec:
    return BytePairCodec(read_tokenizer(resolve_tokenizer_path(name)))


@cache
def counter(name: str) -> TokenCounter:
    vocabulary = Vocabulary.read(resolve_tokenizer_path(name))
    frequent_pretokens = pa.array([" the", ",", ".", " ", " s"])
    return TokenCounter(
        vocabulary.model,
        *LengthTable.of(
            frequent_pretokens, vocabulary.counter()(frequent_pretokens).to_numpy(), 8
        ),
    )


def test_merge_trees_select_leftmost_lowest_rank_pair():
    rng = random.Random(0)
    rules = {
        (rng.randrange(3 + n // 4), rng.randrange(3 + n // 4)): 3 + n // 2
        for n in range(40)
    }
    ranks = {pair: rank for rank, pair in enumerate(rules)}

    def brute_force_merge(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], n)
            for n, pair in enumerate(zip(word, word[1:], strict=False))
            if pair in ranks
        ]:
            pos = min(candidates)[1]
            word = [*word[:pos], rules[word[pos], word[pos + 1]], *word[pos + 2 :]]
        return word

    words = [rng.choices(range(3), k=size) for size in [*range(70), 500] * 3] + [
        [symbol] * 9 for symbol in range(3)
    ]
    merge_table = MergeRules(
        np.array([(*pair, merged) for pair, merged in rules.items()])
    )
    ids, offsets = merge_words(
        np.array(sum(words, [])),
        counts_to_offsets(np.array([len(word) for word in words])),
        merge_table,
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        brute_force_merge(word) for word in words
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(texts=TEXTS_STRATEGY)
def test_round_trip_matches_reference_tokenizer(name, texts):
    rows = codec(name).round_trip(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in rows] == [
        round_trip(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(texts=TEXTS_STRATEGY)
def test_token_counts_match_reference_tokenizer(name, texts):
    assert counter(name).count(pa.array(texts)).to_pylist() == [
        len(reference_token_ids(name, text)) for text in texts
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encoding_matches_reference_for_latin_character_pairs_after_every_prefix(name):
    characters = [*map(chr, range(0x40, 0x7C, 3)), *map(chr, range(0xA8, 0x102))]
    texts = [
        "".join(
            f"x{prefix}{first}{second} "
            for first in characters
            for second in characters
        )
        for prefix in WORD_PREFIXES
    ]
    expected = [reference_token_ids(name, text) for text in texts]
    assert codec(name).encode(pa.array(texts)).to_pylist() == expected
    assert (
        encode_texts(
            pa.array(texts), build_library_encoder(library(name).to_str())
        ).to_pylist()
        == expected
    )


def test_very_long_word_is_encoded_without_chunking():
    word = generate_text(0, 20_000).replace(" ", "") + "a" * 100_000
    assert codec(WORDS).encode(pa.array([word])).to_pylist() == [
        reference_token_ids(WORDS, word)
    ]


def test_encodes_and_decodes_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "ids", "decoded")
    path = resolve_tokenizer_path(WORDS)
    expected = to_sorted_tuples(
        (doc_id, *round_trip(WORDS, text)) for doc_id, text in make_edge_case_rows()
    )
    for decoded_df in (
        encode_and_decode(docs, path),
        decode_documents(encode_documents(docs, path), path),
    ):
        assert (
            to_sorted_tuples(decoded_df.select("doc_id", "ids", "decoded")) == expected
        )
    assert clashing_columns_preserved(
        encode_and_decode(docs.filter("doc_id = 4"), path)
    )
    assert encode_and_decode(docs.limit(0), path).count() == 0


def test_decoding_skips_null_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 2**40, 65],)], "ids array<bigint>"
    )
    decoded_df = decode_documents(ids_df.coalesce(1), resolve_tokenizer_path(BYTES))
    assert to_sorted_tuples(decoded_df.select("decoded")) == [("",), ("",), ("ab",)]


def test_rejects_tokenizer_configs_that_would_produce_different_ids(spark, tmp_path):
    spec = json.loads(resolve_tokenizer_path(BYTES).read_text())
    docs = documents(spark, [])
    path = tmp_path / "changed.json"
    path.write_text(
        json.dumps(spec | {"normalizer": {"type": "Prepend", "prepend": "x"}})
    )
    with pytest.raises(JobError, match="independently"):
        encode_documents(docs, path)
    path.write_text(
        json.dumps(spec | {"model": spec["model"] | {"ignore_merges": True}})
    )
    with pytest.raises(JobError, match="ignore_merges"):
        encode_documents(docs, path)


@pytest.mark.parametrize(
    ("name", "table_bits"), [(PIECES, 18), (PIECES, 1), (BYTES, 10)]
)
def test_counts_tokens_in_edge_case_rows_for_any_length_table_size(
    spark, name, table_bits
):
    counts_df = count_tokens(
        make_edge_case_documents(spark, "n_tokens", "n_bytes"),
        resolve_tokenizer_path(name),
        table_bits,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        counts_df.select("doc_id", "n_bytes", "n_tokens")
    ) == to_sorted_tuples(expected)
    assert clashing_columns_preserved(counts_df)


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark):
    assert "Exchange" not in get_physical_plan(
        count_tokens(documents(spark, ["a b"]), resolve_tokenizer_path(PIECES))
    )
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(PIECES)).count() == 0
    )


def test_length_table_contains_only_frequent_pretokens(spark):
    docs = documents(
        spark, ["the " * 50 + "incomprehensibilities " * 50 + generate_text(0, 200)]
    )
    table = build_length_table(
        docs, Vocabulary.read(resolve_tokenizer_path(PIECES)), slots=4
    )
    lengths, miss_indices = table.look_up(
        pa.array([" the", " the\0", " incomprehensibilities", " unseen"])
    )
    assert lengths[0] == 1 and miss_indices.tolist() == [1, 2, 3]


def test_length_table_is_built_from_all_documents(spark):
    rare_words = {n * 9_973: f" rare{letter}" for n, letter in enumerate("abcdefgh")}
    docs = documents(spark, [rare_words.get(n, " the") * 2 for n in range(80_000)])
    table = build_length_table(
        docs, Vocabulary.read(resolve_tokenizer_path(PIECES)), slots=1 << 16
    )
    assert table.look_up(pa.array(list(rare_words.values())))[1].tolist() == []


def test_cache_respects_capacity_and_retains_most_used_entries():
    cache_misses = []

    def compute_lengths(pretokens: pa.Array) -> pa.Array:
        cache_misses.extend(pretokens.to_pylist())
        return pc.utf8_length(pretokens)

    pretoken_cache = PretokenCache(compute_lengths, entries=20)
    for batch in range(10):
        words = ["often"] * 3 + generate_text(batch, 15).split()
        assert pretoken_cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
        assert len(pretoken_cache) <= 20
    assert cache_misses.count("often") == 1
