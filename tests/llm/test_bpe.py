"""Tests for BPE against the tokenizers library, and for the transducer against its definition."""

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.support import (
    read_corpus_table,
    make_documents,
    random_prose,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import bpe
from tillhouse.llm.bpe_vocabulary import Vocabulary
from tillhouse.llm.bpe_words import split_words
from tillhouse.llm.transducer import Transducer

TEXT_FRAGMENTS = [
    *"a s t re ve ll d m S 7 ½ ٣ ' ' ' . é 中 😀 ́ \U000323b0 the ing <|endoftext|> <|".split(),
    *" ,  ,\n,\t,\r\n,\xa0, ,\x85,\x1c,\0,​".split(","),
]
TEXTS = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS) | strategies.text(max_size=2)
).map("".join)
ENTRIES = strategies.dictionaries(
    strategies.text("abc", max_size=5).map(str.encode),
    strategies.lists(strategies.integers(0, 2), max_size=3).map(tuple),
)


def tokenizer_path(name=bpe.DEFAULT_TOKENIZER):
    return os.path.join(os.environ[bpe.TOKENIZER_FOLDER_VARIABLE], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path())


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(strategies.lists(TEXTS, min_size=1, max_size=6))
@settings(deadline=None, database=None, max_examples=400)
def test_split_and_merge_match_reference_tokenizer(library, vocabulary, texts):
    words, offsets = split_words(pa.array(texts), vocabulary.specials)
    ids_by_word = vocabulary.merge(words).to_pylist()
    actual = [sum(ids_by_word[start:stop], []) for start, stop in pairwise(offsets)]
    assert actual == [encode_with_reference(library, text) for text in texts]


@given(ENTRIES, ENTRIES)
@settings(deadline=None, database=None)
def test_transducer_translates_known_words_and_rejects_others(entries, other_entries):
    words = sorted({*entries, *other_entries})
    accepted, ids = Transducer.compile(entries).translate(pa.array(words, pa.binary()))
    assert accepted.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [list(entries.get(word, ())) for word in words]


def test_transducer_stores_shared_suffixes_once():
    stems = [b"w", b"t", b"b"]
    suffixes = [b"alk", b"alked", b"alking"]
    entries = {
        stem + suffix: (stem_index, 10 + suffix_index)
        for stem_index, stem in enumerate(stems)
        for suffix_index, suffix in enumerate(suffixes)
    }
    # States: start, one before each of a, l and k, one after "alk", one each for e, i and n, end.
    assert len(Transducer.compile(entries).final_outputs) == 9


@pytest.mark.parametrize("lexicon_words", [0, 50, bpe.LEXICON_WORDS])
def test_edge_case_texts_match_reference_for_any_lexicon_size(
    spark, library, lexicon_words
):
    rng = random.Random(0)
    long_word = "".join(rng.choices("abcdeé", k=50_000))
    texts = [
        None,
        "",
        " ",
        "it's <|endoftext|>  done\n",
        "same",
        "same",
        "a" * 70_001,
        long_word,
    ]
    texts.append(random_prose(rng, 400_000))
    docs = with_colliding_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 4, 4, 5, 6, 7])
    )
    codec = bpe.BpeCodec.compile(docs, lexicon_words=lexicon_words)
    actual = codec.decode(
        codec.encode(docs.withColumnRenamed("id", "token_ids"))
    ).toArrow()
    assert len(actual) == len(texts) and set(collect_sorted_rows(actual, "a.b c")) == {
        ("extra",)
    }
    for text, ids, decoded in collect_sorted_rows(
        actual, "text", "token_ids", "decoded"
    ):
        assert (ids, decoded) == (encode_with_reference(library, text), text or "")


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library):
    id_lists = [[], [50256, 15496], [127], [8582, 246], [99_999, 64]]
    codec = bpe.BpeCodec.compile(make_documents(spark, []))
    rows = [*enumerate(id_lists), (5, None), (6, [None, -1, 64])]
    decoded = codec.decode(spark.createDataFrame(rows, "n int, token_ids array<int>"))
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_sorted_rows(decoded, "n", "decoded") == list(
        enumerate([*expected, "", "a"])
    )
    assert codec.round_trip(make_documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(tokenizer_path("word_bpe_49k.json"))


def test_corpus_digests_match_reference_tokenizer(spark, archives, library):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(archives["sample"], "documents"), "doc_id", "text"
    ):
        ids = encode_with_reference(library, text)
        contents = (np.array(ids, "<u4"), text.encode())
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(bpe.bpe_digests(spark, archives["sample"])) == expected
