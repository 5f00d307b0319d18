"""Byte-level BPE encoding and decoding, with the same results as the tokenizers library.

Spark computes word frequencies for the corpus. The most frequent words are encoded once and
compiled into a transducer (the lexicon), which executors memory-map. Encoding looks up each word's
token ids in the lexicon and falls back to BPE merging on a miss. The lexicon therefore affects
performance but never the output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from tillhouse.llm import arrays
from tillhouse.llm.batches import (
    Columns,
    map_batches,
    aggregate_counts,
    slice_text_batches,
    with_computed_columns,
)
from tillhouse.llm.bpe_vocabulary import Vocabulary
from tillhouse.llm.bpe_words import split_words
from tillhouse.llm.shipping import MappedArrays
from tillhouse.llm.tables import most_frequent, read_table, as_valid_text
from tillhouse.llm.transducer import Transducer
from tillhouse.session import materialize_as_table

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
LEXICON_WORDS = 100_000
_LEXICON_WORD_BYTES = 32
# Each distinct word is looked up once per slice, so larger slices amortize the lookup cost.
_ENCODING_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder backed by a vocabulary and a lexicon of frequent corpus words."""

    vocabulary: Broadcast[Vocabulary]
    lexicon: MappedArrays

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        lexicon_words: int = LEXICON_WORDS,
        text_column: str = "text",
    ) -> BpeCodec:
        """Build a codec, precompiling up to ``lexicon_words`` of the corpus's most frequent words.

        The tokenizer file is read on the driver. It defaults to ``byte_bpe_50k.json`` in the
        directory set by ``TOKENIZER_DIR``. An empty corpus produces an empty lexicon.
        """
        spark = docs.sparkSession
        if tokenizer_path is None:
            tokenizer_path = os.path.join(
                os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER
            )
        vocabulary = Vocabulary.load(tokenizer_path)
        counts = _count_words(
            docs.select(as_valid_text(text_column).alias("text")), vocabulary.specials
        )
        top_words = most_frequent(materialize_as_table(counts), lexicon_words)
        words = top_words.toArrow()["word"].combine_chunks()
        token_ids = map(tuple, vocabulary.merge(words).to_pylist())
        lexicon = Transducer.compile(
            dict(zip(words.to_pylist(), token_ids, strict=True))
        )
        return cls(
            spark.sparkContext.broadcast(vocabulary),
            MappedArrays.ship(spark, "lexicon", lexicon._asdict()),
        )

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Tokenize each text into ``token_ids``, replacing any existing column of that name.

        Null or empty text produces an empty list. No special tokens are added, but any that appear
        in the text map to their ids. Rows are encoded independently, without truncation or
        deduplication.
        """
        source = as_valid_text(text_column)
        schema = "token_ids array<int>"
        return with_computed_columns(
            docs, source, schema, self._encode, _ENCODING_SLICE_BYTES
        )

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Decode token ids into ``decoded``, replacing any existing column of that name.

        Special tokens are included in the output. Null lists, null ids and unknown ids decode to
        empty strings, and invalid UTF-8 is replaced with U+FFFD.
        """
        return with_computed_columns(
            df, col(ids_column), "decoded string", self._decode
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

        The ids are packed as little-endian unsigned 32-bit integers, ready for a training shard.
        """
        source = as_valid_text(text_column)
        schema = "n_tokens long, packed_ids binary, decoded string"
        return with_computed_columns(
            docs, source, schema, self._round_trip, _ENCODING_SLICE_BYTES
        )

    def _round_trip(self, texts: pa.Array) -> Columns:
        id_lists = self._encode(texts)["token_ids"]
        ids, offsets = _flatten_ids(id_lists)
        packed = arrays.bytes_to_arrow(ids.astype("<u4").view(np.uint8), 4 * offsets)
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": packed,
            **self._decode(id_lists),
        }

    def _encode(self, texts: pa.Array) -> Columns:
        vocabulary = self.vocabulary.value
        words, offsets = split_words(texts, vocabulary.specials)
        words = words.dictionary_encode()
        in_lexicon, lexicon_ids = Transducer(**self.lexicon.open()).translate(
            words.dictionary
        )
        misses = np.flatnonzero(~in_lexicon)
        ids = pa.concat_arrays(
            [lexicon_ids, vocabulary.merge(words.dictionary.take(misses))]
        )
        row_indices = np.arange(len(in_lexicon))
        row_indices[misses] = len(in_lexicon) + np.arange(len(misses))
        ids_by_word = ids.take(row_indices[words.indices.to_numpy()])
        return {
            "token_ids": arrays.lists(
                ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets]
            )
        }

    def _decode(self, id_lists: pa.Array) -> Columns:
        tokens = self.vocabulary.value.tokens
        ids, offsets = _flatten_ids(id_lists)
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
        data, token_offsets = arrays.arrow_to_bytes(
            tokens.take(valid_ids).fill_null(b"")
        )
        byte_strings = arrays.bytes_to_arrow(data, token_offsets[offsets]).to_pylist()
        return {"decoded": [text.decode(errors="replace") for text in byte_strings]}


def _count_words(texts: DataFrame, special_tokens: dict[bytes, int]) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            counts = pc.value_counts(split_words(batch["text"], special_tokens)[0])
            sizes = pc.binary_length(counts.field("values"))
            counts = counts.filter(pc.less_equal(sizes, _LEXICON_WORD_BYTES))
            yield {"word": counts.field("values"), "count": counts.field("counts")}

    counts = map_batches(
        texts,
        "word binary, count long",
        lambda batches: aggregate_counts(count_words(batches)),
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return id_lists.flatten().fill_null(-1).to_numpy(), arrays.sizes_to_offsets(sizes)


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = BpeCodec.compile(docs).round_trip(docs)
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
