"""Count byte-level BPE tokens without materializing them."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiplag.llm.columns import BoundedCache, map_slices, text_or_empty
from shiplag.llm.vocabulary import Vocabulary, read_byte_bpe
from shiplag.llm.words import WordSplitter


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add each text's untruncated token count for the given tokenizer file, without a shuffle.

    A word's token count is its byte length minus the number of merges applied. Special tokens in
    the text count as one token each, and none are added. Null or empty text has a count of 0.
    """
    bpe_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_byte_bpe(tokenizer_path)
    )
    counts = map_slices(
        text_or_empty(text),
        lambda: _build_token_counter(Vocabulary(bpe_broadcast.value)),
        "long",
    )
    return docs.withColumn(output, counts)


def _build_token_counter(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    def count_word_tokens(word: str) -> int:
        if word in vocabulary.special:
            return 1
        word_bytes = word.encode()
        return len(word_bytes) - vocabulary.merge(vocabulary.symbols(word_bytes))

    split_words = WordSplitter(vocabulary.special)
    count_cached = BoundedCache(count_word_tokens).__getitem__

    def count_tokens(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts.to_pylist())
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        tokens_per_word = np.fromiter(map(count_cached, distinct_words), np.int64)[
            words.indices.to_numpy()
        ]
        return pa.array(np.diff(np.append(0, tokens_per_word.cumsum())[offsets]))

    return count_tokens
