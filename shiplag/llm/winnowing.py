"""Document fingerprinting by winnowing, using only built-in Spark functions.

Every n-gram of ``gram`` words gets a rolling hash, and each window of ``window`` consecutive hashes
selects its minimum, the rightmost on a tie (Schleimer, Wilkerson and Aiken, 2003). Two texts that
share ``gram + window - 1`` consecutive words are guaranteed to share a selected hash, whose
positions locate the match. Sequences of fewer than ``gram`` words match only as whole texts.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.llm.columns import text_or_empty
from shiplag.operators.joins import lookup_join

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u9FFF"
WORD = rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"

# Appending to an array copies it, so the rolling hash restarts after this many steps.
ROLL_LENGTH = 16


def winnow(text: Column | str, gram: int = 5, window: int = 4) -> Column:
    """Return a text's fingerprint: each selected ``hash`` and its zero-based word ``position``.

    Case and the amount of whitespace are ignored. A text shorter than ``gram`` words is one n-gram,
    and fewer than ``window`` n-grams form one window. A null or wordless text gives an empty array.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1.")
    words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(WORD), 0)
    hashes = _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda w: gram_hashes(w, gram),
    )
    return _let(hashes, lambda ngram_hashes: window_minima(ngram_hashes, window))


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    gram: int = 5,
    window: int = 4,
) -> DataFrame:
    """Add a column with each row's ``winnow`` fingerprint. Requires no shuffle."""
    return docs.withColumn(output, winnow(text, gram, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""

    def jaccard(sets: Column) -> Column:
        total = F.size(sets["one"]) + F.size(sets["other"])
        return _let(
            F.size(F.array_union(sets["one"], sets["other"])),
            lambda union_size: F.coalesce(
                F.try_divide(total - union_size, union_size), F.lit(1.0)
            ),
        )

    left = F.array_distinct(left["hash"])
    right = F.array_distinct(right["hash"])
    return _let(F.struct(left.alias("one"), right.alias("other")), jaccard)


def find_duplicate_passages(
    docs: DataFrame, id_col: str = "doc_id", fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Find passages that also occur in a document with a smaller id.

    Each row holds ``id_col`` and ``position``, plus the ``source_id`` and ``source_position`` of
    the first occurrence of that ``hash``. Rows with a null id are dropped.
    """
    hashes = docs.select(F.col(id_col).alias("id"), F.inline(fingerprint_col)).dropna()
    sources = hashes.groupBy("hash").agg(
        F.min(F.struct("id", "position")).alias("source")
    )
    duplicates = lookup_join(hashes, sources, "hash").where(
        F.col("id") != F.col("source.id")
    )
    return duplicates.select(
        F.col("id").alias(id_col),
        "position",
        "hash",
        F.col("source.id").alias("source_id"),
        F.col("source.position").alias("source_position"),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal ``position:HASH`` pairs."""
    pairs = F.transform(
        fingerprint,
        lambda pair: F.concat(F.hex(pair["position"]), F.lit(":"), F.hex(pair["hash"])),
    )
    return F.array_join(pairs, " ")


def gram_hashes(words: Column, gram: int) -> Column:
    """Compute the cyclic-polynomial hash of every ``gram`` consecutive word hashes.

    Each hash is derived from the previous one: rotate left by one bit, XOR out the outgoing word
    and XOR in the incoming word.
    """
    last_start = F.size(words) - gram

    def initial_hash(start: Column) -> Column:
        padded = (
            F.coalesce(F.get(words, start + i), F.lit(0)) for i in reversed(range(gram))
        )
        terms = (_rotate_left(word, shift) for shift, word in enumerate(padded))
        return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

    def append_next_hash(hashes: Column, pos: Column) -> Column:
        base = _rotate_left(F.element_at(hashes, -1), 1).bitwiseXOR(
            _rotate_left(words[pos], gram)
        )
        return F.array_append(hashes, base.bitwiseXOR(words[pos + gram]))

    def hash_chunk(start: Column) -> Column:
        steps = F.greatest(
            F.least(last_start - start, F.lit(ROLL_LENGTH - 1)), F.lit(0)
        )
        outgoing_positions = F.slice(F.sequence(start, start + ROLL_LENGTH), 1, steps)
        return F.aggregate(
            outgoing_positions, F.array(initial_hash(start)), append_next_hash
        )

    starts = F.sequence(F.lit(0), F.greatest(last_start, F.lit(0)), F.lit(ROLL_LENGTH))
    return F.when(
        F.size(words) > 0, F.flatten(F.transform(starts, hash_chunk))
    ).otherwise(words)


def window_minima(hashes: Column, window: int) -> Column:
    """Return the position and hash of each window's rightmost minimum, deduplicated by position."""
    size = F.size(hashes)

    def rightmost_minimum(_: Column, start: Column) -> Column:
        reversed_window = F.array(
            *(F.get(hashes, start + i) for i in reversed(range(window)))
        )
        offset = _let(
            reversed_window,
            lambda values: F.array_position(values, F.array_min(values)),
        )
        return (start + window - offset).cast("int")

    windows = F.slice(hashes, 1, F.greatest(size - window + 1, F.lit(1)))
    positions = F.array_distinct(F.transform(windows, rightmost_minimum))
    return F.transform(
        positions, lambda i: F.struct(i.alias("position"), hashes[i].alias("hash"))
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits % 64).bitwiseOR(
        F.shiftrightunsigned(value, -bits % 64)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
