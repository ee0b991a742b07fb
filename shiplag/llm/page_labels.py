"""Weak labels for crawled pages, used to learn which URLs are not worth fetching."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words typical of gambling, pharmacy, loan and adult spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
)

MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


def looks_like_spam(
    html: str = "html", min_words: int = 30, spam_words: Sequence[str] = SPAM_WORDS
) -> Column:
    """Flag pages whose visible text has fewer than ``min_words`` words or contains a spam word.

    Returns null for null HTML. The heuristic is too noisy to filter individual pages, but is
    reliable when aggregated over a section of a site.
    """
    visible_text = F.lower(F.regexp_replace(html, MARKUP_PATTERN, " "))
    visible_words = F.regexp_extract_all(visible_text, F.lit(r"\p{L}+"), 0)
    blocklist = F.lit(list(spam_words)).cast("array<string>")
    # Wrap the words in a single-element array so the extraction runs once for both conditions.
    return F.exists(
        F.array(visible_words),
        lambda words: (F.array_size(words) < min_words)
        | F.arrays_overlap(words, blocklist),
    )
