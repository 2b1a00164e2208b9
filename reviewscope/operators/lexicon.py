"""Lexicon sentiment: a compound score in [-1, 1] from word valences.

The scoring rule: sum the valences of tokens found in the lexicon, flipping
the sign of a token when one of the three tokens before it is a negator,
then normalise with s / sqrt(s^2 + alpha) (Hutto & Gilbert, 2014).

The final arithmetic is a native column expression. Tokenising and the sum run on
whole Arrow batches of texts: Spark has no hash lookup inside expressions (a map
value is scanned linearly and lambdas are interpreted), while Arrow finds all tokens
of a batch by hash, and only sums go back. The lexicon is a small fixed table,
checked against a size bound and broadcast once.
"""

from __future__ import annotations

import string
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.labels import text_sentiment_label
from reviewscope.operators.review_texts import split_words

# The scorer runs in tasks; ship its code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words that flip the valence of a sentiment word up to three tokens after them.
NEGATORS = ("not", "no", "never", "cannot", "isn't", "don't", "doesn't", "won't", "can't", "didn't")
NEGATION_SPAN = 3
NORMALIZATION_ALPHA = 15.0

# Tokens: maximal runs of letters, digits and straight apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{N}']+"
NO_TOKEN_PATTERN = r"[^\p{L}\p{N}']+"
# The same for ASCII texts: all other bytes become spaces.
_TOKEN_BYTES = bytes(byte if chr(byte) in f"{string.ascii_lowercase}{string.digits}'" else ord(" ") for byte in range(256))

# Upper bound on lexicon rows broadcast to tasks.
MAX_LEXICON_WORDS = 500_000


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))


def load_lexicon(lexicon: DataFrame) -> dict[str, float]:
    """The lexicon as a dict, after checking it is within the broadcast bound."""
    rows = lexicon.select(F.lower("word").alias("w"), "valence").limit(MAX_LEXICON_WORDS + 1).collect()
    if len(rows) > MAX_LEXICON_WORDS:
        raise ValueError(f"lexicon holds more than {MAX_LEXICON_WORDS} words")
    return {r.w: float(r.valence) for r in rows}


def token_lists(texts: pa.Array) -> pa.Array:
    """The tokens of each text, as :func:`tokens` finds them, and perhaps empty ones at its ends."""
    lowered = pa.array([(text or b"").decode(errors="replace").lower() for text in texts.cast(pa.binary()).to_pylist()], pa.string())
    return pc.split_pattern_regex(lowered, pattern=NO_TOKEN_PATTERN)


def valence_sums(lists: pa.Array, words: pa.Array, valences: np.ndarray) -> np.ndarray:
    """Signed valence sum of each token list (null counts as no tokens)."""
    flat = lists.flatten()
    row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    place = pc.fill_null(pc.index_in(flat, value_set=words), -1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(place >= 0)
    negates = pc.is_in(flat, value_set=pa.array(NEGATORS, flat.type)).to_numpy(zero_copy_only=False)
    flipped = np.zeros(len(at), dtype=bool)
    for back in range(1, NEGATION_SPAN + 1):
        before = np.maximum(at - back, 0)
        flipped |= (at >= back) & (row[before] == row[at]) & negates[before]
    valence = valences[place[at]]
    return np.bincount(row[at], weights=np.where(flipped, -valence, valence), minlength=len(lists))


def _sum_udf(bc):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        words, valences = bc.value
        sums = np.zeros(len(texts))
        # Most texts are ASCII, which needs no regular expression.
        plain = pc.fill_null(pc.string_is_ascii(texts), True)
        for own, lists in ((plain, split_words(texts.filter(plain), _TOKEN_BYTES)), (pc.invert(plain), token_lists(texts.filter(pc.invert(plain))))):
            sums[own.to_numpy(zero_copy_only=False)] = valence_sums(lists, pa.array(words, lists.type.value_type), valences)
        return pa.array(sums, pa.float64())

    return score


def with_lexicon_sentiment(df: DataFrame, text_col: str, lexicon: DataFrame,
                           score_col: str = "text_sentiment_score",
                           label_col: str = "text_sentiment_label") -> DataFrame:
    """Add the compound score and its label for the cleaned text in ``text_col``."""
    valences = load_lexicon(lexicon)
    bc = df.sparkSession.sparkContext.broadcast((list(valences), np.array(list(valences.values()), dtype=np.float64)))
    total = _sum_udf(bc)(F.col(text_col))
    compound = total / F.sqrt(total * total + F.lit(NORMALIZATION_ALPHA))
    score = F.when(F.col(text_col) == "", F.lit(0.0)).otherwise(compound)
    return (df.withColumn(score_col, score)
            .withColumn(label_col, text_sentiment_label(F.col(score_col), F.col(text_col))))
