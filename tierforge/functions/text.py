"""Text normalization for manually entered codes and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    transform,
    trim,
    upper,
)

# Spark's trim removes only ASCII spaces. U+3000 is the highest Unicode whitespace code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_to_null(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(_WHITE_SPACE)), lit(""))


def lower_trim(text: Column) -> Column:
    """Lowercase ``text`` and trim surrounding spaces, preserving accents."""
    return lower(trim(text))


def plain_name(name: Column) -> Column:
    """Return the lowercased, trimmed part of ``name`` before the first comma, or null if empty."""
    return nullif(lower_trim(substring_index(name, ",", 1)), lit(""))


def spelling_keys(text: Column) -> Column:
    """Return the sorted, distinct fuzzy-matching keys for the words in ``text``.

    A key is the word's uppercase consonants, or the whole word if none remain. Consonant keys
    tolerate differences in case, accents, vowels, doubled letters and silent h.
    """

    def to_spelling_key(word: Column) -> Column:
        consonants = regexp_replace(word, r"[AEIOUYHÀ-ÆÈ-ÏÒ-ÖØ-Ý\p{M}]", "")
        return coalesce(
            nullif(regexp_replace(consonants, r"(\D)(?=\1)", ""), lit("")), word
        )

    words = regexp_extract_all(upper(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(transform(words, to_spelling_key)))
