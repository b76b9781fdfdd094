"""Text cleaning and tokenization for posts and training messages."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    transform,
    trim,
)

from tickertone.functions.arrays import bind_once

_SPACE = r"\p{IsWhite_Space}"
_WORD_CHARACTER = r"\p{L}\p{N}_"
_URL = rf"(?:https?://|www\.)[^{_SPACE}]"

# Lookup table for ``bytes.translate`` that maps every non-word ASCII character to a space.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "_" else ord(" ")
    for byte in range(256)
)


def _apply_replacements(text: Column | str, *replacements: tuple[str, str]) -> Column:
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def clean_social(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII words and cashtags, removing URLs, mentions and the # of hashtags."""
    cleaned = _apply_replacements(
        text,
        (f"{_URL}+", " "),
        (r"@\w+", " "),
        (r"#(?=\w)", ""),
        ("[^A-Za-z0-9$]+", " "),
    )
    return lower(trim(cleaned))


def has_content(text: Column | str) -> Column:
    """Check whether ``clean_social`` would return non-empty text, short-circuiting at the first retained character."""
    mention_pattern = rf"@(?:(?!{_URL})\w)++"
    return rlike(
        text, lit(rf"^(?:{_URL}++|{mention_pattern}|[^A-Za-z0-9$])*+[A-Za-z0-9$]")
    )


def clean_financial(text: Column | str) -> Column:
    """Lowercase text and remove URLs, cashtags and punctuation, keeping ! and ? because they carry sentiment."""
    cleaned = _apply_replacements(
        text,
        ("https?://[a-z!$-_]+", ""),
        (r"\$[A-Z]{1,5}", ""),
        (f"{_SPACE}+", " "),
        (f"[^ !?{_WORD_CHARACTER}]+", ""),
    )
    return trim(lower(cleaned))


def tokenize_alphabetic(text: Column | str) -> Column:
    """Extract lowercase tokens of three or more letters (a-z) after removing URLs, mentions and hashtags."""
    cleaned = _apply_replacements(
        lower(text),
        (f"(?:http|www)[^{_SPACE}]+", ""),
        (f"[@#][{_WORD_CHARACTER}]+", ""),
        (f"[^a-z{_SPACE}]+", ""),
    )
    return regexp_extract_all(cleaned, lit("[a-z]{3,}"), 0)


def tokenize_whitespace(text: Column | str) -> Column:
    """Lowercase, split on whitespace and trim ASCII punctuation from each token. Preserves emoji and contractions."""
    segment_pattern = rf"[^\p{{Punct}}{_SPACE}]++"
    return regexp_extract_all(
        lower(text), lit(rf"{segment_pattern}(?:\p{{Punct}}++{segment_pattern})*+"), 0
    )


def tokenize_words(text: Column | str) -> Column:
    """Extract tokens of two or more Unicode letters, numbers or underscores."""
    return regexp_extract_all(text, lit(f"[{_WORD_CHARACTER}]{{2,}}"), 0)


def tokenize_unaccented(text: Column, without: Sequence[str] = ()) -> Column:
    """Tokenize like ``tokenize_words`` after NFKD normalization and removal of combining marks.

    Stop words listed in ``without`` are dropped. This uses an Arrow UDF because Spark has no Unicode normalization
    function. Arrow also splits whole batches much faster.
    """

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(texts.filter(is_non_ascii), "NFKD"), r"\p{M}+", ""
        )
        cleaned = pc.replace_substring_regex(
            unaccented, rf"[^\x00-\x7F{_WORD_CHARACTER}]+", " "
        )
        texts = pc.replace_with_mask(texts, is_non_ascii, cleaned)
        *layout_buffers, data_buffer = texts.buffers()
        buffers = [
            *layout_buffers,
            pa.py_buffer(bytes(data_buffer or b"").translate(_WORD_BYTE_TABLE)),
        ]
        word_lists = pc.split_pattern(
            pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset),
            " ",
        )
        words = word_lists.flatten()
        raw_offsets = np.append(
            0, word_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        keep_mask = pc.and_not(
            pc.greater(pc.utf8_length(words), 1),
            pc.is_in(words, pa.array(without, words.type)),
        )
        offsets = np.append(0, keep_mask.to_numpy(zero_copy_only=False).cumsum())[
            raw_offsets
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), words.filter(keep_mask), mask=texts.is_null()
        )

    return tokenize(text)


def ngrams(tokens: Column, max_n: int = 2) -> Column:
    """Return the tokens followed by all space-joined n-grams of length 2 to ``max_n``."""

    def build_ngrams(words: Column, n: int) -> Column:
        first_words = F.slice(words, 1, greatest(size(words) - (n - 1), lit(0)))
        return transform(
            first_words,
            lambda word, i: concat_ws(
                " ", word, *[get(words, i + offset) for offset in range(1, n)]
            ),
        )

    return bind_once(
        tokens,
        lambda words: concat(
            words, *[build_ngrams(words, n) for n in range(2, max_n + 1)]
        ),
    )


def tokenize_raw(text: Column | str) -> Column:
    """Extract lowercase word tokens from uncleaned text."""
    return tokenize_words(lower(text))
