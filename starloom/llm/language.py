"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a language or text, sorted by descending count and then by code point.
Each text is assigned the language whose profile has the smallest out-of-place distance from its own. N-grams are one
to three characters long and are extracted from lowercased runs of letters, padded with a space on each side.
"""

import functools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from starloom.llm.arrays import expand_groups, find_runs
from starloom.llm.blocks import with_kernel_columns, flat_map_blocks
from starloom.operators.lookups import top_per_key

Profiles = Mapping[str, Sequence[str]]

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2_000
TEXT_PROFILE_SIZE = 400
MAX_LANGUAGES = 500

_BLOCK_BYTES = 2**19
_SPACE = ord(" ")

# An n-gram is packed into one integer, with its first character in the highest bits.
_NGRAM_BIT_SHIFTS = (42, 21, 0)
_CODE_POINTS = 2**21


def train_language_profiles(
    examples: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> Profiles:
    """Return the `size` most frequent n-grams for each `lang`, counted over the full text of all its examples.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time. Profiles are sent
    to every task, so more than `MAX_LANGUAGES` languages raises a `ValueError`.
    """
    labeled = examples.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    if labeled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    partial_counts = flat_map_blocks(
        labeled,
        _count_ngrams_by_language,
        "lang string, ngram long, count long",
        _BLOCK_BYTES,
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    ranked = top_per_key(counts, ["lang"], [desc("count"), "ngram"], size, "rank")
    ngrams_by_lang = ranked.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "ngram")))["ngram"]
    )
    return {
        lang: [_unpack_ngram(ngram) for ngram in ngrams]
        for lang, ngrams in sorted(ngrams_by_lang.collect())
    }


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = TEXT_PROFILE_SIZE
) -> DataFrame:
    """Add `lang_pred`, the language closest to the `size` most frequent n-grams of the full text, and its `score`.

    An n-gram's out-of-place distance is the difference between its two ranks, or the maximum distance if it is missing
    from the language profile. The score is 1 minus the mean distance divided by that maximum. Ties are broken by
    language name. Null texts and texts with no letters get `und` with score 0, as do all texts if `profiles` is empty.
    """
    languages = sorted(profiles)
    packed_profiles = [
        pa.array(map(_pack_ngram, profiles[lang]), pa.int64()) for lang in languages
    ]
    kernel = functools.partial(_find_closest_language, languages, packed_profiles, size)
    return with_kernel_columns(
        docs, kernel, "lang_pred string, score double", "text", block_bytes=_BLOCK_BYTES
    )


def _count_ngrams_by_language(languages: pa.Array, texts: pa.Array) -> tuple:
    encoded_languages = languages.dictionary_encode()
    ngrams, language_idx, ngram_idx, counts = _count_ngrams(
        texts, encoded_languages.indices.to_numpy()
    )
    return encoded_languages.dictionary.take(language_idx), ngrams[ngram_idx], counts


def _find_closest_language(
    languages: list[str], profiles: list[pa.Array], size: int, texts: pa.Array
) -> tuple:
    ngrams, text_idx, ngram_idx, counts = _count_ngrams(texts, np.arange(len(texts)))
    rank_order = np.argsort(
        text_idx * (counts.max(initial=0) + 1) - counts, kind="stable"
    )
    _, text_ranks = expand_groups(np.bincount(text_idx))
    top_idx = rank_order[text_ranks < size]
    text_idx = text_idx[top_idx]
    ngram_idx = ngram_idx[top_idx]
    text_ranks = text_ranks[text_ranks < size]

    max_distance = max([size, *map(len, profiles)])
    text_profile_sizes = np.bincount(text_idx, minlength=len(texts))
    scores = [np.where(text_profile_sizes > 0, -1.0, 0.0)]
    for profile in profiles:
        language_ranks = (
            pc.index_in(ngrams, value_set=profile)
            .fill_null(2 * max_distance)
            .to_numpy()
        )
        similarity = max_distance - np.minimum(
            np.abs(language_ranks[ngram_idx] - text_ranks), max_distance
        )
        scores.append(
            np.bincount(text_idx, similarity, len(texts))
            / (max_distance * np.maximum(text_profile_sizes, 1))
        )
    return pa.array([UNDETERMINED, *languages]).take(np.argmax(scores, axis=0)), np.max(
        scores, axis=0, initial=0
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct n-grams, then group ids, n-gram indices and counts, sorted by group and n-gram."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    decoded_texts = [text.decode(errors="replace") for text in raw_texts]
    chars = _normalize_code_points(
        np.frombuffer(
            " ".join(["", *decoded_texts, " "]).encode("utf-32-le"), np.uint32
        )
    )
    prev_chars = chars[:-2]
    curr_chars = chars[1:-1]
    next_chars = chars[2:]
    char_groups = np.repeat(group_ids, [len(text) + 1 for text in decoded_texts])

    letter_idx = np.flatnonzero(curr_chars != _SPACE)
    bigram_idx = np.flatnonzero((prev_chars != _SPACE) | (curr_chars != _SPACE))
    bigrams = prev_chars << _NGRAM_BIT_SHIFTS[0] | curr_chars << _NGRAM_BIT_SHIFTS[1]
    packed_ngrams = np.concatenate(
        [
            curr_chars[letter_idx] << _NGRAM_BIT_SHIFTS[0],
            bigrams[bigram_idx],
            (bigrams | next_chars)[letter_idx],
        ]
    )
    encoded_ngrams = pa.array(packed_ngrams).dictionary_encode()
    ngrams, sorted_codes = np.unique(
        encoded_ngrams.dictionary.to_numpy(), return_inverse=True
    )

    # Use the narrowest key dtype that fits, since 32-bit keys sort about twice as fast.
    key_dtype = np.promote_types(
        np.uint32, np.min_scalar_type(len(texts) * len(ngrams))
    )
    key_offsets = char_groups.astype(key_dtype) * len(ngrams)
    keys = np.concatenate(
        [key_offsets[letter_idx], key_offsets[bigram_idx], key_offsets[letter_idx]]
    )
    keys += sorted_codes.astype(key_dtype).take(encoded_ngrams.indices.to_numpy())
    keys.sort()
    starts, counts = find_runs(keys)
    return (
        ngrams,
        *np.divmod(keys[starts].astype(np.int64), max(len(ngrams), 1)),
        counts,
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and replace every other character with a space."""
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_code_points[-1] + 1, np.int64)
    lookup_table[distinct_code_points] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, distinct_code_points)
    ]
    return lookup_table.take(code_points)


def _pack_ngram(ngram: str) -> int:
    return sum(ord(char) << shift for char, shift in zip(ngram, _NGRAM_BIT_SHIFTS))


def _unpack_ngram(ngram: int) -> str:
    return "".join(
        chr((ngram >> shift) % _CODE_POINTS) for shift in _NGRAM_BIT_SHIFTS
    ).rstrip("\0")
