"""Normalize texts into templates: words without case or punctuation, and typed slots for numbers, names and units."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays

register_module_by_value(__name__)

WORD, NUMBER, UNIT, NAME = range(4)

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()

# Unit symbols, and English unit names with a regular plural.
UNIT_SYMBOLS = "mm cm m km ft mi mg g kg oz lb lbs ml l sec min h hr hrs mph km/h m/s °c °f % $ € £ ¥".split()
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram
    ounce pound ton tonne milliliter millilitre liter litre cup pint gallon second minute hour day week
    month year cent dollar euro degree
""".split()
IRREGULAR_UNITS = "inch inches foot feet yen percent".split()

# English words that are capitalized at the start of a sentence and should not be treated as names.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute each every find for from given how i if in
    it let of on so solve suppose that the then there these they this to we what when where which while
    who why with you
""".split()

_UNITS = [
    *UNIT_SYMBOLS,
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    *IRREGULAR_UNITS,
]
_PUNCTUATION = ".,;:!?\"'()[]{}*_`|#-–—…‘’“”«»¿¡。、，．：；！？「」『』（）"
# Matches numbers, apostrophes, and single characters of scripts written without spaces between words.
_STANDALONE_TOKEN_PATTERN = r"[0-9]+(?:[.,][0-9]+)*|['’\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_MIN_WORDS = 2


class Template(NamedTuple):
    """A batch of tokenized texts: token ``kinds``, token fingerprints (``values``) and per-text ``bounds``."""

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def window_keys(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return strict and loose fingerprints of the ``width`` tokens at each position, with slots masked by kind.

        The strict fingerprint keeps slot values if the window is mostly slots. The loose one keeps them only if
        that window also has almost no ordinary words, since it would otherwise match any list of numbers or names.
        """
        is_slot = self.kinds != WORD
        cumulative_slots = arrays.lengths_to_offsets(
            np.append(is_slot, np.zeros(width - 1, bool))
        )
        slot_counts = cumulative_slots[width:] - cumulative_slots[:-width]
        masked_keys = arrays.hash_windows(
            np.where(is_slot, self.kinds, self.values), width
        )
        strict_keys = np.where(
            2 * slot_counts > width,
            arrays.hash_windows(self.values, width),
            masked_keys,
        )
        return strict_keys, np.where(
            width - slot_counts < _MIN_WORDS, strict_keys, masked_keys
        )

    def text_keys(self, literal: bool) -> np.ndarray:
        """Return a fingerprint of each whole text, with slots masked by kind unless ``literal`` is set."""
        tokens = (
            self.values
            if literal
            else np.where(self.kinds != WORD, self.kinds, self.values)
        )
        positional_hashes = arrays.mix64(
            tokens
            + arrays.concat_ranges(0, np.diff(self.bounds)).view(np.uint64)
            * arrays.GOLDEN_RATIO_64
        )
        return arrays.mix64(
            np.diff(np.append(np.uint64(0), np.cumsum(positional_hashes))[self.bounds])
        )

    def slot_values(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the token values of each window, with null for tokens that are not slots."""
        token_indices = (starts[:, None] + np.arange(width)).ravel()
        values = pa.array(
            self.values[token_indices].view(np.int64),
            mask=self.kinds[token_indices] == WORD,
        )
        return arrays.to_list_array(values, np.arange(len(starts) + 1) * width)


def canonicalise(texts: pa.Array) -> tuple[Template, Template]:
    """Return templates of the texts in their original case and case-folded. The latter has no name slots.

    A name is a run of capitalized words and takes the value of its first word.
    """
    words = pc.utf8_split_whitespace(
        pc.replace_substring_regex(texts, _STANDALONE_TOKEN_PATTERN, r" \0 ")
    )
    encoded = words.flatten().dictionary_encode()
    right_trimmed = pc.utf8_rtrim(encoded.dictionary, _PUNCTUATION)
    trimmed = pc.utf8_ltrim(right_trimmed, _PUNCTUATION)
    lower = pc.utf8_lower(trimmed)
    data, offsets = arrays.flatten_bytes(lower)

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lower, pa.array(word_list)))

    is_number = np.asarray(
        pc.ascii_is_decimal(pc.utf8_slice_codeunits(lower, 0, 1))
    ) | is_in(NUMBER_WORDS)
    is_name = np.asarray(pc.utf8_is_title(trimmed)) & ~is_in(SENTENCE_OPENERS)
    word_ids = encoded.indices.to_numpy()
    kinds = np.select(
        [is_number, is_in(_UNITS), is_name], [NUMBER, UNIT, NAME], WORD
    ).astype(np.uint8)[word_ids]

    bounds = arrays.lengths_to_offsets(words.value_lengths().to_numpy())
    follows_name = np.append(
        False,
        (kinds == NAME)
        & np.asarray(pc.equal(right_trimmed, encoded.dictionary))[word_ids],
    )
    follows_name[bounds] = False
    non_empty = (np.diff(offsets) > 0)[word_ids]
    values = arrays.hash_spans(data, offsets[:-1], offsets[1:])
    cased = np.flatnonzero(non_empty & ~(follows_name[:-1] & (kinds == NAME)))
    folded = np.flatnonzero(non_empty)
    return (
        Template(kinds[cased], values[word_ids[cased]], np.searchsorted(cased, bounds)),
        Template(
            np.where(kinds == NAME, WORD, kinds)[folded],
            values[word_ids[folded]],
            np.searchsorted(folded, bounds),
        ),
    )
