"""Format-preserving keyed permutations, implemented as Spark column expressions.

A value is an array of symbols, each less than the radix of its position. A Feistel round adds a
keyed hash of the symbols at even positions to those at odd positions, or vice versa, modulo each
radix. Every round is invertible, so the cipher is a bijection on values of the same format.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    char,
    concat_ws,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillcast.errors import ConfigurationError

ROUNDS = 10


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def extract_characters(text: Column, pattern: str) -> Column:
    """Extract the characters of ``text`` that match a character class."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(segments, "")


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving Feistel cipher for a given key. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if not self.key:
            raise ConfigurationError("Pseudonyms need a key")

    def symbols(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Permute an array of symbols. Each ``tweak`` selects an independent permutation."""
        secret = lit(hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest())
        rounds, sign = (range(ROUNDS)[::-1], -1) if self.inverse else (range(ROUNDS), 1)

        def apply_round(state: Column, round_idx: Column, radix: Column) -> Column:
            fixed_half = F.filter(state, lambda _, index: (index + round_idx) % 2 == 1)
            message = concat_ws(
                ":", secret, round_idx, size(state), fixed_half.cast("array<string>")
            )

            def shift_symbols(digest: Column) -> Column:
                def shift_symbol(symbol: Column, index: Column) -> Column:
                    offset = pmod(xxhash64(digest, index), radix[index])
                    shifted = pmod(symbol + sign * offset, radix[index])
                    return when((index + round_idx) % 2 == 0, shifted).otherwise(symbol)

                return transform(state, shift_symbol)

            return bind(sha2(message, 256), shift_symbols)

        def apply_all_rounds(radix: Column) -> Column:
            return aggregate(
                sequence(lit(rounds[0]), lit(rounds[-1])),
                symbols.cast("array<long>"),
                lambda state, round_idx: apply_round(state, round_idx, radix),
            )

        return bind(radices, apply_all_rounds)

    def digits(self, text: Column, tweak: str) -> Column:
        """Permute the digits of ``text``. Other characters are preserved and do not affect them."""
        digits = extract_characters(text, "[0-9]")
        permuted = self.symbols(digits, array_repeat(lit(10), size(digits)), tweak)
        return replace_matches(text, "[0-9]", permuted.cast("array<string>"))

    def alphanumerics(self, text: Column, tweak: str) -> Column:
        """Map digits to digits and letters to letters; case-insensitive and case-preserving."""
        pattern = "[0-9A-Za-z]"

        def get_base(code: Column) -> Column:
            letter_base = when(code >= ord("a"), ord("a")).when(
                code >= ord("A"), ord("A")
            )
            return letter_base.otherwise(ord("0"))

        def permute_codes(codes: Column) -> Column:
            symbols = self.symbols(
                transform(codes, lambda code: code - get_base(code)),
                transform(codes, lambda code: when(code >= ord("A"), 26).otherwise(10)),
                tweak,
            )
            return zip_with(
                codes, symbols, lambda code, symbol: char(get_base(code) + symbol)
            )

        codes = transform(
            extract_characters(text, pattern), lambda character: F.ascii(character)
        )
        return replace_matches(text, pattern, bind(codes, permute_codes))
