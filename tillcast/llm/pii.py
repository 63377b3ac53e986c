"""Format-preserving PII pseudonymization using built-in Spark functions.

Each value that passes validation is replaced with another valid value of the same format using a
keyed Feistel permutation. The mapping is one-to-one and deterministic across documents and runs.
It requires no shuffle and no lookup table.

Key digests appear in the query plan, so plans and event logs must be protected like the key itself.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    length,
    lit,
    lpad,
    month,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    try_to_date,
    when,
    year,
    zip_with,
)

from tillcast.errors import ConfigurationError
from tillcast.frames import require_columns
from tillcast.llm.columns import unused_name
from tillcast.llm.feistel import (
    FeistelCipher,
    bind,
    extract_characters,
    replace_matches,
)

FIRST_DAY = date(1900, 1, 1)
# The years 1900 to 2099 have 17 x 4297 days.
DAY_RADICES = (17, 4297)
DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
}

_START = "(?<![0-9A-Za-z])"
_END = "(?![0-9A-Za-z])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
)
# Try the fixed format first, since the free-form pattern would also consume a following number.
_INTERNATIONAL_PHONE = (
    r"\+[1-9] ?\(\d{3}\) ?\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d"
)
# Text that precedes a secret and is preserved: a vendor prefix or an assignment.
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|[sp]k_live_)"
_SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["'])"""
)


@dataclass(frozen=True)
class PiiType:
    """A PII type. ``pseudonym`` maps a ``pattern`` match to its replacement, or null if invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    return replace_matches(value, r"\d", extract_characters(digits, r"\d"))


def _transform_after_prefix(
    value: Column, prefix: str, transform: Callable[[Column], Column]
) -> Column:
    suffix = regexp_replace(value, f"^{prefix}", "")
    return concat(regexp_extract(value, f"^{prefix}", 0), bind(suffix, transform))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = digit * 2 - when(digit > 4, 9).otherwise(0)
        return when(index % 2 == 0, doubled).otherwise(digit)

    terms = F.transform(
        extract_characters(reverse(payload), r"\d").cast("array<int>"), weight_digit
    )
    return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10)).cast(
        "string"
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving its network digit, grouping and Luhn validity."""
    payload = regexp_replace(value, r"\D|\d$", "")
    permuted = _transform_after_prefix(
        payload, r"\d", lambda suffix: cipher.digits(suffix, "card")
    )
    card_number = bind(
        permuted, lambda digits: concat(digits, _luhn_check_digit(digits))
    )
    return when(
        value.endswith(_luhn_check_digit(payload)), _replace_digits(value, card_number)
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rearranged = extract_characters(concat(account, country, lit("00")), "[0-9A-Z]")
    return _zero_pad(98 - aggregate(rearranged, lit(0), update_remainder), 2)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving its country code, bank code letters and mod-97 validity."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))
    pseudonym = bind(
        cipher.digits(account, "iban"),
        lambda permuted: concat(
            country, _iban_check_digits(country, permuted), permuted
        ),
    )
    return when(
        substring(value, 3, 2) == _iban_check_digits(country, account), pseudonym
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a valid SSN: area 001 to 899 except 666, with a nonzero group and serial."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    symbols = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + when(permuted[0] >= 665, 2).otherwise(1)
        parts = (
            _zero_pad(new_area, 3),
            _zero_pad(permuted[1] + 1, 2),
            _zero_pad(permuted[2] + 1, 4),
        )
        return concat_ws("-", *parts)

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, bind(cipher.symbols(symbols, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number.

    North American (NANP) numbers stay valid; others keep the first digit of the country code.
    """

    def permute_nanp_number(number: Column) -> Column:
        area, exchange, line = (
            substring(number, *span).cast("int") for span in ((1, 3), (4, 3), (7, 4))
        )
        symbols = array(area - 200, exchange - 200, line)
        return bind(
            cipher.symbols(symbols, lit([800, 800, 10_000]), "phone"),
            lambda parts: concat_ws(
                "", parts[0] + 200, parts[1] + 200, _zero_pad(parts[2], 4)
            ),
        )

    digits = _extract_digits(value)
    permuted = when(
        digits.rlike(r"^1?[2-9]\d\d[2-9]\d{6}$") & ~value.rlike(r"^\+[2-9]"),
        _transform_after_prefix(digits, "1?", permute_nanp_number),
    ).otherwise(
        _transform_after_prefix(
            digits, r"\d", lambda suffix: cipher.digits(suffix, "phone")
        )
    )
    return _replace_digits(value, permuted)


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address. Each octet keeps its digit count and stays below 256."""

    def lookup_by_octet_width(*choices: int) -> Column:
        octets = split(value, r"\.")
        return F.transform(octets, lambda octet: lit(list(choices))[length(octet) - 1])

    lower_bounds = lookup_by_octet_width(0, 10, 100)
    symbols = zip_with(
        split(value, r"\.").cast("array<int>"), lower_bounds, lambda a, b: a - b
    )
    permuted = cipher.symbols(symbols, lookup_by_octet_width(10, 90, 156), "ipv4")
    return array_join(
        zip_with(permuted, lower_bounds, lambda a, b: (a + b).cast("string")), "."
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a valid date from 1900 to 2099 to another in that range, consistently across formats."""
    high_radix, low_radix = DAY_RADICES

    def parse_date(date_format: str) -> Column:
        parsed_date = when(
            value.rlike(DATE_FORMATS[date_format]), try_to_date(value, date_format)
        )
        day_offset = datediff(parsed_date, lit(FIRST_DAY))
        parsed = struct(day_offset.alias("number"), lit(date_format).alias("layout"))
        return when(day_offset.between(0, high_radix * low_radix - 1), parsed)

    def permute_date(parsed: Column) -> Column:
        symbols = array(
            floor(parsed["number"] / low_radix), parsed["number"] % low_radix
        )
        day_offset = bind(
            cipher.symbols(symbols, lit([high_radix, low_radix]), "date"),
            lambda permuted: (permuted[0] * low_radix + permuted[1]).cast("int"),
        )
        new_date = date_add(lit(FIRST_DAY), day_offset)
        formatted = parsed["layout"]
        for field, extract in (("yyyy", year), ("MM", month), ("dd", dayofmonth)):
            formatted = replace(
                formatted, lit(field), _zero_pad(extract(new_date), len(field))
            )
        return when(parsed.isNotNull(), formatted)

    return bind(coalesce(*map(parse_date, DATE_FORMATS)), permute_date)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving its punctuation and top-level domain."""
    tld_pattern = r"\.[A-Za-z]+$"
    without_tld = regexp_replace(value, tld_pattern, "")
    return concat(
        cipher.alphanumerics(without_tld, "email"),
        regexp_extract(value, tld_pattern, 0),
    )


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    prefix = f"(?:{_SECRET_ASSIGNMENT})?{_KEY_PREFIX}?"
    return _transform_after_prefix(
        value, prefix, lambda suffix: cipher.alphanumerics(suffix, "secret")
    )


# If several patterns match at one position, the first takes precedence. None has a capturing group.
PII_TYPES = (
    PiiType(
        "email",
        r"[\w.%+-]{1,64}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}" + _END,
        _pseudonymize_email,
    ),
    PiiType(
        "secret",
        rf"{_KEY_PREFIX}[0-9A-Za-z]{{16,}}|{_SECRET_ASSIGNMENT}[\w+/!@#$%^*-]{{6,}}",
        _pseudonymize_secret,
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)" + _END,
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})" + _END,
        _pseudonymize_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}" + _END, _pseudonymize_ssn),
    PiiType(
        "date",
        f"(?:{'|'.join(dict.fromkeys(DATE_FORMATS.values()))})(?!\\d)",
        _pseudonymize_date,
    ),
    PiiType(
        "ipv4",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d){_END}",
        _pseudonymize_ipv4,
    ),
    PiiType(
        "phone",
        f"(?:{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}){_END}",
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    documents: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    kinds_column: str = "pii_kinds",
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and list each replaced value's type in ``kinds_column``.

    Only valid PII values change, and text length is preserved. Null text stays null and gets an
    empty type list. Rows are processed independently and without truncation, so long texts,
    duplicate rows, null ids and empty tables need no special handling. Other columns pass through,
    except that an existing ``kinds_column`` is overwritten.
    """
    return _replace_pii(documents, FeistelCipher(key), pii_types, kinds_column)


def restore(
    documents: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    Two rare formats may not round-trip because their pseudonyms can parse as a more common format:
    day-first dates with slashes, and +1 phone numbers that violate North American numbering rules.
    """
    temp_column = unused_name(documents, "found")
    return _replace_pii(
        documents, FeistelCipher(key, inverse=True), pii_types, temp_column
    ).drop(temp_column)


def _replace_pii(
    documents: DataFrame,
    cipher: FeistelCipher,
    pii_types: Sequence[PiiType],
    kinds_column: str,
) -> DataFrame:
    require_columns(documents, ["text"], "the documents")
    if not pii_types:
        raise ConfigurationError("Name at least one kind of personal data")
    text = col("text").cast("string")
    pii_pattern = (
        f"{_START}(?:{'|'.join(f'(?:{pii_type.pattern})' for pii_type in pii_types)})"
    )

    def classify_match(value: Column) -> Column:
        def build_finding(type_name: str | None, pseudonym: Column) -> Column:
            kind = lit(type_name).alias("kind")
            return struct(value.alias("value"), kind, pseudonym.alias("pseudonym"))

        def try_pii_type(pii_type: PiiType) -> Column:
            is_match = value.rlike(f"^(?:{pii_type.pattern})$")
            return when(
                is_match,
                build_finding(pii_type.name, pii_type.pseudonym(value, cipher)),
            )

        return coalesce(*map(try_pii_type, pii_types), build_finding(None, lit(None)))

    def apply_replacements(findings: Column) -> Column:
        replacements = F.transform(
            findings, lambda finding: coalesce(finding["pseudonym"], finding["value"])
        )
        valid_findings = F.filter(
            findings, lambda finding: finding["pseudonym"].isNotNull()
        )
        rewritten = when(
            size(valid_findings) > 0, replace_matches(text, pii_pattern, replacements)
        )
        return struct(
            coalesce(rewritten, text).alias("text"),
            valid_findings["kind"].alias("kinds"),
        )

    matches = regexp_extract_all(coalesce(text, lit("")), lit(pii_pattern), 0)
    result_column = unused_name(documents, "result")
    return (
        documents.withColumn(
            result_column,
            bind(F.transform(matches, classify_match), apply_replacements),
        )
        .withColumns(
            {
                "text": col(result_column)["text"],
                kinds_column: col(result_column)["kinds"],
            }
        )
        .drop(result_column)
    )
