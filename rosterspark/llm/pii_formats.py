"""Supported PII formats, each defined by a conversion to and from a mixed-radix number.

Patterns only test what pseudonymization preserves: the positions of digits, letters, month names and punctuation. A
pseudonym therefore matches wherever its original did, which makes the replacement reversible.
"""

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    get,
    left,
    lit,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from rosterspark.llm.expressions import interleave
from rosterspark.llm.feistel import mixed_radix
from rosterspark.llm.pii_dates import (
    MONTH_ABBREVIATIONS,
    MONTHS,
    parse_date,
    render_date,
)

# Country codes by IBAN length, from the IBAN registry. The length is not checked for unlisted countries.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_NATIONAL_DIGITS = 10
# Calling codes by maximum national number length. Numbers with unlisted codes may use the full 15 digits.
_CALLING_CODES_BY_LENGTH = {
    9: "31 32 33 34 41 48 61",
    10: "1 7 44 52 81 91",
    11: "55 86",
}

# Unicode blocks allowed in the local part of an email address: accented Latin, combining marks, Greek and Cyrillic.
_LETTER_BLOCKS = (
    (0xC0, 0xFF),
    (0x100, 0x17F),
    (0x180, 0x24F),
    (0x300, 0x3FF),
    (0x400, 0x52F),
    (0x1E00, 0x1EFF),
)
_MAILBOX_LETTERS = "A-Za-z0-9" + "".join(
    rf"\u{first:04X}-\u{last:04X}" for first, last in _LETTER_BLOCKS
)


@dataclass(frozen=True)
class PiiFormat:
    """A PII pattern with its parser and renderer.

    ``parse`` returns the ``digits, radices, tweak`` of a match, or null if the match is invalid.
    ``render`` takes the match and replacement digits, and formats the digits in the layout of the match.
    """

    kind: str
    pattern: str
    parse: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]


def _decimal_to_mixed_radix(
    is_valid: Column, digit_str: Column, tweak: Column
) -> Column:
    return mixed_radix(
        is_valid,
        _to_digit_array(digit_str),
        array_repeat(lit(10), F.length(digit_str)),
        tweak,
    )


def _strip_non_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _to_digit_array(digit_str: Column) -> Column:
    return regexp_extract_all(digit_str, lit("[0-9]"), 0).cast("array<int>")


def _join_digits(digits: Column) -> Column:
    return concat_ws("", digits.cast("array<string>"))


def _replace_digits(match: Column, digit_str: Column) -> Column:
    """Replace the digits in ``match`` with those in ``digit_str``, preserving all other characters."""
    return interleave(split(match, "[0-9]"), _to_digit_array(digit_str))


def _luhn_remainder(digit_str: Column) -> Column:
    weighted = transform(
        reverse(_to_digit_array(digit_str)), lambda digit, i: digit * (1 + i % 2)
    )
    return (
        aggregate(
            weighted, lit(0), lambda acc, value: acc + value + (value > 9).cast("int")
        )
        % 10
    )


def _parse_card(match: Column) -> Column:
    """Parse a card number, excluding the two-digit network prefix (preserved) and Luhn check digit (recomputed)."""
    digit_str = _strip_non_digits(match)
    is_valid = digit_str.rlike("^(2[2-7]|[3-6])") & (_luhn_remainder(digit_str) == 0)
    return _decimal_to_mixed_radix(
        is_valid,
        substring(digit_str, 3, F.length(digit_str) - 3),
        substring(digit_str, 1, 2),
    )


def _render_card(match: Column, digits: Column) -> Column:
    payload = concat(substring(match, 1, 2), _join_digits(digits))
    return _replace_digits(
        match,
        concat_ws("", payload, pmod(-_luhn_remainder(concat(payload, lit("0"))), 10)),
    )


def _get_expected_length(code: Column, codes_by_length: Mapping[int, str]) -> Column:
    pairs = ",".join(
        f"{key}:{length}"
        for length, codes in codes_by_length.items()
        for key in codes.split()
    )
    return try_element_at(str_to_map(lit(pairs)), code).cast("int")


def _iban_remainder(iban: Column) -> Column:
    rotated = regexp_extract_all(
        regexp_replace(iban, "^(.{4})(.*)", "$2$1"), lit("[0-9A-Z]"), 0
    )
    values = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
    )


def _parse_iban(match: Column) -> Column:
    """Parse an IBAN, excluding the country code and other letters (preserved) and both check digits (recomputed)."""
    is_valid = (_iban_remainder(match) == 1) & substring(match, 3, 2).between(
        "02", "98"
    )
    length = F.length(replace(match, lit(" ")))
    is_valid &= length == coalesce(
        _get_expected_length(substring(match, 1, 2), _IBAN_COUNTRIES_BY_LENGTH), length
    )
    return _decimal_to_mixed_radix(
        is_valid,
        substr(_strip_non_digits(match), lit(3)),
        regexp_replace(match, "[^A-Z]", ""),
    )


def _render_iban(match: Column, digits: Column) -> Column:
    check_digits = 98 - _iban_remainder(
        _replace_digits(match, concat(lit("00"), _join_digits(digits)))
    )
    return _replace_digits(
        match, format_string("%02d%s", check_digits, _join_digits(digits))
    )


def _extract_dialling_prefix(match: Column) -> Column:
    """Return the leading digits of a phone number that are preserved.

    After a plus sign this is the calling code, assumed to be two digits unless it is 1 or 7. Otherwise it is
    everything before the last ten digits.
    """
    digit_str = _strip_non_digits(match)
    national_prefix = left(digit_str, F.length(digit_str) - _NATIONAL_DIGITS)
    return when(
        match.startswith("+"), regexp_extract(digit_str, "^([17]|..)", 1)
    ).otherwise(national_prefix)


def _parse_phone(match: Column) -> Column:
    digit_str = _strip_non_digits(match)
    subscriber = substr(digit_str, F.length(_extract_dialling_prefix(match)) + 1)
    has_valid_length = coalesce(
        F.length(subscriber)
        <= _get_expected_length(
            _extract_dialling_prefix(match), _CALLING_CODES_BY_LENGTH
        ),
        lit(True),
    )
    return _decimal_to_mixed_radix(
        F.length(digit_str).between(8, 15) & has_valid_length, subscriber, lit("")
    )


def _render_phone(match: Column, digits: Column) -> Column:
    return _replace_digits(
        match, concat(_extract_dialling_prefix(match), _join_digits(digits))
    )


def _parse_ssn(match: Column) -> Column:
    """Parse an SSN. Valid areas are 001 to 899 except 666; groups start at 01 and serial numbers at 0001."""
    area, group, serial = (split(match, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), serial - 1, group - 1)
    return mixed_radix(is_valid, digits, lit([898, 9999, 99]), lit(""))


def _render_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, digits[2] + 1, digits[1] + 1)


def _lookup_by_octet_width(match: Column, values: list[int]) -> Column:
    return transform(
        split(match, r"\."), lambda octet: element_at(lit(values), F.length(octet))
    )


def _parse_ipv4(match: Column) -> Column:
    """Parse an IPv4 address so that each octet keeps its width: 0 to 9, 10 to 99 or 100 to 255."""
    octets = split(match, r"\.").cast("array<int>")
    digits = zip_with(
        octets,
        _lookup_by_octet_width(match, [0, 10, 100]),
        lambda octet, offset: octet - offset,
    )
    is_valid = (array_min(digits) >= 0) & (array_max(octets) <= 255)
    return mixed_radix(
        is_valid, digits, _lookup_by_octet_width(match, [10, 90, 156]), lit("")
    )


def _render_ipv4(match: Column, digits: Column) -> Column:
    octets = zip_with(
        digits,
        _lookup_by_octet_width(match, [0, 10, 100]),
        lambda digit, offset: digit + offset,
    )
    return concat_ws(".", octets.cast("array<string>"))


def _build_alphabets() -> list[str]:
    """Return the digit alphabet, plus lowercase and uppercase alphabets for ASCII and each supported Unicode block."""
    alphabets = [string.ascii_lowercase, string.digits, string.ascii_uppercase]
    for first, last in _LETTER_BLOCKS:
        block = "".join(map(chr, range(first, last + 1)))
        lowercase = "".join(
            ch
            for ch in block
            if ch.upper() != ch and ch.upper() in block and ch.upper().lower() == ch
        )
        alphabets += [lowercase, lowercase.upper()]
    return alphabets


def _split_local_part(match: Column) -> Column:
    return split(substring_index(match, "@", 1), "")


def _find_alphabet(character: Column) -> Column:
    """Return the alphabet containing ``character``, falling back to the character itself so it stays unchanged."""
    return coalesce(
        get(
            F.filter(
                lit(_build_alphabets()), lambda alphabet: alphabet.contains(character)
            ),
            0,
        ),
        character,
    )


def _parse_email(match: Column) -> Column:
    """Parse an email address, encoding each local-part character within its own alphabet. The domain is preserved."""
    digits = transform(
        _split_local_part(match),
        lambda character: position(character, _find_alphabet(character)) - 1,
    )
    radices = transform(
        _split_local_part(match), lambda character: F.length(_find_alphabet(character))
    )
    return mixed_radix(
        size(digits) > 0, digits, radices, lower(substring_index(match, "@", -1))
    )


def _render_email(match: Column, digits: Column) -> Column:
    characters = zip_with(
        _split_local_part(match),
        digits,
        lambda original, digit: substring(_find_alphabet(original), digit + 1, 1),
    )
    return concat_ws("@", concat_ws("", characters), substring_index(match, "@", -1))


def _build_date_format(pattern: str, field_order: str) -> PiiFormat:
    return PiiFormat(
        "date",
        pattern,
        partial(parse_date, field_order),
        partial(render_date, field_order),
    )


_MONTH_PATTERN = f"(?:{'|'.join([*MONTHS, *MONTH_ABBREVIATIONS])})"
_EMAIL_PATTERN = (
    rf"[{_MAILBOX_LETTERS}][{_MAILBOX_LETTERS}._%+-]{{0,63}}+"
    r"@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}"
)
_IBAN_PATTERN = (
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
)
_CARD_PATTERN = (
    r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
)
_PHONE_PATTERN = (
    r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]\(?\d{1,4}\)?){1,4}[ .-]\d{2,8}|\+\d{1,3} ?\d{7,12}"
)

# Upper bound on the extent of a match: one token as long as the longest email address, plus a few short tokens.
MATCH_WINDOW_PATTERN = r"\S{0,700}+(?s:.{0,48})"

# If a match is valid in several formats, the first takes precedence: 3/4/1990 is in March, 25/12/1990 in December.
FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _parse_email, _render_email),
    PiiFormat("iban", _IBAN_PATTERN, _parse_iban, _render_iban),
    PiiFormat("card", _CARD_PATTERN, _parse_card, _render_card),
    PiiFormat("phone", _PHONE_PATTERN, _parse_phone, _render_phone),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _parse_ssn, _render_ssn),
    PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _parse_ipv4, _render_ipv4),
    _build_date_format(r"\d{4}(?:-\d\d?-|/\d\d?/|\.\d\d\.)\d\d?", "ymd"),
    _build_date_format(
        rf"\d\d?(?:/\d\d?/|-\d\d?-)\d{{4}}|{_MONTH_PATTERN} \d\d?,? \d{{4}}", "mdy"
    ),
    _build_date_format(
        rf"\d\d?(?:/\d\d?/|-\d\d?-|\.\d\d?\.|-{_MONTH_PATTERN}-| {_MONTH_PATTERN} )\d{{4}}",
        "dmy",
    ),
)
