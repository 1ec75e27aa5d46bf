"""Replacing personal data by keyed pseudonyms of the same format.

A value is permuted within the values of its own format: a card number keeps its checksum, and a date
stays a date. Equal values get equal pseudonyms in every document and different ones never collide, so
the corpus keeps its links without a table of values, and without a shuffle. Every pseudonym is as long
as its value, so character offsets stay valid.

This is pseudonymisation, not certified encryption. Whoever has the key can reverse it, and so can
whoever reads the job's query plan or event log, which hold digests of the key.
"""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    flatten,
    floor,
    forall,
    format_string,
    left,
    length,
    lit,
    map_from_arrays,
    month,
    pmod,
    position,
    regexp_extract,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    year,
    zip_with,
)

from tallyhouse.llm.columns import let, find_all_matches, with_struct_fields
from tallyhouse.llm.feistel import FeistelCipher

# Characters are replaced within their own alphabet. Hex letters are a separate alphabet, so hex values stay valid.
LOWERCASE_ALPHABETS = (
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
ALPHABETS = (string.digits, *LOWERCASE_ALPHABETS, *map(str.upper, LOWERCASE_ALPHABETS))

# Dates from 1900 through 2099 are permuted. The product of the radices is the 73,049 days in that range.
MIN_DATE = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# Every date notation fits over a fifth of all days, so cycle walking exceeds this limit about once in 10**21 times.
MAX_CYCLE_WALK_STEPS = 200

YEAR_PATTERN = r"(?:19|20)\d\d"
DATE = (
    rf"{YEAR_PATTERN}(?:-\d\d?-\d\d?(?:T\d\d)?|/\d\d?/\d\d?)"
    rf"|\d\d?(?:-\d\d?-|/\d\d?/){YEAR_PATTERN}"
    rf"|(?<!\d\.)\d\d?\.\d\d?\.{YEAR_PATTERN}(?!\.\d)"
)
# Matches a year, month or day, but not the hour of a timestamp.
DATE_FIELD_PATTERN = r"(?<![T\d])\d+"

SECRET_LABEL_PATTERN = r"""(?i:token|secret|password|passwd|(?:api|access|private)[_-]?key)["']? ?[:=] ?["']?"""
NATIONAL_PHONE_PATTERN = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"

# Access key prefixes used by common public services.
API_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "xoxb-", "sk_live_")
API_KEY_PREFIX_PATTERN = f"(?:{'|'.join(API_KEY_PREFIXES)})"


class PiiFormat(NamedTuple):
    """A PII type, defined by a single-line regex, a match validator and a rewrite function.

    Every value contains one of the ``telltales`` substrings, so lines without any are skipped.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = Column.isNotNull
    telltales: Sequence[str] = string.digits


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymize valid matches of ``formats`` in ``text``, and list their kinds, in order, in ``pii_kinds``.

    When formats overlap, the leftmost match takes precedence, then the first format that validates it.
    All other text is unchanged, and null text stays null. Only ``text`` is read, so duplicate rows
    get the same result. With ``reverse``, the same key restores the original.

    Texts are scanned in full regardless of length. Empty input returns an empty DataFrame, and an
    existing ``pii_kinds`` column is overwritten.
    """
    return with_struct_fields(
        docs, pseudonymize_column(col("text"), key, formats, reverse)
    )


def pseudonymize_column(
    text: Column,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    reverse: bool = False,
) -> Column:
    """Apply ``pseudonymize`` to any string column, returning a struct of ``text`` and ``pii_kinds``."""
    if not key:
        raise ValueError("The key must not be empty")
    formats = formats or PII_FORMATS
    combined_pattern = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    combined_pattern = rf"(?<![A-Za-z0-9])(?:{combined_pattern})(?![A-Za-z0-9])"
    prefilter_substrings = sorted(
        {substring for fmt in formats for substring in fmt.telltales}
    )

    def pseudonymize_match(value: Column) -> Column:
        candidates = [
            when(
                value.rlike(rf"\A(?:{fmt.pattern})\z"),
                when(
                    fmt.is_valid(value),
                    _match_struct(
                        fmt.rewrite(value, FeistelCipher(key, fmt.kind, reverse)),
                        fmt.kind,
                    ),
                ),
            )
            for fmt in formats
        ]
        return coalesce(*candidates, _match_struct(value, None))

    def pseudonymize_line(line: Column) -> Column:
        replacements = transform(
            find_all_matches(line, combined_pattern), pseudonymize_match
        )
        pseudonymized = let(
            replacements,
            lambda items: _result_struct(
                _replace(line, combined_pattern, items["value"]), items["kind"]
            ),
        )
        return when(_contains_any(line, prefilter_substrings), pseudonymized).otherwise(
            _result_struct(line, array())
        )

    def join_lines(lines: Column) -> Column:
        return _result_struct(
            array_join(lines["text"], "\n"), array_compact(flatten(lines["pii_kinds"]))
        )

    return let(transform(split(text, "\n"), pseudonymize_line), join_lines)


def date_format(day_first: bool = False) -> PiiFormat:
    """Build the format for numeric dates, zero-padded or not, such as 1984-12-25, 25.12.1984 or 3/7/1984.

    Ambiguous dates are parsed day-first if they are dot-separated or ``day_first`` is set.
    All notations share one permutation of the days. If the permuted date would need more digits, or be
    parsed in a different field order, the permutation is reapplied (cycle walking). Only those dates
    map inconsistently across notations.
    """
    high_radix, low_radix = DAY_RADICES

    def infer_field_order(value: Column) -> Column:
        first, second = (
            find_all_matches(value, DATE_FIELD_PATTERN)[i].cast("int") for i in (0, 1)
        )
        default_order = when(value.contains(".") | lit(day_first), "dmy").otherwise(
            "mdy"
        )
        return (
            when(first > 99, "ymd")
            .when(first > 12, "dmy")
            .when(second > 12, "mdy")
            .otherwise(default_order)
        )

    def to_day_offset(value: Column) -> Column:
        field_map = map_from_arrays(
            find_all_matches(infer_field_order(value), "."),
            find_all_matches(value, DATE_FIELD_PATTERN),
        )
        iso_date = let(
            field_map, lambda fields: concat_ws("-", *[fields[name] for name in "ymd"])
        )
        return datediff(iso_date.try_cast("date"), lit(MIN_DATE))

    def rewrite(value: Column, cipher: FeistelCipher) -> Column:
        def null_if_format_differs(text: Column) -> Column:
            return when(
                (length(text) == length(value))
                & (infer_field_order(text) == infer_field_order(value)),
                text,
            )

        def build_state(digits: Column) -> Column:
            day = date_add(
                lit(MIN_DATE), (digits[0] * low_radix + digits[1]).cast("int")
            )
            return struct(
                digits.alias("digits"),
                let(
                    _format_date_like(day, value, infer_field_order(value)),
                    null_if_format_differs,
                ).alias("text"),
            )

        def cycle_walk_step(state: Column, _: Column) -> Column:
            permuted = cipher.permute(state["digits"], lit([high_radix, low_radix]))
            return when(state["text"].isNull(), let(permuted, build_state)).otherwise(
                state
            )

        digits = let(
            to_day_offset(value),
            lambda offset: array(floor(offset / low_radix), offset % low_radix),
        )
        initial_state = struct(
            digits.alias("digits"), lit(None).cast("string").alias("text")
        )
        return aggregate(
            sequence(lit(1), lit(MAX_CYCLE_WALK_STEPS)), initial_state, cycle_walk_step
        )["text"]

    return PiiFormat(
        "date",
        DATE,
        rewrite,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
    )


def _format_date_like(day: Column, template: Column, order: Column) -> Column:
    """Format ``day`` in the given field order, using the separators and padding of the ``template`` date."""

    def format_field(name: Column, template_field: Column) -> Column:
        number = (
            when(name == "y", year(day))
            .when(name == "m", month(day))
            .otherwise(dayofmonth(day))
        )
        return when(
            length(template_field) == 2, format_string("%02d", number)
        ).otherwise(number.cast("string"))

    return _replace(
        template,
        DATE_FIELD_PATTERN,
        zip_with(
            find_all_matches(order, "."),
            find_all_matches(template, DATE_FIELD_PATTERN),
            format_field,
        ),
    )


def _contains_any(line: Column, substrings: Sequence[str]) -> Column:
    """Check whether the line contains any of the substrings. All single characters are checked in one pass."""
    conditions = [
        line.contains(substring) for substring in substrings if len(substring) != 1
    ]
    if single_chars := "".join(
        substring for substring in substrings if len(substring) == 1
    ):
        conditions.insert(0, line.rlike(f"[{re.escape(single_chars)}]"))
    return reduce(operator.or_, conditions)


def _match_struct(value: Column, kind: str | None) -> Column:
    return struct(value.alias("value"), lit(kind).cast("string").alias("kind"))


def _result_struct(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), coalesce(kinds, array()).alias("pii_kinds"))


def _replace(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th replacement."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda unmatched, value: concat_ws("", unmatched, value),
    )
    return array_join(segments, "")


def _encrypt_chars(
    value: Column, cipher: FeistelCipher, alphabets: Sequence[str] = (string.digits,)
) -> Column:
    """Permute the characters in ``alphabets`` as one mixed-radix number. Separators are ignored and left in place."""
    char_pattern = f"[{''.join(alphabets)}]"

    def encode_char(char: Column) -> Column:
        alphabet = F.filter(
            lit(list(alphabets)), lambda candidate: candidate.contains(char)
        )[0]
        return struct(
            alphabet.alias("alphabet"), (position(char, alphabet) - 1).alias("digit")
        )

    def permute_and_decode(encoded: Column) -> Column:
        digits = cipher.permute(
            encoded["digit"],
            transform(encoded["alphabet"], lambda alphabet: length(alphabet)),
        )
        return zip_with(
            encoded["alphabet"],
            digits,
            lambda alphabet, digit: F.substring(alphabet, digit.cast("int") + 1, 1),
        )

    return _replace(
        value,
        char_pattern,
        let(
            transform(find_all_matches(value, char_pattern), encode_char),
            permute_and_decode,
        ),
    )


def _make_infix_rewriter(
    prefix_pattern: str, suffix_pattern: str = ""
) -> Callable[[Column, FeistelCipher], Column]:
    """Return a rewrite function that encrypts a value but preserves its matching prefix and suffix."""

    def rewrite(value: Column, cipher: FeistelCipher) -> Column:
        prefix, body, suffix = (
            regexp_extract(
                value, rf"\A({prefix_pattern})(.*?)({suffix_pattern})\z", group
            )
            for group in (1, 2, 3)
        )
        return concat(prefix, _encrypt_chars(body, cipher, ALPHABETS), suffix)

    return rewrite


def _luhn_remainder(value: Column) -> Column:
    digits = F.reverse(find_all_matches(value, r"\d")).cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        digits, lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _rewrite_card(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt a card number, keeping the first digit and setting the last to preserve the Luhn remainder."""
    body = concat(
        left(value, lit(1)),
        _encrypt_chars(F.substring(value, 2, length(value) - 2), cipher),
    )

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(
            _luhn_remainder(value) - _luhn_remainder(concat(payload, lit("0"))), 10
        )
        return concat(payload, check_digit.cast("string"))

    return let(body, append_check_digit)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return 98 - aggregate(
        find_all_matches(concat(account, country, lit("00")), r"\w"),
        lit(0),
        update_mod97,
    )


def _iban_checksum_offset(value: Column) -> Column:
    """Return the difference between the actual and expected check digits."""
    expected = _iban_check_digits(F.substring(value, 1, 2), substr(value, lit(5)))
    return F.substring(value, 3, 2).cast("int") - expected


def _rewrite_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt an IBAN, keeping the country code and setting the check digits to preserve the checksum offset."""
    country = F.substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        check_digits = pmod(
            _iban_check_digits(country, account) + _iban_checksum_offset(value), 100
        )
        return format_string("%s%02d%s", country, check_digits, account)

    return let(_encrypt_chars(substr(value, lit(5)), cipher), build_iban)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _rewrite_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99 and serial 1-9999."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    ranks = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            permuted[0] + when(permuted[0] >= 665, 2).otherwise(1),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    return let(cipher.permute(ranks, lit([898, 99, 9999])), format_ssn)


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: (octet.cast("int") <= 255) & ~octet.rlike("^0."),
    )


def _rewrite_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count: 0-9, 10-99 or 100-255."""
    octets = split(value, r"\.")
    lower_bounds = transform(octets, lambda octet: lit([0, 10, 100])[length(octet) - 1])
    radices = transform(octets, lambda octet: lit([10, 90, 156])[length(octet) - 1])
    permuted = cipher.permute(
        zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low),
        radices,
    )
    return array_join(
        zip_with(permuted, lower_bounds, lambda rank, low: (rank + low).cast("string")),
        ".",
    )


CARD_NUMBER_PATTERN = r"(?<!\d[.,])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})"
IBAN_PATTERN = r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?<![A-Z]{3})"

# Link-local, global and private addresses, full or compressed. The first group only identifies the type, so it is kept.
HEX_GROUP_PATTERN = r"\p{XDigit}{1,4}"
IPV6_PATTERN = (
    r"(?=(?i:fe80:|(?:[23]\w|f[cd])\w\w:\w))"
    rf"{HEX_GROUP_PATTERN}(?:(?::{HEX_GROUP_PATTERN}){{7}}|(?::{HEX_GROUP_PATTERN}){{0,5}}:(?::{HEX_GROUP_PATTERN}){{1,6}})(?!\.\d)"
)

# A long number that fails the Luhn check may be a mistyped card or an account number, so it is also pseudonymized.
# The same applies to a long number inside an IBAN-like string with an invalid checksum.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,128}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}+",
        _make_infix_rewriter("", r"\.\p{L}+"),
        telltales="@",
    ),
    PiiFormat(
        "secret",
        rf"{SECRET_LABEL_PATTERN}[\w+/-]{{16,}}+",
        _make_infix_rewriter(SECRET_LABEL_PATTERN),
        telltales=":=",
    ),
    PiiFormat(
        "secret",
        rf"{API_KEY_PREFIX_PATTERN}[\w-]{{16,}}+",
        _make_infix_rewriter(API_KEY_PREFIX_PATTERN),
        telltales=API_KEY_PREFIXES,
    ),
    PiiFormat(
        "iban",
        IBAN_PATTERN,
        _rewrite_iban,
        lambda value: _iban_checksum_offset(value) == 0,
    ),
    PiiFormat(
        "account",
        IBAN_PATTERN,
        _rewrite_iban,
        lambda value: value.rlike(rf" {CARD_NUMBER_PATTERN}\b"),
    ),
    PiiFormat(
        "card",
        CARD_NUMBER_PATTERN,
        _rewrite_card,
        lambda value: _luhn_remainder(value) == 0,
    ),
    PiiFormat("account", CARD_NUMBER_PATTERN, _rewrite_card),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _rewrite_ssn, _is_ssn),
    PiiFormat(
        "ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _rewrite_ipv4, _is_ipv4
    ),
    PiiFormat(
        "ipv6", IPV6_PATTERN, _make_infix_rewriter(HEX_GROUP_PATTERN), telltales=":"
    ),
    date_format(),
    PiiFormat(
        "phone",
        rf"(?:\+1[ .-]?)?{NATIONAL_PHONE_PATTERN}|\+[1-9](?:[ .()-]{{0,2}}\d){{7,14}}",
        _make_infix_rewriter(r"\+[17]|\+\d\d|"),
    ),
)
