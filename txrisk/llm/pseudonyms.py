"""Format-preserving PII pseudonymization using only built-in Spark functions.

A value that passes validation for its PII type is parsed into an array of mixed-radix digits. A keyed Feistel network
encrypts the digits, and the result is rendered in the original format with recomputed check digits. A pseudonym is
therefore a valid value of the same length, and equal values map consistently across documents without a lookup table.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_lowercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    format_string,
    get,
    instr,
    left,
    length,
    lit,
    lower,
    lpad,
    month,
    pmod,
    printf,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    year,
    zip_with,
)

from txrisk.llm.expressions import bind_once, array_sum
from txrisk.llm.tasks import with_struct_fields

FEISTEL_ROUNDS = 10


class PiiType(NamedTuple):
    """Defines how one type of PII is detected, parsed and formatted.

    ``read`` parses a match of ``pattern`` into an array of (``digit``, ``radix``) structs, or null if it is invalid.
    ``write`` takes the match and replacement digits, and returns the formatted value. Every valid value also contains
    the cheaper pattern ``hint``, a prefilter that lets most texts skip the full search.
    """

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    hint: str = "[0-9]"


def _radix_digit(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("int").alias("digit"), lit(radix).cast("int").alias("radix")
    )


def _extract_integers(value: Column, pattern: str = "[0-9]") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _decimal_digits(value: Column) -> Column:
    return transform(_extract_integers(value), lambda digit: _radix_digit(digit, 10))


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            separators,
            values,
            lambda sep, value: concat_ws("", sep, value.cast("string")),
        ),
        "",
    )


def _replace_digits(value: Column, new: Column) -> Column:
    return _interleave(split(value, "[0-9]"), new)


def _luhn_sum(card_digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return array_sum(transform(F.reverse(card_digits), weight_digit))


def _parse_card(value: Column) -> Column:
    """Parse a Luhn-valid card number. The first digit identifies the card type and is preserved."""
    card_digits = _extract_integers(value)
    return when(
        _luhn_sum(card_digits) % 10 == 0,
        F.slice(_decimal_digits(value), 2, size(card_digits) - 2),
    )


def _format_card(value: Column, new: Column) -> Column:
    payload = concat(F.slice(_extract_integers(value), 1, 1), new)
    return _replace_digits(
        value,
        array_append(
            payload, pmod(-_luhn_sum(array_append(payload, 0)), 10).cast("int")
        ),
    )


def _iban_remainder(value: Column) -> Column:
    rotated = regexp_extract_all(
        concat(substr(value, lit(5)), left(value, lit(4))), lit(r"\S"), 0
    )
    numbers = transform(rotated, lambda symbol: conv(symbol, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _parse_iban(value: Column) -> Column:
    """Parse the account digits of a valid IBAN. The country code and any letters in the account are preserved."""
    account_digits = _decimal_digits(substr(value, lit(5)))
    return when(
        (_iban_remainder(value) == 1) & (size(account_digits) >= 6), account_digits
    )


def _format_iban(value: Column, new: Column) -> Column:
    country = left(value, lit(2))
    account = _replace_digits(substr(value, lit(5)), new)
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return format_string("%s%02d%s", country, check_digits, account)


def _parse_ssn(value: Column) -> Column:
    """Parse an SSN. All parts must be nonzero, and the area must be at most 899 and not 666."""
    area, group, serial = (
        _extract_integers(value, "[0-9]+")[part] for part in range(3)
    )
    radix_digits = array(
        _radix_digit(area - 1 - (area > 666).cast("int"), 898),
        _radix_digit(group - 1, 99),
        _radix_digit(serial - 1, 9999),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), radix_digits
    )


def _format_ssn(_: Column, new: Column) -> Column:
    return format_string(
        "%03d-%02d-%04d",
        new[0] + 1 + (new[0] >= 665).cast("int"),
        new[1] + 1,
        new[2] + 1,
    )


# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_CALLING_CODE = r"\A\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|\A1[-. ]"


def _parse_phone(value: Column) -> Column:
    """Parse the national number. The calling code is preserved, so the pseudonym is the same with or without it."""
    return when(
        size(_extract_integers(value)).between(8, 15),
        _decimal_digits(regexp_replace(value, _CALLING_CODE, "")),
    )


def _format_phone(value: Column, new: Column) -> Column:
    national_number = regexp_replace(value, _CALLING_CODE, "")
    return concat(
        regexp_extract(value, _CALLING_CODE, 0), _replace_digits(national_number, new)
    )


def _min_octet_of_same_width(octet: Column) -> Column:
    return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _parse_ipv4(value: Column) -> Column:
    """Parse an IPv4 address, using radices that preserve the number of digits in each octet."""

    def encode_octet(octet: Column) -> Column:
        return _radix_digit(
            octet - _min_octet_of_same_width(octet),
            when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    octets = _extract_integers(value, "[0-9]+")
    return when(array_max(octets) <= 255, transform(octets, encode_octet))


def _format_ipv4(value: Column, new: Column) -> Column:
    def format_octet(original: Column, digit: Column) -> Column:
        return lpad(
            (_min_octet_of_same_width(original.cast("int")) + digit).cast("string"),
            length(original),
            "0",
        )

    return array_join(zip_with(split(value, r"\."), new, format_octet), ".")


# Supported dates span 271 * 270 days from this date, ending in 2100. Each date uses the first format it is valid in.
_MIN_DATE = "1900-01-01"
_DATE_RADICES = (271, 270)
_DATE_FORMATS = (
    (r"([0-9]{4})-([0-9]{2})-([0-9]{2})", (1, 2, 3), "%1$04d-%2$02d-%3$02d"),
    (r"([0-9]{4})/([0-9]{2})/([0-9]{2})", (1, 2, 3), "%1$04d/%2$02d/%3$02d"),
    (r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", (3, 2, 1), "%3$02d.%2$02d.%1$04d"),
    (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", (3, 1, 2), "%2$02d/%3$02d/%1$04d"),
    (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", (3, 2, 1), "%3$02d/%2$02d/%1$04d"),
)


def _match_date_format(value: Column) -> Column:
    def try_parse(pattern: str, groups: tuple[int, ...], template: str) -> Column:
        iso_date = concat_ws(
            "-", *(regexp_extract(value, pattern, group) for group in groups)
        )
        day_offset = datediff(iso_date.try_cast("date"), lit(_MIN_DATE))
        return struct(day_offset.alias("day"), lit(template).alias("layout"))

    candidates = array(*(try_parse(*date_format) for date_format in _DATE_FORMATS))
    return get(F.filter(candidates, lambda candidate: candidate["day"].isNotNull()), 0)


def _parse_date(value: Column) -> Column:
    high_radix, low_radix = _DATE_RADICES

    def encode_day(day: Column) -> Column:
        return when(
            day.between(0, high_radix * low_radix - 1),
            array(
                _radix_digit(floor(day / low_radix), high_radix),
                _radix_digit(day % low_radix, low_radix),
            ),
        )

    return bind_once(_match_date_format(value)["day"], encode_day)


def _format_date(value: Column, new: Column) -> Column:
    date = date_add(lit(_MIN_DATE), new[0] * _DATE_RADICES[1] + new[1])
    return printf(
        _match_date_format(value)["layout"], year(date), month(date), dayofmonth(date)
    )


class _AlphabetCodec(NamedTuple):
    """Replaces each character with one from the same alphabet, preserving case.

    A character is left unchanged if it is in none of the alphabets, is part of the prefix matched by ``head``, or is
    not followed by the lookahead pattern ``before``.
    """

    alphabets: Sequence[str]
    head: str = ""
    before: str = ""

    def read(self, value: Column) -> Column:
        def encode_character(character: Column) -> Column:
            alphabet = self._alphabet_of(character)
            return _radix_digit(instr(alphabet, lower(character)) - 1, length(alphabet))

        characters = self._characters(value)
        return when(size(characters) > 0, transform(characters, encode_character))

    def write(self, value: Column, new: Column) -> Column:
        def decode_character(original: Column, digit: Column) -> Column:
            replacement = substr(self._alphabet_of(original), digit + 1, lit(1))
            return when(original == lower(original), replacement).otherwise(
                upper(replacement)
            )

        characters = zip_with(self._characters(value), new, decode_character)
        body = _interleave(split(self._body(value), self._replaceable()), characters)
        return concat(regexp_extract(value, rf"\A{self.head}", 0), body)

    def _replaceable(self) -> str:
        letters = "".join(self.alphabets)
        return f"[{letters}{letters.upper()}](?={self.before})"

    def _body(self, value: Column) -> Column:
        return regexp_replace(value, rf"\A{self.head}", "")

    def _characters(self, value: Column) -> Column:
        return regexp_extract_all(self._body(value), lit(self._replaceable()), 0)

    def _alphabet_of(self, character: Column) -> Column:
        return coalesce(
            *(
                when(lit(alphabet).contains(lower(character)), alphabet)
                for alphabet in self.alphabets
            )
        )


_EMAIL_CODEC = _AlphabetCodec(
    (ascii_lowercase, digits, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"), before=".*@"
)

# Zeros are preserved, so the full and compressed forms of an IPv6 address get the same pseudonym.
_HEX_CODEC = _AlphabetCodec(("123456789", "abcdef"))


def _parse_ipv6(value: Column) -> Column:
    """Parse an IPv6 address with eight groups, or three to seven groups and one ``::``.

    Matches without a decimal digit are rejected because they are more likely to be source code identifiers.
    """
    n_groups, n_double_colons = (
        regexp_count(value, lit(pattern)) for pattern in ("[^:]+", "::")
    )
    is_well_formed = when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )
    return when(is_well_formed & value.rlike("[0-9]"), _HEX_CODEC.read(value))


# An access key mixes letters and digits and follows a label or a well-known issuer prefix, both of which are preserved.
_KEY_LABEL = r"""(?i:(?:token|secret|password|(?:api|access|secret)[_-]?key)["']? ?[:=] ?["']?|bearer )"""
_KEY_PREFIX = r"(?:[a-z]{2,8}[_-]){0,2}"
_KEY_ISSUER = r"gh[pousr]_|[rs]k_(?:live|test)_"
_KEY_BODY = r"(?=[A-Za-z+/]{0,255}[0-9])(?=[0-9+/]{0,255}[A-Za-z])[A-Za-z0-9][A-Za-z0-9+/]{15}[A-Za-z0-9+/_-]{0,240}"

# Letters are split into two alphabets so that hexadecimal keys remain hexadecimal.
_ACCESS_KEY_CODEC = _AlphabetCodec(
    (digits, "abcdef", "ghijklmnopqrstuvwxyz"),
    head=rf"{_KEY_LABEL}?(?:[A-Z]{{4}}(?=[A-Z0-9]{{16}}\z)|{_KEY_PREFIX})",
)

# All quantifiers are bounded, so matching takes linear time on any text. The first matching type takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}",
        _EMAIL_CODEC.read,
        _EMAIL_CODEC.write,
        hint="@",
    ),
    PiiType(
        "access_key",
        rf"(?:{_KEY_LABEL}{_KEY_PREFIX}|{_KEY_ISSUER}){_KEY_BODY}|A[KS]IA[A-Z0-9]{{16}}",
        _ACCESS_KEY_CODEC.read,
        _ACCESS_KEY_CODEC.write,
        hint="[0-9]|A[KS]IA",
    ),
    PiiType(
        "mac_address",
        r"(?<!\b\p{XDigit}{2}[:-])(?:(?:\p{XDigit}{2}:){5}|(?:\p{XDigit}{2}-){5})"
        r"\p{XDigit}{2}(?![:-]{1,2}\p{XDigit})",
        _HEX_CODEC.read,
        _HEX_CODEC.write,
        hint="[:-]..[:-]",
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?)",
        _parse_iban,
        _format_iban,
    ),
    PiiType(
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _parse_card,
        _format_card,
    ),
    PiiType("social_security", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _parse_ssn, _format_ssn),
    PiiType(
        "date",
        r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4}",
        _parse_date,
        _format_date,
    ),
    PiiType(
        "ip_address",
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _parse_ipv4,
        _format_ipv4,
    ),
    PiiType(
        "phone",
        r"(?:\+1[-. ]?|1[-. ])?(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-. ][0-9]{4}"
        r"|\+1(?:[-. ]?[0-9]){10}|\+[2-9](?:[-() ]{0,2}[0-9]){7,14}",
        _parse_phone,
        _format_phone,
    ),
    PiiType(
        "ipv6_address",
        r"(?=(?:\p{XDigit}{1,4}:){1,6}:|(?:\p{XDigit}{1,4}:){7})"
        r"\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,15}(?:::)?(?!\.[0-9])",
        _parse_ipv6,
        _HEX_CODEC.write,
    ),
)


def pseudonymize(
    documents: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymize the PII in ``text``, and add ``n_replaced`` and the sorted ``kinds_replaced``.

    Matches that fail validation and all other text are left unchanged, and text length is preserved. Null text remains
    null, with no replacements. Rows are processed independently, so duplicates get identical results and no shuffle is
    needed. Existing columns with these names are replaced.

    ``reverse`` restores the original values given the same ``key``. The only exception is a DD/MM/YYYY date whose
    pseudonym is also valid as MM/DD/YYYY. The key appears as a literal in the query plan: redact it from Spark's logs
    with ``spark.sql.redaction.string.regex``.
    """
    return with_struct_fields(
        documents, pseudonymize_text(col("text"), key, pii_types, reverse)
    )


def pseudonymize_text(
    text: Column,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    reverse: bool = False,
) -> Column:
    """Return the three output columns of :func:`pseudonymize` as a struct."""
    if not key:
        raise ValueError("Pseudonyms need a key.")
    alternatives = "|".join(pii_type.pattern for pii_type in pii_types)
    # Don't match inside a longer word or number, but allow a date to be followed by a time component.
    pattern = (
        rf"(?<![A-Za-zÀ-ɏ0-9])(?:{alternatives})(?:(?![A-Za-zÀ-ɏ0-9])|(?=T[0-9]{{2}}:))"
    )

    def apply_replacements(replacements: Column) -> Column:
        type_names = array_compact(replacements["kind"])
        new_text = when(
            size(type_names) > 0,
            _interleave(split(text, pattern), replacements["value"]),
        ).otherwise(text)
        return struct(
            new_text.alias("text"),
            size(type_names).cast("bigint").alias("n_replaced"),
            sort_array(array_distinct(type_names)).alias("kinds_replaced"),
        )

    prefilter_pattern = "|".join(dict.fromkeys(pii_type.hint for pii_type in pii_types))
    matches = regexp_extract_all(
        when(text.rlike(prefilter_pattern), text).otherwise(""), lit(pattern), 0
    )
    return bind_once(
        transform(
            matches, lambda value: _pseudonymize_match(value, key, pii_types, reverse)
        ),
        apply_replacements,
    )


def permute_digits(
    radix_digits: Column, key: str, tweak: Column, reverse: bool = False
) -> Column:
    """Apply the permutation selected by ``key`` and ``tweak`` to ``radix_digits`` and return the resulting digits.

    The even and odd positions form the two halves of an alternating Feistel network. Each round adds a keyed SHA-256 of
    one half to the other, digit by digit.
    """
    rounds = lit(list(range(FEISTEL_ROUNDS))[:: -1 if reverse else 1])

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = transform(
            state,
            lambda digit, i: when((i + round_index) % 2 == 1, digit).otherwise(-1),
        )

        def shift_half(digest: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                radix = radix_digits[i]["radix"]
                shift = pmod(xxhash64(digest, i), radix).cast("int")
                shifted = pmod(digit - shift if reverse else digit + shift, radix)
                return when((i + round_index) % 2 == 0, shifted).otherwise(digit)

            return transform(state, shift_digit)

        message = concat_ws(
            "|", tweak, round_index, fixed_half.cast("array<string>"), lit(key)
        )
        return bind_once(sha2(message, 256), shift_half)

    return aggregate(rounds, radix_digits["digit"], apply_round)


def _pseudonymize_match(
    value: Column, key: str, pii_types: Sequence[PiiType], reverse: bool
) -> Column:
    """Return a match's PII type (``kind``) and new ``value``, or a null type and the original value if it is invalid."""

    def dispatch_by_type(
        type_name: Column, build_expr: Callable[[PiiType], Column]
    ) -> Column:
        return reduce(
            lambda acc, pii_type: acc.when(
                type_name == pii_type.name, build_expr(pii_type)
            ),
            pii_types,
            F,
        )

    def replace_match(type_name: Column) -> Column:
        def build_replacement(radix_digits: Column) -> Column:
            pseudonym = bind_once(
                permute_digits(radix_digits, key, type_name, reverse),
                lambda new: dispatch_by_type(
                    type_name, lambda pii_type: pii_type.write(value, new)
                ),
            )
            is_valid = radix_digits.isNotNull()
            return struct(
                when(is_valid, type_name).alias("kind"),
                when(is_valid, pseudonym).otherwise(value).alias("value"),
            )

        return bind_once(
            dispatch_by_type(type_name, lambda pii_type: pii_type.read(value)),
            build_replacement,
        )

    return bind_once(
        coalesce(
            *(
                when(value.rlike(rf"\A(?:{pii_type.pattern})\z"), pii_type.name)
                for pii_type in pii_types
            )
        ),
        replace_match,
    )
