"""Replace PII in text with keyed, format-preserving pseudonyms, using only built-in Spark functions.

Each value is encoded as a mixed-radix number, with one numeral per replaceable part and a radix equal to that part's
number of valid choices. A keyed Feistel network permutes the number, and check digits are then recomputed. Equal
values therefore map to the same pseudonym across documents and runs, regardless of punctuation, and distinct values
never collide.
"""

import hashlib
from collections.abc import Callable, Sequence
from string import ascii_lowercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import with_columns_no_pushdown
from patronlens.functions.fingerprint import quoted_col
from patronlens.llm.rows import unwrap_rows, wrap_rows

_FEISTEL_ROUNDS = 10
# The 73,049 days from 1900 to 2099, factored into two radices.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Permutes a mixed-radix number, given arrays of its numerals and their radices.
PermuteFn = Callable[[Column, Column], Column]


class PiiType(NamedTuple):
    """A regex without capture groups, and a function that maps a match to its pseudonym, or to null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, PermuteFn], Column]


def pseudonymize(
    documents: DataFrame,
    secret: str,
    kinds: Sequence[str] | None = None,
    text: str = "text",
    found: str | None = "pii_kinds",
    reverse: bool = False,
) -> DataFrame:
    """Replace valid PII values in the `text` column with pseudonyms, leaving the surrounding text unchanged.

    `kinds` selects entries of `PII_TYPES` and defaults to all of them. Unless it is None, `found` names an output
    column that lists the PII type of each replaced value, overwriting any column with that name. With the same
    `secret`, `reverse` restores the original text. The key derived from the secret appears in the query plan, so
    treat plans and event logs as being as sensitive as the secret itself.

    Null texts stay null and, like empty ones, have no matches. Texts are scanned in full regardless of length. All
    rows are preserved and no shuffle is required.
    """
    selected_types = {name: PII_TYPES[name] for name in kinds or PII_TYPES}
    pattern = rf"(?<![\p{{L}}\p{{N}}_])(?<!\d\.)(?:{'|'.join(pii_type.pattern for pii_type in selected_types.values())}){_END_BOUNDARY_PATTERN}"

    def build_replacement(value: Column) -> Column:
        def replace_if_type_matches(name: str, pii_type: PiiType) -> Column:
            key = hashlib.sha256(f"{name}:{secret}".encode()).hexdigest()
            pseudonym = pii_type.pseudonym(
                value,
                lambda numerals, radices: feistel_permute(
                    numerals, radices, key, reverse
                ),
            )
            replacement = F.struct(F.lit(name).alias("kind"), pseudonym.alias("new"))
            return F.when(value.rlike(f"^(?:{pii_type.pattern})$"), replacement)

        return F.coalesce(
            *(replace_if_type_matches(*entry) for entry in selected_types.items())
        ).withField("old", value)

    # Every PII type contains a digit or an @, and prefiltering on those is much cheaper than running the full regex.
    matches = F.when(
        F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(pattern), 0)
    )
    replacements = F.transform(F.coalesce(matches, F.array()), build_replacement)
    wrapped_df = with_columns_no_pushdown(
        wrap_rows(documents, text=quoted_col(text).cast("string")), values=replacements
    )
    valid_replacements = F.filter("values", lambda value: value.new.isNotNull())
    output_values = F.transform(
        "values", lambda value: F.coalesce(value.new, value.old)
    )
    new_text = F.when(
        F.size(valid_replacements) > 0,
        _interleave(F.split("text", pattern), output_values),
    ).otherwise(F.col("text"))
    row = F.col("row").withField("`" + text.replace("`", "``") + "`", new_text)
    wrapped_df = wrapped_df.select(
        row.alias("row"), valid_replacements["kind"].alias(found or "kinds")
    )
    return unwrap_rows(wrapped_df, found) if found else unwrap_rows(wrapped_df)


def feistel_permute(
    numerals: Column, radices: Column, key: str, reverse: bool = False
) -> Column:
    """Apply a keyed permutation, or its inverse, over all arrays of longs with 0 <= numerals[i] < radices[i].

    The even and odd indices form the two Feistel halves. Rounds alternate between them, shifting one half modulo
    its radices by offsets derived from a SHA-256 of the key, the round index, the radices and the other half.
    """
    rounds = list(range(_FEISTEL_ROUNDS))[:: -1 if reverse else 1]

    def run_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            other_half = F.filter(state, lambda _, i: i % 2 != round_idx % 2)
            digest = F.sha2(
                F.concat_ws(
                    ":",
                    F.lit(key),
                    round_idx,
                    radices.cast("string"),
                    other_half.cast("string"),
                ),
                256,
            )

            def shift_numeral(digest: Column, numeral: Column, i: Column) -> Column:
                offset = F.pmod(F.xxhash64(digest, i), radices[i]) * (
                    -1 if reverse else 1
                )
                return F.when(
                    i % 2 == round_idx % 2, F.pmod(numeral + offset, radices[i])
                ).otherwise(numeral)

            return _let(
                digest,
                lambda digest: F.transform(
                    state, lambda numeral, i: shift_numeral(digest, numeral, i)
                ),
            )

        return F.aggregate(F.lit(rounds), numerals.cast("array<long>"), apply_round)

    return _let(radices, run_rounds)


def _pseudonymize_email(value: Column, permute: PermuteFn) -> Column:
    """Replace the letters and digits of the local part, preserving letter case and the domain."""
    alphabet = F.lit(ascii_lowercase + digits)

    def replace_char(char: Column, numeral: Column) -> Column:
        new_char = alphabet.substr(
            (numeral + F.when(char.between("0", "9"), 27).otherwise(1)).cast("int"),
            F.lit(1),
        )
        return (
            F.when(get_radix(char) == 1, char)
            .when(char == F.lower(char), new_char)
            .otherwise(F.upper(new_char))
        )

    def get_radix(char: Column) -> Column:
        return (
            F.when(char.between("0", "9"), 10)
            .when(char.rlike("[A-Za-z]"), 26)
            .otherwise(1)
        )

    local_chars = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("."), 0)
    numerals = F.transform(
        local_chars,
        lambda char: F.pmod(F.position(F.lower(char), alphabet) - 1, F.lit(26))
        % get_radix(char),
    )
    new_chars = F.zip_with(
        local_chars,
        permute(numerals, F.transform(local_chars, get_radix)),
        replace_char,
    )
    return F.concat(
        F.array_join(new_chars, ""), F.lit("@"), F.substring_index(value, "@", -1)
    )


def _pseudonymize_iban(value: Column, permute: PermuteFn) -> Column:
    """Replace the account digits and recompute the mod-97 check digits, preserving the country code and any letters."""

    def compute_check_digits(iban: Column) -> Column:
        rearranged = F.concat(
            F.replace(F.substr(iban, F.lit(5)), F.lit(" ")),
            F.left(iban, F.lit(2)),
            F.lit("00"),
        )
        numbers = F.transform(
            F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%02d", 98 - remainder)

    account = _transform_digits(
        F.substr(value, F.lit(5)), lambda numerals: _permute_digits(numerals, permute)
    )
    new_iban = _let(
        F.concat(F.left(value, F.lit(4)), account),
        lambda iban: F.overlay(iban, compute_check_digits(iban), 3),
    )
    return F.when(compute_check_digits(value) == F.substring(value, 3, 2), new_iban)


def _pseudonymize_card(value: Column, permute: PermuteFn) -> Column:
    """Replace the account digits and recompute the Luhn check digit.

    The card network prefix is preserved: the first digit, or the first two if the number starts with 2.
    """

    def compute_check_digit(payload: Column) -> Column:
        weighted = F.transform(F.reverse(payload), lambda digit, i: digit * (2 - i % 2))
        total = F.aggregate(
            weighted,
            F.lit(0).cast("long"),
            lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
        )
        return F.pmod(-total, F.lit(10))

    def replace_digits(card_digits: Column) -> Column:
        prefix_length = F.when(card_digits[0] == 2, 2).otherwise(1)
        account = F.slice(
            card_digits, prefix_length + 1, F.size(card_digits) - prefix_length - 1
        )
        payload = F.concat(
            F.slice(card_digits, 1, prefix_length), _permute_digits(account, permute)
        )
        is_valid = compute_check_digit(
            F.slice(card_digits, 1, F.size(card_digits) - 1)
        ) == F.element_at(card_digits, -1)
        return F.when(
            is_valid,
            _let(
                payload,
                lambda payload: F.array_append(payload, compute_check_digit(payload)),
            ),
        )

    return _transform_digits(value, replace_digits)


def _pseudonymize_ssn(value: Column, permute: PermuteFn) -> Column:
    """Map a valid SSN to another: area 001 to 899 excluding 666, with a non-zero group and serial number."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    permuted = permute(
        F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        F.lit([898, 99, 9999]),
    )

    def format_ssn(numerals: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            numerals[0] + 1 + (numerals[0] >= 665).cast("int"),
            numerals[1] + 1,
            numerals[2] + 1,
        )

    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        _let(permuted, format_ssn),
    )


def _pseudonymize_phone(value: Column, permute: PermuteFn) -> Column:
    """Replace the national part of a phone number that has 8 to 15 digits in total.

    The country code is preserved, so a number gets the same pseudonym with or without it.
    """
    country_code = F.regexp_extract(value, f"^{_COUNTRY_CODE_PATTERN}", 0)
    national_number = _transform_digits(
        F.substr(value, F.length(country_code) + 1),
        lambda numerals: _permute_digits(numerals, permute),
    )
    return F.when(
        F.regexp_count(value, F.lit(r"\d")).between(8, 15),
        F.concat(country_code, national_number),
    )


def _pseudonymize_ip_address(value: Column, permute: PermuteFn) -> Column:
    """Replace each IPv4 octet with a value below 256 that has the same number of digits."""
    lower_bounds = F.transform(
        _extract_numbers(value),
        lambda n: F.when(n < 10, 0).when(n < 100, 10).otherwise(100),
    )
    radices = F.transform(
        _extract_numbers(value),
        lambda n: F.when(n < 10, 10).when(n < 100, 90).otherwise(156),
    )
    permuted = permute(
        F.zip_with(_extract_numbers(value), lower_bounds, lambda n, low: n - low),
        radices,
    )
    new_octets = F.zip_with(
        permuted, lower_bounds, lambda numeral, low: (numeral + low).cast("string")
    )
    return F.when(
        F.array_max(_extract_numbers(value)) < 256, F.array_join(new_octets, ".")
    )


def _pseudonymize_numeric_date(value: Column, permute: PermuteFn) -> Column:
    """Map a date from 1900 to 2099 to another in the same format: 2023-03-07, 03/07/2023 or 07.03.2023.

    If the input omits a leading zero, the output is not zero-padded. Reversing restores the date but may add padding.
    """
    is_iso = value.contains("-")
    is_month_first = value.contains("/")
    is_unpadded = F.length(value) < 10
    first, second, third = (_extract_numbers(value)[i] for i in range(3))
    date_parts = (
        F.when(is_iso, F.array(first, second, third))
        .when(is_month_first, F.array(third, first, second))
        .otherwise(F.array(third, second, first))
    )
    date_format = (
        F.when(is_iso, "%1$d-%2$02d-%3$02d")
        .when(is_month_first, "%2$02d/%3$02d/%1$d")
        .otherwise("%3$02d.%2$02d.%1$d")
    )
    date_format = F.when(is_unpadded, F.replace(date_format, F.lit("02"))).otherwise(
        date_format
    )
    return _permute_date(
        date_parts,
        permute,
        lambda date: F.printf(date_format, F.year(date), F.month(date), F.day(date)),
    )


def _pseudonymize_month_name_date(value: Column, permute: PermuteFn) -> Column:
    """Like `_pseudonymize_numeric_date`, but for dates such as 7 March 2023 and March 7, 2023.

    The output day is zero-padded only if the input day has a leading zero.
    """
    month = F.array_position(F.lit(_MONTHS), F.regexp_extract(value, "[A-Za-z]+", 0))
    day_format = F.when(value.rlike(r"\b0"), "%3$02d").otherwise("%3$d")
    date_format = F.replace(
        F.regexp_replace(value, r"\b\d\d?\b", "#"),
        F.right(value, F.lit(4)),
        F.lit("%1$d"),
    )
    date_format = F.replace(
        F.regexp_replace(date_format, "[A-Z][a-z]+", r"%2\$s"), F.lit("#"), day_format
    )

    def format_date(date: Column) -> Column:
        return F.printf(
            date_format,
            F.year(date),
            F.element_at(F.lit(_MONTHS), F.month(date)),
            F.day(date),
        )

    return _permute_date(
        F.array(_extract_numbers(value)[1], month, _extract_numbers(value)[0]),
        permute,
        format_date,
    )


def _pseudonymize_date(value: Column, permute: PermuteFn) -> Column:
    return F.when(
        value.contains(" "), _pseudonymize_month_name_date(value, permute)
    ).otherwise(_pseudonymize_numeric_date(value, permute))


def _permute_date(
    date_parts: Column, permute: PermuteFn, format_date: Callable[[Column], Column]
) -> Column:
    """Return the formatted replacement for [year, month, day], or null if it is not a valid date from 1900 to 2099."""
    start_date, (high_radix, low_radix) = F.lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def permute_day_offset(day_offset: Column) -> Column:
        permuted = permute(
            F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
            F.lit([high_radix, low_radix]),
        )
        new_date = _let(
            permuted,
            lambda numerals: F.date_add(
                start_date, (numerals[0] * low_radix + numerals[1]).cast("int")
            ),
        )
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1),
            _let(new_date, format_date),
        )

    return _let(
        F.date_diff(
            F.array_join(date_parts.cast("array<string>"), "-").try_cast("date"),
            start_date,
        ),
        permute_day_offset,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Catalyst would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<long>")


def _permute_digits(numerals: Column, permute: PermuteFn) -> Column:
    return permute(numerals, F.array_repeat(F.lit(10), F.size(numerals)))


def _transform_digits(
    value: Column, transform_fn: Callable[[Column], Column]
) -> Column:
    """Apply `transform_fn` to the array of digits in `value`, leaving all other characters in place."""
    new_digits = _let(
        F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<long>"), transform_fn
    )
    return _interleave(F.split(value, r"\d"), new_digits)


def _interleave(segments: Column, insertions: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, insertions, lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )


# A match must not be the prefix of a word or a longer dotted number, but an ISO 8601 time may follow it.
_END_BOUNDARY_PATTERN = r"(?:(?![\p{L}\p{N}_]|\.\d)|(?=T\d\d:\d\d))"
_MONTHS = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
# IBAN lengths for Single Euro Payments Area (SEPA) countries, per ISO 13616.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
# ITU-T E.164 country calling codes: two one-digit codes, the listed two-digit codes, and three digits otherwise.
_COUNTRY_CODE_PATTERN = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)


def _build_iban_pattern() -> str:
    """Build the IBAN regex.

    Uses the country's IBAN length, where known, so that an uppercase word after a space-separated IBAN is not
    matched as an extra group.
    """

    def build_spaced_pattern(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        last_group = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        return rf"(?<=(?:{'|'.join(countries.split())})\d\d)(?: [A-Z\d]{{4}}){{{num_groups}}}{last_group}"

    known_length_pattern = "|".join(
        build_spaced_pattern(*entry) for entry in _IBAN_LENGTHS.items()
    )
    return (
        r"[A-Z]{2}\d\d(?:"
        + known_length_pattern
        + r"|[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
    )


# If two PII types match at the same position, the one listed first takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiType(_build_iban_pattern(), _pseudonymize_iban),
    # No card number starts with 20 or 21, so a preceding year is not matched as the card's first group.
    "card": PiiType(
        r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{4,5}|-\d{6}-\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": PiiType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9]\d{7,14}"
        rf"|{_COUNTRY_CODE_PATTERN}(?:[ -]?\(\d{{1,4}}\))?(?:[ -]?\d){{5,12}}",
        _pseudonymize_phone,
    ),
    "ip_address": PiiType(
        r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}", _pseudonymize_ip_address
    ),
    "date": PiiType(
        r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
        rf"|(?:\d\d? (?:{'|'.join(_MONTHS)})|(?=[A-S])(?:{'|'.join(_MONTHS)}) \d\d?,?) (?:19|20)\d\d",
        _pseudonymize_date,
    ),
}
