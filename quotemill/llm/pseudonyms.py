"""Replace PII with format-preserving pseudonyms, using only built-in Spark functions.

A value that matches a format's pattern and passes its validation is split into fields, permuted with a secret key
(:mod:`feistel`) and rendered in its original layout with any check digits recomputed. Pseudonyms are therefore valid,
consistent across documents and collision-free, and no mapping table is stored or shuffled.

==========  ============================================  ==========================================
Kind        Validation                                    Preserved
==========  ============================================  ==========================================
``email``   pattern only                                  domain, character classes and case
``iban``    mod-97 checksum equals 1                      country code
``phone``   8 to 15 digits                                country code
``card``    Luhn check digit                              first digit
``ssn``     valid area, group and serial numbers
``ipv4``    four octets up to 255                         number of digits in each octet
``date``    valid date in the years 1900 to 2099          date format
==========  ============================================  ==========================================

Names, street addresses and other free text are not detected.
"""

import hashlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    try_to_date,
    when,
    zip_with,
)

from quotemill.llm.feistel import make_field, permute
from quotemill.llm.frames import let, temp_column_name, with_expensive_column

ALPHANUMERIC = "[A-Za-z0-9]"
# Prevent matches inside a longer word or a longer dot- or hyphen-separated number.
LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d[.-](?=\d))"
RIGHT_BOUNDARY = r"(?![A-Za-z0-9]|(?<=\d)[.-]\d)"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

# The years 1900 to 2099 have 17 x 4297 days.
BASE_DATE = date(1900, 1, 1)
DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """Rules for detecting, validating and rewriting one PII format.

    ``pattern`` must not contain capturing groups. ``render`` takes the original value and the permuted field values.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    fields: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]


def pseudonymize(
    documents: DataFrame,
    key: str,
    kinds: Collection[str] | None = None,
    day_first: bool = False,
    output: str = "pii",
) -> DataFrame:
    """Replace the given ``kinds`` of PII (all kinds by default) in ``text`` with pseudonyms.

    ``output`` lists the ``kind`` and ``pseudonym`` of each replacement, in order. ``day_first`` controls how ambiguous
    dates such as 03/04/2020 are parsed. Values that fail validation are left unchanged. Null and empty texts are also
    unchanged and get an empty list. Each row is processed independently, regardless of length or duplicates. A value
    derived from the key appears in the query plan, so Spark's logs are as sensitive as the key itself.
    """
    return _replace_pii(documents, key, kinds, day_first, output, inverse=False)


def depseudonymize(
    documents: DataFrame,
    key: str,
    kinds: Collection[str] | None = None,
    day_first: bool = False,
    output: str = "pii",
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same arguments. ``output`` lists the restored values."""
    return _replace_pii(documents, key, kinds, day_first, output, inverse=True)


def build_pii_formats(day_first: bool) -> list[PiiFormat]:
    """Return the supported PII formats. If several match at the same position, the first takes precedence."""
    email = r"(?<![._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
    iban = r"[A-Z]{2}(?!00|01|99)\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d[A-Z0-9]{0,2})?)"
    phone = (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?:[ .-]\d{1,5}| ?\(\d{1,4}\))(?:[ .-]\d{2,8}){1,4}"
    )
    card = r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
    octet = r"(?:0|[1-9]\d{0,2})"
    return [
        _build_character_format(
            "email", email, lambda value: lit(True), "^()(.*)(@.*)$"
        ),
        _build_character_format(
            "iban",
            iban,
            lambda value: _iban_remainder(value) == 1,
            "^(.{4})(.*)()$",
            _with_iban_check,
        ),
        _build_character_format(
            "phone", phone, _has_phone_length, r"^(\+1|\+\d{1,3}(?=\D)|\+\d\d|)(.*)()$"
        ),
        _build_character_format(
            "card",
            card,
            lambda value: _luhn_remainder(value) == 0,
            "^(.)(.*)(.)$",
            _with_luhn_check,
        ),
        PiiFormat(
            "ssn",
            r"\d{3}-\d\d-\d{4}",
            lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
            _ssn_fields,
            _render_ssn,
        ),
        PiiFormat(
            "ipv4",
            rf"{octet}(?:\.{octet}){{3}}",
            lambda value: array_max(_extract_numbers(value)) < 256,
            _ipv4_fields,
            _render_ipv4,
        ),
        _build_date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
        _build_date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
        _build_date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
        _build_date_format(
            r"\d\d/\d\d/\d{4}", "dd/MM/yyyy" if day_first else "MM/dd/yyyy"
        ),
        _build_date_format(rf"[1-9]\d? (?:{MONTHS}) \d{{4}}", "d MMMM yyyy"),
        _build_date_format(rf"(?:{MONTHS}) [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    ]


def _replace_pii(
    documents: DataFrame,
    key: str,
    kinds: Collection[str] | None,
    day_first: bool,
    output: str,
    inverse: bool,
) -> DataFrame:
    formats = [
        fmt
        for fmt in build_pii_formats(day_first)
        if kinds is None or fmt.kind in kinds
    ]
    if not key or not formats or set(kinds or ()) - {fmt.kind for fmt in formats}:
        raise ValueError(
            "Pseudonyms need a key that is not empty, and known kinds of data."
        )
    derived_key = hashlib.sha256(key.encode()).hexdigest()
    pattern = (
        f"{LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){RIGHT_BOUNDARY}"
    )

    def dispatch_by_format(
        format_index: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        return coalesce(
            *[
                when(format_index == index, build_expr(fmt))
                for index, fmt in enumerate(formats)
            ]
        )

    def classify(value: Column) -> Column:
        format_matches = [
            when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), index))
            for index, fmt in enumerate(formats)
        ]
        return struct(value.alias("value"), coalesce(*format_matches).alias("format"))

    def build_replacement(candidate: Column) -> Column:
        value = candidate["value"]
        format_index = candidate["format"]
        kind = dispatch_by_format(format_index, lambda fmt: lit(fmt.kind))
        permuted = permute(
            dispatch_by_format(format_index, lambda fmt: fmt.fields(value)),
            derived_key,
            kind,
            inverse,
        )["value"]
        pseudonym = let(
            permuted,
            lambda values: dispatch_by_format(
                format_index, lambda fmt: fmt.render(value, values)
            ),
        )
        return struct(
            kind.alias("kind"),
            when(format_index.isNull(), value).otherwise(pseudonym).alias("pseudonym"),
        )

    # Every pattern requires a digit or "@". Most texts have neither and can skip the full regex search.
    search_text = when(col("text").rlike("[0-9@]"), col("text")).otherwise("")
    candidates = transform(regexp_extract_all(search_text, lit(pattern), 0), classify)
    replacements_col = temp_column_name()
    replacements = col(replacements_col)
    rewritten_text = _interleave(split("text", pattern), replacements["pseudonym"])
    text = when(size(replacements) == 0, col("text")).otherwise(rewritten_text)
    valid_replacements = F.filter(
        replacements, lambda replacement: replacement["kind"].isNotNull()
    )
    with_replacements = with_expensive_column(
        documents, replacements_col, transform(candidates, build_replacement)
    )
    return with_replacements.withColumns(
        {"text": text, output: valid_replacements}
    ).drop(replacements_col)


def _interleave(segments: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
        "",
    )


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit(ALPHANUMERIC), 0)


def _extract_numbers(value: Column) -> Column:
    return split(value, r"\D").cast("array<int>")


def _build_character_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    parts_pattern: str,
    postprocess: Callable[[Column], Column] = lambda value: value,
) -> PiiFormat:
    """Build a format whose fields are the alphanumerics in the second of the three groups in ``parts_pattern``."""

    def get_ascii_base(character: Column) -> Column:
        return (
            when(character >= "a", ord("a"))
            .when(character >= "A", ord("A"))
            .otherwise(ord("0"))
        )

    def to_field(character: Column) -> Column:
        return make_field(
            F.ascii(character) - get_ascii_base(character),
            when(character >= "A", 26).otherwise(10),
        )

    def render(value: Column, values: Column) -> Column:
        prefix, body, suffix = (
            regexp_extract(value, parts_pattern, group) for group in (1, 2, 3)
        )
        characters = zip_with(
            _extract_alphanumerics(body),
            values,
            lambda old, new: char(get_ascii_base(old) + new),
        )
        return let(
            concat(prefix, _interleave(split(body, ALPHANUMERIC), characters), suffix),
            postprocess,
        )

    def extract_fields(value: Column) -> Column:
        return transform(
            _extract_alphanumerics(regexp_extract(value, parts_pattern, 2)), to_field
        )

    return PiiFormat(kind, pattern, is_valid, extract_fields, render)


def _has_phone_length(value: Column) -> Column:
    return size(_extract_alphanumerics(value)).between(8, 15)


def _luhn_remainder(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = reverse(_extract_alphanumerics(value)).cast("array<int>")
    return aggregate(
        transform(reversed_digits, weight_digit),
        lit(0),
        lambda acc, digit: (acc + digit) % 10,
    )


def _with_luhn_check(value: Column) -> Column:
    payload = regexp_replace(value, ".$", "")
    return concat(
        payload,
        pmod(-_luhn_remainder(concat(payload, lit("0"))), lit(10)).cast("string"),
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character >= "A", 100).otherwise(10)
            + conv(character, 36, 10).cast("int")
        ) % 97

    return aggregate(
        _extract_alphanumerics(regexp_replace(value, "^(.{4})(.*)$", "$2$1")),
        lit(0),
        update_remainder,
    )


def _with_iban_check(value: Column) -> Column:
    return overlay(
        value,
        format_string("%02d", 98 - _iban_remainder(overlay(value, lit("00"), 3))),
        3,
    )


def _ssn_fields(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value)[index] for index in range(3))
    return array(
        make_field(area - when(area > 666, 2).otherwise(1), 898),
        make_field(group - 1, 99),
        make_field(serial - 1, 9999),
    )


def _render_ssn(value: Column, values: Column) -> Column:
    area = values[0] + when(values[0] >= 665, 2).otherwise(1)
    return format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


def _octet_lower_bound(octet: Column) -> Column:
    return when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)


def _ipv4_fields(value: Column) -> Column:
    def to_field(octet: Column) -> Column:
        return make_field(
            octet - _octet_lower_bound(octet),
            when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10),
        )

    return transform(_extract_numbers(value), to_field)


def _render_ipv4(value: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            _extract_numbers(value),
            values,
            lambda old, new: _octet_lower_bound(old) + new,
        ),
        ".",
    )


def _build_date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a date format. All date formats share one permutation, so a date maps to the same day in any format."""
    high_radix, low_radix = DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        return datediff(try_to_date(value, date_format), lit(BASE_DATE))

    def extract_fields(value: Column) -> Column:
        return array(
            make_field(floor(to_day_offset(value) / low_radix), high_radix),
            make_field(to_day_offset(value) % low_radix, low_radix),
        )

    def render(value: Column, values: Column) -> Column:
        return F.date_format(
            date_add(lit(BASE_DATE), values[0] * low_radix + values[1]), date_format
        )

    return PiiFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
        extract_fields,
        render,
    )
