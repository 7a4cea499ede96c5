"""Replace PII with format-preserving pseudonyms, using only DataFrame operations.

Each value that passes its format's validation is parsed into mixed-radix digits. A keyed Feistel
network permutes the digits, which are written back in the original format with recomputed check
digits. The mapping is deterministic and one-to-one, so it preserves links between documents
without building or shuffling a lookup table.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    ifnull,
    length,
    lit,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from linkgauge.functions.expressions import alias_columns

FEISTEL_ROUNDS = 10

# Spark redacts this setting from its logs because the name contains "secret".
SECRET_KEY_CONF = "spark.linkgauge.pseudonymSecret"
_INSECURE_DEFAULT_KEY = "a public key for trials, which protects nothing"


def get_session_key(spark: SparkSession) -> str:
    """Return the key from the session config, or warn and fall back to an insecure default."""
    key = spark.conf.get(SECRET_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is unset: anyone can undo pseudonyms", SECRET_KEY_CONF
        )
    return key or _INSECURE_DEFAULT_KEY


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII in ``text``, and list the kind of each replaced value in ``pii_kinds``.

    ``PII_FORMATS`` defines the supported kinds. Text length is preserved, and matches that fail
    validation are left unchanged. Anyone with ``key`` can reverse the pseudonyms, and it appears
    in query plans, so treat event logs as being as sensitive as the key.

    Rows are processed independently, with no shuffle. Null text stays null and has no PII kinds.
    """
    text = col("text")
    pattern = _START + "(?:" + "|".join(fmt.pattern for fmt in PII_FORMATS) + ")" + _END
    matches = when(
        text.rlike(_PREFILTER_PATTERN), regexp_extract_all(text, lit(pattern), 0)
    )
    replacements = transform(
        ifnull(matches, array()), lambda value: _build_replacement(value, key)
    )
    # Stage the replacements in the output column to avoid overwriting any other column.
    staged = docs.withColumn("pii_kinds", replacements)
    values = col("pii_kinds")
    rewritten = when(size(values) > 0, _substitute(text, pattern, values["text"]))
    return staged.withColumns(
        {"text": rewritten.otherwise(text), "pii_kinds": array_compact(values["kind"])}
    )


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed permutation over the space of digit arrays with the given ``radices``.

    The even and odd positions form the two halves of the Feistel network. Each round adds a
    keyed hash of one half to the other, which is invertible for any radices.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2).cast(
            "array<string>"
        )

        def shift_digit(digit: Column, i: Column) -> Column:
            digest = sha2(concat_ws("|", key, round_index, i, fixed_half), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = ((digit + shift) % radices[i]).cast("int")
            return when(i % 2 == round_index % 2, shifted).otherwise(digit)

        return transform(state, shift_digit)

    return aggregate(
        lit(list(range(FEISTEL_ROUNDS))), digits.cast("array<int>"), apply_round
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), body)[0]


def _substitute(text: Column, pattern: str, values: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``values``."""
    parts = zip_with(
        split(text, pattern), values, lambda prefix, value: concat_ws("", prefix, value)
    )
    return array_join(parts, "")


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


class PiiFormat:
    """Base class for a PII format: its pattern, validation, and conversion to and from digits."""

    name: str
    pattern: str

    def valid(self, value: Column) -> Column:
        return lit(True)

    def read(self, value: Column) -> Column:
        raise NotImplementedError

    def radices(self, value: Column) -> Column:
        return array_repeat(lit(10), size(self.read(value)))

    def write(self, value: Column, digits: Column) -> Column:
        raise NotImplementedError


class Card(PiiFormat):
    """A payment card. Pseudonyms keep the leading network digit and pass the Luhn check."""

    name = "card"
    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(digits),
            lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
        )
        return aggregate(terms, lit(0), lambda acc, term: acc + term)

    def valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_numbers(value)) % 10 == 0

    def read(self, value: Column) -> Column:
        return _extract_numbers(value, r"(?<=.)\d(?=.)")

    def write(self, value: Column, digits: Column) -> Column:
        payload = concat(_extract_numbers(value, r"^\d"), digits)
        check_digit = pmod(-self._luhn_sum(array_append(payload, 0)), lit(10))
        return _substitute(value, r"\d", array_append(payload, check_digit))


class Iban(PiiFormat):
    """An IBAN. Pseudonyms keep the letters and pass the mod-97 check."""

    name = "iban"
    pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"

    @staticmethod
    def _remainder(value: Column) -> Column:
        def update_remainder(acc: Column, char: Column) -> Column:
            return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

        rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
        return aggregate(_extract_matches(rotated, r"\w"), lit(0), update_remainder)

    def valid(self, value: Column) -> Column:
        return self._remainder(value) == 1

    def read(self, value: Column) -> Column:
        return _extract_numbers(value, r"(?<=.{4})\d")

    def write(self, value: Column, digits: Column) -> Column:
        zero_check_iban = _substitute(value, r"\d", concat(lit([0, 0]), digits))
        return overlay(
            zero_check_iban,
            format_string("%02d", 98 - self._remainder(zero_check_iban)),
            3,
        )


class Phone(PiiFormat):
    """A North American phone number. Its ten digits get the same pseudonym in every format."""

    name = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}|\+1(?: ?\d){10}"
    _private_digit = r"\d(?!(?:\D*\d){10})"

    def read(self, value: Column) -> Column:
        return _extract_numbers(value, self._private_digit)

    def write(self, value: Column, digits: Column) -> Column:
        return _substitute(value, self._private_digit, digits)


class InternationalPhone(Phone):
    """Any other ``+``-prefixed phone number. Pseudonyms keep the two leading region digits."""

    pattern = r"\+[2-9]\d(?:[ ()-]{0,2}\d){6,13}"
    _private_digit = r"(?<=.{3})\d"


class SocialSecurityNumber(PiiFormat):
    """A US SSN. The area is 1 to 899 excluding 666, and the group and serial are nonzero."""

    name = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"

    def read(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IpAddress(PiiFormat):
    """An IPv4 address. Each octet keeps its number of digits."""

    name = "ip"
    pattern = r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4)

    @staticmethod
    def _by_width(value: Column, lookup: list[int]) -> Column:
        return transform(
            _extract_matches(value, r"\d+"),
            lambda octet: lit(lookup)[length(octet) - 1],
        )

    def read(self, value: Column) -> Column:
        offsets = self._by_width(value, [0, 10, 100])
        return zip_with(
            _extract_numbers(value, r"\d+"),
            offsets,
            lambda octet, offset: octet - offset,
        )

    def radices(self, value: Column) -> Column:
        return self._by_width(value, [10, 90, 156])

    def write(self, value: Column, digits: Column) -> Column:
        offsets = self._by_width(value, [0, 10, 100])
        return _substitute(
            value,
            r"\d+",
            zip_with(digits, offsets, lambda digit, offset: digit + offset),
        )


class Date(PiiFormat):
    """A date from 1900 to 2099. It maps to the same replacement date in every format.

    A trailing time of day is left unchanged. If a corpus mixes day-first and month-first formats,
    two dates can get pseudonyms that look identical, just as the original dates can.
    """

    name = "date"
    pattern = r"(?:19|20)\d\d[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./](?:19|20)\d\d"
    # The first format that parses to a valid date is used.
    _notations = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
    _first_day = date(1900, 1, 1)
    # The two centuries span 73,049 days, factored here into two radices.
    _rows, _columns = 17, 4297

    def _readings(self, value: Column) -> dict[str, Column]:
        """Return the parsed date for each format, or null where parsing fails."""
        parsed_dates = {}
        for date_format in self._notations:
            fields = (
                substring(value, date_format.index(field) + 1, len(field))
                for field in ("yyyy", "MM", "dd")
            )
            parsed = concat_ws("-", *fields).try_cast("date")
            parsed_dates[date_format] = when(
                self._spell(parsed, date_format) == value, parsed
            )
        return parsed_dates

    @staticmethod
    def _spell(date_col: Column, date_format: str) -> Column:
        replacement = (
            date_format.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return regexp_replace(
            date_col.cast("string"), r"(\d+)-(\d+)-(\d+)", replacement
        )

    def valid(self, value: Column) -> Column:
        return coalesce(*self._readings(value).values()).isNotNull()

    def read(self, value: Column) -> Column:
        days = datediff(coalesce(*self._readings(value).values()), lit(self._first_day))
        return _let(
            days, lambda n: array((n / self._columns).cast("int"), n % self._columns)
        )

    def radices(self, value: Column) -> Column:
        return lit([self._rows, self._columns])

    def write(self, value: Column, digits: Column) -> Column:
        new_date = date_add(lit(self._first_day), digits[0] * self._columns + digits[1])
        formatted_dates = (
            when(parsed.isNotNull(), self._spell(new_date, date_format))
            for date_format, parsed in self._readings(value).items()
        )
        return coalesce(*formatted_dates)


class _CharacterFormat(PiiFormat):
    """A format that replaces each sensitive character with one from the same alphabet."""

    _private: str
    _alphabets: tuple[str, ...]

    def _alphabet(self, char: Column) -> Column:
        return F.filter(
            lit(list(self._alphabets)), lambda alphabet: alphabet.contains(char)
        )[0]

    def read(self, value: Column) -> Column:
        chars = _extract_matches(value, self._private)
        return transform(chars, lambda char: position(char, self._alphabet(char)) - 1)

    def radices(self, value: Column) -> Column:
        chars = _extract_matches(value, self._private)
        return transform(chars, lambda char: length(self._alphabet(char)))

    def write(self, value: Column, digits: Column) -> Column:
        def replace_char(char: Column, digit: Column) -> Column:
            return substring(self._alphabet(char), digit + 1, 1)

        chars = zip_with(_extract_matches(value, self._private), digits, replace_char)
        return _substitute(value, self._private, chars)


class Email(_CharacterFormat):
    """An email address. Pseudonyms keep the top-level domain, punctuation and non-ASCII letters."""

    name = "email"
    pattern = (
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}"
    )
    _private = r"[A-Za-z\d](?=.*\.)"
    _alphabets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


class Secret(_CharacterFormat):
    """A hex credential assigned to a name such as ``token``. Pseudonyms keep the name."""

    name = "secret"
    pattern = r"""(?i:token|secret|password|(?:api)?key)["']? ?[=:] ?["']?\p{XDigit}{16,256}"""
    _private = r"\p{XDigit}(?!.*[=:])"
    _alphabets = (string.digits, "abcdef", "ABCDEF")


# If several formats match, the first takes precedence.
PII_FORMATS = (
    Email(),
    Secret(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    Date(),
    IpAddress(),
    Phone(),
    InternationalPhone(),
)

# A match must not be part of a longer word or dotted number, though a time may follow a date.
_START = r"(?<![\p{L}\d])(?<!\d\.(?=\d))"
_END = r"(?!(?!T\d\d:\d\d)[\p{L}\d]|(?<=\d)\.\d)"

# Every format contains one of these characters, so texts without any can skip the full regex.
_PREFILTER_PATTERN = r"[\d@=:]"


def _build_replacement(value: Column, key: str) -> Column:
    """Return a struct of a match's ``kind`` (null if invalid) and its replacement ``text``."""

    def dispatch(format_id: Column, func: Callable[[PiiFormat], Column]) -> Column:
        return coalesce(
            *(when(format_id == i, func(fmt)) for i, fmt in enumerate(PII_FORMATS))
        )

    def replace(format_id: Column) -> Column:
        name = dispatch(format_id, lambda fmt: lit(fmt.name))
        digits = dispatch(format_id, lambda fmt: fmt.read(value))
        permuted = _let(
            dispatch(format_id, lambda fmt: fmt.radices(value)),
            lambda radices: permute(digits, radices, concat_ws("|", lit(key), name)),
        )
        text = _let(
            permuted,
            lambda new_digits: dispatch(
                format_id, lambda fmt: fmt.write(value, new_digits)
            ),
        )
        return struct(*alias_columns(kind=name, text=ifnull(text, value)))

    format_ids = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.valid(value), i))
        for i, fmt in enumerate(PII_FORMATS)
    )
    return _let(coalesce(*format_ids), replace)
