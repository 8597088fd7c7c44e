"""Text normalisation and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    initcap,
    isnan,
    lit,
    regexp_replace,
    rint,
    substring,
    when,
)

# Characters with the Unicode White_Space property. By default, Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

_UNCASED = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"
_PLAIN_WORDS = r"\A[A-Za-z ]*+\z"


def strip(text: Column) -> Column:
    """Trim Unicode whitespace, including no-break spaces, from both ends.

    Nearly all values start and end with visible ASCII, so a fast path skips the expensive trim.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def title_case(text: Column) -> Column:
    """Capitalise each letter that does not follow a cased letter: ``ob/gyn`` becomes ``Ob/Gyn``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after each
    separator and removed afterwards.
    """
    spaced = regexp_replace(text, _UNCASED, "$1 ")
    fallback = regexp_replace(initcap(spaced), _UNCASED + " ", "$1")
    return when(text.rlike(_PLAIN_WORDS), initcap(text)).otherwise(fallback)


def percent_label(share: Column) -> Column:
    """Format a 4-decimal share as a percentage such as ``76.1%``, rounding ties to even."""
    tenths = rint(rint(share * 10_000) / 10)
    return concat((tenths / 10).cast("string"), lit("%"))


def format_plain_number(number: Column) -> Column:
    """Format a double without scientific notation, as spreadsheets expect; NaN becomes null."""
    casts_without_exponent = F.abs(number).between(1e-3, 9_999_999) | (number == 0)
    formatted = call_function("format_number", number, lit("0.0" + "#" * 340))
    return when(casts_without_exponent, number.cast("string")).when(
        ~isnan(number), formatted
    )
