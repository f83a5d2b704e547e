"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boursework.market import PRICE_SUFFIX

# Unicode White_Space characters plus the separators U+001C to U+001F, matching str.split().
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def clean_text(text: Column | str, upper: bool = False) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only strips spaces."""
    stripped = F.btrim(text, F.lit(WHITESPACE))
    return F.upper(stripped) if upper else stripped


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for blank text and null for null input."""
    return F.regexp_count(text, F.lit(r"(?U)[^\s\x1c-\x1f]+"))


def summary_length_bounds(num_words: Column) -> tuple[Column, Column]:
    """Return the maximum and minimum summary lengths for a given word count."""
    is_not_null = num_words.isNotNull()
    max_len = F.when(is_not_null, F.least(F.lit(150), F.floor(num_words / 2) + 20))
    min_len = F.when(is_not_null, F.least(F.lit(80), F.floor(num_words / 4)))
    return max_len.cast("int").alias("max_len"), min_len.cast("int").alias("min_len")


def to_absolute_url(href: Column, origin: str) -> Column:
    """Prepend the site's origin to links that don't start with ``http``."""
    return F.when(href.startswith("http"), href).otherwise(
        F.concat(F.lit(origin), href)
    )


def to_price_symbol(code: Column | str) -> Column:
    """Convert a company code to the price provider's symbol."""
    return F.concat(code, F.lit(PRICE_SUFFIX))


def company_code(symbol: Column) -> Column:
    """Extract the company code from a price symbol, returning null for other exchanges."""
    return F.when(
        symbol.endswith(PRICE_SUFFIX),
        F.left(symbol, F.length(symbol) - len(PRICE_SUFFIX)),
    )
