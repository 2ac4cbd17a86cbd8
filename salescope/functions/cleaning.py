"""Text cleaning rules for codes and currencies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a currency code before it is compared.
EDGE_WHITESPACE = " \t\r\n"


def normalized_currency(currency: Column) -> Column:
    """Upper-cased currency with spaces, tabs, CR and LF stripped from both ends; an empty
    result becomes NULL."""
    trimmed = F.upper(F.btrim(currency, F.lit(EDGE_WHITESPACE)))
    return F.when(trimmed != "", trimmed)


def is_blank(code: Column) -> Column:
    """True when a code is NULL or exactly the empty string (spaces alone are not blank)."""
    return code.isNull() | (code == "")


def space_trimmed(text: Column) -> Column:
    """Strip only the space character from both ends, leaving tabs and carriage returns visible."""
    return F.btrim(text, F.lit(" "))
