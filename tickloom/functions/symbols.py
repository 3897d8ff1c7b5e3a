"""Instrument symbol normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_CANONICAL_SYMBOL_PATTERN = r"\A[A-Z0-9]*+\z"


def normalize_symbol(symbol: ColumnOrName) -> Column:
    """Convert full-width characters to ASCII, uppercase a-z, and remove spaces and slashes.

    Avoids `upper`, whose Unicode rules would also change the case of non-ASCII letters.
    """
    symbol = to_column(symbol)
    translated = F.translate(symbol, _ASCII + _FULL_WIDTH, _ASCII.upper() * 2)
    return F.when(symbol.rlike(_CANONICAL_SYMBOL_PATTERN), symbol).otherwise(
        F.translate(translated, " /", "")
    )
