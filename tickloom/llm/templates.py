"""Convert text to a template by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import bind

# Templates encode placeholders as these codes and all other tokens as their hashes.
NUMBER, UNIT, NAME = range(3)

# Matches a word, a number with separators, or a unit symbol next to a number. The rest is ignored.
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°](?:(?= ?[0-9])|(?<=[0-9] ?.))"
)

_UNIT_SIGNS = "$ € £ ¥ % °"

# Numbers that are commonly spelled out.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of length, weight, volume, time, speed and money. Only recognised directly after a number.
_UNIT_ABBREVIATIONS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l ms s sec min h hr mph kph usd eur"
)
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year cent dollar euro degree
"""
_IRREGULAR_UNITS = "inch inches foot feet yen percent"

# Words that are capitalised at the start of a sentence and should not be treated as names.
_SENTENCE_STARTERS = """
    the an this that these those there it he she we they you his her their each every all some
    if when while after before then now so and but or in on at of for from to with by as
    how what which who where why is are was were do does did can will find calculate compute solve
"""


def tokenize_with_template(text: Column) -> Column:
    """Return a struct of two equal-length arrays: uppercased `tokens` and `template` codes."""

    def build_struct(raw_tokens: Column) -> Column:
        return bind(
            F.transform(raw_tokens, lambda token: F.upper(token)),
            lambda tokens: F.struct(
                tokens.alias("tokens"),
                _build_template(raw_tokens, tokens).alias("template"),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), build_struct)


def is_placeholder(code: Column) -> Column:
    return (code >= NUMBER) & (code <= NAME)


def _build_template(raw_tokens: Column, tokens: Column) -> Column:
    plurals = " ".join(f"{noun}s" for noun in _UNIT_NOUNS.split())

    def encode_token(token: Column, index: Column) -> Column:
        is_unit_word = _is_in_word_lists(
            token, _UNIT_ABBREVIATIONS, _UNIT_NOUNS, plurals, _IRREGULAR_UNITS
        )
        is_name = _is_capitalised(F.get(raw_tokens, index)) & ~_is_in_word_lists(
            token, _SENTENCE_STARTERS
        )
        return (
            F.when(_is_number(token), NUMBER)
            .when(_is_in_word_lists(token, _UNIT_SIGNS), UNIT)
            .when(is_unit_word & _is_number(F.get(tokens, index - 1)), UNIT)
            .when(is_name, NAME)
            .otherwise(F.xxhash64(token))
        )

    return F.transform(tokens, encode_token)


def _is_number(token: Column) -> Column:
    starts_with_digit = (token < ":") & (token >= "0")
    return starts_with_digit | _is_in_word_lists(token, _NUMBER_WORDS)


def _is_capitalised(token: Column) -> Column:
    """Check for a capitalised token, short-circuiting the regex for tokens starting with a-z."""
    return ((token < "a") | (token > "{")) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")


def _is_in_word_lists(token: Column, *word_lists: str) -> Column:
    return token.isin(" ".join(word_lists).upper().split())
