"""String cleaning helpers. The regexes run in time linear in the input length."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_replace

# The characters that Python's str.strip removes, as a Java character class.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def blank_to_null(column: str) -> Column:
    return nullif(col(column), lit(""))


def strip_end(text: Column, char_class: str = WHITE_SPACE) -> Column:
    return regexp_replace(text, rf"(?<!{char_class}){char_class}++\z", "")


def strip(text: Column, char_class: str = WHITE_SPACE) -> Column:
    return regexp_replace(
        text, rf"\A{char_class}++|(?<!{char_class}){char_class}++\z", ""
    )
