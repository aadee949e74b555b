"""Column expressions for parsing CSV.

``from_csv`` is not used because it handles malformed quoting heuristically. This parser uses fixed rules: a quote
only opens a quoted value at the start of a field, an unclosed quote runs to the end of the text, and text after
the closing quote is appended to the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import clean, trim

# The content of a quoted value. Possessive quantifiers avoid backtracking and stack overflows on long values.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_START = rf'(?:"{_QUOTED_CONTENT}"?)?+'
_VALUE_AFTER_COMMA = rf",({_QUOTED_START}[^,]*+)"
_RECORD = rf"{_QUOTED_START}[^,\n]*+(?:,{_QUOTED_START}[^,\n]*+)*+"
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'


def split_values(record: Column) -> Column:
    """Split a record into unquoted, trimmed values. Blank values become null."""

    def unquote(value: Column) -> Column:
        quoted_content = F.regexp_extract(value, f'"({_QUOTED_CONTENT})', 1)
        after_closing_quote = F.substr(value, F.length(quoted_content) + 3)
        unescaped = F.concat(
            F.replace(quoted_content, F.lit('""'), F.lit('"')), after_closing_quote
        )
        return F.when(value.startswith('"'), unescaped).otherwise(value)

    raw_values = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_VALUE_AFTER_COMMA), 1
    )
    values = F.when(record.contains('"'), F.transform(raw_values, unquote)).otherwise(
        F.split(record, ",")
    )
    return F.transform(values, clean)


def split_text(text: Column) -> Column:
    """Split a file's text into records on line feeds outside quotes, dropping blank records."""
    return F.filter(
        F.regexp_extract_all(text, F.lit(_RECORD), 0), lambda record: trim(record) != ""
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted value."""
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        _ENDS_IN_QUOTES
    )
