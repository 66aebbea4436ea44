"""SQL expression builders for splitting CSV lines and casting their fields.

Spark's CSV reader assumes the same column order for all files. Splitting lines with expressions lets
a single scan read files with different column orders.
"""

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_QUOTED_FIELD = f'(?s)"({_QUOTED_TEXT})"?(.*)'
_DECIMAL = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def split_fields(line: str) -> str:
    """Split a CSV line into fields, removing enclosing quotes and unescaping doubled quotes."""
    quoted_text, trailing_text = (
        f"regexp_extract(field, r'{_QUOTED_FIELD}', {group})" for group in (1, 2)
    )
    unquoted = f"""replace({quoted_text}, '""', '"') || {trailing_text}"""
    return f"""if(contains({line}, '"'),
        transform(regexp_extract_all(',' || {line}, r'{_FIELD}', 1),
                  field -> if(startswith(field, '"'), {unquoted}, field)),
        split({line}, ','))"""


def cast_field(field: str, data_type: str) -> str:
    """Cast a field to `data_type`, or null if invalid. Non-finite numbers like 'NaN' and '1e999' are invalid."""
    if data_type == "string":
        return field
    if data_type == "double":
        number = f"try_cast({field} AS double)"
        return f"if({field} RLIKE r'{_DECIMAL}' AND abs({number}) < double('inf'), {number}, NULL)"
    return f"try_cast({field} AS {data_type})"
