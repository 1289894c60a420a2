"""SQL expressions for parsing CSV files stored as strings, each with its own header."""

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def split_lines(content: str) -> str:
    """Split file content into lines on LF or CRLF, stripping any leading byte-order mark."""
    return rf"split(regexp_replace({content}, r'^\x{{FEFF}}', ''), r'\r?\n')"


def first_line(content: str) -> str:
    """Extract the first line, as ``split_lines`` would return it, without splitting the rest."""
    return rf"regexp_extract({content}, r'(?s)^\x{{FEFF}}?(.*?)(?:\r?\n|\z)')"


def count_lines(content: str) -> str:
    """Count the lines in a file, including a final line with no trailing newline. Null counts as 0."""
    newline_count = (
        rf"octet_length({content}) - octet_length(replace({content}, '\n', ''))"
    )
    return rf"coalesce({newline_count} + IF({content} = '' OR endswith({content}, '\n'), 0, 1), 0)"


def split_csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields. The slower quote-aware regex only runs on lines containing a quote."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), r'({_QUOTED_FIELD_PATTERN}|[^,]*+),')"
    )
    unescaped_field = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    unquoted_fields = rf"transform({raw_fields}, cell -> IF(cell RLIKE r'^{_QUOTED_FIELD_PATTERN}\z', {unescaped_field}, cell))"
    return f"""IF(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""
