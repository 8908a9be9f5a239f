"""Column expressions for parsing TSV records.

A field that starts with a double quote is quoted: it may contain tabs and line breaks, and quotes
are escaped by doubling. Other quotes and backslashes are literal. Every quantifier below is
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^\t]*+)'
_FIELD_IN_FILE = rf'(?:"{_QUOTED_TEXT}"|(?!")[^\t\n]*+)'
_ENDS_IN_QUOTES = rf'(?:{_FIELD}\t)*+"{_QUOTED_TEXT}\z'


def split_records(text: Column) -> Column:
    """Split a file chunk into records. A line with malformed quoting becomes its own record."""
    record_pattern = rf"({_FIELD_IN_FILE}(?:\t{_FIELD_IN_FILE})*+\r?|[^\n]*+)(?:\n|\z)"
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(record_pattern))
    ).otherwise(F.split(text, "\n"))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    field_pattern = rf'\t("{_QUOTED_TEXT}"(?=\t|\z)|[^\t]*+)'
    extracted_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), record), F.lit(field_pattern)
    )
    return F.when(record.contains('"'), extracted_fields).otherwise(
        F.split(record, "\t")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def is_blank(record: Column) -> Column:
    """Check whether a record is empty or contains only spaces."""
    return F.ltrim(record) == ""


def is_broken(record: Column) -> Column:
    """Check whether a record has an unterminated quoted field or text after a closing quote."""
    return record.contains('"') & ~record.rlike(rf"\A{_FIELD}(?:\t{_FIELD})*+\z")


def opens_quote(line: Column) -> Column:
    """Check whether a line that starts a record would end inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_ENDS_IN_QUOTES}")


def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field would complete its record."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"(?:\t{_FIELD})*+\r?\z')


def reopens_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field would end inside a later one."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"\t{_ENDS_IN_QUOTES}')
