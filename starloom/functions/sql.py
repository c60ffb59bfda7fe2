"""DuckDB SQL equivalents of the parsers in :mod:`starloom.functions.text`, used by the tests' reference queries."""

_CLOCK_DATE_PATTERN = "[0-9]{1,2}-[A-Za-z]{3}-[1-9][0-9]{3} (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"
_ISO_DATE_PATTERN = (
    "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
_NUMBER_PATTERN = "-?[0-9]{1,9}([.][0-9]{1,4})?"

REVENUE = "coalesce(sum(product_quantity * product_listprice), 0)::DECIMAL(38, 4)"


def is_missing_sql(text: str) -> str:
    """Return SQL that checks whether the text is null, empty or only spaces."""
    return f"(coalesce(trim({text}, ' '), '') = '')"


def number(text: str) -> str:
    """Return SQL that parses the text as a decimal, or null if invalid."""
    return f"(CASE WHEN regexp_full_match(trim({text}, ' '), '{_NUMBER_PATTERN}') THEN trim({text}, ' ') END)::DECIMAL(19, 4)"


def parse_clock_time_sql(text: str) -> str:
    """Return SQL that parses a 12-hour datetime string as a timestamp, or null if invalid."""
    return (
        f"(CASE WHEN regexp_full_match(trim({text}, ' '), '{_CLOCK_DATE_PATTERN}') "
        f"THEN try_strptime(trim({text}, ' '), '%d-%b-%Y %I:%M:%S %p') END)"
    )


def parse_any_date_sql(text: str) -> str:
    """Return SQL that parses a date in any of the three supported formats, or null if invalid."""
    iso_sql = f"CASE WHEN regexp_full_match(trim({text}, ' '), '{_ISO_DATE_PATTERN}') THEN try_cast(trim({text}, ' ') AS TIMESTAMP) END"
    return f"coalesce({iso_sql}, {parse_clock_time_sql(text)})::DATE"


def fault(column_name: str, text: str, parsed: str, required: bool = False) -> str:
    """Return SQL for a struct describing the parse error, or null if the value is valid or is missing but optional."""
    is_invalid = (
        f"{parsed} IS NULL"
        if required
        else f"{parsed} IS NULL AND NOT {is_missing_sql(text)}"
    )
    reason = f"CASE WHEN {is_missing_sql(text)} THEN 'missing' ELSE 'unreadable' END"
    return f"CASE WHEN {is_invalid} THEN struct_pack(bad_column := '{column_name}', reason := {reason}, bad_value := {text}) END"
