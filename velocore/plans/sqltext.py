"""SQL fragments shared by the SQL statements kept beside the jobs.

These statements target DuckDB and state each job's result independently of
the Spark code, for tests.
"""

# Trip time text parsed as UTC; null unless it has the exact trip time shape.
TRIP_TIME_SHAPE = r"[0-9]{4}/(0[1-9]|1[0-2])/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def ts(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '{TRIP_TIME_SHAPE}') "
        f"THEN try_strptime({col}, '%Y/%m/%d %H:%M:%S') END)"
    )


def epoch(col: str) -> str:
    return f"CAST(epoch({ts(col)}) AS BIGINT)"


# Python-compatible Unicode white space, as a regular expression class.
SQL_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
