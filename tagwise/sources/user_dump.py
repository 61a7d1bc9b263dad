"""The user dimension in its CSV dump layout.

The schema is declared, never inferred: phone numbers and birthdays stay
text (leading zeros, ``+86`` prefixes and invalid dates survive).  Fields
are RFC 4180 quoted (a quote is doubled), may hold commas and line breaks,
an empty string is written ``""`` and a null as nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USER_DUMP_SCHEMA = "id BIGINT, user_id STRING, uname STRING, phone_num STRING, birthday STRING, gender INT, address STRING, ts TIMESTAMP"
DUMP_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": DUMP_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "quoteAll": "false",
    # the CSV writer trims surrounding white space by default; keep values whole
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, an unquoted empty field comes back as the parser's null marker and
# a quoted "" as the empty value.  With the marker also set to "" the two
# would both become null, so the marker is a string no text value holds.
NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "timestampFormat": DUMP_TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_user_dump(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Read dump files under ``path`` with the declared user schema."""
    return spark.read.schema(USER_DUMP_SCHEMA).options(**{**READ_OPTIONS, **(options or {})}).csv(path)


def write_user_dump(df: DataFrame, path: str) -> None:
    """Write users in the dump layout (the same options read it back)."""
    df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)
