"""Supported file formats and the reader and writer options needed for lossless round trips."""

from __future__ import annotations

from typing import Literal

FileFormat = Literal["parquet", "orc", "csv", "json"]

MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
CSV_DIALECT = {"header": "true", "escape": '"'}

# Read CSV and JSON values as strings to preserve leading zeros in codes.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    # Only an unquoted empty field is null; a quoted empty string is a blank code, not a wildcard.
    "csv": {**CSV_DIALECT, "nullValue": "\0"},
    "json": {"primitivesAsString": "true"},
}
WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {
        **CSV_DIALECT,
        **MICROSECOND_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": MICROSECOND_TIMESTAMP_OPTIONS,
}
# CSV files written with WRITE_OPTIONS may contain newlines inside quoted fields.
REREAD_OPTIONS = READ_OPTIONS | {
    "csv": {**READ_OPTIONS["csv"], "multiLine": "true", "lineSep": "\n"}
}
