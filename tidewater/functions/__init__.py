"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from tidewater.functions.numbers import lenient_double, lenient_float, strict_int, is_number, flag_is_good
from tidewater.functions.text import ustrip, path_basename, canonical_code, folder_of
from tidewater.functions.time import parse_time, snapshot_name, floor_hour
from tidewater.functions.documents import to_document

__all__ = [
    "lenient_double", "lenient_float", "strict_int", "is_number", "flag_is_good",
    "ustrip", "path_basename", "canonical_code", "folder_of",
    "parse_time", "snapshot_name", "floor_hour",
     "to_document",
]
