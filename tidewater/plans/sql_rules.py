"""The text rules of the jobs written as SQL expressions (DuckDB dialect).

The SQL statements beside each job restate its result in plain SQL over
the stored tables, registered as views under their table names; tests run
both and compare. These helpers spell the shared rules once: white-space
stripping, lenient numbers, strict integers, ISO times and canonical
platform codes, matching the column functions in ``tidewater.functions``.
"""

from __future__ import annotations

# Decimal or scientific notation, ASCII digits only (same as the column functions).
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"
ISO_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
# Years of the wide aquaculture download, newest first.
DOWNLOAD_YEARS = list(range(2023, 1949, -1))


def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def lenient(expr: str) -> str:
    s = strip(expr)
    return (f"(CASE WHEN regexp_matches({s}, '{DECIMAL_RE}') THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN {s} = 'NaN' THEN CAST('NaN' AS DOUBLE) END)")


def strict_int(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN regexp_matches({s}, '{INTEGER_RE}') THEN TRY_CAST({s} AS INTEGER) END)"


def iso_time(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '{ISO_TIME_RE}') THEN TRY_CAST({expr} AS TIMESTAMP) END)"


def good_flag(expr: str) -> str:
    return f"coalesce({lenient(expr)} = 1.0, false)"


def canonical(expr: str) -> str:
    s = strip(f"lower({expr})")
    return (f"(CASE WHEN regexp_matches({s}, '^b''.*''$') "
            f"THEN {strip(f'substr({s}, 3, length({s}) - 3)')} ELSE {s} END)")


def year_cells(value_fmt: str = "y{y}", flag_fmt: str = "y{y}_flag") -> str:
    """``unnest`` of one (year, v, f) struct per year column."""
    items = ", ".join(f"{{'year': {y}, 'v': {value_fmt.format(y=y)}, 'f': {flag_fmt.format(y=y)}}}"
                      for y in DOWNLOAD_YEARS)
    return f"unnest([{items}], recursive := true)"


# Rows of the cleaned observations (quality flags good, values typed).
CLEAN_OBSERVATIONS = f"""
SELECT {iso_time('TIME')} AS TIME, {lenient('TIME_QC')} AS TIME_QC, {lenient('LATITUDE')} AS LATITUDE,
       {lenient('LONGITUDE')} AS LONGITUDE, {lenient('POSITION_QC')} AS POSITION_QC,
       trim(DC_REFERENCE) AS DC_REFERENCE, trim(lower(TRAJECTORY)) AS TRAJECTORY,
       {lenient('DEPH_QC')} AS DEPH_QC, {lenient('TEMP')} AS TEMP, {lenient('TEMP_QC')} AS TEMP_QC, source_file
FROM ocean_obs_raw
WHERE {good_flag('TIME_QC')} AND {good_flag('POSITION_QC')} AND {good_flag('TEMP_QC')}
"""

# Clean observations usable for temperature statistics, with the canonical platform.
CLEAN_TEMPERATURES = f"""
SELECT *, {canonical('TRAJECTORY')} AS platform FROM ({CLEAN_OBSERVATIONS})
WHERE TIME IS NOT NULL AND TEMP BETWEEN -5 AND 45
"""

# Long aquaculture rows: complete candidates only, text unchanged.
LONG_ROWS = f"""
SELECT country, unit, CAST(year AS INTEGER) AS year, value, f AS flag
FROM (SELECT country, unit, year, f, {lenient('v')} AS value
      FROM (SELECT country_name_en AS country, unit_name AS unit, {year_cells()} FROM aquaculture_wide))
WHERE country IS NOT NULL AND unit IS NOT NULL AND f IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""
