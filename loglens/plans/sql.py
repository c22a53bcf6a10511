"""Shared SQL fragments for the DuckDB statements of the queries.

Each statement says, in DuckDB's dialect over tables registered under
their own names (``fw_lines``, ``web_lines``, ...), what each query returns.
It is written from the column definitions, not from the Spark code, so the
tests can compare the two.  These fragments parse the lines the same way the
column expressions do; each query's SQL builds on them.
"""

from __future__ import annotations

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = _OCTET + r"(?:\." + _OCTET + r"){3}"

# Every firewall line with its six text fields and the numeric event time.
FIREWALL_PARSED_SQL = rf"""
SELECT source_file, line_no, value,
  regexp_extract(value, 'SrcIPAddr\([0-9]*\)=({_IPV4})', 1) AS sourceip,
  regexp_extract(value, 'SrcPort\([0-9]*\)=([0-9]*)', 1) AS sourceport,
  regexp_extract(value, 'DstIPAddr\([0-9]*\)=({_IPV4})', 1) AS destip,
  regexp_extract(value, 'DstPort\([0-9]*\)=([0-9]*)', 1) AS destport,
  regexp_extract(value, 'Protocol\([0-9]*\)=([A-Za-z0-9_]*)', 1) AS protocol,
  COALESCE(CAST(ms AS VARCHAR), '') AS time,
  ms
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(tok, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{1,9}}Z')
      THEN epoch_ms(try_strptime(left(tok, 19), '%Y-%m-%dT%H:%M:%S'))
           + CAST(left(regexp_extract(tok, '\.([0-9]+)Z', 1) || '00', 3) AS BIGINT)
           - 28800000
    END AS ms
  FROM (SELECT *, split_part(value, ' ', 1) AS tok FROM fw_lines)
)
"""

# Valid firewall records only.
FIREWALL_VALID_SQL = f"""
SELECT * FROM ({FIREWALL_PARSED_SQL})
WHERE sourceip <> '' AND sourceport <> '' AND destip <> '' AND destport <> ''
  AND protocol <> '' AND time <> ''
"""

_REQUEST = r'"(CONNECT|DELETE|GET|HEAD|OPTIONS|PATCH|POST|PUT) ([^ \x{85}\x{2028}\x{2029}]*)'

# Every access-log line with method, url, status and bytes.
ACCESS_PARSED_SQL = rf"""
SELECT source_file, line_no, value,
  regexp_extract(value, '{_REQUEST}', 1) AS method,
  regexp_extract(value, '{_REQUEST}', 2) AS url,
  NULLIF(regexp_extract(value, '" ([0-9]{{3}}) ', 1), '') AS status,
  TRY_CAST(NULLIF(regexp_extract(value, '" [0-9]{{3}} ([0-9]+)', 1), '') AS BIGINT) AS bytes
FROM web_lines
"""

# Valid requests only.
ACCESS_VALID_SQL = f"""
SELECT * FROM ({ACCESS_PARSED_SQL}) WHERE method <> '' AND url <> ''
"""
