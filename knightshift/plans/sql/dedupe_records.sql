-- One row per game id (text after the last / of the header's last Site tag): kept record and copies.
WITH r AS (
    SELECT DISTINCT ON (record_id) record_id, fetched_at, replace(replace(value, chr(13), ''), chr(65279), '') AS text
    FROM pgn_records
),
head AS (
    SELECT record_id, fetched_at, regexp_extract(text, '^(\[[^\n]*(\n|$))*', 0) AS header FROM r
),
sites AS (
    SELECT record_id, fetched_at,
           regexp_extract_all(header, '(?m)^\[Site\s+"((?:[^"\\]|\\.)*)"', 1) AS found
    FROM head
),
keyed AS (
    SELECT record_id, fetched_at, regexp_replace(found[-1], '^.*/', '') AS site
    FROM sites WHERE len(found) > 0
),
ranked AS (
    SELECT site, record_id, fetched_at,
           row_number() OVER (PARTITION BY site ORDER BY fetched_at DESC, record_id DESC) AS rn,
           count(*) OVER (PARTITION BY site) AS copies
    FROM keyed
)
SELECT site, record_id, fetched_at, copies FROM ranked WHERE rn = 1
