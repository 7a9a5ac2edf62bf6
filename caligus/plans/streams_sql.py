"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs in ``streams.py``."""

WATCH_LISTING_STREAM_SQL = """
SELECT object_id, arg_max(name, listed_at) AS name, arg_max(bucket, listed_at) AS bucket,
       arg_max(generation, listed_at) AS generation, arg_max(md5_hash, listed_at) AS md5_hash,
       arg_max(size, listed_at) AS size, arg_max(content_type, listed_at) AS content_type,
       arg_max(updated, listed_at) AS updated, min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at,
       count(DISTINCT listed_at) AS n_polls
FROM bucket_listing GROUP BY object_id"""

ADMIT_SUBMISSIONS_STREAM_SQL = r"""
WITH objects AS (
  SELECT split_part(name, '/', 3) AS uuid, split_part(name, '/', 4) AS file, listed_at
  FROM bucket_listing
  WHERE regexp_matches(name,
    '^[^/]+/[0-9]{8}/[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}/[^/]+$')
    AND split_part(name, '/', 3) NOT IN (SELECT uuid FROM run_ledger WHERE uuid IS NOT NULL)),
adm AS (SELECT uuid, min(listed_at) AS admitted_at FROM objects WHERE file = '.index' GROUP BY uuid),
files AS (
  SELECT a.uuid, list_sort(list(DISTINCT o.file) FILTER (WHERE o.file IS NOT NULL)) AS files
  FROM adm a LEFT JOIN objects o ON o.uuid = a.uuid AND o.file <> '.index' AND o.listed_at <= a.admitted_at
  GROUP BY a.uuid)
SELECT a.uuid, a.admitted_at, coalesce(f.files, CAST([] AS VARCHAR[])) AS files,
       len(coalesce(f.files, CAST([] AS VARCHAR[])))::BIGINT AS n_files
FROM adm a JOIN files f USING (uuid)"""
