"""Reference SQL (DuckDB dialect) for the intake and fetch jobs in ``intake.py``."""

_OBJECTS = r"""
objects AS (
  SELECT *, split_part(name, '/', 1) AS owner, split_part(name, '/', 2) AS day,
         split_part(name, '/', 3) AS uuid, split_part(name, '/', 4) AS file
  FROM bucket_listing
  WHERE regexp_matches(name,
    '^[^/]+/[0-9]{8}/[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}/[^/]+$'))"""

_READY = _OBJECTS + """,
idx AS (SELECT uuid, min(name) AS index_name FROM objects WHERE file = '.index' GROUP BY uuid),
ready AS (
  SELECT i.uuid, i.index_name,
         (SELECT min(listed_at) FROM objects o WHERE o.name = i.index_name) AS admitted_at,
         coalesce((SELECT list_sort(list(DISTINCT o.file)) FROM objects o
                   WHERE o.uuid = i.uuid AND o.file <> '.index'), CAST([] AS VARCHAR[])) AS resources
  FROM idx i)"""

_ADMITTED = _READY + """,
admitted AS (
  SELECT r.uuid, split_part(r.index_name, '/', 1) AS owner, split_part(r.index_name, '/', 2) AS day,
         r.index_name, r.resources AS files,
         (SELECT count(DISTINCT object_id) FROM objects o WHERE o.uuid = r.uuid) AS n_objects,
         r.admitted_at, (SELECT min(updated) FROM objects o WHERE o.uuid = r.uuid) AS first_updated
  FROM ready r WHERE r.uuid NOT IN (SELECT uuid FROM run_ledger WHERE uuid IS NOT NULL))"""

PARSE_OBJECT_KEYS_SQL = f"""
WITH {_OBJECTS.strip()}
SELECT DISTINCT name, owner, day, uuid, file FROM objects"""

GROUP_SUBMISSIONS_SQL = f"""
WITH {_OBJECTS.strip()}
SELECT uuid, list_sort(list(DISTINCT file)) AS files, count(DISTINCT generation) AS n_versions,
       count(DISTINCT owner) AS n_owners, min(updated) AS first_updated, max(updated) AS last_updated
FROM objects GROUP BY uuid"""

NEW_SUBMISSIONS_SQL = f"""
WITH {_OBJECTS.strip()}
SELECT DISTINCT uuid FROM objects WHERE uuid NOT IN (SELECT uuid FROM run_ledger WHERE uuid IS NOT NULL)"""

READY_SUBMISSIONS_SQL = f"""
WITH {_READY.strip()}
SELECT uuid, index_name, admitted_at, resources FROM ready"""

INTAKE_SUBMISSIONS_SQL = f"""
WITH {_ADMITTED.strip()}
SELECT * FROM admitted"""

INTAKE_LATENCY_SQL = f"""
WITH {_ADMITTED.strip()}
SELECT owner, count(*) AS n_submissions,
       avg((epoch_us(admitted_at) - epoch_us(first_updated)) / 1e6) AS mean_seconds,
       max((epoch_us(admitted_at) - epoch_us(first_updated)) / 1e6) AS max_seconds
FROM admitted GROUP BY owner"""

LATE_FILES_SQL = f"""
WITH {_OBJECTS.strip()},
adm AS (SELECT uuid, min(listed_at) AS admitted_at FROM objects WHERE file = '.index' GROUP BY uuid),
firsts AS (SELECT uuid, file, min(listed_at) AS first_listed_at FROM objects GROUP BY uuid, file)
SELECT f.uuid, f.file, a.admitted_at, f.first_listed_at,
       floor((epoch_us(f.first_listed_at) - epoch_us(a.admitted_at)) / 1e6)::BIGINT AS delay_seconds
FROM firsts f JOIN adm a USING (uuid) WHERE f.first_listed_at > a.admitted_at"""

REUPLOADED_OBJECTS_SQL = """
SELECT name, count(DISTINCT generation) AS n_generations, min(generation) AS first_generation,
       max(generation) AS last_generation, count(DISTINCT md5_hash) > 1 AS md5_changed,
       arg_max(updated, generation) AS last_updated
FROM bucket_listing WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT generation) >= 2"""

SUBMISSION_COMPLETENESS_SQL = f"""
WITH {_OBJECTS.strip()},
latest AS (SELECT name, any_value(uuid) AS uuid, any_value(file) AS file, arg_max(size, generation) AS size
           FROM objects GROUP BY name)
SELECT uuid, bool_or(file = '.index') AS has_index, bool_or(file = 'manifest.ttl') AS has_ttl,
       bool_or(file = 'manifest.yaml') AS has_yaml,
       count(DISTINCT name) FILTER (WHERE suffix(file, '.csv')) AS n_csv,
       sum(size)::BIGINT AS total_bytes, count(DISTINCT name) AS n_names
FROM latest GROUP BY uuid"""

STALLED_SUBMISSIONS_SQL = f"""
WITH {_OBJECTS.strip()},
per AS (SELECT uuid, min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at,
               count(DISTINCT file) AS n_files, bool_or(file = '.index') AS has_index FROM objects GROUP BY uuid)
SELECT uuid, first_listed_at, last_listed_at,
       floor((epoch_us((SELECT max(listed_at) FROM bucket_listing)) - epoch_us(last_listed_at)) / 1e6)::BIGINT
         AS waiting_seconds,
       n_files
FROM per WHERE NOT has_index"""

CONTENT_MD5_SQL = """
SELECT object_id, to_base64(unhex(md5(content))) AS md5, to_base64(unhex(md5(content))) = md5_hash AS matches
FROM object_bodies WHERE content IS NOT NULL"""

CHANGED_CONTENT_SQL = """
WITH incoming AS (SELECT DISTINCT name, md5_hash FROM bucket_listing WHERE name IS NOT NULL),
cached AS (SELECT DISTINCT name, md5_hash FROM object_bodies WHERE content IS NOT NULL)
SELECT i.name, i.md5_hash, i.name IN (SELECT name FROM cached) AS changed
FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM cached c WHERE c.name = i.name AND c.md5_hash = i.md5_hash)"""

FETCH_SUBMISSIONS_SQL = f"""
WITH {_OBJECTS.strip()},
ready AS (SELECT DISTINCT uuid FROM objects WHERE file = '.index'),
latest AS (
  SELECT DISTINCT ON (name) name, uuid, object_id, md5_hash
  FROM objects WHERE uuid IN (SELECT uuid FROM ready) ORDER BY name, generation DESC, listed_at DESC),
checked AS (
  SELECT l.uuid, l.name, coalesce(to_base64(unhex(md5(b.content))) = l.md5_hash, false) AS ok,
         coalesce(CASE WHEN b.content IS NULL THEN b.fetch_error END, 'checksum mismatch') AS reason
  FROM latest l JOIN object_bodies b USING (object_id)),
per AS (
  SELECT uuid, count(*) AS n_checked, bool_and(ok) AS all_ok,
         list_sort(list(name || ': ' || reason) FILTER (WHERE NOT ok)) AS errors
  FROM checked GROUP BY uuid)
SELECT r.uuid, coalesce(p.n_checked, 0)::BIGINT AS n_checked, coalesce(p.all_ok, true) AS loaded,
       coalesce(p.errors, CAST([] AS VARCHAR[])) AS errors,
       CASE WHEN coalesce(p.all_ok, true) THEN 'working' ELSE 'fetch_failed' END AS signal
FROM ready r LEFT JOIN per p USING (uuid)"""

_INDEX_DOCS = _OBJECTS + """,
idx AS (SELECT uuid, min(name) AS index_name FROM objects WHERE file = '.index' GROUP BY uuid),
chosen AS (
  SELECT i.uuid, (SELECT arg_max(o.object_id, o.generation) FROM objects o WHERE o.name = i.index_name) AS object_id
  FROM idx i),
docs AS (
  SELECT c.uuid, b.content,
         CASE WHEN suffix(b.content, chr(10)) THEN left(b.content, length(b.content) - 1) ELSE b.content END AS text
  FROM chosen c LEFT JOIN object_bodies b USING (object_id)),
parts AS (
  SELECT uuid, content, text, string_split(text, chr(10)) AS lines FROM docs),
indexes AS (
  SELECT uuid,
         CASE WHEN content IS NULL THEN 'fetch_failed' WHEN text = '' THEN 'empty_index'
              WHEN len(lines) = 4 AND len(list_filter(lines, lambda x: x = '')) = 0 THEN 'working'
              ELSE 'bad_index' END AS signal, lines
  FROM parts)"""

READ_INDEXES_SQL = f"""
WITH {_INDEX_DOCS.strip()}
SELECT uuid, signal,
       CASE WHEN signal = 'working' THEN lines[1] END AS yaml_name,
       CASE WHEN signal = 'working' THEN lines[2] END AS ttl_name,
       CASE WHEN signal = 'working' THEN lines[3] END AS base_prefix,
       CASE WHEN signal = 'working' THEN lines[4] END AS manifest_iri
FROM indexes"""

DATA_RESOURCES_SQL = f"""
WITH {_OBJECTS.strip()},
chosen AS (SELECT uuid, arg_max(object_id, generation) AS object_id FROM objects WHERE file = '.index' GROUP BY uuid),
named AS (
  SELECT c.uuid, string_split(b.content, chr(10)) AS lines
  FROM chosen c JOIN object_bodies b USING (object_id) WHERE b.content IS NOT NULL),
files AS (SELECT DISTINCT uuid, file FROM objects WHERE file <> '.index')
SELECT f.uuid, f.file FROM files f JOIN named n USING (uuid)
WHERE f.file IS DISTINCT FROM n.lines[1] AND f.file IS DISTINCT FROM n.lines[2]"""
