"""Reference SQL (DuckDB dialect) for the run-history jobs in ``history.py``."""

from caligus.operators.ledger import _MESSAGES

_CURRENT = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY recorded_at DESC, end_time_unix DESC NULLS LAST,
                                 signal DESC NULLS LAST) AS rn
    FROM run_ledger) WHERE rn = 1)"""

_OBJECTS = r"""
objects AS (
  SELECT *, split_part(name, '/', 3) AS uuid_part, split_part(name, '/', 4) AS file
  FROM bucket_listing
  WHERE regexp_matches(name,
    '^[^/]+/[0-9]{8}/[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}/[^/]+$'))"""

LEDGER_CURRENT_SQL = f"""
WITH {_CURRENT.strip()}
SELECT * FROM current"""

RUNS_SINCE_SQL = f"""
WITH {_CURRENT.strip()}
SELECT uuid, start_time_unix, end_time_unix, signal, processed_ttl FROM current WHERE start_time_unix > -1"""

LOOKUP_RUNS_SQL = f"""
WITH {_CURRENT.strip()}, {_OBJECTS.strip()}
SELECT uuid, start_time_unix, end_time_unix, signal, resource_bases, result_bases
FROM current WHERE uuid IN (SELECT uuid_part FROM objects)"""

FAILURE_BREAKDOWN_SQL = f"""
WITH {_CURRENT.strip()}
SELECT strftime(make_timestamp(start_time_unix * 1000000), '%Y-%m') AS month, signal, count(*) AS n_runs,
       avg(end_time_unix - start_time_unix) AS mean_seconds,
       sum(coalesce(len(result_bases), 0))::BIGINT AS n_results
FROM current GROUP BY ALL"""

RETRY_CANDIDATES_SQL = f"""
WITH {_CURRENT.strip()}, {_OBJECTS.strip()},
per AS (SELECT uuid_part AS uuid, bool_or(file = '.index') AS has_index, max(epoch_us(updated)) AS last_us
        FROM objects GROUP BY uuid_part)
SELECT c.uuid, c.signal, p.has_index, coalesce(p.last_us > c.end_time_unix * 1000000, false) AS newer_upload
FROM current c JOIN per p USING (uuid) WHERE c.signal IS DISTINCT FROM 'working'"""

STAGE_DURATIONS_SQL = """
WITH w AS (SELECT DISTINCT ON (uuid, seq) * FROM stage_log),
d AS (SELECT *, CASE WHEN ended_at IS NOT NULL THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS secs
      FROM w)
SELECT stage, count(*) AS n_runs, count(*) FILTER (WHERE signal IS DISTINCT FROM 'working') AS n_failed,
       count(*) FILTER (WHERE ended_at IS NULL) AS n_open, avg(secs) AS mean_seconds, max(secs) AS max_seconds
FROM d GROUP BY stage"""

LINEAGE_CHAIN_SQL = """
WITH w AS (SELECT DISTINCT ON (uuid, seq) * FROM stage_log),
l AS (
  SELECT uuid, seq, stage, outputs,
         lag(stage) OVER (PARTITION BY uuid ORDER BY seq) AS prev_stage,
         lead(stage) OVER (PARTITION BY uuid ORDER BY seq) AS next_stage,
         (lag(outputs) OVER (PARTITION BY uuid ORDER BY seq))[1] AS derived_from,
         seq = max(seq) OVER (PARTITION BY uuid) AS is_last
  FROM w),
allout AS (SELECT uuid, flatten(list(outputs)) AS all_outputs FROM w GROUP BY uuid)
SELECT l.uuid, l.seq, l.stage, l.prev_stage, l.next_stage, l.derived_from, l.is_last,
       list_sort(list_distinct(CASE WHEN l.is_last THEN a.all_outputs ELSE l.outputs END)) AS generated
FROM l JOIN allout a USING (uuid)"""

_MSG_CASE = "CASE reason " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in _MESSAGES.items()) + " END"

STATUS_MESSAGE_SQL = f"""
WITH {_CURRENT.strip()},
st AS (
  SELECT uuid,
         arg_max(signal, seq) FILTER (WHERE stage = 'producer') AS producer,
         arg_max(signal, seq) FILTER (WHERE stage = 'fetch') AS fetch
  FROM stage_log GROUP BY uuid),
r AS (
  SELECT c.uuid, c.signal,
         CASE WHEN c.signal = 'see_producer' THEN st.producer WHEN c.signal = 'see_pre' THEN st.fetch END
           AS stage_signal
  FROM current c LEFT JOIN st USING (uuid)),
r2 AS (
  SELECT *,
    CASE WHEN signal IS NULL THEN 'jobs_unspecified'
         WHEN signal = 'working' THEN 'ok'
         WHEN signal = 'job_errors' THEN 'jobs_failed'
         WHEN signal = 'see_producer' THEN
           CASE WHEN stage_signal IS NULL THEN 'manifest_unspecified'
                WHEN stage_signal = 'empty_manifest' THEN 'manifest_name'
                WHEN stage_signal = 'bad_manifest_tables' THEN 'manifest_tables'
                WHEN stage_signal = 'bad_input_graph' THEN 'manifest_graph'
                WHEN stage_signal = 'working' THEN 'manifest_handover'
                ELSE 'manifest_other' END
         WHEN signal = 'see_pre' THEN
           CASE WHEN stage_signal IS NULL THEN 'index_unspecified'
                WHEN stage_signal = 'empty_index' THEN 'index_empty'
                WHEN stage_signal = 'bad_index' THEN 'index_malformed'
                WHEN stage_signal = 'working' THEN 'index_handover'
                ELSE 'index_other' END
         ELSE 'jobs_other' END AS reason
  FROM r),
r3 AS (
  SELECT *, CASE WHEN reason IN ('manifest_other', 'index_other') THEN stage_signal
                 WHEN reason = 'jobs_other' THEN signal END AS quoted
  FROM r2)
SELECT uuid, signal, stage_signal, reason, quoted, ({_MSG_CASE}) || coalesce(quoted, '') AS message FROM r3"""

FORMAT_TIME_SQL = f"""
WITH {_CURRENT.strip()},
t AS (
  SELECT uuid, start_time_unix AS s, end_time_unix AS e,
         timezone('Europe/London', to_timestamp(start_time_unix)) AS ls,
         timezone('Europe/London', to_timestamp(end_time_unix)) AS le
  FROM current),
o AS (
  SELECT *, ((epoch(ls) - s) // 60)::BIGINT AS os, ((epoch(le) - e) // 60)::BIGINT AS oe FROM t)
SELECT uuid,
  CASE WHEN s IS NOT NULL THEN strftime(ls, '%A, %-d %B %Y, %H:%M') || ' (' ||
    CASE WHEN os = 0 THEN 'GMT' ELSE 'GMT' || CASE WHEN os < 0 THEN '-' ELSE '+' END
      || lpad((abs(os) // 60)::VARCHAR, 2, '0') || ':' || lpad((abs(os) % 60)::VARCHAR, 2, '0') END || ')' END
    AS started,
  CASE WHEN e IS NOT NULL THEN strftime(le, '%A, %-d %B %Y, %H:%M') || ' (' ||
    CASE WHEN oe = 0 THEN 'GMT' ELSE 'GMT' || CASE WHEN oe < 0 THEN '-' ELSE '+' END
      || lpad((abs(oe) // 60)::VARCHAR, 2, '0') || ':' || lpad((abs(oe) % 60)::VARCHAR, 2, '0') END || ')' END
    AS ended
FROM o"""
