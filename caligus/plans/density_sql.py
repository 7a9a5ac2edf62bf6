"""Reference SQL (DuckDB dialect) for the density jobs, over the input tables as views.

Each constant states independently what the matching function in ``density.py`` returns;
the tests run both and compare. Pieces shared by several statements are composed below.
"""

from caligus.functions.cells import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
# Full-width digits are the non-ASCII digits found in uploads; map them to ASCII.
_WIDE = "translate({x}, '０１２３４５６７８９', '0123456789')"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def _int(x: str) -> str:
    wide = _WIDE.format(x=x)
    return (f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?\\p{{Nd}}+(_\\p{{Nd}}+)*\\s*$') "
            f"THEN TRY_CAST(replace(trim({wide}), '_', '') AS BIGINT) END")


def _dec(x: str) -> str:
    wide = _WIDE.format(x=x)
    d = "\\p{Nd}+(_\\p{Nd}+)*"
    pat = f"^\\s*[+-]?(({d})(\\.({d})?)?|\\.({d}))([eE][+-]?{d})?\\s*$"
    return (f"CASE WHEN regexp_matches({x}, '{pat}') THEN TRY_CAST(replace(trim({wide}), '_', '') AS DOUBLE) "
            f"WHEN regexp_matches(lower(trim({x})), '^[+-]?(inf|infinity|nan)$') THEN TRY_CAST(trim({x}) AS DOUBLE) END")


_COUNT_LINES = f"""
lines AS (
  SELECT DISTINCT ON (source_object, line_no) source_object, line_no, cage_number, survey_series, total AS value
  FROM cage_samples),
kept AS (SELECT * FROM lines WHERE NOT {_missing('value')}),
parsed AS (SELECT source_object, line_no, cage_number, survey_series, {_int('value')} AS count FROM kept),
working AS (
  SELECT source_object FROM parsed GROUP BY source_object
  HAVING count(*) > 0 AND count(*) FILTER (WHERE count IS NULL) = 0),
good AS (SELECT * FROM parsed WHERE source_object IN (SELECT source_object FROM working))"""

_SUPPORT = _COUNT_LINES + """,
hist AS (SELECT source_object, count, count(*) AS freq FROM good GROUP BY ALL),
support AS (
  SELECT source_object, sum(freq)::BIGINT AS n_obs, max(count) AS largest, greatest(10, max(count)) AS top_bin
  FROM hist GROUP BY source_object),
support2 AS (
  SELECT s.*, (SELECT coalesce(sum(h.freq), 0) FROM hist h WHERE h.source_object = s.source_object
               AND h.count BETWEEN 0 AND s.top_bin)::BIGINT AS n_in_range
  FROM support s),
bins AS (
  SELECT s.source_object, b.bin FROM support2 s, LATERAL (SELECT unnest(range(0, s.top_bin + 1)) AS bin) b
  UNION
  SELECT source_object, count FROM hist WHERE count < 0),
observed AS (
  SELECT b.source_object, b.bin, coalesce(h.freq, 0)::BIGINT AS freq,
         coalesce(h.freq, 0) / s.n_obs AS prob,
         CASE WHEN b.bin < 0 THEN 0.0 ELSE coalesce(h.freq, 0) / s.n_in_range END AS p_fit
  FROM bins b JOIN support2 s USING (source_object)
  LEFT JOIN hist h ON h.source_object = b.source_object AND h.count = b.bin)"""

SCAN_OBSERVATIONS_SQL = """
SELECT DISTINCT ON (source_object, line_no) source_object, line_no, total AS value FROM cage_samples"""

DROP_MISSING_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT ON (source_object, line_no) source_object, line_no, total AS value FROM cage_samples)
WHERE NOT {_missing('value')}"""

STRICT_CAST_SQL = f"""
WITH {_COUNT_LINES.strip()}
SELECT f.source_object, count(p.line_no)::BIGINT AS n_rows,
       count(p.line_no) FILTER (WHERE p.count IS NULL)::BIGINT AS n_bad,
       CASE WHEN count(p.line_no) FILTER (WHERE p.count IS NULL) = 0 AND count(p.line_no) > 0 THEN 'working'
            ELSE 'job_failure' END AS signal
FROM (SELECT DISTINCT source_object FROM lines) f LEFT JOIN parsed p USING (source_object) GROUP BY f.source_object"""

COUNT_HISTOGRAM_SQL = f"""
WITH {_COUNT_LINES.strip()}
SELECT source_object, count, count(*)::BIGINT AS freq FROM good GROUP BY ALL"""

HISTOGRAM_SUPPORT_SQL = f"""
WITH {_SUPPORT.strip()}
SELECT source_object, n_obs, largest, top_bin, n_in_range, 2 * top_bin AS states FROM support2"""

OBSERVED_DISTRIBUTION_SQL = f"""
WITH {_SUPPORT.strip()}
SELECT source_object, bin, freq, prob, p_fit FROM observed"""

DOWNSAMPLE_SQL = f"""
WITH {_SUPPORT.strip()},
sized AS (SELECT source_object, top_bin + 1 AS len, floor((top_bin + 1) / 5)::BIGINT AS size
          FROM support2 WHERE 5 <= top_bin + 1),
bucketed AS (
  SELECT o.source_object, CASE WHEN o.bin = 0 THEN 0 ELSE (o.bin - 1) // z.size + 1 END AS bucket, o.freq
  FROM observed o JOIN sized z USING (source_object) WHERE o.bin >= 0)
SELECT source_object, bucket::BIGINT AS bucket, sum(freq)::BIGINT AS freq
FROM bucketed WHERE bucket <= 5 GROUP BY ALL"""

CAGE_COUNT_SUMMARY_SQL = f"""
WITH {_COUNT_LINES.strip()}
SELECT source_object, cage_number AS cage, count(*)::BIGINT AS n_fish, avg(count) AS mean_count,
       max(count) AS max_count, avg(CASE WHEN count > 0 THEN 1.0 ELSE 0.0 END) AS prevalence
FROM good GROUP BY ALL"""

_CAGE_PQ = _COUNT_LINES + """,
cage_hist AS (SELECT source_object, cage_number, count, count(*) AS freq FROM good GROUP BY ALL),
file_hist AS (SELECT source_object, count, count(*) AS fq FROM good GROUP BY ALL),
file_n AS (SELECT source_object, count(*) AS n_file FROM good GROUP BY ALL),
cages AS (SELECT source_object, cage_number, count(*) AS n_cage FROM good GROUP BY ALL),
pq AS (
  SELECT c.source_object, c.cage_number AS cage, f.count, c.n_cage,
         coalesce(h.freq, 0) / c.n_cage AS p, f.fq / n.n_file AS q
  FROM cages c JOIN file_hist f USING (source_object) JOIN file_n n USING (source_object)
  LEFT JOIN cage_hist h ON h.source_object = c.source_object AND h.cage_number = c.cage_number AND h.count = f.count)"""

WASSERSTEIN_SQL = f"""
WITH {_CAGE_PQ.strip()},
cum AS (
  SELECT *, sum(p - q) OVER (PARTITION BY source_object, cage ORDER BY count) AS cdiff,
         lead(count) OVER (PARTITION BY source_object, cage ORDER BY count) - count AS gap
  FROM pq)
SELECT source_object, cage, any_value(n_cage)::BIGINT AS n_obs, coalesce(sum(abs(cdiff) * gap), 0.0) AS dist
FROM cum GROUP BY ALL"""

L2_DISTANCE_SQL = f"""
WITH {_CAGE_PQ.strip()}
SELECT source_object, cage, sqrt(sum((p - q) * (p - q))) AS dist FROM pq GROUP BY ALL"""

_FORCING = f"""
flines AS (
  SELECT DISTINCT ON (source_object, line_no) source_object, line_no, time AS tt, density AS dt
  FROM density_series),
fkept AS (SELECT * FROM flines WHERE NOT ({_missing('tt')} OR {_missing('dt')})),
fparsed AS (SELECT source_object, line_no, {_dec('tt')} AS time, {_dec('dt')} AS density FROM fkept),
fgood AS (
  SELECT * FROM fparsed WHERE source_object NOT IN (
    SELECT source_object FROM fparsed WHERE time IS NULL OR density IS NULL)),
forcing AS (
  SELECT source_object, row_number() OVER (PARTITION BY source_object ORDER BY line_no) AS seq,
         line_no, time, density FROM fgood),
frec AS (
  SELECT * FROM (
    SELECT source_object, seq, CASE WHEN isnan(time) THEN NULL ELSE time END AS t, density,
           max(CASE WHEN isnan(time) THEN NULL ELSE time END) OVER (
             PARTITION BY source_object ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM forcing)
  WHERE t IS NOT NULL AND (prev_max IS NULL OR t > prev_max)),
ftail AS (
  SELECT source_object, max(CASE WHEN isnan(time) THEN NULL ELSE time END) AS max_time,
         arg_max(density, seq) AS last_density
  FROM forcing GROUP BY source_object),
exposure AS (
  SELECT f.source_object,
         10.0 * (coalesce((SELECT sum(greatest(least(r.t, 168.0) - greatest(coalesce(r.prev_max, '-inf'::DOUBLE), 0.0),
                                                0.0) * r.density)
                           FROM frec r WHERE r.source_object = f.source_object), 0.0)
                 + greatest(168.0 - greatest(coalesce(f.max_time, '-inf'::DOUBLE), 0.0), 0.0) * f.last_density)
           AS exposure,
         168.0 AS exposure_const
  FROM ftail f)"""

SCAN_FORCING_SQL = f"""
WITH {_FORCING.strip()}
SELECT source_object, seq::BIGINT AS seq, line_no, time, density FROM forcing"""

EXPOSURE_SQL = f"""
WITH {_FORCING.strip()}
SELECT source_object, exposure, exposure_const FROM exposure"""

FORCING_AT_SQL = f"""
WITH {_FORCING.strip()},
probes AS (SELECT unnest([-1.0, 0.0, 1.0, 24.0, 30.0, 36.0, 50.0, 100.0, 168.0]) AS probe)
SELECT f.source_object, p.probe,
       coalesce((SELECT arg_min(r.density, r.t) FROM frec r WHERE r.source_object = f.source_object AND r.t >= p.probe),
                f.last_density) AS density
FROM ftail f, probes p"""

FORCING_QUALITY_SQL = f"""
WITH flines AS (
  SELECT DISTINCT ON (source_object, line_no) source_object, line_no, time AS tt, density AS dt
  FROM density_series),
marked AS (
  SELECT source_object, line_no, NOT ({_missing('tt')} OR {_missing('dt')}) AS kept,
         {_dec('tt')} AS time, {_dec('dt')} AS density FROM flines),
flags AS (
  SELECT *, kept AND (time IS NULL OR density IS NULL) AS bad FROM marked),
parsed AS (
  SELECT source_object, time,
         max(time) OVER (PARTITION BY source_object ORDER BY line_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM flags WHERE kept AND NOT bad)
SELECT c.source_object, c.n_lines, c.n_kept, c.n_bad, coalesce(s.n_shadowed, 0)::BIGINT AS n_shadowed, s.max_time
FROM (SELECT source_object, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE kept)::BIGINT AS n_kept,
             count(*) FILTER (WHERE bad)::BIGINT AS n_bad FROM flags GROUP BY ALL) c
LEFT JOIN (SELECT source_object,
                  count(*) FILTER (WHERE prev IS NOT NULL AND (isnan(time) OR NOT (time > prev)))::BIGINT AS n_shadowed,
                  max(time) AS max_time FROM parsed GROUP BY ALL) s USING (source_object)"""

ELAPSED_HOURS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (source_object, line_no) source_object, line_no, recorded_at, density FROM density_series),
kept AS (
  SELECT source_object, line_no, try_strptime(recorded_at, '%Y-%m-%d %H:%M') AS ts FROM lines
  WHERE NOT {_missing('density')} AND recorded_at IS NOT NULL),
k2 AS (SELECT * FROM kept WHERE ts IS NOT NULL)
SELECT source_object, line_no,
       (epoch_us(ts) - epoch_us(arg_min(ts, line_no) OVER (PARTITION BY source_object))) / 3.6e9 AS elapsed_hours
FROM k2"""

_POISSON_GRID = _SUPPORT + """,
grid AS (SELECT unnest(range(1, 81)) * 0.25 AS "lambda"),
terms AS (
  SELECT s.source_object, g."lambda", b.n,
         (SELECT sum(o.p_fit) FROM observed o WHERE o.source_object = s.source_object AND o.bin BETWEEN 0 AND b.n)
           AS pobs,
         (SELECT sum(exp(-g."lambda" + r.k * ln(g."lambda") - lgamma(r.k + 1)))
          FROM (SELECT unnest(range(0, b.n + 1)) AS k) r) AS cdf
  FROM support2 s CROSS JOIN grid g CROSS JOIN LATERAL (SELECT unnest(range(0, s.top_bin)) AS n) b),
scores AS (
  SELECT source_object, "lambda", sum(abs(pobs - cdf)) + greatest("lambda" - sum(1 - cdf), 0.0) AS dist
  FROM terms GROUP BY source_object, "lambda")"""

POISSON_GRID_SCORES_SQL = f"""
WITH {_POISSON_GRID.strip()}
SELECT source_object, "lambda", dist,
       row_number() OVER (PARTITION BY source_object ORDER BY dist, "lambda")::INTEGER AS rank
FROM scores"""

# At the default rates k_inf = k_acc = 0.02 and k_fall = 0.01 the model is Poisson with mean
# (k / k_fall) * (1 - exp(-k_fall * E)) up to the negligible mass leaving the top state.
_DEFAULT_MODEL = _SUPPORT + """,
""" + _FORCING.strip() + """,
pairs AS (
  SELECT s.source_object, s.n_obs, s.top_bin, e.exposure, e.exposure_const
  FROM support2 s JOIN exposure e
    ON e.source_object = regexp_extract(s.source_object, '^(.*)/[^/]*$', 1) || '/density_1.csv'),
series AS (
  SELECT source_object, 'ref' AS series, exposure_const AS e FROM pairs
  UNION ALL SELECT source_object, 'test', exposure FROM pairs),
qraw AS (
  SELECT x.source_object, x.series, b.n,
         CASE WHEN b.n = 2 * p.top_bin - 1 THEN 0.0
              ELSE exp(-m.mean + b.n * ln(m.mean) - lgamma(b.n + 1)) END AS q
  FROM series x JOIN pairs p USING (source_object),
       LATERAL (SELECT 2.0 * (1 - exp(-0.01 * x.e)) AS mean) m,
       LATERAL (SELECT unnest(range(0, 2 * p.top_bin)) AS n) b),
qn AS (SELECT *, q / sum(q) OVER (PARTITION BY source_object, series) AS qq FROM qraw),
diffs AS (
  SELECT q.source_object, q.series, q.n,
         sum(coalesce(o.p_fit, 0.0) - q.qq) OVER (PARTITION BY q.source_object, q.series ORDER BY q.n) AS cdiff,
         2 * p.top_bin AS d
  FROM qn q JOIN pairs p USING (source_object)
  LEFT JOIN observed o ON o.source_object = q.source_object AND o.bin = q.n),
scores AS (
  SELECT source_object, series, sum(abs(cdiff)) FILTER (WHERE n < d - 1) AS dist FROM diffs GROUP BY ALL)"""

SCORE_DEFAULT_RATES_SQL = f"""
WITH {_DEFAULT_MODEL.strip()}
SELECT p.source_object, p.n_obs, p.top_bin, p.exposure, s.dist
FROM pairs p JOIN scores s ON s.source_object = p.source_object AND s.series = 'test'"""

COMPARE_SERIES_AT_DEFAULT_RATES_SQL = f"""
WITH {_DEFAULT_MODEL.strip()}
SELECT p.source_object, p.exposure AS exposure_test, r.dist AS dist_ref, t.dist AS dist_test,
       t.dist - r.dist AS gap, t.dist - r.dist < 0 AS better
FROM pairs p JOIN scores r ON r.source_object = p.source_object AND r.series = 'ref'
JOIN scores t ON t.source_object = p.source_object AND t.series = 'test'"""
