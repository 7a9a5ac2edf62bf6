"""Reference SQL (DuckDB dialect) for comparisons of sampling files, over the input tables as views."""

from caligus.plans.density_sql import CAGE_COUNT_SUMMARY_SQL, _dec

SPATIAL_AGREEMENT_SQL = f"""
WITH summary AS ({CAGE_COUNT_SUMMARY_SQL}),
places AS (
  SELECT DISTINCT source_object AS stations_object, line_no AS station_line_no, {_dec('cage_y_dd')} AS lat, {_dec('cage_x_dd')} AS lon
  FROM cage_sites),
cages AS (
  SELECT (stations_object, station_line_no) AS station, lat, lon, deployed_at, mean_count
  FROM summary s JOIN (SELECT DISTINCT * EXCLUDE (site_id) FROM cage_deployments) d ON d.source_object = s.source_object AND d.cage_number = s.cage
  JOIN places USING (stations_object, station_line_no)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (
  SELECT 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km,
         pow(a.mean_count - b.mean_count, 2) AS square
  FROM cages a JOIN cages b ON a.station < b.station AND abs(epoch_us(a.deployed_at) - epoch_us(b.deployed_at)) <= 30 * 86400000000),
bands(from_km, to_km) AS (VALUES (0, 5), (5, 10), (10, 20), (20, 50), (50, 100))
SELECT from_km, to_km, count(*) AS n_pairs, avg(km) AS mean_km, avg(square) / 2 AS semivariance,
       avg(square) / 2 / nullif((SELECT var_pop(mean_count) FROM cages), 0) AS ratio
FROM pairs JOIN bands ON km >= from_km AND km < to_km GROUP BY ALL"""
