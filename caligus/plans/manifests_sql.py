"""Reference SQL (DuckDB dialect) for the vocabulary jobs in ``manifests.py``."""

_TERMS = r"""
terms AS (
  SELECT DISTINCT substr(subject, length('https://meta.example.net/lice/schema/') + 1) AS term
  FROM (SELECT regexp_extract(line, '^\s*<([^>]*)>', 1) AS subject FROM vocab_lines
        WHERE line <> '' AND NOT starts_with(line, '#') AND regexp_matches(line, '^\s*<[^>]*>'))
  WHERE starts_with(subject, 'https://meta.example.net/lice/schema/')
    AND length(subject) > length('https://meta.example.net/lice/schema/'))"""

READ_VOCABULARY_SQL = f"""
WITH {_TERMS.strip()}
SELECT term, 'https://meta.example.net/lice/schema/' || term AS iri FROM terms"""

NORMALISE_NAME_SQL = f"""
WITH {_TERMS.strip()}
SELECT term,
       regexp_replace(term, '-|%20', '_', 'g') AS separators,
       replace(term, '.', '_') AS dots,
       lower(regexp_replace(regexp_replace(split_part(term, '.', -1), '([A-Z]+)([A-Z][a-z])', '\\1_\\2', 'g'),
                            '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS uncase
FROM terms"""
