-- Delivery summary per path: rows, versions, repeats, late rows, landing range.
WITH d AS (SELECT DISTINCT path, modified_at, size_bytes, content, landed_at FROM ebook_files),
nd AS (SELECT path, count(*) AS n_distinct FROM d GROUP BY path),
nv AS (SELECT path, count(*) AS n_versions FROM (SELECT DISTINCT path, modified_at, content FROM ebook_files) GROUP BY path),
a AS (
  SELECT path, count(*) AS n_rows,
    sum(CASE WHEN modified_at IS NOT NULL AND landed_at > modified_at + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS n_late,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM ebook_files GROUP BY path)
SELECT a.path, a.n_rows::BIGINT AS n_rows, nv.n_versions::BIGINT AS n_versions,
  (a.n_rows - nd.n_distinct)::BIGINT AS n_repeated, a.n_late::BIGINT AS n_late,
  a.first_landed_at, a.last_landed_at
FROM a JOIN nd USING (path) JOIN nv USING (path)
