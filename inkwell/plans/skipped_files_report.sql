-- Paths the corpus jobs skip, with the first reason that applies.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST, landed_at DESC) AS rn
    FROM ebook_files) WHERE rn = 1),
r AS (
  SELECT path, size_bytes, CASE
    WHEN NOT ends_with(regexp_extract(path, '^(.*)/[^/]*$', 1), '/corpus/books') THEN 'sub_folder'
    WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), '_') OR starts_with(regexp_extract(path, '([^/]*)$', 1), '.') THEN 'hidden'
    WHEN NOT ends_with(regexp_extract(path, '([^/]*)$', 1), '.txt') THEN 'not_txt'
    WHEN content = '' THEN 'empty' END AS reason
  FROM cur)
SELECT path, reason, size_bytes FROM r WHERE reason IS NOT NULL
