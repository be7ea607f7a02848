-- Listing of the book folder's .txt files, newest version per path.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST, landed_at DESC) AS rn
    FROM ebook_files) WHERE rn = 1)
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, size_bytes, modified_at
FROM cur
WHERE ends_with(regexp_extract(path, '^(.*)/[^/]*$', 1), '/corpus/books')
  AND ends_with(regexp_extract(path, '([^/]*)$', 1), '.txt')
