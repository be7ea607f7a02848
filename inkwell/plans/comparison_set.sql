-- The target 10.txt plus the 25 other books with the smallest names.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST, landed_at DESC) AS rn
    FROM ebook_files) WHERE rn = 1),
books AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, content AS text, size_bytes
  FROM cur
  WHERE content <> ''
    AND ends_with(regexp_extract(path, '^(.*)/[^/]*$', 1), '/corpus/books')
    AND ends_with(regexp_extract(path, '([^/]*)$', 1), '.txt')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.'))
SELECT file_name FROM books WHERE file_name = '10.txt'
UNION ALL
SELECT * FROM (SELECT file_name FROM books WHERE file_name <> '10.txt' ORDER BY file_name LIMIT 25)
