-- Upper-cased word frequencies of each whole current book.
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
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')),
words AS (SELECT file_name, upper(unnest(regexp_extract_all(text, '[A-Za-z\x0B]+'))) AS word FROM books)
SELECT file_name, word, count(*)::BIGINT AS count FROM words GROUP BY file_name, word
