-- Header fields that differ between a version of a book file and the one before it.
WITH versions AS (
  SELECT path, modified_at, content AS text FROM (
    SELECT *, row_number() OVER (PARTITION BY path, modified_at ORDER BY landed_at DESC) AS rn
    FROM ebook_files WHERE content <> ''
    AND ends_with(regexp_extract(path, '^(.*)/[^/]*$', 1), '/corpus/books')
    AND ends_with(regexp_extract(path, '([^/]*)$', 1), '.txt')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.'))
  WHERE rn = 1),
fields AS (
  SELECT path, modified_at,
    regexp_extract(text, '(?m)^Title:[\t\n\x0B\f\r ]*([^\r\n]*)', 1) AS title,
    regexp_extract(text, 'Release Date:[\t\n\x0B\f\r ]*[A-Za-z]+,?[\t\n\x0B\f\r ]*(\d{4})', 1) AS release_year,
    regexp_extract(text, 'Language:[\t\n\x0B\f\r ]*(\w+)', 1) AS language,
    regexp_extract(text, 'Character set encoding:[\t\n\x0B\f\r ]*([\w-]+)', 1) AS encoding,
    regexp_extract(text, 'Author:[\t\n\x0B\f\r ]*([^\n\r]+)', 1) AS author
  FROM versions),
listed AS (UNPIVOT fields ON title, release_year, language, encoding, author INTO NAME field VALUE new_value),
followed AS (
  SELECT *, lag(new_value) OVER (PARTITION BY path, field ORDER BY modified_at NULLS FIRST) AS old_value FROM listed)
SELECT path, modified_at AS changed_at, field, old_value, new_value FROM followed WHERE old_value <> new_value
