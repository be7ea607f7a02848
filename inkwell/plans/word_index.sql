-- Positions of every word in the body of every current book.
WITH books AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, content AS text,
    regexp_extract(content, '(?s)\*\*\* START OF THE PROJECT GUTENBERG EBOOK.*?\*\*\*(.*?)\*\*\* END OF THE PROJECT GUTENBERG EBOOK', 1) AS raw_body
  FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST, landed_at DESC) AS rn
    FROM ebook_files)
  WHERE rn = 1 AND content <> ''
    AND ends_with(regexp_extract(path, '^(.*)/[^/]*$', 1), '/corpus/books')
    AND ends_with(regexp_extract(path, '([^/]*)$', 1), '.txt')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')),
found AS (
  SELECT file_name, regexp_extract_all(CASE WHEN raw_body = '' THEN text ELSE raw_body END, '[A-Za-z\x0B]+') AS words
  FROM books),
places AS (SELECT file_name, upper(unnest(words)) AS word, unnest(range(1, len(words) + 1)) AS place FROM found)
SELECT word, file_name, list(place ORDER BY place)::INT[] AS positions FROM places GROUP BY word, file_name
