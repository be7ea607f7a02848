-- Ten terms of highest unhashed TF-IDF weight per book.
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
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')), fields AS (
  SELECT path, file_name, text, size_bytes,
    regexp_extract(text, '(?m)^Title:[\t\n\x0B\f\r ]*([^\r\n]*)', 1) AS title,
    regexp_extract(text, 'Release Date:[\t\n\x0B\f\r ]*[A-Za-z]+,?[\t\n\x0B\f\r ]*(\d{4})', 1) AS release_year,
    regexp_extract(text, 'Language:[\t\n\x0B\f\r ]*(\w+)', 1) AS language,
    regexp_extract(text, 'Character set encoding:[\t\n\x0B\f\r ]*([\w-]+)', 1) AS encoding,
    regexp_extract(text, 'Author:[\t\n\x0B\f\r ]*([^\n\r]+)', 1) AS author,
    TRY_CAST(nullif(regexp_extract(text, 'Release Date:[^\r\n]*?\b(\d{4})\b', 1), '') AS INTEGER) AS year,
    regexp_extract(text, '(?s)\*\*\* START OF THE PROJECT GUTENBERG EBOOK.*?\*\*\*(.*?)\*\*\* END OF THE PROJECT GUTENBERG EBOOK', 1) AS raw_body
  FROM books), bodies AS (
  SELECT path, file_name, size_bytes, language,
    CASE WHEN raw_body = '' THEN text ELSE raw_body END AS body FROM fields),
cleaned AS (SELECT path, file_name, regexp_replace(lower(body), '[^a-z]', ' ', 'g') AS c FROM bodies),
stops AS (SELECT list(word) AS words FROM stop_words),
tokens AS (
  SELECT path, file_name, list_filter(
    CASE WHEN length(c) > 0 AND length(rtrim(c, ' ')) = 0 THEN []::VARCHAR[] ELSE string_split(rtrim(c, ' '), ' ') END,
    lambda x: NOT list_contains(s.words, x)) AS tokens
  FROM cleaned, stops s),
t AS (SELECT file_name, term, count(*) AS tf FROM (SELECT file_name, unnest(tokens) AS term FROM tokens) WHERE term <> '' GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM t GROUP BY term),
wt AS (SELECT t.file_name, t.term, t.tf * ln(((SELECT count(*) FROM books) + 1) / (df.df + 1)) AS weight FROM t JOIN df USING (term)),
r AS (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY weight DESC, term) AS INTEGER) AS rank, term, weight FROM wt)
SELECT file_name, rank, term, weight FROM r WHERE rank <= 10
