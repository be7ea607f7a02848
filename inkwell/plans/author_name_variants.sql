-- Author names joined by chains of spellings that are at most one edit apart.
WITH RECURSIVE cur AS (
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
  FROM books),
authors AS (
  SELECT author, count(*)::BIGINT AS n_books,
    trim(regexp_replace(lower(author), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS plain
  FROM fields WHERE author <> '' GROUP BY author),
forms AS (SELECT DISTINCT plain, string_split(plain, '') AS c FROM authors),
links AS (
  SELECT a.plain AS a, b.plain AS b FROM forms a JOIN forms b ON a.plain <> b.plain AND abs(length(a.plain) - length(b.plain)) <= 1
  WHERE list_bool_or(list_transform(range(1, greatest(length(a.plain), length(b.plain)) + 1), lambda i:
    a.plain[:i - 1] = b.plain[:i - 1] AND a.plain[i + (length(a.plain) >= length(b.plain))::INT:] = b.plain[i + (length(b.plain) >= length(a.plain))::INT:]))),
reached AS (
  SELECT plain AS node, plain AS other FROM forms
  UNION
  SELECT r.node, l.b FROM reached r JOIN links l ON l.a = r.other),
groups AS (SELECT node AS plain, min(other) AS person_group FROM reached GROUP BY node)
SELECT author,
  first_value(author) OVER (PARTITION BY person_group ORDER BY n_books DESC, author ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS person,
  count(*) OVER (PARTITION BY person_group) AS n_variants, n_books
FROM authors JOIN groups USING (plain)
