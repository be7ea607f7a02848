-- Slope of the yearly rate of every word, years without it counting as 0.
WITH books AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, content AS text,
    regexp_extract(content, 'Language:[\t\n\x0B\f\r ]*(\w+)', 1) AS language,
    regexp_extract(content, 'Release Date:[\t\n\x0B\f\r ]*[A-Za-z]+,?[\t\n\x0B\f\r ]*(\d{4})', 1) AS release_year,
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
  SELECT language, release_year,
    string_split(upper(array_to_string(regexp_extract_all(CASE WHEN raw_body = '' THEN text ELSE raw_body END, '[A-Za-z\x0B]+'), ' ')), ' ') AS words
  FROM books),
used AS (SELECT language, release_year::INT AS year, unnest(words) AS word FROM found WHERE release_year <> ''),
counts AS (SELECT language, year, word, count(*) AS n FROM used WHERE word <> '' GROUP BY ALL),
years AS (SELECT language, year, sum(n) AS n_words FROM counts GROUP BY ALL),
spans AS (SELECT language, word, sum(n)::BIGINT AS count, min(year) AS first_year, max(year) AS last_year FROM counts GROUP BY ALL),
rates AS (
  SELECT s.language, s.word, y.year, coalesce(c.n, 0) * 1e6 / y.n_words AS rate
  FROM spans s JOIN years y USING (language)
  LEFT JOIN counts c ON c.language = s.language AND c.year = y.year AND c.word = s.word),
slopes AS (SELECT language, word, CASE WHEN count(*) > 1 THEN round(regr_slope(rate, year), 6) END AS trend FROM rates GROUP BY ALL)
SELECT language, word, count, first_year, last_year, trend FROM spans JOIN slopes USING (language, word)
