-- Books, words, authors and influence edges of the corpus as it stood at the end of each month.
WITH bounds AS (
  SELECT date_trunc('month', timezone('UTC', min(landed_at))) AS first, date_trunc('month', timezone('UTC', max(landed_at))) AS last
  FROM ebook_files),
months AS (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS month FROM bounds),
books AS (
  SELECT month, path, content AS text,
    regexp_extract(content, 'Author:[\t\n\x0B\f\r ]*([^\n\r]+)', 1) AS author,
    TRY_CAST(nullif(regexp_extract(content, 'Release Date:[^\r\n]*?\b(\d{4})\b', 1), '') AS INTEGER) AS year
  FROM (
    SELECT month, f.*, row_number() OVER (PARTITION BY month, path ORDER BY modified_at DESC NULLS LAST, landed_at DESC) AS rn
    FROM months JOIN ebook_files f ON timezone('UTC', landed_at) < month + INTERVAL 1 MONTH)
  WHERE rn = 1 AND content <> ''
    AND ends_with(regexp_extract(path, '^(.*)/[^/]*$', 1), '/corpus/books')
    AND ends_with(regexp_extract(path, '([^/]*)$', 1), '.txt')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')),
words AS (SELECT month, upper(unnest(regexp_extract_all(text, '[A-Za-z\x0B]+'))) AS word FROM books),
author_years AS (SELECT DISTINCT month, author, year FROM books WHERE author <> '' AND year IS NOT NULL),
edges AS (
  SELECT a.month, count(*) AS n FROM author_years a
  JOIN author_years b ON a.month = b.month AND a.author <> b.author AND b.year - a.year BETWEEN 0 AND 5
  GROUP BY a.month),
n_books AS (SELECT month, count(*) AS n FROM books GROUP BY month),
n_words AS (SELECT month, count(*) AS n, count(DISTINCT word) AS n_distinct FROM words GROUP BY month),
n_authors AS (SELECT month, count(DISTINCT author) AS n FROM author_years GROUP BY month)
SELECT month, coalesce(b.n, 0) AS n_books, coalesce(w.n, 0) AS n_words, coalesce(w.n_distinct, 0) AS n_distinct_words,
  coalesce(a.n, 0) AS n_authors, coalesce(e.n, 0) AS n_edges
FROM months LEFT JOIN n_books b USING (month) LEFT JOIN n_words w USING (month)
LEFT JOIN n_authors a USING (month) LEFT JOIN edges e USING (month)
