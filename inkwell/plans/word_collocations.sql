-- Twenty word pairs of each language with the highest log-likelihood ratio.
WITH books AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, content AS text,
    regexp_extract(content, 'Language:[\t\n\x0B\f\r ]*(\w+)', 1) AS language,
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
  SELECT file_name, language,
    string_split(upper(array_to_string(regexp_extract_all(CASE WHEN raw_body = '' THEN text ELSE raw_body END, '[A-Za-z\x0B]+'), ' ')), ' ') AS words
  FROM books),
places AS (SELECT language, words, unnest(range(1, len(words))) AS place FROM found),
pairs AS (
  SELECT language, words[place] AS first_word, words[place + 1] AS second_word, count(*) AS k
  FROM places GROUP BY ALL),
counted AS (
  SELECT *, k::DOUBLE AS o11, sum(k) OVER (PARTITION BY language, first_word)::DOUBLE AS r,
    sum(k) OVER (PARTITION BY language, second_word)::DOUBLE AS c, sum(k) OVER (PARTITION BY language)::DOUBLE AS n
  FROM pairs),
cells AS (SELECT *, r - o11 AS o12, c - o11 AS o21, n - r - c + o11 AS o22 FROM counted WHERE o11 > r * c / n),
scored AS (
  SELECT language, first_word, second_word, k, round(2 * (o11 * ln(o11 * n / (r * c))
    + CASE WHEN o12 > 0 THEN o12 * ln(o12 * n / (r * (n - c))) ELSE 0 END
    + CASE WHEN o21 > 0 THEN o21 * ln(o21 * n / ((n - r) * c)) ELSE 0 END
    + CASE WHEN o22 > 0 THEN o22 * ln(o22 * n / ((n - r) * (n - c))) ELSE 0 END), 3) AS score
  FROM cells
  WHERE lower(first_word) NOT IN (SELECT word FROM stop_words) AND lower(second_word) NOT IN (SELECT word FROM stop_words))
SELECT language, row_number() OVER (PARTITION BY language ORDER BY score DESC, first_word, second_word)::INT AS rank,
  first_word, second_word, k AS n_pairs, score
FROM scored QUALIFY rank <= 20
