-- The 100 most frequent words of the input folder, ties by word.
WITH lines AS (SELECT DISTINCT ON (path, byte_offset) line FROM ebook_lines),
words AS (SELECT upper(unnest(regexp_extract_all(line, '[A-Za-z\x0B]+'))) AS word FROM lines),
counts AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100
