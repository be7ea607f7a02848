-- Word frequencies over distinct (path, byte_offset) lines: maximal runs of
-- ASCII letters and vertical tabs, upper-cased.
WITH lines AS (SELECT DISTINCT ON (path, byte_offset) line FROM ebook_lines),
words AS (SELECT upper(unnest(regexp_extract_all(line, '[A-Za-z\x0B]+'))) AS word FROM lines)
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word
