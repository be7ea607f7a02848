-- Word frequencies per input file over distinct lines.
WITH lines AS (SELECT DISTINCT ON (path, byte_offset) path, line FROM ebook_lines),
words AS (SELECT path, upper(unnest(regexp_extract_all(line, '[A-Za-z\x0B]+'))) AS word FROM lines)
SELECT path, word, count(*)::BIGINT AS count FROM words GROUP BY path, word
