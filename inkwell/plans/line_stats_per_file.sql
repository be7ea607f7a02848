-- Line profile of each input file over distinct (path, byte_offset).
WITH per_line AS (
  SELECT path, byte_offset, count(*) AS n_rows, any_value(line) AS line
  FROM ebook_lines GROUP BY path, byte_offset)
SELECT path,
  count(*)::BIGINT AS n_lines,
  sum(CASE WHEN regexp_matches(line, '^[ \t\x0B\f\r]*$') THEN 1 ELSE 0 END)::BIGINT AS n_blank,
  sum(octet_length(encode(line)))::BIGINT AS n_bytes,
  max(length(line))::BIGINT AS max_line_chars,
  sum(n_rows - 1)::BIGINT AS n_repeated_rows
FROM per_line GROUP BY path
