-- Places of three phrases, found by comparing every run of words.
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
  SELECT file_name,
    string_split(upper(array_to_string(regexp_extract_all(CASE WHEN raw_body = '' THEN text ELSE raw_body END, '[A-Za-z\x0B]+'), ' ')), ' ') AS words
  FROM books),
phrases AS (SELECT unnest(['WELL KNOWN', 'OF THE', 'CHAPTER II']) AS phrase),
places AS (SELECT file_name, words, unnest(range(1, len(words))) AS place FROM found)
SELECT phrase, file_name, place::INT AS position
FROM places JOIN phrases ON words[place] || ' ' || words[place + 1] = phrase
