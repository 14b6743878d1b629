WITH
texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS MATERIALIZED (SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts),
repeated_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY ALL),
triples AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split),
twins AS (SELECT doc_id, start FROM triples WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1),
covered AS (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM twins),
repeated_words AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY ALL)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated_lines.n, 0) AS n_dup_lines, coalesce(repeated_words.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated_lines USING (doc_id) LEFT JOIN repeated_words USING (doc_id)
