"""DuckDB reference queries for results expressible in SQL, used to validate the jobs on a small corpus."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_COUNTS_SQL = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT * FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

# DuckDB has no CRC-32 function, so this query reads the held-out document ids from a ``held_out`` table.
UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out) AS held_out,
        translate(unnest(list_append({_WORDS_EXPR}, ' ')),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
