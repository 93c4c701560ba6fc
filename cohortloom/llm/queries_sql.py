"""DuckDB equivalents of the ``queries`` that can be expressed in SQL."""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""

LINE_FREQUENCY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalized
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
),
judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalized) > 5 AS goes
    FROM lines WHERE len(words) > 0
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (goes) AS removed,
        sum(len(words)) FILTER (goes)::BIGINT AS lost_words
    FROM judged_lines GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeated_windows AS (FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place - 5, place)) AS covered FROM repeated_windows) GROUP BY doc_id
),
measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        n_words - coalesce(lost_words, 0) AS n_words_left, coalesce(removed, 0) AS n_removed_lines,
        n_removed_lines > 0 AND n_words_left < greatest(10, n_words / 2) AS depleted
    FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, depleted, n_words_left, n_removed_lines
FROM measures"""
