-- The measures of each document, and whether it passes all the default quality rules.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS words FROM repeated, range(3) steps(step) GROUP BY doc_id),
commonest AS (
    SELECT doc_id, max(uses) AS uses FROM (SELECT doc_id, count(*) AS uses FROM placed GROUP BY doc_id, word)
    GROUP BY doc_id)
SELECT doc_id,
       len(split.words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_dup_lines <= 30 * len(lines)
           AND 100 * uses <= 30 * n_words
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * len([w FOR w IN split.words IF regexp_matches(w, '\pL')]) >= 80 * n_words
           AND 100 * len([w FOR w IN split.words IF regexp_full_match(w, '[^a-z]*[A-Z][^a-z]*')]) <= 50 * n_words AS kept
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN commonest USING (doc_id)
