-- Documents linked by a Jaccard similarity of 0.75 or more over five-word shingles, and their connected groups.
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached),
roots AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN roots USING (doc_id)
