"""DuckDB versions of the corpus jobs expressible in SQL. They expect views named after the corpus tables."""

SIMILAR_DOCUMENTS = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM documents),
postings AS (SELECT doc_id, term, count(*) AS uses FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS words FROM words GROUP BY ALL),
corpus AS (SELECT count(*) AS size, (SELECT count(*) FROM words) / count(*) AS average FROM documents),
weights AS (
    SELECT term, ln(1 + (size - count(*) + 0.5::DOUBLE) / (count(*) + 0.5)) AS weight
    FROM postings, corpus GROUP BY term, size),
scores AS (
    SELECT asked.doc_id AS query_id, found.doc_id,
        round(sum(weight * 2.2 * found.uses / (found.uses + 1.2 * (0.25 + 0.75 * words / average))), 6) AS score
    FROM postings asked JOIN weights USING (term) JOIN postings found USING (term)
        JOIN lengths ON lengths.doc_id = found.doc_id, corpus
    WHERE asked.doc_id % 100 = 0 GROUP BY ALL)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words FROM documents),
shingles AS (
    SELECT doc_id,
        unnest([coalesce(array_to_string(words[n : n + 4], ' '), '')
            FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split),
bags AS (SELECT doc_id, shingle, count(*) AS uses FROM shingles GROUP BY ALL),
sized AS (SELECT *, sum(uses) OVER (PARTITION BY doc_id) AS size FROM bags),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 9 * sum(least(a.uses, b.uses)) >= 4 * (a.size + b.size)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id
"""
