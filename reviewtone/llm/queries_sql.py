"""Naive reference implementations of the corpus queries in DuckDB SQL."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT overlap.doc_id, other
    FROM overlap JOIN sizes a ON a.doc_id = overlap.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

TRIGRAM_BACKOFF_SCORES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), grams AS (
    SELECT *, lag(word) OVER along AS back_one, lag(word, 2) OVER along AS back_two
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(back_one) OVER (PARTITION BY word, back_one)
            - count(back_one) OVER (PARTITION BY word, back_one, doc_id) AS c2,
        count(back_two) OVER (PARTITION BY word, back_one, back_two)
            - count(back_two) OVER (PARTITION BY word, back_one, back_two, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, c1, least(place + 1, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER along
            WHEN c2 > 0 THEN c2 / lag(c1) OVER along
            WHEN c1 > 0 THEN c1 / c0
            ELSE 1 / (c0 + 1) END AS frequency
    FROM elsewhere WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(steps) AS n_words, count(*) FILTER (steps > 0) AS n_backed_off,
    count(*) FILTER (c1 = 0) AS n_unknown,
    coalesce(sum(log10(frequency * pow(0.4, steps))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""
