"""DuckDB reference implementations of the corpus queries expressible in SQL. Tests compare results against them."""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
sets AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS n_shingles, shingles
    FROM (
        SELECT doc_id, greatest(len(words) - 2, least(len(words), 1)) AS runs,
            list_distinct([concat_ws(' ', w[1], w[2], w[3]) FOR w IN list_zip(words, words[2:], words[3:])[:runs]])
                AS shingles
        FROM worded
    )
),
held AS MATERIALIZED (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM held one JOIN held other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (one.n_shingles + other.n_shingles - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)"""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.steps, offered.steps)])::BIGINT AS score
    FROM usable asked JOIN usable offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH lines AS MATERIALIZED (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
),
judged AS (SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= 10 AS goes FROM lines GROUP BY trimmed),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS rest,
        count(*) FILTER (goes) AS removed
    FROM lines JOIN judged USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, rest AS text, lang, source, length(rest) AS n_chars, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)"""
