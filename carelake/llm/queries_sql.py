"""Reference implementations of selected corpus queries in DuckDB SQL."""

SOURCE_DIVERGENCE = r"""
    WITH docs AS (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    ), uses AS (
        SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
    ), kept AS (
        SELECT lang, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
    ), of_lang AS (
        SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q FROM kept
    ), sources AS (
        SELECT DISTINCT lang, source FROM docs
    ), counts AS (
        SELECT lang, source, term, q, count(doc)::HUGEINT AS n
        FROM sources JOIN of_lang USING (lang) LEFT JOIN uses USING (lang, source, term)
        GROUP BY ALL
    ), shares AS (
        SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts
    ), gaps AS (
        SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS gap FROM shares a JOIN shares b USING (lang, term)
        UNION ALL
        SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
    ), parts AS (
        SELECT lang, source, 'pair' AS part, item, sum(gap) AS value FROM gaps WHERE source != item GROUP BY ALL
        UNION ALL
        SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
    )
    SELECT lang, source, part, item, value::BIGINT AS value,
           row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
    FROM parts
    QUALIFY part = 'pair' OR rank <= 50
"""

HARD_NEGATIVES = """
    WITH usable AS (
        SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
               list_inner_product(a.vector, b.vector)::BIGINT AS score
        FROM usable a JOIN usable b ON a.vec_id != b.vec_id AND len(a.vector) = len(b.vector)
        WHERE a.vec_id % 100 = 0
    ), positives AS (
        SELECT * FROM scored WHERE alike
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
    )
    SELECT anchor_id, p.vec_id AS positive_id,
           row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
           n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
    FROM positives p JOIN scored n USING (anchor_id)
    WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
    QUALIFY rank <= 10
"""
