"""DuckDB reference SQL for the retrieval queries. Tests run it on the input tables and compare the results."""

_VALID_EMBEDDING_SQL = """len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
             AND len(list_filter(embedding, lambda x: x != 0)) > 0"""
_SIMILARITY_SQL = (
    "round(list_cosine_similarity(q.embedding::DOUBLE[], m.embedding::DOUBLE[]), 6)"
)

SIMILAR_DENIALS = f"""
    WITH usable AS MATERIALIZED (SELECT * FROM claim_history WHERE {_VALID_EMBEDDING_SQL})
    SELECT q.claim_key,
           row_number() OVER (PARTITION BY q.claim_key ORDER BY {_SIMILARITY_SQL} DESC, m.claim_key)::INT AS match_rank,
           m.claim_key AS precedent_key, m.denial_code, {_SIMILARITY_SQL} AS similarity,
           {_SIMILARITY_SQL} < 0.7 AS low_confidence
    FROM usable q JOIN usable m USING (tenant_id)
    WHERE q.outcome IS NULL AND m.outcome = 'DENIED'
    QUALIFY match_rank <= 5
"""

DENIAL_PRECEDENT_CODES = f"""
    SELECT DISTINCT claim_key, code AS denial_code,
           count(*) OVER (PARTITION BY claim_key, code)::INT AS match_count,
           count(*) OVER (PARTITION BY claim_key, code) / count(*) OVER claim AS frequency,
           avg(similarity) OVER claim AS search_confidence,
           avg(similarity) OVER claim < 0.7 AS low_confidence
    FROM (SELECT *, coalesce(denial_code, 'UNKNOWN') AS code FROM ({SIMILAR_DENIALS}))
    WINDOW claim AS (PARTITION BY claim_key)
"""

NOTE_RETRIEVAL = f"""
    WITH claims AS MATERIALIZED (SELECT * FROM claim_history WHERE outcome IS NULL AND {_VALID_EMBEDDING_SQL}),
         notes AS MATERIALIZED (SELECT * FROM clinical_notes WHERE {_VALID_EMBEDDING_SQL})
    SELECT claim_key,
           row_number() OVER (PARTITION BY claim_key ORDER BY {_SIMILARITY_SQL} DESC, note_id)::INT AS match_rank,
           note_id, doc_type, resource_ref, {_SIMILARITY_SQL} AS similarity, {_SIMILARITY_SQL} < 0.7 AS low_confidence
    FROM claims q JOIN notes m USING (tenant_id, patient_id)
    QUALIFY match_rank <= 3
"""

NOTE_CHUNKS = r"""
    WITH worded AS (SELECT *, regexp_extract_all(body, '[^ \t\r\n]+') AS words FROM clinical_notes),
         started AS (SELECT *, unnest(range(1, len(words) + 1, 80)) AS start FROM worded)
    SELECT note_id, (start // 80 + 1)::INT AS chunk_no, start::INT AS first_word,
           len(words[start:start + 99])::INT AS word_count, array_to_string(words[start:start + 99], ' ') AS chunk_text,
           tenant_id, doc_type, source_system, resource_ref, authored_at
    FROM started
    WHERE start = 1 OR start + 19 < len(words)
"""

NOTE_CHUNK_INDEX = rf"""
    SELECT tenant_id, note_id, chunk_no, doc_type, resource_ref,
           format('note {{}}, words {{}}-{{}}', note_id, first_word, first_word + word_count - 1) AS citation,
           len(list_distinct([lower(run) FOR run IN regexp_extract_all(chunk_text, '[\pL\p{{Nd}}]+')])) AS term_count
    FROM ({NOTE_CHUNKS})
"""
