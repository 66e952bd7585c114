"""Clinical note retrieval: overlapping chunks, sparse embeddings, and search with citations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.algorithms.term_search import search_top_items
from carelake.functions.frames import (
    with_pushdown_barrier,
    join_lookup,
    top_n_per_group,
)
from carelake.functions.keyed_hash import keyed_hash
from carelake.functions.text import coalesce_array, words
from carelake.keys import PATIENT_KEY
from carelake.operators.entities import MASK
from carelake.storage.scratch import materialize

NOTE_KEY = ["tenant_id", "note_id"]
CHUNK_KEY = [*NOTE_KEY, "chunk_no"]
LINKAGE_COLUMNS = [
    "tenant_id",
    "patient_id",
    "doc_type",
    "source_system",
    "resource_ref",
    "authored_at",
]
CHUNK_WORDS, OVERLAP_WORDS = 100, 20

# Trigger phrases that negate the words after them.
NEGATION_PATTERNS = (
    "no",
    "not",
    "never",
    "without",
    "denies",
    "denied",
    "negative for",
    "free of",
    "rules? out",
    "ruled out",
)


def chunk_notes(
    notes: DataFrame, size: int = CHUNK_WORDS, overlap: int = OVERLAP_WORDS
) -> DataFrame:
    """Split each note into chunks of ``size`` words, stopping at the first chunk that includes the final word."""
    chunk_text = F.array_join("piece", " ").alias("chunk_text")
    chunks = _split_into_chunks(
        with_pushdown_barrier(notes, "words", words("body")), size, overlap
    )
    return chunks.select(
        "note_id", "chunk_no", "first_word", "word_count", chunk_text, *LINKAGE_COLUMNS
    )


def build_masked_passages(
    notes: DataFrame,
    mask_spans: DataFrame,
    size: int = CHUNK_WORDS,
    overlap: int = OVERLAP_WORDS,
) -> DataFrame:
    """Chunk the notes and mask PHI for display, using the spans from ``entities.build_mask_spans``.

    Each chunk has its ``passage``, its ``masked_words`` count, and the ``codes`` of the mentions it fully contains.
    """
    chunks = chunk_notes(notes, size, overlap)
    stride = size - overlap
    first_chunk_index = F.greatest(
        F.ceil((F.col("from_word") - size) / stride), F.lit(0)
    )
    chunk_numbers = F.sequence(
        first_chunk_index + 1, F.floor((F.col("to_word") - 1) / stride) + 1
    ).cast("array<int>")
    start, end = (
        (F.col(name) - (F.col("chunk_no") - 1) * stride - 1).cast("int")
        for name in ("from_word", "to_word")
    )
    phi_positions = F.when(
        F.col("is_phi"),
        F.sequence(F.greatest(start, F.lit(0)), F.least(end, F.lit(size - 1))),
    )
    chunk_annotations = (
        mask_spans.withColumn("chunk_no", F.explode(chunk_numbers))
        .groupBy("note_id", "chunk_no")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(phi_positions))).alias("hidden"),
            F.sort_array(
                F.collect_set(F.when((start >= 0) & (end < size), F.col("code")))
            ).alias("codes"),
        )
    )
    display_words = F.transform(
        F.split("chunk_text", " "),
        lambda word, index: F.when(F.array_contains("hidden", index), MASK).otherwise(
            word
        ),
    )
    masked_count = F.size(coalesce_array("hidden"))
    return chunks.join(chunk_annotations, ["note_id", "chunk_no"], "left").select(
        *("note_id", "chunk_no", "first_word", "word_count"),
        F.when(masked_count > 0, F.array_join(display_words, " "))
        .otherwise(F.col("chunk_text"))
        .alias("passage"),
        masked_count.alias("masked_words"),
        coalesce_array("codes").alias("codes"),
        *LINKAGE_COLUMNS,
    )


def _split_into_chunks(tokenized: DataFrame, size: int, overlap: int) -> DataFrame:
    """Explode each ``words`` array into one row per chunk, with the chunk's words in ``piece``."""
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be at least 0 and less than the chunk size.")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - overlap, F.lit(1)), F.lit(size - overlap)
    )
    exploded = tokenized.where(F.size("words") > 0).select(
        "*", F.posexplode(starts).alias("position", "first_word")
    )
    chunks = exploded.withColumns(
        {
            "chunk_no": F.col("position") + 1,
            "piece": F.slice("words", "first_word", size),
        }
    )
    return chunks.withColumn("word_count", F.size("piece"))


def terms(text: Column | str) -> Column:
    """Extract lowercase alphabetic tokens. Excluding digits keeps most identifiers out of indexes and models."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def search_terms(text: Column | str) -> Column:
    """Extract distinct lowercase alphanumeric tokens."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))


def embed_chunks(chunks: DataFrame, hash_key: bytes) -> DataFrame:
    """Encode each chunk as a sparse vector with one row per ``term``, hashed with ``hash_key``.

    IDF weights are applied at search time, so adding notes never changes existing vectors.
    """
    return _hash_terms(
        chunks.select(*CHUNK_KEY, F.explode(search_terms("chunk_text")).alias("term")),
        hash_key,
    )


def _hash_terms(df: DataFrame, hash_key: bytes) -> DataFrame:
    """Hash each term together with its tenant id, so terms cannot be correlated across tenant indexes."""
    return df.withColumn(
        "term",
        keyed_hash(df.sparkSession, hash_key, F.concat_ws(":", "term", "tenant_id")),
    )


def citation() -> Column:
    """Format a chunk's note id and word range as a citation."""
    return F.format_string(
        "note %d, words %d-%d",
        "note_id",
        "first_word",
        F.expr("first_word + word_count - 1"),
    )


def search(
    questions: DataFrame,
    chunks: DataFrame,
    postings: DataFrame,
    hash_key: bytes,
    limit: int,
    confidence_threshold: float,
) -> DataFrame:
    """Return the tenant's top chunks for each ``(question_id, tenant_id, text)``, ranked by weighted term overlap.

    ``postings`` is the output of :func:`embed_chunks` with the same ``hash_key``. A term in n of the tenant's N chunks
    has IDF weight ln(1 + N/n), and ``score`` is the fraction of the question's total weight that a chunk matches.
    Results are exact, and duplicate questions are evaluated once.
    """
    tokenized = questions.withColumn("terms", F.sort_array(search_terms("text")))
    queries = tokenized.withColumn(
        "query", F.sha2(F.concat_ws(":", F.array_join("terms", " "), "tenant_id"), 224)
    )
    query_terms = queries.select(
        "tenant_id", "query", F.explode("terms").alias("term")
    ).distinct()
    chunk_counts = chunks.groupBy("tenant_id").agg(F.count("*").alias("items"))
    top_matches = search_top_items(
        materialize(_hash_terms(query_terms, hash_key)),
        postings,
        chunk_counts,
        "tenant_id",
        CHUNK_KEY[1:],
        limit,
    )
    results = join_lookup(
        queries.select("question_id", "tenant_id", "query"), top_matches, ["query"]
    )
    return join_lookup(results, chunks, CHUNK_KEY).select(
        *("question_id", "match_rank", *CHUNK_KEY, "score"),
        (F.col("score") < confidence_threshold).alias("low_confidence"),
        *("doc_type", "resource_ref", "passage"),
        citation().alias("citation"),
    )


def score_cue_evidence(
    texts: DataFrame, key_columns: Sequence[str], text_column: str, cues: DataFrame
) -> DataFrame:
    """Sum ``evidence`` per text and ``code`` over the non-negated matches of ``cues(term, code, evidence)``.

    A negation such as "no" covers up to five words and never crosses a clause boundary. Each cue counts once per text.
    """
    affirmed_text = F.regexp_replace(
        text_column,
        rf"(?iU)\b(?:{'|'.join(NEGATION_PATTERNS)})\b(?:[\s,]++(?!but\b)\p{{L}}++){{1,5}}",
        " ",
    )
    text_terms = texts.select(
        *key_columns, F.explode(F.array_distinct(terms(affirmed_text))).alias("term")
    )
    mentions = join_lookup(text_terms, cues, ["term"])
    return mentions.groupBy(*key_columns, "code").agg(
        (F.sum(F.rint(F.col("evidence") * 1e6)) / 1e6).alias("evidence")
    )


def find_supporting_passages(
    history: DataFrame,
    chunks: DataFrame,
    cues: DataFrame,
    limit: int = 3,
    min_evidence: float = 3.0,
) -> DataFrame:
    """Find the passages in the patient's notes that best support each diagnosis on an open claim.

    ``score`` is the log-likelihood ratio from :func:`score_cue_evidence`. It must be at least ``min_evidence``, and no
    other diagnosis may score higher for the passage. Passages are ranked once per patient and diagnosis, not per claim.
    A diagnosis with no supporting passage gets a single row with ``match_rank`` 0.
    """
    patient_chunks = chunks.where("patient_id IS NOT NULL").withColumn(
        "citation", citation()
    )
    evidence = score_cue_evidence(
        patient_chunks, [*CHUNK_KEY, "patient_id", "citation"], "chunk_text", cues
    )
    threshold = F.greatest(
        F.lit(min_evidence), F.max("evidence").over(Window.partitionBy(*CHUNK_KEY))
    )
    candidates = evidence.withColumn("floor", threshold).where("evidence >= floor")
    diagnosis_key = [*PATIENT_KEY, "diagnosis_code"]
    scored = candidates.withColumnsRenamed(
        {"code": "diagnosis_code", "evidence": "score"}
    )
    top_passages = top_n_per_group(
        scored,
        diagnosis_key,
        [F.desc("score"), "note_id", "chunk_no"],
        limit,
        "match_rank",
    )
    claim_diagnoses = history.where("outcome IS NULL").select(
        "claim_key",
        *PATIENT_KEY,
        F.explode(F.array_distinct(F.array_compact("icd10_codes"))).alias(
            "diagnosis_code"
        ),
    )
    return (
        join_lookup(claim_diagnoses, top_passages, diagnosis_key, "left")
        .fillna({"match_rank": 0})
        .select(
            "claim_key",
            "tenant_id",
            "diagnosis_code",
            "match_rank",
            "note_id",
            "chunk_no",
            "score",
            "citation",
        )
    )
