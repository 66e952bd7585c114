"""Corpus operators run with production settings on the ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import encoding, licenses, lm_scoring, mixing, packing, quality
from carelake.llm.bpe import TokenizerFile
from carelake.llm.divergence import audit_sources
from carelake.llm.embedding_dedup import cluster_duplicate_embeddings
from carelake.llm.hard_negatives import mine_negatives
from carelake.llm.license_templates import COMMON_NAMES, TEMPLATES
from carelake.llm.line_dedup import find_duplicate_lines
from carelake.llm.near_dedup import cluster_near_duplicates
from carelake.llm.secret_scan import find_secrets
from carelake.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
END_ID = 0
SOURCE_WEIGHTS = (3, 1, 2)
IS_ANCHOR = "vec_id % 100 = 0"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents manually labelled as high quality."""
    return (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where("quality = 1")
        .select("doc_id")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 1 of an earlier line in the corpus."""
    return find_duplicate_lines(read_documents(spark, data_dir))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it is similar enough to the trusted set to be kept."""
    docs = read_documents(spark, data_dir)
    return quality.assess(
        docs, quality.fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's token ids and decoded text so that two tokenizations can be compared."""
    docs = read_documents(spark, data_dir)
    lexicon = encoding.compile_lexicon(docs, TokenizerFile.ship(spark, WORD_TOKENIZER))
    return encoding.round_trip(docs, lexicon).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding one in seven out of training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    model = lm_scoring.train(docs.where(~is_held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir), TokenizerFile.ship(spark, WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The base columns cover only the common MIT, Apache and GNU license names."""
    docs = read_documents(spark, data_dir)
    scanned = licenses.scan_licenses(docs, licenses.fit_word_weights(docs))
    common_name_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(common_name_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document. The counts and the digest cover only the three fixed patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with a cosine similarity of at least 0.93 and group them into clusters."""
    return cluster_duplicate_embeddings(read_embeddings(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation for a mix 1.5 times the corpus size, capped at two copies each."""
    docs = read_documents(spark, data_dir)
    return mixing.allocate_copies(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its 50 most overrepresented terms."""
    return audit_sources(read_documents(spark, data_dir))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of five positives per anchor, using every hundredth embedding as an anchor."""
    return mine_negatives(read_embeddings(spark, data_dir), F.expr(IS_ANCHOR))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed chunks with a checksum in place of their token ids, to avoid shuffling the ids."""
    return packing.pack(
        _chunk_for_packing(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        CONTEXT_TOKENS,
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by :func:`packing_manifest`, including their token ids."""
    return packing.assemble_sequences(
        packing.pack(_chunk_for_packing(docs), CONTEXT_TOKENS)
    )


def _chunk_for_packing(docs: DataFrame) -> DataFrame:
    return packing.chunk_documents(
        docs,
        TokenizerFile.ship(docs.sparkSession, BYTE_TOKENIZER),
        CONTEXT_TOKENS,
        END_ID,
    )
