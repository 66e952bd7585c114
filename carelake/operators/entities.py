"""Extract diagnoses, medications, procedures and PHI spans from notes using terminology and regex matching."""

from __future__ import annotations

from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.bloom import build_bloom_filter, with_bloom_flag
from carelake.functions.frames import (
    with_pushdown_barrier,
    join_lookup,
    repartition_fixed,
    union_all,
)
from carelake.functions.text import WHITE_SPACE, is_blank, strip
from carelake.functions.variants import build_struct
from carelake.operators import phi
from carelake.storage.scratch import materialize

# Supported terminology categories. Entries in any other category are ignored.
CLINICAL_CATEGORIES = ("DIAGNOSIS", "MEDICATION", "PROCEDURE")
NAME_CATEGORIES = ("GIVEN_NAME", "FAMILY_NAME")
MASK = "[PHI]"

# International Nonproprietary Name (INN) suffixes for common drug classes.
DRUG_STEMS = "pril sartan olol dipine statin prazole formin gliptin cillin mycin cycline oxacin azepam oxetine".split()
DOSE = r"\d+(?:\.\d+)? ?(?:mg|mcg|mL|units)\b"

# Heuristics for entities missing from the terminology. A name is two or more capitalized words in the middle of a
# sentence.
HEURISTIC_PATTERNS = {
    "name": r"(?<=[^\s.:!?] )\p{Lu}[\p{Ll}'][\p{L}'-]*+(?: \p{Lu}[\p{Ll}'][\p{L}'-]*+)++",
    "icd10_code": r"\b[A-Z]\d{2}\.\d{1,4}\b",
    "cpt_code": r"(?<=\b(?i:cpt|procedure)[ :#]{1,3})\d{5}[A-Z]?\b",
    "drug": rf"\b\p{{L}}{{4,}}+(?:(?<={'|'.join(DRUG_STEMS)})|(?= {DOSE}))",
}

_PHI_TYPES = (*NAME_CATEGORIES, *phi.PATTERNS, "name")
_ALPHANUMERIC = r"[\p{L}\p{Nd}]"
# A token is an alphanumeric run or any other single character, including its leading whitespace.
_TOKEN_PATTERN = f"[{WHITE_SPACE}]*+(?:{_ALPHANUMERIC}++|[^{WHITE_SPACE}])"
# Offsets are accumulated per block of tokens. Within a block, they are computed only for tokens that may start a term.
_TOKENS_PER_BLOCK = 32


class TermIndex(NamedTuple):
    """A terminology indexed for matching: its ``entries`` and the term lengths (in tokens) for each first token."""

    entries: DataFrame
    openers: DataFrame
    longest: int
    opener_filter: DataFrame

    @classmethod
    def of(cls, terminology: DataFrame | TermIndex) -> TermIndex:
        """Build an index from ``(term, category, code)`` rows. It can be reused across batches of notes."""
        if isinstance(terminology, TermIndex):
            return terminology
        valid_terms = terminology.where(
            F.col("category").isin(*CLINICAL_CATEGORIES, *NAME_CATEGORIES)
            & ~is_blank("term")
        )
        tokens = F.regexp_extract_all(strip("term"), F.lit(_TOKEN_PATTERN), 0)
        match_keys = (
            _normalize_phrase(strip("term")),
            _casefold(tokens[0]).alias("opener"),
            F.size(tokens).alias("size"),
        )
        entries = valid_terms.groupBy(
            *match_keys, F.col("category").alias("entity_type")
        ).agg(F.min("code").alias("code"))
        entries = materialize(entries)
        first_tokens = materialize(entries.select("opener", "size").distinct())
        bloom_filter = materialize(
            build_bloom_filter(first_tokens, F.xxhash64("opener"))
        )
        return cls(
            entries,
            first_tokens,
            first_tokens.agg(F.max("size")).first()[0] or 1,
            bloom_filter,
        )


def extract(
    notes: DataFrame, terminology: DataFrame | TermIndex, use_heuristics: bool = False
) -> DataFrame:
    """Return one row per mention and ``entity_type``, with ``span_start`` (1-based) and ``span_length`` in code points.

    Term matching is case-insensitive, allows any whitespace between words, and requires that no letter or digit is
    adjacent to the match. The entity type is the term's category, and ``code`` is its minimum code. Names and
    identifier pattern matches are flagged as PHI. ``use_heuristics`` also enables ``HEURISTIC_PATTERNS``.

    PHI takes precedence: no text is returned for a PHI span, and clinical mentions that overlap one are dropped.
    Remaining mentions nested in a longer one are then dropped. Identical and partially overlapping spans are kept.
    """
    texts = repartition_fixed(notes.select("note_id", "tenant_id", "body"), "note_id")
    matches = union_all(
        _match_patterns(texts, use_heuristics),
        _match_terms(texts, TermIndex.of(terminology)),
    ).withColumns(
        {
            "end": F.expr("start + length(text)"),
            "is_phi": F.col("entity_type").isin(*_PHI_TYPES),
        }
    )
    start = F.col("start")
    end = F.col("end")
    is_phi = F.col("is_phi")
    asc_window, desc_window = (
        Window.partitionBy("note_id").orderBy(order) for order in (start, start.desc())
    )
    overlaps_phi = (F.max(F.when(is_phi, end)).over(asc_window) > start) | (
        F.min(F.when(is_phi, start)).over(desc_window) < end
    )
    candidates = matches.withColumn("touches", overlaps_phi).where(
        "is_phi OR touches IS NOT TRUE"
    )
    preceding_window = asc_window.rangeBetween(Window.unboundedPreceding, -1)
    is_nested = (F.max(end).over(asc_window) > end) | (
        F.max(end).over(preceding_window) >= end
    )
    return (
        candidates.withColumn("inside", is_nested)
        .where("inside IS NOT TRUE")
        .selectExpr(
            *(
                "note_id",
                "start AS span_start",
                "end - start AS span_length",
                "entity_type",
                "is_phi",
                "tenant_id",
            ),
            *(
                "if(is_phi, NULL, text) AS mention_text",
                "if(is_phi, NULL, code) AS code",
            ),
        )
    )


def build_mask_spans(notes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the word range of each mention that needs masking (``is_phi``) or has a ``code``.

    ``from_word`` and ``to_word`` are 1-based and inclusive. Mentions never start or end with whitespace.
    Words are counted in the segments between consecutive mentions, which avoids exploding to one row per word.
    """
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("span_start", "span_length", "is_phi", "code"))
    )
    spans = (
        mentions.where("is_phi OR code IS NOT NULL")
        .groupBy("note_id")
        .agg(sorted_spans.alias("spans"))
    )
    # With one byte per character, a substring can be located without scanning all the preceding text.
    ascii_bytes = F.regexp_replace("body", r"[^\x00-\x7F]", "x").cast("binary")
    texts = with_pushdown_barrier(
        notes.select("note_id", "body").join(spans.hint("merge"), "note_id"),
        "narrow",
        ascii_bytes,
    )
    exploded = texts.select(
        "note_id", "narrow", "spans", F.posexplode("spans").alias("position", "span")
    )

    def count_word_ends(segment_start: Column, length: Column) -> Column:
        segment = F.substr("narrow", segment_start, length).cast("string")
        return F.regexp_count(segment, F.lit(f"[^{WHITE_SPACE}][{WHITE_SPACE}]"))

    start = F.col("span.span_start")
    previous_start = F.coalesce(
        F.get("spans", F.col("position") - 1)["span_start"], F.lit(1)
    )
    word_counts = exploded.select(
        *("note_id", "position", "span.is_phi", "span.code"),
        count_word_ends(previous_start, start - previous_start + 1).alias("before"),
        count_word_ends(start, F.col("span.span_length")).alias("within"),
    )
    word_spans = word_counts.withColumn("from_word", _running_sum(F.col("before")) + 1)
    return word_spans.selectExpr(
        "note_id", "from_word", "from_word + within AS to_word", "is_phi", "code"
    )


def _match_patterns(texts: DataFrame, use_heuristics: bool) -> DataFrame:
    """Find all matches of each pattern. End offsets are the running sum of match and gap lengths."""
    patterns = {
        name: F.lit(f"(?U){regex}")
        for name, regex in (
            phi.PATTERNS | (HEURISTIC_PATTERNS if use_heuristics else {})
        ).items()
    }

    def find_matches(name: str, pattern: Column) -> Column:
        may_match = (
            phi.may_match(name, "body", "near_digits")
            if name in phi.PATTERNS
            else F.lit(True)
        )
        matched_texts = F.when(may_match, F.regexp_extract_all("body", pattern, 0))
        return build_struct(entity_type=name, pattern=pattern, found=matched_texts)

    match_structs = starmap(find_matches, patterns.items())
    matches = (
        texts.withColumn("near_digits", phi.near_digits("body"))
        .select("note_id", "tenant_id", "body", F.inline(F.array(*match_structs)))
        .where(F.size("found") > 0)
        .withColumn("gaps", F.split("body", F.col("pattern")))
        .select("*", F.posexplode("found").alias("position", "text"))
        .withColumn("advance", F.length(F.get("gaps", "position")) + F.length("text"))
    )
    entity_type = F.col("entity_type")
    end = F.sum("advance").over(
        Window.partitionBy("note_id", entity_type).orderBy("position")
    )
    return matches.select(
        *("note_id", "tenant_id", entity_type, "text"),
        (end - F.length("text") + 1).cast("int").alias("start"),
        F.when(entity_type.endswith("_code"), F.col("text")).alias("code"),
    )


def _match_terms(texts: DataFrame, term_index: TermIndex) -> DataFrame:
    """Find all occurrences of the indexed terms.

    Each token is joined to the lengths of the terms that start with it, and the phrase of each length is then joined
    to the terms, so the cost does not grow with the number of terms sharing a first token. Most tokens start no term,
    and a Bloom filter drops them before any copying, sorting or shuffling is done for them.
    """
    position = F.col("position")
    tokenized = with_pushdown_barrier(
        texts, "pieces", F.regexp_extract_all("body", F.lit(_TOKEN_PATTERN), 0)
    )
    block_starts = F.sequence(
        F.lit(0), F.greatest(F.size("pieces") - 1, F.lit(0)), F.lit(_TOKENS_PER_BLOCK)
    )
    blocks = tokenized.withColumn("position", F.explode(block_starts)).select(
        *("note_id", "tenant_id", "position"),
        F.get("pieces", position - 1).alias("piece_before"),
        F.slice("pieces", position + 1, _TOKENS_PER_BLOCK + term_index.longest).alias(
            "block"
        ),
    )
    blocks = blocks.withColumn(
        "width", _prefix_length("block", F.lit(_TOKENS_PER_BLOCK))
    )
    blocks = blocks.withColumn(
        "offset", _running_sum(F.col("width")) - F.col("width")
    ).drop("position")

    token = strip("piece")
    tokens = blocks.select(
        "*",
        F.posexplode(F.slice("block", 1, _TOKENS_PER_BLOCK)).alias("position", "piece"),
    )
    tokens = with_pushdown_barrier(tokens, "opener", _casefold(token))
    prefiltered = with_bloom_flag(
        tokens, term_index.opener_filter, F.xxhash64("opener"), "likely"
    ).where("likely")
    previous_token = F.coalesce(F.get("block", position - 1), "piece_before")
    follows_alphanumeric = (token == F.col("piece")) & _starts_with_alphanumeric(
        strip(previous_token)
    )
    start_tokens = prefiltered.select(
        *("note_id", "tenant_id", "opener"),
        F.when(
            ~follows_alphanumeric,
            F.slice("block", position + 1, term_index.longest + 1),
        ).alias("following"),
        (F.col("offset") + _prefix_length("block", position + 1) - F.length(token) + 1)
        .cast("int")
        .alias("start"),
    )

    candidates = join_lookup(start_tokens, term_index.openers, ["opener"])
    valid_candidates = candidates.where(
        (F.array_size("following") >= F.col("size"))
        & ~_starts_with_alphanumeric(F.get("following", "size"))
    )
    original_text = strip(F.array_join(F.slice("following", 1, F.col("size")), ""))
    phrases = valid_candidates.select(
        "note_id",
        "tenant_id",
        "start",
        "size",
        original_text.alias("text"),
        _normalize_phrase(original_text),
    )
    matches = join_lookup(phrases, term_index.entries, ["spelling", "size"])
    return matches.select(
        "note_id", "tenant_id", "entity_type", "text", "start", "code"
    )


def _starts_with_alphanumeric(token: Column) -> Column:
    return F.rlike(token, F.lit(rf"\A{_ALPHANUMERIC}")).eqNullSafe(True)


def _normalize_phrase(phrase: Column) -> Column:
    return _casefold(F.regexp_replace(phrase, f"[{WHITE_SPACE}]+", " ")).alias(
        "spelling"
    )


def _casefold(text: Column) -> Column:
    """Case-fold text. Lowercasing alone is not enough because Greek sigma has two lowercase forms."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _prefix_length(tokens_column: str, count: Column) -> Column:
    """Return the total character length of the first ``count`` tokens."""
    return F.length(F.array_join(F.slice(tokens_column, 1, count), ""))


def _running_sum(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("note_id").orderBy("position"))
