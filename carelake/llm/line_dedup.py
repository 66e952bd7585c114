"""Corpus-wide line deduplication, by exact match or an edit distance of one.

Two lines are within one edit if and only if deleting the character at one position, from both or from the longer one,
makes them equal. Lines are therefore joined on the hashes of these deletion variants (Bocek et al., "Fast Similarity
Search in Large Dictionaries", 2007). A variant includes the deletion position, so all lines that share it match each
other: each is compared only with the earliest one, and no group is expanded into all pairs.

A line has one variant per character, far too many to shuffle, so variants are generated from coarse to fine. Lines
that match after deleting one character also match after deleting any span that contains it. Long spans are deleted
first, and only those whose deletion produces a match with another line are split further. This pruning loses no matches.

The implementation uses only built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import with_pushdown_barrier, join_lookup
from carelake.llm.blocks import replace_text
from carelake.llm.cluster import join_on_skewed_key, saved

_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"
_DOCUMENT_KEY = ["doc_id", "text_hash"]

# Number of steps to narrow the deleted span from a whole line, of any length, to one character.
_REFINEMENT_STEPS = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Line matching settings.

    Lines match if they are equal, or if both have at least ``min_chars`` characters and are within ``max_edits``.
    An edit inserts, deletes or replaces a character. Short lines such as "Table 1" and "Table 2" are not duplicates.
    """

    max_edits: int = 1
    min_chars: int = 20

    def __post_init__(self) -> None:
        if self.max_edits not in (0, 1):
            raise ValueError("max_edits must be 0 or 1.")


def find_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the 0-based ``removed`` line numbers and ``n_removed`` per row.

    Lines are split on line feeds and trimmed before comparison. A line is removed if it matches an earlier one,
    ordered by ``doc_id`` and then line number, even if that line is also removed. Blank lines are always kept.

    Null text stays null. Rows with a null id are excluded from matching and returned unchanged. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are ordered by hash.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _deduplicate_lines(docs, config).selectExpr(
        "row.doc_id", "text", "removed", "size(removed) AS n_removed"
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig(), min_words: int = 1
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines`, dropping modified documents left under ``min_words``."""
    has_min_words = F.rlike("text", F.lit(rf"\A(?:\s*+\S++){{{min_words}}}"))
    deduplicated = _deduplicate_lines(docs, config).where(
        (F.size("removed") == 0) | has_min_words
    )
    updated_docs = deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    return replace_text(updated_docs, F.col("text"))


def _deduplicate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each input ``row`` as a struct, with its deduplicated ``text`` and ``removed`` line numbers."""
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    candidates = _find_candidate_lines(
        rows.select(*_DOCUMENT_KEY, "row.text").dropna(), config
    )

    first_occurrences = saved(
        candidates.groupBy("line").agg(F.min("place").alias("place"))
    )
    duplicates = candidates.select("place").join(
        first_occurrences, "place", "left_anti"
    )
    if config.max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(
                first_occurrences.where(F.length("line") >= config.min_chars)
            )
        )
    removals = (
        duplicates.select("place.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("gone"))
    )

    remaining_text = F.expr(
        r"""
        if(gone IS NULL, row.text, transform(array(split(row.text, '\n')), lines ->
            array_join(transform(array_except(sequence(0, size(lines) - 1), gone), n -> lines[n]), '\n'))[0])"""
    )
    cleaned = with_pushdown_barrier(
        join_lookup(rows, saved(removals), _DOCUMENT_KEY, "left"),
        "text",
        remaining_text,
    )
    return cleaned.selectExpr("row", "text", "coalesce(gone, array()) AS removed")


def _find_candidate_lines(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return ``(place, line)`` for lines that share a blocking key: either half, or the whole line if it is short.

    A single edit leaves one half unchanged, so no other line can have a match. Halves are rounded down to a multiple
    of eight characters, so the same two keys usually also cover lines that are one character longer.
    """
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    trimmed = with_pushdown_barrier(
        lines, "line", F.expr(f"btrim(raw, {_WHITE_SPACE})")
    ).where("line != ''")
    with_length = with_pushdown_barrier(trimmed, "chars", F.length("line"))
    exact_only = f"chars < {config.min_chars}" if config.max_edits else "true"
    with_half_length = with_length.withColumn(
        "eights",
        F.expr("explode(sequence(int(chars DIV 16), int((chars + 1) DIV 16)))"),
    )
    blocking_keys = F.expr(
        f"""
        if({exact_only}, array(xxhash64(line)),
           array(xxhash64('head', left(line, 8 * eights)), xxhash64('tail', right(line, 8 * eights))))"""
    )
    keyed_lines = saved(
        with_half_length.select(
            *_DOCUMENT_KEY, "line_no", F.explode(blocking_keys).alias("key")
        )
    )

    shared_keys = keyed_lines.groupBy("key").count().where("count > 1").select("key")
    candidates = join_on_skewed_key(keyed_lines, shared_keys, "key", "left_semi")
    candidates_by_doc = saved(
        candidates.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_set("line_no").alias("line_nos")
        )
    )

    candidate_lines = F.expr(
        rf"""
        transform(array(split(text, '\n')), lines -> transform(line_nos, n -> named_struct(
            'place', struct(doc_id, text_hash, n AS line_no), 'line', btrim(lines[n], {_WHITE_SPACE}))))[0]"""
    )
    return saved(
        join_lookup(texts, candidates_by_doc, _DOCUMENT_KEY).select(
            F.inline(candidate_lines)
        )
    )


def _find_near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each distinct line that is one edit away from an earlier line.

    Each line is aligned to two ``frame`` lengths: its own, and one character longer (flagged as ``short``). A variant
    deletes ``width`` positions of the frame beginning at ``start``; ``stretch`` holds the deleted substring.
    """
    framed = lines.withColumn("short", F.explode(F.array(F.lit(0), F.lit(1))))
    variants = framed.withColumn("frame", F.length("line") + F.col("short")).selectExpr(
        "place",
        "short",
        "frame",
        "bigint(frame) AS key",
        "0 AS start",
        "frame AS width",
        "line AS stretch",
    )
    for steps_left in range(_REFINEMENT_STEPS, 0, -1):
        refined = _refine_deletion_variants(variants, steps_left)
        shared_keys = (
            refined.groupBy("key")
            .agg(F.expr("count(*) > 1 AND min(short) = 0").alias("met"))
            .where("met")
        )
        variants = saved(join_on_skewed_key(refined, shared_keys, "key", "left_semi"))

    first_occurrences = variants.groupBy("key").agg(F.min("place").alias("earlier"))
    later_occurrences = join_on_skewed_key(variants, first_occurrences, "key").where(
        "earlier < place"
    )
    earliest_matches = later_occurrences.groupBy("place").agg(
        F.min(F.struct("earlier", "start", "frame")).alias("witness")
    )
    pairs = earliest_matches.select("place", "witness.*").join(lines, "place")
    pairs = join_lookup(
        pairs, lines.selectExpr("place AS earlier", "line AS other"), ["earlier"]
    )

    # A common prefix and suffix do not affect edit distance, and skipping them keeps the check linear for long lines.
    return pairs.where("""
        left(line, start) = left(other, start) AND right(line, frame - start - 1) = right(other, frame - start - 1)
        AND levenshtein(substring(line, start + 1, length(line) - frame + 1),
                        substring(other, start + 1, length(other) - frame + 1)) <= 1
        AND length(other) >= frame - 1""").select("place")


def _refine_deletion_variants(variants: DataFrame, steps_left: int) -> DataFrame:
    """Split each deleted span and emit one variant per subspan. In the last step, subspans are single characters."""
    subspans = variants.withColumn(
        "step",
        F.expr(f"int(ceil(width / greatest(2, floor(pow(width, 1 / {steps_left})))))"),
    )
    subspans = subspans.withColumn(
        "low", F.expr("explode(sequence(0, width - 1, step))")
    )
    return subspans.withColumn("high", F.expr("least(low + step, width)")).selectExpr(
        "place",
        "short",
        "frame",
        "xxhash64(key, low, left(stretch, low), right(stretch, width - high)) AS key",
        "start + low AS start",
        "high - low AS width",
        "substring(stretch, low + 1, high - low - short) AS stretch",
    )
