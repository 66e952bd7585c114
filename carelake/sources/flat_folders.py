"""Read flat files of any size from a directory, line by line, so that no file has to fit in a single task.

Whether a line break is inside a quoted field depends on all preceding text. However, each line applies one of three
transitions to the quote state: it preserves it, toggles it, or sets it regardless of its previous value. These
transitions compose, so each file split can be reduced to one transition independently, and only the per-split
transitions need to be combined in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup
from carelake.keys import BATCH_KEY
from carelake.sources import flat_files
from carelake.sources.landing import read_landed_text
from carelake.storage.scratch import materialize

_FILE_COLUMNS = ["file_id", *BATCH_KEY, "file_name"]
_SPLIT_KEY = ["file_id", "block_start"]


def read_folder(spark: SparkSession, path: str, batches: DataFrame) -> DataFrame:
    """Read the files of known batches under ``<path>/<tenant>/<batch>/`` in the ``flat_files.with_settings`` format.

    Each file is returned in chunks with a bounded number of rows. Every chunk includes the file's header and its own
    row offset, ``rows_before``.
    """
    raw_lines = read_landed_text(spark, path)
    if not raw_lines.inputFiles():
        raise FileNotFoundError(f"No files below {path}")
    settings = flat_files.settings(batches)
    indexed_lines = raw_lines.withColumns(
        {"file_id": F.xxhash64("place"), "position": F.monotonically_increasing_id()}
    )
    lines = join_lookup(
        indexed_lines, settings.select(*BATCH_KEY, "delimiter"), BATCH_KEY
    )
    numbered_lines = materialize(_with_row_numbers(_with_quote_states(lines)))

    chunk_offset = (
        F.floor((F.col("row_no") - 1) / flat_files.ROWS_PER_SLICE)
        * flat_files.ROWS_PER_SLICE
    )
    sorted_values = F.sort_array(
        F.collect_list(F.struct("block_start", "position", "value"))
    )["value"]
    chunks = numbered_lines.groupBy(
        *_FILE_COLUMNS, chunk_offset.alias("rows_before")
    ).agg(F.concat(F.array_join(sorted_values, "\n"), F.lit("\n")).alias("content"))
    headers = chunks.where("rows_before < 0").selectExpr("file_id", "content AS header")
    chunks_with_headers = join_lookup(chunks, headers, ["file_id"], "left").selectExpr(
        *_FILE_COLUMNS,
        "if(rows_before < 0, content, concat_ws('', header, content)) AS content",
        "if(rows_before < 0, NULL, rows_before) AS rows_before",
    )
    return join_lookup(chunks_with_headers, settings, BATCH_KEY)


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add ``starts_row``, which is true for non-empty lines that begin outside a quoted field.

    An unclosed quote is treated as literal text. It is the file's last unescaped (not doubled) quote, so no later
    quote can open a field.
    """
    opens_quote, stays_open = (
        flat_files.ends_in_quotes(F.concat(F.lit(prefix), "value"))
        for prefix in ("", '"')
    )
    transitions = lines.withColumns(
        {"opens": opens_quote.cast("int"), "sets": opens_quote == stays_open}
    )
    transitions = materialize(
        transitions.select(
            *_FILE_COLUMNS,
            "block_start",
            "position",
            "value",
            "delimiter",
            "opens",
            "sets",
        )
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    cumulative = _accumulate_quote_transitions(transitions, split_window)

    line_position = F.struct("block_start", "position")
    has_unescaped_quote = F.replace("value", F.lit('""')).contains('"')
    split_transitions = cumulative.groupBy(*_SPLIT_KEY).agg(
        *(F.max_by(name, "position").alias(name) for name in ("opens", "sets")),
        F.max(F.when(has_unescaped_quote, line_position)).alias("last_quote"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block_start")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_start_states = _accumulate_quote_transitions(
        split_transitions, file_window
    ).select(
        *_SPLIT_KEY,
        F.lag("opens", default=0).over(file_window).alias("entry"),
        F.when(
            F.last("opens").over(full_file_window) == 1,
            F.max("last_quote").over(full_file_window),
        ).alias("unclosed"),
    )

    identity_transition = {"opens": 0, "sets": False}
    prior_transitions = cumulative.withColumns(
        {
            name: F.lag(name, 1, default).over(split_window)
            for name, default in identity_transition.items()
        }
    )
    is_outside_quotes = F.expr("(opens + if(sets, 0, entry)) % 2 = 0") | (
        line_position > F.col("unclosed")
    ).eqNullSafe(True)
    return prior_transitions.join(split_start_states, _SPLIT_KEY).withColumn(
        "starts_row", is_outside_quotes & ~F.col("value").isin("", "\r")
    )


def _accumulate_quote_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose each quote state transition with all preceding transitions in ``window``.

    In the result, ``opens`` is 1 if the composed transition opens a quote, and ``sets`` is true if it sets the state
    regardless of the initial state.
    """
    with_flip_counts = transitions.withColumn("flips", F.sum("opens").over(window))
    flips_before_reset = F.max(
        F.when(F.col("sets"), F.col("flips") - F.col("opens"))
    ).over(window)
    return with_flip_counts.withColumns(
        {
            "opens": (F.col("flips") - F.zeroifnull(flips_before_reset)) % 2,
            "sets": flips_before_reset.isNotNull(),
        }
    )


def _with_row_numbers(lines: DataFrame) -> DataFrame:
    """Add ``row_no``, the number of the data row that each line belongs to. A header is row 0."""
    split_row_counts = lines.groupBy(*_SPLIT_KEY).agg(
        F.count_if("starts_row").alias("rows")
    )
    split_row_offset = F.sum("rows").over(
        Window.partitionBy("file_id").orderBy("block_start")
    ) - F.col("rows")
    row_no_in_split = F.count_if("starts_row").over(
        Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    )
    row_no = F.col("earlier") + row_no_in_split - F.isnotnull("delimiter").cast("int")
    lines_with_offsets = lines.join(
        split_row_counts.select(*_SPLIT_KEY, split_row_offset.alias("earlier")),
        _SPLIT_KEY,
    )
    return lines_with_offsets.select(
        *_FILE_COLUMNS, "block_start", "position", "value", row_no.alias("row_no")
    )
