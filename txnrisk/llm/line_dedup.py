"""Removal of boilerplate lines that are repeated across many sites.

Lines are judged by distinct site count rather than total frequency, so a line repeated within one site is kept while
a cookie banner is removed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    arrow_udf,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    segment_sums,
)
from txnrisk.llm.frames import bind, indices, is_broadcastable, limit_arrow_batch_size
from txnrisk.session import checkpointed

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_STD_ERRORS = 6
# Broadcast-join this many of the most frequent lines to limit skew: no other line can exceed 1 / HOT_LINES of the rows.
HOT_LINES = 50_000


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r\f\v"))


def _split_lines(text: Column, copy_chars: int | None) -> Column:
    """Split `text` into lines, appending a sentinel line if it has at least `copy_chars` characters.

    The sentinel represents the whole text and cannot equal a real line.
    """
    lines = split(text, "\n")
    if copy_chars is None:
        return lines
    sentinel = concat(lit("\n"), F.hex(xxhash64(text)))
    return when(length(text) >= copy_chars, array_append(lines, sentinel)).otherwise(
        lines
    )


def _hash_lines(docs: DataFrame, site: str, copy_chars: int | None) -> DataFrame:
    """Return one row per non-blank line, with hashes of its document, its site and its trimmed content."""
    hashed = docs.select(
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
        when(col(site).isNotNull(), xxhash64(site)).alias("site"),
        posexplode(_split_lines(col("text"), copy_chars)).alias("position", "line"),
    )
    line = _trim_line(col("line"))
    return hashed.filter(line != "").withColumn("line", xxhash64(line))


def _find_occurrences(lines: DataFrame, target_lines: DataFrame) -> DataFrame:
    """Semi-join `lines` to `target_lines`, broadcasting keys with the most `occurrences` to avoid a skewed shuffle."""
    hot_lines = checkpointed(
        target_lines.orderBy(desc("occurrences"), "line")
        .limit(HOT_LINES)
        .select("line")
    )
    hot_matches = lines.join(broadcast(hot_lines), "line", "left_semi")
    if hot_lines.count() < HOT_LINES:
        return hot_matches
    remaining_lines = lines.join(broadcast(hot_lines), "line", "left_anti")
    return hot_matches.union(
        remaining_lines.join(target_lines.hint("merge"), "line", "left_semi")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return `line` and `occurrences` for lines that appear on at least `min_sites` distinct sites."""
    margin = 1 + min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy("line").agg(
        estimate.alias("sites"), count("*").alias("occurrences")
    )
    candidates = checkpointed(approx_counts.filter(col("sites") >= min_sites - margin))

    is_above_margin = col("sites") >= min_sites + margin
    per_site = (
        _find_occurrences(lines, candidates.filter(~is_above_margin))
        .groupBy("line", "site")
        .count()
    )
    exact_counts = per_site.groupBy("line").agg(
        count("site").alias("sites"), F.sum("count").alias("occurrences")
    )
    return checkpointed(
        candidates.filter(is_above_margin).unionByName(
            exact_counts.filter(col("sites") >= min_sites)
        )
    )


def _mark_with_broadcast(
    rows: DataFrame, boilerplate: DataFrame, copy_chars: int | None
) -> DataFrame:
    """Add boilerplate `positions` to `rows` without shuffling text. `boilerplate` must be small enough to broadcast."""
    limit_arrow_batch_size(rows.sparkSession)
    broadcast_hashes = rows.sparkSession.sparkContext.broadcast(
        np.sort(boilerplate.select("line").toArrow()["line"].to_numpy())
    )

    def find_positions(hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten().to_numpy()
        counts = hash_lists.value_lengths().fill_null(0).to_numpy()
        is_boilerplate = np.searchsorted(
            broadcast_hashes.value, hashes, "right"
        ) > np.searchsorted(broadcast_hashes.value, hashes)
        return to_list_array(
            concat_ranges(np.zeros_like(counts), counts)[is_boilerplate],
            segment_sums(is_boilerplate, lengths_to_offsets(counts)),
        )

    line_hashes = transform(
        _split_lines(col("row.text"), copy_chars),
        lambda line: xxhash64(_trim_line(line)),
    )
    return rows.withColumn(
        "positions",
        arrow_udf(find_positions, "array<long>")(line_hashes).cast("array<int>"),
    )


def _mark_with_shuffle_join(rows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add the `positions` of `occurrences` to `rows`. Handles any number of occurrences but shuffles the texts once."""
    doc_positions = checkpointed(
        occurrences.groupBy("id_hash", "text_hash").agg(
            collect_set("position").alias("positions")
        )
    )
    keyed = rows.withColumns(
        {"id_hash": xxhash64("row.doc_id"), "text_hash": xxhash64("row.text")}
    )
    joined = keyed.join(doc_positions.hint("merge"), ["id_hash", "text_hash"], "left")
    return joined.withColumn("positions", coalesce("positions", array()))


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(indices(size(lines)), positions), lambda i: lines[i]
            ),
            "\n",
        )

    return bind(split(text, "\n"), join_remaining_lines)


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
    copy_chars: int | None = None,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites from `docs`, and add an `n_lines_removed` count.

    Distinct sites per line hash are estimated with a HyperLogLog sketch of 2 ** `sketch_bits` registers. Sketches
    merge in an ordinary aggregation, so even a line in a third of all documents shuffles one sketch per task. Lines
    whose estimate is near the threshold get an exact count. Only hashes are shuffled, unless there are too many
    boilerplate lines to broadcast; then the texts are shuffled once, with the same result.

    If many sites have copied a text, all its lines look like boilerplate and every copy would be emptied. When
    `copy_chars` is set, a text of at least that length is left unchanged if `min_sites` sites have an exact copy, so
    that downstream deduplication can keep one. All other texts have all their boilerplate removed.

    Lines are split on line feeds and compared by 64-bit hash, ignoring leading and trailing whitespace. `min_sites`
    is inclusive. Every occurrence is removed; blank and non-boilerplate lines are unchanged, in texts of any length.
    All rows are returned, including duplicates and rows with a null id. A null text stays null, and a text containing
    only boilerplate becomes empty. Null sites are not counted. Empty input produces empty output.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    lines = checkpointed(_hash_lines(docs, site, copy_chars))
    boilerplate = _find_boilerplate_lines(lines, min_sites, sketch_bits)
    rows = docs.drop("n_lines_removed").select(struct("*").alias("row"))
    if is_broadcastable(boilerplate):
        marked = _mark_with_broadcast(rows, boilerplate, copy_chars)
    else:
        marked = _mark_with_shuffle_join(rows, _find_occurrences(lines, boilerplate))

    text = col("row.text")
    positions = col("positions")
    unchanged_row = col("row").withField("n_lines_removed", lit(0).cast("long"))

    def build_cleaned_row(cleaned_text: Column) -> Column:
        row = (
            col("row")
            .withField("text", cleaned_text)
            .withField("n_lines_removed", size(positions).cast("long"))
        )
        if copy_chars is None:
            return row
        sentinel_position = size(split(text, "\n"))
        return when(
            array_contains(positions, sentinel_position), unchanged_row
        ).otherwise(row)

    output_row = when(size(positions) == 0, unchanged_row).otherwise(
        bind(_remove_lines(text, positions), build_cleaned_row)
    )
    return marked.select(inline(array(output_row)))
