"""Detect benchmark passages in documents with a prefix-filtered set join, using only built-in Spark functions.

Each window of benchmark words is a set of shingles with their offsets in the window. A document span that contains
a fraction `t` of these `n` shingles must contain at least one of any `n - ceil(t * n) + 1` of them (Chaudhuri, Ganti
and Kaushik, 2006). Only that many shingles, the rarest in the corpus, are therefore joined to the documents. Each
match determines a candidate position for the window, which is then verified by comparing the words exactly.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stallwatch.llm.documents import (
    lower_ascii,
    prepare_texts,
    sanitized_text,
    corpus_scratch_scope,
)
from stallwatch.sources.scratch import stage

_WORD_PATTERN = r"[a-z\P{ASCII}A-Z0-9]+"


@dataclass(frozen=True)
class ContaminationRule:
    window_words: int = 13
    # Fraction of a window's shingles that must match at their offsets. A value of 1 requires every word to match.
    containment: float = 1.0
    # A document is contaminated if matches cover at least this percentage of its words.
    hit_percent: int = 5
    shingle_words: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_shingles: int = 1 << 22,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is
    `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it is shorter.
    Output columns: `doc_id`, `n_words`, `n_hit`, `contaminated`, the sorted `item_ids` as strings, and the sorted
    `occurrences`, each with `start` and exclusive `end` word offsets in the document.

    Documents are scanned once and never shuffled: only shingles that also occur in the benchmark are passed
    downstream. To do this, the benchmark's shingle hashes are counted and broadcast in blocks of up to roughly
    `block_shingles`. Each additional block costs another scan.

    Null and empty texts have no words, and long texts are never truncated. Documents with a null id are dropped, and
    duplicate ids resolve to the lexicographically greatest text. Duplicate items count once; items with a null id
    produce hits but are omitted from `item_ids`. Ties in shingle frequency are broken by offset. Other columns are
    ignored. An empty corpus produces no rows, and an empty benchmark produces no hits.
    """
    if not (
        0 < rule.containment <= 1 and rule.window_words >= 1 and rule.shingle_words >= 1
    ):
        raise ValueError(
            "windows and shingles need words, and the containment must be above 0 and at most 1"
        )
    texts = prepare_texts(docs)
    with corpus_scratch_scope(docs.sparkSession) as persist_result:
        window_shingles = stage(
            _build_window_shingles(benchmark, rule), "window-members"
        )
        benchmark_hashes = window_shingles.select("shingle").distinct()
        num_distinct, widths = window_shingles.agg(
            count_distinct("shingle"), collect_set("width")
        ).first()
        num_blocks = max(1, math.ceil(num_distinct / block_shingles))
        blocks = (
            benchmark_hashes.filter(pmod("shingle", num_blocks) == block)
            for block in range(num_blocks)
        )
        scans = (
            stage(_match_shingles(texts, block, widths or [1], rule), "shared")
            for block in blocks
        )
        scan_results = functools.reduce(DataFrame.union, scans)
        matches = scan_results.filter("nearby IS NOT NULL")
        occurrences = _find_occurrences(
            matches,
            stage(_select_prefix_shingles(window_shingles, matches), "prefixes"),
        )
        doc_lengths = scan_results.filter("position = 0").select("doc_id", "n_words")
        return persist_result(
            _aggregate_by_document(
                occurrences.unionByName(doc_lengths, allowMissingColumns=True), rule
            ),
            "contamination",
        )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    """Add a hash for each element of `words`. Full Unicode lowercasing is cheaper and can only add candidates."""
    return df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(lower(word)))
    )


def _shingle_hash(start_col: str, max_width: int) -> Column:
    """Hash the `width` words starting at the offset in `start_col`."""
    word_hashes = (
        when(col("width") > i, get("hashes", col(start_col) + i))
        for i in range(max_width)
    )
    return xxhash64(*word_hashes).alias("shingle")


def _build_window_shingles(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return one row per `shingle` of each distinct window, with its offset in the window as `place`.

    Each row also has the window's `words`, source `items`, shingle `width`, shingle count (`shingles`) and required
    number of matches (`needs`).
    """
    words = regexp_extract_all(
        lower_ascii(sanitized_text()), lit(_WORD_PATTERN), 0
    ).alias("words")
    items = benchmark.select(col("item_id").cast("string"), words).filter(
        size("words") > 0
    )
    window_starts = explode(
        sequence(lit(1), greatest(lit(1), size("words") - rule.window_words + 1))
    )
    windows = (
        items.withColumn("first", window_starts)
        .groupBy(F.slice("words", col("first"), rule.window_words).alias("words"))
        .agg(collect_set("item_id").alias("items"))
        .withColumn("width", least(size("words"), lit(rule.shingle_words)))
        .withColumn("shingles", size("words") - col("width") + 1)
        .withColumn(
            "needs",
            ceil(col("shingles") * lit(rule.containment).cast("decimal(10, 9)")).cast(
                "int"
            ),
        )
    )
    window_shingles = _with_word_hashes(windows).withColumn(
        "place", explode(sequence(lit(0), col("shingles") - 1))
    )
    return window_shingles.select(
        *windows.columns, "place", _shingle_hash("place", rule.shingle_words)
    )


def _match_shingles(
    texts: DataFrame,
    benchmark_hashes: DataFrame,
    widths: Sequence[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Find benchmark shingles in the documents, each with its `position` and the `nearby` words a window could cover.

    Position 0 of every document is always included to preserve its `n_words`. A document's arrays appear in each of
    its exploded rows, but Spark's generated code passes them by reference and never copies them.
    """
    corpus = _with_word_hashes(
        texts.select(
            "doc_id", regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
        )
    )
    positions = corpus.select(
        "*", posexplode_outer("hashes").alias("position", "hash")
    ).fillna({"position": 0})
    width = explode(lit(list(widths))) if len(widths) > 1 else lit(widths[0])
    shingle = _shingle_hash("position", max(widths))
    shingles = positions.withColumn("width", width).select(
        "doc_id", "words", "position", shingle
    )

    context_start = greatest(
        col("position") - max(rule.window_words - rule.shingle_words, 0), lit(0)
    )
    context = lower_ascii(
        array_join(
            F.slice(
                "words",
                context_start + 1,
                col("position") + rule.window_words - context_start,
            ),
            " ",
        )
    )
    return (
        shingles.join(
            broadcast(benchmark_hashes.toDF("known")),
            col("shingle") == col("known"),
            "left",
        )
        .filter("known IS NOT NULL OR position = 0")
        .select(
            "doc_id",
            size("words").alias("n_words"),
            "position",
            "shingle",
            context_start.alias("nearby_start"),
            when(col("known").isNotNull(), context).alias("nearby"),
        )
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles in the corpus, just enough that every occurrence must contain one."""
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("count"), "place"
    )
    return (
        window_shingles.join(matches.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rarity", row_number().over(by_frequency))
        .filter("rarity <= shingles - needs + 1")
    )


def _find_occurrences(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join matches to prefixes, drop windows outside the document bounds, and verify the rest by comparing words."""
    candidate_span = F.slice(
        split("nearby", " "), col("start") - col("nearby_start") + 1, size("words")
    )
    overlap = "size(filter(sequence(1, shingles), at -> slice(stretch, at, width) = slice(words, at, width)))"
    return (
        matches.join(prefixes, "shingle")
        .withColumn("start", col("position") - col("place"))
        .withColumn("end", col("start") + size("words"))
        .withColumn(
            "stretch",
            explode(when(expr("start >= 0 AND end <= n_words"), array(candidate_span))),
        )
        .filter(f"{overlap} >= needs")
        .select("doc_id", "n_words", "start", "end", "items")
    )


def _aggregate_by_document(
    occurrences: DataFrame, rule: ContaminationRule
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    span = when(col("start").isNotNull(), struct("start", "end"))
    return (
        occurrences.withColumn("newly_hit", new_hit_count)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.sum("newly_hit").alias("n_hit"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("item_ids"),
            sort_array(collect_set(span)).alias("occurrences"),
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {rule.hit_percent} * n_words"),
        )
    )
