"""Detect credentials in text using only built-in Spark functions.

Strong patterns are reported regardless of context. Weak patterns, such as a user name, a host or a random
40-character string, are inconclusive alone and are reported only if the other credential components are nearby.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stallwatch.llm.documents import prepare_texts
from stallwatch.sources.scratch import stage

# Bit flags for the role a match plays in a credential.
IDENTIFIER, SECRET, ENDPOINT = 1, 2, 4


class SecretPattern(NamedTuple):
    """A detection rule. The single capturing group of `pattern` is the span and must end where the match ends."""

    name: str
    role: int
    pattern: str
    # Substring prefilter: texts containing none of these cannot match, so the regex is skipped.
    hints: tuple[str, ...] = ()
    least_length: int = 1
    # Bitmask of the roles that must occur nearby for the span to be reported.
    needs: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_OPERATORS,
        6,
    ),
    SecretPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", ("AKIA",), 20),
    SecretPattern("hex", SECRET, r"([0-9a-f]{24,})"),
)
WEAK_PATTERNS = (
    SecretPattern(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?:client|app|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]{{2,}})",
        _ASSIGNMENT_OPERATORS,
        needs=SECRET,
    ),
    SecretPattern(
        "session_access", IDENTIFIER, r"(ASIA[A-Z0-9]{16,})", ("ASIA",), needs=SECRET
    ),
    SecretPattern(
        "url_user",
        IDENTIFIER,
        r"://([^\s:/@]++)(?=:[^\s/@]++@)",
        ("://",),
        needs=SECRET,
    ),
    SecretPattern(
        "url_password",
        SECRET,
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        ("://",),
        needs=IDENTIFIER,
    ),
    SecretPattern(
        "passphrase",
        SECRET,
        rf"""(?i:pwd|pass(?:word|wd|phrase)?|(?:secret|access|private)_?key){_ASSIGNMENT_PATTERN}([^\s"',;]{{3,}})""",
        _ASSIGNMENT_OPERATORS,
        needs=IDENTIFIER,
    ),
    # Exactly 40 Base64 characters, including both uppercase and lowercase letters.
    SecretPattern(
        "key40",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))(?=[^a-z]{0,39}[a-z])(?=[^A-Z]{0,39}[A-Z])(.{40})",
        needs=IDENTIFIER,
    ),
    SecretPattern(
        "url",
        ENDPOINT,
        r"://(?:[^\s/@]++@)?([\w.-]*\w(?::\d+)?)",
        ("://",),
        needs=IDENTIFIER | SECRET,
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w++://)([\w.-]*\w(?::\d+)?)",
        _ASSIGNMENT_OPERATORS,
        needs=IDENTIFIER | SECRET,
    ),
)
SECRET_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS)
_BLANK_LINE = SecretPattern(
    "blank_line", 0, r"(\n[ \t\r]*+\n)", ("\n\n", "\n ", "\n\t", "\n\r")
)


def scan_secrets(
    docs: DataFrame, reach: int = 200, whole_matches: bool = False
) -> DataFrame:
    """Return `spans` (`kind`, `start`, `end`, `linked`) per `doc_id`, sorted by start, then `SECRET_PATTERNS` order.

    Offsets are zero-based code point positions, and ends are exclusive. Each pattern yields its leftmost
    non-overlapping matches; matches of different patterns may overlap. Strong matches are always reported. A weak
    match is reported, with `linked` set, if every role it requires has a span in the same paragraph within `reach`
    characters and no strong span has the same offsets. With `whole_matches`, strong spans are then expanded to the
    full regex match, so an assignment starts at its keyword instead of its value.

    Null or empty texts have no spans, and texts are scanned in full regardless of length. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the maximum text. Other columns are ignored. Empty input
    returns no rows.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one character")
    texts = prepare_texts(docs)
    matches = stage(_find_matches(texts), "credential-parts")
    strong = matches.filter("needs = 0")
    weak = matches.filter("needs > 0")
    linked = _link_weak_matches(
        weak.join(strong, ["doc_id", "start", "end"], "left_anti"), matches, reach
    )
    if whole_matches:
        strong = strong.withColumn("start", col("end") - col("match_length"))

    def format_span(span: Column) -> Column:
        name = lit([rule.name for rule in SECRET_PATTERNS])[span.rank]
        return struct(
            name.alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "linked")),
        )

    sorted_spans = sort_array(
        collect_list(struct("start", "rank", "end", (col("needs") > 0).alias("linked")))
    )
    doc_spans = (
        strong.unionByName(linked)
        .groupBy("doc_id")
        .agg(transform(sorted_spans, format_span).alias("spans"))
    )
    return (
        texts.select("doc_id")
        .join(doc_spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return every match with its offsets, pattern index (`rank`) and paragraph index (`scope`).

    Spark's regex extraction functions do not return offsets. The matches and the gaps between them are contiguous,
    so offsets are derived from a running sum of their lengths.
    """
    rules = (*SECRET_PATTERNS, _BLANK_LINE)
    extracted = texts.select(
        "*", *(_extract_values(rule).alias(rule.name) for rule in SECRET_PATTERNS)
    )
    has_weak = greatest(*(size(rule.name) for rule in WEAK_PATTERNS)) > 0
    extracted = extracted.withColumn(
        _BLANK_LINE.name,
        when(has_weak, _extract_values(_BLANK_LINE)).otherwise(array()),
    )
    relative_offsets = concat(
        *(_relative_match_offsets(rule, rank) for rank, rule in enumerate(rules))
    )
    matches = extracted.select("doc_id", inline(relative_offsets))

    rule_window = (
        Window.partitionBy("doc_id", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_window = (
        Window.partitionBy("doc_id")
        .orderBy("end", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        matches.repartition("doc_id")
        .withColumn("end", F.sum("step").over(rule_window))
        .withColumn(
            "scope", count_if(col("rank") == len(SECRET_PATTERNS)).over(doc_window)
        )
    )

    def get_rule_field(field: str) -> Column:
        return lit([getattr(rule, field) for rule in rules])[col("rank")].alias(field)

    start = (col("end") - col("length")).alias("start")
    valid_matches = with_offsets.filter(
        (col("rank") < len(SECRET_PATTERNS))
        & (col("length") >= get_rule_field("least_length"))
    )
    return valid_matches.select(
        "doc_id",
        "scope",
        "rank",
        start,
        "end",
        "match_length",
        get_rule_field("role"),
        get_rule_field("needs"),
    )


def _extract_values(rule: SecretPattern) -> Column:
    values = regexp_extract_all("text", lit(rule.pattern), 1)
    if not rule.hints:
        return values
    has_hint = greatest(
        lit(False), *(col("text").contains(hint) for hint in rule.hints)
    )
    return when(has_hint, values).otherwise(array())


def _relative_match_offsets(rule: SecretPattern, rank: int) -> Column:
    """Return each match's `match_length`, capture group `length` and end offset from the previous end (`step`)."""
    values = col(rule.name)
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    matches_with_gaps = regexp_extract_all("text", lit(rf"\G(?s:.*?){rule.pattern}"), 0)
    zipped = arrays_zip(matches_with_gaps.alias("stretch"), matches.alias("match"))
    return transform(
        when(size(values) > 0, zipped).otherwise(array()),
        lambda pair, index: struct(
            lit(rank).alias("rank"),
            index.alias("number"),
            length(pair.stretch).alias("step"),
            length(pair.match).alias("match_length"),
            length(values[index]).alias("length"),
        ),
    )


def _link_weak_matches(
    weak_matches: DataFrame, all_matches: DataFrame, reach: int
) -> DataFrame:
    """Return the weak matches that have all required roles within `reach`, using a binned range join.

    Texts are split into bins of `reach` characters. Only the minimum start and maximum end of each role in a bin
    affect the result, so pre-aggregating them limits each weak match to a few join rows regardless of match density.
    """

    def explode_bins(margin: int) -> Column:
        return explode(
            expr(
                f"sequence(greatest(start - {margin}, 0) div {reach}, (end + {margin}) div {reach})"
            )
        )

    role_bounds = (
        all_matches.withColumn("cell", explode_bins(0))
        .groupBy("doc_id", "scope", "cell", col("role").alias("near_role"))
        .agg(F.min("start").alias("near_start"), F.max("end").alias("near_end"))
    )
    return (
        weak_matches.withColumn("cell", explode_bins(reach))
        .join(role_bounds, ["doc_id", "scope", "cell"])
        .filter(f"near_start <= end + {reach} AND near_end >= start - {reach}")
        .groupBy(*weak_matches.columns)
        .agg(bit_or("near_role").alias("near_roles"))
        .filter("near_roles & needs = needs")
        .drop("near_roles")
    )
