"""Secret scanning that links the parts of a credential. It uses built-in Spark functions only.

Some matches, such as a long value assigned to ``token``, are secrets on their own. Others, such as
a short password, a user name or a host, are too common to report alone. They are reported when an
interval join finds the complementary part nearby: a secret for an identifier or an endpoint, and
either of those for a secret. The texts are read once; only match positions are shuffled.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from driftmend.errors import OptionError
from driftmend.llm.batches import as_text
from driftmend.sources.scratch import store

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


class Rule(NamedTuple):
    """A detection rule. Matches are leftmost, non-overlapping and dropped if they fail ``check``."""

    kind: str
    role: str
    pattern: str
    stands_alone: bool = False
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


def _build_setting_pattern(names: str, min_length: int) -> str:
    return (
        rf"""(?i)(?<![a-z])(?:{names}){_ASSIGNMENT_PATTERN}[^\s"',;]{{{min_length},}}"""
    )


# Spans with the same start offset are listed in this order.
RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        stands_alone=True,
        check=r"""^[^:=]+[:=]\x20*+["']?+.{8}""",
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", stands_alone=True),
    Rule("hex", SECRET, r"[0-9a-f]{32,}", stands_alone=True),
    Rule(
        "key", SECRET, r"[A-Za-z0-9+/]{40,}", check=r"^(?=.{40}$)(?=.*[a-z])(?=.*[A-Z])"
    ),
    Rule(
        "password",
        SECRET,
        _build_setting_pattern("pass(?:word|wd)?|pwd|pin|secret|token|api_?key", 4),
    ),
    Rule("userinfo", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    Rule(
        "user",
        IDENTIFIER,
        _build_setting_pattern("user(?:_?name|_?id)?|uid|login|account|client_?id", 2),
    ),
    Rule("host", ENDPOINT, _build_setting_pattern("host(?:name)?|server|endpoint", 2)),
    Rule("url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
)

# A blank line or an INI section heading ends a scope.
_SCOPE_END = Rule(
    "scope", BOUNDARY, r"\n[\x20\t\r]*+(?:\[[^\]\n]*+\][\x20\t\r]*+)?(?=\n)"
)


def scan_secrets(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", reach: int = 200
) -> DataFrame:
    """Scan documents for credentials and return one (doc_id, spans) row per input row.

    A span is (kind, start, end, role, stands_alone, linked), with zero-based, end-exclusive code
    point offsets. It is ``linked`` if a complementary match is in the same scope, at most ``reach``
    characters away. Spans are sorted by start and then by their order in ``RULES``.

    Null and empty texts have no spans, and long texts are never truncated. Each row is scanned
    independently, so IDs may be null or duplicated. Other columns are ignored.
    """
    if reach < 1:
        raise OptionError("reach must be at least 1")
    texts = docs.select(col(doc_id).alias("doc_id"), as_text(text).alias("text"))
    row_id = monotonically_increasing_id().alias("row")
    scanned_df = store(
        texts.select(row_id, "doc_id", _match_all_rules().alias("matches")), "secrets"
    )

    findings = _link_nearby_matches(_extract_valid_matches(scanned_df), reach).filter(
        "stands_alone OR (linked AND NOT shadowed)"
    )
    span = struct("kind", "start", "end", "role", "stands_alone", "linked").alias(
        "span"
    )
    sorted_spans = sort_array(collect_list(struct("start", "rule", span)))
    spans = findings.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    joined_df = scanned_df.join(spans, "row", "left")
    return joined_df.select("doc_id", coalesce("spans", array()).alias("spans"))


def _match_all_rules() -> Column:
    """Return the matches of all rules, only for the few texts that could produce a finding."""
    rules = [*RULES, _SCOPE_END]
    trigger_patterns = [
        rule.pattern for rule in RULES if rule.stands_alone or rule.role == SECRET
    ]
    is_candidate = reduce(or_, map(col("text").rlike, trigger_patterns))
    return when(is_candidate, concat(*map(_match_rule, range(len(rules)), rules)))


def _match_rule(number: int, rule: Rule) -> Column:
    """Return each match's length and preceding gap, whose running sum gives its end offset."""
    segments = arrays_zip(
        regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
        split("text", rule.pattern).alias("gap"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            lit(number).alias("rule"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.stands_alone).alias("stands_alone"),
            index.alias("index"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            segment["match"].rlike(rule.check).alias("passes"),
        )

    return transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )


def _extract_valid_matches(scanned_df: DataFrame) -> DataFrame:
    """Return the matches that pass their rule's check, with their offsets and scope index."""
    rule_window = Window.partitionBy("row", "rule").orderBy("index")
    doc_window = Window.partitionBy("row").orderBy("start")
    return (
        scanned_df.select("row", inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(col("role") == BOUNDARY).over(doc_window))
        .filter(col("passes") & (col("role") != BOUNDARY))
        .select("row", "scope", "rule", "kind", "role", "stands_alone", "start", "end")
    )


def _link_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Add ``linked``, and ``shadowed`` for overlaps with a standalone match of the same role.

    The interval join uses bins of ``reach`` characters. Matches of a rule do not overlap, so bins
    stay small however many matches the text has. Every match joins with at least itself.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = f"greatest(start - {margin}, 0) div {reach}"
        last_bin = f"(end + {margin}) div {reach}"
        return expr(f"explode(sequence({first_bin}, {last_bin})) AS bin")

    other = struct("role", "stands_alone", "start", "end").alias("other")
    pairs = matches.select("*", explode_bins(reach)).join(
        matches.select("row", "scope", other, explode_bins(0)), ["row", "scope", "bin"]
    )
    distance = expr("greatest(start - other.end, other.start - end)")
    is_complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    is_shadowed = expr("other.stands_alone AND other.role = role") & (distance < 0)
    return (
        pairs.filter(distance <= reach)
        .groupBy(*matches.columns)
        .agg(
            bool_or(is_complementary).alias("linked"),
            bool_or(is_shadowed).alias("shadowed"),
        )
    )
