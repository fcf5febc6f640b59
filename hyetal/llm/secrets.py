"""Detect credentials in text, including those that can only be identified by nearby parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
always reported. Weak matches, such as a user name or forty random letters, are reported only when
a complementary part is within ``reach`` in the same scope (a paragraph or a ``[section]``).

Detection uses only built-in expressions and shuffles only match positions, never secret values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_overlap,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hyetal.llm.spans import substrings
from hyetal.llm.tables import sanitize_text, materialize, materialize_with_metrics
from hyetal.operators.joins import broadcast_if_small

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum distance, in code points, between two parts of the same credential.
MAX_LINK_DISTANCE = 300
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of credential part.

    The part is the capture ``group`` of the Java ``pattern``, and must end where the match ends.
    A detector with ``needs`` is weak: it requires a nearby part with one of those roles. ``cues``
    is a substring prefilter: text containing none of them cannot match and is skipped.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    min_length: int = 1
    needs: tuple[str, ...] = ()
    cues: tuple[str, ...] = ("",)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_SCHEME = r"\b[a-z][a-z0-9+]{1,15}://"
_HOST = r"[a-z0-9][a-z0-9.-]*[a-z0-9](?::[0-9]{2,5})?"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", cues=("AKIA",)),
    Detector("hex", SECRET, r"[0-9a-f]{16,}"),
)
WEAK_DETECTORS = (
    Detector(
        "session_id",
        IDENTIFIER,
        r"\bASIA[A-Z0-9]{16}\b",
        needs=(SECRET,),
        cues=("ASIA",),
    ),
    Detector(
        "account",
        IDENTIFIER,
        r"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account(?:_?name|_?sid)?"
        rf"|(?:client|app|access_?key)_?id){_ASSIGNMENT}([\w.@-]{{2,}})",
        group=1,
        needs=(SECRET,),
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "password",
        SECRET,
        rf"(?i)(?<![a-z])(?:password|passwd|pwd|secret(?:_?access)?(?:_?key)?){_ASSIGNMENT}"
        r"""(?![$<{*\[])([^\s"',;]{4,})""",
        group=1,
        needs=(IDENTIFIER, ENDPOINT),
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "url_login",
        SECRET,
        r"://([^\s:/@]{1,128}:(?![$<{*\[])[^\s/@]{3,256})(?=@)",
        group=1,
        needs=(ENDPOINT,),
        cues=("://",),
    ),
    Detector(
        "bare_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))"
        r"(?=.{0,39}[0-9])(?=.{0,39}[A-Z])(?=.{0,39}[a-z]).{40}",
        needs=(IDENTIFIER,),
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:(?<![a-z])(?:host(?:name)?|server|endpoint(?:_?url)?){_ASSIGNMENT}(?:{_SCHEME})?"
        r"|\b(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ldaps?)://"
        rf"|{_SCHEME}(?=api\.|[^\s/@]{{1,400}}@))(?:[^\s/@;,]{{1,400}}@)?({_HOST})",
        group=1,
        needs=(SECRET,),
        cues=_ASSIGNMENT_OPERATORS,
    ),
)
DETECTORS = (*STRONG_DETECTORS, *WEAK_DETECTORS)

_SCOPE_BREAK = Detector(
    "break", None, r"\n[\t\r ]*\n|\n\[[^\]\n]{1,80}\](?=[\t\r ]*\n)", cues=("\n",)
)
# Identifies a text. The id hash spreads duplicate texts across partitions and is never null.
_JOIN_KEYS = ["id_hash", "text_hash"]


def scan(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start, then detector order.

    A finding has a ``start`` and an exclusive ``end`` in code points, a ``match_start`` that
    includes any preceding key name, a ``kind``, a ``role``, and the other roles ``linked`` to it.
    Matches of the same kind never overlap. Different kinds may, but a weak match is dropped if a
    strong match has the same span. Duplicate rows and rows with a null id are scanned normally,
    and empty text has no findings.
    """
    keyed_docs = docs.select("doc_id", *_join_key_columns())
    findings = _findings(docs, detectors, reach)
    empty_findings = array().cast(findings.schema["findings"].dataType)
    return keyed_docs.join(findings, _JOIN_KEYS, "left").select(
        "doc_id", coalesce("findings", empty_findings).alias("findings")
    )


def redact(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace findings in ``text`` with ``placeholder``, merging overlapping or adjacent spans.

    ``n_chars`` is updated if present. Rows without findings, including nulls, are left unchanged.
    """
    spans, metrics = materialize_with_metrics(
        _merge_spans(_find_confirmed_parts(docs, detectors, reach)),
        count=F.sum(size("spans")),
    )
    df = docs.select(struct("*").alias("row"), *_join_key_columns())
    df = df.join(broadcast_if_small(spans, metrics["count"] or 0), _JOIN_KEYS, "left")
    has_findings = col("spans").isNotNull()

    text = sanitize_text("row.text")
    clean_segments = substrings(
        text,
        array_prepend("spans.end", 0),
        array_append("spans.start", length(text).cast("long")),
    )
    df = df.withColumn(
        "text", when(has_findings, array_join(clean_segments, placeholder))
    )

    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return df.select(when(has_findings, row).otherwise(col("row")).alias("row")).select(
        "row.*"
    )


def _join_key_columns() -> list[Column]:
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def _findings(docs: DataFrame, detectors: Sequence[Detector], reach: int) -> DataFrame:
    finding = struct(
        "start", "detector", "end", "match_start", "kind", "role", "linked"
    )
    sorted_findings = sort_array(collect_list(finding))
    findings = transform(sorted_findings, lambda x: x.dropFields("detector"))
    return (
        _find_confirmed_parts(docs, detectors, reach)
        .groupBy(*_JOIN_KEYS)
        .agg(findings.alias("findings"))
    )


def _find_confirmed_parts(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return all strong matches, and the weak matches that have a required role nearby.

    Uses a binned range join. Each bin is aggregated to one min/max range per role, so the cost
    per part stays constant even in a dense list of credentials. The range is sufficient because
    a part padded by ``reach`` is wider than a bin and cannot fall between two parts in that bin.
    """
    parts = materialize(_find_candidate_parts(docs, detectors))
    bin_keys = [*_JOIN_KEYS, "scope", "bin"]
    lower_bound = col("start") - reach
    upper_bound = col("end") + reach

    def explode_bins(start: Column, end: Column) -> DataFrame:
        bins = sequence(floor(start / (2 * reach + 1)), floor(end / (2 * reach + 1)))
        return parts.withColumn("bin", explode(bins))

    role_ranges = (
        explode_bins(col("start"), col("end"))
        .groupBy(*bin_keys, col("role").alias("offered"))
        .agg(F.min("start").alias("offered_from"), F.max("end").alias("offered_to"))
    )
    is_near = (col("offered_from") <= upper_bound) & (col("offered_to") >= lower_bound)
    linked_role = when(is_near & (col("offered") != col("role")), col("offered"))
    linked = (
        explode_bins(lower_bound, upper_bound)
        .join(role_ranges, bin_keys)
        .groupBy(*_JOIN_KEYS, "detector", "role", "start", "end", "match_start")
        .agg(sort_array(collect_set(linked_role)).alias("linked"))
    )
    required_roles = _lookup_by_detector(
        [lit(list(d.needs)).cast("array<string>") for d in detectors]
    )
    confirmed = linked.filter(
        (size(required_roles) == 0) | arrays_overlap(required_roles, "linked")
    )
    return confirmed.withColumn(
        "kind", _lookup_by_detector([lit(d.kind) for d in detectors])
    )


def _find_candidate_parts(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every candidate credential part with its span and scope index."""
    text = col("text")
    matches = concat(*[_matches(text, d, index) for index, d in enumerate(detectors)])
    breaks = when(size("matches") > 1, _matches(text, _SCOPE_BREAK, -1)).otherwise(
        array()
    )
    raw_matches = (
        docs.select(*_join_key_columns(), sanitize_text().alias("text"))
        .withColumn("matches", matches)
        .select(*_JOIN_KEYS, inline(concat("matches", breaks)))
        .repartition(*_JOIN_KEYS)
        .distinct()
    )
    detector_window = Window.partitionBy(*_JOIN_KEYS, "detector").orderBy("ordinal")
    is_break = col("detector") < 0
    spans = (
        raw_matches.withColumn("end", F.sum("advance").over(detector_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope",
            count_if(is_break).over(Window.partitionBy(*_JOIN_KEYS).orderBy("start")),
        )
        .filter(
            col("length") >= _lookup_by_detector([lit(d.min_length) for d in detectors])
        )
    )
    is_strong = _lookup_by_detector([lit(not d.needs) for d in detectors])
    has_strong_match = bool_or(is_strong).over(
        Window.partitionBy(*_JOIN_KEYS, "start", "end")
    )
    role = _lookup_by_detector([lit(d.role) for d in detectors]).alias("role")
    candidates = spans.withColumn("kept", is_strong | ~has_strong_match).filter("kept")
    match_start = (col("end") - col("match_length")).alias("match_start")
    return candidates.select(
        *_JOIN_KEYS, "scope", "detector", role, "start", "end", match_start
    )


def _matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return each match's length, capture group length and end offset from the previous match.

    No built-in returns all match positions, but a cumulative sum of these offsets recovers them.
    """
    pattern = lit(detector.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, detector.group).alias("part"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, ordinal: struct(
            lit(detector_index).alias("detector"),
            ordinal.alias("ordinal"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["part"]).alias("length"),
            length(segment["match"]).alias("match_length"),
        ),
    )
    passes_prefilter = reduce(or_, map(text.contains, detector.cues))
    return when(passes_prefilter & text.rlike(detector.pattern), matches).otherwise(
        array()
    )


def _lookup_by_detector(values: list[Column]) -> Column:
    """Look up the value for each row's detector index, returning null for a scope break."""
    return get(array(*values), col("detector"))


def _merge_spans(parts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent parts into a sorted ``spans`` array for each text."""
    text_window = Window.partitionBy(*_JOIN_KEYS).orderBy("start", "detector")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        parts.withColumn("is_new", col("start") > prev_max_end)
        .withColumn("run", count_if("is_new").over(text_window))
        .groupBy(*_JOIN_KEYS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy(*_JOIN_KEYS).agg(spans.alias("spans"))
