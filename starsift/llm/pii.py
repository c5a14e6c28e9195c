"""Detect PII by bootstrapping from fixed rules (Brin, 1998; Agichtein and Gravano, 2000).

Four rules match e-mail addresses, IP addresses, card numbers and phone numbers. Their matches are
the seeds, along with values assigned to names such as ``password``. Every identifier-like token is
a candidate, and its surrounding words form its context patterns. On the bipartite graph of patterns
and candidate values, a pattern's confidence comes from the trust of everything in its slot, and a
value's trust comes from its patterns. Trust propagates from the seeds until no new value is
reached. The implementation uses only DataFrame expressions, joins and aggregations.

Each distinct value supports a pattern once, so duplicate texts add no evidence. Every ordinary word
in the same slot, anywhere in the corpus, is negative evidence, which rejects generic patterns such
as ``the <>``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    forall,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    pmod,
    posexplode_outer,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.functions.expressions import constant, in_list_sql, let
from starsift.llm.documents import join_findings, row_key
from starsift.operators.lookup import fits_broadcast
from starsift.storage import checkpoint

# Regexes by PII kind. Lookbehinds and possessive quantifiers keep matching linear in text length.
RULES = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<!\d)\d++\.\d++\.\d++\.\d++",
    "card": r"\d(?:[ -]?\d)++",
    "phone": r"\+\d[ ().\d-]+\d",
}
DISCOVERED = "identifier"
KINDS = (*RULES, DISCOVERED)

# A value is treated as a secret if it is assigned to a name with one of these suffixes.
_SECRET_NAMES = "apikey|key|passwd|password|secret|token"
_ASSIGNMENT_PATTERN = "[\"']? ?[=:]"
# Seven or more digits in groups, or a token of six or more characters with a digit, @ or _.
_CANDIDATE_PATTERN = (
    r"(?<![\w.%+@-])"
    r"(?:\+?\(?\d(?:[ ().-]{0,2}\d){6,}+(?![\w@])"
    rf"|(?=[A-Za-z.%+-]*+[\d@_])(?![A-Za-z_]*(?i:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN})"
    r"[\w@](?:[.%+@-]*+\w){5,}+)"
)
_MENTION_PREFILTER = r"[\d@_]"
_CONTEXT_TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
_ORDINARY_TOKEN_PATTERN = r"^[\p{L}0]"
_SECRET_PATTERN = rf"^(?:{_SECRET_NAMES}) {_ASSIGNMENT_PATTERN} ?[\"']? <>$"
# Context window sizes, as (tokens before the slot, tokens after the slot).
_PATTERN_WIDTHS = ((1, 0), (2, 0), (3, 0), (0, 2), (1, 1))
_SAMPLED_ONE_IN = 32
_MAX_LISTED_PATTERNS = 20_000
# Up to this many patterns, scanning a text for their tokens is cheaper than tokenizing it.
_MAX_SCANNED_PATTERNS = 64
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for trust propagation, which runs to convergence or for up to ``iterations`` passes.

    A pattern is accepted if at least ``min_support`` of its values are trusted and its confidence,
    ``total trust / (values + ordinary words + 1)``, is at least ``min_confidence``. A value's trust
    is fixed when first assigned, which prevents it from reinforcing itself.
    """

    iterations: int | None = None
    min_support: int = 3
    min_confidence: float = 0.6

    def score(self, edges: DataFrame, seeds: DataFrame, docs: DataFrame) -> DataFrame:
        """Compute the ``trust`` of each value that is a seed or matches an accepted pattern.

        Both sides of every join are materialised so that Spark can split skewed patterns or values.
        """
        trusted = checkpoint(seeds.select("value", lit(1.0).alias("trust")).distinct())
        if self.iterations == 0:
            return trusted
        value_counts = (
            edges.groupBy("pattern").count().filter(col("count") >= self.min_support)
        )
        slots = checkpoint(
            value_counts.withColumns({"words": lit(0), "searches": lit(0)})
        )
        sample = docs.filter(pmod(xxhash64("doc_id"), lit(_SAMPLED_ONE_IN)) == 0)
        for iteration in count(1):
            supported = checkpoint(self.supported_patterns(edges, trusted))
            patterns = checkpoint(self.accepted_patterns(supported, slots))
            # More text only adds ordinary words, so a pattern that fails on the sample also fails
            # on the full corpus. Each is scanned at most once per pattern, while it still passes.
            for n_searches, corpus in enumerate((sample, docs)):
                unverified = patterns.filter(col("searches") == n_searches).select(
                    "pattern"
                )
                if not unverified.isEmpty():
                    slots = checkpoint(_update_slot_counts(slots, unverified, corpus))
                    patterns = checkpoint(self.accepted_patterns(supported, slots))
            if patterns.isEmpty():
                break
            if (
                newly_trusted := self._newly_trusted(edges, trusted, patterns)
            ).isEmpty():
                break
            trusted = checkpoint(trusted.union(newly_trusted))
            if iteration == self.iterations:
                break
        return trusted

    def _newly_trusted(
        self, edges: DataFrame, trusted: DataFrame, patterns: DataFrame
    ) -> DataFrame:
        evidence = edges.join(patterns, "pattern").filter(
            ~_is_invalid_ip_or_card(col("value"))
        )
        trust = (1 - product(1 - col("confidence"))).alias("trust")
        return checkpoint(
            evidence.groupBy("value").agg(trust).join(trusted, "value", "left_anti")
        )

    def supported_patterns(self, edges: DataFrame, trusted: DataFrame) -> DataFrame:
        """Sum ``trust`` for each pattern with enough support and a valid value not yet trusted."""
        is_pending = col("trust").isNull() & ~_is_invalid_ip_or_card(col("value"))
        can_propagate = (F.count("trust") >= max(self.min_support, 1)) & bool_or(
            is_pending
        )
        return (
            edges.join(trusted, "value", "left")
            .groupBy("pattern")
            .agg(can_propagate.alias("can_spread"), F.sum("trust").alias("trust"))
            .filter("can_spread")
            .select("pattern", "trust")
        )

    def accepted_patterns(self, supported: DataFrame, slots: DataFrame) -> DataFrame:
        """Return the patterns that meet ``min_confidence`` given the current ``words`` counts."""
        total_count = col("count") + col("words")
        # Round so that floating-point summation order cannot change the result at the threshold.
        confidence = F.round(col("trust") / (total_count + 1), 9).alias("confidence")
        return (
            supported.join(slots, "pattern")
            .select("pattern", "searches", confidence)
            .filter(col("confidence") >= self.min_confidence)
        )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``: each finding's ``kind``, ``start`` and ``end`` in code points, end exclusive.

    Spans are sorted in ``KINDS`` order, then by start. All valid rule matches are included, even if
    they overlap; discovered identifiers never overlap a rule match. ``seeds`` can supply additional
    known identifiers in a ``value`` column. Null and empty texts get no spans, and duplicate rows
    get identical spans. Texts are shuffled only if the findings are too large to broadcast.
    """
    mentions = checkpoint(_extract_mentions(docs))
    candidates = mentions.filter(col("kind") == DISCOVERED)
    pattern = explode("patterns").alias("pattern")
    edges = checkpoint(candidates.select(pattern, "value").distinct())
    secrets = edges.filter(col("pattern").rlike(_SECRET_PATTERN)).select("value")
    all_seeds = candidates.filter("is_ruled").select("value").union(secrets)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(F.lower("value")))
    trusted = bootstrap.score(edges, all_seeds, docs)

    discovered = candidates.filter("NOT is_ruled").join(trusted, "value", "left_semi")
    findings = mentions.filter(col("kind") != DISCOVERED).unionByName(discovered)
    kind_order = array_position(lit(list(KINDS)), col("kind"))
    spans = collect_list(
        struct(kind_order, struct("kind", "start", "end").alias("span"))
    )
    doc_spans = findings.groupBy("row_key").agg(
        sort_array(spans)["span"].alias("spans")
    )
    annotated = join_findings(docs, checkpoint(doc_spans))
    return annotated.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<kind>``, merging overlapping spans under the first one's kind."""
    fields = [spans[name].alias(name) for name in ("start", "end", "kind")]
    sorted_spans = sort_array(arrays_zip(*fields))

    def redact(parts: Column) -> Column:
        characters = parts["characters"]
        max_ends = parts["reach"]

        def redact_segment(span: Column, i: Column) -> Column:
            offset = zeroifnull(get(max_ends, i - 1))
            prefix = array_join(
                F.slice(characters, offset + 1, span["start"] - offset), ""
            )
            return when(
                span["start"] >= offset, format_string("%s<%s>", prefix, span["kind"])
            )

        redacted = array_join(transform(sorted_spans, redact_segment), "")
        return concat(redacted, substr(text, array_max(max_ends) + 1))

    max_ends = _prefix_scan(sorted_spans["end"], greatest)
    parts = struct(split(text, "").alias("characters"), max_ends.alias("reach"))
    return when(size(spans) > 0, let(parts, redact)).otherwise(text)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per valid rule match and per candidate.

    ``is_ruled`` is true for candidates that overlap a valid rule match.
    """
    text = col("text")
    value = col("value")
    is_candidate = col("kind") == DISCOVERED
    regexes = {**RULES, DISCOVERED: _CANDIDATE_PATTERN}
    matches = concat(
        *[_find_match_spans(text, kind, pattern) for kind, pattern in regexes.items()]
    )
    mentions = (
        docs.filter(text.rlike(_MENTION_PREFILTER))
        .select(row_key().alias("row_key"), inline(matches))
        .filter(_is_valid(col("kind"), value))
        .withColumn("value", F.lower(value))
        .distinct()
    )
    doc_window = Window.partitionBy("row_key")
    start = col("start")
    end = col("end")
    last_end = F.max(when(~is_candidate, end)).over(doc_window.orderBy(start))
    next_start = F.min(when(~is_candidate, start)).over(
        doc_window.orderBy(start.desc())
    )
    overlaps = (last_end > start) | (next_start < end)
    return mentions.withColumn("is_ruled", coalesce(overlaps, lit(False)))


def _find_match_spans(text: Column, kind: str, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches, summing match and gap lengths to get offsets."""

    def extract_patterns(before: Column, after: Column) -> Column:
        if kind != DISCOVERED:
            return lit(None).cast("array<string>")

        def build_patterns(sides: Column) -> Column:
            return _context_patterns(
                lambda offset: try_element_at(sides[int(offset > 0)], lit(offset))
            )

        # Require a letter, since punctuation alone carries no signal about the value.
        patterns = let(array(_tokens(before), _tokens(after)), build_patterns)
        return F.filter(patterns, lambda p: p.rlike(r"\p{L}"))

    def build_spans(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            _prefix_scan(lengths, lambda left, right: left + right),
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                extract_patterns(gaps[i], gaps[i + 1]).alias("patterns"),
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    gaps = split(text, pattern)
    matches = struct(values.alias("values"), gaps.alias("gaps"))
    return when(text.rlike(pattern), let(matches, build_spans)).otherwise(array())


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, scan_step)

    return let(numbers.cast("array<int>"), scan)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, r"\D", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(
            kind == "card", when(length(digits).between(16, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )


def _is_invalid_ip_or_card(value: Column) -> Column:
    """Check whether the whole value is formatted as an IP address or card number but is invalid."""
    is_ip = value.rlike(f"^{RULES['ip']}$")
    is_card = value.rlike(r"^\d(?:[ -]?\d){15,18}$")
    return ~_is_valid(when(is_ip, "ip").when(is_card, "card"), value)


def _passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: every second digit from the right is doubled and digit-summed."""
    terms = transform(
        split(reverse(digits), ""),
        lambda d, i: when(
            i % 2 == 1, translate(d, "0123456789", "0246813579")
        ).otherwise(d),
    )
    return aggregate(terms, lit(0), lambda total, d: total + d.cast("int")) % 10 == 0


def _update_slot_counts(
    slots: DataFrame, wanted: DataFrame, docs: DataFrame
) -> DataFrame:
    """Recount the ordinary ``words`` of the ``wanted`` patterns and increment ``searches``."""
    word_counts = (
        _ordinary_slots(docs, wanted)
        .groupBy("pattern")
        .agg(F.count("*").alias("found"))
    )
    counts = wanted.join(word_counts, "pattern", "left").withColumn(
        "found", zeroifnull("found")
    )
    searches = col("searches") + col("found").isNotNull().cast("int")
    updates = {"words": coalesce("found", "words"), "searches": searches}
    return slots.join(counts, "pattern", "left").withColumns(updates).drop("found")


def _ordinary_slots(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return a row per occurrence of a ``wanted`` pattern around a non-candidate word or number.

    A small pattern set is inlined and matched within each document's row. Otherwise all patterns
    are exploded and semi-joined to ``wanted``, or left unfiltered if it is too large to broadcast.
    """
    patterns = [row.pattern for row in wanted.limit(_MAX_LISTED_PATTERNS + 1).collect()]
    if len(patterns) <= _MAX_LISTED_PATTERNS:
        return _listed_slots(docs, patterns)
    occurrences = _all_slots(docs)
    if not fits_broadcast(wanted):
        return occurrences
    return occurrences.join(broadcast(wanted), "pattern", "left_semi")


def _listed_slots(docs: DataFrame, patterns: list[str]) -> DataFrame:
    """Return a row per occurrence of the given patterns, filtering before the explode.

    Patterns are built from ``cues``: the token array, with tokens that are in no pattern nulled.
    """
    gaps = _split_on_candidates(col("text"))
    if len(patterns) <= _MAX_SCANNED_PATTERNS:
        gaps = F.filter(gaps, lambda gap: _has_tokens_of_any(gap, patterns))
    is_cue = in_list_sql(
        "token", (token for pattern in patterns for token in pattern.split(" "))
    )
    cues = expr(
        f"transform(gaps, gap -> transform(gap, token -> IF({is_cue}, token, NULL)))"
    )
    tokenized = docs.select(transform(gaps, _tokens).alias("gaps")).withColumn(
        "gap_cues", cues
    )

    def build_pattern_sql(n_left: int, n_right: int) -> str:
        offsets = range(-n_left, n_right + 1)
        tokens = (
            f"get(cues, place + {offset})" if offset else "'<>'" for offset in offsets
        )
        return "concat({})".format(", ' ', ".join(tokens))

    patterns_sql = ", ".join(build_pattern_sql(*width) for width in _PATTERN_WIDTHS)
    has_cue = "coalesce(get(cues, place - 1), get(cues, place + 1)) IS NOT NULL"
    match_sql = (
        f"filter(array({patterns_sql}), pattern -> {in_list_sql('pattern', patterns)})"
    )
    token_sql = f"IF({has_cue} AND token RLIKE r'{_ORDINARY_TOKEN_PATTERN}', {match_sql}, array())"
    gap_sql = f"flatten(transform(tokens, (token, place) -> {token_sql}))"
    text_sql = f"flatten(zip_with(gaps, gap_cues, (tokens, cues) -> {gap_sql}))"
    return tokenized.select(explode(expr(text_sql)).alias("pattern"))


def _has_tokens_of_any(gap: Column, patterns: list[str]) -> Column:
    """Cheaply check whether a gap may contain any of the patterns, with no false negatives."""
    required_tokens = [
        sorted(set(pattern.split(" ")) - {"<>", "0"}) for pattern in patterns
    ]
    token_sets = constant(required_tokens, "array<array<string>>")

    def has_any(lower: Column) -> Column:
        return exists(
            token_sets, lambda tokens: forall(tokens, lambda t: lower.contains(t))
        )

    return let(F.lower(gap), has_any)


def _all_slots(docs: DataFrame) -> DataFrame:
    """Return a row for every context pattern of every ordinary word."""
    gaps = docs.select(explode(_split_on_candidates(col("text"))).alias("gap"))
    tokens = gaps.select(_tokens(col("gap")).alias("tokens"))
    slots = tokens.select("tokens", posexplode_outer("tokens").alias("at", "token"))
    patterns = _context_patterns(lambda offset: get("tokens", col("at") + offset))
    words = slots.filter(col("token").rlike(_ORDINARY_TOKEN_PATTERN))
    return words.select(explode(patterns).alias("pattern")).dropna()


def _split_on_candidates(text: Column) -> Column:
    """Split a text into the gaps between its candidates."""
    return when(
        text.rlike(_MENTION_PREFILTER), split(text, _CANDIDATE_PATTERN)
    ).otherwise(array(text))


def _tokens(context: Column) -> Column:
    normalised = regexp_replace(F.lower(context), r"\p{N}+", "0")
    return regexp_extract_all(normalised, lit(_CONTEXT_TOKEN), 0)


def _context_patterns(token_at: Callable[[int], Column]) -> Column:
    """Build a slot's patterns from ``token_at(offset)``; a pattern with a missing token is null."""

    def build_pattern(n_left: int, n_right: int) -> Column:
        tokens = [token_at(i) if i else lit("<>") for i in range(-n_left, n_right + 1)]
        return concat(*[part for token in tokens for part in (lit(" "), token)][1:])

    return array(*[build_pattern(*width) for width in _PATTERN_WIDTHS])
