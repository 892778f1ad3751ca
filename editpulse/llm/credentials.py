"""Detect credentials, including those whose parts look harmless in isolation.

A credential consists of a secret and an identifier or endpoint that shows what it grants access to.
Strong parts have an unambiguous format and are always reported. A weak candidate, such as a short
password or a username, is reported only if an interval join finds a complementary part nearby in
the same paragraph. The implementation uses only built-in Spark functions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.corpus import (
    with_lookup_column,
    row_key,
    unique_column_name,
    sanitize_text,
)
from editpulse.storage.workspace import materialize

# The role of each kind of part. The order breaks ties between parts with the same start offset.
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "password": "secret",
    "opaque": "secret",
    "account": "identifier",
    "endpoint": "endpoint",
}
STRONG_KINDS = ("assign", "access", "hex")

# Assigned values at least this long are strong secrets. Shorter ones are weak password candidates.
_STRONG_LENGTH = 12
_MIN_WEAK_LENGTH = 4


@dataclass(frozen=True)
class _Detector:
    """A regex `pattern` whose only capture group holds the part and ends where the match ends.

    `hint` is a much cheaper prefilter regex that matches every text that `pattern` matches.
    """

    kind: str
    hint: str
    pattern: str

    @classmethod
    def of_assignment(cls, kind: str, names: str, value_pattern: str) -> "_Detector":
        name_pattern = rf"""(?i:{names})["']?"""
        hint = rf"[:=](?<={name_pattern}\x20?[:=]|\x20\x20[:=])"
        return cls(
            kind, hint, rf"""{name_pattern}\x20*+[:=]\x20*+["']?{value_pattern}"""
        )


_DETECTORS = (
    _Detector.of_assignment(
        "assign", "password|passwd|secret|token|api_?key", r"([A-Za-z0-9+/_.=-]+)"
    ),
    _Detector("access", "AKIA", r"(AKIA[A-Z0-9]{14,})"),
    _Detector("hex", "[0-9a-f]{16}", r"([0-9a-f]{16,})"),
    _Detector.of_assignment(
        "password", "pwd|passphrase|(?:secret|access|private)_?key", r"([!#-&*-~]+)"
    ),
    _Detector("password", "://", r"://[^\s:/@]++:([^\s/@]++)(?=@)"),
    _Detector(
        "opaque", r"\d(?:[\w+/-]{12}|(?<=[\w+/-]{12}))", r"(?<![\w+/.-])([\w+/-]{24,})"
    ),
    _Detector.of_assignment(
        "account", "user(?:_?name)?|login|(?:client|account|key)_?id", r"([\w.@-]+)"
    ),
    _Detector("account", "://", r"://([^\s:/@]++)(?=:[^\s/@]++@)"),
    _Detector("account", "ASIA", r"\b(ASIA[A-Z0-9]{16})\b"),
    _Detector.of_assignment(
        "endpoint", "host(?:name)?|server|endpoint", r"([\w.-]++(?::\d++)?+)(?!://)"
    ),
    _Detector("endpoint", "://", r"://(?:[^\s/@]++@)?+([\w.-]*\w(?::\d+)?)"),
    _Detector("paragraph", r"\n", r"(\n[\x20\t\r]*+\n)"),
)


def _detector_matches(index: int, detector: _Detector) -> Column:
    """Scan `text` with a detector; `found` lists each `match`, its `value` and preceding `gap`."""
    pattern = F.lit(detector.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, 1).alias("value"),
    )
    return F.struct(
        F.lit(index).alias("detector"),
        F.lit(detector.kind).alias("kind"),
        F.when(F.col("text").rlike(detector.hint), matches).alias("found"),
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match, with its `length` and `stride` from the previous match's end."""
    # Nothing is reported without a secret or a strong part, so most texts are filtered out here.
    prefilter_detectors = [
        d for d in _DETECTORS if d.kind in STRONG_KINDS or ROLES.get(d.kind) == "secret"
    ]
    has_hint = reduce(
        or_, [F.col("text").rlike(detector.hint) for detector in prefilter_detectors]
    )
    texts = docs.filter(has_hint).select(
        row_key().alias("key"), sanitize_text().alias("text")
    )
    scans = F.array(
        *[
            _detector_matches(index, detector)
            for index, detector in enumerate(_DETECTORS)
        ]
    )
    matches = texts.select("key", F.inline(scans)).select(
        "key", "detector", "kind", F.posexplode("found").alias("place", "found")
    )

    kind = F.col("kind")
    value = F.col("found.value")
    stride = F.concat("found.gap", "found.match")
    is_short_assignment = (kind == "assign") & (F.length(value) < _STRONG_LENGTH)
    has_mixed_chars = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    is_candidate = (F.length(value) >= _MIN_WEAK_LENGTH) & (
        (kind != "opaque") | has_mixed_chars
    )
    return matches.filter(value.isNotNull()).select(
        "key",
        "detector",
        "place",
        F.when(is_short_assignment, "password").otherwise(kind).alias("kind"),
        (is_candidate & kind.isin(*ROLES)).alias("is_part"),
        F.length(stride).alias("stride"),
        F.length(value).alias("length"),
        F.length("found.match").alias("match_length"),
        F.octet_length(stride).alias("byte_stride"),
        F.octet_length(value).alias("byte_length"),
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return every weak or strong part with its `key`, `scope`, `kind` and text offsets."""
    detector_window = Window.partitionBy("key", "detector").orderBy("place")
    offsets = {}
    for prefix in ("", "byte_"):
        end = F.sum(f"{prefix}stride").over(detector_window)
        offsets |= {
            f"{prefix}start": end - F.col(f"{prefix}length"),
            f"{prefix}end": end,
        }
    offsets["name_start"] = F.when(
        F.col("kind") == "assign", offsets["end"] - F.col("match_length")
    )
    with_offsets = (
        _extract_matches(docs).distinct().repartition("key").withColumns(offsets)
    )

    doc_window = Window.partitionBy("key").orderBy("start")
    with_scope = with_offsets.withColumn(
        "scope", F.count_if(F.col("kind") == "paragraph").over(doc_window)
    )
    return with_scope.filter("is_part").select("key", "scope", "kind", *offsets)


def _reported_parts(docs: DataFrame, reach: int) -> DataFrame:
    """Return strong parts and paired weak parts, with the start of their nearest `partner`."""
    if reach < 1:
        raise ValueError("reach must be positive.")
    parts = materialize(_extract_candidates(docs), "parts")
    is_secret = F.col("kind").isin(
        [kind for kind, role in ROLES.items() if role == "secret"]
    )

    def explode_bins(margin: int) -> Column:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(lower / reach), F.floor(upper / reach))
        ).alias("bin")

    # Bins of `reach` characters bound the join fan-out, however many parts a document has.
    other = F.struct("start", "end", is_secret.alias("is_secret")).alias("other")
    pairs = parts.select("*", explode_bins(reach)).join(
        parts.select("key", "scope", other, explode_bins(0)), ["key", "scope", "bin"]
    )
    distance = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    is_partner = (F.col("other.is_secret") != is_secret) & distance.between(0, reach)
    # Every part matches itself in the self-join, so strong parts without a partner are retained.
    nearest = F.min(F.when(is_partner, F.struct(distance, "other.start")))
    with_partner = pairs.groupBy(*parts.columns).agg(nearest["start"].alias("partner"))
    return with_partner.filter(
        F.col("kind").isin(*STRONG_KINDS) | F.col("partner").isNotNull()
    )


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add `secrets`: the `start`, `end`, `kind`, `role` and `partner` of each reported part.

    Offsets are zero-based, end-exclusive and in code points. For an assignment they span the value.
    `partner` is the start of the nearest complementary part within `reach` characters, if any, with
    ties going to the earlier one. Parts are sorted by start, then by `ROLES` order. `name_start` is
    the start of the whole assignment for parts of kind `assign`, and null otherwise.

    Null and empty texts yield an empty array. Each row is scanned independently of its id. An
    existing `secrets` column is replaced, and other columns pass through.
    """
    kind_order = (
        F.array_position(F.lit(list(ROLES)), F.col("kind")).cast("int").alias("order")
    )
    sortable = F.struct("start", kind_order, "end", "kind", "partner", "name_start")
    parts = F.sort_array(F.collect_list(sortable))

    def to_output_struct(part: Column) -> Column:
        role = F.element_at(F.lit(list(ROLES.values())), part["order"]).alias("role")
        fields = [
            part[name].alias(name) for name in ("start", "end", "kind", "partner")
        ]
        return F.struct(*fields, role, part["name_start"].alias("name_start"))

    parts_by_key = _reported_parts(docs, reach).groupBy("key")
    findings = materialize(
        parts_by_key.agg(F.transform(parts, to_output_struct).alias("value")), "secrets"
    )
    scanned = with_lookup_column(docs, row_key(), findings, "secrets")
    return scanned.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", reach: int = 200
) -> DataFrame:
    """Replace the parts reported by `find_secrets` with `mask`, counting masks in `n_redacted`.

    Overlapping parts are merged into one mask. Texts without findings, including nulls, and all
    other columns are unchanged.
    """
    doc_window = Window.partitionBy("key").orderBy("byte_start", "byte_end")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end = F.zeroifnull(F.max("byte_end").over(preceding_window))
    parts = _reported_parts(docs, reach).withColumn("resume", previous_end)
    gap = F.when(
        F.col("byte_start") >= F.col("resume"), F.struct("resume", "byte_start")
    )
    unmasked_spans = F.struct(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("byte_end").alias("rest")
    )
    redactions = materialize(
        parts.groupBy("key").agg(unmasked_spans.alias("value")), "redactions"
    )

    # Slice by bytes: byte offsets allow direct access, while character offsets require a scan.
    spans_col = unique_column_name(docs, "kept_bytes")
    bytes_col = unique_column_name(docs, "raw_bytes")
    with_spans = with_lookup_column(docs, row_key(), redactions, spans_col).withColumn(
        bytes_col, sanitize_text().cast("binary")
    )

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(
            bytes_col, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    gaps = F.transform(
        F.col(spans_col)["gaps"],
        lambda gap: slice_bytes(gap["resume"], gap["byte_start"]),
    )
    segments = F.array_append(
        gaps, slice_bytes(F.col(spans_col)["rest"], F.octet_length(bytes_col))
    )
    redacted_columns = {
        "text": F.coalesce(F.array_join(segments, mask), "text"),
        "n_redacted": F.zeroifnull(F.array_size(F.col(spans_col)["gaps"])).cast(
            "bigint"
        ),
    }
    return with_spans.withColumns(redacted_columns).drop(spans_col, bytes_col)
