"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.corpus import deduplicate_by_id, sanitize_text
from editpulse.operators.joins import skew_aware_join
from editpulse.storage.workspace import materialize

# Inline HTML elements, which do not introduce a line break.
_INLINE_TAGS = "a|abbr|b|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|time|u"
_INVISIBLE_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    rf"|/?(?:{_INLINE_TAGS})(?:\s[^<>]*+)?>)"
)
_TAG = r"<[/!A-Za-z][^<>]*+>\s*+"

# Common HTML entities. The ampersand must come last to avoid double unescaping.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def host_of(url: Column) -> Column:
    """Extract a URL's lowercase host without the port or `www.`; null if there is no host."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]/]*\]|[^\s/?#:]*)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def visible_text(html: Column) -> Column:
    """Extract text from HTML, one line per block, excluding scripts, styles and comments."""
    text = F.regexp_replace(
        F.regexp_replace(html, _INVISIBLE_MARKUP, ""), f"{_TAG}(?:{_TAG})*+", "\n"
    )
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.btrim(text, F.lit("\n"))


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _boilerplate_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Return the `host` and `line` hash of boilerplate lines. Both counts aggregate map-side."""
    host_totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    page_lines = pages.select(
        "host", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    frequent = (
        page_lines.groupBy("host", "line").count().filter(F.col("count") >= min_pages)
    )
    # Materialise both sides so Spark can split skewed join partitions for hosts with many lines.
    counts = materialize(frequent, "recurring").join(
        materialize(host_totals, "hosts"), "host"
    )
    return counts.filter(F.col("count") / F.col("total") > max_ratio).select(
        "host", "line"
    )


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Drop lines found on more than `max_ratio` and at least `min_pages` of a host's pages.

    `pages` must have `doc_id`, `host` and `text`. Returns these columns, with the remaining lines
    in their original order, plus `n_lines` and `n_dropped`. Lines are compared within each host by
    a 64-bit hash of their trimmed content. A line counts once per page and is kept if its
    frequency is exactly `max_ratio`.

    Blank lines are neither counted nor dropped. Null text is treated as empty, and pages without a
    host keep all their lines. Rows with a null id are dropped, the rest are deduplicated by id,
    and other columns are ignored.
    """
    pages = deduplicate_by_id(
        pages.select("doc_id", "host", sanitize_text().alias("text"))
    )
    lines = F.split("text", "\n")
    hashed = pages.select(
        "doc_id", "host", F.transform(lines, _line_hash).alias("lines")
    )
    hashed = materialize(hashed, "lines")
    boilerplate = materialize(
        _boilerplate_lines(hashed, max_ratio, min_pages), "boilerplate"
    )

    exploded = hashed.select(
        "doc_id", "host", F.posexplode("lines").alias("place", "line")
    ).dropna()
    matched_lines = skew_aware_join(exploded, boilerplate, ["host", "line"])
    drop_positions = matched_lines.groupBy("doc_id").agg(
        F.collect_list("place").alias("dropped")
    )
    annotated_pages = pages.join(drop_positions, "doc_id", "left").withColumns(
        {"lines": lines, "dropped": F.coalesce("dropped", F.array())}
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    non_blank_lines = F.filter("lines", lambda line: _line_hash(line).isNotNull())
    return annotated_pages.select(
        "doc_id",
        "host",
        F.size(non_blank_lines).cast("bigint").alias("n_lines"),
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.array_join(
            F.transform(keep_positions, lambda i: F.get("lines", i)), "\n"
        ).alias("text"),
    )
