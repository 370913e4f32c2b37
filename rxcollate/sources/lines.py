"""Raw snapshot lines: attach file provenance and parse the published layouts.

``snapshot_lines`` holds one row per line of a landed file (file_id, line_no,
line bytes) and is by far the largest table. These functions only add column
expressions to it and join it to the (small) manifest, so the scan stays a
single pruned Parquet read; no per-row Python runs.

Copies of a line (same file_id, line_no and bytes) are not removed here: every
consumer either deduplicates on parsed fields anyway (keep-first within a
year) or removes copies on its own key, which saves a shuffle of the whole
line table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcollate.functions.text import FIELD_PAD_CHARS, clean_field, has_other_pads, null_tokens, rtrim_rest
from rxcollate.rules import (
    FIXED_WIDTH_LAYOUTS,
    NULL_TOKENS,
    PRODUCT_HEADER_FIELDS,
    PRODUCT_POSITIONS,
)

PROVENANCE = ("file_id", "line_no", "year", "manifest_pos")

# Widest product layout position used (0-based) plus one.
PRODUCT_FIELD_SLOTS = 18


def files_for(catalog: DataFrame, layouts: Iterable[str]) -> DataFrame:
    """Catalog rows of files read with one of the given layouts."""
    return catalog.where((F.col("action") == "read") & F.col("layout").isin(*list(layouts)))


def lines_of(catalog_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given catalog files, with year, manifest position and layout.

    The manifest side is one row per file, small next to the lines, so it is broadcast. A
    shuffle on the files would put all lines of a file into one task.
    """
    meta = catalog_files.select("file_id", "year", "manifest_pos", "layout", "kind", "capture_ts")
    return lines.join(F.broadcast(meta), "file_id")


def lines_near(catalog_files: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines whose file ids lie between those of a year's first and last given file.

    These are all lines of the given files, and maybe some of others. Files of a year lie close
    together in the line table, so most of its other parts are skipped unread.
    """
    spans = catalog_files.groupBy("year").agg(F.min("file_id").alias("first"), F.max("file_id").alias("last"))
    near = F.lit(False)
    for span in spans.collect():  # a row per capture year
        near = near | F.col("file_id").between(span["first"], span["last"])
    return lines.where(near)


def ascii_text(line: Column | str = "line") -> Column:
    """Line bytes as text (fixed-width files are ASCII)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.cast("string")


def latin1_text(line: Column | str = "line") -> Column:
    """Line bytes decoded as Latin-1, without a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    text = F.decode(c, "ISO-8859-1")
    # The pattern searches the whole line, and can match only where one of its line ends is last.
    last = F.substring(c, -1, 1).isin(*[F.lit(end) for end in (b"\r", b"\n", b"\x85")])
    return F.when(last, F.regexp_replace(text, "\r$", "")).otherwise(text)


def is_blank(text: Column | str) -> Column:
    """True when the line holds nothing but space, tab, CR and LF."""
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(F.translate(t, "\t\r\n", "   ")) == ""


def has_text(line: str, pads: str) -> Column:
    """True when the line's bytes hold anything but the ASCII characters ``pads``.

    Cheap, because Spark tests it on the lines of all files, before it selects the files.
    """
    return F.ltrim(ascii_text(line), F.lit(pads)) != ""


def fixed_width_fields(
    text: Column | str, fields: Sequence[tuple[str, int]], tokens: Iterable[str] = NULL_TOKENS
) -> list[Column]:
    """One cleaned column per ``(name, width)`` field, sliced by character position."""
    t = F.col(text) if isinstance(text, str) else text
    tokens = tuple(tokens)
    out, pos = [], 1
    for name, width in fields:
        out.append(clean_field(F.substring(t, pos, width), tokens).alias(name))
        pos += width
    return out


def parse_fixed_width(
    catalog: DataFrame,
    lines: DataFrame,
    layout: str,
    fields: Sequence[tuple[str, int]] | None = None,
    tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse every non-blank line of the files read with ``layout``.

    Returns provenance columns (file_id, line_no, year, manifest_pos) and one
    string column per field: trimmed of space, tab, CR and LF, blanks and
    missing-value tokens NULL. Names longer than their field are cut at its width.
    """
    fields = fields if fields is not None else FIXED_WIDTH_LAYOUTS[layout]
    src = lines_of(files_for(catalog, [layout]), lines).withColumn("_text", ascii_text("line"))
    return parsed_barrier(
        src.where(~is_blank("_text")), [*PROVENANCE, *fixed_width_fields("_text", fields, tokens)]
    )


def parse_listings(
    catalog: DataFrame,
    lines: DataFrame,
    layouts: Sequence[str],
    tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse listings files of several layouts into one table.

    Layouts may differ in fields (the wide mid-era layout has ``x``); a field
    absent from a layout is NULL. All layouts share one scan of the lines.
    """
    src = lines_of(files_for(catalog, layouts), lines).withColumn("text", ascii_text("line"))
    src = src.where(~is_blank("text")).select(*PROVENANCE, "layout", "text")
    return parse_line_dictionary(src, layouts, tokens)


def layout_fields(layouts: Sequence[str]) -> list[str]:
    """The names of all fields of the given layouts, each once."""
    return list(dict.fromkeys(name for layout in layouts for name, _ in FIXED_WIDTH_LAYOUTS[layout]))


def layout_spans(layouts: Sequence[str], fields: Sequence[str]) -> Column:
    """First position and width of each of ``fields`` in a row's layout (column ``layout``), one
    after the other in an array; NULL for fields that the layout lacks."""
    spans = []
    for layout in layouts:
        found, pos = {}, 1
        for name, width in FIXED_WIDTH_LAYOUTS[layout]:
            found[name] = (pos, width)
            pos += width
        numbers = [n for name in fields for n in found.get(name, (None, None))]
        spans += [F.lit(layout), F.array(*[F.lit(n).cast("int") for n in numbers])]
    return F.try_element_at(F.create_map(*spans), F.col("layout"))


def fixed_width_lines(catalog: DataFrame, lines: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Provenance, layout and ``text`` of every non-blank line of the given fixed-width layouts.

    ``text`` has no white space at its end, which no field would keep: lines that differ
    only in a carriage return or stripped blanks are equal.
    """
    rows = lines_of(files_for(catalog, layouts), lines).where(has_text("line", FIELD_PAD_CHARS))
    text = F.rtrim(ascii_text("line")).alias("text")  # of spaces only, which is much faster
    return rows.select(*PROVENANCE, "layout", text).withColumn("text", rtrim_rest("text"))


def parse_line_dictionary(
    found: DataFrame, layouts: Sequence[str], tokens: Iterable[str] = NULL_TOKENS, fields: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``text`` by the cleaned ``fields`` (default: all) of each row's layout; other columns stay."""
    kept, tokens = [c for c in found.columns if c != "text"], tuple(tokens)
    fields = fields or layout_fields(layouts)
    rows = found.select(*kept, "text", layout_spans(layouts, fields).alias("_spans"), has_other_pads("text").alias("_pads"))

    def cut(i: int) -> Column:
        field = F.substring("text", F.get("_spans", F.lit(2 * i)), F.get("_spans", F.lit(2 * i + 1)))
        return F.when(F.col("_pads"), F.btrim(field, F.lit(FIELD_PAD_CHARS))).otherwise(F.trim(field))

    return cleaned_fields(rows, kept, {name: cut(i) for i, name in enumerate(fields)}, tokens)


def cleaned_fields(
    rows: DataFrame, kept: Sequence[str], fields: Mapping[str, Column], tokens: Iterable[str]
) -> DataFrame:
    """The columns ``kept`` and ``fields``, with missing-value tokens NULL, behind a barrier.

    Each step has columns of its own, so that the next can name them often without repeating it.
    """
    rows = rows.select(*kept, *[value.alias(f"_cut_{name}") for name, value in fields.items()])
    rows = rows.select(*kept, *[null_tokens(f"_cut_{name}", tokens).alias(f"_values_{name}") for name in fields])
    return parsed_barrier(rows, [*kept, *[F.col(f"_values_{name}").alias(name) for name in fields]])


# ---------------------------------------------------------------- products


def product_lines(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of product files, decoded from Latin-1 as ``text``."""
    return lines_of(files_for(catalog, ["product"]), lines).withColumn(
        "text", latin1_text("line")
    )


def product_layout_sniff(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product file: field count of its first line, chosen layout and header flag.

    The first line is the one with the lowest line_no. ``layout`` is ``16``,
    ``17`` or ``other`` and selects the column positions; the line is a header
    when its first field is exactly one of the known header names.
    """
    # The lowest line number needs no text; only those lines are then read and decoded.
    products = files_for(catalog, ["product"])
    lowest = lines_of(products, lines).groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    first = (
        lines.join(F.broadcast(lowest), ["file_id", "line_no"])  # a row per product file
        .select("file_id", F.col("line_no").alias("first_line_no"), latin1_text("line").alias("_first"))
        .dropDuplicates(["file_id"])
    )
    parts = F.split("_first", "\t", -1)
    fields = F.size(parts)
    return first.select(
        "file_id",
        fields.cast("int").alias("fields"),
        F.when(fields == 16, "16").when(fields == 17, "17").otherwise("other").alias("layout"),
        F.get(parts, 0).isin(*PRODUCT_HEADER_FIELDS).alias("header"),
        "first_line_no",
    )


def product_fields(rows: DataFrame, tokens: Iterable[str]) -> DataFrame:
    """Replace ``line`` and ``layout`` by the columns ``PRODUCT_FIELDS``, taken from their positions in the layout.

    Lines holding a double quote go through the CSV parser (quoted fields may
    contain tabs; doubled quotes stand for one); all others are split on tabs,
    which is several times faster.
    """
    kept = [c for c in rows.columns if c not in ("line", "layout")]
    schema = ", ".join(f"c{i} STRING" for i in range(PRODUCT_FIELD_SLOTS))
    rec = F.from_csv(
        F.when(F.contains("_text", F.lit('"')), F.col("_text")), schema,
        {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""},
    )
    quoted = F.array(*[F.col("_rec")[f"c{i}"] for i in range(PRODUCT_FIELD_SLOTS)])
    positions = [x for k, v in PRODUCT_POSITIONS.items() for x in (F.lit(k), F.array(*[F.lit(p).cast("int") for p in v]))]
    rows = rows.select(*kept, "layout", latin1_text("line").alias("_text")).withColumn("_rec", rec)
    rows = rows.select(
        *kept, F.try_element_at(F.create_map(*positions), F.col("layout")).alias("_own"),
        F.when(F.col("_rec").isNotNull(), quoted).otherwise(F.split("_text", "\t", -1)).alias("_fields"),
    )
    found = {name: F.get("_fields", F.get("_own", F.lit(i))) for i, name in enumerate(PRODUCT_FIELDS)}
    return cleaned_fields(rows, kept, found, tokens)


PRODUCT_FIELDS = ("ndc", "proprietary_name", "name", "ingredient", "amount", "unit", "schedule")


def parse_products(
    catalog: DataFrame, lines: DataFrame, tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Raw product rows: provenance plus the seven fields picked by the file's layout.

    Values are exactly as published (no upper-casing or code formatting yet),
    with missing-value tokens NULL. The header line and blank lines are skipped.
    """
    tokens = tuple(tokens)
    sniff = product_layout_sniff(catalog, lines)
    # A row per product file. By a shuffle on the few files, whole files would meet in a few tasks.
    src = lines_of(files_for(catalog, ["product"]), lines).drop("layout").join(F.broadcast(sniff), "file_id")
    src = src.where(
        ~(F.col("header") & (F.col("line_no") == F.col("first_line_no")))
        & has_text("line", " \r")
    )
    # Product files lie side by side in the line table, so a few tasks read nearly all of their
    # lines. Parsing takes far longer than reading; all tasks should share it.
    src = src.select(*PROVENANCE, "layout", "line").repartition("file_id", "line_no")
    return product_fields(src, tokens)


def parsed_barrier(df: DataFrame, columns, keep=()) -> DataFrame:
    """Project ``columns`` behind a one-row generator; ``keep`` columns pass through.

    Later filters on the parsed fields cannot be pushed below a generator, so
    the optimizer does not copy the (expensive) parsing expression into every
    predicate that uses a parsed field; each line is parsed exactly once.
    Columns in ``keep`` stay the input's own columns, so a partitioning on
    them is still known after the barrier.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))
