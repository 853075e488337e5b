"""Ingest of W3C extended logs: raw lines -> typed request rows.

A record's meaning depends on the latest ``#Fields:`` line before it, which
may sit far earlier in the same file or in an earlier file of the same
upload. The stages below resolve that without ever putting a whole file or
upload in one task:

1. Lines are cut into chunks of at most ``lines_per_chunk`` lines per file.
2. A small summary (one row per chunk) records the last layout line of each
   chunk; carried forward in upload order, it gives each chunk the layout in
   effect at its start (its *carry-in*).
3. A window per chunk, ordered by line number, takes the latest layout
   inside the chunk, falls back to the carry-in, and counts the rows given.
4. Row ids add that count to the number of rows in all earlier chunks.

A layout is compiled where it is declared: it becomes the positions of the
known fields, so that a record only picks its tokens. The only shuffle of raw
lines is the one that groups them by chunk; all other exchanges move one row
per chunk or per layout line. The result does not depend on the chunk size or
on how the input is split (tests run with tiny chunks to prove it).

Upload order is ``upload_id``, then ``uploaded_at``, then ``file``, then
``line_no``. Layouts carry across files of one upload but never into
another upload; files not sent as ``text/plain`` are skipped and neither set
nor clear a layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.text import ascii_lower, trim_chars
from weblens.functions.time import log_day, parse_log_time
from weblens.operators.running import last_before, sum_before
from weblens.schema import KNOWN_FIELD_NAMES, W3C_FIELDS

# Lines per chunk: bounds every per-chunk window and sets the parallelism of a
# single large file (one summary row per chunk).
LINES_PER_CHUNK = 1 << 17
TEXT_MIME = "text/plain"

# Record lines that give no row, by reason.
NO_LAYOUT = "no_layout"
NO_KNOWN_FIELD = "no_known_field"
FILE_NOT_TEXT = "file_not_text"


# ---------------------------------------------------------------------------
# Line-level stages
# ---------------------------------------------------------------------------


def scan_log_lines(lines: DataFrame, uploads: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Every raw line with its upload, numbered 1..N in upload order.

    Lines of files missing from ``uploads`` keep NULL upload fields. ``seq``
    comes from per-chunk line counts, summed over all earlier chunks.
    """
    chunked = lines.withColumn("chunk", chunk_of(lines_per_chunk))
    sizes = chunked.groupBy("file", "chunk").agg(F.count(F.lit(1)).alias("n"))
    placed = sizes.join(uploads.select("file", "upload_id", "uploaded_at"), "file", "left")
    offsets = sum_before(placed, ("uploaded_at", "upload_id", "file", "chunk"), "n", "offset")
    in_chunk = Window.partitionBy("file", "chunk").orderBy("line_no")
    return chunked.join(offsets, ["file", "chunk"]).select(
        (F.col("offset") + F.row_number().over(in_chunk)).alias("seq"),
        "file",
        "line_no",
        "line",
        "upload_id",
        "uploaded_at",
    )


def chunk_of(lines_per_chunk: int) -> Column:
    """The chunk of its file that a line belongs to."""
    return F.floor((F.col("line_no") - 1) / F.lit(lines_per_chunk)).cast("long")


def text_uploads(uploads: DataFrame) -> DataFrame:
    """Files sent as plain text (exact, case-sensitive type), with their upload order."""
    return uploads.where(F.col("mime_type") == F.lit(TEXT_MIME)).select("file", "upload_id", "uploaded_at")


def filter_text_files(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines of files uploaded as ``text/plain``; other files and unknown files are skipped."""
    return lines.join(text_uploads(uploads).select("file"), "file", "left_semi")


def line_text(line: Column | str = "line", line_no: Column | str = "line_no") -> Column:
    """A line trimmed of space, tab, CR, LF, NUL and VT, after dropping a BOM on line 1."""
    line = F.col(line) if isinstance(line, str) else line
    line_no = F.col(line_no) if isinstance(line_no, str) else line_no
    debom = F.when((line_no == 1) & line.startswith("\ufeff"), F.substr(line, F.lit(2))).otherwise(line)
    return trim_chars(debom)


def line_kind(text: Column | str = "text") -> Column:
    """``blank``, ``fields`` (a ``#Fields:`` line in any letter case), ``directive`` or ``record``."""
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text == "", F.lit("blank"))
        .when(ascii_lower(F.substring(text, 1, 8)) == "#fields:", F.lit("fields"))
        .when(text.startswith("#"), F.lit("directive"))
        .otherwise(F.lit("record"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, text, kind`` for every line."""
    text = line_text()
    return lines.select("file", "line_no", text.alias("text")).withColumn("kind", line_kind())


def field_list(text: Column | str = "text") -> Column:
    """Field names of a ``#Fields:`` line: the rest after 8 characters, split on white space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.substr(text, F.lit(9)), r"\s+"), "")


def extract_field_layouts(lines: DataFrame) -> DataFrame:
    """``file, line_no, fields`` for each ``#Fields:`` line of any file; an empty list clears the layout."""
    classified = classify_lines(lines)
    return classified.where(F.col("kind") == "fields").select("file", "line_no", field_list().alias("fields"))


# ---------------------------------------------------------------------------
# Layout carry and row numbering
# ---------------------------------------------------------------------------


def field_positions(fields: Column) -> Column:
    """A layout compiled for use: for each known field the last position of its exact name, 0 if it is missing.

    An empty layout, which clears the one before it, gives an empty array.
    """
    known = F.array(*[F.lit(name) for name in KNOWN_FIELD_NAMES])
    from_end = lambda name: F.array_position(F.reverse(fields), name)
    place = lambda name: F.when(from_end(name) > 0, F.size(fields) + 1 - from_end(name)).otherwise(0)
    places = F.transform(known, place).cast("array<int>")
    return F.when(F.size(fields) > 0, places).when(fields.isNotNull(), F.array().cast("array<int>"))


def chunk_layouts(
    lines: DataFrame, uploads: DataFrame, lines_per_chunk: int, initial_layouts: DataFrame | None = None
) -> DataFrame:
    """One row per chunk of the accepted files, with the layout in effect at its start.

    Columns: ``upload_id, uploaded_at, file, chunk, carry_fields``, and
    ``carry_anchor``, the latest ``#Fields:`` line earlier in the same file.
    """
    chunk = chunk_of(lines_per_chunk).alias("chunk")
    layout_lines = lines.where(F.contains("line", F.lit("#"))).select("file", chunk, "line_no", line_text().alias("text"))
    layout_lines = layout_lines.where(line_kind() == "fields").select("file", "chunk", "line_no", field_list().alias("fields"))
    last_line = layout_lines.groupBy("file", "chunk").agg(F.max("line_no").alias("line_no"))
    last = layout_lines.join(last_line, ["file", "chunk", "line_no"])

    chunks = lines.select("file", chunk).distinct().join(text_uploads(uploads), "file").join(last, ["file", "chunk"], "left")
    found = F.when(F.col("line_no").isNotNull(), F.struct("upload_id", "file", "line_no", "fields"))
    marked = chunks.select("upload_id", "uploaded_at", "file", "chunk", found.alias("layout"))
    carried = last_before(marked, ("upload_id", "uploaded_at", "file", "chunk"), "layout", "carried")
    same_upload = F.coalesce(F.col("carried.upload_id") == F.col("upload_id"), F.lit(False))
    carry_fields = F.when(same_upload, F.col("carried.fields"))
    if initial_layouts is not None:
        carried = carried.join(initial_layouts.select("upload_id", F.col("fields").alias("initial")), "upload_id", "left")
        carry_fields = carry_fields.otherwise(F.col("initial"))
    return carried.select(
        "upload_id", "uploaded_at", "file", "chunk", carry_fields.alias("carry_fields"),
        F.when(F.col("carried.file") == F.col("file"), F.col("carried.line_no")).alias("carry_anchor"),
    )


def resolve_layouts(
    lines: DataFrame,
    uploads: DataFrame,
    lines_per_chunk: int = LINES_PER_CHUNK,
    initial_layouts: DataFrame | None = None,
) -> DataFrame:
    """Every line of the accepted files with the layout in effect for it.

    ``initial_layouts`` (``upload_id, fields``) gives the layout already in
    effect before these lines, per upload -- used when an upload's files
    arrive over several streaming batches.

    Columns: ``upload_id, uploaded_at, file, chunk, line_no, line, text, kind,
    fields`` (layout in effect, NULL when none), ``positions`` (the same,
    compiled), ``anchor`` (line number of the latest ``#Fields:`` line earlier in
    the same file, NULL when the layout came from before the file),
    ``drop_reason`` (NULL for a record that gives a row, else why it gives none;
    NULL for non-records too) and ``row_in_chunk`` (rows given by the chunk up to
    this line).
    """
    chunks = chunk_layouts(lines, uploads, lines_per_chunk, initial_layouts)
    chunks = chunks.withColumn("carry_positions", field_positions(F.col("carry_fields")))
    classified = lines.select("file", chunk_of(lines_per_chunk).alias("chunk"), "line_no", "line", line_text().alias("text"))
    classified = classified.withColumn("kind", line_kind())
    is_fields = F.col("kind") == "fields"
    so_far = Window.partitionBy("file", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = lambda value: F.last(F.when(is_fields, value), ignorenulls=True).over(so_far)
    resolved = classified.join(chunks, ["file", "chunk"]).select(
        "upload_id",
        "uploaded_at",
        "file",
        "chunk",
        "line_no",
        "line",
        "text",
        "kind",
        F.coalesce(latest(field_list()), "carry_fields").alias("fields"),
        F.coalesce(latest(field_positions(field_list())), "carry_positions").alias("positions"),
        F.coalesce(latest(F.col("line_no")), "carry_anchor").alias("anchor"),
    )
    reason = (
        F.when(F.col("kind") != "record", F.lit(None).cast("string"))
        .when(F.col("positions").isNull() | (F.size("positions") == 0), F.lit(NO_LAYOUT))
        .when(F.array_max("positions") == 0, F.lit(NO_KNOWN_FIELD))
    )
    resolved = resolved.withColumn("drop_reason", reason)
    gives_row = (F.col("kind") == "record") & F.col("drop_reason").isNull()
    return resolved.withColumn("row_in_chunk", F.count_if(gives_row).over(so_far))


def attach_field_layout(resolved: DataFrame) -> DataFrame:
    """Records with a non-empty layout in effect: ``file, line_no, text, fields``."""
    return resolved.where(
        (F.col("kind") == "record") & F.col("fields").isNotNull() & (F.size("fields") > 0)
    ).select("file", "line_no", "text", "fields")


def map_fields(records: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus one raw token column per known field.

    A field's value is the token at its position in the layout; ``-`` when the
    line is too short; NULL when the layout lacks it. One pass over the positions
    picks all tokens of a line, which is split once.
    """
    pick = lambda tokens: lambda p: F.when(p > 0, F.coalesce(F.get(tokens, p - 1), F.lit("-")))
    split = F.array(F.split("text", r"\s+"))  # in an array, so that the inner function does not split anew for each field
    tokens = F.get(F.transform(split, lambda tokens: F.transform("positions", pick(tokens))), F.lit(0))
    picked = records.select(*keep, tokens.alias("_tokens"))
    return picked.select(*keep, *[F.get("_tokens", F.lit(i)).alias(column) for i, (_, column) in enumerate(W3C_FIELDS)])


def map_log_fields(resolved: DataFrame) -> DataFrame:
    """Records that give a row, with each known field's raw token."""
    return map_fields(rows_of(resolved), "file", "line_no")


def rows_of(resolved: DataFrame) -> DataFrame:
    """Records that give a row (a layout naming at least one known field)."""
    return resolved.where((F.col("kind") == "record") & F.col("drop_reason").isNull())


def merged_date(date_part: Column | str = "date_part", time_part: Column | str = "time_part") -> Column:
    """``date time`` when both are present, the one present otherwise, NULL when neither."""
    d = F.col(date_part) if isinstance(date_part, str) else date_part
    t = F.col(time_part) if isinstance(time_part, str) else time_part
    return F.when(d.isNotNull() & t.isNotNull(), F.concat(d, F.lit(" "), t)).otherwise(F.coalesce(d, t))


def merge_date_time(mapped: DataFrame) -> DataFrame:
    """``file, line_no, date, ts, log_day`` of mapped records."""
    return conform(mapped, "file", "line_no").select("file", "line_no", "date", "ts", "log_day")


def _int_token(c: str) -> Column:
    tok = F.col(c)
    return F.when(tok.rlike(r"^[+-]?[0-9]+\z"), tok.try_cast("int"))


def _duration_token(c: str) -> Column:
    tok = F.col(c)
    return F.when(tok.isNull(), F.lit(None).cast("double")).when(
        tok.rlike(r"^[0-9]+(\.[0-9]+)?\z"), tok.try_cast("double")
    ).otherwise(F.lit(0.0))


TOKEN_COLUMNS = tuple(column for _, column in W3C_FIELDS)


def conform(mapped: DataFrame, *keep: str) -> DataFrame:
    """Typed log columns (``date`` … ``log_day``) from raw token columns, plus ``keep``.

    ``date`` is merged once and then parsed; port, status and sub-status
    become int only for an optional sign and ASCII digits in int range;
    duration is a number for digits with an optional fraction, else 0.0.
    """
    dated = mapped.select(*keep, *TOKEN_COLUMNS, merged_date().alias("date"))
    return dated.select(
        "date",
        F.col("server"),
        F.col("method"),
        F.col("request"),
        F.col("param"),
        _int_token("port").alias("port"),
        F.col("user"),
        F.col("client"),
        F.col("agent"),
        F.col("referer"),
        _int_token("status").alias("status"),
        _int_token("substatus").alias("substatus"),
        F.col("win32"),
        _duration_token("duration").alias("duration"),
        parse_log_time("date").alias("ts"),
        log_day("date").alias("log_day"),
        *keep,
    )


def conform_log_schema(mapped: DataFrame) -> DataFrame:
    """Mapped records fitted to the fixed typed schema, with ``file, line_no``."""
    return conform(mapped, "file", "line_no")


ORDER_COLUMNS = ("upload_id", "uploaded_at", "file", "chunk", "line_no", "row_in_chunk")


def number_rows(rows: DataFrame, per_upload: bool = False) -> DataFrame:
    """Add ``id`` 1..N in upload order to rows carrying :data:`ORDER_COLUMNS`; ``per_upload`` restarts at 1 for each.

    A row's place in its chunk is known already; the rows of all earlier chunks
    are added to it. ``rows`` is read twice (counts, then ids), so pass a stored
    table -- see ``weblens.staging.stage`` -- rather than a long lineage.
    """
    order = ("upload_id", "uploaded_at", "file", "chunk")
    counts = rows.groupBy(*order).agg(F.max("row_in_chunk").alias("n"))
    offsets = sum_before(counts, order, "n", "id_offset")
    if per_upload:
        first = F.min("id_offset").over(Window.partitionBy("upload_id"))
        offsets = offsets.withColumn("id_offset", F.col("id_offset") - first)
    numbered = rows.join(offsets.select("file", "chunk", "id_offset"), ["file", "chunk"])
    return numbered.withColumn("id", F.col("id_offset") + F.col("row_in_chunk")).drop("id_offset")


def typed_rows(resolved: DataFrame) -> DataFrame:
    """Typed log rows of the records that give one, with :data:`ORDER_COLUMNS`."""
    return conform(map_fields(rows_of(resolved), *ORDER_COLUMNS), *ORDER_COLUMNS)


def typed_records(resolved: DataFrame) -> DataFrame:
    """Every record line with its ``drop_reason`` (NULL when it gives a row) and typed columns.

    Staging this once serves both the numbered rows and the manifest.
    """
    records = resolved.where(F.col("kind") == "record")
    return conform(map_fields(records, *ORDER_COLUMNS, "drop_reason"), *ORDER_COLUMNS, "drop_reason")


def manifest_from_records(records: DataFrame, uploads: DataFrame) -> DataFrame:
    """:func:`ingest_manifest` computed from :func:`typed_records` output."""
    per_file = records.groupBy("file").agg(
        F.count_if(F.col("drop_reason").isNull()).alias("rows"),
        F.count_if(F.col("drop_reason").isNotNull()).alias("dropped"),
    )
    return _manifest(per_file, uploads)


def assign_row_ids(resolved: DataFrame) -> DataFrame:
    """Typed rows with ``id`` 1..N in upload order (lazy; see :func:`number_rows`)."""
    return number_rows(typed_rows(resolved))


LOG_OUTPUT = (
    "id", "date", "server", "method", "request", "param", "port", "user", "client", "agent",
    "referer", "status", "substatus", "win32", "duration", "ts", "log_day",
)


def ingest_w3c_logs(lines: DataFrame, uploads: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Typed request rows of all accepted files, ids 1..N in upload order (lazy)."""
    numbered = assign_row_ids(resolve_layouts(lines, uploads, lines_per_chunk))
    return numbered.select(*LOG_OUTPUT)


def ingest_with_lineage(lines: DataFrame, uploads: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Typed rows with ``file``, ``line_no`` and ``upload_id`` kept, without ids."""
    resolved = resolve_layouts(lines, uploads, lines_per_chunk)
    return conform(map_fields(rows_of(resolved), "file", "line_no", "upload_id"), "file", "line_no", "upload_id")


# ---------------------------------------------------------------------------
# Reports about the load itself
# ---------------------------------------------------------------------------


def ingest_manifest(resolved: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per uploaded file: accepted, rows given and records dropped (0 and 0 when not accepted)."""
    per_file = resolved.groupBy("file").agg(
        F.count_if((F.col("kind") == "record") & F.col("drop_reason").isNull()).alias("rows"),
        F.count_if(F.col("drop_reason").isNotNull()).alias("dropped"),
    )
    return _manifest(per_file, uploads)


def _manifest(per_file: DataFrame, uploads: DataFrame) -> DataFrame:
    accepted = F.coalesce(F.col("mime_type") == F.lit(TEXT_MIME), F.lit(False))
    return uploads.join(per_file, "file", "left").select(
        "file",
        "upload_id",
        accepted.alias("accepted"),
        F.when(accepted, F.coalesce("rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
        F.when(accepted, F.coalesce("dropped", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("dropped"),
    )


def quarantine_rejected_lines(lines: DataFrame, uploads: DataFrame, resolved: DataFrame) -> DataFrame:
    """Non-blank, non-``#`` lines that gave no row: ``file, line_no, line, reason``."""
    text_files = text_uploads(uploads).select("file")
    skipped = (
        lines.join(text_files, "file", "left_anti")
        .where(line_kind(line_text()) == "record")
        .select("file", "line_no", "line", F.lit(FILE_NOT_TEXT).alias("reason"))
    )
    dropped = resolved.where(F.col("drop_reason").isNotNull()).select(
        "file", "line_no", "line", F.col("drop_reason").alias("reason")
    )
    return skipped.unionByName(dropped)


def layout_inventory(resolved: DataFrame) -> DataFrame:
    """Runs of records sharing one layout line, per accepted file.

    A run starts at the file's first record and after every ``#Fields:``
    line. ``fields`` is NULL when no layout is in effect; ``inherited`` marks
    the run whose layout came from an earlier file of the upload.
    """
    records = resolved.where(F.col("kind") == "record").withColumn(
        "layout", F.when(F.size("fields") > 0, F.col("fields"))
    )
    runs = records.groupBy("file", "anchor", "layout").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).alias("records"),
    )
    return runs.select(
        "file",
        "first_line",
        "last_line",
        F.col("layout").alias("fields"),
        "records",
        (F.col("anchor").isNull() & F.col("layout").isNotNull()).alias("inherited"),
    )


def upload_outcomes(resolved: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per upload: files, accepted files, rows it gives, apply order and outcome.

    Uploads are applied in order of their last arrival time (ties by id);
    an upload giving no row is ``refused``, any other ``replaced``.
    """
    return manifest_outcomes(ingest_manifest(resolved, uploads), uploads)


def manifest_outcomes(manifest: DataFrame, uploads: DataFrame) -> DataFrame:
    """:func:`upload_outcomes` of the uploads whose files ``manifest`` describes."""
    files = manifest.select("file", "accepted", "rows")
    per_upload = uploads.join(files, "file").groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("accepted").alias("accepted_files"),
        F.sum("rows").cast("long").alias("rows"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
    order = Window.orderBy("last_uploaded_at", "upload_id")
    return per_upload.select(
        "upload_id",
        F.row_number().over(order).cast("long").alias("seq"),
        "files",
        "accepted_files",
        "rows",
        F.when(F.col("rows") > 0, F.lit("replaced")).otherwise(F.lit("refused")).alias("outcome"),
        "last_uploaded_at",
    )


def latest_loaded_upload(outcomes: DataFrame) -> int | None:
    """The upload a full replacement keeps: latest arrival among uploads giving rows (ties to the larger id)."""
    best = (
        outcomes.where(F.col("rows") > 0)
        .orderBy(F.col("last_uploaded_at").desc(), F.col("upload_id").desc())
        .select("upload_id")
        .limit(1)
        .collect()
    )
    return best[0][0] if best else None


def final_layouts(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """``upload_id, fields``: the layout in effect after the last accepted line of each upload.

    Only uploads with a ``#Fields:`` line among ``lines`` appear; reads the
    layout lines alone, which are few.
    """
    fields = (
        lines.join(text_uploads(uploads), "file")
        .withColumn("text", line_text())
        .where(line_kind() == "fields")
        .select("upload_id", F.struct("uploaded_at", "file", "line_no").alias("at"), field_list().alias("fields"))
    )
    return fields.groupBy("upload_id").agg(F.max_by("fields", "at").alias("fields"))
