"""Parse delivered client files (raw semicolon-delimited lines) into typed client rows.

A delivery is the set of lines sharing ``file_name`` and ``received_at``; its line 1
is the header. Columns are bound by header name, so files may order them freely.
Every delivered line ends up in exactly one place: the header of a delivery whose
header is valid, a loaded client row, or the quarantine with the first reason
that applies.

Everything is built-in column expressions (split, trim, regex tests, try_cast,
array functions), so no Python runs per line. The only join attaches each line
to its delivery's header: one row per delivery, broadcast when the number of
deliveries is under a checked bound, otherwise a shuffle join salted on the line
number so that a single huge delivery is split over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk import schema

DELIVERY_KEYS = ["file_name", "received_at"]
LINE_KEYS = ["file_name", "line_no", "received_at"]

# Line statuses besides the quarantine reasons.
HEADER = "header"
LOADED = "loaded"
WAITING = "waiting"

# Quarantine reasons, in the order they are tested.
BAD_HEADER = "bad_header"
BLANK = "blank"
HEADER_REPEAT = "header_repeat"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

DELIMITER = ";"
BYTE_ORDER_MARK = "\ufeff"

# Accepted spellings of numbers: integers are an optional sign and digits; reals may
# add a fraction after '.' and an exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
REAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Deliveries are broadcast to the line scan up to this many; beyond it, shuffle join.
MAX_BROADCAST_DELIVERIES = 200_000
# Salts of the shuffle join, so a single huge delivery spreads over this many tasks.
JOIN_SALTS = 16


@dataclass
class ParsedDeliveries:
    """Every delivered line with its status, and the typed columns of loaded lines."""

    lines: DataFrame

    @property
    def loaded(self) -> DataFrame:
        return self.lines.where(F.col("status") == LOADED).select(
            *LINE_KEYS, *schema.CLIENT_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.where(~F.col("status").isin(LOADED, HEADER, WAITING)).select(
            *LINE_KEYS, "line", F.col("status").alias("reason")
        )

    def written(self, path: str) -> "ParsedDeliveries":
        """Write the classified lines once, so loaded rows and quarantine share one parse."""
        self.lines.write.mode("errorifexists").parquet(path)
        return ParsedDeliveries(self.lines.sparkSession.read.parquet(path))


def empty_loaded(spark, columns: list[str] | None = None) -> DataFrame:
    """An empty frame shaped like loaded delivery rows."""
    cols = columns or schema.CLIENT_COLUMNS
    fields = [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *[T.StructField(c, schema.CLIENT_TYPES.get(c, T.DoubleType())) for c in cols],
    ]
    return spark.createDataFrame([], T.StructType(fields))


def _strip_carriage_return(c: Column) -> Column:
    """Drop one trailing carriage return (plain string functions, no regex)."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def _strip_bom(c: Column) -> Column:
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, F.lit(2), F.length(c))).otherwise(c)


def _clean_cell(c: Column) -> Column:
    """Trim spaces, drop one enclosing pair of double quotes; empty becomes null."""
    t = F.trim(c)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    unquoted = F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)
    return F.when(unquoted == "", F.lit(None).cast("string")).otherwise(unquoted)


# Kind of each column's values: 0 int, 1 bigint, 2 double.
_KINDS = {T.IntegerType: 0, T.LongType: 1, T.DoubleType: 2}


def _valid_value(cell: Column, kind: Column) -> Column:
    """True when the cleaned cell is null or a number of the column's kind."""
    integer = cell.rlike(INTEGER_PATTERN)
    return cell.isNull() | (
        F.when(kind == 0, integer & cell.try_cast("int").isNotNull())
        .when(kind == 1, integer & cell.try_cast("bigint").isNotNull())
        .otherwise(cell.rlike(REAL_PATTERN) & cell.try_cast("double").isNotNull())
    )


def headers(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per delivery: its header text, whether it binds, and column positions."""
    cols = columns or schema.CLIENT_COLUMNS
    header = _strip_bom(_strip_carriage_return(F.col("line")))
    names = F.split(F.col("_header"), DELIMITER, -1)
    expected = F.array_sort(F.array(*[F.lit(c) for c in cols]))
    header_ok = (F.size(names) == len(cols)) & (F.array_sort(names) == expected)
    return (
        lines.where(F.col("line_no") == 1)
        .select(*DELIVERY_KEYS, header.alias("_header"))
        .select(
            *DELIVERY_KEYS, "_header", header_ok.alias("_header_ok"),
            *[F.array_position(names, c).cast("int").alias(f"_p{i}") for i, c in enumerate(cols)],
        )
    )


def parse(lines: DataFrame, columns: list[str] | None = None,
          max_broadcast: int = MAX_BROADCAST_DELIVERIES,
          header_lines: DataFrame | None = None,
          n_deliveries: int | None = None,
          missing_header: str = BAD_HEADER) -> ParsedDeliveries:
    """Classify every delivered line and type the valid ones.

    ``lines`` has file_name, line_no, line and received_at. The result keeps every
    input line with a ``status``: 'header', 'loaded' or the quarantine reason.
    Headers come from the line-1 rows of ``header_lines`` when given (for lines
    whose header arrived earlier), else from ``lines`` itself. ``n_deliveries``,
    when the caller knows a bound on it, saves counting the headers before
    choosing between a broadcast and a shuffle join. Lines of a delivery without any
    header get the status ``missing_header``; a stream, where it may still arrive, sets WAITING.
    """
    cols = columns or schema.CLIENT_COLUMNS
    types = {c: schema.CLIENT_TYPES.get(c, T.DoubleType()) for c in cols}
    hdr = headers(lines if header_lines is None else header_lines, cols)
    if n_deliveries is None:
        n_deliveries = hdr.count()
    if n_deliveries <= max_broadcast:
        joined = lines.select(*LINE_KEYS, "line").join(F.broadcast(hdr), DELIVERY_KEYS, "left")
    else:
        # Too many deliveries to broadcast: shuffle join, salted so that one huge
        # delivery is spread over JOIN_SALTS tasks (its header row is copied to each).
        salted_lines = lines.select(*LINE_KEYS, "line").withColumn(
            "_salt", F.pmod(F.xxhash64("line_no"), F.lit(JOIN_SALTS)).cast("int")
        )
        salted_hdr = hdr.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1))))
        joined = salted_lines.join(salted_hdr, [*DELIVERY_KEYS, "_salt"], "left").drop("_salt")

    # Cells are handled as one array, in the target column order, so that the
    # classification stays a compact expression even where the optimizer inlines it
    # into a pushed-down filter.
    text = _strip_carriage_return(F.col("line"))
    fields = F.split(text, DELIMITER, -1)
    positions = F.array(*[F.col(f"_p{i}") for i in range(len(cols))])
    kinds = F.array(*[F.lit(_KINDS[type(types[c])]) for c in cols])
    staged = joined.select(
        *LINE_KEYS, "line",
        F.coalesce(F.col("_header_ok"), F.lit(False)).alias("_header_ok"),
        F.col("_header"),
        text.alias("_text"),
        fields.alias("_fields"),
        positions.alias("_positions"),
    )
    cells = F.when(
        F.col("_header_ok"),
        F.transform("_positions", lambda p: _clean_cell(
            F.when(p > 0, F.try_element_at(F.col("_fields"), p))
        )),
    )
    with_cells = staged.select(
        *LINE_KEYS, "line", "_header_ok", "_header", "_text", "_fields", cells.alias("_cells"),
    )
    valid = F.forall(F.zip_with("_cells", kinds, _valid_value), lambda ok: ok)
    if schema.ID in cols:
        valid = valid & F.get(F.col("_cells"), cols.index(schema.ID)).isNotNull()

    status = (
        F.when(F.col("_header").isNull(), F.lit(missing_header))
        .when(~F.col("_header_ok"), F.lit(BAD_HEADER))
        .when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("_text").rlike(r"^\s*$"), F.lit(BLANK))
        .when(_strip_bom(F.col("_text")) == F.col("_header"), F.lit(HEADER_REPEAT))
        .when(F.size("_fields") != len(cols), F.lit(FIELD_COUNT))
        .when(~valid, F.lit(BAD_VALUE))
        .otherwise(F.lit(LOADED))
    )
    # The status is produced by a one-row generator: filters on it (such as
    # ``loaded`` below) cannot be pushed beneath a generator's output, so the
    # cells and their checks are computed once per line instead of being inlined
    # into a pushed-down filter.
    classified = with_cells.select(
        *LINE_KEYS, "line", "_header_ok", "_cells",
        F.inline(F.array(F.struct(status.alias("status")))),
    )
    loaded = F.col("status") == LOADED
    out = classified.select(
        *LINE_KEYS, "line", "status", F.col("_header_ok").alias("header_ok"),
        *[
            F.when(loaded, F.get(F.col("_cells"), i).try_cast(types[c])).alias(c)
            for i, c in enumerate(cols)
        ],
    )
    return ParsedDeliveries(out)


def extract_date(file_name: str) -> Column:
    """The day named in a delivery's file name; null without one."""
    digits = F.regexp_extract(F.col(file_name), r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def audit(parsed: ParsedDeliveries) -> DataFrame:
    """One row per delivery: line counts by outcome, header check and arrival delay."""
    st = F.col("status")
    per = parsed.lines.groupBy(*DELIVERY_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(st == LOADED).cast("bigint").alias("n_loaded"),
        F.count_if(~st.isin(LOADED, HEADER)).cast("bigint").alias("n_rejected"),
        F.bool_and("header_ok").alias("header_ok"),
    )
    extracted = extract_date("file_name")
    received_day = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col("received_at")) / F.lit(86_400_000_000)).cast("int")
    )
    return per.select(
        *DELIVERY_KEYS, "n_lines", "n_loaded", "n_rejected", "header_ok",
        extracted.alias("extract_date"),
        F.datediff(received_day, extracted).cast("int").alias("lag_days"),
    )
