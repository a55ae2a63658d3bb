"""The landing folder as two tables: one row per file and one row per line.

``files`` has ``file_id, path, file_name, modified_at, ...``; ``lines`` has
``file_id, line_no, line`` with ``line_no`` starting at 1.  A file's content is
its lines in ``line_no`` order.  Everything here works line by line; the only
per-file state is the first line (the CSV header) and a handful of counts. One
scan collects them in a stored table, which all readers join back to the lines;
Spark broadcasts it while it is small.
"""

from __future__ import annotations

import functools
from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.functions.text import BOM, csv_cells, drop_cr, has_value, normalize_name, number
from orderstrata.session import stored

SUPPORTED_EXTENSIONS = (".csv", ".json")

# Substrings that mark a first CSV row as a header (lower-cased cell text).
HEADER_KEYWORDS = ("id", "order", "date", "revenue", "product", "amount")

# Alias columns and the canonical order column each stands for.
ALIASES = {
    "product": ("product_name", "name"),
    "order_date": ("date", "event_timestamp"),
    "order_id": ("id",),
}

# Column roles of the live Gold computation, canonical name first, then the
# alternatives in order of preference.
ID_ROLE = ("order_id", "id", "order id", "orderid")
REVENUE_ROLE = ("revenue", "amount", "price", "total", "revenue_value")
DATE_ROLE = ("order_date", "date", "event_timestamp", "timestamp")

# Headerless layouts: names by position.
LAYOUT_REVENUE = ("order_id", "order_date", "product", "revenue")
LAYOUT_PRICED = ("order_id", "customer_id", "product", "unit_price", "quantity", "order_date")

# Header lines of the priced-order feed, as written by its exporter.
PRICED_HEADER = "order_id,customer_id,product_name,unit_price,quantity,order_date"
PRICED_HEADER_DRIFT = PRICED_HEADER + ",discount_code"
# Header line of the revenue feed.
REVENUE_HEADER = "order_id,order_date,product,revenue"

# Text columns of a headered CSV row after aliasing.
UNION_COLUMNS = (
    "order_id", "customer_id", "product", "unit_price", "quantity",
    "order_date", "discount_code", "revenue",
)

ISO_DATE_IN_TEXT = r"\d{4}-\d{2}-\d{2}"

_PLANS: OrderedDict = OrderedDict()
_PLAN_SLOTS = 64


def forget_plans() -> None:
    """Drop the shared per-input plans (stream jobs call it after each batch)."""
    _PLANS.clear()


def per_input(fn):
    """Build a derived DataFrame once per (files, lines) pair.

    Several reports share the same header and JSON facts; handing them one
    DataFrame object lets Spark reuse the identical exchanges and broadcasts
    in a plan instead of planning (and counting) them again.
    """
    @functools.wraps(fn)
    def wrapper(files: DataFrame, lines: DataFrame) -> DataFrame:
        key = (fn.__name__, id(files), id(lines))
        hit = _PLANS.get(key)
        if hit is not None and hit[0] is files and hit[1] is lines:
            _PLANS.move_to_end(key)
            return hit[2]
        out = fn(files, lines)
        _PLANS[key] = (files, lines, out)
        while len(_PLANS) > _PLAN_SLOTS:
            _PLANS.popitem(last=False)
        return out
    return wrapper


# ---------------------------------------------------------------- routing

def extension_col(file_name: Column) -> Column:
    """Lower-cased text from the last dot on, with the dot; empty without a dot."""
    return F.lower(F.regexp_extract(file_name, r"(\.[^.]*)$", 1))


def file_routing(files: DataFrame) -> DataFrame:
    """``file_id, file_name, extension, supported`` for every landing file."""
    ext = extension_col(F.col("file_name"))
    return files.select(
        "file_id", "file_name", ext.alias("extension"),
        ext.isin(*SUPPORTED_EXTENSIONS).alias("supported"),
    )


def files_with_extension(files: DataFrame, *exts: str) -> DataFrame:
    cols = [c for c in ("file_id", "file_name", "path", "modified_at", "arrival_batch") if c in files.columns]
    return files.select(*cols, extension_col(F.col("file_name")).alias("extension")).filter(
        F.col("extension").isin(*exts)
    )


# ---------------------------------------------------------------- CSV headers

def _first_cells(line: Column) -> Column:
    """Cells of a first line: carriage return and a leading byte-order mark removed."""
    return csv_cells(F.regexp_replace(drop_cr(line), "^" + BOM, ""))


def _kept_names(names: Column) -> Column:
    """Names with later repeats replaced by NULL, so positions stay aligned."""
    return F.transform(
        names, lambda n, i: F.when(F.array_position(names, n) == i + 1, n)
    )


def _alias_position(alts):
    def position(n: Column, i: Column) -> Column:
        return F.when(n.isin(*alts), i + 1)
    return position


def _renamer(names: Column, alts, target: str, alias_pos: Column, has_target: Column):
    def rename(n: Column, i: Column) -> Column:
        return F.when(names[i].isin(*alts) & ~has_target & (alias_pos == i + 1), F.lit(target)).otherwise(n)
    return rename


def alias_names(names: Column, aliases: dict = ALIASES) -> Column:
    """Apply the alias rules to a position-aligned name array.

    An alias is renamed only when the canonical name is absent and it is the
    leftmost alias of that name; otherwise it keeps its own name.
    """
    out = names
    for target, alts in aliases.items():
        alias_pos = F.array_min(
            F.filter(
                F.transform(names, _alias_position(alts)),
                lambda p: p.isNotNull(),
            )
        )
        has_target = has_value(names, target)
        out = F.transform(out, _renamer(names, alts, target, alias_pos, has_target))
    return out


@per_input
def line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, n_lines, n_data, first_line`` per file with lines, from one scan.

    ``n_data`` counts the filled lines after the first.
    """
    data = (F.col("line_no") >= 2) & (drop_cr(F.col("line")) != "")
    return stored(lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.count_if(data).alias("n_data"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("first_line")))


@per_input
def csv_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per .csv file with at least one line, describing its first line.

    Columns: ``file_id, file_name, path, modified_at, n_data, has_header,
    first_row_cells, names`` (normalised, repeats NULL) and ``aliased`` (after
    the alias rules).  ``names``/``aliased`` describe the first line whether or
    not it is a header; callers decide by ``has_header``.
    """
    csv_files = files_with_extension(files, ".csv")
    keyword = "|".join(HEADER_KEYWORDS)
    return stored(
        line_counts(files, lines).join(csv_files, "file_id")
        .select(
            *[c for c in csv_files.columns if c != "extension"], "n_data",
            _first_cells(F.col("first_line")).alias("cells"),
        )
        .withColumn("has_header", F.exists("cells", lambda c: F.lower(c).rlike(keyword)))
        .withColumn("first_row_cells", F.size("cells"))
        .withColumn("names", _kept_names(F.transform("cells", normalize_name)))
        .withColumn("aliased", alias_names(F.col("names")))
        .drop("cells")
    )


def csv_header_sniff(files: DataFrame, lines: DataFrame) -> DataFrame:
    return csv_headers(files, lines).select("file_id", "has_header", "first_row_cells")


def lost_header_rows(files: DataFrame, lines: DataFrame, overrides: dict[int, bool] | None = None) -> DataFrame:
    """First lines of CSV files that the keyword test takes for headers although they hold data.

    ``csv_header_sniff`` looks for keywords anywhere in a cell, so a product called "Orbit Widget" makes a header
    (it holds "id"). Here a keyword counts only as a whole word. ``overrides`` says for chosen file ids
    whether they have a header and wins over the test.
    """
    def names_a_column(cell: Column) -> Column:
        return F.arrays_overlap(F.split(F.lower(cell), r"[^\p{L}\p{Nd}]+"), F.array(*map(F.lit, HEADER_KEYWORDS)))

    is_header = F.exists("cells", names_a_column)
    for file_id, known in (overrides or {}).items():
        is_header = F.when(F.col("file_id") == file_id, F.lit(known)).otherwise(is_header)
    sniffed = csv_headers(files, lines).filter("has_header").select("file_id", F.col("file_name").alias("source_file"))
    first = line_counts(files, lines).select("file_id", _first_cells(F.col("first_line")).alias("cells"))
    return sniffed.join(first, "file_id").filter(~is_header)


def normalize_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, position, column_name`` for the first occurrence of each name."""
    h = csv_headers(files, lines).filter("has_header")
    return (
        h.select("file_id", F.posexplode("names").alias("pos", "column_name"))
        .filter(F.col("column_name").isNotNull())
        .select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "column_name")
    )


def alias_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, position, column_name`` after the alias rules."""
    h = csv_headers(files, lines).filter("has_header")
    return (
        h.select("file_id", F.posexplode(F.arrays_zip("names", "aliased")).alias("pos", "z"))
        .filter(F.col("z.names").isNotNull())
        .select("file_id", (F.col("pos") + 1).cast("int").alias("position"),
                F.col("z.aliased").alias("column_name"))
    )


def _first_present(names: Column, choices) -> Column:
    expr = None
    for name in choices:
        cond = has_value(names, name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def resolve_column_roles(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per headered CSV file, the columns playing the id, revenue and date roles."""
    h = csv_headers(files, lines).filter("has_header")
    names = F.col("names")
    return h.select(
        "file_id",
        _first_present(names, ID_ROLE).otherwise(names[0]).alias("id_column"),
        _first_present(names, REVENUE_ROLE).alias("revenue_column"),
        _first_present(names, DATE_ROLE).alias("date_column"),
    )


# ---------------------------------------------------------------- CSV rows

def csv_rows(files: DataFrame, lines: DataFrame, headers: DataFrame | None = None,
             include_first: bool = False) -> DataFrame:
    """Non-empty CSV lines joined to their file's header description.

    Adds ``cells`` (split with quoting, carriage return removed).  Line 1 is
    kept only with ``include_first`` (headerless reading).
    """
    if headers is None:
        headers = csv_headers(files, lines)
    text = drop_cr(F.col("line"))
    body = lines.filter(F.col("line_no") >= (1 if include_first else 2)).select(
        "file_id", "line_no", text.alias("text")
    ).filter(F.col("text") != "")
    return body.join(headers, "file_id").withColumn("cells", csv_cells(F.col("text")))


def places_of(names: Column, wanted) -> Column:
    """Where each wanted column stands in a header, counted from 0 and NULL if absent, as one struct per file."""
    place = {n: F.array_position(names, F.lit(n)).cast("int") for n in wanted}
    return F.struct(*[F.when(p > 0, p - 1).alias(n) for n, p in place.items()])


def cell_at(place: str) -> Column:
    """The cell of a row at a place of ``places_of``, NULL when the column or the cell is missing."""
    return F.get(F.col("cells"), F.col(place))


def union_by_name(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of all headered CSV files, aligned by aliased name, cells as exact text."""
    return union_by_name_with_lineage(files, lines).drop("file_id", "line_no")


def union_by_name_with_lineage(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``union_by_name`` plus ``file_id`` and ``line_no`` for ordering."""
    h = csv_headers(files, lines).filter("has_header").select(
        "file_id", "file_name", places_of(F.col("aliased"), UNION_COLUMNS).alias("at"))
    rows = csv_rows(files, lines, h)
    return rows.select(
        "file_id", "line_no",
        *[cell_at(f"at.{c}").alias(c) for c in UNION_COLUMNS],
        F.col("file_name").alias("source_file"),
    )


def detect_date_column(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For headered files without a date-named column, the leftmost column holding an ISO date."""
    roles = resolve_column_roles(files, lines).filter(F.col("date_column").isNull()).select("file_id")
    h = csv_headers(files, lines).filter("has_header").join(roles, "file_id", "left_semi")
    rows = csv_rows(files, lines, h)
    # Per line: lowest position of a bound column whose cell holds an ISO date.
    hit = F.array_min(
        F.filter(
            F.transform(
                F.col("names"),
                lambda n, i: F.when(
                    n.isNotNull() & F.try_element_at(F.col("cells"), (i + 1).cast("int")).rlike(ISO_DATE_IN_TEXT),
                    i + 1,
                ),
            ),
            lambda p: p.isNotNull(),
        )
    )
    best = rows.select("file_id", hit.alias("pos")).groupBy("file_id").agg(F.min("pos").alias("pos"))
    return (
        h.select("file_id", "names")
        .join(best, "file_id", "left")
        .select("file_id", F.when(F.col("pos").isNotNull(), F.col("names")[F.col("pos") - 1]).alias("date_column"))
    )


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def csv_typed_scan(files: DataFrame, lines: DataFrame, with_lineage: bool = False) -> DataFrame:
    """Priced-order CSV files (exact header, optional ``discount_code``) read against a fixed schema."""
    csv_files = files_with_extension(files, ".csv")
    first = line_counts(files, lines).select("file_id", drop_cr(F.col("first_line")).alias("header"))
    heads = (
        first.filter(F.col("header").isin(PRICED_HEADER, PRICED_HEADER_DRIFT))
        .join(csv_files, "file_id")
        .select("file_id", "file_name", "modified_at",
                (F.col("header") == PRICED_HEADER_DRIFT).alias("has_discount"))
    )
    body = (
        lines.filter(F.col("line_no") >= 2)
        .select("file_id", "line_no", drop_cr(F.col("line")).alias("text"))
        .filter(F.col("text") != "")
        .join(heads, "file_id")
        .withColumn("cells", csv_cells(F.col("text")))
    )

    def cell(i: int) -> Column:
        return _empty_to_null(F.try_element_at(F.col("cells"), F.lit(i)))

    cols = [
        cell(1).alias("order_id"),
        number(cell(2), "bigint").alias("customer_id"),
        cell(3).alias("product"),
        number(cell(4), "double").alias("unit_price"),
        number(cell(5), "bigint").alias("quantity"),
        cell(6).alias("order_date"),
        F.when(F.col("has_discount"), cell(7)).alias("discount_code"),
        F.col("file_name").alias("source_file"),
    ]
    if with_lineage:
        cols = ["file_id", "line_no", "modified_at"] + cols
    return body.select(*cols)


def csv_headerless_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Headerless CSV files named by position in the revenue layout, cells as exact text."""
    h = csv_headers(files, lines).filter(~F.col("has_header") & (F.col("first_row_cells") >= 2))
    rows = csv_rows(files, lines, h, include_first=True)
    return rows.select(
        *[F.try_element_at(F.col("cells"), F.lit(i + 1)).alias(n) for i, n in enumerate(LAYOUT_REVENUE)],
        F.col("file_name").alias("source_file"),
    )


def csv_ragged_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of headered CSV files whose cell count differs from the header's."""
    h = csv_headers(files, lines).filter("has_header")
    rows = csv_rows(files, lines, h)
    fields = F.size("cells")
    return rows.filter(fields != F.col("first_row_cells")).select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        fields.cast("int").alias("fields"),
        F.col("first_row_cells").cast("int").alias("header_fields"),
        F.when(fields > F.col("first_row_cells"), F.lit("cut")).otherwise(F.lit("padded")).alias("action"),
    )


def has_column_after_alias(names: Column, target: str) -> Column:
    """True when ``target`` is present in ``names`` itself or through one of its aliases."""
    alts = ALIASES.get(target, ())
    cond = has_value(names, target)
    for a in alts:
        cond = cond | has_value(names, a)
    return F.coalesce(cond, F.lit(False))
