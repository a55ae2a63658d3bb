"""JSON files of any size and layout, read line by line over many tasks.

A file holds JSON Lines, one array of records or one record. JSON Lines are read where they lie. An
array may be spread over lines in any way: strings never cross a line, so every run of lines has a
known change of nesting depth, and a running sum gives the depth at which a run starts. Each
run is then cut at its first comma between two elements, and the pieces are parsed on their own. They
are a valid array together exactly when each of them is one, so the whole text is never in one place.

Values keep their JSON type, and numbers keep the digits of the file (``1.50`` stays ``1.50``).
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.functions.text import normalize_name
from orderstrata.session import stored
from orderstrata.sources.landing import files_with_extension, per_input

RUN_LINES = 20_000  # lines whose nesting is worked out together; a piece is seldom longer
_PIECE = 1 << 32  # records of piece p are numbered from p * _PIECE + 1

_STRING = re.compile(r'"(?:[^"\\]|\\.)*"')
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},]')

RECORD = "file_id long, line_no long, valid boolean, kind string, names array<string>, kinds string, texts array<string>"


class Number(str):
    """A JSON number as the file writes it."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


_parse = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_refuse).decode


def parse_json(text: str):
    """The value of a JSON text, with numbers as ``Number``; ValueError if it isn't exactly one value."""
    try:
        return _parse(text)
    except RecursionError:
        raise ValueError("nested too deeply") from None


def _kind(value) -> str:
    """n(umber), s(tring), b(oolean), o(bject), a(rray) or z for null."""
    if isinstance(value, Number):
        return "n"
    return {str: "s", bool: "b", dict: "o", list: "a"}.get(type(value), "z")


def _written(value) -> str | None:
    """A value as text: strings and numbers as they are, nested values as JSON."""
    if isinstance(value, str):
        return value.encode("utf-8", "replace").decode()
    if value is None or isinstance(value, bool):
        return {None: None, True: "true", False: "false"}[value]

    def nested(v) -> str:
        if isinstance(v, dict):
            return "{" + ",".join(f"{json.dumps(k)}:{nested(x)}" for k, x in v.items()) + "}"
        if isinstance(v, list):
            return "[" + ",".join(map(nested, v)) + "]"
        return str(v) if isinstance(v, Number) else json.dumps(v)

    return nested(value)


def _record(value) -> tuple:
    """``valid, kind, names, kinds, texts`` of one value; only objects have fields."""
    if not isinstance(value, dict):
        return True, _kind(value), [], "", []
    return (True, "o", [_written(k) for k in value], "".join(map(_kind, value.values())), [_written(v) for v in value.values()])


_BROKEN = (False, None, [], "", [])


def _tally(frames):
    """Per run of lines: filled lines, lines that are one object, change of depth, and the first character."""
    for frame in frames:
        filled, objects, depth, opening = [], [], [], []
        for line in frame["line"]:
            text = (line or "").strip()
            one = False
            if text[:1] == "{" and text[-1:] == "}":
                try:
                    one = isinstance(parse_json(text), dict)
                except ValueError:
                    pass
            rest = "" if one else _STRING.sub("", text)
            filled.append(int(text != ""))
            objects.append(int(one))
            depth.append(rest.count("[") + rest.count("{") - rest.count("]") - rest.count("}"))
            opening.append(text[:1] or None)
        lines = pd.DataFrame({"file_id": frame["file_id"], "run": frame["run"], "filled": filled,
                              "objects": objects, "depth": depth, "opening": opening, "first": frame["line_no"]})
        runs = lines.groupby(["file_id", "run"], as_index=False)[["filled", "objects", "depth"]].sum()
        head = lines[lines["filled"] > 0].sort_values("first").drop_duplicates(["file_id", "run"])
        yield runs.merge(head[["file_id", "run", "opening", "first"]], on=["file_id", "run"], how="left").astype({"first": "Int64"})


def _run() -> Column:
    """The run of lines that a line belongs to."""
    return F.expr(f"(line_no - 1) DIV {RUN_LINES}")


@per_input
def _runs(files: DataFrame, lines: DataFrame) -> DataFrame:
    own = files_with_extension(files, ".json").select("file_id")
    text = lines.join(own, "file_id", "left_semi").select("file_id", F.col("line_no").cast("long"), _run().alias("run"), "line")
    tally = text.mapInPandas(
        _tally, "file_id long, run long, filled long, objects long, depth long, opening string, first long")
    return stored(tally.groupBy("file_id", "run").agg(
        F.sum("filled").alias("filled"), F.sum("objects").alias("objects"), F.sum("depth").alias("depth"),
        F.min(F.when(F.col("first").isNotNull(), F.struct("first", "opening"))).alias("head")))


@per_input
def json_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, file_name, shape, runs`` per .json file.

    The shape is ``lines`` (every filled line is one object), ``array`` or ``object`` (what the text begins
    with, valid or not) or ``invalid``. A file with one object on one line counts as ``lines``.
    """
    facts = _runs(files, lines).groupBy("file_id").agg(
        F.sum("filled").alias("filled"), F.sum("objects").alias("objects"),
        F.min("head")["opening"].alias("opening"), F.count("*").alias("runs"))
    shape = (F.when((F.col("filled") > 0) & (F.col("filled") == F.col("objects")), "lines")
             .when(F.col("opening") == "[", "array").when(F.col("opening") == "{", "object").otherwise("invalid"))
    return stored(files_with_extension(files, ".json").select("file_id", "file_name").join(facts, "file_id", "left")
                              .select("file_id", "file_name", shape.alias("shape"), F.coalesce("runs", F.lit(0)).alias("runs")))


def first_comma(text: str, depth: int) -> int | None:
    """Where the first comma between two elements of the outer array stands, if the text starts ``depth`` deep."""
    for token in _TOKEN.finditer(text):
        sign = token.group()
        if sign in "[{":
            depth += 1
        elif sign in "]}":
            depth -= 1
        elif sign == "," and depth == 1:
            return token.start()
    return None


def _find_cuts(frames):
    """The line and place at which each run is cut; runs without a comma between elements have none."""
    for frame in frames:
        found = []
        for file_id, run, start, from_line, body in zip(*(frame[c] for c in ("file_id", "run", "start", "from_line", "text"))):
            at = first_comma(body, start)
            if at is not None:
                line = body.count("\n", 0, at)
                found.append((file_id, run, from_line + line, at - (body.rfind("\n", 0, at) + 1)))
        yield pd.DataFrame(found, columns=["file_id", "run", "cut_line", "cut_at"], dtype="int64")


def _text(rows: DataFrame, *keys: str) -> DataFrame:
    """The lines of each group, in order, as one text."""
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "side", "line")))
    return rows.groupBy(*keys).agg(F.array_join(F.transform(in_order, lambda s: s["line"]), "\n").alias("text"))


def _pieces(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, piece, pieces, text``: every document, cut between elements where it is long."""
    layouts = json_layouts(files, lines)
    documents = layouts.filter(F.col("shape").isin("array", "object"))
    text = lines.select("file_id", F.col("line_no").cast("long"), F.coalesce("line", F.lit("")).alias("line"), F.lit(0).alias("side"))

    long = documents.filter("shape = 'array' and runs > 1").select("file_id")
    if long.isEmpty():
        whole = text.join(documents.select("file_id"), "file_id", "left_semi")
        return _text(whole, "file_id").select("file_id", F.lit(1).alias("pieces"), F.lit(0).alias("piece"), "text")
    before = Window.partitionBy("file_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = _runs(files, lines).join(long, "file_id", "left_semi").select(
        "file_id", "run", F.sum("depth").over(before).alias("start"), (F.col("run") * RUN_LINES + 1).alias("from_line")).filter("run > 0")
    later_runs = text.join(long, "file_id", "left_semi").withColumn("run", _run()).filter("run > 0")
    cuts = _text(later_runs, "file_id", "run").join(starts, ["file_id", "run"]).mapInPandas(
        _find_cuts, "file_id long, run long, cut_line long, cut_at long")

    file = Window.partitionBy("file_id")
    places = stored(_runs(files, lines).select("file_id", "run").join(documents.select("file_id"), "file_id", "left_semi").join(
        cuts, ["file_id", "run"], "left").select(
        "*", F.count("cut_line").over(file.orderBy("run")).alias("piece"), (F.count("cut_line").over(file) + 1).alias("pieces")))
    placed = text.withColumn("run", _run()).join(places, ["file_id", "run"])
    line, at = F.col("line"), F.col("cut_at").cast("int")
    earlier = F.struct((F.col("piece") - 1).alias("piece"), F.lit(1).alias("side"), line.substr(F.lit(1), at).alias("line"))
    later = F.struct("piece", F.lit(0).alias("side"), line.substr(at + 1, F.length(line)).alias("line"))
    whole_line = F.struct((F.col("piece") - F.when(F.col("line_no") < F.col("cut_line"), 1).otherwise(0)).alias("piece"),
                          F.lit(0).alias("side"), line.alias("line"))
    parts = F.when(F.col("line_no") == F.col("cut_line"), F.array(earlier, later)).otherwise(F.array(whole_line))
    return _text(placed.select("file_id", "line_no", "pieces", F.inline(parts)), "file_id", "pieces", "piece")


def read_piece(text: str, piece: int, pieces: int) -> list:
    """The values of one piece of a document; ValueError if it can't be part of a valid one."""
    text = text.strip()
    if pieces == 1:
        value = parse_json(text)
        return value if isinstance(value, list) else [value]
    if piece > 0:
        if text[:1] != ",":
            raise ValueError("no comma between elements")
        text = "[" + text[1:]
    values = parse_json(text if piece == pieces - 1 else text + "]")
    if not values:
        raise ValueError("a comma without an element")
    return values


@per_input
def json_values(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every value of every .json file (columns of ``RECORD``), and a row with ``valid`` false per piece that can't be read."""

    def from_lines(frames):
        for frame in frames:
            rows = []
            for file_id, line_no, line in zip(frame["file_id"], frame["line_no"], frame["line"]):
                text = line.strip()
                if text:
                    rows.append((file_id, line_no, *_record(parse_json(text))))
            yield pd.DataFrame(rows, columns=_NAMES)

    def from_pieces(frames):
        for frame in frames:
            for file_id, piece, pieces, text in zip(frame["file_id"], frame["piece"], frame["pieces"], frame["text"]):
                try:
                    rows = [_record(v) for v in read_piece(text, piece, pieces)]
                except ValueError:
                    rows = [_BROKEN]
                yield pd.DataFrame([(file_id, piece * _PIECE + n, *row) for n, row in enumerate(rows, 1)], columns=_NAMES)

    one_per_line = json_layouts(files, lines).filter("shape = 'lines'").select("file_id")
    rows = lines.join(one_per_line, "file_id", "left_semi").select("file_id", "line_no", F.coalesce("line", F.lit("")).alias("line"))
    return stored(rows.mapInPandas(from_lines, RECORD).unionByName(_pieces(files, lines).mapInPandas(from_pieces, RECORD)))


_NAMES = [column.split()[0] for column in RECORD.split(", ")]


@per_input
def json_profiles(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per .json file: ``file_id, file_name, shape, valid, records, keys``.

    ``records`` counts objects; it is 0 where other values stand among them, as such an array holds no
    orders. ``keys`` are the normalised names found in any record.
    """
    facts = json_values(files, lines).groupBy("file_id").agg(
        F.count_if(~F.col("valid")).alias("broken"), F.count_if(F.col("kind") == "o").alias("objects"),
        F.count("*").alias("values"), F.array_distinct(F.flatten(F.collect_set("names"))).alias("keys"))
    valid = (F.col("shape") != "invalid") & (F.coalesce("broken", F.lit(0)) == 0)
    records = F.when(valid & (F.col("objects") == F.col("values")), F.col("objects")).otherwise(0)
    keys = F.array_distinct(F.transform("keys", normalize_name))
    return stored(json_layouts(files, lines).join(facts, "file_id", "left").select(
        "file_id", "file_name", "shape", valid.alias("valid"), records.alias("records"),
        F.when(records > 0, keys).otherwise(F.array().cast("array<string>")).alias("keys")))


def json_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, line_no, file_name, shape, names, kinds, texts`` per record; ``line_no`` orders those of a file."""
    good = json_profiles(files, lines).filter("records > 0").select("file_id", "file_name", "shape", "records")
    return json_values(files, lines).drop("valid", "kind").join(good, "file_id")


def json_text(name: str, kinds: str = "sn") -> Column:
    """The text of a record's field, NULL if it is missing or of another JSON type than ``kinds`` names."""
    place = F.array_position("names", F.lit(name)).cast("int")
    right = F.col("kinds").substr(place, F.lit(1)).isin(*kinds)
    return F.when((place > 0) & right, F.try_element_at("texts", place))


def order_fields() -> dict[str, Column]:
    """The columns of an order record, by key: ids and dates from texts or numbers, the rest from their own type."""
    whole = json_text("customer_id", "n"), json_text("quantity", "n")
    customer_id, quantity = (F.when(c.rlike(r"^-?\d+$"), c.try_cast("bigint")) for c in whole)
    return {
        "order_id": json_text("order_id"), "customer_id": customer_id, "product": json_text("product", "s"),
        "unit_price": json_text("unit_price", "n").cast("double"), "quantity": quantity, "order_date": json_text("order_date"),
        "revenue": json_text("revenue", "n").cast("double"), "discount_code": json_text("discount_code", "s"),
    }


def _order_columns(records: DataFrame) -> DataFrame:
    fields = order_fields()
    fields.pop("discount_code")
    return records.select(*[value.alias(name) for name, value in fields.items()], F.col("file_name").alias("source_file"))


def json_lines_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of JSON Lines files (every non-empty line one object)."""
    return _order_columns(json_records(files, lines).filter("shape = 'lines'"))


def json_document_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of .json files whose whole content is one array of objects or one object.

    A JSON Lines file with exactly one object is also one document.
    """
    return _order_columns(json_records(files, lines).filter("shape <> 'lines' or records = 1"))
