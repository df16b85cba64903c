"""Decoding of Bronze fixed-width lines into fields, and the record-level rules.

The layout is a small table (one row per variable); it is read once on the
driver to build one projection of ``substring`` / ``decode`` expressions, so the
whole decode runs inside a single whole-stage-codegen span per line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.numbers import is_valid_number, null_special, parse_number
from surveylake.functions.periods import file_quarter, file_year
from surveylake.functions.records import field_text, is_blank_record, record_field_text, record_length
from surveylake.presets import FILE_PREFIX, MIN_RECORD_BYTES, SPECIAL_CODES

# Drop reasons of Bronze lines, in the order they are tested.
DROP_REASONS = ("blank", "short", "bad_period", "duplicate")

LINEAGE = ("source_file", "line_no")
KEY_COLUMNS = ("rec_len", "rec_md5", "rec_xxhash")


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    width: int
    type: str


def layout_fields(layout: DataFrame) -> list[Field]:
    """The layout's variables in record order."""
    rows = layout.select("variable", "start", "width", "type").orderBy("start", "variable").collect()
    return [Field(r["variable"], int(r["start"]), int(r["width"]), r["type"]) for r in rows]


def record_end(fields: list[Field]) -> int:
    return max(f.start + f.width - 1 for f in fields)


def decode_fixed_width(lines: DataFrame, fields: list[Field], line_col: str = "line") -> DataFrame:
    """Every layout field of every line as trimmed Latin-1 text (NULL when empty)."""
    line = F.col(line_col)
    return lines.select(
        *LINEAGE, *[field_text(line, f.start, f.width).alias(f.name) for f in fields]
    )


def _by_name(fields: list[Field], name: str) -> Field:
    for f in fields:
        if f.name == name:
            return f
    raise KeyError(f"layout has no variable {name}")


def tag_records(
    lines: DataFrame,
    fields: list[Field],
    min_bytes: int = MIN_RECORD_BYTES,
    year_field: str = "Ano",
    quarter_field: str = "Trimestre",
    prefix: str = FILE_PREFIX,
    keep_line: bool = False,
) -> DataFrame:
    """One row per raw line with its lineage, source period, drop reason and fields.

    ``reason`` is the first failing rule among blank, short and bad_period
    (NULL when the record passes); duplicates are found later, by
    :func:`first_copies`.  ``rec_len``/``rec_md5``/``rec_xxhash`` identify the
    record bytes so copies can be grouped without shuffling the record itself.
    """
    line = F.col("line")
    yf, qf = _by_name(fields, year_field), _by_name(fields, quarter_field)
    staged = lines.select("source_file", "line_no", "line", record_length(line).alias("rec_len"))
    rec_len = F.col("rec_len")

    def text(f: Field) -> Column:
        # A record that passes the length rule has at least ``min_bytes`` bytes,
        # so a field ending by then never reaches its trailing CR and is sliced
        # from the line directly; later fields are clipped at the record's end.
        if f.start + f.width - 1 <= min_bytes:
            return field_text(line, f.start, f.width)
        return record_field_text(line, rec_len, f.start, f.width)

    year = parse_number(text(yf), yf.type)
    quarter = parse_number(text(qf), qf.type)
    good_period = year.between(2000, 2099) & quarter.between(1, 4)
    reason = (
        F.when(is_blank_record(line, rec_len), F.lit("blank"))
        .when(rec_len < min_bytes, F.lit("short"))
        .when(~F.coalesce(good_period, F.lit(False)), F.lit("bad_period"))
    )
    record = line.substr(F.lit(1), rec_len)
    return staged.select(
        *LINEAGE,
        *(["line"] if keep_line else []),
        file_year(F.col("source_file"), prefix).alias("file_year"),
        file_quarter(F.col("source_file"), prefix).alias("file_quarter"),
        reason.alias("reason"),
        "rec_len",
        F.unhex(F.md5(record)).alias("rec_md5"),
        F.xxhash64(record).alias("rec_xxhash"),
        *[text(f).alias(f.name) for f in fields],
    )


def distinct_records(tagged: DataFrame, fields: list[Field]) -> DataFrame:
    """One row per group of byte-identical records within a file: the smallest
    line number, the group size and the (shared) drop reason and fields.

    Copies are grouped by (file, length, MD5, xxHash64) of the record bytes, so
    the record itself is never shuffled.  The aggregation is partial on the map
    side: a record repeated across a large share of a file (blank lines, say)
    is combined before the shuffle and never lands whole in one task.
    """
    # Reason, period and fields are functions of (file, record bytes); grouping
    # on them too changes no group and keeps the aggregation hash-based.
    keys = ["source_file", *KEY_COLUMNS, "reason", "file_year", "file_quarter", *[f.name for f in fields]]
    return tagged.groupBy(*keys).agg(
        F.min("line_no").alias("line_no"),
        F.count(F.lit(1)).alias("copies"),
    )


def repeated_records(records: DataFrame) -> DataFrame:
    """The records that occur more than once in a file, by their hashes, with
    the line of the first copy."""
    groups = records.groupBy("source_file", *KEY_COLUMNS).agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("_copies")
    )
    return groups.where(F.col("_copies") > 1).drop("_copies")


def first_copies(tagged: DataFrame, fields: list[Field]) -> DataFrame:
    """Records that pass the rules, one per group of copies (the first line)."""
    valid = tagged.where(F.col("reason").isNull())
    return distinct_records(valid, fields).drop("reason")


def typed_fields(
    texts: DataFrame,
    fields: list[Field],
    special_codes: dict[str, tuple[int, ...]] | None = None,
    keep=("source_file", "line_no", "file_year", "file_quarter"),
) -> DataFrame:
    """Convert field texts to their layout types; special codes become NULL."""
    special_codes = SPECIAL_CODES if special_codes is None else special_codes
    cols = []
    for f in fields:
        value = parse_number(F.col(f.name), f.type)
        value = null_special(value, special_codes.get(f.name, ()))
        cols.append(value.alias(f.name))
    return texts.select(*keep, *cols)


def typed_records(
    tagged: DataFrame,
    fields: list[Field],
    special_codes: dict[str, tuple[int, ...]] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The typed fields of each valid record, one row per group of copies.

    Copies share all their fields, so any copy's value serves. As the fields are
    aggregates and not grouping keys, a query that uses few of them decodes and
    shuffles only those. ``where`` selects records before they are grouped.
    """
    kept = ("source_file", "line_no", "file_year", "file_quarter")
    typed = typed_fields(tagged.where(F.col("reason").isNull()), fields, special_codes, keep=(*kept, *KEY_COLUMNS))
    if where is not None:
        typed = typed.where(where)
    shared = ["file_year", "file_quarter", *[f.name for f in fields]]
    records = typed.groupBy("source_file", *KEY_COLUMNS).agg(
        F.min("line_no").alias("line_no"), *[F.first(c).alias(c) for c in shared]
    )
    return records.select(*kept, *shared[2:])


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def decode_quality(
    tagged: DataFrame,
    fields: list[Field],
    min_bytes: int = MIN_RECORD_BYTES,
    year_field: str = "Ano",
    quarter_field: str = "Trimestre",
) -> DataFrame:
    """Suspect lines per source file: blank, short, bad numeric fields and
    records whose own period differs from the file's."""
    yf, qf = _by_name(fields, year_field), _by_name(fields, quarter_field)
    long_enough = F.col("rec_len") >= min_bytes
    any_bad = reduce(
        lambda a, b: a | b,
        [F.col(f.name).isNotNull() & ~is_valid_number(F.col(f.name), f.type) for f in fields],
    )
    year = parse_number(F.col(yf.name), yf.type)
    quarter = parse_number(F.col(qf.name), qf.type)
    same_period = year.eqNullSafe(F.col("file_year")) & quarter.eqNullSafe(F.col("file_quarter")) & F.col(
        "file_year"
    ).isNotNull()
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("reason") == "blank").alias("blank"),
        count_if(F.col("reason") == "short").alias("short"),
        count_if(long_enough & F.coalesce(any_bad, F.lit(False))).alias("bad_field"),
        count_if(long_enough & ~same_period).alias("period_mismatch"),
    )


def null_rule_counts(texts: DataFrame, fields: list[Field], special_codes=None) -> DataFrame:
    """Per variable: blank, unparsable and special-code values turned into NULL.

    One aggregation pass over the records, then a 25-row unpivot.
    """
    special_codes = SPECIAL_CODES if special_codes is None else special_codes
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        valid = c.isNotNull() & is_valid_number(c, f.type)
        codes = special_codes.get(f.name, ())
        special = valid & parse_number(c, f.type).isin(list(codes)) if codes else F.lit(False)
        aggs += [
            count_if(c.isNull()).alias(f"b{i}"),
            count_if(c.isNotNull() & ~is_valid_number(c, f.type)).alias(f"u{i}"),
            count_if(special).alias(f"s{i}"),
        ]
    wide = texts.agg(*aggs)
    stack = ", ".join(f"'{f.name}', b{i}, u{i}, s{i}" for i, f in enumerate(fields))
    long = wide.selectExpr(f"stack({len(fields)}, {stack}) AS (variable, blank, unparsable, special)")
    return long.select(
        "variable",
        F.coalesce("blank", F.lit(0)).cast("bigint").alias("blank"),
        F.coalesce("unparsable", F.lit(0)).cast("bigint").alias("unparsable"),
        F.coalesce("special", F.lit(0)).cast("bigint").alias("special"),
    ).withColumn("nulls", F.col("blank") + F.col("unparsable") + F.col("special"))
