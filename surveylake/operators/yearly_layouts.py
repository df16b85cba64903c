"""Decoding of releases whose record layout depends on the year of their file.

All years are decoded in one pass over the records: a field's position is a
small choice by year, so no year costs a scan of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.numbers import parse_number
from surveylake.functions.periods import file_quarter, file_year
from surveylake.functions.records import field_text, is_blank_record, record_length
from surveylake.operators.decode import LINEAGE, Field, layout_fields, record_end
from surveylake.presets import FILE_PREFIX, REPLICATE_WEIGHTS


def by_year(values: dict[int, int]) -> Column:
    """The value for the record's ``file_year``; NULL for a year without one."""
    chosen = F.lit(None).cast("int")
    for value in sorted(set(values.values())):
        years = [year for year, v in values.items() if v == value]
        chosen = F.when(F.col("file_year").isin(years), F.lit(value)).otherwise(chosen)
    return chosen


@dataclass(frozen=True)
class YearlyLayouts:
    """The fields of each release year, without and with only its replicate weights."""

    fields: dict[int, list[Field]]
    replicates: dict[int, list[Field]]

    def variables(self) -> list[Field]:
        """Every variable of any year by name, as its latest year has it."""
        latest: dict[str, Field] = {}
        for year in sorted(self.fields):
            for f in self.fields[year]:
                if f.name in latest and latest[f.name].type != f.type:
                    raise ValueError(f"variable {f.name} changes its type in {year}")
                latest[f.name] = f
        return [latest[name] for name in sorted(latest)]

    def text(self, name: str) -> Column:
        """A variable's text in ``line``; NULL where the year's layout lacks it."""
        places = {year: f for year, fields in self.fields.items() for f in fields if f.name == name}
        if len(places) == len(self.fields) and len({(f.start, f.width) for f in places.values()}) == 1:
            # The same place in every year: lines without a layout are dropped anyway.
            anywhere = next(iter(places.values()))
            return field_text(F.col("line"), anywhere.start, anywhere.width)
        start, width = ({year: getattr(f, part) for year, f in places.items()} for part in ("start", "width"))
        return field_text(F.col("line"), by_year(start), by_year(width))

    def end(self) -> Column:
        """Last byte of the year's variables other than replicate weights; NULL without a layout."""
        return by_year({year: record_end(fields) for year, fields in self.fields.items() if fields})

    def replicate_weights(self) -> Column:
        """The replicate weights in ``line`` as an array, NULL where one is blank or no number.

        The array itself is NULL if the record ends before or within the last one.
        """
        weights = F.array().cast("array<decimal(22,8)>")
        for year, fields in self.replicates.items():
            if fields:
                places = F.expr(f"array({', '.join(f'struct({f.start} AS start, {f.width} AS width)' for f in fields)})")
                # Parsing refers to a text several times, so the texts are sliced first.
                texts = F.transform(places, lambda p: field_text(F.col("line"), p["start"], p["width"]))
                found = F.transform(texts, lambda text: parse_number(text, "decimal"))
                found = F.when(F.col("rec_len") >= record_end(fields), found)
                weights = F.when(F.col("file_year") == year, found).otherwise(weights)
        return weights


def yearly_layouts(layouts: DataFrame, replicate_pattern: str = REPLICATE_WEIGHTS) -> YearlyLayouts:
    """Layouts from a table with a row per year and variable; it holds a few hundred rows per year."""
    years = sorted(r["year"] for r in layouts.select("year").distinct().collect())
    replicate = F.col("variable").rlike(replicate_pattern)
    of_year = {year: layouts.where(F.col("year") == year) for year in years}
    return YearlyLayouts(
        {year: layout_fields(rows.where(~replicate)) for year, rows in of_year.items()},
        {year: layout_fields(rows.where(replicate)) for year, rows in of_year.items()},
    )


def tag_releases(lines: DataFrame, layouts: YearlyLayouts, prefix: str = FILE_PREFIX, keep_line: bool = False) -> DataFrame:
    """One row per raw line as ``decode.tag_records`` gives them, each read by its year's layout.

    Lines of a year without a layout have the reason ``no_layout``. A record is
    short if it ends before the last variable that isn't a replicate weight.
    """
    line, name = F.col("line"), F.col("source_file")
    staged = lines.select(
        *LINEAGE, "line", record_length(line).alias("rec_len"),
        file_year(name, prefix).alias("file_year"), file_quarter(name, prefix).alias("file_quarter"),
    )
    fields = layouts.variables()
    types = {f.name: f.type for f in fields}
    year, quarter = (parse_number(layouts.text(v), types.get(v, "int")) for v in ("Ano", "Trimestre"))
    good_period = year.between(2000, 2099) & quarter.between(1, 4)
    reason = (
        F.when(layouts.end().isNull(), F.lit("no_layout"))
        .when(is_blank_record(line, F.col("rec_len")), F.lit("blank"))
        .when(F.col("rec_len") < layouts.end(), F.lit("short"))
        .when(~F.coalesce(good_period, F.lit(False)), F.lit("bad_period"))
    )
    record = line.substr(F.lit(1), F.col("rec_len"))
    return staged.select(
        *LINEAGE, *(["line"] if keep_line else []), "file_year", "file_quarter", reason.alias("reason"), "rec_len",
        F.unhex(F.md5(record)).alias("rec_md5"), F.xxhash64(record).alias("rec_xxhash"),
        *[layouts.text(f.name).alias(f.name) for f in fields],
    )
