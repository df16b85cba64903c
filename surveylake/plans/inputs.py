"""Lazy survey frames built from a folder of input tables.

``SurveyTables`` holds no data: each property returns a new DataFrame plan
over the input tables, so a job reads only the columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from surveylake.operators.curate import gold_columns, gold_frame, has_target, silver_columns
from surveylake.operators.decode import Field, first_copies, layout_fields, tag_records, typed_records
from surveylake.presets import MIN_RECORD_BYTES, SPECIAL_CODES
from surveylake.sources.tables import read_table


class SurveyTables:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        special_codes: dict[str, tuple[int, ...]] | None = None,
        min_bytes: int = MIN_RECORD_BYTES,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.special_codes = SPECIAL_CODES if special_codes is None else special_codes
        self.min_bytes = min_bytes

    def table(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, *columns)

    @cached_property
    def fields(self) -> list[Field]:
        return layout_fields(self.table("layout"))

    def lines(self) -> DataFrame:
        return self.table("survey_lines", "source_file", "line_no", "line")

    def tagged(self, keep_line: bool = False, lines: DataFrame | None = None) -> DataFrame:
        return tag_records(self.lines() if lines is None else lines, self.fields, min_bytes=self.min_bytes, keep_line=keep_line)

    def first_copies(self) -> DataFrame:
        return first_copies(self.tagged(), self.fields)

    def silver(self, special_codes: dict[str, tuple[int, ...]] | None = None) -> DataFrame:
        """Silver with the file period columns (file_year, file_quarter)."""
        codes = self.special_codes if special_codes is None else special_codes
        return typed_records(self.tagged(), self.fields, codes)

    def regions(self) -> DataFrame:
        return self.table("state_regions", "uf", "region_code", "region_name")

    def gold(self, lines: DataFrame | None = None) -> DataFrame:
        """Gold with the file period columns, of all lines unless some are given."""
        # Copies are alike, so the rows that Gold drops go before copies are grouped.
        kept = typed_records(self.tagged(lines=lines), self.fields, self.special_codes, where=has_target())
        return gold_frame(kept, self.regions())

    def silver_columns(self) -> list[str]:
        return silver_columns(self.fields)

    def gold_columns(self) -> list[str]:
        return gold_columns(self.fields)
