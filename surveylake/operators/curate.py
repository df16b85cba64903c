"""Curation rules: employment filter, informality target, contribution proxy,
region lookup, and the assembly of the Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.operators.decode import Field
from surveylake.presets import (
    CONTRIBUTES_CODE,
    DEFAULT_RULE,
    EMPLOYED_CODE,
    InformalityRule,
)
from surveylake.session import join_lookup


def informality(rule: InformalityRule = DEFAULT_RULE) -> Column:
    """1 = informal, 0 = formal, NULL when the position gives no target.

    Employers and own-account workers are formal only with a registered
    business; a blank registration counts as not registered.
    """
    pos = F.col(rule.position)
    registered = F.col(rule.registration).eqNullSafe(rule.registered_code)
    return (
        F.when(pos.isin(list(rule.informal)), F.lit(1))
        .when(pos.isin(list(rule.formal)), F.lit(0))
        .when(pos.isin(list(rule.by_registration)) & registered, F.lit(0))
        .when(pos.isin(list(rule.by_registration)), F.lit(1))
        .cast("int")
    )


def label_informality(df: DataFrame, rule: InformalityRule = DEFAULT_RULE, target: str = "alvo") -> DataFrame:
    return df.withColumn(target, informality(rule))


def contribution_proxy(column: str = "VD4012", code: int = CONTRIBUTES_CODE) -> Column:
    """1 when the person does not contribute to social security; NULL stays NULL."""
    c = F.col(column)
    return F.when(c.isNotNull(), (c != code).cast("int"))


def filter_employed(df: DataFrame, column: str = "VD4002", code: int = EMPLOYED_CODE) -> DataFrame:
    return df.where(F.col(column) == code)


def has_target() -> Column:
    """Whether a record belongs to Gold: an employed person with a target."""
    return (F.col("VD4002") == EMPLOYED_CODE) & informality().isNotNull()


def derive_region(
    df: DataFrame,
    regions: DataFrame,
    state_col: str = "UF",
    columns=("region_code", "region_name"),
) -> DataFrame:
    """Attach region columns by state code; no row is added or lost.

    One lookup row per code counts; the lookup is broadcast if its size allows.
    """
    lookup = regions.select(F.col("uf").alias("_uf"), *columns).dropDuplicates(["_uf"])
    joined = join_lookup(df, lookup, df[state_col] == lookup["_uf"])
    return joined.drop("_uf")


def gold_frame(
    silver: DataFrame,
    regions: DataFrame,
    rule: InformalityRule = DEFAULT_RULE,
    employed_col: str = "VD4002",
    employed_code: int = EMPLOYED_CODE,
    target: str = "alvo",
) -> DataFrame:
    """Gold: employed Silver rows with a target and their region name."""
    labelled = label_informality(filter_employed(silver, employed_col, employed_code), rule, target)
    kept = labelled.where(F.col(target).isNotNull())
    return derive_region(kept, regions, columns=("region_name",))


def silver_columns(fields: list[Field]) -> list[str]:
    return ["source_file", "line_no", *[f.name for f in fields]]


def gold_columns(fields: list[Field], target: str = "alvo") -> list[str]:
    names = [f.name for f in fields]
    cut = names.index("UF") + 1 if "UF" in names else len(names)
    return ["source_file", "line_no", *names[:cut], "region_name", *names[cut:], target]
