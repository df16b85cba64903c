"""Survey-specific defaults: code lists, feature roles and analysis cuts.

Every operator takes these as parameters; this module only supplies the
defaults for the quarterly household labour survey handled here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Width in bytes of the shortest record that holds every layout field.
MIN_RECORD_BYTES = 464

# Period files are named HLS_0<q><yyyy>.txt; archives HLS_0<q><yyyy>[_<digits>].zip.
FILE_PREFIX = "HLS"
DEFAULT_YEARS = (2023, 2024, 2025)
DEFAULT_QUARTERS = (1, 2, 3, 4)

# Occupation condition code meaning "employed" (VD4002) and the social-security
# contribution code meaning "contributes" (VD4012).
EMPLOYED_CODE = 1
CONTRIBUTES_CODE = 1

# Codes that mean "not declared" and become NULL in Silver.
SPECIAL_CODES: dict[str, tuple[int, ...]] = {"V2010": (9,)}


@dataclass(frozen=True)
class InformalityRule:
    """Target rule on the position in occupation (VD4009) and registration (V4019).

    Formal and informal positions are fixed; for employers and own-account
    workers the business registration decides, and anything but the registered
    code (a blank included) counts as informal.
    """

    position: str = "VD4009"
    registration: str = "V4019"
    formal: tuple[int, ...] = (1, 3, 5, 7)
    informal: tuple[int, ...] = (2, 4, 6, 10)
    by_registration: tuple[int, ...] = (8, 9)
    registered_code: int = 1


DEFAULT_RULE = InformalityRule()

# Model features: categorical codes (NULL is its own category) and numbers
# (NULL replaced by the training mean).
CATEGORICAL_FEATURES = (
    "V2007", "V2010", "VD2002", "V1022", "V1023", "VD3004", "V3002",
    "region_name", "VD4010", "VD4011", "V4018", "V4025", "V4040",
)
NUMERIC_FEATURES = ("V2009", "VD2003", "VD4031")

# Columns that leak the target or are not person attributes; never model input.
FORBIDDEN_FEATURES = (
    "VD4016", "VD4017", "VD4019", "VD4020", "VD4009", "V4019", "VD4012",
    "VD4002", "V1028", "alvo", "source_file", "line_no",
)

# The nine analysis cuts: sex, race, region, education, sector, occupation,
# business size, tenure, household role.
ANALYSIS_CUTS = ("V2007", "V2010", "region_name", "VD3004", "VD4010", "VD4011", "V4018", "V4040", "VD2002")

# Lower bounds of the labour-market age bands: 14-17, 18-24, 25-39, 40-59, 60+.
AGE_BAND_STARTS = (14, 18, 25, 40, 60)

# Protected attributes for the equity analysis.
PROTECTED = ("V2007", "V2010")

# Quasi-identifiers screened before publication, and the minimum cell size.
QUASI_IDENTIFIERS = ("UF", "V2007", "V2009", "V2010", "VD3004")
MIN_CELL_SIZE = 5

# Pipeline stages in run order; "run" marks the whole batch.
STAGES = ("ingestion", "preprocessing", "transformation", "analysis", "modelling")

TARGET = "alvo"
WEIGHT = "V1028"
# Names of the replicate weights, which serve for standard errors.
REPLICATE_WEIGHTS = r"^V1028\d{3}$"
SPLIT_SEED = 42
TEST_PERCENT = 20


@dataclass(frozen=True)
class FeatureSpec:
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    forbidden: tuple[str, ...] = field(default=FORBIDDEN_FEATURES)

    @property
    def variables(self) -> tuple[str, ...]:
        return self.categorical + self.numeric


DEFAULT_FEATURES = FeatureSpec()
