"""Column roles and run parameters of the card-payment preprocessing jobs.

Every job takes a :class:`Roles` (or uses :data:`DEFAULT_ROLES`) so that the
column names are parameters rather than constants spread through the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten transaction columns, in the order the landed tables and the exported
# CSV files carry them.
TRANSACTION_COLUMNS = (
    "step",
    "customer",
    "age",
    "gender",
    "zipcodeOri",
    "merchant",
    "zipMerchant",
    "category",
    "amount",
    "fraud",
)

# Spark SQL types of the transaction columns.
TRANSACTION_TYPES = {
    "step": "int",
    "customer": "string",
    "age": "string",
    "gender": "string",
    "zipcodeOri": "string",
    "merchant": "string",
    "zipMerchant": "string",
    "category": "string",
    "amount": "double",
    "fraud": "int",
}

TRANSACTION_DDL = ", ".join(f"{c} {TRANSACTION_TYPES[c]}" for c in TRANSACTION_COLUMNS)

# Field texts that mean "missing" in the exported CSV files.
MISSING_TOKENS = ("", "NA", "NaN", "null", "N/A")

# Seed of every seeded choice (sampling and splitting).
DEFAULT_SEED = 42

# Share of rows that goes to the test split.
DEFAULT_TEST_SIZE = 0.2

# First day of the step index: step d is the day starting at this date plus d days.
STEP_EPOCH = "2026-03-01 00:00:00"


@dataclass(frozen=True)
class Roles:
    """Which column plays which part in the pipeline."""

    label: str = "fraud"
    customer: str = "customer"
    merchant: str = "merchant"
    categorical: tuple[str, ...] = ("age", "gender", "category")
    numeric: tuple[str, ...] = ("amount",)
    identifiers: tuple[str, ...] = ("customer", "merchant", "step", "zipcodeOri", "zipMerchant")
    constant_candidates: tuple[str, ...] = ("zipcodeOri", "zipMerchant")
    key: str = "row_id"
    copy: str = "copy_id"
    extra_keys: tuple[str, ...] = field(default_factory=tuple)

    def not_features(self) -> set[str]:
        return set(self.identifiers) | {self.label, self.key, self.copy} | set(self.extra_keys)


DEFAULT_ROLES = Roles()
