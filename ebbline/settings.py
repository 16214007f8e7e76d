"""The business parameters of a run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

AS_OF_KEY = "spark.ebbline.asOf"
BANK_NAME_KEY = "spark.ebbline.bankName"
SEED_KEY = "spark.ebbline.seed"
WORKSPACE_KEY = "spark.ebbline.workspace"


@dataclass(frozen=True)
class Settings:
    """Configuration that must be consistent across all jobs.

    Attributes:
        as_of: The extract date, used to compute ages and tenures and to identify future dates.
        bank_name: The bank name to mask in all shared output.
        seed: The seed for all pseudo-random operations.
    """

    as_of: date = date(2026, 6, 24)
    bank_name: str = "KZQ"
    seed: int = 42

    @classmethod
    def from_session(cls, spark: SparkSession) -> Settings:
        """Read the ``spark.ebbline.*`` options, falling back to the default for any that are unset."""
        return cls(
            as_of=date.fromisoformat(spark.conf.get(AS_OF_KEY, cls.as_of.isoformat())),
            bank_name=spark.conf.get(BANK_NAME_KEY, cls.bank_name),
            seed=int(spark.conf.get(SEED_KEY, str(cls.seed))),
        )
