"""Encode clients and scoring requests as model feature vectors.

Deliberately excluded: balance (its missingness leaks the label), account count (redundant with contract
count), nationality and residence (near-zero variance), and all identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    bit_xor,
    coalesce,
    concat,
    get,
    lit,
    nullif,
    xxhash64,
)

from ebbline.errors import InvalidDataError, MissingInputError
from ebbline.features.clients import impute_missing, median_age
from ebbline.functions.arithmetic import array_constant
from ebbline.functions.labels import recode
from ebbline.operators.frames import melt
from ebbline.operators.joins import join_lookups
from ebbline.session import materialise, run_concurrently
from ebbline.sources.folder import Folder

NUMERIC_FEATURES = (
    "salary",
    "amount_total",
    "fixedrate_mean",
    "nb_produits",
    "age",
    "salary_missing",
)
FREQUENCY_ENCODED = ("industry", "branch")
ONE_HOT_ENCODED = (
    "marital_status",
    "nature_client",
    "partyclass",
    "score_kyc",
    "completed_file",
    "lob",
)

# Up to this many indicators, one comparison per indicator is faster than concatenating zero-filled arrays.
_MAX_COMPARISONS = 64


def is_train() -> Column:
    """Return whether the row belongs to the training split."""
    return F.col("split") == "train"


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding that drops each attribute's first category, which the others imply."""

    categories: list[tuple[str, str]]

    @classmethod
    def fit(cls, clients: DataFrame) -> OneHotEncoding:
        """Collect the categories of the one-hot attributes, ordered by attribute and then by code point."""
        pairs = (
            melt(clients.select(*ONE_HOT_ENCODED).distinct(), ONE_HOT_ENCODED)
            .dropna()
            .distinct()
            .collect()
        )
        values = {
            name: sorted(value for attribute, value in pairs if attribute == name)
            for name in ONE_HOT_ENCODED
        }
        return cls(
            [(name, value) for name in ONE_HOT_ENCODED for value in values[name][1:]]
        )

    @property
    def names(self) -> list[str]:
        """Indicator names in vector order, such as ``score_kyc_LR``."""
        return [f"{attribute}_{value}" for attribute, value in self.categories]

    def vector(self) -> Column:
        """Return the indicators as a dense 0/1 array. Null, dropped and unseen categories encode as all zeros."""
        if 0 < len(self.categories) <= _MAX_COMPARISONS:
            return array(
                *(
                    F.col(name).eqNullSafe(value).cast("double")
                    for name, value in self.categories
                )
            )
        parts = []
        zeros = partial(array_repeat, lit(0.0))
        for _, width, position in self._lookups():
            index = nullif(position, lit(0)) - 1
            one_hot = concat(zeros(index), array(lit(1.0)), zeros(width - 1 - index))
            parts.append(coalesce(one_hot, zeros(width)))
        return concat(*parts)

    def hot_positions(self) -> Column:
        """Return the zero-based indices of the row's active indicators."""
        return self._hot(range(len(self.categories)), "int")

    def hot_names(self) -> Column:
        """Return the names of the row's active indicators."""
        return self._hot(self.names, "string")

    def _hot(self, labels: Sequence, label_type: str) -> Column:
        """Return the labels of the row's active indicators.

        Precomputed arrays avoid a higher-order function, which Spark evaluates without codegen.
        """
        parts = []
        for offset, width, position in self._lookups():
            label_lookup = [[], *([label] for label in labels[offset : offset + width])]
            parts.append(
                get(array_constant(label_lookup, f"array<{label_type}>"), position)
            )
        return concat(*parts)

    def _lookups(self) -> Iterator[tuple[int, int, Column]]:
        """Yield each attribute's vector offset, indicator count and one-based active position (0 if none)."""
        offset = 0
        for name in ONE_HOT_ENCODED:
            values = [
                value for attribute, value in self.categories if attribute == name
            ]
            position = array_position(
                array_constant(values, "string"), F.col(name)
            ).cast("int")
            yield offset, len(values), coalesce(position, lit(0))
            offset += len(values)


@dataclass(frozen=True)
class FrequencyEncoding:
    """Training-set relative frequencies of branch and industry, whose cardinality is too high to one-hot encode."""

    shares: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> FrequencyEncoding:
        """Compute each category's relative frequency among the given clients, ignoring nulls."""
        counts = materialise(
            melt(train_df, FREQUENCY_ENCODED, "attribute")
            .dropna()
            .groupBy("attribute", "value")
            .count()
        )
        totals = dict(counts.groupBy("attribute").sum("count").collect())
        total = recode(
            F.col("attribute"),
            {name: totals.get(name, 1) for name in FREQUENCY_ENCODED},
        )
        return cls(
            counts.select("attribute", "value", (F.col("count") / total).alias("share"))
        )

    def apply(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add ``industry_freq`` and ``branch_freq``, using 0 for null or unseen categories."""
        lookups = {
            name: self.shares.filter(F.col("attribute") == name)
            .select("value", "share")
            .toDF(name, f"{name}_freq")
            for name in FREQUENCY_ENCODED
        }
        return join_lookups(df, lookups, id_col).fillna(
            0.0, [f"{name}_freq" for name in FREQUENCY_ENCODED]
        )

    def checksum(self) -> int | None:
        """Return an order-independent checksum of the frequency table."""
        return self.shares.agg(bit_xor(xxhash64(*self.shares.columns))).first()[0]


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted encoder that gives new rows the same features, in the same order, as the training data."""

    usual_age: float
    frequencies: FrequencyEncoding
    indicators: OneHotEncoding

    COLUMNS_FILE = "columns.json"
    FREQUENCIES_TABLE = "frequencies"

    @classmethod
    def fit(cls, clients: DataFrame) -> FeatureEncoder:
        """Fit the frequencies on the training split, and the median age and categories on all clients."""
        components = run_concurrently(
            clients.sparkSession,
            {
                "usual_age": lambda: median_age(clients),
                "frequencies": lambda: FrequencyEncoding.fit(
                    clients.filter(is_train())
                ),
                "indicators": lambda: OneHotEncoding.fit(clients),
            },
        )
        return cls(**components)

    @property
    def columns(self) -> list[str]:
        """Feature names in vector order."""
        return [
            *NUMERIC_FEATURES,
            *(f"{name}_freq" for name in FREQUENCY_ENCODED),
            *self.indicators.names,
        ]

    def encode(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add the two frequency columns and the unscaled ``features`` vector."""
        numeric_cols = [
            *(impute_missing(name, self.usual_age) for name in NUMERIC_FEATURES),
            *(F.col(f"{name}_freq") for name in FREQUENCY_ENCODED),
        ]
        vector = concat(
            array(*(col.cast("double") for col in numeric_cols)),
            self.indicators.vector(),
        )
        return self.frequencies.apply(df, id_col).withColumn("features", vector)

    def save(self, folder: Folder) -> dict[str, Any]:
        """Save the encoder and return the metadata that identifies it."""
        saved_frequencies = FrequencyEncoding(
            folder.write_table(self.FREQUENCIES_TABLE, self.frequencies.shares)
        )
        metadata = {
            "columns": self.columns,
            "usual_age": self.usual_age,
            "categories": [list(category) for category in self.indicators.categories],
            "frequencies_checksum": saved_frequencies.checksum(),
        }
        folder.write_json(self.COLUMNS_FILE, metadata)
        return metadata

    @classmethod
    def load(cls, folder: Folder, expected_metadata: dict[str, Any]) -> FeatureEncoder:
        """Load an encoder, raising if an artefact is missing or does not match the metadata from :meth:`save`."""
        metadata = folder.read_json(cls.COLUMNS_FILE)
        if metadata is None:
            raise MissingInputError(
                f"The column order is missing: expected {folder.path_of(cls.COLUMNS_FILE)}"
            )
        if not folder.has(cls.FREQUENCIES_TABLE):
            raise MissingInputError(
                f"The frequencies are missing: expected {folder.path_of(cls.FREQUENCIES_TABLE)}"
            )
        frequencies = FrequencyEncoding(
            folder.read_table(
                cls.FREQUENCIES_TABLE, "attribute string, value string, share double"
            )
        )
        if (
            metadata != expected_metadata
            or frequencies.checksum() != expected_metadata["frequencies_checksum"]
        ):
            raise InvalidDataError(
                f"The column order or the frequencies at {folder.path} are from another run."
            )
        return cls(
            metadata["usual_age"],
            frequencies,
            OneHotEncoding(list(map(tuple, metadata["categories"]))),
        )
