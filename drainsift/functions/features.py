"""Feature definitions that map readings to labels and ``feature=label`` items."""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from drainsift.functions import literals


@dataclass(frozen=True)
class Feature:
    """Base class for features, defined by the name used in items and a possibly nested source column."""

    name: str
    column: str

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(
                f"a feature name consists of letters, digits and underscores: {self.name!r}"
            )

    @property
    def label_column(self) -> str:
        """The name of this feature's label column in labelled records. A null label produces no item."""
        return f"label_{self.name}"

    def label(self) -> Column:
        """Return the reading's label, or null if it produces no item."""
        return F.expr(self.label_sql())

    def label_sql(self) -> str:
        """Return the SQL expression for :meth:`label`."""
        raise NotImplementedError

    def item(self) -> Column:
        """Return the ``feature=label`` string for a labelled record, or null if the label is null."""
        return F.expr(self.item_sql())

    def item_sql(self) -> str:
        """Return the SQL expression for :meth:`item`."""
        return f"concat('{self.name}=', {self.label_column})"


@dataclass(frozen=True)
class CategoricalFeature(Feature):
    """A feature labelled by its string value. Null and ``junk`` values map to the ``fallback`` label, if set."""

    junk: tuple[str, ...] = ()
    fallback: str | None = None

    def label_sql(self) -> str:
        value = f"CAST({self.column} AS STRING)"
        is_invalid = " OR ".join(
            [
                f"{value} IS NULL",
                *[f"{value} = {literals.text(code)}" for code in self.junk],
            ]
        )
        return f"if({is_invalid}, {literals.text(self.fallback)}, {value})"


@dataclass(frozen=True)
class FixedLabel:
    """A label for readings from ``low`` to ``high``, inclusive. These readings are excluded from binning."""

    label: str
    low: float = -math.inf
    high: float = math.inf


@dataclass(frozen=True)
class Legend:
    """The key and outer bin edges used to display a feature in reports."""

    key: str
    low: float
    high: float


@dataclass(frozen=True)
class NumericFeature(Feature):
    """A numeric feature labelled by the first matching fixed label, falling back to its equal-frequency bin.

    Null, NaN and readings outside ``low``..``high`` produce no item.
    """

    low: float = -math.inf
    high: float = math.inf
    fixed: tuple[FixedLabel, ...] = ()
    bins: int = 4
    legend: Legend | None = None

    def __post_init__(self):
        super().__post_init__()
        if self.bins < 1:
            raise ValueError(f"feature {self.name} needs at least one bin")

    @property
    def cuts_column(self) -> str:
        """The name of the column that supplies this feature's ascending cut points during labelling."""
        return f"cuts_{self.name}"

    @property
    def labels(self) -> list[str]:
        """All possible labels for this feature."""
        bin_labels = [f"q{bin_number}" for bin_number in range(1, self.bins + 1)]
        return list(dict.fromkeys(bin_labels + [fixed.label for fixed in self.fixed]))

    def with_bins(self, bins: int) -> "NumericFeature":
        """Return a copy with the given number of bins."""
        return replace(self, bins=bins)

    def present_value(self) -> Column:
        """Return the reading without range validation, replacing NaN with null."""
        return F.expr(f"nanvl(CAST({self.column} AS DOUBLE), NULL)")

    def valid_value(self) -> Column:
        """Return the reading if it is in range, otherwise null."""
        return F.expr(
            f"CASE WHEN {self._covers(self)} THEN CAST({self.column} AS DOUBLE) END"
        )

    def fixed_label(self) -> Column:
        """Return the fixed label for a valid reading, or null if none matches."""
        return F.expr(self._if_valid(self._fixed_cases(), literals.text(None)))

    def binned_value(self) -> Column:
        """Return the reading if it is eligible for binning, otherwise null. Cut points are fitted on these values."""
        return F.expr(self.binned_value_sql())

    def binned_value_sql(self) -> str:
        """Return the SQL expression for :meth:`binned_value`."""
        return self._if_valid(
            [(self._covers(fixed), "NULL") for fixed in self.fixed],
            f"CAST({self.column} AS DOUBLE)",
        )

    def label_sql(self) -> str:
        """Return the label SQL. Bins are right-closed: count cuts strictly below the reading, including duplicates."""
        bin_cases = [
            (f"{self.column} > get({self.cuts_column}, {i})", f"'q{i + 2}'")
            for i in range(self.bins - 1)
        ]
        return self._if_valid([*self._fixed_cases(), *reversed(bin_cases)], "'q1'")

    def edges_sql(self) -> str:
        """Return SQL for the cut points plus the legend's outer edges, which are display-only and never clamp."""
        low = literals.number(self.legend.low)
        high = literals.number(self.legend.high)
        return f"concat(array({low}), coalesce({self.cuts_column}, array()), array({high}))"

    def _covers(self, bounds: "NumericFeature | FixedLabel") -> str:
        """Return a SQL range check for the reading. NaN sorts above infinity, so the upper bound always rejects it."""
        return f"{self.column} >= {literals.number(bounds.low)} AND {self.column} <= {literals.number(bounds.high)}"

    def _fixed_cases(self) -> list[tuple[str, str]]:
        return [
            (self._covers(fixed), literals.text(fixed.label)) for fixed in self.fixed
        ]

    def _if_valid(self, cases: Sequence[tuple[str, str]], otherwise: str) -> str:
        """Build a CASE expression from ``cases`` and ``otherwise`` that evaluates to null for invalid readings."""
        branches = " ".join(
            f"WHEN {condition} THEN {result}" for condition, result in cases
        )
        case_sql = f"CASE {branches} ELSE {otherwise} END" if cases else otherwise
        return f"CASE WHEN {self._covers(self)} THEN {case_sql} END"


@dataclass(frozen=True)
class FeatureSet:
    """The target feature and the condition features that rules use to predict it.

    ``unmined`` features produce no items, but reports still show their bin edges.
    """

    target: NumericFeature
    conditions: tuple[Feature, ...]
    unmined: tuple[NumericFeature, ...] = ()

    def __post_init__(self):
        if len({feature.name.lower() for feature in self.all}) < len(self.all):
            raise ValueError("feature names must differ by more than case")

    @property
    def all(self) -> tuple[Feature, ...]:
        """All features in basket order."""
        return (self.target, *self.conditions)

    @property
    def numeric(self) -> list[NumericFeature]:
        """The numeric features."""
        return [feature for feature in self.all if isinstance(feature, NumericFeature)]

    @property
    def binned(self) -> list[NumericFeature]:
        """The features that require cut points."""
        return [
            feature for feature in (*self.numeric, *self.unmined) if feature.bins > 1
        ]

    @property
    def published(self) -> list[NumericFeature]:
        """The features whose bin edges appear in reports."""
        return [feature for feature in self.binned if feature.legend]

    @property
    def label_columns(self) -> list[str]:
        """The label columns that make up a basket."""
        return [feature.label_column for feature in self.all]

    def with_plain_columns(self) -> "FeatureSet":
        """Return a copy in which each feature reads its own top-level column; see :meth:`plain_columns`."""

        def flatten(feature):
            return replace(feature, column=f"reading_{feature.name}")

        return FeatureSet(
            flatten(self.target),
            tuple(map(flatten, self.conditions)),
            tuple(map(flatten, self.unmined)),
        )

    def plain_columns(self) -> list[str]:
        """Return select expressions that alias the readings to the names :meth:`with_plain_columns` expects."""
        return [
            f"{feature.column} AS reading_{feature.name}"
            for feature in (*self.all, *self.unmined)
        ]

    def extended(self, extra_conditions: Iterable[Feature]) -> "FeatureSet":
        """Return a copy with additional condition features."""
        return replace(self, conditions=(*self.conditions, *extra_conditions))

    def excluding(self, excluded: str) -> "FeatureSet":
        """Apply a comma-separated exclusion list. The whole string is trimmed, then entries are matched exactly.

        Excluding a condition's name removes its items; excluding its legend key removes its bin edges from reports.
        The target is always retained, and unknown names are ignored.
        """
        exclusions = set(
            re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", excluded).split(",")
        )
        hidden = [
            feature for feature in self.published if feature.legend.key in exclusions
        ]
        included = [
            feature for feature in self.conditions if feature.name not in exclusions
        ]
        return replace(
            self,
            conditions=tuple(
                replace(feature, legend=None) if feature in hidden else feature
                for feature in included
            ),
            unmined=tuple(
                feature
                for feature in self.published
                if feature not in (self.target, *included, *hidden)
            ),
        )


def build_item_array(features: Sequence[Feature]) -> Column:
    """Build an array of a labelled record's non-null items, in the order of ``features``."""
    return F.expr(
        literals.non_null_array_sql(feature.item_sql() for feature in features)
    )


# The standard features in basket order: item names, valid ranges, fixed labels, invalid codes and report legends.
RATE = NumericFeature("rate", "rate", legend=Legend("rate", 0, 1))
CPU = NumericFeature("cpu", "cpu", 0, 100, legend=Legend("cpu", 0, 100))
DISTANCE = NumericFeature(
    "distance", "distance", fixed=(FixedLabel("yes", low=100), FixedLabel("no")), bins=1
)
TEMPERATURE = NumericFeature(
    "temp", "temperature", 5, 100, legend=Legend("temperature", 5, 100)
)
VOLTAGE = NumericFeature("voltage", "voltage", bins=3)
SCREEN = NumericFeature(
    "screen",
    "screen",
    -1,
    255,
    (FixedLabel("auto", -1, -1),),
    legend=Legend("screen", 0, 255),
)
MOBILE_NETWORK = CategoricalFeature(
    "mobileNetType", "mobile_network", ("null", "0", "16", "18", "19", "30"), "unknown"
)
NETWORK = CategoricalFeature("netType", "network", ("null",), "unknown")
WIFI_STRENGTH = NumericFeature(
    "wifiStrength", "wifi_strength", -100, 0, legend=Legend("wifiStrength", -100, 0)
)
WIFI_SPEED = NumericFeature(
    "wifiSpeed", "wifi_speed", low=0, legend=Legend("wifiSpeed", 0, math.inf)
)

STANDARD_FEATURES = FeatureSet(
    RATE,
    (
        CPU,
        DISTANCE,
        TEMPERATURE,
        VOLTAGE,
        SCREEN,
        MOBILE_NETWORK,
        NETWORK,
        WIFI_STRENGTH,
        WIFI_SPEED,
    ),
)

RATE_ONLY = FeatureSet(RATE, ())

LOW_DRAIN, HIGH_DRAIN = "rate=q1", "rate=q4"
