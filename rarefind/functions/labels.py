"""Column expressions for parsing binary labels and mapping values to display names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

# Accepted label values for each class. Matching ignores case and surrounding whitespace.
NEGATIVE_LABELS = ("0", "false", "no", "non-fraud", "legit")
POSITIVE_LABELS = ("1", "true", "yes", "fraud", "fraudulent")


def parse_text_label(text: Column) -> Column:
    """Parse a string label as 0 or 1; unrecognized values become null."""

    def matches_any(labels: Sequence[str]) -> Column:
        whitespace = r"\p{IsWhite_Space}*+"
        return text.rlike(rf"\A{whitespace}(?i:{'|'.join(labels)}){whitespace}\z")

    return F.when(matches_any(NEGATIVE_LABELS), 0).when(matches_any(POSITIVE_LABELS), 1)


def parse_numeric_label(number: Column) -> Column:
    """Convert numeric 0 and 1 to integers; all other values become null."""
    return F.when(number == 0, 0).when(number == 1, 1)


def parse_label(target: Column, data_type: DataType) -> Column:
    """Parse a boolean, numeric or string target as a 0/1 label; invalid values become null."""
    if isinstance(data_type, BooleanType):
        return target.cast("int")
    if isinstance(data_type, NumericType):
        return parse_numeric_label(target)
    return parse_text_label(target.cast("string"))


def label_name(label: Column) -> Column:
    """Return the display name of a 0/1 label."""
    return F.when(label == 1, "Fraud").when(label == 0, "Non-Fraud")


def anomaly_name(flag: Column) -> Column:
    """Return the display name of a 0/1 anomaly flag."""
    return F.when(flag == 1, "Anomaly").when(flag == 0, "Normal")


def feature_name(names: Sequence[str], slot: Column | str = "slot") -> Column:
    """Return the feature name at index ``slot``, or null if the index is out of range."""
    return F.get(F.lit(list(names)).cast("array<string>"), slot)
