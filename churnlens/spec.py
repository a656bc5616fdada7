"""The feature specification shared by every job.

A subscriber row has 13 numeric features and a binary label.  Each feature
has three spellings: the header of the raw CSV export, the canonical column
name of the feature table, and the key used in JSON scoring requests.  One
frozen ``FeatureSpec`` holds all three so that the load job, the trainer and
the scorer can never disagree on names or order.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feature:
    raw: str
    name: str
    request: str
    dtype: str  # Spark SQL type of the feature-table column


@dataclass(frozen=True)
class FeatureSpec:
    features: tuple[Feature, ...]
    label_raw: str
    label: str
    key: str
    categorical: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    @property
    def request_names(self) -> list[str]:
        return [f.request for f in self.features]

    @property
    def raw_names(self) -> list[str]:
        return [f.raw for f in self.features]

    @property
    def required_headers(self) -> list[str]:
        """The 14 CSV headers a file must carry, in their required order."""
        return self.raw_names + [self.label_raw]

    @property
    def table_columns(self) -> list[str]:
        """Canonical feature-table columns: the 13 features then the label."""
        return self.names + [self.label]

    def feature(self, name: str) -> Feature:
        for f in self.features:
            if name in (f.name, f.request, f.raw):
                return f
        raise KeyError(name)

    @property
    def coefficient_names(self) -> list[str]:
        """Names of model positions 0..13: request names, then 'intercept'."""
        return self.request_names + ["intercept"]


# The churn feature table.  Raw headers (three of them contain two spaces),
# canonical names, request keys and types, in feature-table order.
CHURN = FeatureSpec(
    features=(
        Feature("Call  Failure", "call_failure", "Call_Failure", "int"),
        Feature("Complains", "complains", "Complains", "int"),
        Feature("Subscription  Length", "subscription_length", "Subscription_Length", "int"),
        Feature("Charge  Amount", "charge_amount", "Charge_Amount", "int"),
        Feature("Seconds of Use", "seconds_of_use", "Seconds_of_Use", "int"),
        Feature("Frequency of use", "frequency_of_use", "Frequency_of_use", "int"),
        Feature("Frequency of SMS", "frequency_of_sms", "Frequency_of_SMS", "int"),
        Feature("Distinct Called Numbers", "distinct_called_numbers", "Distinct_Called_Numbers", "int"),
        Feature("Age Group", "age_group", "Age_Group", "int"),
        Feature("Tariff Plan", "tariff_plan", "Tariff_Plan", "int"),
        Feature("Status", "status", "Status", "int"),
        Feature("Age", "age", "Age", "int"),
        Feature("Customer Value", "customer_value", "Customer_Value", "double"),
    ),
    label_raw="Churn",
    label="churn",
    key="subscriber_id",
    categorical=("complains", "age_group", "tariff_plan", "status"),
)
