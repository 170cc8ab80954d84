"""Derived DataFrames shared by multiple jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from txrisk.payments import (
    enrichment,
    features,
    lookups,
    model_alerts,
    rule_alerts,
    scoring,
)
from txrisk.payments.rules import ModelAlertRules, RuleAlertRules, ScoreRules
from txrisk.sources.tables import read_raw_payments, read_payments, read_table


@dataclass(frozen=True)
class Feeds:
    """Payments, lookups, scores and alerts derived from the tables in ``source``.

    Each DataFrame is built lazily on first access. The property caches the query plan, not the data.
    """

    spark: SparkSession
    source: str
    score_rules: ScoreRules = ScoreRules()
    alert_rules: RuleAlertRules = RuleAlertRules()
    model_rules: ModelAlertRules = ModelAlertRules()

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.source, name)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Raw payments, including duplicates."""
        return read_raw_payments(self.spark, self.source)

    @cached_property
    def payments(self) -> DataFrame:
        """Deduplicated payments."""
        return read_payments(self.spark, self.source)

    @cached_property
    def profiles(self) -> DataFrame:
        """The latest known profile values for each user."""
        return self._latest(lookups.PROFILES)

    @cached_property
    def devices(self) -> DataFrame:
        """The latest reputation attributes for each device."""
        return self._latest(lookups.DEVICES)

    @cached_property
    def indicators(self) -> DataFrame:
        """The latest threat report for each indicator value."""
        return self._latest(lookups.INDICATORS)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The current ``is_fraud`` label for each investigated payment."""
        return self._latest(lookups.VERDICTS)

    @cached_property
    def enriched(self) -> DataFrame:
        """Payments enriched with user profiles, device reputation and running velocity."""
        return enrichment.enrich_payments(self.deliveries, self.profiles, self.devices)

    @cached_property
    def scores(self) -> DataFrame:
        """The score and decision for each payment."""
        return scoring.score_payments(
            self.deliveries, self.profiles, self.devices, self.score_rules
        )

    @cached_property
    def rule_alerts(self) -> DataFrame:
        """Alerts from the four rule-based detectors."""
        return rule_alerts.rule_alerts(
            self.deliveries,
            self.profiles,
            self.devices,
            self.indicators,
            self.alert_rules,
        )

    @cached_property
    def comprehensive_alerts(self) -> DataFrame:
        """Model, velocity and travel alerts."""
        return model_alerts.comprehensive_alerts(
            self.deliveries, self.table("ml_predictions"), self.model_rules
        )

    @cached_property
    def features(self) -> DataFrame:
        """The model features for each payment."""
        return features.ml_features(self.deliveries, self.profiles)

    def _latest(self, lookup: lookups.LookupTable) -> DataFrame:
        return lookup.latest(self.table(lookup.source_table))
