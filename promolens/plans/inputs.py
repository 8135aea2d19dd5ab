"""The clean tables of one run, built lazily from the raw exports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from promolens.plans import ingest
from promolens.plans.facts import PurchaseFacts
from promolens.sources.raw import read_raw

DEFAULT_AS_OF = "2025-01-01"
"""Default report day: the day after the exports' activity window
(2022-01-01..2024-12-31), so tenure, churn and status are reproducible.
Override with the ``promolens.asOf`` session setting or an argument."""


def report_as_of(spark: SparkSession, as_of=None):
    """The as-of day for a run: argument, else ``promolens.asOf``, else the default."""
    if as_of is not None:
        return as_of
    return spark.conf.get("promolens.asOf", DEFAULT_AS_OF)


@dataclass
class CleanTables:
    """Clean DataFrames for one run; each is derived from its raw export on first use."""

    spark: SparkSession
    raw_dir: str
    as_of: object = None
    _cache: dict = field(default_factory=dict)

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, table)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def email(self) -> DataFrame:
        return self._get("email", lambda: ingest.clean_email_campaigns(
            self.raw("staging_email_campaigns")))

    @property
    def ads(self) -> DataFrame:
        return self._get("ads", lambda: ingest.clean_paid_ads(self.raw("staging_paid_ads")))

    @property
    def social(self) -> DataFrame:
        return self._get("social", lambda: ingest.clean_social_posts(
            self.raw("staging_social_media_organic")))

    @property
    def txn(self) -> DataFrame:
        return self._get("txn", lambda: ingest.clean_transactions(
            self.raw("staging_customer_transactions")))

    @property
    def cust(self) -> DataFrame:
        return self._get("cust", lambda: ingest.clean_customers(
            self.raw("staging_customer_master"), report_as_of(self.spark, self.as_of)))

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: ingest.clean_order_lines(self.raw("staging_order_lines")))

    @property
    def facts(self) -> PurchaseFacts | None:
        """Stored facts of the purchases; None where reports must derive them from ``txn``."""
        return None


def clean_tables(spark: SparkSession, raw_dir: str, as_of=None) -> CleanTables:
    return CleanTables(spark, raw_dir, as_of)
