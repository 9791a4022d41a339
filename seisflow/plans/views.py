"""Presentation views: the marts without their audit columns.

Views are published over the stored mart tables, so they always show a
mart's current rows; Catalyst inlines the view and prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seisflow.plans.marts import AUDIT_COLUMNS

VIEW_OF = {
    "dim_date_view": "dim_date",
    "dim_event_classification_view": "dim_event_classification",
    "dim_alert_status_view": "dim_alert_status",
    "dim_location_view": "dim_location",
    "fact_seismic_event_view": "fact_seismic_event",
}


def presentation_columns(mart: DataFrame) -> list[str]:
    return [c for c in mart.columns if c not in AUDIT_COLUMNS]


def publish_view(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    """Publish ``mart`` minus its audit columns as the temporary view ``name``."""
    view = mart.select(*presentation_columns(mart))
    view.createOrReplaceTempView(name)
    return spark.table(name)


def publish_stored_view(spark: SparkSession, path: str, columns: list[str], name: str) -> DataFrame:
    """Publish columns of the stored mart at ``path``; the view reads whatever the folder holds when asked."""
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {listed} FROM parquet.`{path}`")
    return spark.table(name)
