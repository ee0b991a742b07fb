"""Stage CSV exports, either as the first step of a load or as a standalone job."""

from pyspark.sql import DataFrame, SparkSession

from shiplag.load.rules import LOADED_COLUMNS
from shiplag.sources import csv_export
from shiplag.sources.csv_export import ExportFormat, StagingTable, stage_export
from shiplag.sources.storage import fingerprint, releasing_intermediates
from shiplag.sources.versions import open_draft_version


def stage_for_load(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str,
    export_format: ExportFormat,
    staging_dir: str | None,
) -> tuple[DataFrame, str]:
    """Stage the columns to load and return the records with a run id that fingerprints the files.

    Quarantined lines may contain PII, so by default they are stored in a sibling directory
    outside the warehouse.
    """
    run_id = fingerprint(spark, export_dir, export_format)
    staging_dir = staging_dir or f"{warehouse_dir.rstrip('/')}-staging"
    staging = stage_export(
        spark, export_dir, staging_dir, export_format, LOADED_COLUMNS, run_id
    )
    return staging.records, run_id


@releasing_intermediates()
def recover_export(
    spark: SparkSession,
    export_dir: str,
    encoding: str = "UTF-8",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return the recoverable data from a corrupt export with multiline records.

    The ``staging`` table has a row for every record, header, empty line and quarantined line, with
    its source file, starting line and line count. ``unread_files`` lists the skipped files.

    Raises:
        UnaccountedLinesError: Staged and source line counts do not reconcile. Nothing is published.
    """
    export_format = ExportFormat(encoding, multi_line=True)
    draft = open_draft_version(spark, output_dir)
    parsed_df = csv_export.read_export(spark, export_dir, export_format).rows
    staged_df = draft.write("staging", parsed_df, partition_by=["status"])
    draft.write("unread_files", csv_export.unread_files(spark, export_dir))
    csv_export.validate_line_counts(StagingTable(staged_df), export_dir, export_format)
    draft.publish()
    return staged_df
