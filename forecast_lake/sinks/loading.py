"""Append validated CSV records to a target table and quarantine bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.formats import PARQUET
from forecast_lake.operators.records import (
    OnError,
    bad_records,
    filter_loadable_records,
)
from forecast_lake.sinks.commits import write_apart
from forecast_lake.sinks.tables import (
    AppendTable,
    Audit,
    FileTarget,
    Target,
    resolve_batch_name,
    conform_to_schema,
)


def load_records(
    validated_df: DataFrame,
    target: Target,
    quarantine_path: str,
    on_error: OnError,
    batch: str | None = None,
    audit: Audit | None = None,
) -> None:
    """Append loadable records to ``target`` in one commit, and bad records to ``quarantine_path``.

    Records are parsed once, in a single write partitioned by validation status, and each table commits its
    partition without rewriting it. Good records are reread only to load a database or to exclude files that
    contain a bad record. The quarantine commits first, so a committed batch always has its rejects recorded.
    """
    spark = validated_df.sparkSession
    batch = resolve_batch_name(batch)
    quarantine_table = AppendTable(
        spark, quarantine_path, bad_records(validated_df).schema
    )
    if target.has_batch(batch):
        return
    column_names = dict.fromkeys(
        [
            *conform_to_schema(validated_df, target.schema).columns,
            *quarantine_table.schema.names,
        ]
    )
    records_df = validated_df.select(*column_names)
    # Filter pushdown would repeat the parsing, so placeholder rows for files with no records go to a third partition.
    status = F.expr(
        "CASE WHEN problem IS NULL THEN 'good' WHEN problem = 'no_records' THEN 'none' ELSE 'bad' END"
    )
    is_file_target = isinstance(target, FileTarget)
    staging_root = target.folder if is_file_target else quarantine_table.folder
    with write_apart(
        records_df.withColumn("verdict", status),
        staging_root,
        "verdict",
        ("good", "bad", "none"),
    ) as partitions:
        staged_good, staged_bad, _ = partitions
        quarantine_table.adopt(staged_bad, batch)
        if is_file_target and not (staged_bad.files and on_error is OnError.SKIP_FILE):
            target.adopt(staged_good, batch, audit)
        else:
            good_df = PARQUET.scan(spark, staged_good.paths(), records_df.schema)
            target.append(
                filter_loadable_records(
                    good_df, quarantine_table.read([batch]), on_error
                ),
                batch,
                audit,
            )
