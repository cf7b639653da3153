"""Write text output for downstream consumers that require a single file."""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from forecast_lake.sinks.folders import Folder


def write_single_file(lines_df: DataFrame, path: str, file_name: str) -> str:
    """Write a string column, in row order, to the new file ``file_name`` under ``path`` and return its location.

    Each value is followed by a line feed. Tasks write part files in parallel. On a mounted file system they
    also copy each part to its offset in the merged file. Other storage allows only one writer per file, so
    the parts are concatenated sequentially.
    """
    spark = lines_df.sparkSession
    folder = Folder(lines_df.sparkSession, path)
    with folder.temporary("_parts") as temp_dir:
        lines_df.write.text(folder.locate(temp_dir), compression="none", lineSep="\n")
        # Sort by the partition index at the start of each part file's name.
        files = sorted(
            folder.files(temp_dir), key=lambda file: (int(file.split("-")[1]), file)
        )
        part_paths = [f"{temp_dir}/{file}" for file in files]
        if not folder.mounted_at:
            folder.concatenate(part_paths, file_name)
            return folder.locate(file_name)
        root = folder.mounted_at
        merged_path = f"{temp_dir}/whole"

        def copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part_path, offset in zip(*batch.to_pydict().values()):
                    with open(root / part_path, "rb") as source, open(
                        root / merged_path, "r+b"
                    ) as target:
                        target.seek(offset)
                        shutil.copyfileobj(source, target)
                yield batch

        (root / merged_path).touch()
        offsets = accumulate(map(folder.size, part_paths), initial=0)
        offsets_df = spark.createDataFrame(
            list(zip(part_paths, offsets)), "part string, offset bigint"
        )
        offsets_df.mapInArrow(copy_parts, offsets_df.schema).count()
        folder.rename(merged_path, file_name)
    return folder.locate(file_name)
