"""A data-skipping index that lets a refresh read only the fact files relevant to its selection.

Files are identified by name, size and modification time. Unindexed files are always read, so a
stale index affects performance but never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.pruning import (
    FactSelection,
    get_date_spans,
    build_pushdown_filter,
)
from adtally.schemas import FACTS, TableSpec
from adtally.sources.files import DataFile, Location
from adtally.sources.folder import read_files
from adtally.sources.scratch import ScratchDir
from adtally.sources.tables import Log

SPANS = TableSpec(
    "indexed_fact_spans",
    {
        "placement_id": "bigint",
        "min_date": "date",
        "max_date": "date",
        "import_record_id": "bigint",
        "file": "string",
    },
    sort_by=("placement_id",),
)
# Every indexed file also has a marker row with a null import_record_id.
IMPORTS = TableSpec(
    "indexed_imports",
    {"import_record_id": "bigint", "file": "string"},
    sort_by=("import_record_id",),
)


def _file_fingerprint(file: DataFile) -> str:
    encoded_name = quote(file.path.rpartition("/")[2], safe="!$&'()*+,;=@")
    return f"{encoded_name}:{file.size}:{file.modified}"


def _collect_file_names(df: DataFrame) -> set[str]:
    """Collect distinct file fingerprints to the driver. This is less data than Spark holds to plan a scan."""
    return {row.file for row in df.select("file").distinct().collect()}


class FactIndex:
    """Index of the placements, date spans and imports in each fact file, stored as two logs under ``root``."""

    def __init__(self, root: Location):
        self._spark = root.spark
        self._spans = Log(root / SPANS.name, SPANS)
        self._imports = Log(root / IMPORTS.name, IMPORTS)

    def exists(self) -> bool:
        return self._imports.exists()

    def _unknown(self, files: Sequence[DataFile]) -> list[DataFile]:
        indexed_fingerprints = (
            _collect_file_names(
                self._imports.read().filter(F.isnull("import_record_id"))
            )
            if self.exists()
            else set()
        )
        return [
            file
            for file in files
            if _file_fingerprint(file) not in indexed_fingerprints
        ]

    def extend(self, files: Sequence[DataFile]) -> None:
        """Add any unindexed files to the index, using a single scan of three columns."""
        if not (new_files := self._unknown(files)):
            return
        modified_ms = F.unix_millis("_metadata.file_modification_time")
        fingerprint = F.concat_ws(
            ":", "_metadata.file_name", "_metadata.file_size", modified_ms
        )
        facts_df = read_files(self._spark, FACTS, new_files).withColumn(
            "file", fingerprint
        )
        fingerprints_df = self._spark.createDataFrame(
            pa.table({"file": list(map(_file_fingerprint, new_files))})
        )
        epoch = self._imports.next_epoch("index")
        with ScratchDir(self._spark) as scratch:
            spans_df = scratch.save(
                get_date_spans(facts_df, "import_record_id", "file")
            )
            self._spans.append(spans_df, epoch)
            imports_df = (
                spans_df.select(IMPORTS.columns)
                .unionByName(fingerprints_df, allowMissingColumns=True)
                .distinct()
            )
            self._imports.append(imports_df, epoch)

    def read(self, files: Sequence[DataFile], selection: FactSelection) -> DataFrame:
        """Read a superset of the selected facts by resolving placements and dates to imports, then to files."""
        span_matches_df = selection.overlapping(self._spans.read()).select(
            IMPORTS.columns
        )
        matches_df = selection.scratch.save(
            span_matches_df.union(selection.of_imports(self._imports.read())).distinct()
        )
        matched_fingerprints = _collect_file_names(matches_df)
        indexed_df = read_files(
            self._spark,
            FACTS,
            [file for file in files if _file_fingerprint(file) in matched_fingerprints],
        )
        unindexed_files = [
            file
            for file in self._unknown(files)
            if _file_fingerprint(file) not in matched_fingerprints
        ]
        import_filter = build_pushdown_filter(
            matches_df.select("import_record_id").distinct()
        )
        return indexed_df.filter(import_filter).union(
            read_files(self._spark, FACTS, unindexed_files)
        )
