"""Warehouse that combines a read-only source with a writable output directory."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import late
from adtally.operators.attribution import (
    INPUT_TABLES,
    AttributionInputs,
    with_import_details,
)
from adtally.operators.joins import join_lookup
from adtally.operators.pruning import FactSelection
from adtally.schemas import FACTS, MAPS, SOURCE_TABLES, TableSpec
from adtally.sources.fact_index import FactIndex
from adtally.sources.files import DataFile, Location
from adtally.sources.folder import ParquetFolder
from adtally.sources.scratch import ScratchDir
from adtally.sources.source import Source
from adtally.sources.tables import Log, Table

# Overlay tables that store changes to the fact and mapping tables.
CORRECTED_FACTS = replace(
    FACTS,
    name="corrected_facts",
    bucket_by="placement_id",
    sort_by=("placement_id", "date"),
)
RETRACTED_IMPORTS = TableSpec("retracted_imports", {"import_record_id": "bigint"})
EDITED_MAPS = replace(MAPS, name="edited_maps")


class Warehouse:
    """A directory of output tables overlaid on a read-only source.

    Facts and mappings are merge-on-read: the warehouse stores only corrections, retractions and edits,
    and applies them to the current source data. Other source tables are read from the source until a
    job writes them. Once a snapshot copies any table, reads use that copy instead of the source.
    """

    def __init__(self, source: Source, output_dir: str, buckets: int | None = None):
        self.spark = source.spark
        self.source = source
        self.root = Location(source.spark, output_dir)
        self._buckets = buckets
        self._index = FactIndex(self.root)
        self._tables: dict[TableSpec, Table] = {}
        self._logs: dict[TableSpec, Log] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ) -> Warehouse:
        """Open a warehouse over a Parquet directory. ``output_dir`` defaults to a new scratch directory."""
        return cls(
            ParquetFolder(spark, input_dir), output_dir or ScratchDir(spark).path
        )

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            seed = self.source if spec in SOURCE_TABLES else None
            self._tables[spec] = Table(self.root / spec.name, spec, seed, self._buckets)
        return self._tables[spec]

    def log(self, spec: TableSpec) -> Log:
        if spec not in self._logs:
            self._logs[spec] = Log(self.root / spec.name, spec)
        return self._logs[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current state. A missing column raises ``SchemaError`` instead of being read as null."""
        return self.amended(spec, self.table(spec).read())

    def amended(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Apply the warehouse's corrections, retractions or edits to rows of a source table."""
        if spec is FACTS:
            return self._corrected(df, self._written(CORRECTED_FACTS))
        if spec is MAPS and (edited := self._written(EDITED_MAPS)) is not None:
            unedited = join_lookup(df, edited.select(*MAPS.key), MAPS.key, "left_anti")
            return unedited.select(df.columns).union(edited.select(df.columns))
        return df

    def inputs(self) -> AttributionInputs:
        """Load the current state of the five attribution input tables."""
        return replace(AttributionInputs.load(self.read), facts_near=self.facts_near)

    def inputs_version(self) -> str:
        """Return a fingerprint that changes with any input, or a random one if the source cannot list files."""
        files = [self._files(spec) for spec in INPUT_TABLES]
        overlay_versions = [
            self.table(spec).current().number
            for spec in (CORRECTED_FACTS, RETRACTED_IMPORTS, EDITED_MAPS)
        ]
        return (
            uuid4().hex
            if None in files
            else sha256(repr((files, overlay_versions)).encode()).hexdigest()[:32]
        )

    def index_facts(self) -> None:
        """Index new fact files so that later refreshes can skip most of them."""
        self._index.extend(self._files(FACTS) or [])

    def facts_near(self, selection: FactSelection) -> DataFrame:
        """Read a superset of the selected facts, using the index to skip files where possible."""
        source_facts = self._loaded_near(selection)
        corrections = self._written(CORRECTED_FACTS)
        if corrections is None:
            return self._standing(source_facts)
        # Versions of a fact share a placement and date but not an import, and deduplication needs all of them.
        spans = selection.as_spans(
            source_facts.union(corrections.select(source_facts.columns))
        )
        candidate_facts = (
            source_facts if spans is selection else self._loaded_near(spans)
        )
        return self._corrected(spans.facts(candidate_facts), spans.facts(corrections))

    def _loaded_near(self, selection: FactSelection) -> DataFrame:
        files = self._files(FACTS) if self._index.exists() else None
        return self._index.read(files, selection) if files else self.table(FACTS).read()

    def _corrected(self, facts: DataFrame, corrections: DataFrame | None) -> DataFrame:
        if corrections is None:
            return self._standing(facts)
        return late.apply_corrections(
            self._standing(facts), self._standing(corrections.select(facts.columns))
        )

    def _standing(self, facts: DataFrame) -> DataFrame:
        if (retracted := self._written(RETRACTED_IMPORTS)) is None:
            return facts
        return with_import_details(facts, retracted, "left_anti").select(facts.columns)

    def _written(self, spec: TableSpec) -> DataFrame | None:
        return self.table(spec).read() if self.table(spec).exists() else None

    def _files(self, spec: TableSpec) -> list[DataFile] | None:
        return (
            self.table(spec).files()
            if self.table(spec).exists()
            else self.source.files(spec)
        )
