"""Validation rules for input rows that violate key constraints or would silently distort the report."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.attribution import count_metadata_rows, with_import_details
from adtally.operators.joins import join_lookup
from adtally.operators.reconcile import repeated_keys
from adtally.schemas import (
    CONFLICTS,
    FACTS,
    IMPORT_METADATA,
    LATE_FACTS,
    MAPS,
    TableSpec,
)
from adtally.sources.warehouse import Warehouse

INVALID_ROWS = TableSpec(
    "invalid_rows", {"table_name": "string", "rule": "string", "row_json": "string"}
)


@dataclass(frozen=True)
class TableRules:
    """A table's rows, including any helper columns, and the violation condition for each rule."""

    spec: TableSpec
    rows: DataFrame
    broken_if: dict[str, Column]

    def offenders(self) -> DataFrame:
        """Return one row per input row and violated rule, with the input row serialized as JSON."""
        violated_rules = F.array(
            *(F.when(condition, rule) for rule, condition in self.broken_if.items())
        )
        return self.rows.filter(reduce(or_, self.broken_if.values())).select(
            F.lit(self.spec.name).alias("table_name"),
            F.explode(F.array_compact(violated_rules)).alias("rule"),
            F.to_json(F.struct(*self.spec.columns)).alias("row_json"),
        )


def _any_null(*col_names: str) -> Column:
    return F.greatest(*(F.col(name).isNull() for name in col_names))


def _with_duplicate_counts(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Add ``n_rows``, the row count of each duplicate key. It is null if the key is unique or contains a null."""
    return join_lookup(df, repeated_keys(df, key), key, "left")


def build_input_rules(
    facts: DataFrame,
    late_facts: DataFrame,
    metadata: DataFrame,
    maps: DataFrame,
    conflicts: DataFrame,
) -> list[TableRules]:
    """Build the validation rules for each table. A comparison with null is not a violation."""
    is_duplicate = F.col("n_rows").isNotNull()
    is_reversed_range = F.col("date_start") > F.col("date_end")
    return [
        TableRules(
            FACTS,
            with_import_details(facts, count_metadata_rows(metadata), "left"),
            {
                "negative_count": F.least("impressions", "clicks") < 0,
                "clicks_over_impressions": F.col("clicks") > F.col("impressions"),
                "no_metadata": F.col("copies").isNull(),
            },
        ),
        TableRules(
            LATE_FACTS,
            _with_duplicate_counts(late_facts, FACTS.key),
            {"null_key": _any_null(*FACTS.key), "repeated_key": is_duplicate},
        ),
        TableRules(
            IMPORT_METADATA,
            _with_duplicate_counts(metadata, ("import_record_id",)),
            {
                "repeated_key": is_duplicate,
                "null_zone": F.col("report_time_zone").isNull(),
            },
        ),
        TableRules(
            MAPS,
            maps,
            {
                "reversed_range": is_reversed_range,
                "null_flag": F.col("is_deleted").isNull(),
                "odd_code": ~F.col("li_code").rlike(r"\ALI-[0-9]+\z"),
            },
        ),
        TableRules(
            CONFLICTS,
            conflicts,
            {
                "reversed_range": is_reversed_range,
                "null_range": _any_null("date_start", "date_end"),
                "null_code": _any_null("li_code", "li_code_2"),
            },
        ),
    ]


def validate(warehouse: Warehouse, late_facts: DataFrame) -> DataFrame:
    """Overwrite ``invalid_rows`` with the violations and return the count per rule, including zero counts."""
    tables = build_input_rules(
        warehouse.read(FACTS),
        late_facts,
        *map(warehouse.read, (IMPORT_METADATA, MAPS, CONFLICTS)),
    )
    invalid_rows_table = warehouse.table(INVALID_ROWS)
    invalid_rows_table.replace(
        reduce(DataFrame.union, (table.offenders() for table in tables))
    )
    rules = [
        {"table_name": table.spec.name, "rule": rule}
        for table in tables
        for rule in table.broken_if
    ]
    return (
        warehouse.spark.createDataFrame(pa.Table.from_pylist(rules))
        .withColumn("n_rows", F.lit(0))
        .union(invalid_rows_table.read().select("table_name", "rule", F.lit(1)))
        .groupBy("table_name", "rule")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
