"""Dictionary encoding of categorical labels, indexed from 0 by descending frequency with ties in code point order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col, desc, expr, get, lit

from tillflow.functions.constants import array_literal
from tillflow.operators.joins import fits_in_broadcast, lookup_join
from tillflow.operators.ranking import rank_large_groups
from tillflow.runtime import checkpoint, create_small_dataframe
from tillflow.sources.location import Location

DICTIONARY_SCHEMA = (
    "column_name string, label string, label_index int, row_count bigint"
)

# Up to this many labels are inlined as literals in the query plan. Larger dictionaries use a lookup join.
INLINE_LABELS = 1000


def count_labels(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the non-null labels of all ``columns`` in one scan, returning ``column_name, label, row_count``."""
    weighted = rows.withColumn("_weight", col(weight) if weight else lit(1))
    labels = weighted.unpivot("_weight", list(columns), "column_name", "label").filter(
        "label IS NOT NULL"
    )
    return labels.groupBy("column_name", "label").agg(expr("sum(_weight) AS row_count"))


@dataclass(frozen=True)
class Dictionaries:
    """Label-to-index mappings for categorical columns. Null and unseen labels map to the column's last index plus 1."""

    table: DataFrame
    sizes: Mapping[str, int]
    inline: Mapping[str, list[str]] | None

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> "Dictionaries":
        """Index the labels of ``columns``, optionally weighting each row by the ``weight`` column."""
        if not columns:
            return cls._from_few(rows.sparkSession, [])
        counts = count_labels(rows, columns, weight)
        head_rows = counts.take(INLINE_LABELS + 1)
        if len(head_rows) <= INLINE_LABELS:
            return cls._from_few(rows.sparkSession, head_rows)
        ranked = rank_large_groups(
            counts, "column_name", [desc("row_count"), "label"], "label_index", first=0
        )
        return cls._from_many(
            checkpoint(
                ranked.select("column_name", "label", "label_index", "row_count")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionaries":
        """Read dictionaries written by :meth:`save`. They remain usable if ``path`` is later overwritten."""
        table = Location(path).read(spark, DICTIONARY_SCHEMA)
        head_rows = table.take(INLINE_LABELS + 1)
        return (
            cls._from_few(spark, head_rows)
            if len(head_rows) <= INLINE_LABELS
            else cls._from_many(checkpoint(table))
        )

    @classmethod
    def _from_few(cls, spark: SparkSession, counts: list[Row]) -> "Dictionaries":
        inline, entries = {}, []
        for entry in sorted(
            counts, key=lambda entry: (entry.column_name, -entry.row_count, entry.label)
        ):
            labels = inline.setdefault(entry.column_name, [])
            entries.append({**entry.asDict(), "label_index": len(labels)})
            labels.append(entry.label)
        sizes = {column: len(labels) for column, labels in inline.items()}
        return cls(
            create_small_dataframe(spark, entries, DICTIONARY_SCHEMA).coalesce(1),
            sizes,
            inline,
        )

    @classmethod
    def _from_many(cls, table: DataFrame) -> "Dictionaries":
        return cls(table, dict(table.groupBy("column_name").count().collect()), None)

    def save(self, path: str) -> None:
        """Write the dictionaries as a single Parquet table, overwriting any existing one."""
        self.table.write.parquet(path, mode="overwrite")

    def size(self, column: str) -> int:
        """Return the number of labels in a column, which is also the index for null and unseen labels."""
        return self.sizes.get(column, 0)

    def encode(
        self, rows: DataFrame, column: str, output: str, value: Column | None = None
    ) -> DataFrame:
        """Add the label index of ``column`` as ``output``, or encode ``value`` with that column's dictionary."""
        labelled = rows.withColumn("_label", col(column) if value is None else value)
        if self.inline is not None:
            indexed = labelled.withColumn(
                "_place", array_position(self._labels(column), expr("_label"))
            )
        else:
            entries = self._entries(column).selectExpr(
                "label AS _label", "label_index + 1 AS _place"
            )
            indexed = lookup_join(labelled, entries, ["_label"], fits=self._fits)
        index = expr(f"int(IF(_place > 0, _place - 1, {self.size(column)}))")
        return indexed.withColumn(output, index).drop("_label", "_place")

    def decode(
        self, rows: DataFrame, column: str, index: str, output: str
    ) -> DataFrame:
        """Map ``index`` back to a label of ``column`` and add it as ``output``. The unseen-label index maps to null."""
        label_index = col(index).cast("int")
        if self.inline is not None:
            return rows.withColumn(output, get(self._labels(column), label_index))
        entries = self._entries(column).selectExpr(
            "label_index AS _index", "label AS _label"
        )
        joined = lookup_join(
            rows.withColumn("_index", label_index), entries, ["_index"], fits=self._fits
        )
        return joined.withColumn(output, col("_label")).drop("_label", "_index")

    @cached_property
    def _fits(self) -> bool:
        return fits_in_broadcast(self.table)

    def _labels(self, column: str) -> Column:
        return array_literal(self.inline.get(column, []), "array<string>")

    def _entries(self, column: str) -> DataFrame:
        return self.table.filter(col("column_name") == column)
