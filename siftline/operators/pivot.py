"""Cross-tabulation with zero-filled cells and row and column totals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.functions.numeric import to_fixed_point, round_half_even, total
from siftline.operators.joins import lookup_join
from siftline.operators.ranking import with_row_number
from siftline.sources import filesystem
from siftline.sources.tables import repartition_to_parallelism
from siftline.workspace import Measured, materialize

MARGIN_LABEL = "Total"


@dataclass(frozen=True)
class Pivot:
    """A dense pivot table in long format. ``<key>_is_total`` distinguishes margins from a key value of "Total"."""

    row_key: str
    column_key: str
    value: str
    grid: DataFrame
    headings: Measured
    places: int | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        row_key: str,
        column_key: str,
        value: str,
        places: int | None = None,
    ) -> "Pivot":
        """Sum ``value`` by two string keys, rounding to ``places`` decimals if given.

        Rows with a null key are excluded from both the cells and the margins.
        """
        sum_expr = (
            total(value) if places is None else round_half_even(total(value), places)
        )
        row_flag = _total_flag_name(row_key)
        column_flag = _total_flag_name(column_key)
        sums = materialize(
            df.dropna(subset=[row_key, column_key])
            .cube(row_key, column_key)
            .agg(
                F.grouping(row_key).cast("boolean").alias(row_flag),
                F.grouping(column_key).cast("boolean").alias(column_flag),
                sum_expr.alias(value),
            )
            .fillna(MARGIN_LABEL, subset=[row_key, column_key])
        )
        columns = sums.derive(
            sums.frame.where(row_flag).select(column_key, column_flag)
        )
        headings = materialize(
            with_row_number(columns, [column_flag, column_key], name="column_no")
        )

        # Explode each row into one cell per column number, then fill cells that have no matching sum with zero.
        column_numbers = F.explode(F.sequence(F.lit(1), F.lit(headings.rows))).alias(
            "column_no"
        )
        rows = sums.frame.where(column_flag)
        if sums.rows * headings.rows > sums.task_rows:
            rows = repartition_to_parallelism(rows)
        cells = rows.select(row_key, row_flag, column_numbers)
        join_keys = [row_key, column_key, row_flag, column_flag]
        grid = (
            lookup_join(cells, headings, ["column_no"])
            .join(sums.frame, join_keys, "left")
            .fillna(0, subset=[value])
        )
        return cls(
            row_key, column_key, value, materialize(grid).frame, headings, places
        )

    def long(self) -> DataFrame:
        """Return the pivot table in long format, with one row per cell."""
        return self.grid.drop("column_no")

    def write_wide(self, path: str) -> None:
        """Write CSV with one row per row key and one column per column key, both sorted, with the margins last.

        Each line is built from an array of cells, so the query plan is the same for any number of columns. Every file
        includes the header. A key value of "Total" gets a suffix such as `` (2)``, as do column names that differ
        only in case.
        """
        row_flag = _total_flag_name(self.row_key)
        label = F.col(self.row_key)
        label = F.when(
            ~F.col(row_flag) & (label == MARGIN_LABEL), f"{MARGIN_LABEL} (2)"
        ).otherwise(label)
        cell = (
            F.col(self.value)
            if self.places is None
            else to_fixed_point(self.value, self.places)
        )
        text = F.coalesce(cell.cast("string"), F.col(self.value).cast("string"))
        lines = materialize(
            self.grid.groupBy(row_flag, self.row_key).agg(
                _aggregate_csv_line(_quote_csv_field(label), text)
            )
        )
        ranked = with_row_number(lines, [row_flag, self.row_key], data_type="bigint")
        body = ranked.selectExpr(
            "line",
            "place",
            f"int((place - 1) * {lines.tasks} DIV {max(lines.rows, 1)}) AS file",
        )
        headers = self._header().selectExpr(
            "line", "0 AS place", f"explode(sequence(0, {lines.tasks - 1})) AS file"
        )
        partitioned = (
            headers.union(body)
            .repartitionById(lines.tasks, "file")
            .sortWithinPartitions("place")
        )
        filesystem.require_safe_overwrite(partitioned.sparkSession, path)
        partitioned.select("line").write.mode("overwrite").text(path)

    def _header(self) -> DataFrame:
        label = F.col(self.column_key)
        is_reserved = F.lower(label).isin(self.row_key.lower(), MARGIN_LABEL.lower())
        suffix = F.row_number().over(
            Window.partitionBy(F.lower(label)).orderBy("column_no")
        ) + is_reserved.cast("int")
        name = F.when(suffix > 1, F.format_string("%s (%d)", label, suffix)).otherwise(
            label
        )
        names = self.headings.frame.where(
            ~F.col(_total_flag_name(self.column_key))
        ).select("column_no", name.alias("name"))
        header = names.agg(
            _aggregate_csv_line(
                _quote_csv_field(F.lit(self.row_key)), _quote_csv_field(F.col("name"))
            )
        )
        return header.select(
            F.concat_ws(",", "line", F.lit(MARGIN_LABEL)).alias("line")
        )


def _total_flag_name(key: str) -> str:
    return f"{key}_is_total"


def _aggregate_csv_line(first_field: Column, cell: Column) -> Column:
    """Aggregate ``first_field`` and the cells, in column order, into one CSV ``line``."""
    cells = F.sort_array(F.collect_list(F.struct("column_no", cell.alias("cell"))))[
        "cell"
    ]
    return F.concat_ws(",", first_field, cells).alias("line")


def _quote_csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text)
