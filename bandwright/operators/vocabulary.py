"""Frequency-ordered indexing of string columns, for cardinalities from a few values to hundreds of millions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.functions.sizes import row_bytes
from bandwright.functions.text import (
    MAX_STRING_LITERALS,
    NOT_FOUND,
    string_to_index,
    require_string_columns,
    index_to_string,
)
from bandwright.limits import BROADCAST_BYTES, MODEL_BYTES
from bandwright.operators.counting import count_values, with_zero_counts
from bandwright.operators.lookups import skew_lookup_join
from bandwright.operators.ranking import with_row_number
from bandwright.sources.folders import materialize, materialize_with_metrics

UNKNOWN_POLICIES = ("error", "skip", "keep", "null")


def code_column(name: str) -> str:
    return f"{name}_indexer"


def rank_by_frequency(
    counts_df: DataFrame, keys: Sequence[str], largest_group_bytes: int
) -> DataFrame:
    """Add `code`, the zero-based rank of `category` by descending `n_rows`, breaking ties by ascending code point."""
    return with_row_number(
        counts_df,
        keys,
        [F.desc("n_rows"), F.asc("category")],
        "code",
        largest_group_bytes,
    )


def code_stddev_sql(weight: str) -> str:
    """Build the SQL aggregate for the sample standard deviation of `code`, using `weight` as frequency weights."""
    count, total, sum_sq = (
        f"sum({weight}{factor})"
        for factor in ("", " * double(code)", " * double(code) * code")
    )
    # Low codes are the most frequent, so the mean is never much larger than the standard deviation and
    # catastrophic cancellation cannot occur.
    return f"sqrt(({sum_sq} - try_divide({total} * {total}, {count})) / greatest({count} - 1, 1))"


class Vocabulary:
    """The distinct non-null values of the given columns, with their counts and codes.

    `df` holds raw rows or pre-aggregated profile counts. `table` (column_name, category, n_rows, code) stays
    distributed. The measured size of each column's vocabulary determines whether it is inlined as literals,
    broadcast, or applied with a skew join that shuffles only the rare values.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        require_string_columns(df, columns)
        self._spark = df.sparkSession
        self.columns = tuple(columns)
        counts_df = count_values(df, columns).filter("category IS NOT NULL")
        self._counts, self._sizes = materialize_with_metrics(
            counts_df.withColumn("n_bytes", row_bytes(counts_df)),
            **{column: _vocabulary_size_agg(column) for column in columns},
        )

    @cached_property
    def table(self) -> DataFrame:
        largest_group_bytes = max(size.n_bytes for size in self._sizes.values())
        return rank_by_frequency(
            self._counts.drop("n_bytes"), ["column_name"], largest_group_bytes
        )

    def size(self, column: str) -> int:
        """Return the number of distinct non-null values in `column`."""
        return self._sizes[column].n_values

    def levels(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """Collect the values of `columns` in code order. Raise `ValueError` if they would exceed `MODEL_BYTES`."""
        if sum(self._sizes[column].n_bytes for column in columns) > MODEL_BYTES.of(
            self._spark
        ):
            raise ValueError(
                f"the vocabularies of {list(columns)} exceed {MODEL_BYTES.key}"
            )
        levels: dict[str, list[str]] = {column: [] for column in columns}
        if columns:
            rows = self._counts.filter(F.col("column_name").isin(*columns)).collect()
            for row in sorted(rows, key=lambda row: (-row.n_rows, row.category)):
                levels[row.column_name].append(row.category)
        return levels

    def encode(self, df: DataFrame, unknown: str = "error") -> DataFrame:
        """Add each column's code as a double column named ``<column>_indexer``.

        `unknown` controls how null or unseen values are handled: fail the job ("error"), drop the row ("skip"),
        use the vocabulary size as the code ("keep") or leave the code null ("null").
        """
        if unknown not in UNKNOWN_POLICIES:
            raise ValueError(
                f"unknown must be one of {UNKNOWN_POLICIES}, not {unknown!r}"
            )
        require_string_columns(df, self.columns)
        input_cols = df.columns
        df = self._join_codes(
            df,
            [column for column in self.columns if column not in self._literal_levels],
        )
        code_exprs = {
            code_column(column): self._code(column, unknown).cast("double")
            for column in self.columns
        }
        encoded_df = df.withColumns(code_exprs).select(*input_cols, *code_exprs)
        return (
            encoded_df.dropna(subset=list(code_exprs))
            if unknown == "skip"
            else encoded_df
        )

    def decode(self, df: DataFrame, column: str, code: str, output: str) -> DataFrame:
        """Decode the `code` column into `output` using the vocabulary of `column`. Unknown codes fail the job."""
        int_code = F.col(code).try_cast("long")
        keyed_df = df.withColumn(
            "whole_code", F.when(int_code == F.col(code), int_code)
        )
        if column in self._literal_levels:
            decoded_df = keyed_df.withColumn(
                output,
                index_to_string(
                    self._literal_levels[column], F.col("whole_code").try_cast("int")
                ),
            )
        else:
            decoded_df = self._join(
                keyed_df, column, category=output, code="whole_code", key="whole_code"
            )
        error_expr = F.raise_error(
            F.format_string("no value of %s has the code %s", F.lit(column), code)
        )
        return decoded_df.select(
            *df.columns, F.coalesce(output, error_expr).alias(output)
        )

    def shares(self) -> DataFrame:
        """Return each value's `share` of its column's non-null rows, keyed by `column_name` and `code`."""
        when_clauses = " ".join(
            f"WHEN '{column}' THEN {size.n_rows}L"
            for column, size in self._sizes.items()
        )
        return self.table.selectExpr(
            "column_name",
            "code",
            f"n_rows / CASE column_name {when_clauses} END AS share",
        )

    def moments(self) -> DataFrame:
        """Compute `n_rows` and the code's mean and sample standard deviation per column, using only the counts."""
        counts_df = with_zero_counts(
            self.table, [{"column_name": column} for column in self.columns]
        )
        return counts_df.groupBy("column_name").agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("try_divide(sum(n_rows * double(code)), sum(n_rows)) AS mean_code"),
            F.expr(f"{code_stddev_sql('n_rows')} AS deviation"),
        )

    def deviations(self) -> dict[str, float]:
        """Return each column's standard deviation from `moments`, or 0 for a column with no values."""
        return {
            row.column_name: row.deviation or 0.0 for row in self.moments().collect()
        }

    def scale(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled``: the uncentred code divided by its standard deviation, or 0 for constant columns."""
        scaled_exprs = {
            f"{column}_scaled": F.col(code_column(column)) / (stddev or float("inf"))
            for column, stddev in self.deviations().items()
        }
        return encoded_df.withColumns(scaled_exprs)

    def _fits_broadcast(self, column: str) -> bool:
        return self._sizes[column].n_bytes <= BROADCAST_BYTES.of(self._spark)

    @cached_property
    def _literal_levels(self) -> dict[str, list[str]]:
        low_cardinality_cols = [
            column
            for column in self.columns
            if self.size(column) <= MAX_STRING_LITERALS
        ]
        max_bytes = min(
            BROADCAST_BYTES.of(self._spark),
            MODEL_BYTES.of(self._spark) // len(self.columns),
        )
        return self.levels(
            [
                column
                for column in low_cardinality_cols
                if self._sizes[column].n_bytes <= max_bytes
            ]
        )

    def _code(self, column: str, unknown: str) -> Column:
        if column in self._literal_levels:
            code = F.nullif(
                string_to_index(self._literal_levels[column], column), F.lit(NOT_FOUND)
            )
        else:
            code = F.col(code_column(column))
        if unknown == "error":
            message = F.format_string(
                "null or unseen value in %s: %s", F.lit(column), column
            )
            return F.coalesce(code, F.raise_error(message))
        return F.coalesce(code, F.lit(self.size(column))) if unknown == "keep" else code

    def _join_codes(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        skew_join_cols = [
            column for column in columns if not self._fits_broadcast(column)
        ]
        for column in columns:
            # A skew join scans its input twice; materialize so each chained join doesn't double the scans.
            if column in skew_join_cols[1:]:
                df = materialize(df)
            df = self._join(
                df, column, category=column, code=code_column(column), key=column
            )
        return df

    def _join(
        self, df: DataFrame, column: str, *, category: str, code: str, key: str
    ) -> DataFrame:
        """Left join one column's vocabulary, aliased as `category` and `code`. The join `key` is one of the two."""
        vocab_df = self.table.filter(F.col("column_name") == column)
        lookup_cols = [F.col("category").alias(category), F.col("code").alias(code)]
        if self._fits_broadcast(column):
            return df.join(F.broadcast(vocab_df.select(*lookup_cols)), key, "left")
        # A key is hot if its share of the rows exceeds its share of the broadcast limit, so all hot keys fit.
        byte_budget = F.col("n_rows") * (
            BROADCAST_BYTES.of(self._spark) / self._sizes[column].n_rows
        )
        hot_keys_df = vocab_df.filter(row_bytes(vocab_df) < byte_budget)
        return skew_lookup_join(
            df, vocab_df.select(*lookup_cols), key, hot_keys_df.select(*lookup_cols)
        )


def _vocabulary_size_agg(column: str) -> Column:
    """Build an aggregate over the value counts for one column's cardinality, row count and size in bytes."""
    indicator = f"int(column_name = '{column}')"
    return F.expr(f"""struct(
            zeroifnull(sum({indicator})) AS n_values,
            zeroifnull(sum({indicator} * n_rows)) AS n_rows,
            zeroifnull(sum({indicator} * n_bytes)) AS n_bytes
        )""")
