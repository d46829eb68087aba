"""Dictionary encoding of repetitive string columns to reduce shuffle size."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.storage.scratch import materialize_if_large


@dataclass(frozen=True)
class Codebook:
    """Maps each distinct combination of column values to a unique `code`. Null is treated as a regular value."""

    _values: DataFrame
    _code: Column

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "Codebook":
        """Build a codebook by hashing the distinct values of `columns` with the first collision-free seed."""
        values_df = materialize_if_large(df.select(*columns).distinct())
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = [col for name in columns for col in (F.isnull(name), name)]
        hash_exprs = (F.xxhash64(F.lit(seed), *hash_inputs) for seed in count())
        return cls(
            values_df,
            next(
                expr
                for expr in hash_exprs
                if values_df.groupBy(expr).count().filter("count > 1").isEmpty()
            ),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the original columns with their `code`."""
        return df.withColumn("code", self._code).drop(*self._values.columns)

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace `code` with the original columns. The lookup table grows with the input, so it is never broadcast."""
        return df.join(
            self._values.withColumn("code", self._code).hint("merge"), "code"
        ).drop("code")
