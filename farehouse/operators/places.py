"""Filter a Parquet scan with a bitmap of row positions computed from a few of its columns.

Joining a scan to a large key set either broadcasts the keys through the driver or shuffles every column of
every row. Here only the columns that select rows are shuffled, and the result, about one bit per row, is joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farehouse.operators.reuse import materialise

# Row position columns: the file path and the row index within that file.
FILE, ROW = PLACE = ("_file", "_row")

_WORDS_PER_BLOCK = 32
_BLOCK_INDEX = f"{ROW} div {64 * _WORDS_PER_BLOCK}"
_WORD_INDEX = f"int({ROW} div 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK = f"shiftleft(1L, int({ROW} % 64))"


def with_row_position(scan: DataFrame) -> DataFrame:
    """Add the row position columns (:data:`PLACE`) to a direct Parquet scan."""
    return scan.withColumns(
        {FILE: col("_metadata.file_path"), ROW: col("_metadata.row_index")}
    )


@dataclass(frozen=True)
class RowPositionBitmap:
    """A set of row positions, stored as one bitmap row per non-empty block of a file.

    The bitmap is materialised, so Spark knows its size and shuffles a scan only if the bitmap is too large to broadcast.
    """

    marks: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> RowPositionBitmap:
        """Build a bitmap from the :data:`PLACE` columns of ``df``. Duplicate positions are allowed."""
        bits = df.selectExpr(
            f"{FILE} AS _in_file",
            f"{_BLOCK_INDEX} AS _block",
            f"{_WORD_INDEX} AS word",
            f"{_BIT_MASK} AS bit",
        )
        word_exprs = ", ".join(
            f"bit_or(if(word = {word_index}, bit, 0L))"
            for word_index in range(_WORDS_PER_BLOCK)
        )
        return cls(
            materialise(
                bits.groupBy("_in_file", "_block").agg(
                    expr(f"array({word_exprs}) AS _words")
                )
            )
        )

    def files(self) -> set[str]:
        """Return the files with at least one position in the bitmap."""
        return {file for (file,) in self.marks.select("_in_file").distinct().collect()}

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose positions are in the bitmap."""
        return self._filter(df, "left_semi")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows whose positions are not in the bitmap."""
        return self._filter(df, "left_anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = f"{FILE} = _in_file AND {_BLOCK_INDEX} = _block AND (_words[{_WORD_INDEX}] & {_BIT_MASK}) != 0"
        return df.join(self.marks, expr(join_condition), how)
