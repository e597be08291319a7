"""Apply proofreading corrections to the message text of stored lists."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from muster.errors import InvalidSetting
from muster.functions.text import contains_ignoring_case
from muster.functions.wording import meeting_sentence
from muster.storage.snapshots import StoredTable


@dataclass(frozen=True)
class Correction:
    """Set ``column`` to ``value`` on rows matching ``condition``, or on all rows if it is omitted.

    ``reads`` lists the columns used by the condition, so that an unknown one raises a clear error.
    """

    column: str
    value: str | Column | None
    condition: Column | None = None
    reads: tuple[str, ...] = ()

    @classmethod
    def where_containing(
        cls, column: str, substring: str, value: str | None, within: str | None = None
    ) -> Correction:
        """Create a correction that sets ``column`` on rows containing ``substring``, ignoring case.

        Searches the ``within`` column if given, otherwise ``column``.
        """
        search_col = within or column
        return cls(
            column,
            value,
            contains_ignoring_case(col(search_col), substring),
            (search_col,),
        )

    @classmethod
    def rebuild_sentence(cls) -> Correction:
        """Create a correction that regenerates each meeting sentence from its venue and address."""
        return cls("combo_meal1", meeting_sentence(col("venue1"), col("address1")))

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply this correction to ``df``, preserving the column's data type."""
        if unknown := sorted({self.column, *self.reads} - set(df.columns)):
            raise InvalidSetting(
                f"unknown columns {unknown}; the list has {df.columns}"
            )
        value = lit(self.value).cast(df.schema[self.column].dataType)
        if self.condition is not None:
            value = when(self.condition, value).otherwise(col(self.column))
        return df.withColumn(self.column, value)


def correct(table: StoredTable, corrections: Iterable[Correction]) -> DataFrame:
    """Apply ``corrections`` in order as one atomic update and return the stored rows."""
    steps = list(corrections)
    return table.update(lambda df: reduce(lambda acc, step: step.apply(acc), steps, df))
