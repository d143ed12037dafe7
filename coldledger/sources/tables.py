"""Read input that has already been consolidated into one Parquet table per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldledger.declarations import Feed, FieldType, Reference
from coldledger.operators import staging, validation
from coldledger.session import apply_default_conf
from coldledger.storage.folders import Folder

LISTING_TABLE = "landed_files"


class FeedTables:
    """A folder of ``<name>.parquet`` tables: feeds, their file listing and reference tables.

    A feed table holds the unvalidated rows that could be read from the feed's files, each with its
    partition date, ``file_path`` and ``file_row``. The other tables are already typed.
    """

    reads_files = False

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = apply_default_conf(spark)
        self.location = str(location)
        self._opened: dict[str, DataFrame] = {}
        self._accepted: dict[Feed, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table as stored, reusing the DataFrame on later calls."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                f"{self.location}/{name}.parquet"
            )
        return self._opened[name]

    def landed(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows."""
        return self.table(feed.name)

    def checked(self, feed: Feed) -> DataFrame:
        """Return all of a feed's rows, typed and with their validation results."""
        return validation.validate_rows(self.landed(feed), feed)

    def accepted(self, feed: Feed) -> DataFrame:
        """Return a feed's valid, typed rows, including duplicates."""
        if feed not in self._accepted:
            self._accepted[feed] = validation.get_accepted_rows(self.landed(feed), feed)
        return self._accepted[feed]

    def staged(self, feed: Feed) -> DataFrame:
        """Return a feed's valid rows with duplicates and conflicting keys removed."""
        return staging.stage(self.accepted(feed), feed)

    def listing(self, *feeds: Feed) -> DataFrame:
        """Return the landed files of the given feeds, with their footer metadata."""
        return self.table(LISTING_TABLE).filter(
            col("feed").isin([feed.name for feed in feeds])
        )

    def has(self, reference: Reference) -> bool:
        """Return whether the reference table exists in the folder."""
        return Folder(self.spark, self.location).has(f"{reference.name}.parquet")

    def reference(self, reference: Reference) -> DataFrame:
        """Read a reference table with numbers cast to decimal, or null if non-finite or too big."""
        return self.table(reference.name).selectExpr(
            *(
                (
                    f"try_cast({field.name} AS {field.kind.value}) AS {field.name}"
                    if field.kind is FieldType.NUMBER
                    else field.name
                )
                for field in reference.fields
            )
        )
