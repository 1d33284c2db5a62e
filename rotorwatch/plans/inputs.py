"""Shared inputs for the named queries, at each processing stage of the feed."""

from pyspark.sql import DataFrame

from rotorwatch.operators.cleaning import clean_unfilled, filter_usable_readings
from rotorwatch.operators.ranges import reduce_in_ranges
from rotorwatch.operators.readings import RAW_COLUMNS, parse_keyed_rows, standardise
from rotorwatch.operators.scoring import score_fleet
from rotorwatch.operators.summaries import clean_and_summarise
from rotorwatch.sources.dataset import Dataset
from rotorwatch.sources.replay import unpack_exports
from rotorwatch.sources.store import TableStore
from rotorwatch.workspace import checkpoint, create_scratch_folder


class FleetInputs(Dataset):
    """A fleet's source tables and the DataFrames derived from them by the standard rules."""

    def keyed(self) -> DataFrame:
        """Return all feed rows with a turbine ID and a parseable timestamp."""
        return parse_keyed_rows(self.feed())

    def standardised(self, *provenance_cols: str) -> DataFrame:
        """Return deduplicated readings. Only the requested provenance columns are shuffled."""
        return standardise(
            self.feed().select(*RAW_COLUMNS, *provenance_cols), reducer=reduce_in_ranges
        )

    def usable(self) -> DataFrame:
        """Return readings with valid power and no imputed wind values, for single-scan reports."""
        return filter_usable_readings(self.standardised())

    def unfilled(self, *provenance_cols: str) -> DataFrame:
        """Return cleaned readings without imputation, leaving unmeasured wind values null."""
        return clean_unfilled(self.standardised(*provenance_cols))

    def summary(self, window_hours: int = 24) -> DataFrame:
        """Return the summary per turbine and period, checkpointed for repeated scans."""
        return checkpoint(clean_and_summarise(self.standardised(), window_hours))

    def scores(self, window_hours: int = 24) -> DataFrame:
        """Return the summary with fleet scores and anomaly flags."""
        return score_fleet(self.summary(window_hours))

    def export_files(self) -> str:
        """Write the archived exports out as CSV files, and return a glob that matches them."""
        return unpack_exports(self.export_lines())

    def scratch_store(self) -> TableStore:
        """Create an empty table store that lasts until the application ends."""
        return TableStore(self.spark, create_scratch_folder(self.spark))
