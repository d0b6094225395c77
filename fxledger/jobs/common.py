"""Table access shared by the packaged jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators.valuation import fx_positions
from fxledger.sources.tables import read_table


class Tables:
    """Lazy access to the tables under one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.location, name)

    def lots(self, investor_ids: list[int] | None = None) -> DataFrame:
        """Flat FX spot lots of the stored positions, of all investors or of chosen ones."""
        positions = self.investor_position
        if investor_ids is not None:
            positions = positions.where(F.col("investor_id").isin(investor_ids))
        return fx_positions(positions, self.fx_spot_position)
