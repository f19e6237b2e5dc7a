"""Size thresholds for choosing between small-data and scalable query plans, set through the Spark conf."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size at which a lookup table is broadcast.
BROADCAST_BYTES = Setting("spark.fangrid.broadcastBytes", 64 * 1024 * 1024)

# Target number of rows sorted per task when ranking or sequencing; larger inputs are split into slices of this size.
SLICE_ROWS = Setting("spark.fangrid.sliceRows", 500_000)

# Target bytes of key arrays, such as work tags, reassembled per task after a large lookup.
ARRAY_LOOKUP_BYTES = Setting("spark.fangrid.gatherBytes", 4 * 1024 * 1024)

# Maximum fan-out per row when generating item pairs within a basket.
TILE_ITEMS = Setting("spark.fangrid.tileItems", 256)
