"""Replay stored tables through a streaming job to rebuild its output from historical data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.scratch import get_shared_folder
from feedmart.sources import files
from feedmart.streaming.runner import read_landing_stream

NUM_DELIVERIES = 2
_DELIVERY_COLUMN = "delivery"


def split_by_hash(df: DataFrame, num_deliveries: int = NUM_DELIVERIES) -> DataFrame:
    """Assign each row to a delivery by hashing all columns, regardless of ID or time order."""
    return df.withColumn(
        _DELIVERY_COLUMN, F.pmod(F.xxhash64(*df.columns), F.lit(num_deliveries))
    )


def split_by_time(
    df: DataFrame, time_col: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Assign rows to chronologically ordered deliveries of roughly equal size."""
    epoch_df = df.withColumn(_DELIVERY_COLUMN, F.unix_seconds(time_col))
    bounds = epoch_df.approxQuantile(
        _DELIVERY_COLUMN, [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    delivery_id = sum(
        (F.when(F.col(_DELIVERY_COLUMN) > bound, 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )
    return epoch_df.withColumn(_DELIVERY_COLUMN, delivery_id)


def replay(start_query: Callable[..., StreamingQuery], *inputs: DataFrame) -> None:
    """Land the input deliveries one at a time, restarting the job after each.

    ``start_query`` receives one stream per input. Its query must terminate once all available data is processed.
    Copies of the inputs are stored in the shared folder only for the duration of the replay.
    """
    spark = inputs[0].sparkSession
    with files.own_folder(spark, get_shared_folder(spark)) as temp_dir:
        landing_zones = [
            _LandingZone(df, files.join(temp_dir, str(i)))
            for i, df in enumerate(inputs)
        ]
        delivery_ids = {
            delivery_id for zone in landing_zones for delivery_id in zone.prepare()
        }
        for delivery_id in sorted(delivery_ids or {0}):
            start_query(
                *(zone.land(delivery_id) for zone in landing_zones)
            ).awaitTermination()


@dataclass(frozen=True)
class _LandingZone:
    rows: DataFrame
    folder: str

    def prepare(self) -> list[int]:
        """Stage all deliveries outside the stream's source directory and return their IDs."""
        staging_dir = files.join(self.folder, "waiting")
        self.rows.write.partitionBy(_DELIVERY_COLUMN).parquet(staging_dir)
        return [
            int(name.partition("=")[2])
            for name in files.list_visible_names(self.rows.sparkSession, staging_dir)
        ]

    def land(self, delivery_id: int) -> DataFrame:
        """Move a staged delivery to the landing directory, if this input has it, and return the stream."""
        spark = self.rows.sparkSession
        landing_dir = files.join(self.folder, "landed")
        staging_dir = files.join(
            self.folder, "waiting", f"{_DELIVERY_COLUMN}={delivery_id}"
        )
        files.make_folder(spark, landing_dir)
        if files.exists(spark, staging_dir):
            files.rename(spark, staging_dir, files.join(landing_dir, str(delivery_id)))
        return read_landing_stream(
            spark, landing_dir, self.rows.drop(_DELIVERY_COLUMN).schema
        )
