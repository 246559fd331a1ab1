"""Size thresholds for choosing an execution strategy. They affect speed and memory use, never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A threshold that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum uncompressed size of a broadcast table.
MAX_BROADCAST_BYTES = Limit("spark.fleetsift.broadcastBytes", 64 * 2**20)

# Maximum rows, or bytes of text, per key before the key is split across tasks.
MAX_GROUP_ROWS = Limit("spark.fleetsift.groupRows", 500_000)
MAX_GROUP_BYTES = Limit("spark.fleetsift.groupBytes", 32 * 2**20)

# Maximum versions per key before an as-of join switches from a range join to forward fill.
MAX_KEY_VERSIONS = Limit("spark.fleetsift.keyVersions", 64)
