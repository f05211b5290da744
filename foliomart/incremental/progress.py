"""Track each table's incremental progress with load-time watermarks."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_add
from pyspark.sql.types import StructType

from foliomart.functions.times import EPOCH, MICROSECOND, time_literal
from foliomart.operators.rows import create_empty_df, union_all
from foliomart.sources.files import Folder
from foliomart.sources.raw import ARRIVED_BY, Tables, arrival_time
from foliomart.sources.tables import PartitionedTable

_STEP_NAME_FORMAT = "before-%Y%m%dT%H%M%S.%f"


@dataclass(frozen=True)
class LoadWindow:
    """The load-time interval ``[since, before)``, with no lower bound if ``since`` is None."""

    since: datetime | None
    before: datetime

    @property
    def step(self) -> str:
        """The step name recorded in a table's journal once this window is merged."""
        return self.before.strftime(_STEP_NAME_FORMAT)


def next_window(table: PartitionedTable, before: datetime | None) -> LoadWindow | None:
    """Return the table's unprocessed load window up to ``before``, or None if there is none."""
    last_step = table.last_step()
    since = last_step and datetime.strptime(last_step, _STEP_NAME_FORMAT)
    if before is None or (since is not None and before <= since):
        return None
    return LoadWindow(since, before)


def get_high_watermark(tables: Tables, *names: str) -> datetime | None:
    """Return the named raw tables' latest load time plus one microsecond, or None if all are empty."""

    def get_load_times(name: str) -> DataFrame:
        df = tables(name)
        if ARRIVED_BY in df.columns:
            return df.select(
                timestamp_add("MICROSECOND", ARRIVED_BY, time_literal(EPOCH))
            )
        return df.select(arrival_time(name, df))

    max_time = (
        union_all(get_load_times(name).toDF("time") for name in names)
        .agg(F.max("time"))
        .first()[0]
    )
    return max_time and max_time + MICROSECOND


class StepLog:
    """A table's side output, such as its change log, partitioned by step.

    Each step writes here before modifying the table. If it fails between the two writes, a retry
    sees the unchanged table and writes the same rows again.
    """

    def __init__(self, table: PartitionedTable, name: str, schema: str):
        self._spark = table.spark
        self._folder = Folder(table.spark, f"{table.path}_{name}")
        self._columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, step STRING"

    def write(self, step: str, rows: DataFrame) -> None:
        """Overwrite the partition for ``step`` with ``rows``."""
        path = f"{self._folder.path}/step={step}"
        rows.select(self._columns).write.mode("overwrite").parquet(path)

    def read(self) -> DataFrame:
        """Read the rows of all steps, including the ``step`` partition column."""
        if not self._folder.names():
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder.path)
