"""Helpers for measuring job shuffle volume on a synthetic table with 1% of its rows restated."""

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from adlens.platforms import FACEBOOK
from adlens.sources.tables import InputTables
from tests.support import DEFAULT_ROW, day, make_restatement, write_tables

ROW_COUNT = 150_000


def lightly_corrected(spark: SparkSession, data_dir: Path) -> InputTables:
    """Create the input tables in a session that treats the restatements as too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    randrange = random.Random(0).randrange
    keys = [
        {"date": day(n % 3), "campaign_id": f"c{n // 30}", "ad_group_id": f"g{n // 3}"}
        for n in range(ROW_COUNT)
    ]
    rows = (
        DEFAULT_ROW
        | key
        | {
            "impressions": randrange(9000),
            "clicks": randrange(300),
            "spend": randrange(900) / 10,
        }
        for key in keys
    )
    source_columns = [FACEBOOK.own_name(column) for column in DEFAULT_ROW]
    tables = {
        FACEBOOK.table: [
            dict(zip(source_columns, row.values(), strict=True)) for row in rows
        ],
        "ad_restatements": [
            make_restatement(n, hour=1, **key) for n, key in enumerate(keys[::100])
        ],
    }
    return InputTables(session, write_tables(data_dir, tables))


def measure_shuffle(df: DataFrame) -> Counter:
    """Execute the DataFrame's plan and return the total ``rows`` and ``bytes`` written by its shuffles."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    totals = Counter()
    nodes = [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            get_metric = node.metrics().apply
            totals.update(
                rows=get_metric("shuffleRecordsWritten").value(),
                bytes=get_metric("shuffleBytesWritten").value(),
            )
    return totals


@contextmanager
def shuffled_by_writes() -> Iterator[list[Counter]]:
    """Yield a list that collects ``measure_shuffle`` metrics for each Parquet write within the context."""
    shuffle_metrics = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        shuffle_metrics.append(measure_shuffle(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
        yield shuffle_metrics
