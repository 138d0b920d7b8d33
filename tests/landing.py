"""Test helpers for feeding input files to streaming jobs incrementally."""

import uuid
from functools import partial
from pathlib import Path

from tests.support import write_table
from vialflow.presets import COPIED_AT
from vialflow.sources.schemas import TABLE_SCHEMAS
from vialflow.streaming import report
from vialflow.streaming.feeds import Feeds


def make_live_report_job(today, **options):
    return partial(
        report.live_report, copied_at=COPIED_AT, clock=lambda: today, **options
    )


class StreamHarness:
    """Append files to source tables and restart a streaming job on the same target for each run."""

    def __init__(self, spark, folder: Path):
        self.source = folder / "source"
        self.target = str(folder / "target")
        self.feeds = Feeds(spark, str(self.source))
        self.deliver(**dict.fromkeys(TABLE_SCHEMAS, ()))

    def deliver(self, **tables):
        for name, rows in tables.items():
            write_table(
                self.source / f"{name}.parquet" / f"{uuid.uuid4()}.parquet", name, rows
            )

    def run(self, job, **tables):
        self.deliver(**tables)
        return job(self.feeds, self.target).catch_up()
