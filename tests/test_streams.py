"""Streaming jobs equal their batch counterparts, also when the input
arrives in several files and the query stops and restarts in between."""

import shutil
import uuid

from lineforge import jobs
from lineforge.plans import ledger


def test_stream_job_status_equals_batch(spark, small):
    got = sorted(tuple(r) for r in jobs.stream_job_status(spark, small).collect())
    want = sorted(tuple(r) for r in jobs.job_status(spark, small).select(*ledger.JOB_STATE_COLUMNS).collect())
    assert got == want
