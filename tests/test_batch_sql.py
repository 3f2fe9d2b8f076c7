"""Each batch job against its SQL statement, on a regular and an irregular data set."""

import os

import pytest

from tests.compare import assert_same, duck
from velocore.plans import  publish


def clean_trips(trips):
    return publish.standardize_trips(trips)[0]


from velocore.plans import checks
from velocore.sources.tables import read_table

CHECK_CASES = [
    (checks.normalize_result_lines, checks.NORMALIZE_RESULT_LINES_SQL, "batch_outputs"),
    (checks.diff_result_lines, checks.DIFF_RESULT_LINES_SQL, "batch_outputs"),
    (checks.check_batch_results, checks.CHECK_BATCH_RESULTS_SQL, "batch_outputs"),
    (checks.compact_stream_batches, checks.COMPACT_STREAM_BATCHES_SQL, "stream_outputs"),
    (checks.order_stream_batches, checks.ORDER_STREAM_BATCHES_SQL, "stream_outputs"),
    (checks.diff_stream_batches, checks.DIFF_STREAM_BATCHES_SQL, "stream_outputs"),
    (checks.check_stream_results, checks.CHECK_STREAM_RESULTS_SQL, "stream_outputs"),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,table", CHECK_CASES, ids=[c[0].__name__ for c in CHECK_CASES])
def test_check_matches_sql(spark, data_root, dataset, job, sql, table):
    tables = os.path.join(data_root, dataset)
    assert_same(job(read_table(spark, tables, table)), duck(tables), sql)
